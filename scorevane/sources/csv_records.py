"""Parallel reader for multiline CSV files, whose quoted fields contain line breaks.

Spark's built-in reader uses one task per such file, because a task starting mid-file can't tell whether it is inside
quotes. Here each task counts its records for both cases, and the quote parity of all preceding splits determines
which count applies. Only the lines of multiline records are shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.csv import is_record_start
from scorevane.functions.sql import exprs
from scorevane.operators.layout import broadcast_if_small
from scorevane.session import session_settings
from scorevane.sources import files
from scorevane.sources.charsets import decode_line_expr
from scorevane.workspace import stored

SPLIT_KEY = ["file_name", "split_start"]
# Running counts per split, including the current line. "_0" applies if the split starts outside quotes, else "_1".
COUNT_COLUMNS = ("lines", "flips", "records_0", "records_1")
MIN_SPLIT_BYTES = 1 << 16
LISTING_TASKS_PER_CORE = 4


class MalformedCsvError(ValueError):
    """Raised when a file violates standard CSV quoting or contains bytes that are invalid in its charset."""


def get_max_partition_bytes(spark: SparkSession) -> int:
    """The session's ``spark.sql.files.maxPartitionBytes`` as a number."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def read_records(
    spark: SparkSession,
    path: str,
    split_bytes: int | None = None,
    separator: str = ",",
    charset: str = "utf-8",
) -> DataFrame:
    """Read the files at ``path`` as one row per record: ``file_name``, ``record_no``, ``line_no`` and raw ``record``.

    In each file, records are numbered from 0 (the header) and lines from 1. Lines end in LF or CRLF; blank lines
    outside quotes are skipped. ``split_bytes`` sets the input size per task and doesn't affect the result.
    ``charset`` must be UTF-8 or a single-byte charset such as windows-1251.
    """
    bytes_per_core = math.ceil(
        files.total_bytes(spark, path) / spark.sparkContext.defaultParallelism
    )
    split_bytes = split_bytes or min(
        max(bytes_per_core, MIN_SPLIT_BYTES), get_max_partition_bytes(spark)
    )
    # Cap listing parallelism: Spark would launch one task per folder, which costs far more than the listing itself.
    listing_tasks = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with session_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_tasks
            )
        },
    ):
        scan = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    scan = scan.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        f"{decode_line_expr('value', charset)} AS text",
    )
    scan = scan.selectExpr(
        *SPLIT_KEY, "coalesce(text, '') AS line", "text IS NULL AS is_undecodable"
    ).selectExpr(
        "*",
        """(octet_length(line) - octet_length(replace(line, '"'))) % 2 AS flip""",
        r"line IN ('', '\r') AS is_blank",
        f"{is_record_start('line', separator)} AS fits_outside",
        f"""{is_record_start("""('"' || line)""", separator)} AS fits_inside""",
    )
    schema = scan.selectExpr(
        "*", *(f"0L AS {name}" for name in COUNT_COLUMNS)
    ).schema.toNullable()
    split_settings = {
        "maxPartitionBytes": split_bytes,
        "openCostInBytes": split_bytes // 64,
        "minPartitionNum": 1,
    }
    with session_settings(
        spark,
        {
            f"spark.sql.files.{name}": str(value)
            for name, value in split_settings.items()
        },
    ):
        lines = stored(scan.mapInArrow(_add_running_counts, schema))

    indexed_lines = lines.join(
        _validate_and_index_splits(lines, charset), SPLIT_KEY
    ).selectExpr(
        "file_name",
        "records_before + IF(starts_inside, records_1, records_0) - 1 AS record_no",
        "lines_before + lines AS line_no",
        "starts_inside = ((flips - flip) % 2 = 1) AS opens",
        "starts_inside = (flips % 2 = 1) AS closes",
        r"IF(closes AND endswith(line, '\r'), left(line, length(line) - 1), line) AS record",
    )
    single_line_records = indexed_lines.filter(
        "opens AND closes AND record != ''"
    ).drop("opens", "closes")
    concat_lines_expr = (
        r"array_join(sort_array(collect_list(struct(line_no, record))).record, '\n')"
    )
    multiline_groups = indexed_lines.filter("NOT (opens AND closes)").groupBy(
        "file_name", "record_no"
    )
    return single_line_records.union(
        multiline_groups.agg(*exprs("min(line_no)", concat_lines_expr))
    )


def _add_running_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the running ``COUNT_COLUMNS``. Relies on each split's lines arriving contiguously and in order."""
    current_split, running_totals = None, None
    for batch in filter(len, batches):
        keys = np.stack(
            [
                batch["file_name"].dictionary_encode().indices.to_numpy(),
                batch["split_start"].to_numpy(),
            ]
        )
        bounds = [0, *(np.flatnonzero(np.diff(keys).any(axis=0)) + 1), len(batch)]
        for lines in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
            if (
                split := [lines[name][0].as_py() for name in SPLIT_KEY]
            ) != current_split:
                current_split = split
                running_totals = np.zeros((len(COUNT_COLUMNS), 1), np.int64)
            quote_parity = lines["flip"].to_numpy()
            is_nonblank = ~lines["is_blank"].to_numpy(zero_copy_only=False)
            has_odd_quotes_before = (
                running_totals[1] + np.cumsum(quote_parity) - quote_parity
            ) % 2 == 1
            increments = [
                np.ones_like(quote_parity),
                quote_parity,
                is_nonblank & ~has_odd_quotes_before,
                is_nonblank & has_odd_quotes_before,
            ]
            counts = running_totals + np.cumsum(increments, axis=1)
            running_totals = counts[:, -1:]
            yield pa.record_batch(
                [*lines.columns, *counts], [*lines.schema.names, *COUNT_COLUMNS]
            )


def _validate_and_index_splits(lines: DataFrame, charset: str) -> DataFrame:
    """Validate each split and return whether it ``starts_inside`` quotes, plus its line and record offsets."""
    validity_checks = [
        f"IF((flips - flip) % 2 = {start_parity}, fits_outside, fits_inside)"
        for start_parity in (0, 1)
    ]
    first_error_exprs = (
        f"min(IF({check}, NULL, lines)) AS fault_{start_parity}"
        for start_parity, check in enumerate(validity_checks)
    )
    undecodable_expr = "min(IF(is_undecodable, lines, NULL)) AS undecodable"
    totals = lines.groupBy(*SPLIT_KEY).agg(
        *exprs(
            *(f"max({name}) AS {name}" for name in COUNT_COLUMNS),
            *first_error_exprs,
            undecodable_expr,
        )
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY split_start)"
    splits = totals.selectExpr(
        "*",
        f"(sum(flips) {file_window} - flips) % 2 = 1 AS starts_inside",
        f"sum(lines) {file_window} - lines AS lines_before",
        f"lead(lines) {file_window} IS NULL AND sum(flips) {file_window} % 2 = 1 AS is_unclosed",
    )
    record_count_expr = "IF(starts_inside, records_1, records_0)"
    error_line_expr = "lines_before + coalesce(IF(starts_inside, fault_1, fault_0), IF(is_unclosed, lines, NULL)) AS fault"
    record_offset_expr = f"sum({record_count_expr}) {file_window} - {record_count_expr} AS records_before"
    splits = splits.selectExpr(
        *SPLIT_KEY,
        "starts_inside",
        "lines_before",
        record_offset_expr,
        error_line_expr,
        "undecodable",
    )
    splits = broadcast_if_small(splits)
    # Report decoding errors first: quotes on an undecodable line aren't counted, which can cause false quoting errors.
    invalid_splits = splits.filter("coalesce(undecodable, fault) IS NOT NULL").sort(
        *exprs("undecodable IS NULL", *SPLIT_KEY)
    )
    if first_error := invalid_splits.first():
        if first_error.undecodable:
            raise MalformedCsvError(
                f"Line {first_error.lines_before + first_error.undecodable} of {first_error.file_name} is not {charset}."
            )
        raise MalformedCsvError(
            f"Line {first_error.fault} of {first_error.file_name} has a stray quote or lacks a closing one."
        )
    return splits
