"""Read and write tables on any Spark-supported file system, inferring the format from the file extension."""

import logging
import posixpath
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StructField, StructType

from scorevane.functions.csv import is_valid_separator
from scorevane.functions.paths import FORMAT_BY_EXTENSION
from scorevane.functions.sql import quote
from scorevane.session import session_settings
from scorevane.sources import files
from scorevane.sources.csv_records import (
    MalformedCsvError,
    read_records,
    get_max_partition_bytes,
)
from scorevane.sources.sheet_writer import write_workbooks
from scorevane.sources.sheets import read_sheet

log = logging.getLogger(__name__)

PLAIN_CSV_SETTING = "spark.scorevane.plainCsvValues"
PLAIN_CSV_VALUES = 100_000_000

# Standard CSV: header row, quotes escaped by doubling, line breaks allowed in quoted fields, whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {
    # Multiline CSV isn't splittable, so keep each file small enough for one task.
    "csv": _CSV_OPTIONS
    | {"lineSep": "\n", "maxRecordsPerFile": 1_000_000},
}
_READ_OPTIONS = {
    # A Unicode noncharacter as nullValue makes Spark distinguish an empty field (null) from "" (empty string).
    "csv": _CSV_OPTIONS
    | {
        "multiLine": True,
        "nullValue": "\uffff",
        "inferSchema": True,
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
}
# Preserve microseconds: by default Spark truncates timestamps to milliseconds in text formats.
_TIMESTAMP_FORMAT_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def resolve_format(path: str, file_format: str | None = None) -> str:
    """Return ``file_format`` if given, else infer the format from the path's extension. Case-insensitive."""
    suffix = posixpath.splitext(path.rstrip("/"))[1].lower()
    resolved_format = (
        file_format.lower() if file_format else FORMAT_BY_EXTENSION.get(suffix)
    )
    if resolved_format not in FORMAT_BY_EXTENSION.values():
        unsupported = (
            f"format '{file_format}'" if file_format else f"extension '{suffix}'"
        )
        raise ValueError(
            f"Unsupported {unsupported} for {path}; the known extensions are {', '.join(FORMAT_BY_EXTENSION)}."
        )
    return resolved_format


def read_table(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str | None = None,
    **options,
) -> DataFrame:
    """Read a table. Without a ``schema``, text formats need an extra scan for schema inference.

    ``options`` are passed to Spark's reader; Excel workbooks accept ``sheet`` and ``skip_rows``. CSV files are split
    across tasks if they are large and fewer than the cores, or if one exceeds twice the average bytes per core.
    """
    resolved_format = resolve_format(path, file_format)
    if resolved_format == "excel":
        return read_sheet(spark, path, schema, **options).drop("row_no")
    options_allow_splitting = options.keys() <= {
        "inferSchema",
        "sep",
    } and is_valid_separator(options.get("sep", ","))
    options = _READ_OPTIONS.get(resolved_format, {}) | options
    if (
        resolved_format == "csv"
        and options_allow_splitting
        and _has_low_file_parallelism(spark, path)
    ):
        try:
            return _read_csv_in_splits(spark, path, schema, options)
        except MalformedCsvError as error:
            log.warning("%s Each file is read by one task.", error)
    return spark.read.load(path, resolved_format, schema, **options)


def parse_csv(record: Column, schema: StructType) -> Column:
    """Parse a CSV record into a struct, producing the same values as ``read_table``."""
    return F.from_csv(record, schema.toDDL(), _READ_OPTIONS["csv"] | {"lineSep": "\n"})


def _has_low_file_parallelism(spark: SparkSession, path: str) -> bool:
    """Return whether one task per file would leave cores idle.

    Always false for partitioned folders, since only Spark's reader supports partition discovery.
    """
    split_bytes = get_max_partition_bytes(spark)
    cores = spark.sparkContext.defaultParallelism
    if not files.exists(spark, path) or files.total_bytes(spark, path) <= split_bytes:
        return False
    listing = spark.read.load(path, "binaryFile")
    if listing.drop("path", "modificationTime", "length", "content").columns:
        return False
    file_count, total_bytes, max_file_bytes = (
        listing.selectExpr("count(*)", "sum(length)", "max(length)").fillna(0).first()
    )
    return (
        file_count < cores
        and total_bytes > file_count * split_bytes
        or max_file_bytes > max(split_bytes, 2 * total_bytes / cores)
    )


def _read_csv_in_splits(
    spark: SparkSession, path: str, schema: StructType | str | None, options: dict
) -> DataFrame:
    """Split the files into records in parallel, then apply Spark's built-in CSV parser and schema inference."""
    records = (
        read_records(spark, path, separator=options.get("sep", ","))
        .filter("record_no > 0")
        .select("record")
    )
    reader = spark.read.options(**options | {"header": False, "multiLine": False})
    # Only the JVM reader accepts a Dataset[String] without a round trip through Python.
    string_dataset = getattr(records._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    parsed = DataFrame(
        (reader.schema(schema) if schema else reader)._jreader.csv(string_dataset),
        spark,
    )
    return (
        parsed
        if schema
        else parsed.toDF(
            *spark.read.load(path, "csv", **options | {"inferSchema": False}).columns
        )
    )


def write_table(
    frame: DataFrame,
    path: str,
    mode: str = "errorifexists",
    file_format: str | None = None,
    **options,
) -> None:
    """Write a table as a folder of part files. ``options`` are passed to Spark's writer or ``write_workbooks``."""
    resolved_format = resolve_format(path, file_format)
    if resolved_format == "excel":
        write_workbooks(frame, path, mode, **options)
    else:
        frame.write.save(
            path,
            resolved_format,
            mode,
            **(
                _TIMESTAMP_FORMAT_OPTIONS
                | _WRITE_OPTIONS.get(resolved_format, {})
                | options
            ),
        )


def csv_compression_options(spark: SparkSession, n_values: int) -> dict[str, str]:
    """Return CSV writer options for ``n_values`` (rows times columns): fast gzip if large, else no compression."""
    is_large = n_values > int(spark.conf.get(PLAIN_CSV_SETTING, str(PLAIN_CSV_VALUES)))
    return {"compression": "gzip", "zlib.compress.level": "THREE"} if is_large else {}


def publish(frame: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the job output ``name`` to ``folder``, overwriting any previous output, and read it back."""
    write_table(frame, f"{folder}/{name}", "overwrite")
    return read_table(frame.sparkSession, f"{folder}/{name}", frame.schema)


def publish_with_header(
    frame: DataFrame,
    folder: str,
    name: str,
    header: Sequence[str],
    schema: StructType,
    **options,
) -> DataFrame:
    """Like ``publish``, but write CSV with a free-text ``header`` and read it back using ``schema``."""
    spark = frame.sparkSession
    path = f"{folder}/{name}"
    # Column names that differ only in case can be written in case-sensitive mode, but this session can't read them.
    has_name_collision = len({label.casefold() for label in header}) < len(header)
    with session_settings(
        spark, {"spark.sql.caseSensitive": "true"} if has_name_collision else {}
    ):
        write_table(frame.toDF(*header), path, "overwrite", **options)
    column_names = schema.names if has_name_collision else header
    read_schema = StructType(
        [
            StructField(label, field.dataType)
            for label, field in zip(column_names, schema)
        ]
    )
    return read_table(spark, path, read_schema, lineSep="\n").toDF(*schema.names)


def select_csv_compatible_columns(frame: DataFrame) -> DataFrame:
    """Select the columns that CSV supports, dropping complex and binary types."""
    supported_fields = [
        f
        for f in frame.schema
        if isinstance(f.dataType, AtomicType) and f.dataType != BinaryType()
    ]
    return frame.selectExpr(*(quote(field.name) for field in supported_fields))
