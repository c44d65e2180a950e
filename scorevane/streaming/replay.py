"""Replay a stored table as a stream ordered by a timestamp column, for jobs that use a watermark."""

import itertools
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.sources import files
from scorevane.sources.inputs import SCHEMAS, input_path, read_input
from scorevane.streaming import runner

FILE_BYTES = 128 * 1024**2


def read_ordered_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    time: str,
    batch_days: int,
    inbox: str | None = None,
) -> DataFrame:
    """Stream files as they land in ``inbox`` if given, otherwise replay the named table ordered by column ``time``.

    A replayed batch spans at most ``batch_days`` and is limited to roughly ``runner.BATCH_BYTES``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if inbox:
        return reader.option("maxBytesPerTrigger", runner.BATCH_BYTES).parquet(inbox)
    if batch_days < 1:
        raise ValueError(f"A batch spans at least one day, not {batch_days}.")
    path = input_path(data_dir, name)
    max_files_path = f"{folder}/arrivals.per_batch"

    def write_splits(target: str) -> None:
        num_partitions = math.ceil(files.total_bytes(spark, path) / FILE_BYTES)
        day_ranges = _write_time_ordered_files(
            read_input(spark, data_dir, name),
            time,
            batch_days,
            max(num_partitions, 1),
            target,
        )
        files.write_text(
            spark, max_files_path, str(_max_files_per_batch(day_ranges, batch_days))
        )

    staging_dir = runner.split_table_once(spark, path, folder, write_splits)
    return reader.option(
        "maxFilesPerTrigger", files.read_text(spark, max_files_path)
    ).parquet(f"{staging_dir}/in_order")


def _write_time_ordered_files(
    table: DataFrame, time: str, days: int, num_partitions: int, target: str
) -> list[tuple[int, int]]:
    """Write time-ordered files that each span at most ``days``, and return each file's first and last day."""
    spark = table.sparkSession
    day_expr = f"unix_date(date({time}))"
    partitioned = table.repartitionByRange(
        num_partitions, time, F.xxhash64(*table.columns)
    )
    partitioned.selectExpr("*", f"floor({day_expr} / {days}) AS period").write.parquet(
        target, "overwrite", "period"
    )
    by_file = (
        spark.read.schema(table.schema)
        .parquet(target)
        .groupBy(*exprs("_metadata.file_path AS file"))
    )
    file_ranges = by_file.agg(
        *exprs(
            f"min({day_expr})",
            f"max({day_expr})",
            f"struct(min({time}), max({time})) AS times",
        )
    )
    file_ranges = file_ranges.sort("times").drop("times").collect()
    files.stage_files_in_order(
        spark, [file for file, _, _ in file_ranges], f"{target}/in_order"
    )
    return [(first_day or 0, last_day or 0) for _, first_day, last_day in file_ranges]


def _max_files_per_batch(day_ranges: list[tuple[int, int]], days: int) -> int:
    """Return the largest number of files per batch for which no batch spans more than ``days``."""
    batch_sizes = range(max(runner.BATCH_BYTES // FILE_BYTES, 1), 0, -1)
    return next(
        n
        for n in batch_sizes
        if all(
            batch[-1][1] - batch[0][0] < days
            for batch in itertools.batched(day_ranges, n)
        )
    )
