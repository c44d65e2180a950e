"""Partitioning helpers: repartition scans with too few partitions and broadcast join inputs by measured size."""

import math
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorevane.functions.sql import quote
from scorevane.workspace import checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.scorevane.broadcastBytes"
BROADCAST_LIMIT = 64 * 1024 * 1024


def repartition_if_underparallelized(
    df: DataFrame, *keys: str, below: float = 0.7
) -> DataFrame:
    """Repartition a scan to one partition per core if it has fewer partitions than ``below`` times the core count.

    Useful before an expensive step such as parsing. A large input already has enough partitions and isn't
    shuffled. Rows are distributed round-robin or, more cheaply, by hashing ``keys`` that are unique per row.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores, *map(quote, keys))
        if df.rdd.getNumPartitions() < below * cores
        else df
    )


def repartition_for_melt(df: DataFrame, key: str) -> DataFrame:
    """Repartition a wide table using a lower threshold, since shuffling it costs nearly as much as melting it."""
    return repartition_if_underparallelized(df, key, below=0.3)


def repartition_by_row_count(
    df: DataFrame, key: str, n_rows: int, rows_per_partition: int
) -> DataFrame:
    """Hash-partition ``n_rows`` rows by their unique ``key`` into partitions of up to about ``rows_per_partition``.

    The partition count is a multiple of the core count. Useful before a step that multiplies the rows, for
    which partitions sized by input bytes are too large and uneven.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        cores * max(math.ceil(n_rows / rows_per_partition / cores), 1), quote(key)
    )


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Checkpoint the lookup side of a join and add a broadcast hint if its measured size is within the limit.

    Broadcasting avoids shuffling the large side, including its skewed keys. Spark's own size estimate is
    unreliable for a small table derived from a large one. Over the limit, a sort-merge join is used and
    adaptive query execution splits the skewed partitions.
    """
    size_exprs = [
        _byte_size_expr(quote(name), dtype) for name, dtype in lookup_df.dtypes
    ]
    lookup_df, metrics = checkpoint_with_metrics(
        lookup_df, f"coalesce(sum(16L + {' + '.join(size_exprs)}), 0) AS bytes"
    )
    max_bytes = int(
        lookup_df.sparkSession.conf.get(BROADCAST_LIMIT_SETTING, str(BROADCAST_LIMIT))
    )
    return (
        F.broadcast(lookup_df)
        if metrics["bytes"] <= max_bytes
        else lookup_df.hint("merge")
    )


def _byte_size_expr(column: str, dtype: str) -> str:
    if dtype.startswith(("array", "map", "struct")):
        return f"8 + coalesce(octet_length(to_json({column})), 0)"
    return (
        f"8 + coalesce(octet_length({column}), 0)"
        if dtype in ("string", "binary")
        else "8"
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side rows, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)


def create_names_df(
    spark: SparkSession, names: Iterable[str], column: str
) -> DataFrame:
    """Create a single-column DataFrame of names, for results that need a row per name even when it has no data."""
    return create_small_df(spark, zip(names), f"{column} STRING")
