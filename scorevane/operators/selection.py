"""Deduplication and top-N selection per key. Rows are reduced map-side, so hot keys don't skew the shuffle."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, quote


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *aggregates: str
) -> DataFrame:
    """Return the row with the smallest ``order_by`` (comma-separated expressions) per key, plus ``aggregates``."""
    return _one_per_key("min_by", df, keys, order_by, aggregates)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: str, *aggregates: str
) -> DataFrame:
    """Return the row with the largest ``order_by`` per key, plus ``aggregates``."""
    return _one_per_key("max_by", df, keys, order_by, aggregates)


def _one_per_key(
    agg_name: str,
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Sequence[str],
) -> DataFrame:
    non_key_cols = ", ".join(quote(name) for name in df.columns if name not in keys)
    aggregated_df = df.groupBy(*keys).agg(
        *exprs(
            f"{agg_name}(struct({non_key_cols}), struct({order_by})) AS _row",
            *aggregates,
        )
    )
    return aggregated_df.selectExpr(
        *("_row.*" if name == "_row" else quote(name) for name in aggregated_df.columns)
    )


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group with their 1-based ``rank``.

    Spark pushes a small constant limit below the shuffle. A larger limit is first applied to salted
    hash buckets within each group.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        return top_per_group_by_quota(df, group_cols, order_by, str(limit))
    return _filter_by_rank(df, group_cols, order_by, str(limit))


def top_per_group_by_quota(
    df: DataFrame, group_cols: Sequence[str], order_by: str, quota_expr: str
) -> DataFrame:
    """Like ``top_per_group``, but the limit is a SQL expression that must be constant within each group."""
    num_buckets = df.sparkSession.sparkContext.defaultParallelism
    prefiltered_df = _filter_by_rank(
        df, [*group_cols, f"pmod(xxhash64(*), {num_buckets})"], order_by, quota_expr
    )
    return _filter_by_rank(prefiltered_df, group_cols, order_by, quota_expr)


def _filter_by_rank(
    df: DataFrame, group_cols: Sequence[str], order_by: str, limit_expr: str
) -> DataFrame:
    rank = F.expr(
        f"row_number() OVER (PARTITION BY {', '.join(group_cols)} ORDER BY {order_by})"
    )
    return df.withColumn("rank", rank).filter(f"rank <= {limit_expr}")


def deduplicate_within_batches(
    df: DataFrame, key: str, greatest: str | None = None
) -> DataFrame:
    """Deduplicate by ``key`` within each Arrow batch, without a shuffle.

    Streaming ``dropDuplicates`` has no map-side step and would send every duplicate of a hot key to one task.
    Keeps the first row per key or, if ``greatest`` names a column, a row with its maximum value.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.sort_by([(greatest, "descending")]) if greatest else batch
            yield rows.take(pc.index_in(rows[key].unique(), rows[key]))

    return df.mapInArrow(deduplicate, df.schema)
