"""Exact ranks and medians, computed from distinct-value counts so that ties collapse to a single row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs
from scorevane.operators.columns import melt
from scorevane.operators.ordering import with_running_total

# Median aggregate over the output of ``rank_distinct_values``. For an even count, averages the two middle values.
MEDIAN_EXPR = "avg(IF(2 * before <= total AND 2 * (before + n) >= total, value, NULL))"


def rank_distinct_values(
    df: DataFrame, group_cols: Sequence[str], weight: str = "1", *aggregates: str
) -> DataFrame:
    """Return count ``n``, ``before``, ``total``, ``rank`` and ``aggregates`` per group and distinct ``value``.

    Ties get their average rank. Ranks are centred on zero, as required for computing correlations.
    """
    counts_df = df.groupBy(*group_cols, "value").agg(
        *exprs(f"sum({weight}) AS n", *aggregates)
    )
    return with_running_total(counts_df, group_cols, ["value"], "n").selectExpr(
        "*", "before + (n - total) / 2 AS rank"
    )


def column_medians(df: DataFrame, features: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each feature, ignoring null and NaN, or None if it has no values."""
    ranked_df = rank_distinct_values(melt(df, features), ["feature_no"])
    medians = dict(ranked_df.groupBy("feature_no").agg(F.expr(MEDIAN_EXPR)).collect())
    return {name: medians.get(i) for i, name in enumerate(features)}
