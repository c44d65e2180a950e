"""Finite-difference slopes of unevenly spaced curves, which may have as many points as the table has rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scorevane.functions.sql import exprs
from scorevane.operators.ordering import with_lag_and_lead
from scorevane.operators.ranks import MEDIAN_EXPR, rank_distinct_values


def with_slope(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add the ``slope`` at each point (``x``, ``y``) of a group's curve. ``x`` must be unique within a group.

    Interior points weight each adjacent segment's slope by the other segment's width, which is exact
    for a parabola. Endpoints use a one-sided difference, and a single-point curve gets a null slope.
    """
    segments_df = with_lag_and_lead(
        points_df, group_cols, ["x"], "struct(x, y)"
    ).selectExpr(
        *points_df.columns,
        "x - previous.x AS back",
        "next.x - x AS ahead",
        "(y - previous.y) / (x - previous.x) AS back_slope",
        "(next.y - y) / (next.x - x) AS ahead_slope",
    )
    central_diff_expr = "(back * ahead_slope + ahead * back_slope) / (back + ahead)"
    return segments_df.selectExpr(
        *points_df.columns,
        f"coalesce({central_diff_expr}, back_slope, ahead_slope) AS slope",
    )


def compute_elasticity(points_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute ``n_points``, ``avg_abs_elasticity`` and exact ``median_elasticity`` per curve with non-null slopes."""
    slopes_df = (
        with_slope(points_df, group_cols)
        .filter("slope IS NOT NULL")
        .selectExpr(*group_cols, "slope AS value")
    )
    by_curve = rank_distinct_values(slopes_df, group_cols).groupBy(*group_cols)
    return by_curve.agg(
        *exprs(
            "sum(n) AS n_points",
            "sum(n * abs(value)) / sum(n) AS avg_abs_elasticity",
            f"{MEDIAN_EXPR} AS median_elasticity",
        )
    )
