"""Pearson and Spearman correlation of many features at once."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import exprs, quote
from scorevane.operators.columns import melt
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.matrices import sum_over_rows
from scorevane.operators.ranks import MEDIAN_EXPR, rank_distinct_values
from scorevane.workspace import checkpoint

NUM_QUANTILES = 1024
SKETCH_SIZE = 4096
MAX_BROADCAST_RANKS = 500_000


def _correlation_expr(xy: str, xx: str, yy: str) -> str:
    """Build a SQL correlation from the terms of its three centered sums of products; null if a variable is constant."""
    ratio = f"try_divide(sum({xy}), sqrt(sum({xx}) * sum({yy})))"
    return f"IF(abs({ratio}) > 1, sign({ratio}), {ratio})"


def pair_counts(
    df: DataFrame, features: Sequence[str], target: str, *group_cols: str
) -> DataFrame:
    """Count the rows (``n``) per feature, value ``x`` and target value ``y``, and checkpoint the result.

    The target must have no missing values.
    """
    long_df = melt(
        df, features, *group_cols, f"double({quote(target)}) AS y"
    ).withColumnRenamed("value", "x")
    return checkpoint(
        long_df.groupBy(*group_cols, "feature_no", "x", "y").agg(
            F.expr("count(*) AS n")
        )
    )


def spearman(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Aggregate pair counts (``x``, ``y``, ``n``) into ``n``, ``x_varies``, ``x_median`` and ``spearman`` per group.

    ``spearman`` is null if either variable is constant. A feature's missing values also change the target's
    ranks, so both variables are ranked within each group. The ranks of ``y`` are summed per value of ``x``
    before ``x`` is ranked, which avoids a second join. ``pairs_df`` is read twice.
    """
    y_ranks_df = rank_distinct_values(
        pairs_df.withColumnRenamed("y", "value"), group_cols, "n"
    )
    y_ranks_df = broadcast_if_small(
        y_ranks_df.selectExpr(*group_cols, "value AS y", "rank AS y_rank")
    )
    joined_df = pairs_df.join(y_ranks_df, [*group_cols, "y"]).withColumnRenamed(
        "x", "value"
    )
    ranked_df = rank_distinct_values(
        joined_df,
        group_cols,
        "n",
        "sum(n * y_rank) AS y_sum",
        "sum(n * y_rank * y_rank) AS y_squares",
    )
    return ranked_df.groupBy(*group_cols).agg(
        *exprs(
            "sum(n) AS n",
            "count(*) > 1 AS x_varies",
            f"{MEDIAN_EXPR} AS x_median",
            f"{_correlation_expr('rank * y_sum', 'n * rank * rank', 'y_squares')} AS spearman",
        )
    )


def pearson(
    pairs_df: DataFrame, group_cols: Sequence[str], *aggregates: str
) -> DataFrame:
    """Compute ``pearson`` (null if either variable is constant) and ``aggregates`` per group of pair counts."""
    means_df = pairs_df.groupBy(*group_cols).agg(
        *exprs("sum(n * x) / sum(n) AS x_mean", "sum(n * y) / sum(n) AS y_mean")
    )
    centered_df = pairs_df.join(broadcast_if_small(means_df), list(group_cols))
    centered_df = centered_df.selectExpr("*", "x - x_mean AS dx", "y - y_mean AS dy")
    coefficient_expr = _correlation_expr("n * dx * dy", "n * dx * dx", "n * dy * dy")
    pearson_expr = (
        f"IF(min(x) < max(x) AND min(y) < max(y), {coefficient_expr}, NULL) AS pearson"
    )
    return centered_df.groupBy(*group_cols).agg(*exprs(pearson_expr, *aggregates))


def pearson_with_target(
    df: DataFrame, features: Sequence[str], target: str, weight_col: str | None = None
) -> DataFrame:
    """Compute ``n`` and ``pearson`` per ``feature_no``, over the rows where that feature is not missing.

    Spark updates its moments around running means, so a large offset causes no loss of precision. Features are
    omitted if either variable is constant. If given, ``weight_col`` names a column of frequency weights.
    """
    if weight_col:
        pairs_df = melt(
            df, features, f"double({quote(target)}) AS y", f"{quote(weight_col)} AS n"
        )
        correlations_df = pearson(
            pairs_df.withColumnRenamed("value", "x"), ["feature_no"], "sum(n) AS n"
        )
        return correlations_df.where("pearson IS NOT NULL").select(
            "feature_no", "n", "pearson"
        )
    moments = melt(df, features, f"double({quote(target)}) AS y").groupBy("feature_no")
    moments = moments.agg(
        *exprs(
            "count(*) AS n",
            "try_divide(covar_pop(value, y), stddev_pop(value) * stddev_pop(y)) AS pearson",
            "min(value) < max(value) AND min(y) < max(y) AS defined",
        )
    )
    return moments.where("defined").drop("defined")


def indicator_pearson(df: DataFrame, column: str, target: str) -> DataFrame:
    """Compute ``n`` and ``pearson`` for the 0/1 indicator of each non-null ``level`` of a column.

    The correlation is derived from each level's count and target mean, so the indicators are never materialized.
    """
    levels_df = df.selectExpr(
        f"{quote(column)} AS level", f"double({quote(target)}) AS y"
    )
    global_stats_df = levels_df.selectExpr(
        "struct(count(*) AS n, avg(y) AS mean, stddev_pop(y) AS sd, min(y) < max(y) AS varies)"
    )
    level_stats_df = (
        levels_df.where("level IS NOT NULL")
        .groupBy("level")
        .agg(*exprs("count(*) AS ones", "avg(y) AS mean"))
    )
    valid_df = level_stats_df.withColumn("whole", global_stats_df.scalar()).where(
        "whole.varies AND ones < whole.n"
    )
    return valid_df.selectExpr(
        "level",
        "whole.n AS n",
        "(mean - whole.mean) / whole.sd * sqrt(ones / (whole.n - ones)) AS pearson",
    )


def approx_spearman(
    df: DataFrame, features: Sequence[str], target: str
) -> dict[str, tuple[int, float]]:
    """Return the row count and approximate Spearman correlation of each non-constant feature.

    The first scan sketches the quantiles of each feature and of the target on that feature's rows. The second
    correlates the rows' quantile bucket indices, which approximate their ranks to about 0.1%.
    No raw values are shuffled, regardless of cardinality.
    """
    probabilities_expr = f"array({', '.join(f'{(step + 0.5) / NUM_QUANTILES}D' for step in range(NUM_QUANTILES))})"
    sketches = melt(df, features, f"double({quote(target)}) AS y").groupBy("feature_no")
    sketches = sketches.agg(
        *exprs(
            "min(value) < max(value) AS varies",
            f"array(kll_sketch_agg_double(value, {SKETCH_SIZE}), kll_sketch_agg_double(y, {SKETCH_SIZE})) AS both",
        )
    )
    quantiles_expr = f"transform(both, sketch -> kll_sketch_get_quantile_double(sketch, {probabilities_expr}))"
    quantile_rows = sorted(
        sketches.where("varies").selectExpr("feature_no", quantiles_expr).collect()
    )
    names = [features[feature_no] for feature_no, _ in quantile_rows]
    edges = np.array([quantiles for _, quantiles in quantile_rows])
    # Add a second edge just above each quantile so that tied values get their average rank.
    edges = np.sort(np.concatenate([edges, np.nextafter(edges, np.inf)], axis=-1))

    def compute_rank_moments(batch: np.ndarray) -> np.ndarray:
        result = np.zeros((len(edges), 3, 3))
        for index, xy_edges in enumerate(edges):
            is_present = ~np.isnan(batch[:, index])
            edges_and_values = zip(
                xy_edges, (batch[is_present, index], batch[is_present, -1])
            )
            ranks = [
                np.searchsorted(bin_edges, values, "right") - NUM_QUANTILES
                for bin_edges, values in edges_and_values
            ]
            terms = np.array([np.ones(is_present.sum()), *ranks])
            result[index] = terms @ terms.T
        return result

    numeric_df = df.selectExpr(*(f"double({quote(name)})" for name in (*names, target)))
    estimates = {}
    for name, sums in zip(
        names, sum_over_rows(numeric_df, compute_rank_moments, (len(names), 3, 3))
    ):
        (xx, xy), (_, yy) = (
            sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) / sums[0, 0]
        )
        estimates[name] = int(sums[0, 0]), (
            float(np.clip(xy / np.sqrt(xx * yy), -1, 1)) if xx * yy > 0 else 0.0
        )
    return estimates


def rank_correlation_matrix(
    df: DataFrame,
    features: Sequence[str],
    key: str,
    max_broadcast_ranks: int = MAX_BROADCAST_RANKS,
) -> np.ndarray:
    """Compute the exact Spearman matrix of features with no missing values. ``key`` must uniquely identify rows.

    The lowest-cardinality features, up to ``max_broadcast_ranks`` distinct values in total, get their ranks
    from a broadcast lookup table. The rest get theirs through a join.
    """
    ranks_df = checkpoint(
        rank_distinct_values(melt(df, features), ["feature_no"]).select(
            "feature_no", "value", "rank"
        )
    )
    cardinalities = sorted(
        ranks_df.groupBy("feature_no").count().collect(), key=lambda row: row[1]
    )
    n_broadcast = np.searchsorted(
        np.cumsum([count for _, count in cardinalities]), max_broadcast_ranks, "right"
    )
    joined_features = sorted(
        feature_no for feature_no, _ in cardinalities[n_broadcast:]
    )
    is_joined = F.col("feature_no").isin(joined_features)

    features_df = df.selectExpr(
        f"{quote(key)} AS key",
        *(f"double({quote(name)}) AS f{i}" for i, name in enumerate(features)),
    )
    if joined_features:
        long_df = (
            melt(df, features, f"{quote(key)} AS key")
            .where(is_joined)
            .join(ranks_df, ["feature_no", "value"])
        )
        wide_df = (
            long_df.groupBy("key")
            .pivot("feature_no", joined_features)
            .max("rank")
            .toDF("key", *(f"f{i}" for i in joined_features))
        )
        features_df = (
            features_df.drop(*wide_df.columns[1:])
            .join(wide_df, "key")
            .select(*features_df.columns)
        )

    ranks_pdf = ranks_df.where(~is_joined).toArrow().sort_by("value").to_pandas()
    lookups = {
        feature_no: (group["value"].to_numpy(), group["rank"].to_numpy())
        for feature_no, group in ranks_pdf.groupby("feature_no")
    }
    broadcast_lookups = df.sparkSession.sparkContext.broadcast(lookups)

    def compute_cross_products(batch: np.ndarray) -> np.ndarray:
        for feature_no, (values, value_ranks) in broadcast_lookups.value.items():
            batch[:, feature_no] = value_ranks[
                np.searchsorted(values, batch[:, feature_no])
            ]
        return batch.T @ batch

    products = sum_over_rows(
        features_df.drop("key"), compute_cross_products, (len(features), len(features))
    )
    broadcast_lookups.unpersist()
    return np.clip(
        products / np.sqrt(np.outer(products.diagonal(), products.diagonal())), -1, 1
    )
