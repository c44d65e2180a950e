"""Model-free screening of candidate score drivers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import MONTH_START, VALID_MONTH, truncate_to_month
from scorevane.functions.sql import exprs, is_present
from scorevane.functions.tone import fixed_point_positivity
from scorevane.operators import correlation
from scorevane.operators.columns import feature_name_expr, melt, numeric_columns
from scorevane.operators.curves import compute_elasticity
from scorevane.operators.layout import (
    broadcast_if_small,
    create_names_df,
    create_small_df,
)
from scorevane.plans.analysis.profile import NON_FEATURE_COLUMNS, read_scored_rows
from scorevane.plans.macro.documents import read_documents
from scorevane.plans.macro.month_table import get_current_values, series_by_feed
from scorevane.plans.news.articles import PUBLISHED_AT
from scorevane.session import run_concurrently
from scorevane.sources.inputs import KEY, TARGET, read_input
from scorevane.workspace import checkpoint

NEWS_SERIES = ("news_count", "news_positivity")


def order_by_abs_desc(metric: str) -> str:
    """Return sort expressions for descending absolute value, with ties broken by feature name.

    Values are rounded so that proportional features tie despite floating-point error.
    """
    return f"round(abs({metric}), 9) DESC, feature"


def pearson_top_features(
    spark: SparkSession, data_dir: str, top_n: int = 10, source: str | None = None
) -> DataFrame:
    """Return the columns and region indicators with the strongest Pearson correlation to the score.

    ``source`` is an optional input file that overrides the modelling table.
    """
    scored_df = read_scored_rows(spark, data_dir, source)
    features = numeric_columns(scored_df, (KEY, TARGET))
    numeric_corr_df = correlation.pearson_with_target(scored_df, features, TARGET)
    corr_df = numeric_corr_df.selectExpr(
        f"{feature_name_expr(features)} AS feature", "n", "pearson"
    )
    if "state" in scored_df.columns:
        region_corr_df = correlation.indicator_pearson(scored_df, "state", TARGET)
        corr_df = corr_df.union(
            region_corr_df.selectExpr("'state_' || level", "n", "pearson")
        )
    rank_expr = f"row_number() OVER (ORDER BY {order_by_abs_desc('pearson')}) AS rank"
    return corr_df.selectExpr(
        "feature", rank_expr, "n", "pearson", "abs(pearson) AS abs_pearson"
    ).filter(f"rank <= {top_n}")


def spearman_ranking_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate drivers by approximate Spearman correlation, accurate to within 0.01."""
    scored_df = read_scored_rows(spark, data_dir)
    estimates = correlation.approx_spearman(
        scored_df, numeric_columns(scored_df, NON_FEATURE_COLUMNS), TARGET
    )
    sorted_features = sorted(
        estimates, key=lambda name: (-abs(estimates[name][1]), name)
    )
    ranking = [
        (name, *estimates[name], rank) for rank, name in enumerate(sorted_features, 1)
    ]
    return create_small_df(
        spark, ranking, "feature STRING, n BIGINT, spearman_estimate DOUBLE, rank INT"
    )


def regional_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate drivers by Spearman correlation with the score within each region."""
    scored_df = read_scored_rows(spark, data_dir).filter("state IS NOT NULL")
    features = numeric_columns(scored_df, NON_FEATURE_COLUMNS)
    pairs_df = correlation.pair_counts(scored_df, features, TARGET, "state")
    corr_df = correlation.spearman(pairs_df, ["state", "feature_no"]).filter(
        "spearman IS NOT NULL"
    )
    named_df = corr_df.selectExpr(
        "state", f"{feature_name_expr(features)} AS feature", "n", "spearman"
    )
    rank_expr = f"row_number() OVER (PARTITION BY state ORDER BY {order_by_abs_desc('spearman')}) AS rank"
    return named_df.selectExpr("*", rank_expr)


def curve_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean absolute and median slope of each feature's raw response curve (mean score per value)."""
    scored_df = read_scored_rows(spark, data_dir)
    features = numeric_columns(scored_df, NON_FEATURE_COLUMNS)
    grouped = melt(scored_df, features, TARGET).groupBy(
        *exprs("feature_no", "value AS x")
    )
    slopes_df = compute_elasticity(
        grouped.agg(F.expr(f"avg({TARGET}) AS y")), ["feature_no"]
    )
    return slopes_df.selectExpr(
        f"{feature_name_expr(features)} AS feature", "* EXCEPT (feature_no)"
    )


def build_news_series(articles_df: DataFrame) -> DataFrame:
    """Return article count and mean positivity in long format, with one ``value`` per ``series`` and ``month``."""
    positivity_expr = f"{fixed_point_positivity('tone_scores')} AS points"
    tones_df = articles_df.selectExpr(
        "article_id", f"{truncate_to_month(PUBLISHED_AT)} AS month", positivity_expr
    ).distinct()
    monthly_df = tones_df.groupBy("month").agg(
        *exprs("double(count(*)) AS n", "sum(points) / count(*) / 10000 AS tone")
    )
    unpivot_expr = (
        f"stack(2, '{NEWS_SERIES[0]}', n, '{NEWS_SERIES[1]}', tone) AS (series, value)"
    )
    return monthly_df.selectExpr("month", unpivot_expr)


def compute_series_correlations(
    survey_df: DataFrame, series_df: DataFrame
) -> DataFrame:
    """Correlate survey scores with each monthly ``series``, returning ``n``, ``n_months``, ``pearson`` and ``spearman``.

    Responses are pre-aggregated by month and score, so the join runs on counts rather than individual responses.
    """
    counts_df = (
        survey_df.filter(f"{VALID_MONTH} AND {is_present('nps')}")
        .groupBy("year", "month", "nps")
        .count()
    )
    scores_df = counts_df.selectExpr(
        f"{MONTH_START} AS month", "nps AS y", "count AS n"
    )
    pairs_df = checkpoint(
        scores_df.join(
            broadcast_if_small(series_df.withColumnRenamed("value", "x")), "month"
        )
    )
    spearman_df, pearson_df = run_concurrently(
        survey_df.sparkSession,
        lambda: correlation.spearman(pairs_df, ["series"]),
        lambda: correlation.pearson(
            pairs_df, ["series"], "int(count(DISTINCT month)) AS n_months"
        ),
    )
    return spearman_df.join(pearson_df, "series").selectExpr(
        "series", "n", "n_months", "pearson", "spearman"
    )


def tone_and_macro_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the score with each macroeconomic series and with news volume and tone."""
    macro_df, news_df = run_concurrently(
        spark,
        lambda: get_current_values(read_documents(spark, data_dir)),
        lambda: checkpoint(
            build_news_series(read_input(spark, data_dir, "news_articles"))
        ),
    )
    corr_df = compute_series_correlations(
        read_input(spark, data_dir, "survey"), macro_df.unionByName(news_df)
    )
    series_names = [
        *(name for feed_series in series_by_feed().values() for name in feed_series),
        *NEWS_SERIES,
    ]
    return (
        create_names_df(spark, series_names, "series")
        .join(corr_df, "series", "left")
        .fillna(0, ["n", "n_months"])
    )
