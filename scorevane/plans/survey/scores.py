"""Satisfaction score statistics: means, trends and the baseline for model evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import VALID_MONTH
from scorevane.functions.sql import exprs, is_present, nan_to_null
from scorevane.operators.columns import replace_nan_with_null
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.metrics import regression_metrics
from scorevane.operators.ordering import head
from scorevane.sources.inputs import read_input

REGION_MONTH_KEY = ["state", "year", "month"]
HAS_SCORE = is_present("nps")


def monthly_scores(responses: DataFrame) -> DataFrame:
    """Aggregate ``responses``, ``scored`` and ``mean_nps`` per region and month. Also supports streaming input."""
    score = nan_to_null("nps")
    grouped = responses.filter(f"{VALID_MONTH} AND state IS NOT NULL").groupBy(
        *REGION_MONTH_KEY
    )
    return grouped.agg(
        *exprs(
            "count(*) AS responses",
            f"count({score}) AS scored",
            f"avg({score}) AS mean_nps",
        )
    )


def nps_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean satisfaction score per region and month."""
    return monthly_scores(read_input(spark, data_dir, "survey"))


def nps_region_trend(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Fit a linear trend to each region's monthly mean scores in ``year``, with January at x = 0."""
    monthly_means = monthly_scores(
        read_input(spark, data_dir, "survey").filter(f"year = {year} AND {HAS_SCORE}")
    )
    return monthly_means.groupBy("state").agg(
        *exprs(
            "int(count(*)) AS n_months",
            "sum(responses) AS responses",
            "regr_slope(mean_nps, month - 1) AS slope",
            "regr_intercept(mean_nps, month - 1) AS intercept",
        )
    )


def baseline_metrics(
    spark: SparkSession, data_dir: str, test_year: int = 2024, test_month: int = 11
) -> DataFrame:
    """Compute metrics per split for a baseline that predicts each region's mean training score.

    The test split starts at the given month. Regions without training rows fall back to the global training mean.
    """
    split_expr = f"IF(year * 12 + month < {test_year * 12 + test_month}, 'train', 'test') AS split"
    scored = read_input(spark, data_dir, "survey").filter(
        f"{VALID_MONTH} AND {HAS_SCORE}"
    )
    # Wrap the join key in a struct to make the join null-safe.
    rows = scored.selectExpr("struct(state) AS region", "nps", split_expr)
    train_stats = (
        rows.filter("split = 'train'")
        .groupBy("region")
        .agg(*exprs("sum(nps) AS points", "count(*) AS n"))
    )
    train_stats = broadcast_if_small(train_stats)
    global_mean = train_stats.selectExpr("sum(points) / sum(n)").scalar()
    predictions = rows.join(train_stats, "region", "left").withColumn(
        "prediction", F.coalesce(F.expr("points / n"), global_mean)
    )
    return regression_metrics(predictions, "split").filter("mse IS NOT NULL")


def survey_head(spark: SparkSession, data_dir: str, rows: int = 50_000) -> DataFrame:
    """Return the first ``rows`` responses in export order, for quick experiments."""
    return replace_nan_with_null(
        head(read_input(spark, data_dir, "survey"), "row_id", rows)
    )
