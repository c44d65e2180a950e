"""Compute weather for the surveyed regions and join it to survey responses."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import MONTH_START, VALID_MONTH
from scorevane.functions.sql import exprs, is_in, literal, nan_to_null
from scorevane.operators.layout import (
    broadcast_if_small,
    repartition_by_row_count,
    repartition_if_underparallelized,
)
from scorevane.plans.survey.scores import REGION_MONTH_KEY, HAS_SCORE
from scorevane.plans.weather.codes import (
    CODE_DESCRIPTIONS,
    DISRUPTIVE_CODES,
    RAIN_CODES,
    STORM_CODES,
)
from scorevane.plans.weather.days import (
    MEASURES,
    LOCATION_COLUMNS,
    get_latest_daily_weather,
    parse_responses,
)
from scorevane.plans.weather.windows import WEATHER_FEATURES, two_month_windows
from scorevane.sources.formats import publish
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import quarantine_invalid

log = logging.getLogger(__name__)

# Target number of survey responses per task when exploding to daily rows.
EXPANDED_PER_TASK = 500_000

WEATHER_CATEGORY_EXPR = f"""CASE
    WHEN weathercode IS NULL THEN 'unknown'
    WHEN {is_in('weathercode', STORM_CODES)} THEN 'storm'
    WHEN {is_in('weathercode', DISRUPTIVE_CODES)} THEN 'disruptive'
    ELSE 'calm'
END"""


def read_region_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table of coordinates for each known ``state``."""
    return broadcast_if_small(
        read_input(spark, data_dir, "territories").selectExpr(
            "state", *LOCATION_COLUMNS
        )
    )


def get_region_daily_weather(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the latest weather per ``state`` and ``day``. Other locations are filtered out before parsing."""
    matched = repartition_if_underparallelized(responses).join(
        locations, list(LOCATION_COLUMNS)
    )
    return get_latest_daily_weather(
        quarantine_invalid(parse_responses(matched)), ["state"]
    )


def aggregate_weather_by_month(responses: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute ``n_days`` and the weather features per ``state``, ``year`` and ``month``."""
    windows = two_month_windows(
        get_region_daily_weather(responses, locations), ["state"]
    )
    return windows.selectExpr(
        "state",
        "year(month) AS year",
        "month(month) AS month",
        "n_days",
        *WEATHER_FEATURES,
    )


def read_weather_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly weather features for all known regions from the input tables."""
    responses = read_input(spark, data_dir, "weather_responses")
    return aggregate_weather_by_month(
        responses, read_region_locations(spark, data_dir)
    ).drop("n_days")


def get_surveyed_region_months(survey: DataFrame, locations: DataFrame) -> DataFrame:
    """Return the survey's known regions and valid months, with coordinates and a ``responses`` count."""
    region_months = (
        survey.filter(VALID_MONTH)
        .groupBy(*REGION_MONTH_KEY)
        .agg(F.expr("count(*) AS responses"))
    )
    return region_months.join(locations, "state")


def survey_weather_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the two-month weather features for each survey response's region and month."""
    weather = broadcast_if_small(read_weather_by_month(spark, data_dir))
    joined = read_input(spark, data_dir, "survey").join(
        weather, REGION_MONTH_KEY, "left"
    )
    return joined.selectExpr("row_id", *WEATHER_FEATURES)


def survey_daily_weather_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Explode each survey response to one row per day of its month, with its region's weather on that day.

    The result has about 30 times as many rows as the survey, so it is written only if ``out_dir`` is given.
    """
    daily_weather = get_region_daily_weather(
        read_input(spark, data_dir, "weather_responses"),
        read_region_locations(spark, data_dir),
    )
    weather_by_month = daily_weather.groupBy(
        *exprs("state", "year(day) AS year", "month(day) AS month")
    )
    weather_by_month = broadcast_if_small(
        weather_by_month.agg(
            F.sort_array(F.collect_list(F.struct("day", *MEASURES))).alias("days")
        )
    )
    survey = read_input(spark, data_dir, "survey").select(
        "row_id", *REGION_MONTH_KEY, "nps"
    )
    unmatched_count = survey.join(
        weather_by_month.select(*REGION_MONTH_KEY), REGION_MONTH_KEY, "left_anti"
    ).count()
    log.info(
        "%d responses could not be expanded: a bad month, an unknown region or no weather",
        unmatched_count,
    )
    # Sorting by the join key makes rows with the same weather adjacent, which speeds up lookups and encoding.
    repartitioned = repartition_by_row_count(
        survey.filter(VALID_MONTH),
        "row_id",
        survey.count() - unmatched_count,
        EXPANDED_PER_TASK,
    )
    exploded = (
        repartitioned.sortWithinPartitions(*REGION_MONTH_KEY)
        .join(weather_by_month, REGION_MONTH_KEY)
        .selectExpr("*", "inline(days)")
    )
    exploded = exploded.selectExpr(
        "row_id", "day", *REGION_MONTH_KEY, f"{nan_to_null('nps')} AS nps", *MEASURES
    )
    return publish(exploded, out_dir, "daily_weather.parquet") if out_dir else exploded


def weather_fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weather requests still needed to cover the two-month window of every surveyed region-month."""
    locations = read_region_locations(spark, data_dir)
    coverage = aggregate_weather_by_month(
        read_input(spark, data_dir, "weather_responses"), locations
    )
    required_windows = get_surveyed_region_months(
        read_input(spark, data_dir, "survey"), locations
    ).selectExpr(
        "*",
        f"add_months({MONTH_START}, -1) AS start_date",
        f"last_day({MONTH_START}) AS end_date",
    )
    missing_days_expr = (
        "datediff(end_date, start_date) + 1 - coalesce(n_days, 0) AS missing_days"
    )
    plan = required_windows.join(coverage, REGION_MONTH_KEY, "left")
    plan = plan.selectExpr(
        *REGION_MONTH_KEY,
        *LOCATION_COLUMNS,
        "start_date",
        "end_date",
        missing_days_expr,
        "responses",
    )
    return plan.filter("missing_days > 0")


def _aggregate_daily_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum scores per known region and response start date, and join that day's ``weathercode``."""
    locations = read_region_locations(spark, data_dir)
    daily_weather = get_region_daily_weather(
        read_input(spark, data_dir, "weather_responses"), locations
    )
    scores = (
        read_input(spark, data_dir, "survey")
        .filter(HAS_SCORE)
        .groupBy("state", "start_date")
    )
    scores = scores.agg(*exprs("count(*) AS responses", "sum(nps) AS points")).join(
        locations, "state", "left_semi"
    )
    return scores.join(
        daily_weather.selectExpr("state", "day AS start_date", "weathercode"),
        ["state", "start_date"],
        "left",
    )


_DAILY_SCORE_AGGREGATES = (
    "sum(responses) AS responses",
    "int(count(start_date)) AS n_days",
    "sum(points) / sum(responses) AS mean_nps",
)


def nps_by_day_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score per region and weather category: storm, disruptive, calm or unknown."""
    return (
        _aggregate_daily_scores(spark, data_dir)
        .groupBy(*exprs("state", f"{WEATHER_CATEGORY_EXPR} AS kind"))
        .agg(*exprs(*_DAILY_SCORE_AGGREGATES))
    )


def nps_by_weather_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean score and description for each weather code; ``n_days`` counts region-days."""
    description_map = f"map_from_arrays({literal(CODE_DESCRIPTIONS.keys())}, {literal(CODE_DESCRIPTIONS.values())})"
    scores_by_code = (
        _aggregate_daily_scores(spark, data_dir)
        .filter("weathercode IS NOT NULL")
        .groupBy("weathercode")
    )
    return scores_by_code.agg(
        *exprs(
            f"try_element_at({description_map}, weathercode) AS description",
            f"{WEATHER_CATEGORY_EXPR} AS kind",
            f"{is_in('weathercode', RAIN_CODES)} AS rainy",
            *_DAILY_SCORE_AGGREGATES,
        )
    )
