"""Persistent cache of weather features, so that each region-month is computed only once."""

from pyspark.sql import DataFrame, SparkSession

from scorevane.operators.layout import broadcast_if_small
from scorevane.plans.survey.scores import REGION_MONTH_KEY
from scorevane.plans.weather.codes import CODES_BY_DAY_TYPE
from scorevane.plans.weather.days import LOCATION_COLUMNS
from scorevane.plans.weather.regions import (
    get_surveyed_region_months,
    read_region_locations,
    aggregate_weather_by_month,
)
from scorevane.plans.weather.windows import MEANS
from scorevane.session import run_concurrently
from scorevane.sources.growing_tables import SnapshotTable
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import report
from scorevane.workspace import checkpoint, resolve_output_folder

CACHE_SCHEMA = ", ".join(
    [
        "state STRING, year INT, month INT, run_no INT",
        *(f"{name} DOUBLE" for name in MEANS),
        *(f"days_{day_type} INT" for day_type in CODES_BY_DAY_TYPE),
    ]
)


def update_cache(
    region_months: DataFrame, responses: DataFrame, folder: str
) -> SnapshotTable:
    """Add the ``region_months`` missing from the cache in ``folder``, creating the cache if needed.

    ``region_months`` comes from ``get_surveyed_region_months``. Only responses for locations with a cache miss are
    parsed. Months without weather data are reported and not cached, so the next run retries them.
    """
    spark = region_months.sparkSession
    cache = SnapshotTable(spark, f"{folder}/weather_cache", CACHE_SCHEMA)
    cached = cache.read()
    cache_misses = region_months.join(cached, REGION_MONTH_KEY, "left_anti")
    locations = broadcast_if_small(
        cache_misses.select("state", *LOCATION_COLUMNS).distinct()
    )
    joined = checkpoint(
        cache_misses.join(
            aggregate_weather_by_month(responses, locations), REGION_MONTH_KEY, "left"
        )
    )
    matched = joined.filter("n_days IS NOT NULL").selectExpr(
        "*", f"{cache.last_number() + 1} AS run_no"
    )
    unmatched = joined.filter("n_days IS NULL").select(*region_months.columns)
    updated = cached.unionByName(matched.select(*cached.columns))
    run_concurrently(
        spark,
        lambda: cache.write(updated),
        lambda: report(unmatched, folder, "unserved keys"),
    )
    return cache


def weather_cache_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    backfill_year: int = 2024,
    backfill_month: int = 7,
) -> DataFrame:
    """Backfill the weather cache with the months before the given one, then add the rest and return the cache."""
    folder = resolve_output_folder(spark, out_dir, "weather-cache")
    responses = read_input(spark, data_dir, "weather_responses")
    region_months = checkpoint(
        get_surveyed_region_months(
            read_input(spark, data_dir, "survey"),
            read_region_locations(spark, data_dir),
        )
    )
    update_cache(
        region_months.filter(
            f"year * 12 + month < {backfill_year * 12 + backfill_month}"
        ),
        responses,
        folder,
    )
    return update_cache(region_months, responses, folder).read()
