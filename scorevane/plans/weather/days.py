"""Flatten the parallel JSON arrays in weather archive responses into one row per location and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.dates import parse_iso_date
from scorevane.functions.documents import parse_json_document
from scorevane.functions.sql import nan_to_null, evaluate_once
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.operators.selection import last_per_key
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import quarantine_invalid
from scorevane.workspace import resolve_output_folder

LOCATION_COLUMNS = ("latitude", "longitude")

# Maps each daily measure to its array field in the archive response.
MEASURES = {
    "temp_max": "temperature_2m_max",
    "temp_min": "temperature_2m_min",
    "precipitation": "precipitation_sum",
    "wind_speed_max": "wind_speed_10m_max",
    "weathercode": "weathercode",
    "humidity_max": "relative_humidity_2m_max",
    "humidity_mean": "relative_humidity_2m_mean",
    "cloudcover": "cloudcover_mean",
    "solar_radiation": "shortwave_radiation_sum",
    "snowfall": "snowfall_sum",
}


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``parsed`` (each response's daily arrays) and ``problem`` (the rejection reason, or null if valid)."""
    # Parse elements as strings so that a non-numeric value becomes null without affecting the others.
    fields = ", ".join(f"{array}: ARRAY<STRING>" for array in MEASURES.values())
    daily_expr = (
        parse_json_document("body", f"daily: STRUCT<time: ARRAY<STRING>, {fields}>")
        + ".daily"
    )
    arrays = [f"parsed.{array}" for array in MEASURES.values()]
    problem_expr = f"""CASE
        WHEN http_status IS DISTINCT FROM 200 THEN 'failed_request'
        WHEN parsed.time IS NULL THEN 'unreadable_body'
        WHEN {' OR '.join(f'{array} IS NULL' for array in arrays)} THEN 'absent_array'
        WHEN {' OR '.join(f'size({array}) != size(parsed.time)' for array in arrays)} THEN 'uneven_arrays'
    END"""
    return responses.selectExpr(
        "*", f"{evaluate_once(daily_expr)} AS parsed"
    ).selectExpr("*", f"{problem_expr} AS problem")


def get_latest_daily_weather(
    parsed: DataFrame, location_columns: Sequence[str] = LOCATION_COLUMNS
) -> DataFrame:
    """Explode valid responses to one row per location and ``day``, keeping the latest response's entire row."""
    source_columns = (*location_columns, "response_id", "fetched_at")
    exploded = parsed.selectExpr(
        *source_columns, "parsed", "posexplode(parsed.time) AS (position, time)"
    )
    measure_exprs = {
        name: nan_to_null(f"try_cast(get(parsed.{array}, position) AS DOUBLE)")
        for name, array in MEASURES.items()
    }
    measure_exprs["weathercode"] = f"try_cast({measure_exprs['weathercode']} AS INT)"
    days = exploded.selectExpr(
        *source_columns,
        "position",
        f"{parse_iso_date('time')} AS day",
        *(f"{expr} AS {name}" for name, expr in measure_exprs.items()),
    )
    latest = last_per_key(
        days.filter("day IS NOT NULL"),
        [*location_columns, "day"],
        "fetched_at, response_id, position",
    )
    return latest.drop("position")


def weather_days(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the latest weather record per location and day, quarantining invalid responses with a reason."""
    parsed = parse_responses(
        repartition_if_underparallelized(
            read_input(spark, data_dir, "weather_responses")
        )
    )
    parsed = quarantine_invalid(
        parsed,
        resolve_output_folder(spark, out_dir, "weather-days"),
        "unusable responses",
    )
    return get_latest_daily_weather(parsed).drop("fetched_at")
