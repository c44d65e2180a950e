"""Streaming jobs for weather responses and currency documents, including revisions and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.dates import truncate_to_month
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.plans.macro.currency import (
    CURRENCIES,
    extract_daily_rates,
    compute_monthly_means,
    get_latest_per_day,
    parse_rate_documents,
)
from scorevane.plans.macro.documents import FETCH_ORDER
from scorevane.plans.weather.days import (
    LOCATION_COLUMNS,
    get_latest_daily_weather,
    parse_responses,
)
from scorevane.session import run_concurrently
from scorevane.sources.growing_tables import MergeOnReadTable, month_partition_expr
from scorevane.sources.quarantine import (
    materialize_parsed,
    unusable,
    quarantine_invalid,
)
from scorevane.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    start_foreach_batch,
    read_stream,
)
from scorevane.workspace import checkpoint, resolve_output_folder


def open_weather_quarantine(responses: DataFrame, folder: str) -> MergeOnReadTable:
    """Open the quarantine table, which stores a stream's invalid responses in full along with their ``problem``."""
    schema = responses.selectExpr("*", "'' AS problem").schema
    return MergeOnReadTable(
        responses.sparkSession,
        f"{folder}/unusable_responses",
        schema,
        ["response_id"],
        "fetched_at",
    )


def start_weather_days(
    responses: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Upsert each batch's daily weather into ``weather_days``.

    The table resolves each key to the latest response, so a batch needs no state and no lookup of existing rows.
    """
    spark = responses.sparkSession
    order_by = "fetched_at, response_id"
    schema = get_latest_daily_weather(parse_responses(responses)).schema
    daily_table = MergeOnReadTable(
        spark,
        f"{folder}/weather_days",
        schema,
        [*LOCATION_COLUMNS, "day"],
        order_by,
        month_partition_expr("day"),
    )
    quarantine_table = open_weather_quarantine(responses, folder)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = materialize_parsed(
            parse_responses(repartition_if_underparallelized(batch))
        )
        run_concurrently(
            spark,
            lambda: daily_table.append(
                get_latest_daily_weather(quarantine_invalid(parsed))
            ),
            lambda: quarantine_table.append(unusable(parsed)),
        )

    return StreamJob(
        [start_foreach_batch(responses, daily_table.path, process_batch, trigger)],
        daily_table.read,
    )


def start_currency_months(
    documents: DataFrame,
    folder: str,
    currencies: Sequence[str] = CURRENCIES,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Upsert the latest document per day into ``currency_days``, and recompute the affected ``currency_months``."""

    def get_latest_documents(raw_documents: DataFrame) -> DataFrame:
        latest_per_day = get_latest_per_day(
            quarantine_invalid(parse_rate_documents(raw_documents))
        )
        return latest_per_day.selectExpr(
            f"{truncate_to_month('request_date')} AS month", "*"
        )

    spark = documents.sparkSession
    schema_template = get_latest_documents(documents)
    keys = ["month", "request_date"]
    daily_table = MergeOnReadTable(
        spark,
        f"{folder}/currency_days",
        schema_template.schema,
        keys,
        FETCH_ORDER,
        "year(month)",
    )
    monthly_schema = (
        compute_monthly_means(extract_daily_rates(schema_template), currencies)
        .selectExpr("*", "0L AS batch_no")
        .schema
    )
    monthly_table = MergeOnReadTable(
        spark, f"{folder}/currency_months", monthly_schema, ["month"], "batch_no"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(
            get_latest_documents(repartition_if_underparallelized(batch, "document_id"))
        )
        daily_table.append(incoming)
        affected_days = daily_table.read(only=incoming.select("month"))
        monthly_table.append(
            compute_monthly_means(
                extract_daily_rates(affected_days), currencies
            ).selectExpr("*", f"{batch_id}L AS batch_no")
        )

    return StreamJob(
        [start_foreach_batch(documents, monthly_table.path, process_batch, trigger)],
        lambda: monthly_table.read().drop("batch_no"),
    )


def stream_weather_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the weather responses into the stored daily table, and return it."""
    folder = resolve_output_folder(spark, out_dir, "stream-weather")
    return start_weather_days(
        read_stream(spark, data_dir, "weather_responses", folder, batches), folder
    ).result()


def stream_fx_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    currencies: Sequence[str] = CURRENCIES,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the daily currency documents into monthly mean rates, and return the stored table."""
    folder = resolve_output_folder(spark, out_dir, "stream-fx")
    documents = read_stream(spark, data_dir, "macro_documents", folder, batches)
    return start_currency_months(documents, folder, currencies).result()
