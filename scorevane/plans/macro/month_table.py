"""Merge all versions of all feeds into one row per month with the current values."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.dates import truncate_to_month
from scorevane.functions.sql import exprs, literal, quote
from scorevane.operators.layout import create_small_df
from scorevane.plans.macro.currency import CURRENCIES, currency_months, mean_column
from scorevane.plans.macro.documents import FETCH_ORDER, read_documents
from scorevane.plans.macro.money_supply import money_supply
from scorevane.plans.macro.pages import PAGE_FEEDS, extract_page_series
from scorevane.plans.macro.stock_index import extract_index_closes
from scorevane.session import run_concurrently
from scorevane.sources.formats import publish
from scorevane.workspace import checkpoint, resolve_output_folder

FEED_ORDER = (
    "overnight_rate",
    "interbank_rate",
    "index_history",
    "money_supply",
    "reserves",
    "trade",
    "unemployment",
    "income",
    "production",
    "pmi",
    "fx_daily",
)


def series_by_feed(currencies: Sequence[str] = CURRENCIES) -> dict[str, list[str]]:
    """Map each feed to the month table columns it populates, in table order."""
    series = {name: list(feed.series) for name, feed in PAGE_FEEDS.items()} | {
        "index_history": ["imoex_month_close"],
        "money_supply": ["m2"],
        "fx_daily": [mean_column(currency) for currency in currencies],
    }
    return {feed: series[feed] for feed in FEED_ORDER}


def _get_latest_values(versions: DataFrame, order_by: str = FETCH_ORDER) -> DataFrame:
    """Return the last value per series and month by ``order_by``; months a newer document omits keep their value."""
    return versions.groupBy("series", "month").agg(
        *exprs(f"max_by(value, struct({order_by})) AS value")
    )


def get_current_values(
    documents: DataFrame,
    currencies: Sequence[str] = CURRENCIES,
    merged_cells: bool = False,
) -> DataFrame:
    """Return the current ``value`` per ``series`` and ``month``. A missing or unparseable feed yields no rows."""

    def get_monthly_closes() -> DataFrame:
        series_exprs = (
            "'imoex_month_close' AS series",
            f"{truncate_to_month('trade_date')} AS month",
            "close AS value",
        )
        return _get_latest_values(
            extract_index_closes(documents).selectExpr("*", *series_exprs),
            f"trade_date, {FETCH_ORDER}, position",
        )

    def get_monthly_rates() -> DataFrame:
        map_entries = ", ".join(
            f"{literal(name)}, {quote(name)}" for name in map(mean_column, currencies)
        )
        unpivot_expr = f"explode(CAST(map({map_entries}) AS MAP<STRING, DOUBLE>)) AS (series, value)"
        return (
            currency_months(documents, currencies)
            .selectExpr("month", unpivot_expr)
            .filter("value IS NOT NULL")
        )

    feed_dfs = run_concurrently(
        documents.sparkSession,
        lambda: checkpoint(get_monthly_closes()),
        lambda: checkpoint(
            _get_latest_values(
                extract_page_series(documents, merged_cells=merged_cells)
            )
        ),
        lambda: checkpoint(
            _get_latest_values(
                money_supply(documents).selectExpr("*", "'m2' AS series", "m2 AS value")
            )
        ),
        lambda: checkpoint(get_monthly_rates()),
    )
    return reduce(DataFrame.unionByName, feed_dfs)


def build_month_table(
    documents: DataFrame,
    currencies: Sequence[str] = CURRENCIES,
    merged_cells: bool = False,
) -> DataFrame:
    """Pivot the result of ``get_current_values`` to one row per month and one column per series."""
    series_names = [
        name for series in series_by_feed(currencies).values() for name in series
    ]
    pivot_exprs = (
        f"max(IF(series = {literal(name)}, value, NULL)) AS {quote(name)}"
        for name in series_names
    )
    return (
        get_current_values(documents, currencies, merged_cells)
        .groupBy("month")
        .agg(*exprs(*pivot_exprs))
    )


def macro_month_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    currencies: Sequence[str] = CURRENCIES,
    merged_cells: bool = False,
) -> DataFrame:
    """Merge the eleven feeds and store them as ``macro_months.parquet``, which later runs can reuse.

    With ``merged_cells``, HTML tables that have spans are laid out before their columns are chosen.
    """
    table = build_month_table(read_documents(spark, data_dir), currencies, merged_cells)
    return publish(
        table,
        resolve_output_folder(spark, out_dir, "macro-months"),
        "macro_months.parquet",
    )


def macro_series_coverage(
    spark: SparkSession, data_dir: str, currencies: Sequence[str] = CURRENCIES
) -> DataFrame:
    """Return each series with its feed, its month range and the number of missing months in that range."""
    coverage = get_current_values(read_documents(spark, data_dir), currencies).groupBy(
        "series"
    )
    coverage = coverage.agg(
        *exprs(
            "min(month) AS first_month",
            "max(month) AS last_month",
            "int(count(*)) AS n_months",
            "int(months_between(max(month), min(month)) + 1 - count(*)) AS n_gaps",
        )
    )
    expected_series = [
        (name, feed)
        for feed, series in series_by_feed(currencies).items()
        for name in series
    ]
    return (
        create_small_df(spark, expected_series, "series STRING, feed STRING")
        .join(coverage, "series", "left")
        .fillna(0)
    )
