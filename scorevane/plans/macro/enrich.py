"""Enrich dated rows, such as news articles, with their month and the macroeconomic series."""

import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import article_time, truncate_to_month, typed_date
from scorevane.functions.sql import literal, quote
from scorevane.operators.columns import columns_with_values, deduplicate_column_names
from scorevane.operators.layout import broadcast_if_small
from scorevane.plans.macro.currency import CURRENCIES
from scorevane.plans.macro.month_table import macro_month_table, series_by_feed
from scorevane.plans.survey.uploads import (
    SURVEY_HEADERS,
    SURVEY_SHEET,
    read_survey_sheets,
)
from scorevane.sources.formats import (
    select_csv_compatible_columns,
    resolve_format,
    read_table,
    write_table,
)
from scorevane.sources.inputs import read_input
from scorevane.sources.sheets import (
    cell_by_header,
    column_index_by_header,
    get_workbook_columns,
    with_workbook_values,
)
from scorevane.sources.workbooks import Sheet
from scorevane.sources.xlsx import MAX_COLUMNS
from scorevane.workspace import checkpoint, observe_metrics, resolve_output_folder

log = logging.getLogger(__name__)


def with_month(
    rows: DataFrame, date_column: str, date_parser: Callable[[str], str] = article_time
) -> DataFrame:
    """Add ``month`` from a date, timestamp or string column; null where ``date_parser`` can't parse the string."""
    if date_column not in rows.columns:
        raise ValueError(
            f"There is no date column '{date_column}'; the columns are {', '.join(rows.columns)}."
        )
    dtype = dict(rows.dtypes)[date_column]
    column = quote(date_column)
    date_expr = (
        column
        if dtype.startswith(("date", "timestamp"))
        else date_parser(f"string({column})")
    )
    return rows.withColumn("month", F.expr(truncate_to_month(date_expr)))


def sheet_month_expr(date_column: str, day_first: bool) -> str:
    """Return SQL for a sheet row's month, from the date cell or date string in the leftmost ``date_column``."""
    cell = cell_by_header(date_column)
    return truncate_to_month(
        f"coalesce(date({cell}.cell_time), {typed_date(f'{cell}.cell_text', day_first)})"
    )


def require_date_column(rows: DataFrame, date_column: str, sheet: str) -> None:
    """Raise if no sheet has the date column, which suggests a misconfigured option rather than one bad upload."""
    if rows.filter(f"{column_index_by_header(date_column)} IS NOT NULL").isEmpty():
        raise ValueError(
            f"No file has rows under a date column '{date_column}' in a sheet '{sheet}'."
        )


def pivot_sheet_columns(
    rows: DataFrame, required_columns: Sequence[str] = ()
) -> DataFrame:
    """Pivot sheet rows, which must have a ``month``, to one string column per header found in any workbook.

    ``required_columns`` come last, even if no workbook has them. A sheet's own month is renamed to ``survey_month``.
    """
    columns = checkpoint(get_workbook_columns(rows))
    key_columns = ["workbook_id", "row_no"]
    headers = (
        columns.groupBy("name")
        .min("col_no")
        .sort("min(col_no)", "name")
        .take(MAX_COLUMNS + 1)
    )
    if len(headers) > MAX_COLUMNS:
        raise ValueError(
            "The files have more headers than one table can hold; use upload_writeback_job."
        )
    names = [
        *(name for name, _ in headers if name not in required_columns),
        *required_columns,
    ]
    value_exprs = (
        f"get(own_values, int(array_position(own_names, {literal(name)})) - 1)"
        for name in names
    )
    aliases = deduplicate_column_names(
        ["survey_month" if name == "month" else name for name in names],
        [*key_columns, "month"],
    )
    return (
        with_workbook_values(rows, columns)
        .selectExpr(*key_columns, *value_exprs, "month")
        .toDF(*key_columns, *aliases, "month")
    )


def report_feed_availability(
    months: DataFrame, currencies: Sequence[str] = CURRENCIES
) -> dict[str, bool]:
    """Log and return, per feed, whether the month table contains any of its values."""
    populated_columns = set(columns_with_values(months))
    availability = {
        feed: not populated_columns.isdisjoint(series)
        for feed, series in series_by_feed(currencies).items()
    }
    for feed, is_available in availability.items():
        log.log(
            logging.INFO if is_available else logging.WARNING,
            "Feed %s: %s",
            feed,
            "added" if is_available else "unavailable",
        )
    return availability


def load_or_build_month_table(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    stored_months: str | None,
    currencies: Sequence[str] = CURRENCIES,
    merged_cells: bool = False,
) -> DataFrame:
    """Load the month table from ``stored_months`` if given, or build it in ``folder``. Missing feeds are logged."""
    if stored_months:
        months = read_table(spark, stored_months)
    else:
        months = macro_month_table(spark, data_dir, folder, currencies, merged_cells)
    report_feed_availability(months, currencies)
    return months


def join_macro_series(rows: DataFrame, months: DataFrame) -> DataFrame:
    """Left join the series on ``month``. The month and series come last and replace input columns of the same name."""
    passthrough_columns = [name for name in rows.columns if name not in months.columns]
    joined = rows.selectExpr(*map(quote, passthrough_columns), "month").join(
        broadcast_if_small(months), "month", "left"
    )
    return joined.selectExpr(*map(quote, passthrough_columns + months.columns))


def _write_enriched(enriched: DataFrame, folder: str) -> None:
    date_metrics = (
        "count_if(month IS NULL) AS unreadable",
        "string(min(month)) AS first",
        "string(max(month)) AS last",
    )
    observed, observation = observe_metrics(
        select_csv_compatible_columns(enriched), *date_metrics
    )
    write_table(observed, f"{folder}/enriched.csv", "overwrite")
    log.info(
        "%(unreadable)d dates were unreadable; the months run from %(first)s to %(last)s",
        observation.get,
    )


def macro_enrich_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    date_column: str = "date_text",
    currencies: Sequence[str] = CURRENCIES,
    stored_months: str | None = None,
    month_only: bool = False,
    merged_cells: bool = False,
) -> DataFrame:
    """Enrich every article with its month and the macroeconomic series, and write ``enriched.csv``.

    ``source`` is a file to enrich instead of the articles table; its dates may also use other, day-first formats.
    ``stored_months`` is the path of a previous run's month table, which avoids parsing the feeds again.
    ``month_only`` skips the feeds, and ``merged_cells`` expands merged cells in their HTML tables. Returns the
    articles' identifier columns and the added columns.
    """
    folder = resolve_output_folder(spark, out_dir, "macro-enrich")
    articles = read_input(spark, data_dir, "news_articles", source)
    enriched = with_month(articles, date_column, typed_date if source else article_time)
    added_columns = ["month"]
    if not month_only:
        months = load_or_build_month_table(
            spark, data_dir, folder, stored_months, currencies, merged_cells
        )
        enriched = join_macro_series(enriched, months)
        added_columns = months.columns
    _write_enriched(enriched, folder)
    id_columns = [
        name for name in ("article_id", date_column, "url") if name in articles.columns
    ]
    return enriched.selectExpr(*map(quote, dict.fromkeys(id_columns + added_columns)))


def uploaded_file_enrich_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    sheet: str = SURVEY_SHEET,
    skip_rows: int = 0,
    date_column: str = "start_date",
    month_first: bool = False,
    stored_months: str | None = None,
) -> DataFrame:
    """Enrich the rows of uploaded files with their month and the macroeconomic series, and write ``enriched.csv``.

    ``source`` points to workbooks or a CSV file to read instead of the uploaded survey workbooks. Dates may be date
    cells or strings in various formats; 03/04/2024 is parsed as 3 April unless ``month_first`` is set. All input
    columns are written, a survey's own month as ``survey_month``. Returns the identifier columns and the added columns.
    """
    folder = resolve_output_folder(spark, out_dir, "upload-enrich")
    date_parser = partial(typed_date, day_first=not month_first)
    if source and resolve_format(source) != "excel":
        rows = with_month(
            read_table(spark, source, inferSchema=False), date_column, date_parser
        )
        id_columns = [date_column]
    else:
        sheet_rows = read_survey_sheets(
            spark, data_dir, folder, Sheet(sheet, skip_rows), source
        )
        require_date_column(sheet_rows, date_column, sheet)
        rows_with_month = sheet_rows.selectExpr(
            "*", f"{sheet_month_expr(date_column, not month_first)} AS month"
        )
        rows = pivot_sheet_columns(rows_with_month, () if source else SURVEY_HEADERS)
        id_columns = ["workbook_id", "row_no"]
    months = load_or_build_month_table(spark, data_dir, folder, stored_months)
    enriched = join_macro_series(checkpoint(rows), months)
    _write_enriched(enriched, folder)
    return enriched.selectExpr(*map(quote, dict.fromkeys(id_columns + months.columns)))
