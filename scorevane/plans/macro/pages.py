"""Extract series that are published as HTML tables.

Pages also contain unrelated tables, and headers and column order vary, so tables and columns are matched by
header keywords. Matching runs within each page's row, so only the selected values are shuffled.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import cell_date, truncate_to_month
from scorevane.functions.documents import parse_html_tables
from scorevane.functions.sql import exprs, is_in, evaluate_once
from scorevane.functions.text import localized_number, contains_any_keyword
from scorevane.plans.macro.documents import filter_by_feeds, read_documents
from scorevane.sources.charsets import decode_documents
from scorevane.sources.html_grids import (
    extract_grid_cells,
    extract_keyword_series,
    may_have_spans,
    expand_merged_cells,
)

NON_HTML_FEEDS = ("fx_daily", "index_history", "money_supply")

# Header keywords that identify a date column, a dated table, and a table of activity indices.
DATE_COLUMN_KEYWORDS = ("ата", "date")
DATED_TABLE_KEYWORDS = ("дата",)
ACTIVITY_TABLE_KEYWORDS = ("pmi", "деловой активност")


def _column_index_expr(keywords: Collection[str]) -> str:
    """Return SQL for the 1-based index of the first ``grid`` column whose header contains a keyword, or 0 if none."""
    return f"int(array_position(transform(get(grid, 0), header -> {contains_any_keyword('header', keywords)}), true))"


def _series_columns_struct(series: str, date_column: str, value_column: str) -> str:
    return f"named_struct('series', '{series}', 'date_column', {date_column}, 'col_no', {value_column})"


@dataclass(frozen=True)
class PageFeed(ABC):
    """An HTML feed that maps each series to its header keywords. Subclasses select the tables and columns."""

    series: Mapping[str, tuple[str, ...]]

    @abstractmethod
    def tables(self) -> str:
        """Return SQL that selects the tables to read from the page's ``grids``."""

    @abstractmethod
    def picks(self) -> str:
        """Return SQL for an array of (series, date column, value column) structs to read from a selected ``grid``."""


@dataclass(frozen=True)
class DailyFeed(PageFeed):
    """A single dated series. Falls back to the first table and the first and last columns if no keyword matches."""

    always_first_table: bool = False

    def tables(self) -> str:
        if self.always_first_table:
            return "slice(grids, 1, 1)"
        (keywords,) = self.series.values()
        headers_match = f"{_column_index_expr(DATED_TABLE_KEYWORDS)} > 0 AND {_column_index_expr(keywords)} > 0"
        return f"slice(concat(filter(grids, grid -> {headers_match}), grids), 1, 1)"

    def picks(self) -> str:
        ((name, keywords),) = self.series.items()
        value_column = f"IF({_column_index_expr(keywords)} > 0, {_column_index_expr(keywords)}, size(get(grid, 0)))"
        return f"array({_series_columns_struct(name, f'greatest({_column_index_expr(DATE_COLUMN_KEYWORDS)}, 1)', value_column)})"


class StatisticsFeed(PageFeed):
    """Monthly series read from the first table that has a header for each of them and a date in its first column."""

    def tables(self) -> str:
        has_all_series = " AND ".join(
            f"{_column_index_expr(keywords)} > 0" for keywords in self.series.values()
        )
        has_date = f"exists(slice(grid, 2, size(grid)), cells -> {cell_date('get(cells, 0)')} IS NOT NULL)"
        return f"slice(filter(grids, grid -> {has_all_series} AND {has_date}), 1, 1)"

    def picks(self) -> str:
        return f"array({', '.join(_series_columns_struct(name, '1', _column_index_expr(keywords)) for name, keywords in self.series.items())})"


class ActivityFeed(PageFeed):
    """Monthly series spread over any number of tables and columns."""

    def tables(self) -> str:
        return (
            f"filter(grids, grid -> {_column_index_expr(ACTIVITY_TABLE_KEYWORDS)} > 0)"
        )

    def picks(self) -> str:
        candidates = ", ".join(
            f"IF({contains_any_keyword('header', keywords)}, {_series_columns_struct(name, '1', 'place + 1')}, NULL)"
            for name, keywords in self.series.items()
        )
        return f"array_compact(flatten(transform(get(grid, 0), (header, place) -> array({candidates}))))"


# The HTML feeds with their series and header keywords.
PAGE_FEEDS = {
    "overnight_rate": DailyFeed({"ruonia_avg_month_pct": ("ruonia", "руония")}),
    "interbank_rate": DailyFeed({"mosprime_month_last": ("знач", "став")}),
    "reserves": DailyFeed(
        {"cb_reserves": ("резерв", "млрд", "знач")}, always_first_table=True
    ),
    "trade": StatisticsFeed(
        {"trade_export": ("экспорт",), "trade_import": ("импорт",)}
    ),
    "unemployment": StatisticsFeed({"unemp_rate": ("безработиц",)}),
    "income": StatisticsFeed(
        {"real_income_index": ("реальные доходы", "индекс реальных")}
    ),
    "production": StatisticsFeed({"ipi_index": ("индекс промышленного", "ипп")}),
    "pmi": ActivityFeed(
        {
            "pmi_manuf": ("manufactur", "производств"),
            "pmi_services": ("services", "услуг"),
        }
    ),
}

# Header keywords that match any feed's value column, and any date or month column.
SERIES_KEYWORDS = tuple(
    sorted(
        {
            keyword
            for feed in PAGE_FEEDS.values()
            for keywords in feed.series.values()
            for keyword in keywords
        }
    )
)
PERIOD_KEYWORDS = ("дата", "date", "период", "месяц")

# Per-series aggregation of a month's observations into a single value.
MONTHLY_VALUE_EXPR = """CASE series
    WHEN 'ruonia_avg_month_pct' THEN bround(avg(number), 4)
    WHEN 'mosprime_month_last' THEN bround(max_by(number, struct(day, row_no)), 4)
    WHEN 'cb_reserves' THEN max_by(number, struct(day, row_no))
    ELSE max_by(number, struct(table_no, row_no, col_no))
END"""


def filter_html_pages(documents: DataFrame) -> DataFrame:
    """Return the documents whose ``body`` is HTML."""
    return documents.filter(f"NOT {is_in('feed', NON_HTML_FEEDS)}")


def read_html(
    spark: SparkSession, data_dir: str, source: str | None = None
) -> DataFrame:
    """Read the ingested HTML pages, or the files at ``source`` with a hash of each path as its ``document_id``."""
    if not source:
        return filter_html_pages(read_documents(spark, data_dir))
    files = (
        spark.read.format("binaryFile")
        .load(source)
        .selectExpr("path", "content AS body")
    )
    body_expr = "coalesce(parsed, raise_error(path || ' is not readable as ' || charset)) AS body"
    return decode_documents(files).selectExpr(
        "xxhash64(path) AS document_id", body_expr
    )


def extract_table_cells(pages: DataFrame) -> DataFrame:
    """Return one row per HTML table cell in ``body``, with its position, text and parsed number and date."""
    tables = pages.selectExpr(
        "document_id", f"posexplode({parse_html_tables('body')}) AS (t, grid)"
    )
    rows = tables.selectExpr("document_id", "t", "posexplode(grid) AS (r, cells)")
    return rows.selectExpr(
        "document_id", "t", "r", "posexplode(cells) AS (c, cell_text)"
    ).selectExpr(
        "document_id",
        "t + 1 AS table_no",
        "r + 1 AS row_no",
        "c + 1 AS col_no",
        "cell_text",
        f"{localized_number('cell_text')} AS cell_number",
        f"{cell_date('cell_text')} AS cell_date",
    )


def _with_grids(pages: DataFrame, merged_cells: bool) -> DataFrame:
    passthrough_columns = ("fetched_at", "feed")
    needs_expansion = may_have_spans("body") if merged_cells else "false"
    plain_pages = pages.filter(f"NOT ({needs_expansion})").selectExpr(
        "document_id",
        *passthrough_columns,
        f"{evaluate_once(parse_html_tables('body'))} AS grids",
    )
    return (
        plain_pages.union(
            expand_merged_cells(pages.filter(needs_expansion), *passthrough_columns)
        )
        if merged_cells
        else plain_pages
    )


def extract_page_series(
    documents: DataFrame,
    feed_type: type[PageFeed] = PageFeed,
    merged_cells: bool = False,
) -> DataFrame:
    """Return one ``value`` per document, ``series`` and ``month`` for the feeds of ``feed_type``.

    By default, a cell's column index is its position in its row. With ``merged_cells``, row and column spans are
    expanded first, and keywords are matched against the concatenated text of all header rows.
    """
    feeds = {
        name: feed for name, feed in PAGE_FEEDS.items() if isinstance(feed, feed_type)
    }
    table_cases = " ".join(
        f"WHEN '{name}' THEN {feed.tables()}" for name, feed in feeds.items()
    )
    column_cases = " ".join(
        f"WHEN '{name}' THEN {feed.picks()}" for name, feed in feeds.items()
    )
    page_keys = ("document_id", "fetched_at")

    pages = _with_grids(filter_by_feeds(documents, feeds), merged_cells)
    tables = pages.selectExpr(
        *page_keys,
        "feed",
        f"posexplode(CASE feed {table_cases} END) AS (table_no, grid)",
    )
    columns = tables.selectExpr(
        *page_keys, "table_no", "grid", f"inline(CASE feed {column_cases} END)"
    )
    rows = columns.selectExpr(
        "* EXCEPT (grid)", "posexplode(slice(grid, 2, size(grid))) AS (row_no, cells)"
    )
    observation_expr = f"""struct({cell_date("get(cells, date_column - 1)")} AS day,
                         {localized_number("get(cells, col_no - 1)")} AS number)"""
    observations = rows.selectExpr("*", f"inline(array({observation_expr}))").filter(
        "day IS NOT NULL AND number IS NOT NULL"
    )
    months = observations.groupBy(
        *exprs(*page_keys, "series", f"{truncate_to_month('day')} AS month")
    )
    return months.agg(F.expr(f"{MONTHLY_VALUE_EXPR} AS value"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every table cell of the ingested HTML pages, with localized numbers and dates parsed."""
    return extract_table_cells(read_html(spark, data_dir))


def html_merged_tables(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    header_rows: int | None = None,
) -> DataFrame:
    """Return every value of the ingested HTML tables with its full column name, after expanding merged cells.

    ``source`` points to HTML files to read instead. ``header_rows`` overrides the count inferred from the markup.
    """
    return extract_grid_cells(read_html(spark, data_dir, source), header_rows)


def html_keyword_series(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    date_words: Sequence[str] = PERIOD_KEYWORDS,
    value_words: Sequence[str] = SERIES_KEYWORDS,
    header_rows: int | None = None,
) -> DataFrame:
    """Extract time series from HTML tables with any header layout, matching date and value columns by keyword."""
    return extract_keyword_series(
        read_html(spark, data_dir, source), date_words, value_words, header_rows
    )


def daily_series_monthly(
    spark: SparkSession, data_dir: str, merged_cells: bool = False
) -> DataFrame:
    """Aggregate each rate and reserves page by month: the mean for the overnight rate, otherwise the last value."""
    months = extract_page_series(
        read_documents(spark, data_dir), DailyFeed, merged_cells
    )
    return months.selectExpr("document_id", "month", "series", "value")


def statistics_monthly(
    spark: SparkSession, data_dir: str, merged_cells: bool = False
) -> DataFrame:
    """Return the trade, unemployment, income and production series of each statistics page."""
    return extract_page_series(
        read_documents(spark, data_dir), StatisticsFeed, merged_cells
    ).drop("fetched_at")


def pmi_monthly(
    spark: SparkSession, data_dir: str, merged_cells: bool = False
) -> DataFrame:
    """Return the manufacturing and services PMI as separate columns, with one row per page and month."""
    months = extract_page_series(
        read_documents(spark, data_dir), ActivityFeed, merged_cells
    ).groupBy("document_id", "month")
    return months.agg(
        *exprs(
            *(
                f"max(IF(series = '{s}', value, NULL)) AS {s}"
                for s in PAGE_FEEDS["pmi"].series
            )
        )
    )
