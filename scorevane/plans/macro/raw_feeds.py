"""Decode and parse news feeds, currency documents and statistics pages that were ingested as raw bytes."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from scorevane.operators.layout import (
    broadcast_if_small,
    repartition_if_underparallelized,
)
from scorevane.plans.macro.currency import (
    extract_daily_rates,
    get_latest_per_day,
    parse_rate_documents,
)
from scorevane.plans.macro.pages import filter_html_pages, extract_table_cells
from scorevane.plans.news.collectors import ARTICLE_COLUMNS, rss_records
from scorevane.session import run_concurrently
from scorevane.sources.charsets import decode_documents
from scorevane.sources.formats import publish
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import report, quarantine_invalid
from scorevane.workspace import resolve_output_folder


@dataclass(frozen=True)
class RawFeeds:
    """Parsed RSS ``articles``, currency ``rates`` and table ``cells``, each with all its columns plus ``charset``."""

    articles: DataFrame
    rates: DataFrame
    cells: DataFrame

    def values(self) -> DataFrame:
        """Union the three DataFrames in long format, with the main text and numeric value of each row."""
        cell_position = "concat_ws('.', table_no, row_no, col_no)"
        projections = (
            self.articles.selectExpr(
                "'rss'",
                "page_id",
                "string(position)",
                "charset",
                "title",
                "double(NULL)",
            ),
            self.rates.selectExpr(
                "'fx'", "document_id", "code", "charset", "NULL", "rate"
            ),
            self.cells.selectExpr(
                "'html'",
                "document_id",
                cell_position,
                "charset",
                "cell_text",
                "cell_number",
            ),
        )
        column_names = (
            "kind",
            "document_id",
            "item",
            "charset",
            "text_value",
            "number_value",
        )
        return reduce(DataFrame.union, projections).toDF(*column_names)


def write_decoded_documents(
    raw_documents: DataFrame, folder: str, name: str
) -> DataFrame:
    """Decode each binary ``body`` to text and write a table that any other job can use as input.

    Documents that can't be decoded get a null body and are reported with their raw bytes.
    """
    decoded = decode_documents(
        repartition_if_underparallelized(raw_documents, raw_documents.columns[0])
    )
    body_exprs = "parsed AS body", "IF(problem IS NULL, NULL, body) AS raw_body"
    table = publish(
        decoded.selectExpr("* EXCEPT (body, parsed)", *body_exprs),
        folder,
        f"{name}.parquet",
    )
    report(
        table.filter("problem IS NOT NULL").drop("body"), folder, f"undecodable {name}"
    )
    return table.drop("problem", "raw_body")


def parse_raw_feeds(pages: DataFrame, documents: DataFrame, folder: str) -> RawFeeds:
    """Decode and parse news pages and macro documents, reporting any that are undecodable or malformed."""

    def with_charset(rows: DataFrame, decoded: DataFrame, join_key: str) -> DataFrame:
        return rows.join(
            broadcast_if_small(decoded.select(join_key, "charset")), join_key
        ).select(*rows.columns, "charset")

    def parse_news_pages() -> DataFrame:
        decoded = write_decoded_documents(pages, folder, "news_pages")
        return with_charset(
            rss_records(decoded, folder).select(*ARTICLE_COLUMNS), decoded, "page_id"
        )

    def parse_macro_documents() -> list[DataFrame]:
        decoded = write_decoded_documents(documents, folder, "macro_documents")
        rates = extract_daily_rates(
            get_latest_per_day(
                quarantine_invalid(parse_rate_documents(decoded), folder)
            )
        )
        return [
            with_charset(rows, decoded, "document_id")
            for rows in (rates, extract_table_cells(filter_html_pages(decoded)))
        ]

    articles, (rates, cells) = run_concurrently(
        pages.sparkSession, parse_news_pages, parse_macro_documents
    )
    return RawFeeds(articles, rates, cells)


def raw_feed_parse_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    only: str | None = None,
) -> DataFrame:
    """Parse the tables ``raw_news_pages`` and ``raw_macro_documents``, decoding each body with its declared charset.

    Returns one row per article, rate and table cell. Set ``only`` to "articles", "rates" or "cells" to return that
    result with all its columns. The decoded tables are written to ``out_dir``, which other jobs can use as ``data_dir``.
    """
    if only not in (None, *RawFeeds.__annotations__):
        raise ValueError(
            f"The results are {', '.join(RawFeeds.__annotations__)}, not '{only}'."
        )
    raw_tables = (
        read_input(spark, data_dir, name)
        for name in ("raw_news_pages", "raw_macro_documents")
    )
    feeds = parse_raw_feeds(
        *raw_tables, resolve_output_folder(spark, out_dir, "raw-feeds")
    )
    return getattr(feeds, only) if only else feeds.values()
