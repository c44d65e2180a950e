"""Extract article records from the raw pages of four collectors: a news API, RSS, a portal and a web search."""

import logging

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.dates import (
    format_article_time,
    portal_time,
    rss_time,
    service_time,
)
from scorevane.functions.documents import parse_json_document
from scorevane.functions.sql import literal, evaluate_once
from scorevane.functions.text import squeeze, strip
from scorevane.operators.layout import repartition_if_underparallelized
from scorevane.operators.quota import select_by_period_quota
from scorevane.session import run_concurrently
from scorevane.sources.formats import write_table
from scorevane.sources.inputs import read_input
from scorevane.sources.quarantine import quarantine_invalid
from scorevane.sources.result_pages import (
    portal_links,
    extract_result_links,
    search_links,
)
from scorevane.sources.rss import parse_feeds
from scorevane.workspace import checkpoint_with_metrics, resolve_output_folder

log = logging.getLogger(__name__)

# Columns that every record inherits from its page.
PAGE_COLUMNS = ("page_id", "crawl_id", "channel", "fetched_at")
ARTICLE_COLUMNS = ("page_id", "position", "published_at", "source", "title", "url")

# Fallback source for RSS items without one, and the maximum age of an item at fetch time.
RSS_DEFAULT_SOURCE = "Google News"
RSS_MAX_AGE_DAYS = 14

ARTICLES_PER_WEEK = 20


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw pages, repartitioning if needed so that parsing uses every core."""
    return repartition_if_underparallelized(
        read_input(spark, data_dir, "news_pages"), "page_id"
    )


def api_records(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Extract articles from the news API's JSON pages. Invalid pages are quarantined in ``folder``, if given."""
    article_schema = "STRUCT<source: STRUCT<name: STRING>, title: STRING, url: STRING, publishedAt: STRING>"
    # Parse each array element separately, so a malformed one loses only its own fields, not the whole page.
    response_expr = parse_json_document(
        "body", "status: STRING, articles: ARRAY<STRING>"
    )
    problem = """CASE WHEN parsed IS NULL THEN 'malformed'
                      WHEN parsed.status IS DISTINCT FROM 'ok' THEN 'failed'
                      WHEN parsed.articles IS NULL THEN 'no_articles' END"""
    parsed = pages.filter("channel = 'api'").selectExpr(
        "*", f"{evaluate_once(response_expr)} AS parsed"
    )
    parsed = quarantine_invalid(
        parsed.selectExpr("*", f"{problem} AS problem"),
        folder,
        "unusable service pages",
    )
    elements = parsed.selectExpr(
        *PAGE_COLUMNS, "posexplode(parsed.articles) AS (place, element)"
    )
    return elements.selectExpr(
        "*",
        f"{evaluate_once(f'from_json(element, {literal(article_schema)})')} AS item",
    ).selectExpr(
        *PAGE_COLUMNS,
        "place + 1 AS position",
        f"{service_time('item.publishedAt')} AS published_at",
        "item.source.name AS source",
        "item.title AS title",
        "item.url AS url",
    )


def rss_records(
    pages: DataFrame, folder: str | None = None, days: int = RSS_MAX_AGE_DAYS
) -> DataFrame:
    """Extract RSS items at most ``days`` days old when fetched. Quarantine malformed feeds in ``folder``, if given."""
    parsed = quarantine_invalid(
        parse_feeds(pages.filter("channel = 'rss'")), folder, "malformed feeds"
    )
    items = parsed.selectExpr(
        *PAGE_COLUMNS, "posexplode(parsed) AS (place, item)"
    ).selectExpr(
        *PAGE_COLUMNS,
        "place + 1 AS position",
        f"{rss_time('item.pubDate')} AS published_at",
        f"coalesce({strip('item.source')}, {literal(RSS_DEFAULT_SOURCE)}) AS source",
        f"{strip('item.title')} AS title",
        f"{strip('item.link')} AS url",
    )
    return items.filter(f"published_at >= fetched_at - INTERVAL {days} DAYS")


def portal_records(pages: DataFrame) -> DataFrame:
    """Extract the results that have a URL and a title from the portal's search pages."""
    portal_pages = pages.filter("channel = 'portal' AND window_start IS NOT NULL")
    links = extract_result_links(
        portal_pages.selectExpr(*PAGE_COLUMNS, "window_start", "page_no", "body"),
        portal_links,
    )
    return links.filter("url IS NOT NULL AND title IS NOT NULL").selectExpr(
        *PAGE_COLUMNS,
        "position",
        "window_start",
        "page_no",
        "url",
        f"{squeeze('title')} AS title",
        f"{portal_time(squeeze('date_text'))} AS published_at",
    )


def search_records(pages: DataFrame) -> DataFrame:
    """Extract the results from web search pages. ``date_text`` often holds a source name, so it is left unparsed."""
    links = extract_result_links(
        pages.filter("channel = 'search'").selectExpr(*PAGE_COLUMNS, "body"),
        search_links,
    )
    date_text = f"coalesce({strip('date_text')}, '') AS date_text"
    return links.selectExpr(
        *PAGE_COLUMNS, "position", f"{strip('title')} AS title", "url", date_text
    )


def extract_crawled_records(pages: DataFrame) -> DataFrame:
    """Union the records that have a URL from all collectors. ``channel_no`` ranks the collectors by reliability."""
    records = None
    for channel_no, extract in enumerate(
        (api_records, rss_records, portal_records, search_records)
    ):
        extracted = extract(pages).selectExpr("*", f"{channel_no} AS channel_no")
        records = (
            extracted
            if records is None
            else records.unionByName(extracted, allowMissingColumns=True)
        )
    return records.filter("url != ''")


def api_articles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the article records from the news API, quarantining failed and malformed pages."""
    return api_records(
        read_pages(spark, data_dir),
        resolve_output_folder(spark, out_dir, "api-articles"),
    ).selectExpr(*ARTICLE_COLUMNS)


def rss_articles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    days: int = RSS_MAX_AGE_DAYS,
) -> DataFrame:
    """Return the recent article records from the RSS feeds, quarantining malformed feeds."""
    folder = resolve_output_folder(spark, out_dir, "rss-articles")
    return rss_records(read_pages(spark, data_dir), folder, days).selectExpr(
        *ARTICLE_COLUMNS
    )


def portal_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL, title and publication time of every result on the portal's pages."""
    return portal_records(read_pages(spark, data_dir)).selectExpr(
        "page_id",
        "position",
        "crawl_id",
        "window_start",
        "page_no",
        "url",
        "title",
        "published_at",
    )


def news_combined_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the articles of the news service and the RSS feeds together as ``combined_news.csv``."""
    pages = read_pages(spark, data_dir)
    folder = resolve_output_folder(spark, out_dir, "news-combined")
    api_df, rss_df = run_concurrently(
        spark, lambda: api_records(pages, folder), lambda: rss_records(pages, folder)
    )
    date_text = f"{format_article_time('published_at')} AS date_text"
    news = api_df.unionByName(rss_df).selectExpr(
        "page_id",
        "position",
        "crawl_id",
        "channel",
        date_text,
        "source",
        "title",
        "url",
    )
    output_df = news.selectExpr("date_text AS date", "source", "title", "url")
    write_table(output_df, f"{folder}/combined_news.csv", "overwrite")
    return news


def _save_links(links: DataFrame, path: str) -> DataFrame:
    links, metrics = checkpoint_with_metrics(links, "count(*) AS articles")
    write_table(
        links.selectExpr("title", "url", "date_text AS date"), path, "overwrite"
    )
    log.info("Saved %d articles to %s", metrics["articles"], path)
    return links


def portal_news_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    per_week: int = ARTICLES_PER_WEEK,
) -> DataFrame:
    """Keep the first new articles of each searched week, no link twice in a crawl, as ``portal_news.csv``.

    An article without a readable time is dated by its week, marked with a tilde.
    """
    results = portal_results(spark, data_dir)
    selected = select_by_period_quota(
        results,
        "crawl_id",
        "window_start",
        "url",
        "page_no, page_id, position",
        per_week,
    )
    date_text = f"coalesce({format_article_time('published_at')}, date_format(window_start, 'dd.MM.yyyy') || ' ~')"
    news = selected.selectExpr(
        "crawl_id", "url", "window_start", "rank", "title", f"{date_text} AS date_text"
    )
    return _save_links(
        news, f"{resolve_output_folder(spark, out_dir, 'portal-news')}/portal_news.csv"
    )


def search_dump_job(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write title, link and date text of every web-search result as ``search_news.csv``."""
    results = search_records(read_pages(spark, data_dir))
    news = results.selectExpr(
        "page_id", "position", "crawl_id", "title", "url", "date_text"
    )
    return _save_links(
        news, f"{resolve_output_folder(spark, out_dir, 'search-dump')}/search_news.csv"
    )
