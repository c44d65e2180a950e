"""Deduplicate collected news articles by URL and aggregate them over time.

Rows with the same ``article_id`` are duplicates. A URL that is collected again gets a new id.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import (
    MONTH_START,
    article_time,
    truncate_to_month,
    tile_start,
)
from scorevane.functions.sql import exprs, literal, evaluate_once
from scorevane.operators.calendar import fill_gaps
from scorevane.operators.selection import first_per_key, top_per_group
from scorevane.plans.news.collectors import ARTICLES_PER_WEEK
from scorevane.sources.inputs import read_input

COLLECTION_START = date(2024, 1, 1)
ARRIVAL_ORDER = "loaded_at, article_id"
PUBLISHED_AT = article_time("date_text")


def filter_has_url(articles: DataFrame) -> DataFrame:
    """Return the rows whose ``url`` is neither null nor empty."""
    return articles.filter("url != ''")


def parse_published_at(articles: DataFrame) -> DataFrame:
    """Replace ``date_text`` with ``published_at``, which is null where the text cannot be parsed."""
    return articles.selectExpr(
        "* EXCEPT (date_text)", f"{evaluate_once(PUBLISHED_AT)} AS published_at"
    )


def get_first_record_per_url(articles: DataFrame, *aggregates: str) -> DataFrame:
    """Return the first collected record for each URL, with ``aggregates`` computed over all of its records."""
    records = filter_has_url(articles).selectExpr(
        "url", "article_id", "loaded_at", "date_text", "source", "title"
    )
    return parse_published_at(
        first_per_key(records, ["url"], ARRIVAL_ORDER, *aggregates)
    )


def article_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each article's publication time and the month keys used to join monthly series."""
    timestamps = (
        parse_published_at(read_input(spark, data_dir, "news_articles"))
        .select("article_id", "published_at")
        .distinct()
    )
    return timestamps.selectExpr(
        "*", f"{truncate_to_month('published_at')} AS month"
    ).selectExpr(
        "*",
        "last_day(month) AS month_end",
        "add_months(month, -1) AS previous_month",
        "left(string(month), 7) AS month_label",
    )


def article_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first collected record for each URL and the number of times the URL was collected."""
    first_records = get_first_record_per_url(
        read_input(spark, data_dir, "news_articles"),
        "count(DISTINCT article_id) AS sightings",
    )
    return first_records.selectExpr(
        "url", "article_id", "loaded_at", "published_at", "source", "title", "sightings"
    )


def recent_articles(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2025, 2, 1),
    days: int = 14,
) -> DataFrame:
    """Return the articles published no earlier than ``days`` days before ``as_of``."""
    articles = parse_published_at(read_input(spark, data_dir, "news_articles"))
    recent = articles.filter(f"published_at >= {literal(as_of - timedelta(days=days))}")
    return recent.selectExpr(
        "article_id", "published_at", "source", "title", "url"
    ).distinct()


def complete_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per distinct date text, source, title and URL, dropping rows where any of them is null."""
    records = read_input(spark, data_dir, "news_articles").selectExpr(
        "date_text", "source", "title", "url"
    )
    return records.dropna().groupBy(*records.columns).agg(F.expr("count(*) AS copies"))


def _with_tile_start(articles: DataFrame, start: date) -> DataFrame:
    since_start = articles.filter(f"date(published_at) >= {literal(start)}")
    return since_start.selectExpr(
        "*", f"{tile_start('published_at', start)} AS tile_start"
    )


def weekly_tiles(
    spark: SparkSession, data_dir: str, start: date = COLLECTION_START
) -> DataFrame:
    """Count articles and URLs per 7-day tumbling window from ``start`` to the latest article, including empty ones."""
    articles = _with_tile_start(
        parse_published_at(read_input(spark, data_dir, "news_articles")), start
    )
    articles = articles.selectExpr(
        "tile_start", "article_id", "url", "date(published_at) AS day"
    ).distinct()
    counts = articles.groupBy("tile_start").agg(
        *exprs(
            "max(datediff(day, tile_start)) AS last_day",
            "count(*) AS n_articles",
            "count(DISTINCT nullif(url, '')) AS n_urls",
        )
    )
    end_offset = "IF(lead(tile_start) OVER (ORDER BY tile_start) IS NULL, last_day, 6)"
    windows = fill_gaps(counts, "tile_start", "7 DAYS", start)
    return windows.selectExpr(
        "tile_start",
        f"date_add(tile_start, {end_offset}) AS tile_end",
        "n_articles",
        "n_urls",
    )


def weekly_article_cap(
    spark: SparkSession,
    data_dir: str,
    start: date = COLLECTION_START,
    per_week: int = ARTICLES_PER_WEEK,
) -> DataFrame:
    """Deduplicate by URL, then return the first ``per_week`` articles collected for each 7-day tumbling window."""
    deduplicated = _with_tile_start(
        get_first_record_per_url(read_input(spark, data_dir, "news_articles")), start
    )
    capped = top_per_group(deduplicated, ["tile_start"], ARRIVAL_ORDER, per_week)
    return capped.selectExpr(
        "tile_start", "rank", "article_id", "url", "title", "published_at"
    )


def month_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and articles per month, including empty months. Undated rows count under a null month."""
    survey = read_input(spark, data_dir, "survey")
    articles = read_input(spark, data_dir, "news_articles")
    articles = articles.selectExpr(
        "article_id", f"{truncate_to_month(PUBLISHED_AT)} AS month"
    ).distinct()
    combined = survey.selectExpr(f"{MONTH_START} AS month", "true AS response").union(
        articles.selectExpr("month", "false")
    )
    counts = combined.groupBy("month").agg(
        *exprs("count_if(response) AS responses", "count_if(NOT response) AS articles")
    )
    return fill_gaps(counts, "month", "1 MONTH")
