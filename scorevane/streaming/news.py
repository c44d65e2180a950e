"""Streaming jobs for news articles."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import truncate_to_month, tile_start
from scorevane.functions.sql import exprs
from scorevane.functions.tone import fixed_point_positivity
from scorevane.operators.selection import first_per_key, deduplicate_within_batches
from scorevane.plans.news.articles import (
    ARRIVAL_ORDER,
    COLLECTION_START,
    PUBLISHED_AT,
    parse_published_at,
    filter_has_url,
)
from scorevane.sources.growing_tables import SnapshotTable
from scorevane.sources.link_tables import BUCKETS, MergeOnReadLinkTable
from scorevane.streaming import runner
from scorevane.streaming.runner import (
    DEFAULT_NUM_BATCHES,
    AVAILABLE_NOW_TRIGGER,
    StreamJob,
    Trigger,
    read_stream,
)
from scorevane.workspace import checkpoint, resolve_output_folder

URL_SENTIMENT_SCHEMA = """url STRING, batch_no BIGINT,
    record STRUCT<loaded_at: TIMESTAMP_NTZ, article_id: BIGINT, month: DATE, points: BIGINT>"""
MONTHLY_SENTIMENT_SCHEMA = (
    "month DATE, n_urls BIGINT, points BIGINT, n_positive BIGINT, n_negative BIGINT"
)


def start_new_links(
    articles: DataFrame, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamJob:
    """Deduplicate articles by URL, appending each URL to ``links`` only in the batch where it first appears."""
    records = filter_has_url(articles).selectExpr(
        "url", "article_id", "source", "title"
    )
    with runner.use_rocksdb_state_store(articles.sparkSession):
        return runner.start_append_sink(
            deduplicate_within_batches(records, "url").dropDuplicates(["url"]),
            f"{folder}/links",
            trigger,
        )


def start_weekly_counts(
    articles: DataFrame,
    folder: str,
    start: date = COLLECTION_START,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Upsert distinct article counts per source and seven-day tumbling window into ``weekly_counts``."""
    timestamped = parse_published_at(articles).filter("published_at IS NOT NULL")
    windowed = timestamped.selectExpr(
        "article_id", f"{tile_start('published_at', start)} AS tile_start", "source"
    )
    keys = ["tile_start", "source"]
    deduplicated = deduplicate_within_batches(windowed, "article_id").dropDuplicates(
        ["article_id"]
    )
    counts = deduplicated.groupBy(*keys).agg(F.expr("count(*) AS n_articles"))
    with runner.use_rocksdb_state_store(articles.sparkSession):
        return runner.start_upsert_sink(
            counts, f"{folder}/weekly_counts", keys, trigger
        )


def start_monthly_tone(
    articles: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    buckets: int = BUCKETS,
) -> StreamJob:
    """Incrementally update ``monthly_tone``, counting each URL once using its earliest loaded record.

    A late-arriving record with an earlier load time replaces the one in ``link_tones``, and the delta is applied
    to the monthly totals. The totals are written before the URL table and only once per batch, so reprocessing
    a batch is idempotent.
    """
    spark = articles.sparkSession
    url_table = MergeOnReadLinkTable(
        spark, f"{folder}/link_tones", URL_SENTIMENT_SCHEMA, "batch_no", buckets
    )
    monthly_table = SnapshotTable(
        spark, f"{folder}/monthly_tone", MONTHLY_SENTIMENT_SCHEMA
    )
    sentiment_fields = f"{truncate_to_month(PUBLISHED_AT)} AS month, {fixed_point_positivity('tone_scores')} AS points"
    records = filter_has_url(articles).selectExpr(
        "url", f"struct({ARRIVAL_ORDER}, {sentiment_fields}) AS record"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(first_per_key(batch, ["url"], "record"))
        existing = url_table.read(only=incoming).selectExpr("url", "record AS replaced")
        changes = checkpoint(
            incoming.join(existing, "url", "left").filter(
                "replaced IS NULL OR record < replaced"
            )
        )
        monthly_table.write(
            _update_monthly_totals(changes, monthly_table.read()), batch_id + 1
        )
        url_table.append(changes.selectExpr("*", f"{batch_id}L AS batch_no"))

    def read_monthly_sentiment() -> DataFrame:
        mean_expr = "points / n_urls / 10000 AS mean_positivity"
        return (
            monthly_table.read()
            .filter("n_urls > 0")
            .selectExpr("month", "n_urls", mean_expr, "n_positive", "n_negative")
        )

    return StreamJob(
        [
            runner.start_foreach_batch(
                records, monthly_table.path, process_batch, trigger
            )
        ],
        read_monthly_sentiment,
    )


def _update_monthly_totals(changes: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the totals for all months after adding the new records and retracting the ones they replace."""
    signed_records = changes.selectExpr(
        "stack(2, 1L, record, -1L, replaced) AS (sign, link)"
    )
    deltas = signed_records.filter("link.month IS NOT NULL").selectExpr(
        "link.month",
        "sign",
        "sign * link.points",
        "sign * int(link.points > 0)",
        "sign * int(link.points < 0)",
    )
    return (
        totals.union(deltas)
        .groupBy("month")
        .agg(*exprs(*(f"sum({name}) AS {name}" for name in totals.columns[1:])))
    )


def stream_url_dedup(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the articles into a table deduplicated by URL, and return it."""
    folder = resolve_output_folder(spark, out_dir, "stream-links")
    return start_new_links(
        read_stream(spark, data_dir, "news_articles", folder, batches), folder
    ).result()


def stream_weekly_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Stream the articles into counts per source and seven-day window, and return the stored table."""
    folder = resolve_output_folder(spark, out_dir, "stream-weekly-counts")
    return start_weekly_counts(
        read_stream(spark, data_dir, "news_articles", folder, batches), folder
    ).result()


def stream_news_tone(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Stream the articles into monthly news sentiment, and return the stored table.

    ``buckets`` is the number of buckets in the URL table; use about one per ten million URLs.
    """
    folder = resolve_output_folder(spark, out_dir, "stream-news-tone")
    articles = read_stream(spark, data_dir, "news_articles", folder, batches)
    return start_monthly_tone(articles, folder, buckets=buckets).result()
