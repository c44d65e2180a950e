"""News streams that can run indefinitely, because a watermark on publication time bounds their state.

A record is classified as on time from its own timestamps rather than the watermark, so the result is independent of
batch boundaries. If records arrive in ``loaded_at`` order, the watermark never overtakes an on-time record, and a
future-dated record cannot advance it. Spark drops out-of-order records that fall behind the watermark; the batch
metrics count them, and ``missed_links`` and ``reconcile_weekly_counts`` identify them in the raw input.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorevane.functions.dates import epoch_seconds
from scorevane.functions.sql import exprs, literal
from scorevane.operators.selection import first_per_key, deduplicate_within_batches
from scorevane.plans.news.articles import (
    COLLECTION_START,
    parse_published_at,
    filter_has_url,
)
from scorevane.sources.inputs import SCHEMAS, input_path
from scorevane.sources.quarantine import report
from scorevane.streaming import runner
from scorevane.streaming.replay import read_ordered_stream
from scorevane.streaming.runner import AVAILABLE_NOW_TRIGGER, StreamJob, Trigger
from scorevane.workspace import resolve_output_folder

log = logging.getLogger(__name__)

DAYS, TILE_DAYS = 14, 7
RECORD_COLUMNS = ("url", "article_id", "published_at", "loaded_at", "source", "title")


def _flag_invalid_load_times(articles: DataFrame, max_delay_days: int) -> DataFrame:
    """Drop undated records, and set ``problem`` on those loaded before publication or ``max_delay_days`` or more after."""
    if max_delay_days < 1:
        raise ValueError(
            f"Records must be given at least one day to arrive, not {max_delay_days}."
        )
    problem_expr = f"""CASE WHEN loaded_at < published_at THEN 'dated_ahead'
                       WHEN loaded_at >= published_at + INTERVAL {max_delay_days} DAYS THEN 'too_late' END AS problem"""
    return (
        parse_published_at(articles)
        .filter("published_at IS NOT NULL")
        .selectExpr("*", problem_expr)
    )


def _with_watermark(records: DataFrame, delay_days: int) -> DataFrame:
    event_time = F.expr(f"timestamp_seconds({epoch_seconds('published_at')})")
    return records.withColumn("event_time", event_time).withWatermark(
        "event_time", f"{delay_days} days"
    )


def _attach_quarantine_sink(
    job: StreamJob, flagged: DataFrame, folder: str, trigger: Trigger
) -> StreamJob:
    quarantine_job = runner.start_append_sink(
        flagged.filter("problem IS NOT NULL"), f"{folder}/set_aside", trigger
    )
    return StreamJob(
        [*job.queries, *quarantine_job.queries], job.read, quarantine_job.read
    )


def start_fresh_links(
    articles: DataFrame,
    folder: str,
    horizon_days: int = DAYS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Append one on-time record per URL to ``fresh_links``, and quarantine late or future-dated ones in ``set_aside``.

    Further records for a URL are dropped until an on-time record arrives that was published two horizons after the
    emitted one. The URL is evicted from state by the end of the next batch, and is then treated as new.
    """
    flagged = _flag_invalid_load_times(filter_has_url(articles), horizon_days)
    # Keep the latest record per URL so that deduplication does not hold back the watermark.
    on_time = deduplicate_within_batches(
        flagged.filter("problem IS NULL").select(*RECORD_COLUMNS),
        "url",
        greatest="published_at",
    )
    deduplicated = (
        _with_watermark(on_time, horizon_days)
        .dropDuplicatesWithinWatermark(["url"])
        .select(*RECORD_COLUMNS)
    )
    with runner.use_rocksdb_state_store(articles.sparkSession):
        return _attach_quarantine_sink(
            runner.start_append_sink(deduplicated, f"{folder}/fresh_links", trigger),
            flagged,
            folder,
            trigger,
        )


def start_closed_weeks(
    articles: DataFrame,
    folder: str,
    start: date = COLLECTION_START,
    wait_days: int = DAYS,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamJob:
    """Append the final count of on-time articles per source and seven-day window to ``closed_weeks``, exactly once.

    The tumbling windows are aligned to ``start`` and extend in both directions. A window closes when an on-time record
    arrives that was published ``wait_days`` after its end; its counts and article IDs are then evicted from state.
    Late and future-dated records are quarantined in ``set_aside``.
    """
    flagged = _flag_invalid_load_times(articles, wait_days)
    offset = (start - date(1970, 1, 1)).days % TILE_DAYS
    on_time = deduplicate_within_batches(
        flagged.filter("problem IS NULL").select(
            "article_id", "published_at", "source"
        ),
        "article_id",
    )
    deduplicated = _with_watermark(on_time, wait_days).dropDuplicates(
        ["article_id", "event_time"]
    )
    counts = deduplicated.groupBy(
        F.window("event_time", f"{TILE_DAYS} days", startTime=f"{offset} days"),
        "source",
    ).count()
    window_start_expr = (
        "date_from_unix_date(int(unix_seconds(window.start) DIV 86400)) AS tile_start"
    )
    final_counts = counts.selectExpr(window_start_expr, "source", "count AS n_articles")
    with runner.use_rocksdb_state_store(articles.sparkSession):
        return _attach_quarantine_sink(
            runner.start_write_once_sink(
                final_counts, f"{folder}/closed_weeks", trigger
            ),
            flagged,
            folder,
            trigger,
        )


def missed_links(
    emitted_links: DataFrame, raw_articles: DataFrame, horizon_days: int = DAYS
) -> DataFrame:
    """Return the first on-time record of each URL that was never emitted because it arrived behind the watermark."""
    on_time = (
        _flag_invalid_load_times(filter_has_url(raw_articles), horizon_days)
        .filter("problem IS NULL")
        .select(*RECORD_COLUMNS)
    )
    return first_per_key(on_time, ["url"], "loaded_at, article_id").join(
        emitted_links.select("url"), "url", "left_anti"
    )


def reconcile_weekly_counts(
    published_counts: DataFrame,
    raw_articles: DataFrame,
    start: date = COLLECTION_START,
    wait_days: int = DAYS,
) -> DataFrame:
    """Reconcile the ``published_counts`` of all closed windows against a recount of ``raw_articles``.

    Of a source's ``n_articles`` in a window, ``n_published`` are in its published count, ``n_too_late`` and
    ``n_dated_ahead`` were quarantined, and ``n_missed`` were on time but arrived behind the watermark. Sources with
    only quarantined or missed articles are included. A null source forms its own group.
    """
    flagged = _flag_invalid_load_times(raw_articles, wait_days).select(
        "article_id", "published_at", "source", "problem"
    )
    (max_published_date,) = (
        flagged.filter("problem IS NULL").selectExpr("date(max(published_at))").first()
    )
    window_start_expr = f"date_sub(date(published_at), pmod(datediff(date(published_at), {literal(start)}), {TILE_DAYS}))"
    windowed = flagged.distinct().selectExpr(
        f"{window_start_expr} AS tile_start", "source", "problem", "1L AS landed"
    )
    in_closed_windows = windowed.filter(
        f"date_add(tile_start, {TILE_DAYS + wait_days}) <= {literal(max_published_date)}"
    )
    counts = in_closed_windows.unionByName(
        published_counts, allowMissingColumns=True
    ).groupBy("tile_start", "source")
    counts = counts.agg(
        *exprs(
            "count(landed) AS n_articles",
            "coalesce(sum(n_articles), 0) AS n_published",
            "count_if(problem = 'too_late') AS n_too_late",
            "count_if(problem = 'dated_ahead') AS n_dated_ahead",
        )
    )
    return counts.selectExpr(
        "*", "n_articles - n_published - n_too_late - n_dated_ahead AS n_missed"
    )


def _read_landed_articles(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot of the articles currently at ``path``. A stream started afterwards sees all of them."""
    return spark.read.schema(SCHEMAS["news_articles"]).parquet(path)


def _read_quarantined_records(job: StreamJob) -> DataFrame:
    """Return the distinct records quarantined by a finished job, and log their count per problem."""
    records = job.read_rejected().select("url", "article_id", "problem").distinct()
    log.info(
        "Records set aside: %s", dict(records.groupBy("problem").count().collect())
    )
    return records


def stream_fresh_links(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon_days: int = DAYS,
    batch_days: int = 31,
    inbox: str | None = None,
    audit: bool = False,
) -> DataFrame:
    """Stream the articles into ``fresh_links``, and return the emitted article IDs and quarantined count per URL.

    Articles are replayed in ``loaded_at`` order, ``batch_days`` at a time, unless a landing folder ``inbox`` is given.
    With ``audit``, all articles are reread and URLs that only arrived behind the watermark go to ``missed_links``.
    """
    folder = resolve_output_folder(spark, out_dir, "stream-fresh-links")
    raw_articles = (
        _read_landed_articles(spark, inbox or input_path(data_dir, "news_articles"))
        if audit
        else None
    )
    articles = read_ordered_stream(
        spark, data_dir, "news_articles", folder, "loaded_at", batch_days, inbox
    )
    job = start_fresh_links(articles, folder, horizon_days)
    # A URL is emitted at most once per horizon, so each list is short and publication order matches emission order.
    sorted_ids_expr = "sort_array(collect_list(struct(published_at, article_id))).article_id AS passed_ids"
    emitted_links = job.result().groupBy("url").agg(F.expr(sorted_ids_expr))
    if audit:
        report(
            missed_links(emitted_links, raw_articles, horizon_days),
            folder,
            "missed links",
        )
    return emitted_links.join(
        _read_quarantined_records(job).groupBy("url").count(), "url", "full"
    ).selectExpr(
        "url",
        "coalesce(passed_ids, array()) AS passed_ids",
        "coalesce(count, 0) AS n_set_aside",
    )


def stream_closed_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COLLECTION_START,
    wait_days: int = DAYS,
    batch_days: int = 92,
    inbox: str | None = None,
) -> DataFrame:
    """Stream the articles into final counts per source for each week that the watermark has closed.

    Articles are replayed in ``loaded_at`` order, ``batch_days`` at a time, unless a landing folder ``inbox`` is given.
    """
    folder = resolve_output_folder(spark, out_dir, "stream-closed-weeks")
    articles = read_ordered_stream(
        spark, data_dir, "news_articles", folder, "loaded_at", batch_days, inbox
    )
    job = start_closed_weeks(articles, folder, start, wait_days)
    weekly_counts = job.result()
    _read_quarantined_records(job)
    return weekly_counts


def closed_weeks_audit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start: date = COLLECTION_START,
    wait_days: int = DAYS,
    batch_days: int = 92,
    inbox: str | None = None,
) -> DataFrame:
    """Report how many articles are missing from the published count of each closed week and source, and why.

    Takes the same options as ``stream_closed_weeks``, which runs first to bring ``out_dir`` up to date.
    """
    raw_articles = _read_landed_articles(
        spark, inbox or input_path(data_dir, "news_articles")
    )
    published_counts = stream_closed_weeks(
        spark, data_dir, out_dir, start, wait_days, batch_days, inbox
    )
    return reconcile_weekly_counts(published_counts, raw_articles, start, wait_days)
