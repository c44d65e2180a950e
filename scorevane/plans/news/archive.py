"""Maintain the news archive, with one row per URL, and find crawled URLs that are missing from the news files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.sql import exprs
from scorevane.plans.news.articles import get_first_record_per_url, filter_has_url
from scorevane.plans.news.collectors import extract_crawled_records, read_pages
from scorevane.sources import files
from scorevane.sources.inputs import read_input
from scorevane.sources.link_tables import BUCKETS, MergeOnReadLinkTable, VisitedSet
from scorevane.workspace import checkpoint, resolve_output_folder

ARCHIVE_SCHEMA = (
    "url STRING, origin STRING, published_at TIMESTAMP_NTZ, source STRING, title STRING"
)
FIELDS = ("origin", "published_at", "source", "title")


def open_archive(
    spark: SparkSession, folder: str, buckets: int = BUCKETS
) -> MergeOnReadLinkTable:
    """Open the archive in ``folder``, which is empty until the first merge.

    Merges only fill nulls, so the row with the most non-null fields is the current version.
    """
    non_null_count = " + ".join(f"int({name} IS NOT NULL)" for name in FIELDS)
    return MergeOnReadLinkTable(
        spark, f"{folder}/news_archive", ARCHIVE_SCHEMA, non_null_count, buckets
    )


def coalesce_link_records(records: DataFrame) -> DataFrame:
    """Deduplicate crawled records by URL, keeping each field's first non-null value by collector, page and position."""
    with_sort_key = records.selectExpr(
        "*", "channel AS origin", "struct(channel_no, page_id, position) AS place"
    )
    first_non_null_exprs = (
        f"min_by({name}, IF({name} IS NULL, NULL, place)) AS {name}" for name in FIELDS
    )
    return with_sort_key.groupBy("url").agg(*exprs(*first_non_null_exprs))


def upsert_links(archive: MergeOnReadLinkTable, links: DataFrame) -> None:
    """Insert new links and fill the null fields of existing ones. Only changed rows are written."""
    fills_null_field = " OR ".join(
        f"stored.{name} IS NULL AND {name} IS NOT NULL" for name in FIELDS
    )
    links = checkpoint(links.select("url", *FIELDS))
    existing = archive.read(only=links).selectExpr("url", "struct(*) AS stored")
    changed = links.join(existing, "url", "left").filter(fills_null_field)
    archive.append(
        changed.selectExpr(
            "url", *(f"coalesce(stored.{name}, {name}) AS {name}" for name in FIELDS)
        )
    )


def news_archive_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    buckets: int = BUCKETS,
    start_from: str | None = None,
) -> DataFrame:
    """Upsert the news files and then the crawled records into the stored archive, and return it.

    ``buckets`` sets the bucket count of a new archive; use about one per ten million links. ``start_from`` seeds it
    with the current rows of the archive in that folder, to drop superseded rows, compact small files or rebucket.
    """
    if start_from and not files.exists(spark, f"{start_from}/news_archive"):
        raise FileNotFoundError(f"There is no archive in {start_from}.")
    archive = open_archive(
        spark, resolve_output_folder(spark, out_dir, "news-archive"), buckets
    )
    if start_from:
        upsert_links(archive, open_archive(spark, start_from).read())
    upsert_links(
        archive,
        get_first_record_per_url(
            read_input(spark, data_dir, "news_articles")
        ).selectExpr("*", "'file' AS origin"),
    )
    upsert_links(
        archive,
        coalesce_link_records(extract_crawled_records(read_pages(spark, data_dir))),
    )
    return archive.read()


def _open_existing_visited_set(spark: SparkSession, folder: str) -> VisitedSet:
    if not VisitedSet.exists(spark, folder):
        raise FileNotFoundError(f"There is no visited set in {folder}.")
    return VisitedSet(spark, folder)


def visited_links_job(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str | None = None,
    buckets: int = BUCKETS,
    backfill_before: date = date(2024, 10, 1),
    start_from: str | None = None,
) -> DataFrame:
    """Add the links from the news files, or from the file ``source``, to the visited set in ``out_dir`` and return it.

    A new set is seeded from the set in the folder ``start_from``, to compact small files or rebucket, or else
    backfilled with the articles loaded before ``backfill_before``. Each link records the number of the run that
    added it. Pass the output folder to ``new_urls`` as ``visited_dir``.
    """
    seed_set = start_from and _open_existing_visited_set(spark, start_from)
    visited = VisitedSet(
        spark, resolve_output_folder(spark, out_dir, "visited-links"), buckets
    )
    if seed_set:
        visited.take_over(seed_set)
    articles = read_input(spark, data_dir, "news_articles", source)
    (last_run_no,) = visited.rows().selectExpr("coalesce(max(run_no), 0)").first()
    if not last_run_no and not source:
        is_backfill = f"date(loaded_at) < DATE'{backfill_before}'"
        visited.add(articles.filter(is_backfill), 1)
        articles = articles.filter(f"({is_backfill}) IS NOT TRUE")
        last_run_no = 1
    visited.add(articles, last_run_no + 1)
    return visited.rows()


def new_urls(
    spark: SparkSession, data_dir: str, visited_dir: str | None = None
) -> DataFrame:
    """Return crawled URLs missing from the news files, with their occurrence count, channel count and first fetch time.

    Passing the ``visited_dir`` maintained by ``visited_links_job`` avoids reading and shuffling the news files.
    """
    crawled_urls = extract_crawled_records(read_pages(spark, data_dir)).groupBy("url")
    crawled_urls = crawled_urls.agg(
        *exprs(
            "count(*) AS sightings",
            "bit_count(bit_or(shiftleft(1, channel_no))) AS n_channels",
            "min(fetched_at) AS first_fetched_at",
        )
    )
    if visited_dir:
        return _open_existing_visited_set(spark, visited_dir).unvisited(crawled_urls)
    known_urls = (
        filter_has_url(read_input(spark, data_dir, "news_articles"))
        .select("url")
        .distinct()
    )
    return crawled_urls.join(known_urls, "url", "left_anti")
