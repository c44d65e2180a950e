"""Read the raw documents of all feeds and cache the latest response per request."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.sql import is_in
from scorevane.operators.layout import (
    broadcast_if_small,
    repartition_if_underparallelized,
)
from scorevane.operators.selection import last_per_key
from scorevane.sources.formats import publish
from scorevane.sources.inputs import read_input
from scorevane.workspace import resolve_output_folder

# Sort key that orders documents from oldest to newest.
FETCH_ORDER = "fetched_at, document_id"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the macro documents, repartitioning if needed so that parsing uses every core."""
    return repartition_if_underparallelized(
        read_input(spark, data_dir, "macro_documents"), "document_id"
    )


def filter_by_feeds(documents: DataFrame, feeds: Iterable[str]) -> DataFrame:
    """Return the documents that belong to the given feeds."""
    return documents.filter(is_in("feed", feeds))


def get_latest_responses(documents: DataFrame) -> DataFrame:
    """Return the latest non-empty document per ``url``, with its ``cache_key`` and fetch counts."""
    has_content_expr = "coalesce(octet_length(body) > 0 OR octet_length(workbook) > 0, false) AS answered"
    latest = last_per_key(
        documents.selectExpr("url", "fetched_at", "document_id", has_content_expr),
        ["url"],
        f"answered, {FETCH_ORDER}",
        "count(*) AS n_fetches",
        "count_if(NOT answered) AS n_empty",
    )
    # Deduplicate on a narrow projection and join back to avoid sorting the document bodies.
    latest_ids = broadcast_if_small(
        latest.filter("answered").select("document_id", "n_fetches", "n_empty")
    )
    return documents.join(latest_ids, "document_id").selectExpr(
        "sha2(url, 256) AS cache_key", "*"
    )


def response_cache_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest response per request, keyed by URL hash, and return the cache index."""
    responses = get_latest_responses(
        read_input(spark, data_dir, "macro_documents")
    ).sortWithinPartitions("cache_key")
    cache = publish(
        responses,
        resolve_output_folder(spark, out_dir, "response-cache"),
        "response_cache.parquet",
    )
    return cache.selectExpr(
        "url", "cache_key", "document_id", "feed", "fetched_at", "n_fetches", "n_empty"
    )
