"""Key and join helpers that handle null ids, duplicate rows and data skew."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.selection import first_per_key

# Ids may be null or duplicated. Including a text hash ensures that only interchangeable rows share a key.
DOCUMENT_KEY = {
    "id": "coalesce(bigint(doc_id), xxhash64(text))",
    "variant": "hash(text)",
}


def select_with_key(
    df: DataFrame, key_exprs: Mapping[str, str], *columns: str
) -> DataFrame:
    """Select each key expression aliased to its name, followed by ``columns``."""
    return df.selectExpr(
        *(f"{expression} AS {name}" for name, expression in key_exprs.items()), *columns
    )


def join_group_aggregates(
    df: DataFrame, aggregates_df: DataFrame, join_key: str | list[str]
) -> DataFrame:
    """Join rows to their per-key aggregates while allowing Spark to split skewed keys across tasks.

    Spark skips skew join optimization when one side reuses the partitioning of an aggregation. The coalesce
    merges no partitions; it only discards that output partitioning.
    """
    return df.join(aggregates_df.coalesce(2**31 - 1), join_key)


def deduplicate_by_doc_id(documents: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the minimum ``text``. Only rows with duplicate ids are shuffled."""
    duplicate_ids = broadcast_if_small(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    deduplicated_df = first_per_key(
        documents.join(duplicate_ids, "doc_id", "semi"),
        ["doc_id"],
        "text IS NULL, text",
    )
    return documents.join(duplicate_ids, "doc_id", "anti").unionByName(deduplicated_df)
