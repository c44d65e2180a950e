"""Persistent tables keyed by URL and bucketed so joins don't shuffle stored rows. Assumes a single writer at a time."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from scorevane.functions.sql import is_in, literal
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.selection import last_per_key
from scorevane.sources import files

BUCKETS = 16


class BucketedLinkTable:
    """An append-only Parquet table bucketed by ``url``.

    Spark joins and aggregates a bucketed table without shuffling it, so a run shuffles only its own links regardless
    of table size. Each bucket is also a partition, which enables partition pruning on lookups.

    Each task processes one bucket. The bucket count is fixed at creation, so allow about one per ten million expected
    links. It is saved in the table directory so that later sessions can re-register the table in their catalog.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int = BUCKETS
    ):
        if buckets < 1:
            raise ValueError(f"A table needs at least one bucket, not {buckets}.")
        location = files.qualify_path(spark, path)
        if not files.exists(spark, f"{location}/_buckets"):
            files.write_text(spark, f"{location}/_buckets", str(buckets))
        self.spark = spark
        self.buckets = int(files.read_text(spark, f"{location}/_buckets"))
        self.name = (
            f"links_{hashlib.sha256(location.encode()).hexdigest()[:16]}_{self.buckets}"
        )
        # Match Spark's bucketing hash so that each partition holds exactly one bucket.
        self._part = f"pmod(hash(url), {self.buckets})"
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema}, part INT) USING parquet PARTITIONED BY (part)
                CLUSTERED BY (url) SORTED BY (url) INTO {self.buckets} BUCKETS LOCATION {literal(location)}"""
        )
        spark.catalog.recoverPartitions(self.name)

    def rows(self, only: DataFrame | None = None) -> DataFrame:
        """Return all stored rows, optionally filtered to the URLs in ``only``."""
        self.spark.catalog.refreshTable(self.name)
        df = self.spark.table(self.name)
        if only is not None:
            lookup_urls = broadcast_if_small(only.select("url").distinct())
            partition_ids = [
                partition_id
                for (partition_id,) in lookup_urls.selectExpr(self._part)
                .distinct()
                .collect()
            ]
            df = df.filter(is_in("part", partition_ids or [None])).join(
                self._beside(lookup_urls), "url", "left_semi"
            )
        return df.drop("part")

    def append(self, df: DataFrame) -> None:
        """Append rows, writing one new file per affected bucket. Existing files are not modified."""
        *columns, _ = self.spark.table(self.name).columns
        self._beside(df).selectExpr(*columns, self._part).write.insertInto(self.name)

    def _beside(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.buckets, "url")


class MergeOnReadLinkTable(BucketedLinkTable):
    """A link table deduplicated on read. The last row per URL by ``order`` is current, so appends are idempotent."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: str,
        buckets: int = BUCKETS,
    ):
        super().__init__(spark, path, schema, buckets)
        self.order = order

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the latest row per URL, optionally filtered to the URLs in ``only``. Stored rows are not shuffled."""
        return last_per_key(self.rows(only), ["url"], self.order)


class VisitedSet(BucketedLinkTable):
    """The distinct URLs visited so far, each with the ``run_no`` that added it."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        super().__init__(
            spark, f"{folder}/visited_links", "url STRING, run_no INT", buckets
        )

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        """Return whether a visited set exists in ``folder``."""
        return files.exists(spark, f"{folder}/visited_links/_buckets")

    def unvisited(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``url`` is not stored. Deduplicate by URL first to avoid skew from hot keys."""
        return self._beside(df).join(
            self.rows().select("url").hint("merge"), "url", "left_anti"
        )

    def add(self, df: DataFrame, run_no: int) -> None:
        """Insert new URLs, skipping null and empty ones. This is idempotent."""
        new_urls = self.unvisited(df.filter("url != ''").select("url").distinct())
        self.append(new_urls.selectExpr("url", f"{run_no} AS run_no"))

    def take_over(self, other: "VisitedSet") -> None:
        """Copy the URLs found only in ``other``, preserving their ``run_no``. ``other`` is not modified."""
        self.append(self.unvisited(other.rows()))
