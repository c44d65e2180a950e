"""Snapshot and merge-on-read tables built on plain Parquet writes. Neither modifies or deletes files, so an
interrupted write leaves the table readable. Both assume a single writer."""

import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from scorevane.functions.sql import is_in
from scorevane.operators.layout import broadcast_if_small
from scorevane.operators.selection import last_per_key
from scorevane.sources import files


def _to_nullable_schema(schema: StructType | str) -> StructType:
    return (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()


def month_partition_expr(date_expr: str) -> str:
    """Build a year-month partition expression (e.g. 202403) for a table keyed by date."""
    return f"year({date_expr}) * 100 + month({date_expr})"


@dataclass(frozen=True)
class SnapshotTable:
    """A table of versioned Parquet snapshots, each written in full and committed by Spark's ``_SUCCESS`` marker.

    Without a ``schema``, snapshots keep the schema of the written rows, and reading requires at least one snapshot.
    """

    spark: SparkSession
    path: str
    schema: StructType | str | None = None

    def last_number(self) -> int:
        """Return the latest snapshot version, or 0 if there is none."""
        return int(next(self._complete(), "0").partition("-")[0])

    def read(self) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame if there is none."""
        return self._open(islice(self._complete(), 1))

    def read_all(self) -> DataFrame:
        """Read the union of all snapshots."""
        return self._open(self._complete())

    def write(self, rows: DataFrame, version: int | None = None) -> None:
        """Write the next snapshot. Streaming callers pass ``version`` to make batch replays idempotent."""
        latest_version = self.last_number()
        if version is not None and version <= latest_version:
            # A replayed batch must still be evaluated so that the stream's state and watermark include it.
            rows.write.save(format="noop", mode="append")
            return
        conformed = rows.to(_to_nullable_schema(self.schema)) if self.schema else rows
        writer = conformed.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(
            f"{self.path}/{version or latest_version + 1:012d}-{uuid.uuid4().hex[:8]}"
        )

    def _complete(self) -> Iterator[str]:
        snapshot_names = (
            name
            for name in files.list_names_descending(self.spark, self.path)
            if name[0].isdigit()
        )
        return (
            name
            for name in snapshot_names
            if files.exists(self.spark, f"{self.path}/{name}/_SUCCESS")
        )

    def _open(self, snapshot_names: Iterator[str]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(f"{self.path}/{name}" for name in snapshot_names))


@dataclass(frozen=True)
class MergeOnReadTable:
    """An append-only table of upserts, deduplicated on read to the latest row per key by ``order``.

    Appends are therefore idempotent, and an interrupted job can simply be rerun. Files are partitioned by
    ``part``, a low-cardinality integer expression over the keys, so that lookups can prune partitions.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    keys: Sequence[str]
    order: str
    part: str = "0"

    def append(self, rows: DataFrame) -> None:
        """Append rows without reading the existing data."""
        with_partition = rows.to(_to_nullable_schema(self.schema)).selectExpr(
            "*", f"{self.part} AS part"
        )
        with_partition.hint("rebalance", "part").write.parquet(
            self.path, "append", "part"
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key. ``only`` filters by non-null values of the key columns that ``part`` uses."""
        exists = files.exists(self.spark, self.path)
        rows = self.spark.read.schema(
            _to_nullable_schema(self.schema).add("part", "integer")
        ).parquet(*[self.path] * exists)
        if only is not None and exists:
            lookup_keys = broadcast_if_small(only.distinct())
            partitions = [
                partition
                for (partition,) in lookup_keys.selectExpr(self.part)
                .distinct()
                .collect()
            ]
            rows = rows.filter(is_in("part", partitions or [None])).join(
                lookup_keys, only.columns, "left_semi"
            )
        return last_per_key(rows.drop("part"), self.keys, self.order).select(
            *_to_nullable_schema(self.schema).names
        )
