"""Sources and sinks shared by the streaming jobs."""

import logging
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from scorevane.session import is_local, session_settings
from scorevane.sources import files
from scorevane.sources.csv_records import get_max_partition_bytes
from scorevane.sources.growing_tables import SnapshotTable, MergeOnReadTable
from scorevane.sources.inputs import input_path, read_input

log = logging.getLogger(__name__)

# Keyword arguments for ``DataStreamWriter.trigger``. By default a job processes all available data and stops.
Trigger = Mapping[str, object]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

DEFAULT_NUM_BATCHES = 3
# Maximum batch size, which bounds how much input is reprocessed after a restart.
BATCH_BYTES = 16 * 1024**3
# A shuffle is worthwhile if a batch's input splits would use less than this fraction of the cores.
REPARTITION_THRESHOLD = 0.7
REPORT_INTERVAL_SECONDS = 5

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StateMetrics:
    """Per-batch counts of state rows retained (``remembered``) and evicted (``forgotten``), and of late rows dropped."""

    batch_no: int
    remembered: int
    forgotten: int
    behind_watermark: int


@dataclass(frozen=True)
class StreamJob:
    """Running streaming queries, with readers for their output table and any quarantined rows."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    read_rejected: Callable[[], DataFrame] | None = None

    def state_reports(self) -> list[StateMetrics]:
        """Return state metrics for each recent batch of the first query, if it is stateful."""
        metric_names = "numRowsTotal", "numRowsRemoved", "numRowsDroppedByWatermark"
        return [
            StateMetrics(
                progress.batchId,
                *(
                    sum(operator[name] for operator in progress.stateOperators)
                    for name in metric_names
                ),
            )
            for progress in self.queries[0].recentProgress
            if progress.stateOperators and "addBatch" in progress.durationMs
        ]

    def result(self) -> DataFrame:
        """Await termination, logging state metrics, and return the output table. If one query fails, all are stopped."""
        try:
            active_queries, last_logged_batch = self.queries, -1
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(REPORT_INTERVAL_SECONDS)
                ]
                for metrics in (
                    metrics
                    for metrics in self.state_reports()
                    if metrics.batch_no > last_logged_batch
                ):
                    log.log(
                        logging.WARNING if metrics.behind_watermark else logging.INFO,
                        "%s",
                        metrics,
                    )
                    last_logged_batch = metrics.batch_no
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


def read_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    batches: int = DEFAULT_NUM_BATCHES,
    spread_by: str | None = None,
) -> DataFrame:
    """Read an input table as a stream of about ``batches`` batches, or more to keep each under ``BATCH_BYTES``.

    A table stored as a directory is streamed in place, so files added at any time arrive as new batches.
    A batch consists of one or more whole files. If those are too few to use all cores, the rows are repartitioned
    by the unique column ``spread_by``, when given. The shuffle is worthwhile before an expensive transformation.
    """
    table = read_input(spark, data_dir, name)
    path = input_path(data_dir, name)

    def write_splits(target: str) -> None:
        table.repartition(batches * max(table.rdd.getNumPartitions(), 1)).write.parquet(
            target, "overwrite"
        )

    if files.exists(spark, f"{folder}/arrivals") or not files.is_directory(spark, path):
        path = split_table_once(spark, path, folder, write_splits)
    total_bytes = files.total_bytes(spark, path)
    num_cores = spark.sparkContext.defaultParallelism
    batch_bytes = min(total_bytes // batches + 1, BATCH_BYTES)
    stream = (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )
    if spread_by is None or not total_bytes:
        return stream
    num_files = len(spark.read.schema(table.schema).parquet(path).inputFiles())
    splits_per_batch = batch_bytes * max(
        num_files / total_bytes, 1 / get_max_partition_bytes(spark)
    )
    return (
        stream.repartition(num_cores, spread_by)
        if splits_per_batch < REPARTITION_THRESHOLD * num_cores
        else stream
    )


def split_table_once(
    spark: SparkSession, path: str, folder: str, deal: Callable[[str], None]
) -> str:
    """Split the table at ``path`` into files by calling ``deal``, and return the staging directory.

    The split runs only once, so a ``ValueError`` is raised if the table has changed since.
    """
    staging_dir = f"{folder}/arrivals"
    marker_path = f"{folder}/arrivals.dealt"
    if not files.exists(spark, marker_path):
        deal(staging_dir)
        files.write_text(spark, marker_path, files.fingerprint(spark, path))
    if files.read_text(spark, marker_path) != files.fingerprint(spark, path):
        raise ValueError(
            f"{path} was replaced after the stream in {folder} began. Keep a growing table in a folder."
        )
    return staging_dir


def _session_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> AbstractContextManager:
    return session_settings(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


def use_rocksdb_state_store(spark: SparkSession) -> AbstractContextManager:
    """Use the RocksDB state store for queries started in this context, unless the session already configures one.

    State with one row per URL or article would not fit on the JVM heap.
    """
    return _session_defaults(spark, _ROCKSDB_STATE_SETTINGS)


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, path: str, trigger: Trigger
) -> StreamingQuery:
    # Stateful stages aren't coalesced, and Spark's default of 200 state stores would overload a single machine.
    shuffle_conf = (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if is_local(spark)
        else {}
    )
    with _session_defaults(spark, shuffle_conf):
        return (
            writer.option("checkpointLocation", f"{path}.progress")
            .trigger(**trigger)
            .start()
        )


def start_append_sink(rows: DataFrame, path: str, trigger: Trigger) -> StreamJob:
    """Append a stream to a Parquet table. Spark's file sink commits each batch's files exactly once."""
    query = _start_query(
        rows.sparkSession,
        rows.writeStream.format("parquet").option("path", path),
        path,
        trigger,
    )
    return StreamJob(
        [query], lambda: rows.sparkSession.read.schema(rows.schema).parquet(path)
    )


def start_write_once_sink(rows: DataFrame, path: str, trigger: Trigger) -> StreamJob:
    """Write each batch to its own Parquet directory, exactly once.

    On restart, Spark's file sink skips a batch that it wrote just before stopping, so that batch never advances the
    watermark. This sink recomputes the batch, so the same windows close with or without a restart.
    """
    table = SnapshotTable(rows.sparkSession, path, rows.schema)
    query = start_foreach_batch(
        rows, path, lambda batch, batch_id: table.write(batch, batch_id + 1), trigger
    )
    return StreamJob([query], table.read_all)


def start_upsert_sink(
    aggregates: DataFrame, path: str, keys: Sequence[str], trigger: Trigger
) -> StreamJob:
    """Upsert a streaming aggregate into a table, appending only the groups updated in each batch."""
    table = MergeOnReadTable(
        aggregates.sparkSession,
        path,
        aggregates.selectExpr("*", "0L AS batch_no").schema,
        keys,
        "batch_no",
    )

    def upsert_batch(updates: DataFrame, batch_id: int) -> None:
        table.append(updates.selectExpr("*", f"{batch_id}L AS batch_no"))

    writer = aggregates.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return StreamJob(
        [_start_query(aggregates.sparkSession, writer, path, trigger)],
        lambda: table.read().drop("batch_no"),
    )


def start_foreach_batch(
    rows: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch and its ID. The last batch may be reprocessed after a restart."""
    return _start_query(
        rows.sparkSession, rows.writeStream.foreachBatch(process_batch), path, trigger
    )
