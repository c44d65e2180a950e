"""Distributed aggregation of NumPy statistics, such as cross-product matrices, over a DataFrame."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

CHUNK_VALUES = 32_768
# Each task emits a full-size array, so cap the task count for scans with many input splits.
MAX_TASKS, MAX_TASKS_PER_CORE = 1000, 4
_CHUNK_SCHEMA = "chunk BIGINT, task BIGINT, data BINARY"


def batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Convert Arrow columns to a matrix of doubles, mapping nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in batch.columns], dtype=float
    ).T


def list_column_to_matrix(
    list_column: pa.Array | pa.ChunkedArray, width: int
) -> np.ndarray:
    """Convert a list column with ``width`` doubles per row to a matrix, mapping nulls to NaN."""
    return (
        pc.list_flatten(list_column).to_numpy(zero_copy_only=False).reshape(-1, width)
    )


def sum_over_rows(
    df: DataFrame,
    statistic_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Sum ``statistic_fn(matrix)``, an array of the given shape, over all batches of an all-numeric DataFrame.

    Each task computes a partial sum. The partial sums are split into chunks, shuffled and added in a
    deterministic order, so the driver collects only one array of ``shape`` regardless of the task count.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += statistic_fn(batch_to_matrix(batch))
        partition_id = TaskContext.get().partitionId()
        for start in range(0, total.size, CHUNK_VALUES):
            yield _make_chunk_batch(
                start, partition_id, total.ravel()[start : start + CHUNK_VALUES]
            )

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    partial_df = renamed_df.coalesce(
        max(MAX_TASKS, num_cores * MAX_TASKS_PER_CORE)
    ).mapInArrow(sum_partition, _CHUNK_SCHEMA)
    summed_df = (
        partial_df.repartition("chunk")
        .sortWithinPartitions("chunk", "task")
        .mapInArrow(_sum_chunks, _CHUNK_SCHEMA)
    )
    result = np.zeros(shape)
    for chunk in summed_df.toArrow().to_pylist():
        values = np.frombuffer(chunk["data"])
        result.ravel()[chunk["chunk"] : chunk["chunk"] + len(values)] = values
    return result


def _make_chunk_batch(
    start: int, partition_id: int, values: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"chunk": [start], "task": [partition_id], "data": [values.tobytes()]}
    )


def _sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    for start, partials in itertools.groupby(rows, key=lambda row: row["chunk"]):
        yield _make_chunk_batch(
            start, 0, sum(np.frombuffer(partial["data"]) for partial in partials)
        )
