"""Apply vectorized functions to a DataFrame in Arrow batches of bounded size."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scorevane.llm.arrays import chunk_by_weight, find_run_offsets

# Small enough that the arrays for one chunk of text fit in the CPU cache.
CHUNK_BYTES = 1 << 20

BatchColumns = Sequence[pa.Array | np.ndarray | list]


class _SelfContainedPickle:
    """Wrapper that unpickles to the wrapped value, even where this package isn't installed."""

    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self.pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an instance of a class defined in this package."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(value))


def build_record_batch(columns: BatchColumns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns in schema order, casting each to its field type."""
    return pa.record_batch(
        [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(columns, schema, strict=True)
        ],
        schema=schema,
    )


def text_portions(
    batches: Iterable[pa.RecordBatch], text: str, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``size`` bytes in the ``text`` column. Values are never split."""
    for batch in batches:
        for row_slice in chunk_by_weight(
            pc.binary_length(batch[text]).fill_null(0).to_numpy(), size
        ):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the integer column ``key`` so that all rows for a key are in the same batch."""
    pending = []
    for batch in filter(len, batches):
        last_group_start = find_run_offsets(batch[key].to_numpy())[-2]
        if last_group_start or (pending and pending[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[BatchColumns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            build_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Apply ``func`` to each size-bounded batch of texts and return the resulting rows."""
    return map_batches(
        df, lambda batches: map(func, text_portions(batches, text)), schema
    )


def with_text_columns(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], BatchColumns],
    schema: str,
    text: str = "text",
) -> DataFrame:
    """Append the columns that ``func`` computes for each batch of texts, replacing columns with the same name."""
    added_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(added_schema)
    # ``mapInArrow`` doesn't support column names that contain dots or backticks.
    renamed_df = df.toDF(
        *(
            name if name.isidentifier() else f"column {i}"
            for i, name in enumerate(df.columns)
        )
    )
    passthrough_schema = renamed_df.drop(*added_schema.names).schema

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_portions(batches, text):
            columns = (
                batch.select(passthrough_schema.names).columns
                + build_record_batch(func(batch), arrow_schema).columns
            )
            yield pa.record_batch(
                columns, names=passthrough_schema.names + added_schema.names
            )

    result_df = renamed_df.mapInArrow(
        append_columns, StructType(passthrough_schema.fields + added_schema.fields)
    )
    return result_df.toDF(*df.drop(*added_schema.names).columns, *added_schema.names)
