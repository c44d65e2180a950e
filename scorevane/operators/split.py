"""Deterministic train/holdout splits of an exact size."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorevane.functions.sql import literal, quote
from scorevane.operators.ordering import smallest_n_condition
from scorevane.workspace import checkpoint


def with_split(
    df: DataFrame,
    seed: int,
    fraction: float = 0.2,
    holdout_label: str = "test",
    key: str = "row_id",
) -> DataFrame:
    """Add ``split``: ``holdout_label`` for exactly ceil(fraction * n) rows and 'train' for the rest.

    Holdout rows are those with the smallest seeded hash of the unique ``key``, so the split is
    independent of row order and partitioning, and stable across task retries.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The held-out share must lie between 0 and 1, not {fraction}."
        )
    exact_fraction = Fraction(str(fraction))
    is_holdout = smallest_n_condition(
        df, f"xxhash64({seed}L, {quote(key)})", lambda n: math.ceil(exact_fraction * n)
    )
    return df.withColumn(
        "split", F.expr(f"IF({is_holdout}, {literal(holdout_label)}, 'train')")
    )


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_id`` if absent. Generated IDs are checkpointed so they stay stable across actions."""
    if "row_id" in df.columns:
        return df
    return checkpoint(df.selectExpr("monotonically_increasing_id() AS row_id", "*"))
