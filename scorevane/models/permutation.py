"""Permutation feature importance for an additive model, permuting across all rows regardless of dataset size."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorevane.functions.sql import exprs, quote
from scorevane.models.additive import AdditiveModel
from scorevane.operators.columns import feature_name_expr
from scorevane.operators.matrices import list_column_to_matrix
from scorevane.operators.ordering import with_running_total

# Number of destination rows per block that a task processes at a time. It doesn't affect the permutations.
PERMUTATION_SAMPLE_ROWS = 1024
FEISTEL_ROUNDS = 6


def permute_indices(
    indices: np.ndarray, n_rows: int, seed: int, repeat: int
) -> np.ndarray:
    """Map ``indices`` through a pseudo-random permutation of 0 .. n_rows - 1.

    A Feistel network permutes all integers of a fixed bit width and is reapplied to any out-of-range result
    (cycle walking). Each index is mapped independently, so no task has to materialize the whole permutation.
    """
    half_bits = max((n_rows.bit_length() + 1) // 2, 4)
    round_keys = (
        np.random.default_rng([seed % 2**64, repeat]).integers(
            2**64, size=(FEISTEL_ROUNDS, 2), dtype=np.uint64
        )
        | 1
    )
    indices, pending = indices.astype(np.uint64), np.arange(len(indices))
    while len(pending):
        high = indices[pending] >> half_bits
        low = indices[pending] % (1 << half_bits)
        for offset, multiplier in round_keys:
            hashed = (low + offset) * multiplier
            high, low = low, high ^ (
                (hashed ^ hashed >> 32) * multiplier >> 64 - half_bits
            )
        indices[pending] = high << half_bits | low
        pending = pending[indices[pending] >= n_rows]
    return indices.astype(np.int64)


def compute_permutation_r2_drops(
    df: DataFrame,
    n_rows: int,
    model: AdditiveModel,
    target: str,
    key: str,
    n_repeats: int,
    seed: int,
) -> DataFrame:
    """Compute the drop in R-squared over ``n_rows`` rows when a feature is permuted, per ``feature`` and ``repeat_no``.

    Rows are indexed once, ordered by the unique ``key``. Each repeat draws a new permutation of all indices and
    routes every row's terms to its permuted index. Because the model is additive, permuting a feature changes
    only its own term, so one permutation can be reused for all features.
    """
    n_features = len(model.features)

    def emit_permuted_terms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices = batch["before"].to_numpy()
            values = list_column_to_matrix(batch["values"], n_features + 1)
            terms = np.column_stack(
                [model.effects(values[:, :-1]), values[:, -1] - model.intercept]
            )
            terms = pa.array(map(np.ndarray.tobytes, terms), pa.binary())
            # Repeat 0 is the unpermuted baseline: a row's terms and target stay at its own index.
            for repeat in range(n_repeats + 1):
                block, slot = np.divmod(
                    (
                        permute_indices(indices, n_rows, seed, repeat)
                        if repeat
                        else indices
                    ),
                    PERMUTATION_SAMPLE_ROWS,
                )
                yield pa.record_batch(
                    {
                        "block": block,
                        "slot": repeat * PERMUTATION_SAMPLE_ROWS + slot,
                        "terms": terms,
                    }
                )

    def compute_block_errors(block: pa.Table) -> pa.Table:
        terms = np.frombuffer(b"".join(block.sort_by("slot")["terms"].to_pylist()))
        baseline, *permutations = terms.reshape(n_repeats + 1, -1, n_features + 1)
        y_true = baseline[:, -1]
        residuals = baseline[:, -1] - baseline[:, :-1].sum(axis=1)
        deltas = ((baseline - permuted)[:, :-1] for permuted in permutations)
        added_sse = [
            2 * residuals @ delta + np.einsum("rf,rf->f", delta, delta)
            for delta in deltas
        ]
        totals = {
            "n": len(y_true),
            "sse": residuals @ residuals,
            "y": y_true.sum(),
            "yy": y_true @ y_true,
        }
        return pa.Table.from_pylist([totals | {"added": np.ravel(added_sse)}])

    values_sql = ", ".join(
        f"double({quote(name)})" for name in (*model.features, target)
    )
    df = df.selectExpr(
        "0 AS everything", f"{quote(key)} AS key", f"array({values_sql}) AS values"
    )
    indexed_df = with_running_total(df, ["everything"], ["key"], "1").select(
        "before", "values"
    )
    blocks = indexed_df.mapInArrow(
        emit_permuted_terms, "block BIGINT, slot BIGINT, terms BINARY"
    ).groupBy("block")
    blocks = blocks.applyInArrow(
        compute_block_errors,
        "n BIGINT, sse DOUBLE, y DOUBLE, yy DOUBLE, added ARRAY<DOUBLE>",
    )
    by_case = blocks.selectExpr(
        "n", "sse", "y", "yy", "posexplode(added) AS (case_no, added)"
    ).groupBy("case_no")
    tss_expr = "(sum(yy) - sum(y) * sum(y) / sum(n))"

    def r2_expr(sse_expr: str) -> str:
        return f"IF({tss_expr} > 1e-12 * sum(yy), 1 - {sse_expr} / {tss_expr}, double({sse_expr} <= 1e-12 * sum(yy)))"

    r2_drops_df = by_case.agg(
        *exprs(
            f"case_no % {n_features} AS feature_no",
            f"int(case_no div {n_features}) + 1 AS repeat_no",
            "sum(n) AS n_valid",
            f"{r2_expr('sum(sse)')} AS r2_base",
            f"{r2_expr('sum(sse)')} - {r2_expr('sum(sse + added)')} AS r2_drop",
        )
    )
    return r2_drops_df.selectExpr(
        f"{feature_name_expr(model.features)} AS feature",
        "repeat_no",
        "n_valid",
        "r2_base",
        "r2_drop",
    )
