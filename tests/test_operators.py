"""Operator tests on synthetic data with a hot key, null keys and ties."""

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scorevane.operators import (
    columns,
    correlation,
    curves,
    layout,
    ordering,
    ranks,
    selection,
)
from scorevane.operators.chains import find_reachable_nodes
from scorevane.operators.matrices import sum_over_rows
from scorevane.operators.quota import select_by_period_quota
from scorevane.operators.split import with_split
from scorevane.session import session_settings
from tests.brute_force.statistics import spearman
from tests.tables import LARGE_DATA_SETTINGS, collect_sorted_tuples


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Force the large-data code paths and stop AQE from coalescing shuffles into a single partition."""
    with session_settings(
        spark,
        LARGE_DATA_SETTINGS
        | {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        yield


@pytest.fixture(scope="module")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    x = rng.normal(size=3000)
    return pd.DataFrame(
        {
            "id": np.arange(3000),
            "key": rng.choice(["hot", "hot", "hot", "a", "b", None], 2999).tolist()
            + ["lone"],
            "x": x,
            "y": np.sin(2 * x) + rng.normal(size=3000),
            "tied": np.where(rng.random(3000) < 0.4, 0, x.round(1)) + 1e9,
            "sparse": np.where(x > 2.5, -x, np.nan),
        }
    )


@pytest.fixture(scope="module")
def frame(spark, sample):
    return spark.createDataFrame(pa.Table.from_pandas(sample))


def test_running_totals_span_partitions(frame, sample):
    totals_pdf = (
        ordering.with_running_total(frame, ["key"], ["x"], "id")
        .toPandas()
        .sort_values("id")
    )
    groups = sample.sort_values("x").groupby("key", dropna=False).id
    assert list(totals_pdf.before) == list(groups.cumsum().sort_index() - sample.id)
    assert list(totals_pdf.total) == list(groups.transform("sum").sort_index())


def test_slopes_match_numpy_gradient(frame):
    slopes_pdf = (
        curves.with_slope(frame.select("key", "x", "y"), ["key"])
        .toPandas()
        .sort_values("x")
    )
    for _, curve in slopes_pdf.groupby("key", dropna=False):
        expected = np.gradient(curve.y, curve.x) if len(curve) > 1 else [np.nan]
        assert curve.slope.to_numpy() == pytest.approx(expected, nan_ok=True)


@pytest.mark.parametrize("rows", [3000, 2999, 2, 0])
def test_medians_are_exact(frame, sample, rows):
    cols = ["x", "tied", "sparse"]
    expected = sample.head(rows)[cols].median().replace(np.nan, None).to_dict()
    assert ranks.column_medians(frame.where(f"id < {rows}"), cols) == expected


def test_spearman_with_continuous_target(frame, sample):
    cols = ["x", "tied", "sparse"]
    expected = [spearman(sample[name], sample.y) for name in cols]
    exact_df = correlation.spearman(
        correlation.pair_counts(frame, cols, "y"), ["feature_no"]
    )
    assert [
        r for _, r in collect_sorted_tuples(exact_df, "feature_no", "spearman")
    ] == pytest.approx(expected, abs=1e-12)
    approx_correlations = correlation.approx_spearman(frame, cols, "y")
    assert [r for _, r in approx_correlations.values()] == pytest.approx(
        expected, abs=0.003
    )


@pytest.mark.parametrize("broadcast_ranks", [0, 500, 10_000])
def test_rank_correlation_matrix_matches_pandas_with_broadcast_lookup_or_join(
    frame, sample, broadcast_ranks
):
    cols = ["x", "tied", "y"]
    matrix = correlation.rank_correlation_matrix(frame, cols, "id", broadcast_ranks)
    assert matrix == pytest.approx(sample[cols].rank().corr().to_numpy(), abs=1e-12)


def test_sum_over_rows_handles_arrays_larger_than_chunk_size(frame, sample):
    pattern = np.arange(100_000.0).reshape(4, -1)
    total = sum_over_rows(
        frame.select("x").repartition(50),
        lambda batch: batch.sum() * pattern,
        pattern.shape,
    )
    np.testing.assert_allclose(total, sample.x.sum() * pattern)


@pytest.mark.parametrize("rows", [0, 1, 3, 777, 1003, 1004, 5000])
def test_head_returns_smallest_keys(spark, rows):
    keys = [-(2**63), -5, *range(10**12, 10**12 + 3000, 3), 2**63 - 2, 2**63 - 1]
    keys_df = layout.create_small_df(spark, zip(reversed(keys)), "id BIGINT")
    assert collect_sorted_tuples(ordering.head(keys_df, "id", rows)) == list(
        zip(keys[:rows])
    )


@pytest.mark.parametrize(
    "rows, share, held_out",
    [(0, 0.2, 0), (1, 0.2, 1), (15, 0.2, 3), (100, 0.07, 7), (50_001, 0.2, 10_001)],
)
def test_split_size_is_exact(spark, rows, share, held_out):
    assert (
        with_split(spark.range(rows), 1, share, key="id")
        .where("split = 'test'")
        .count()
        == held_out
    )


def test_split_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="more than once"):
        with_split(spark.range(10).selectExpr("1 AS row_id"), 1)


@pytest.mark.parametrize("limit", [3, 1200])
def test_top_per_group(frame, sample, limit):
    group_ranks = sample.groupby("key", dropna=False).x.rank().astype(int)
    expected = list(group_ranks[group_ranks <= limit].items())
    assert (
        collect_sorted_tuples(
            selection.top_per_group(frame, ["key"], "x", limit), "id", "rank"
        )
        == expected
    )


def test_deduplicate_within_batches_keeps_one_row_per_key(frame, sample):
    deduplicated_df = selection.deduplicate_within_batches(frame.coalesce(1), "key")
    assert collect_sorted_tuples(deduplicated_df, "id") == list(
        zip(sample.drop_duplicates("key").id)
    )


@pytest.mark.parametrize("short_chain", [20, 1000])
def test_local_traversal_and_pointer_doubling_reach_same_nodes(spark, short_chain):
    rng = random.Random(2)
    edges = {
        (c, n): n + rng.randint(1, 3)
        for c, length in enumerate((1, 6, 19, 70, 90))
        for n in range(length)
    }
    edges |= {(3, n): None for n in (30, 31, 32)} | {(9, 1): 2, (9, 2): None}
    expected = []
    for chain in range(10):
        node = 0
        while (chain, node) in edges:
            expected.append((chain, node))
            node = edges[chain, node]
    edges_df = layout.create_small_df(
        spark,
        [(*key, next_node) for key, next_node in edges.items()],
        "chain INT, node INT, next INT",
    )
    assert (
        collect_sorted_tuples(find_reachable_nodes(edges_df, short_chain=short_chain))
        == expected
    )


def test_quota_selection_matches_sequential_reference(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice([1, 1, 2, 3]), rng.randrange(9), int(rng.expovariate(0.15)), n)
        for n in range(4000)
    ]
    selected, quota_used = {}, Counter()
    for group, week, item, n in sorted(rows, key=lambda row: (row[1], row[3])):
        if (group, item) not in selected and quota_used[group, week] < 3:
            quota_used[group, week] += 1
            selected[group, item] = (group, week, item, n, quota_used[group, week])
    candidates_df = layout.create_small_df(
        spark, rows, "crawl INT, week INT, item INT, n INT"
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert collect_sorted_tuples(
            select_by_period_quota(candidates_df, "crawl", "week", "item", "n", 3)
        ) == sorted(selected.values())


def test_profile_distinguishes_large_integers_but_not_signed_zeros(spark):
    rows = [
        (2**60, 0.0, "a", None),
        (2**60 + 1, -0.0, "A", None),
        (None, float("nan"), "", None),
    ]
    df = layout.create_small_df(
        spark, rows, "whole BIGINT, real DOUBLE, text STRING, empty DATE"
    )
    assert collect_sorted_tuples(columns.profile_columns(df, "true")) == [
        ("empty", 3, 3, 0, False),
        ("real", 3, 1, 1, False),
        ("text", 3, 0, 3, True),
        ("whole", 3, 1, 2, True),
    ]
    assert columns.columns_with_missing_values(df) == ["whole", "real", "empty"]
    assert columns.columns_with_values(df) == ["whole", "real", "text"]
    assert collect_sorted_tuples(
        columns.profile_columns(df.limit(0), "true"), "n_rows"
    ) == 4 * [(0,)]


def test_levels_are_exact_and_in_code_point_order(spark):
    levels = ["", " a", "A", "a", "и\u0306", "й", "\uffee", "😀"]
    df = layout.create_names_df(spark, [None, *reversed(levels)], "state")
    assert columns.collect_levels(df, "state") == levels
    encoded = collect_sorted_tuples(
        df, "state", columns.indicator_array("state", levels)
    )
    assert encoded == [
        (state, [int(state == level) for level in levels]) for state in (None, *levels)
    ]
