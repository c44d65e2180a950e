import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from scorevane.llm.queries import source_mix
from scorevane.llm.source_mix import MixSettings, mix_sources, pivotal_round, plan_mix
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import in_order, read_sorted_rows, split_words
from tests.tables import collect_sorted_tuples

SCHEMA = "doc_id BIGINT, source STRING, text STRING"


def assert_sources_meet_their_targets(rows) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        sizes, target = [row.size for row in source_rows], source_rows[0].target
        assert source_rows[0].source_size == sum(sizes)
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(sizes) / 2 + 1e-6
        )
        assert all(
            abs(row.copies - target / sum(sizes)) < 1 for row in source_rows if row.size
        )


def compute_redistributed_targets(sizes: Counter, volume: float) -> dict:
    """Allocate the word budget by cyclic weights 3, 1, 2, redistributing the excess until no source exceeds 2x its size."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda name: (name is None, name)),
            itertools.cycle((3, 1, 2)),
        )
    )
    targets, word_budget = {}, volume * sizes.total()
    while True:
        allocations = {
            name: word_budget * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_targets = {
            name: 2 * sizes[name]
            for name, allocation in allocations.items()
            if allocation > 2 * sizes[name]
        }
        if not capped_targets:
            return targets | allocations
        targets, word_budget = targets | capped_targets, word_budget - sum(
            capped_targets.values()
        )
        weights = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }


@pytest.mark.parametrize("volume", [0.3, 1.5, 2.5])
def test_targets_for_skewed_sources_match_reference_redistribution(spark, volume):
    rng = random.Random(2)
    sizes = Counter(
        {name: int(2 ** rng.uniform(-1, 13)) for name in (None, *map(str, range(40)))}
    )
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        create_small_df(spark, rows, SCHEMA), MixSettings((3, 1, 2), volume)
    )
    assert dict(collect_sorted_tuples(plan_df, "source", "target")) == pytest.approx(
        compute_redistributed_targets(sizes, volume)
    )


def test_pivotal_round_preserves_weighted_total_and_expected_values():
    rng = np.random.default_rng(0)
    fractions = [0.3, 0.0, 0.9, 0.5, 1.0, 0.05, 0.6]
    weights = [10, 4, 1, 300, 7, 50, 10]
    trials = np.array(
        [pivotal_round(fractions, weights, rng.random(7)) for _ in range(20_000)]
    )
    assert trials @ weights == pytest.approx(np.dot(fractions, weights))
    assert ((trials > 0) & (trials < 1)).sum(axis=1).max() == 1
    assert trials.mean(axis=0) == pytest.approx(fractions, abs=0.012)


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 1000, "\uffff": 240, "😀": 0, None: 150}
    rows = [
        (doc_id, source, "w " * size)
        for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        create_small_df(spark, rows, SCHEMA), MixSettings((3, 1, 2), volume=0.75)
    )
    assert dict(collect_sorted_tuples(plan_df, "source", "target")) == {
        "B": 20,
        "a": 275,
        "\uffff": 480,
        "😀": 0,
        None: 275,
    }


def test_deep_reduction_tree_meets_targets_regardless_of_row_order(spark):
    rng = random.Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", "b", None]), "w " * rng.randrange(40))
        for n in range(900)
    ]
    settings = MixSettings({"hot": 1, "b": 2, None: 1}, volume=0.8, fan_in=8)
    plan_rows = in_order(plan_mix(create_small_df(spark, rows, SCHEMA), settings))
    assert_sources_meet_their_targets(plan_rows)
    assert plan_rows == in_order(
        plan_mix(create_small_df(spark, rows[::-1], SCHEMA).repartition(3), settings)
    )


def test_mix_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [
        (None, "a", "x y", 1),
        (1, "a", "z", 2),
        (1, "a", "z", 2),
        (2, "a", None, 3),
        (1, "other", "z", 4),
    ]
    rows += [(3, "a", "long " * 300_000, 5)]
    df = create_small_df(spark, rows, f"{SCHEMA}, copies INT")
    mixed_df = mix_sources(df, MixSettings({"a": 1}, volume=9, max_copies=3))
    assert mixed_df.columns == df.columns
    assert Counter(row.copies for row in mixed_df.collect()) == {1: 3, 2: 6, 5: 3}


def test_handles_empty_input_and_rejects_empty_weights(spark):
    assert plan_mix(create_small_df(spark, [], SCHEMA), MixSettings()).collect() == []
    with pytest.raises(ValueError, match="needs weights"):
        MixSettings(weights=())


def test_full_table_meets_reference_targets(spark, medium):
    rows = in_order(source_mix(spark, medium))
    assert [row.size for row in rows] == [
        len(split_words(row["text"])) for row in read_sorted_rows(medium)
    ]
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    sizes = Counter()
    for document in read_sorted_rows(medium):
        sizes[document["source"]] += len(split_words(document["text"]))
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_redistributed_targets(sizes, 1.5)
    )
    assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
    assert_sources_meet_their_targets(rows)
