import numpy as np
import pytest

from scorevane.llm import near_duplicates
from scorevane.llm.intersections import intersection_sizes
from scorevane.llm.near_duplicates import (
    SimilarityJoinSettings,
    group_near_duplicates,
    without_near_duplicates,
)
from scorevane.llm.queries import near_duplicate_groups
from scorevane.llm.shingles import NUM_MINHASH_TOKENS
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    label_connected_components,
    documents,
    replace_random_words,
    in_order,
    generate_words,
    shingle_set,
    cluster_similar_sets,
    read_sorted_rows,
)
from tests.tables import collect_sorted_tuples


def assert_matches_brute_force(rows, texts) -> None:
    shingle_sets = [shingle_set(text) for text in texts]
    expected = [
        (len(shingle_sets[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in enumerate(cluster_similar_sets(shingle_sets))
    ]
    assert [(row.n_shingles, row.component_id, row.kept) for row in rows] == expected


def make_edge_case_corpus() -> list[str | None]:
    base_words = generate_words(1, 150)
    sliding_words = generate_words(2, 400)
    passage = generate_words(3, 60)
    texts = [replace_random_words(base_words, seed, seed % 7) for seed in range(150)]
    texts += [sliding_words[start : start + 104] for start in range(0, 150, 14)]
    texts += [passage + generate_words(100 + i, 5 + i % 40) for i in range(120)]
    # Pairs exactly at the similarity threshold, and pairs one shingle below it.
    texts += [
        generate_words(1000 + seed, 104)[:length]
        for seed in range(80)
        for length in (104, 79 - seed % 2)
    ]
    short_texts = ["A b\nC", "a B c", "a b", "É b", "é b", "a b c d", "a b c d e"]
    return [*map(" ".join, texts), *short_texts, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]


@pytest.mark.parametrize(
    "settings",
    [
        SimilarityJoinSettings(),
        SimilarityJoinSettings(recall=0.99999, leaf_size=16, max_depth=3),
    ],
    ids=str,
)
def test_groups_match_brute_force(spark, settings):
    texts = make_edge_case_corpus()
    assert_matches_brute_force(
        in_order(group_near_duplicates(documents(spark, texts), settings)), texts
    )


def test_groups_match_brute_force_with_small_candidate_partitions(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "PART_SHINGLES", 1500)
    texts = make_edge_case_corpus()
    assert_matches_brute_force(
        in_order(group_near_duplicates(documents(spark, texts))), texts
    )


def test_templated_documents_just_below_threshold_match_brute_force(spark):
    template = generate_words(1, 300)
    texts = [" ".join(replace_random_words(template, seed, 7)) for seed in range(3000)]
    # Each replacement word is unique, so documents can only share shingles from the template.
    template_shingles = list(shingle_set(" ".join(template)))
    shingle_sets = list(map(shingle_set, texts))
    membership = np.array(
        [
            [shingle in doc_shingles for shingle in template_shingles]
            for doc_shingles in shingle_sets
        ],
        float,
    )
    sizes = np.array(list(map(len, shingle_sets)))
    edges = np.argwhere(
        np.triu(7 * membership @ membership.T >= 3 * np.add.outer(sizes, sizes), 1)
    ).tolist()
    assert len(edges) > 100
    rows = in_order(group_near_duplicates(documents(spark, texts)))
    assert [row.component_id for row in rows] == label_connected_components(
        len(texts), edges
    )


def test_intersection_sizes_with_frequent_and_rare_elements():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.zipf(1.3, size)).astype(np.uint64) for size in range(150)]
    for left_sets, right_sets in (
        (sets, sets),
        (sets[:90], sets[90:]),
        (sets, sets[-1:]),
        (sets[:1], sets[:1]),
    ):
        expected = [
            [len(set(left.tolist()) & set(right.tolist())) for right in right_sets]
            for left in left_sets
        ]
        assert intersection_sizes(left_sets, right_sets).tolist() == expected


def test_tree_count_increases_with_recall_and_depth():
    assert (
        SimilarityJoinSettings(max_depth=2).trees
        < SimilarityJoinSettings().trees
        < SimilarityJoinSettings(recall=0.9999).trees
    )
    assert SimilarityJoinSettings(percent=100).trees == 1


def test_trees_sharing_minhash_tokens_reach_target_recall():
    settings = SimilarityJoinSettings()
    num_pairs = 20_000
    rng = np.random.default_rng(0)
    token_matches = rng.random((num_pairs, NUM_MINHASH_TOKENS)) < settings.percent / 100
    # One entry per tree node that still contains both documents of a pair at the similarity threshold.
    colliding_pairs = np.arange(num_pairs).repeat(settings.trees)
    for _ in range(settings.max_depth):
        colliding_pairs = colliding_pairs.repeat(
            (settings.branching + rng.random(len(colliding_pairs))).astype(int)
        )
        colliding_pairs = colliding_pairs[
            token_matches[
                colliding_pairs,
                rng.integers(NUM_MINHASH_TOKENS, size=len(colliding_pairs)),
            ]
        ]
    assert len(np.unique(colliding_pairs)) / num_pairs == pytest.approx(
        settings.recall, abs=0.003
    )


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="recall"):
        SimilarityJoinSettings(percent=1)


def test_handles_null_and_duplicate_ids_and_column_name_collisions(spark):
    short_text = " ".join(generate_words(1, 100))
    long_text = " ".join(generate_words(2, 100_000))
    rows = [
        (None, short_text, 1),
        (5, short_text, 2),
        (5, short_text, 2),
        (7, f"{short_text} more", 3),
        (7, long_text, 4),
        (9, f"{long_text} x", 5),
    ]
    df = create_small_df(
        spark, rows, "doc_id BIGINT, text STRING, size INT"
    ).selectExpr("*", "'old' AS kept", "0 AS id")
    assert collect_sorted_tuples(
        without_near_duplicates(df), "size", "doc_id", "kept"
    ) == [(1, None, "old"), (2, 5, "old")]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_input_and_blank_texts(spark, texts):
    assert_matches_brute_force(
        in_order(group_near_duplicates(documents(spark, texts))), texts
    )


def test_full_table_matches_brute_force(spark, medium):
    assert_matches_brute_force(
        in_order(near_duplicate_groups(spark, medium)),
        [r["text"] for r in read_sorted_rows(medium)],
    )
