"""Tests for the conversation prefix trie. The chat turns defined here are synthetic."""

import random

import pytest

from scorevane.llm.prefix_trie import TrieSettings, build_prefix_trie
from scorevane.llm.queries import conversation_prefixes
from scorevane.operators.layout import create_small_df
from scorevane.session import session_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sorted_rows
from tests.llm.tries import group_dialogues, build_trie_rows
from tests.tables import LARGE_DATA_SETTINGS, assert_rows_equal, collect_sorted_tuples

TURNS_SCHEMA = "conv_id BIGINT, turn INT, role STRING, text STRING"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(3)
    messages = ["yes", "no thanks", "tell me more"]
    rows = [
        (c, t, "ua"[t % 2], rng.choice(messages))
        for c in range(-50, 600)
        for t in range(rng.randrange(1, 7))
    ]
    rows += [(c, t, "u", "the same again") for c in range(1000, 1500) for t in range(2)]
    # Long conversations: two identical, one a prefix of them, and one that diverges for a turn and then matches again.
    rows += [
        (c, t, "u", f"step {t}")
        for c, length in ((2000, 40), (2001, 40), (2002, 25))
        for t in range(length)
    ]
    rows += [(2003, t, "u", "aside" if t == 30 else f"step {t}") for t in range(45)]
    rows += [(2004, t // 2 or None, "u", f"alone {t % 7}") for t in range(300)]
    rows += [
        (3000 + n, 0, role, text)
        for n, text in enumerate(EDGE_CASE_TEXTS)
        for role in (None, "")
    ]
    rows += [
        (4000, 0, "ab", "c"),
        (4001, 0, "a", "bc"),
        (4002, 1, "a", "x"),
        (4002, 1, "a", "x"),
        (None, 0, "a", "x"),
    ]
    rng.shuffle(rows)
    return rows


def test_small_trie_has_expected_nodes_and_endings(spark):
    rows = [
        (7, 0, "user", "hi there"),
        (7, 1, "bot", "hello"),
        (3, None, "user", "hi there"),
        (3, 0, "bot", "go on"),
    ]
    rows += [(9, 5, "user", "hi there")]
    turns_df = create_small_df(spark, rows, TURNS_SCHEMA).selectExpr(
        "*", "1 AS position", "2 AS n_words", "3 AS path"
    )
    trie = build_prefix_trie(
        turns_df, create_small_df(spark, [(1,), (1,), (3,), (None,)], "conv_id BIGINT")
    )
    assert collect_sorted_tuples(trie.nodes()) == [
        (1, 0, None, 4, 1, 2, 4, 0),
        (3, 1, 1, 3, 2, 2, 4, 2),
        (3, 2, 3, 1, 0, 1, 0, 2),
        (7, 2, 3, 1, 0, 1, 0, 1),
    ]
    assert collect_sorted_tuples(trie.endings()) == [
        (1, 1, 0),
        (3, 3, 2),
        (7, 7, 2),
        (9, 3, 1),
    ]


@pytest.mark.parametrize(
    "settings",
    [TrieSettings(), TrieSettings(200, 10_000, 8), TrieSettings(200, 30, 3)],
    ids=str,
)
def test_nodes_match_brute_force_regardless_of_sharding(spark, settings):
    rows = make_edge_case_rows()
    with session_settings(
        spark, LARGE_DATA_SETTINGS if settings.long_turns == 8 else {}
    ):
        trie = build_prefix_trie(
            create_small_df(spark, rows, TURNS_SCHEMA), settings=settings
        )
        assert_rows_equal(
            trie.nodes_with_digests(), build_trie_rows(group_dialogues(rows))
        )
    assert trie.skeleton.count() <= settings.skeleton_nodes + 1


def test_duplicate_conversations_are_distributed_across_shards(spark):
    turns_df = spark.range(20_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'user' AS role", "'a b' AS text"
    )
    trie = build_prefix_trie(turns_df, settings=TrieSettings(shard_turns=4000))
    assert trie.skeleton_ends.selectExpr("max(size(ends))").first()[0] < 4000
    assert_rows_equal(
        trie.nodes_with_digests(),
        build_trie_rows({conv_id: [("user", "a b")] for conv_id in range(20_000)}),
    )


def test_empty_input_produces_no_nodes(spark):
    assert (
        build_prefix_trie(create_small_df(spark, [], TURNS_SCHEMA))
        .nodes_with_digests()
        .count()
        == 0
    )


def test_full_table_matches_brute_force(spark, medium):
    rows = [row.values() for row in read_sorted_rows(medium, "conversations")]
    assert_rows_equal(
        conversation_prefixes(spark, medium), build_trie_rows(group_dialogues(rows))
    )
