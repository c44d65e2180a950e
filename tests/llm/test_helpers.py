import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from scorevane.llm.batches import rebatch_by_key
from scorevane.llm.components import connected_components
from scorevane.llm.suffix_array import build_suffix_array
from scorevane.llm.words import WordSpans, window_hashes
from scorevane.operators.layout import create_small_df
from scorevane.session import session_settings
from tests.llm.corpus import label_connected_components, build_ngrams, split_words

property_test_settings = settings(deadline=None, database=None, derandomize=True)
TEXT_FRAGMENTS = st.sampled_from(
    ["a", "b", "\x00", "é", "abcdefgh", "x" * 31, " ", "\n", "\x0b", "\x1c", "\u00a0"]
)


@property_test_settings
@given(st.lists(st.none() | st.lists(TEXT_FRAGMENTS).map("".join)), st.integers(1, 6))
def test_word_and_window_hashes_match_iff_inputs_are_equal(texts, width):
    words = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_words(text) for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    windows = [
        window for doc_words in expected for window in build_ngrams(doc_words, width)
    ]
    hashes = window_hashes(words.hashes(), width)[words.window_starts(width)].tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@property_test_settings
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 70))
def test_suffix_array_sorts_and_groups_prefixes(tokens, depth):
    order, bounds = build_suffix_array(np.array(tokens, np.uint64), depth)
    prefixes = [tokens[start : start + depth] for start in order]
    assert sorted(order) == list(range(len(tokens))) and prefixes == sorted(prefixes)
    assert bounds[:-1].tolist() == sorted(
        {prefixes.index(prefix) for prefix in prefixes}
    )


@property_test_settings
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_by_key_keeps_each_key_in_one_batch(keys, batch_size):
    batches = [
        pa.record_batch({"key": keys[start : start + batch_size]})
        for start in range(0, len(keys), batch_size)
    ]
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(keys))


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    nodes = rng.sample(range(300), 300)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[50], leaf) for leaf in nodes[51:150]),
        (nodes[45], nodes[45]),
    ]
    edges += [tuple(rng.sample(nodes[150:], 2)) for _ in range(70)] * 2
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        labels = dict(
            connected_components(
                create_small_df(spark, edges, "a BIGINT, b BIGINT"), 30
            ).collect()
        )
    assert [
        labels.get(node, node) for node in range(300)
    ] == label_connected_components(300, edges)
