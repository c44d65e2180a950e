import os
import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from scorevane.functions.text import WHITE_SPACE
from scorevane.llm.queries import COUNT_MODEL, SENTENCEPIECE_MODEL, token_counts
from scorevane.llm.token_counts import TokenCounter, count_tokens
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, in_order, read_sorted_rows
from tests.tables import collect_sorted_tuples


def get_tokenizer_path(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def count_reference_tokens(name: str, texts) -> list[int]:
    texts = [text or "" for text in texts]
    if name.endswith(".model"):
        return list(
            map(
                len,
                sentencepiece.SentencePieceProcessor(
                    model_file=str(get_tokenizer_path(name))
                ).encode(texts),
            )
        )
    return list(
        map(
            len,
            Tokenizer.from_file(str(get_tokenizer_path(name))).encode_batch(
                texts, add_special_tokens=False
            ),
        )
    )


@pytest.mark.parametrize(
    "name", [COUNT_MODEL, "word_bpe_49k.json", SENTENCEPIECE_MODEL]
)
def test_counter_matches_reference_tokenizer(name):
    rng = random.Random(0)
    fragments = [
        *WHITE_SPACE,
        *[" "] * 20,
        "the",
        "'s",
        "'",
        "12",
        "à",
        "😀",
        "!",
        "\x1c",
        "<|endoftext|>",
    ] + ["word"] * 9
    texts = [
        "",
        *("".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(10_000)),
        "",
    ]
    counter = TokenCounter(
        get_tokenizer_path(name).read_bytes(), name.endswith(".json")
    )
    assert counter.count(pa.array(texts)).tolist() == count_reference_tokens(
        name, texts
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_and_get_cache_stats(texts, name=COUNT_MODEL):
        rows = in_order(count_tokens(documents(spark, texts), name, str(tmp_path)))
        assert [row.n_tokens for row in rows] == count_reference_tokens(name, texts)
        return [row.cache_hit for row in rows], len(pq.read_table(tmp_path))

    assert count_and_get_cache_stats(["one two", "one two", None, "", "three"]) == (
        [False] * 5,
        3,
    )
    assert count_and_get_cache_stats(["three", "three ", "three ", ""]) == (
        [True, False, False, True],
        4,
    )
    assert count_and_get_cache_stats(["three "]) == ([True], 4)
    assert count_and_get_cache_stats(["three"], SENTENCEPIECE_MODEL) == ([False], 5)


def test_duplicate_rows_and_null_ids_are_encoded_once(spark, tmp_path):
    rows = [(7, "one two"), (None, "three")] * 500 + [(8, "four")]
    df = create_small_df(spark, rows, "doc_id BIGINT, text STRING").repartition(4)
    counts_df = count_tokens(df, COUNT_MODEL, str(tmp_path))
    assert Counter(collect_sorted_tuples(counts_df, "doc_id", "n_tokens")) == {
        (7, 2): 500,
        (None, 1): 500,
        (8, 1): 1,
    }
    assert len(pq.read_table(tmp_path)) == 3


def test_normalised_texts_share_a_cache_entry(spark, tmp_path):
    counts_df = count_tokens(
        documents(spark, [" a \r\n b", "a b"]), COUNT_MODEL, str(tmp_path), "spaces"
    )
    assert (
        collect_sorted_tuples(counts_df, "n_tokens") == [(2,), (2,)]
        and len(pq.read_table(tmp_path)) == 1
    )


def test_handles_edge_case_rows_column_name_collisions_and_empty_input(spark, tmp_path):
    rows = [
        (None if i % 2 else 1, text, i) for i, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2
    df = create_small_df(
        spark, rows, "doc_id BIGINT, text STRING, digest INT"
    ).selectExpr("*", "'old' AS n_tokens")
    assert count_tokens(df.limit(0), COUNT_MODEL, str(tmp_path)).collect() == []
    expected = zip(
        [doc_id for doc_id, *_ in rows],
        count_reference_tokens(COUNT_MODEL, EDGE_CASE_TEXTS * 2),
    )
    counts_df = count_tokens(df, str(get_tokenizer_path(COUNT_MODEL)), str(tmp_path))
    assert Counter(collect_sorted_tuples(counts_df, "doc_id", "n_tokens")) == Counter(
        expected
    )


def test_full_table_matches_reference_tokenizer(spark, medium):
    texts = [row["text"] for row in read_sorted_rows(medium)]
    expected = [
        (len(text.encode()), n, n > 1024)
        for text, n in zip(texts, count_reference_tokens(COUNT_MODEL, texts))
    ]
    assert [
        (row.n_bytes, row.n_tokens, row.over_limit)
        for row in in_order(token_counts(spark, medium))
    ] == expected
