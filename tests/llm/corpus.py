"""Helpers for building small test corpora and computing expected results by brute force."""

import itertools
import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from scorevane.operators.layout import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "a",
    "a\u00a0b\u2003c\x1cd\x85e",
    "\x00 😀 e\u0301 İ",
]
EDGE_CASE_TEXTS += ["x" * 100_000, "\n\nend\n"]


def generate_words(seed: int, num_words: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def replace_random_words(words: list[str], seed: int, num_edits: int) -> list[str]:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"edit{seed}x{position}" if position in positions else word
        for position, word in enumerate(words)
    ]


def documents(spark, texts):
    texts = [" ".join(text) if isinstance(text, list) else text for text in texts]
    return create_small_df(spark, enumerate(texts), "doc_id BIGINT, text STRING")


def in_order(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[key])


def read_sorted_rows(data_dir: str, table: str = "documents") -> list[dict]:
    rows = pq.read_table(f"{data_dir}/{table}.parquet")
    return rows.sort_by(rows.column_names[0]).to_pylist()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def build_ngrams(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def find_repeated_positions(texts: list[list[str]], width: int) -> list[set[int]]:
    ngram_counts = Counter(
        ngram for words in texts for ngram in build_ngrams(words, width)
    )
    starts = [
        [
            start
            for start, ngram in enumerate(build_ngrams(words, width))
            if ngram_counts[ngram] > 1
        ]
        for words in texts
    ]
    return [
        {start + offset for start in doc_starts for offset in range(width)}
        for doc_starts in starts
    ]


def shingle_set(text: str | None) -> set[tuple]:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return set(build_ngrams(words, min(5, len(words)))) if words else set()


def label_connected_components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def cluster_similar_sets(sets: list[set]) -> list[int]:
    pairs = itertools.combinations(
        [(index, items) for index, items in enumerate(sets) if items], 2
    )
    candidate_pairs = (
        (a, b, x, y)
        for (a, x), (b, y) in pairs
        if 4 * min(len(x), len(y)) >= 3 * max(len(x), len(y))
    )
    return label_connected_components(
        len(sets),
        (
            (a, b)
            for a, b, x, y in candidate_pairs
            if 7 * len(x & y) >= 3 * (len(x) + len(y))
        ),
    )


def run_duckdb_query(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return pa.table(conn.sql(f"FROM ({query}) ORDER BY 1")).to_pylist()
