import logging
from collections import defaultdict

import numpy as np
import pytest

from scorevane.llm.binary_codes import IndexCell, CodeShape
from scorevane.llm.nearest_neighbours import SearchSettings, find_nearest_neighbours
from scorevane.llm.queries import embedding_neighbours
from scorevane.operators.layout import create_small_df
from tests.llm.corpus import read_sorted_rows
from tests.tables import collect_sorted_tuples

SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def check_results_and_get_recall(result_df, matrix: np.ndarray) -> float:
    """Validate ranks and scores for query IDs divisible by 20, and return the recall against brute force."""
    matrix = matrix.astype(np.float64)
    neighbours_by_query = defaultdict(list)
    hits = 0
    for query_id, *row in collect_sorted_tuples(result_df):
        neighbours_by_query[query_id].append(row)
    assert list(neighbours_by_query) == list(range(0, len(matrix), 20))
    for query_id, rows in neighbours_by_query.items():
        expected_scores = (matrix * matrix[query_id]).sum(axis=1)
        expected_scores[query_id] = -np.inf
        ranks, ids, actual_scores = map(list, zip(*rows))
        assert ranks == list(range(1, 21)) and actual_scores == sorted(
            actual_scores, reverse=True
        )
        assert actual_scores == pytest.approx(expected_scores[ids], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(-expected_scores, kind="stable")[:20]))
    return hits / (20 * len(neighbours_by_query))


@pytest.mark.parametrize(
    "shape", [CodeShape(8, 8, 8), CodeShape(4, 16, 13), CodeShape(3, 11, 6)], ids=str
)
def test_probe_returns_each_code_within_hamming_radius_once(shape):
    rng = np.random.default_rng(0)
    bit_flips = rng.random((2000, shape.tables, shape.substring_bits)) < rng.random(
        (2000, 1, 1)
    )
    codes = (bit_flips @ (1 << np.arange(shape.substring_bits)) ^ 0b10110101).astype(
        np.int32
    )
    prefixes = codes >> shape.bucket_bits
    for query_code, query_prefixes in zip(codes[:8], prefixes):
        distances = np.bitwise_count(codes ^ query_code).sum(axis=1)
        for radius in range(shape.bits + 1):
            matches = []
            for table, flip_mask in zip(*shape.prefix_flips(radius)):
                if len(
                    rows := np.flatnonzero(
                        prefixes[:, table] == query_prefixes[table] ^ flip_mask
                    )
                ):
                    matches += rows[
                        IndexCell(codes[rows], table, shape, radius).probe(query_code)[
                            0
                        ]
                    ].tolist()
            assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()


@pytest.mark.parametrize("width", [8, 200])
def test_recall_on_clustered_vectors_with_varying_norms_across_many_cells(spark, width):
    rng = np.random.default_rng(1)
    centroids = rng.normal(size=(30, width))[rng.integers(30, size=3000)]
    matrix = (
        (centroids + rng.normal(size=centroids.shape) / 2)
        * rng.uniform(0.2, 3, (3000, 1))
    ).astype("f4")
    vectors_df = create_small_df(spark, enumerate(matrix.tolist()), SCHEMA)
    settings = SearchSettings(
        fit_rows=500, trial_queries=50, cell_rows=700, block_queries=40
    )
    assert (
        check_results_and_get_recall(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings
            ),
            matrix,
        )
        >= 0.9
    )


def test_search_cost_scales_subquadratically_on_clustered_vectors(spark, caplog):
    def measure_search_cost(num_rows: int) -> int:
        rng = np.random.default_rng(num_rows)
        matrix = (
            rng.normal(size=(num_rows // 40, 64)).repeat(40, axis=0)
            + rng.normal(size=(num_rows, 64)) / 4
        )
        matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype("f4")
        vectors_df = create_small_df(spark, enumerate(matrix.tolist()), SCHEMA)
        caplog.clear()
        with caplog.at_level(logging.INFO, "scorevane"):
            result_df = find_nearest_neighbours(
                vectors_df,
                vectors_df.filter("vec_id % 20 = 0"),
                SearchSettings(cell_rows=1024),
            )
        assert check_results_and_get_recall(result_df, matrix) >= 0.9
        return sum(
            sum(record.args.values())
            for record in caplog.records
            if "visits" in record.args
        )

    small_cost = measure_search_cost(4000)
    large_cost = measure_search_cost(16_000)
    assert large_cost < 8 * small_cost and large_cost < 0.05 * 16_000 * 800


def test_skewed_cell_of_duplicate_vectors_is_split_and_returns_lowest_ids(spark):
    matrix = np.random.default_rng(2).normal(size=(3000, 16)).astype("f4")
    matrix[::3] = 3
    vectors_df = create_small_df(spark, enumerate(matrix.tolist()), SCHEMA)
    settings = SearchSettings(cell_rows=256, block_queries=32)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), settings
    )
    assert check_results_and_get_recall(result_df, matrix) >= 0.9
    actual = collect_sorted_tuples(
        result_df.filter("query_id % 3 = 0"), "query_id", "rank", "vec_id"
    )
    expected = [
        [neighbour_id for neighbour_id in range(0, 63, 3) if neighbour_id != query_id][
            :20
        ]
        for query_id in range(0, 3000, 60)
    ]
    assert [vec_id for *_, vec_id in actual] == [
        vec_id for neighbour_ids in expected for vec_id in neighbour_ids
    ]


def test_duplicate_non_uniform_vectors_tie_regardless_of_position_in_cell(spark):
    matrix = np.random.default_rng(4).normal(size=(3001, 67)).astype("f4")
    matrix[::7] = 3 * matrix[0]
    vectors_df = create_small_df(spark, enumerate(matrix.tolist()), SCHEMA)
    actual = collect_sorted_tuples(
        find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 14 = 0")),
        "query_id",
        "rank",
        "vec_id",
    )
    expected = [
        [neighbour_id for neighbour_id in range(0, 147, 7) if neighbour_id != query_id][
            :20
        ]
        for query_id in range(0, 3001, 14)
    ]
    assert [vec_id for *_, vec_id in actual] == [
        vec_id for neighbour_ids in expected for vec_id in neighbour_ids
    ]


def test_returns_neighbours_for_outlier_query(spark):
    matrix = 1 + np.random.default_rng(3).normal(size=(1000, 16)) / 50
    matrix[0] = -1
    vectors_df = create_small_df(spark, enumerate(matrix.tolist()), SCHEMA)
    assert (
        check_results_and_get_recall(
            find_nearest_neighbours(vectors_df, vectors_df.filter("vec_id % 20 = 0")),
            matrix.astype("f4"),
        )
        >= 0.9
    )


def test_handles_ties_invalid_vectors_and_fewer_than_k_rows(spark):
    rows = [
        (0, [1, 2]),
        (0, [1, 2]),
        (5, [2, 0]),
        (4, [0, 1]),
        (3, [-1, -1]),
        (3, [9, 9]),
        (None, [1, 1]),
    ]
    rows += [(10, None), (11, [0, 0]), (12, [1, None]), (13, [1, float("nan")])]
    rows += [(14, [float("inf"), 1]), (15, [1]), (16, [])]
    vectors_df = create_small_df(spark, rows, SCHEMA).selectExpr(
        "*", "1 AS score", "2 AS id"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 4, 2.0),
        (0, 2, 5, 2.0),
        (0, 3, 3, -3.0),
    ]
    for subset_df in (vectors_df.limit(0), vectors_df.filter("vec_id = 0")):
        assert find_nearest_neighbours(subset_df, subset_df).collect() == []


def test_recall_on_full_table(spark, medium):
    matrix = np.array(
        [row["embedding"] for row in read_sorted_rows(medium, "embeddings")]
    )
    assert (
        check_results_and_get_recall(embedding_neighbours(spark, medium), matrix)
        >= 0.95
    )
