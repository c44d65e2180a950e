"""Approximate maximum inner product search using multi-index hashing.

The index is keyed by hash table and by the prefix of that table's code substring. An equi-join routes each query only
to the cells that can contain a code within its Hamming radius, where it probes the buckets and reranks the candidates
exactly. To limit skew, large cells are split into partitions and the queries of hot cells are split into blocks.
The radius is the smallest that reaches the target recall against a brute-force search on sample queries.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from scorevane.functions.sql import exprs
from scorevane.llm.arrays import list_array_to_matrix, matrix_to_list_array
from scorevane.llm.batches import BatchColumns, map_batches, build_record_batch
from scorevane.llm.binary_codes import IndexCell, CodeShape, Encoder
from scorevane.operators.layout import broadcast_if_small, create_small_df
from scorevane.operators.selection import top_per_group
from scorevane.workspace import store_with_metrics, observe_metrics, stored

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
CELL_KEY = ["table", "prefix"]
# Number of queries whose candidates are scored in one matrix multiplication.
RERANK_QUERIES = 128
PROBE_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(("query_id", "entries", "reranked"), pa.int64())
    | {"vec_id": pa.list_(pa.int64()), "score": pa.list_(pa.float64())}
)


@dataclass(frozen=True)
class SearchSettings:
    """Nearest-neighbour search settings.

    The rotation is fitted on at most ``fit_rows`` vectors and the radius is calibrated on at most ``trial_queries``
    queries. More ``tables`` give longer codes and fewer candidates to rerank, but each table stores a copy of the
    vectors. A task compares up to roughly ``cell_rows`` vectors with ``block_queries`` queries.
    """

    neighbours: int = 20
    recall: float = 0.97
    tables: int = 4
    fit_rows: int = 8192
    trial_queries: int = 256
    cell_rows: int = 1 << 14
    block_queries: int = 1 << 12
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the double-precision inner product. Ties are
    broken by the smaller ID, even among any number of identical vectors. A query never matches its own ID, and gets
    the requested number of neighbours unless too few other vectors exist. If either input is empty, so is the result.

    A row is skipped if its ID or vector is null, or if the vector is all zeros, contains a null or non-finite value,
    or doesn't have the most common dimension; the number of dimension mismatches is logged. Rows that share an ID are
    deduplicated to the lexicographically smallest vector. Other columns are ignored.
    """
    vectors, vector_metrics = store_with_metrics(
        _prepare_vectors(vectors), "count(*) AS rows"
    )
    dimension_stats = vectors.groupBy(F.size("vector").alias("width")).agg(
        *exprs(
            "count(*) AS rows",
            "sqrt(max(aggregate(vector, 0D, (total, x) -> total + double(x) * x))) AS longest",
        )
    )
    dimension, num_vectors, max_norm = dimension_stats.orderBy(
        F.desc("rows"), "width"
    ).first() or (0, 0, 0.0)
    if num_vectors < vector_metrics["rows"]:
        log.warning(
            "%d vectors are left out because their length isn't %d.",
            vector_metrics["rows"] - num_vectors,
            dimension,
        )
    dimension_filter = f"size(vector) = {dimension}"
    vectors, (queries, query_metrics) = vectors.where(
        dimension_filter
    ), store_with_metrics(
        _prepare_vectors(queries).where(dimension_filter), "count(*) AS rows"
    )
    if not query_metrics["rows"]:
        return create_small_df(vectors.sparkSession, [], RESULT_SCHEMA)

    shape = CodeShape.for_rows(num_vectors, settings.tables, settings.cell_rows)
    encoder = Encoder.fit(
        _sample_vectors(vectors, settings.fit_rows, settings.seed)[1],
        shape,
        max_norm,
        settings.seed,
    )
    radius = (
        _calibrate_radius(vectors, queries, encoder, settings)
        if num_vectors > settings.neighbours
        else shape.bits
    )
    results = _search_with_expanding_radius(
        _with_binary_codes(vectors, encoder.codes),
        _with_binary_codes(queries, encoder.query_codes),
        shape,
        radius,
        settings,
    )
    return reduce(DataFrame.union, results).select(
        "query_id", "rank", "vec_id", "score"
    )


def _prepare_vectors(rows: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    rows = rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return rows.groupBy(F.expr("bigint(vec_id) AS id")).agg(
        F.min("embedding").alias("vector")
    )


def _top_k_per_query(candidates: DataFrame, settings: SearchSettings) -> DataFrame:
    return top_per_group(
        candidates, ["query_id"], "score DESC, vec_id", settings.neighbours
    )


def _to_numpy_arrays(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the IDs and the vector matrix of a non-empty table or batch."""
    return rows["id"].to_numpy(), list_array_to_matrix(rows["vector"]).astype(
        np.float64
    )


def _sample_vectors(
    rows: DataFrame, max_rows: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    return _to_numpy_arrays(
        rows.orderBy(F.xxhash64("id", F.lit(seed))).limit(max_rows).toArrow()
    )


def _top_k_indices(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by the smaller ID."""
    min_score = np.partition(scores, -k)[-k] if len(scores) > k else -np.inf
    indices = np.flatnonzero(scores >= min_score)
    return indices[np.lexsort((ids[indices], -scores[indices]))[:k]]


def _calibrate_radius(
    vectors: DataFrame, queries: DataFrame, encoder: Encoder, settings: SearchSettings
) -> int:
    """Return the smallest radius that reaches the target recall for sample queries searched against all vectors."""
    query_ids, sample_queries = _sample_vectors(
        queries, settings.trial_queries, settings.seed
    )
    sample_codes = encoder.query_codes(sample_queries)
    num_bits = encoder.shape.bits

    def brute_force_search(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        for ids, matrix in map(_to_numpy_arrays, filter(len, batches)):
            codes, results = encoder.codes(matrix), []
            for query_id, code, scores in zip(
                query_ids, sample_codes, sample_queries @ matrix.T
            ):
                other_indices = np.flatnonzero(ids != query_id)
                top_indices = other_indices[
                    _top_k_indices(
                        scores[other_indices], ids[other_indices], settings.neighbours
                    )
                ]
                distances = np.bitwise_count(codes[top_indices] ^ code).sum(
                    axis=1, dtype=np.int32
                )
                results.append(
                    (
                        np.full(len(top_indices), query_id),
                        ids[top_indices],
                        scores[top_indices],
                        distances,
                    )
                )
            yield [np.concatenate(column) for column in zip(*results)]

    ground_truth = map_batches(
        vectors,
        brute_force_search,
        "query_id BIGINT, vec_id BIGINT, score DOUBLE, distance INT",
    )
    distance_counts = dict(
        _top_k_per_query(ground_truth, settings).groupBy("distance").count().collect()
    ) or {0: 1}
    recalls = np.cumsum(
        [distance_counts.get(radius, 0) for radius in range(num_bits + 1)]
    ) / sum(distance_counts.values())
    radius = int(np.searchsorted(recalls, settings.recall))
    log.info(
        "Hamming radius %d of %d: recall %.3f on %d queries.",
        radius,
        num_bits,
        recalls[radius],
        len(sample_queries),
    )
    return radius


def _with_binary_codes(
    rows: DataFrame, encode: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    def add_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[BatchColumns]:
        return (
            (*batch.columns, matrix_to_list_array(encode(_to_numpy_arrays(batch)[1])))
            for batch in filter(len, batches)
        )

    return map_batches(
        rows,
        add_codes,
        f"id BIGINT, vector {dict(rows.dtypes)['vector']}, code ARRAY<INT>",
    )


def _search_with_expanding_radius(
    vectors: DataFrame,
    queries: DataFrame,
    shape: CodeShape,
    radius: int,
    settings: SearchSettings,
) -> Iterator[DataFrame]:
    """Yield ranked neighbours, retrying queries that have too few results with an increasing radius."""
    metric_exprs = (
        "count(*) AS visits",
        "sum(entries) AS entries",
        "sum(reranked) AS reranked",
    )
    radius_step = shape.tables
    while True:
        probe_results, probe_metrics = observe_metrics(
            _probe_cells(vectors, queries, shape, radius, settings), *metric_exprs
        )
        neighbours = stored(
            _top_k_per_query(
                probe_results.selectExpr(
                    "query_id", "inline(arrays_zip(vec_id, score))"
                ),
                settings,
            )
        )
        log.info(
            "%(visits)s visits to cells met %(entries)s entries and reranked %(reranked)s.",
            probe_metrics.get,
        )
        completed_ids = neighbours.where(f"rank = {settings.neighbours}").selectExpr(
            "query_id AS id"
        )
        queries, pending_metrics = store_with_metrics(
            queries.join(completed_ids, "id", "anti"), "count(*) AS rows"
        )
        if not pending_metrics["rows"] or radius == shape.bits:
            yield neighbours
            return
        yield neighbours.join(queries.selectExpr("id AS query_id"), "query_id", "anti")
        radius = min(radius + radius_step, shape.bits)
        radius_step = 2 * radius_step


def _probe_cells(
    vectors: DataFrame,
    queries: DataFrame,
    shape: CodeShape,
    radius: int,
    settings: SearchSettings,
) -> DataFrame:
    """Return the top-scoring vectors for each query in each cell partition that it probes."""

    def explode_by_table(rows: DataFrame) -> DataFrame:
        rows = rows.selectExpr("*", "posexplode(code) AS (table, prefix)")
        return rows.withColumn("prefix", F.shiftright("prefix", shape.bucket_bits))

    flip_masks = pa.table(
        [column.astype(np.int32) for column in shape.prefix_flips(radius)],
        ["table", "flip"],
    )
    entries = explode_by_table(vectors)
    probes = explode_by_table(queries).join(
        broadcast_if_small(vectors.sparkSession.createDataFrame(flip_masks)), "table"
    )
    probes = probes.withColumn("prefix", F.expr("prefix ^ flip"))

    part_counts = entries.groupBy(*CELL_KEY).agg(
        F.expr(f"ceil(count(*) / {settings.cell_rows}) AS parts")
    )
    block_counts = probes.groupBy(*CELL_KEY).agg(
        F.expr(f"ceil(count(*) / {settings.block_queries}) AS blocks")
    )
    cells = broadcast_if_small(part_counts.join(block_counts, CELL_KEY))

    def salt_and_replicate(
        rows: DataFrame, salt_col: str, replica_col: str
    ) -> DataFrame:
        salt_exprs = (
            f"pmod(xxhash64(id), {salt_col}s) AS {salt_col}",
            f"explode(sequence(0L, {replica_col}s - 1)) AS {replica_col}",
        )
        return rows.join(cells, CELL_KEY).selectExpr(
            *CELL_KEY, "id", "vector", "code", *salt_exprs
        )

    tile_key = [*CELL_KEY, "part", "block"]
    tiles = (
        salt_and_replicate(entries, "part", "block")
        .groupBy(tile_key)
        .cogroup(salt_and_replicate(probes, "block", "part").groupBy(tile_key))
    )
    return tiles.applyInArrow(
        lambda partition, query_block: _search_cell_partition(
            partition, query_block, shape, radius, settings.neighbours
        ),
        from_arrow_schema(PROBE_RESULT_SCHEMA),
    )


def _search_cell_partition(
    partition: pa.Table, query_block: pa.Table, shape: CodeShape, radius: int, k: int
) -> pa.Table:
    if not (len(partition) and len(query_block)):
        return PROBE_RESULT_SCHEMA.empty_table()
    (ids, matrix), (query_ids, queries), query_codes, results = (
        _to_numpy_arrays(partition),
        _to_numpy_arrays(query_block),
        list_array_to_matrix(query_block["code"]),
        [],
    )
    cell = IndexCell(
        list_array_to_matrix(partition["code"]),
        partition["table"][0].as_py(),
        shape,
        radius,
    )
    for chunk in (
        slice(start, start + RERANK_QUERIES)
        for start in range(0, len(query_block), RERANK_QUERIES)
    ):
        candidate_rows, entry_counts = zip(*map(cell.probe, query_codes[chunk]))
        # Keep one extra candidate because a query may match itself.
        shortlists = _shortlist_candidates(
            matrix, queries[chunk], candidate_rows, k + 1
        )
        for query_id, query, rows, *probe_stats in zip(
            query_ids[chunk],
            queries[chunk],
            shortlists,
            entry_counts,
            map(len, candidate_rows),
        ):
            rows = rows[ids[rows] != query_id]
            scores = np.einsum("ij,j->i", matrix.take(rows, axis=0), query)
            top_indices = _top_k_indices(scores, ids[rows], k)
            results.append(
                (query_id, *probe_stats, ids[rows[top_indices]], scores[top_indices])
            )
    return pa.table(build_record_batch(list(zip(*results)), PROBE_RESULT_SCHEMA))


def _shortlist_candidates(
    matrix: np.ndarray, queries: np.ndarray, candidate_rows: Sequence, k: int
) -> Iterator[np.ndarray]:
    """Yield, for each query, the ``candidate_rows`` that could be in its top ``k``.

    One matrix multiplication is much faster than one per query, but its rounding depends on row position. All rows
    within the rounding error of the top ``k`` are kept, so identical vectors can still get equal scores on reranking.
    """
    is_candidate = np.zeros(len(matrix), bool)
    is_candidate[np.concatenate(candidate_rows)] = True
    candidates = matrix[is_candidate]
    row_to_column = np.cumsum(is_candidate) - 1
    max_abs_value = max(candidates.max(initial=0), -candidates.min(initial=0))
    tolerances = (
        4
        * matrix.shape[1]
        * np.finfo(np.float64).eps
        * max_abs_value
        * np.abs(queries).sum(axis=1)
    )
    for rows, scores, tolerance in zip(
        candidate_rows, queries @ candidates.T, tolerances
    ):
        scores = scores.take(row_to_column.take(rows))
        yield (
            rows.compress(scores >= np.partition(scores, -k)[-k] - tolerance)
            if len(rows) > k
            else rows
        )
