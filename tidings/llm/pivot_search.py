"""Exact top-k inner product search with pivot-based candidate pruning (based on Micó et al., 1994).

Distances from every vector to a few dozen pivots are precomputed. By the triangle inequality, the largest
difference between a query's and a candidate's pivot distances is a lower bound on the distance between them, which
gives an upper bound on their score. Candidates are scored in descending bound order until none can enter the top k.

The table is materialized once, sorted by nearest pivot, so each block covers narrow distance ranges. Queries are
broadcast in size-limited batches, so candidates are never reshuffled. Each query's score threshold starts at its k-th
best score in a sample and rises as blocks are scanned; blocks whose ranges cannot reach it are skipped.
Identical vectors are sorted by id to avoid partition skew. Pruning depends on the data: it works best on clustered
vectors with low intrinsic dimensionality and has almost no effect on uniformly distributed ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    desc,
    floor,
    forall,
    raise_error,
    row_number,
    size,
    transform,
    when,
    xxhash64,
)

from tidings.llm.common import working_space
from tidings.storage.folder import escape_glob
from tidings.storage.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

# An inner product cannot overflow 64 bits if the product of the two vectors' norms is below this limit.
_MAX_SAFE_PRODUCT = 2.0**62
# Scores of this magnitude or greater are clamped to this value.
_OVERFLOW_SENTINEL = 2**63 - 1
# Bounds are widened by this tolerance, relative to the norms involved. It far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-6
_INITIAL_BATCH_SIZE = 32
_SEED_BATCH_SIZE = 512
_MATCH_DDL = "query_id long, vec_id long, score long"


class QueryBatch(NamedTuple):
    ids: np.ndarray
    vectors: np.ndarray
    distances: np.ndarray
    floors: np.ndarray
    """A lower bound on each query's k-th best score."""


def quantize_vector(vector: Column | str, scale: int = 256) -> Column:
    """Apply ``floor(scale * x)`` per component. Return null if any is null or non-finite; raise on 64-bit overflow."""

    def quantize(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled)).otherwise(
            raise_error("a component exceeds 64 bits")
        )

    return when(
        forall(vector, lambda x: F.abs(x) < math.inf), transform(vector, quantize)
    )


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_pivots: int = 32,
    pivot_sample: int = 2048,
    block_rows: int = 4096,
    batch_bytes: int = 32 << 20,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``(query_id, rank, vec_id, score)``, excluding the query's own id.

    Both inputs have the schema ``(vec_id, vector)``, with integer vectors as produced by ``quantize_vector``. Ties are
    broken by ascending id, and a query gets fewer rows if there are too few candidates. Pivots are selected from at
    most ``pivot_sample`` candidates, and queries are broadcast ``batch_bytes`` at a time. These and the other size
    parameters affect only performance, never the result.

    Rows with a null id, vector or component are dropped. Rows are deduplicated by id, keeping the greatest vector.
    Short vectors are zero-padded. If either input is empty, so is the result. Other columns are ignored. No vector
    is dropped because of its length, but a score in the result that overflows 64 bits raises an error.
    """
    if min(k, n_pivots, pivot_sample, block_rows, batch_bytes) < 1:
        raise ValueError("k and all sizes must be positive")
    spark = candidates.sparkSession
    with working_space(spark) as persist_result:
        (queries_df, query_dim), (candidates_df, dim) = _prepare_valid_vectors(
            queries
        ), _prepare_valid_vectors(candidates)
        dim = max(dim, query_dim, 1)
        sample = (
            candidates_df.orderBy(xxhash64("vec_id"), "vec_id")
            .limit(pivot_sample)
            .toArrow()
        )
        sample_ids, sample = sample["vec_id"].to_numpy(), _to_matrix(
            sample["vector"], dim
        )
        pivots = select_farthest_first_pivots(sample, n_pivots)
        pivot_table = _materialize_by_nearest_pivot(candidates_df, pivots, block_rows)
        queries_df = materialize(
            _with_initial_lower_bounds(
                queries_df, pivots, sample_ids, sample, k
            ).sortWithinPartitions("vec_id"),
            "queries",
        )

        matches_path = new_scratch_path(spark, "found")
        for batch in _iter_query_batches(queries_df, pivots, batch_bytes):
            broadcast_batch = spark.sparkContext.broadcast(tuple(batch))
            _searched(pivot_table, broadcast_batch, k, block_rows).write.mode(
                "append"
            ).parquet(matches_path)
            broadcast_batch.destroy()
        matches_df = spark.read.schema(_MATCH_DDL).parquet(escape_glob(matches_path))

        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        top_k_df = matches_df.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(col("rank") <= k)
        score = when(F.abs("score") < _OVERFLOW_SENTINEL, col("score")).otherwise(
            raise_error("a score exceeds 64 bits")
        )
        return persist_result(top_k_df.withColumn("score", score))


def select_farthest_first_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Select pivots from the sample by farthest-first traversal, using the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < count and min_distances.any():
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
        pivots.append(sample[min_distances.argmax()].astype(float))
    return np.array(pivots)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the vector-by-pivot distance matrix. The first pivot is the origin, so column 0 holds the norms."""
    return np.stack(
        [np.linalg.norm(vectors - pivot, axis=1) for pivot in pivots], axis=1
    )


def compute_initial_lower_bounds(
    ids: np.ndarray,
    vectors: np.ndarray,
    sample_ids: np.ndarray,
    sample: np.ndarray,
    k: int,
) -> np.ndarray:
    """Return a bound just below each query's k-th best score in the sample, or ``-inf`` if the sample is too small."""
    if len(sample) < k:
        return np.full(len(ids), -np.inf)
    vectors = vectors.astype(float)
    sample = sample.astype(float)
    margins = _ROUNDING_TOLERANCE * np.outer(
        np.linalg.norm(vectors, axis=1), np.linalg.norm(sample, axis=1)
    )
    scores = np.where(ids[:, None] == sample_ids, -np.inf, vectors @ sample.T - margins)
    return np.partition(scores, -k, axis=1)[:, -k].clip(max=_MAX_SAFE_PRODUCT)


class PivotTable:
    """A block of candidate vectors with their precomputed pivot distances."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, distances: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._distances = np.ascontiguousarray(distances.T)
        self._nearest = distances.min(axis=0)
        self._farthest = distances.max(axis=0)
        self._longest = self._farthest.max()

    def highest_scores(self, distances: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's scores in this block, given the queries' pivot distances."""
        min_distances = (
            np.maximum(self._nearest - distances, distances - self._farthest)
            .max(axis=1)
            .clip(min=0)
        )
        upper_bounds = (
            distances[:, 0] ** 2 + self._farthest[0] ** 2 - min_distances**2
        ) / 2
        return (
            upper_bounds
            + _ROUNDING_TOLERANCE * (self._longest + distances.max(axis=1)) ** 2
        )

    def search(
        self,
        query_id: int,
        vector: np.ndarray,
        distances: np.ndarray,
        k: int,
        min_score: float = -math.inf,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top ``k`` ids scoring at least ``min_score``, their scores, and the number of candidates scored."""
        diffs = self._distances - distances[:, None]
        min_distances = np.abs(diffs, out=diffs).max(axis=0)
        upper_bounds = (
            distances[0] ** 2 + self._distances[0] ** 2 - min_distances**2
        ) / 2
        upper_bounds += _ROUNDING_TOLERANCE * (self._longest + distances.max()) ** 2
        queue = np.flatnonzero((upper_bounds >= min_score) & (self._ids != query_id))
        queue = queue[np.argsort(-upper_bounds[queue])]

        ids = self._ids[:0]
        scores = np.zeros(0, np.int64)
        n_scored = 0
        while len(queue):
            batch, queue = np.split(queue, [max(_INITIAL_BATCH_SIZE, 3 * n_scored)])
            n_scored += len(batch)
            batch_scores = _inner_products(
                self._vectors[batch],
                vector,
                self._longest * distances[0] < _MAX_SAFE_PRODUCT,
            )
            qualifies = batch_scores >= (scores[-1] if len(scores) == k else min_score)
            ids, scores = _select_top_k(
                np.append(ids, self._ids[batch[qualifies]]),
                np.append(scores, batch_scores[qualifies]),
                k,
            )
            if len(scores) == k:
                # A candidate that can only tie must still be scored, since its id may be smaller.
                queue = queue[upper_bounds[queue] >= scores[-1]]
        return ids, scores, n_scored


def search_blocks(
    blocks: Iterable[PivotTable], queries: QueryBatch, k: int
) -> tuple[np.ndarray, int]:
    """Return the top-k matches as three rows (query ids, candidate ids, scores) and the number of block searches."""
    min_scores = queries.floors.copy()
    empty = np.zeros(0, np.int64)
    n_searches = 0
    top_k: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for block in blocks:
        for i in np.flatnonzero(
            block.highest_scores(queries.distances) >= min_scores
        ).tolist():
            n_searches += 1
            ids, scores, _ = block.search(
                queries.ids[i],
                queries.vectors[i],
                queries.distances[i],
                k,
                min_scores[i],
            )
            if len(ids):
                prev_ids, prev_scores = top_k.get(i, (empty, empty))
                _, scores = top_k[i] = _select_top_k(
                    np.append(prev_ids, ids), np.append(prev_scores, scores), k
                )
                if len(scores) == k and scores[-1] > -_OVERFLOW_SENTINEL:
                    min_scores[i] = scores[-1]
    matches = [
        np.stack([np.full(len(ids), queries.ids[i]), ids, scores])
        for i, (ids, scores) in top_k.items()
    ]
    return np.concatenate([np.zeros((3, 0), np.int64), *matches], axis=1), n_searches


def _select_top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _inner_products(
    vectors: np.ndarray, vector: np.ndarray, fits_int64: bool
) -> np.ndarray:
    if fits_int64:
        return vectors @ vector
    return np.clip(
        vectors.astype(object) @ vector.astype(object),
        -_OVERFLOW_SENTINEL,
        _OVERFLOW_SENTINEL,
    ).astype(np.int64)


def _prepare_valid_vectors(vectors: DataFrame) -> tuple[DataFrame, int]:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<bigint>")
    )
    valid_df = typed_df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    deduplicated_df = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    materialized_df, metrics = materialize_and_measure(
        deduplicated_df, F.max(size("vector")).alias("width"), label="vectors"
    )
    return materialized_df, metrics["width"] or 0


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), width), values.dtype)
    matrix[np.arange(width) < lists.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _slice_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(offset, rows)
        for batch in batches
        for offset in range(0, len(batch), rows)
    )


def _with_pivot_distances(batch: pa.RecordBatch, pivots: np.ndarray) -> pa.RecordBatch:
    distances = pivot_distances(_to_matrix(batch["vector"], pivots.shape[1]), pivots)
    return batch.append_column(
        "distances", pa.array(list(distances), pa.list_(pa.float64()))
    )


def _to_numpy_arrays(
    rows: pa.Table | pa.RecordBatch, dim: int, n_pivots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        rows["vec_id"].to_numpy(),
        _to_matrix(rows["vector"], dim),
        _to_matrix(rows["distances"], n_pivots),
    )


def _materialize_by_nearest_pivot(
    vectors: DataFrame, pivots: np.ndarray, block_rows: int
) -> DataFrame:
    def add_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_pivot_distances(block, pivots)
            for block in _slice_batches(batches, block_rows)
        )

    # A global sort reads its input twice, so materialize the distances first to avoid recomputing them.
    distances_df = materialize(
        vectors.mapInArrow(
            add_distances, "vec_id long, vector array<bigint>, distances array<double>"
        )
    )
    # Exclude the origin from the sort key, since vectors of equal norm would all have it as their nearest pivot.
    non_origin_distances = F.slice("distances", 2, len(pivots))
    sort_keys = (
        array_position(non_origin_distances, array_min(non_origin_distances)),
        array_min(non_origin_distances),
        "vec_id",
    )
    return materialize(distances_df.orderBy(*sort_keys), "pivots")


def _with_initial_lower_bounds(
    queries: DataFrame,
    pivots: np.ndarray,
    sample_ids: np.ndarray,
    sample: np.ndarray,
    k: int,
) -> DataFrame:
    def add_lower_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, _SEED_BATCH_SIZE):
            vectors = _to_matrix(batch["vector"], pivots.shape[1])
            lower_bounds = compute_initial_lower_bounds(
                batch["vec_id"].to_numpy(), vectors, sample_ids, sample, k
            )
            yield _with_pivot_distances(batch, pivots).append_column(
                "floor", pa.array(lower_bounds)
            )

    return queries.mapInArrow(
        add_lower_bounds,
        "vec_id long, vector array<bigint>, distances array<double>, floor double",
    )


def _iter_query_batches(
    queries: DataFrame, pivots: np.ndarray, batch_bytes: int
) -> Iterator[QueryBatch]:
    """Yield all queries in id order, in one or more batches. A batch exceeds ``batch_bytes`` only if one query does."""
    n_pivots, dim = pivots.shape
    batch_rows = max(batch_bytes // (8 * (dim + n_pivots + 2)), 1)
    remaining_df = queries
    while True:
        rows = remaining_df.orderBy("vec_id").limit(batch_rows).toArrow()
        yield QueryBatch(
            *_to_numpy_arrays(rows, dim, n_pivots), rows["floor"].to_numpy()
        )
        if len(rows) < batch_rows:
            return
        remaining_df = queries.filter(col("vec_id") > rows["vec_id"][-1].as_py())


def _searched(table: DataFrame, batch: Broadcast, k: int, block_rows: int) -> DataFrame:
    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = QueryBatch(*batch.value)
        shape = queries.vectors.shape[1], queries.distances.shape[1]
        blocks = (
            PivotTable(*_to_numpy_arrays(block, *shape))
            for block in _slice_batches(batches, block_rows)
        )
        yield pa.record_batch(
            list(search_blocks(blocks, queries, k)[0]), ["query_id", "vec_id", "score"]
        )

    return table.mapInArrow(search_partition, _MATCH_DDL)
