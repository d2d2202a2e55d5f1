"""Pivot search against all inner products."""

import math

import numpy as np
import pytest

from tests.builders import INF, NAN, make_df
from tests.compare import assert_rows_equal
from tests.llm.corpus import read_stored_rows
from tidings.llm import pivot_search, plans
from tidings.llm.pivot_search import (
    PivotTable,
    select_farthest_first_pivots,
    pivot_distances,
    quantize_vector,
    top_k_by_inner_product,
)

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(vectors, query_ids, k):
    def rank_candidates(query_id):
        return sorted(
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[i])), i)
            for i in vectors
            if i != query_id
        )

    return [
        (query_id, rank, i, -neg_score)
        for query_id in query_ids
        for rank, (neg_score, i) in enumerate(rank_candidates(query_id)[:k], 1)
    ]


def test_sample_embeddings_match_brute_force(spark, data_dir):
    rows = read_stored_rows(data_dir, "embeddings")
    vectors = {
        row["vec_id"]: [math.floor(256 * x) for x in row["embedding"]] for row in rows
    }
    expected = brute_force_top_k(vectors, [i for i in vectors if i % 50 == 0], 5)
    assert_rows_equal(plans.best_inner_products(spark, data_dir), expected)


def test_handles_ties_duplicates_and_edge_cases_across_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = {
        i: [2, 2, 2] if i % 3 == 0 else rng.integers(-3, 4, 3).tolist()
        for i in range(-20, 300)
    }
    vectors |= {300: [], 301: [5], 302: [0, 0, 1, 9], 303: [2**30, -(2**30), 1]}
    rows = [
        *vectors.items(),
        (1, vectors[1]),
        (2, [-9]),
        (None, [9, 9, 9]),
        (400, None),
        (401, [9, None, 9]),
    ]
    vectors_df = make_df(spark, rows, VECTORS_SCHEMA).selectExpr(
        "*", "0 AS block", "0 AS score"
    )
    result_df = top_k_by_inner_product(
        vectors_df.filter("vec_id % 7 = 0 OR vec_id >= 300"),
        vectors_df,
        4,
        n_pivots=5,
        block_rows=40,
    )
    assert_rows_equal(
        result_df,
        brute_force_top_k(vectors, [i for i in vectors if i % 7 == 0 or i >= 300], 4),
    )


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(20, 32))
    vectors = (
        250 * centroids / np.linalg.norm(centroids, axis=1, keepdims=True)
    ).repeat(200, axis=0)
    return (vectors + rng.normal(0, 4, vectors.shape)).astype(np.int64)


def test_query_batches_respect_size_limit_and_avoid_shuffling_candidates(
    spark, monkeypatch
):
    original_search = pivot_search._searched
    calls = []

    def search_spy(candidates_df, broadcast_batch, *args):
        batch_result_df = original_search(candidates_df, broadcast_batch, *args)
        calls.append(
            (
                sum(array.nbytes for array in broadcast_batch.value),
                batch_result_df._jdf.queryExecution().executedPlan().toString(),
            )
        )
        return batch_result_df

    monkeypatch.setattr(pivot_search, "_searched", search_spy)
    vectors = dict(enumerate(make_clustered_vectors()[::10].tolist()))
    vectors_df = make_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    result_df = top_k_by_inner_product(
        vectors_df.filter("vec_id % 10 = 0"),
        vectors_df,
        3,
        8,
        50,
        block_rows=16,
        batch_bytes=3360,
    )
    assert_rows_equal(result_df, brute_force_top_k(vectors, range(0, 400, 10), 3))
    assert len(calls) >= 4 and all(
        size <= 3360 and "Exchange" not in plan for size, plan in calls
    )


def test_initial_lower_bounds_prune_most_blocks_of_clustered_candidates():
    ids = np.arange(4000)
    vectors = make_clustered_vectors()
    distances = pivot_distances(vectors, select_farthest_first_pivots(vectors, 32))
    lower_bounds = pivot_search.compute_initial_lower_bounds(
        ids[::50], vectors[::50], ids[::20], vectors[::20], 5
    )
    blocks = map(
        PivotTable, *(np.split(array, 40) for array in (ids, vectors, distances))
    )
    queries = pivot_search.QueryBatch(
        ids[::50], vectors[::50], distances[::50], lower_bounds
    )
    actual, n_block_visits = pivot_search.search_blocks(blocks, queries, 5)
    expected = brute_force_top_k(
        dict(enumerate(vectors.tolist())), range(0, 4000, 50), 5
    )
    assert sorted(actual.T.tolist()) == sorted(
        [query_id, i, score] for query_id, _, i, score in expected
    )
    assert n_block_visits < 0.1 * 80 * 40


def test_search_prunes_most_clustered_candidates():
    vectors = make_clustered_vectors()
    distances = pivot_distances(vectors, select_farthest_first_pivots(vectors, 32))
    ids, _, n_scored = PivotTable(np.arange(4000), vectors, distances).search(
        0, vectors[0], distances[0], 5
    )
    assert (
        ids.tolist()
        == (1 + np.argsort(-(vectors[1:] @ vectors[0]), kind="stable")[:5]).tolist()
    )
    assert n_scored < 400


def test_quantization_returns_null_for_invalid_vectors_and_raises_on_overflow(spark):
    rows = [
        ([0.5, -0.001],),
        ([NAN],),
        ([INF],),
        ([None, 1.0],),
        (None,),
        ([1e7],),
        ([],),
    ]
    quantized_rows = (
        make_df(spark, rows, "x array<float>").select(quantize_vector("x")).collect()
    )
    assert [row[0] for row in quantized_rows] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [2_560_000_000],
        [],
    ]
    with pytest.raises(Exception, match="component exceeds 64 bits"):
        make_df(spark, [([1e30],)], "x array<float>").select(
            quantize_vector("x")
        ).collect()


def test_large_norm_vector_is_ranked_unless_returned_score_overflows(spark):
    vectors = {
        0: [256, 0],
        1: [2_560_000_000, 0],
        2: [3, 2**62],
        3: [-(2**62), 0],
        4: [1, 1],
    }
    vectors_df = make_df(spark, list(vectors.items()), VECTORS_SCHEMA)
    assert_rows_equal(
        top_k_by_inner_product(vectors_df.filter("vec_id = 0"), vectors_df, 3),
        brute_force_top_k(vectors, [0], 3),
    )
    with pytest.raises(Exception, match="score exceeds 64 bits"):
        top_k_by_inner_product(vectors_df.filter("vec_id = 0"), vectors_df, 4)


def test_fewer_than_k_candidates_and_empty_input(spark):
    two_row_df = make_df(spark, [(1, [2]), (2, [3])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert_rows_equal(
        top_k_by_inner_product(two_row_df, two_row_df, 5), [(1, 1, 2, 6), (2, 1, 1, 6)]
    )
    assert (
        top_k_by_inner_product(two_row_df, empty_df, 5).isEmpty()
        and top_k_by_inner_product(empty_df, empty_df, 5).isEmpty()
    )
