"""Test pivot-based top-k search against a brute-force reference."""

import math

import numpy as np
import pytest

from beatbook.llm.top_k import (
    PivotTable,
    choose_pivots,
    compute_pivot_distances,
    quantize,
    top_k_search,
)
from tests.llm.corpus import make_documents
from tests.support import assert_rows_equal

SCHEMA = "vec_id long, embedding array<double>"


def brute_force_top_k(rows, k):
    valid_rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    vectors = [
        (vec_id, [math.floor(1024 * x) for x in embedding])
        for vec_id, embedding in valid_rows
    ]
    for query_id, query in vectors:
        if query_id is not None and query_id % 10 == 0:
            scores = [
                (sum(a * b for a, b in zip(query, vec)), vec_id)
                for vec_id, vec in vectors
                if vec_id != query_id
            ]
            scores = [
                (max(min(score, 2**63 - 1), -(2**63)), vec_id)
                for score, vec_id in scores
            ]
            scores.sort(key=lambda pair: (-pair[0], pair[1] is None, pair[1]))
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(scores[:k], 1)
            )


def search(spark, rows, **options):
    vectors = quantize(make_documents(spark, rows, SCHEMA))
    return top_k_search(vectors.filter("vec_id % 10 = 0"), vectors, **options)


@pytest.mark.parametrize(
    "blocks", [{}, {"query_block": 40, "candidate_block": 300, "pivots": 2}]
)
def test_matches_brute_force_for_any_block_size(spark, blocks):
    rng = np.random.default_rng(1)
    rows = list(
        enumerate((rng.normal(size=(900, 3)) * rng.uniform(size=(900, 1))).tolist())
    )
    rows += [(1000 + tie_index, [3.0, 3.0, 0.0]) for tie_index in range(40)] + [
        rows[10],
        (None, [-9.0, 0.0, 0.0]),
    ]
    edge_cases = [
        None,
        [],
        [None, 1.0, 1.0],
        [math.nan] * 3,
        [math.inf, 0.0, 0.0],
        [0.0] * 3,
        [1.0],
        [0.0, 0.0, 0.0, 4e7],
    ]
    rows += [(2000 + 10 * i, embedding) for i, embedding in enumerate(edge_cases)]
    rows += [(3001, [0.0, 0.0, 0.0, 5e7]), (3002, [0.0, 0.0, 0.0, -5e7])]
    assert_rows_equal(
        search(spark, rows, k=7, **blocks), list(brute_force_top_k(rows, 7))
    )


@pytest.mark.parametrize("size", [0, 1, 3])
def test_handles_fewer_than_k_candidates(spark, size):
    rows = [(vec_id, [vec_id - 1.0, 0.5]) for vec_id in range(size)]
    assert_rows_equal(search(spark, rows), list(brute_force_top_k(rows, 10)))


@pytest.mark.parametrize("scale", [10, 2**24, 2**26, 2**29])
def test_rounding_error_does_not_prune_near_ties(scale):
    vectors = np.random.default_rng(4).integers(-2, 3, (3000, 4)) + [scale, scale, 0, 0]
    vectors[::50] *= -1
    distances = compute_pivot_distances(choose_pivots(vectors, 8), vectors)
    table = PivotTable.of(vectors, distances)
    for query, query_distances in zip(vectors[:60], distances):
        rows, scores, _ = table.search(
            query, query_distances, np.ones(len(vectors), bool), 10
        )
        assert (
            rows.tolist() == np.argsort(-vectors @ query, kind="stable")[:10].tolist()
        )
        assert scores.tolist() == (vectors[rows] @ query).tolist()


def test_prunes_most_candidates_for_clustered_vectors():
    rng = np.random.default_rng(2)
    vectors = rng.normal(np.tile(rng.normal(0, 200, (50, 32)), (200, 1)), 5).astype(int)
    distances = compute_pivot_distances(choose_pivots(vectors[:500], 32), vectors)
    rows, _, num_scored = PivotTable.of(vectors, distances).search(
        vectors[7], distances[7], np.ones(10_000, bool), 10
    )
    assert (
        rows.tolist() == np.argsort(-vectors @ vectors[7], kind="stable")[:10].tolist()
    )
    assert num_scored < 2_000
