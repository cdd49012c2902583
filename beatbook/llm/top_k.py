"""Exact top-k inner product search with pivot-based candidate pruning.

Each vector's distances to a few pivots are precomputed. By the triangle inequality, the largest difference
between two vectors' pivot distances is a lower bound on the distance between them. Since
`2 q.x = |q|^2 + |x|^2 - |q - x|^2`, this gives an upper bound on their score. Each query scores candidates in
descending order of upper bound, and stops when the next bound is below its k-th best score.

Queries and candidates are cogrouped in blocks of bounded size, and each block pair emits up to k rows per query.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from beatbook.llm.batches import list_array, owners, concat_ranges
from beatbook.operators.ranking import top_n_per_group
from beatbook.sources.scratch import materialize

_INT64_INFO = np.iinfo(np.int64)
_INITIAL_STEP_SIZE = 256
# With more block pairs than this, tasks process several pairs sequentially.
_MAX_TASKS = 100_000
# Upper bounds are padded by this fraction of the squared norms involved, which exceeds the float32 rounding error.
_PRUNING_TOLERANCE = 1e-5
# Doubles represent every integer below this exactly.
_MAX_EXACT_DOUBLE_INT = 2**53


def quantize(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """Quantize each `embedding` as `floor(scale * x)`, returning `vec_id` and the integer `vector`.

    Embeddings that are null or contain a null or non-finite component are dropped.
    """
    is_finite = forall("embedding", lambda x: F.abs(x.cast("double")) < float("inf"))
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_finite).select(
        col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")
    )


@dataclass(frozen=True)
class PivotTable:
    """A matrix of row vectors, with their squared norms and their pivot distances (one row per pivot)."""

    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray, distances: np.ndarray) -> "PivotTable":
        sq_norms = np.square(vectors, dtype=float).sum(axis=1)
        exact_vectors = (
            vectors.astype(float)
            if sq_norms.max(initial=0) < _MAX_EXACT_DOUBLE_INT
            else vectors
        )
        return cls(
            exact_vectors, sq_norms, np.ascontiguousarray(distances.T, np.float32)
        )

    def lower_bounds(self, query_distances: np.ndarray) -> np.ndarray:
        """Return a lower bound on each vector's distance to a query with the given pivot distances.

        Processes one pivot at a time for CPU cache locality.
        """
        bounds, diffs = np.zeros((2, len(self.vectors)), np.float32)
        for candidate_distances, query_distance in zip(
            self.distances, query_distances.astype(np.float32)
        ):
            np.maximum(
                bounds,
                np.abs(
                    np.subtract(candidate_distances, query_distance, out=diffs),
                    out=diffs,
                ),
                out=bounds,
            )
        return bounds.astype(float)

    def search(
        self,
        query: np.ndarray,
        query_distances: np.ndarray,
        candidate_mask: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the top-k row indices within `candidate_mask`, their scores, and the number of rows scored.

        Ties are broken by the lowest row index.
        """
        min_distances = self.lower_bounds(query_distances)
        sq_norm_sums = self.squares + np.square(query, dtype=float).sum()
        upper_bounds = (sq_norm_sums - min_distances**2) / 2 + _PRUNING_TOLERANCE * (
            sq_norm_sums + query_distances.max(initial=0) ** 2
        )
        max_magnitude = sq_norm_sums.max(initial=0)

        pending = np.flatnonzero(candidate_mask)
        pending = pending[np.argsort(-upper_bounds[pending])]
        rows = np.empty(0, np.int64)
        scores = np.empty(0, np.int64)
        n_scored = 0
        while len(pending):
            batch_size = max(_INITIAL_STEP_SIZE, k, n_scored)
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            products = _inner_products(
                self.vectors.take(batch, axis=0), query, max_magnitude
            )
            rows = np.concatenate([rows, batch])
            scores = np.concatenate([scores, products])
            n_scored += len(batch)
            if len(rows) >= k:
                kth_score = np.partition(scores, -k)[-k]
                rows = rows[scores >= kth_score]
                scores = scores[scores >= kth_score]
                pending = pending[
                    np.maximum(upper_bounds[pending], _INT64_INFO.min) >= kth_score
                ]
        top_idx = np.lexsort((rows, ~scores))[:k]
        return rows[top_idx], scores[top_idx], n_scored


def compute_pivot_distances(pivots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute the Euclidean distance from each vector (rows) to each pivot (columns)."""
    width = max(pivots.shape[1], vectors.shape[1])
    vectors = _pad_to_width(vectors, width).astype(float)
    columns = [
        np.linalg.norm(vectors - pivot, axis=1)
        for pivot in _pad_to_width(pivots, width)
    ]
    return np.reshape(columns, (len(pivots), len(vectors))).T


def choose_pivots(pool: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select up to `n_pivots` vectors from `pool` by farthest-first traversal."""
    pivot_indices = []
    min_distances = np.full(len(pool), np.inf)
    while len(pivot_indices) < n_pivots and min_distances.any():
        pivot_indices.append(min_distances.argmax())
        min_distances = np.minimum(
            min_distances, compute_pivot_distances(pool[pivot_indices[-1:]], pool)[:, 0]
        )
    return pool[pivot_indices]


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    pivots: int = 32,
    pivot_pool_size: int = 1_024,
    query_block: int = 4_096,
    candidate_block: int = 8_192,
) -> DataFrame:
    """Return each query's top `k` candidates by inner product, as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs must match the output of `quantize`. Candidates with the query's own ID are excluded, ties are broken
    by ascending ID with nulls last, and a query with fewer than `k` candidates returns them all. Inputs are not
    deduplicated: duplicate queries each get results, and duplicate candidates can occupy multiple ranks. Shorter
    vectors are zero-padded, and scores are clamped to the int64 range.

    Up to `pivots` pivots are selected from `pivot_pool_size` candidates. Pivots and block sizes affect only speed.
    """
    pool = (
        candidates.orderBy(xxhash64("vec_id", "vector"))
        .limit(pivot_pool_size)
        .toArrow()["vector"]
    )
    pivot_vectors = choose_pivots(_to_padded_matrix(pool), pivots)
    queries = _with_pivot_distances(queries, pivot_vectors)
    candidates = _with_pivot_distances(candidates, pivot_vectors)
    block_counts = {
        "query": queries.count() // query_block + 1,
        "candidate": candidates.count() // candidate_block + 1,
    }
    # Set the partition count explicitly: cost scales with block pairs, but AQE would coalesce partitions by byte size.
    n_partitions = min(2 * math.prod(block_counts.values()), _MAX_TASKS)

    def group_by_block_pair(df: DataFrame, side: str):
        for name, n_blocks in block_counts.items():
            df = df.withColumn(f"{name}_block", _block_id(n_blocks, every=name != side))
        return df.repartition(n_partitions, "query_block", "candidate_block").groupBy(
            "query_block", "candidate_block"
        )

    def search_blocks(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_blocks(query_table, candidate_table.sort_by("vec_id"), k)

    block_pairs = group_by_block_pair(queries, "query").cogroup(
        group_by_block_pair(candidates, "candidate")
    )
    local_top_k = block_pairs.applyInArrow(
        search_blocks, "row long, query_id long, vec_id long, score long"
    )
    global_top_k = top_n_per_group(
        local_top_k, ["row"], [desc("score"), asc_nulls_last("vec_id")], k
    )
    return global_top_k.selectExpr("query_id", "position AS rank", "vec_id", "score")


def _inner_products(
    vectors: np.ndarray, query: np.ndarray, max_magnitude: float
) -> np.ndarray:
    """Compute inner products in the fastest dtype that is exact up to `max_magnitude`, clamped to the int64 range."""
    if max_magnitude < _MAX_EXACT_DOUBLE_INT:
        return (vectors @ query.astype(float)).astype(np.int64)
    dtype = np.int64 if max_magnitude < _INT64_INFO.max else object
    products = vectors.astype(np.int64).astype(dtype) @ query.astype(dtype)
    return products.clip(_INT64_INFO.min, _INT64_INFO.max).astype(np.int64)


def _block_id(n_blocks: int, every: bool) -> Column:
    if every:
        return explode(sequence(lit(0), lit(n_blocks - 1)))
    return pmod(xxhash64("row"), lit(n_blocks)).cast("int")


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add pivot `distances` and a unique `row` ID to each vector, and materialize the result."""

    def append_distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = compute_pivot_distances(
                pivots, _to_padded_matrix(batch["vector"])
            )
            yield batch.append_column(
                "distances",
                list_array(distances.ravel(), np.full(len(batch), len(pivots))),
            )

    schema = "vec_id long, vector array<long>, distances array<double>"
    with_distances = vectors.select("vec_id", "vector").mapInArrow(
        append_distances, schema
    )
    return materialize(with_distances.withColumn("row", monotonically_increasing_id()))


def _search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    query_vectors = _to_padded_matrix(queries["vector"])
    candidate_vectors = _to_padded_matrix(candidates["vector"])
    width = max(query_vectors.shape[1], candidate_vectors.shape[1])
    pivot_table = PivotTable.of(
        _pad_to_width(candidate_vectors, width),
        _to_padded_matrix(candidates["distances"]),
    )
    ids = candidates["vec_id"].fill_null(0).to_numpy()
    is_null_id = candidates["vec_id"].is_null().to_numpy()

    results = [np.empty((3, 0), np.int64)]
    query_records = zip(
        queries["vec_id"].to_pylist(),
        _pad_to_width(query_vectors, width),
        _to_padded_matrix(queries["distances"]),
    )
    for i, (query_id, query, distances) in enumerate(
        query_records if len(candidates) else ()
    ):
        candidate_idx, scores, _ = pivot_table.search(
            query, distances, is_null_id | (ids != query_id), k
        )
        results.append(
            np.stack([np.full(len(candidate_idx), i), candidate_idx, scores])
        )
    query_idx, candidate_idx, scores = np.hstack(results)
    columns = (
        queries["row"].take(query_idx),
        queries["vec_id"].take(query_idx),
        candidates["vec_id"].take(candidate_idx),
        scores,
    )
    return pa.table(list(columns), ["row", "query_id", "vec_id", "score"])


def _to_padded_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow list array to a matrix, zero-padding each row to the length of the longest list."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[owners(lengths), concat_ranges(0, lengths)] = values
    return matrix


def _pad_to_width(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))
