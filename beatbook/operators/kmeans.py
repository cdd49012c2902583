"""Deterministic k-means. Unlike in MLlib, the clusters do not depend on row order or partitioning.

Several runs share the same passes over the data. Each uses k-means++ initialisation, with hashes in place of
random draws, followed by Lloyd's algorithm. Only centres and per-cluster sums are collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, count, expr, max_by, xxhash64

from beatbook.sources.scratch import materialize

_MAX_ITERATIONS = 300
# Sums use fixed-point integers with this many bits below the largest value, which makes them order-independent.
_PRECISION_BITS = 40


def kmeans(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.01,
    num_runs: int = 24,
) -> DataFrame:
    """Add a zero-based `cluster` and the Euclidean `distance` to its mean, using the best of `num_runs` runs.

    There are `k` non-empty clusters unless there are fewer distinct rows. `tolerance` is the maximum
    fraction of rows that may be closer to another cluster's mean than to their own.
    Missing feature values are treated as 0.
    """
    df = materialize(df.fillna(0.0, list(features)))
    row_count, max_abs_value = df.agg(
        count("*"), F.max(array_max(array(*map(F.abs, features))))
    ).first()
    if not row_count:
        return df.selectExpr("*", "0 AS cluster", "0D AS distance")
    scale = 2.0 ** (math.frexp(max_abs_value)[1] - _PRECISION_BITS)

    # Centres are indexed by (run, cluster, feature). Uninitialised centres are set to infinity.
    centres = _draw_missing(
        df, features, np.full((num_runs, k, len(features)), np.inf), seed=0
    )
    centres = centres[:, np.isfinite(centres).all(axis=(0, 2))]
    prev_centres = centres
    centres_are_means = np.zeros(len(centres), bool)
    converged_runs = []
    for iteration in range(1, _MAX_ITERATIONS):
        sizes, reassigned, costs, *sums = _run_lloyd_iteration(
            df, features, centres, prev_centres, scale
        )
        is_converged = centres_are_means & (
            reassigned.sum(axis=1) <= tolerance * row_count
        )
        converged_runs += zip(
            costs.sum(axis=1)[is_converged],
            prev_centres[is_converged],
            centres[is_converged],
        )
        if is_converged.all():
            return _assign_clusters(
                df, features, *min(converged_runs, key=lambda run: run[0])[1:]
            )
        means = np.stack(
            [
                np.where(sizes > 0, scale * total / np.maximum(sizes, 1), np.inf)
                for total in sums
            ],
            axis=2,
        )
        prev_centres = centres[~is_converged]
        centres_are_means = sizes.all(axis=1)[~is_converged]
        centres = _draw_missing(df, features, means[~is_converged], iteration)
    raise RuntimeError(f"K-means did not settle in {_MAX_ITERATIONS} passes.")


def _to_feature_matrix(batch: pa.RecordBatch, features: Sequence[str]) -> np.ndarray:
    return np.column_stack([batch[name].to_numpy().astype(float) for name in features])


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, indexed by (centre, point)."""
    return np.stack([np.square(points - centre).sum(axis=1) for centre in centres])


def _draw_missing(
    df: DataFrame, features: Sequence[str], centres: np.ndarray, seed: int
) -> np.ndarray:
    """Initialise each run's missing centres by sampling rows, weighted by squared distance to the nearest centre.

    A row's priority is its weight divided by a hash-derived exponential variate; the highest priority is selected.
    A centre stays uninitialised if every row coincides with an existing centre.
    """

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points, variates = (
                _to_feature_matrix(batch, features),
                batch["waits"].flatten().to_numpy().reshape(len(batch), -1).T,
            )
            min_sq_distances = np.stack(
                [
                    _squared_distances(points, run_centres).min(axis=0)
                    for run_centres in centres[pending_runs]
                ]
            )
            priorities = (
                np.where(np.isinf(min_sq_distances), 1.0, min_sq_distances) / variates
            )
            best_points = points[priorities.argmax(axis=1)].tolist()
            yield pa.record_batch(
                {
                    "attempt": pending_runs,
                    "haste": priorities.max(axis=1),
                    "point": best_points,
                }
            )

    centres, hashed_df = centres.copy(), df.select(
        *features, xxhash64(*df.columns).alias("row_hash")
    )
    for cluster in np.flatnonzero(np.isinf(centres).any(axis=(0, 2))):
        pending_runs = np.flatnonzero(np.isinf(centres[:, cluster, 0]))
        uniform_expr = f"(shiftrightunsigned(xxhash64(row_hash, {seed}, {cluster}, nth), 12) + 0.5D) / {2**52}"
        variates_df = hashed_df.selectExpr(
            *features,
            f"transform(sequence(1, {len(pending_runs)}), nth -> -ln({uniform_expr})) waits",
        )
        candidates = variates_df.mapInArrow(
            sample_candidates, "attempt long, haste double, point array<double>"
        ).filter("haste > 0")
        for run, point in (
            candidates.groupBy("attempt").agg(max_by("point", "haste")).collect()
        ):
            centres[run, cluster] = point
    return centres


def _run_lloyd_iteration(
    df: DataFrame,
    features: Sequence[str],
    centres: np.ndarray,
    prev_centres: np.ndarray,
    scale: float,
) -> np.ndarray:
    """Aggregate per run and cluster: row count, reassigned rows, cost before reassignment, and feature sums."""
    stat_cols = ["size", "moved", "cost", *(f"sum_{i}" for i in range(len(features)))]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_feature_matrix(batch, features)
            totals = np.zeros((*centres.shape[:2], len(stat_cols)), np.int64)
            for run_totals, run_centres, run_prev_centres in zip(
                totals, centres, prev_centres
            ):
                sq_distances = _squared_distances(points, run_centres)
                prev_nearest = _squared_distances(points, run_prev_centres).argmin(
                    axis=0
                )
                nearest = sq_distances.argmin(axis=0)
                cost = sq_distances[prev_nearest, np.arange(len(points))]
                cost = cost / (len(features) * scale**2 * 2**_PRECISION_BITS)
                row_stats = np.column_stack(
                    [
                        np.ones(len(points)),
                        nearest != prev_nearest,
                        cost,
                        points / scale,
                    ]
                )
                np.add.at(run_totals, nearest, np.rint(row_stats).astype(np.int64))
            columns = totals.reshape(-1, len(stat_cols)).T
            yield pa.record_batch(
                [np.arange(columns.shape[1]), *columns], ["slot", *stat_cols]
            )

    partial_sums = df.select(*features).mapInArrow(
        compute_partial_sums, ", ".join(f"{name} long" for name in ["slot", *stat_cols])
    )
    sums_expr = expr(
        f"array({', '.join(f'sum(cast({name} AS decimal(20, 0)))' for name in stat_cols)})"
    )
    totals = [
        row for _, row in sorted(partial_sums.groupBy("slot").agg(sums_expr).collect())
    ]
    return np.array(totals, float).T.reshape(len(stat_cols), *centres.shape[:2])


def _assign_clusters(
    df: DataFrame, features: Sequence[str], centres: np.ndarray, means: np.ndarray
) -> DataFrame:
    def add_cluster_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_feature_matrix(batch, features)
            nearest = _squared_distances(points, centres).argmin(axis=0)
            labelled = batch.append_column("cluster", pa.array(nearest, pa.int32()))
            yield labelled.append_column(
                "distance", pa.array(np.linalg.norm(points - means[nearest], axis=1))
            )

    return df.mapInArrow(
        add_cluster_columns, df.selectExpr("*", "0 AS cluster", "0D AS distance").schema
    )
