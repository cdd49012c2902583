"""Per-group geometric medians: the location that minimises the mean distance to a group's points.

All groups use the same code path, regardless of size. Spark aggregates a group's points into a bounded number of cells,
one task solves that summary, and the result is accepted only after a pass over all points verifies its error bound.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, col, expr, floor, hypot, log

from beatbook.operators.skew import detect_hot_keys, salted_join
from beatbook.sources.scratch import materialize

# Number of sectors in the polar grid around the estimated centre, for each successive pass.
_SECTORS = (128, 128, 128, 256, 512, 1024)
_MAX_ELLIPSOID_ITERATIONS = 200
# Fraction of the tolerance allocated to the solver. The rest covers the error from summarising the points.
_SOLVER_TOLERANCE_FRACTION = 0.01


def geometric_medians(
    df: DataFrame,
    key: str,
    x: str,
    y: str,
    x_scale: float = 1.0,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Return each key's `row_count`, centre (`x`, `y`) and `mean_distance`, within relative `tolerance` of the minimum.

    Differences in `x` are multiplied by `x_scale`. The `key`, `x` and `y` columns must not contain nulls.
    Raises if the error bound cannot be verified for a centre.
    """
    point_counts = df.groupBy(key, x, y).count()
    columns = (
        f"{key} AS key",
        f"double({x}) AS x",
        f"double({y}) AS y",
        "count AS weight",
    )
    centres = reduce(
        DataFrame.union,
        _iter_converged_centres(
            materialize(point_counts.selectExpr(*columns)), x_scale, tolerance
        ),
    )
    return centres.selectExpr(
        f"key AS {key}",
        "row_count",
        f"centre_x AS {x}",
        f"centre_y AS {y}",
        "mean_distance",
    )


def _iter_converged_centres(
    points: DataFrame, x_scale: float, tolerance: float
) -> Iterator[DataFrame]:
    """Refine centre estimates on progressively finer summaries, yielding those that converge in each pass.

    A summary holds the centroids of cells that grow with distance from the estimate. The distance to a centroid
    never exceeds the mean distance to its points, so the summary's lower bound also holds for the original points.
    """
    dx = expr("x - centre_x") * x_scale
    dy = expr("y - centre_y")
    join_to_points = partial(
        salted_join,
        points.withColumn("spot", F.hash("x", "y")),
        key="key",
        spread_by="spot",
    )
    hot_keys = detect_hot_keys(points, "key")
    estimates = _centroids(points, "key").selectExpr("key", "x centre_x", "y centre_y")
    for num_sectors in _SECTORS:
        step = 2 * math.pi / num_sectors
        distance = hypot(dx, dy)
        cell_exprs = {
            "sector": floor(atan2(dy, dx) / step),
            "ring": floor(log(distance) / step),
        }
        summary = _centroids(
            join_to_points(estimates, hot=hot_keys).withColumns(cell_exprs),
            "key",
            *cell_exprs,
        )
        candidates = materialize(
            _solve_groups(
                summary, x_scale, tolerance * _SOLVER_TOLERANCE_FRACTION
            ).drop("mean_distance")
        )
        scored_df = materialize(
            join_to_points(candidates, hot=hot_keys)
            .groupBy(*candidates.columns)
            .agg(
                (F.sum(distance * col("weight")) / F.sum("weight")).alias(
                    "mean_distance"
                )
            )
        )
        is_converged = col("mean_distance") <= col("floor") * (1 + tolerance)
        yield scored_df.filter(is_converged)
        estimates = scored_df.filter(~is_converged).select(
            "key", "centre_x", "centre_y"
        )
        if estimates.isEmpty():
            return
    raise RuntimeError(
        f"No median of {estimates.first().key!r} could be proved within {tolerance}."
    )


def _centroids(points: DataFrame, *group_cols: str) -> DataFrame:
    """Compute weighted means, clamped to each group's bounding box so that a single point is returned exactly."""
    mean_exprs = [
        f"least(greatest(sum({axis} * weight) / sum(weight), min({axis})), max({axis})) AS {axis}"
        for axis in "xy"
    ]
    return points.groupBy(*group_cols).agg(
        *map(expr, (*mean_exprs, "sum(weight) AS weight"))
    )


def _solve_groups(points: DataFrame, x_scale: float, tolerance: float) -> DataFrame:
    """Return each bounded-size group's centre, its `mean_distance`, and a lower bound (`floor`) on the optimum."""

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["points"].value_lengths().to_numpy()
            xs, ys, weights = (
                field.to_numpy() for field in batch["points"].flatten().flatten()
            )
            starts = np.cumsum(sizes) - sizes
            group_idx = np.repeat(np.arange(len(sizes)), sizes)
            totals = np.add.reduceat(weights, starts)
            # Use offsets from each group's first point, which are exactly zero for a single-point group.
            offsets = np.stack(
                [(xs - xs[starts][group_idx]) * x_scale, ys - ys[starts][group_idx]]
            )
            best_centre, cost, lower_bound = _minimise_mean_distance(
                offsets, weights / totals[group_idx], group_idx, starts, tolerance
            )
            columns = [
                batch["key"],
                totals,
                xs[starts] + best_centre[0] / x_scale,
                ys[starts] + best_centre[1],
                cost,
                lower_bound,
            ]
            yield pa.record_batch(
                columns,
                ["key", "row_count", "centre_x", "centre_y", "mean_distance", "floor"],
            )

    key_type = points.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, row_count long, centre_x double, centre_y double, mean_distance double, floor double"
    grouped_df = points.groupBy("key").agg(
        expr("sort_array(collect_list(struct(x, y, weight))) AS points")
    )
    return grouped_df.mapInArrow(solve_batches, schema)


def _minimise_mean_distance(
    points: np.ndarray,
    normalised_weights: np.ndarray,
    group_idx: np.ndarray,
    starts: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Minimise the weighted mean distance with the ellipsoid method, vectorised across groups.

    Each step bisects an ellipse containing the median using the gradient at its centre, then encloses the kept half.
    Unlike Weiszfeld's algorithm, this does not slow down at a data point or where the objective is flat, and
    every step gives a lower bound on the optimum.
    """

    def weighted_mean(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values * normalised_weights, starts, axis=-1)

    def normalise(vectors: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return vectors / np.where(lengths > 0, lengths, 1.0)

    centre = weighted_mean(points)
    best_centre = centre
    best_cost = weighted_mean(np.hypot(*(centre[:, group_idx] - points)))
    axes = np.eye(2)[:, :, None] * best_cost
    lower_bound = np.zeros_like(best_cost)
    for _ in range(_MAX_ELLIPSOID_ITERATIONS):
        deltas = centre[:, group_idx] - points
        distances = np.sqrt((deltas * deltas).sum(axis=0))
        cost = weighted_mean(distances)
        gradient = weighted_mean(normalise(deltas, distances))
        best_centre = np.where(cost < best_cost, centre, best_centre)
        best_cost = np.minimum(cost, best_cost)
        scaled_gradient = np.einsum("ijg,ig->jg", axes, gradient)
        scaled_norm = np.hypot(*scaled_gradient)
        lower_bound = np.maximum(lower_bound, cost - scaled_norm)
        if np.all(best_cost <= lower_bound * (1 + tolerance)):
            break
        scaled_gradient = normalise(scaled_gradient, scaled_norm)
        step = np.einsum("ijg,jg->ig", axes, scaled_gradient)
        centre = centre - step / 3
        axes = (
            math.sqrt(4 / 3) * axes
            + (2 / 3 - math.sqrt(4 / 3)) * step[:, None] * scaled_gradient[None]
        )
    return best_centre, best_cost, lower_bound
