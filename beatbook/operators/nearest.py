"""Exact nearest-neighbour join of geographic points, within a radius.

Space is partitioned into cubes, and each point searches only the cubes that its radius overlaps. A dense
cube is never joined to a point site by site: it is subdivided, and sub-cubes are pruned if all their
sites are farther away than a known site. A city centre therefore costs a few extra levels instead of a
quadratic number of comparisons.

At each level a site belongs to one `cube`, a subdivision of its `parent`. A query point has one row for
every parent it still has to search, and a `reach`: an upper bound on the distance to its nearest site.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from beatbook.functions.geo import to_ecef, great_circle_metres
from beatbook.operators.bounded import broadcast_if_small
from beatbook.operators.skew import detect_hot_keys, salted_join
from beatbook.schemas import COORDINATES
from beatbook.sources.scratch import materialize

MAX_SITES_PER_CUBE = 256

_AXES = "xyz"
_SPLIT_FACTOR = 4
# Well above the floating-point error of a distance, so pruning never drops a tied site.
_TOLERANCE_M = 0.001
# Below the coordinate precision; a cube this small is dense only if one location has many representations.
_MIN_CUBE_M = 0.01


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    label_col: str,
    radius_m: float,
    max_sites_per_cube: int = MAX_SITES_PER_CUBE,
) -> DataFrame:
    """Return each distinct point that has a site within the radius, with the nearest site's label and `distance_m`.

    `longitude`, `latitude` and `label_col` must not be null. Both inputs may contain duplicate locations.
    Distances are great-circle, and ties are broken by the smallest label.
    """
    cube_size = 2 * (radius_m + _TOLERANCE_M)
    ecef_cols = to_ecef(col("longitude"), col("latitude"))
    locations = materialize(
        points.selectExpr(*COORDINATES, "NULL AS label", "true AS is_point")
        .union(sites.selectExpr(*COORDINATES, label_col, "false"))
        .groupBy(*COORDINATES)
        .agg(expr("min(label) AS label"), expr("bool_or(is_point) AS is_point"))
        .withColumns(ecef_cols)
    )
    # Published points are snapped to a fixed set of locations, so most match a site exactly and need no search.
    exact_matches = locations.filter("is_point AND label IS NOT NULL").selectExpr(
        *COORDINATES, "label", "0D AS distance_m"
    )
    query_points = _explode_to_overlapping_cubes(
        locations.filter("label IS NULL").select(*COORDINATES, *_AXES),
        radius_m,
        cube_size,
    )
    site_cols = [f"{name} AS site_{name}" for name in (*COORDINATES, *_AXES, "label")]
    sites = locations.filter("label IS NOT NULL").selectExpr(
        *site_cols, f"{_site_cube_key_sql(cube_size)} AS parent", "parent AS cube"
    )

    distance = great_circle_metres(
        *map(col, (*COORDINATES, "site_longitude", "site_latitude"))
    )
    nearest_matches = (
        reduce(
            DataFrame.unionByName,
            _candidates_by_level(query_points, sites, cube_size, max_sites_per_cube),
        )
        .withColumn("distance_m", distance)
        .groupBy(*COORDINATES)
        .agg(expr("min(struct(distance_m, site_label)) AS nearest"))
        .selectExpr(*COORDINATES, "nearest.site_label", "nearest.distance_m")
        .filter(col("distance_m") <= radius_m)
    )
    return exact_matches.union(nearest_matches).withColumnRenamed("label", label_col)


def _candidates_by_level(
    query_points: DataFrame, sites: DataFrame, cube_size: float, max_sites: int
) -> Iterator[DataFrame]:
    """Yield the point-site pairs within `reach` in each level's sparse cubes, then subdivide the dense cubes."""
    while True:
        is_dense = f"sites > {max_sites:d}" if cube_size > _MIN_CUBE_M else "false"
        cubes = materialize(
            _summarise_cubes(sites).selectExpr("*", f"{is_dense} AS crowded")
        )
        dense_cubes = broadcast_if_small(cubes.filter("crowded").select("cube"))
        is_last_level = dense_cubes.isEmpty()
        hot_keys = detect_hot_keys(query_points, "parent")
        point_cubes = _prune_cubes(
            salted_join(query_points, cubes, "parent", "x", hot=hot_keys)
        )
        point_cubes = point_cubes if is_last_level else materialize(point_cubes)
        sparse_sites = sites.join(dense_cubes, "cube", "left_anti")
        pairs = salted_join(
            point_cubes.filter("NOT crowded"),
            sparse_sites,
            "parent",
            "x",
            hot=hot_keys,
            also_on=["cube"],
        )
        yield pairs.filter(f"{_chord_distance_sql('site_')} <= reach")
        if is_last_level:
            return
        cube_size /= _SPLIT_FACTOR
        query_points = point_cubes.filter("crowded").selectExpr(
            *COORDINATES, *_AXES, "reach", "cube AS parent"
        )
        next_level_cols = {
            "parent": col("cube"),
            "cube": expr(f"xxhash64(cube, {_site_cube_key_sql(cube_size)})"),
        }
        sites = materialize(
            sites.join(dense_cubes, "cube", "left_semi").withColumns(next_level_cols)
        )


def _site_cube_key_sql(cube_size: float) -> str:
    return (
        f"xxhash64({', '.join(f'floor(site_{axis} / {cube_size}D)' for axis in _AXES)})"
    )


def _chord_distance_sql(prefix: str) -> str:
    """Build SQL for the chord distance to a site, which sorts like the great-circle distance and never exceeds it."""
    return _euclidean_norm_sql(f"{prefix}{axis} - {axis}" for axis in _AXES)


def _euclidean_norm_sql(components: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)})"


def _explode_to_overlapping_cubes(
    points: DataFrame, radius_m: float, cube_size: float
) -> DataFrame:
    """Explode each point into one row per cube within its `reach` (at most eight)."""
    exploded = points.withColumn("reach", lit(radius_m + _TOLERANCE_M))
    for axis in _AXES:
        index_range = f"sequence(floor(({axis} - reach) / {cube_size}D), floor(({axis} + reach) / {cube_size}D))"
        exploded = exploded.selectExpr("*", f"explode({index_range}) AS cube_{axis}")
    return exploded.selectExpr(
        *points.columns, "reach", "xxhash64(cube_x, cube_y, cube_z) AS parent"
    )


def _summarise_cubes(sites: DataFrame) -> DataFrame:
    """Aggregate each cube's sites into a count, a bounding box and one arbitrary representative site."""
    agg_exprs = [
        f"{agg_func}(site_{axis}) AS {agg_func}_{axis}"
        for axis in _AXES
        for agg_func in ("min", "max", "first")
    ]
    return sites.groupBy("parent", "cube").agg(
        expr("count(*) AS sites"), *map(expr, agg_exprs)
    )


def _prune_cubes(point_cubes: DataFrame) -> DataFrame:
    """Tighten each point's `reach` to its nearest representative site and drop cubes whose bounding box is beyond it."""
    upper_bound = (
        f"min({_chord_distance_sql('first_')}) OVER (PARTITION BY longitude, latitude)"
    )
    bbox_distance = _euclidean_norm_sql(
        f"greatest(min_{axis} - {axis}, {axis} - max_{axis}, 0)" for axis in _AXES
    )
    return (
        point_cubes.selectExpr("*", f"{bbox_distance} AS gap")
        .filter("gap <= reach")
        .withColumn("reach", expr(f"least(reach, {upper_bound} + {_TOLERANCE_M}D)"))
        .filter("gap <= reach")
        .selectExpr(*COORDINATES, *_AXES, "reach", "parent", "cube", "crowded")
    )
