"""Test the operators against brute-force results, using low thresholds to exercise the large-group code paths."""

import random
from collections import Counter
from decimal import Decimal
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import spark_partition_id

from beatbook.operators.bounded import (
    broadcast_if_small,
    collect_small,
    small_array_subquery,
    create_small_df,
)
from beatbook.operators.keys import find_free_key_range, with_surrogate_keys
from beatbook.operators.kmeans import _draw_missing, kmeans
from beatbook.operators.margins import complete_table
from beatbook.operators.medians import geometric_medians
from beatbook.operators.nearest import nearest_site
from beatbook.operators.ranking import stratified_sample
from beatbook.operators.regions import connected_regions
from beatbook.operators.skew import (
    detect_hot_keys,
    compute_salt_grid,
    salted_join,
    salted_inner_join,
    get_total_salt_buckets,
)
from beatbook.operators.transitions import state_transitions
from beatbook.operators.trend import find_largest_level_shift
from tests.plain_geometry import (
    flood_fill_regions,
    min_mean_distance,
    mean_distance,
    haversine_metres,
)
from tests.support import assert_rows_equal, to_dicts, settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


def create_skewed_df(spark, hot_key="hot"):
    key_expr = f"CASE WHEN id % 3 = 0 THEN '{hot_key}' WHEN id % 3 = 1 THEN string(id % 5000) END AS key"
    return spark.range(30_000).selectExpr("id", key_expr)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    lookup_df = create_small_df(
        spark,
        [("hot", 1), ("7", 2), ("7", 3), ("absent", 4), (None, 5)],
        "key string, value int",
    )
    assert list(detect_hot_keys(create_skewed_df(spark), "key")) == ["hot"]
    expected_df = create_skewed_df(spark).join(lookup_df, "key", how)
    assert_rows_equal(
        salted_join(create_skewed_df(spark), lookup_df, "key", "id", how).select(
            *expected_df.columns
        ),
        expected_df,
    )


def test_salted_join_distributes_hot_and_null_keys_across_partitions(spark):
    lookup_df = create_small_df(spark, [("hot", 1)], "key string, value int")
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = salted_join(create_skewed_df(spark), lookup_df, "key", "id", "left")
        key_partition_counts = Counter(
            (row["key"], row["task"])
            for row in to_dicts(joined_df.withColumn("task", spark_partition_id()))
        )
    assert max(key_partition_counts.values()) < 3_000


def test_salted_join_supports_long_keys(spark):
    df = spark.range(20_000).selectExpr(
        "if(id % 2 = 0, 7L, id + 10000000000) AS key", "id"
    )
    lookup_df = create_small_df(
        spark, [(7, "hot"), (10_000_000_001, "rare")], "key long, value string"
    )
    assert_rows_equal(
        salted_join(df, lookup_df, "key", "id"), df.join(lookup_df, "key")
    )


def test_salted_join_does_not_match_null_keys(spark):
    df = spark.range(5).selectExpr("id", "int(NULL) AS key")
    lookup_df = spark.range(5).selectExpr("hash(id) AS key")
    assert_rows_equal(salted_join(df, lookup_df, "key", "id", "left_anti"), df)


def test_salted_inner_join_with_different_hot_key_on_each_side(spark):
    extra_df = create_small_df(
        spark, [(-1, "hot"), (-2, "other"), (-3, "other")], "id long, key string"
    )
    left_df = create_skewed_df(spark).union(extra_df.filter("key = 'other'"))
    right_df = create_skewed_df(spark, "other").union(extra_df).toDF("right_id", "key")
    assert_rows_equal(
        salted_inner_join(left_df, right_df, "key", "id", "right_id"),
        left_df.join(right_df, "key"),
    )


def test_shared_hot_key_replication_is_bounded_by_sqrt_of_salt_buckets(spark):
    left_df = create_skewed_df(spark).selectExpr("*", "id % 5000 AS slot")
    right_df = create_skewed_df(spark).toDF("right_id", "key")
    right_df = right_df.selectExpr("*", "right_id % 5000 AS slot")
    grid_rows, grid_columns = compute_salt_grid(left_df, right_df, "key")
    assert grid_rows["hot"] * grid_columns["hot"] >= get_total_salt_buckets(spark) / 3
    assert (
        max(grid_rows["hot"], grid_columns["hot"])
        <= get_total_salt_buckets(spark) ** 0.5
    )
    assert_rows_equal(
        salted_inner_join(left_df, right_df, "key", "id", "right_id", ["slot"]),
        left_df.join(right_df, ["key", "slot"]),
    )


def test_surrogate_keys_do_not_collide_with_existing_keys(spark):
    def get_free_range(*existing_keys):
        return find_free_key_range(
            create_small_df(spark, [(key,) for key in existing_keys], "id long"), "id"
        )

    assert get_free_range().start == get_free_range(-5).start == 1
    assert get_free_range(3, 70).start == 71
    assert get_free_range(3, 2**62, 2**62 + 2**61, 2**63 - 1) == range(4, 2**62)
    keys = [
        row.key
        for row in with_surrogate_keys(
            spark.range(100, numPartitions=4), "key", get_free_range(70)
        ).collect()
    ]
    assert len(set(keys)) == 100 and min(keys) == 71
    with pytest.raises(Exception, match="do not suffice"):
        with_surrogate_keys(
            spark.range(100, numPartitions=4), "key", range(1, 1000)
        ).collect()


def test_row_limits_are_enforced(spark):
    assert len(collect_small(spark.range(5), "numbers", max_rows=5)) == 5
    with pytest.raises(ValueError, match="at most 5 numbers"):
        collect_small(spark.range(6), "numbers", max_rows=5)
    with pytest.raises(Exception, match="at most 5 numbers"):
        spark.range(1).select(
            small_array_subquery(spark.range(6), "numbers", max_rows=5)
        ).collect()
    large_df = spark.range(6)
    assert broadcast_if_small(large_df, max_rows=5) is large_df


@pytest.mark.parametrize("hot", [[], ["a"], ["a", "b", "c"]])
def test_state_transitions_are_independent_of_hot_key_splitting(spark, hot):
    rng = random.Random(2)
    events = [
        (
            rng.choice("aaaaaabbc"),
            rng.choice("xxxxyz"),
            int(rng.random() ** 3 * 12),
            sequence,
        )
        for sequence in rng.sample(range(-(10**6), 10**6), 900)
    ]
    expected = []
    for _, history in groupby(
        sorted(events, key=lambda event: (event[0], *event[2:])),
        key=lambda event: event[0],
    ):
        run_starts = [
            next(run) for _, run in groupby(history, key=lambda event: event[1])
        ]
        expected += [
            (previous[1], current[1], current[2] - previous[2])
            for previous, current in pairwise(run_starts)
        ]
    events_df = create_small_df(
        spark, events, "who string, what string, month int, id long"
    )
    assert_rows_equal(
        state_transitions(events_df, "who", "what", "month", "id", hot), expected
    )


@pytest.mark.parametrize("max_sites_per_cube", [3, 1000])
def test_nearest_sites(spark, max_sites_per_cube):
    rng = random.Random(3)

    def sample_nearby_points(longitude, latitude, spread, count):
        coords = [
            [centre + rng.uniform(-spread, spread) for centre in (longitude, latitude)]
            for _ in range(count)
        ]
        return [
            (Decimal(f"{(x + 180) % 360 - 180:.5f}"), Decimal(f"{min(y, 90):.5f}"))
            for x, y in coords
        ]

    sample_areas = [(0, 51.5, 0.02), (0, 51.5, 0.0004), (180, -17, 0.02), (-3, 55, 0.3)]
    sites = [
        (*coord, rng.choice("abcdefgh"))
        for area in sample_areas
        for coord in sample_nearby_points(*area, 120)
    ]
    sites += [(Decimal("4.999"), Decimal(5), "z"), (Decimal("5.001"), Decimal(5), "y")]
    sites += [(Decimal(9), Decimal("89.999"), "p")]
    points = [
        coord for area in sample_areas for coord in sample_nearby_points(*area, 80)
    ] + [site[:2] for site in sites[:9]]
    points += [(Decimal(5), Decimal(5)), (Decimal(-170), Decimal("89.998"))]
    expected = []
    for point in set(points):
        distance, label = min(
            (haversine_metres(point, site[:2]), site[2]) for site in sites
        )
        expected += [(*point, label, distance)] if distance <= 1000 else []

    schema = "longitude decimal(9,6), latitude decimal(9,6)"
    points_df = create_small_df(spark, points * 2, schema)
    sites_df = create_small_df(spark, sites, f"{schema}, name string")
    assert_rows_equal(
        nearest_site(points_df, sites_df, "name", 1000.0, max_sites_per_cube), expected
    )


@pytest.mark.parametrize(("tile_cells", "max_links_per_task"), [(256, 1000), (4, 5)])
def test_connected_regions(spark, tile_cells, max_links_per_task):
    rng = random.Random(4)
    random_cells = {
        (x, y) for x in range(-25, 25) for y in range(-25, 25) if rng.random() < 0.36
    }
    zigzag_cells = {
        (x, y)
        for x in range(40, 330)
        for y in range(-4, 5)
        if x % 2 == 0 or y == (4 if x % 4 == 1 else -4)
    }
    cells = random_cells | zigzag_cells | {(-199_999, 199_999)}
    regions = flood_fill_regions(cells)
    expected = [
        (*cell, 2, *min(region), len(region), 2 * len(region))
        for region in regions
        for cell in region
    ]
    cells_df = create_small_df(
        spark, [(*cell, 2) for cell in cells], "cell_x long, cell_y long, crimes long"
    )
    assert_rows_equal(
        connected_regions(cells_df, "crimes", tile_cells, max_links_per_task), expected
    )


def test_geometric_medians(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one point": np.array([[-1.234567, 52.1]] * 3),
        "two points": np.array([[0, 0]] * 501 + [[3, 4]] * 500),
        "a line": np.outer(rng.exponential(size=101), [1, 2]),
        "barely a vertex": np.array(
            [[0, 0]] * 1415 + [[1, 0]] * 1000 + [[0, 1]] * 1000
        ),
        "withheld": np.vstack(
            [rng.normal((-2, 53), 0.001, (300, 2)), np.zeros((4, 2))]
        ),
        "twins": np.vstack([rng.normal(centre, 0.01, (200, 2)) for centre in (0, 1)]),
    }
    rows = [
        (name, float(x), float(y)) for name, points in groups.items() for x, y in points
    ]
    points_df = create_small_df(spark, rows, "name string, east double, north double")
    medians_df = geometric_medians(points_df, "name", "east", "north")
    medians_by_group = {row.pop("name"): row for row in to_dicts(medians_df)}
    assert medians_by_group["one point"] == {
        "row_count": 3,
        "east": -1.234567,
        "north": 52.1,
        "mean_distance": 0.0,
    }
    for name, group_points in groups.items():
        row_count, east, north, distance = medians_by_group[name].values()
        assert row_count == len(group_points)
        assert distance == pytest.approx(mean_distance(group_points, (east, north)))
        assert distance <= 1.0005 * min_mean_distance(group_points)


def test_geometric_median_of_large_group_meets_tolerance_or_raises(spark):
    spiral_df = spark.range(30_001).selectExpr(
        "explode(array(1, -1)) AS side", "sqrt(id) AS radius", "id AS angle"
    )
    points_df = spiral_df.selectExpr(
        "'all' AS name",
        "7 + side * radius * cos(angle) x",
        "side * radius * sin(angle) y",
    )
    (median,) = to_dicts(geometric_medians(points_df, "name", "x", "y"))
    assert median["row_count"] == 60_002
    assert median["mean_distance"] == pytest.approx(
        np.sqrt(np.arange(30_001)).mean(), rel=5e-4
    )
    with pytest.raises(RuntimeError, match="No median of 'all'"):
        geometric_medians(
            points_df.filter("abs(x) + abs(y) < 60"), "name", "x", "y", tolerance=1e-15
        )


@pytest.mark.parametrize("shape", ["blobs", "uniform"])
def test_kmeans_converges_on_large_input_regardless_of_partitioning(spark, shape):
    rng = np.random.default_rng(6)
    points = rng.uniform(size=(6000, 2))
    if shape == "blobs":
        points = (
            points / 4
            + rng.uniform(0, 3, (5, 2))[
                rng.choice(5, 6000, p=[0.9, 0.05, 0.03, 0.019, 0.001])
            ]
        )
    points_df = create_small_df(spark, points.tolist(), "a double, b double")
    result = to_dicts(kmeans(points_df.coalesce(1), ["a", "b"], 5))
    assert sorted(map(str, result)) == sorted(
        map(str, to_dicts(kmeans(points_df.repartition(3), ["a", "b"], 5)))
    )

    points, clusters = np.array([(row["a"], row["b"]) for row in result]), np.array(
        [row["cluster"] for row in result]
    )
    distances = np.linalg.norm(
        points[:, None]
        - [points[clusters == cluster].mean(axis=0) for cluster in range(5)],
        axis=2,
    )
    assert np.allclose(
        distances[np.arange(6000), clusters], [row["distance"] for row in result]
    )
    assert np.mean(distances.argmin(axis=1) != clusters) <= 0.01
    assert (
        sum(row["distance"] ** 2 for row in result)
        <= 0.5 * np.square(points - points.mean(axis=0)).sum()
    )


def test_kmeans_reinitialises_empty_clusters(spark, monkeypatch):
    def init_poor_centroids(df, features, centroids, seed):
        return (
            _draw_missing(df, features, centroids, seed)
            if seed
            else np.array([[[5.0], [90.0], [99.0]]] * 8)
        )

    monkeypatch.setattr("beatbook.operators.kmeans._draw_missing", init_poor_centroids)
    result_df = kmeans(
        create_small_df(
            spark,
            [(base + offset,) for base in (0, 5, 11) for offset in (0, 1)],
            "a double",
        ),
        ["a"],
        3,
    )
    assert_rows_equal(
        result_df.groupBy("cluster", "distance").count(),
        [(cluster, 0.5, 2) for cluster in range(3)],
    )


def test_kmeans_caps_cluster_count_at_distinct_row_count(spark):
    result_df = kmeans(
        create_small_df(spark, [(0.1,), (0.1,), (0.7,)], "a double"), ["a"], 5
    )
    assert_rows_equal(
        result_df.select("cluster", "distance").distinct(), [(0, 0.0), (1, 0.0)]
    )


def test_complete_table_estimates_only_within_connected_components(spark):
    connected_cells = [
        (i, i + offset, (1 + 999 * (i % 2)) * (i + offset + 1))
        for i in range(40)
        for offset in (0, 1)
    ]
    completed_df = complete_table(
        create_small_df(spark, [*connected_cells, (99, 99, 7)], "r int, c int, n long"),
        "r",
        "c",
        "n",
    )
    expected_values = {
        (r, c): (1.0 + 999 * (r % 2)) * (c + 1) for r in range(40) for c in range(41)
    } | {(99, 99): 7.0}
    expected_rows = [
        (r, c, expected_values.get((r, c)))
        for r in [*range(40), 99]
        for c in [*range(41), 99]
    ]
    assert_rows_equal(completed_df.drop("n"), expected_rows)


def test_complete_table_fits_input_too_large_to_collect(spark):
    cells_df = spark.range(240_000).selectExpr(
        "id div 4 AS r", "id % 4 AS c", "(r % 9 + 1) * pow(100, c) AS n"
    )
    completed_df = complete_table(cells_df.filter("c != r % 5"), "r", "c", "n")
    is_within_tolerance = "abs(expected / ((r % 9 + 1) * pow(100, c)) - 1) < 1e-9"
    assert_rows_equal(
        completed_df.selectExpr("count(n)", f"count_if({is_within_tolerance})"),
        [(192_000, 240_000)],
    )


def test_stratified_sample_selects_lowest_hashes_per_stratum(spark):
    df = spark.range(20_000).selectExpr("id", "least(id div 30, 2) AS stratum")
    hash_expr = "shiftrightunsigned(xxhash64(id, 0), 11)"
    ranked_df = df.selectExpr(
        "*", f"row_number() OVER (PARTITION BY stratum ORDER BY {hash_expr}) AS place"
    )
    expected_df = ranked_df.filter("place <= 50").selectExpr(
        "id", "stratum", "if(stratum = 2, 19940 / 50, 1D)"
    )
    assert_rows_equal(stratified_sample(df, "stratum", "id", 50), expected_df)


def test_level_shift_ties_resolve_to_earliest_month(spark):
    crimes_expr = "if(id BETWEEN 7 AND 13, 300000000007, 100000000003) AS crimes"
    series_df = spark.range(21).selectExpr(
        "'North' AS force",
        "add_months(DATE '2024-01-01', int(id)) AS month",
        crimes_expr,
    )
    assert (
        str(
            find_largest_level_shift(series_df, "crimes", ["force"])
            .first()
            .change_month
        )
        == "2024-08-01"
    )
