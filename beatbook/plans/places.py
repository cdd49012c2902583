"""Point-level spatial analyses. They use coordinates, so they also cover locations without LSOA codes."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    try_divide,
)

from beatbook.functions.geo import grid_cell, has_valid_coordinates, point_key
from beatbook.operators.nearest import nearest_site
from beatbook.operators.ranking import stratified_sample, top_n_per_group
from beatbook.operators.regions import connected_regions
from beatbook.operators.skew import salted_join
from beatbook.plans.areas import filter_with_area
from beatbook.schemas import COORDINATES

AREA_RADIUS_M = 1_000.0
HOTSPOT_CELL_DEGREES = Decimal("0.005")

_FINEST_ZOOM = 3


def filter_located_crimes(crimes: DataFrame) -> DataFrame:
    """Keep crimes with a crime ID and valid coordinates."""
    return crimes.filter(isnotnull("crime_id") & has_valid_coordinates())


def repeat_locations(crimes: DataFrame, limit: int = 10) -> DataFrame:
    """Return each force's top points by crime count, with their most common name and share of its located crimes."""
    point_counts = (
        filter_located_crimes(crimes)
        .groupBy("falls_within", *COORDINATES, "location")
        .count()
        .groupBy("falls_within", *COORDINATES)
        .agg(
            expr(
                "min_by(location, struct(-count, location)) FILTER (WHERE location IS NOT NULL) AS location"
            ),
            expr("sum(count) AS crimes"),
        )
    )
    top_points = top_n_per_group(
        point_counts, ["falls_within"], [desc("crimes"), *COORDINATES], limit
    )
    with_totals = top_points.join(
        filter_located_crimes(crimes).groupBy("falls_within").count(), "falls_within"
    )
    share = "crimes / count AS share"
    return with_totals.selectExpr(
        "falls_within", "position", *COORDINATES, "location", "crimes", share
    )


def crime_concentration(crimes: DataFrame) -> DataFrame:
    """Compute the fewest points covering half of crimes, and the Gini coefficient of crime points, per force and year.

    High concentration suggests that hotspot patrols are worthwhile. Points are aggregated into a histogram
    by crime count (`level`) to avoid sorting a force's individual points.
    """
    keys = ("falls_within", "crime_year")
    group_window = Window.partitionBy(*keys)
    running_window = group_window.orderBy(desc("level"))
    n_points = col("count")
    n_crimes = col("count") * col("level")
    histogram = (
        filter_located_crimes(crimes)
        .groupBy("falls_within", F.year("month").alias("crime_year"), *COORDINATES)
        .agg(count("*").alias("level"))
        .groupBy(*keys, "level")
        .count()
        .withColumn("points_ahead", F.sum(n_points).over(running_window) - n_points)
        .withColumn(
            "to_half",
            F.sum(n_crimes).over(group_window) / 2
            - (F.sum(n_crimes).over(running_window) - n_crimes),
        )
    )
    points_needed = greatest(
        lit(0), least(n_points, ceil(col("to_half") / col("level")))
    )
    weighted_mean_rank = F.sum(
        n_crimes * (col("points_ahead") + (n_points + 1) / 2)
    ) / F.sum(n_crimes)
    return histogram.groupBy(*keys).agg(
        F.sum(n_crimes).alias("crimes"),
        F.sum(n_points).alias("points"),
        F.sum(points_needed).alias("points_for_half"),
        ((F.sum(n_points) + 1 - 2 * weighted_mean_rank) / F.sum(n_points)).alias(
            "gini"
        ),
    )


def hotspot_grid(crimes: DataFrame) -> DataFrame:
    """Count yearly crimes in cells of 0.1, 0.01 and 0.001 degrees (`zoom` 1 to 3), rolled up from the finest grid."""
    finest_grid = (
        _assign_grid_cells(crimes, Decimal(10) ** -_FINEST_ZOOM)
        .groupBy("cell_x", "cell_y", expr("year(month) AS crime_year"))
        .agg(
            expr("count(*) AS crimes"),
            expr("count_if(lsoa_code IS NULL) AS unmapped_crimes"),
        )
    )
    cell_exprs = [
        expr(f"floor({name} / pow(10, {_FINEST_ZOOM} - zoom)) AS {name}")
        for name in ("cell_x", "cell_y")
    ]
    return (
        finest_grid.withColumn("zoom", expr(f"explode(sequence(1, {_FINEST_ZOOM}))"))
        .groupBy("zoom", *cell_exprs, "crime_year")
        .agg(
            expr("sum(crimes) AS crimes"),
            expr("sum(unmapped_crimes) AS unmapped_crimes"),
        )
    )


def hotspot_clusters(
    crimes: DataFrame, cell_degrees: Decimal = HOTSPOT_CELL_DEGREES
) -> DataFrame:
    """Cluster adjacent grid cells with at least the mean crime count into hotspots."""
    cells = (
        _assign_grid_cells(crimes, cell_degrees)
        .groupBy("cell_x", "cell_y")
        .agg(expr("count(*) AS crimes"))
    )
    mean_rounded_up = cells.selectExpr(
        "(sum(crimes) + count(*) - 1) div greatest(count(*), 1)"
    ).scalar()
    regions = connected_regions(
        cells.filter(col("crimes") >= mean_rounded_up), "crimes"
    )
    return regions.toDF(
        "cell_x",
        "cell_y",
        "crimes",
        "hotspot_x",
        "hotspot_y",
        "hotspot_cells",
        "hotspot_crimes",
    )


def map_point_sample(crimes: DataFrame, samples_per_force: int = 200) -> DataFrame:
    """Return a deterministic stratified sample of located crimes for plotting, weighted to each force's total."""
    points = filter_located_crimes(crimes).select(
        "id", "falls_within", "month", "crime_type", *COORDINATES
    )
    return stratified_sample(points, "falls_within", "id", samples_per_force)


def nearest_lsoa_for_unmapped(
    crimes: DataFrame, radius_m: float = AREA_RADIUS_M
) -> DataFrame:
    """Suggest an LSOA for each located row without one, from the nearest coded point within the radius, else null."""
    unmapped = crimes.filter(isnull("lsoa_code") & has_valid_coordinates())
    nearest = _assign_nearest_areas(unmapped, crimes, radius_m).select(
        point_key().alias("point"), "lsoa_code", "distance_m"
    )
    suggestions = salted_join(
        unmapped.select("id", point_key().alias("point")),
        nearest,
        "point",
        "id",
        "left",
    )
    return suggestions.selectExpr(
        "id", "lsoa_code AS suggested_lsoa_code", "distance_m"
    )


def searches_vs_crimes_by_area(
    crimes: DataFrame, searches: DataFrame, radius_m: float = AREA_RADIUS_M
) -> DataFrame:
    """Compare yearly searches and crimes per LSOA. Each search gets the nearest coded crime's LSOA, or null if none."""
    year = expr("year(month) AS calendar_year")
    geocoded_searches = (
        searches.groupBy(*COORDINATES, year)
        .count()
        .join(
            _assign_nearest_areas(
                searches.filter(has_valid_coordinates()), crimes, radius_m
            ),
            list(COORDINATES),
            "left",
        )
        .selectExpr(
            "lsoa_code", "calendar_year", "count AS searches", "false AS is_crime"
        )
    )
    return (
        geocoded_searches.union(
            crimes.select("lsoa_code", year, lit(0), isnotnull("crime_id"))
        )
        .groupBy("lsoa_code", "calendar_year")
        .agg(expr("sum(searches) AS searches"), expr("count_if(is_crime) AS crimes"))
        .withColumn("searches_per_crime", try_divide("searches", "crimes"))
    )


def _assign_grid_cells(crimes: DataFrame, degrees: Decimal) -> DataFrame:
    cell_cols = {
        "cell_x": grid_cell(col("longitude"), degrees),
        "cell_y": grid_cell(col("latitude"), degrees),
    }
    return filter_located_crimes(crimes).withColumns(cell_cols)


def _assign_nearest_areas(
    points: DataFrame, crimes: DataFrame, radius_m: float
) -> DataFrame:
    return nearest_site(
        points,
        filter_with_area(crimes).filter(has_valid_coordinates()),
        "lsoa_code",
        radius_m,
    )
