"""Geospatial crime queries, by neighbourhood (LSOA) and by map point."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.plans import areas, places
from beatbook.plans.report import cast_decimals_to_double
from beatbook.queries import inputs


def lsoa_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table with one row per area: its current name, main force, active period and centre."""
    return cast_decimals_to_double(
        areas.lsoa_directory(inputs.read_crimes(spark, data_dir))
    )


def ytd_full_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's year-to-date change over full periods, including the baseline the standard mart omits."""
    return cast_decimals_to_double(
        areas.ytd_full_baseline(inputs.read_recent_crimes(spark, data_dir)[0])
    )


def rolling_annual_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's gap-filled monthly crime counts with rolling twelve-month totals."""
    return areas.rolling_annual_crimes(inputs.read_crimes(spark, data_dir))


def area_crime_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect one-off spikes in an area's monthly crime counts, which inflate the next year's baseline."""
    return areas.area_crime_spikes(inputs.read_crimes(spark, data_dir))


def persistent_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas in the national top decile for at least three consecutive months."""
    return areas.persistent_hotspots(inputs.read_crimes(spark, data_dir))


def area_median_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the geometric median of each area's crime points."""
    return areas.area_median_centres(inputs.read_crimes(spark, data_dir))


def area_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into five groups by crime type distribution."""
    return areas.area_profile_clusters(inputs.read_crimes(spark, data_dir))


def repeat_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's top ten map points by crime count."""
    return places.repeat_locations(inputs.read_crimes(spark, data_dir))


def crime_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of map points that account for half of the crimes per force and year."""
    return places.crime_concentration(inputs.read_crimes(spark, data_dir))


def hotspot_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes per year and grid cell at three zoom levels."""
    return places.hotspot_grid(inputs.read_crimes(spark, data_dir))


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster dense grid cells into hotspots of arbitrary shape."""
    return places.hotspot_clusters(inputs.read_crimes(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic, weighted sample of 200 crime points per force."""
    return places.map_point_sample(inputs.read_crimes(spark, data_dir))


def nearest_lsoa_for_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an LSOA for each geolocated crime missing one, using the nearest point with an LSOA code within 1 km."""
    return places.nearest_lsoa_for_unmapped(inputs.read_crimes(spark, data_dir))


def searches_vs_crimes_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly search and crime counts per area, assigning searches to areas by their coordinates."""
    return places.searches_vs_crimes_by_area(
        inputs.read_crimes(spark, data_dir), inputs.read_searches(spark, data_dir)
    )
