"""Data quality checks and completeness profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from beatbook.jobs import build
from beatbook.operators import checks
from beatbook.plans import coverage
from beatbook.queries import inputs
from beatbook.schemas import COORDINATES, CRIME_TYPES, CRIMES
from beatbook.sources.tables import read_raw_tables, read_table


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the tables that declare checks and report all 18 checks, continuing after failures.

    The crime fact table only casts raw columns, so it is checked as a view instead of being materialized.
    """
    warehouse = inputs.create_warehouse(spark)
    raw_tables = {CRIMES.table: read_table(spark, data_dir, CRIMES.table)}
    tables_with_checks = [model.table for model in build.MODELS if model.checks]
    build.build_marts(
        warehouse,
        raw_tables,
        tables_with_checks,
        as_views=[build.CRIME_FACT],
        skip_after_failure=False,
    )
    return warehouse.read(build.CHECK_RESULTS)


def build_and_test_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the nine tables, skipping those downstream of a failure, and return each table's status."""
    warehouse = inputs.create_warehouse(spark)
    build.build_marts(warehouse, read_raw_tables(spark, data_dir))
    return warehouse.read(build.BUILD_STATUS)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate crime IDs with their distinct month and force counts."""
    # Months and forces have low cardinality, so these sets stay small however often an ID repeats.
    distinct_count_exprs = (
        "bigint(size(collect_set(month))) AS months",
        "bigint(size(collect_set(falls_within))) AS forces",
    )
    return checks.find_duplicate_values(
        inputs.read_crimes(spark, data_dir),
        "crime_id",
        *map(expr, distinct_count_exprs)
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null crime ID, area code or coordinate, with its force and source month."""
    nulls_df = checks.find_null_values(
        read_table(spark, data_dir, CRIMES.table),
        ["crime_id", "lsoa_code", *COORDINATES],
    )
    return nulls_df.select("id", "column_name", "falls_within", "source_month")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw crime type values that are not among the 14 published categories."""
    return checks.find_unaccepted_values(
        read_table(spark, data_dir, CRIMES.table), "crime_type", CRIME_TYPES
    )


def check_unique_combination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate outcome updates."""
    return checks.find_duplicate_keys(
        inputs.read_outcomes(spark, data_dir),
        ["crime_id", "month", "falls_within", "outcome_type"],
    )


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the crimes shown on the area map, and the excluded crimes by reason."""
    return coverage.location_coverage(
        inputs.read_crime_counts(spark, data_dir, "falls_within", "lsoa_code")
    )


def missing_lsoa_by_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each force's crime rows that have no area code."""
    return coverage.missing_lsoa_by_force(inputs.read_crimes(spark, data_dir))


def coordinate_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and withheld coordinates for crimes and their area-month means."""
    return coverage.coordinate_completeness(inputs.read_crimes(spark, data_dir))


def force_submission_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive months in which a force submitted no crimes or no outcomes."""
    return coverage.force_submission_gaps(
        *inputs.read_crimes_and_outcomes(spark, data_dir)
    )


def cross_force_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise crimes reported by one force that fall within another force's jurisdiction."""
    return coverage.cross_force_reporting(inputs.read_crimes(spark, data_dir))


def publication_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure publication lag in months for crimes, outcomes and searches, to show how complete a recent month is."""
    return coverage.publication_delays(read_raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every text column in the raw tables."""
    return coverage.text_column_profile(read_raw_tables(spark, data_dir))
