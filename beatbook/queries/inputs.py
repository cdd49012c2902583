"""Input readers and warehouse setup shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs.load import open_warehouse
from beatbook.plans import facts
from beatbook.plans.marts import LatestYear, count_crimes
from beatbook.schemas import CRIMES, LOAD_LOG, OUTCOMES, SEARCHES
from beatbook.sources.scratch import new_output_path
from beatbook.sources.tables import read_table, read_tables
from beatbook.sources.warehouse import Warehouse

STORED_TABLES = (CRIMES.table, OUTCOMES.table, SEARCHES.table, LOAD_LOG)


def read_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fct_crimes(read_table(spark, data_dir, CRIMES.table))


def read_recent_crimes(
    spark: SparkSession, data_dir: str, years: int = 2
) -> tuple[DataFrame, LatestYear]:
    """Return crimes from the latest `years` calendar years, and the latest year. The scan skips older data."""
    raw_crimes = read_table(spark, data_dir, CRIMES.table)
    latest = LatestYear.of(facts.fct_crimes(raw_crimes))
    return (
        facts.fct_crimes(facts.filter_from_year(raw_crimes, latest.year - years + 1)),
        latest,
    )


def read_recent_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return searches from the latest two calendar years. The scan skips older data."""
    raw_searches = read_table(spark, data_dir, SEARCHES.table)
    (latest_year,) = raw_searches.selectExpr(
        "zeroifnull(max(int(left(month, 4))))"
    ).first()
    return facts.fct_stop_and_search(
        facts.filter_from_year(raw_searches, latest_year - 1)
    )


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fct_outcomes(read_table(spark, data_dir, OUTCOMES.table))


def read_crimes_and_outcomes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    raw_tables = read_tables(spark, data_dir, CRIMES.table, OUTCOMES.table)
    return facts.fct_crimes(raw_tables[CRIMES.table]), facts.fct_outcomes(
        raw_tables[OUTCOMES.table]
    )


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.fct_stop_and_search(read_table(spark, data_dir, SEARCHES.table))


def read_crime_counts(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count crimes directly at the requested grain, bypassing the much larger base mart."""
    return count_crimes(read_crimes(spark, data_dir), *by)


def read_recent_crime_counts(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    """Count crimes as in `read_crime_counts`, limited to the two years needed for a year-to-date comparison."""
    return count_crimes(read_recent_crimes(spark, data_dir)[0], *by)


def read_release_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_files")


def read_release_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_archives")


def polls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "release_polls")


def create_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_output_path(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, tables: tuple[str, ...] = STORED_TABLES
) -> Warehouse:
    """Create a warehouse that is ready for loading, seeded with copies of the given input tables."""
    return open_warehouse(
        spark,
        new_output_path(spark, "warehouse"),
        read_tables(spark, data_dir, *tables),
    )
