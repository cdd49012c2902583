"""Staging views, facts, marts and the change report, computed from the raw tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs import build
from beatbook.jobs.report import (
    REPORT_EXCLUSIONS,
    REPORT_HEADLINES,
    publish_report_tables,
    build_report_tables,
)
from beatbook.plans import change, facts, marts, report
from beatbook.queries import inputs
from beatbook.schemas import CRIMES, OUTCOMES, SEARCHES
from beatbook.sources.scratch import materialize
from beatbook.sources.tables import read_raw_tables, read_table

# SQL aggregate for the total number of crimes in each table that counts crimes.
_CRIME_COUNT_EXPRS = {
    build.CRIME_FACT: "count(crime_id)",
    build.BY_CATEGORY: "sum(crimes)",
    build.NATIONAL: "sum(crimes)",
    build.FORCE_SHARE: "sum(falls_within_crimes)",
    build.AREA_MONTHS: "sum(crimes)",
    build.MONTHLY_CHANGE: "sum(cy_crimes)",
    build.YEAR_TO_DATE: "sum(cy_crimes)",
}


def stg_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw crimes with a typed month, retaining the free-text columns."""
    return facts.stg_crimes(read_table(spark, data_dir, CRIMES.table))


def stg_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw outcome updates with a typed month."""
    return facts.stg_outcomes(read_table(spark, data_dir, OUTCOMES.table))


def stg_stop_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw searches with a typed month, UTC date and time, and boolean flags."""
    return facts.stg_stop_and_search(read_table(spark, data_dir, SEARCHES.table))


def fct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per reported crime."""
    return inputs.read_crimes(spark, data_dir)


def fct_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per outcome update."""
    return inputs.read_outcomes(spark, data_dir)


def fct_stop_and_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the search fact table. Unparseable values become null, are listed in `staging_errors` and fail the build."""
    warehouse = inputs.create_warehouse(spark)
    build.build_marts(
        warehouse,
        {SEARCHES.table: read_table(spark, data_dir, SEARCHES.table)},
        [build.SEARCH_FACT],
    )
    return warehouse.read(build.SEARCH_FACT)


def crimes_by_lsoa_force_month_category(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Count crimes per area, force, month and crime type."""
    return marts.crimes_by_lsoa_force_month_category(
        inputs.read_crimes(spark, data_dir)
    )


def crimes_by_month_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return national crime counts per month and crime type."""
    return marts.crimes_by_month_category(
        inputs.read_crime_counts(spark, data_dir, "month", "crime_type")
    )


def force_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count crimes per force, month and crime type."""
    return marts.force_totals(
        inputs.read_crime_counts(spark, data_dir, "month", "crime_type", "falls_within")
    )


def force_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's share of the national crime count per month and crime type."""
    return marts.force_share(
        inputs.read_crime_counts(spark, data_dir, "month", "crime_type", "falls_within")
    )


def crimes_by_lsoa_latlong_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return crime counts and mean coordinates per area and month."""
    return report.cast_decimals_to_double(
        marts.crimes_by_lsoa_latlong_month(inputs.read_crimes(spark, data_dir))
    )


def latest_year_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-month counts for the latest calendar year, excluding rows with no area."""
    crimes, latest = inputs.read_recent_crimes(spark, data_dir, years=1)
    return report.cast_decimals_to_double(
        marts.latest_year_rows(marts.crimes_by_lsoa_latlong_month(crimes), latest)
    )


def monthly_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's monthly counts in the latest year with the same months of the prior year."""
    return report.cast_decimals_to_double(
        _monthly_change(*inputs.read_recent_crimes(spark, data_dir))
    )


def comparison_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label for the months covered by the year-to-date comparison."""
    return marts.comparison_period(
        _monthly_change(*inputs.read_recent_crimes(spark, data_dir))
    )


def ytd_vs_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each area's year-to-date crime count with the same months of the prior year."""
    return report.cast_decimals_to_double(
        _year_to_date(*inputs.read_recent_crimes(spark, data_dir))
    )


def map_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date change for areas with a baseline of at least 20 crimes."""
    return report.map_data(_year_to_date(*inputs.read_recent_crimes(spark, data_dir)))


def change_map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change map's markers with their colour values and labels."""
    return report.change_map_points(map_data(spark, data_dir))


def report_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the areas on the change map, and those where crime fell or rose."""
    return report.report_stats(map_data(spark, data_dir))


def change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change report's map and headline tables, and return the headlines (empty if no area qualifies)."""
    return _publish_and_read_report_table(spark, data_dir, REPORT_HEADLINES).drop(
        "min_baseline", "excluded_forces", "generated_on"
    )


def change_report_exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the change report and return each force's mapped and excluded crime counts, with exclusion reasons."""
    return _publish_and_read_report_table(spark, data_dir, REPORT_EXCLUSIONS)


def like_for_like_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date change per force and nationally, excluding months a force submitted in only one year."""
    counts_df = inputs.read_recent_crime_counts(
        spark, data_dir, "falls_within", "month"
    )
    return report.cast_decimals_to_double(change.like_for_like_change(counts_df))


def area_change_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's year-to-date change and the crime types with the largest increase and decrease."""
    return change.area_change_by_type(
        inputs.read_recent_crime_counts(
            spark, data_dir, "lsoa_code", "month", "crime_type"
        )
    )


def area_change_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether each area's year-to-date change differs significantly from the national change."""
    return change.area_change_signals(
        _year_to_date(*inputs.read_recent_crimes(spark, data_dir))
    )


def baseline_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change map's coverage and noise at several minimum baseline thresholds."""
    return change.baseline_sensitivity(
        _year_to_date(*inputs.read_recent_crimes(spark, data_dir))
    )


def materialize_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all nine tables and return their row counts and crime totals for reconciliation."""
    warehouse = inputs.create_warehouse(spark)
    build.build_marts(warehouse, read_raw_tables(spark, data_dir), run_checks=False)

    def compute_totals(table: str) -> DataFrame:
        crime_count_sql = (
            f"coalesce({_CRIME_COUNT_EXPRS[table]}, 0)"
            if table in _CRIME_COUNT_EXPRS
            else "bigint(NULL)"
        )
        return warehouse.read(table).selectExpr(
            f"'{table}' AS table_name",
            "count(*) AS row_count",
            f"{crime_count_sql} crimes",
        )

    return reduce(DataFrame.union, map(compute_totals, build.ALL_TABLES))


def _monthly_change(crimes: DataFrame, latest: marts.LatestYear) -> DataFrame:
    return marts.monthly_vs_prior_year(
        marts.crimes_by_lsoa_latlong_month(crimes), latest
    )


def _year_to_date(crimes: DataFrame, latest: marts.LatestYear) -> DataFrame:
    return marts.ytd_vs_prior_year(_monthly_change(crimes, latest), latest)


def _publish_and_read_report_table(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    """Publish the change report and read `table` back, or return it as computed if nothing was published."""
    warehouse = inputs.create_warehouse(spark)
    raw_df = read_table(spark, data_dir, CRIMES.table)
    latest, excluded_forces = report.get_report_scope(facts.fct_crimes(raw_df))
    current_year_df, last_two_years_df = (
        facts.fct_crimes(facts.filter_from_year(raw_df, latest.year - year_offset))
        for year_offset in (0, 1)
    )
    tables = build_report_tables(
        materialize(_year_to_date(last_two_years_df, latest)),
        current_year_df,
        excluded_forces,
    )
    return (
        warehouse.read(table)
        if publish_report_tables(warehouse, tables)
        else tables[table]
    )
