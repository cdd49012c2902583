"""Queries for the crime and search dashboard metrics and related estimates."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from beatbook.jobs import build, dashboards
from beatbook.plans import crime_dashboard, estimates, search_dashboard, sketches
from beatbook.plans.report import cast_decimals_to_double
from beatbook.queries import inputs
from beatbook.schemas import CRIMES, SEARCHES
from beatbook.sources.tables import read_tables

DISTINCT_CRIME_SUMMARIES = "distinct_crime_summaries"


def publish_dashboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the two dashboard source tables, publish one table per chart and return each chart's row count."""
    warehouse = inputs.create_warehouse(spark)
    raw_tables = read_tables(spark, data_dir, CRIMES.table, SEARCHES.table)
    required_tables = build.CRIME_FACT, build.BY_CATEGORY, build.SEARCH_FACT
    build.build_marts(
        warehouse,
        raw_tables,
        required_tables,
        as_views=[build.CRIME_FACT],
        run_checks=False,
    )
    chart_tables = dashboards.publish_dashboards(warehouse)
    row_counts = [
        warehouse.read(table).selectExpr(
            f"'{table}' AS table_name", "count(*) AS row_count"
        )
        for table in chart_tables
    ]
    return reduce(DataFrame.union, row_counts)


def search_outcomes_by_legislation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full matrix of search outcomes by legislation."""
    return search_dashboard.search_outcomes_by_legislation(
        inputs.read_searches(spark, data_dir)
    )


def searches_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per UTC hour of the day."""
    return search_dashboard.searches_by_hour(inputs.read_searches(spark, data_dir))


def search_ytd_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date searches with the same months last year, in total and per legislation."""
    return cast_decimals_to_double(
        search_dashboard.search_ytd_card(inputs.read_recent_searches(spark, data_dir))
    )


def cumulative_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each year's running total of searches, alongside the prior year's."""
    return search_dashboard.cumulative_searches(inputs.read_searches(spark, data_dir))


def search_rates_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute search shares, find rates and clothing-removal rates by gender, age and ethnicity."""
    return search_dashboard.search_rates_by_group(inputs.read_searches(spark, data_dir))


def crime_ytd_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date crimes with the same months last year, nationally and per force."""
    return cast_decimals_to_double(
        crime_dashboard.crime_ytd_card(
            inputs.read_recent_crime_counts(spark, data_dir, "falls_within", "month")
        )
    )


def crime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's monthly crime counts with their linear trend."""
    return crime_dashboard.crime_trend(_force_month_counts(spark, data_dir))


def crime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each force's trend for the next six months, with a 95% prediction interval."""
    return crime_dashboard.crime_forecast(_force_month_counts(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the linear forecast against a seasonal naive baseline, reporting errors per force and horizon."""
    return crime_dashboard.forecast_backtest(_force_month_counts(spark, data_dir))


def recording_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the largest level shift in each force's recorded crime."""
    return crime_dashboard.recording_change_points(_force_month_counts(spark, data_dir))


def estimate_missing_force_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each force's monthly crime counts, imputing the months it did not report."""
    return estimates.estimate_missing_force_months(_force_month_counts(spark, data_dir))


def seasonal_crime_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest six months of crimes per force and type from earlier months, alongside the actuals."""
    return estimates.seasonal_crime_forecast(
        _force_month_counts(spark, data_dir, "crime_type")
    )


def leading_crime_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five crime types per force and month."""
    return crime_dashboard.leading_crime_types(
        _force_month_counts(spark, data_dir, "crime_type")
    )


def top_crime_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank crime types by all-time count, nationally and per force."""
    return crime_dashboard.top_crime_categories(
        inputs.read_crime_counts(spark, data_dir, "falls_within", "crime_type")
    )


def crime_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact totals and distinct counts for every combination of force, crime type and year."""
    return crime_dashboard.dashboard_totals(inputs.read_crimes(spark, data_dir))


def approx_distinct_crimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a HyperLogLog sketch per force and month, then estimate distinct crimes per force and year from those alone."""
    warehouse = inputs.create_warehouse(spark)
    summaries = sketches.distinct_crime_summaries(inputs.read_crimes(spark, data_dir))
    warehouse.publish([warehouse.write(DISTINCT_CRIME_SUMMARIES, summaries)])
    return sketches.estimate_distinct_crimes(warehouse.read(DISTINCT_CRIME_SUMMARIES))


def approx_area_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of per-area crime counts."""
    return sketches.area_count_quantiles(inputs.read_crimes(spark, data_dir))


def approx_frequent_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the location names on about 1% or more of each crime type's rows."""
    return sketches.frequent_locations(inputs.read_crimes(spark, data_dir))


def _force_month_counts(
    spark: SparkSession, data_dir: str, *extra_group_cols: str
) -> DataFrame:
    return inputs.read_crime_counts(
        spark, data_dir, "falls_within", "month", *extra_group_cols
    )
