"""Publish pre-aggregated tables for the crime and search dashboards, so charts never scan a fact table."""

from functools import partial

from beatbook.jobs.build import BY_CATEGORY, SEARCH_FACT
from beatbook.jobs.parallel import run_concurrently
from beatbook.plans import change, coverage, crime_dashboard, search_dashboard
from beatbook.plans.marts import sum_crimes
from beatbook.plans.report import cast_decimals_to_double
from beatbook.sources.scratch import stored_for_now
from beatbook.sources.warehouse import Warehouse

COVERAGE_CHART = "chart_location_coverage"
CRIME_CHARTS = {
    "chart_crime_ytd_card": crime_dashboard.crime_ytd_card,
    "chart_like_for_like_change": change.like_for_like_change,
    "chart_crime_trend": crime_dashboard.crime_trend,
    "chart_crime_forecast": crime_dashboard.crime_forecast,
    "chart_leading_crime_types": crime_dashboard.leading_crime_types,
    "chart_top_crime_categories": crime_dashboard.top_crime_categories,
}
SEARCH_CHARTS = {
    "chart_search_ytd_card": search_dashboard.search_ytd_card,
    "chart_cumulative_searches": search_dashboard.cumulative_searches,
    "chart_search_outcomes_by_legislation": search_dashboard.search_outcomes_by_legislation,
    "chart_searches_by_hour": search_dashboard.searches_by_hour,
}


def publish_dashboards(warehouse: Warehouse) -> list[str]:
    """Compute every chart's table from the built marts, publish them together, and return their names.

    The base mart is aggregated once by force, month and crime type, and the result is reused by all crime charts.
    """
    by_category_df = warehouse.read(BY_CATEGORY)
    searches_df = warehouse.read(SEARCH_FACT)
    with stored_for_now(
        sum_crimes(by_category_df, "falls_within", "month", "crime_type"),
        warehouse.spark,
    ) as counts_df:
        charts = {
            COVERAGE_CHART: coverage.location_coverage(by_category_df),
            **{
                table: transform(counts_df) for table, transform in CRIME_CHARTS.items()
            },
            **{
                table: transform(searches_df)
                for table, transform in SEARCH_CHARTS.items()
            },
        }
        write_tasks = (
            partial(warehouse.write, table, cast_decimals_to_double(df))
            for table, df in charts.items()
        )
        warehouse.publish(run_concurrently(warehouse.spark, write_tasks))
    return list(charts)
