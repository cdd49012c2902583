"""Stop-and-search dashboard metrics, computed from the search fact table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, year

from beatbook.operators.bounded import small_array_subquery
from beatbook.operators.series import (
    prior_year_value,
    earliest_month,
    fill_missing_months,
    latest_month,
    compare_year_to_date,
)

NOT_RECORDED = "Not recorded"
PERSON_DIMENSIONS = (
    "gender",
    "age_range",
    "self_defined_ethnicity",
    "officer_defined_ethnicity",
)


def search_outcomes_by_legislation(searches: DataFrame) -> DataFrame:
    """Return the full legislation-by-outcome matrix in long format, with each cell's share of its legislation.

    Both columns have low cardinality, so a single array of all outcomes is exploded for each legislation.
    If the outcomes exceed the array size limit, the query fails rather than dropping any.
    """
    outcome_counts = _count_searches(
        searches.fillna(NOT_RECORDED, ["legislation", "outcome"]),
        "legislation",
        "outcome",
    )
    per_legislation = outcome_counts.groupBy("legislation").agg(
        expr("map_from_entries(collect_list(struct(outcome, searches))) AS found"),
        expr("sum(searches) AS total"),
    )
    return (
        per_legislation.withColumn(
            "outcomes",
            small_array_subquery(
                outcome_counts.select("outcome").distinct(), "outcomes"
            ),
        )
        .withColumn("outcome", explode("outcomes"))
        .withColumn("searches", expr("coalesce(found[outcome], 0)"))
        .selectExpr("legislation", "outcome", "searches", "searches / total AS share")
    )


def searches_by_hour(searches: DataFrame) -> DataFrame:
    """Count searches for each of the 24 UTC hours, excluding those without a parseable time."""
    hours = searches.selectExpr(
        "int(substring_index(search_time, ':', 1)) AS search_hour"
    )
    hourly_summary = _count_searches(hours, "search_hour").selectExpr(
        "map_from_entries(collect_list(struct(search_hour, searches)) FILTER (WHERE search_hour >= 0)) AS found",
        "sum(searches) FILTER (WHERE search_hour >= 0) AS total",
    )
    return (
        hourly_summary.withColumn("search_hour", expr("explode(sequence(0, 23))"))
        .withColumn("searches", expr("coalesce(found[search_hour], 0)"))
        .selectExpr("search_hour", "searches", "try_divide(searches, total) AS share")
    )


def search_ytd_card(
    searches: DataFrame, by: Sequence[str] = ("legislation",)
) -> DataFrame:
    """Compare year-to-date searches with the same months last year, per group and in one `is_total` row."""
    ytd_comparison = compare_year_to_date(
        _count_searches(searches, *by, "month"), "searches", by
    )
    count_exprs = "current AS cy_searches", "prior AS ly_searches"
    change_exprs = "change AS search_change", "change_pct AS search_change_pct"
    return ytd_comparison.selectExpr(
        "is_total", *by, "latest_month", *count_exprs, *change_exprs
    )


def cumulative_searches(searches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute a gap-filled monthly running total that resets each January, alongside the prior year's."""
    monthly_counts = _count_searches(searches, *by, "month")
    ytd_window = Window.partitionBy(*by, year("month")).orderBy("month")
    return (
        fill_missing_months(
            monthly_counts,
            "searches",
            by,
            earliest_month(monthly_counts),
            latest_month(monthly_counts),
        )
        .fillna(0, ["searches"])
        .withColumn("cumulative", F.sum("searches").over(ytd_window))
        .withColumn("ly_cumulative", prior_year_value("cumulative", by))
    )


def search_rates_by_group(
    searches: DataFrame, dimensions: Sequence[str] = PERSON_DIMENSIONS
) -> DataFrame:
    """Compute each group's share of searches, find rate and clothing-removal rate. Rates ignore null flags."""
    flag_exprs = (
        "int(outcome_linked_to_object_of_search) AS found",
        "int(removal_of_more_than_outer_clothing) AS removed",
    )
    group_stats = (
        searches.selectExpr(*dimensions, *flag_exprs)
        .unpivot(["found", "removed"], None, "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            expr("count(*) AS searches"),
            expr("avg(found) AS find_rate"),
            expr("avg(removed) AS removal_rate"),
        )
    )
    share = expr("searches / sum(searches) OVER (PARTITION BY dimension) AS share")
    return group_stats.select(
        "dimension", "group_value", "searches", share, "find_rate", "removal_rate"
    )


def _count_searches(searches: DataFrame, *by: str) -> DataFrame:
    return searches.groupBy(*by).agg(expr("count(*) AS searches"))
