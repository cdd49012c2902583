"""Metrics for the crime dashboard.

`counts` is any table with a `crimes` count and the columns a metric groups by, such as the base mart.
`by` sets the grouping columns: per force by default, or empty for national totals only.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, year

from beatbook.functions.numbers import share_or_zero
from beatbook.operators import trend
from beatbook.operators.cube import cube_counts
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.series import latest_month, compare_year_to_date
from beatbook.plans.marts import sum_crimes

PER_FORCE = ("falls_within",)


def crime_ytd_card(counts: DataFrame, by: Sequence[str] = PER_FORCE) -> DataFrame:
    """Compare year-to-date crimes with all the same months last year, per group and in a total row with null `by`."""
    metrics = (
        "current AS cy_crimes",
        "prior AS ly_crimes",
        "change AS crime_change",
        "change_pct AS crime_change_pct",
    )
    return compare_year_to_date(counts, "crimes", by).selectExpr(
        *by, "latest_month", *metrics
    )


def crime_trend(counts: DataFrame, by: Sequence[str] = PER_FORCE) -> DataFrame:
    """Return monthly crime counts with a least-squares trend line."""
    return trend.linear_trend(sum_crimes(counts, *by, "month"), "crimes", by)


def crime_forecast(
    counts: DataFrame, by: Sequence[str] = PER_FORCE, horizon: int = 6, z: float = 1.96
) -> DataFrame:
    """Extrapolate the trend past the latest month across all groups, with a prediction interval (95% by default)."""
    return trend.linear_forecast(
        sum_crimes(counts, *by, "month"), "crimes", by, latest_month(counts), horizon, z
    )


def forecast_backtest(
    counts: DataFrame, by: Sequence[str] = PER_FORCE, horizon: int = 6
) -> DataFrame:
    """Backtest `crime_forecast` against a seasonal naive baseline (the same month last year)."""
    return trend.backtest_linear_forecast(
        sum_crimes(counts, *by, "month"), "crimes", by, horizon
    )


def recording_change_points(
    counts: DataFrame, by: Sequence[str] = PER_FORCE
) -> DataFrame:
    """Find the month with the largest level shift in recorded crime, often due to a change in recording practice."""
    return trend.find_largest_level_shift(
        sum_crimes(counts, *by, "month"), "crimes", by
    )


def leading_crime_types(
    counts: DataFrame, by: Sequence[str] = PER_FORCE, limit: int = 5
) -> DataFrame:
    """Return the top crime types by count for each group and month, breaking ties by name."""
    totals = sum_crimes(counts, *by, "month", "crime_type")
    top_types = top_n_per_group(
        totals, [*by, "month"], [desc("crimes"), "crime_type"], limit
    )
    return top_types.select(*by, "month", "position", "crime_type", "crimes")


def top_crime_categories(
    counts: DataFrame, by: Sequence[str] = PER_FORCE, limit: int | None = None
) -> DataFrame:
    """Rank crime types by all-time count and add their shares, per group and in total rows with null `by`."""
    grouping_sets = [[*by, "crime_type"], ["crime_type"]] if by else [["crime_type"]]
    totals = counts.groupingSets(grouping_sets, *by, "crime_type").agg(
        expr("sum(crimes) AS crimes")
    )
    shares = totals.withColumn(
        "share",
        share_or_zero(col("crimes"), F.sum("crimes").over(Window.partitionBy(*by))),
    )
    ranked = top_n_per_group(shares, by, [desc("crimes"), "crime_type"], limit)
    return ranked.withColumn("in_top_five", expr("position <= 5"))


def dashboard_totals(crimes: DataFrame) -> DataFrame:
    """Cube the crime fact table by force, crime type and year. A null dimension means all values."""
    return cube_counts(
        crimes.withColumn("crime_year", year("month")),
        dimensions=["falls_within", "crime_type", "crime_year"],
        counts={"row_count": "*", "crimes": "crime_id"},
        distinct_counts={"distinct_crimes": "crime_id", "areas": "lsoa_code"},
    )
