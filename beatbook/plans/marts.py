"""Aggregate marts: crime counts by category and force, and year-over-year comparisons by LSOA.

In every mart, `crimes` counts rows with a non-null crime ID, including duplicates. Anti-social behaviour
is mostly published without an ID, so its groups appear with a count of 0. Ratios and mean coordinates
are decimals with a scale of 4.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit

from beatbook.functions.dates import format_period_comparison
from beatbook.functions.numbers import relative_change, rounded_mean, share_or_zero
from beatbook.operators.bounded import collect_small
from beatbook.operators.series import prior_year_value
from beatbook.schemas import COORDINATES

CATEGORY_GRAIN = ("month", "lsoa_code", "lsoa_name", "falls_within", "crime_type")
UNKNOWN_FORCE = "Censored"


def count_crimes(crimes: DataFrame, *by: str | Column) -> DataFrame:
    """Count non-null crime IDs per group. Partial aggregation before the shuffle keeps large groups manageable."""
    return crimes.groupBy(*by).agg(expr("count(crime_id) AS crimes"))


def sum_crimes(counts: DataFrame, *by: str) -> DataFrame:
    """Roll up `crimes` counts to a coarser grain."""
    return counts.groupBy(*by).agg(expr("sum(crimes) AS crimes"))


def crimes_by_lsoa_force_month_category(crimes: DataFrame) -> DataFrame:
    """Build the base dashboard mart, grouped by responsible force. Using the reporting force would split its groups."""
    return count_crimes(crimes, *CATEGORY_GRAIN).select("crimes", *CATEGORY_GRAIN)


def crimes_by_month_category(category_counts: DataFrame) -> DataFrame:
    """Return national totals per month and crime type."""
    return sum_crimes(category_counts, "month", "crime_type").select(
        "crimes", "month", "crime_type"
    )


def force_totals(category_counts: DataFrame) -> DataFrame:
    """Return each force's total per month and crime type."""
    totals = sum_crimes(category_counts, "month", "crime_type", "falls_within")
    return totals.withColumnRenamed("crimes", "falls_within_crimes")


def force_share(
    category_counts: DataFrame, national: DataFrame | None = None
) -> DataFrame:
    """Compute each force's unrounded share of the national total per month and crime type, or 0 if the total is 0.

    National totals are summed across forces unless `national` is provided. A provided total with no
    matching force rows is kept under the force name `Censored`.
    """
    keys = ["month", "crime_type"]
    forces = force_totals(category_counts)
    if national is None:
        shares = forces.withColumn(
            "crimes", F.sum("falls_within_crimes").over(Window.partitionBy(*keys))
        )
    else:
        shares = national.join(forces, keys, "left").fillna(
            {"falls_within": UNKNOWN_FORCE, "falls_within_crimes": 0}
        )
    total = col("crimes")
    proportion = share_or_zero(col("falls_within_crimes"), total).alias(
        "crime_proportion"
    )
    return shares.select(
        "month",
        total.alias("total_crimes"),
        "falls_within",
        "falls_within_crimes",
        proportion,
        "crime_type",
    )


def crimes_by_lsoa_latlong_month(crimes: DataFrame) -> DataFrame:
    """Return crime counts and mean coordinates per LSOA and month. Null LSOA codes form one group per month.

    The means include every row with a coordinate, even those with no crime ID or a withheld (0, 0) location.
    """
    grouped = crimes.groupBy("lsoa_code", "month").agg(
        expr("count(crime_id) AS crimes"), *_mean_coordinates()
    )
    return grouped.select("crimes", "lsoa_code", "month", *COORDINATES)


@dataclass(frozen=True)
class LatestYear:
    """The latest calendar `year` in a dataset, and its `months` that have at least one row with an LSOA code.

    Computed once, before building the plans that use it, because only a literal month bound is pushed down to a scan.
    """

    year: int
    months: tuple[date, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "LatestYear":
        """Build from a DataFrame. Rows without an LSOA code also count when determining the year."""
        return cls.among(
            collect_small(df.groupBy("month").agg(count("lsoa_code") > 0), "months")
        )

    @classmethod
    def among(cls, months: Iterable[tuple[date | None, bool]]) -> "LatestYear":
        """Build from `(month, has_area)` pairs. The year is an arbitrary placeholder if there are no months."""
        sorted_months = sorted(
            {(month, has_area) for month, has_area in months if month}
        )
        year = sorted_months[-1][0].year if sorted_months else date.max.year
        return cls(
            year,
            tuple(
                month
                for month, has_area in sorted_months
                if has_area and month.year == year
            ),
        )

    def since(self, years: int = 1) -> Column:
        """Return a predicate matching rows in the latest `years` calendar years."""
        return expr(f"month >= make_date({self.year - years + 1}, 1, 1)")

    def label(self) -> Column:
        """Return a label for the compared months, in the same format as `comparison_period`."""
        first_month, last_month = (
            lit(agg_fn(self.months, default=None)).cast("date") for agg_fn in (min, max)
        )
        return format_period_comparison(first_month, last_month)


def latest_year_rows(
    area_months: DataFrame, latest: LatestYear | None = None, years: int = 1
) -> DataFrame:
    """Keep rows with an LSOA code in the latest calendar `years`. The latest year is determined from all rows."""
    return area_months.filter(
        isnotnull("lsoa_code") & (latest or LatestYear.of(area_months)).since(years)
    )


def monthly_vs_prior_year(
    area_months: DataFrame, latest: LatestYear | None = None
) -> DataFrame:
    """Compare each LSOA's months in the latest year with the same month a year earlier (null if it had no rows)."""
    latest = latest or LatestYear.of(area_months)
    comparison = (
        latest_year_rows(area_months, latest, years=2)
        .withColumn("ly_crimes", prior_year_value("crimes", ["lsoa_code"]))
        .filter(latest.since())
        .withColumnRenamed("crimes", "cy_crimes")
    )
    return comparison.select("lsoa_code", "month", *change_columns(), *COORDINATES)


def comparison_period(monthly: DataFrame) -> DataFrame:
    """Return one row labelling the months compared by `monthly_vs_prior_year`, or no rows if the input is empty."""
    label = format_period_comparison(col("first_month"), col("last_month")).alias(
        "comparison_period"
    )
    return (
        monthly.selectExpr("min(month) AS first_month", "max(month) AS last_month")
        .select(label)
        .dropna()
    )


def ytd_vs_prior_year(
    monthly: DataFrame, latest: LatestYear | None = None
) -> DataFrame:
    """Compute the year-to-date change in recorded crime per LSOA from `monthly_vs_prior_year`.

    The baseline covers only the months in which the LSOA has rows this year, which biases the change
    upwards in low-crime areas; `plans.areas.ytd_full_baseline` quantifies the bias. `crime_change_pct`
    is a fraction, and the coordinates are unweighted means of the monthly coordinates.
    """
    sum_exprs = expr("sum(cy_crimes) AS cy_crimes"), expr("sum(ly_crimes) AS ly_crimes")
    totals = monthly.groupBy("lsoa_code").agg(*sum_exprs, *_mean_coordinates())
    period = (latest.label() if latest else comparison_period(monthly).scalar()).alias(
        "comparison_period"
    )
    return totals.select("lsoa_code", *change_columns(), *COORDINATES, period)


def change_columns() -> list[Column]:
    """Return the `cy_crimes` and `ly_crimes` columns, followed by their difference and relative change."""
    current = col("cy_crimes")
    prior = col("ly_crimes")
    change_pct = relative_change(current, prior)
    return [
        current,
        prior,
        (current - prior).alias("crime_change"),
        change_pct.alias("crime_change_pct"),
    ]


def _mean_coordinates() -> list[Column]:
    return [rounded_mean(col(name)).alias(name) for name in COORDINATES]
