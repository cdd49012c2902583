"""Operators for monthly time series with at most one row per group and `month`.

A series is bounded by the number of months, so a window over one group stays small regardless of how
many records were aggregated into it. `group_cols` names the grouping columns and may be empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping_id, month, row_number, sequence

from beatbook.functions.dates import month_index
from beatbook.functions.numbers import relative_change, sum_where


def earliest_month(df: DataFrame) -> Column:
    """Return the earliest `month` as a scalar subquery."""
    return df.agg(F.min("month")).scalar()


def latest_month(df: DataFrame) -> Column:
    """Return the latest `month` as a scalar subquery."""
    return df.agg(F.max("month")).scalar()


def prior_year_value(value_col: str, group_cols: Sequence[str]) -> Column:
    """Return the group's value exactly twelve months earlier, or null if that month has no row.

    Series can have gaps, so this uses a range frame over the month index instead of a twelve-row lag.
    """
    group_window = Window.partitionBy(*group_cols or [month("month")])
    return F.max(value_col).over(
        group_window.orderBy(month_index("month")).rangeBetween(-12, -12)
    )


def fill_missing_months(
    series: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    start: Column,
    end: Column,
) -> DataFrame:
    """Return a row per group for each month from `start` to `end`, with a null `value_col` for missing months."""
    return (
        series.groupBy(*group_cols)
        .agg(
            expr(f"map_from_entries(collect_list(struct(month, {value_col}))) AS found")
        )
        .withColumn("span", sequence(start, end, expr("INTERVAL 1 MONTH")))
        .selectExpr(
            *group_cols,
            f"inline(transform(span, month -> struct(month, found[month] AS {value_col})))",
        )
    )


def consecutive_runs(
    series: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return one row per run of consecutive months, with `first_month`, `last_month`, `months` and the aggregates."""
    run_id = month_index("month") - row_number().over(
        Window.partitionBy(*group_cols).orderBy("month")
    )
    span_exprs = map(
        expr,
        (
            "min(month) AS first_month",
            "max(month) AS last_month",
            "int(count(*)) AS months",
        ),
    )
    return (
        series.withColumn("run", run_id)
        .groupBy(*group_cols, "run")
        .agg(*span_exprs, *agg_exprs)
        .drop("run")
    )


def filter_year_to_date(df: DataFrame, as_of_month: Column) -> DataFrame:
    """Keep the rows from January through `as_of_month`, in that year (`is_current`) and the prior year."""
    return (
        df.withColumn("latest_month", as_of_month)
        .filter(
            "year(month) >= year(latest_month) - 1 AND month(month) <= month(latest_month)"
        )
        .withColumn("is_current", expr("year(month) = year(latest_month)"))
    )


def compare_year_to_date(
    series: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compare the year to date with the same months of the prior year, per group and in one `is_total` row.

    Returns `latest_month`, `current`, `prior`, `change` and `change_pct` (a rounded fraction).
    """
    is_current = col("is_current")
    current = col("current")
    prior = col("prior")
    grouping_sets = (
        [["latest_month", *group_cols], ["latest_month"]]
        if group_cols
        else [["latest_month"]]
    )
    totals = (
        filter_year_to_date(series, latest_month(series))
        .groupingSets(grouping_sets, "latest_month", *group_cols)
        .agg(
            (grouping_id() == 2 ** len(group_cols) - 1).alias("is_total"),
            sum_where(is_current, col(value_col)).alias("current"),
            sum_where(~is_current, col(value_col)).alias("prior"),
        )
    )
    return totals.withColumns(
        {"change": current - prior, "change_pct": relative_change(current, prior)}
    )
