"""Least-squares models of monthly series, fitted with window and aggregate functions.

The regressor is the calendar month index, so spacing across gaps is preserved. Missing months are excluded from the fit.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    expr,
    regr_avgx,
    regr_avgy,
    regr_slope,
    row_number,
    try_divide,
    when,
)

from beatbook.functions.dates import month_index
from beatbook.operators.series import prior_year_value


def linear_trend(
    series: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each group's monthly `slope` and fitted value, `trend`. Both are null for a group with a single month."""
    group_window = Window.partitionBy(*group_cols)
    x = month_index("month")
    y = col(value_col)
    with_slope = series.withColumn("slope", regr_slope(y, x).over(group_window))
    return with_slope.withColumn(
        "trend",
        avg(y).over(group_window) + col("slope") * (x - avg(x).over(group_window)),
    )


def linear_forecast(
    series: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    origin_month: Column,
    horizon: int = 6,
    z: float = 1.96,
) -> DataFrame:
    """Extrapolate each group's linear trend over the `horizon` months after `origin_month`.

    `lower` and `upper` bound the OLS prediction interval at `z` standard errors, which requires at least three months.
    """
    fit_stats = (
        linear_trend(series, value_col, group_cols)
        .withColumn("x", month_index("month"))
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS n"),
            expr("avg(x) AS mean_x"),
            expr(f"avg({value_col}) AS mean_y"),
            expr("max(slope) AS slope"),
            expr(f"regr_sxx({value_col}, x) AS sxx"),
            expr(f"sum(pow({value_col} - trend, 2)) AS residual"),
        )
    )
    future_months = (
        fit_stats.withColumn("step", expr(f"explode(sequence(1, {horizon:d}))"))
        .withColumn("month", add_months(origin_month, "step"))
        .withColumn("reach", month_index("month") - col("mean_x"))
    )
    forecast = expr("mean_y + slope * reach")
    margin = z * expr(
        "if(n >= 3, sqrt(residual / (n - 2) * (1 + 1 / n + reach * reach / sxx)), NULL)"
    )
    interval_cols = (forecast - margin).alias("lower"), (forecast + margin).alias(
        "upper"
    )
    return future_months.select(
        *group_cols, "month", forecast.alias("forecast"), *interval_cols
    )


def backtest_linear_forecast(
    series: DataFrame,
    value_col: str,
    group_cols: Sequence[str],
    horizon: int = 6,
    min_history: int = 12,
) -> DataFrame:
    """Compute the mean absolute error of the linear and seasonal naive forecasts, per group and horizon.

    Each month is forecast from the months at least `horizon` before it, provided there are at least
    `min_history` of them and the prior-year value is known.
    """
    trials = (
        series.withColumns(
            {
                "x": month_index("month"),
                "naive": prior_year_value(value_col, group_cols),
            }
        ).withColumn("horizon", expr(f"explode(sequence(1, {horizon:d}))"))
        # Each month appears twice in the window order: as a forecast target, and `horizon` months later as training data.
        .withColumn("is_history", expr("explode(array(true, false))"))
    )
    history_window = Window.partitionBy(*group_cols, "horizon").orderBy(
        expr("if(is_history, x + horizon, x)")
    )
    x = col("x")
    y = when(col("is_history"), col(value_col))
    forecast = regr_avgy(y, x).over(history_window) + regr_slope(y, x).over(
        history_window
    ) * (x - regr_avgx(y, x).over(history_window))
    return (
        trials.withColumns({"history": count(y).over(history_window), "line": forecast})
        .filter(f"NOT is_history AND naive IS NOT NULL AND history >= {min_history:d}")
        .groupBy(*group_cols, "horizon")
        .agg(
            expr("count(*) AS trials"),
            expr(f"avg(abs({value_col} - line)) AS trend_mae"),
            expr(f"avg(abs({value_col} - naive)) AS naive_mae"),
        )
    )


def find_largest_level_shift(
    series: DataFrame, value_col: str, group_cols: Sequence[str], min_months: int = 6
) -> DataFrame:
    """Find the change point that best splits each count series into two constant levels of at least `min_months` each.

    Splitting n counts with total T after k counts with sum S reduces the squared error in proportion to
    (nS - kT)^2 / (k(n - k)). Splits are compared by the exact integer quotient and then the remainder, so
    true ties are detected and resolve to the earliest split.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    window_stats = {
        "n": count(value_col).over(group_window),
        "total": F.sum(value_col).over(group_window),
        "k": count(value_col).over(preceding_window),
        "earlier": F.sum(value_col).over(preceding_window),
    }
    splits = (
        series.withColumns(window_stats)
        .filter(f"least(k, n - k) >= {min_months:d}")
        .selectExpr(
            "*",
            "CAST(n * earlier - k * total AS decimal(18,0)) AS gap",
            "k * (n - k) AS sizes",
        )
        .selectExpr("*", "gap * gap % sizes AS remainder")
    )
    rank_window = group_window.orderBy(
        expr("(gap * gap - remainder) / sizes").desc(),
        expr("double(remainder) / sizes").desc(),
        "month",
    )
    mean_exprs = (
        "earlier / k AS mean_before",
        "(total - earlier) / (n - k) AS mean_after",
    )
    return (
        splits.withColumn("rank", row_number().over(rank_window))
        .filter("rank = 1")
        .selectExpr(*group_cols, "month AS change_month", *mean_exprs)
        .withColumn("ratio", try_divide("mean_after", "mean_before"))
    )
