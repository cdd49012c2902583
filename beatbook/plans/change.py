"""Breakdowns, significance tests and sensitivity analysis of the year-to-date change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    explode,
    expr,
    lit,
    month,
    try_divide,
    when,
)

from beatbook.functions.numbers import sum_where
from beatbook.operators.series import latest_month, filter_year_to_date
from beatbook.plans.areas import filter_with_area
from beatbook.plans.marts import change_columns

CANDIDATE_BASELINES = (1, 5, 10, 20, 50, 100)


def like_for_like_change(counts: DataFrame) -> DataFrame:
    """Compute each force's year-to-date change over only the calendar months it reported in both years.

    A missing submission would otherwise appear as a decrease this year and an increase the next.
    The row with a null force is the national total, and counts force-months.
    """
    current = col("current")
    prior = col("prior")
    crimes = col("crimes")
    in_both_years = current.isNotNull() & prior.isNotNull()
    return (
        filter_year_to_date(counts, latest_month(counts))
        .groupBy("falls_within", month("month"))
        .agg(
            F.sum(when(col("is_current"), crimes)).alias("current"),
            F.sum(when(~col("is_current"), crimes)).alias("prior"),
        )
        .rollup("falls_within")
        .agg(
            count_if(in_both_years).alias("months_compared"),
            count_if(~in_both_years).alias("months_left_out"),
            sum_where(in_both_years, current).alias("cy_crimes"),
            sum_where(in_both_years, prior).alias("ly_crimes"),
        )
        .select("falls_within", "months_compared", "months_left_out", *change_columns())
    )


def area_change_by_type(counts: DataFrame) -> DataFrame:
    """Compute each area's year-to-date change and the crime types with the largest increase and decrease.

    This compares the same months as the year-to-date mart, so it explains the change map. Ties are broken by
    name, and a type is null if none increased, or none decreased. Where the mart has no baseline, all metrics are null.
    """
    has_rows_this_year = bool_or("is_current").over(
        Window.partitionBy("lsoa_code", month("month"))
    )
    type_changes = (
        filter_year_to_date(filter_with_area(counts), latest_month(counts))
        # Even a high-volume area has few aggregated rows, and all the following steps reuse this one shuffle.
        .repartition("lsoa_code")
        .withColumn("is_compared", has_rows_this_year)
        .filter("is_compared")
        .groupBy("lsoa_code", "crime_type")
        .agg(
            expr("sum(if(is_current, crimes, -crimes)) AS change"),
            expr("bool_or(NOT is_current) AS had_rows"),
        )
        .withColumn(
            "change",
            expr("if(bool_or(had_rows) OVER (PARTITION BY lsoa_code), change, NULL)"),
        )
    )
    return type_changes.groupBy("lsoa_code").agg(
        expr("sum(change) AS crime_change"),
        expr(
            "min_by(crime_type, struct(-change, crime_type)) FILTER (WHERE change > 0) AS rising_type"
        ),
        expr("max(if(change < 0, 0, change)) AS rise"),
        expr(
            "min_by(crime_type, struct(change, crime_type)) FILTER (WHERE change < 0) AS falling_type"
        ),
        expr("max(if(change > 0, 0, -change)) AS fall"),
    )


def area_change_signals(year_to_date: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Flag the areas whose change differs significantly from the national change.

    Under the null hypothesis, each of an area's crimes across both periods falls in the current year with the
    national probability. `expected_crimes` is the resulting expectation, and `z_score` is the deviation from it in
    binomial standard errors. `signal` is `above` or `below` when |z| reaches `z_threshold`, otherwise `in line`.
    Unlike a minimum baseline, this excludes no area: one without prior-year rows gets `no baseline` and a null score.
    """
    areas = year_to_date.selectExpr(
        "lsoa_code", "cy_crimes", "ly_crimes", "cy_crimes + ly_crimes AS both_periods"
    )
    national_probability = areas.filter("both_periods > 0").agg(
        F.sum("cy_crimes") / F.sum("both_periods")
    )
    z_score = col("z_score")
    return (
        areas.withColumn("chance", national_probability.scalar())
        .withColumn("expected_crimes", expr("both_periods * chance"))
        .withColumn(
            "z_score",
            expr(
                "try_divide(cy_crimes - expected_crimes, sqrt(expected_crimes * (1 - chance)))"
            ),
        )
        .withColumn(
            "signal",
            when(z_score >= z_threshold, "above").when(
                z_score <= -z_threshold, "below"
            ),
        )
        .withColumn(
            "signal",
            expr("coalesce(signal, if(ly_crimes IS NULL, 'no baseline', 'in line'))"),
        )
        .drop("both_periods", "chance")
    )


def baseline_sensitivity(
    year_to_date: DataFrame, baselines: Sequence[int] = CANDIDATE_BASELINES
) -> DataFrame:
    """Measure the effect of each candidate minimum baseline on the change map, to help choose one.

    A higher baseline leaves fewer areas `off_scale` (more than doubled, beyond the colour scale) and lowers
    `mean_abs_change`, but covers a smaller `crime_share` of the current year's crimes.
    """
    meets_baseline = col("ly_crimes") >= col("min_baseline")
    change_pct = col("crime_change_pct").cast("double")
    return (
        year_to_date.withColumn("min_baseline", explode(lit(list(baselines))))
        .groupBy("min_baseline")
        .agg(
            count_if(meets_baseline).alias("mapped"),
            count_if(meets_baseline & (change_pct < 0)).alias("improved"),
            count_if(meets_baseline & (change_pct > 0)).alias("worsened"),
            count_if(meets_baseline & (change_pct > 1)).alias("off_scale"),
            avg(when(meets_baseline, F.abs(change_pct))).alias("mean_abs_change"),
            try_divide(
                sum_where(meets_baseline, col("cy_crimes")), F.sum("cy_crimes")
            ).alias("crime_share"),
        )
    )
