"""Datasets for the neighbourhood change report, built from the year-to-date mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, when
from pyspark.sql.types import DecimalType

from beatbook.functions.numbers import clamp, format_percent, format_thousands
from beatbook.operators.bounded import collect_small
from beatbook.plans.marts import LatestYear

MIN_BASELINE = 20
HEADLINE_METRICS = ("mapped", "improved", "worsened")


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double, the type that charts and dashboards expect."""
    decimal_cols = {
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    }
    return df.selectExpr(
        *(
            f"double({name}) AS {name}" if name in decimal_cols else name
            for name in df.columns
        )
    )


def map_data(year_to_date: DataFrame, min_baseline: int = MIN_BASELINE) -> DataFrame:
    """Keep areas with enough prior-year crimes for a percentage change to be meaningful."""
    return cast_decimals_to_double(
        year_to_date.filter(col("ly_crimes") >= min_baseline)
    )


def change_map_points(
    mapped_areas: DataFrame, lower_bound: float = -1.0, upper_bound: float = 1.0
) -> DataFrame:
    """Return one marker per area. The colour is clamped so outliers do not compress the scale; the label is not."""
    change = col("crime_change_pct")
    style_cols = {
        "colour_value": clamp(change, lower_bound, upper_bound),
        "change_label": format_percent(change),
    }
    return mapped_areas.drop("comparison_period").withColumns(style_cols)


def report_stats(mapped_areas: DataFrame) -> DataFrame:
    """Count mapped areas and those where crime fell or rose. Return no rows if the input is empty."""
    return mapped_areas.groupBy("comparison_period").agg(
        expr("count(*) AS mapped"),
        expr("count_if(crime_change_pct < 0) AS improved"),
        expr("count_if(crime_change_pct > 0) AS worsened"),
    )


def format_headline_stats(mapped_areas: DataFrame) -> DataFrame:
    """Return `report_stats` with a formatted display column for each metric."""
    return report_stats(mapped_areas).withColumns(
        {f"{name}_text": format_thousands(name) for name in HEADLINE_METRICS}
    )


def get_report_scope(crimes: DataFrame) -> tuple[LatestYear, list[str]]:
    """Return the latest year and the forces with no LSOA codes in any year, in one scan of the crime fact table."""
    coverage = crimes.groupBy("falls_within", "month").agg(
        expr("count(lsoa_code) > 0 AS has_area")
    )
    rows = collect_small(coverage, "months of forces")
    unmapped_forces = {row.falls_within for row in rows} - {
        row.falls_within for row in rows if row.has_area
    }
    return LatestYear.among((row.month, row.has_area) for row in rows), sorted(
        unmapped_forces - {None}
    )


def summarize_exclusions(
    cy_crimes: DataFrame,
    year_to_date: DataFrame,
    unmapped_forces: Sequence[str],
    min_baseline: int = MIN_BASELINE,
) -> DataFrame:
    """Count all current-year crime rows by force and the `reason` they are included in or excluded from the map.

    The first matching reason applies: `no_geography` for `unmapped_forces`, `missing_code` for a null LSOA code,
    `low_baseline` for an area below `min_baseline`, otherwise `mapped`. `share` is a fraction of the force's crimes.
    """
    count_exprs = expr("count(crime_id) AS crimes"), expr(
        "count_if(crime_id IS NULL) AS rows_without_id"
    )
    reason = (
        when(col("falls_within").isin(list(unmapped_forces)), "no_geography")
        .when(isnull("lsoa_code"), "missing_code")
        .when(col("ly_crimes") >= min_baseline, "mapped")
        .otherwise("low_baseline")
    )
    return (
        cy_crimes.groupBy("falls_within", "lsoa_code")
        .agg(*count_exprs)
        .join(year_to_date.select("lsoa_code", "ly_crimes"), "lsoa_code", "left")
        .groupBy("falls_within", reason.alias("reason"))
        .agg(
            *map(
                expr,
                (
                    "sum(crimes) crimes",
                    "sum(rows_without_id) rows_without_id",
                    "count(lsoa_code) areas",
                ),
            )
        )
        .withColumn(
            "share",
            expr("try_divide(crimes, sum(crimes) OVER (PARTITION BY falls_within))"),
        )
    )
