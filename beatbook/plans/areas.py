"""Neighbourhood analyses of the crime fact table. An area is a non-null `lsoa_code`.

Rows are always pre-aggregated by area and month (or type, or point) before any per-area computation,
so high-volume areas do not cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    count_if,
    lag,
    month,
    row_number,
    when,
)

from beatbook.functions.geo import has_valid_coordinates
from beatbook.functions.numbers import coordinate_sum, rounded_ratio
from beatbook.functions.text import string_array_literal
from beatbook.operators.kmeans import kmeans
from beatbook.operators.medians import geometric_medians
from beatbook.operators.series import (
    consecutive_runs,
    earliest_month,
    fill_missing_months,
    latest_month,
    filter_year_to_date,
)
from beatbook.plans.marts import change_columns, count_crimes
from beatbook.schemas import COORDINATES, CRIME_TYPES

# Approximate length of a degree of longitude relative to a degree of latitude in Britain.
LONGITUDE_SCALE = 0.6


def filter_with_area(crimes: DataFrame) -> DataFrame:
    """Keep the rows with a non-null `lsoa_code`."""
    return crimes.filter("lsoa_code IS NOT NULL")


def area_month_counts(crimes: DataFrame) -> DataFrame:
    """Count `crimes` for each area and month present in the data."""
    return count_crimes(filter_with_area(crimes), "lsoa_code", "month")


def lsoa_directory(crimes: DataFrame) -> DataFrame:
    """Build one lookup row per area: latest name, most frequent force, month range and mean of its valid coordinates."""
    has_location = has_valid_coordinates()
    area_stats = (
        filter_with_area(crimes)
        .groupBy("lsoa_code", "falls_within")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(month) AS first_month"),
            F.expr("max(month) AS last_month"),
            count_if(has_location).alias("located"),
            *(
                coordinate_sum(when(has_location, col(name))).alias(name)
                for name in COORDINATES
            ),
        )
        .groupBy("lsoa_code")
        .agg(
            F.expr(
                "min_by(falls_within, struct(-row_count, falls_within)) AS main_force"
            ),
            F.expr("min(first_month) AS first_month"),
            F.expr("max(last_month) AS last_month"),
            *(
                rounded_ratio(F.sum(name), F.sum("located")).alias(name)
                for name in COORDINATES
            ),
        )
    )
    area_names = (
        filter_with_area(crimes)
        .groupBy("lsoa_code", "lsoa_name")
        .agg(F.expr("max(struct(month, id)) AS last_used"))
        .groupBy("lsoa_code")
        .agg(
            F.expr(
                "max_by(lsoa_name, last_used) FILTER (WHERE lsoa_name IS NOT NULL) AS lsoa_name"
            ),
            F.expr("count(lsoa_name) AS names"),
        )
    )
    return area_names.join(area_stats, "lsoa_code")


def ytd_full_baseline(crimes: DataFrame) -> DataFrame:
    """Compute year-to-date change per area over full calendar periods, including areas present in only one year.

    `omitted_baseline` is the part of the prior-year count that the standard mart excludes because the area has
    no row in the same month of the current year.
    """
    monthly_counts = (
        filter_year_to_date(filter_with_area(crimes), latest_month(crimes))
        .groupBy("lsoa_code", month("month"))
        .agg(
            F.expr("count_if(is_current AND crime_id IS NOT NULL) AS current"),
            F.expr("count_if(NOT is_current AND crime_id IS NOT NULL) AS prior"),
            F.expr("bool_or(is_current) AS is_active"),
        )
    )
    totals = monthly_counts.groupBy("lsoa_code").agg(
        F.expr("sum(current) AS cy_crimes"),
        F.expr("sum(prior) AS ly_crimes"),
        F.expr("sum(if(is_active, 0, prior)) AS omitted_baseline"),
    )
    return totals.select("lsoa_code", *change_columns(), "omitted_baseline")


def rolling_annual_crimes(crimes: DataFrame) -> DataFrame:
    """Compute current and prior-year rolling twelve-month totals per area, zero-filled over the table's month range."""
    area_window = Window.partitionBy("lsoa_code").orderBy("month")
    rolling_sum = F.sum("crimes").over(area_window.rowsBetween(-11, 0))
    return (
        fill_missing_months(
            area_month_counts(crimes),
            "crimes",
            ["lsoa_code"],
            earliest_month(crimes),
            latest_month(crimes),
        )
        .fillna(0, ["crimes"])
        .withColumn(
            "rolling_crimes", when(row_number().over(area_window) >= 12, rolling_sum)
        )
        .withColumn("ly_rolling_crimes", lag("rolling_crimes", 12).over(area_window))
    )


def area_crime_spikes(crimes: DataFrame, min_score: float = 5.0) -> DataFrame:
    """Find months at least `min_score` median absolute deviations (floored at 1) above their area's median."""

    def median_sql(sorted_col: str) -> str:
        return f"({sorted_col}[(size({sorted_col}) - 1) div 2] + {sorted_col}[size({sorted_col}) div 2]) / 2"

    # Each array is bounded by the number of months. Missing months count as zeros in the medians and are never spikes.
    area_histories = (
        area_month_counts(crimes)
        .groupBy("lsoa_code")
        .agg(
            F.expr("collect_list(struct(month, crimes)) AS months"),
            F.expr(
                "int(months_between(max(month), min(month)) + 1 - count(*)) AS empty_months"
            ),
        )
    )
    return (
        area_histories.selectExpr(
            "lsoa_code",
            "months",
            "concat(array_repeat(0L, empty_months), sort_array(months.crimes)) AS counts",
            f"{median_sql('counts')} AS median_crimes",
        )
        .selectExpr(
            "*",
            "sort_array(transform(counts, crimes -> abs(crimes - median_crimes))) AS gaps",
        )
        .selectExpr("*", f"{median_sql('gaps')} AS deviation")
        .selectExpr("lsoa_code", "inline(months)", "median_crimes", "deviation")
        .selectExpr("*", "(crimes - median_crimes) / greatest(deviation, 1) AS score")
        .filter(col("score") >= min_score)
    )


def persistent_hotspots(crimes: DataFrame, min_months: int = 3) -> DataFrame:
    """Find runs of consecutive months in which an area is in the top decile of areas with any crime, including ties.

    Each month's threshold comes from a histogram of the counts, which avoids sorting the areas.
    """
    counts = area_month_counts(crimes).filter("crimes > 0")
    thresholds = (
        counts.groupBy("month", "crimes")
        .count()
        .selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY month ORDER BY crimes DESC) - count AS ahead",
            "sum(count) OVER (PARTITION BY month) AS areas",
        )
        .filter("ahead * 10 < areas")
        .groupBy("month")
        .agg(F.expr("min(crimes) AS threshold"))
    )
    # Safe to broadcast: there is only one row per month.
    hotspots = counts.join(broadcast(thresholds), "month").filter("crimes >= threshold")
    return consecutive_runs(
        hotspots, ["lsoa_code"], F.expr("sum(crimes) AS crimes")
    ).filter(col("months") >= min_months)


def area_median_centres(crimes: DataFrame) -> DataFrame:
    """Compute each area's geometric median, which unlike the mean is robust to withheld or outlying coordinates."""
    located_crimes = crimes.dropna(subset=["lsoa_code", *COORDINATES])
    return geometric_medians(
        located_crimes, "lsoa_code", *COORDINATES, x_scale=LONGITUDE_SCALE
    )


def area_profile_clusters(
    crimes: DataFrame, num_clusters: int = 5, min_rows: int = 20
) -> DataFrame:
    """Cluster areas with k-means on their shares of the 14 crime types, so each can be compared with its peers."""
    share_exprs = {
        f"share_{i}": f"count_if(type_number = {i}) / count(*)"
        for i in range(1, len(CRIME_TYPES) + 1)
    }
    profiles = (
        filter_with_area(crimes)
        .withColumn(
            "type_number",
            array_position(string_array_literal(CRIME_TYPES), col("crime_type")),
        )
        .filter("type_number > 0")
        .groupBy("lsoa_code")
        .agg(
            F.expr("count(*) AS row_count"),
            *(F.expr(f"{expr} AS {name}") for name, expr in share_exprs.items()),
        )
        .filter(col("row_count") >= min_rows)
    )
    return kmeans(profiles, list(share_exprs), num_clusters).drop(*share_exprs)
