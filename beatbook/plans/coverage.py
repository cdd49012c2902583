"""Data completeness checks for LSOA codes, coordinates and force submissions. Gaps make comparisons less reliable."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, count, explode, expr, lit

from beatbook.functions.dates import month_index, parse_instant, parse_month, utc_date
from beatbook.operators.bounded import create_small_df
from beatbook.operators.series import consecutive_runs
from beatbook.plans.marts import crimes_by_lsoa_latlong_month
from beatbook.schemas import SEARCHES

# Category labels for the coverage chart.
MAPPED = "Mapped"
OUTSIDE_GEOGRAPHY = "Northern Ireland (no LSOA geography)"
MISSING_CODE = "Missing LSOA code"


def location_coverage(counts: DataFrame) -> DataFrame:
    """Split crime counts into three categories: mapped, outside the LSOA geography and missing an LSOA code.

    A force is outside the geography if none of its rows has an LSOA code, which avoids hardcoding force names.
    """
    force_totals = counts.groupBy("falls_within").agg(
        expr("count(lsoa_code) = 0 AS structural"),
        expr("sum(crimes) AS crimes"),
        expr("sum(if(lsoa_code IS NULL, crimes, 0)) AS unmapped"),
    )
    national_totals = force_totals.selectExpr(
        "sum(crimes) AS total",
        "sum(unmapped) AS unmapped",
        "sum(if(structural, crimes, 0)) AS outside",
    )
    stack_args = f"'{MAPPED}', total - unmapped, '{OUTSIDE_GEOGRAPHY}', outside, '{MISSING_CODE}', unmapped - outside"
    stacked = national_totals.selectExpr(
        "total", f"stack(3, {stack_args}) AS (category, crimes)"
    )
    return stacked.selectExpr(
        "category",
        "coalesce(crimes, 0) AS crimes",
        "try_divide(crimes, total) AS share",
    )


def missing_lsoa_by_force(crimes: DataFrame) -> DataFrame:
    """Count rows with a null LSOA code per force. `structural` is true when all of the force's codes are null."""
    count_exprs = expr("count(*) AS row_count"), expr(
        "count_if(lsoa_code IS NULL) AS missing"
    )
    force_counts = crimes.groupBy("falls_within").agg(*count_exprs)
    return force_counts.selectExpr(
        "*", "missing / row_count AS missing_share", "missing = row_count AS structural"
    )


def coordinate_completeness(crimes: DataFrame) -> DataFrame:
    """Count null and withheld (0, 0) coordinates in crime rows and in the area-month means, which can mask them."""
    dfs_by_level = {"crime": crimes, "area_month": crimes_by_lsoa_latlong_month(crimes)}
    labelled_dfs = [
        df.selectExpr(
            f"'{level}' AS level",
            "lsoa_code IS NOT NULL AS has_lsoa",
            "longitude",
            "latitude",
        )
        for level, df in dfs_by_level.items()
    ]
    return (
        reduce(DataFrame.union, labelled_dfs)
        .groupBy("level", "has_lsoa")
        .agg(
            expr("count(*) AS row_count"),
            expr("count_if(longitude IS NULL OR latitude IS NULL) AS null_coordinates"),
            expr("count_if(longitude = 0 AND latitude = 0) AS zero_coordinates"),
        )
    )


def force_submission_gaps(crimes: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Find runs of months in which a force submitted no crimes or no outcomes, within the tables' combined range."""
    submissions = crimes.selectExpr("falls_within", "month", "'crimes' AS dataset")
    submissions = submissions.union(
        outcomes.selectExpr("falls_within", "month", "'outcomes'")
    ).distinct()
    expected_months = submissions.selectExpr(
        "sequence(min(month), max(month), INTERVAL 1 MONTH)"
    ).scalar()
    submitted_months = (
        expr(f"collect_set(month) FILTER (WHERE dataset = '{name}') AS {name}")
        for name in ("crimes", "outcomes")
    )
    missing_months = (
        submissions.groupBy("falls_within")
        .agg(*submitted_months)
        .unpivot("falls_within", None, "dataset", "sent")
        .withColumn("missing", array_except(expected_months, "sent"))
        .withColumn("month", explode("missing"))
    )
    return consecutive_runs(missing_months, ["falls_within", "dataset"])


def cross_force_reporting(crimes: DataFrame) -> DataFrame:
    """Count rows that one force reported for another, with their share of the responsible force's rows."""
    return (
        crimes.groupBy("reported_by", "falls_within")
        .agg(expr("count(*) AS row_count"), expr("count(crime_id) AS crimes"))
        .withColumn(
            "share", expr("row_count / sum(row_count) OVER (PARTITION BY falls_within)")
        )
        .filter("reported_by != falls_within")
    )


def publication_delays(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each raw table's rows by the delay in months between the event and its publication folder.

    The cumulative share indicates how complete a recent month is. Searches without a parseable date are excluded.
    """

    def compute_delays(table: str) -> DataFrame:
        event_date = (
            utc_date(parse_instant(col("date")))
            if table == SEARCHES.table
            else parse_month(col("month"))
        )
        delay = month_index(parse_month(col("source_month"))) - month_index(event_date)
        return raw_tables[table].select(
            lit(table).alias("table_name"), delay.alias("delay_months")
        )

    window = Window.partitionBy("table_name")
    row_total = F.sum("row_count")
    return (
        reduce(DataFrame.union, map(compute_delays, raw_tables))
        .dropna()
        .groupBy("table_name", "delay_months")
        .agg(count("*").alias("row_count"))
        .withColumn(
            "cumulative_share",
            row_total.over(window.orderBy("delay_months")) / row_total.over(window),
        )
    )


def text_column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile nulls, exact distinct counts, padding and maximum length of all string columns in one scan per table.

    Rows are grouped by value first, so each distinct value is measured only once.
    """
    return reduce(
        DataFrame.union, (_profile_table(table, df) for table, df in tables.items())
    )


def _profile_table(table: str, df: DataFrame) -> DataFrame:
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    metrics = (
        df.selectExpr(
            f"posexplode(array({', '.join(string_columns)})) AS (place, value)"
        )
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(count) FILTER (WHERE value IS NULL) AS nulls"),
            expr("count(value) AS distinct_values"),
            expr(
                "sum(count) FILTER (WHERE startswith(value, ' ') OR endswith(value, ' ')) AS padded"
            ),
            expr("max(length(value)) AS max_length"),
        )
    )
    column_rows = [
        (position, table, name) for position, name in enumerate(string_columns)
    ]
    column_metadata = create_small_df(
        df.sparkSession, column_rows, "place int, table_name string, column_name string"
    )
    profile = column_metadata.join(metrics, "place", "left").drop("place")
    return profile.fillna(0, ["row_count", "nulls", "distinct_values", "padded"])
