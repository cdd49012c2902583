"""Approximate aggregations using fixed-size, mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    year,
)

from beatbook.plans.areas import area_month_counts

PERCENTILES = (25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
# A frequent-items sketch of this size has a count error below 0.1% of its input rows.
_MAX_ITEMS_TRACKED = 4_000
_MERGE_GROUPS = 256


def distinct_crime_summaries(crimes: DataFrame) -> DataFrame:
    """Compute the exact `crimes` count and a HyperLogLog `sketch` of crime IDs per force and month."""
    sketch = hll_sketch_agg("crime_id", _HLL_LG_CONFIG_K).alias("sketch")
    return crimes.groupBy("falls_within", "month").agg(
        expr("count(crime_id) AS crimes"), sketch
    )


def estimate_distinct_crimes(summaries: DataFrame) -> DataFrame:
    """Merge sketches into distinct counts per force and year (null means all). Filter the input for other periods."""
    agg_exprs = expr("sum(crimes) AS crimes"), expr(
        "hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"
    )
    return (
        summaries.withColumn("crime_year", year("month"))
        .cube("falls_within", "crime_year")
        .agg(*agg_exprs)
    )


def area_count_quantiles(
    crimes: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate monthly percentiles of per-area crime counts, for choosing colour scales and thresholds."""
    quantiles = percentile_approx(
        "crimes", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        area_month_counts(crimes)
        .groupBy("month")
        .agg(
            expr("count(*) AS areas"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("levels"),
        )
        .selectExpr("month", "areas", "explode(levels) AS (percentile, crimes)")
        .select("month", "percentile", "areas", "crimes")
    )


def frequent_locations(crimes: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find locations on at least `min_share` of a crime type's rows, with counts accurate to 0.1% of those rows.

    There are no false negatives, but locations up to 0.2% below the threshold may be included. Sketches are
    merged in two stages so that no single task receives a sketch from every partition.
    """
    sharded_crimes = crimes.filter("location IS NOT NULL").withColumn(
        "shard", spark_partition_id() % _MERGE_GROUPS
    )
    return (
        sharded_crimes.groupBy("crime_type", "shard")
        .agg(
            expr("count(*) AS type_rows"),
            expr(f"approx_top_k_accumulate(location, {_MAX_ITEMS_TRACKED}) AS summary"),
        )
        .groupBy("crime_type")
        .agg(
            expr("sum(type_rows) AS type_rows"),
            expr(f"approx_top_k_combine(summary, {_MAX_ITEMS_TRACKED}) summary"),
        )
        .selectExpr(
            "crime_type",
            "type_rows",
            f"inline(approx_top_k_estimate(summary, {_MAX_ITEMS_TRACKED}))",
        )
        .filter(col("count") >= col("type_rows") * (min_share - 0.001))
        .selectExpr(
            "crime_type", "item AS location", "type_rows", "count AS row_estimate"
        )
    )
