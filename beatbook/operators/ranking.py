"""Top-N per group and stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from beatbook.operators.bounded import broadcast_if_small


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int | None,
) -> DataFrame:
    """Rank each group's rows from 1 as `position` and keep the first `limit`, or all if it is None.

    `order_by` should leave no ties. Spark applies the limit within each task before the shuffle.
    """
    ranked = df.withColumn(
        "position",
        row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by)),
    )
    return ranked if limit is None else ranked.filter(col("position") <= limit)


def stratified_sample(
    df: DataFrame, stratum_col: str, key: str, sample_size: int, seed: int = 0
) -> DataFrame:
    """Sample `sample_size` rows uniformly from each non-null stratum, or all of a smaller one, and add `weight`.

    The rows with the lowest hashes of their unique `key` are selected, so the sample is independent of row
    order. A first pass counts hashes by bit length, which gives the exact bit length of the largest selected
    hash. Only rows up to that cutoff are shuffled and sorted, regardless of the stratum's size.
    """
    hashed = df.withColumn("ticket", shiftrightunsigned(xxhash64(key, lit(seed)), 11))
    hashed = hashed.withColumn("bits", expr("int(ceil(log2(ticket + 1)))"))
    stratum_window = Window.partitionBy(stratum_col)
    cutoffs = (
        hashed.groupBy(stratum_col, "bits")
        .count()
        .withColumn(
            "ahead", F.sum("count").over(stratum_window.orderBy("bits")) - col("count")
        )
        .groupBy(stratum_col)
        .agg(
            expr(f"max(bits) FILTER (WHERE ahead < {sample_size:d}) AS max_bits"),
            expr(f"sum(count) / least(sum(count), {sample_size:d}) AS weight"),
        )
    )
    candidates = hashed.join(broadcast_if_small(cutoffs), stratum_col).filter(
        "bits <= max_bits"
    )
    return top_n_per_group(
        candidates, [stratum_col], ["ticket", key], sample_size
    ).select(*df.columns, "weight")
