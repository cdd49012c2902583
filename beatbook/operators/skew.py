"""Salted joins for skewed data, where a few join keys, or null, account for a large share of the rows.

A hot key's rows are assigned to salt buckets by hash, so the assignment is deterministic across task
retries, and the other side's rows for that key are replicated to every bucket. Buckets are allocated in
proportion to a key's share of the rows, which bounds the total replication across all keys.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    when,
)

_SAMPLE_FRACTION = 0.01
_MIN_SAMPLE_COUNT = 20
_SALT_BUCKETS_PER_TASK = 64
_MAX_SALT_BUCKETS = 65_536

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[object, int]


def get_total_salt_buckets(spark: SparkSession) -> int:
    """Return the salt bucket count shared by all keys: many per shuffle task, so hashing distributes them evenly."""
    return min(
        _SALT_BUCKETS_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SALT_BUCKETS,
    )


def detect_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Sample the rows to find non-null keys that would fill at least a quarter of a shuffle partition.

    Hot keys affect only the query plan, never the result. All such keys are returned; since the buckets
    of all keys sum to `get_total_salt_buckets`, there can be at most 4,096.
    """
    sample_counts = (
        rows.select(key).dropna().sample(_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    num_buckets = (
        col("count")
        * get_total_salt_buckets(rows.sparkSession)
        / sample_counts.agg(F.sum("count")).scalar()
    )
    hot = sample_counts.withColumn("parts", num_buckets).filter(
        f"count >= {_MIN_SAMPLE_COUNT} AND parts >= {_SALT_BUCKETS_PER_TASK} / 4"
    )
    return {row[key]: math.ceil(row.parts) for row in hot.collect()}


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    spread_by: str,
    how: str = "inner",
    hot: HotKeys | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Run `rows.join(lookup, [key, *also_on], how)`, salting the skewed keys of `rows`. Inner and left-sided joins only.

    Rows with a null or `hot` key (detected by sampling unless given) are distributed by the column `spread_by`.
    No salt is added without hot keys, so a lookup that was just grouped by its key is not shuffled again.
    """
    hot = detect_hot_keys(rows, key) if hot is None else hot
    extra_keys = list(also_on)
    if hot:
        rows = _add_salt(rows, key, spread_by, hot, repeat={})
        lookup = _add_salt(lookup, key, key, {}, repeat=hot)
        extra_keys.append("salt")
    lookup_aliases = {name: f"lookup_{name}" for name in (key, *extra_keys)}
    # Shuffle null-key rows by a placeholder key; the not-null condition prevents them from matching on it.
    placeholder_key = F.hash(spread_by).cast(rows.schema[key].dataType)
    join_conditions = [
        coalesce(key, placeholder_key) == col(lookup_aliases[key]),
        isnotnull(key),
    ]
    join_conditions += [col(name) == col(lookup_aliases[name]) for name in extra_keys]
    return rows.join(
        lookup.withColumnsRenamed(lookup_aliases), join_conditions, how
    ).drop("salt", *lookup_aliases.values())


def salted_inner_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    left_id: str,
    right_id: str,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Inner join on a key that may be skewed on either side or both, salting each skewed side by its row ID.

    A hot key's pairs are partitioned into a grid. Each left row is replicated across one grid row, and each
    right row across one grid column.
    """
    grid_rows, grid_cols = compute_salt_grid(left, right, key)
    left = _add_salt(
        _add_salt(left, key, left_id, grid_rows, {}, "grid_row"),
        key,
        left_id,
        {},
        grid_cols,
        "grid_column",
    )
    right = _add_salt(
        _add_salt(right, key, right_id, {}, grid_rows, "grid_row"),
        key,
        right_id,
        grid_cols,
        {},
        "grid_column",
    )
    return left.join(right, [key, *also_on, "grid_row", "grid_column"]).drop(
        "grid_row", "grid_column"
    )


def compute_salt_grid(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[HotKeys, HotKeys]:
    """Return the row and column counts of each hot key's salt grid, from a single sample of both sides.

    A grid has as many cells as the key has buckets on both sides combined, and its dimensions are proportional to
    each side's bucket count. With equal skew, the replication factor is only the square root of the cell count.
    """
    tagged_keys = [
        df.selectExpr(f"struct({key} AS key, {side} AS side) AS sided")
        for side, df in enumerate((left, right))
    ]
    hot = detect_hot_keys(
        tagged_keys[0].union(tagged_keys[1]).filter("sided.key IS NOT NULL"), "sided"
    )
    grid_rows = {}
    grid_cols = {}
    for key_value, _ in hot:
        bucket_counts = [hot.get((key_value, side), 1) for side in (0, 1)]
        scale = min(math.sqrt(sum(bucket_counts) / math.prod(bucket_counts)), 1)
        grid_rows[key_value], grid_cols[key_value] = (
            math.ceil(count * scale) for count in bucket_counts
        )
    return grid_rows, grid_cols


def _add_salt(
    rows: DataFrame,
    key: str,
    spread_by: str,
    spread: HotKeys,
    repeat: HotKeys,
    salt_col: str = "salt",
) -> DataFrame:
    """Add a salt column: keys in `spread` get one bucket per row, and keys in `repeat` are replicated to every bucket."""
    salt = pmod(F.hash(spread_by), _salt_bucket_count(key, spread))
    return rows.withColumn(
        salt_col,
        (
            explode(sequence(salt, salt + (_salt_bucket_count(key, repeat) - 1)))
            if repeat
            else salt
        ),
    )


def _salt_bucket_count(key: str, hot: HotKeys) -> Column:
    if not hot:
        return lit(1)
    buckets_by_key = map_from_arrays(lit(list(hot)), lit(list(hot.values())))
    return when(col(key).isin(list(hot)), buckets_by_key[col(key)]).otherwise(1)
