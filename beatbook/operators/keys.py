"""Surrogate key generation without a shuffle or a central counter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    raise_error,
    shiftright,
    when,
)

from beatbook.operators.bounded import collect_small

ALL_KEYS = range(1, 2**63 - 1)

# Keys are grouped into at most 2^15 blocks, regardless of the row count.
_BLOCK_BITS = 48
_MIN_FREE_KEYS = 2**56


def find_free_key_range(df: DataFrame, key: str) -> range:
    """Return a range of unused positive keys: all those above the maximum, or the largest gap if too few remain."""
    blocks = (
        df.filter(col(key) > 0)
        .groupBy(shiftright(key, _BLOCK_BITS))
        .agg(F.min(key), F.max(key))
    )
    used_blocks = sorted(collect_small(blocks, "blocks of keys"))
    starts = [ALL_KEYS.start, *(max_key + 1 for _, _, max_key in used_blocks)]
    stops = [*(min_key for _, min_key, _ in used_blocks), ALL_KEYS.stop]
    free_ranges = list(map(range, starts, stops))
    return (
        free_ranges[-1]
        if len(free_ranges[-1]) >= _MIN_FREE_KEYS
        else max(free_ranges, key=len)
    )


def with_surrogate_keys(df: DataFrame, key: str, key_range: range) -> DataFrame:
    """Assign each row a unique surrogate key from `key_range`, failing if the range is exceeded.

    Each partition numbers its rows in its own subrange. This is safe under task retries, but leaves gaps.
    """
    overflow_error = raise_error(
        f"The free values of {key} do not suffice for this many tasks."
    )
    checked_key = when(col(key) < len(key_range), col(key) + key_range.start).otherwise(
        overflow_error
    )
    return df.withColumn(key, monotonically_increasing_id()).withColumn(
        key, checked_key
    )
