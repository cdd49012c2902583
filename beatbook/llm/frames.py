"""DataFrame utilities shared by the corpus operators. None of them runs Python on the executors."""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    translate,
    xxhash64,
)

from beatbook.operators.skew import salted_join
from beatbook.sources.scratch import materialize

# Word delimiters, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"
MAX_BROADCAST_ROWS = 200_000


def sanitised_text() -> Column:
    """Return the `text` column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only `doc_id`, the sanitised `text` and `extra_cols`, to avoid name clashes with intermediate columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitised_text().alias("text"),
        *extra_cols,
    )


def text_key() -> Column:
    """Return a hash of the text, used to distinguish rows with a duplicate or null `doc_id`."""
    return xxhash64(sanitised_text())


def ascii_lower(value: Column) -> Column:
    return translate(value, string.ascii_uppercase, string.ascii_lowercase)


def with_join_hint(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough."""
    return broadcast(lookup_df) if _is_broadcastable(lookup_df) else lookup_df


def build_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and apply `with_join_hint` to it."""
    return with_join_hint(materialize(df))


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed on the first join key, to a narrow, materialized lookup table.

    A small lookup table is broadcast. Otherwise, rows with a hot key are salted using their `spread_by` column.
    """
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys[0], spread_by, how, also_on=keys[1:])


def hash_sample(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Sample about `size` rows, or all if there are fewer. Hashing `keys` keeps the sample stable across retries."""
    fraction = size / max(df.count(), 1)
    return df.filter(
        pmod(xxhash64(lit("sample"), *keys), lit(2**53)) < fraction * 2**53
    )


def with_global_positions(df: DataFrame, *order: Column) -> DataFrame:
    """Add a zero-based global `position` without moving all rows to one partition. `order` must have no ties.

    Rows are range-partitioned, sorted and materialized. A row's position is its partition's offset plus its
    index within that partition.
    """
    partition_id = spark_partition_id().alias("lane")
    row_id = monotonically_increasing_id().alias("row")
    sorted_df = materialize(
        df.orderBy(*order).select(struct("*").alias("given"), partition_id, row_id)
    )
    partition_stats = sorted_df.groupBy("lane").agg(
        count("*").alias("rows"), F.min("row").alias("first")
    )
    partition_stats = partition_stats.withColumn(
        "ahead", F.sum("rows").over(Window.orderBy("lane")) - col("rows")
    )
    # Safe to broadcast: there is only one row per sorted partition.
    return sorted_df.join(broadcast(partition_stats), "lane").selectExpr(
        "given.*", "ahead + row - first AS position"
    )


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the deduplicated rows of `docs` that `keep_flags` marks as `kept`, with all their columns.

    `keep_flags` has `doc_id`, `text_key` and `kept` for each row of `docs`. Only the keys to drop or deduplicate
    are joined, so the texts are not shuffled as long as those keys are few enough to broadcast.
    """
    key_stats = keep_flags.groupBy("doc_id", "text_key").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys = build_lookup_table(
        key_stats.filter("NOT kept OR rows > 1").selectExpr(
            "doc_id id", "text_key key", "kept"
        )
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", text_key().alias("text_key")
    )
    join_condition = expr("doc_id <=> id AND text_key = key")
    kept_docs = keyed_docs.join(affected_keys, join_condition, "left_anti")
    if not (duplicate_keys := affected_keys.filter("kept")).isEmpty():
        kept_docs = kept_docs.unionByName(
            keyed_docs.join(duplicate_keys, join_condition, "left_semi").dropDuplicates(
                ["doc_id", "text_key"]
            )
        )
    return kept_docs.select("row.*")


def _is_broadcastable(df: DataFrame) -> bool:
    return df.count() <= MAX_BROADCAST_ROWS
