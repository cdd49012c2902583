"""Exact deduplication by a tree-merge of sorted digest runs, using only built-in Spark functions.

Every input partition sorts its digests into a *run* with one entry per distinct text. The runs are then merged
level by level as in a binomial tree: run `r` is merged into run `r div fan_in`, until one is left. A merged run is
partitioned by digest, so even the last level uses every task. Each merge keeps one row per text and sums its
counts. This bounds skew: however many duplicates a text has, a task receives only about `fan_in` entries for it.

The texts are read once and never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from beatbook.llm.frames import (
    WHITESPACE,
    select_id_and_text,
    filter_kept_rows,
    skew_aware_join,
    text_key,
)
from beatbook.sources.scratch import materialize


def sha256(text: Column) -> Column:
    return sha2(text, 256)


def find_exact_duplicates(
    docs: DataFrame, fan_in: int = 16, digest: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Group the documents whose texts are identical after removing all ASCII whitespace.

    Each group keeps the row with the most code points, breaking ties by smallest `doc_id`, nulls last.
    Null, empty and blank texts form one group. Fully duplicated rows are each counted, but kept only once.

    Returns one row per input row: `doc_id`, `keep_id`, `group_size`, `kept`, the hexadecimal `digest` and `text_key`.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two runs.")
    entries = materialize(_build_merge_entries(docs, digest))
    max_run_id = entries.agg(F.max("run")).first()[0] or 0

    sort_key = struct(
        (-col("n_chars")).alias("shortness"),
        isnull("doc_id").alias("nameless"),
        "doc_id",
        "row",
    )
    runs = _merge_runs(
        entries.withColumns({"best": sort_key, "copies": lit(1)}), fan_in
    )
    while max_run_id := max_run_id // fan_in:
        runs = _merge_runs(runs, fan_in)

    duplicate_groups = materialize(runs.filter("copies > 1").drop("run"))
    return skew_aware_join(
        entries, duplicate_groups, ["witness", "n_bytes", "digest"], "row", "left"
    ).selectExpr(
        "doc_id",
        "if(best IS NULL, doc_id, best.doc_id) AS keep_id",
        "coalesce(copies, 1L) AS group_size",
        "best IS NULL OR best.row = row AS kept",
        "lower(hex(digest)) AS digest",
        "text_key",
    )


def drop_exact_duplicates(docs: DataFrame, fan_in: int = 16) -> DataFrame:
    """Return the rows that `find_exact_duplicates` keeps, with all their columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs, fan_in))


def _build_merge_entries(
    docs: DataFrame, digest: Callable[[Column], Column]
) -> DataFrame:
    """Build one merge entry per row. Materialize the result before use, as `run` and `row` are non-deterministic."""
    normalised = select_id_and_text(docs).withColumn(
        "bare", regexp_replace("text", f"[{WHITESPACE}]+", "")
    )
    return normalised.select(
        "doc_id",
        text_key().alias("text_key"),
        length("text").alias("n_chars"),
        unhex(digest(col("bare"))).alias("digest"),
        octet_length("bare").alias("n_bytes"),
        xxhash64("bare").alias("witness"),
        spark_partition_id().alias("run"),
        monotonically_increasing_id().alias("row"),
    )


def _merge_runs(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge one level of the tree. Spark computes a struct's minimum by sorting, both before and after the shuffle.

    To guard against digest collisions, entries merge only if their lengths and an independent hash also match.
    """
    grouped = runs.withColumn("run", expr(f"run div {fan_in:d}")).groupBy(
        "run", "digest", "n_bytes", "witness"
    )
    return grouped.agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
