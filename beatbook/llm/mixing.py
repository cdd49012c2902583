"""Source mixing to target weights by hash-based sampling, using only built-in Spark functions.

Every document gets a sampling hash (`ticket`) of its ID and text. A source's target is split into full passes
(`epochs`) and a remainder (`rest`), which is filled by the documents with the lowest hashes. To find the hash
threshold, word counts are summed by source and hash bucket, and only the bucket containing the cutoff is refined.
No documents are sorted. Mixes for different budgets are nested: a larger one is a superset of a smaller one.
Sources may have high cardinality (e.g. one per host) and be heavily skewed.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from beatbook.llm.frames import (
    WHITESPACE,
    select_id_and_text,
    skew_aware_join,
    sanitised_text,
    with_global_positions,
)
from beatbook.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60
_MIX_COLUMNS = ["budget", "source_key", "source_size", "target", "epochs"]


def fixed_weights(weights: Mapping[str | None, float]) -> Column:
    """Return an expression that maps each source to its weight. Unlisted sources get 0."""
    return coalesce(
        *(
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ),
        lit(0),
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    return lit(list(weights))[(col("position") % len(weights)).cast("int")]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    bucket_bits: int = 12,
) -> DataFrame:
    """Compute how many times each document is sampled under each budget.

    A document's `size` is its word count, and a budget is a multiple of the total corpus size. It is allocated
    by `weight`, an expression over `source`, `source_size` and `position` (in code point order, nulls last).
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed to other sources.

    Documents are never split, so a source misses its target by at most half a document. Duplicate rows share a
    sampling hash and count as one document for this bound. A null source is treated as a regular source. A document
    without words is still sampled by its hash but adds nothing. A source without words or weight has a target of 0.

    Returns one row per input row and budget: `doc_id`, `size`, `source_size`, `target`, `taken` (words),
    `source`, `copies` and `budget`.
    """
    doc_sizes = _compute_doc_sizes(docs, seed)
    thresholds = _find_sampling_thresholds(
        doc_sizes,
        _compute_source_targets(doc_sizes, weight, budgets, max_epochs),
        bucket_bits,
    )
    plan = skew_aware_join(doc_sizes, thresholds, ["source_key"], "ticket").withColumn(
        "copies", _copy_count()
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
        "budget",
    )


def mix_sources(
    docs: DataFrame,
    weight: Column,
    budget: float = 1.0,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each row, with all its columns, repeated as many times as `plan_mix` samples it."""
    doc_sizes = _compute_doc_sizes(docs, seed)
    thresholds = _find_sampling_thresholds(
        doc_sizes, _compute_source_targets(doc_sizes, weight, [budget], max_epochs)
    )
    keyed_docs = docs.select(
        struct("*").alias("row"),
        _source_key().alias("source_key"),
        _sampling_hash(seed).alias("ticket"),
    )
    with_thresholds = skew_aware_join(keyed_docs, thresholds, ["source_key"], "ticket")
    return with_thresholds.select(
        "row", explode(array_repeat(lit(0), _copy_count()))
    ).select("row.*")


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), col("doc_id").cast("long"), sanitised_text()),
        64 - _SAMPLING_HASH_BITS,
    )


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that the null source can be joined and salted like the others."""
    return coalesce(concat(lit(":"), col("source").cast("string")), lit(""))


def _copy_count() -> Column:
    return expr("int(epochs) + int(ticket < threshold)")


def _compute_doc_sizes(docs: DataFrame, seed: int) -> DataFrame:
    word_count = regexp_count("text", lit(f"[^{WHITESPACE}]+")).cast("long")
    doc_sizes = select_id_and_text(docs, "source").select(
        "doc_id",
        "source",
        word_count.alias("size"),
        _sampling_hash(seed).alias("ticket"),
    )
    return materialize(doc_sizes).withColumn("source_key", _source_key())


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's `target` word count per budget, split into full `epochs` and a remainder (`rest`)."""
    sources = with_global_positions(
        doc_sizes.groupBy("source").agg(expr("sum(size) source_size")),
        asc_nulls_last("source"),
    )
    allocation_cols = {
        "weight": greatest(weight.cast("double"), lit(0.0)),
        "cap": col("source_size") * max_epochs,
    }
    sources = materialize(sources.withColumns(allocation_cols))
    budgets = sorted(set(map(float, budgets)))
    levels = map_from_arrays(
        lit(budgets), lit([_solve_water_filling(sources, budget) for budget in budgets])
    )
    return (
        sources.select(
            "*",
            _source_key().alias("source_key"),
            explode(levels).alias("budget", "level"),
        )
        .selectExpr(
            "budget",
            "source_key",
            "source_size",
            "least(cap, weight * level) AS target",
        )
        .withColumn(
            "epochs", expr("bigint(round(target)) div greatest(source_size, 1)")
        )
        .withColumn("rest", expr("bigint(round(target)) % greatest(source_size, 1)"))
    )


def _solve_water_filling(sources: DataFrame, budget: float) -> float:
    """Return the water-filling level: the words allocated per unit of weight to sources below their cap.

    Each iteration redistributes the budget left by capped sources, raising the level until no more reach their cap.
    """
    level, prev_uncapped_count = 0.0, None
    while True:
        is_uncapped = col("cap") > col("weight") * level
        remaining_words = budget * F.sum("source_size") - F.sum(
            when(is_uncapped, 0).otherwise(col("cap"))
        )
        level_expr = try_divide(
            remaining_words, F.sum(when(is_uncapped, col("weight")))
        )
        next_level, uncapped_count = sources.agg(
            level_expr, count_if(is_uncapped)
        ).first()
        if next_level is None or uncapped_count == prev_uncapped_count:
            return level
        level = max(level, next_level)
        prev_uncapped_count = uncapped_count


def _find_sampling_thresholds(
    doc_sizes: DataFrame, targets: DataFrame, bucket_bits: int = 12
) -> DataFrame:
    """Add the hash `threshold` below which documents get an extra copy, so their word count best matches `rest`.

    Each iteration narrows a source's boundary bucket to one of its sub-buckets, until it holds a single hash value.
    """
    boundaries = materialize(targets.withColumn("bucket", lit(0).cast("long")))
    shift_bits = _SAMPLING_HASH_BITS
    bucket_window = Window.partitionBy("budget", "source_key").orderBy("bucket")
    while True:
        in_boundary_bucket = shiftright("ticket", shift_bits) == col("bucket")
        shift_bits = max(shift_bits - bucket_bits, 0)
        histogram = (
            skew_aware_join(doc_sizes, boundaries, ["source_key"], "ticket")
            .filter(in_boundary_bucket)
            .withColumn("bucket", shiftright("ticket", shift_bits))
            .groupBy(*_MIX_COLUMNS, "rest", "bucket")
            .agg(
                F.sum("size").alias("words"),
                F.min("ticket").alias("low"),
                F.max("ticket").alias("high"),
            )
            .withColumn(
                "rest", col("rest") - F.sum("words").over(bucket_window) + col("words")
            )
        )
        candidates = histogram.filter("rest <= words").withColumn(
            "position", row_number().over(bucket_window)
        )
        threshold = expr("low + int(2 * rest > words)")
        boundaries = materialize(
            candidates.filter("position = 1").withColumn("threshold", threshold)
        )
        if boundaries.filter("low < high AND rest > 0").isEmpty():
            return boundaries.select(*_MIX_COLUMNS, "threshold")
