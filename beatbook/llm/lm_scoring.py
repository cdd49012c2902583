"""Document scoring with a byte-level PPM model and a unigram baseline, both trained on the corpus itself.

The texts are scanned twice and never shuffled. The first pass counts words and n-grams, and the second sums their
scores per document. Both count tables grow with the corpus, so only a bounded number of their most frequent entries
is broadcast. The rest are looked up with a join, which has no hot keys because the frequent entries are excluded.
"""

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
)

from beatbook.llm import ppm
from beatbook.llm.batches import (
    KEY_BYTES,
    TextBytes,
    binary_array,
    is_whitespace,
    list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    release_memory,
    split_batches,
)
from beatbook.llm.frames import select_id_and_text
from beatbook.llm.hash_table import HashTable, string_keys
from beatbook.sources.scratch import materialize

# Sentinel bytes that never occur in UTF-8: start-of-text context padding and the end-of-text symbol.
BEGIN, END = b"\xff", b"\xfe"

_COUNT_BUFFER_ROWS = 250_000
_COUNTS_SCHEMA = pa.schema(
    {"word": pa.binary(), "gram": pa.int64(), "count": pa.int64()}
)
_SUM_COLUMNS = {"n_known": "long", "log_counts": "double", "score": "double"}


def score_documents(
    docs: DataFrame, train: Column, order: int = 4, max_broadcast_entries: int = 500_000
) -> DataFrame:
    """Score every input row with models trained on the rows where `train` is true. Null is treated as false.

    A text's tokens are its ASCII-lowercased words plus one end token; an empty text has only the end token.
    `score` is the log10 probability of the words, joined by single spaces, and the end symbol under PPM with `order`
    bytes of context. `base_score` sums `log10((c + 0.5) / (N + 0.5 * (V + 1)))` over the tokens, where N is the number
    of training tokens, V the vocabulary size and c the token's training count. `max_broadcast_entries` does not
    affect the results.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, `base_score`,
    `score` and `bits_per_byte`. Use `bits_per_byte` to compare documents of different lengths.
    """
    if not 0 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be from 0 to {ppm.MAX_ORDER}.")
    texts = select_id_and_text(docs, (~coalesce(train, lit(False))).alias("held_out"))
    partial_counts = texts.mapInArrow(
        lambda batches: _count_words_and_ngrams(batches, order),
        "word binary, gram long, count long",
    )
    counts = materialize(
        partial_counts.groupBy("word", "gram").agg(F.sum("count").alias("count"))
    )
    words = counts.filter("word IS NOT NULL").select("word", "count")
    ngrams = materialize(
        ppm.with_log_probabilities(counts.filter("gram IS NOT NULL"), order)
    )

    count_aggs = (
        expr("count(*) entries"),
        expr("sum(count) total"),
        expr("sum(if(length(word) = 0, count, 0)) ends"),
    )
    histogram = counts.groupBy(
        expr("gram IS NULL is_word"), expr("int(4 * log2(count + 1)) grade")
    )
    histogram = histogram.agg(*count_aggs, F.min("count").alias("least")).collect()
    word_histogram, ngram_histogram = (
        [row for row in histogram if row.is_word is is_word]
        for is_word in (True, False)
    )
    vocab_size, train_tokens, end_tokens = (
        sum(row[name] for row in word_histogram)
        for name in ("entries", "total", "ends")
    )
    frequent_words = _collect_most_frequent(
        words.filter(length("word") <= KEY_BYTES), word_histogram, max_broadcast_entries
    )
    frequent_ngrams = _collect_most_frequent(
        ngrams, ngram_histogram, max_broadcast_entries
    )

    partial_scores = materialize(
        _sum_frequent_scores(texts, frequent_words, frequent_ngrams, order)
    )
    log_denominator = math.log10(train_tokens + 0.5 * (vocab_size + 1))
    return _add_rare_scores(partial_scores, words, ngrams).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + int(end_tokens > 0)).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_counts")
            + math.log10(end_tokens + 0.5)
            - col("n_tokens") * log_denominator
        ).alias("base_score"),
        "score",
        (-col("score") * math.log2(10) / col("n_symbols")).alias("bits_per_byte"),
    )


def _extract_words_and_ngrams(
    texts: pa.Array, order: int
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened words, word counts per text, flattened n-grams and n-gram counts per text, in order."""
    text = TextBytes.of(pc.ascii_lower(texts))
    word_mask = ~is_whitespace(text.data)
    _, lengths, words_per_doc = text.runs(word_mask)
    words = binary_array(text.data[word_mask], lengths_to_offsets(lengths)).cast(
        pa.binary()
    )
    normalised = pc.binary_join(list_array(words, words_per_doc), b" ")
    padded = TextBytes.of(
        pc.binary_join_element_wise(BEGIN * order, normalised, END, b"")
    )
    ngrams_per_doc = np.diff(padded.offsets) - order
    return (
        words,
        words_per_doc,
        padded.numbers(concat_ranges(padded.offsets[:-1], ngrams_per_doc), order + 1),
        ngrams_per_doc,
    )


def _count_words_and_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate training counts in bounded memory.

    N-grams from held-out texts are emitted with a count of 0. The end token is represented as the empty word.
    """

    def aggregate_buffer(key: str) -> pa.Table:
        table = (
            pa.concat_tables(buffers[key])
            .group_by(key, use_threads=False)
            .aggregate([("count", "sum")])
        )
        return table.rename_columns({"count_sum": "count"})

    def to_output_batches(table: pa.Table) -> list[pa.RecordBatch]:
        return pa.concat_tables(
            [_COUNTS_SCHEMA.empty_table(), table], promote_options="default"
        ).to_batches(50_000)

    def buffer_counts(key: str, values: pa.Array, weight: int) -> None:
        distinct, counts = values.value_counts().flatten()
        buffers[key].append(
            pa.table({key: distinct, "count": pc.multiply(counts, weight)})
        )

    buffers = {"word": [], "gram": []}
    for batch in split_batches(batches, "text"):
        words, words_per_doc, ngrams, ngrams_per_doc = _extract_words_and_ngrams(
            batch["text"], order
        )
        train_mask = ~batch["held_out"].to_numpy(zero_copy_only=False)
        buffer_counts("word", words.filter(np.repeat(train_mask, words_per_doc)), 1)
        buffer_counts("word", pa.repeat(b"", train_mask.sum()), 1)
        for weight, mask in ((1, train_mask), (0, ~train_mask)):
            buffer_counts(
                "gram",
                pa.array(ngrams.view(np.int64)[np.repeat(mask, ngrams_per_doc)]),
                weight,
            )
        for key in buffers:
            if sum(map(len, buffers[key])) > 2 * _COUNT_BUFFER_ROWS:
                buffers[key] = [aggregate_buffer(key)]
                if len(buffers[key][0]) > _COUNT_BUFFER_ROWS:
                    yield from to_output_batches(buffers[key].pop())
                release_memory()
    for key in filter(buffers.get, buffers):
        yield from to_output_batches(aggregate_buffer(key))
    buffers.clear()
    release_memory()


def _collect_most_frequent(
    entries: DataFrame, histogram: list[Row], limit: int
) -> pa.Table:
    """Collect the entries from as many top frequency buckets as fit within `limit` entries, most frequent first."""
    buckets = sorted(histogram, key=lambda row: -row.grade)
    cutoffs = [
        row.least
        for row, running_total in zip(
            buckets, accumulate(row.entries for row in buckets)
        )
        if running_total <= limit
    ]
    top_entries = (
        entries.filter(col("count") >= cutoffs[-1]) if cutoffs else entries.limit(0)
    )
    return top_entries.toArrow().sort_by([("count", "descending")])


def _sum_frequent_scores(
    texts: DataFrame, words: pa.Table, ngrams: pa.Table, order: int
) -> DataFrame:
    """Compute each document's `_SUM_COLUMNS` over the given words and n-grams, and list its unmatched ones.

    The `row` ID is only stable once the result is materialized.
    """
    word_table = HashTable.of(string_keys(words["word"].combine_chunks()))
    ngram_table = HashTable.of(ngrams["gram"].to_numpy().view(np.uint64)[None])
    # A lookup miss returns index -1, which selects the appended 0.
    values = np.append(np.log10(words["count"].to_numpy() + 0.5), 0), np.append(
        ngrams["log_p"].to_numpy(), 0
    )
    model_broadcast = texts.sparkSession.sparkContext.broadcast(
        (tuple(word_table), tuple(ngram_table), *values)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_ngrams, log_counts, log_p = model_broadcast.value
        for batch in split_batches(batches, "text"):
            words, words_per_doc, ngrams, ngrams_per_doc = _extract_words_and_ngrams(
                batch["text"], order
            )
            word_idx = HashTable(*frequent_words).find(string_keys(words))
            ngram_idx = HashTable(*frequent_ngrams).find(ngrams[None])
            rare_words = np.flatnonzero(word_idx < 0)
            rare_ngrams = np.flatnonzero(ngram_idx < 0)
            rare_words_per_doc = np.diff(
                np.searchsorted(rare_words, lengths_to_offsets(words_per_doc))
            )
            rare_ngrams_per_doc = np.diff(
                np.searchsorted(rare_ngrams, lengths_to_offsets(ngrams_per_doc))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_tokens": words_per_doc + 1,
                    "n_symbols": ngrams_per_doc,
                    "words": list_array(words.take(rare_words), rare_words_per_doc),
                    "grams": list_array(
                        ngrams.view(np.int64)[rare_ngrams], rare_ngrams_per_doc
                    ),
                    "n_known": words_per_doc - rare_words_per_doc,
                    "log_counts": np.bincount(
                        owners(words_per_doc), log_counts[word_idx], len(batch)
                    ).astype(float),
                    "score": np.add.reduceat(
                        log_p[ngram_idx], lengths_to_offsets(ngrams_per_doc)[:-1]
                    ),
                }
            )

    schema = "doc_id long, held_out boolean, n_tokens long, n_symbols long, words array<binary>, grams array<long>, "
    schema += ", ".join(f"{name} {dtype}" for name, dtype in _SUM_COLUMNS.items())
    return texts.mapInArrow(score_batches, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _add_rare_scores(
    partial_scores: DataFrame, words: DataFrame, ngrams: DataFrame
) -> DataFrame:
    """Add the contributions of each document's unmatched words and n-grams to its `_SUM_COLUMNS`."""
    word_scores = partial_scores.select("row", explode("words").alias("word")).join(
        words, "word", "left"
    )
    word_scores = word_scores.selectExpr(
        "row", "bigint(count > 0) n_known", "log10(zeroifnull(count) + 0.5D) log_counts"
    )
    ngram_scores = partial_scores.select("row", explode("grams").alias("gram")).join(
        ngrams, "gram"
    )
    all_scores = partial_scores.select("row", *_SUM_COLUMNS)
    for rare_scores in (word_scores, ngram_scores.selectExpr("row", "log_p AS score")):
        all_scores = all_scores.unionByName(rare_scores, allowMissingColumns=True)
    return partial_scores.drop(*_SUM_COLUMNS).join(
        all_scores.groupBy("row").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        ),
        "row",
    )
