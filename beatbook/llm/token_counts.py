"""Exact token counts using a map-side, two-tier lookup.

The first tier is a broadcast hash table with the token counts of the most frequent pre-tokens. Misses fall back
to each worker's caching encoder. Pre-tokens are never shuffled.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from beatbook.llm.batches import KEY_BYTES, lengths_to_offsets, split_batches
from beatbook.llm.frames import hash_sample, select_id_and_text
from beatbook.llm.hash_table import HashTable, string_keys
from beatbook.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BATCH_BYTES,
    Encoder,
    broadcast_tokenizer,
)

_SAMPLE_TASKS = 4


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_size: int = 200_000,
    sample_docs: int = 20_000,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for each input row. Both counts are 0 for null or empty text.

    `tokenizer_path` points to a .json or .model file. Counts match the tokenizer library's output for the whole text,
    excluding BOS and EOS tokens. The broadcast cache holds up to `cache_size` frequent pre-tokens from about
    `sample_docs` documents. Its contents affect only performance, never the counts.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    sample = hash_sample(texts, sample_docs, "doc_id", "text").select("text").distinct()
    cache_bc = spark.sparkContext.broadcast(
        _build_token_count_cache(sample, tokenizer_bc, cache_size)
    )

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, (table, cached_counts) = Encoder.of(tokenizer_bc), cache_bc.value
        for batch in split_batches(batches, "text"):
            pre_tokens, offsets = encoder.pre_tokens(batch["text"])
            cache_idx = HashTable(*table).find(string_keys(pre_tokens))
            is_miss = cache_idx < 0
            counts = np.zeros(len(cache_idx), np.int64)
            counts[~is_miss] = cached_counts[cache_idx[~is_miss]]
            counts[is_miss] = _count_tokens_per_pre_token(
                encoder, pre_tokens.filter(is_miss)
            )
            n_bytes = pc.binary_length(batch["text"]).cast("int64")
            n_tokens = np.diff(lengths_to_offsets(counts)[offsets])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return texts.mapInArrow(
        count_partition_tokens, "doc_id long, n_bytes long, n_tokens long"
    )


def _count_tokens_per_pre_token(encoder: Encoder, pre_tokens: pa.Array) -> np.ndarray:
    return np.diff(encoder.ids(pre_tokens).offsets) // ID_TYPE.itemsize


def _build_token_count_cache(
    sample: DataFrame, tokenizer_bc: Broadcast, cache_size: int
) -> tuple[tuple, np.ndarray]:
    """Return a hash table of frequent pre-tokens and their token counts.

    A fixed number of tasks each emit at most `cache_size` candidates.
    """

    def find_frequent_pre_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder, frequencies = Encoder.of(tokenizer_bc), Counter()
        for batch in split_batches(batches, "text", max_bytes=TOKENIZER_BATCH_BYTES):
            pre_tokens, _ = encoder.pre_tokens(batch["text"])
            cacheable = pre_tokens.filter(
                pc.less_equal(pc.binary_length(pre_tokens), KEY_BYTES)
            )
            values, counts = (
                field.to_numpy(zero_copy_only=False).tolist()
                for field in cacheable.value_counts().flatten()
            )
            frequencies.update(dict(zip(values, counts)))
            if len(frequencies) > 3 * cache_size:
                frequencies = Counter(dict(frequencies.most_common(cache_size)))
        most_frequent = {
            value: count
            for value, count in frequencies.most_common(cache_size)
            if count > 1
        }
        values = pa.array(most_frequent.keys(), pa.binary())
        counts = pa.array(most_frequent.values(), pa.int64())
        yield pa.record_batch(
            {
                "pre_token": values,
                "length": _count_tokens_per_pre_token(encoder, values),
                "seen": counts,
            }
        )

    candidates = sample.repartition(_SAMPLE_TASKS).mapInArrow(
        find_frequent_pre_tokens, "pre_token binary, length long, seen long"
    )
    totals = (
        candidates.toArrow()
        .group_by(["pre_token", "length"])
        .aggregate([("seen", "sum")])
    )
    most_frequent = totals.sort_by([("seen_sum", "descending")]).slice(0, cache_size)
    table = HashTable.of(string_keys(most_frequent["pre_token"].combine_chunks()))
    return tuple(table), most_frequent["length"].to_numpy().astype(np.uint16)
