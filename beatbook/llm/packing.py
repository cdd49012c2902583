"""Packing tokenized documents into training sequences with shortest-pack-first histogram packing.

Documents are split into chunks no longer than a sequence. The packing is computed on the histogram of chunk
lengths, as patterns such as "70,000 sequences of 1,500 + 400 + 148". The number of patterns depends on the sequence
length, not the corpus size. Each chunk is then assigned to a slot by its rank among chunks of the same length.
"""

import heapq
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
)

from beatbook.llm.batches import (
    binary_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    split_batches,
)
from beatbook.llm.frames import select_id_and_text, with_join_hint
from beatbook.llm.tokenizing import (
    ID_TYPE,
    TOKENIZER_BATCH_BYTES,
    Encoder,
    broadcast_tokenizer,
)
from beatbook.operators.bounded import collect_small, create_small_df
from beatbook.sources.scratch import materialize

_SLOTS_SCHEMA = "length long, first_rank long, ranks long, repeats long, first_sequence long, first_offset long"


def chunk_documents(
    docs: DataFrame, tokenizer: str, max_seq_len: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id`, and split every `max_seq_len` tokens. An empty text yields only `end_id`.

    Returns one row per chunk: `doc_id`, the chunk's `start` and `length`, the document's `doc_tokens`, and `ids` as
    little-endian unsigned 32-bit integers.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = Encoder.of(tokenizer_broadcast)
        for batch in split_batches(batches, "text", max_bytes=TOKENIZER_BATCH_BYTES):
            pre_tokens, offsets = encoder.pre_tokens(batch["text"])
            encoded = encoder.ids(pre_tokens)
            doc_offsets = encoded.offsets[offsets] // ID_TYPE.itemsize
            ids = np.insert(encoded.data.view(ID_TYPE), doc_offsets[1:], end_id)
            doc_tokens = np.diff(doc_offsets) + 1
            chunks_per_doc = -(-doc_tokens // max_seq_len)
            doc_idx = owners(chunks_per_doc)
            start = concat_ranges(0, chunks_per_doc) * max_seq_len
            length = np.minimum(doc_tokens[doc_idx] - start, max_seq_len)
            id_bytes = binary_array(
                ids, lengths_to_offsets(length) * ID_TYPE.itemsize
            ).cast(pa.binary())
            columns = [
                batch["doc_id"].take(doc_idx),
                start,
                length,
                doc_tokens[doc_idx],
                id_bytes,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_chunk,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_seq_len: int
) -> list[tuple[tuple[int, ...], int]]:
    """Return packing patterns, as (chunk lengths, sequence count) pairs, that exactly cover the histogram.

    Chunks are placed longest first, always into the shortest packs. If none has room, only as many new packs are
    opened as the chunks of that length would fill, so that one very common length does not leave them nearly empty.
    """
    if any(not 0 < length <= max_seq_len for length in histogram):
        raise ValueError(f"Every piece must have 1 to {max_seq_len} tokens.")
    packs: list[tuple[int, tuple[int, ...], int]] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            has_room = packs and packs[0][0] + length <= max_seq_len
            used, lengths, count = (
                heapq.heappop(packs)
                if has_room
                else (0, (), max(remaining // (max_seq_len // length), 1))
            )
            if count > remaining:
                heapq.heappush(packs, (used, lengths, count - remaining))
            heapq.heappush(
                packs, (used + length, (*lengths, length), min(count, remaining))
            )
            remaining -= min(count, remaining)
    return sorted(((lengths, count) for _, lengths, count in packs), reverse=True)


def pack_chunks(chunks: DataFrame, max_seq_len: int) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within that sequence. Only the `length` column is required.

    Sequences are numbered from 0 and filled without gaps. Each duplicate row gets its own slot. The placement of
    equal-length chunks depends on the input order; the patterns, and therefore the padding, do not.
    """
    # A chunk's rank counts the equal-length chunks in earlier partitions, plus those before it in its own partition.
    partition_id = spark_partition_id().alias("lane")
    row_id = monotonically_increasing_id().alias("row")
    indexed = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("piece"), "length", partition_id, row_id
        )
    )
    partition_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - col("count")
    partition_stats = materialize(
        indexed.groupBy("length", "lane").count().withColumn("ahead", partition_offset)
    )
    position = row_number().over(Window.partitionBy("length", "lane").orderBy("row"))
    ranked = indexed.withColumn("position", position).join(
        with_join_hint(partition_stats), ["length", "lane"]
    )

    histogram = dict(
        collect_small(
            partition_stats.groupBy("length").sum("count"), "lengths", max_seq_len
        )
    )
    slots = create_small_df(
        chunks.sparkSession,
        _generate_slots(shortest_pack_first(histogram, max_seq_len)),
        _SLOTS_SCHEMA,
    )
    with_slots = ranked.join(broadcast(slots), "length").withColumn(
        "nth", expr("ahead + position - 1 - first_rank")
    )
    return with_slots.filter("nth >= 0 AND nth < ranks").selectExpr(
        "piece.*",
        "first_sequence + nth div repeats AS sequence_id",
        "first_offset + nth % repeats * length AS offset",
    )


def assemble_sequences(
    packed_chunks: DataFrame, max_seq_len: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the `ids` of packed chunks into training sequences with `sequence_id`, `n_tokens` and `ids`.

    A sequence is padded to `max_seq_len`, unless its length is already a power of two.
    """
    sorted_ids = sort_array(collect_list(struct("offset", "ids"))).ids
    concatenated_ids = aggregate(
        sorted_ids, lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), concatenated_ids.alias("ids")
    )
    padded_byte_length = (
        expr(f"int(if(bit_count(n_tokens) = 1, n_tokens, {max_seq_len:d}))")
        * ID_TYPE.itemsize
    )
    return sequences.withColumn(
        "ids", rpad("ids", padded_byte_length, lit(np.array(pad_id, ID_TYPE).tobytes()))
    )


def _generate_slots(
    patterns: list[tuple[tuple[int, ...], int]],
) -> Iterator[tuple[int, ...]]:
    """Yield one `_SLOTS_SCHEMA` row for each distinct length in each pattern.

    Each length adds at most three patterns, and a pattern has fewer than `sqrt(2 * max_seq_len)` distinct lengths.
    """
    next_rank, sequence_id = {}, 0
    for lengths, count in patterns:
        offset = 0
        for length, group in groupby(lengths):
            repeats = len(list(group))
            rank = next_rank.get(length, 0)
            yield length, rank, repeats * count, repeats, sequence_id, offset
            next_rank[length] = rank + repeats * count
            offset += repeats * length
        sequence_id += count
