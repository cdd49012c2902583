"""Test token counting and packing against the tokenizer libraries run on unsplit texts."""

import json
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from beatbook.llm import packing, queries, tokenizing
from beatbook.llm.hash_table import HashTable, string_keys
from beatbook.llm.token_counts import count_tokens
from beatbook.llm.tokenizing import ID_TYPE, Encoder, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, prose
from tests.support import assert_rows_equal, to_dicts

FRAGMENTS = [
    *"aZs1,.'<|  \n\t\r\x0b\x1c\x00é\u0301\u0085\u00a0\u1680\u2003\u3000Σİ世\U0001f6b2"
]
FRAGMENTS += ["'ll", "<|endoftext|>"]
EDGE_CASE_TEXTS = [
    "".join(random.Random(i).choices(FRAGMENTS, k=i % 30)) for i in range(6000)
]
ROWS = [
    *enumerate(EDGE_CASE_TEXTS[:200]),
    *((i, prose(i, i * i % 700)) for i in range(200, 400)),
    *EDGE_CASE_ROWS,
]


def make_reference_encoder(name):
    if name.endswith(".model"):
        processor = SentencePieceProcessor(model_file=tokenizer_path(name))
        return lambda text: processor.encode(text or "")
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_pre_tokenization_and_caching_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "_CACHE_ENTRIES", 1500)
    encoder = Encoder(".json", Path(tokenizer_path(name)).read_bytes())
    reference_encode = make_reference_encoder(name)
    for start in range(0, len(EDGE_CASE_TEXTS), 500):
        texts = EDGE_CASE_TEXTS[start : start + 500]
        pre_tokens, offsets = encoder.pre_tokens(pa.array(texts))
        ids = encoder.ids(pre_tokens)
        actual = np.split(
            ids.data.view(ID_TYPE), ids.offsets[offsets[1:-1]] // ID_TYPE.itemsize
        )
        assert [token_ids.tolist() for token_ids in actual] == list(
            map(reference_encode, texts)
        )
        assert len(pre_tokens) > len(texts)


def test_unsupported_pre_tokenizer_falls_back_to_unsplit_text():
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    pre_tokens, _ = Encoder(".json", json.dumps(config).encode()).pre_tokens(
        pa.array(["a b, c"])
    )
    assert pre_tokens.to_pylist() == [b"a b, c"]


def test_hash_table_lookup_matches_only_stored_keys():
    keys = [str(i).encode() for i in range(5000)] + [b"", b"\0", b"fifteen bytes.."]
    table = HashTable.of(string_keys(pa.array(keys)))
    missing = [
        b"5000",
        b"\0\0",
        b"1\0",
        b"fifteen bytes.!",
        b"fifteen bytes..\x0f",
        b"fifteen bytes.." + bytes(256),
    ]
    assert table.find(string_keys(pa.array(keys + missing))).tolist() == [
        *range(len(keys)),
        *[-1] * len(missing),
    ]


@pytest.mark.parametrize(
    ("name", "table_entries"),
    [
        ("word_bpe_49k.json", 300),
        ("byte_bpe_50k.json", 0),
        ("piece_bpe_32k.model", 300),
    ],
)
def test_token_counts_are_independent_of_lookup_table_size(spark, name, table_entries):
    encode = make_reference_encoder(name)
    counts_df = count_tokens(
        make_documents(spark, ROWS),
        tokenizer_path(name),
        table_entries,
        sample_docs=100,
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len((text or "").encode()), len(encode(text)))
            for doc_id, text in ROWS
        ],
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.dictionaries(st.integers(1, 32), st.integers(1, 10**12)))
def test_packs_each_chunk_once_with_bounded_pattern_count(histogram):
    patterns = packing.shortest_pack_first(histogram, 32)
    packed_counts = Counter()
    for lengths, count in patterns:
        assert 0 < sum(lengths) <= 32 and count > 0
        for length in lengths:
            packed_counts[length] += count
    assert packed_counts == histogram and len(patterns) <= 3 * len(histogram)


def test_fills_shortest_pack_first_and_packs_repeated_lengths_together():
    assert packing.shortest_pack_first({7: 1, 6: 1, 3: 1}, 10) == [
        ((7,), 1),
        ((6, 3), 1),
    ]
    assert packing.shortest_pack_first({3: 3001}, 10) == [((3, 3, 3), 1000), ((3,), 1)]


def reference_chunks(rows, capacity):
    encode = make_reference_encoder(queries.PACKING_TOKENIZER)
    for doc_id, text in rows:
        ids = np.array([*encode(text), 1], "<u4")
        for start in range(0, len(ids), capacity):
            yield doc_id, start, len(ids), ids[start : start + capacity].tobytes()


def test_documents_round_trip_through_packed_sequences(spark):
    chunks_df = packing.chunk_documents(
        make_documents(spark, ROWS),
        tokenizer_path(queries.PACKING_TOKENIZER),
        300,
        end_id=1,
    )
    packed_df = packing.pack_chunks(chunks_df, 300)
    sequences = {
        row["sequence_id"]: row
        for row in to_dicts(packing.assemble_sequences(packed_df, 300, pad_id=7))
    }
    actual = []
    for chunk in to_dicts(packed_df):
        ids = sequences[chunk["sequence_id"]]["ids"][4 * chunk["offset"] :][
            : 4 * chunk["length"]
        ]
        actual.append((chunk["doc_id"], chunk["start"], chunk["doc_tokens"], ids))
    assert_rows_equal(actual, list(reference_chunks(ROWS, 300)))

    assert sorted(sequences) == list(range(len(sequences)))
    assert sum(len(chunk[3]) for chunk in actual) > 0.99 * 4 * 300 * len(sequences)
    for row in sequences.values():
        padding = 0 if row["n_tokens"].bit_count() == 1 else 300 - row["n_tokens"]
        assert (
            np.frombuffer(row["ids"], "<u4")[row["n_tokens"] :].tolist()
            == [7] * padding
        )


def test_manifest_has_checksums_and_contiguous_offsets(spark):
    chunks = to_dicts(queries.build_packing_manifest(make_documents(spark, ROWS)))
    next_offsets = Counter()
    expected = [
        (*chunk[:3], zlib.crc32(chunk[3])) for chunk in reference_chunks(ROWS, 2048)
    ]
    assert_rows_equal(
        [
            (row["doc_id"], row["start"], row["doc_tokens"], row["ids_crc32"])
            for row in chunks
        ],
        expected,
    )
    for chunk in sorted(chunks, key=lambda row: row["offset"]):
        assert chunk["offset"] == next_offsets[chunk["sequence_id"]]
        next_offsets[chunk["sequence_id"]] += chunk["length"]
    assert max(next_offsets.values()) == 2048


def test_empty_input_returns_no_rows(spark):
    docs = make_documents(spark, [])
    assert (
        to_dicts(count_tokens(docs, tokenizer_path("word_bpe_49k.json")))
        == to_dicts(queries.build_packing_manifest(docs))
        == []
    )
