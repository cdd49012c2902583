"""Bulk tokenization that matches the tokenizer library's output exactly and caches pre-tokens to avoid re-encoding.

A *pre-token* is a span of text whose boundaries no token crosses, such as a word with its leading space.
Texts are split into pre-tokens with NumPy, and the library is only called for those missing from the worker's cache.
"""

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession

from beatbook.llm.batches import (
    KEY_BYTES,
    TextBytes,
    binary_array,
    is_whitespace,
    lengths_to_offsets,
    release_memory,
)
from beatbook.llm.hash_table import HashTable, string_keys

ID_TYPE = np.dtype("<u4")
# Larger batches benefit more from deduplicating pre-tokens within the batch.
TOKENIZER_BATCH_BYTES = 2**21

_CACHE_ENTRIES = 900_000
_ENCODE_BATCH_SIZE = 2_000
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x500))))
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the `TOKENIZER_DIR` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a `tokenizers` (.json) or `sentencepiece` (.model) file, so executors do not need a local copy."""
    if Path(path).suffix not in (".json", ".model"):
        raise ValueError(f"{path} is neither a .json nor a .model file.")
    return spark.sparkContext.broadcast(
        {"suffix": Path(path).suffix, "content": Path(path).read_bytes()}
    )


class Encoder:
    """A tokenizer with an LFU cache of short pre-tokens. On overflow, it evicts to 75% capacity and decays use counts."""

    def __init__(self, suffix: str, content: bytes):
        self._encode = (
            _load_huggingface_encoder(content)
            if suffix == ".json"
            else _load_sentencepiece_encoder(content)
        )
        self._may_cut = suffix == ".json" and _respects_word_boundaries(
            json.loads(content)
        )
        self._ids = pa.array([], pa.large_binary())
        self._cached = HashTable.of(string_keys(self._ids))
        self._uses = np.empty(0, np.float32)

    @classmethod
    def of(cls, tokenizer_bc: Broadcast) -> "Encoder":
        """Get or create this worker's encoder. It is stored in the worker's broadcast value for reuse across tasks."""
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = cls(**tokenizer_bc.value)
        return tokenizer_bc.value["encoder"]

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the offset of each text's first pre-token.

        If the tokenizer is not known to respect word boundaries, each text is treated as a single pre-token.
        """
        text = TextBytes.of(texts)
        is_boundary = np.zeros(len(text.data) + 1, bool)
        if self._may_cut:
            is_boundary[1:-1] = _find_word_boundaries(text.data)
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return binary_array(text.data, boundaries), np.searchsorted(
            boundaries, text.offsets
        )

    def ids(self, pre_tokens: pa.Array) -> TextBytes:
        """Return the token IDs of each pre-token as packed `ID_TYPE` bytes."""
        distinct = pre_tokens.dictionary_encode()
        keys = string_keys(distinct.dictionary)
        cache_idx = self._cached.find(keys)
        n_cached = len(self._ids)
        self._uses[cache_idx[cache_idx >= 0]] += 1

        # Pre-tokens too long for a cache key are placed last and are not cached.
        is_cacheable = pc.binary_length(distinct.dictionary).to_numpy() <= KEY_BYTES
        cacheable_misses = np.flatnonzero((cache_idx < 0) & is_cacheable)
        misses = np.concatenate([cacheable_misses, np.flatnonzero(~is_cacheable)])
        cache_idx[misses] = n_cached + np.arange(len(misses))
        ids = pa.concat_arrays(
            [self._ids, *self._from_library(distinct.dictionary.take(misses))]
        )
        # Each copy of the cache is slightly larger than the last, so it cannot reuse the freed allocation.
        release_memory()
        self._remember(
            keys[:, cacheable_misses], ids[: n_cached + len(cacheable_misses)]
        )
        return TextBytes.of(ids.take(cache_idx).take(distinct.indices))

    def _from_library(self, pre_tokens: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(pre_tokens), _ENCODE_BATCH_SIZE):
            texts = pre_tokens[start : start + _ENCODE_BATCH_SIZE].to_numpy(
                zero_copy_only=False
            )
            encoded = self._encode([text.decode(errors="replace") for text in texts])
            offsets = lengths_to_offsets(list(map(len, encoded))) * ID_TYPE.itemsize
            yield binary_array(
                np.fromiter(chain.from_iterable(encoded), ID_TYPE), offsets
            )

    def _remember(self, new_keys: np.ndarray, all_ids: pa.Array) -> None:
        self._cached, self._ids = self._cached.extended(new_keys), all_ids
        self._uses = np.append(self._uses, np.ones(new_keys.shape[1], np.float32))
        if len(all_ids) > _CACHE_ENTRIES:
            most_used = np.argsort(-self._uses)[: _CACHE_ENTRIES * 3 // 4]
            self._cached, self._ids = HashTable.of(
                self._cached.keys[:, most_used]
            ), all_ids.take(most_used)
            self._uses = self._uses[most_used] * 0.75


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over adjacent byte pairs, true where whitespace starts or a comma or period follows a letter."""
    left, right = data[:-1], data[1:]
    is_visible = left > 0x20
    # Non-ASCII whitespace in UTF-8 is two bytes starting with C2, or three bytes starting with E1, E2 or E3.
    is_visible[1:] &= left[:-1] != 0xC2
    is_visible[2:] &= (left[:-2] < 0xE1) | (left[:-2] > 0xE3)
    is_letter = ((left | 0x20) >= ord("a")) & ((left | 0x20) <= ord("z"))
    return (is_visible & is_whitespace(right)) | (
        is_letter & ((right == ord(",")) | (right == ord(".")))
    )


def _respects_word_boundaries(config: dict) -> bool:
    """Return whether every tokenizer step is known not to cross the boundaries from `_find_word_boundaries`."""

    def get_steps(section: str, field: str) -> list[dict]:
        return (
            config[section].get(field, [config[section]]) if config.get(section) else []
        )

    def splits_words(step: dict) -> bool:
        word_split = {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        }
        return step == word_split or (
            is_unprefixed_byte_level(step) and step.get("use_regex", True)
        )

    def is_unprefixed_byte_level(step: dict) -> bool:
        return step["type"] == "ByteLevel" and not step["add_prefix_space"]

    def is_boundary_safe(token: dict) -> bool:
        has_boundary = _find_word_boundaries(
            np.frombuffer(b"a" + token["content"].encode(), np.uint8)
        ).any()
        return not (
            has_boundary or token["lstrip"] or token["rstrip"] or token["single_word"]
        )

    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    safe_normalizers = [{"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace]
    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [
        {"type": None}
    ]
    return (
        all(step in safe_normalizers for step in get_steps("normalizer", "normalizers"))
        and splits_words(first_step)
        and all(map(is_unprefixed_byte_level, remaining_steps))
        and all(map(is_boundary_safe, config["added_tokens"]))
    )


def _is_byte_level_only(config: dict) -> bool:
    """Return whether byte-level mapping is the only preprocessing the tokenizer applies to a word."""
    return (
        _respects_word_boundaries(config)
        and not config.get("normalizer")
        and config["pre_tokenizer"]["type"] == "ByteLevel"
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )


def _load_huggingface_encoder(content: bytes) -> Callable[[list[str]], list[list[int]]]:
    from tokenizers import Tokenizer

    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_with_fast_path(texts: list[str]) -> list[list[int]]:
        """Byte-map plain words and pass them straight to the model. Skipping the other steps halves their cost."""
        matches = list(map(match_word, texts))
        fallback_ids = iter(
            encode([text for text, match in zip(texts, matches) if not match])
        )
        return [
            (
                [token.id for token in tokenize(match[0].translate(byte_map))]
                if match
                else next(fallback_ids)
            )
            for match in matches
        ]

    if not _is_byte_level_only(json.loads(content)):
        return encode
    match_word = re.compile(f" ?[{_LETTERS}]+").fullmatch
    tokenize = tokenizer.model.tokenize
    byte_map = {
        ord(char): tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
        for char in " " + _LETTERS
    }
    return encode_with_fast_path


def _load_sentencepiece_encoder(
    content: bytes,
) -> Callable[[list[str]], list[list[int]]]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda texts: processor.encode(texts, num_threads=1)
