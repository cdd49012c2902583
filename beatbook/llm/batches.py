"""NumPy views of Arrow text batches, so that tasks can vectorise over words and bytes instead of looping in Python."""

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A batch's working arrays use tens of times as much memory as its text.
BATCH_BYTES = 2**20
# Fixed per-row overhead, which caps a batch's row count even if all its texts are empty.
_ROW_BYTES = 32
# The longest byte span that `TextBytes.keys` encodes without truncation.
KEY_BYTES = 15

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_HASH_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def split_batches(
    batches: Iterable[pa.RecordBatch], *columns: str, max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries, so that `columns` hold at most `max_bytes` per batch, excluding its last row."""
    for batch in batches:
        row_sizes = _ROW_BYTES + sum(
            pc.binary_length(batch[name]).to_numpy().astype(np.int64)
            for name in columns
        )
        boundaries = np.flatnonzero(
            np.diff(lengths_to_offsets(row_sizes)[:-1] // max_bytes, prepend=-1)
        ).tolist()
        for start, end in zip(boundaries, [*boundaries[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
        release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Otherwise Arrow and NumPy each retain their peak until the worker exits."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive spans with these lengths, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the span index of each element, given the lengths of consecutive spans."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _HASH_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array of the bytes between consecutive offsets, without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


@dataclass(frozen=True)
class TextBytes:
    """Texts stored in one contiguous UTF-8 buffer. Text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "TextBytes":
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start and length of every run of bytes selected by `mask`, and the number of runs per text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:])
        return starts, ends + 1 - starts, np.diff(np.searchsorted(starts, self.offsets))

    def numbers(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=1)
        return (
            sliding_view[np.minimum(starts, len(self.data))]
            & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]
        )

    def keys(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return `HashTable` keys as two rows of uint64. Keys are collision-free for spans of up to `KEY_BYTES`."""
        high_bytes = self.numbers(starts + 8, np.minimum(lengths, KEY_BYTES) - 8)
        return np.stack(
            [
                self.numbers(starts, lengths),
                high_bytes | np.minimum(lengths, 255).astype(np.uint64) << 56,
            ]
        )

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash over all the bytes of each non-empty span."""
        hashes = mix64(
            self.numbers(starts, lengths) + lengths.astype(np.uint64) * HASH_INCREMENT
        )
        long_spans = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_spans] - 1) // 8
        span_ids = np.repeat(long_spans, tail_block_counts)
        block_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = self.numbers(
            starts[span_ids] + block_offsets, lengths[span_ids] - block_offsets
        )
        np.add.at(
            hashes,
            span_ids,
            mix64(tail_blocks + mix64(block_offsets.astype(np.uint64))),
        )
        return hashes
