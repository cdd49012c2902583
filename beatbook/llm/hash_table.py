"""A compact hash table backed by two NumPy arrays, for cheap broadcasts and vectorized lookups."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from beatbook.llm.batches import HASH_INCREMENT, TextBytes


class HashTable(NamedTuple):
    """An open-addressing hash table with linear probing.

    Keys must be distinct. Each is a column of 64-bit integers and is compared in full, never by hash alone.
    Broadcast the table as a plain `tuple` so that executors can deserialize it without importing this module.
    """

    keys: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "HashTable":
        """Build a table from `keys`. Earlier keys take priority on collisions, so pass the most frequent first."""
        return cls(
            keys[:, :0], np.full(2 << keys.shape[1].bit_length(), -1, np.int32)
        ).extended(keys)

    def extended(self, keys: np.ndarray) -> "HashTable":
        """Return a table with the new `keys` appended. This may mutate `slots`, so do not reuse the original table."""
        table = HashTable(np.hstack([self.keys, keys]), self.slots)
        if 2 * table.keys.shape[1] > len(table.slots):
            return HashTable.of(table.keys)
        pending = np.arange(self.keys.shape[1], table.keys.shape[1])[::-1]
        slot_idx = table._home(keys)[::-1]
        while len(pending):
            is_empty = table.slots[slot_idx] < 0
            table.slots[slot_idx[is_empty]] = pending[is_empty]
            collided = table.slots[slot_idx] != pending
            pending = pending[collided]
            slot_idx = (slot_idx[collided] + 1) % len(table.slots)
        return table

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Return the insertion index of each key, or -1 if it is not in the table."""
        slot_idx = self._home(keys)
        key_idx = self.slots[slot_idx]
        pending = (
            np.flatnonzero(self._is_other(key_idx, keys)) if self.keys.size else ()
        )
        while len(pending):
            slot_idx[pending] = (slot_idx[pending] + 1) % len(self.slots)
            key_idx[pending] = self.slots[slot_idx[pending]]
            pending = pending[self._is_other(key_idx[pending], keys[:, pending])]
        return key_idx

    def _home(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[0] * HASH_INCREMENT
        for part in keys[1:]:
            hashes = (hashes ^ (hashes >> 32) ^ part) * HASH_INCREMENT
        return (hashes >> (65 - len(self.slots).bit_length())).view(np.int64)

    def _is_other(self, key_idx: np.ndarray, keys: np.ndarray) -> np.ndarray:
        return (key_idx >= 0) & np.any(
            [stored[key_idx] != query for stored, query in zip(self.keys, keys)], axis=0
        )


def string_keys(strings: pa.Array) -> np.ndarray:
    """Encode strings as keys. Only strings of up to `KEY_BYTES` may be inserted; lookups of longer ones always miss."""
    text = TextBytes.of(strings)
    return text.keys(text.offsets[:-1], np.diff(text.offsets))
