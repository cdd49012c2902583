"""Weighted word-shingle sets, with exact Jaccard similarity and DartMinHash signatures.

DartMinHash is from T. Christiani, "DartMinHash: Fast Sketching for Weighted Sets" (2020).
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from beatbook.llm.batches import (
    HASH_INCREMENT,
    TextBytes,
    is_whitespace,
    lengths_to_offsets,
    owners,
    concat_ranges,
    mix64,
)

_SHINGLE_BITS = 48
# A dart is one hash: its coordinate and height each use this many bits, and the rest set its inter-arrival time.
_FIELD_BITS = 14
_FIELD_SIZE = 2**_FIELD_BITS


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of a small batch of texts, sorted by text index and hash, with their weights.

    Texts are lowercased and split on ASCII whitespace. A text shorter than one shingle, even an empty one, yields a
    single shingle. A shingle occurring n times has weight `1 + floor(log2(n))`, so repeated lines cannot dominate.
    """

    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_size: int) -> "ShingleSets":
        text = TextBytes.of(pc.utf8_lower(texts))
        starts, lengths, n_words = text.runs(~is_whitespace(text.data))
        offsets = lengths_to_offsets(np.maximum(n_words, shingle_size))
        padded_hashes = np.zeros(offsets[-1] + shingle_size, np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], n_words)] = text.hashes(
            starts, lengths
        )
        rolling_hashes = np.zeros(offsets[-1], np.uint64)
        for i in range(shingle_size):
            rolling_hashes = (
                rolling_hashes * HASH_INCREMENT
                + padded_hashes[i : i + len(rolling_hashes)]
            )

        n_shingles = np.diff(offsets) - shingle_size + 1
        hashes = mix64(
            rolling_hashes[concat_ranges(offsets[:-1], n_shingles)] + HASH_INCREMENT
        ) >> (64 - _SHINGLE_BITS)
        keys, counts = np.unique(
            owners(n_shingles).astype(np.uint64) << _SHINGLE_BITS | hashes,
            return_counts=True,
        )
        return cls(keys, np.frexp(counts)[1].astype(np.int64))

    @property
    def owners(self) -> np.ndarray:
        return (self.keys >> _SHINGLE_BITS).view(np.int64)

    @property
    def shingles(self) -> np.ndarray:
        return self.keys & (2**_SHINGLE_BITS - 1)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-shingle values for each text."""
        return np.add.reduceat(values, np.flatnonzero(np.diff(self.owners, prepend=-1)))

    def digests(self) -> np.ndarray:
        """Return two 64-bit hashes per text, with shape `(2, n_texts)`. Equal weighted sets have equal hashes."""
        hashes = mix64(self.weights.astype(np.uint64) << _SHINGLE_BITS | self.shingles)
        return np.stack([self.totals(hashes), self.totals(mix64(hashes))]).view(
            np.int64
        )

    def bitmaps(self, n_longs: int) -> np.ndarray:
        """Return one parity bitmap per text, in which each shingle flips one bit.

        The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference.
        """
        n_bits = 64 * n_longs
        flips = np.bincount(
            self.owners * n_bits + (self.shingles % n_bits).view(np.int64)
        )
        return (
            np.packbits(np.pad(flips, (0, -len(flips) % n_bits)) % 2)
            .view(np.int64)
            .reshape(-1, n_longs)
        )

    def similarities(self, other: "ShingleSets") -> np.ndarray:
        """Return the weighted Jaccard similarity between each text and the text at the same index in `other`."""
        idx = np.searchsorted(other.keys, self.keys).clip(max=len(other.keys) - 1)
        intersection = self.totals(
            np.minimum(self.weights, other.weights[idx])
            * (other.keys[idx] == self.keys)
        )
        return intersection / (
            self.totals(self.weights) + other.totals(other.weights) - intersection
        )

    def signatures(self, n_hashes: int) -> np.ndarray:
        """Return one DartMinHash signature of `n_hashes` coordinates per text.

        Two signatures match at each coordinate independently, with probability equal to the texts' similarity.

        Each shingle's weight axis is split into regions of height 1, 2, 4 and so on. Hashed darts, shared by all texts,
        arrive at a rate proportional to region height. A dart *hits* if it is below the shingle's weight, and each
        coordinate keeps its earliest hit. Darts are only generated up to a time limit by which all coordinates are
        likely to be hit, so the cost per text is its shingle count plus about `k log k` darts for k coordinates,
        rather than their product.
        """
        n_levels = np.frexp(self.weights)[1]
        shingle_idx = owners(n_levels)
        level = concat_ranges(0, n_levels)
        heights = np.ldexp(1.0, level)
        seeds = mix64(
            level.astype(np.uint64) << _SHINGLE_BITS | self.shingles[shingle_idx]
        )
        text_idx = self.owners[shingle_idx]
        fill_ratios = (self.weights[shingle_idx] + 1 - heights) / heights

        time_limits = n_hashes * (math.log(n_hashes) + 2) / self.totals(self.weights)
        min_times = np.full((len(time_limits), n_hashes), np.inf)
        signatures = np.zeros(min_times.shape, np.uint64)
        while len(regions := np.flatnonzero(np.isinf(min_times).any(axis=1)[text_idx])):
            for region, darts, times in _generate_darts(
                regions, seeds, heights, time_limits[text_idx]
            ):
                is_hit = (darts >> _FIELD_BITS) % _FIELD_SIZE < fill_ratios[
                    region
                ] * _FIELD_SIZE
                region = region[is_hit]
                darts = darts[is_hit]
                times = times[is_hit]
                flat_idx = text_idx[region] * n_hashes + (
                    darts % _FIELD_SIZE * n_hashes // _FIELD_SIZE
                ).view(np.int64)
                np.minimum.at(min_times.ravel(), flat_idx, times)
                is_earliest = min_times.ravel()[flat_idx] == times
                signatures.ravel()[flat_idx[is_earliest]] = darts[is_earliest]
            time_limits *= 2
        return signatures


def _generate_darts(
    regions: np.ndarray, seeds: np.ndarray, rates: np.ndarray, time_limits: np.ndarray
):
    """Yield (region, dart, time) arrays for the darts within each region's time limit, in batches of doubling size."""
    elapsed, batch_size = np.zeros(len(regions)), 1
    while len(regions):
        darts = mix64(
            seeds[regions]
            + np.arange(batch_size, 2 * batch_size, dtype=np.uint64)[:, None]
            * HASH_INCREMENT
        )
        delays = -np.log(
            ((darts >> 2 * _FIELD_BITS).view(np.int64) + 0.5)
            / 2 ** (64 - 2 * _FIELD_BITS)
        )
        times = elapsed + np.cumsum(delays, axis=0) / rates[regions]
        within_limit = times <= time_limits[regions]
        yield np.broadcast_to(regions, darts.shape)[within_limit], darts[
            within_limit
        ], times[within_limit]
        regions = regions[within_limit[-1]]
        elapsed = times[-1][within_limit[-1]]
        batch_size = 2 * batch_size
