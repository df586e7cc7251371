"""Compute shingle sets and b-bit MinHash signatures for a batch of texts."""

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from formguide.llm.words import split_words, word_hashes
from formguide.llm.workers import split_by_weight, expand_runs, lengths_to_offsets

# A chunk packs five 12-bit MinHash values (symbols) into one 64-bit integer.
_SYMBOL_BITS = 12
_CHUNK_SYMBOLS = 5
_SHIFTS = [_SYMBOL_BITS * i for i in range(_CHUNK_SYMBOLS)]
_SYMBOL_MASKS = [(1 << _SYMBOL_BITS) - 1 << shift for shift in _SHIFTS]
_TOP_BITS = sum(1 << _SYMBOL_BITS - 1 + shift for shift in _SHIFTS)
_LOW_BITS = sum(_SYMBOL_MASKS) - _TOP_BITS

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_SHINGLES = 60_000
_PARITY_ADDRESS_BITS = 11
_MAX_FALSE_NEGATIVE_RATE = 0.001


@dataclass(frozen=True)
class MinHash:
    """The Jaccard similarity threshold and signature parameters for near-duplicate detection.

    Two signatures that differ in at most ``max_distance`` symbols must have a chunk with at most
    ``chunk_errors`` differences. The default limit is 51 of 130 symbols, giving a false negative rate of
    1 in 10,000 at exactly 75 percent similarity and 1 in 10 million at 80 percent.
    """

    shingle_words: int = 5
    min_percent: int = 75
    chunks: int = 26
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        n_symbols = self.chunks * _CHUNK_SYMBOLS
        p_match = self.min_percent / 100
        upper_tail = range(self.max_distance + 1, n_symbols + 1)
        miss_rate = sum(
            math.comb(n_symbols, k) * (1 - p_match) ** k * p_match ** (n_symbols - k)
            for k in upper_tail
        )
        if miss_rate > _MAX_FALSE_NEGATIVE_RATE:
            raise ValueError(
                f"These signatures would miss {miss_rate:.1%} of the least similar pairs; allow more errors."
            )

    @property
    def max_distance(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    @property
    def masks(self) -> list[int]:
        """One bitmask per combination of allowed mismatch positions in a chunk, selecting the remaining symbols."""
        return [
            sum(symbol_masks)
            for symbol_masks in combinations(
                _SYMBOL_MASKS, _CHUNK_SYMBOLS - self.chunk_errors
            )
        ]

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes in one flat array, and the offsets of the sets."""
        words = split_words(pc.ascii_lower(texts))
        padding = self.shingle_words - 1
        lengths = np.diff(words.offsets)
        padded = np.insert(
            word_hashes(words.vocabulary)[words.codes],
            np.repeat(words.offsets[1:], padding),
            0,
        )
        rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
        for shift in range(self.shingle_words):
            rolling_hashes += padded[shift : shift + len(rolling_hashes)]
            rolling_hashes *= _HASH_MULTIPLIER
        sizes = np.maximum(lengths - padding, lengths > 0)
        text_idx, pos = expand_runs(sizes)
        shingles = rolling_hashes[lengths_to_offsets(lengths + padding)[text_idx] + pos]
        for start, end in pairwise(lengths_to_offsets(sizes).tolist()):
            shingles[start:end].sort()
        is_new = (pos == 0) | (shingles != np.roll(shingles, 1))
        return shingles[is_new], lengths_to_offsets(
            np.bincount(text_idx[is_new], minlength=len(texts))
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of signature chunks per shingle set, with all zeros for an empty set."""
        factors = (
            np.random.RandomState(0).randint(
                1 << 32, size=self.chunks * _CHUNK_SYMBOLS, dtype=np.uint32
            )
            | 1
        )
        hashes = ((shingles ^ shingles >> 29) * _HASH_MULTIPLIER >> 32).astype(
            np.uint32
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        bounds = np.append(offsets[non_empty], offsets[-1])
        minima = np.zeros((len(factors), len(non_empty)), np.uint32)
        for first, last in split_by_weight(np.diff(bounds), _CACHED_SHINGLES):
            block = hashes[bounds[first] : bounds[last]]
            starts = bounds[first:last] - bounds[first]
            permuted = np.empty_like(block)
            for factor, row in zip(factors, minima):
                np.minimum.reduceat(
                    np.multiply(block, factor, out=permuted),
                    starts,
                    out=row[first:last],
                )
        symbols = (minima.T * _HASH_MULTIPLIER >> 64 - _SYMBOL_BITS).astype(np.int64)
        signatures = np.zeros((len(offsets) - 1, self.chunks), np.int64)
        signatures[non_empty] = (
            symbols.reshape(-1, self.chunks, _CHUNK_SYMBOLS) << _SHIFTS
        ).sum(axis=2)
        return signatures

    def may_be_similar(self, sizes: np.ndarray, parities: np.ndarray) -> np.ndarray:
        """Prefilter pairs by set size and ``parity_bitmaps``; return False only if similarity is provably too low."""
        bit_distance = np.bitwise_count(
            (parities[0] ^ parities[1]).view(np.uint64)
        ).sum(axis=1)
        min_difference = np.maximum(bit_distance, np.abs(sizes[0] - sizes[1]))
        return min_difference * (100 + self.min_percent) <= sizes.sum(axis=0) * (
            100 - self.min_percent
        )

    def are_similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        n_shared = np.count_nonzero(
            left.take(left.searchsorted(right), mode="clip") == right
        )
        return 100 * n_shared >= self.min_percent * (len(left) + len(right) - n_shared)


def parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set by toggling a bit for each shingle, following Sandes, Teodoro and Melo (2020).

    Shared shingles cancel out, so the bitmaps' Hamming distance is at most the size of the sets' symmetric difference.
    """
    text_idx = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    bit_idx = (text_idx << _PARITY_ADDRESS_BITS) + (
        shingles >> 64 - _PARITY_ADDRESS_BITS
    ).astype(np.int64)
    bitmaps = np.zeros((len(offsets) - 1, 2**_PARITY_ADDRESS_BITS // 64), np.int64)
    np.bitwise_xor.at(bitmaps.reshape(-1), bit_idx >> 6, 1 << (bit_idx & 63))
    return bitmaps


def symbol_distances(differences: np.ndarray) -> np.ndarray:
    """Return the Hamming distance in symbols for each row, given the XOR of two signatures."""
    return np.bitwise_count(
        ((differences & _LOW_BITS) + _LOW_BITS | differences) & _TOP_BITS
    ).sum(axis=1)
