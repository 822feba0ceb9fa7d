"""Fuzzy keys from the perfect (23, 12, 7) Golay code: fingerprints at a small Hamming distance always share a key.

Every 23-bit word lies within three bits of exactly one of the 4,096 codewords. The *indices* of a word are the
codewords that it and its 23 one-bit variants decode to: six for a word three bits from its codeword, otherwise one.
Two words that differ in at most two bits share a variant, and therefore an index.

A 64-bit fingerprint is split into three zero-padded segments. By the pigeonhole principle, two fingerprints with

* distance at most 2 have an equal segment and share an index in the next one (33-bit keys, at most 18);
* distance at most 5 share an index in each of two segments (24-bit keys, at most 108);
* distance at most 8 share an index in one segment (12-bit keys, at most 18).
"""

from __future__ import annotations

from functools import cache
from itertools import combinations

import numpy as np

MAX_DISTANCE = 8

# x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword's index is its upper 12 bits.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the remainder of each 23-bit word modulo the generator polynomial, which is zero for codewords."""
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << (bit - _CHECK_BITS)
        )
    return words


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the XOR masks that turn a word's upper 12 bits into its indices, padded with -1."""
    error_patterns = [
        sum(1 << bit for bit in bits)
        for weight in range(5)
        for bits in combinations(range(_WORD_BITS), weight)
    ]
    table = np.full((2**_CHECK_BITS, 6), -1)
    next_slot = np.zeros(2**_CHECK_BITS, int)
    for pattern, syndrome in zip(
        error_patterns, compute_syndromes(np.array(error_patterns))
    ):
        table[syndrome, next_slot[syndrome]] = pattern >> _CHECK_BITS
        next_slot[syndrome] += 1
    return table


def nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the indices of each 23-bit word in six columns, nearest codeword first. Unused columns are negative."""
    return (words >> _CHECK_BITS)[:, None] ^ _build_correction_table()[
        compute_syndromes(words)
    ]


def fuzzy_keys(
    fingerprints: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and keys for 64-bit ``fingerprints``. Rows within ``max_distance`` bits always share a key."""
    segments = [fingerprints >> offset & (2**width - 1) for offset, width in _SEGMENTS]
    indices = [nearby_indices(segment) for segment in segments]
    row_indices, keys = [], []
    for segment_idx, segment in enumerate(segments):
        if max_distance <= 2:
            prefix = segment[:, None]
        else:
            prefix = (
                indices[segment_idx]
                if max_distance <= 5
                else np.zeros_like(segment)[:, None]
            )
        combined = (
            prefix[:, :, None] << _INDEX_BITS
            | indices[(segment_idx + 1) % len(segments)][:, None, :]
        )
        row_indices.append(np.nonzero(combined >= 0)[0])
        keys.append(combined[combined >= 0] * len(segments) + segment_idx)
    return np.concatenate(row_indices), np.concatenate(keys)
