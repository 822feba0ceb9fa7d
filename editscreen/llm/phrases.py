"""Per-shard helpers for duplicate passage detection: anchor hashing, word spans and Aho-Corasick matching."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from editscreen.llm.tasks import to_binary_column, concat_ranges, get_bytes_and_offsets

_SPACE = ord(" ")
_WHITESPACE_TO_SPACE = np.frombuffer(bytes.maketrans(b"\t\n\v\f\r", b"     "), np.uint8)
# The automaton requires str input, and this encoding maps each byte to one character.
_BYTE_ENCODING = "latin-1"


def normalize_whitespace(texts: pa.Array) -> pa.Array:
    """Rewrite each text as its words, each preceded by exactly one space. Only ASCII whitespace separates words."""
    data, offsets = get_bytes_and_offsets(pc.binary_replace_slice(texts, 0, 0, " "))
    data = _WHITESPACE_TO_SPACE[data]
    is_space = np.append(data == _SPACE, True)
    is_extra = is_space[:-1] & is_space[1:]
    return to_binary_column(
        data[~is_extra], offsets - np.searchsorted(np.flatnonzero(is_extra), offsets)
    ).cast(pa.binary())


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values ^ values >> 32) * 0x9E3779B97F4A7C15
    return values ^ values >> 29


class AnchorSpans(NamedTuple):
    """Spans of consecutive windows that share an anchor: its hash, the word range ``[first, end)`` and the text row."""

    anchor: np.ndarray
    first: np.ndarray
    end: np.ndarray
    row: np.ndarray


class WordIndex:
    """Indexes words consecutively across ``normalize_whitespace`` output. Text i starts at word ``bounds[i]``."""

    def __init__(self, texts: pa.Array) -> None:
        self._data, text_offsets = get_bytes_and_offsets(texts)
        self._starts = np.append(np.flatnonzero(self._data == _SPACE), len(self._data))
        self.bounds = np.searchsorted(self._starts, text_offsets)

    def between(self, first: np.ndarray, end: np.ndarray) -> Iterator[bytes]:
        """Yield the bytes of each word range ``[first, end)``."""
        data = self._data.tobytes()
        return (
            data[start:stop]
            for start, stop in zip(
                self._starts[first].tolist(), self._starts[end].tolist()
            )
        )

    def stretches(self, window: int) -> AnchorSpans:
        """Group sliding windows of ``window`` words into spans sharing an anchor (winnowing; Schleimer et al., 2003).

        A window's anchor is its word n-gram with the smallest hash, where n is a third of the window, rounded up.
        Identical windows have the same anchor at the same offset, so they fall in two different spans with the same
        anchor hash.
        """
        counts = np.maximum(np.diff(self.bounds) - window + 1, 0)
        ngram_size = -(-window // 3)
        windows = concat_ranges(self.bounds[:-1], counts)
        hash_sums = np.cumsum(np.append(np.uint64(0), self._hashes()))
        min_hash = _mix_hash(hash_sums[ngram_size:] - hash_sums[:-ngram_size])
        anchor_pos = np.arange(len(min_hash), dtype=np.int32)
        num_covered = 1
        while step := min(num_covered, window - ngram_size + 1 - num_covered):
            anchor_pos = np.where(
                min_hash[step:] < min_hash[:-step],
                anchor_pos[step:],
                anchor_pos[:-step],
            )
            min_hash = np.minimum(min_hash[step:], min_hash[:-step])
            num_covered = num_covered + step
        span_bounds = np.flatnonzero(
            np.diff(anchor_pos[windows], prepend=-1, append=-1)
        )
        first = windows[span_bounds[:-1]]
        last = windows[span_bounds[1:] - 1]
        return AnchorSpans(
            min_hash[first].view(np.int64), first, last + window, self._rows_of(first)
        )

    def covered_by(self, phrases: Iterable[bytes], automaton_bytes: int) -> np.ndarray:
        """Return a mask of the words covered by any whitespace-normalized phrase. Each automaton scans all texts."""
        haystack = self._data.tobytes().decode(_BYTE_ENCODING) + " "
        coverage_deltas = np.zeros(len(self._starts), np.int64)
        for automaton in _build_automata(phrases, automaton_bytes):
            matches = np.fromiter(
                chain.from_iterable(automaton.iter(haystack)), np.int64
            )
            end = np.searchsorted(self._starts, matches[::2])
            first = end - matches[1::2]
            in_same_text = self._rows_of(first) == self._rows_of(end - 1)
            np.add.at(coverage_deltas, first[in_same_text], 1)
            np.add.at(coverage_deltas, end[in_same_text], -1)
        return np.cumsum(coverage_deltas[:-1]) > 0

    def without(self, drop_mask: np.ndarray) -> pa.Array:
        """Remove the masked words from each text and join the rest with single spaces."""
        lengths = np.diff(self._starts)
        offsets = np.append(0, np.cumsum(lengths * ~drop_mask))[self.bounds]
        return pc.ascii_ltrim(
            to_binary_column(self._data[np.repeat(~drop_mask, lengths)], offsets).cast(
                pa.string()
            ),
            " ",
        )

    def spans(self, mask: np.ndarray) -> pa.Array:
        """Return each text's contiguous spans of masked words as ``first_word`` (index in the text) and ``n_words``."""
        continues_span = np.append(mask, False) & np.append(False, mask)
        continues_span[self.bounds] = False
        first = np.flatnonzero(mask & ~continues_span[:-1])
        last = np.flatnonzero(mask & ~continues_span[1:])
        columns = [first - self.bounds[self._rows_of(first)], last + 1 - first]
        spans = pa.StructArray.from_arrays(columns, ["first_word", "n_words"])
        return pa.ListArray.from_arrays(np.searchsorted(first, self.bounds), spans)

    def _rows_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def _hashes(self) -> np.ndarray:
        """Hash each word's length and its first and last eight bytes. Collisions only affect performance."""
        padded = np.append(self._data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self._data) + 1, "<u8", padded, strides=(1,))
        first = self._starts[:-1] + 1
        lengths = np.diff(self._starts) - 1
        excess_bits = (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
        head = uint64_view[first] << excess_bits
        tail = uint64_view[first + np.maximum(lengths - 8, 0)] << excess_bits
        return _mix_hash(head + _mix_hash(tail + lengths.astype(np.uint64)))


def _build_automata(
    phrases: Iterable[bytes], automaton_bytes: int
) -> Iterator[ahocorasick.Automaton]:
    """Yield size-bounded Aho-Corasick automata that report a matched phrase's word count at its trailing space."""
    pending = sorted(set(phrases))
    while pending:
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        size = 0
        while pending and size < automaton_bytes:
            phrase = pending.pop()
            automaton.add_word(phrase.decode(_BYTE_ENCODING) + " ", phrase.count(b" "))
            size += len(phrase)
        automaton.make_automaton()
        yield automaton
