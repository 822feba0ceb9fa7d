"""Feature extraction for the two co-training views of a document: its full text and its metadata columns.

Each view is a short feature vector with values in [0, 1]. The two views share no inputs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, floor, lit, pmod, xxhash64
from pyspark.sql.types import NumericType

from editscreen.llm.tasks import get_bytes_and_offsets
from editscreen.llm.texts import split_words

VIEWS = ("content", "metadata")
FEATURE_DTYPE = np.dtype("<f2")

# Character classes, numbered from 1. Class 0 covers all other bytes, mostly non-ASCII letters.
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\r\n",
    ".",
    ",;:",
    "!?",
)
_CHAR_CLASSES += ("'\"`()[]{}<>", "|/\\-_=+~", "#$%&*@^")
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(_CHAR_CLASSES, 1) if chr(byte) in chars)
        for byte in range(256)
    ],
    np.uint8,
)
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 1

# One random value per byte bigram. A word's hash is the sum of the values of its bigrams.
_PAIR_HASHES = np.random.RandomState(0).randint(2**32, size=2**16, dtype=np.uint32)

_WORD_BUCKETS = 64
_FIELD_BUCKETS = 128
_LAYOUT_STEPS = 24

# Hashed words are the noisiest features. Scale them down so they matter only when supported by many labels.
_WORD_SCALE = 0.35
# Layout features are binary, so unscaled they would dominate the much smaller frequency features.
_LAYOUT_SCALE = 0.14

FEATURE_DIMS = {
    "content": _CHAR_CLASS_COUNT**2 + _WORD_BUCKETS + 3 + 3 * _LAYOUT_STEPS,
    "metadata": _FIELD_BUCKETS,
}


def hash_metadata_fields(documents: DataFrame, fields: Sequence[str]) -> Column:
    """Hash each metadata value to a bucket. Numbers are binned on a log scale, and null is its own category."""

    def hash_field(name: str) -> Column:
        value = documents[name]
        if isinstance(documents.schema[name].dataType, NumericType):
            value = floor(2 * asinh(value))
        return pmod(xxhash64(lit(name), value), _FIELD_BUCKETS)

    return array(*map(hash_field, fields)).cast("array<int>")


def extract_features(texts: pa.Array, fields: pa.Array) -> dict[str, np.ndarray]:
    """Return the feature matrix of each view, with one row per document."""
    words = split_words(texts)
    content = np.column_stack(
        [
            _content_features(texts, words),
            _LAYOUT_SCALE * _layout_features(texts, words),
        ]
    )
    views = {"content": content, "metadata": _metadata_features(fields)}
    return {view: matrix.astype(FEATURE_DTYPE) for view, matrix in views.items()}


def _content_features(texts: pa.Array, words: pa.ListArray) -> np.ndarray:
    """Compute square-root frequencies of character-class bigrams and hashed words, plus word repetition rates."""
    (data, offsets), word_offsets, n_docs = (
        get_bytes_and_offsets(texts),
        get_bytes_and_offsets(words.values)[1],
        len(texts),
    )
    prev_bytes = np.roll(data, 1)
    prev_bytes[offsets[:-1][np.diff(offsets) > 0]] = ord("\n")
    bigrams = (
        _BYTE_TO_CHAR_CLASS[prev_bytes] * _CHAR_CLASS_COUNT + _BYTE_TO_CHAR_CLASS[data]
    )
    bigram_freqs = _relative_frequencies(
        np.repeat(np.arange(n_docs), np.diff(offsets)),
        bigrams,
        n_docs,
        _CHAR_CLASS_COUNT**2,
    )

    prev_bytes[word_offsets[:-1]] = 0
    hashes = np.add.reduceat(
        _PAIR_HASHES[prev_bytes.astype(np.uint16) << 8 | data],
        word_offsets[:-1],
        dtype=np.uint32,
    )
    doc_indices = pc.list_parent_indices(words).to_numpy()
    word_freqs = _relative_frequencies(
        doc_indices, hashes % _WORD_BUCKETS, n_docs, _WORD_BUCKETS
    )

    doc_word_keys = doc_indices << 32 | hashes
    unique_keys, key_counts = np.unique(doc_word_keys, return_counts=True)
    max_repeats = np.zeros(n_docs, np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, key_counts - 1)
    repeats = np.bincount(unique_keys >> 32, key_counts - 1, n_docs)
    consecutive_repeats = np.bincount(
        doc_indices[1:][np.diff(doc_word_keys) == 0], minlength=n_docs
    )
    word_counts = np.maximum(np.bincount(doc_indices, minlength=n_docs), 1)
    repetition_rates = (
        np.column_stack([repeats, max_repeats, consecutive_repeats])
        / word_counts[:, None]
    )
    return np.column_stack(
        [np.sqrt(bigram_freqs), _WORD_SCALE * np.sqrt(word_freqs), repetition_rates]
    )


def _metadata_features(fields: pa.Array) -> np.ndarray:
    """Multi-hot encode the hashed metadata values."""
    indicators = np.zeros((len(fields), _FIELD_BUCKETS))
    indicators[
        pc.list_parent_indices(fields).to_numpy(), pc.list_flatten(fields).to_numpy()
    ] = 1
    return indicators


def _layout_features(texts: pa.Array, words: pa.ListArray) -> np.ndarray:
    """Thermometer-encode the line count, words per line and bytes per word on a log scale."""
    n_bytes = pc.binary_length(texts).to_numpy() + 1
    n_words = np.maximum(pc.list_value_length(words).to_numpy(), 1)
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    levels = (
        2 * np.log2(n_lines),
        2 * np.log2(n_words / n_lines),
        8 * np.log2(n_bytes / n_words / 2),
    )
    return np.column_stack(
        [level[:, None] > np.arange(_LAYOUT_STEPS) for level in levels]
    )


def _relative_frequencies(
    doc_indices: np.ndarray, values: np.ndarray, n_docs: int, n_bins: int
) -> np.ndarray:
    counts = np.bincount(
        doc_indices * n_bins + values, minlength=n_docs * n_bins
    ).reshape(n_docs, n_bins)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
