"""Split text columns into words and tokenize each distinct word only once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from editscreen.llm.tasks import to_binary_column, get_bytes_and_offsets

# Token ids are stored as binary values of this dtype, the layout that training data loaders memory-map.
TOKEN_ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())

_EMPTY_ID_LISTS = pa.array([], ID_LIST_TYPE)

# Lookup table of the UTF-8 leading bytes that can never start a whitespace character.
IS_VISIBLE_BYTE = np.arange(256) > 0x20
IS_VISIBLE_BYTE[[0xC2, 0xE1, 0xE2, 0xE3]] = False


def text_or_empty(name: str = "text") -> Column:
    """Return a string column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit("")).alias(name)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split texts before each space or line feed that precedes a visible character. Lossless and zero-copy."""
    data, offsets = get_bytes_and_offsets(texts)
    separators = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
    is_start = np.zeros(len(data) + 1, bool)
    is_start[separators] = IS_VISIBLE_BYTE[data[separators + 1]]
    # Don't split at a text's last byte, since the following byte belongs to the next text.
    is_start[offsets - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), to_binary_column(data, starts)
    )


def encode_parts(
    parts: pa.ListArray, encode_distinct: Callable[[pa.Array], pa.ListArray]
) -> pa.ListArray:
    """Return the concatenated token ids of each row's parts. ``encode_distinct`` receives each distinct part once."""
    dict_array = parts.values.dictionary_encode()
    ids = encode_distinct(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(parts.offsets), ids.values)


class CachedWordTokenizer:
    """Tokenizes texts word by word, keeping the token ids of up to ``capacity`` words in a FIFO cache.

    The result is exact for any tokenizer that starts a new token at the whitespace before a word.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], pa.ListArray],
        capacity: int = 1_000_000,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._known = pa.table(
            {"word": pa.array([], pa.large_binary()), "ids": _EMPTY_ID_LISTS}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return encode_parts(split_words(texts), self._recall_or_encode)

    def _recall_or_encode(
        self, words: pa.Array, batch_size: int = 16_384
    ) -> pa.ListArray:
        input_indices = pc.index_in(self._known["word"], words)
        cache_hits = input_indices.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(words)), cache_hits)
        new_words = words.take(cache_misses)
        new_strings = new_words.cast(pa.large_string())
        new_ids = [
            self._encode_words(new_strings[i : i + batch_size].to_pylist())
            for i in range(0, len(new_words), batch_size)
        ]
        ids = pa.concat_arrays(
            [
                *self._known["ids"].filter(input_indices.is_valid()).chunks,
                *new_ids,
                _EMPTY_ID_LISTS,
            ]
        )

        # Concatenating and slicing tables is zero-copy, so the cache is never duplicated in memory.
        cache = pa.concat_tables(
            [
                self._known,
                pa.table(
                    {"word": new_words, "ids": pa.chunked_array(new_ids, ID_LIST_TYPE)}
                ),
            ]
        )
        self._known = cache.slice(max(0, len(cache) - self._capacity))
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))
