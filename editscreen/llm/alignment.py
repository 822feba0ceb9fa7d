"""Align the output of two tokenizers on the same texts, for cross-tokenizer distillation.

A *group* ends wherever a token of A and a token of B end at the same byte offset, and those two tokens form a *link*.
Alignment is a map-only operation (no shuffle) that tokenizes each distinct word only once.

The bytes of one linked token are always a suffix of the other's. The vocabularies alone therefore determine which id
pairs can be linked (about one pair per vocabulary byte), which bounds the size of the link count table for any corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from editscreen.llm.tasks import (
    Batches,
    to_binary_column,
    make_arrow_udf,
    column_ddl,
    map_batches,
    get_bytes_and_offsets,
    split_batches,
)
from editscreen.llm.texts import text_or_empty
from editscreen.llm.token_spans import SpanTokenizer, TokenSpans, word_start_mask
from editscreen.sources.scratch import materialize

_SLICE_BYTES = 2 * 2**20
_NEW_WORD_BATCH_SIZE = 32_768
_INT_DTYPE = np.dtype("<i4")
_AFTER_A, _AFTER_B = "|", ";"
_SEPARATORS = (",", _AFTER_A, _AFTER_B)
_SPAN_COLUMNS = ("a_ids", "a_ends", "b_ids", "b_ends")


class TokenizerPair:
    """Two tokenizers and ``linkable``, the id pairs that can be linked. A link's id is its row index in that array."""

    def __init__(self, a: SpanTokenizer, b: SpanTokenizer) -> None:
        self.a, self.b = a, b
        a_bytes = a.token_bytes.to_pylist()
        b_bytes = b.token_bytes.to_pylist()
        pairs = {
            *_find_suffix_pairs(a_bytes, b_bytes),
            *((i, j) for j, i in _find_suffix_pairs(b_bytes, a_bytes)),
        }
        self.linkable = np.array(sorted(pairs), np.int32)


def _find_suffix_pairs(
    tokens: Sequence[bytes], suffixes: Sequence[bytes]
) -> Iterator[tuple[int, int]]:
    ids_by_suffix = defaultdict(list)
    for token_id, suffix in enumerate(suffixes):
        ids_by_suffix[suffix].append(token_id)
    for token_id, token in enumerate(tokens):
        yield from (
            (token_id, suffix_id)
            for start in range(len(token))
            for suffix_id in ids_by_suffix.get(token[start:], ())
        )


def align_documents(
    documents: DataFrame,
    pair: TokenizerPair,
    with_spans: bool = True,
    max_cached_words: int = 500_000,
) -> DataFrame:
    """Prefix each ``text`` with a space, tokenize it in full with both tokenizers, and align the tokens.

    Returns ``doc_id``, the counts ``n_a``, ``n_b`` and ``n_groups``, the ``groups`` as token ids formatted like
    ``a1,a2|b1;a3|b2,b3``, and each group's link id in ``links``, packed as little-endian 32-bit integers.
    ``with_spans`` adds ``a_ids`` and ``b_ids``, and those tokens' end byte offsets as ``a_ends`` and ``b_ends``.

    A text has no tokens if it is null or empty, or if either tokenizer fails to round-trip its exact bytes.
    Each input row produces one output row, including duplicates and null ids. Other columns are ignored, and empty
    input gives empty output. Each worker caches up to ``max_cached_words`` word alignments, which only affects speed.
    """
    broadcast_aligner = documents.sparkSession.sparkContext.broadcast(
        _Aligner(pair, with_spans, max_cached_words)
    )

    def align_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    **broadcast_aligner.value.align(batch["text"]),
                }
            )

    columns = [
        column_ddl(documents, "doc_id"),
        "n_a BIGINT, n_b BIGINT, n_groups BIGINT, groups STRING, links BINARY",
    ]
    columns += [f"{name} ARRAY<INT>" for name in _SPAN_COLUMNS if with_spans]
    return map_batches(
        documents.select("doc_id", text_or_empty()), align_batches, ", ".join(columns)
    )


def count_links(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Return each ``link`` with its ``a_id``, ``b_id`` and total ``count`` across the aligned documents.

    ``is_best`` marks the most frequent link for each B id, including ties. Empty input gives empty output.
    """
    linkable = aligned_df.sparkSession.sparkContext.broadcast(pair.linkable)

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(len(linkable.value), np.int64)
        for batch in batches:
            counts += np.bincount(
                _unpack_ints(batch["links"])[0], minlength=len(counts)
            )
        link_ids = np.flatnonzero(counts)
        yield pa.record_batch(
            [link_ids, *linkable.value[link_ids].T.copy(), counts[link_ids]],
            ["link", "a_id", "b_id", "count"],
        )

    partial_counts = map_batches(
        aligned_df.select("links"),
        count_partition,
        "link BIGINT, a_id INT, b_id INT, count BIGINT",
    )
    totals = partial_counts.groupBy("link", "a_id", "b_id").agg(
        F.sum("count").alias("count")
    )
    return totals.withColumn(
        "is_best", col("count") == F.max("count").over(Window.partitionBy("b_id"))
    )


def with_link_statistics(aligned_df: DataFrame, pair: TokenizerPair) -> DataFrame:
    """Replace each aligned document's ``links`` with statistics on their frequency across all the documents.

    ``n_links`` counts the links, ``n_best`` counts those that ``count_links`` marks as best, and ``count_sum`` sums
    their corpus counts. Documents without tokens get zeros, and duplicate rows are counted separately. The input is
    materialized because it is read twice.
    """
    spark = aligned_df.sparkSession
    materialized_df = materialize(aligned_df)
    link_counts = count_links(materialized_df, pair).toArrow()
    link_lookup = np.zeros((2, len(pair.linkable)), np.int64)
    link_lookup[:, link_counts["link"].to_numpy()] = (
        link_counts["is_best"].to_numpy(),
        link_counts["count"].to_numpy(),
    )
    broadcast_lookup = spark.sparkContext.broadcast(link_lookup)

    def compute_stats(packed: pa.Array) -> pa.Array:
        links, offsets = _unpack_ints(packed)
        sums = (
            _segment_sums(values[links], offsets) for values in broadcast_lookup.value
        )
        return pa.StructArray.from_arrays(
            [np.diff(offsets), *sums], ["n_links", "n_best", "count_sum"]
        )

    stats_col = make_arrow_udf(
        spark, compute_stats, "n_links BIGINT, n_best BIGINT, count_sum BIGINT"
    )("links")
    return materialized_df.withColumns(
        {name: stats_col[name] for name in ("n_links", "n_best", "count_sum")}
    ).drop("links")


def _unpack_ints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_bytes_and_offsets(packed)
    return data.view(_INT_DTYPE), offsets // _INT_DTYPE.itemsize


def _segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


class _Aligner:
    """Aligns texts word by word, keeping a FIFO cache of up to ``capacity`` word alignments."""

    def __init__(self, pair: TokenizerPair, with_spans: bool, capacity: int) -> None:
        self._pair = pair
        self._with_spans = with_spans
        self._capacity = capacity

    @cached_property
    def _known(self) -> pa.Table:
        return self._align_words(pa.array([], pa.large_binary()))

    @cached_property
    def _link_keys(self) -> np.ndarray:
        return (
            self._pair.linkable[:, 0].astype(np.int64) << 32 | self._pair.linkable[:, 1]
        )

    @cached_property
    def _labels(self) -> pa.Array:
        """Lookup table of every token id as a decimal string, with one entry per trailing separator."""
        ids = range(max(len(self._pair.a.token_bytes), len(self._pair.b.token_bytes)))
        return pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.large_string(),
        )

    def align(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Compute the output columns of ``align_documents``, except for ``doc_id``."""
        data, offsets = get_bytes_and_offsets(
            pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        )
        is_word_start = word_start_mask(data)
        is_word_start[offsets] = True
        word_starts = np.flatnonzero(is_word_start)
        encoded_words = to_binary_column(data, word_starts).dictionary_encode()
        alignments, word_indices = (
            self._recall_or_align(encoded_words.dictionary),
            encoded_words.indices.to_numpy(),
        )

        word_offsets = np.searchsorted(word_starts, offsets)
        is_lossless = (
            _segment_sums(alignments["n_a"].to_numpy()[word_indices] == 0, word_offsets)
            == 0
        )
        word_indices = word_indices[np.repeat(is_lossless, np.diff(word_offsets))]
        word_offsets = np.append(0, np.cumsum(np.diff(word_offsets) * is_lossless))

        def concat_per_text(name: str) -> pa.Array:
            parts, part_offsets = get_bytes_and_offsets(
                alignments[name].combine_chunks().take(word_indices)
            )
            return to_binary_column(parts, part_offsets[word_offsets])

        links = concat_per_text("links")
        columns = {
            name: _segment_sums(alignments[name].to_numpy()[word_indices], word_offsets)
            for name in ("n_a", "n_b")
        }
        columns["n_groups"] = np.diff(_unpack_ints(links)[1])
        columns["groups"] = pc.ascii_rtrim(
            concat_per_text("groups").cast(pa.string()), _AFTER_B
        )
        columns["links"] = links.cast(pa.binary())
        for side in "ab" if self._with_spans else "":
            (ids, token_offsets), (widths, _) = _unpack_ints(
                concat_per_text(f"{side}_ids")
            ), _unpack_ints(concat_per_text(f"{side}_widths"))
            ends = np.append(0, np.cumsum(widths))
            relative_ends = (
                ends[1:] - np.repeat(ends[token_offsets[:-1]], np.diff(token_offsets))
            ).astype(_INT_DTYPE)
            columns[f"{side}_ids"] = pa.ListArray.from_arrays(token_offsets, ids)
            columns[f"{side}_ends"] = pa.ListArray.from_arrays(
                token_offsets, relative_ends
            )
        return columns

    def _recall_or_align(self, words: pa.Array) -> pa.Table:
        input_indices = pc.index_in(self._known["word"], words)
        hit_indices = input_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        chunks = (
            miss_indices[i : i + _NEW_WORD_BATCH_SIZE]
            for i in range(0, len(miss_indices), _NEW_WORD_BATCH_SIZE)
        )
        new_alignments = [self._align_words(words.take(chunk)) for chunk in chunks]
        alignments = pa.concat_tables(
            [self._known.filter(input_indices.is_valid()), *new_alignments]
        )
        cache = pa.concat_tables([self._known, *new_alignments])
        self._known = cache.slice(max(0, len(cache) - self._capacity))
        return alignments.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _align_words(self, words: pa.Array) -> pa.Table:
        """Return one alignment row per word. Words that either tokenizer fails to round-trip have no tokens."""
        a, b = self._pair.a.tokenize(words), self._pair.b.tokenize(words)
        a, b = (tokens.only_of(a.faithful & b.faithful) for tokens in (a, b))
        a_ends_group = np.isin(a.ends, b.ends, kind="table")
        b_ends_group = np.isin(b.ends, a.ends, kind="table")
        links = np.searchsorted(
            self._link_keys, a.ids[a_ends_group] << 32 | b.ids[b_ends_group]
        ).astype(_INT_DTYPE)
        columns = {
            "word": words,
            "n_a": np.diff(a.bounds).astype(_INT_DTYPE),
            "n_b": np.diff(b.bounds).astype(_INT_DTYPE),
            "groups": self._written(a, a_ends_group, b, b_ends_group),
            "links": to_binary_column(
                links, np.append(0, np.cumsum(a_ends_group))[a.bounds]
            ),
        }
        if self._with_spans:
            for side, tokens, tokenizer in (
                ("a", a, self._pair.a),
                ("b", b, self._pair.b),
            ):
                widths = pc.binary_length(tokenizer.token_bytes).to_numpy()[tokens.ids]
                columns[f"{side}_ids"] = to_binary_column(
                    tokens.ids.astype(_INT_DTYPE), tokens.bounds
                )
                columns[f"{side}_widths"] = to_binary_column(
                    widths.astype(_INT_DTYPE), tokens.bounds
                )
        return pa.table(columns)

    def _written(
        self,
        a: TokenSpans,
        a_ends_group: np.ndarray,
        b: TokenSpans,
        b_ends_group: np.ndarray,
    ) -> pa.Array:
        """Format each word's groups as text.

        A token's output position is its own index plus the number of the other tokenizer's tokens that precede it.
        """
        a_group_offsets = np.flatnonzero(a_ends_group) + 1
        b_group_offsets = np.flatnonzero(b_ends_group) + 1
        a_positions = (
            np.arange(len(a.ids))
            + np.append(0, b_group_offsets)[np.cumsum(a_ends_group) - a_ends_group]
        )
        b_positions = (
            np.arange(len(b.ids))
            + a_group_offsets[np.cumsum(b_ends_group) - b_ends_group]
        )
        label_indices = np.empty(len(a.ids) + len(b.ids), np.int64)
        label_indices[a_positions] = (
            len(_SEPARATORS) * a.ids + _SEPARATORS.index(_AFTER_A) * a_ends_group
        )
        label_indices[b_positions] = (
            len(_SEPARATORS) * b.ids + _SEPARATORS.index(_AFTER_B) * b_ends_group
        )
        text, label_offsets = get_bytes_and_offsets(self._labels.take(label_indices))
        return to_binary_column(text, label_offsets[a.bounds + b.bounds])
