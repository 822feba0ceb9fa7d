"""Exact substring deduplication: remove every repeated passage in a corpus using sharded Aho-Corasick automata.

Documents are hash-partitioned into shards of a few megabytes, and each shard builds its own automaton:

1. **Find candidates.** Each shard counts the anchors of its windows, roughly one per twelve words. Only an anchor that
   occurs at least twice in the corpus can be part of a repeated window.
2. **Verify.** The distinct text spans around candidate anchors (the ``stretch`` column) are grouped by anchor and
   compared word for word. Repeated phrases are sent back to their source shards, without document ids or positions.
3. **Match.** Each shard compiles its phrases into an automaton and scans its documents to find every occurrence.

The texts are shuffled once, nothing is broadcast, and no shard receives phrases that it cannot contain. Anchors and
spans are pre-aggregated, so a shard emits each one once with its count. Spans around a hot anchor (one too frequent for
a single task) are split into individual windows, which are partitioned by their own hash for verification.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import accumulate, chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from editscreen.llm.phrases import WordIndex, normalize_whitespace
from editscreen.llm.tasks import Batches, Record, column_ddl, map_batches, map_records
from editscreen.llm.texts import text_or_empty
from editscreen.operators.skew import salted_join
from editscreen.session import shuffle_partitions

# An anchor is hot above this many occurrences per shard, or this many in total. This bounds memory per comparison.
_CROWD_PER_SHARD, _CROWD_AT_MOST = 10, 50_000
_SHARDS_PER_TASK, _LEAST_SHARD_BYTES = 8, 2**14
_WHITESPACE = r"\x20\x09-\x0D"
_SPANS_SCHEMA = pa.schema(
    {"anchor": "int64", "stretch": "binary", "copies": "int64", "shard": "int32"}
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 35,
    shard_bytes: int = 2 * 2**20,
    automaton_bytes: int = 2**21,
) -> DataFrame:
    """Remove every word in a sequence of ``window`` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Occurrences may be in the same document and may overlap.
    All occurrences are removed, so duplicate documents lose all their words unless they are shorter than the window.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (the remaining words joined by single spaces), and
    ``removed_spans`` with ``first_word`` (zero-based) and ``n_words``. Null text has no words, and long texts are not
    truncated. Each input row produces one output row, even if its id is null or duplicated; duplicate rows count as
    repeats of each other. Other columns are ignored, and empty input returns an empty result. ``shard_bytes`` and
    ``automaton_bytes`` bound task memory and do not affect the result.
    """
    if window < 1:
        raise ValueError(f"a window has at least one word, got {window}")
    id_ddl = column_ddl(documents, "doc_id")
    texts = documents.select("doc_id", text_or_empty())
    shard_count = _shard_count(texts, shard_bytes)
    distinct_df = map_batches(
        texts, _count_distinct_rows, f"{id_ddl}, words BINARY, copies BIGINT"
    )
    sharded_df = distinct_df.withColumn(
        "shard", pmod(xxhash64("doc_id", "words"), shard_count).cast("int")
    )

    anchors_df = sharded_df.groupBy("shard").applyInArrow(
        lambda shard: _count_anchors(shard, window),
        "anchor BIGINT, shard INT, copies BIGINT",
    )
    hot_threshold = min(_CROWD_PER_SHARD * shard_count, _CROWD_AT_MOST)
    totals_df = anchors_df.withColumn(
        "total", F.sum("copies").over(Window.partitionBy("anchor"))
    )
    candidates_df = totals_df.filter("total > 1").selectExpr(
        "shard", "anchor", f"total > {hot_threshold} AS crowded"
    )

    spans_df = (
        sharded_df.groupBy("shard").cogroup(candidates_df.groupBy("shard"))
    ).applyInArrow(
        lambda shard, candidates: _extract_anchor_spans(shard, candidates, window),
        "anchor BIGINT, stretch BINARY, copies BIGINT, shard INT",
    )
    partitioned_df = spans_df.repartition(coalesce("anchor", xxhash64("stretch")))
    phrases_df = map_records(
        partitioned_df.sortWithinPartitions("anchor", "stretch"),
        partial(_verify_repeated_phrases, window=window),
        "shard INT, phrase BINARY",
    )

    spans_ddl = "removed_spans ARRAY<STRUCT<first_word: BIGINT, n_words: BIGINT>>"
    cleaned_df = (
        sharded_df.groupBy("shard").cogroup(phrases_df.groupBy("shard"))
    ).applyInArrow(
        lambda shard, phrases: _remove_matched_phrases(shard, phrases, automaton_bytes),
        f"{id_ddl}, n_words BIGINT, n_removed BIGINT, kept_text STRING, {spans_ddl}, copies BIGINT",
    )
    return cleaned_df.withColumn("copies", expr("explode(sequence(1L, copies))")).drop(
        "copies"
    )


def strip_repeated_passages(documents: DataFrame, window: int = 35) -> DataFrame:
    """Strip the words found by ``remove_repeated_passages`` from ``text``, preserving all other columns.

    Each word is removed along with its trailing whitespace. All other whitespace is preserved, including line breaks
    and indentation. Text with no removed words is unchanged, even if null or empty, and long texts are not truncated.
    Each input row produces one output row, even if it is a duplicate or has a null id, and empty input returns an
    empty result. Other columns may have any name.
    """
    row_hash = unhex(sha2(concat_ws(":", xxhash64("doc_id"), "text"), 256))
    keyed_df = documents.select(
        struct("*").alias("row"), row_hash.alias("doc_id"), text_or_empty()
    )
    spans_df = (
        remove_repeated_passages(keyed_df, window)
        .filter("n_removed > 0")
        .select("doc_id", "removed_spans")
        .distinct()
    )
    words = regexp_extract_all("text", lit(f"[^{_WHITESPACE}]+[{_WHITESPACE}]*"), 0)
    has_removals = col("removed_spans").isNotNull()
    joined_df = salted_join(
        keyed_df.drop("text"), spans_df, "doc_id", "doc_id"
    ).withColumn("text", text_or_empty("row.text"))
    remaining_words = expr(
        """flatten(zip_with(array_prepend(transform(removed_spans, span -> span.first_word + span.n_words), 0L),
                            array_append(removed_spans.first_word, bigint(size(words))),
                            (start, stop) -> slice(words, int(start + 1), int(stop - start))))"""
    )
    stripped_text = concat(
        regexp_extract("text", f"^[{_WHITESPACE}]*", 0), array_join(remaining_words, "")
    )
    row = col("row").withField(
        "text", when(has_removals, stripped_text).otherwise(col("row.text"))
    )
    return (
        joined_df.withColumn("words", when(has_removals, words))
        .select(row.alias("row"))
        .select("row.*")
    )


def _shard_count(texts: DataFrame, shard_bytes: int) -> int:
    """Return a shard count that bounds shard size and gives each task several shards to even out hash partitioning."""
    total_bytes = texts.selectExpr("coalesce(sum(octet_length(text) + 16), 0)").first()[
        0
    ]
    balanced_count = min(
        _SHARDS_PER_TASK * shuffle_partitions(texts.sparkSession),
        total_bytes // _LEAST_SHARD_BYTES,
    )
    return max(1, math.ceil(total_bytes / shard_bytes), balanced_count)


def _count_distinct_rows(batches: Batches) -> Batches:
    """Pre-aggregate duplicate rows in each batch before the shuffle, since they map to the same shard."""
    for batch in batches:
        table = pa.table(
            {"doc_id": batch["doc_id"], "words": normalize_whitespace(batch["text"])}
        )
        row_counts = table.group_by(table.column_names, use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from row_counts.rename_columns({"count_all": "copies"}).to_batches()


def _count_anchors(shard: pa.Table, window: int) -> pa.Table:
    spans = WordIndex(shard["words"].combine_chunks()).stretches(window)
    occurrences = (
        shard.select(["shard", "copies"])
        .take(spans.row)
        .append_column("anchor", pa.array(spans.anchor))
    )
    anchor_counts = occurrences.group_by(
        ["anchor", "shard"], use_threads=False
    ).aggregate([("copies", "sum")])
    return anchor_counts.rename_columns({"copies_sum": "copies"})


def _extract_anchor_spans(
    shard: pa.Table, candidates: pa.Table, window: int
) -> pa.Table:
    """Return the distinct spans around candidate anchors. Hot-anchor spans become windows with a null anchor."""
    if not len(candidates):
        return _SPANS_SCHEMA.empty_table()
    word_index = WordIndex(shard["words"].combine_chunks())
    spans = word_index.stretches(window)
    is_candidate = pc.is_in(spans.anchor, candidates["anchor"]).to_numpy(
        zero_copy_only=False
    )
    anchors, starts, ends, rows = (values[is_candidate] for values in spans)
    span_counts: Counter[tuple[int | None, bytes]] = Counter()
    for key, count in zip(
        zip(anchors.tolist(), word_index.between(starts, ends)),
        shard["copies"].to_numpy()[rows].tolist(),
    ):
        span_counts[key] += count

    hot_anchors = set(candidates["anchor"].filter(candidates["crowded"]).to_pylist())
    for anchor, stretch in [key for key in span_counts if key[0] in hot_anchors]:
        count = span_counts.pop((anchor, stretch))
        for window_text in _sliding_windows(stretch, window):
            span_counts[None, window_text] += count
    shard_id = shard["shard"][0].as_py()
    return pa.table(
        [*zip(*span_counts), [*span_counts.values()], [shard_id] * len(span_counts)],
        _SPANS_SCHEMA,
    )


def _word_offsets(stretch: bytes) -> list[int]:
    return list(
        accumulate((len(word) + 1 for word in stretch.split(b" ")[1:]), initial=0)
    )


def _sliding_windows(stretch: bytes, window: int) -> list[bytes]:
    offsets = _word_offsets(stretch)
    return [stretch[start:stop] for start, stop in zip(offsets, offsets[window:])]


def _verify_repeated_phrases(
    stretches: Iterable[Record], window: int
) -> Iterator[Record]:
    """Yield the repeated phrases for each shard. The input must be sorted by anchor and text."""
    for anchor, rows in groupby(stretches, itemgetter("anchor")):
        yield from (
            _find_repeated_windows(rows)
            if anchor is None
            else _find_repeated_spans(list(rows), window)
        )


def _find_repeated_windows(windows: Iterable[Record]) -> Iterator[Record]:
    for text, group in groupby(windows, itemgetter("stretch")):
        first_two = list(islice(group, 2))
        if sum(row["copies"] for row in first_two) > 1:
            yield from (
                {"shard": row["shard"], "phrase": text}
                for row in chain(first_two, group)
            )


def _find_repeated_spans(stretches: list[Record], window: int) -> Iterator[Record]:
    """Yield one anchor's repeated phrases: duplicate spans in full, and runs of repeated windows in unique spans."""
    span_counts: Counter[bytes] = Counter()
    for row in stretches:
        span_counts[row["stretch"]] += row["copies"]
    spans_to_compare = span_counts if 1 in span_counts.values() else ()
    window_counts = Counter(
        chain.from_iterable(
            _sliding_windows(stretch, window) for stretch in spans_to_compare
        )
    )
    for shard, stretch in map(itemgetter("shard", "stretch"), stretches):
        if span_counts[stretch] > 1:
            yield {"shard": shard, "phrase": stretch}
            continue
        offsets = _word_offsets(stretch)
        for is_repeated, run in groupby(
            map(slice, offsets, offsets[window:]),
            lambda span: window_counts[stretch[span]] > 1,
        ):
            if is_repeated:
                spans = list(run)
                yield {
                    "shard": shard,
                    "phrase": stretch[spans[0].start : spans[-1].stop],
                }


def _remove_matched_phrases(
    shard: pa.Table, phrases: pa.Table, automaton_bytes: int
) -> pa.Table:
    word_index = WordIndex(shard["words"].combine_chunks())
    is_removed = word_index.covered_by(phrases["phrase"].to_pylist(), automaton_bytes)
    return pa.table(
        {
            "doc_id": shard["doc_id"],
            "n_words": np.diff(word_index.bounds),
            "n_removed": np.diff(
                np.append(0, np.cumsum(is_removed))[word_index.bounds]
            ),
            "kept_text": word_index.without(is_removed),
            "removed_spans": word_index.spans(is_removed),
            "copies": shard["copies"],
        }
    )
