"""Pack tokenized documents into as few fixed-length training sequences as possible.

``chunk_documents`` tokenizes and splits documents, ``pack_sequences`` assigns each chunk a sequence and offset, and
``assemble_sequences`` builds the sequences. Only a histogram of lengths is collected to the driver, and only the
resulting packing plan is broadcast. The size of both is bounded by the sequence capacity.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from functools import cached_property, partial
from itertools import accumulate, batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from editscreen.llm.packing_plan import SequenceGroup, plan_sequences
from editscreen.llm.tasks import (
    Batches,
    to_binary_column,
    column_ddl,
    create_local_dataframe,
    map_batches,
    concat_ranges,
    split_batches,
)
from editscreen.llm.texts import (
    ID_LIST_TYPE,
    TOKEN_ID_DTYPE,
    CachedWordTokenizer,
    text_or_empty,
)
from editscreen.operators.ordering import Ranking
from editscreen.sources.scratch import materialize

SEQUENCE_CAPACITY = 2048

_SLICE_BYTES = 4 * 2**20
_SLOTS_SCHEMA = "length BIGINT, first_rank BIGINT, end_rank BIGINT, first_sequence BIGINT, copies BIGINT, offset BIGINT"


class DocumentTokenizer:
    """A tokenizer loaded from a local ``tokenizers`` JSON file. Special token strings are encoded as ordinary text.

    With ``by_words``, each distinct word is tokenized once, which is several times faster. Turn it off for a
    tokenizer whose tokens can span a space, or that adds a prefix to each text.
    """

    def __init__(self, path: str, *, by_words: bool = True) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_words = by_words

    def __getstate__(self) -> dict[str, object]:
        """Serialize only the configuration. Executors build their own tokenizer from it."""
        return {"_definition": self._definition, "_by_words": self._by_words}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        return (
            self._memo.encode(texts)
            if self._by_words
            else _encode_texts(self._tokenizer, texts.to_pylist())
        )

    @cached_property
    def _memo(self) -> CachedWordTokenizer:
        return CachedWordTokenizer(partial(_encode_texts, self._tokenizer))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core. The library's own threads would each keep a cache and compete with other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encoded = (
        tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        for batch in batched(texts, 1024)
    )
    return pa.array(
        [encoding.ids for encodings in encoded for encoding in encodings], ID_LIST_TYPE
    )


def chunk_documents(
    documents: DataFrame,
    tokenizer: DocumentTokenizer,
    capacity: int = SEQUENCE_CAPACITY,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize whole texts, append ``end_id``, and split only the documents that exceed ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token offset in the document), ``length`` and
    ``token_ids`` (little-endian unsigned 32-bit integers). Only a document's last chunk can be below capacity.

    A null or empty text produces one chunk containing only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null id. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"a sequence holds at least one token, got {capacity}")
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_chunk(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            encoded = broadcast_tokenizer.value.encode(batch["text"])
            offsets = encoded.offsets.to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.values.to_numpy().astype(TOKEN_ID_DTYPE), offsets[1:], end_id
            )
            sizes = np.diff(offsets) + 1
            counts = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), counts)
            chunk_index = concat_ranges(np.zeros_like(counts), counts)
            lengths = np.minimum(sizes[row] - chunk_index * capacity, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": chunk_index.astype(np.int32),
                    "start": chunk_index * capacity,
                    "length": lengths,
                    "token_ids": to_binary_column(
                        ids, np.append(0, np.cumsum(lengths))
                    ),
                }
            )

    schema = f"{column_ddl(documents, 'doc_id')}, piece INT, start BIGINT, length BIGINT, token_ids BINARY"
    return map_batches(
        documents.select("doc_id", text_or_empty()), tokenize_and_chunk, schema
    )


def pack_sequences(
    chunks: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    groups: int = 128,
    small_share: float = 0.25,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks that have ``doc_id``, ``piece`` and ``length``.

    Sequence ids start at 0, and chunks in a sequence are contiguous from offset 0. Chunks of equal length are
    assigned to the plan's slots by a hash of their id. Ranking is range-partitioned, so a very common length does
    not cause skew.

    Duplicate rows and rows with null ids get their own slots. Empty input produces an empty result. Other columns
    are preserved, but an existing ``sequence_id`` or ``offset`` is replaced. A length that is null or outside 1 to
    ``capacity`` raises ``ValueError``; ``chunk_documents`` never produces one.

    Args:
        groups: The number of sizes that large chunks are rounded to. More groups give a tighter plan but take longer.
        small_share: Chunks up to this fraction of the capacity count as small and are packed by best fit.
    """
    chunks = chunks.drop("sequence_id", "offset")
    sort_keys = [
        "length",
        xxhash64("doc_id", "piece").alias("draw"),
        monotonically_increasing_id().alias("serial"),
    ]
    keyed = materialize(chunks.select(struct("*").alias("row"), *sort_keys))
    if not keyed.filter(
        f"length IS NULL OR length NOT BETWEEN 1 AND {capacity}"
    ).isEmpty():
        raise ValueError(f"every piece needs a length from 1 to {capacity}")
    histogram = dict(keyed.groupBy("length").count().collect())
    plan = plan_sequences(histogram, capacity, groups, small_share)
    slots = broadcast(
        create_local_dataframe(
            chunks.sparkSession, _generate_slots(plan, histogram), _SLOTS_SCHEMA
        )
    )
    ranked = Ranking(
        keyed, ["length", "draw", "serial"], sum(histogram.values())
    ).ranked("rank")
    return (
        ranked.join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div copies AS sequence_id",
            "offset + (rank - first_rank) % copies * length AS offset",
        )
    )


def _generate_slots(
    plan: list[SequenceGroup], histogram: Mapping[int, int]
) -> Iterator[tuple[int, ...]]:
    """Yield the plan's slots as rank ranges, where chunks are ranked from 1 by ascending length."""
    lengths = sorted(histogram)
    next_rank = dict(zip(lengths, accumulate(map(histogram.get, lengths), initial=1)))
    for group, first_sequence in zip(
        plan, accumulate((group.count for group in plan), initial=0)
    ):
        offset = 0
        for length, copies in group.slots:
            first_rank = next_rank[length]
            next_rank[length] += copies * group.count
            yield length, first_rank, next_rank[length], first_sequence, copies, offset
            offset += copies * length


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids``, plus its chunks' ``doc_ids`` and ``offsets`` for attention masks.

    Null and duplicate ids are preserved, and a long document appears in several sequences. Other columns are
    ignored, and empty input produces an empty result.
    """
    sorted_chunks = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (joined, ids) -> concat(joined, ids)) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
