"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two word n-gram models are trained: a target model on the target documents and a background model on all documents.
They share the same vocabulary, order and smoothing, and the background counts are scaled to the target's size.
A document's score is its per-token target loss minus its background loss, so lower means more similar to the target.

The vocabulary and counts grow with the corpus and are never collected to the driver. Documents are grouped into
blocks, and a join maps each block's distinct words to global token ids. Each block then counts its distinct n-grams,
a shuffle by n-gram hash bucket aggregates the totals, and a second shuffle sends each block the totals that exceed
its local counts. Each word or n-gram is shuffled only once per block regardless of its frequency, and large numbers
of blocks are combined by tree aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from editscreen.llm.tasks import (
    Batches,
    column_ddl,
    create_local_dataframe,
    map_batches,
    concat_ranges,
    split_batches,
)
from editscreen.llm.texts import text_or_empty
from editscreen.llm.varints import encode_varints, decode_varints
from editscreen.operators.skew import join_lookup_table, salted_join
from editscreen.session import shuffle_partitions
from editscreen.sources.scratch import scoped_temporary_folder, materialize

_START, _END, _UNKNOWN, _FIRST_WORD = 1, 2, 3, 4
_MODELS = ("target", "background")

# Each row ("parcel") holds the packed n-grams and counts of one block in one hash bucket.
_PARTIAL_COUNTS_SCHEMA = "block BIGINT, bucket BIGINT, ngram BINARY, earlier BINARY, target BINARY, background BINARY"
_TOKEN_BYTES_PER_BUCKET = 2**20

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33

# Sentinel key that lets the number of predicted tokens be aggregated like an n-gram count.
_ALL_TOKENS = -1


@dataclass(frozen=True)
class NgramSettings:
    """Settings shared by the target and background models.

    Attributes:
        order: Maximum n-gram length.
        min_count: Minimum number of occurrences in the target for a word to enter the vocabulary. All other words
            are counted and scored as a single "unknown" token.
        prior_strength: Each order is estimated as ``(count + strength * lower order) / (context count + strength)``.
            Unigrams use add-one smoothing.
        block_bytes: Bytes of text per block. Affects memory use and shuffle size, but not the scores.
        blocks_per_sum: Approximate maximum number of blocks aggregated in one task. Does not affect the scores.
    """

    order: int = 2
    min_count: int = 2
    prior_strength: float = 1000.0
    block_bytes: int = 8 * 2**20
    blocks_per_sum: int = 16_384

    def __post_init__(self) -> None:
        if self.order < 1 or self.blocks_per_sum < 2:
            raise ValueError(
                "an n-gram must have at least one token, and a sum at least two blocks"
            )


def cross_entropy_difference(
    documents: DataFrame,
    target_ids: DataFrame,
    settings: NgramSettings = NgramSettings(),
) -> DataFrame:
    """Score every document against the target set: the documents whose ``doc_id`` is in ``target_ids``.

    Returns ``doc_id``, ``in_target``, ``n_tokens`` (words plus an end token), ``target_entropy`` and
    ``background_entropy`` (bits per token) and ``score``, their difference. Scoring is leave-one-out: a document's
    own n-grams are excluded from both models, so belonging to the target gives it no advantage.

    A null or empty text consists of just the end token. Texts are not truncated. Every row is counted and scored,
    including duplicates; a null id is never in the target. If the target is empty, every score is 0. Empty input
    returns no rows. Other columns are ignored.
    """
    target_lookup = materialize(
        target_ids.select("doc_id", lit(True).alias("in_target")).distinct()
    )
    texts = documents.select(
        "doc_id", text_or_empty(), xxhash64("doc_id").alias("draw")
    )
    texts = join_lookup_table(texts, target_lookup, "doc_id", "draw").selectExpr(
        "doc_id", "in_target IS NOT NULL AS in_target", "text"
    )
    encoded, vocab_size = _encode_texts(texts, settings)
    radix = _FIRST_WORD + vocab_size
    token_bytes, num_blocks = encoded.selectExpr(
        "coalesce(sum(octet_length(tokens)), 0)", "count(DISTINCT block)"
    ).first()
    num_buckets = max(
        shuffle_partitions(documents.sparkSession),
        token_bytes // _TOKEN_BYTES_PER_BUCKET,
    )
    partial_counts = map_batches(
        encoded.drop("doc_id"),
        partial(_count_block_ngrams, radix, num_buckets, settings),
        _PARTIAL_COUNTS_SCHEMA,
    )
    totals = _aggregate_ngram_counts(
        partial_counts, num_blocks, settings.blocks_per_sum
    )
    score_schema = "in_target BOOLEAN, n_tokens BIGINT, target_entropy DOUBLE, background_entropy DOUBLE"
    num_outcomes = vocab_size + len((_END, _UNKNOWN))

    def score(block: pa.Table, block_totals: pa.Table) -> pa.Table:
        return _score_block(
            block, _NgramCounts.unpacked(block_totals)[0], radix, num_outcomes, settings
        )

    return (
        encoded.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(score, f"{column_ddl(documents, 'doc_id')}, {score_schema}")
        .withColumn("score", expr("target_entropy - background_entropy"))
    )


def _aggregate_ngram_counts(
    parcels: DataFrame, num_blocks: int, blocks_per_sum: int
) -> DataFrame:
    """Return, for each block, the packed global totals of its n-grams that also occur in other blocks.

    Above ``blocks_per_sum`` blocks, the blocks are hashed into groups and the group sums are aggregated recursively.
    """
    if num_blocks <= blocks_per_sum:
        return parcels.groupBy("bucket").applyInArrow(
            lambda counts: _compute_bucket_totals(counts, counts[:0]),
            _PARTIAL_COUNTS_SCHEMA,
        )
    num_groups = -(-num_blocks // blocks_per_sum)
    grouped = parcels.withColumn("group", pmod(xxhash64("block"), num_groups)).groupBy(
        "bucket", "group"
    )
    group_totals = _aggregate_ngram_counts(
        grouped.applyInArrow(_merge_partial_counts, _PARTIAL_COUNTS_SCHEMA),
        num_groups,
        blocks_per_sum,
    )
    return grouped.cogroup(group_totals.groupBy("bucket", "block")).applyInArrow(
        _compute_bucket_totals, _PARTIAL_COUNTS_SCHEMA
    )


def build_global_vocabulary(words: DataFrame, min_count: int) -> tuple[DataFrame, int]:
    """Assign a ``token`` id to every ``word`` whose ``uses`` sum to at least ``min_count``.

    Returns the vocabulary and its size. Token ids are contiguous and assigned in order of descending frequency.
    """
    word_counts = (
        words.where("uses > 0").groupBy("word").agg(F.sum("uses").alias("uses"))
    )
    sorted_words = word_counts.where(col("uses") >= min_count).orderBy(
        desc("uses"), "word"
    )
    indexed = materialize(
        sorted_words.select("word", monotonically_increasing_id().alias("id"))
    )
    indexed = indexed.selectExpr(
        "word", f"id >> {_ROW_BITS} AS part", f"id % {2**_ROW_BITS}L AS place"
    )
    partition_sizes = dict(sorted(indexed.groupBy("part").count().collect()))
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=_FIRST_WORD)
    )
    with_offsets = indexed.join(
        broadcast(
            create_local_dataframe(
                words.sparkSession, partition_offsets, "part BIGINT, start BIGINT"
            )
        ),
        "part",
    )
    return with_offsets.selectExpr("word", "start + place AS token"), sum(
        partition_sizes.values()
    )


def _split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and each word's source row index."""
    parts = pc.ascii_split_whitespace(texts)
    is_word = pc.greater(pc.binary_length(parts.values), 0)
    return (
        parts.values.filter(is_word),
        pc.list_parent_indices(parts).filter(is_word).to_numpy(),
    )


def _tokenize_blocks(settings: NgramSettings, batches: Batches) -> Batches:
    """Yield each block's documents encoded with block-local token ids, followed by its local vocabulary rows."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        split_batches(batches, "text", settings.block_bytes), first_block_id
    ):
        words, row_idx = _split_on_whitespace(batch["text"])
        encoded = words.dictionary_encode()
        word_idx = encoded.indices.to_numpy()
        local_vocab = encoded.dictionary
        offsets = np.append(
            0, np.cumsum(np.bincount(row_idx, minlength=len(batch)) + 2)
        )
        tokens = np.full(offsets[-1], _END, np.int32)
        tokens[offsets[:-1]] = _START
        tokens[np.arange(len(row_idx)) + 2 * row_idx + 1] = word_idx + _FIRST_WORD
        target_counts = np.bincount(
            word_idx[batch["in_target"].to_numpy(zero_copy_only=False)[row_idx]],
            minlength=len(local_vocab),
        )
        tables = [
            pa.table(
                {
                    "doc_id": batch["doc_id"],
                    "in_target": batch["in_target"],
                    "tokens": encode_varints(tokens, offsets),
                }
            ),
            pa.table(
                {
                    "word": local_vocab,
                    "own_token": np.arange(len(local_vocab)) + _FIRST_WORD,
                    "uses": target_counts,
                }
            ),
        ]
        combined = pa.concat_tables(tables, promote_options="default")
        yield from combined.append_column(
            "block", [np.full(len(combined), block_id)]
        ).to_batches()


def _remap_block_tokens(documents: pa.Table, known: pa.Table) -> pa.Table:
    """Map a block's local token ids to global ids. Words missing from ``known`` map to the unknown token."""
    local_tokens, offsets = decode_varints(documents["tokens"])
    local_to_global = np.full(local_tokens.max() + 1, _UNKNOWN)
    local_to_global[[_START, _END]] = _START, _END
    local_to_global[known["own_token"].to_numpy()] = known["token"].to_numpy()
    return documents.drop_columns("tokens").append_column(
        "tokens", encode_varints(local_to_global[local_tokens], offsets)
    )


def _encode_texts(texts: DataFrame, settings: NgramSettings) -> tuple[DataFrame, int]:
    """Encode each text as ``tokens``, including start and end tokens, and assign it a block id.

    Returns the materialized documents and the vocabulary size.
    """
    spark = texts.sparkSession
    document_ddl = f"{column_ddl(texts, 'doc_id')}, in_target BOOLEAN"
    schema = f"{document_ddl}, tokens BINARY, word STRING, own_token BIGINT, uses BIGINT, block BIGINT"
    with scoped_temporary_folder(spark) as temp_dir:
        # Write documents and words in a single pass, since recomputing could produce different block boundaries.
        map_batches(texts, partial(_tokenize_blocks, settings), schema).write.parquet(
            temp_dir, mode="append"
        )
        documents, words = (
            spark.read.schema(schema).parquet(temp_dir).where(f"{name} IS NOT NULL")
            for name in ("tokens", "word")
        )
        vocabulary, vocab_size = build_global_vocabulary(words, settings.min_count)
        token_mapping = salted_join(
            words.select("word", "block", "own_token"), vocabulary, "word", "block"
        )
        token_mapping = token_mapping.where("token IS NOT NULL").drop("word")
        encoded = (
            documents.select("doc_id", "in_target", "block", "tokens")
            .groupBy("block")
            .cogroup(token_mapping.groupBy("block"))
            .applyInArrow(
                _remap_block_tokens, f"{document_ddl}, block BIGINT, tokens BINARY"
            )
        )
        return materialize(encoded), vocab_size


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factorize the rows of a matrix. Returns each row's code and the unique rows in order of first occurrence."""
    row_codes, values = pd.factorize(keys[:, 0])
    unique_rows = values[:, None]
    for column in keys.T[1:]:
        column_codes, values = pd.factorize(column)
        row_codes, pairs = pd.factorize(row_codes * len(values) + column_codes)
        unique_rows = np.column_stack(
            [unique_rows[pairs // len(values)], values[pairs % len(values)]]
        )
    return row_codes, unique_rows


class _NgramCounts(NamedTuple):
    """Distinct n-grams with their target and background counts.

    Each n-gram key is a row of as many 63-bit words as the highest order needs. The first word holds its last tokens.
    """

    ngram: np.ndarray
    target: np.ndarray
    background: np.ndarray

    @classmethod
    def unpacked(cls, parcels: pa.Table) -> tuple[_NgramCounts, np.ndarray]:
        """Decode packed rows into concatenated counts and the block id of each n-gram."""
        deltas, offsets = decode_varints(parcels["ngram"])
        # The prefix sums may overflow, but their differences within a packed row are still exact.
        prefix_sums = np.append(0, np.cumsum(deltas))
        lengths = np.diff(offsets)
        suffix_keys = (
            prefix_sums[1:]
            - np.repeat(prefix_sums[offsets[:-1]], lengths)
            + _ALL_TOKENS
        )
        prefix_keys = decode_varints(parcels["earlier"])[0]
        ngram = np.column_stack(
            [
                suffix_keys,
                prefix_keys.reshape(
                    len(suffix_keys), len(prefix_keys) // max(len(suffix_keys), 1)
                ),
            ]
        )
        counts = cls(ngram, *(decode_varints(parcels[model])[0] for model in _MODELS))
        return counts, np.repeat(parcels["block"].to_numpy(), lengths)

    def packed(self, block_ids: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
        """Pack each ascending run of n-grams with the same block and bucket into one row, delta-encoding the keys."""
        deltas = np.diff(self.ngram[:, 0], prepend=0)
        prefix_keys = self.ngram[:, 1:]
        starts = np.flatnonzero(
            np.diff(block_ids, prepend=-1)
            | np.diff(bucket_ids, prepend=-1)
            | (deltas < 0)
        )
        deltas[starts], offsets = self.ngram[starts, 0] - _ALL_TOKENS, np.append(
            starts, len(deltas)
        )
        keys = {
            "ngram": encode_varints(deltas, offsets),
            "earlier": encode_varints(
                prefix_keys.ravel(), offsets * prefix_keys.shape[1]
            ),
        }
        counts = {
            model: encode_varints(getattr(self, model), offsets) for model in _MODELS
        }
        return pa.table(
            {"block": block_ids[starts], "bucket": bucket_ids[starts], **keys, **counts}
        )

    def take(self, indices: np.ndarray) -> _NgramCounts:
        return _NgramCounts(*(column[indices] for column in self))

    def summed(self) -> tuple[_NgramCounts, np.ndarray]:
        """Sum the counts by n-gram. Returns the sums and each input row's index into them."""
        ngram_idx, unique_ngrams = _factorize(self.ngram)
        sums = np.zeros((len(_MODELS), len(unique_ngrams)), np.int64)
        for model_sums, model in zip(sums, _MODELS):
            np.add.at(model_sums, ngram_idx, getattr(self, model))
        return _NgramCounts(unique_ngrams, *sums), ngram_idx

    def updated(self, totals: _NgramCounts) -> _NgramCounts:
        """Return these counts, overridden by ``totals`` for matching n-grams."""
        if not len(totals.ngram):
            return self
        codes, unique_ngrams = _factorize(np.concatenate([totals.ngram, self.ngram]))
        totals_codes, local_codes = np.split(codes, [len(totals.ngram)])
        row_by_code = np.full(len(unique_ngrams), -1)
        row_by_code[totals_codes] = np.arange(len(totals_codes))
        totals_idx = pa.array(
            row_by_code[local_codes], mask=row_by_code[local_codes] < 0
        )
        merged = (
            pc.coalesce(
                pc.take(getattr(totals, model), totals_idx), getattr(self, model)
            )
            for model in _MODELS
        )
        return _NgramCounts(self.ngram, *(column.to_numpy() for column in merged))


class _TokenBlock:
    """The concatenated tokens of a block of documents. N-gram keys use the token ids as base-``radix`` digits."""

    def __init__(
        self, documents: pa.RecordBatch, radix: int, settings: NgramSettings
    ) -> None:
        self._tokens, offsets = decode_varints(documents["tokens"])
        self._radix, self._settings = radix, settings
        self._per_word = max(
            n for n in range(1, settings.order + 1) if radix**n < 2**63
        )
        self._key_words = -(-settings.order // self._per_word)
        self.starts = offsets[:-1]
        self.lengths = np.diff(offsets)
        self.in_target = documents["in_target"].to_numpy(zero_copy_only=False)

    def per_token(self, document_values: np.ndarray) -> np.ndarray:
        return np.repeat(document_values, self.lengths)

    def size(self) -> _NgramCounts:
        """Count the predicted tokens, i.e. all tokens except the start tokens."""
        n_tokens = self.lengths - 1
        key = [_ALL_TOKENS] + [0] * (self._key_words - 1)
        return _NgramCounts(
            np.array([key]), n_tokens[self.in_target].sum()[None], n_tokens.sum()[None]
        )

    def orders(self) -> Iterator[tuple[_NgramCounts, np.ndarray]]:
        """Yield, for each order from 1 up, the n-gram counts and the index of the n-gram ending at each token.

        N-grams that would start before the beginning of their document get the key 0.
        """
        keys = np.zeros((len(self._tokens), self._key_words), np.int64)
        for context_length in range(self._settings.order):
            key_column, digit = divmod(context_length, self._per_word)
            keys[:, key_column] += (
                np.roll(self._tokens, context_length) * self._radix**digit
            )
            keys[
                concat_ranges(self.starts, np.minimum(self.lengths, context_length))
            ] = 0
            ngram_idx, unique_ngrams = _factorize(keys)
            target_counts = np.bincount(
                ngram_idx[self.per_token(self.in_target)], minlength=len(unique_ngrams)
            )
            yield _NgramCounts(
                unique_ngrams, target_counts, np.bincount(ngram_idx)
            ), ngram_idx


def _count_block_ngrams(
    radix: int, buckets: int, settings: NgramSettings, batches: Batches
) -> Batches:
    for batch in batches:
        for block_id in pc.unique(batch["block"]):
            block = _TokenBlock(
                batch.filter(pc.equal(batch["block"], block_id)), radix, settings
            )
            block_counts = _NgramCounts(
                *map(
                    np.concatenate,
                    zip(block.size(), *(counts for counts, _ in block.orders())),
                )
            )
            bucket_ids = (
                pd.util.hash_array(block_counts.ngram.sum(axis=1)) % buckets
            ).astype(np.min_scalar_type(buckets))
            sort_idx = np.argsort(block_counts.ngram[:, 0])
            sort_idx = sort_idx[np.argsort(bucket_ids[sort_idx], kind="stable")]
            packed_counts = block_counts.take(sort_idx).packed(
                np.full(len(sort_idx), block_id.as_py()),
                bucket_ids[sort_idx].astype(np.int64),
            )
            yield from packed_counts.to_batches()


def _merge_partial_counts(parcels: pa.Table) -> pa.Table:
    """Merge a group's partial counts for one bucket into a packed row that uses the group id as its block id."""
    sums, _ = _NgramCounts.unpacked(parcels)[0].summed()
    group_keys = (
        np.full(len(sums.ngram), parcels[name][0].as_py())
        for name in ("group", "bucket")
    )
    return sums.take(np.argsort(sums.ngram[:, 0])).packed(*group_keys)


def _compute_bucket_totals(parcels: pa.Table, wider_totals: pa.Table) -> pa.Table:
    """Return the n-gram totals in one bucket that exceed each block's local counts.

    ``wider_totals`` holds the totals of n-grams that also occur in blocks outside ``parcels``.
    """
    counts, block_ids = _NgramCounts.unpacked(parcels)
    sums, ngram_idx = counts.summed()
    totals = sums.updated(_NgramCounts.unpacked(wider_totals)[0]).take(ngram_idx)
    shared_idx = np.flatnonzero(totals.background > counts.background)
    return totals.take(shared_idx).packed(
        block_ids[shared_idx], np.full(len(shared_idx), parcels["bucket"][0].as_py())
    )


def _score_block(
    documents: pa.Table,
    totals: _NgramCounts,
    radix: int,
    num_outcomes: int,
    settings: NgramSettings,
) -> pa.Table:
    """Compute each document's cross-entropy under both models. N-grams not in ``totals`` occur only in this block."""
    block = _TokenBlock(pa.concat_batches(documents.to_batches()), radix, settings)
    corpus_size = block.size().updated(totals)
    n_tokens = block.lengths - 1
    order_stats = []
    for counts, ngram_idx in block.orders():
        doc_ngram_idx = pd.factorize(
            block.per_token(np.arange(len(documents)) * len(counts.ngram)) + ngram_idx
        )[0]
        in_doc_counts = np.bincount(doc_ngram_idx).astype(np.int32)[doc_ngram_idx]
        order_stats.append(
            (counts.updated(totals), ngram_idx.astype(np.int32), in_doc_counts)
        )

    result = documents.select(["doc_id", "in_target"]).append_column(
        "n_tokens", [n_tokens]
    )
    for model, doc_in_model in zip(
        _MODELS, (block.in_target, np.ones(len(documents), bool))
    ):
        total_tokens = getattr(corpus_size, model)[0]
        scale = corpus_size.target[0] / max(total_tokens, 1)
        token_in_model = block.per_token(doc_in_model)
        context_counts = block.per_token(
            scale * (total_tokens - doc_in_model * n_tokens)
        )
        probability = 1 / num_outcomes
        strength = num_outcomes
        for counts, ngram_idx, in_doc_counts in order_stats:
            ngram_counts = scale * (
                getattr(counts, model)[ngram_idx] - in_doc_counts * token_in_model
            )
            smoothed = (ngram_counts + strength * probability) / (
                context_counts + strength
            )
            probability = np.where(
                counts.ngram[ngram_idx, 0] != 0, smoothed, probability
            )
            context_counts = np.roll(ngram_counts, 1)
            strength = settings.prior_strength
        probability[block.starts] = 1
        entropy = -np.add.reduceat(np.log2(probability), block.starts) / n_tokens
        result = result.append_column(f"{model}_entropy", [entropy])
    return result
