"""Byte-level BPE encoding and decoding of documents, using the ranks in a ``.tiktoken`` file.

Both are map-only operations (no shuffle). Only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from editscreen.llm.merge_tree import PairMerger
from editscreen.llm.tasks import (
    Batches,
    to_binary_column,
    column_ddl,
    to_list_column,
    map_batches,
    get_bytes_and_offsets,
    split_batches,
)
from editscreen.llm.texts import (
    TOKEN_ID_DTYPE,
    CachedWordTokenizer,
    encode_parts,
    text_or_empty,
)

# Pre-tokenization pattern for the rank files. Tokens never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SLICE_BYTES = 4 * 2**20


class ByteVocabulary:
    """A byte-level BPE vocabulary that maps tokens to ranks. There are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        if len(set(ranks.values())) < len(ranks):
            raise ValueError("two tokens have the same rank")
        self.ranks = dict(ranks)

    def __getstate__(self) -> dict[str, object]:
        """Serialize only the ranks; executors build their own lookup tables."""
        return {"ranks": self.ranks}

    @classmethod
    def load(cls, path: str) -> ByteVocabulary:
        """Read a local file with one base64 token and its rank per line. Executors do not need the file."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        ids = self._memo.encode(texts)
        return to_binary_column(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE), ids.offsets.to_numpy()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token ids to bytes."""
        data, offsets = get_bytes_and_offsets(token_ids)
        if (offsets % TOKEN_ID_DTYPE.itemsize).any():
            raise ValueError("token ids are cut short")
        tokens = self._tokens.take(
            np.minimum(data.view(TOKEN_ID_DTYPE), len(self._tokens) - 1)
        )
        if tokens.null_count:
            raise ValueError("a token id is not in the vocabulary")
        decoded, token_offsets = get_bytes_and_offsets(tokens)
        return to_binary_column(
            decoded, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        """Tokens indexed by id. Unused ids and a trailing out-of-range sentinel are null."""
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 2)],
            pa.binary(),
        )

    @cached_property
    def _memo(self) -> CachedWordTokenizer:
        # This regex engine matches the same Unicode letters as tiktoken's. The regex module also matches newer ones.
        pre_tokenize = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        merger = PairMerger(self.ranks)

        def encode_pieces(pieces: pa.Array) -> pa.ListArray:
            # A piece found in the vocabulary is encoded as a single token, even if BPE merges would not produce it.
            exact_match_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
            return pc.if_else(
                exact_match_ids >= 0,
                to_list_column(exact_match_ids[:, None]),
                merger.merge(pieces),
            )

        def encode_words(words: list[str]) -> pa.ListArray:
            pieces = [[piece for piece, _ in pre_tokenize(word)] for word in words]
            return encode_parts(pa.array(pieces, pa.list_(pa.binary())), encode_pieces)

        return CachedWordTokenizer(encode_words)


def encode_documents(
    documents: DataFrame, vocabulary: ByteVocabulary, *, decode_back: bool = False
) -> DataFrame:
    """Encode each text, returning ``doc_id``, ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    With ``decode_back``, the ids are also decoded into ``decoded`` in the same task, so the round trip can be verified.

    Each input row produces one output row, including duplicates and null ids. A null text is treated as empty and has
    no tokens. Texts are never truncated. Other columns are ignored, and empty input gives empty output.
    """
    broadcast_vocab = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "text", _SLICE_BYTES):
            ids = broadcast_vocab.value.encode(batch["text"])
            token_counts = pc.divide(pc.binary_length(ids), TOKEN_ID_DTYPE.itemsize)
            extra_columns = (
                {"decoded": broadcast_vocab.value.decode(ids)} if decode_back else {}
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": token_counts,
                    "token_ids": ids,
                    **extra_columns,
                }
            )

    schema = f"{column_ddl(documents, 'doc_id')}, n_tokens BIGINT, token_ids BINARY"
    texts = documents.select("doc_id", text_or_empty())
    return map_batches(
        texts, encode_batches, f"{schema}, decoded BINARY" if decode_back else schema
    )


def decode_documents(encoded_df: DataFrame, vocabulary: ByteVocabulary) -> DataFrame:
    """Decode ``token_ids`` to bytes, returning ``doc_id`` and ``decoded`` for each input row.

    The result is binary because an id sequence may end mid-character. Null ``token_ids`` decode to empty bytes. An
    out-of-vocabulary id fails the job, since it means that the wrong vocabulary was passed. Other columns are ignored,
    and empty input gives empty output.
    """
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batches(batches: Batches) -> Batches:
        for batch in split_batches(batches, "token_ids", _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "decoded": broadcast_vocab.value.decode(batch["token_ids"]),
                }
            )

    return map_batches(
        encoded_df.select("doc_id", "token_ids"),
        decode_batches,
        f"{column_ddl(encoded_df, 'doc_id')}, decoded BINARY",
    )
