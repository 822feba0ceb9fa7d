"""Compute exact byte spans of tokens for byte-level BPE and SentencePiece tokenizers.

Both libraries report spans only at character granularity. When several tokens share a multi-byte character,
``tokenizers`` assigns its full span to each of them, while SentencePiece assigns it to the last byte-fallback piece and
leaves the others empty. These coarse offsets are refined using the byte lengths of the decoded tokens.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from editscreen.llm.tasks import to_binary_column, get_bytes_and_offsets
from editscreen.llm.texts import IS_VISIBLE_BYTE

_SPACE, _PIECE_SPACE = ord(" "), "▁"
# Bytes that map to their own code point in a byte-level vocabulary. The rest map to U+0100 onward, in order.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_WORDS_PER_CALL = 256


def _char_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character, plus a true entry for the end offset."""
    return np.append(data & 0xC0 != 0x80, True)


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the single spaces that precede a visible character, plus a false entry for the end offset.

    Both tokenizer types start a token at these positions and tokenize what follows independently of the preceding text.
    """
    is_start = np.zeros(len(data) + 1, bool)
    spaces = 1 + np.flatnonzero(data[1:-1] == _SPACE)
    prev_bytes = data[spaces - 1]
    is_start[spaces] = (
        (prev_bytes != _SPACE)
        & (prev_bytes != _PIECE_SPACE.encode()[-1])
        & IS_VISIBLE_BYTE[data[spaces + 1]]
    )
    return is_start


class TokenSpans(NamedTuple):
    """Token ids and their end byte offsets for a sequence of concatenated words.

    Word i has the tokens from ``bounds[i]`` to ``bounds[i + 1]``. ``faithful[i]`` is true if they decode to its bytes.
    """

    ids: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    faithful: np.ndarray

    def only_of(self, word_mask: np.ndarray) -> TokenSpans:
        """Return a copy with only the tokens of the words selected by ``word_mask``."""
        token_counts = np.diff(self.bounds)
        token_mask = np.repeat(word_mask, token_counts)
        return TokenSpans(
            self.ids[token_mask],
            self.ends[token_mask],
            np.append(0, np.cumsum(token_counts * word_mask)),
            word_mask,
        )


class SpanTokenizer(ABC):
    """Base class for span tokenizers. The tokenizer file is read on construction and pickled with the instance."""

    def __init__(self, path: str) -> None:
        self._definition = Path(path).read_bytes()
        if not self._keeps_words_apart():
            raise ValueError(
                f"{path} does not always begin a token at the space before a word"
            )

    def __getstate__(self) -> dict[str, bytes]:
        return {"_definition": self._definition}

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The decoded bytes of each token, indexed by id."""
        return pa.array(self._decoded_vocabulary(), pa.large_binary())

    def tokenize(self, words: pa.Array) -> TokenSpans:
        """Tokenize space-prefixed words, batching them into one call wherever that does not change the tokens."""
        data, word_offsets = get_bytes_and_offsets(words)
        is_batch_boundary = ~word_start_mask(data)[word_offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, coarse_ends = self._coarse_cuts(data, word_offsets[is_batch_boundary])

        decoded, decoded_offsets = get_bytes_and_offsets(self.token_bytes.take(ids))
        decoded_ends = decoded_offsets[1:]
        is_char_aligned = _char_start_mask(decoded)[decoded_ends]
        next_aligned = np.flatnonzero(is_char_aligned)[
            np.cumsum(is_char_aligned) - is_char_aligned
        ]
        ends = coarse_ends[next_aligned] - (decoded_ends[next_aligned] - decoded_ends)

        bounds = np.searchsorted(coarse_ends[next_aligned], word_offsets, side="right")
        is_lossless = pc.equal(
            to_binary_column(decoded, decoded_offsets[bounds]), words
        )
        return TokenSpans(ids, ends, bounds, is_lossless.to_numpy(zero_copy_only=False))

    @abstractmethod
    def _keeps_words_apart(self) -> bool:
        """Return whether this tokenizer respects the word boundaries described in ``word_start_mask``."""

    @abstractmethod
    def _decoded_vocabulary(self) -> list[bytes]:
        """Return the decoded bytes of each token, indexed by id."""

    @abstractmethod
    def _coarse_cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize the texts between ``offsets``, returning ids and library-reported end byte offsets in ``data``."""


def _decode_texts(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    return to_binary_column(data, offsets).cast(pa.large_string()).to_pylist()


class ByteLevelTokenizer(SpanTokenizer):
    """A byte-level BPE tokenizer in the ``tokenizers`` JSON format. Special token strings are treated as plain text."""

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        overrides = {"post_processor": None, "truncation": None, "padding": None}
        tokenizer = Tokenizer.from_str(
            json.dumps({**json.loads(self._definition), **overrides})
        )
        tokenizer.encode_special_tokens = True
        return tokenizer

    def _keeps_words_apart(self) -> bool:
        pre_tokenizer = json.loads(self._definition).get("pre_tokenizer") or {}
        return pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )

    def _decoded_vocabulary(self) -> list[bytes]:
        unicode_to_byte = {
            0x100 + i: byte
            for i, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE_BYTES}))
        }
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        return [
            token.translate(unicode_to_byte).encode("latin-1", "replace")
            for token in tokens
        ]

    def _coarse_cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        encodings = [
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in _decode_texts(data, offsets)
        ]
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int64
        )
        char_ends = np.fromiter(
            (end for encoding in encodings for _, end in encoding.offsets), np.int64
        )
        char_to_byte = np.flatnonzero(_char_start_mask(data))
        text_char_starts = np.searchsorted(char_to_byte, offsets[:-1])
        return (
            ids,
            char_to_byte[
                char_ends
                + np.repeat(text_char_starts, [len(encoding) for encoding in encodings])
            ],
        )


class SentencePieceTokenizer(SpanTokenizer):
    """A tokenizer for SentencePiece models that prepend a space (dummy prefix) to every text."""

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._definition)

    def _pieces(self) -> list[str]:
        return self._model.id_to_piece(list(range(len(self._model))))

    def _keeps_words_apart(self) -> bool:
        return not any(
            _PIECE_SPACE in piece.lstrip(_PIECE_SPACE) for piece in self._pieces()
        )

    def _decoded_vocabulary(self) -> list[bytes]:
        return [
            (
                bytes([int(piece[1:-1], 16)])
                if self._model.is_byte(piece_id)
                else piece.replace(_PIECE_SPACE, " ").encode()
            )
            for piece_id, piece in enumerate(self._pieces())
        ]

    def _coarse_cuts(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # The model adds the leading space itself, so its offsets are relative to the byte after that space.
        encodings = [
            self._model.encode(text[1:], return_type="proto").pieces
            for text in _decode_texts(data, offsets)
        ]
        ids_and_ends = np.fromiter(
            (
                n
                for pieces in encodings
                for piece in pieces
                for n in (piece.id, piece.end)
            ),
            np.int64,
        )
        return ids_and_ends[::2], ids_and_ends[1::2] + np.repeat(
            offsets[:-1] + 1, [len(pieces) for pieces in encodings]
        )
