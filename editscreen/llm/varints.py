"""Varint encoding of non-negative integer sequences as binary columns. Seven bits per byte keep small values compact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from editscreen.llm.tasks import to_binary_column, get_bytes_and_offsets

_BITS, _DIGIT, _MORE = 7, 0x7F, np.uint8(0x80)


def encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode ``values`` as varints, with one binary row per slice between consecutive ``row_offsets``."""
    lengths = np.ones(len(values), np.uint8)
    for shift in range(_BITS, int(values.max(initial=0)).bit_length(), _BITS):
        lengths += values >= 1 << shift
    byte_offsets = np.append(0, np.cumsum(lengths, dtype=np.int64))
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _MORE
        pending = np.flatnonzero(values > _DIGIT)
        values = values[pending] >> _BITS
        positions = positions[pending] + 1
    data[byte_offsets[1:] - 1] &= _DIGIT
    return to_binary_column(data, byte_offsets[row_offsets]).cast(pa.binary())


def decode_varints(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a varint column into a flat array of values and the row offsets into it."""
    data, byte_offsets = get_bytes_and_offsets(
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    last_positions = np.flatnonzero(data < _MORE)
    values = data[last_positions].astype(np.int64)
    lengths = np.diff(last_positions, prepend=-1)
    for offset_from_end in range(1, lengths.max(initial=0)):
        pending = np.flatnonzero(lengths > offset_from_end)
        values[pending] = (values[pending] << _BITS) | (
            data[last_positions[pending] - offset_from_end] & _DIGIT
        )
    return values, np.searchsorted(last_positions, byte_offsets)
