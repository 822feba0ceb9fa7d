"""Round-trip test for varint encoding and decoding."""

import numpy as np

from editscreen.llm.varints import encode_varints, decode_varints


def test_round_trips_all_bit_widths_and_empty_sequences():
    values = [value for bits in range(63) for value in (2**bits - 1, 2**bits)] + [
        2**63 - 1
    ]
    offsets = [0, 0, 15, 15, len(values), len(values)]
    encoded = encode_varints(np.array(values), np.array(offsets))
    assert len(encoded[1].as_py()) == 15
    assert [array.tolist() for array in decode_varints(encoded)] == [values, offsets]
