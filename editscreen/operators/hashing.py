"""Standard MurmurHash3 (x86, 32-bit) for strings, with any seed, in generated JVM code.

Saved filters use this hash for their bit positions. Spark's ``hash`` is the same algorithm, but with a fixed
seed and non-standard mixing of the last one to three bytes. Both differences can be handled without a UDF:

* ``hash(a, b)`` uses the hash of ``a`` as the seed for ``b``, and hashing a 32-bit integer is invertible. Any
  seed can therefore be set by passing its preimage as the first argument.
* Only complete 4-byte blocks are passed to Spark. Inverting its finalization mix recovers the state after
  those blocks, and the standard tail handling then takes a few integer operations.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# MurmurHash3 constants: two block multipliers, the state increment and two finalization multipliers.
_BLOCK_1, _BLOCK_2 = 0xCC9E2D51, 0x1B873593
_INCREMENT = 0xE6546B64
_FINAL_1, _FINAL_2 = 0x85EBCA6B, 0xC2B2AE35

_SPARK_SEED = 42
_UINT32_MODULUS = 2**32
_UINT32_MASK = _UINT32_MODULUS - 1


def _mod_inverse(multiplier: int) -> int:
    return pow(multiplier, -1, _UINT32_MODULUS)


def _to_signed_int32(value: int) -> int:
    return value - _UINT32_MODULUS if value >= _UINT32_MODULUS // 2 else value


def _rotate_right(value: int, bits: int) -> int:
    return (value >> bits | value << (32 - bits)) & _UINT32_MASK


def _invert_spark_hash(seed: int) -> int:
    """Return the 32-bit integer whose Spark ``hash`` is ``seed``."""
    state = (seed ^ seed >> 16) * _mod_inverse(_FINAL_2) & _UINT32_MASK
    state = (state ^ state >> 13 ^ state >> 26) * _mod_inverse(_FINAL_1) & _UINT32_MASK
    state = state ^ state >> 16 ^ 4
    block = (
        _rotate_right((state - _INCREMENT) * _mod_inverse(5) & _UINT32_MASK, 13)
        ^ _SPARK_SEED
    )
    return _to_signed_int32(
        _rotate_right(block * _mod_inverse(_BLOCK_2) & _UINT32_MASK, 15)
        * _mod_inverse(_BLOCK_1)
        & _UINT32_MASK
    )


def _mod_multiply_sql(value: str, multiplier: int) -> str:
    """Build SQL for a product modulo 2^32. The multiplier is signed to avoid BIGINT overflow."""
    return f"((({value}) * {_to_signed_int32(multiplier)}L) & {_UINT32_MASK})"


# Mix up to three big-endian tail bytes {0} and their count into their contribution to the state. These steps
# run alongside the first two state steps, so the result is ready for the third.
_TAIL_STEPS = (
    _mod_multiply_sql("({0} >> 16) | ({0} & 65280) | (({0} & 255) << 16)", _BLOCK_1),
    _mod_multiply_sql(f"(({{0}} << 15) | ({{0}} >> 17)) & {_UINT32_MASK}", _BLOCK_2)
    + " ^ _tail_bytes",
)

# Recover the state from Spark's hash {0} of the complete blocks, then apply the standard finalization. The last
# inverse xorshift and the first forward xorshift cancel out, except for their effect on the tail.
_STATE_STEPS = (
    _mod_multiply_sql("{0} ^ ({0} >> 16)", _mod_inverse(_FINAL_2)),
    _mod_multiply_sql("{0} ^ ({0} >> 13) ^ ({0} >> 26)", _mod_inverse(_FINAL_1)),
    _mod_multiply_sql("{0} ^ _tail ^ (_tail >> 16)", _FINAL_1),
    _mod_multiply_sql("{0} ^ ({0} >> 13)", _FINAL_2),
    "if(`{text}` IS NULL, NULL, (({0} ^ ({0} >> 16)) << 32) >> 32)",
)


def with_murmur3(rows: DataFrame, text: str, names: list[str]) -> DataFrame:
    """Add the signed hash of the UTF-8 bytes of ``text`` with seed i as column ``names[i]``. Nulls are preserved."""
    # Restore nulls only in the last step. Without null checks, the steps generate far less code.
    bytes_sql = f"binary(coalesce(`{text}`, ''))"
    aligned_length = f"(octet_length({bytes_sql}) & -4)"
    tail = f"conv(hex(rpad(substring({bytes_sql}, {aligned_length} + 1), 3, x'00')), 16, 10)"
    rows = rows.selectExpr(
        "*",
        f"octet_length({bytes_sql}) & 3 AS _tail_bytes",
        f"coalesce(bigint({tail}), 0) AS _tail",
        *(
            f"hash(int({_invert_spark_hash(seed)}), substring({bytes_sql}, 1, {aligned_length})) & {_UINT32_MASK} AS {name}"
            for seed, name in enumerate(names)
        ),
    )
    for tail_step, state_step in zip_longest(
        _TAIL_STEPS, _STATE_STEPS, fillvalue="{0}"
    ):
        steps = {"_tail": tail_step, **dict.fromkeys(names, state_step)}
        rows = rows.withColumns(
            {name: expr(step.format(name, text=text)) for name, step in steps.items()}
        )
    return rows.drop("_tail", "_tail_bytes")


def with_xxhash64(rows: DataFrame, text: str, names: list[str]) -> DataFrame:
    """Like ``with_murmur3``, but use 64-bit xxHash, which can address filters larger than 2^32 bits."""
    hashes = (
        f"if(`{text}` IS NULL, NULL, xxhash64({seed}, `{text}`)) AS {name}"
        for seed, name in enumerate(names)
    )
    return rows.selectExpr("*", *hashes)
