"""Deterministic hash-based sampling. Each row's random value depends only on its id and the seed.

Unlike ``DataFrame.sample`` and ``rand``, results are stable across file layouts, batch and streaming
execution, and task retries.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from editscreen.defaults import SAMPLE_RATE, SEED

_RANDOM_RANGE = 2**53


def seeded_random_int(*row_id: str, seed: int = SEED) -> Column:
    """Hash the seed and the ``row_id`` columns to a uniform integer from 0 to 2^53 - 1."""
    columns_sql = ", ".join(f"`{name}`" for name in row_id)
    return expr(f"pmod(xxhash64({seed}L, {columns_sql}), {_RANDOM_RANGE})")


def in_sample(*row_id: str, rate: float = SAMPLE_RATE, seed: int = SEED) -> Column:
    """Return true with probability ``rate``. For a given seed, smaller samples are subsets of larger ones."""
    if not 0 <= rate <= 1:
        raise ValueError(f"a sampling rate lies between 0 and 1, got {rate}")
    return seeded_random_int(*row_id, seed=seed) < int(rate * _RANDOM_RANGE)
