"""Bloom filter sizing and false-positive rate formulas (Bloom, 1970) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr


def bloom_filter_dimensions(
    key_count: str, fp_rate_col: str = "fp_rate"
) -> dict[str, Column]:
    """Compute a Bloom filter's ``size`` and ``hash_count``, clamping the key count to at least 1."""
    key_count = f"greatest(`{key_count}`, 1)"
    size_sql = f"ceil(-{key_count} * ln(`{fp_rate_col}`) / (ln(2) * ln(2)))"
    return {
        "size": expr(size_sql),
        "hash_count": expr(f"int(ceil({size_sql} / {key_count} * ln(2)))"),
    }


def expected_fp_rate(
    insertions_col: str, size_col: str = "size", hash_count_col: str = "hash_count"
) -> Column:
    """Compute a Bloom filter's expected false-positive rate after the given number of insertions."""
    return expr(
        f"pow(1 - pow(1 - 1 / `{size_col}`, `{hash_count_col}` * `{insertions_col}`), `{hash_count_col}`)"
    )
