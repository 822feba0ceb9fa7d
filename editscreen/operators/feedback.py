"""Interleaved Bloom filter probes and inserts, computed without row-by-row processing.

Probing a key and then conditionally inserting it looks sequential, but inserting a key that already hits is
a no-op. The filter state before any row is therefore the initial filter plus the keys of *all* earlier rows
marked for insertion, regardless of their probe results. Only the first row to set each bit is needed, which
is an aggregation. The result is exact, including collisions, and independent of batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, explode, expr

from editscreen.operators.bloom import (
    UNSET_POSITIONS_COLUMN,
    BloomFilter,
    all_bits_set,
    join_per_key,
    pack_words,
)
from editscreen.operators.skew import HIGHEST_ID
from editscreen.session import fits_broadcast

_NEW_BIT_ROW_BYTES = 16


def _ensure_unset_positions(
    initial_filter: BloomFilter, rows: DataFrame, key: str, order: str
) -> DataFrame:
    """Add ``clear_positions`` from the initial filter, skipping the lookup if the column already exists."""
    return (
        rows
        if UNSET_POSITIONS_COLUMN in rows.columns
        else initial_filter.with_clear_positions(rows, key, order)
    )


def _explode_unset_positions(rows: DataFrame, *keep_cols: str) -> DataFrame:
    return rows.select(
        *keep_cols, explode(UNSET_POSITIONS_COLUMN).alias("position")
    ).filter("position IS NOT NULL")


def find_first_bit_setters(
    initial_filter: BloomFilter, inserted_df: DataFrame, key: str, order: str
) -> DataFrame:
    """Return each newly set bit ``position``, with the ``order`` value of the first row to set it as ``set_by``."""
    positions = _explode_unset_positions(
        _ensure_unset_positions(initial_filter, inserted_df, key, order), order
    )
    return positions.groupBy("position").agg(expr(f"min(`{order}`) AS set_by"))


@dataclass(frozen=True)
class GrowingFilter:
    """An initial filter and its ``find_first_bit_setters`` output, which should be materialized or cached."""

    start: BloomFilter
    new_bits: DataFrame

    def probe(self, rows: DataFrame, key: str, order: str) -> DataFrame:
        """Add the probe results as of just before each row (``hit``) and for the initial filter (``hit_at_start``)."""
        probed_df = _ensure_unset_positions(self.start, rows, key, order)
        if self.has_few_new_bits:
            new_bits = broadcast(self.new_bits)
            bit_conditions = []
            for seed in range(self.start.shape.hash_count):
                position = f"get({UNSET_POSITIONS_COLUMN}, {seed})"
                bit_col = f"_new{seed}"
                set_by_col = f"_set_by{seed}"
                probed_df = probed_df.join(
                    new_bits.toDF(bit_col, set_by_col),
                    expr(f"{bit_col} = {position}"),
                    "left",
                )
                bit_conditions.append(
                    f"({position} IS NULL OR {set_by_col} < `{order}`)"
                )
            hit_condition = " AND ".join(bit_conditions)
        else:
            required_bits = (
                _explode_unset_positions(probed_df, key)
                .distinct()
                .join(self.new_bits, "position", "left")
            )
            per_key = required_bits.groupBy(key).agg(
                expr(f"max(coalesce(set_by, {HIGHEST_ID}L)) AS _complete_after")
            )
            probed_df = join_per_key(probed_df, per_key, key, order)
            hit_condition = f"_complete_after IS NULL OR _complete_after < `{order}`"
        hit = expr(f"`{key}` IS NOT NULL AND coalesce({hit_condition}, false) AS hit")
        return probed_df.select(
            *rows.columns, hit, all_bits_set(key).alias("hit_at_start")
        )

    def with_bits_set(self, rows: DataFrame, order: str) -> DataFrame:
        """Add ``new_bits``, the number of bits first set by each row, or null if there are none.

        The counts have at most one row per new bit, so ``rows`` is not shuffled when ``probe`` broadcasts the new bits.
        """
        bit_counts = self.new_bits.groupBy(col("set_by").alias(order)).agg(
            expr("count(*) AS new_bits")
        )
        return rows.join(
            bit_counts.hint("broadcast" if self.has_few_new_bits else "merge"),
            order,
            "left",
        )

    def grown(self) -> BloomFilter:
        """Return the final filter, with all inserts applied."""
        return self.start.merge(
            BloomFilter(self.start.shape, pack_words(self.new_bits))
        )

    @cached_property
    def has_few_new_bits(self) -> bool:
        """Whether the new bits fit in a broadcast. Skips the count if the filter size already guarantees it."""

        def can_broadcast(bit_count: int) -> bool:
            return fits_broadcast(
                self.new_bits.sparkSession, bit_count * _NEW_BIT_ROW_BYTES
            )

        return can_broadcast(self.start.shape.size) or can_broadcast(
            self.new_bits.count()
        )
