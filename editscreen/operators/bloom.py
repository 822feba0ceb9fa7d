"""Distributed Bloom filters (Bloom, 1970), stored as tables of 64-bit words.

Building a filter is a bitwise aggregation and testing membership is a join, so a filter never has to fit on
one node and can be as large as the cluster allows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, collect_list, expr

from editscreen.defaults import FP_RATE
from editscreen.operators.hashing import with_murmur3, with_xxhash64
from editscreen.operators.skew import salted_join
from editscreen.session import fits_broadcast
from editscreen.sources.scratch import materialize

MURMUR3 = "murmur3"
XXHASH64 = "xxhash64"
HASH_FAMILIES = {MURMUR3: with_murmur3, XXHASH64: with_xxhash64}

# Bit i of a filter is bit i % 64 of word i // 64. All-zero words are omitted.
WORDS_SCHEMA = "word_index BIGINT, bits BIGINT"
WORD_BITS = 64
WORD_ROW_BYTES = 16

# Column listing the bit positions of a row's key that are not set in the filter.
UNSET_POSITIONS_COLUMN = "clear_positions"


@dataclass(frozen=True)
class FilterShape:
    """Parameters that determine a key's bit positions: the size in bits, hash count and hash family."""

    size: int
    hash_count: int
    fp_rate: float
    hash_family: str = MURMUR3

    @classmethod
    def sized_for(
        cls, num_keys: int, fp_rate: float = FP_RATE, hash_family: str = MURMUR3
    ) -> FilterShape:
        """Size a filter for ``num_keys`` keys (clamped to at least 1) at a false-positive rate of about ``fp_rate``."""
        if not 0 < fp_rate < 1:
            raise ValueError(
                f"a false-positive rate lies strictly between 0 and 1, got {fp_rate}"
            )
        num_keys = max(num_keys, 1)
        size = math.ceil(-num_keys * math.log(fp_rate) / math.log(2) ** 2)
        return cls(size, math.ceil(size / num_keys * math.log(2)), fp_rate, hash_family)

    @property
    def word_count(self) -> int:
        """The maximum number of rows in a word table of this shape."""
        return -(-self.size // WORD_BITS)

    def expected_fp_rate(self, insertions: int) -> float:
        """Return the expected false-positive rate after the given number of insertions."""
        return (
            1 - (1 - 1 / self.size) ** (self.hash_count * insertions)
        ) ** self.hash_count

    def places_keys_like(self, other: FilterShape) -> bool:
        """Return whether both shapes map keys to the same bit positions."""
        return replace(other, fp_rate=self.fp_rate) == self

    def with_positions(self, df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
        """Add one bit position column per hash, null for a null key. Return the DataFrame and the column names."""
        columns = [f"_position{seed}" for seed in range(self.hash_count)]
        hashed_df = HASH_FAMILIES[self.hash_family](df, key, columns)
        return (
            hashed_df.withColumns(
                {name: expr(f"pmod({name}, {self.size}L)") for name in columns}
            ),
            columns,
        )

    def explode_positions(self, df: DataFrame, key: str) -> DataFrame:
        """Explode each row with a non-null key into one row per hash, with its bit ``position``."""
        df, columns = self.with_positions(df.filter(f"`{key}` IS NOT NULL"), key)
        return df.withColumn(
            "position", expr(f"explode(array({', '.join(columns)}))")
        ).drop(*columns)


def position_to_word_columns() -> dict[str, Column]:
    """Return the word index and single-bit mask expressions for the ``position`` column."""
    return {
        "word_index": expr(f"position DIV {WORD_BITS}"),
        "bits": expr(f"shiftleft(1L, int(position % {WORD_BITS}))"),
    }


def merge_words(words: DataFrame, *by: str) -> DataFrame:
    """Merge the rows of several word tables into one row per word with a bitwise OR."""
    return words.groupBy(*by, "word_index").agg(expr("bit_or(bits) AS bits"))


def pack_words(positions: DataFrame, *by: str) -> DataFrame:
    """Build a word table with exactly the bits in the ``position`` column set."""
    return merge_words(positions.withColumns(position_to_word_columns()), *by)


def join_bit(df: DataFrame, position: str, words: DataFrame) -> tuple[DataFrame, str]:
    """Left-join the word containing a bit position. Return the DataFrame and a SQL predicate for the bit being set."""
    index_col = f"_{position}_word"
    bits_col = f"_{position}_bits"
    joined_df = df.join(
        words.toDF(index_col, bits_col),
        expr(f"{index_col} = {position} DIV {WORD_BITS}"),
        "left",
    )
    return joined_df, f"(getbit({bits_col}, int({position} % {WORD_BITS})) <=> 1)"


def all_bits_set(key: str) -> Column:
    """Return a predicate for whether a row's key matches the filter. Requires the ``clear_positions`` column."""
    return expr(f"`{key}` IS NOT NULL AND array_max({UNSET_POSITIONS_COLUMN}) IS NULL")


def join_per_key(
    df: DataFrame, lookup_df: DataFrame, key: str, row_id: str | None
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting skewed keys by ``row_id`` if it is given."""
    joined_df = (
        df.join(lookup_df, key, "left")
        if row_id is None
        else salted_join(df, lookup_df, key, row_id)
    )
    return joined_df.select(*df.columns, *lookup_df.drop(key).columns)


@dataclass(frozen=True)
class BloomFilter:
    """An immutable Bloom filter. Null keys are never inserted and never match.

    ``most_words`` is an upper bound on the word table's row count, for when the shape's own bound is too loose.

    ``count_insertions`` returns the total number of inserted keys, including duplicates. The count is preserved across
    inserts, merges and saves, and is computed lazily. It is ``None`` for a filter created from raw bits, and for any
    filter derived from one.
    """

    shape: FilterShape
    words: DataFrame
    most_words: int | None = None
    count_insertions: Callable[[], int | None] = lambda: None

    @classmethod
    def empty(cls, spark: SparkSession, shape: FilterShape) -> BloomFilter:
        """Create an empty filter."""
        return cls(
            shape, spark.range(0).selectExpr("id AS word_index", "id AS bits")
        ).with_insertions(0)

    @classmethod
    def of(cls, df: DataFrame, key: str, shape: FilterShape) -> BloomFilter:
        """Build a filter of the given shape from the values of the ``key`` column."""
        keys = df.select(key).filter(f"`{key}` IS NOT NULL")
        return cls(
            shape,
            pack_words(shape.explode_positions(keys, key)),
            count_insertions=cache(keys.count),
        )

    def with_insertions(self, insertions: int | None) -> BloomFilter:
        """Return a copy of this filter with a precomputed insertion count."""
        return replace(self, count_insertions=lambda: insertions)

    def expected_fp_rate(self) -> float | None:
        """Estimate the false-positive rate assuming distinct insertions. Return ``None`` if their count is unknown."""
        insertions = self.count_insertions()
        return None if insertions is None else self.shape.expected_fp_rate(insertions)

    @property
    def is_small(self) -> bool:
        """Whether the word table is guaranteed to be small enough to broadcast."""
        max_words = (
            self.shape.word_count if self.most_words is None else self.most_words
        )
        return fits_broadcast(self.words.sparkSession, max_words * WORD_ROW_BYTES)

    def narrowed_to(self, df: DataFrame, key: str) -> BloomFilter:
        """Prune a large filter to the words needed for the keys in ``df``, if the result can be broadcast.

        This avoids shuffling a huge filter when a micro-batch needs only a few of its words.
        """
        if self.is_small:
            return self
        max_words = df.count() * self.shape.hash_count
        if not fits_broadcast(df.sparkSession, max_words * WORD_ROW_BYTES):
            return self
        required_words = self.shape.explode_positions(df.select(key), key).withColumns(
            position_to_word_columns()
        )
        words = self.words.join(
            broadcast(required_words.select("word_index")), "word_index", "left_semi"
        )
        return BloomFilter(self.shape, words, max_words)

    def insert(self, df: DataFrame, key: str) -> BloomFilter:
        """Return a filter of the same size with the keys in ``df`` added."""
        return self.merge(BloomFilter.of(df, key, self.shape))

    def merge(self, other: BloomFilter) -> BloomFilter:
        """Return the union of both filters, summing their insertion counts."""
        if not self.shape.places_keys_like(other.shape):
            raise ValueError(
                f"cannot merge filters of the shapes {self.shape} and {other.shape}"
            )

        def sum_counts() -> int | None:
            self_count = self.count_insertions()
            other_count = None if self_count is None else other.count_insertions()
            return None if other_count is None else self_count + other_count

        return BloomFilter(
            self.shape,
            merge_words(self.words.unionByName(other.words)),
            count_insertions=sum_counts,
        )

    def with_clear_positions(
        self, df: DataFrame, key: str, row_id: str | None
    ) -> DataFrame:
        """Add ``clear_positions``, an array of the key's unset bit positions that may also contain nulls.

        A small filter is broadcast to avoid shuffling the rows. Otherwise each distinct key is looked up
        once with a shuffle join. ``row_id`` names a unique numeric column, or is ``None`` if keys are unique.
        """
        pruned_filter = self.narrowed_to(df, key)
        if not pruned_filter.is_small:
            unset_df = pruned_filter.where_clear(
                self.shape.explode_positions(df.select(key).distinct(), key)
            )
            lookup_df = unset_df.groupBy(key).agg(
                collect_list("position").alias(UNSET_POSITIONS_COLUMN)
            )
            return join_per_key(df, lookup_df, key, row_id)
        probed_df, position_cols = self.shape.with_positions(df, key)
        unset_exprs = []
        for position in position_cols:
            probed_df, is_set = pruned_filter.join_bit(probed_df, position)
            unset_exprs.append(f"if({is_set}, NULL, {position})")
        return probed_df.select(
            *df.columns,
            expr(f"array({', '.join(unset_exprs)}) AS {UNSET_POSITIONS_COLUMN}"),
        )

    def probe(
        self, df: DataFrame, key: str, row_id: str | None, output_col: str = "hit"
    ) -> DataFrame:
        """Test membership, adding a boolean ``output_col`` that is true if all bits of the row's key are set."""
        df = df.drop(UNSET_POSITIONS_COLUMN)
        return self.with_clear_positions(df, key, row_id).select(
            *df.columns, all_bits_set(key).alias(output_col)
        )

    def gate(self, df: DataFrame, key: str, row_id: str | None) -> DataFrame:
        """Return the rows whose key does not match the filter."""
        return self.probe(df, key, row_id, "_hit").filter("NOT _hit").drop("_hit")

    def join_bit(self, df: DataFrame, position: str) -> tuple[DataFrame, str]:
        """Join this filter's word for a position. Return the DataFrame and a SQL predicate for the bit being set."""
        return join_bit(
            df, position, broadcast(self.words) if self.is_small else self.words
        )

    def where_clear(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``position`` is not set in this filter."""
        joined_df, is_set = self.join_bit(df, "position")
        return joined_df.filter(f"NOT {is_set}").select(*df.columns)

    def count_set_bits(self) -> int:
        """Return the number of set bits."""
        return self.words.selectExpr("coalesce(sum(bit_count(bits)), 0)").first()[0]

    def set_positions(self) -> DataFrame:
        """Return one row per set bit, with its ``bit_position``."""
        bits = self.words.selectExpr(
            "*", f"explode(sequence(0, {WORD_BITS - 1})) AS bit"
        )
        return bits.filter("getbit(bits, bit) = 1").selectExpr(
            f"word_index * {WORD_BITS} + bit AS bit_position"
        )


def build_sized_filter(
    df: DataFrame, key: str, fp_rate: float = FP_RATE, hash_family: str = MURMUR3
) -> tuple[BloomFilter, int]:
    """Build a filter sized for a column's distinct non-null values, and return it with their exact count."""
    keys = materialize(df.select(key).filter(f"`{key}` IS NOT NULL").distinct())
    count = keys.count()
    return (
        BloomFilter.of(
            keys, key, FilterShape.sized_for(count, fp_rate, hash_family)
        ).with_insertions(count),
        count,
    )
