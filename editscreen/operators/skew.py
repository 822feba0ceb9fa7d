"""Window functions and joins that handle data skew.

Hot keys that would overload a task are detected from a bounded sample. Only those keys are split into slices;
all other keys are processed normally, and the table is still shuffled only once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    xxhash64,
)

from editscreen.operators.ordering import (
    SAMPLE_ROWS_PER_RANGE,
    RangeBoundaries,
    sample_keys,
    range_count,
    collect_sorted_sample,
)
from editscreen.session import fits_broadcast, min_slice_rows, shuffle_partitions

LOWEST_ID = -(2**63)
HIGHEST_ID = 2**63 - 1


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task, and the range boundaries that split each into slices.

    Keys are identified by hash. Collisions are harmless: a rare key that collides with a hot key is just sliced too.
    """

    key_hash: str
    cuts: RangeBoundaries

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        row_count: int | None = None,
    ) -> HotKeys | None:
        """Detect hot keys in one pass, returning ``None`` if there are none. ``order`` must be numeric and unique."""
        key_hash = f"xxhash64({', '.join(keys)})"
        hashed_df = rows.selectExpr(f"{key_hash} AS _key_hash", *order)
        if row_count is not None:
            return cls._sampled(key_hash, hashed_df, row_count)
        # No table needs a higher sampling rate, so reuse this sample both to estimate the row count and to subsample.
        rate = min(1.0, SAMPLE_ROWS_PER_RANGE / min_slice_rows(rows.sparkSession))
        sample_df = sample_keys(hashed_df, rate).persist()
        try:
            return cls._sampled(key_hash, sample_df, round(sample_df.count() / rate))
        finally:
            sample_df.unpersist()

    @classmethod
    def _sampled(
        cls, key_hash: str, hashed_df: DataFrame, row_count: int
    ) -> HotKeys | None:
        num_slices = min(
            range_count(hashed_df), row_count // min_slice_rows(hashed_df.sparkSession)
        )
        if num_slices < 2:
            return None
        sample = collect_sorted_sample(hashed_df, row_count, num_slices)
        stride = math.ceil(len(sample) / num_slices)
        boundaries = [
            key
            for _, group in groupby(sample, itemgetter(0))
            for key in list(group)[stride::stride]
        ]
        return (
            cls(
                key_hash,
                RangeBoundaries(boundaries, [dtype for _, dtype in hashed_df.dtypes]),
            )
            if boundaries
            else None
        )

    def is_hot(self) -> Column:
        """Return a predicate that matches rows with a hot key."""
        hashes = sorted({boundary[0] for boundary in self.cuts.keys})
        return expr(
            f"{self.key_hash} IN ({', '.join(f'{value}L' for value in hashes)})"
        )

    def with_slice(
        self, rows: DataFrame, order: Sequence[str], name: str = "_slice"
    ) -> DataFrame:
        """Add a slice ID, which increases with ``order`` within a hot key and is 0 for all other keys."""
        marked_df = rows.withColumns(
            {"_key_hash": expr(self.key_hash), "_hot": self.is_hot()}
        )
        return self.cuts.with_range_number(
            marked_df, name, ["_key_hash", *order], "_hot"
        ).drop("_key_hash", "_hot")


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_cols: Sequence[str],
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Add ``previous_<column>`` for each value column, using a skew-aware ``lag`` partitioned by ``keys``.

    The slices of a hot key are sorted independently. Each receives a copy of the previous slice's last row,
    computed with map-side partial aggregation. These overlap rows are dropped after the lag is applied.
    """

    def build_lag_columns(*partition_cols: str) -> dict[str, Column]:
        window = Window.partitionBy(*partition_cols).orderBy(*order)
        return {f"previous_{name}": lag(name).over(window) for name in value_cols}

    if hot_keys is None:
        return rows.withColumns(build_lag_columns(*keys))

    sliced_df = hot_keys.with_slice(rows, order)
    next_slice = lead("_slice").over(Window.partitionBy(*keys).orderBy("_slice"))
    overlap_rows = (
        sliced_df.filter(hot_keys.is_hot())
        .groupBy(*keys, "_slice")
        .agg(
            last_row_agg(order, list(dict.fromkeys([*order, *value_cols]))).alias(
                "_last"
            )
        )
        .select(*keys, "_last.*", next_slice.alias("_slice"), lit(True).alias("_copy"))
        .filter("_slice IS NOT NULL")
    )
    return (
        sliced_df.unionByName(overlap_rows, allowMissingColumns=True)
        .withColumns(build_lag_columns(*keys, "_slice"))
        .filter("_copy IS NULL")
        .drop("_slice", "_copy")
    )


def last_row_agg(order: Sequence[str], value_cols: Sequence[str]) -> Column:
    """Build an aggregate returning a struct of ``value_cols`` from a group's last row. ``order`` must have no ties."""
    sort_key = order[0] if len(order) == 1 else f"struct({', '.join(order)})"
    return expr(
        f"struct({', '.join(f'max_by({name}, {sort_key}) AS {name}' for name in value_cols)})"
    )


@dataclass(frozen=True)
class _JoinSide:
    """The large side of a join. ``on`` holds the join key, plus the slice ID as a salt if any key is hot."""

    rows: DataFrame
    on: list[str]
    hot: HotKeys | None

    @classmethod
    def of(cls, rows: DataFrame, key: str, row_id: str) -> _JoinSide:
        # Sample by row position so that duplicate rows each count. Salt by row ID and partition ID, which unlike
        # position are stable across task retries. Both hashes are uniform, so the same boundaries apply.
        by_position = rows.withColumn("_draw", xxhash64(monotonically_increasing_id()))
        hot_keys = HotKeys.find(by_position, [key], ["_draw"])
        if hot_keys is None:
            return cls(rows, [key], hot_keys)
        by_row_id = rows.withColumn("_draw", xxhash64(row_id, spark_partition_id()))
        return cls(
            hot_keys.with_slice(by_row_id, ["_draw"]).drop("_draw"),
            [key, "_slice"],
            hot_keys,
        )

    def join(self, lookup_df: DataFrame, how: str) -> DataFrame:
        if self.hot:
            bounds = lookup_df.withColumns(
                {"_lowest": lit(LOWEST_ID), "_highest": lit(HIGHEST_ID)}
            )
            bounds = self.hot.with_slice(
                self.hot.with_slice(bounds, ["_lowest"], "_first"),
                ["_highest"],
                "_last",
            )
            lookup_df = bounds.select(
                *lookup_df.columns, explode(sequence("_first", "_last")).alias("_slice")
            )
        return self.rows.join(lookup_df, self.on, how).drop("_slice")


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a lookup table of any size with one row per key, replicating hot-key rows once per slice.

    ``row_id`` may be duplicated or null: rows with the same ID only stay together if they share an input partition.
    """
    return _JoinSide.of(rows, key, row_id).join(lookup_df, "left")


@contextmanager
def repeated_joins(
    rows: DataFrame, key: str, row_id: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function for repeatedly inner-joining materialized ``rows`` with tables that have one row per key.

    The rows are salted as in ``salted_join``, shuffled once and cached until the context exits, so each join
    shuffles only the other table. Partitions lost with an executor are recomputed from the materialized rows.
    """
    side = _JoinSide.of(rows, key, row_id)
    partitioned_df = side.rows.repartition(
        shuffle_partitions(rows.sparkSession), *side.on
    ).sortWithinPartitions(*side.on)
    try:
        # Spark only uses a cached table's partitioning and sort order once the cache is materialized.
        partitioned_df.persist().count()
        yield lambda lookup_df: _JoinSide(partitioned_df, side.on, side.hot).join(
            lookup_df, "inner"
        )
    finally:
        partitioned_df.unpersist()


def join_lookup_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, row_id: str
) -> DataFrame:
    """Left-join a materialized lookup table that has a unique string key and otherwise numeric columns.

    Estimates the table size first, then uses a broadcast join if it fits and ``salted_join`` otherwise.
    """
    row_bytes = f"octet_length(`{key}`) + {8 * len(lookup_df.columns)}"
    if fits_broadcast(
        rows.sparkSession,
        lookup_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0],
    ):
        return rows.join(broadcast(lookup_df), key, "left")
    return salted_join(rows, lookup_df, key, row_id)
