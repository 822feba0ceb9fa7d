"""Exact ranks, running maxima and running totals without a single-partition sort of the table.

Rows are range-partitioned using boundaries taken from a small sample. The sample only affects load
balancing; results are exact for any boundaries.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, greatest, lit, row_number

from editscreen.functions.sampling import in_sample
from editscreen.functions.times import DAY_SECONDS
from editscreen.session import shuffle_partitions

SortKey = tuple[int | float, ...]

# Together these limit a collected sample to about a million numeric keys, regardless of table size.
SAMPLE_ROWS_PER_RANGE = 32
MAX_RANGES = 32_768

_MIN_RANGE_ROWS = 4_000

# Must differ from the data sampling seed, or rows in those samples would be heavily oversampled.
_SAMPLE_SEED = 7_919


def numeric_order(rows: DataFrame, order: Sequence[str]) -> list[str]:
    """Return numeric SQL expressions for the sort columns, converting timestamps to epoch microseconds."""
    dtypes = dict(rows.dtypes)
    return [
        f"unix_micros({name})" if dtypes[name] == "timestamp" else name
        for name in order
    ]


def range_count(rows: DataFrame) -> int:
    """Return the target number of ranges: several per task, since hash partitioning distributes them unevenly."""
    return min(4 * shuffle_partitions(rows.sparkSession), MAX_RANGES)


def sample_keys(keys: DataFrame, rate: float) -> DataFrame:
    """Sample unique keys at approximately ``rate``. Each sample is a subset of the sample at any higher rate."""
    return keys.filter(in_sample(*keys.columns, rate=min(1.0, rate), seed=_SAMPLE_SEED))


def collect_sorted_sample(
    keys: DataFrame, row_count: int, num_ranges: int
) -> list[SortKey]:
    """Collect a sorted sample of unique numeric keys, large enough to split them into ``num_ranges`` ranges."""
    sample_size = SAMPLE_ROWS_PER_RANGE * min(num_ranges, MAX_RANGES)
    return sorted(
        map(tuple, sample_keys(keys, sample_size / max(row_count, 1)).collect())
    )


def _array_literal(values: Sequence[object], element_type: str) -> str:
    """Build SQL for a constant array that takes a single expression node regardless of its length."""
    return f"from_json('{json.dumps(values)}', 'ARRAY<{element_type}>')"


@dataclass(frozen=True)
class RangeBoundaries:
    """Sorted boundary keys for range partitioning. Each key is the inclusive upper bound of its range."""

    keys: Sequence[SortKey]
    types: Sequence[str]

    @classmethod
    def even(cls, keys: DataFrame, row_count: int, num_ranges: int) -> RangeBoundaries:
        """Compute boundaries that split unique numeric keys into at most ``num_ranges`` roughly equal ranges."""
        sample = collect_sorted_sample(keys, row_count, num_ranges)
        indices = (
            sorted({len(sample) * i // num_ranges for i in range(1, num_ranges)})
            if sample
            else []
        )
        return cls(
            [sample[index] for index in indices], [dtype for _, dtype in keys.dtypes]
        )

    def with_range_number(
        self, rows: DataFrame, name: str, key: Sequence[str], condition: str = "true"
    ) -> DataFrame:
        """Add the range ID: the number of boundaries below the ``key`` columns, or 0 if ``condition`` is not met.

        Uses a binary search with one projection per step, so it stays in generated code. Each projection
        embeds only the boundaries reachable at that step, which keeps the query plan small.
        """
        rows = rows.withColumn(name, lit(0))
        for power in reversed(range(len(self.keys).bit_length())):
            stride = 2**power
            key_parts = zip(zip(*self.keys[stride - 1 :: 2 * stride]), self.types)
            boundary = [
                f"get({_array_literal(values, dtype)}, {name} >> {power + 1})"
                for values, dtype in key_parts
            ]
            rows = rows.withColumn(
                name,
                expr(
                    f"{name} + if({condition} AND {_sorts_before_sql(boundary, key)}, {stride}, 0)"
                ),
            )
        return rows


def _sorts_before_sql(left: Sequence[str], right: Sequence[str]) -> str:
    """Build a SQL predicate for the lexicographic comparison ``left < right``."""
    if len(left) == 1:
        return f"{left[0]} < {right[0]}"
    return f"({left[0]} < {right[0]} OR {left[0]} = {right[0]} AND {_sorts_before_sql(left[1:], right[1:])})"


def at_or_before(order: Sequence[str], key: SortKey | None) -> Column:
    """Match rows that sort at or before ``key``, using simple comparisons to allow predicate pushdown.

    Matches no rows if ``key`` is ``None``.
    """
    if key is None:
        return lit(False)
    column = col(order[0])
    if len(order) == 1:
        return column <= key[0]
    return (column < key[0]) | ((column == key[0]) & at_or_before(order[1:], key[1:]))


class Ranking:
    """Global row ranks over sort columns that are numeric, non-null and together form a unique key."""

    def __init__(
        self, rows: DataFrame, order: Sequence[str], row_count: int | None = None
    ) -> None:
        keys = rows.select(*order)
        self.row_count = keys.count() if row_count is None else row_count
        boundaries = RangeBoundaries.even(
            keys,
            self.row_count,
            min(range_count(rows), 2 + self.row_count // _MIN_RANGE_ROWS),
        )
        self._order, self._cuts = order, boundaries.keys
        self._rows = boundaries.with_range_number(rows, "_range", order)
        range_sizes = dict(self._rows.groupBy("_range").count().collect())
        self._rows_before = list(
            accumulate(
                (range_sizes.get(i, 0) for i in range(len(self._cuts))), initial=0
            )
        )

    def ranked(self, name: str) -> DataFrame:
        """Return the rows with their 1-based rank in the column ``name``."""
        return self._with_rank(self._rows, name)

    def keys_at(self, ranks: Iterable[int]) -> dict[int, SortKey]:
        """Look up the sort keys for a small set of ranks, reading and sorting only the ranges that contain them."""
        valid_ranks = [rank for rank in ranks if 1 <= rank <= self.row_count]
        range_ids = {bisect_left(self._rows_before, rank) - 1 for rank in valid_ranks}
        candidates = self._rows.filter(
            reduce(or_, map(self._in_range, range_ids), lit(False))
        )
        matched_df = self._with_rank(candidates, "_rank").filter(
            col("_rank").isin(valid_ranks)
        )
        return {
            rank: tuple(key)
            for rank, *key in matched_df.select("_rank", *self._order).collect()
        }

    def _in_range(self, index: int) -> Column:
        after_start = ~at_or_before(
            self._order, self._cuts[index - 1] if index else None
        )
        return (
            after_start & at_or_before(self._order, self._cuts[index])
            if index < len(self._cuts)
            else after_start
        )

    def _with_rank(self, rows: DataFrame, name: str) -> DataFrame:
        range_offset = expr(f"{_array_literal(self._rows_before, 'BIGINT')}[_range]")
        local_rank = row_number().over(
            Window.partitionBy("_range").orderBy(*self._order)
        )
        return rows.withColumn(name, range_offset + local_rank).drop("_range")


def with_running_max(
    rows: DataFrame,
    order: Sequence[str],
    value_col: str,
    initial: int | None = None,
    row_count: int | None = None,
) -> tuple[DataFrame, int | None]:
    """Replace integer ``value_col`` with its running maximum, seeded with ``initial``. Also return the overall maximum.

    ``order`` has the same requirements as in ``Ranking``. Nulls are ignored. The rows are scanned more than once.
    """
    row_count = rows.count() if row_count is None else row_count
    boundaries = RangeBoundaries.even(
        rows.select(*order),
        row_count,
        min(range_count(rows), 2 + row_count // _MIN_RANGE_ROWS),
    )
    ranged_df = boundaries.with_range_number(rows, "_range", order)
    range_maxima = dict(ranged_df.groupBy("_range").max(value_col).collect())
    *prefix_maxima, overall_max = accumulate(
        [initial, *map(range_maxima.get, range(len(boundaries.keys) + 1))], _max_or_none
    )
    prefix_max = expr(f"{_array_literal(prefix_maxima, 'BIGINT')}[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        ranged_df.withColumn(
            value_col, greatest(prefix_max, F.max(value_col).over(window))
        ).drop("_range"),
        overall_max,
    )


def _max_or_none(*values: int | None) -> int | None:
    return max((value for value in values if value is not None), default=None)


def with_running_totals(
    periods: DataFrame, start_col: str, totals: Mapping[str, str]
) -> DataFrame:
    """Add running totals to a table with one row per period. ``start_col`` is the period start in epoch seconds.

    ``totals`` maps each output column to its source column. Sums are partitioned by day, so only one row per
    calendar day passes through the unpartitioned window that accumulates across days. A period with a null start
    counts as the earliest, but is dropped from the result.
    """
    periods = periods.withColumn("_day", expr(f"floor(`{start_col}` / {DAY_SECONDS})"))
    prior_days_window = "ORDER BY _day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    day_offsets = periods.groupBy("_day").agg(
        *(
            expr(
                f"coalesce(sum(sum(`{source}`)) OVER ({prior_days_window}), 0) AS `{total}`"
            )
            for total, source in totals.items()
        )
    )
    day_window = f"PARTITION BY _day ORDER BY `{start_col}` ROWS UNBOUNDED PRECEDING"
    sums = {
        total: expr(f"`{total}` + sum(`{source}`) OVER ({day_window})")
        for total, source in totals.items()
    }
    # Use null-safe equality: plain equality would add a null filter to only one side's scan, preventing shuffle reuse.
    day_offsets = day_offsets.filter("_day IS NOT NULL").withColumnRenamed(
        "_day", "_carried_to"
    )
    joined_df = periods.join(broadcast(day_offsets), expr("_day <=> _carried_to"))
    return joined_df.withColumns(sums).drop("_day", "_carried_to")
