"""Tests for ranks, splits, running totals and intervals, with a focus on ties and hot keys."""

import math
import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from editscreen import schemas
from editscreen.operators.intervals import with_time_interval
from editscreen.operators.ordering import (
    RangeBoundaries,
    Ranking,
    with_running_max,
    with_running_totals,
)
from editscreen.operators.skew import (
    HotKeys,
    join_lookup_table,
    repeated_joins,
    salted_join,
)
from editscreen.operators.splits import with_chronological_split, with_stratified_split
from editscreen.plans import features
from editscreen.session import MIN_SLICE_ROWS
from tests import invented
from tests.support import assert_same_rows, get_physical_plan, settings, read_table_rows


@pytest.mark.parametrize("cut_count", [0, 1, 2, 3, 8, 5000])
def test_range_number_equals_count_of_boundaries_below_key(spark, cut_count):
    boundaries = [(float(n // 3), 2**60 + n % 3) for n in range(cut_count)]
    keys = [
        (float(a), 2**60 + b)
        for a in (-1, 0, 1, 2, 900, 9999)
        for b in (-1, 0, 1, 2, 3)
    ]
    df = spark.createDataFrame(keys, "a DOUBLE, b BIGINT")
    numbered_df = RangeBoundaries(boundaries, ["double", "bigint"]).with_range_number(
        df, "n", ["a", "b"]
    )
    assert_same_rows(
        numbered_df,
        [(*key, sum(boundary < key for boundary in boundaries)) for key in keys],
    )


def test_ranks_are_exact_with_many_ties(spark):
    df = spark.range(30_000).selectExpr(
        "double(if(id % 3 = 0, 500, pmod(hash(id), 1000))) AS at", "-id AS id"
    )
    sorted_keys = sorted(map(tuple, df.collect()))
    ranking = Ranking(df, ["at", "id"])
    assert_same_rows(
        ranking.ranked("rank"),
        [(*key, rank) for rank, key in enumerate(sorted_keys, 1)],
    )
    ranks = [1, 2, 12_345, 15_000, 30_000]
    assert ranking.keys_at([0, *ranks, 30_001]) == {
        rank: sorted_keys[rank - 1] for rank in ranks
    }


@pytest.mark.parametrize(
    ("rows", "sizes"),
    [(1, (0, 0, 1)), (7, (5, 1, 1)), (10, (8, 1, 1)), (40_007, (32_005, 4_001, 4_001))],
)
def test_chronological_split_boundaries_are_exact(spark, rows, sizes):
    split_df = with_chronological_split(
        spark.range(rows).selectExpr("id AS row_id", "double(id DIV 6) AS timestamp")
    )
    expected = [
        name
        for name, size in zip(["train", "validation", "test"], sizes)
        for _ in range(size)
    ]
    assert_same_rows(split_df.select("row_id", "split"), enumerate(expected))


@pytest.mark.parametrize(
    ("humans", "bots"), [(0, 0), (1, 0), (0, 1), (1, 1), (0, 25), (95, 6), (1234, 777)]
)
def test_stratified_split_holds_out_ten_percent_and_preserves_class_ratio(
    spark, humans, bots
):
    capture = spark.range(humans + bots).selectExpr(
        "id AS row_id", f"id < {bots} AS bot_ground_truth"
    )
    test_counts = Counter(
        row.bot_ground_truth
        for row in with_stratified_split(capture).collect()
        if row.split == "test"
    )
    assert test_counts.total() == math.ceil((humans + bots) / 10)
    assert (
        abs(test_counts[True] - test_counts.total() * bots / max(humans + bots, 1)) < 1
    )


def test_stratified_split_is_independent_of_time_user_and_file_layout(
    spark, medium_tables, tmp_path
):
    capture = read_table_rows(medium_tables, "captured_edits")
    split_rows = features.stratified_split(spark, medium_tables).collect()
    test_ids = {row.row_id for row in split_rows if row.split == "test"}
    for key_fn in (lambda row: row["timestamp"] // 3600, lambda row: row["username"]):
        test_counts = Counter(
            key_fn(row) for row in capture if row["row_id"] in test_ids
        )
        for group, size in Counter(map(key_fn, capture)).items():
            assert size < 100 or abs(test_counts[group] - size / 10) <= 2 * size**0.5
    shuffled_dir = invented.write_tables(tmp_path, {"captured_edits": capture})
    assert_same_rows(features.stratified_split(spark, shuffled_dir), split_rows)


def test_running_totals_accumulate_across_days_and_gaps(spark):
    starts = sorted(random.Random(3).sample(range(-200_000, 900_000, 5), 300))
    periods = spark.createDataFrame(zip(starts, range(300)), "start BIGINT, n BIGINT")
    expected = zip(starts, range(300), accumulate(range(300)))
    assert_same_rows(with_running_totals(periods, "start", {"so_far": "n"}), expected)


def test_intervals_use_arrival_order_and_may_be_negative_or_zero(spark):
    edits = [
        (1, "A", 100.0),
        (2, "A", 105.0),
        (3, "B", 110.0),
        (4, "A", 103.0),
        (5, "A", 103.0),
        (6, "A", 110.0),
    ]
    intervals = with_time_interval(
        spark.createDataFrame(edits, "edit_id BIGINT, title STRING, timestamp DOUBLE")
    )
    assert_same_rows(
        intervals.select("edit_id", "time_interval"),
        enumerate([None, 5.0, None, -2.0, 0.0, 7.0], 1),
    )


@pytest.fixture
def skewed_edits(spark):
    """Yield edits where a third of the rows share one title and a sixth form a burst of null titles."""
    title_expr = "CASE WHEN id % 3 = 0 THEN 'Hot' WHEN id < 15000 THEN NULL ELSE string(pmod(hash(id), 9000)) END AS title"
    with settings(spark, {MIN_SLICE_ROWS: "100"}):
        timestamp_expr = "double(pmod(hash(id, 1), 99999)) AS timestamp"
        yield spark.range(60_000).selectExpr(
            "id * id AS edit_id", title_expr, timestamp_expr
        )


def test_only_hot_keys_are_sliced_and_slice_size_is_bounded(skewed_edits):
    sliced = HotKeys.find(skewed_edits, ["title"], ["edit_id"]).with_slice(
        skewed_edits, ["edit_id"]
    )
    sizes = sliced.groupBy("title", "_slice").count().collect()
    assert {
        title
        for title, slices in Counter(row.title for row in sizes).items()
        if slices > 1
    } == {"Hot", None}
    assert max(row["count"] for row in sizes) < 60_000 / 16


def test_hot_key_detection_scans_input_once(spark, skewed_edits):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    assert HotKeys.find(
        skewed_edits.mapInArrow(count_rows, skewed_edits.schema), ["title"], ["edit_id"]
    )
    assert rows_read.value == 60_000


def test_hot_key_slicing_preserves_intervals(spark, skewed_edits):
    state_rows = [("Hot", 7.0, 2), ("Hot", 9.0, 1), (None, 7.0, 0)]
    state_df = spark.createDataFrame(state_rows, f"{schemas.TITLE_STATE}, step BIGINT")
    state_timestamp = "if(title = 'Hot' OR title IS NULL, 7, NULL)"
    expected_col = expr(
        f"timestamp - coalesce(lag(timestamp) OVER (PARTITION BY title ORDER BY edit_id), {state_timestamp})"
    )
    intervals = with_time_interval(skewed_edits, memory=state_df, row_count=60_000)
    assert_same_rows(
        intervals.select("edit_id", "time_interval"),
        skewed_edits.select("edit_id", expected_col).collect(),
    )
    assert_same_rows(intervals.filter("from_state").select("edit_id"), [(0,), (1,)])


def test_lookup_join_matches_left_join(spark, skewed_edits, either_scale):
    lookup_df = spark.createDataFrame(
        [("Hot", 1), ("17", 2), ("absent", 3)], "title STRING, value BIGINT"
    )
    expected = skewed_edits.join(lookup_df, "title", "left").collect()
    assert_same_rows(
        join_lookup_table(skewed_edits, lookup_df, "title", "edit_id"), expected
    )


def test_salted_join_spreads_duplicate_rows_across_partitions(spark, large_scale_plans):
    df = spark.range(0, 30_000, 1, 30).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "if(id % 3 = 0, NULL, id) AS id"
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = salted_join(
            df, spark.range(2).selectExpr("id AS key", "true AS found"), "key", "id"
        )
        partition_stats = (
            joined.groupBy(spark_partition_id())
            .agg(F.count("*"), F.count("found"))
            .collect()
        )
    _, sizes, matches = zip(*partition_stats)
    assert (sum(sizes), sum(matches)) == (30_000, 10_001) and max(sizes) < 30_000 / 4


def test_repeated_joins_do_not_reshuffle_cached_side(
    spark, skewed_edits, large_scale_plans
):
    lookup_df = spark.createDataFrame(
        [("Hot", 1), ("17", 2), ("absent", 3)], "title STRING, value BIGINT"
    )
    with repeated_joins(skewed_edits, "title", "edit_id") as join:
        plan_after_cache = get_physical_plan(join(lookup_df)).split(
            "InMemoryTableScan"
        )[0]
        assert "Join" in plan_after_cache and "Exchange" not in plan_after_cache
        assert_same_rows(
            join(lookup_df), skewed_edits.join(lookup_df, "title").collect()
        )


def test_repeated_upsert_leaves_timestamps_unchanged(spark, odd_tables, tmp_path):
    first_result, second_result = (
        features.upsert_title_state(spark, odd_tables, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(
        second_result, first_result.replace("inserted", "updated", "action").collect()
    )


@pytest.mark.parametrize(
    ("count", "start"), [(0, None), (0, 7), (1, None), (20_000, None), (20_000, 9_000)]
)
def test_running_max_propagates_across_range_partitions(spark, count, start):
    df = spark.range(count).selectExpr(
        "id", "if(id % 7 = 0, NULL, id + xxhash64(id) % 6000) AS reading"
    )
    expected, running_max = [], start
    for row_id, reading in df.collect():
        running_max = max({running_max, reading} - {None}, default=None)
        expected.append((row_id, running_max))
    result_df, final_max = with_running_max(df, ["id"], "reading", start)
    assert_same_rows(result_df, expected)
    assert final_max == running_max and (
        not count or "SinglePartition" not in get_physical_plan(result_df)
    )
