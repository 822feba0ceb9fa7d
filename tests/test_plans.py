"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from editscreen.operators.bloom import XXHASH64, BloomFilter, FilterShape
from editscreen.plans import evaluation, features, filters, ingestion, screening
from tests.support import get_physical_plan

PER_EDIT_QUERIES = [
    ingestion.decode_edit_lines,
    features.resume_title_intervals,
    features.wiki_page_intervals,
    features.edit_signatures,
    features.chronological_split,
    features.stratified_split,
    filters.bloom_gate,
    filters.bloom_probe,
    evaluation.align_predictions,
    screening.adaptive_screen,
    screening.exact_blocklist_screen,
]


def find_shuffle_keys(plan):
    return re.findall(r"Exchange (?:hash|range)partitioning\((\w+)", plan)


@pytest.mark.parametrize("query", PER_EDIT_QUERIES, ids=lambda query: query.__name__)
def test_large_tables_avoid_broadcast_single_partition_cross_join_and_row_udf(
    spark, odd_tables, large_scale_plans, query
):
    plan = get_physical_plan(query(spark, odd_tables))
    assert not re.search(
        "Broadcast|SinglePartition|CartesianProduct|BatchEvalPython", plan
    )


@pytest.mark.parametrize(
    "query", [ingestion.decode_edit_lines, filters.bloom_gate, features.edit_signatures]
)
def test_decoding_hashing_and_probing_avoid_python_udfs(spark, small_tables, query):
    assert not re.search(
        "Python|Arrow|Pandas", get_physical_plan(query(spark, small_tables))
    )


def test_json_is_parsed_once_with_downstream_filters(spark, small_tables):
    decoded = ingestion.decode_edit_lines(spark, small_tables).where(
        "bot AND title IS NOT NULL AND line_id > 5"
    )
    plan = get_physical_plan(decoded)
    assert plan.count("parseJson") == 1 and "GreaterThan(line_id,5)" in plan


def test_intervals_use_single_shuffle_with_column_pruning(spark, small_tables):
    plan = get_physical_plan(features.title_intervals(spark, small_tables))
    assert len(find_shuffle_keys(plan)) == 1
    assert (
        "ReadSchema: struct<edit_id:bigint,title:string,timestamp:bigint,bot:boolean>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(bot), IsNotNull(timestamp)]" in plan


def test_small_bloom_filter_is_probed_without_shuffling_edits(spark, small_tables):
    assert set(
        find_shuffle_keys(get_physical_plan(filters.bloom_gate(spark, small_tables)))
    ) == {"word_index"}


def test_dataset_splits_use_scan_filters(spark, small_tables):
    assert (
        find_shuffle_keys(
            get_physical_plan(features.stratified_split(spark, small_tables))
        )
        == []
    )
    assert re.search(
        r"PushedFilters: \[[^\]]*\(timestamp,",
        get_physical_plan(filters.name_detector(spark, small_tables)),
    )


def test_model_is_evaluated_once_after_bloom_filter(spark, small_tables):
    after_model, before_model = get_physical_plan(
        screening.screen_edits(spark, small_tables)
    ).split("leaf_sum(")
    assert (
        "Join" not in after_model
        and "Join" in before_model
        and before_model.count("Window ") == 1
    )


def test_large_bloom_filter_is_not_shuffled_for_small_input(spark):
    words = spark.range(10**10).selectExpr("id AS word_index", "-1L AS bits")
    large_filter = BloomFilter(FilterShape(64 * 10**10, 4, 0.1, XXHASH64), words)
    assert (
        find_shuffle_keys(
            get_physical_plan(large_filter.probe(spark.range(100), "id", row_id=None))
        )
        == []
    )


@pytest.mark.parametrize(
    "query",
    [features.edit_signatures, features.serving_features, screening.score_edits],
)
def test_comment_column_is_pruned_before_shuffle(spark, small_tables, query):
    after_shuffle, _ = get_physical_plan(query(spark, small_tables)).split("Exchange")
    assert "keyword_bits" in after_shuffle and "comment" not in after_shuffle
