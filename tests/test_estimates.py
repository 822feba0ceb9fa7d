"""Tests for queries that depend on sampling, sketches or hash choice, checked against exact counts and error bounds."""

import math
from bisect import bisect_left, bisect_right
from decimal import ROUND_HALF_UP, Decimal

import pytest

from editscreen.operators.bloom import FilterShape
from editscreen.plans import features, filters, ingestion, reports
from tests import by_hand
from tests.by_hand import ReferenceBloomFilter
from tests.support import assert_same_rows, read_table_rows


@pytest.fixture(params=["medium_tables", "odd_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def percent(count, total):
    return (
        float((Decimal(100 * count) / total).quantize(Decimal("0.01"), ROUND_HALF_UP))
        if total
        else None
    )


def test_final_report_is_exact_for_sampled_lines(spark, tables, either_scale):
    sample = dict(ingestion.sample_lines(spark, tables).collect())
    lines = [
        line
        for line in read_table_rows(tables, "edit_lines")
        if line["line_id"] in sample
    ]
    edits = by_hand.build_timed_edits(by_hand.parse_events(lines))
    bots, humans = (
        [edit["username"] for edit in edits if edit["bot"] is flag]
        for flag in (True, False)
    )
    bloom = ReferenceBloomFilter.holding(set(bots))
    false_positives = sum(name in bloom for name in humans)
    class_stats = (
        len(edits),
        len(bots),
        len(humans),
        percent(len(bots), len(edits)),
        percent(len(humans), len(edits)),
    )
    filter_stats = (
        len(set(bots)),
        len(bots),
        false_positives,
        percent(false_positives, len(humans)),
    )
    assert_same_rows(
        reports.capture_final_report(spark, tables), [(*class_stats, *filter_stats)]
    )


def test_samples_about_20_percent_of_edits_and_bots_per_wiki(spark, tables):
    edits = by_hand.build_timed_edits(read_table_rows(tables, "edit_events"))
    shares = reports.sampled_bot_share(spark, tables).collect()
    assert sorted(map(repr, {edit["wiki"] for edit in edits})) == sorted(
        repr(row.wiki) for row in shares
    )
    for row in shares:
        flags = [edit["bot"] for edit in edits if edit["wiki"] == row.wiki]
        assert (row.edits, row.bot_edits, row.bot_share) == (
            len(flags),
            sum(flags),
            sum(flags) / len(flags),
        )
        assert abs(row.sampled_edits - row.edits / 5) <= 2 * row.edits**0.5
        assert abs(row.sampled_bots - row.bot_edits / 5) <= 2 * row.bot_edits**0.5
        assert row.sampled_bot_share == (
            row.sampled_bots / row.sampled_edits if row.sampled_edits else None
        )


def test_approximate_quantiles_are_within_rank_error_bound(spark, tables):
    matrix = features.training_matrix(spark, tables).collect()
    profile = reports.feature_class_quantiles(spark, tables).collect()
    assert len(profile) == 2 * len({row.label for row in matrix})
    for row in profile:
        column = [
            example[row.feature] for example in matrix if example.label == row.label
        ]
        values = sorted(value for value in column if value is not None)
        assert (row.present, row.missing, row.negative) == (
            len(values),
            column.count(None),
            bisect_left(values, 0),
        )
        assert (row.smallest, row.largest) == (values[0], values[-1])
        for fraction, quantile in {
            0.1: row.p10,
            0.5: row.p50,
            0.9: row.p90,
            0.99: row.p99,
        }.items():
            ranks = range(
                bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
            )
            assert any(
                abs(rank - fraction * len(values)) <= 0.01 * len(values) + 1
                for rank in ranks
            )


def test_capacity_estimates_are_close_to_distinct_counts(spark, tables):
    bot_edits = [
        edit
        for edit in by_hand.build_timed_edits(read_table_rows(tables, "edit_events"))
        if edit["bot"]
    ]
    names = [edit["user"] for edit in bot_edits if edit["user"] is not None]
    keys = {"name": names, "signature": [*map(by_hand.signature, bot_edits)]}
    estimates = filters.estimate_filter_capacity(spark, tables).collect()
    assert sorted(row.key_kind for row in estimates) == sorted(keys)
    for row in estimates:
        distinct_count = len(set(keys[row.key_kind]))
        assert row.occurrences == len(keys[row.key_kind])
        assert abs(row.estimate - distinct_count) <= 0.03 * distinct_count
        assert FilterShape(row.size, row.hash_count, 0.1) == FilterShape.sized_for(
            row.estimate
        )


def test_fp_rate_sweep_matches_reference_filters(spark, tables, either_scale):
    members = {
        row["username"]
        for row in read_table_rows(tables, "captured_edits")
        if row["bot_ground_truth"]
    } - {None}
    non_members = (
        {event["user"] for event in read_table_rows(tables, "edit_events")}
        - members
        - {None}
    )
    expected = []
    for fp_rate in (0.2, 0.1, 0.05, 0.01, 0.001):
        shape = FilterShape.sized_for(len(members), fp_rate)
        bloom = ReferenceBloomFilter(shape.size, shape.hash_count)
        for name in members:
            bloom.insert(name)
        metrics = len(bloom.bits), 0, sum(name in bloom for name in non_members)
        expected.append(
            (
                fp_rate,
                len(members),
                len(non_members),
                shape.size,
                shape.hash_count,
                *metrics,
            )
        )
    assert_same_rows(filters.bloom_rate_sweep(spark, tables), expected)


def test_signature_detector_matches_all_known_signatures_with_expected_fp_rate(
    spark, tables, either_scale
):
    def get_signature(row):
        return (
            row["time_interval"],
            *by_hand.extract_keywords(row["comment"]),
            row["title"] or "",
            row["edit_size"] or "",
        )

    edits = sorted(
        read_table_rows(tables, "captured_edits"), key=lambda row: row["timestamp"]
    )
    known_signatures = {
        get_signature(row)
        for row in edits[: len(edits) * 8 // 10]
        if row["bot_ground_truth"]
    }
    test_rows = {row["row_id"]: row for row in edits[len(edits) * 9 // 10 :]}
    detections_df = filters.signature_detector(spark, tables)
    assert_same_rows(
        detections_df.drop("hit"),
        by_hand.columns(test_rows.values(), "row_id", "bot_ground_truth"),
    )

    results = {
        (get_signature(test_rows[row.row_id]), row.hit)
        for row in detections_df.collect()
    }
    assert len(results) == len(dict(results))
    assert all(hit for key, hit in results if key in known_signatures)
    if non_member_hits := [hit for key, hit in results if key not in known_signatures]:
        tolerance = (
            0.005
            + 0.5 / math.sqrt(len(known_signatures))
            + 1.5 / math.sqrt(len(non_member_hits))
        )
        assert sum(non_member_hits) / len(non_member_hits) == pytest.approx(
            0.103, abs=tolerance
        )
