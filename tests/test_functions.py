"""Tests for column expressions against manually computed expected values."""

import hashlib

import pytest

from editscreen.functions.decisions import is_flagged, is_predicted_bot
from editscreen.functions.keywords import keyword_flags, keyword_text
from editscreen.functions.numbers import parse_finite_number, percentage, format_seconds
from editscreen.functions.sampling import in_sample
from editscreen.functions.signatures import edit_signature
from editscreen.functions.sizing import expected_fp_rate, bloom_filter_dimensions
from editscreen.functions.times import batch_start, formatted_time
from editscreen.operators.bloom import FilterShape
from editscreen.operators.edits import with_keywords


def evaluate(spark, schema, inputs, *columns, prepare=lambda df: df):
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    results = prepare(spark.createDataFrame(rows, schema)).select(*columns).collect()
    return dict(
        zip(inputs, (row[0] if len(row) == 1 else tuple(row) for row in results))
    )


def test_keywords_are_distinct_case_insensitive_substring_matches_in_fixed_order(spark):
    cases = {
        "Robot: Automatically updated links": "auto bot updated",
        "Undo revision, reverted": "revert undo",
        "both prefixes": "fix bot",
        "fix fix FIX": "fix",
        "x" * 100_000 + "\nadded": "added",
        "update": "generic_edit",
        "FİX ｂｏｔ": "generic_edit",
        "": "generic_edit",
        None: "generic_edit",
    }
    assert (
        evaluate(spark, "comment STRING", cases, keyword_text(), prepare=with_keywords)
        == cases
    )

    flags = keyword_flags()
    for comment, values in evaluate(
        spark, "comment STRING", cases, *flags.values(), prepare=with_keywords
    ).items():
        assert [
            name.removeprefix("kw_") for name, value in zip(flags, values) if value
        ] == cases[comment].split()


def test_parse_finite_number_accepts_only_finite_decimal_strings(spark):
    valid_cases = {
        " 7 ": 7.0,
        "+5": 5.0,
        "-3.5": -3.5,
        "1e3": 1000.0,
        "1E-2": 0.01,
        ".5": 0.5,
        "5.": 5.0,
        "007": 7.0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1,024",
        "1_0",
        "0x10",
        "12d",
        "7\n",
        "−8",
        "٧",
    ]
    cases = valid_cases | dict.fromkeys(invalid_inputs)
    assert evaluate(spark, "text STRING", cases, parse_finite_number("text")) == cases


def test_format_seconds_avoids_scientific_notation(spark):
    cases = {
        5.0: "5.0",
        -12_000_000.0: "-12000000.0",
        1.7e9: "1700000000.0",
        0.25: "0.25",
        None: None,
    }
    assert evaluate(spark, "seconds DOUBLE", cases, format_seconds("seconds")) == cases


def test_percentage_rounds_half_up_and_is_null_for_zero_denominator(spark):
    cases = {
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (2, 3): 66.67,
        (0, 0): None,
        (2**61, 2**62): 50.0,
    }
    assert (
        evaluate(spark, "part BIGINT, whole BIGINT", cases, percentage("part", "whole"))
        == cases
    )


def test_format_epoch_seconds_uses_utc_even_in_session_time_zone_dst_gap(spark):
    cases = {
        0.0: "1970-01-01 00:00:00",
        1700000000.0: "2023-11-14 22:13:20",
        1710037800.0: "2024-03-10 02:30:00",
        253402300799.0: "9999-12-31 23:59:59",
    }
    assert evaluate(spark, "timestamp DOUBLE", cases, formatted_time()) == cases


def test_boundary_timestamp_is_assigned_to_later_batch(spark):
    timestamps_df = spark.sql(
        "SELECT timestamp_micros(col) AS received_at FROM explode(array(-1, 4999999, 5000000))"
    )
    assert [row[0] for row in timestamps_df.select(batch_start()).collect()] == [
        -5,
        0,
        5,
    ]


def test_signature_keeps_delimiters_for_null_fields(spark):
    hash_inputs = {
        (None, None, "A", None): "|generic_edit|A|",
        (5.0, "bot autofix", "A", -20): "5.0|fix auto bot|A|-20",
    }
    schema = "time_interval DOUBLE, comment STRING, title STRING, edit_size BIGINT"
    expected = {
        edit: hashlib.sha256(text.encode()).hexdigest()
        for edit, text in hash_inputs.items()
    }
    assert (
        evaluate(spark, schema, hash_inputs, edit_signature(), prepare=with_keywords)
        == expected
    )


def test_offline_threshold_is_inclusive_and_online_threshold_is_exclusive(spark):
    cases = {
        0.2: (False, False),
        0.21: (False, True),
        0.5: (True, True),
        None: (None, None),
    }
    assert (
        evaluate(spark, "score DOUBLE", cases, is_predicted_bot(), is_flagged())
        == cases
    )


def test_sizing_expressions_match_filter_shape(spark):
    cases = {
        (0, 0.1): (5, 4),
        (1, 0.1): (5, 4),
        (100, 0.1): (480, 4),
        (5000, 0.01): (47_926, 7),
    }
    cases[10**11, 0.1] = (479_252_918_869, 4)
    assert (
        evaluate(
            spark,
            "keys BIGINT, fp_rate DOUBLE",
            cases,
            *bloom_filter_dimensions("keys").values(),
        )
        == cases
    )
    for (key_count, fp_rate), (size, hash_count) in cases.items():
        assert FilterShape.sized_for(key_count, fp_rate) == FilterShape(
            size, hash_count, fp_rate
        )


def test_fp_rate_at_capacity_slightly_exceeds_target(spark):
    rates = evaluate(
        spark,
        "n INT, size INT, hash_count INT",
        [(0, 480, 4), (100, 480, 4)],
        expected_fp_rate("n"),
    )
    assert list(rates.values()) == pytest.approx([0, 0.102468], abs=1e-6)


def test_samples_are_correctly_sized_nested_and_seed_dependent(spark):
    ids_df = spark.range(0, 5_000_000, 100)

    def sample_ids(**kwargs):
        return {row.id for row in ids_df.filter(in_sample("id", **kwargs)).collect()}

    default_sample = sample_ids()
    assert abs(len(default_sample) - 10_000) < 2 * 50_000**0.5
    assert (
        sample_ids(rate=0) == set()
        and sample_ids(rate=0.1) < default_sample
        and len(sample_ids(rate=1)) == 50_000
    )
    assert abs(len(sample_ids(seed=43) & default_sample) - 2_000) < 300
    with pytest.raises(ValueError):
        in_sample("id", rate=20)
