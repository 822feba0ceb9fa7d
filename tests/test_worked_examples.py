"""Tests for reports on a small synthetic dataset against manually calculated results."""

import hashlib
import math
from datetime import UTC, datetime

import pytest

from editscreen.model.trees import Tree
from editscreen.plans import evaluation, features, filters, reports, screening
from tests import invented
from tests.support import assert_same_rows

# Columns: edit ID, arrival time in seconds, title, user, timestamp, bot flag, comment, logged score.
EVENT_ROWS = [
    (1, 0, "A", "foo", 10, True, "bot", 0.5),
    (2, 4, "B", "foo", 10, True, "Robot", 0.2),
    (3, 5, "C", None, 10, True, "bot", 1.0),
    (4, 6, "D", "ann", 10, False, "both", 0.9),
    (5, 9, "D", "ann", 10, False, None, 0.0),
    (6, 10, "D", "Foo", 10, True, "", 0.7),
    (7, 11, None, "ann", 12, False, "text", None),
    (8, 12, "E", "foo", 10, None, "bot", 0.9),
    (9, 13, "E", "foo", None, False, "bot", 0.49),
]

# Columns: user, label, comment. Rows are in chronological order: eight train, one validation and one test.
CAPTURE_ROWS = [
    *[("foo", True, "bot fix")] * 3,
    (None, True, "BOT"),
    *[("ann", False, None)] * 2,
    ("foo", False, "prefix robot"),
    ("old", True, "bot"),
    ("new", False, "undo fix"),
    ("ann", False, "undo"),
]

# The model scores 0.5 if the comment contains "bot", and 0.1 otherwise.
MODEL = Tree(["kw_bot"], [0.5], [False], [-1], [-2], [math.log(1 / 9), 0.0])


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    fields = ("edit_id", "received_at", "title", "user", "timestamp", "bot", "comment")
    events = [
        dict(zip(fields, (row[0], datetime.fromtimestamp(row[1], UTC), *row[2:])))
        for row in EVENT_ROWS
    ]
    scores = [
        {"edit_id": row[0], "score": row[-1]}
        for row in [*EVENT_ROWS, EVENT_ROWS[0], (77, 0.9)]
    ]
    captured_edits = [
        {
            "row_id": n,
            "timestamp": float(n // 3),
            "username": user,
            "bot_ground_truth": bot,
            "comment": comment,
        }
        for n, (user, bot, comment) in enumerate(CAPTURE_ROWS)
    ]
    stored_filters = [
        invented.make_filter_row("blocklist", 480, 4, ["foo"]),
        invented.make_filter_row("full", 1, 1, ["anyone"]),
    ]
    stored_filters.append({**stored_filters[0], "filter_name": "unsound", "size": 481})
    rows_by_table = {
        "edit_events": events,
        "logged_scores": scores,
        "captured_edits": captured_edits,
        "stored_filters": stored_filters,
    }
    rows_by_table["model_trees"] = [{"tree_id": 0, **MODEL._asdict()}]
    return invented.write_tables(tmp_path_factory.mktemp("worked"), rows_by_table)


def signature(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected_fp_rate(insertions):
    return (1 - (479 / 480) ** (4 * insertions)) ** 4


EXPECTED = {
    evaluation.gated_confusion: [(1, 1, 1, 2, 2)],
    evaluation.confirmed_bots: [("foo", 1)],
    evaluation.suspected_unflagged_bots: [("ann", 3, 1, 1, 0.7 / 3)],
    filters.bloom_error_report: [
        ("blocklist", 4, 3, 2, 0, 0.0),
        ("full", 4, 3, 4, 3, 100.0),
    ],
    filters.bloom_fill_forecast: [
        (start, n, n - 1, expected_fp_rate(n), expected_fp_rate(n - 1))
        for start, n in ((0, 2), (5, 3), (10, 4))
    ],
    features.keyword_vocabulary: [
        ("bot", 0, 6, 0, 0),
        ("fix", 1, 4, 1, 0),
        ("generic_edit", 2, 2, 0, 0),
    ],
    reports.split_summary: [
        ("train", 8, 5, 0.0, 2.0, 3, 0),
        ("validation", 1, 0, 2.0, 2.0, 1, 1),
        ("test", 1, 0, 3.0, 3.0, 1, 0),
    ],
    reports.keyword_class_profile: [
        ("fix bot", 4, 3, 0.75, 1),
        ("bot", 2, 2, 1.0, 1),
        ("generic_edit", 2, 0, 0.0, 1),
        ("undo fix", 1, 0, 0.0, 1),
        ("undo", 1, 0, 0.0, 1),
    ],
    reports.signature_overlap: [
        (signature("|bot|A|"), 1, 0, 1, False),
        (signature("|bot|B|"), 1, 0, 1, False),
        (signature("|bot|C|"), 1, 0, 0, False),
        (signature("|bot|D|"), 0, 1, 1, False),
        (signature("0.0|generic_edit|D|"), 1, 1, 2, True),
        (signature("|generic_edit||"), 0, 1, 1, False),
    ],
    screening.screen_outcome_report: [
        ("static", "blocked", 2, 0, 50.0, 0.0),
        ("static", "flagged", 1, 1, 25.0, 33.33),
        ("static", "passed", 1, 2, 25.0, 66.67),
        ("adaptive", "blocked", 2, 2, 50.0, 66.67),
        ("adaptive", "flagged", 1, 1, 25.0, 33.33),
        ("adaptive", "passed", 1, 0, 25.0, 0.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_report_matches_expected_rows(spark, tables, query):
    assert_same_rows(query(spark, tables), EXPECTED[query])


def test_score_equal_to_threshold_is_classified_negative(spark, tables):
    outcomes = {
        row[0]: row[1:5] for row in evaluation.threshold_sweep(spark, tables).collect()
    }
    expected = {
        0: (4, 2, 0, 1),
        19: (4, 2, 0, 1),
        20: (3, 2, 1, 1),
        49: (3, 1, 1, 2),
        100: (0, 0, 4, 3),
    }
    assert len(outcomes) == 101 and expected.items() <= outcomes.items()


def test_budget_cutoff_includes_whole_batches(spark, tables):
    expected = [(2, 1, 2, 2, 0, True), (3, 2, 5, 3, 5, True), (8, 3, 7, 4, 10, False)]
    assert_same_rows(reports.budget_cutoff(spark, tables, [2, 3, 8]), expected)


def test_keyword_counts_ignore_tokens_outside_training_vocabulary(spark, tables):
    expected = [
        (4, "train", [0, 0, 1]),
        (6, "train", [1, 1, 0]),
        (8, "validation", [0, 1, 0]),
        (9, "test", [0, 0, 0]),
    ]
    assert_same_rows(
        features.keyword_counts(spark, tables).filter("row_id IN (4, 6, 8, 9)"),
        expected,
    )
