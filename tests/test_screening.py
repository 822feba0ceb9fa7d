"""Tests for batch screening against a sequential reference implementation."""

from collections import Counter

import pytest
from pyspark import TaskContext

from editscreen.jobs.hourly import rebuild_blocklist_hourly
from editscreen.model.scoring import with_score
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.intervals import with_time_interval
from editscreen.operators.screening import (
    grow_blocklist_from_flags,
    screen_with_feedback,
    with_verdict,
)
from editscreen.plans import inputs, screening
from editscreen.sources.filter_files import load_filter
from editscreen.sources.scratch import materialize
from editscreen.streaming.runs import Run
from tests import by_hand
from tests.by_hand import ReferenceBloomFilter
from tests.support import (
    Interrupted,
    assert_same_rows,
    read_deployed_blocklist,
    inject_failure,
    set_bits,
    read_table_rows,
)

VERDICT_COLUMNS = ("edit_id", "username", "score", "verdict")


def test_feedback_blocks_account_only_after_it_is_flagged(spark):
    edits = [
        (1, "SeedBot", 0.05),
        (2, "ann", 0.2),
        (3, "newbot", 0.21),
        (4, "newbot", 0.01),
        (5, "ann", 0.1),
    ]
    scored = spark.createDataFrame(
        edits, "edit_id BIGINT, username STRING, score DOUBLE"
    )
    blocklist = BloomFilter.of(
        scored.filter("edit_id = 1"), "username", FilterShape.sized_for(100)
    )

    def collect_verdicts(df):
        return [row.verdict for row in sorted(df.collect())]

    static_df = with_verdict(blocklist.probe(scored, "username", "edit_id"))
    assert collect_verdicts(static_df) == [
        "blocked",
        "passed",
        "flagged",
        "passed",
        "passed",
    ]
    growing_filter = grow_blocklist_from_flags(scored, blocklist)
    assert collect_verdicts(screen_with_feedback(scored, growing_filter)) == [
        "blocked",
        "passed",
        "flagged",
        "blocked",
        "passed",
    ]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_static_and_adaptive_screens_match_reference_and_updated_filter_is_saved(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    edits = by_hand.build_timed_edits(read_table_rows(data_dir, "edit_events"))
    trees = read_table_rows(data_dir, "model_trees")
    bloom = read_deployed_blocklist(data_dir)
    expected_static, expected_adaptive = (
        by_hand.screen_edits(edits, trees, bloom, feedback)
        for feedback in (False, True)
    )
    assert_same_rows(
        screening.screen_edits(spark, data_dir),
        by_hand.columns(expected_static, *VERDICT_COLUMNS),
    )
    adaptive_df = screening.adaptive_screen(spark, data_dir, str(tmp_path))
    assert_same_rows(adaptive_df, by_hand.columns(expected_adaptive, *VERDICT_COLUMNS))
    assert set_bits(load_filter(spark, str(tmp_path))) == bloom.bits


def test_verdicts_are_unchanged_when_tasks_fail_mid_scan_and_retry(
    spark, odd_tables, large_scale_plans
):
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[: len(batch) // 2]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("this stands for a lost executor")
            yield batch[len(batch) // 2 :]

    edits = inputs.edits(spark, odd_tables)
    edits_with_intervals = with_time_interval(
        edits.mapInArrow(fail_on_first_attempt, edits.schema)
    )
    scored = materialize(
        with_score(edits_with_intervals, inputs.load_deployed_model(spark, odd_tables))
    )
    verdicts = screen_with_feedback(
        scored,
        grow_blocklist_from_flags(
            scored, inputs.load_deployed_filter(spark, odd_tables)
        ),
    )
    assert_same_rows(
        verdicts.select(*VERDICT_COLUMNS),
        screening.adaptive_screen(spark, odd_tables).collect(),
    )


def test_edge_case_tables_cover_every_false_positive_cause(spark, odd_tables):
    causes = {
        row.cause
        for row in screening.wrongly_blocked_users(spark, odd_tables).collect()
    }
    assert causes == {"saved_filter", "model", "collision"}


def test_exact_screen_saves_known_and_flagged_usernames(spark, odd_tables, tmp_path):
    flagged = screening.exact_blocklist_screen(spark, odd_tables, str(tmp_path)).filter(
        "verdict = 'flagged'"
    )
    expected = (
        flagged.select("username")
        .union(inputs.load_bot_names(spark, odd_tables))
        .collect()
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "v000001")).select("username"), expected
    )


def reference_rebuild(data_dir):
    scores = dict(
        by_hand.columns(read_table_rows(data_dir, "logged_scores"), "edit_id", "score")
    )
    events = [
        e
        for e in read_table_rows(data_dir, "edit_events")
        if None not in (e["bot"], scores.get(e["edit_id"]))
    ]
    flagged_usernames, hourly_rows = set(), []
    for hour in sorted({by_hand.window_start(event, 3600) for event in events}):
        bloom, username_count, counts = (
            ReferenceBloomFilter.holding(flagged_usernames),
            len(flagged_usernames),
            Counter(),
        )
        for event in (
            event for event in events if by_hand.window_start(event, 3600) == hour
        ):
            username = event["user"] or ""
            verdict = (
                "blocked"
                if username in bloom
                else "flagged" if scores[event["edit_id"]] > 0.2 else "passed"
            )
            counts.update(
                {verdict: 1, "humans": int(verdict == "blocked" and not event["bot"])}
            )
            if verdict == "flagged":
                flagged_usernames.add(username)
        hourly_rows.append(
            (
                hour,
                username_count,
                bloom.size,
                *(counts[key] for key in ("blocked", "flagged", "passed", "humans")),
            )
        )
    return hourly_rows, ReferenceBloomFilter.holding(flagged_usernames)


@pytest.mark.parametrize("tables", ["small_tables", "empty_tables"])
def test_hourly_rebuild_matches_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    assert_same_rows(
        screening.hourly_blocklist_rebuild(spark, data_dir),
        reference_rebuild(data_dir)[0],
    )


def test_hourly_rebuild_resumes_from_last_completed_hour(
    spark, odd_tables, tmp_path, either_scale
):
    scored = inputs.load_logged_predictions(spark, odd_tables)
    with pytest.raises(Interrupted):
        rebuild_blocklist_hourly(
            scored, inject_failure(Run(spark, str(tmp_path)), "record", call=3)
        )
    run = Run(spark, str(tmp_path))
    expected_rows, expected_filter = reference_rebuild(odd_tables)
    assert run.progress.step == expected_rows[1][0]
    assert_same_rows(rebuild_blocklist_hourly(scored, run), expected_rows)
    assert (
        set_bits(load_filter(spark, run.path("blocklists", expected_rows[-1][0])))
        == expected_filter.bits
    )
