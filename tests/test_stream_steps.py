"""Tests for splitting streams into steps: ordering, step size, budgets and state retained on resume."""

import math
import os
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from editscreen import schemas
from editscreen.model.artifacts import Artifacts
from editscreen.model.trees import constant_tree
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.plans import ingestion, inputs, screening_sql, streams_sql
from editscreen.session import MIN_SLICE_ROWS, STEP_ROWS
from editscreen.sources.streams import archive_stream, folder_stream
from editscreen.streaming import steps
from editscreen.streaming.capture import capture_lines
from editscreen.streaming.intervals import track_intervals
from editscreen.streaming.relay import relay_feed
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import AdaptiveScreen, RefreshingScreen
from tests import by_hand
from tests.inbox import make_edit_line, count_committed_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_deployed_blocklist,
    inject_failure,
    get_physical_plan,
    settings,
    read_table_rows,
)


def test_relayed_files_match_backfill_regardless_of_file_order(
    spark, odd_tables, lines, tmp_path
):
    lines.deliver(*batched(read_table_rows(odd_tables, "feed_lines"), 75))
    relayed = relay_feed(
        folder_stream(spark, str(lines.folder), schemas.LINES, live=False), lines.run()
    )
    first_id_by_file = relayed.groupBy("_metadata.file_name").min("line_id").collect()
    for name, first_id in first_id_by_file:
        os.utime(f"{lines.run().path('lines')}/{name}", (10**9 - first_id,) * 2)
    source = folder_stream(
        spark, lines.run().path("lines"), schemas.LINES, live=False, files_per_batch=1
    )

    captured = capture_lines(
        source, Run(spark, str(tmp_path / "capture")), sample_rate=1
    )
    assert len(first_id_by_file) > 1
    assert_same_rows(
        captured.drop("received_at"),
        ingestion.backfill_training_table(spark, odd_tables).collect(),
    )

    deployed_artifacts = inputs.load_deployed_model(
        spark, odd_tables
    ), inputs.load_deployed_filter(spark, odd_tables)
    verdicts = AdaptiveScreen(
        Run(spark, str(tmp_path / "screen")), *deployed_artifacts
    ).lines(source, sample_rate=1)
    edits = by_hand.build_timed_edits(
        by_hand.parse_events(line.asDict() for line in sorted(relayed.collect()))
    )
    expected = by_hand.screen_edits(
        edits,
        read_table_rows(odd_tables, "model_trees"),
        read_deployed_blocklist(odd_tables),
        feedback=True,
    )
    assert_same_rows(
        verdicts.select("line_id", "verdict"),
        by_hand.columns(expected, "edit_id", "verdict"),
    )


def test_out_of_order_batch_raises_before_writing(lines):
    rows = [make_edit_line(line_id, line_id) for line_id in range(6)]
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        capture_lines(
            lines.deliver(rows[1:4], [], [rows[0], *rows[4:]]),
            lines.run(),
            sample_rate=1,
        )
    assert_same_rows(lines.run().read("edits", "line_id BIGINT"), [(1,), (2,), (3,)])


def test_unordered_archive_splits_into_at_least_twenty_steps_and_survives_restarts(
    spark, odd_tables, events
):
    rows = read_table_rows(odd_tables, "edit_events")
    events.deliver(rows[::3], rows[1::3], rows[2::3])
    stream = archive_stream(spark, str(events.folder), schemas.EDIT_EVENTS, ["edit_id"])
    for method, failing_call in (("record", 8), ("append", 5)):
        with settings(spark, {STEP_ROWS: "17"}), pytest.raises(
            StreamingQueryException, match="Interrupted"
        ):
            track_intervals(stream, inject_failure(events.run(), method, failing_call))
    assert_matches_sql(
        track_intervals(stream, events.run()), streams_sql.INTERVALS, odd_tables
    )
    assert count_committed_batches(events.run()) == events.run().progress.step + 1 >= 20


def test_ordered_archive_streams_in_place_in_multiple_micro_batches(
    spark, odd_tables, events
):
    events.deliver(*batched(read_table_rows(odd_tables, "edit_events"), 134))
    stream = archive_stream(spark, str(events.folder), schemas.EDIT_EVENTS, ["edit_id"])
    assert_matches_sql(
        track_intervals(stream, events.run()), streams_sql.INTERVALS, odd_tables
    )
    assert count_committed_batches(events.run()) == events.run().history().count() == 3

    batch_sizes = []
    unordered_stream = archive_stream(spark, str(events.folder), schemas.EDIT_EVENTS)
    steps.run_stream(
        unordered_stream,
        events.run(fresh=True),
        lambda _, batch: batch_sizes.append(batch.count()),
    )
    assert batch_sizes == [134, 134, 132]


@pytest.mark.parametrize(
    ("grace", "later_lines"),
    [(0.5, []), (math.inf, [{**make_edit_line(99, 5), "value": "junk"}])],
)
def test_live_capture_over_budget_stops_on_idle_timeout_or_any_later_line(
    spark, lines, monkeypatch, grace, later_lines
):
    monkeypatch.setattr(steps, "GRACE_SECONDS", grace)
    lines.deliver([make_edit_line(line_id, 0) for line_id in range(10)] + later_lines)
    captured = capture_lines(
        folder_stream(spark, str(lines.folder), schemas.LINES), lines.run(), 1, budget=5
    )
    assert captured.count() == 10 and lines.run().progress.finished


def test_resumed_screen_keeps_original_model_and_threshold(spark, odd_tables, events):
    rows = read_table_rows(odd_tables, "edit_events")
    blocklist = inputs.load_deployed_filter(spark, odd_tables)
    stream = events.deliver(rows[:200], rows[200:])
    failing_run = inject_failure(events.run(), "append", call=1)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        AdaptiveScreen(
            failing_run, inputs.load_deployed_model(spark, odd_tables), blocklist
        ).events(stream)
    verdicts = AdaptiveScreen(
        events.run(), [constant_tree(-9.0)], blocklist, threshold=0.9
    ).events(stream)
    assert_matches_sql(verdicts, screening_sql.ADAPTIVE_VERDICTS, odd_tables)


def test_large_step_reuses_new_bits_broadcast_across_hashes(
    spark, odd_tables, events, monkeypatch
):
    run = events.run()
    blocklist = inputs.load_deployed_filter(spark, odd_tables)
    plans = {}

    def capture_plan_and_append(name, step, rows):
        plans[name] = get_physical_plan(rows), rows.sparkSession
        return Run.append(run, name, step, rows)

    monkeypatch.setattr(run, "append", capture_plan_and_append)
    screen = AdaptiveScreen(
        run, inputs.load_deployed_model(spark, odd_tables), blocklist
    )
    with settings(spark, {MIN_SLICE_ROWS: "200"}):
        verdicts = screen.events(
            events.deliver(read_table_rows(odd_tables, "edit_events"))
        )
    assert_matches_sql(verdicts, screening_sql.ADAPTIVE_VERDICTS, odd_tables)
    plan, session = plans["verdicts"]
    assert plan.count("ReusedExchange [_new") == blocklist.shape.hash_count - 1 > 0
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_releases_are_pinned_apply_from_first_id_and_are_skipped_if_corrupt(
    spark, odd_tables, events, tmp_path, caplog
):
    artifacts = Artifacts(spark, str(tmp_path / "kit"))
    rows = read_table_rows(odd_tables, "edit_events")
    artifacts.publish(model=inputs.load_deployed_model(spark, odd_tables))
    stream = events.deliver(rows[:200], rows[200:])
    with pytest.raises(StreamingQueryException, match="no usable release"):
        RefreshingScreen(events.run(), artifacts).events(stream)
    artifacts.publish(blocklist=inputs.load_deployed_filter(spark, odd_tables))
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        RefreshingScreen(
            inject_failure(events.run(), "append", call=1), artifacts
        ).events(stream)

    empty_filter = BloomFilter.empty(spark, FilterShape.sized_for(10))
    artifacts.publish(blocklist=empty_filter)
    artifacts.publish([constant_tree(9.0)], first_id=rows[300]["edit_id"])
    artifacts.publish(blocklist=empty_filter)
    (tmp_path / "kit/blocklist/v000003/filter.json").write_text("{")
    verdicts = RefreshingScreen(events.run(), artifacts).events(stream).collect()
    for row in verdicts:
        release_index = sum(
            row.edit_id >= rows[start]["edit_id"] for start in (200, 300)
        )
        assert (row.model_version, row.filter_version) == [(1, 1), (1, 2), (2, 2)][
            release_index
        ]
    assert {row.filter_version for row in verdicts if row.verdict == "blocked"} == {1}
    assert {row.verdict for row in verdicts if row.model_version == 2} == {"flagged"}
    assert "filter_version=3" in caplog.text
