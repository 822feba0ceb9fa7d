"""Tests for title state TTL in capture and screen jobs, using synthetic edits and a reference with no eviction."""

import json
import random
from datetime import timedelta
from itertools import batched

import pytest

from editscreen.cli import parse_arguments
from editscreen.plans import inputs, streams_sql
from editscreen.streaming.capture import capture_lines
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import AdaptiveScreen
from editscreen.streaming.titles import STATE_CHECKPOINT
from tests import by_hand, invented
from tests.inbox import Inbox
from tests.support import assert_matches_sql, assert_same_rows, read_table_rows

# The first two-minute state window starts ten seconds after ``invented.START``.
PERIOD, WINDOW_START = 120, 10


def edit_lines(arrivals):
    """Build edit lines from (title, arrival offset in seconds) pairs, with timestamps giving distinct intervals."""
    return [
        {
            "line_id": line_id,
            "received_at": invented.START
            + timedelta(seconds=WINDOW_START + offset_seconds),
            "value": json.dumps({"title": title, "bot": True, "timestamp": line_id**3}),
        }
        for line_id, (title, offset_seconds) in enumerate(arrivals)
    ]


def reference_intervals(rows):
    last_seen, watermark = {}, rows[0]["received_at"]
    for edit in by_hand.build_timed_edits(by_hand.parse_events(rows)):
        watermark = max(watermark, edit["received_at"])
        idle_time, last_seen[edit["title"]] = (
            watermark - last_seen.get(edit["title"], watermark),
            watermark,
        )
        yield edit["line_id"], (
            edit["time_interval"] if idle_time <= timedelta(seconds=PERIOD) else None
        )


def captured_intervals(inbox, *batches, forget_after=PERIOD):
    captured_df = capture_lines(
        inbox.deliver(*batches), inbox.run(), sample_rate=1, forget_after=forget_after
    )
    return captured_df.select("line_id", "time_interval")


def test_evicts_expired_state_and_keeps_intervals_exact_with_arrival_jitter(lines):
    rng = random.Random(3)
    recurring_titles = [None, "", *map(str, range(25))]
    titles = (
        f"once {n}" if n % 2 else rng.choice(recurring_titles) for n in range(600)
    )
    rows = edit_lines(
        (title, 3 * n - rng.uniform(0, 2 * PERIOD)) for n, title in enumerate(titles)
    )
    assert_same_rows(
        captured_intervals(lines, *batched(rows, 75)), reference_intervals(rows)
    )
    state_df = lines.spark.read.load(lines.run().path(STATE_CHECKPOINT), "statestore")
    assert {f"once {n}" for n in range(300)}.isdisjoint(
        row.key.title for row in state_df.collect()
    )


@pytest.mark.parametrize("step_size", [2, 6])
def test_out_of_order_arrivals_do_not_move_watermark_back(lines, step_size):
    rows = edit_lines(
        [
            ("gone", 0),
            ("kept", 500),
            ("gone", 1),
            ("kept", -9000),
            ("gone", 620),
            ("kept", 621),
        ]
    )
    intervals_df = captured_intervals(lines, *batched(rows, step_size))
    assert_same_rows(
        intervals_df.filter("time_interval IS NOT NULL"), [(3, 26.0), (4, 56.0)]
    )


def test_resumed_run_retains_ttl_and_invalid_ttl_is_not_persisted(lines):
    rows = edit_lines([("A", 0), ("B", 0), ("A", PERIOD), ("B", PERIOD + 0.000001)])
    with pytest.raises(ValueError, match="cannot be forgotten"):
        captured_intervals(lines, forget_after=-1)
    captured_intervals(lines, rows[:2])
    resumed_df = captured_intervals(lines, rows[2:], forget_after=None)
    assert_same_rows(resumed_df, [(0, None), (1, None), (2, 8.0), (3, None)])


def test_screen_with_ttl_recovers_from_crashes(spark, odd_tables, events):
    model = inputs.load_deployed_model(spark, odd_tables)
    blocklist = inputs.load_deployed_filter(spark, odd_tables)

    def run_screen(stream, run):
        return AdaptiveScreen(run, model, blocklist, forget_after=3600).events(stream)

    verdicts_df = events.play_with_crashes(
        run_screen, read_table_rows(odd_tables, "edit_events")
    )
    assert_matches_sql(verdicts_df, streams_sql.VERDICTS_WITH_TITLE_TTL, odd_tables)


def test_exported_title_state_preserves_arrival_times_and_watermark(
    spark, tmp_path_factory
):
    initial_arrivals = [("idle", 0), ("stored", 50), ("other", 60), ("last", 130)]
    rows = edit_lines([*initial_arrivals, ("last", 5), ("idle", 10), ("stored", 170)])
    titles_dir = tmp_path_factory.mktemp("titles")
    result_dfs = []
    for batches, titles_arg in [
        (batched(rows[:4], 1), ""),
        ([rows[4:]], f"--titles {titles_dir}"),
    ]:
        inbox = Inbox(spark, tmp_path_factory.mktemp("job"), "edit_lines")
        inbox.deliver(*batches)
        source_args = f"--source {inbox.folder} --once --files-per-batch 1 --rate 1"
        capture_command = f"capture {source_args} --output {inbox.output} --forget-after {PERIOD} {titles_arg}"
        for command_line in (
            capture_command,
            f"export-titles --run {inbox.output} --output {titles_dir}",
        ):
            args = parse_arguments(command_line.split())
            args.job(spark, args)
        result_dfs.append(
            Run(spark, inbox.output).read(
                "edits", "line_id BIGINT, time_interval DOUBLE"
            )
        )
    assert_same_rows(result_dfs[0].union(result_dfs[1]), reference_intervals(rows))
    assert result_dfs[1].filter("time_interval IS NOT NULL").count() == 2
