"""Tests for streaming jobs against non-streaming reference implementations, across batches, crashes and restarts."""

from collections import Counter
from itertools import accumulate, batched

import pytest

from editscreen import schemas
from editscreen.plans import ingestion, inputs, screening_sql, streams, streams_sql
from editscreen.sources.filter_files import load_filter
from editscreen.sources.streams import folder_stream, socket_stream, text_stream
from editscreen.streaming.capture import capture_lines
from editscreen.streaming.intervals import track_intervals, track_recent_intervals
from editscreen.streaming.learning import grow_blocklist, screen_signatures
from editscreen.streaming.monitors import monitor_filter, monitor_lines
from editscreen.streaming.relay import relay_feed
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import AdaptiveScreen
from tests import by_hand, invented
from tests.inbox import make_edit_line
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    read_deployed_blocklist,
    set_bits,
    read_table_rows,
)

CAPTURED_COLUMNS = "edit_id title username timestamp bot time_interval comment edit_size formatted_time".split()


def sampled_edits(spark, data_dir):
    sample_by_id = dict(ingestion.sample_lines(spark, data_dir).collect())
    sampled_lines = [
        line
        for line in read_table_rows(data_dir, "edit_lines")
        if line["line_id"] in sample_by_id
    ]
    return by_hand.build_timed_edits(by_hand.parse_events(sampled_lines))


def test_relay_resumes_and_feeds_capture(spark, odd_tables, lines, tmp_path):
    feed = read_table_rows(odd_tables, "feed_lines")
    relay_feed(lines.deliver(feed[:50], feed[50:100]), lines.run())
    relayed = relay_feed(lines.deliver(feed[100:]), lines.run())
    assert_matches_sql(
        relayed.selectExpr("line_id", "value AS payload"),
        streams_sql.PAYLOADS,
        odd_tables,
    )

    source = folder_stream(spark, lines.run().path("lines"), schemas.LINES, live=False)
    captured = capture_lines(
        source, Run(spark, str(tmp_path / "capture")), sample_rate=1
    )
    assert_same_rows(
        captured.drop("received_at"),
        ingestion.backfill_training_table(spark, odd_tables).collect(),
    )


def test_line_counts_survive_crashes(odd_tables, lines):
    line_counts = lines.play_with_crashes(
        monitor_lines, read_table_rows(odd_tables, "edit_lines")
    )
    assert_matches_sql(line_counts, streams_sql.LINES_PER_BATCH, odd_tables)


def test_running_totals_survive_crashes_and_are_reported_per_batch(
    spark, odd_tables, events
):
    def run_job(stream, run):
        return monitor_filter(
            stream, run, inputs.load_deployed_filter(spark, odd_tables)
        )

    totals = events.play_with_crashes(
        run_job, read_table_rows(odd_tables, "edit_events"), ["record"]
    )
    assert_matches_sql(totals, streams_sql.FILTER_TOTALS, odd_tables)
    history = events.run().history().orderBy("step").collect()
    running_totals = list(accumulate(step.counts["bot_edits"] for step in history))
    assert [step.totals["bot_edits"] for step in history] == running_totals


def test_intervals_survive_crashes(odd_tables, events, either_scale):
    intervals = events.play_with_crashes(
        track_intervals, read_table_rows(odd_tables, "edit_events")
    )
    assert_matches_sql(intervals, streams_sql.INTERVALS, odd_tables)


def test_expiring_intervals_survive_crashes(odd_tables, events):
    rows = sorted(
        read_table_rows(odd_tables, "edit_events"), key=lambda row: row["received_at"]
    )
    assert_matches_sql(
        events.play_with_crashes(track_recent_intervals, rows),
        streams_sql.RECENT_INTERVALS,
        odd_tables,
    )


def test_capture_survives_crashes_and_fresh_run_overwrites_output(
    spark, odd_tables, lines
):
    expected = sampled_edits(spark, odd_tables)
    captured = lines.play_with_crashes(
        capture_lines,
        read_table_rows(odd_tables, "edit_lines"),
        ["append_csv", "record"],
    )
    assert_same_rows(
        captured.drop("received_at"), by_hand.columns(expected, *CAPTURED_COLUMNS)
    )
    records = by_hand.columns(expected, *CAPTURED_COLUMNS[1:])
    expected_csv_rows = [
        ["" if value is None else str(value) for value in row] for row in records
    ]
    assert sorted(
        read_csv_records(lines.run().path("training_csv"), invented.CSV_HEADER)
    ) == sorted(expected_csv_rows)
    bot_count = sum(edit["bot"] for edit in expected)
    totals = lines.run().progress.totals
    assert totals == {
        "total_edits": len(expected),
        "bot_edits": bot_count,
        "human_edits": len(expected) - bot_count,
    }

    assert (
        capture_lines(lines.deliver(), lines.run(fresh=True), sample_rate=0).count()
        == 0
    )
    assert read_csv_records(lines.run().path("training_csv"), invented.CSV_HEADER) == []


@pytest.mark.parametrize(
    ("budget", "captured"), [(3, 3), (4, 7), (5, 7), (8, 9), (50, 10)]
)
def test_capture_stops_after_completing_batch_that_exhausts_budget(
    lines, budget, captured
):
    rows = [
        make_edit_line(line_id, offset_seconds)
        for line_id, offset_seconds in enumerate([0, 1, 4.999, 5, 6, 7, 9, 10, 11, 30])
    ]
    for batches in ([rows[:3], rows[3:5]], [rows[5:8], rows[8:]], []):
        result = capture_lines(
            lines.deliver(*batches), lines.run(), sample_rate=1, budget=budget
        )
    assert_same_rows(result.select("line_id"), zip(range(captured)))
    assert (
        len(read_csv_records(lines.run().path("training_csv"), invented.CSV_HEADER))
        == captured
    )
    assert lines.run().progress.finished == (captured < len(rows))


def test_live_capture_of_raw_text_assigns_line_ids_and_stops_automatically(
    spark, lines
):
    for file_index, chunk in enumerate(batched(range(40), 10)):
        (lines.folder / f"{file_index}.txt").write_text(
            "".join(f"{make_edit_line(n, 0)['value']}\nbroken\n" for n in chunk)
        )
        lines.date(f"{file_index}.txt")
    stream = text_stream(spark, str(lines.folder), files_per_batch=1)
    captured = capture_lines(stream, lines.run(), sample_rate=1, budget=15)
    assert [row.time_interval for row in sorted(captured.collect())] == [
        None,
        *(2.0 * n - 1 for n in range(1, 20)),
    ]


def test_socket_source_has_same_schema_as_text_file_source(spark, lines):
    # The stream is defined but never started, so nothing connects to this dummy address.
    socket_source = socket_stream(spark, "feed.invalid", 9001)
    file_source = text_stream(spark, str(lines.folder))
    assert (
        socket_source.live
        and socket_source.is_bare_text
        and socket_source.rows.dtypes == file_source.rows.dtypes
    )


@pytest.mark.parametrize("tables", ["medium_tables", "empty_tables"])
def test_sampled_queries_match_reference_on_same_sample(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    edits = sampled_edits(spark, data_dir)
    assert_same_rows(
        streams.capture_stream(spark, data_dir),
        by_hand.columns(edits, *CAPTURED_COLUMNS),
    )

    screened = by_hand.screen_edits(
        edits,
        read_table_rows(data_dir, "model_trees"),
        read_deployed_blocklist(data_dir),
        feedback=True,
    )
    columns = [
        name for name in (*CAPTURED_COLUMNS, "score", "verdict") if name != "bot"
    ]
    assert_same_rows(
        streams.screen_stream(spark, data_dir), by_hand.columns(screened, *columns)
    )

    batch_sizes = Counter(by_hand.window_start(edit, 5) for edit in edits)
    bot_counts = Counter(by_hand.window_start(edit, 5) for edit in edits if edit["bot"])
    running_totals = accumulate(batch_sizes.values())
    batches = [
        (start, n, bot_counts[start], n - bot_counts[start], total)
        for (start, n), total in zip(batch_sizes.items(), running_totals)
    ]
    assert_same_rows(streams.capture_until_budget(spark, data_dir), batches)
    within_budget = [b for b in batches if b[4] - b[1] < 300]
    assert_same_rows(
        streams.capture_until_budget(spark, data_dir, budget=300), within_budget
    )


def deployed_screen(spark, data_dir, run):
    return AdaptiveScreen(
        run,
        inputs.load_deployed_model(spark, data_dir),
        inputs.load_deployed_filter(spark, data_dir),
    )


def test_line_screen_verdicts_filter_and_csv_survive_crashes(spark, odd_tables, lines):
    def run_job(stream, run):
        return deployed_screen(spark, odd_tables, run).lines(stream)

    verdicts = lines.play_with_crashes(
        run_job, read_table_rows(odd_tables, "edit_lines"), ["append", "append_csv"]
    )
    bloom = read_deployed_blocklist(odd_tables)
    run = lines.run()
    trees = read_table_rows(odd_tables, "model_trees")
    expected = by_hand.screen_edits(
        sampled_edits(spark, odd_tables), trees, bloom, feedback=True
    )
    expected_verdicts = by_hand.columns(expected, "edit_id", "score", "verdict")
    assert_same_rows(verdicts.select("line_id", "score", "verdict"), expected_verdicts)
    assert set_bits(load_filter(spark, run.path("blocklist"))) == bloom.bits
    assert (
        Counter(edit["verdict"] for edit in expected).items()
        <= run.progress.totals.items()
    )
    csv_scores = sorted(
        float(record[2])
        for record in read_csv_records(run.path("scored_csv"), invented.SCORED_HEADER)
    )
    assert csv_scores == pytest.approx(
        sorted(edit["score"] for edit in expected if edit["verdict"] != "blocked")
    )


def test_event_screen_verdicts_and_health_metrics_survive_crashes(
    spark, odd_tables, events, caplog
):
    def run_job(stream, run):
        return deployed_screen(spark, odd_tables, run).events(stream)

    verdicts = events.play_with_crashes(
        run_job, read_table_rows(odd_tables, "edit_events")
    )
    assert_matches_sql(verdicts, screening_sql.ADAPTIVE_VERDICTS, odd_tables)
    health = deployed_screen(spark, odd_tables, events.run()).health()
    progress = events.run().progress
    assert_matches_sql(health, streams_sql.SCREEN_HEALTH, odd_tables)
    latest_health = max(health.collect())
    reported_metrics = {**progress.totals, **progress.gauges}
    for metric in (
        "true_positives",
        "false_positives",
        "set_bits",
        "current_fp_rate",
        "overfull",
    ):
        assert reported_metrics[metric] == pytest.approx(latest_health[metric])
    assert latest_health.overfull and caplog.text.count("is overfull") == 1


def test_blocklist_updates_survive_crashes_and_are_published(spark, odd_tables, events):
    def run_job(stream, run):
        return grow_blocklist(
            stream, run, inputs.load_deployed_filter(spark, odd_tables)
        )

    rows = read_table_rows(odd_tables, "edit_events")
    bloom = read_deployed_blocklist(odd_tables)
    growth_report = events.play_with_crashes(run_job, rows, ["append_counts", "record"])
    assert_matches_sql(growth_report, streams_sql.BLOCKLIST_GROWTH, odd_tables)
    for username in {
        edit["username"] for edit in by_hand.build_timed_edits(rows) if edit["bot"]
    }:
        bloom.insert(username)
    assert set_bits(load_filter(spark, events.run().path("blocklist"))) == bloom.bits


def test_signature_hits_are_independent_of_batching_and_crashes(
    spark, odd_tables, events, request
):
    expected = streams.stream_signature_screen(spark, odd_tables).collect()
    request.getfixturevalue("large_scale_plans")

    def run_job(stream, run):
        return screen_signatures(
            stream, run, capacity=len(read_table_rows(odd_tables, "captured_edits"))
        )

    assert_same_rows(
        events.play_with_crashes(run_job, read_table_rows(odd_tables, "edit_events")),
        expected,
    )


def test_signature_screen_has_no_false_negatives_and_few_false_positives(
    spark, medium_tables
):
    edits = by_hand.build_timed_edits(read_table_rows(medium_tables, "edit_events"))
    results = sorted(streams.stream_signature_screen(spark, medium_tables).collect())
    assert [row[:3] for row in results] == [
        (edit["edit_id"], by_hand.signature(edit), edit["bot"]) for edit in edits
    ]
    expected_hits, first_probe_results = set(), {}
    for row in results:
        assert row.hit or row.signature not in expected_hits
        first_probe_results.setdefault(row.signature, row.hit)
        if row.bot or row.hit:
            expected_hits.add(row.signature)
    assert 0 < sum(first_probe_results.values()) / len(first_probe_results) < 0.11
