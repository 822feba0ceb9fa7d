"""Tests for range-based reads of unordered files, capture budgets, and text line numbering."""

import os
from itertools import batched

import pytest
from pyspark.errors import StreamingQueryException

from editscreen import schemas
from editscreen.plans import streams_sql
from editscreen.session import BATCH_BYTES, STEP_ROWS
from editscreen.sources.streams import archive_stream, folder_stream, text_stream
from editscreen.streaming.capture import capture_lines
from editscreen.streaming.intervals import track_intervals
from editscreen.streaming.relay import relay_feed
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import run_stream
from tests import invented
from tests.inbox import make_edit_line, count_committed_batches
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    inject_failure,
    get_physical_plan,
    settings,
    read_table_rows,
)


def expected_intervals(count):
    return [(n, 2.0 * n - 1 if n else None) for n in range(count)]


@pytest.mark.parametrize("live", [False, True])
def test_relay_backlog_is_committed_in_bounded_micro_batches(
    spark, lines, tmp_path, live
):
    feed = [
        {**line, "value": f"data: {line['value']}"}
        for line in (make_edit_line(n, n // 10) for n in range(410))
    ]
    lines.deliver(*batched(feed, 50))
    relay_feed(
        folder_stream(spark, str(lines.folder), schemas.LINES, live=False), lines.run()
    )
    relayed = folder_stream(spark, lines.run().path("lines"), schemas.LINES, live)
    run = Run(spark, f"{tmp_path}/job")
    with settings(spark, {STEP_ROWS: "150"}):
        captured = capture_lines(relayed, run, sample_rate=1, budget=399)
    assert_same_rows(
        captured.select("line_id", "time_interval"), expected_intervals(400)
    )
    batch_sizes = [step.counts["total_edits"] for step in run.history().collect()]
    assert (
        count_committed_batches(run) == len(batch_sizes) == 3 and max(batch_sizes) < 200
    )


def test_folder_stream_reads_large_out_of_order_files_in_bounded_ranges(spark, lines):
    rows = [make_edit_line(n, n // 10) for n in range(400)]
    lines.deliver(rows[20:], rows[:20])
    with settings(spark, {STEP_ROWS: "150"}):
        stream = folder_stream(spark, str(lines.folder), schemas.LINES, live=False)
        captured = capture_lines(stream, lines.run(), sample_rate=1)
    assert_same_rows(
        captured.select("line_id", "time_interval"), expected_intervals(400)
    )
    step_sizes = [
        step.counts["total_edits"] for step in lines.run().history().collect()
    ]
    assert len(step_sizes) == 3 and max(step_sizes) < 200


def test_text_feed_is_relayed_and_captured_exactly_once_across_restart(
    spark, lines, tmp_path
):
    def write_feed_file(name, event_ids):
        events = (
            f"event: message\r\ndata: {make_edit_line(n, 0)['value']}\r\n\r\n"
            for n in event_ids
        )
        (lines.folder / name).write_text("".join(events), newline="")
        lines.date(name)

    def run_capture():
        relayed = folder_stream(
            spark,
            lines.run().path("lines"),
            schemas.LINES,
            live=False,
            files_per_batch=1,
        )
        return capture_lines(relayed, Run(spark, f"{tmp_path}/capture"), sample_rate=1)

    feed = text_stream(spark, str(lines.folder), live=False, files_per_batch=1)
    assert relay_feed(feed, lines.run()).isEmpty() and run_capture().isEmpty()
    for name, event_ids in {"c": range(30), "b": (), "a": range(30, 40)}.items():
        write_feed_file(name, event_ids)
    with pytest.raises(StreamingQueryException, match="Interrupted"):
        relay_feed(feed, inject_failure(lines.run(), "record", call=1))
    assert run_capture().count() == 30

    relayed = relay_feed(feed, lines.run())
    assert_same_rows(
        relayed.select("line_id", "value"),
        [(3 * n + 1, make_edit_line(n, 0)["value"]) for n in range(40)],
    )
    assert lines.run().total("payloads") == 40
    expected = [(3 * n + 1, interval) for n, interval in expected_intervals(40)]
    assert_same_rows(run_capture().select("line_id", "time_interval"), expected)


def test_resumed_archive_stream_reads_only_new_files(spark, tmp_path):
    (archive_dir := tmp_path / "odd name 100%").mkdir()
    for name, line_ids in {"b": range(5), "none": (), "a": range(5, 6)}.items():
        invented.write_table(
            archive_dir / f"{name}.parquet",
            "edit_lines",
            [make_edit_line(n, n) for n in line_ids],
        )
        stream = archive_stream(spark, str(archive_dir), schemas.LINES, ["line_id"])
        captured = capture_lines(
            stream, Run(spark, str(tmp_path / "capture")), sample_rate=1
        )
    assert_same_rows(captured.select("line_id", "time_interval"), expected_intervals(6))


def test_files_overlapping_every_range_are_repartitioned_once(
    spark, odd_tables, events
):
    rows = read_table_rows(odd_tables, "edit_events")
    dir_listings = []
    events.deliver(rows[::2], rows[1::2])
    total_bytes = sum(file.stat().st_size for file in events.folder.iterdir())
    stream = archive_stream(spark, str(events.folder), schemas.EDIT_EVENTS, ["edit_id"])
    with settings(spark, {BATCH_BYTES: str(total_bytes // 5 + 1)}):
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            track_intervals(stream, inject_failure(events.run(), "record", call=3))
        run = events.run(
            on_progress=lambda _: dir_listings.append(
                os.listdir(run.path("laid_out", 0))
            )
        )
        assert_matches_sql(
            track_intervals(stream, run), streams_sql.INTERVALS, odd_tables
        )
    assert {name for name in dir_listings[0] if name.startswith("part")} == {
        "part=2",
        "part=3",
        "part=4",
    }
    assert run.steps_of("laid_out") == []


@pytest.mark.parametrize("count", [3_000, 60_000])
def test_rows_scanned_for_capture_budget_are_independent_of_table_size(
    spark, lines, count
):
    scans = []

    def record_scan(raw_df):
        scans.append((raw_df.count(), get_physical_plan(raw_df)))
        return raw_df

    lines.deliver([make_edit_line(n, n // 4) for n in range(count)])
    stream = archive_stream(
        spark, str(lines.folder), schemas.LINES, ["received_at", "line_id"]
    )
    captured = capture_lines(
        stream.transform(record_scan), lines.run(), sample_rate=0.2, budget=100
    )
    [(rows_read, plan)] = scans
    assert (
        rows_read == 625
        and "LessThan(received_at" in plan.partition("PushedFilters")[2]
    )
    assert 100 <= captured.count() < 110 and lines.run().progress.finished


def test_budgeted_capture_reads_past_first_range_to_complete_last_batch(spark, lines):
    lines.deliver([make_edit_line(n, 5 * (n // 30)) for n in range(600)])
    stream = archive_stream(
        spark, str(lines.folder), schemas.LINES, ["received_at", "line_id"]
    )
    captured = capture_lines(stream, lines.run(), sample_rate=1, budget=8)
    assert_same_rows(
        captured.select("line_id", "time_interval"), expected_intervals(30)
    )
    assert lines.run().progress.finished


@pytest.mark.parametrize(("files_per_batch", "batches"), [(None, 1), (2, 3)])
def test_text_line_ids_are_sequential_across_partitions_and_batches(
    spark, lines, files_per_batch, batches
):
    texts = [f"line {n}" if n % 50 else "" for n in range(3000)]
    for name, (start, stop) in zip(
        "dbeac", [(0, 10), (10, 2000), (2000, 2000), (2000, 2000), (2000, 3000)]
    ):
        (lines.folder / name).write_text(
            "".join(f"{text}\n" for text in texts[start:stop])
        )
        lines.date(name)

    def write_batch(step, batch_df):
        assert batch_df.isEmpty() or batch_df.rdd.getNumPartitions() > 4
        run.append("lines", step, batch_df.select("line_id", "value"))
        run.record(step, {})

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        stream, run = (
            text_stream(spark, str(lines.folder), False, files_per_batch),
            lines.run(),
        )
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            run_stream(stream, inject_failure(run, "append", call=batches), write_batch)
        run_stream(stream, run := lines.run(), write_batch)
    assert_same_rows(
        run.read("lines", "line_id BIGINT, value STRING"), enumerate(texts)
    )
    assert count_committed_batches(run) == batches
