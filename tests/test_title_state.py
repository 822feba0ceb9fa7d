"""Tests for state persisted between steps: title state (in Spark's state store or a table) and filter snapshots."""

import math
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from editscreen.jobs.hourly import load_all_hours
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.plans import streams_sql
from editscreen.session import STATE_PARTITIONS
from editscreen.sources.filter_files import load_filter
from editscreen.sources.tables import read_table
from editscreen.streaming.intervals import track_intervals, track_recent_intervals
from editscreen.streaming.learning import grow_blocklist
from editscreen.streaming.runs import Run
from editscreen.streaming.snapshots import SnapshotStore
from editscreen.streaming.titles import (
    STATE_CHECKPOINT,
    StreamingTitleStore,
    export_titles,
    import_titles,
)
from tests import by_hand, invented
from tests.inbox import Inbox
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    inject_failure,
    settings,
    read_table_rows,
)


def edits(arrivals):
    """Build synthetic events from (title, arrival offset in seconds) pairs, using the index as ID and timestamp."""
    return [
        dict(
            edit_id=n,
            title=title,
            received_at=invented.START + timedelta(seconds=offset_seconds),
            timestamp=n,
            bot=True,
        )
        for n, (title, offset_seconds) in enumerate(arrivals)
    ]


def stored_titles(run):
    return {
        row.key.title
        for row in run.spark.read.format("statestore")
        .load(run.path(STATE_CHECKPOINT))
        .collect()
    }


def test_step_touches_few_state_keys_and_hot_key_only_once(spark, events):
    titles = [*map(str, range(3000)), "7", *["hot"] * 500, "9", "hot", "2999", None]
    rows = edits((title, 0) for title in titles)
    reports = []
    stream = events.deliver(rows[:3000], rows[3000:3001], rows[3001:3502], rows[3502:])
    intervals = track_intervals(stream, events.run(on_progress=reports.append))
    assert [report.gauges.get("titles_touched") for report in reports] == [
        None,
        3000,
        3,
        4,
    ]
    assert (
        reports[-1].gauges["titles_in_state"]
        == len(stored_titles(events.run()))
        == 3002
    )
    assert_same_rows(
        intervals.filter("edit_id > 3501"),
        [(3502, "hot", 2.0), (3503, "2999", 504.0), (3504, None, None)],
    )
    assert events.run().steps_of("titles/requests") == [2, 3]
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


@pytest.mark.parametrize("answers_stored", [False, True])
def test_intervals_survive_crash_before_state_commit(
    odd_tables, events, monkeypatch, answers_stored
):
    original_store_answers = StreamingTitleStore._store_answers
    rows = read_table_rows(odd_tables, "edit_events")

    def fail_before_commit(self, responses, batch_id):
        if answers_stored:
            original_store_answers(self, responses, batch_id)
        raise Interrupted

    stream = events.deliver(rows[:150], rows[150:170], rows[170:])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Interrupted"
    ):
        patch.setattr(StreamingTitleStore, "_store_answers", fail_before_commit)
        track_intervals(stream, events.run())
    assert_matches_sql(
        track_intervals(stream, events.run()), streams_sql.INTERVALS, odd_tables
    )


def test_title_state_expires_after_exactly_one_hour_and_is_evicted(events):
    arrivals = [
        ("kept", 0),
        ("late", 0),
        ("gone", 0),
        ("other", 3600),
        ("kept", 3600),
        ("late", 3600.000001),
    ]
    rows = edits([*arrivals, ("next hour", 7200), ("other", 7200)])
    intervals = track_recent_intervals(
        events.deliver(rows[:4], rows[4:6], rows[6:7], rows[7:]), events.run()
    )
    assert_same_rows(
        intervals.filter("time_interval IS NOT NULL"),
        [(4, "kept", 4.0), (7, "other", 4.0)],
    )
    assert stored_titles(events.run()) == {"kept", "late", "other", "next hour"}
    assert_same_rows(
        export_titles(events.run()),
        [("kept", 4.0), ("late", 5.0), ("next hour", 6.0), ("other", 7.0)],
    )


def test_long_step_accesses_state_only_for_titles_near_step_boundaries(events):
    early_arrivals = [
        ("idle", 0),
        ("short of it", 6399.999999),
        ("edge", 6400),
        (None, 9000),
        ("", 10_000),
    ]
    later_arrivals = [
        ("edge", 10_000),
        ("short of it", 10_000),
        (None, 10_001),
        ("", 13_600),
        ("idle", 20_000),
        ("end", 30_000),
    ]
    rows = edits(early_arrivals + later_arrivals)
    reports = []
    stream = events.deliver(rows[:5], [], [*rows[5:], rows[-1]])
    intervals = track_recent_intervals(stream, events.run(on_progress=reports.append))
    expected = [(5, "edge", 3.0), (7, None, 4.0), (8, "", 4.0), (10, "end", 0.0)]
    assert_same_rows(intervals.filter("time_interval IS NOT NULL"), expected)
    assert intervals.count() == 12
    assert (
        events.run()
        .read("titles/requests", "title STRING")
        .filter("title = 'idle'")
        .isEmpty()
    )
    assert stored_titles(events.run()) == {"edge", "short of it", None, ""}
    assert reports[-1].gauges["titles_touched"] == 7

    resumed_intervals = track_recent_intervals(
        events.deliver(edits([*early_arrivals, *later_arrivals, ("end", 33_600)])[-1:]),
        events.run(),
    )
    assert_same_rows(resumed_intervals.filter("edit_id = 11"), [(11, "end", 1.0)])
    assert stored_titles(events.run()) == {"end"}


def test_title_import_applies_once_and_export_includes_only_committed_steps(
    spark, events
):
    def make_state_df(rows):
        return spark.createDataFrame(rows, "title STRING, last_timestamp BIGINT")

    assert export_titles(events.run()).isEmpty()
    import_titles(
        events.run(),
        make_state_df(
            [
                ("A", -10),
                ("A", -20),
                ("ahead", 50),
                (None, -1),
                ("idle", -5),
                ("B", None),
            ]
        ),
    )
    expected = {"A": -10.0, "ahead": 50.0, None: -1.0, "idle": -5.0}
    rows = edits((title, 0) for title in ["A", "ahead", "B", "A", None, "ahead"])
    stream = events.deliver(rows[:2], rows[2:4], rows[4:])
    for failing_call, committed_updates in [(1, {}), (2, {"A": 0.0, "ahead": 1.0})]:
        with pytest.raises(StreamingQueryException, match="Interrupted"):
            track_intervals(
                stream, inject_failure(events.run(), "record", call=failing_call)
            )
        assert_same_rows(
            export_titles(events.run()), (expected | committed_updates).items()
        )

    import_titles(events.run(), make_state_df([(None, 99)]))
    intervals = track_intervals(stream, events.run())
    assert [row.time_interval for row in sorted(intervals.collect())] == [
        10,
        -49,
        None,
        3,
        5,
        4,
    ]
    assert_same_rows(
        export_titles(events.run()),
        (expected | {"B": 2.0, "A": 3.0, None: 4.0, "ahead": 5.0}).items(),
    )


def test_migrating_state_to_more_partitions_preserves_intervals(
    spark, odd_tables, tmp_path_factory
):
    rows = read_table_rows(odd_tables, "edit_events")
    first_inbox, second_inbox = (
        Inbox(spark, tmp_path_factory.mktemp("job"), "edit_events") for _ in range(2)
    )
    with settings(spark, {STATE_PARTITIONS: "2"}):
        intervals_before = track_intervals(
            first_inbox.deliver(rows[:40], rows[40:80], rows[80:120], rows[120:160]),
            first_inbox.run(),
        )
    import_titles(second_inbox.run(), export_titles(first_inbox.run()))
    with settings(spark, {STATE_PARTITIONS: "3"}):
        intervals_after = track_intervals(
            second_inbox.deliver(rows[160:]), second_inbox.run()
        )
    assert_matches_sql(
        intervals_before.union(intervals_after), streams_sql.INTERVALS, odd_tables
    )
    assert (
        spark.read.load(second_inbox.run().path(STATE_CHECKPOINT), "state-metadata")
        .first()
        .numPartitions
        == 3
    )


def test_step_fails_instead_of_using_stale_responses_when_state_query_stops(
    events, monkeypatch
):
    original_start = StreamingTitleStore._start

    def start_and_stop(self):
        query = original_start(self)
        query.stop()
        return query

    monkeypatch.setattr(StreamingTitleStore, "_start", start_and_stop)
    rows = edits([("A", 0)] * 2)
    with pytest.raises(
        StreamingQueryException, match="stopped before it answered step 1"
    ):
        track_intervals(events.deliver(rows[:1], rows[1:]), events.run())
    assert events.run().steps_of("intervals") == [0]


def test_hourly_runs_write_last_timestamps_to_parquet_table(
    spark, odd_tables, tmp_path
):
    run = Run(spark, str(tmp_path))
    load_all_hours(read_table(spark, odd_tables, "edit_events"), run, math.inf)
    valid_edits = by_hand.build_timed_edits(read_table_rows(odd_tables, "edit_events"))
    last_timestamps = {
        edit["title"]: edit["timestamp"]
        for edit in sorted(valid_edits, key=lambda e: by_hand.window_start(e, 3600))
    }
    _, latest_step = run.steps_of("titles")
    assert_same_rows(
        spark.read.parquet(run.path("titles", latest_step)), last_timestamps.items()
    )
    assert_same_rows(export_titles(run), last_timestamps.items())


def test_snapshot_store_allows_retry_of_latest_step_and_deletes_only_own_snapshots(
    spark, tmp_path
):
    run = Run(spark, str(tmp_path))
    SnapshotStore(run, "numbers", "id BIGINT").save(-1, spark.range(0))
    snapshots = SnapshotStore(run, "numbers", "id BIGINT")
    for step, previous_count in [(1, 0), (4, 1), (4, 1), (5, 4)]:
        snapshots.save(step, spark.range(step))
        snapshots.release_superseded()
        assert (snapshots.before(step).count(), snapshots.before().count()) == (
            previous_count,
            step,
        )
    assert run.steps_of("numbers") == [-1, 4, 5] and snapshots.before(-1) is None


def test_filter_is_saved_only_when_new_bits_are_set_and_counts_every_insertion(
    spark, events
):
    rows = [{**row, "user": user} for row, user in zip(edits([("A", 0)] * 4), "abab")]
    initial_filter = BloomFilter.empty(
        spark, FilterShape.sized_for(100)
    ).with_insertions(10)
    grow_blocklist(events.deliver(rows[:2]), events.run(), initial_filter)
    grow_blocklist(
        events.deliver(rows[2:]), events.run(), initial_filter.with_insertions(99)
    )
    assert events.run().steps_of("filter") == [-1, 0]
    assert load_filter(spark, events.run().path("blocklist")).count_insertions() == 14
