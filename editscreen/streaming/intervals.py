"""Streaming jobs that compute per-title edit intervals from decoded events."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen.functions.times import HOUR_SECONDS
from editscreen.operators.edits import extract_valid_edits
from editscreen.sources.streams import Stream
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import Step, run_in_order
from editscreen.streaming.timed_steps import TimedEditStep
from editscreen.streaming.titles import StreamingTitleStore


def track_intervals(events: Stream, run: Run) -> DataFrame:
    """Compute the seconds between each edit and the previous edit of the same title, with no state expiry."""
    edits = events.transform(
        lambda df: extract_valid_edits(df).select(
            "edit_id", "title", "timestamp", "bot"
        )
    )
    return _append_intervals(
        edits, run, ["edit_id"], StreamingTitleStore(run, ["edit_id"])
    )


def track_recent_intervals(
    events: Stream, run: Run, forget_after: int = HOUR_SECONDS
) -> DataFrame:
    """Compute per-title intervals with bounded state, expiring titles idle for more than ``forget_after`` seconds.

    Idle time is measured on ``received_at``, and events must arrive in that order.
    """
    columns = (
        "edit_id",
        "title",
        "timestamp",
        "bot",
        "received_at",
        "unix_micros(received_at) AS received_micros",
    )
    edits = events.transform(lambda df: extract_valid_edits(df).selectExpr(*columns))
    title_store = StreamingTitleStore(run, ["received_micros", "edit_id"], forget_after)
    return _append_intervals(edits, run, ["received_at", "edit_id"], title_store)


def _append_intervals(
    edits: Stream, run: Run, order: list[str], title_store: StreamingTitleStore
) -> DataFrame:
    def write_intervals(step: Step, timed_edits: DataFrame) -> None:
        run.append(
            "intervals",
            step.number,
            timed_edits.select("edit_id", "title", "time_interval"),
        )

    with title_store:
        run_in_order(
            edits, run, order, TimedEditStep(run, title_store, write_intervals)
        )
    return run.read("intervals", "edit_id BIGINT, title STRING, time_interval DOUBLE")
