"""Relay job that converts a raw server-sent event feed into JSON lines for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen import schemas
from editscreen.operators.decoding import feed_payloads
from editscreen.sources.streams import Stream, mark_batch_layout
from editscreen.streaming.intake import get_trigger
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import run_stream

LINES_FOLDER = "lines"


def relay_feed(feed: Stream, run: Run) -> DataFrame:
    """Append payloads, with their arrival order and time, to the run's ``lines`` folder, and return them.

    Every payload is written exactly once, and streaming readers of the folder see only complete batches. For plain
    text, each payload is assigned an id equal to the number of preceding feed lines, so all downstream jobs see the
    same ids.
    """
    return _relay_text(feed, run) if feed.is_bare_text else _relay_numbered(feed, run)


def _relay_text(feed: Stream, run: Run) -> DataFrame:
    """Relay plain text in recorded steps, because assigning line ids carries an offset across batches."""

    def write_payloads(step: int, payloads: DataFrame) -> None:
        run.record(step, {"payloads": run.append(LINES_FOLDER, step, payloads).count()})

    mark_batch_layout(run.spark, run.path(LINES_FOLDER))
    run_stream(feed.transform(feed_payloads), run, write_payloads)
    return run.read(LINES_FOLDER, schemas.LINES)


def _relay_numbered(feed: Stream, run: Run) -> DataFrame:
    """Relay a feed that already has line ids. This is stateless, so Spark's built-in file sink is sufficient."""
    writer = (
        feed_payloads(feed.rows)
        .writeStream.format("parquet")
        .trigger(**get_trigger(feed))
    )
    query = writer.start(
        run.path(LINES_FOLDER), checkpointLocation=run.path("checkpoint")
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return run.spark.read.schema(schemas.LINES).parquet(run.path(LINES_FOLDER))
