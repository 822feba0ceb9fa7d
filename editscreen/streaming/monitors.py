"""Monitoring jobs that count valid and invalid lines and measure a filter's accuracy on live edits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from editscreen.functions.times import batch_start
from editscreen.operators.bloom import BloomFilter
from editscreen.operators.decoding import validate_lines
from editscreen.operators.edits import extract_valid_edits
from editscreen.operators.tallies import (
    CLASS_CONDITIONS,
    HIT_CONDITIONS,
    count_by_condition,
    counts,
    sum_aggregates,
)
from editscreen.sources.streams import Stream
from editscreen.streaming.memory import BloomFilterState
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import run_stream

LINE_COUNT_CONDITIONS = {
    "total_lines": "true",
    "valid_lines": "reason IS NULL",
    "invalid_lines": "reason IS NOT NULL",
}


def read_batch_counts(run: Run, count_columns: Sequence[str]) -> DataFrame:
    """Sum the partial counts written by a run's steps for each 5-second batch.

    A batch may span any steps, so late rows are never dropped and no window has to be kept open.
    """
    partial_counts = run.read(
        "batches",
        ", ".join(f"{name} BIGINT" for name in ["batch_start", *count_columns]),
    )
    return partial_counts.groupBy("batch_start").agg(*sum_aggregates(count_columns))


def monitor_lines(lines: Stream, run: Run) -> DataFrame:
    """Count total, valid and invalid lines per 5-second arrival batch."""

    def record_line_counts(step: int, validated_lines: DataFrame) -> None:
        batch_counts = run.append(
            "batches",
            step,
            validated_lines.groupBy("batch_start").agg(*counts(LINE_COUNT_CONDITIONS)),
        )
        run.record(
            step,
            batch_counts.agg(*sum_aggregates(LINE_COUNT_CONDITIONS)).first().asDict(),
        )

    validated_stream = lines.transform(
        lambda df: validate_lines(df).select(
            batch_start().alias("batch_start"), "reason"
        )
    )
    run_stream(validated_stream, run, record_line_counts)
    return read_batch_counts(run, list(LINE_COUNT_CONDITIONS))


def monitor_filter(events: Stream, run: Run, blocklist: BloomFilter) -> DataFrame:
    """Count edits, bot and human edits, and a fixed filter's true and false positives. Return one row of totals."""
    conditions = {**CLASS_CONDITIONS, **HIT_CONDITIONS}
    blocklist = BloomFilterState(run, blocklist).latest()

    def record_filter_counts(step: int, edits: DataFrame) -> None:
        run.record(
            step,
            count_by_condition(
                blocklist.probe(edits, "username", "edit_id"), conditions
            ),
        )

    run_stream(
        events.transform(
            lambda df: extract_valid_edits(df).select("edit_id", "username", "bot")
        ),
        run,
        record_filter_counts,
    )
    return run.spark.range(0, 1, 1, 1).selectExpr(
        *(f"{run.total(name)}L AS {name}" for name in conditions)
    )
