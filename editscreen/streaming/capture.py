"""Streaming job that captures labelled training data from JSON lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from editscreen.defaults import SAMPLE_RATE, SEED
from editscreen.operators.decoding import decode_lines
from editscreen.operators.edits import (
    CAPTURED_FIELDS,
    TRAINING_SCHEMA,
    select_training_columns,
)
from editscreen.sources.streams import Stream
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import Step, run_in_order
from editscreen.streaming.timed_steps import TimedEditStep
from editscreen.streaming.titles import StreamingTitleStore

log = logging.getLogger(__name__)

TRAINING_CSV_FOLDER = "training_csv"


def capture_lines(
    lines: Stream,
    run: Run,
    sample_rate: float = SAMPLE_RATE,
    seed: int = SEED,
    budget: int | None = None,
    forget_after: int | None = None,
) -> DataFrame:
    """Sample and validate lines, and append them to the run's ``training_csv`` folder.

    Intervals are measured between *sampled* edits of a title. If ``budget`` is set, the job stops after the 5-second
    batch in which it reaches that many edits: when any later line arrives or, on a live stream, after ten idle seconds.
    If ``forget_after`` is set, a title's state expires once it has been idle for more than that many seconds, which
    bounds the state size. A resumed run keeps its original settings.

    Returns all captured rows, with line id and arrival time.
    """
    arrival_columns = ("line_id", "received_at")
    sampling = run.settle("sample", {"sample_rate": sample_rate, "seed": seed})
    budget = run.settle("budget", budget)

    def write_training_data(step: Step, timed_edits: DataFrame) -> None:
        stored_edits = run.append(
            "edits", step.number, select_training_columns(timed_edits, *arrival_columns)
        )
        run.append_csv(
            TRAINING_CSV_FOLDER, step.number, stored_edits.drop(*arrival_columns)
        )

    def decode_edits(df: DataFrame) -> DataFrame:
        return decode_lines(df, **sampling).select(*arrival_columns, *CAPTURED_FIELDS)

    edits = lines.for_budget(budget, sampling["sample_rate"]).transform(decode_edits)
    with StreamingTitleStore(run, ["line_id"], forget_after) as title_store:
        run_in_order(
            edits,
            run,
            lines.order or ["line_id"],
            TimedEditStep(run, title_store, write_training_data, budget),
        )
    if total_edits := run.total("total_edits"):
        bot_percent = 100 * run.total("bot_edits") / total_edits
        log.info(
            "captured %d edits: %.2f%% by bots and %.2f%% by humans",
            total_edits,
            bot_percent,
            100 - bot_percent,
        )
    return run.read(
        "edits", f"line_id BIGINT, received_at TIMESTAMP, {TRAINING_SCHEMA}"
    )
