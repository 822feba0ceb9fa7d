"""Run a stream as a sequence of steps, persisting each step's output and progress before starting the next."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from editscreen.defaults import BATCH_SECONDS
from editscreen.operators.ordering import SortKey, numeric_order
from editscreen.operators.tallies import CLASS_CONDITIONS, counts
from editscreen.session import min_slice_rows
from editscreen.sources.streams import Stream
from editscreen.streaming.intake import BatchReader, create_batch_reader
from editscreen.streaming.runs import CacheFn, Run, step_cache

# How long a live run that has exhausted its budget waits for more lines in its final 5-second batch.
GRACE_SECONDS = 2 * BATCH_SECONDS

_POLL_SECONDS = 0.25

# Step caches last only seconds, so compression is not worth its cost, and small caches need few partitions.
# These settings apply to the stream's cloned session, not the caller's.
_STEP_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# In small steps, the overhead of a job per shuffle and a task per partition far exceeds the actual work.
_SMALL_STEP_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "1",
}


class OutOfOrderError(ValueError):
    """Raised when incoming rows do not sort after the rows already processed."""


@dataclass(frozen=True)
class Step:
    """One step's edits, with their class counts, first and last sort keys, and id range.

    ``keep`` caches a DataFrame until the step ends.
    """

    number: int
    edits: DataFrame
    keep: CacheFn
    counts: Mapping[str, int]
    first: SortKey | None
    last: SortKey | None
    lowest_id: int | None
    highest_id: int | None

    @classmethod
    def of(
        cls, step_number: int, edits: DataFrame, order: Sequence[str], cache: CacheFn
    ) -> Step:
        """Build a step, computing its statistics in one pass. The last column of ``order`` is the edit id."""
        sort_key = ", ".join(numeric_order(edits, order))
        # Aggregating arrays falls out of whole-stage codegen, so a single id is wrapped only after aggregation.
        bound_template = (
            "array({end}({key}))" if len(order) == 1 else "{end}(array({key}))"
        )
        bounds = [
            expr(bound_template.format(end=agg_name, key=sort_key))
            for agg_name in ("min", "max")
        ]
        bounds += [F.min(order[-1]), F.max(order[-1])]
        first, last, lowest_id, highest_id, *class_counts = edits.agg(
            *bounds, *counts(CLASS_CONDITIONS)
        ).collect()[0]
        key_range = (None, None) if lowest_id is None else (tuple(first), tuple(last))
        return cls(
            step_number,
            edits,
            cache,
            dict(zip(CLASS_CONDITIONS, class_counts)),
            *key_range,
            lowest_id,
            highest_id,
        )

    @property
    def size(self) -> int:
        """The number of edits."""
        return self.counts["total_edits"]


def run_stream(
    stream: Stream, run: Run, process: Callable[[int, DataFrame], None]
) -> None:
    """Pass each micro-batch to ``process`` as one step, for jobs that do not depend on row order."""
    _QueryRunner(create_batch_reader(stream, run), run, process).follow()


def run_in_order(
    edits: Stream, run: Run, order: Sequence[str], process: Callable[[Step], None]
) -> None:
    """Pass micro-batches of edits to ``process`` in ascending ``order`` until the stream ends or the run finishes.

    Rows within a micro-batch may be unordered. A micro-batch that starts at or before the last processed sort key
    raises ``OutOfOrderError`` before anything is written.
    """

    def on_batch(batch_id: int, batch_df: DataFrame) -> None:
        with step_cache() as cache:
            _tune_session(batch_df.sparkSession, run.spark, small=True)
            step = Step.of(batch_id, cache(batch_df), order, cache)
            last_key = run.progress.last_key
            if last_key and step.first and step.first <= tuple(last_key):
                raise OutOfOrderError(
                    f"a batch starts at {list(step.first)} of {list(order)}, but {last_key} is done"
                )
            _tune_session(
                batch_df.sparkSession,
                run.spark,
                small=step.size < min_slice_rows(run.spark),
            )
            process(step)

    _QueryRunner(create_batch_reader(edits, run, order), run, on_batch).follow()


@contextmanager
def shared_broadcasts(step: Step) -> Iterator[None]:
    """Temporarily disable AQE so a shuffle-free query can reuse one broadcast of a cached table across joins.

    AQE would broadcast the table once per join, and it has nothing to optimize without a shuffle.
    """
    conf = step.edits.sparkSession.conf
    aqe_key = "spark.sql.adaptive.enabled"
    previous_value = conf.get(aqe_key)
    conf.set(aqe_key, "false")
    try:
        yield
    finally:
        conf.set(aqe_key, previous_value)


def _tune_session(
    session: SparkSession, caller_session: SparkSession, small: bool
) -> None:
    for name, value in _SMALL_STEP_SETTINGS.items():
        session.conf.set(name, value if small else caller_session.conf.get(name))


class _QueryRunner:
    """Runs a job's queries and stops them once the budget is exhausted and the last micro-batch is committed."""

    def __init__(
        self, reader: BatchReader, run: Run, process: Callable[[int, DataFrame], None]
    ) -> None:
        self._intake = reader
        self._run = run
        self._process = process
        self._turn = threading.Lock()
        self._last_batch = -1
        self._idle_since = time.monotonic()

    def follow(self) -> None:
        if self._run.progress.finished:
            return
        queries = self._intake.start(self._handle)
        try:
            while not any(
                query.awaitTermination(_POLL_SECONDS) for query in queries
            ) and not self._is_over(queries):
                continue
        finally:
            for query in queries:
                query.stop()
            self._intake.close()

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._turn:
            if self._run.progress.finished:
                return
            self._last_batch, self._idle_since = batch_id, None
            for name, value in _STEP_SETTINGS.items():
                batch_df.sparkSession.conf.set(name, value)
            raw_df = self._intake.read(batch_df, batch_id)
            if self._run.is_due(batch_id):
                accepted_df = (
                    raw_df.filter(self._within_budget())
                    if self._is_closing()
                    else raw_df
                )
                self._process(batch_id, self._intake.prepare(accepted_df, batch_id))
            # Any later row, even one the job filters out, signals that the final 5-second batch is complete.
            if (
                self._is_closing()
                and not raw_df.filter(~self._within_budget()).isEmpty()
            ):
                self._finish()
            self._idle_since = time.monotonic()

    def _is_closing(self) -> bool:
        return (
            self._run.progress.closing_batch is not None
            and not self._run.progress.finished
        )

    def _within_budget(self) -> Column:
        return expr(
            f"received_at < timestamp_seconds({self._run.progress.closing_batch + BATCH_SECONDS})"
        )

    def _finish(self) -> None:
        self._run.record(self._run.progress.step + 1, {}, finished=True)

    def _is_over(self, queries: Sequence[StreamingQuery]) -> bool:
        if self._run.progress.closing_batch is None:
            return False
        with self._turn:
            last_progress = queries[0].lastProgress
            if (
                self._idle_since is None
                or (last_progress.batchId if last_progress else -1) < self._last_batch
            ):
                return False
            is_trigger_active = any(
                query.status["isTriggerActive"] for query in queries
            )
            is_idle = (
                time.monotonic() - self._idle_since > GRACE_SECONDS
                and not is_trigger_active
            )
            if self._is_closing() and self._intake.stream.live and is_idle:
                self._finish()
            return self._run.progress.finished
