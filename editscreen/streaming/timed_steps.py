"""Step logic shared by all jobs on timed edits: budget enforcement, interval computation and progress tracking."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from editscreen.functions.times import batch_start
from editscreen.operators.tallies import (
    CLASS_CONDITIONS,
    count_by_condition,
    running_counts_by_batch,
)
from editscreen.session import run_concurrently
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import Step
from editscreen.streaming.titles import TitleStore


@dataclass(frozen=True)
class StepMetrics:
    """Job-specific metrics for a step's progress record: ``counts`` are summed over the run, ``gauges`` are not."""

    counts: Mapping[str, int] = field(default_factory=dict)
    gauges: Mapping[str, float] = field(default_factory=dict)


@dataclass(frozen=True)
class TimedEditStep:
    """Adds intervals to a step's edits, calls ``handle`` to write the outputs, and records progress.

    With a ``budget``, a 5-second arrival batch is processed in full if fewer than ``budget`` edits preceded it, even
    if the batch spans several steps.
    """

    run: Run
    titles: TitleStore
    handle: Callable[[Step, DataFrame], StepMetrics | None]
    budget: int | None = None

    def __call__(self, input_step: Step) -> None:
        step = input_step
        closing_batch = self._closing_batch(input_step)
        if closing_batch is not None:
            edits = input_step.edits.filter(batch_start() <= closing_batch)
            step = replace(
                input_step,
                edits=edits,
                counts=count_by_condition(edits, CLASS_CONDITIONS),
            )
        metrics = (self._write(step) if step.size else None) or StepMetrics()
        self.run.record(
            step.number,
            {**step.counts, **metrics.counts},
            gauges={**self.run.progress.gauges, **self.titles.gauges, **metrics.gauges},
            last_key=step.last,
            closing_batch=closing_batch,
            finished=step.size < input_step.size,
        )

    def _write(self, step: Step) -> StepMetrics | None:
        step = self.titles.prepare(step)
        timed_edits = self.titles.with_intervals(step)
        return run_concurrently(
            self.run.spark,
            [
                lambda: self.handle(step, timed_edits),
                lambda: self.titles.remember(step),
            ],
        )[0]

    def _closing_batch(self, step: Step) -> int | None:
        """Return the start of the 5-second batch that exhausts the budget, or ``None`` if none has yet."""
        if self.budget is None or self.run.progress.closing_batch is not None:
            return self.run.progress.closing_batch
        remaining = self.budget - self.run.total("total_edits")
        if step.size < remaining:
            return None
        budget_reached_df = running_counts_by_batch(step.edits).filter(
            col("running_total") >= remaining
        )
        return budget_reached_df.agg(F.min("batch_start")).first()[0]
