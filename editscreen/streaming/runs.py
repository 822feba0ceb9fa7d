"""Storage and progress tracking for jobs that run in numbered steps, such as micro-batches or hours.

A step writes each of its outputs once, atomically, and reads only the state of earlier steps. Its progress
record is written last. Steps are therefore idempotent: retrying an interrupted step produces the same rows and
writes only the missing outputs, and retrying a recorded step is a no-op.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from editscreen.operators.tallies import sum_aggregates
from editscreen.sources import folders
from editscreen.sources.csv_files import csv_writer

log = logging.getLogger(__name__)

_STEP_PREFIX = "step="
_PROGRESS_FOLDER = "progress"
_PROGRESS_SCHEMA = "step BIGINT, counts MAP<STRING, BIGINT>, totals MAP<STRING, BIGINT>"

CacheFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Progress:
    """A step's counts, and the running totals up to and including that step.

    ``gauges`` are point-in-time metrics that are not summed, and ``last_key`` is the last sort key processed.
    If the run has a budget, ``closing_batch`` is the start of the 5-second batch that exhausted it, and the run is
    ``finished`` once that batch is known to be complete.
    """

    step: int = -1
    counts: Mapping[str, int] = field(default_factory=dict)
    totals: Mapping[str, int] = field(default_factory=dict)
    closing_batch: int | None = None
    finished: bool = False
    gauges: Mapping[str, float] = field(default_factory=dict)
    last_key: Sequence[int] | None = None


def log_progress(progress: Progress) -> None:
    """Log a step's counts, the running totals and the gauges."""
    log.info(
        "step %d: %s; so far: %s",
        progress.step,
        progress.counts,
        {**progress.totals, **progress.gauges},
    )


class Run:
    """Manages the outputs, state and progress of one job run.

    Args:
        output: Root folder for the job's runs. The current run is resumed, if there is one.
        fresh: Start a new run instead of resuming. It replaces the previous run as the current output.
        on_progress: Called after each step has been recorded.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        fresh: bool = False,
        on_progress: Callable[[Progress], object] = log_progress,
    ) -> None:
        self.spark = spark
        self.folder = folders.get_or_create_version(spark, output, fresh)
        self._on_progress = on_progress
        last_record_path = folders.find_last_glob_match(
            spark, f"{self.path(_PROGRESS_FOLDER)}/{_STEP_PREFIX}*.json"
        )
        self.progress = (
            Progress(**folders.read_json_record(spark, last_record_path))
            if last_record_path
            else Progress()
        )

    def path(self, name: str, step: int | None = None) -> str:
        """Return the path of a named output, or of its partition for the given step."""
        return (
            f"{self.folder}/{name}"
            if step is None
            else f"{self.folder}/{name}/{_STEP_PREFIX}{step:012d}"
        )

    def steps_of(self, name: str) -> list[int]:
        """List the steps that have a partition in a named output, in ascending order."""
        return folders.list_entry_numbers(self.spark, self.path(name), _STEP_PREFIX)

    def total(self, count_name: str) -> int:
        """Return the sum of a named count over all recorded steps."""
        return self.progress.totals.get(count_name, 0)

    def is_due(self, step: int) -> bool:
        """Return whether a step still has to run. Steps run in ascending order; a skipped one raises ``ValueError``."""
        if step > self.progress.step:
            return True
        if not folders.exists(self.spark, self._record_path(step)):
            raise ValueError(
                f"step {step} cannot run after step {self.progress.step}; start a fresh run"
            )
        return False

    def append(self, name: str, step: int, df: DataFrame) -> DataFrame:
        """Append a step's rows to a Parquet output, and read them back from storage."""
        folders.write_once(self.spark, self.path(name, step), df.write.parquet)
        return self.spark.read.schema(df.schema).parquet(self.path(name, step))

    def append_csv(self, name: str, step: int, df: DataFrame) -> None:
        """Append a step's rows to a CSV output."""
        folders.write_once(self.spark, self.path(name, step), csv_writer(df))

    def append_counts(
        self, name: str, step: int, df: DataFrame, count_columns: Sequence[str]
    ) -> dict[str, int]:
        """Append a step's counts to a Parquet output, and return their sums. ``df`` must have at least one row."""
        observation = Observation()
        if folders.write_once(
            self.spark,
            self.path(name, step),
            df.observe(observation, *sum_aggregates(count_columns)).write.parquet,
        ):
            return observation.get
        return (
            self.append(name, step, df)
            .agg(*sum_aggregates(count_columns))
            .first()
            .asDict()
        )

    def pin(self, name: str, step: int | None, compute_value: Callable[[], Any]) -> Any:
        """Compute and persist a value that depends on when a step runs. Retries return the stored value."""
        path = f"{self.path(name, step)}.json"
        if not folders.exists(self.spark, path):
            folders.write_json_record(self.spark, path, compute_value())
        return folders.read_json_record(self.spark, path)

    def settle(self, name: str, value: Any) -> Any:
        """Persist a setting for the whole run and return it. A resumed run keeps its original value."""
        stored_value = self.pin(f"settings/{name}", None, lambda: value)
        if stored_value != json.loads(json.dumps(value)):
            log.warning(
                "this run keeps the %s that it began with; start a fresh run to change it",
                name,
            )
        return stored_value

    def settled(self, name: str) -> Any:
        """Return a persisted setting, or ``None`` if it has not been set."""
        path = f"{self.path(f'settings/{name}')}.json"
        return (
            folders.read_json_record(self.spark, path)
            if folders.exists(self.spark, path)
            else None
        )

    def recorded_counts(self, step: int) -> Mapping[str, int]:
        """Return the counts from a step's progress record."""
        return folders.read_json_record(self.spark, self._record_path(step))["counts"]

    def record(self, step: int, counts: Mapping[str, int], **updates: Any) -> None:
        """Mark a step as complete and report it. Other ``Progress`` fields change only for non-``None`` ``updates``."""
        totals = {
            **self.progress.totals,
            **{name: self.total(name) + count for name, count in counts.items()},
        }
        overrides = {
            name: value for name, value in updates.items() if value is not None
        }
        progress = replace(
            self.progress, step=step, counts=counts, totals=totals, **overrides
        )
        folders.write_json_record(self.spark, self._record_path(step), asdict(progress))
        self.progress = progress
        self._on_progress(progress)

    def read(self, name: str, schema: str, file_format: str = "parquet") -> DataFrame:
        """Read a named output across all steps, or return an empty DataFrame if it does not exist."""
        if not folders.exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.load(
            self.path(name), file_format, schema, recursiveFileLookup=True
        )

    def history(self) -> DataFrame:
        """Return one row per recorded ``step``, with the map columns ``counts`` and ``totals``."""
        return self.read(_PROGRESS_FOLDER, _PROGRESS_SCHEMA, "json")

    def _record_path(self, step: int) -> str:
        return f"{self.path(_PROGRESS_FOLDER, step)}.json"


@contextmanager
def step_cache() -> Iterator[CacheFn]:
    """Yield a function that caches a DataFrame until the step ends. Lost blocks are recomputed from lineage."""
    with ExitStack() as stack:

        def cache(df: DataFrame) -> DataFrame:
            stack.callback(df.unpersist)
            return df.persist()

        yield cache
