"""Keep each title's last edit in state, so that intervals can be computed across steps.

Within a step, intervals come from the batch operator, which splits a hot title across many tasks. Only one row per
title and step reaches the state, so the state has no hot keys.

A run's state can be exported as a plain table and imported into a new run. This lets a job change its model, settings
or number of state partitions without treating known pages as new.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from editscreen import schemas
from editscreen.operators.intervals import get_latest_per_title, with_time_interval
from editscreen.operators.ordering import with_running_max
from editscreen.operators.skew import LOWEST_ID, last_row_agg
from editscreen.session import clone_session, state_partitions
from editscreen.sources import folders
from editscreen.streaming.intake import POLLING_SETTINGS
from editscreen.streaming.runs import Run
from editscreen.streaming.snapshots import SnapshotStore
from editscreen.streaming.steps import Step

log = logging.getLogger(__name__)

STATE_CHECKPOINT = "titles/checkpoint"

_TABLES = "titles"
_REQUESTS = "titles/requests"
_ANSWERS = "titles/answers"
# Imported titles are treated as edits from a step before the first.
_IMPORT_STEP = -1
_MICROS = 1_000_000
_CLOCK_KEY = "clock_micros"
# Optional request column: windows starting at or after this time have no state updates yet.
_STATE_END_KEY = "facts_end_micros"
# Aggregation buffer fields in the state. Each ``max_by`` has two; the last two exist only with ``forget_after``.
_STATE_BUFFER_FIELDS = (
    "asked",
    "step",
    "last_timestamp",
    "timestamp_step",
    "last_received_micros",
    "arrival_step",
)

# RocksDB keeps state off-heap, and with changelog checkpointing a commit uploads only the modified keys.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    **POLLING_SETTINGS,
}


class TitleStore(ABC):
    """Stores the timestamp of each title's last edit by ``order``. ``gauges`` holds metrics for the progress record."""

    def __init__(self, order: Sequence[str], forget_after: int | None = None) -> None:
        self._order = order
        self._forget_after = forget_after
        self.gauges: dict[str, int] = {}

    def prepare(self, step: Step) -> Step:
        """Prepare a step for ``with_intervals`` and ``remember``."""
        return step

    def with_intervals(self, step: Step) -> DataFrame:
        """Add ``time_interval`` to a step's edits, using the state from previous steps."""
        timed_edits = with_time_interval(
            step.edits,
            self._order,
            memory=self._recall(step),
            forget_after=self._forget_after,
            row_count=step.size,
        )
        return timed_edits.drop("from_state")

    @abstractmethod
    def remember(self, step: Step) -> None:
        """Persist a step's state updates. Retrying the step afterwards yields the same intervals."""

    @abstractmethod
    def _recall(self, step: Step) -> DataFrame | None:
        """Return the prior state for at least this step's titles, or ``None`` if previous steps had no edits."""


class ParquetTitleStore(TitleStore):
    """Title state for periodic jobs: a Parquet snapshot of all titles, rewritten on each run."""

    def __init__(self, run: Run, order: Sequence[str]) -> None:
        super().__init__(order)
        self._snapshots = SnapshotStore(run, _TABLES, schemas.TITLE_STATE)

    def remember(self, step: Step) -> None:
        """Upsert the step's latest edit per title and save the result as a new snapshot."""
        snapshot = get_latest_per_title(step.edits, self._order)
        previous_snapshot = self._recall(step)
        if previous_snapshot:
            edited_titles = snapshot.select(col("title").alias("edited"))
            snapshot = snapshot.union(
                previous_snapshot.join(
                    edited_titles, expr("title <=> edited"), "left_anti"
                )
            )
        self._snapshots.save(step.number, snapshot)
        self._snapshots.release_superseded()

    def _recall(self, step: Step) -> DataFrame | None:
        return self._snapshots.before(step.number)


class StreamingTitleStore(TitleStore, AbstractContextManager):
    """Title state backed by Spark's keyed state store. A step accesses only its own and the previous step's titles.

    The state belongs to a streaming aggregation by title, which runs alongside the job until the ``with`` block exits.
    Each step sends it one request, containing the previous step's last edits as updates and its own titles as lookups
    (``is_question``). The rows the aggregation emits are the lookup results. A step's edits therefore enter the state
    only after the step completes, so it can be retried regardless of what the state store has committed.

    ``forget_after`` is a TTL in seconds: a title idle for longer is treated as new. The state is then keyed by title
    and a window of that length, and a watermark evicts windows in which every title has expired. Idle time is measured
    against the running maximum of ``received_at``, so arrival times may go backwards: this clock pauses until they
    catch up. A resumed run keeps its original ``forget_after``.
    """

    def __init__(
        self, run: Run, order: Sequence[str], forget_after: int | None = None
    ) -> None:
        if forget_after is not None and forget_after < 0:
            raise ValueError(f"titles cannot be forgotten after {forget_after} seconds")
        forget_after = run.settle("forget_after", forget_after)
        super().__init__(order, forget_after)
        self._run, self._query = run, None
        self._values = {"timestamp": "DOUBLE"} | (
            {} if forget_after is None else {"received_micros": "BIGINT"}
        )
        state_schema = "title STRING, step BIGINT" + "".join(
            f", last_{name} {data_type}" for name, data_type in self._values.items()
        )
        self._request_schema = (
            f"{state_schema}, first_received_micros BIGINT, is_question BOOLEAN"
        )
        self._requests = SnapshotStore(run, _REQUESTS, self._request_schema)
        self._answers = SnapshotStore(run, _ANSWERS, state_schema)

    def __exit__(self, *exc_info: object) -> None:
        if self._query:
            self._query.stop()

    def prepare(self, step: Step) -> Step:
        """With a TTL, add the running maximum arrival time as ``received_micros``, unless it is a sort column."""
        if self._forget_after is None or "received_micros" in self._order:
            return step
        previous_max = self._run.progress.gauges.get(
            _CLOCK_KEY, self._run.settled(_CLOCK_KEY)
        )
        arrivals = step.edits.withColumn("received_micros", unix_micros("received_at"))
        edits, self.gauges[_CLOCK_KEY] = with_running_max(
            arrivals, self._order, "received_micros", previous_max, step.size
        )
        return replace(step, edits=step.keep(edits))

    def remember(self, step: Step) -> None:
        """Write the step's request unless ``_recall`` already did. Its lookups become the next request's updates."""
        if step.number in self._run.steps_of(_REQUESTS):
            return
        first_arrival = expr(
            "bigint(NULL)" if self._forget_after is None else "min(received_micros)"
        )
        per_title = step.edits.groupBy("title").agg(
            last_row_agg(self._order, list(self._values)).alias("last"),
            first_arrival.alias("first_received_micros"),
        )
        last_values = (f"last.{name} AS last_{name}" for name in self._values)
        request = per_title.selectExpr(
            "title",
            f"{step.number}L AS step",
            *last_values,
            "first_received_micros",
            "true AS is_question",
        )
        if previous_request := self._requests.before(step.number):
            request = request.unionByName(
                previous_request.filter("is_question").withColumn(
                    "is_question", lit(False)
                )
            )
        if self._forget_after is not None and self._order[0] == "received_micros":
            request = self._within_reach(
                request, step, is_first=previous_request is None
            )
        self._requests.save(step.number, request)

    def _within_reach(
        self, request: DataFrame, step: Step, is_first: bool
    ) -> DataFrame:
        """Prune a request to the rows that can affect an interval. Requires edits ordered by arrival time.

        An interval spans steps only if both edits are within ``forget_after`` of the step boundary. Even for a long
        backlog step, only the titles near its start and end therefore reach the state store.
        """
        ttl_micros = self._forget_after * _MICROS
        window_micros = max(self._forget_after, 1) * _MICROS
        start = step.first[0]
        end = step.last[0]
        max_imported_arrival = self._run.settled(_CLOCK_KEY)
        # An imported title may have arrived later than the edit that supersedes it, so that edit must not be pruned.
        if (
            max_imported_arrival is not None
            and max_imported_arrival >= start - ttl_micros
        ):
            return request
        needs_prior_state = lit(not is_first) & (
            col("first_received_micros") <= start + ttl_micros
        )
        next_boundary = when(col("is_question"), end).otherwise(start).cast("bigint")
        is_unexpired = col("last_received_micros") >= next_boundary - ttl_micros
        pruned_request = request.filter(
            (col("is_question") & needs_prior_state) | is_unexpired
        )
        state_end = (
            LOWEST_ID if is_first else (start // window_micros + 1) * window_micros
        )
        return pruned_request.withColumn(_STATE_END_KEY, lit(state_end).cast("bigint"))

    def _recall(self, step: Step) -> DataFrame | None:
        if not any(
            saved_step < step.number for saved_step in self._run.steps_of(_REQUESTS)
        ):
            return None
        self.remember(step)
        self._query = self._query or self._start()
        self._query.processAllAvailable()
        if not self._query.isActive:
            raise RuntimeError(
                f"the title state was stopped before it answered step {step.number}"
            )
        for operator in (
            self._query.lastProgress.stateOperators if self._query.lastProgress else ()
        ):
            self.gauges |= {
                "titles_in_state": operator.numRowsTotal,
                "titles_touched": operator.numRowsUpdated,
            }
        return self._answers.before()

    def _start(self) -> StreamingQuery:
        partition_settings = {
            "spark.sql.shuffle.partitions": str(state_partitions(self._run.spark))
        }
        spark = clone_session(self._run.spark, _STATE_SETTINGS | partition_settings)
        state_end_field = (
            "" if self._forget_after is None else f", {_STATE_END_KEY} BIGINT"
        )
        reader = spark.readStream.schema(self._request_schema + state_end_field)
        requests = reader.parquet(self._run.path(_REQUESTS), recursiveFileLookup=True)
        group_keys = [col("title")]
        if self._forget_after is not None:
            window_seconds = max(self._forget_after, 1)
            lookup_times = f"array(first_received_micros, first_received_micros - {window_seconds * _MICROS}L)"
            exploded = requests.withColumn(
                "moment",
                expr(
                    f"explode(if(is_question, {lookup_times}, array(last_received_micros)))"
                ),
            )
            duration = f"{window_seconds} seconds"
            requests = exploded.withColumn(
                "moment", timestamp_micros("moment")
            ).withWatermark("moment", duration)
            # A lookup in a window with no updates advances the watermark but does not need a state key.
            requests = requests.filter(
                f"NOT is_question OR {_STATE_END_KEY} IS NULL OR unix_micros(moment) < {_STATE_END_KEY}"
            )
            group_keys.append(window("moment", duration))

        # The state store identifies these aggregates by position, so their order must match ``_STATE_BUFFER_FIELDS``.
        update_step = "if(is_question, NULL, step)"
        state = requests.groupBy(*group_keys).agg(
            expr("max(step) AS asked"),
            expr(f"max({update_step}) AS told"),
            *(
                expr(f"max_by(last_{name}, {update_step}) AS last_{name}")
                for name in self._values
            ),
        )
        value_columns = (f"last_{name}" for name in self._values)
        results = state.filter("asked > told").selectExpr(
            "title", f"told - ({_IMPORT_STEP}) AS step", *value_columns
        )
        writer = results.writeStream.outputMode("update").foreachBatch(
            self._store_answers
        )
        return writer.start(checkpointLocation=self._run.path(STATE_CHECKPOINT))

    def _store_answers(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self._answers.save(batch_id, batch_df):
            # The micro-batch must be evaluated for the state to advance, even if its output was already written.
            batch_df.write.format("noop").mode("append").save()
        # The query lists request files between micro-batches, so it is safe to delete old ones here.
        self._requests.release_superseded()
        self._answers.release_superseded()


def import_titles(run: Run, titles: DataFrame) -> None:
    """Seed a new streaming run with each ``title``'s ``last_timestamp``, so known pages are not treated as new.

    Titles are loaded into the state store in the first step. Duplicates resolve to the latest timestamp, and a null
    title is a valid key. This is a no-op if the run already has title state, so it is safe to call again on restart.
    Jobs with a TTL only load titles that include their arrival time as ``last_received_micros``.
    """
    if run.steps_of(_REQUESTS):
        log.info(
            "this run keeps the titles that it has; start a fresh run to import others"
        )
        return
    agg_exprs = ["double(max(last_timestamp)) AS last_timestamp"]
    if "last_received_micros" in titles.columns:
        agg_exprs.append(
            "bigint(max(struct(last_timestamp, last_received_micros AS at)).at) AS last_received_micros"
        )
        run.settle(
            _CLOCK_KEY,
            titles.selectExpr("bigint(max(last_received_micros))").first()[0],
        )
    latest = titles.groupBy("title").agg(*map(expr, agg_exprs))
    run.append(
        _REQUESTS,
        _IMPORT_STEP,
        latest.selectExpr("*", f"{_IMPORT_STEP}L AS step", "false AS is_question"),
    )


def export_titles(run: Run, with_arrival: bool = False) -> DataFrame:
    """Return each ``title`` and its ``last_timestamp`` from the state of a stopped stream or an hourly run.

    Only recorded steps are included, so the result matches the run's progress even if the job failed mid-step. State
    partitions are read in parallel. Write the result out before resuming the run, which replaces the underlying files.
    If the run has a TTL, ``with_arrival`` adds ``last_received_micros`` for import into another run with a TTL.
    """
    if snapshot := SnapshotStore(run, _TABLES, schemas.TITLE_STATE).before(
        run.progress.step + 1
    ):
        return snapshot
    # The state store lags the run by at most the last two requests.
    recent_paths = [run.path(_REQUESTS, step) for step in run.steps_of(_REQUESTS)[-2:]]
    if not recent_paths:
        return run.spark.createDataFrame([], schemas.TITLE_STATE)
    include_arrival = with_arrival and run.settled("forget_after") is not None
    value_columns = (
        ["last_timestamp", "last_received_micros"]
        if include_arrival
        else ["last_timestamp"]
    )
    reader = run.spark.read.schema(
        f"{schemas.TITLE_STATE}, step BIGINT, last_received_micros BIGINT"
    )
    updates = reader.parquet(*recent_paths).select("title", "step", *value_columns)
    if folders.list_entry_numbers(
        run.spark, f"{run.path(STATE_CHECKPOINT)}/commits", ""
    ):
        updates = updates.unionByName(_read_state_store(run).select(updates.columns))
    recorded_updates = updates.filter(col("step") <= run.progress.step).filter(
        "last_timestamp IS NOT NULL"
    )
    return recorded_updates.groupBy("title").agg(
        *(max_by(name, "step").alias(name) for name in value_columns)
    )


def _read_state_store(run: Run) -> DataFrame:
    """Read the state store's aggregation buffers, casting them to replace their duplicate field names."""
    state = run.spark.read.load(run.path(STATE_CHECKPOINT), "statestore")
    fields = zip(_STATE_BUFFER_FIELDS, state.schema["value"].dataType)
    buffer_schema = StructType(
        [StructField(name, field.dataType) for name, field in fields]
    )
    return state.withColumn("value", col("value").cast(buffer_schema)).select(
        "key.title", "value.*"
    )
