"""Streaming edit screening: block edits from blocklisted accounts and score the rest with the model."""

from __future__ import annotations

import logging
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from contextlib import nullcontext
from dataclasses import asdict, dataclass
from functools import lru_cache, reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from editscreen.defaults import ONLINE_THRESHOLD, SAMPLE_RATE, SEED
from editscreen.functions.decisions import is_flagged
from editscreen.functions.numbers import percentage
from editscreen.functions.times import batch_start
from editscreen.model.artifacts import Artifacts, CorruptReleaseError, Release
from editscreen.model.trees import Model, Tree
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.decoding import decode_lines
from editscreen.operators.edits import select_scored_columns, extract_valid_edits
from editscreen.operators.feedback import GrowingFilter
from editscreen.operators.ordering import with_running_totals
from editscreen.operators.screening import (
    BLOCKED,
    FLAGGED,
    VERDICTS,
    exclude_blocked,
    score_unless_blocklisted,
    screen,
    screen_with_feedback,
)
from editscreen.operators.tallies import counts, sum_aggregates
from editscreen.sources.filter_files import save_filter
from editscreen.sources.streams import Stream
from editscreen.streaming.memory import BloomFilterState
from editscreen.streaming.monitors import read_batch_counts
from editscreen.streaming.runs import Run
from editscreen.streaming.steps import Step, run_in_order, shared_broadcasts
from editscreen.streaming.timed_steps import StepMetrics, TimedEditStep
from editscreen.streaming.titles import StreamingTitleStore

log = logging.getLogger(__name__)

SCORED_CSV_FOLDER = "scored_csv"
BLOCKLIST_FOLDER = "blocklist"

# Backoff delays, in seconds, used when RefreshingScreen cannot reach the artifact store.
RETRY_PAUSES = (1, 4, 15)
# Seconds before a corrupt release is revalidated, in case it has been restored.
RECHECK_SECONDS = 60

_SCORING_INPUT_COLUMNS = (
    "received_at",
    "title",
    "username",
    "timestamp",
    "bot",
    "keyword_bits",
    "edit_size",
)
_COUNT_CONDITIONS = {
    "bot_edits": "bot",
    "human_edits": "NOT bot",
    **{verdict: f"verdict = '{verdict}'" for verdict in VERDICTS},
    "true_positives": f"bot AND verdict = '{BLOCKED}'",
    "false_positives": f"NOT bot AND verdict = '{BLOCKED}'",
}

# Edit columns written with each verdict. Lines are written in full because their decoded form is not stored elsewhere.
_EVENT_COLUMN_TYPES = {"edit_id": "BIGINT", "username": "STRING"}
_LINE_COLUMN_TYPES = {
    "line_id": "BIGINT",
    "title": "STRING",
    "username": "STRING",
    "timestamp": "DOUBLE",
    "bot": "BOOLEAN",
    "time_interval": "DOUBLE",
    "comment": "STRING",
    "edit_size": "BIGINT",
}


@dataclass(frozen=True)
class _ScreeningResult:
    """A step's verdicts, the Bloom filter's shape and set-bit count before the step, and any filter updates."""

    verdicts: DataFrame
    shape: FilterShape
    set_bits: int
    growing: GrowingFilter | None = None


class Screen(ABC):
    """Base class for streaming jobs that append a verdict for each edit to the run's ``verdicts`` folder.

    Each progress record holds verdict counts, the filter's true and false positive counts, and the gauges
    ``set_bits``, ``current_fp_rate`` and ``overfull``. ``forget_after`` is a TTL in seconds that bounds state size:
    a title idle for longer is treated as new, so train on a capture with the same setting. A resumed run keeps its
    original settings. Subclasses choose the model and blocklist for each step.
    """

    findings: Mapping[str, str] = {"score": "DOUBLE", "verdict": "STRING"}

    def __init__(self, run: Run, threshold: float, forget_after: int | None) -> None:
        self._run = run
        self._threshold = run.settle("threshold", threshold)
        self._forget_after = forget_after

    def lines(
        self,
        lines: Stream,
        sample_rate: float = SAMPLE_RATE,
        seed: int = SEED,
        budget: int | None = None,
    ) -> DataFrame:
        """Screen a sample of JSON lines. Edits that are not blocked are also written to the ``scored_csv`` folder."""
        sampling = self._run.settle(
            "sample", {"sample_rate": sample_rate, "seed": seed}
        )

        def to_edits(df: DataFrame) -> DataFrame:
            return decode_lines(df, **sampling).select(
                "line_id", "comment", *_SCORING_INPUT_COLUMNS
            )

        return self._screen(
            lines.transform(to_edits),
            _LINE_COLUMN_TYPES,
            budget,
            sampling["sample_rate"],
            write_csv=True,
        )

    def events(self, events: Stream, budget: int | None = None) -> DataFrame:
        """Screen every valid event in a stream."""

        def to_edits(df: DataFrame) -> DataFrame:
            return extract_valid_edits(df).select("edit_id", *_SCORING_INPUT_COLUMNS)

        return self._screen(
            events.transform(to_edits),
            _EVENT_COLUMN_TYPES,
            budget,
            sample_rate=1.0,
            write_csv=False,
        )

    def _screen(
        self,
        edits: Stream,
        edit_column_types: Mapping[str, str],
        budget: int | None,
        sample_rate: float,
        write_csv: bool,
    ) -> DataFrame:
        run = self._run
        column_types = {**edit_column_types, **self.findings}
        order = next(iter(edit_column_types))
        budget = run.settle("budget", budget)

        def write_step(step: Step, timed_edits: DataFrame) -> StepMetrics:
            result = self._judge(step, timed_edits, order)
            output_columns = [
                *dict.fromkeys([*column_types, "bot"]),
                batch_start().alias("batch_start"),
            ]
            with (
                shared_broadcasts(step)
                if result.growing and result.growing.has_few_new_bits
                else nullcontext()
            ):
                verdicts = run.append(
                    "verdicts", step.number, result.verdicts.select(*output_columns)
                )
            if write_csv:
                run.append_csv(
                    SCORED_CSV_FOLDER,
                    step.number,
                    select_scored_columns(exclude_blocked(verdicts)),
                )
            batch_counts = _aggregate_batch_counts(verdicts, result.growing, order)
            step_counts = run.append_counts(
                "batches", step.number, batch_counts, [*_COUNT_CONDITIONS, "new_bits"]
            )
            return StepMetrics(
                step_counts,
                self._gauges(result.shape, result.set_bits + step_counts["new_bits"]),
            )

        with StreamingTitleStore(run, [order], self._forget_after) as store:
            run_in_order(
                edits.for_budget(budget, sample_rate),
                run,
                [order],
                TimedEditStep(run, store, write_step, budget),
            )
        log.info(
            "screened in all: %s; the blocklist: %s",
            run.progress.totals,
            run.progress.gauges,
        )
        self._finish()
        return run.read(
            "verdicts",
            ", ".join(
                f"{name} {data_type}" for name, data_type in column_types.items()
            ),
        )

    def _gauges(self, shape: FilterShape, set_bits: int) -> dict[str, float]:
        fp_rate = (set_bits / shape.size) ** shape.hash_count
        if fp_rate > shape.fp_rate and not self._run.progress.gauges.get("overfull"):
            log.warning(
                "the blocklist is overfull and needs rebuilding: it hits %.1f%% of all strangers",
                100 * fp_rate,
            )
        return {
            "set_bits": set_bits,
            "current_fp_rate": fp_rate,
            "overfull": fp_rate > shape.fp_rate,
        }

    @abstractmethod
    def _judge(
        self, step: Step, timed_edits: DataFrame, order: str
    ) -> _ScreeningResult:
        """Add the ``findings`` columns to a step's timed edits."""

    def _finish(self) -> None:
        """Hook called after the stream terminates normally."""


def _aggregate_batch_counts(
    verdicts: DataFrame, growing_filter: GrowingFilter | None, order: str
) -> DataFrame:
    """Aggregate counts per 5-second arrival batch, including the ``new_bits`` its edits set in the filter."""
    if growing_filter is None:
        return verdicts.groupBy("batch_start").agg(
            *counts(_COUNT_CONDITIONS), expr("0L AS new_bits")
        )
    return (
        growing_filter.with_bits_set(verdicts, order)
        .groupBy("batch_start")
        .agg(*counts(_COUNT_CONDITIONS), *sum_aggregates(["new_bits"]))
    )


class StaticScreen(Screen):
    """Screens edits with a fixed model and blocklist.

    Both are persisted with the run. A resumed run uses the persisted copies and ignores the ones passed in.
    """

    def __init__(
        self,
        run: Run,
        model: Model,
        blocklist: BloomFilter,
        threshold: float = ONLINE_THRESHOLD,
        forget_after: int | None = None,
    ) -> None:
        super().__init__(run, threshold, forget_after)
        self._model = [Tree(*tree) for tree in run.settle("model", list(model))]
        self._blocklist = BloomFilterState(run, blocklist)

    def _judge(
        self, step: Step, timed_edits: DataFrame, order: str
    ) -> _ScreeningResult:
        blocklist = self._blocklist.before(step.number)
        verdicts = screen(timed_edits, self._model, blocklist, order, self._threshold)
        return _ScreeningResult(verdicts, blocklist.shape, self._set_bits(blocklist))

    def _set_bits(self, blocklist: BloomFilter) -> int:
        """Return the set-bit count from the last progress record. Only a run's first step has to compute it."""
        gauges = self._run.progress.gauges
        return (
            gauges["set_bits"] if "set_bits" in gauges else blocklist.count_set_bits()
        )


class AdaptiveScreen(StaticScreen):
    """Adds flagged accounts to the blocklist, so their subsequent edits are blocked.

    The updated blocklist is checkpointed at every step and published to the run's ``blocklist`` folder at the end.
    """

    def health(self) -> DataFrame:
        """Return cumulative blocking and filter saturation metrics per 5-second arrival batch."""
        count_columns = (
            "bot_edits",
            "human_edits",
            "true_positives",
            "false_positives",
            "flagged",
            "new_bits",
        )
        shape = self._blocklist.shape
        total_columns = {f"total_{name}": name for name in count_columns}
        initial_set_bits = self._set_bits(self._blocklist.latest()) - self._run.total(
            "new_bits"
        )
        running_totals = with_running_totals(
            read_batch_counts(self._run, count_columns), "batch_start", total_columns
        )
        set_bits = col("total_new_bits") + initial_set_bits
        fp_rate = F.pow(set_bits / shape.size, shape.hash_count)
        return running_totals.select(
            "batch_start",
            *(col(f"total_{name}").alias(name) for name in count_columns[:4]),
            percentage("total_false_positives", "total_human_edits").alias(
                "false_positive_pct"
            ),
            col("total_flagged").alias("insertions"),
            set_bits.alias("set_bits"),
            fp_rate.alias("current_fp_rate"),
            (fp_rate > shape.fp_rate).alias("overfull"),
        )

    def _judge(
        self, step: Step, timed_edits: DataFrame, order: str
    ) -> _ScreeningResult:
        blocklist = self._blocklist.before(step.number)
        scored = step.keep(
            score_unless_blocklisted(timed_edits, self._model, blocklist, order)
        )
        flagged = scored.filter(is_flagged(threshold=self._threshold))
        growing_filter = self._blocklist.learn(
            step, blocklist, flagged, "username", order
        )
        verdicts = screen_with_feedback(scored, growing_filter, order, self._threshold)
        return _ScreeningResult(
            verdicts, blocklist.shape, self._set_bits(blocklist), growing_filter
        )

    def _finish(self) -> None:
        save_filter(
            self._blocklist.latest(self._run.total(FLAGGED)),
            self._run.path(BLOCKLIST_FOLDER),
        )


class RefreshingScreen(Screen):
    """Screens each edit with the latest release covering its id, picking up new releases without a restart.

    A release that fails validation is logged and skipped until it is restored. An unreachable release is not skipped:
    the step retries a few times and then fails, so an outage never causes a fallback to a stale model. Each verdict
    records its model and filter versions, and a retried step uses the releases pinned by its first attempt.

    ``await_releases`` is called with each step's highest id before screening, and may block until a release announced
    for one of the step's ids is available.
    """

    findings = {**Screen.findings, "model_version": "INT", "filter_version": "INT"}

    def __init__(
        self,
        run: Run,
        artifacts: Artifacts,
        threshold: float = ONLINE_THRESHOLD,
        await_releases: Callable[[int], object] | None = None,
        forget_after: int | None = None,
    ) -> None:
        super().__init__(run, threshold, forget_after)
        self._artifacts = artifacts
        self._await_releases = await_releases
        self._damaged_until: dict[Release, float] = {}
        self._loaded = lru_cache(2)(self._load)

    def _load(self, release: Release) -> tuple[Model, BloomFilter, int]:
        model, blocklist = self._artifacts.load_release(release)
        return model, blocklist, blocklist.count_set_bits()

    def _releases_for(self, step: Step) -> list[dict[str, int]]:
        """Return the releases covering a step, newest first. Each is loaded to avoid pinning a corrupt release."""
        if self._await_releases:
            self._await_releases(step.highest_id)
        for delay in RETRY_PAUSES:
            try:
                return self._covering_releases(step)
            except (Py4JJavaError, PySparkException, OSError) as error:
                log.warning(
                    "cannot reach the releases; trying again in %s s: %.200s",
                    delay,
                    error,
                )
                time.sleep(delay)
        return self._covering_releases(step)

    def _covering_releases(self, step: Step) -> list[dict[str, int]]:
        selected, max_uncovered_id = [], step.highest_id
        for release in self._artifacts.releases():
            if release.first_id <= max_uncovered_id and self._is_usable(release):
                selected.append(asdict(release))
                if release.first_id <= step.lowest_id:
                    return selected
                max_uncovered_id = release.first_id - 1
        raise CorruptReleaseError(
            f"no usable release of a model and a blocklist covers the id {step.lowest_id}"
        )

    def _is_usable(self, release: Release) -> bool:
        if time.monotonic() < self._damaged_until.get(release, 0):
            return False
        try:
            self._loaded(release)
        except CorruptReleaseError as error:
            log.error("staying on the last good release: %s", error)
            self._damaged_until[release] = time.monotonic() + RECHECK_SECONDS
            return False
        return True

    def _judge(
        self, step: Step, timed_edits: DataFrame, order: str
    ) -> _ScreeningResult:
        pinned = self._run.pin(
            "releases", step.number, lambda: self._releases_for(step)
        )
        releases = [Release(**fields) for fields in pinned]
        _, latest_blocklist, set_bits = self._loaded(releases[0])
        remaining = step.keep(timed_edits) if len(releases) > 1 else timed_edits
        verdict_dfs = []
        for release in releases:
            (model, blocklist, _), is_covered = (
                self._loaded(release),
                col(order) >= release.first_id,
            )
            verdicts = screen(
                remaining.filter(is_covered), model, blocklist, order, self._threshold
            )
            remaining = remaining.filter(~is_covered)
            versions = {
                "model_version": lit(release.model_version),
                "filter_version": lit(release.filter_version),
            }
            verdict_dfs.append(verdicts.withColumns(versions))
        return _ScreeningResult(
            reduce(DataFrame.union, verdict_dfs), latest_blocklist.shape, set_bits
        )
