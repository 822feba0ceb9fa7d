"""Bloom filter state that persists across a job's steps."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame

from editscreen.operators.bloom import WORDS_SCHEMA, BloomFilter, FilterShape
from editscreen.operators.feedback import GrowingFilter, find_first_bit_setters
from editscreen.streaming.runs import Run
from editscreen.streaming.snapshots import SnapshotStore
from editscreen.streaming.steps import Step

_SNAPSHOTS, _SHAPE = "filter", "filter_shape"


def load_latest_filter(run: Run) -> BloomFilter:
    """Load a stopped job's latest filter snapshot, even if the job was killed before publishing its filter."""
    words = SnapshotStore(run, _SNAPSHOTS, WORDS_SCHEMA).before()
    if words is None:
        raise ValueError(f"{run.folder} keeps no filter")
    return BloomFilter(FilterShape(**run.settled(_SHAPE)), words)


class BloomFilterState:
    """An incrementally updated Bloom filter. Each step that sets a new bit saves a snapshot of the filter's words.

    The initial filter is copied once per run. A resumed run uses that copy and ignores ``start``.
    """

    def __init__(self, run: Run, start: BloomFilter) -> None:
        self.shape = FilterShape(**run.settle(_SHAPE, asdict(start.shape)))
        self._insertions_at_start = run.pin(
            "settings/filter_insertions", None, start.count_insertions
        )
        self._snapshots = SnapshotStore(run, _SNAPSHOTS, WORDS_SCHEMA)
        if self._snapshots.before() is None:
            if start.shape != self.shape:
                raise ValueError(
                    f"this run began with a filter of the shape {self.shape}; start a fresh one"
                )
            self._snapshots.save(-1, start.words)

    def before(self, step: int) -> BloomFilter:
        """Return the filter as it was before the given step."""
        return BloomFilter(self.shape, self._snapshots.before(step))

    def learn(
        self,
        step: Step,
        start: BloomFilter,
        inserts_df: DataFrame,
        key_col: str,
        order_col: str,
    ) -> GrowingFilter:
        """Insert a step's rows into ``start``, snapshot the result if it changed, and return the ``GrowingFilter``."""
        growing_filter = GrowingFilter(
            start,
            step.keep(find_first_bit_setters(start, inserts_df, key_col, order_col)),
        )
        if growing_filter.new_bits.count():
            self._snapshots.save(step.number, growing_filter.grown().words)
            self._snapshots.release_superseded()
        return growing_filter

    def latest(self, insertions: int = 0) -> BloomFilter:
        """Return the latest saved filter, adding the run's ``insertions`` to the initial insertion count if known."""
        total_insertions = (
            None
            if self._insertions_at_start is None
            else self._insertions_at_start + insertions
        )
        return BloomFilter(self.shape, self._snapshots.before()).with_insertions(
            total_insertions
        )
