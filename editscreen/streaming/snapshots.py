"""Full snapshots of a table, versioned by step."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen.operators.skew import HIGHEST_ID
from editscreen.sources import folders
from editscreen.streaming.runs import Run


class SnapshotStore:
    """Stores one Parquet folder per step. Superseded snapshots are deleted only if this instance wrote them."""

    def __init__(self, run: Run, name: str, schema: str) -> None:
        self._run = run
        self._name = name
        self._schema = schema
        self._own = folders.OwnedFolders(run.spark)

    def before(self, step: int = HIGHEST_ID) -> DataFrame | None:
        """Return the latest snapshot saved before ``step``, or ``None`` if there is none."""
        previous_steps = [
            saved_step
            for saved_step in self._run.steps_of(self._name)
            if saved_step < step
        ]
        if not previous_steps:
            return None
        return self._run.spark.read.schema(self._schema).parquet(
            self._run.path(self._name, previous_steps[-1])
        )

    def save(self, step: int, df: DataFrame) -> bool:
        """Write a step's snapshot unless a previous attempt did. Return whether this call computed ``df``."""
        return self._own.write_once(self._run.path(self._name, step), df.write.parquet)

    def release_superseded(self) -> None:
        """Retain only the latest snapshot and its predecessor, which is needed to retry the latest step."""
        self._own.keep_only(
            {
                self._run.path(self._name, step)
                for step in self._run.steps_of(self._name)[-2:]
            }
        )
