"""Maintain the state table holding each title's latest timestamp across runs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen import schemas
from editscreen.operators.intervals import merge_title_state
from editscreen.sources import folders


def upsert_state(edits: DataFrame, root: str, initial_state: DataFrame) -> DataFrame:
    """Upsert edits into the title state at ``root``, seeding it from ``initial_state`` on the first run.

    The result is published as a new version, so an interrupted merge leaves the previous state intact. Returns
    the new state with the ``action`` that this merge took on each title.
    """
    spark = edits.sparkSession
    if not folders.latest_version_number(spark, root):
        folders.publish_table(initial_state, root)
    current_state = spark.read.schema(schemas.TITLE_STATE).parquet(
        folders.resolve_version(spark, root)
    )
    return folders.publish_table(merge_title_state(current_state, edits), root)
