"""Quarantine rejected input records for later inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from editscreen.sources import folders

log = logging.getLogger(__name__)

REASONS_FILE = "_reasons.json"


def quarantine(rejected_df: DataFrame, root: str) -> DataFrame:
    """Publish rejected rows, log and save their counts by ``reason``, and return the published rows."""
    spark = rejected_df.sparkSession
    folder = folders.publish(spark, root, rejected_df.write.parquet)
    quarantined_df = spark.read.schema(rejected_df.schema).parquet(folder)
    counts_by_reason = dict(sorted(quarantined_df.groupBy("reason").count().collect()))
    folders.write_json_record(spark, f"{folder}/{REASONS_FILE}", counts_by_reason)
    log.info("set aside in %s: %s", folder, counts_by_reason)
    return quarantined_df
