"""Ingestion and export queries: decoding, sampling, legacy capture recovery, backfills and CSV exports."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from editscreen import schemas
from editscreen.functions.sampling import in_sample
from editscreen.functions.times import formatted_time
from editscreen.jobs.backfill import backfill, salvage
from editscreen.jobs.hourly import load_all_hours
from editscreen.operators.decoding import decode_lines, select_rejected_lines
from editscreen.plans import inputs
from editscreen.sources.csv_files import publish_csv, read_csv
from editscreen.sources.quarantine import quarantine
from editscreen.sources.scratch import new_output_folder
from editscreen.sources.tables import read_table, read_text_table


def decode_edit_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse JSON lines into a typed table. Invalid lines are skipped without affecting the others."""
    return decode_lines(inputs.lines(spark, data_dir)).select(
        "line_id",
        "title",
        "username",
        "timestamp",
        "bot",
        "comment",
        "length_old",
        "length_new",
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid lines with their rejection reason, so that feed errors can be inspected and replayed."""
    rejected = select_rejected_lines(inputs.lines(spark, data_dir))
    return quarantine(rejected, output or new_output_folder(spark, "bad-lines"))


def sample_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20% sample of raw lines used for capture and screening, taken before decoding."""
    return (
        read_table(spark, data_dir, "edit_lines")
        .filter(in_sample("line_id"))
        .select("line_id", "value")
    )


def flatten_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid events into rows with a 0/1 label, an edit size and a formatted time."""
    edits = inputs.edits(spark, data_dir).withColumn("formatted_time", formatted_time())
    return edits.selectExpr(
        "edit_id",
        "title",
        "username",
        "timestamp",
        "int(bot) AS label",
        "comment",
        "edit_size",
        "formatted_time",
    )


def load_capture_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load valid records from legacy CSV captures into one typed table, and quarantine malformed records."""
    return salvage(
        read_text_table(spark, data_dir, "capture_files"),
        output or new_output_folder(spark, "bad-records"),
    )


def backfill_training_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the whole training table from the archived feed, unsampled, and publish it as CSV."""
    return backfill(
        inputs.lines(spark, data_dir, "feed_lines"),
        output or new_output_folder(spark, "backfill"),
    )


def append_hourly_capture(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the training table incrementally by hour, carrying forward each title's last timestamp."""
    events = read_table(spark, data_dir, "edit_events")
    return load_all_hours(
        events, inputs.run(spark, output, "hourly-capture"), complete_through=math.inf
    )


def export_training_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the capture as the eight-column training CSV, and return the rows read back from it."""
    output = output or new_output_folder(spark, "training-csv")
    publish_csv(inputs.capture(spark, data_dir).drop("row_id"), output)
    return read_csv(spark, output, schemas.TRAINING_CSV)
