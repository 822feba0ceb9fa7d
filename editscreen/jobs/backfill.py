"""Backfill training data from archives and bootstrap the system from an archived feed."""

from __future__ import annotations

from pyspark.sql import DataFrame

from editscreen.defaults import ONLINE_THRESHOLD
from editscreen.jobs.offline import train_and_seed
from editscreen.model.artifacts import Artifacts
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings
from editscreen.operators.capture_files import (
    select_valid_records,
    validate_records,
    rejected_records,
)
from editscreen.operators.decoding import decode_lines, feed_payloads
from editscreen.operators.edits import CAPTURED_FIELDS, select_training_columns
from editscreen.operators.intervals import with_time_interval
from editscreen.sources import folders
from editscreen.sources.csv_files import csv_writer, publish_csv, read_csv_capture
from editscreen.sources.quarantine import quarantine
from editscreen.sources.scratch import materialize
from editscreen.sources.streams import Stream
from editscreen.streaming.capture import TRAINING_CSV_FOLDER
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import StaticScreen


def extract_training_rows(feed_df: DataFrame) -> DataFrame:
    """Return ``line_id`` and the eight training columns for every valid edit in a raw feed, without sampling."""
    edits_df = materialize(
        decode_lines(feed_payloads(feed_df)).select("line_id", *CAPTURED_FIELDS)
    )
    return select_training_columns(with_time_interval(edits_df, ["line_id"]), "line_id")


def backfill(feed_df: DataFrame, output_path: str) -> DataFrame:
    """Publish a feed's training rows as CSV, replacing any previous output, and return them."""
    training_df = extract_training_rows(feed_df)
    publish_csv(training_df.drop("line_id"), output_path)
    return training_df


def salvage(files_df: DataFrame, rejects_path: str) -> DataFrame:
    """Return the valid records from CSV files or file splits.

    Malformed records are quarantined at ``rejects_path``, tagged with their source file.
    """
    records_df = materialize(validate_records(files_df))
    quarantine(rejected_records(records_df), rejects_path)
    return select_valid_records(records_df)


def bootstrap(
    feed_df: DataFrame,
    line_stream: Stream,
    run: Run,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    threshold: float = ONLINE_THRESHOLD,
) -> DataFrame:
    """Capture an archived feed, train a model and seed a blocklist from it, then screen a stream with both.

    Stages share data only through files in the run folder, and a resumed run skips completed stages.
    Returns a verdict for every valid line. The blocklist is not updated during screening.
    """
    spark = run.spark
    artifacts = Artifacts(run.spark, run.path("artifacts"))
    if not folders.exists(spark, run.path(TRAINING_CSV_FOLDER)):
        training_df = extract_training_rows(feed_df).withColumnRenamed(
            "line_id", "row_id"
        )
        folders.write_once(
            spark, run.path(TRAINING_CSV_FOLDER), csv_writer(training_df)
        )
    if not artifacts.current_release().model_version:
        train_and_seed(
            read_csv_capture(spark, run.path(TRAINING_CSV_FOLDER), artifacts.rejects),
            artifacts,
            settings,
        )
    screen = StaticScreen(
        run, *artifacts.load_release(artifacts.current_release()), threshold
    )
    return screen.lines(line_stream, sample_rate=1.0)
