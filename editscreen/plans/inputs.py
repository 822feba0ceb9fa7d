"""Shared helpers that load query inputs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from editscreen import schemas
from editscreen.model.artifacts import Artifacts
from editscreen.model.scoring import with_score
from editscreen.model.trees import Model, model_from_table
from editscreen.operators.bloom import BloomFilter
from editscreen.operators.edits import flatten_events, extract_valid_edits
from editscreen.operators.evaluation import with_logged_score
from editscreen.operators.intervals import with_time_interval
from editscreen.operators.profiles import known_bots
from editscreen.operators.splits import with_chronological_split
from editscreen.session import prepare_for_decoding
from editscreen.sources.filter_files import get_stored_filter
from editscreen.sources.scratch import new_output_folder
from editscreen.sources.streams import Stream, archive_stream
from editscreen.sources.tables import read_table, read_text_table, table_path
from editscreen.streaming.runs import Run


def edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored events that have both a bot flag and a timestamp."""
    return extract_valid_edits(read_table(spark, data_dir, "edit_events"))


def load_edits_with_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid edits and add per-title intervals in arrival order."""
    return with_time_interval(edits(spark, data_dir))


def load_scored_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid edits and score them with the deployed model."""
    return with_score(
        load_edits_with_intervals(spark, data_dir), load_deployed_model(spark, data_dir)
    )


def load_logged_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled events joined to the scores logged by an external classifier."""
    events = flatten_events(read_table(spark, data_dir, "edit_events"))
    return with_logged_score(events, read_table(spark, data_dir, "logged_scores"))


def capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled capture."""
    return read_table(spark, data_dir, "captured_edits")


def load_split_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the capture with a chronological 80/10/10 train/validation/test split."""
    return with_chronological_split(capture(spark, data_dir))


def load_bot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct usernames labelled as bots in the capture."""
    return known_bots(capture(spark, data_dir)).select("username")


def load_deployed_model(spark: SparkSession, data_dir: str) -> Model:
    """Load the deployed classifier."""
    return model_from_table(read_table(spark, data_dir, "model_trees"))


def load_deployed_filter(spark: SparkSession, data_dir: str) -> BloomFilter:
    """Load the deployed blocklist filter, rejecting it if it is invalid."""
    return get_stored_filter(read_table(spark, data_dir, "stored_filters"))


def lines(spark: SparkSession, data_dir: str, table: str = "edit_lines") -> DataFrame:
    """Load stored raw lines, with the session configured for decoding."""
    return read_text_table(prepare_for_decoding(spark), data_dir, table)


def line_stream(
    spark: SparkSession, data_dir: str, order: Sequence[str] = ("line_id",)
) -> Stream:
    """Read the stored JSON lines as a stream, with the session configured for decoding."""
    return stream(prepare_for_decoding(spark), data_dir, "edit_lines", order)


def event_stream(
    spark: SparkSession, data_dir: str, order: Sequence[str] = ("edit_id",)
) -> Stream:
    """Read the stored events as a stream."""
    return stream(spark, data_dir, "edit_events", order)


def stream(
    spark: SparkSession, data_dir: str, table: str, order: Sequence[str] = ()
) -> Stream:
    """Read a table's files as a stream. Leave ``order`` empty for order-independent jobs."""
    return archive_stream(
        spark, table_path(data_dir, table), schemas.TABLES[table], order
    )


def run(spark: SparkSession, output: str | None, job_name: str) -> Run:
    """Return the run to resume at ``output``, or a new one in the shared directory."""
    return Run(spark, output or new_output_folder(spark, job_name))


def artifacts(spark: SparkSession, output: str | None) -> Artifacts:
    """Return the artifact store at ``output``, or a new one in the shared directory."""
    return Artifacts(spark, output or new_output_folder(spark, "artifacts"))
