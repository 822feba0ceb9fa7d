"""Feature engineering queries: edit intervals, keywords, signatures, model features and dataset splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscreen.functions.keywords import keyword_text
from editscreen.functions.signatures import edit_signature
from editscreen.jobs.title_state import upsert_state
from editscreen.operators.edits import with_keywords
from editscreen.operators.features import (
    FEATURES,
    KEYWORD_FEATURES,
    NUMERIC_FEATURES,
    build_vocabulary,
    with_capture_features,
    with_edit_features,
    with_token_counts,
)
from editscreen.operators.intervals import with_time_interval
from editscreen.operators.splits import with_stratified_split, with_time_rank
from editscreen.plans import inputs
from editscreen.sources.scratch import new_output_folder
from editscreen.sources.tables import read_table


def title_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds since the previous edit of the same title, in arrival order."""
    return inputs.load_edits_with_intervals(spark, data_dir).select(
        "edit_id", "title", "timestamp", "time_interval"
    )


def resume_title_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume title intervals from a previous run's saved state, so that known pages are not treated as new."""
    intervals = with_time_interval(
        inputs.edits(spark, data_dir), memory=read_table(spark, data_dir, "title_state")
    )
    return intervals.select("edit_id", "title", "time_interval", "from_state")


def wiki_page_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute intervals per wiki and title in event-time order, so that late arrivals do not distort them."""
    intervals = with_time_interval(
        inputs.edits(spark, data_dir), ["timestamp", "edit_id"], page=["wiki", "title"]
    )
    return intervals.select("edit_id", "wiki", "title", "time_interval")


def upsert_title_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the edits into a stored copy of the title state for the next run."""
    saved_state = read_table(spark, data_dir, "title_state")
    return upsert_state(
        inputs.edits(spark, data_dir),
        output or new_output_folder(spark, "title-state"),
        saved_state,
    )


def comment_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the keywords that suggest automated editing from each event's comment."""
    events = with_keywords(read_table(spark, data_dir, "edit_events"))
    return events.select("edit_id", keyword_text().alias("comment_keywords"))


def edit_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edit's signature from its interval, keywords, title and size."""
    return inputs.load_edits_with_intervals(spark, data_dir).select(
        "edit_id", edit_signature().alias("signature")
    )


def serving_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten model features for each live edit."""
    return with_edit_features(inputs.load_edits_with_intervals(spark, data_dir)).select(
        "edit_id", *FEATURES
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the capture to a 0/1 label and numeric features, excluding usernames."""
    features = with_capture_features(inputs.capture(spark, data_dir))
    return features.selectExpr(
        "row_id", "int(bot) AS label", *NUMERIC_FEATURES, *sorted(KEYWORD_FEATURES)
    )


def keyword_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training set's keyword vocabulary, with alphabetical token indices and counts per split."""
    return build_vocabulary(inputs.load_split_capture(spark, data_dir))


def keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each captured row as a count vector over the training vocabulary, ignoring unseen tokens."""
    capture = inputs.load_split_capture(spark, data_dir)
    vocabulary = sorted(row.token for row in build_vocabulary(capture).collect())
    return with_token_counts(capture, vocabulary).select(
        "row_id", "split", "token_counts"
    )


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each captured row's exact chronological rank and its 80/10/10 split assignment."""
    return with_time_rank(inputs.capture(spark, data_dir)).select(
        "row_id", "time_rank", "split"
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random 90/10 split of the capture, stratified by the bot label."""
    capture = with_stratified_split(inputs.capture(spark, data_dir))
    return capture.selectExpr("row_id", "int(bot_ground_truth) AS label", "split")
