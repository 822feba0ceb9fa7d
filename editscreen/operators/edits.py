"""Flatten decoded events into edit rows and project them to the training and scored output schemas.

An *edit* has ``title``, ``username``, ``timestamp`` (epoch seconds), ``bot``, ``comment``, ``keyword_bits``
and ``edit_size``, plus an ID that defines its arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from editscreen.functions.keywords import keyword_bits
from editscreen.functions.times import formatted_time

# The edit fields included in the training data, and the training data's schema.
CAPTURED_FIELDS = ("title", "username", "timestamp", "bot", "comment", "edit_size")
TRAINING_SCHEMA = (
    "title STRING, username STRING, timestamp DOUBLE, bot_ground_truth BOOLEAN, time_interval DOUBLE, "
    "comment STRING, edit_size BIGINT, formatted_time STRING"
)


def with_keywords(rows: DataFrame) -> DataFrame:
    """Add ``keyword_bits``, the bitmask of keywords found in each row's comment."""
    return rows.withColumn("keyword_bits", keyword_bits())


def flatten_events(events: DataFrame) -> DataFrame:
    """Flatten every event into an edit. A missing username or comment becomes ''; ``user`` keeps its nulls.

    ``edit_size`` requires both page lengths, so it is null for a new page.
    """
    return with_keywords(events).selectExpr(
        "* EXCEPT (timestamp, comment, length)",
        "coalesce(`user`, '') AS username",
        "double(timestamp) AS timestamp",
        "coalesce(comment, '') AS comment",
        "length.new - length.old AS edit_size",
    )


def extract_valid_edits(events: DataFrame) -> DataFrame:
    """Flatten events that have a bot flag and a timestamp into edits. All event types and null titles are allowed."""
    return flatten_events(events.filter("bot IS NOT NULL AND timestamp IS NOT NULL"))


def select_training_columns(edits: DataFrame, *leading_cols: str) -> DataFrame:
    """Select any ``leading_cols`` followed by the eight training columns. Requires ``time_interval``."""
    return edits.select(
        *leading_cols,
        "title",
        "username",
        "timestamp",
        col("bot").alias("bot_ground_truth"),
        "time_interval",
        "comment",
        "edit_size",
        formatted_time().alias("formatted_time"),
    )


def select_scored_columns(edits: DataFrame) -> DataFrame:
    """Select the seven output columns for scored edits, which exclude the user."""
    return edits.select(
        "title",
        "timestamp",
        col("score").alias("is_bot_predicted"),
        "time_interval",
        "comment",
        "edit_size",
        formatted_time().alias("formatted_time"),
    )
