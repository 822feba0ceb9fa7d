"""Threshold predicates and log loss for predicted bot probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from editscreen.defaults import OFFLINE_THRESHOLD, ONLINE_THRESHOLD

# Clip probabilities to this minimum so that log loss stays finite for confident misclassifications.
MIN_PROBABILITY = 1e-15


def is_predicted_bot(
    score_col: str = "score", threshold: float = OFFLINE_THRESHOLD
) -> Column:
    """Return whether the score is at or above the threshold. Used in offline evaluation."""
    return col(score_col) >= threshold


def is_flagged(score_col: str = "score", threshold: float = ONLINE_THRESHOLD) -> Column:
    """Return whether the score is strictly above the threshold. Used in live screening."""
    return col(score_col) > threshold


def log_loss(label_col: str = "bot", score_col: str = "score") -> Column:
    """Return the negative log of the probability assigned to the true class."""
    return expr(
        f"-ln(greatest(if(`{label_col}`, `{score_col}`, 1 - `{score_col}`), {MIN_PROBABILITY}D))"
    )
