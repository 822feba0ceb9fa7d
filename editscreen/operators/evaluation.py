"""Evaluate a detector against the ground-truth labels in the ``bot`` column. Bot is the positive class."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr

from editscreen.functions.decisions import is_predicted_bot, log_loss
from editscreen.operators.tallies import counts

OUTCOMES = {
    "tp": "bot AND predicted",
    "fp": "NOT bot AND predicted",
    "fn": "bot AND NOT predicted",
    "tn": "NOT bot AND NOT predicted",
}

_METRICS = {
    "accuracy": ("tp + tn", "tp + fp + fn + tn"),
    "bot_precision": ("tp", "tp + fp"),
    "bot_recall": ("tp", "tp + fn"),
    "bot_f1": ("2 * tp", "2 * tp + fp + fn"),
}

QUALITY_COLUMNS = (*OUTCOMES, *_METRICS)


def deduplicate_scores(score_log: DataFrame) -> DataFrame:
    """Remove duplicates caused by retries, keeping the highest score for each edit."""
    return score_log.groupBy("edit_id").agg(expr("max(score) AS score"))


def with_logged_score(edits: DataFrame, score_log: DataFrame) -> DataFrame:
    """Inner-join labelled edits to their logged ``score`` on ``edit_id``, independent of row order."""
    return edits.filter("bot IS NOT NULL").join(
        deduplicate_scores(score_log.filter("score IS NOT NULL")), "edit_id"
    )


def with_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy and the bot class's precision, recall and F1. A metric is 0 if its denominator is 0."""
    metrics = (
        f"coalesce(try_divide({num}, {denom}), 0) AS {name}"
        for name, (num, denom) in _METRICS.items()
    )
    return counts_df.selectExpr("*", *metrics)


def evaluate_predictions(
    predictions: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute edit counts, confusion counts and metrics for ``predicted`` per group, plus any extra aggregates."""
    counts_df = predictions.groupBy(*by).agg(
        *counts(OUTCOMES), *(agg.alias(name) for name, agg in extra_aggs.items())
    )
    totals = ("tp + fp + fn + tn AS edits", "tp + fn AS bot_edits")
    return with_metrics(counts_df).selectExpr(
        *by, *totals, *QUALITY_COLUMNS, *extra_aggs
    )


def evaluate_scores(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Evaluate the ``score`` column at the offline threshold, adding log loss and mean score."""
    predictions = scored_df.withColumn("predicted", is_predicted_bot())
    return evaluate_predictions(
        predictions, by, log_loss=avg(log_loss()), mean_score=avg("score")
    )


def to_confusion_matrix(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot confusion counts into four rows of ``truth``, ``pred`` and ``edits``. Class 0 is human."""
    return counts_df.selectExpr(
        *by, "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (truth, pred, edits)"
    )


def evaluate_thresholds(scored_df: DataFrame) -> DataFrame:
    """Compute confusion counts and metrics per integer percent threshold, predicting bot for scores strictly above it.

    The edits are first aggregated into a histogram of at most 102 rows, so one scan covers all thresholds.
    """
    nearest_pct = "int(floor(score * 100 + 0.5))"
    histogram = scored_df.groupBy(
        expr(f"{nearest_pct} - int(score <= {nearest_pct} / 100D) AS last_exceeded")
    ).agg(expr("count_if(bot) AS bots"), expr("count_if(NOT bot) AS humans"))
    zero_row = scored_df.sparkSession.sql(
        "SELECT 0 AS last_exceeded, 0L AS bots, 0L AS humans"
    )
    per_threshold = histogram.unionByName(zero_row).selectExpr(
        "*", "explode(sequence(0, 100)) AS threshold_pct"
    )
    grouped = per_threshold.withColumn(
        "predicted", expr("threshold_pct <= last_exceeded")
    ).groupBy("threshold_pct")
    return with_metrics(
        grouped.agg(
            expr("sum(if(predicted, bots, 0)) AS tp"),
            expr("sum(if(predicted, humans, 0)) AS fp"),
            expr("sum(if(predicted, 0, bots)) AS fn"),
            expr("sum(if(predicted, 0, humans)) AS tn"),
        )
    )


def confirmed_known_bots(scored_df: DataFrame, known_bots: DataFrame) -> DataFrame:
    """Count the true-positive edits of each known bot that has at least one."""
    true_positives = scored_df.filter(col("bot") & is_predicted_bot())
    per_user = true_positives.groupBy(col("user").alias("username")).agg(
        expr("count(*) AS confirmed_edits")
    )
    return per_user.join(known_bots, "username", "left_semi")


def count_gated_outcomes(scored_df: DataFrame, known_bots: DataFrame) -> DataFrame:
    """Compute confusion counts, reporting true positives that are not from a known bot as ``uncounted`` instead.

    To avoid join key skew, only true positives keep their username and edits are aggregated before the join.
    """
    predictions = scored_df.withColumn("predicted", is_predicted_bot())
    agg_df = predictions.groupBy(
        "bot", "predicted", expr(f"if({OUTCOMES['tp']}, `user`, NULL) AS username")
    ).count()
    joined_df = agg_df.join(
        known_bots.selectExpr("username", "true AS known"), "username", "left"
    )
    conditions = {
        **OUTCOMES,
        "tp": f"{OUTCOMES['tp']} AND known",
        "uncounted": f"{OUTCOMES['tp']} AND known IS NULL",
    }
    totals = (
        f"coalesce(sum(count) FILTER (WHERE {cond}), 0) AS {name}"
        for name, cond in conditions.items()
    )
    return joined_df.selectExpr(*totals)
