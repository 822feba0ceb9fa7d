"""Evaluation queries for an external classifier's logged scores and the deployed model's predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscreen.functions.decisions import is_flagged, is_predicted_bot
from editscreen.functions.times import hour_start
from editscreen.model.scoring import loss_by_tree_count
from editscreen.operators import evaluation
from editscreen.operators.evaluation import QUALITY_COLUMNS
from editscreen.operators.features import with_capture_features
from editscreen.operators.profiles import find_suspected_unflagged_bots
from editscreen.plans import inputs
from editscreen.sources.tables import read_table


def threshold_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated logged scores with 0/1 predictions at the offline and online thresholds."""
    scores = evaluation.deduplicate_scores(read_table(spark, data_dir, "logged_scores"))
    return scores.withColumns(
        {
            "offline_bot": is_predicted_bot().cast("INT"),
            "online_bot": is_flagged().cast("INT"),
        }
    )


def align_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the evaluation table by joining each logged prediction to its edit's label and username."""
    predictions = inputs.load_logged_predictions(spark, data_dir).withColumn(
        "predicted", is_predicted_bot()
    )
    return predictions.selectExpr(
        "edit_id", "username", "int(bot) AS truth", "score", "int(predicted) AS pred"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four confusion matrix cells for the logged predictions."""
    return evaluation.to_confusion_matrix(
        evaluation.evaluate_scores(inputs.load_logged_predictions(spark, data_dir))
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall, F1 and log loss for the logged scores."""
    return evaluation.evaluate_scores(
        inputs.load_logged_predictions(spark, data_dir)
    ).select(*QUALITY_COLUMNS, "log_loss")


def gated_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts for the logged scores, counting true positives only for known bots."""
    return evaluation.count_gated_outcomes(
        inputs.load_logged_predictions(spark, data_dir),
        inputs.load_bot_names(spark, data_dir),
    )


def confirmed_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known bots that the logged scores also detected in live traffic."""
    predictions = inputs.load_logged_predictions(spark, data_dir)
    return evaluation.confirmed_known_bots(
        predictions, inputs.load_bot_names(spark, data_dir)
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare true and false positives at each threshold, for tuning the online threshold."""
    return evaluation.evaluate_thresholds(
        inputs.load_logged_predictions(spark, data_dir)
    )


def loss_by_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deployed model's log loss per split and boosting round, to show where it stops improving."""
    features = with_capture_features(inputs.load_split_capture(spark, data_dir))
    return loss_by_tree_count(features, inputs.load_deployed_model(spark, data_dir))


def hourly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the deployed model against the feed's bot flag per wiki and hour, to detect drift."""
    group_columns = ["wiki", "hour_start"]
    scored = inputs.load_scored_edits(spark, data_dir).withColumn(
        "hour_start", hour_start()
    )
    return evaluation.evaluate_scores(scored, group_columns).select(
        *group_columns, *QUALITY_COLUMNS, "mean_score"
    )


def suspected_unflagged_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that are never flagged as bots but have edits the deployed model classifies as automated."""
    return find_suspected_unflagged_bots(inputs.load_scored_edits(spark, data_dir))
