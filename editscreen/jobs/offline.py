"""Offline jobs that build a model, a blocklist and evaluation reports from a labelled capture."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from editscreen.defaults import FP_RATE
from editscreen.functions.decisions import is_predicted_bot
from editscreen.model.artifacts import Artifacts
from editscreen.model.scoring import bot_probability, loss_by_tree_count
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings, fit_model
from editscreen.model.trees import Model
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.detectors import detect_by_name, detect_by_signature
from editscreen.operators.evaluation import (
    to_confusion_matrix,
    evaluate_predictions,
    evaluate_scores,
)
from editscreen.operators.features import with_capture_features
from editscreen.operators.profiles import known_bots
from editscreen.operators.skew import LOWEST_ID
from editscreen.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_split,
    with_chronological_split,
)
from editscreen.operators.tallies import counts
from editscreen.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """A trained model and its capture, whose ``split`` column identifies the training rows."""

    model: Model
    capture: DataFrame

    @classmethod
    def on_split(
        cls, split_capture_df: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING
    ) -> TrainingResult:
        """Fit a model on the training rows of a capture that has already been split."""
        train_df = filter_split(split_capture_df, TRAIN)
        validation_df = split_capture_df.filter(col("split") == VALIDATION)
        return cls(
            fit_model(
                with_capture_features(train_df),
                settings,
                with_capture_features(validation_df),
            ),
            split_capture_df,
        )

    @classmethod
    def on_earliest(
        cls, capture: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING
    ) -> TrainingResult:
        """Fit a model on the earliest 80% of a capture to prevent data leakage from later edits."""
        return cls.on_split(with_chronological_split(capture), settings)

    def scored(self, df: DataFrame) -> DataFrame:
        """Add feature columns and the model's ``score`` to captured rows."""
        return with_capture_features(df).withColumn(
            "score", bot_probability(self.model)
        )


def train_classifier(
    capture: DataFrame,
    artifacts: Artifacts,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train and publish the classifier. Returns evaluation metrics per split, also saved as a report."""
    training = TrainingResult.on_earliest(capture, settings)
    artifacts.save_model(training.model)
    metrics_df = evaluate_scores(training.scored(training.capture), ["split"])
    return artifacts.save_report("quality", metrics_df.drop("mean_score"))


def train_to_best_size(
    capture: DataFrame,
    artifacts: Artifacts,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train and publish a model truncated to the tree count with the lowest validation loss. Returns the loss curves."""
    training = TrainingResult.on_earliest(capture, settings)
    eval_df = with_capture_features(training.capture.filter(col("split") != TEST))
    losses = (
        loss_by_tree_count(eval_df, training.model)
        .groupBy("trees")
        .pivot("split", [TRAIN, VALIDATION])
    )
    curves_df = artifacts.save_report(
        "loss_curves",
        losses.max("log_loss").toDF("trees", "train_loss", "validation_loss"),
    )
    best_row = (
        curves_df.filter("validation_loss IS NOT NULL")
        .orderBy("validation_loss", "trees")
        .first()
    )
    best_tree_count = best_row.trees if best_row else len(training.model)
    artifacts.save_model(training.model[:best_tree_count])
    return curves_df.withColumn("kept", col("trees") == best_tree_count)


def train_and_seed(
    capture: DataFrame,
    artifacts: Artifacts,
    settings: BoostingSettings = DEFAULT_BOOSTING,
    fp_rate: float = FP_RATE,
    capacity: int = 0,
    first_id: int = LOWEST_ID,
) -> DataFrame:
    """Train a classifier and release it with a blocklist of the bots it confirms on held-out edits.

    An account is confirmed if at least one of its test rows is both labelled and predicted as a bot. The blocklist
    is sized for the larger of the confirmed account count and ``capacity``, which can reserve room for accounts
    flagged later. A running screening job applies both artifacts starting at ``first_id``. Returns the test
    accounts with their edit counts and whether they match the saved blocklist.
    """
    training = TrainingResult.on_earliest(capture, settings)
    test_scores_df = materialize(
        training.scored(filter_split(training.capture, TEST)).select(
            "username", "bot", "score"
        )
    )
    metrics_df = artifacts.save_report(
        "test_quality", evaluate_scores(test_scores_df).drop("mean_score")
    )
    artifacts.save_report("test_confusion", to_confusion_matrix(metrics_df))

    predictions_df = test_scores_df.filter("username IS NOT NULL").withColumn(
        "predicted", is_predicted_bot()
    )
    accounts_df = predictions_df.groupBy("username").agg(
        *counts(
            {
                "test_edits": "true",
                "bot_edits": "bot",
                "confirmed_edits": "bot AND predicted",
            }
        )
    )
    confirmed_df = accounts_df.filter("confirmed_edits > 0")
    bots_df = (
        known_bots(capture)
        .selectExpr("false AS confirmed")
        .union(confirmed_df.selectExpr("true"))
    )
    bot_counts_df = bots_df.agg(
        *counts({"known_bots": "NOT confirmed", "confirmed_bots": "confirmed"})
    )
    bot_counts = artifacts.save_report("bots", bot_counts_df).first()
    log.info(
        "confirmed %d of %d known bots",
        bot_counts.confirmed_bots,
        bot_counts.known_bots,
    )

    shape = FilterShape.sized_for(max(bot_counts.confirmed_bots, capacity), fp_rate)
    release = artifacts.publish(
        training.model, BloomFilter.of(confirmed_df, "username", shape), first_id
    )
    return artifacts.load_blocklist(release.filter_version).probe(
        accounts_df, "username", row_id=None
    )


def compare_on_test_set(
    capture: DataFrame,
    artifacts: Artifacts,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Build and evaluate the model and both Bloom filter detectors using the same train/test split."""
    training = TrainingResult.on_earliest(capture, settings)
    train_df = filter_split(training.capture, TRAIN)
    test_df = filter_split(training.capture, TEST)
    predictions = {
        "model": training.scored(test_df).withColumn("hit", is_predicted_bot()),
        "name_filter": detect_by_name(train_df, test_df),
        "signature_filter": detect_by_signature(train_df, test_df),
    }
    columns = ("bot_ground_truth AS bot", "hit AS predicted")
    prediction_dfs = (
        df.selectExpr(f"'{name}' AS detector", *columns)
        for name, df in predictions.items()
    )
    # Placeholder rows keep every detector in the report when the test set is empty, without affecting the metrics.
    placeholders_df = capture.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(predictions))).alias("detector")
    )
    combined_df = reduce(DataFrame.union, prediction_dfs).unionByName(
        placeholders_df, allowMissingColumns=True
    )
    metrics_df = artifacts.save_report(
        "detector_quality", evaluate_predictions(combined_df, ["detector"])
    )
    artifacts.save_report(
        "detector_confusion", to_confusion_matrix(metrics_df, ["detector"])
    )
    return metrics_df
