"""Training workflows for the bot classifier. ``output`` is an artifact directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscreen.functions.decisions import is_predicted_bot
from editscreen.jobs import offline
from editscreen.jobs.hourly import backtest_retraining
from editscreen.jobs.offline import TrainingResult
from editscreen.jobs.promotion import promote_if_better
from editscreen.model.scoring import bot_probability
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings
from editscreen.operators.features import with_edit_features
from editscreen.operators.splits import TEST, filter_split, with_stratified_split
from editscreen.plans import inputs
from editscreen.sources.tables import read_text_table


def train_bot_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train on the earliest 80% of the capture, publish the model and return its metrics for each split."""
    return offline.train_classifier(
        inputs.capture(spark, data_dir), inputs.artifacts(spark, output), settings
    )


def train_early_stopping(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Publish the model truncated at the iteration with the lowest validation loss, and return both loss curves."""
    return offline.train_to_best_size(
        inputs.capture(spark, data_dir), inputs.artifacts(spark, output), settings
    )


def train_and_seed_blocklist(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Run the full offline job: publish a model and a Bloom filter of the bots it confirms on held-out edits."""
    return offline.train_and_seed(
        inputs.capture(spark, data_dir), inputs.artifacts(spark, output), settings
    )


def compare_detectors(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Compare the model, the username filter and the signature filter on the last 10% of the capture."""
    return offline.compare_on_test_set(
        inputs.capture(spark, data_dir), inputs.artifacts(spark, output), settings
    )


def publish_model_trees(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a replacement for the deployed model, and return the table of trees that screening will load."""
    model = TrainingResult.on_earliest(inputs.capture(spark, data_dir), settings).model
    return inputs.artifacts(spark, output).save_model(model)


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Retrain on the raw CSV captures; replace a stored copy of the deployed model only if the new one is better."""
    artifacts = inputs.artifacts(spark, output)
    artifacts.publish(model=inputs.load_deployed_model(spark, data_dir))
    return promote_if_better(
        read_text_table(spark, data_dir, "capture_files"), artifacts, settings
    )


def model_roundtrip_scores(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Score the live edits with a newly trained model, before and after a save/load round trip."""
    artifacts = inputs.artifacts(spark, output)
    model = TrainingResult.on_earliest(inputs.capture(spark, data_dir), settings).model
    artifacts.save_model(model)
    score_columns = {
        "score": bot_probability(model),
        "reloaded_score": bot_probability(artifacts.load_model()),
    }
    features_df = with_edit_features(inputs.load_edits_with_intervals(spark, data_dir))
    return features_df.withColumns(score_columns).selectExpr(
        "edit_id", "int(bot) AS label", *score_columns
    )


def train_stratified(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Return predictions on a random, stratified 10% of the capture, as a check on the chronological split."""
    training_result = TrainingResult.on_split(
        with_stratified_split(inputs.capture(spark, data_dir)), settings
    )
    predictions_df = training_result.scored(
        filter_split(training_result.capture, TEST)
    ).withColumn("predicted", is_predicted_bot())
    return predictions_df.selectExpr(
        "row_id", "username", "int(bot) AS label", "score", "int(predicted) AS pred"
    )


def hourly_retrain_backtest(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Backtest hourly retraining by scoring each hour with a model trained only on the preceding hours."""
    return backtest_retraining(
        with_edit_features(inputs.load_edits_with_intervals(spark, data_dir)), settings
    )
