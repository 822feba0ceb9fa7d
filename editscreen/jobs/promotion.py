"""Retrain from raw CSV captures and promote the candidate model only if it outperforms the deployed one."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from editscreen.functions.decisions import is_predicted_bot, log_loss
from editscreen.model.artifacts import Artifacts
from editscreen.model.scoring import bot_probability
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings, fit_model
from editscreen.model.trees import Model, is_releasable
from editscreen.operators.capture_files import validate_records, rejected_records
from editscreen.operators.edits import with_keywords
from editscreen.operators.evaluation import OUTCOMES
from editscreen.operators.features import with_edit_features
from editscreen.operators.splits import (
    TEST,
    TRAIN,
    VALIDATION,
    filter_split,
    with_chronological_split,
)
from editscreen.operators.tallies import count_by_condition
from editscreen.sources.quarantine import quarantine
from editscreen.sources.scratch import materialize

log = logging.getLogger(__name__)

_LOAD_COUNT_CONDITIONS = {
    "kept_records": "reason IS NULL",
    "rejected_records": "reason IS NOT NULL",
}
_METRIC_TYPES = {
    "validation_loss": "double",
    "test_loss": "double",
    **dict.fromkeys(OUTCOMES, "bigint"),
}


def promote_if_better(
    files: DataFrame,
    artifacts: Artifacts,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Train a candidate on CSV files and publish it if its validation loss is lower than the deployed model's.

    Records are split 80/10/10 chronologically, and both models are evaluated on the same holdout set. Unless the
    training set contains both bots and humans, there is no candidate and its metrics are null. Malformed records are
    quarantined in the artifact folder. Returns one row per model, also saved as a report; ``live`` marks the active one.
    """
    deployed = artifacts.load_model()
    records = materialize(validate_records(files))
    quarantine(rejected_records(records), artifacts.rejects)
    load_counts = count_by_condition(records, _LOAD_COUNT_CONDITIONS)
    features_df = _split_by_time(records.filter(_LOAD_COUNT_CONDITIONS["kept_records"]))
    train_df = filter_split(features_df, TRAIN)
    holdout_df = features_df.filter(f"NOT in_{TRAIN}")

    metrics, live_model = {
        "deployed": _judge(deployed, holdout_df),
        "candidate": {},
    }, "deployed"
    if is_releasable(candidate := fit_model(train_df, settings)):
        metrics["candidate"] = _judge(candidate, holdout_df)
        deployed_loss, candidate_loss = (
            model_metrics["validation_loss"] for model_metrics in metrics.values()
        )
        if candidate_loss is not None and candidate_loss < deployed_loss:
            artifacts.publish(model=candidate)
            live_model = "candidate"
    log.info("the %s model is live: %s", live_model, metrics)

    def build_report_row(model: str) -> Column:
        count_cols = (
            lit(count).cast("bigint").alias(name) for name, count in load_counts.items()
        )
        metric_cols = (
            lit(metrics[model].get(name)).cast(dtype).alias(name)
            for name, dtype in _METRIC_TYPES.items()
        )
        return struct(
            lit(model).alias("model"),
            *count_cols,
            *metric_cols,
            lit(model == live_model).alias("live"),
        )

    report = files.sparkSession.range(0, 1, 1, 1).select(
        inline(array(*map(build_report_row, metrics)))
    )
    return artifacts.save_report("promotion", report)


def _split_by_time(records: DataFrame) -> DataFrame:
    """Add features and split flags to valid records. Timestamp ties are broken by file, then by position in the file."""
    has_string_file_id = dict(records.dtypes)["file_id"] == "string"
    numbered_df = records.withColumn(
        "file_number", xxhash64("file_id") if has_string_file_id else col("file_id")
    )
    split_df = with_chronological_split(
        numbered_df, order=("timestamp", "file_number", "place")
    )
    return with_edit_features(with_keywords(split_df)).withColumnRenamed(
        "bot_ground_truth", "bot"
    )


def _judge(model: Model, holdout_df: DataFrame) -> dict[str, float | None]:
    scored_df = holdout_df.withColumn("score", bot_probability(model)).withColumn(
        "predicted", is_predicted_bot()
    )
    losses = (
        avg(when(col(f"in_{split}"), log_loss())).alias(f"{split}_loss")
        for split in (VALIDATION, TEST)
    )
    outcomes = (
        expr(f"count_if(in_{TEST} AND {condition}) AS {name}")
        for name, condition in OUTCOMES.items()
    )
    return scored_df.agg(*losses, *outcomes).first().asDict()
