"""Reports on edits and captures: class distribution and the features that distinguish bots from humans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from editscreen.defaults import EDIT_BUDGET, SAMPLE_RATE
from editscreen.functions.signatures import edit_signature
from editscreen.operators import profiles, tallies
from editscreen.operators.decoding import decode_lines
from editscreen.operators.features import with_capture_features
from editscreen.plans import inputs


def capture_final_report(
    spark: SparkSession, data_dir: str, sample_rate: float = SAMPLE_RATE
) -> DataFrame:
    """Summarize sampled raw lines in one row: bot share and detection metrics for a Bloom filter of bot usernames."""
    return tallies.build_final_report(
        decode_lines(inputs.lines(spark, data_dir), sample_rate)
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and percentages of bot and human edits."""
    return tallies.with_class_percentages(
        inputs.edits(spark, data_dir).agg(*tallies.counts(tallies.CLASS_CONDITIONS))
    )


def batch_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-batch running counts of the stored edits, as a live run would have logged them."""
    return tallies.running_counts_by_batch(inputs.edits(spark, data_dir))


def budget_cutoff(
    spark: SparkSession,
    data_dir: str,
    budgets: Sequence[int] = (400, 4_000, EDIT_BUDGET),
) -> DataFrame:
    """Find the batch at which a capture of the stored edits would stop for each budget, including any overshoot."""
    return tallies.find_budget_cutoffs(batch_running_counts(spark, data_dir), budgets)


def distinct_bots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts labelled as a bot at least once in the capture."""
    return profiles.known_bots(inputs.capture(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each chronological split before training: row count, bot edits, time range and unseen accounts."""
    return profiles.summarize_splits(inputs.load_split_capture(spark, data_dir))


def keyword_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bot share for each combination of comment keywords."""
    return profiles.bot_share_by_keywords(inputs.capture(spark, data_dir))


def feature_class_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distributions of edit interval and edit size for bots and humans."""
    return profiles.feature_distributions(
        with_capture_features(inputs.capture(spark, data_dir))
    )


def signature_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits per signature and flag signatures shared by bots and humans."""
    return profiles.class_counts_by_signature(
        inputs.load_edits_with_intervals(spark, data_dir).withColumn(
            "signature", edit_signature()
        )
    )


def sampled_bot_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wiki's bot share in a 20% sample with its true bot share."""
    return profiles.sample_accuracy_by_wiki(inputs.edits(spark, data_dir))
