"""Data profiling for captures and live edits: bot accounts and how their edits differ from human edits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from editscreen.defaults import SAMPLE_RATE, SEED
from editscreen.functions.decisions import is_predicted_bot
from editscreen.functions.keywords import keyword_text
from editscreen.functions.sampling import in_sample
from editscreen.operators.edits import with_keywords
from editscreen.operators.features import NUMERIC_FEATURES
from editscreen.operators.splits import TRAIN
from editscreen.operators.tallies import counts, sum_aggregates

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def known_bots(capture: DataFrame) -> DataFrame:
    """Return each account labelled as a bot at least once in the capture, with its bot edit count."""
    bot_rows = capture.filter("bot_ground_truth AND username IS NOT NULL")
    return bot_rows.groupBy("username").agg(expr("count(*) AS bot_edits"))


def summarize_splits(split_capture: DataFrame) -> DataFrame:
    """Return each split's time range and counts of edits, bot edits, users and users unseen in training."""
    time_range = [
        expr("min(first_timestamp) AS first_timestamp"),
        expr("max(last_timestamp) AS last_timestamp"),
    ]
    per_user = (
        split_capture.selectExpr(
            "*", "timestamp AS first_timestamp", "timestamp AS last_timestamp"
        )
        .groupBy("username", "split")
        .agg(*counts({"edits": "true", "bot_edits": "bot_ground_truth"}), *time_range)
        .selectExpr(
            "*",
            f"bool_or(split = '{TRAIN}') OVER (PARTITION BY username) AS trained_on",
        )
    )
    user_conditions = {
        "users": "username IS NOT NULL",
        "unseen_users": "username IS NOT NULL AND NOT trained_on",
    }
    return per_user.groupBy("split").agg(
        *sum_aggregates(["edits", "bot_edits"]), *time_range, *counts(user_conditions)
    )


def bot_share_by_keywords(capture: DataFrame) -> DataFrame:
    """Compute edit counts, bot share and distinct users for each combination of comment keywords."""
    keyword_groups = with_keywords(capture).groupBy(
        keyword_text().alias("comment_keywords")
    )
    return keyword_groups.agg(
        *counts({"edits": "true", "bot_edits": "bot_ground_truth"}),
        expr("count_if(bot_ground_truth) / count(*) AS bot_share"),
        expr("count(DISTINCT username) AS users"),
    )


def feature_distributions(features_df: DataFrame) -> DataFrame:
    """Compute exact counts, min and max, and approximate quantiles of each numeric feature per ``label``."""
    labelled_df = features_df.withColumn("label", expr("int(bot)"))
    unpivoted_df = labelled_df.unpivot(
        "label", list(NUMERIC_FEATURES), "feature", "value"
    )
    fractions = ", ".join(f"{fraction}D" for fraction in QUANTILES.values())
    summary = unpivoted_df.groupBy("label", "feature").agg(
        *counts(
            {
                "present": "value IS NOT NULL",
                "missing": "value IS NULL",
                "negative": "value < 0",
            }
        ),
        expr("min(value) AS smallest"),
        expr("max(value) AS largest"),
        expr(
            f"percentile_approx(value, array({fractions}), {QUANTILE_ACCURACY}) AS quantiles"
        ),
    )
    quantiles = (
        f"quantiles[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return summary.selectExpr("* EXCEPT (quantiles)", *quantiles)


def class_counts_by_signature(edits: DataFrame) -> DataFrame:
    """Count bot edits, human edits and users per signature. Signatures seen in both classes are ``ambiguous``."""
    per_signature = edits.groupBy("signature").agg(
        *counts({"bot_edits": "bot", "human_edits": "NOT bot"}),
        expr("count(DISTINCT `user`) AS users"),
    )
    return per_signature.selectExpr(
        "*", "bot_edits > 0 AND human_edits > 0 AS ambiguous"
    )


def sample_accuracy_by_wiki(
    edits: DataFrame, rate: float = SAMPLE_RATE, seed: int = SEED
) -> DataFrame:
    """Compare each wiki's true bot share with the share estimated from a sample of its edits."""
    marked_df = edits.withColumn("sampled", in_sample("edit_id", rate=rate, seed=seed))
    return marked_df.groupBy("wiki").agg(
        *counts({"edits": "true", "bot_edits": "bot"}),
        expr("count_if(bot) / count(*) AS bot_share"),
        *counts({"sampled_edits": "sampled", "sampled_bots": "sampled AND bot"}),
        expr(
            "try_divide(count_if(sampled AND bot), count_if(sampled)) AS sampled_bot_share"
        ),
    )


def find_suspected_unflagged_bots(scored_df: DataFrame) -> DataFrame:
    """Find named accounts that never have the bot flag set but have at least one predicted bot edit."""
    predictions = scored_df.filter("username != ''").withColumn(
        "predicted", is_predicted_bot()
    )
    per_user = predictions.groupBy("username").agg(
        *counts(
            {
                "edits": "true",
                "predicted_bot_edits": "predicted",
                "flagged_edits": "bot",
            }
        ),
        expr("count(DISTINCT title) AS titles"),
        expr("avg(score) AS mean_score"),
    )
    return per_user.filter("flagged_edits = 0 AND predicted_bot_edits > 0").drop(
        "flagged_edits"
    )
