"""Batch screening of stored edits, with and without feedback, and audit reports on the verdicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscreen import schemas
from editscreen.jobs.hourly import rebuild_blocklist_hourly
from editscreen.model.explanation import BASELINE_INPUTS, with_feature_effects
from editscreen.model.scoring import with_score
from editscreen.operators import screening
from editscreen.operators.bloom import UNSET_POSITIONS_COLUMN
from editscreen.operators.edits import select_scored_columns
from editscreen.operators.feedback import GrowingFilter
from editscreen.plans import inputs
from editscreen.sources.csv_files import publish_csv, read_csv
from editscreen.sources.filter_files import save_filter
from editscreen.sources.folders import publish_table
from editscreen.sources.scratch import materialize, new_output_folder

_VERDICT_COLUMNS = ("edit_id", "username", "score", "verdict")


def _scores_and_feedback(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, GrowingFilter]:
    model = inputs.load_deployed_model(spark, data_dir)
    blocklist = inputs.load_deployed_filter(spark, data_dir)
    scored_df = screening.score_unless_blocklisted(
        inputs.load_edits_with_intervals(spark, data_dir), model, blocklist
    )
    scored_df = materialize(
        scored_df.select("edit_id", "username", "bot", "score", UNSET_POSITIONS_COLUMN)
    )
    return scored_df, screening.grow_blocklist_from_flags(scored_df, blocklist)


def score_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deployed model's bot probability for every edit."""
    return inputs.load_scored_edits(spark, data_dir).select("edit_id", "score")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the interval, size and keyword contributions to each edit's log-odds, relative to a blank edit."""
    effects_df = with_feature_effects(
        inputs.load_edits_with_intervals(spark, data_dir),
        inputs.load_deployed_model(spark, data_dir),
    )
    return effects_df.select("edit_id", "score", *BASELINE_INPUTS)


def screen_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each edit with the deployed Bloom filter and then the deployed model, without feedback."""
    model = inputs.load_deployed_model(spark, data_dir)
    blocklist = inputs.load_deployed_filter(spark, data_dir)
    return screening.screen(
        inputs.load_edits_with_intervals(spark, data_dir), model, blocklist
    ).select(*_VERDICT_COLUMNS)


def adaptive_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen edits, adding flagged accounts to the Bloom filter immediately, and publish the updated filter."""
    scored_df, blocklist = _scores_and_feedback(spark, data_dir)
    save_filter(blocklist.grown(), output or new_output_folder(spark, "blocklist"))
    return screening.screen_with_feedback(scored_df, blocklist).select(
        *_VERDICT_COLUMNS
    )


def screen_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot and human edits per verdict, with and without feedback."""
    return screening.outcomes_by_screen(*_scores_and_feedback(spark, data_dir))


def wrongly_blocked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human users blocked by adaptive screening, with the cause: saved filter, model or hash collision."""
    return screening.find_blocked_humans(
        screening.screen_with_feedback(*_scores_and_feedback(spark, data_dir))
    )


def exact_blocklist_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen edits using logged scores and an exact, adaptive username blocklist, and publish the updated list.

    This serves as a baseline with no hash collisions.
    """
    scored_df = materialize(
        inputs.load_logged_predictions(spark, data_dir).select(
            "edit_id", "username", "score"
        )
    )
    updated_names_df = screening.grow_name_list(
        scored_df, inputs.load_bot_names(spark, data_dir)
    )
    blocklist_df = publish_table(
        updated_names_df, output or new_output_folder(spark, "blocked-names")
    )
    return screening.screen_by_name_list(scored_df, blocklist_df).select(
        "edit_id", "username", "verdict", "listed_by"
    )


def hourly_blocklist_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return verdicts per hour from logged scores, rebuilding the Bloom filter hourly to avoid saturation."""
    run = inputs.run(spark, output, "hourly-blocklist")
    return rebuild_blocklist_hourly(
        inputs.load_logged_predictions(spark, data_dir), run
    )


def export_scored_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the edits that are not blocklisted, publish them as CSV, and return the rows read back from it."""
    output = output or new_output_folder(spark, "scored-csv")
    allowed_df = inputs.load_deployed_filter(spark, data_dir).gate(
        inputs.load_edits_with_intervals(spark, data_dir), "username", "edit_id"
    )
    publish_csv(
        select_scored_columns(
            with_score(allowed_df, inputs.load_deployed_model(spark, data_dir))
        ),
        output,
    )
    return read_csv(spark, output, schemas.SCORED_CSV)
