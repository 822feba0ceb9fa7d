"""Two-stage screening: block edits from blocklisted accounts, then classify the rest by model score."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from editscreen.defaults import ONLINE_THRESHOLD
from editscreen.functions.decisions import is_flagged
from editscreen.functions.numbers import percentage
from editscreen.model.scoring import with_score
from editscreen.model.trees import Model
from editscreen.operators.bloom import UNSET_POSITIONS_COLUMN, BloomFilter, all_bits_set
from editscreen.operators.feedback import GrowingFilter, find_first_bit_setters
from editscreen.operators.skew import join_lookup_table
from editscreen.sources.scratch import materialize

BLOCKED, FLAGGED, PASSED = VERDICTS = ("blocked", "flagged", "passed")


def verdict(hit_col: str = "hit", threshold: float = ONLINE_THRESHOLD) -> Column:
    """Build the verdict expression for a scored edit. ``hit_col`` indicates whether its account is blocklisted."""
    return (
        when(col(hit_col), BLOCKED)
        .when(is_flagged(threshold=threshold), FLAGGED)
        .otherwise(PASSED)
    )


def with_verdict(
    probed_df: DataFrame, threshold: float = ONLINE_THRESHOLD
) -> DataFrame:
    """Add ``verdict`` to scored and probed edits, and set ``score`` to null for blocked edits."""
    return probed_df.withColumns(
        {"verdict": verdict("hit", threshold), "score": expr("if(hit, NULL, score)")}
    )


def exclude_blocked(verdicts: DataFrame) -> DataFrame:
    """Filter out blocked edits, leaving those classified by the model."""
    return verdicts.filter(f"verdict != '{BLOCKED}'")


def score_unless_blocklisted(
    edits: DataFrame, model: Model, blocklist: BloomFilter, order: str = "edit_id"
) -> DataFrame:
    """Probe the blocklist to add ``hit`` and ``clear_positions``, then compute ``score`` for misses only."""
    probed_df = blocklist.with_clear_positions(edits, "username", order).withColumn(
        "hit", all_bits_set("username")
    )
    return with_score(probed_df, model, unless="hit")


def screen(
    edits: DataFrame,
    model: Model,
    blocklist: BloomFilter,
    order: str = "edit_id",
    threshold: float = ONLINE_THRESHOLD,
) -> DataFrame:
    """Screen edits against a static blocklist, then with the model. Requires the ``time_interval`` column."""
    return with_verdict(
        score_unless_blocklisted(edits, model, blocklist, order), threshold
    ).drop(UNSET_POSITIONS_COLUMN)


def grow_blocklist_from_flags(
    scored_df: DataFrame,
    blocklist: BloomFilter,
    order: str = "edit_id",
    threshold: float = ONLINE_THRESHOLD,
) -> GrowingFilter:
    """Build an adaptive blocklist that inserts each account as soon as it is flagged."""
    flagged_df = scored_df.filter(is_flagged(threshold=threshold))
    return GrowingFilter(
        blocklist,
        materialize(find_first_bit_setters(blocklist, flagged_df, "username", order)),
    )


def screen_with_feedback(
    scored_df: DataFrame,
    blocklist: GrowingFilter,
    order: str = "edit_id",
    threshold: float = ONLINE_THRESHOLD,
) -> DataFrame:
    """Screen each scored edit against the blocklist state immediately before that edit."""
    return with_verdict(
        blocklist.probe(scored_df.drop("hit"), "username", order), threshold
    )


def grow_name_list(
    scored_df: DataFrame, initial_names: DataFrame, threshold: float = ONLINE_THRESHOLD
) -> DataFrame:
    """Add all flagged accounts to an exact blocklist, with the ID of their first flagged edit as ``listed_by``.

    ``listed_by`` is null for accounts already in ``initial_names``.
    """
    flagged_df = scored_df.filter(is_flagged(threshold=threshold)).select(
        "username", "edit_id"
    )
    entries = flagged_df.unionByName(
        initial_names.select("username"), allowMissingColumns=True
    )
    return entries.groupBy("username").agg(
        expr("if(bool_or(edit_id IS NULL), NULL, min(edit_id)) AS listed_by")
    )


def screen_by_name_list(
    scored_df: DataFrame, name_list: DataFrame, threshold: float = ONLINE_THRESHOLD
) -> DataFrame:
    """Screen scored edits against the materialized output of ``grow_name_list``, which has no hash collisions."""
    entries = name_list.selectExpr("username", "listed_by", "true AS listed")
    probed_df = join_lookup_table(scored_df, entries, "username", "edit_id").withColumn(
        "hit", expr("listed IS NOT NULL AND (listed_by IS NULL OR listed_by < edit_id)")
    )
    return with_verdict(probed_df, threshold).withColumn(
        "listed_by", expr("if(hit, listed_by, NULL)")
    )


def outcomes_by_screen(scored_df: DataFrame, blocklist: GrowingFilter) -> DataFrame:
    """Count bot and human edits per verdict for the ``static`` and ``adaptive`` screens in a single pass."""
    screens = {"static": verdict("hit_at_start"), "adaptive": verdict("hit")}
    verdicts = blocklist.probe(
        scored_df.drop("hit"), "username", "edit_id"
    ).withColumns(screens)
    structs = ", ".join(
        f"struct('{name}' AS screen, '{outcome}' AS verdict, count_if({name} = '{outcome}' AND bot) AS bot_edits,"
        f" count_if({name} = '{outcome}' AND NOT bot) AS human_edits)"
        for name in screens
        for outcome in VERDICTS
    )
    totals = verdicts.selectExpr(
        f"array({structs}) AS cells",
        "count_if(bot) AS bots",
        "count_if(NOT bot) AS humans",
    )
    percentages = {
        "bot_pct": percentage("bot_edits", "bots"),
        "human_pct": percentage("human_edits", "humans"),
    }
    return (
        totals.selectExpr("inline(cells)", "bots", "humans")
        .withColumns(percentages)
        .drop("bots", "humans")
    )


def find_blocked_humans(verdicts: DataFrame) -> DataFrame:
    """Find accounts with no bot edits that were blocked by the adaptive screen, and report the ``cause``."""
    per_user = verdicts.groupBy("username").agg(
        expr("count(*) AS edits"),
        expr("count_if(hit) AS blocked_edits"),
        expr("min(edit_id) FILTER (WHERE hit) AS first_blocked_id"),
        expr(f"""CASE WHEN bool_or(hit_at_start) THEN 'saved_filter'
                     WHEN bool_or(verdict = '{FLAGGED}') THEN 'model'
                     ELSE 'collision' END AS cause"""),
        expr("bool_or(bot) AS ever_bot"),
    )
    return per_user.filter("blocked_edits > 0 AND NOT ever_bot").drop("ever_bot")
