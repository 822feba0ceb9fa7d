"""Bot and human edit counts: overall, per batch, at capture budget cutoffs and per Bloom filter."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from editscreen.defaults import FP_RATE
from editscreen.functions.numbers import percentage
from editscreen.functions.times import batch_start
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.filter_bank import FilterBank
from editscreen.operators.ordering import with_running_totals
from editscreen.sources.scratch import materialize

# Maps each count column's name to the SQL predicate that an edit must satisfy.
CountConditions = Mapping[str, str]

CLASS_CONDITIONS = {"total_edits": "true", "bot_edits": "bot", "human_edits": "NOT bot"}
HIT_CONDITIONS = {"true_positives": "bot AND hit", "false_positives": "NOT bot AND hit"}


def counts(conditions: CountConditions) -> list[Column]:
    """Return a named ``count_if`` aggregate for each condition."""
    return [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]


def sum_aggregates(columns: Sequence[str] | CountConditions) -> list[Column]:
    """Return a sum aggregate for each count column, keeping its name and defaulting to 0 on empty input."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]


def count_by_condition(df: DataFrame, conditions: CountConditions) -> dict[str, int]:
    """Count the rows that match each condition across the whole DataFrame."""
    return df.agg(*counts(conditions)).first().asDict()


def with_class_percentages(class_counts: DataFrame) -> DataFrame:
    """Add the percentages of bot and human edits."""
    return class_counts.withColumns(
        {
            "bot_pct": percentage("bot_edits", "total_edits"),
            "human_pct": percentage("human_edits", "total_edits"),
        }
    )


def running_counts_by_batch(edits: DataFrame) -> DataFrame:
    """Return class counts and running totals per 5-second arrival-time batch."""
    batch_counts = edits.groupBy(batch_start().alias("batch_start")).agg(
        *counts(CLASS_CONDITIONS)
    )
    running_columns = {
        "running_total": "total_edits",
        "running_bots": "bot_edits",
        "running_humans": "human_edits",
    }
    return with_running_totals(batch_counts, "batch_start", running_columns)


def find_budget_cutoffs(running_counts: DataFrame, budgets: Sequence[int]) -> DataFrame:
    """Find the capture cutoff for each edit budget. The batch that reaches the budget is included in full."""

    def cutoff_sql(budget: int) -> str:
        budget_filter = f"FILTER (WHERE running_total - total_edits < {budget})"
        return f"""struct({budget}L AS budget,
                          count(*) {budget_filter} AS batches,
                          coalesce(max(running_total) {budget_filter}, 0) AS total_edits,
                          coalesce(max(running_bots) {budget_filter}, 0) AS bot_edits,
                          max(batch_start) {budget_filter} AS last_batch_start)"""

    cutoffs = running_counts.selectExpr(
        f"array({', '.join(map(cutoff_sql, budgets))}) AS stops"
    ).selectExpr("inline(stops)")
    return cutoffs.selectExpr("*", "total_edits >= budget AS reached")


def count_edits_by_username(edits: DataFrame) -> DataFrame:
    """Aggregate class counts by username, so that a Bloom filter is probed only once per name."""
    return edits.groupBy("username").agg(*counts(CLASS_CONDITIONS))


def _hit_sums() -> list[Column]:
    return [
        expr("coalesce(sum(bot_edits) FILTER (WHERE hit), 0) AS true_positives"),
        expr("coalesce(sum(human_edits) FILTER (WHERE hit), 0) AS false_positives"),
    ]


def _with_false_positive_pct(hit_counts: DataFrame) -> DataFrame:
    return hit_counts.withColumn(
        "false_positive_pct", percentage("false_positives", "human_edits")
    )


def errors_by_filter(edits: DataFrame, filters: FilterBank) -> DataFrame:
    """Count true and false positive edits per filter. Every filter gets a row, even if there are no edits."""
    probed = filters.probe(count_edits_by_username(edits), "username").unionByName(
        filters.names(), allowMissingColumns=True
    )
    filter_counts = probed.groupBy("filter_name").agg(
        *sum_aggregates(["bot_edits", "human_edits"]), *_hit_sums()
    )
    return _with_false_positive_pct(filter_counts)


def build_final_report(edits: DataFrame, fp_rate: float = FP_RATE) -> DataFrame:
    """Return one row with the class distribution and the metrics of a Bloom filter built from the edits' bot names.

    The edits are scanned once. The filter is evaluated on the data it was built from, so it has no false negatives.
    """
    user_counts = materialize(count_edits_by_username(edits))
    bot_names = user_counts.filter("bot_edits > 0")
    bot_name_count = bot_names.count()
    bloom = BloomFilter.of(
        bot_names, "username", FilterShape.sized_for(bot_name_count, fp_rate)
    )
    totals = bloom.probe(user_counts, "username", row_id=None).agg(
        *sum_aggregates(CLASS_CONDITIONS), *_hit_sums()
    )
    return _with_false_positive_pct(with_class_percentages(totals)).selectExpr(
        *CLASS_CONDITIONS,
        "bot_pct",
        "human_pct",
        f"{bot_name_count}L AS bot_names",
        *HIT_CONDITIONS,
        "false_positive_pct",
    )
