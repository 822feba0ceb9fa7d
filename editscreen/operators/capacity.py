"""Bloom filter capacity planning: sizing for a target false-positive rate and tracking saturation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from editscreen.defaults import FP_RATE
from editscreen.functions.sizing import expected_fp_rate, bloom_filter_dimensions
from editscreen.functions.times import batch_start
from editscreen.operators.bloom import FilterShape
from editscreen.operators.filter_bank import FilterBank
from editscreen.operators.ordering import with_running_totals
from editscreen.operators.tallies import counts, sum_aggregates
from editscreen.sources.scratch import materialize

# HyperLogLog sketches with 2^15 buckets have a standard error of about 0.6%.
SKETCH_LOG_BUCKETS = 15


def sizes_for_rates(names: DataFrame, fp_rates: Sequence[float]) -> DataFrame:
    """For each target rate, compute the filter dimensions and expected false-positive rate for distinct ``names``."""
    per_rate = names.agg(expr("count(*) AS names")).select(
        explode(lit(list(fp_rates))).alias("fp_rate"), "names"
    )
    return per_rate.withColumns(bloom_filter_dimensions("names")).withColumn(
        "expected_fp_rate", expected_fp_rate("names")
    )


def estimate_capacities(keys_df: DataFrame, fp_rate: float = FP_RATE) -> DataFrame:
    """Return each column's HyperLogLog cardinality ``estimate`` and the filter dimensions it requires."""

    def column_stats_sql(column: str) -> str:
        # Hash the values first, because sketches ignore empty strings.
        sketch = f"hll_sketch_agg(if(`{column}` IS NULL, NULL, xxhash64(`{column}`)), {SKETCH_LOG_BUCKETS})"
        estimate = f"hll_sketch_estimate({sketch})"
        return f"struct('{column}' AS key_kind, count(`{column}`) AS occurrences, {estimate} AS estimate)"

    stats_df = keys_df.selectExpr(
        f"array({', '.join(map(column_stats_sql, keys_df.columns))}) AS kinds"
    )
    per_column = stats_df.selectExpr("inline(kinds)", f"{fp_rate}D AS fp_rate")
    return per_column.withColumns(bloom_filter_dimensions("estimate")).drop("fp_rate")


def fp_rates_over_time(insertions: DataFrame, shape: FilterShape) -> DataFrame:
    """Return cumulative insertions and distinct names per 5-second batch, with the false-positive rate each implies.

    Counting insertions is cheap but overestimates the rate, since a duplicate name sets no new bits.
    """
    batched = insertions.withColumn("batch_start", batch_start())
    first_seen = batched.groupBy("username").agg(
        expr("min(batch_start) AS batch_start")
    )
    events = batched.selectExpr("batch_start", "false AS debut").union(
        first_seen.selectExpr("batch_start", "true")
    )
    per_batch = events.groupBy("batch_start").agg(
        *counts({"new_insertions": "NOT debut", "new_names": "debut"})
    )
    cumulative = with_running_totals(
        per_batch, "batch_start", {"insertions": "new_insertions", "names": "new_names"}
    )
    return cumulative.selectExpr(
        "*", f"{shape.size}L AS size", f"{shape.hash_count} AS hash_count"
    ).select(
        "batch_start",
        "insertions",
        "names",
        expected_fp_rate("insertions").alias("fp_by_insertions"),
        expected_fp_rate("names").alias("fp_by_names"),
    )


def measure_fp_rates(
    members_df: DataFrame, probe_df: DataFrame, fp_rates: Sequence[float]
) -> DataFrame:
    """Build a filter of the names in ``members_df`` at each rate, and count its false positives on ``probe_df``."""
    all_users = members_df.selectExpr("username", "true AS member").union(
        probe_df.selectExpr("username", "false")
    )
    non_null_users = all_users.filter("username IS NOT NULL")
    accounts = materialize(
        non_null_users.groupBy("username").agg(expr("bool_or(member) AS member"))
    )
    member_count = accounts.filter("member").count()
    shapes = {
        repr(rate): FilterShape.sized_for(member_count, rate) for rate in fp_rates
    }
    filters = FilterBank(
        shapes,
        materialize(FilterBank.of(accounts.filter("member"), "username", shapes).words),
    )

    conditions = {
        "names": "member",
        "strangers": "NOT member",
        "missed_names": "member AND NOT hit",
        "false_hits": "NOT member AND hit",
    }
    stats_df = (
        filters.probe(accounts, "username")
        .groupBy("filter_name")
        .agg(*counts(conditions))
    )
    for extra_df in (filters.set_bits(), filters.names()):
        stats_df = stats_df.unionByName(extra_df, allowMissingColumns=True)
    per_rate = stats_df.groupBy(expr("double(filter_name) AS fp_rate")).agg(
        *sum_aggregates([*conditions, "set_bits"])
    )
    return per_rate.withColumns(bloom_filter_dimensions("names")).select(
        "fp_rate",
        "names",
        "strangers",
        "size",
        "hash_count",
        "set_bits",
        "missed_names",
        "false_hits",
    )
