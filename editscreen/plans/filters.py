"""Bloom filter queries: sizing, building, validating, probing, extending and merging."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from editscreen.defaults import DEPLOYED_FILTER, FP_RATE
from editscreen.functions.signatures import signature_text
from editscreen.operators import capacity
from editscreen.operators.bloom import BloomFilter, build_sized_filter
from editscreen.operators.decoding import decode_lines
from editscreen.operators.detectors import detect_by_name, detect_by_signature
from editscreen.operators.edits import flatten_events
from editscreen.operators.evaluation import confirmed_known_bots
from editscreen.operators.filter_bank import FilterBank
from editscreen.operators.splits import TEST, TRAIN, filter_split
from editscreen.operators.tallies import errors_by_filter
from editscreen.plans import inputs
from editscreen.sources import filter_files
from editscreen.sources.scratch import materialize, new_output_folder
from editscreen.sources.tables import read_table


def _load_valid_filters(spark: SparkSession, data_dir: str) -> FilterBank:
    return filter_files.sound_filters(read_table(spark, data_dir, "stored_filters"))


def _count_edits_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    events = flatten_events(read_table(spark, data_dir, "edit_events"))
    return events.groupBy("username").agg(expr("count(*) AS edits"))


def _build_and_publish_filter(names: DataFrame, output: str) -> DataFrame:
    bloom, name_count = build_sized_filter(names, "username")
    saved = filter_files.save_filter(bloom, output)
    return saved.set_positions().selectExpr(
        "*",
        f"{saved.shape.size}L AS size",
        f"{saved.shape.hash_count} AS hash_count",
        f"{name_count}L AS names",
    )


def bloom_sizing(
    spark: SparkSession,
    data_dir: str,
    fp_rates: Sequence[float] = (FP_RATE, 0.01, 0.001),
) -> DataFrame:
    """Compute the filter size needed for all known bots at each target false positive rate."""
    return capacity.sizes_for_rates(inputs.load_bot_names(spark, data_dir), fp_rates)


def estimate_filter_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of bot names and signatures, and the filter size needed for each."""
    bots = inputs.load_edits_with_intervals(spark, data_dir).filter("bot")
    return capacity.estimate_capacities(
        bots.select(col("user").alias("name"), signature_text().alias("signature"))
    )


def bloom_rate_sweep(
    spark: SparkSession,
    data_dir: str,
    fp_rates: Sequence[float] = (0.2, FP_RATE, 0.05, 0.01, 0.001),
) -> DataFrame:
    """Report the size in bits and the false positives among live accounts at each target false positive rate."""
    live_accounts = read_table(spark, data_dir, "edit_events").select(
        col("user").alias("username")
    )
    return capacity.measure_fp_rates(
        inputs.load_bot_names(spark, data_dir), live_accounts, fp_rates
    )


def bloom_fill_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how fast an empty filter of the deployed size would saturate if every bot edit were inserted."""
    shape = inputs.load_deployed_filter(spark, data_dir).shape
    return capacity.fp_rates_over_time(
        inputs.edits(spark, data_dir).filter("bot"), shape
    )


def bloom_build(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a filter of all known bots, and return the bits that are set in the saved file."""
    return _build_and_publish_filter(
        inputs.load_bot_names(spark, data_dir),
        output or new_output_folder(spark, "known-bots"),
    )


def seed_blocklist(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a filter of the known bots confirmed by a classifier's logged scores, and return its set bits."""
    confirmed = confirmed_known_bots(
        inputs.load_logged_predictions(spark, data_dir),
        inputs.load_bot_names(spark, data_dir),
    )
    return _build_and_publish_filter(
        confirmed, output or new_output_folder(spark, "blocklist")
    )


def bloom_load_and_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export and reload the stored filters, then report their validity and the saturation of the valid ones."""
    output = output or new_output_folder(spark, "filter-files")
    filter_files.export_filter_table(
        read_table(spark, data_dir, "stored_filters"), output
    )
    return filter_files.filter_health(filter_files.import_filter_table(spark, output))


def bloom_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every active account for membership in every valid filter."""
    names = _count_edits_by_account(spark, data_dir).select("username")
    return (
        _load_valid_filters(spark, data_dir)
        .probe(names, "username")
        .select("filter_name", "username", "hit")
    )


def bloom_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edits whose username does not match the deployed filter."""
    allowed = inputs.load_deployed_filter(spark, data_dir).gate(
        inputs.edits(spark, data_dir), "username", "edit_id"
    )
    return allowed.select("edit_id", "username", "title", "bot")


def bloom_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each valid filter's true and false positives on the labelled edits."""
    return errors_by_filter(
        inputs.edits(spark, data_dir), _load_valid_filters(spark, data_dir)
    )


def bloom_extend(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the deployed filter with the known bots added, and return the name count for each newly set bit."""
    deployed = inputs.load_deployed_filter(spark, data_dir)
    names = inputs.load_bot_names(spark, data_dir)
    filter_files.save_filter(
        deployed.insert(names, "username"),
        output or new_output_folder(spark, "blocklist"),
    )
    position_counts = (
        deployed.shape.explode_positions(names, "username")
        .distinct()
        .groupBy("position")
        .count()
    )
    return deployed.where_clear(position_counts).toDF("bit_position", "names")


def bloom_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the union of the deployed filter and its replicas, and return the accounts it would block.

    ``single_hits`` counts the individual filters that match an account; 0 means only the merged filter matches.
    """
    output = output or new_output_folder(spark, "blocklist")
    replicas = _load_valid_filters(spark, data_dir).like(DEPLOYED_FILTER)
    merged = filter_files.save_filter(replicas.merged_into(DEPLOYED_FILTER), output)
    blocked = (
        merged.probe(_count_edits_by_account(spark, data_dir), "username", row_id=None)
        .filter("hit")
        .drop("hit")
    )
    return (
        replicas.probe(blocked, "username")
        .groupBy("username", "edits")
        .agg(expr("count_if(hit) AS single_hits"))
    )


def bloom_insertion_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report a saved filter's insertion count and expected false positive rate at three stages.

    The filter is ``built`` from the capture's bots, ``extended`` with the bots in the live events, and ``merged``
    with another run's filter of the bots in the raw lines. Each stage loads the files saved by the previous one.
    """
    output = output or new_output_folder(spark, "filter-stages")

    def get_bot_names(df: DataFrame) -> DataFrame:
        return materialize(df.filter("bot").select("user").distinct())

    def save_and_reload(stage: str, bloom: BloomFilter) -> BloomFilter:
        filter_files.save_filter(bloom, f"{output}/{stage}")
        return filter_files.load_filter(spark, f"{output}/{stage}")

    built = save_and_reload(
        "built",
        build_sized_filter(inputs.load_bot_names(spark, data_dir), "username")[0],
    )
    extended = save_and_reload(
        "extended",
        built.insert(get_bot_names(read_table(spark, data_dir, "edit_events")), "user"),
    )
    other_filter = BloomFilter.of(
        get_bot_names(decode_lines(inputs.lines(spark, data_dir))), "user", built.shape
    )
    filter_files.save_filter(
        extended.merge(save_and_reload("other_run", other_filter)), f"{output}/merged"
    )
    reports = (
        filter_files.describe_saved_filter(spark, f"{output}/{stage}").select(
            lit(stage).alias("stage"), "*"
        )
        for stage in ("built", "extended", "merged")
    )
    return reduce(DataFrame.union, reports)


def name_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test split against a filter of the bot names in the training split."""
    capture = inputs.load_split_capture(spark, data_dir)
    detections = detect_by_name(
        filter_split(capture, TRAIN), filter_split(capture, TEST)
    )
    return detections.select("row_id", "username", "bot_ground_truth", "hit")


def signature_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the test split against a filter of the bot signatures in the training split."""
    capture = inputs.load_split_capture(spark, data_dir)
    detections = detect_by_signature(
        filter_split(capture, TRAIN), filter_split(capture, TEST)
    )
    return detections.select("row_id", "bot_ground_truth", "hit")
