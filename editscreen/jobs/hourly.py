"""Jobs that process edits in hourly batches, based on arrival time in UTC."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from editscreen.defaults import FP_RATE, ONLINE_THRESHOLD
from editscreen.functions.decisions import is_flagged
from editscreen.functions.sizing import bloom_filter_dimensions
from editscreen.functions.times import HOUR_SECONDS, hour_start, within_hour
from editscreen.model.scoring import bot_probability
from editscreen.model.training import (
    DEFAULT_BOOSTING,
    BoostingSettings,
    fit_examples,
    build_weighted_examples,
)
from editscreen.operators.bloom import BloomFilter, FilterShape
from editscreen.operators.edits import (
    TRAINING_SCHEMA,
    select_training_columns,
    extract_valid_edits,
)
from editscreen.operators.features import FEATURES
from editscreen.operators.tallies import counts, sum_aggregates
from editscreen.session import run_concurrently
from editscreen.sources import folders
from editscreen.sources.filter_files import filter_writer, load_filter_unchecked
from editscreen.sources.scratch import materialize, temporary_folder
from editscreen.streaming.runs import Run, step_cache
from editscreen.streaming.steps import Step
from editscreen.streaming.timed_steps import TimedEditStep
from editscreen.streaming.titles import ParquetTitleStore


def _with_hour_start(df: DataFrame) -> DataFrame:
    return df.withColumn("hour_start", hour_start())


def _collect_hours(df: DataFrame) -> list[int]:
    """Collect the distinct hours in sorted order. A year yields only 8,760 values, regardless of data volume."""
    return sorted(hour for (hour,) in df.select("hour_start").distinct().collect())


def _resolve_watermark(events_df: DataFrame, complete_through: float | None) -> float:
    """Return the watermark in epoch seconds: ``complete_through`` if given, otherwise the latest arrival time."""
    if complete_through is not None:
        return complete_through
    return events_df.selectExpr(
        "coalesce(double(max(unix_seconds(received_at))), double('-inf'))"
    ).first()[0]


def load_hour(
    events_df: DataFrame, run: Run, hour: int, complete_through: float | None = None
) -> None:
    """Append one hour's edits to the training table, using that hour's events and the saved per-title state.

    Each hour is loaded only once, so it must end at or before the watermark: ``complete_through`` in epoch seconds,
    or the latest arrival time by default. Raises ``ValueError`` if the hour is incomplete, or if its edit count has
    changed since it was loaded.
    """
    if hour % HOUR_SECONDS:
        raise ValueError(f"{hour} is not the start of an hour")
    if hour + HOUR_SECONDS > _resolve_watermark(events_df, complete_through):
        raise ValueError(
            f"the hour from {hour} may still be arriving; say until when the events are complete"
        )
    _load_finished_hour(events_df, run, hour, ParquetTitleStore(run, ["edit_id"]))


def _load_finished_hour(
    events_df: DataFrame, run: Run, hour: int, title_store: ParquetTitleStore
) -> None:
    def write_training_rows(step: Step, edits_df: DataFrame) -> None:
        run.append(
            "training",
            hour,
            select_training_columns(
                _with_hour_start(edits_df), "edit_id", "hour_start"
            ),
        )

    with step_cache() as cache:
        is_due = run.is_due(hour)
        step = Step.of(
            hour,
            extract_valid_edits(events_df.filter(within_hour(hour))),
            ["edit_id"],
            cache,
        )
        if is_due:
            TimedEditStep(run, title_store, write_training_rows)(step)
        else:
            _check_edit_count_unchanged(run, hour, step.size)


def _check_edit_count_unchanged(run: Run, hour: int, edit_count: int) -> None:
    loaded_count = run.recorded_counts(hour)["total_edits"]
    if edit_count != loaded_count:
        raise ValueError(
            f"the hour from {hour} was loaded with {loaded_count} edits and now has {edit_count}; start a fresh run"
        )


def load_all_hours(
    events_df: DataFrame, run: Run, complete_through: float | None = None
) -> DataFrame:
    """Load each complete hour that has not been loaded yet, and return the full training table.

    The hour containing the latest event is deferred to a later run unless ``complete_through`` covers it. Pass
    infinity for a table that will receive no more events.
    """
    complete_through = _resolve_watermark(events_df, complete_through)
    title_store = ParquetTitleStore(run, ["edit_id"])
    for hour, edit_count in sorted(
        _with_hour_start(extract_valid_edits(events_df))
        .groupBy("hour_start")
        .count()
        .collect()
    ):
        if not run.is_due(hour):
            _check_edit_count_unchanged(run, hour, edit_count)
        elif hour + HOUR_SECONDS <= complete_through:
            _load_finished_hour(events_df, run, hour, title_store)
    return run.read("training", f"edit_id BIGINT, hour_start BIGINT, {TRAINING_SCHEMA}")


def rebuild_blocklist_hourly(
    scored_df: DataFrame,
    run: Run,
    threshold: float = ONLINE_THRESHOLD,
    fp_rate: float = FP_RATE,
) -> DataFrame:
    """Screen each hour with a new Bloom filter of all previously flagged accounts, sized for their exact count.

    Unlike a fixed-size filter, the rebuilt filter never saturates. Edits are scanned once and aggregated by hour
    and account. Returns one row per hour with the filter's account count and size, and the verdict counts.
    """
    edits_df = _with_hour_start(scored_df).withColumn(
        "high", is_flagged(threshold=threshold)
    )
    conditions = {"edits": "true", "human_edits": "NOT bot", "high_scores": "high"}
    activity_df = materialize(
        edits_df.groupBy("username", "hour_start").agg(*counts(conditions)),
        partition_by="hour_start",
    )
    for hour in filter(run.is_due, _collect_hours(activity_df)):
        _screen_hour(activity_df.filter(col("hour_start") == hour), run, hour, fp_rate)

    verdict_cols = ("blocked", "flagged", "passed", "blocked_humans")
    hourly_df = run.history().selectExpr(
        "step AS hour_start",
        "totals.new_names - counts.new_names AS names",
        f"{fp_rate}D AS fp_rate",
        *(f"counts.{name} AS {name}" for name in verdict_cols),
    )
    return hourly_df.withColumns(bloom_filter_dimensions("names")).select(
        "hour_start", "names", "size", *verdict_cols
    )


def _screen_hour(accounts_df: DataFrame, run: Run, hour: int, fp_rate: float) -> None:
    shape = FilterShape.sized_for(run.total("new_names"), fp_rate)
    if run.total("new_names"):
        blocklist = load_filter_unchecked(
            run.spark, run.path("blocklists", run.progress.step), shape
        )
    else:
        blocklist = BloomFilter.empty(run.spark, shape)

    # Bloom filters have no false negatives, so an unmatched account cannot have been flagged before.
    metric_exprs = {
        "blocked": "if(hit, edits, 0)",
        "flagged": "if(hit, 0, high_scores)",
        "passed": "if(hit, 0, edits - high_scores)",
        "blocked_humans": "if(hit, human_edits, 0)",
        "new_names": "int(NOT hit AND high_scores > 0)",
    }
    probed_df = blocklist.probe(accounts_df, "username", row_id=None)
    with step_cache() as cache:
        metrics_df = cache(
            probed_df.selectExpr(
                "username",
                *(f"{expr} AS {name}" for name, expr in metric_exprs.items()),
            )
        )
        hour_counts = metrics_df.agg(*sum_aggregates(metric_exprs)).first().asDict()
        run.append("names", hour, metrics_df.filter("new_names = 1").select("username"))

    next_shape = FilterShape.sized_for(
        run.total("new_names") + hour_counts["new_names"], fp_rate
    )
    next_blocklist = BloomFilter.of(
        run.read("names", "username STRING"), "username", next_shape
    )
    folders.write_once(
        run.spark, run.path("blocklists", hour), filter_writer(next_blocklist)
    )
    run.record(hour, hour_counts)


def backtest_retraining(
    features_df: DataFrame, settings: BoostingSettings = DEFAULT_BOOSTING
) -> DataFrame:
    """Run a walk-forward backtest, scoring each hour after the first with a model trained on all earlier hours.

    Edits are aggregated once into weighted examples per hour, and each model sums the weights over its training
    window. The models are independent and are trained concurrently.
    """
    spark = features_df.sparkSession
    edits_df = materialize(
        _with_hour_start(features_df).select("edit_id", "bot", *FEATURES, "hour_start"),
        "hour_start",
    )
    examples_df = materialize(
        build_weighted_examples(edits_df, "hour_start", settings=settings)
    )
    backtest_run = Run(spark, temporary_folder(spark))

    def score_hour(hour: int) -> None:
        train_df = (
            examples_df.filter(col("hour_start") < hour)
            .groupBy("bot", *FEATURES)
            .agg(*sum_aggregates(["weight"]))
        )
        score = bot_probability(fit_examples(train_df, settings))
        scored_df = edits_df.filter(col("hour_start") == hour).withColumn(
            "score", score
        )
        backtest_run.append(
            "scores",
            hour,
            scored_df.selectExpr("edit_id", "hour_start", "int(bot) AS label", "score"),
        )

    run_concurrently(
        spark, (partial(score_hour, hour) for hour in _collect_hours(examples_df)[1:])
    )
    return backtest_run.read(
        "scores", "edit_id BIGINT, hour_start BIGINT, label INT, score DOUBLE"
    )
