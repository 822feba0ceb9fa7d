"""Streaming jobs that read a stored table in place and run until it is fully processed.

Each call starts a fresh run under ``output``. To resume a run or consume a live source, use the jobs in
``editscreen.streaming`` or the command line.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from editscreen.defaults import EDIT_BUDGET
from editscreen.functions.times import HOUR_SECONDS, formatted_time
from editscreen.jobs.backfill import bootstrap
from editscreen.jobs.offline import train_and_seed
from editscreen.jobs.rebuild import rebuild_blocklist
from editscreen.model.artifacts import Artifacts
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings
from editscreen.operators.ordering import Ranking
from editscreen.operators.tallies import CLASS_CONDITIONS, running_counts_by_batch
from editscreen.plans import inputs
from editscreen.sources.scratch import new_output_folder
from editscreen.sources.tables import read_table
from editscreen.streaming.capture import capture_lines
from editscreen.streaming.intervals import track_intervals, track_recent_intervals
from editscreen.streaming.learning import grow_blocklist, screen_signatures
from editscreen.streaming.monitors import monitor_filter, monitor_lines
from editscreen.streaming.relay import relay_feed
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import AdaptiveScreen, RefreshingScreen
from editscreen.streaming.titles import export_titles, import_titles

# Fraction of the stored events to process before the cutover to the retrained model and filter.
_HANDOVER_SHARE = 0.75


def _create_fresh_run(spark: SparkSession, output: str | None, purpose: str) -> Run:
    return Run(spark, output or new_output_folder(spark, purpose), fresh=True)


def relay_feed_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the raw feed and return the payloads written for downstream jobs."""
    relayed_df = relay_feed(
        inputs.stream(spark, data_dir, "feed_lines"),
        _create_fresh_run(spark, output, "relay"),
    )
    return relayed_df.selectExpr("line_id", "value AS payload")


def stream_line_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count valid and invalid lines per 5-second batch."""
    lines = inputs.line_stream(spark, data_dir, order=())
    return monitor_lines(lines, _create_fresh_run(spark, output, "line-monitor"))


def stream_running_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return a run's final counts: total, bot and human edits, and the deployed filter's true and false positives."""
    events = inputs.event_stream(spark, data_dir, order=())
    return monitor_filter(
        events,
        _create_fresh_run(spark, output, "filter-monitor"),
        inputs.load_deployed_filter(spark, data_dir),
    )


def capture_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Capture a 20% sample of the line stream as training CSV, and return the captured rows."""
    captured_df = capture_lines(
        inputs.line_stream(spark, data_dir), _create_fresh_run(spark, output, "capture")
    )
    return captured_df.drop("received_at")


def capture_until_budget(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    budget: int = EDIT_BUDGET,
) -> DataFrame:
    """Capture until the edit budget is reached, and return the counts for each captured 5-second batch."""
    lines = inputs.line_stream(spark, data_dir, order=["received_at", "line_id"])
    captured_df = capture_lines(
        lines, _create_fresh_run(spark, output, "capture"), budget=budget
    )
    running_counts_df = running_counts_by_batch(
        captured_df.withColumnRenamed("bot_ground_truth", "bot")
    )
    return running_counts_df.selectExpr(
        "batch_start", *CLASS_CONDITIONS, "running_total AS captured_so_far"
    )


def stream_title_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each streamed edit's interval, keeping per-title state across batches."""
    return track_intervals(
        inputs.event_stream(spark, data_dir),
        _create_fresh_run(spark, output, "intervals"),
    )


def stream_expiring_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute edit intervals with bounded state, evicting titles that have been idle for over an hour."""
    events = inputs.event_stream(spark, data_dir, order=["received_at", "edit_id"])
    return track_recent_intervals(events, _create_fresh_run(spark, output, "intervals"))


def stream_resumed_intervals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute edit intervals in a new run initialized with the title state saved by a stopped run."""
    return track_intervals(
        inputs.event_stream(spark, data_dir),
        _create_run_with_title_state(spark, data_dir, output),
    )


def stream_title_handover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run from saved title state, then export each title's last timestamp from the state store for the next run."""
    run = _create_run_with_title_state(spark, data_dir, output)
    track_intervals(inputs.event_stream(spark, data_dir), run)
    return export_titles(run)


def _create_run_with_title_state(
    spark: SparkSession, data_dir: str, output: str | None
) -> Run:
    run = _create_fresh_run(spark, output, "intervals")
    import_titles(run, read_table(spark, data_dir, "title_state"))
    return run


def screen_stream(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen a 20% sample of the line stream with the deployed model, adding flagged accounts to the blocklist."""
    verdicts_df = _build_deployed_screen(spark, data_dir, output).lines(
        inputs.line_stream(spark, data_dir)
    )
    edit_columns = (
        "line_id",
        "title",
        "username",
        "timestamp",
        "time_interval",
        "comment",
        "edit_size",
    )
    return verdicts_df.select(
        *edit_columns, formatted_time().alias("formatted_time"), "score", "verdict"
    )


def stream_adaptive_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Screen the unsampled event stream with the deployed model, adding flagged accounts to the blocklist."""
    return _build_deployed_screen(spark, data_dir, output).events(
        inputs.event_stream(spark, data_dir)
    )


def stream_screen_health(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report adaptive screening health per 5-second batch: blocked edits, filter saturation and need for a rebuild."""
    screen = _build_deployed_screen(spark, data_dir, output)
    screen.events(inputs.event_stream(spark, data_dir))
    return screen.health()


def stream_expiring_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run adaptive screening with bounded state: titles idle for over an hour are evicted and treated as new."""
    return _build_deployed_screen(spark, data_dir, output, HOUR_SECONDS).events(
        inputs.event_stream(spark, data_dir)
    )


def stream_blocklist_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run adaptive screening, publish a rebuilt blocklist, and report which accounts it retains or unblocks."""
    output = output or new_output_folder(spark, "screen")
    stream_adaptive_screen(spark, data_dir, output)
    artifacts = Artifacts(spark, f"{output}/artifacts")
    return rebuild_blocklist(
        Run(spark, output), inputs.load_bot_names(spark, data_dir), artifacts
    )


def _build_deployed_screen(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    forget_after: int | None = None,
) -> AdaptiveScreen:
    model = inputs.load_deployed_model(spark, data_dir)
    blocklist = inputs.load_deployed_filter(spark, data_dir)
    return AdaptiveScreen(
        _create_fresh_run(spark, output, "screen"),
        model,
        blocklist,
        forget_after=forget_after,
    )


def stream_blocklist_growth(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the deployed Bloom filter from the feed's bot flags, and report its matches prior to each update."""
    blocklist = inputs.load_deployed_filter(spark, data_dir)
    events = inputs.event_stream(spark, data_dir)
    return grow_blocklist(
        events, _create_fresh_run(spark, output, "blocklist-growth"), blocklist
    )


def stream_signature_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag streamed edits matching an earlier bot signature, using a Bloom filter sized to the capture's row count."""
    capacity = inputs.capture(spark, data_dir).count()
    events = inputs.event_stream(spark, data_dir)
    return screen_signatures(
        events, _create_fresh_run(spark, output, "signature-screen"), capacity
    )


def feed_to_verdicts(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Bootstrap a model and a Bloom filter from the archived feed, then screen the line stream."""
    feed_df = read_table(spark, data_dir, "feed_lines")
    verdicts_df = bootstrap(
        feed_df,
        inputs.line_stream(spark, data_dir),
        _create_fresh_run(spark, output, "bootstrap"),
        settings,
    )
    return verdicts_df.select("line_id", "username", "bot", "score", "verdict")


def screen_with_model_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: BoostingSettings = DEFAULT_BOOSTING,
) -> DataFrame:
    """Screen the event stream and switch to a new model and filter release without a restart.

    The stream starts with the deployed model and filter while the offline job trains on the capture in a background
    thread. The cutover is at a fixed edit ID, 75% of the way through the table, so the verdicts do not depend on the
    speed of either job. The stream commits earlier steps during training and blocks only if it reaches the cutover
    before training finishes. Each verdict records the versions that produced it.
    """
    output = output or new_output_folder(spark, "refreshing-screen")
    artifacts = Artifacts(spark, f"{output}/artifacts")
    artifacts.publish(
        inputs.load_deployed_model(spark, data_dir),
        inputs.load_deployed_filter(spark, data_dir),
    )
    ranking = Ranking(read_table(spark, data_dir, "edit_events"), ["edit_id"])
    cutover_rank = int(ranking.row_count * _HANDOVER_SHARE) + 1
    (cutover_id,) = ranking.keys_at([cutover_rank]).get(cutover_rank, (0,))

    def retrain() -> None:
        train_and_seed(
            inputs.capture(spark, data_dir), artifacts, settings, first_id=cutover_id
        )

    with ThreadPoolExecutor(1) as executor:
        retrain_future = executor.submit(inheritable_thread_target(spark)(retrain))

        def await_release(max_edit_id: int) -> None:
            if max_edit_id >= cutover_id:
                retrain_future.result()

        screen = RefreshingScreen(
            Run(spark, output, fresh=True), artifacts, await_releases=await_release
        )
        verdicts_df = screen.events(inputs.event_stream(spark, data_dir))
        retrain_future.result()
    return verdicts_df
