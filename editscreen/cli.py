"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from editscreen import defaults, schemas
from editscreen.jobs import backfill, hourly, offline, promotion, rebuild
from editscreen.model.artifacts import Artifacts
from editscreen.model.training import DEFAULT_BOOSTING, BoostingSettings
from editscreen.operators.decoding import decode_lines
from editscreen.operators.profiles import known_bots
from editscreen.operators.skew import LOWEST_ID
from editscreen.operators.tallies import build_final_report
from editscreen.plans import (
    evaluation,
    features,
    filters,
    ingestion,
    reports,
    screening,
    streams,
    training,
)
from editscreen.session import build_session
from editscreen.sources.csv_files import read_csv_capture
from editscreen.sources.csv_pieces import read_csv_pieces
from editscreen.sources.filter_files import describe_saved_filter, load_filter
from editscreen.sources.folders import (
    exists,
    latest_version_number,
    publish_table,
    resolve_version,
)
from editscreen.sources.streams import (
    Stream,
    archive_stream,
    folder_stream,
    socket_stream,
    text_stream,
)
from editscreen.streaming.capture import TRAINING_CSV_FOLDER, capture_lines
from editscreen.streaming.relay import LINES_FOLDER, relay_feed
from editscreen.streaming.runs import Run
from editscreen.streaming.screen import AdaptiveScreen, RefreshingScreen, StaticScreen
from editscreen.streaming.titles import export_titles, import_titles

QUERIES = {
    name: query
    for module in (
        ingestion,
        features,
        reports,
        filters,
        evaluation,
        screening,
        training,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}

_OPTIONS = {
    "source": {
        "required": True,
        "help": "Parquet lines, a relay's output or, for a stream, socket://HOST:PORT",
    },
    "text": {
        "action": "store_true",
        "help": "the source folder holds plain text files",
    },
    "once": {
        "action": "store_true",
        "help": "stop at the present end of the source instead of following it",
    },
    "files-per-batch": {
        "type": int,
        "help": "the most files in a micro-batch; a relay's output is cut by id",
    },
    "output": {"required": True, "help": "where the job keeps its output"},
    "fresh": {
        "action": "store_true",
        "help": "replace the earlier run instead of resuming it",
    },
    "titles": {
        "help": "a table of each title's last timestamp, with which a new run begins"
    },
    "forget-after": {
        "type": int,
        "help": "forget a title that was idle for more seconds, to bound the job's memory",
    },
    "run": {
        "required": True,
        "help": "the output of a stopped stream job or of an hourly job",
    },
    "rate": {
        "type": float,
        "default": defaults.SAMPLE_RATE,
        "help": "the share of lines to sample",
    },
    "seed": {"type": int, "default": defaults.SEED, "help": "the seed of the sample"},
    "budget": {
        "type": int,
        "nargs": "?",
        "const": defaults.EDIT_BUDGET,
        "help": "stop after so many edits",
    },
    "artifacts": {
        "required": True,
        "help": "the folder of the model, the blocklist and their reports",
    },
    "blocklist": {
        "help": "a filter file to use in place of the published blocklist, unless refreshing"
    },
    "filter": {"required": True, "help": "a published filter or a filter file"},
    "threshold": {
        "type": float,
        "default": defaults.ONLINE_THRESHOLD,
        "help": "flag scores above this",
    },
    "mode": {
        "choices": ["adaptive", "static", "refreshing"],
        "default": "adaptive",
        "help": "add flagged accounts to the blocklist, leave it as it is, or follow newly published artifacts",
    },
    "capture": {
        "required": True,
        "help": "the labelled capture, or the output of the job that made it",
    },
    "format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "how the capture is stored",
    },
    "trees": {
        "type": int,
        "default": DEFAULT_BOOSTING.trees,
        "help": "the number of trees to fit",
    },
    "early-stopping": {
        "action": "store_true",
        "help": "keep only the trees up to the best validation loss",
    },
    "min-improvement": {
        "type": float,
        "help": "stop at the first tree that gains less of the validation loss",
    },
    "fp-rate": {
        "type": float,
        "default": defaults.FP_RATE,
        "help": "the filter's target false-positive rate",
    },
    "capacity": {
        "type": int,
        "default": 0,
        "help": "size the filter for at least so many names",
    },
    "headroom": {
        "type": float,
        "default": rebuild.CAPACITY_HEADROOM,
        "help": "size the filter for so many times its names",
    },
    "feed": {"required": True, "help": "an archived raw feed, as Parquet lines"},
    "events": {"required": True, "help": "decoded edit events, as Parquet"},
    "hour": {
        "type": int,
        "help": "load only the hour that starts at this epoch second",
    },
    "complete-through": {
        "type": float,
        "help": "the epoch second until which all events are there, or inf",
    },
    "first-id": {
        "type": int,
        "default": LOWEST_ID,
        "help": "the id from which a refreshing screen uses the release",
    },
    "files": {"required": True, "help": "a folder of CSV captures"},
    "tables": {"required": True, "help": "the data folder"},
    "save": {"help": "publish the result here as Parquet"},
}
_RUN_OPTIONS = ("once", "files-per-batch", "output", "fresh")
_STREAM_OPTIONS = ("source", "text", *_RUN_OPTIONS)
_TITLE_OPTIONS = ("titles", "forget-after")
_SAMPLED_STREAM_OPTIONS = (*_STREAM_OPTIONS, *_TITLE_OPTIONS, "rate", "seed", "budget")
_TRAINING_OPTIONS = ("capture", "format", "artifacts", "trees", "min-improvement")


def _resolve_input_path(spark: SparkSession, path: str, subfolder: str) -> str:
    """Return the current run's ``subfolder`` if ``path`` is another job's output, otherwise ``path``."""
    upstream_path = f"{resolve_version(spark, path)}/{subfolder}"
    return upstream_path if exists(spark, upstream_path) else path


def _read_line_stream(spark: SparkSession, args: Namespace) -> Stream:
    source_url = urlsplit(args.source)
    if source_url.scheme == "socket":
        return socket_stream(spark, source_url.hostname, source_url.port)
    if args.text:
        return text_stream(spark, args.source, not args.once, args.files_per_batch)
    return _read_parquet_stream(
        spark,
        args,
        _resolve_input_path(spark, args.source, LINES_FOLDER),
        schemas.LINES,
        "line_id",
    )


def _read_parquet_stream(
    spark: SparkSession, args: Namespace, path: str, schema: str, id_col: str
) -> Stream:
    if args.once and not args.files_per_batch:
        return archive_stream(spark, path, schema, [id_col])
    return folder_stream(spark, path, schema, not args.once, args.files_per_batch)


def _run(spark: SparkSession, args: Namespace) -> Run:
    return Run(spark, args.output, args.fresh)


def _open_timed_run(spark: SparkSession, args: Namespace) -> Run:
    run = _run(spark, args)
    if args.titles:
        import_titles(run, spark.read.parquet(resolve_version(spark, args.titles)))
    return run


def _open_stopped_run(spark: SparkSession, args: Namespace) -> Run:
    if not latest_version_number(spark, args.run):
        raise ValueError(f"{args.run} holds no run")
    return Run(spark, args.run)


def _read_labelled_capture(
    spark: SparkSession, args: Namespace, artifacts: Artifacts
) -> DataFrame:
    if args.format == "csv":
        return read_csv_capture(
            spark,
            _resolve_input_path(spark, args.capture, TRAINING_CSV_FOLDER),
            artifacts.rejects,
        )
    return spark.read.schema(schemas.CAPTURED_EDITS).parquet(args.capture)


def _load_training_inputs(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, Artifacts, BoostingSettings]:
    artifacts = Artifacts(spark, args.artifacts)
    capture_df = _read_labelled_capture(spark, args, artifacts)
    if capture_df.limit(2).count() < 2:
        raise ValueError(f"{args.capture} holds too few usable records to train on")
    return (
        capture_df,
        artifacts,
        BoostingSettings(args.trees, min_improvement=args.min_improvement),
    )


def _relay(spark: SparkSession, args: Namespace) -> None:
    """Convert a raw server-sent event feed to JSON lines."""
    relay_feed(_read_line_stream(spark, args), _run(spark, args))


def _capture(spark: SparkSession, args: Namespace) -> None:
    """Sample a line stream and write it as labelled training CSV."""
    capture_lines(
        _read_line_stream(spark, args),
        _open_timed_run(spark, args),
        args.rate,
        args.seed,
        args.budget,
        args.forget_after,
    )


def _screen(spark: SparkSession, args: Namespace) -> None:
    """Screen a sample of a line stream with the published blocklist and model."""
    artifacts = Artifacts(spark, args.artifacts)
    if args.mode == "refreshing":
        screen = RefreshingScreen(
            _open_timed_run(spark, args),
            artifacts,
            args.threshold,
            forget_after=args.forget_after,
        )
    else:
        release = artifacts.current_release()
        model = artifacts.load_model(release.model_version)
        blocklist_path = args.blocklist
        blocklist = (
            load_filter(spark, blocklist_path)
            if blocklist_path
            else artifacts.load_blocklist(release.filter_version)
        )
        screen_cls = AdaptiveScreen if args.mode == "adaptive" else StaticScreen
        screen = screen_cls(
            _open_timed_run(spark, args),
            model,
            blocklist,
            args.threshold,
            args.forget_after,
        )
    screen.lines(_read_line_stream(spark, args), args.rate, args.seed, args.budget)


def _watch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Screen a stream of decoded events with an adaptive blocklist, and report blocking and saturation metrics."""
    artifacts = Artifacts(spark, args.artifacts)
    run = _open_timed_run(spark, args)
    model, blocklist = artifacts.load_release(artifacts.current_release())
    screen = AdaptiveScreen(run, model, blocklist, args.threshold, args.forget_after)
    screen.events(
        _read_parquet_stream(spark, args, args.events, schemas.EDIT_EVENTS, "edit_id")
    )
    return screen.health().orderBy("batch_start", ascending=False)


def _export_titles(spark: SparkSession, args: Namespace) -> None:
    """Export a run's per-title state for initializing a new run."""
    publish_table(
        export_titles(_open_stopped_run(spark, args), with_arrival=True), args.output
    )


def _rebuild_blocklist(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild and release a stopped run's blocklist with extra capacity, using only known bots and flagged accounts."""
    run = _open_stopped_run(spark, args)
    artifacts = Artifacts(spark, args.artifacts)
    bots_df = known_bots(_read_labelled_capture(spark, args, artifacts))
    accounts_df = rebuild.rebuild_blocklist(
        run, bots_df, artifacts, args.fp_rate, args.headroom
    )
    return accounts_df.groupBy("listed_as", "hit_before", "hit_after").count()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the bot share in a sample of stored lines, and evaluate a Bloom filter of its bot usernames."""
    lines_df = spark.read.schema(schemas.LINES).parquet(
        _resolve_input_path(spark, args.source, LINES_FOLDER)
    )
    return build_final_report(
        decode_lines(lines_df, args.rate, args.seed), args.fp_rate
    )


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the classifier on a capture and publish it."""
    job = (
        offline.train_to_best_size if args.early_stopping else offline.train_classifier
    )
    return job(*_load_training_inputs(spark, args))


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Train the classifier and publish it with a blocklist of the bots it confirms."""
    offline.train_and_seed(
        *_load_training_inputs(spark, args), args.fp_rate, args.capacity, args.first_id
    )


def _promote(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain on a folder of CSV captures, and release the new model only if it outperforms the current one."""
    artifacts = Artifacts(spark, args.artifacts)
    settings = BoostingSettings(args.trees)
    return promotion.promote_if_better(
        read_csv_pieces(spark, args.files), artifacts, settings
    )


def _compare(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare the classifier with Bloom filters of bot usernames and bot signatures."""
    return offline.compare_on_test_set(*_load_training_inputs(spark, args))


def _describe_filter(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a saved Bloom filter's size, insertions, set bits and expected false-positive rate."""
    return describe_saved_filter(spark, args.filter)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the training CSV from an archived feed."""
    backfill.backfill(spark.read.schema(schemas.LINES).parquet(args.feed), args.output)


def _salvage(spark: SparkSession, args: Namespace) -> None:
    """Split old CSV captures into tables of valid and rejected records."""
    valid_df = backfill.salvage(
        read_csv_pieces(spark, args.files), f"{args.output}/rejected"
    )
    publish_table(valid_df, f"{args.output}/records")


def _load_hours(spark: SparkSession, args: Namespace) -> None:
    """Append complete hours of decoded events to the training table."""
    events_df = spark.read.schema(schemas.EDIT_EVENTS).parquet(args.events)
    run = _run(spark, args)
    if args.hour is None:
        hourly.load_all_hours(events_df, run, args.complete_through)
    else:
        hourly.load_hour(events_df, run, args.hour, args.complete_through)


def _bootstrap(spark: SparkSession, args: Namespace) -> None:
    """Train a model and build a blocklist from an archived feed, then screen a line stream with them."""
    feed_df = spark.read.schema(schemas.LINES).parquet(args.feed)
    backfill.bootstrap(
        feed_df,
        _read_line_stream(spark, args),
        _run(spark, args),
        BoostingSettings(args.trees),
        args.threshold,
    )


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query against a data folder."""
    result_df = QUERIES[args.name](spark, args.tables)
    return publish_table(result_df, args.save) if args.save else result_df


_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], DataFrame | None], tuple[str, ...]]
] = {
    "relay": (_relay, _STREAM_OPTIONS),
    "capture": (_capture, _SAMPLED_STREAM_OPTIONS),
    "screen": (
        _screen,
        (*_SAMPLED_STREAM_OPTIONS, "artifacts", "blocklist", "threshold", "mode"),
    ),
    "watch": (
        _watch,
        ("events", *_RUN_OPTIONS, *_TITLE_OPTIONS, "artifacts", "threshold"),
    ),
    "export-titles": (_export_titles, ("run", "output")),
    "rebuild-blocklist": (
        _rebuild_blocklist,
        ("run", "capture", "format", "artifacts", "fp-rate", "headroom"),
    ),
    "report": (_report, ("source", "rate", "seed", "fp-rate")),
    "train": (_train, (*_TRAINING_OPTIONS, "early-stopping")),
    "seed": (_seed, (*_TRAINING_OPTIONS, "fp-rate", "capacity", "first-id")),
    "promote": (_promote, ("files", "artifacts", "trees")),
    "compare": (_compare, _TRAINING_OPTIONS),
    "describe-filter": (_describe_filter, ("filter",)),
    "backfill": (_backfill, ("feed", "output")),
    "salvage": (_salvage, ("files", "output")),
    "load-hours": (
        _load_hours,
        ("events", "output", "fresh", "hour", "complete-through"),
    ),
    "bootstrap": (_bootstrap, ("feed", *_STREAM_OPTIONS, "trees", "threshold")),
    "query": (_query, ("tables", "save")),
}


def parse_arguments(argv: Sequence[str] | None = None) -> Namespace:
    """Parse command-line arguments. Run the selected command with ``args.job(spark, args)``."""
    parser = ArgumentParser(
        "editscreen",
        description="Tell bot edits from human edits in wiki change feeds.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.choices["query"].add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="%(choices)s"
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, logging its progress and showing the first rows of its report if it has one."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("editscreen").setLevel(logging.INFO)
    report_df = args.job(build_session(), args)
    if report_df is not None:
        report_df.show(truncate=60)
