"""End-to-end tests that chain CLI commands into typical workflows."""

import pytest

from editscreen import schemas
from editscreen.cli import QUERIES, parse_arguments
from editscreen.plans import ingestion, reports
from editscreen.sources.csv_files import read_csv
from editscreen.streaming.runs import Run
from tests import invented
from tests.inbox import make_edit_line
from tests.support import assert_same_rows


@pytest.fixture
def command(spark):
    def run_command(command_line):
        args = parse_arguments(command_line.split())
        return args.job(spark, args)

    return run_command


def test_relay_capture_seed_and_screen_end_to_end(
    spark, command, small_tables, tmp_path
):
    command(
        f"relay --source {small_tables}/feed_lines.parquet --output {tmp_path}/relay --once"
    )
    command(
        f"capture --source {tmp_path}/relay --output {tmp_path}/capture --rate 1 --once"
    )
    command(
        f"seed --capture {tmp_path}/capture --artifacts {tmp_path}/kit --trees 3 --capacity 500"
    )
    source_args = f"--source {small_tables}/edit_lines.parquet --once --rate 1"
    command(
        f"screen {source_args} --artifacts {tmp_path}/kit --output {tmp_path}/screen --threshold 0.6 --budget 200"
    )

    run = Run(spark, f"{tmp_path}/screen")
    assert run.progress.finished and 200 <= run.total("total_edits") < 220
    assert run.total("blocked") > 0
    scored_df = read_csv(spark, run.path("scored_csv"), schemas.SCORED_CSV)
    assert scored_df.count() == run.total("flagged") + run.total("passed")

    event_args = (
        f"--events {small_tables}/edit_events.parquet --once --files-per-batch 1"
    )
    latest_row = command(
        f"watch {event_args} --artifacts {tmp_path}/kit --output {tmp_path}/watch"
    ).first()
    assert (
        latest_row.set_bits
        == Run(spark, f"{tmp_path}/watch").progress.gauges["set_bits"]
        > 0
    )


def test_text_feed_capture_exports_title_state_to_next_run(spark, command, tmp_path):
    for n, titles_arg in [(2, ""), (3, f"--titles {tmp_path}/titles")]:
        (feed_dir := tmp_path / f"feed{n}").mkdir()
        (feed_dir / "recorded.txt").write_text(
            f": keep-alive\ndata: {make_edit_line(n, 0)['value']}\n"
        )
        command(
            f"relay --source {feed_dir} --text --once --fresh --output {tmp_path}/relay"
        )
        command(
            f"capture --source {tmp_path}/relay --once --fresh --output {tmp_path}/capture --rate 1 {titles_arg}"
        )
        command(f"export-titles --run {tmp_path}/capture --output {tmp_path}/titles")
    assert_same_rows(
        Run(spark, f"{tmp_path}/capture").read("edits", "time_interval DOUBLE"),
        [(5.0,)],
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/titles/v000002"), [("A", 9.0)])
    assert (
        command(f"report --source {tmp_path}/relay --rate 1").first().total_edits == 1
    )
    with pytest.raises(ValueError, match="holds no run"):
        command(f"export-titles --run {tmp_path}/mistyped --output {tmp_path}/titles")


def test_bootstrap_is_idempotent_and_produces_training_data(
    spark, command, small_tables, tmp_path
):
    source_args = f"--feed {small_tables}/feed_lines.parquet --source {small_tables}/edit_lines.parquet"
    for _ in range(2):
        command(f"bootstrap {source_args} --output {tmp_path} --once --trees 3")
    assert [version.name for version in tmp_path.glob("*/artifacts/model/*")] == [
        "v000001"
    ]
    verdicts_df = Run(spark, str(tmp_path)).read("verdicts", "line_id BIGINT")
    assert_same_rows(
        verdicts_df,
        ingestion.decode_edit_lines(spark, small_tables).select("line_id").collect(),
    )
    report = command(
        f"train --capture {tmp_path} --artifacts {tmp_path}/kit --trees 2"
    ).collect()
    assert (
        sum(row.edits for row in report)
        == ingestion.backfill_training_table(spark, small_tables).count()
    )


def test_train_and_promote_accept_backfill_output(command, small_tables, tmp_path):
    command(
        f"backfill --feed {small_tables}/feed_lines.parquet --output {tmp_path}/capture"
    )
    curves_df = command(
        f"train --capture {tmp_path}/capture --artifacts {tmp_path}/kit --trees 3 --early-stopping"
    )
    assert curves_df.count() == 3
    report = command(
        f"promote --files {tmp_path}/capture/v000001 --artifacts {tmp_path}/kit --trees 1"
    ).collect()
    assert sorted((row.model, row.rejected_records) for row in report) == [
        ("candidate", 0),
        ("deployed", 0),
    ]


def test_salvage_publishes_valid_and_rejected_records(spark, command, tmp_path):
    (tmp_path / "old").mkdir()
    (tmp_path / "old/a.csv").write_text(
        invented.to_csv_text([["a", "u", 1, True, "", "", "", ""], ["cut"]]), newline=""
    )
    command(f"salvage --files {tmp_path}/old --output {tmp_path}/new")
    assert [
        spark.read.parquet(f"{tmp_path}/new/{name}/v000001").count()
        for name in ("records", "rejected")
    ] == [1, 1]


def test_reports_and_queries_run_by_name(spark, command, small_tables, tmp_path):
    expected = reports.capture_final_report(spark, small_tables).collect()
    assert_same_rows(
        command(f"report --source {small_tables}/edit_lines.parquet"), expected
    )
    command(f"query capture_final_report --tables {small_tables} --save {tmp_path}")
    assert_same_rows(spark.read.parquet(f"{tmp_path}/v000001"), expected)
    assert all(query.__doc__ for query in QUERIES.values())
