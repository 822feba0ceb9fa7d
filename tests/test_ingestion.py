"""Tests for decoding, sampling, CSV I/O and the jobs that build training tables."""

import csv
import io
import json
import math
import re
from collections import Counter
from datetime import UTC, datetime
from itertools import product
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from editscreen import schemas
from editscreen.jobs.backfill import salvage
from editscreen.jobs.hourly import load_all_hours, load_hour
from editscreen.operators.decoding import validate_lines
from editscreen.plans import ingestion, ingestion_sql
from editscreen.session import ALLOW_DUPLICATE_JSON_KEYS
from editscreen.sources.csv_files import publish_csv, read_csv, read_csv_capture
from editscreen.sources.csv_pieces import read_csv_pieces
from editscreen.sources.tables import read_table
from editscreen.streaming.runs import Run
from tests import by_hand, invented
from tests.support import (
    Interrupted,
    assert_matches_sql,
    assert_same_rows,
    read_csv_records,
    inject_failure,
    settings,
    read_table_rows,
)


def get_rejection_reasons(spark, lines):
    return dict(
        validate_lines(spark.createDataFrame(zip(lines), "value STRING"))
        .select("value", "reason")
        .collect()
    )


def test_edge_case_lines_get_first_matching_rejection_reason(spark):
    assert get_rejection_reasons(spark, invented.EDGE_CASE_LINES) == {
        line: by_hand.get_rejection_reason(line) for line in invented.EDGE_CASE_LINES
    }


def test_corrupted_line_validation_matches_strict_json_parser(spark):
    # Synthetic record, deliberately corrupted at every position.
    line = '{"title":"A\\u00e9","user":null,"bot":true,"timestamp":17,"x":[1,{}],"length":{"old":10,"new":2}}'
    mutations = product(range(len(line) + 1), ["", *'"\\,]}{ 0.-e'], (0, 1))
    corrupted_lines = {
        line[:pos] + char + line[pos + skip :] for pos, char, skip in mutations
    }
    corrupted_lines |= {line[:pos] for pos in range(len(line))}
    assert get_rejection_reasons(spark, corrupted_lines) == {
        line: by_hand.get_rejection_reason(line) for line in corrupted_lines
    }


def test_quarantine_saves_rejected_lines_and_counts_per_reason(
    spark, odd_tables, tmp_path
):
    rejected_rows = ingestion.quarantine_bad_lines(
        spark, odd_tables, str(tmp_path)
    ).collect()
    assert json.loads((tmp_path / "v000001/_reasons.json").read_text()) == Counter(
        row.reason for row in rejected_rows
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "v000001")), rejected_rows)


def test_sample_is_about_20_percent_per_group_and_independent_of_file_layout(
    spark, medium_tables, tmp_path
):
    lines = read_table_rows(medium_tables, "edit_lines")
    sample = dict(ingestion.sample_lines(spark, medium_tables).collect())
    hours = {by_hand.window_start(line, 3600) for line in lines}
    groups = [
        lines,
        *(
            [line for line in lines if by_hand.window_start(line, 3600) == hour]
            for hour in hours
        ),
    ]
    for group in groups:
        sampled_count = sum(
            sample.get(line["line_id"]) == line["value"] for line in group
        )
        assert abs(sampled_count - len(group) / 5) <= 2 * len(group) ** 0.5
    shuffled_dir = invented.write_tables(tmp_path, {"edit_lines": lines})
    assert_same_rows(ingestion.sample_lines(spark, shuffled_dir), sample.items())


def number(text):
    return (
        float(text)
        if re.fullmatch(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]{1,2})? *", text)
        else None
    )


def reference_salvage(files):
    valid_rows, rejected_counts = [], Counter()
    for file_id, content in files:
        for record in filter(
            None, list(csv.reader(io.StringIO(content, newline="")))[1:]
        ):
            if (
                len(record) != 8
                or number(record[2]) is None
                or record[3].lower() not in ("true", "false")
            ):
                rejected_counts[file_id] += 1
                continue
            title, user, timestamp, label, interval, comment, size, formatted_time = (
                record
            )
            parsed_fields = (
                number(timestamp),
                label.lower() == "true",
                number(interval),
                comment or None,
                number(size) or 0.0,
            )
            valid_rows.append(
                (
                    file_id,
                    title or None,
                    user or None,
                    *parsed_fields,
                    formatted_time or None,
                )
            )
    return valid_rows, rejected_counts


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_capture_file_parsing_matches_python_csv_reader(
    spark, request, tables, tmp_path
):
    data_dir = request.getfixturevalue(tables)
    valid_rows, rejected_counts = reference_salvage(
        by_hand.columns(
            read_table_rows(data_dir, "capture_files"), "file_id", "content"
        )
    )
    assert_same_rows(
        ingestion.load_capture_files(spark, data_dir, str(tmp_path)), valid_rows
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "v000001")).groupBy("file_id").count(),
        rejected_counts.items(),
    )


def test_salvage_tolerates_stray_quote_and_rejects_record_with_unclosed_quote(
    spark, tmp_path
):
    (tmp_path / "files").mkdir()
    # Synthetic records with deliberately malformed quoting.
    records = ['5" disk,a,1,True,,,,', "next,b,2,False,,,,", 'cut,c,3,True,,,,"2024-01']
    (tmp_path / "files/old.csv").write_bytes(
        "\r\n".join([invented.CSV_HEADER, *records]).encode()
    )
    valid_df = salvage(
        read_csv_pieces(spark, str(tmp_path / "files")), str(tmp_path / "rejected")
    )
    assert_same_rows(valid_df.select("title"), [('5" disk',), ("next",)])
    [rejected] = spark.read.parquet(str(tmp_path / "rejected/v000001")).collect()
    assert (Path(rejected.file_id).name, rejected.reason, rejected.record) == (
        "old.csv",
        "incomplete",
        records[2],
    )


def test_special_characters_round_trip_through_csv_for_spark_and_other_readers(
    spark, tmp_path
):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        " a ",
        "#x",
        "\\",
        'a\\"b',
        '"',
        '""',
        "a,b",
        "\\N",
        "null",
        "\t",
        " ",
        ' "a" ',
    ]
    rows = [(text, text, 1.7e9, True, -1.2e7, text, text, text) for text in texts]
    publish_csv(spark.createDataFrame(rows, schemas.TRAINING_CSV), str(tmp_path))
    assert_same_rows(read_csv(spark, str(tmp_path), schemas.TRAINING_CSV), rows)
    expected = [
        [text, text, "1700000000.0", "True", "-12000000.0", text, text, text]
        for text in texts
    ]
    assert sorted(read_csv_records(tmp_path, invented.CSV_HEADER)) == sorted(expected)


@pytest.mark.parametrize(
    "job", [ingestion.export_training_csv, ingestion.backfill_training_table]
)
def test_rerun_replaces_export(spark, small_tables, odd_tables, tmp_path, job):
    job(spark, small_tables, str(tmp_path))
    exported_df = job(spark, odd_tables, str(tmp_path))
    assert (
        read_csv(spark, str(tmp_path), schemas.TRAINING_CSV).count()
        == exported_df.count()
    )


def test_read_csv_capture_assigns_row_ids_and_drops_only_invalid_records(
    spark, tmp_path
):
    valid_records = [
        ["a", "u", 1, True, "n/a", "", "junk", ""],
        ["b", "u", 1, False, "NaN", "", 3, ""],
    ]
    invalid_records = [
        ["c", "u", "NaN", True, "", "", "", ""],
        ["d", "u", 1, "maybe", "", "", "", ""],
        ["e", "u", 1, True],
    ]
    (tmp_path / "capture.csv").write_bytes(
        invented.to_csv_text(valid_records + invalid_records).encode()
    )
    capture_df = read_csv_capture(
        spark, str(tmp_path / "capture.csv"), str(tmp_path / "rejected")
    )
    expected = [(0, "a", None, "junk"), (1, "b", None, "3")]
    assert_same_rows(
        capture_df.select("row_id", "title", "time_interval", "edit_size"), expected
    )
    reason_counts = json.loads(
        (tmp_path / "rejected/v000001/_reasons.json").read_text()
    )
    assert reason_counts == {"bad_timestamp": 1, "bad_label": 1, "incomplete": 1}


def test_read_csv_capture_rejects_mismatched_header(spark, tmp_path):
    (tmp_path / "b.csv").write_text(
        invented.CSV_HEADER.replace("title,username", "username,title") + "\n"
    )
    with pytest.raises(ValueError, match="no training CSV"):
        read_csv_capture(spark, str(tmp_path))
    (tmp_path / "a.csv").write_text(
        invented.to_csv_text([["a", "u", 1, True, "", "", "", ""]])
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        read_csv_capture(spark, str(tmp_path))


def test_decoding_raises_instead_of_changing_session_config(spark):
    with settings(spark, {ALLOW_DUPLICATE_JSON_KEYS: "false"}), pytest.raises(
        RuntimeError, match="prepare_for_decoding"
    ):
        get_rejection_reasons(spark, ["{}"])


def test_hourly_load_requires_complete_hours_and_rejects_changes_to_loaded_hours(
    spark, tmp_path
):
    edits = [
        {
            "edit_id": n,
            "received_at": datetime.fromtimestamp(epoch_seconds, UTC),
            "timestamp": n,
            "bot": True,
        }
        for n, epoch_seconds in enumerate([0, 3599, 3600, 5000, 7199, 7200])
    ]
    invented.write_table(tmp_path / "edit_events.parquet", "edit_events", edits)
    events_df = read_table(spark, str(tmp_path), "edit_events")
    run = Run(spark, str(tmp_path / "run"))
    assert_same_rows(
        load_all_hours(events_df.filter("edit_id < 4"), run).select("edit_id"),
        zip(range(2)),
    )
    for hour, expected_error in {
        3600: "still be arriving",
        1800: "not the start",
    }.items():
        with pytest.raises(ValueError, match=expected_error):
            load_hour(events_df.filter("edit_id < 4"), run, hour)
    assert_same_rows(load_all_hours(events_df, run).select("edit_id"), zip(range(5)))
    with pytest.raises(ValueError, match="loaded with 2 edits and now has 3"):
        load_all_hours(events_df.union(events_df.filter("edit_id = 0")), run)


def test_hourly_load_resumes_after_failure_without_rewriting_hours(
    spark, odd_tables, tmp_path
):
    events_df = read_table(spark, odd_tables, "edit_events")
    with pytest.raises(Interrupted):
        load_all_hours(
            events_df, inject_failure(Run(spark, str(tmp_path)), "record", call=2)
        )
    mtimes = {
        file: file.stat().st_mtime_ns
        for file in tmp_path.glob("*/training/*/*.parquet")
    }

    run = Run(spark, str(tmp_path))
    load_all_hours(events_df, run)
    load_hour(events_df, run, run.progress.step)
    assert_matches_sql(
        load_all_hours(events_df, run, math.inf),
        ingestion_sql.HOURLY_TRAINING_TABLE,
        odd_tables,
    )
    assert mtimes and mtimes == {file: file.stat().st_mtime_ns for file in mtimes}
    with pytest.raises(ValueError, match="cannot run after"):
        load_hour(events_df, run, 3600)
