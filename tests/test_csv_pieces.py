"""Tests that chunked and whole-file CSV parsing agree, using synthetic, deliberately malformed files."""

import gzip
import random
from pathlib import Path

import pytest

from editscreen.operators.capture_files import validate_records
from editscreen.sources.csv_pieces import read_csv_pieces
from tests import invented
from tests.support import settings, read_table_rows


def records_in_order(files_df):
    records = sorted(
        validate_records(files_df).collect(), key=lambda row: (row.file_id, row.place)
    )
    assert len({record[:2] for record in records}) == len(records)
    return [(Path(file_id).name, *fields) for file_id, _, *fields in records]


def jumble(seed):
    fragments = [
        '"',
        '"',
        '""',
        ",",
        ',"',
        "\r\n",
        "\r\n",
        "\n",
        "\r",
        "text",
        "é",
        "a,b,1,True,,",
        ",3,clock\r\n",
    ]
    return "".join(random.Random(seed).choices(fragments, k=seed % 120))


@pytest.mark.parametrize("split_bytes", [2**27, 97])
def test_chunked_read_matches_whole_file_records_and_order(
    spark, odd_tables, tmp_path, split_bytes
):
    multi_split_record = [
        "t",
        "u",
        1,
        True,
        "",
        'line, "quoted"\r\n\r\n' * 30 + "\n" * 300,
        "",
        "",
    ]
    contents = [
        invented.to_csv_text([multi_split_record] * 2),
        "\r\n\n" + invented.to_csv_text([["cut"]]) + 'open,"\r\n',
    ]
    contents += [
        row["content"][:1500] for row in read_table_rows(odd_tables, "capture_files")
    ]
    contents += map(jumble, range(0, 300, 1 if split_bytes > 1000 else 7))
    files = {f"{index:03d}.csv": content for index, content in enumerate(contents)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content.encode())
    (tmp_path / "zipped.csv.gz").write_bytes(gzip.compress(contents[0].encode()))
    whole_files_df = spark.createDataFrame(
        [*files.items(), ("zipped.csv.gz", contents[0])],
        "file_id STRING, content STRING",
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}):
        assert records_in_order(
            read_csv_pieces(spark, str(tmp_path))
        ) == records_in_order(whole_files_df)


def test_large_file_is_split_into_one_record_per_row(spark, tmp_path):
    records = [
        [f"page {n}", "user", n, True, "", "two\r\nlines" if n % 3 else "one", 1, ""]
        for n in range(30_000)
    ]
    (tmp_path / "large.csv").write_bytes(invented.to_csv_text(records).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        chunks_df = read_csv_pieces(spark, str(tmp_path)).filter("offset > 0")
        count, max_length = chunks_df.selectExpr(
            "count(*)", "max(length(content))"
        ).first()
    assert count == len(records) and max_length < 60
