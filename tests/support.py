"""Test helpers for comparing results, inspecting output and injecting failures."""

import csv
import io
import itertools
import math
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from editscreen.schemas import TABLES
from editscreen.session import BROADCAST_BYTES, MIN_SLICE_ROWS
from tests.by_hand import ReferenceBloomFilter

# Force large-scale code paths on small tables: disable broadcasts and split hot keys into slices.
LARGE_SCALE_SETTINGS = {
    BROADCAST_BYTES: "-1",
    MIN_SLICE_ROWS: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_SQL_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<int>": "INTEGER[]"}


def read_table_rows(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries, sorted by its first column."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-13)
    return left == right


def assert_same_rows(df, expected):
    """Assert that a DataFrame matches the expected tuples in any order, within floating-point tolerance."""
    actual = sorted(map(tuple, df.collect()), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def assert_matches_sql(df, sql, data_dir):
    """Assert that a DataFrame's columns, types and rows match a DuckDB query over the same tables."""
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        expected_schema = [row[:2] for row in conn.sql(f"DESCRIBE {sql}").fetchall()]
        expected_rows = conn.sql(sql).fetchall()
    assert [
        (name, _SQL_TYPES.get(dtype, dtype.upper())) for name, dtype in df.dtypes
    ] == expected_schema
    assert_same_rows(df, expected_rows)


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in changes}
    for key, value in changes.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_csv_records(directory, expected_header):
    """Read records from all CSV files under a directory with Python's csv module, checking each header."""
    records = []
    for path in Path(directory).rglob("*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            header, *rows = csv.reader(file)
        assert ",".join(header) == expected_header
        records += rows
    return records


class Interrupted(Exception):
    """Raised to simulate a killed job."""


def inject_failure(target, method_name, call):
    """Patch a method so call number `call` (1-based) raises `Interrupted` before it runs. Return the patched object."""
    original = getattr(target, method_name)
    call_counter = itertools.count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise Interrupted
        return original(*args, **kwargs)

    setattr(target, method_name, fail_on_nth_call)
    return target


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def set_bits(bloom_filter):
    """Return the positions of the set bits in an editscreen Bloom filter."""
    return {position for (position,) in bloom_filter.set_positions().collect()}


def read_deployed_blocklist(data_dir):
    """Load a data directory's blocklist as a reference Bloom filter, without using editscreen."""
    filter_rows = read_table_rows(data_dir, "stored_filters")
    return ReferenceBloomFilter.stored(
        next(row for row in filter_rows if row["filter_name"] == "blocklist")
    )
