"""Read and write CSV files with headers, in a dialect that round-trips losslessly.

Fields with commas, quotes or line breaks are quoted, embedded quotes are doubled, and backslashes and surrounding
whitespace are preserved. CSV cannot distinguish an empty string from a missing value, so both are read as null.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from editscreen import schemas
from editscreen.functions.numbers import parse_finite_number, format_seconds
from editscreen.sources import folders
from editscreen.sources.quarantine import quarantine
from editscreen.sources.scratch import materialize, new_output_folder

# Multiline CSV is not splittable (one task reads each file), so cap the file size.
RECORDS_PER_FILE = 1_000_000

DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

PARSE_LABEL_SQL = (
    "CASE lower(bot_ground_truth) WHEN 'true' THEN true WHEN 'false' THEN false END"
)


def csv_writer(df: DataFrame) -> folders.Writer:
    """Return a function that writes a DataFrame with the training or scored schema to a new folder as CSV."""
    formatted_cols = {
        col_name: format_seconds(col_name)
        for col_name in ("timestamp", "time_interval")
    }
    if "bot_ground_truth" in df.columns:
        formatted_cols["bot_ground_truth"] = expr(
            "CASE bot_ground_truth WHEN true THEN 'True' WHEN false THEN 'False' END"
        )
    options = {
        **DIALECT,
        "header": True,
        "emptyValue": "",
        "maxRecordsPerFile": RECORDS_PER_FILE,
    }
    return df.withColumns(formatted_cols).write.options(**options).csv


def publish_csv(df: DataFrame, root: str) -> None:
    """Publish a DataFrame as CSV, superseding the current version at ``root``."""
    folders.publish(df.sparkSession, root, csv_writer(df))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV from a file, folder or published location. The read fails if a header does not match the schema."""
    options = {
        "header": True,
        "enforceSchema": False,
        "multiLine": True,
        "recursiveFileLookup": True,
    }
    reader = spark.read.schema(schema).options(
        **DIALECT, **options, columnNameOfCorruptRecord="malformed"
    )
    return reader.csv(folders.resolve_version(spark, path))


def read_csv_capture(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read training CSV as a capture table, quarantining records that are incomplete or lack a timestamp or label.

    Rejected records are counted and published to ``quarantine_path``, or to the shared scratch folder by default.
    An optional ninth column ``row_id``, first in the header, gives the capture order. Without it, read order is used;
    it only breaks ties between records with equal timestamps. Any other header raises ``ValueError``.
    """
    columns = _read_header_columns(spark, folders.resolve_version(spark, path))
    raw_df = read_csv(
        spark, path, ", ".join(f"{name} STRING" for name in [*columns, "malformed"])
    )
    row_id = (
        expr("try_cast(row_id AS BIGINT)")
        if "row_id" in columns
        else monotonically_increasing_id()
    )
    materialized_df = materialize(
        raw_df.withColumns({"row_id": row_id, "file_id": col("_metadata.file_path")})
    )
    timestamp = parse_finite_number("timestamp")
    label = expr(PARSE_LABEL_SQL)
    is_incomplete = expr("malformed IS NOT NULL OR row_id IS NULL")
    reason = (
        when(is_incomplete, "incomplete")
        .when(timestamp.isNull(), "bad_timestamp")
        .when(label.isNull(), "bad_label")
    )
    validated_df = materialized_df.withColumn("reason", reason)
    quarantine(
        validated_df.filter("reason IS NOT NULL"),
        quarantine_path or new_output_folder(spark, "bad-records"),
    )
    typed_cols = {
        "timestamp": timestamp,
        "bot_ground_truth": label,
        "time_interval": parse_finite_number("time_interval"),
    }
    return (
        validated_df.filter("reason IS NULL")
        .withColumns(typed_cols)
        .drop("malformed", "file_id", "reason")
    )


def _read_header_columns(spark: SparkSession, path: str) -> list[str]:
    """Validate and return the first file's header columns. All other files must match them when read."""
    training_cols, capture_cols = (
        StructType.fromDDL(ddl).names
        for ddl in (schemas.TRAINING_CSV, schemas.CAPTURED_EDITS)
    )
    first_row = (
        spark.read.text(path, recursiveFileLookup=True)
        .filter("_metadata.file_block_start = 0")
        .first()
    )
    header = (
        next(csv.reader([first_row.value.lstrip("\ufeff")]))
        if first_row
        else training_cols
    )
    if header not in (training_cols, capture_cols):
        raise ValueError(
            f"{path} is no training CSV: its header is {header}, not {training_cols}"
        )
    return header
