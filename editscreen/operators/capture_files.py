"""Parse and validate records from CSV captures that may be truncated, concatenated or otherwise corrupt."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    expr,
    from_csv,
    inline,
    lit,
    posexplode,
    regexp_extract_all,
)

from editscreen.functions.numbers import parse_finite_number, parse_number_or_zero
from editscreen.sources.csv_files import DIALECT, PARSE_LABEL_SQL
from editscreen.sources.csv_pieces import ENDS_INSIDE_QUOTES, FIELD_PATTERN

# Parse all fields as strings, so that only a wrong field count marks a record as malformed.
_RECORD_SCHEMA = (
    "title STRING, username STRING, timestamp STRING, bot_ground_truth STRING, time_interval STRING, "
    "comment STRING, edit_size STRING, formatted_time STRING, malformed STRING"
)

# A record ends at the first line break outside a quoted field.
_RECORD_PATTERN = rf"(?=[^\r\n]){FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"


def validate_records(files: DataFrame) -> DataFrame:
    """Return each record after a file's header with its ``file_id``, position (``place``), typed fields and ``reason``.

    Each row of ``files`` holds the ``content`` of a whole file or of a chunk from ``read_csv_pieces``. Positions
    increase within a file. The rejection reason is null for a valid record, and otherwise the first that applies of
    incomplete, bad_timestamp and bad_label. ``record`` holds the raw text of rejected records.
    """
    raw_records = regexp_extract_all("content", lit(_RECORD_PATTERN), 0)
    offset = col("offset") if "offset" in files.columns else lit(0)
    records = files.select(
        "file_id",
        offset.alias("offset"),
        posexplode(raw_records).alias("number", "record"),
    )
    # An unclosed quote consumes the file's trailing line break, which is not part of the record.
    record_cols = {
        "place": expr("offset + number"),
        "record": btrim("record", lit("\r\n")),
    }
    records = records.withColumns(record_cols).filter("place > 0")
    fields = from_csv(
        "record", _RECORD_SCHEMA, {**DIALECT, "columnNameOfCorruptRecord": "malformed"}
    )
    typed_df = records.select(
        "file_id", "place", "record", inline(array(fields))
    ).withColumns(
        {
            "timestamp": parse_finite_number("timestamp"),
            "bot_ground_truth": expr(PARSE_LABEL_SQL),
            "time_interval": parse_finite_number("time_interval"),
            "edit_size": parse_number_or_zero("edit_size"),
        }
    )
    reason_sql = f"""
        CASE WHEN malformed IS NOT NULL THEN 'incomplete'
             WHEN contains(record, '"') AND record RLIKE r'{ENDS_INSIDE_QUOTES}' THEN 'incomplete'
             WHEN timestamp IS NULL THEN 'bad_timestamp'
             WHEN bot_ground_truth IS NULL THEN 'bad_label'
        END"""
    validated_df = typed_df.withColumn("reason", expr(reason_sql)).drop("malformed")
    return validated_df.withColumn("record", expr("if(reason IS NULL, NULL, record)"))


def select_valid_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return validated_df.filter("reason IS NULL").drop("place", "record", "reason")


def rejected_records(validated_df: DataFrame) -> DataFrame:
    """Return the raw text of the rejected records, with their file ID and rejection reason."""
    return validated_df.filter("reason IS NOT NULL").select(
        "file_id", "reason", "record"
    )
