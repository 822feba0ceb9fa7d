"""Decode JSON lines into edits. Every step is stateless, so it works on both batch and streaming DataFrames.

A line is *valid* if it is exactly one strict JSON object with a ``title`` key, a boolean ``bot`` and a
numeric ``timestamp``, and if none of the parsed fields has the wrong type. For duplicate keys, the last
value is used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr

from editscreen.defaults import SEED
from editscreen.functions.sampling import in_sample
from editscreen.operators.edits import with_keywords
from editscreen.session import ALLOW_DUPLICATE_JSON_KEYS

# Prefix of each payload line in a server-sent events (SSE) feed.
DATA_PREFIX = "data: "

# Expected schema of a line: the parsed fields and the types allowed for their non-null values.
EVENT_FIELDS = {
    "title": ["STRING"],
    "user": ["STRING"],
    "timestamp": ["BIGINT", "DECIMAL", "DOUBLE"],
    "bot": ["BOOLEAN"],
    "comment": ["STRING"],
    "length": ["OBJECT"],
}
LENGTH_FIELDS = {"old": ["BIGINT"], "new": ["BIGINT"]}

# Epoch second bounds of the years 1 to 9999. Timestamps outside this range cannot be formatted.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def feed_payloads(feed: DataFrame) -> DataFrame:
    """Select the data lines of an SSE feed and strip their prefix, leaving the payload unchanged."""
    data_lines = feed.filter(col("value").startswith(DATA_PREFIX))
    return data_lines.withColumn("value", substr("value", lit(len(DATA_PREFIX) + 1)))


def _variant_schema(fields: Mapping[str, list[str]]) -> str:
    """Build a schema of VARIANT fields, since typed parsing would coerce 5 to "5" and treat a missing key as null."""
    return f"STRUCT<{', '.join(f'{name}: VARIANT' for name in fields)}>"


def _type_check_sql(struct: str, fields: Mapping[str, list[str]]) -> str:
    def field_check_sql(field: str, types: list[str]) -> str:
        type_matches = " OR ".join(
            f"startswith(schema_of_variant({field}), '{type_name}')"
            for type_name in types
        )
        return f"({field} IS NULL OR is_variant_null({field}) OR {type_matches})"

    return " AND ".join(
        field_check_sql(f"{struct}.{name}", types) for name, types in fields.items()
    )


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Add ``event`` (null unless the line is exactly one JSON object), page lengths (``ends``) and epoch ``seconds``.

    Spark's parser ignores any text after the first complete value. To detect it, each line is wrapped in a JSON
    array with the line's hash as the second element: trailing text invalidates the array or displaces the hash.
    """
    if lines.sparkSession.conf.get(ALLOW_DUPLICATE_JSON_KEYS).lower() != "true":
        raise RuntimeError(
            f"decoding needs a session with {ALLOW_DUPLICATE_JSON_KEYS}=true; see prepare_for_decoding"
        )
    hash_ok = "try_variant_get(pair, '$[1]', 'BIGINT') = seal"
    return (
        lines.selectExpr("*", "xxhash64(value) AS seal")
        .selectExpr(
            "*", "try_parse_json(concat('[', value, ',', string(seal), ']')) AS pair"
        )
        .selectExpr(
            "*",
            f"if({hash_ok}, try_variant_get(pair, '$[0]', '{_variant_schema(EVENT_FIELDS)}'), NULL) AS event",
        )
        .selectExpr(
            "*",
            f"try_variant_get(event.length, '$', '{_variant_schema(LENGTH_FIELDS)}') AS ends",
        )
        .selectExpr("*", "try_cast(event.timestamp AS DOUBLE) AS seconds")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add the decoded fields of each line and a rejection ``reason``, which is null for valid lines.

    The reason is the first that applies of not_object, no_bot, no_title, no_timestamp and wrong_type. A line
    that exceeds the limits of Spark's JSON parser, such as 1,000 levels of nesting, is rejected as not_object.
    """
    types_valid = f"{_type_check_sql('event', EVENT_FIELDS)} AND {_type_check_sql('ends', LENGTH_FIELDS)}"
    reason_sql = f"""
        CASE WHEN event IS NULL THEN 'not_object'
             WHEN event.bot IS NULL OR is_variant_null(event.bot) THEN 'no_bot'
             WHEN event.title IS NULL THEN 'no_title'
             WHEN event.timestamp IS NULL OR is_variant_null(event.timestamp) THEN 'no_timestamp'
             WHEN NOT ({types_valid} AND seconds BETWEEN {_FIRST_SECOND} AND {_LAST_SECOND}) THEN 'wrong_type'
        END"""
    # The generator blocks predicate pushdown, which would parse the line again for each filter.
    pushdown_barrier = (
        f"inline(array(struct({reason_sql} AS reason, event, ends, seconds)))"
    )
    validated_df = _with_parsed_fields(lines).selectExpr(
        *lines.columns, pushdown_barrier
    )
    return validated_df.selectExpr(
        *lines.columns,
        "reason",
        "try_cast(event.title AS STRING) AS title",
        "try_cast(event.user AS STRING) AS `user`",
        "coalesce(try_cast(event.user AS STRING), '') AS username",
        "seconds AS timestamp",
        "try_cast(event.bot AS BOOLEAN) AS bot",
        "coalesce(try_cast(event.comment AS STRING), '') AS comment",
        "try_cast(ends.old AS BIGINT) AS length_old",
        "try_cast(ends.new AS BIGINT) AS length_new",
    )


def decode_lines(
    lines: DataFrame, sample_rate: float = 1.0, seed: int = SEED
) -> DataFrame:
    """Decode valid lines into edits. Sampling by ``line_id`` happens first, so unsampled lines are never parsed."""
    if sample_rate != 1:
        lines = lines.filter(in_sample("line_id", rate=sample_rate, seed=seed))
    valid_df = with_keywords(validate_lines(lines).filter("reason IS NULL"))
    return valid_df.selectExpr(
        "* EXCEPT (value, reason)", "try_subtract(length_new, length_old) AS edit_size"
    )


def select_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines unchanged, with their rejection reason."""
    return (
        validate_lines(lines)
        .filter("reason IS NOT NULL")
        .select("line_id", "reason", "value")
    )
