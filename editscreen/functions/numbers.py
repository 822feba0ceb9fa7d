"""Numeric parsing, formatting and percentage expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit

# A plain cast would also accept "NaN", "Infinity", "0x1p3" and "12d".
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"


def parse_finite_number(text_col: str) -> Column:
    """Parse a string column as a finite decimal number, returning null for any other value."""
    number_sql = f"try_cast(`{text_col}` AS DOUBLE)"
    return expr(
        f"CASE WHEN `{text_col}` RLIKE r'{_DECIMAL_PATTERN}' AND abs({number_sql}) < double('inf') THEN {number_sql} END"
    )


def parse_number_or_zero(text_col: str) -> Column:
    """Parse a string column as a finite decimal number, defaulting to 0 for null or invalid values."""
    return coalesce(parse_finite_number(text_col), lit(0.0))


def format_seconds(seconds_col: str) -> Column:
    """Format whole seconds without scientific notation: ``-12000000.0``, where a cast would give ``-1.2E7``."""
    integer_sql = f"try_cast(`{seconds_col}` AS BIGINT)"
    return expr(
        f"if(`{seconds_col}` = {integer_sql}, concat(string({integer_sql}), '.0'), string(`{seconds_col}`))"
    )


def percentage(numerator: str, denominator: str) -> Column:
    """Return the ratio of two count columns as a percentage with two decimals, or null if ``denominator`` is 0.

    Uses integer division to guarantee half-up rounding.
    """
    numerator, denominator = (
        f"CAST(`{count_col}` AS DECIMAL(20))" for count_col in (numerator, denominator)
    )
    return expr(
        f"((20000 * {numerator} + {denominator}) DIV nullif(2 * {denominator}, 0)) / 100D"
    )
