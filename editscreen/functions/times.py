"""Timestamp formatting and time windows, always in UTC regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from editscreen.defaults import BATCH_SECONDS

HOUR_SECONDS = 3600
DAY_SECONDS = 24 * HOUR_SECONDS


def formatted_time(epoch_seconds_col: str = "timestamp") -> Column:
    """Epoch seconds as text like ``2023-11-14 22:13:20``."""
    timestamp_sql = f"timestampadd(SECOND, floor(`{epoch_seconds_col}`), TIMESTAMP_NTZ '1970-01-01 00:00:00')"
    return expr(f"CAST({timestamp_sql} AS STRING)")


def window_start(timestamp_col: str, window_seconds: int) -> Column:
    """Return the start, in epoch seconds, of the epoch-aligned tumbling window containing the timestamp."""
    return expr(
        f"unix_seconds(`{timestamp_col}`) - pmod(unix_seconds(`{timestamp_col}`), {window_seconds})"
    )


def batch_start(timestamp_col: str = "received_at") -> Column:
    """Return the start of the row's 5-second batch window."""
    return window_start(timestamp_col, BATCH_SECONDS)


def hour_start(timestamp_col: str = "received_at") -> Column:
    """Return the start of the row's hourly window."""
    return window_start(timestamp_col, HOUR_SECONDS)


def within_hour(start: int, timestamp_col: str = "received_at") -> Column:
    """Return a range predicate for the hour beginning at ``start``, suitable for pushdown to file scans."""
    return expr(
        f"`{timestamp_col}` >= timestamp_seconds({start}) AND `{timestamp_col}` < timestamp_seconds({start + HOUR_SECONDS})"
    )
