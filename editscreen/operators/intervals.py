"""Time intervals between consecutive edits of a title, and the state needed to compute them across runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, when

from editscreen.operators.skew import LOWEST_ID, HotKeys, last_row_agg, with_previous


def with_time_interval(
    edits: DataFrame,
    order: Sequence[str] = ("edit_id",),
    *,
    page: Sequence[str] = ("title",),
    memory: DataFrame | None = None,
    forget_after: int | None = None,
    row_count: int | None = None,
) -> DataFrame:
    """Add ``time_interval``, the time since the previous edit of the same page when sorted by ``order``.

    The interval is null for a page's first edit. When sorted by arrival, an out-of-order edit has a negative interval.

    Args:
        edits: Rows with a non-null ``timestamp``. They are scanned more than once, so materialize or cache
            them if they are expensive to compute.
        order: Numeric sort columns that together uniquely identify a row.
        page: Key columns that identify a page. Null is treated as a regular key value.
        memory: State from earlier runs. Each page's ``last_timestamp`` is used as the previous timestamp for
            its first edit. A page may have multiple rows if a ``step`` column numbers the runs. If provided,
            the result includes ``from_state``, which is true where the previous timestamp came from state.
        forget_after: Inactivity timeout in seconds, based on ``received_micros``, after which a page counts as new.
        row_count: The number of edits, if already known.
    """
    hot_keys = HotKeys.find(edits, page, order, row_count)
    lag_cols = ["timestamp"]
    derived_cols = {"time_interval": expr("double(timestamp - previous_timestamp)")}
    if forget_after is not None:
        lag_cols.append("received_micros")
        within_timeout = expr(
            f"received_micros - previous_received_micros <= {forget_after * 1_000_000}"
        )
        derived_cols["time_interval"] = when(
            within_timeout, derived_cols["time_interval"]
        )

    if memory is None:
        lagged_df = with_previous(edits, page, order, lag_cols, hot_keys)
    else:
        state_rows = _state_to_edit_rows(memory)
        combined_df = edits.withColumn("_place", col(order[0])).unionByName(
            state_rows, allowMissingColumns=True
        )
        lagged_df = with_previous(
            combined_df,
            page,
            ["_place", *order[1:]],
            [*lag_cols, "remembered"],
            hot_keys,
        )
        lagged_df = lagged_df.filter("remembered IS NULL")
        derived_cols["from_state"] = expr("previous_remembered IS NOT NULL")
    return lagged_df.select(
        *edits.columns, *(column.alias(name) for name, column in derived_cols.items())
    )


def _state_to_edit_rows(state: DataFrame) -> DataFrame:
    """Convert state to synthetic edit rows whose ``_place`` sorts them by step, ahead of all real edits."""
    step = "step" if "step" in state.columns else "0"
    return (
        state.withColumnsRenamed(
            {"last_timestamp": "timestamp", "last_received_micros": "received_micros"}
        )
        .withColumns(
            {"_place": expr(f"{LOWEST_ID}L + {step}"), "remembered": lit(True)}
        )
        .drop("step")
    )


def get_latest_per_title(
    edits: DataFrame,
    order: Sequence[str] = ("edit_id",),
    value_cols: Sequence[str] = ("timestamp",),
) -> DataFrame:
    """Return ``last_<column>`` from each title's last edit by ``order``, even if its timestamp is not the latest."""
    latest_df = edits.groupBy("title").agg(
        last_row_agg(order, value_cols).alias("_last")
    )
    return latest_df.selectExpr(
        "title", *(f"_last.{name} AS last_{name}" for name in value_cols)
    )


def merge_title_state(state: DataFrame, edits: DataFrame) -> DataFrame:
    """Upsert edits into the title state, recording each title's ``action``: inserted, updated or kept."""
    latest_df = get_latest_per_title(
        edits.filter("title IS NOT NULL")
    ).withColumnRenamed("last_timestamp", "edited")
    return state.join(latest_df, "title", "full").selectExpr(
        "title",
        "coalesce(edited, last_timestamp) AS last_timestamp",
        "CASE WHEN edited IS NULL THEN 'kept' WHEN last_timestamp IS NULL THEN 'inserted' ELSE 'updated' END"
        " AS action",
    )
