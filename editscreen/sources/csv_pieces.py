"""Split CSV files of any size into record-aligned chunks, reading each file in parallel.

A line break ends a record unless it is inside quotes, which depends on all preceding input. However, a line can only
preserve, toggle or reset the quote state, and the same holds for a block of lines. Each block is therefore reduced to
one state transition, and a window over the blocks computes their start states, so no task processes a whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
)

# Only a quote at the start of a field opens a quoted field, so a stray quote cannot consume subsequent records.
FIELD_PATTERN = r'(?:"[^"]*+"?)*+[^,\r\n]*+'
ENDS_INSIDE_QUOTES = rf'\A(?:{FIELD_PATTERN}[,\r])*+(?:"[^"]*+")*+"[^"]*+\z'

# Each window buffers a block in memory, so blocks are much smaller than the input split that a task reads.
_LINES_PER_BLOCK = 1024


def read_csv_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as chunks with ``file_id`` (the path), ``offset`` and ``content`` (usually one record).

    The chunk containing a file's header has offset 0. Each chunk advances the offset by more than its record count.
    """
    lines_df = _read_lines(spark, folder)
    block_window = Window.partitionBy("file_id", "block").orderBy("position")
    preceding_window = block_window.rowsBetween(Window.unboundedPreceding, -1)
    lines_df = _with_cumulative_quote_state(lines_df, block_window)
    annotated_df = lines_df.join(_block_start_states(lines_df), ["file_id", "block"])
    annotated_df = annotated_df.withColumn(
        "ends_inside", F.expr("if(starts_inside, from_inside, from_outside)")
    ).withColumns(
        {
            "offset": col("offset")
            + coalesce(F.sum("size").over(preceding_window), lit(0)),
            "piece": col("piece")
            + count_if(~col("ends_inside")).over(preceding_window),
            "is_part": col("ends_inside")
            | coalesce(lag("ends_inside").over(block_window), "starts_inside"),
        }
    )
    content_col = F.expr(
        "array_join(sort_array(collect_list(struct(block, position, value))).value, '\\n') AS content"
    )
    multiline_df = (
        annotated_df.filter("is_part")
        .groupBy("file_id", "piece")
        .agg(F.min("offset").alias("offset"), content_col)
    )
    single_line_df = annotated_df.filter("NOT is_part").selectExpr(
        "file_id", "offset", "value AS content"
    )
    return single_line_df.unionByName(multiline_df.drop("piece"))


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line with its position, its ``size``, and whether it ends inside quotes for either start state."""
    has_quote = """contains(value, '"')"""
    ends_inside = f"RLIKE r'{ENDS_INSIDE_QUOTES}'"
    lines_df = spark.read.text(folder, lineSep="\n").select("value", "_metadata")
    return lines_df.withColumn("position", monotonically_increasing_id()).selectExpr(
        "_metadata.file_path AS file_id",
        f"struct(_metadata.file_block_start, position DIV {_LINES_PER_BLOCK}) AS block",
        "position",
        "value",
        "if(btrim(value, '\\r') = '', 0, octet_length(value) + 1) AS size",
        f"{has_quote} AND value {ends_inside} AS from_outside",
        f"""NOT {has_quote} OR concat('"', value) {ends_inside} AS from_inside""",
    )


def _with_cumulative_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Replace the per-row ``from_outside`` and ``from_inside`` with cumulative states through the current row."""
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    toggles_df = df.withColumn(
        "turns",
        F.expr("count_if(from_outside AND NOT from_inside)").over(cumulative_window),
    )
    last_reset = last(
        F.expr("if(from_outside = from_inside, int(from_outside) + turns, NULL)"), True
    ).over(cumulative_window)
    state_cols = {
        name: F.expr(f"(coalesce(fixed, {start_state}) + turns) % 2 = 1")
        for start_state, name in enumerate(["from_outside", "from_inside"])
    }
    return (
        toggles_df.withColumn("fixed", last_reset)
        .withColumns(state_cols)
        .drop("turns", "fixed")
    )


def _block_start_states(lines_df: DataFrame) -> DataFrame:
    """Return each block's initial quote state (``starts_inside``) and its first line's ``offset`` and ``piece``."""
    blocks_df = lines_df.groupBy("file_id", "block").agg(
        F.sum("size").alias("size"),
        F.expr("count_if(NOT from_outside) AS ended_from_outside"),
        F.expr("count_if(NOT from_inside) AS ended_from_inside"),
        *(
            max_by(name, "position").alias(name)
            for name in ("from_outside", "from_inside")
        ),
    )
    file_window = Window.partitionBy("file_id").orderBy("block")
    start_states_df = _with_cumulative_quote_state(blocks_df, file_window).withColumn(
        "starts_inside", lag("from_outside", 1, False).over(file_window)
    )
    sum_exprs = {
        "offset": "sum(size)",
        "piece": "sum(if(starts_inside, ended_from_inside, ended_from_outside))",
    }
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    prefix_sums = (
        coalesce(F.expr(expr).over(preceding_window), lit(0)).alias(name)
        for name, expr in sum_exprs.items()
    )
    return start_states_df.select("file_id", "block", "starts_inside", *prefix_sums)
