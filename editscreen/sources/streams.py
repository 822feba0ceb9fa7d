"""Streaming sources: a folder of Parquet files, a stored table, or raw text lines."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id
from pyspark.sql.types import StructType

from editscreen.session import batch_bytes
from editscreen.sources import folders
from editscreen.sources.tables import repartition_if_needed

# Even a small stored table is read in this many batches, each of which reports and checkpoints its progress.
ARCHIVE_PARTS = 3

# Safety factor on the raw rows needed to reach an edit limit, since some lines are invalid and sampling may fall short.
_BUDGET_MARGIN = 1.25

# The metadata log in which Spark's file sink records committed batches.
_SINK_LOG = "_spark_metadata"
# Marks a folder that gains one complete subfolder per batch. These subfolders are not table partitions.
_BATCH_LAYOUT_MARKER = "_steps"

# Identifies the input split of a text file that one task reads. Sorting by these columns puts splits in line order.
_SPLIT_SCHEMA = pa.schema(
    {"written": pa.int64(), "file": pa.string(), "split_start": pa.int64()}
)


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class Backlog:
    """Unordered input files, which an order-sensitive job must read range by range.

    Each micro-batch of ``deliveries`` contains all new files and is read in at least ``min_ranges`` ranges.
    """

    deliveries: DataFrame
    folder: str | None
    min_ranges: int = 1


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame of raw ``rows`` in bounded micro-batches, with its execution settings.

    A ``live`` stream uses a 5-second trigger until its job stops; otherwise only currently available data is read.
    ``order`` lists the sort columns for reading a stored table. ``prepare`` holds the job's stateless transformations,
    and ``rows_needed`` estimates how many raw rows the job will consume before stopping.
    """

    rows: DataFrame
    live: bool = True
    order: Sequence[str] = ()
    backlog: Backlog | None = None
    prepare: Callable[[DataFrame], DataFrame] = _identity
    rows_needed: float | None = None

    @property
    def is_bare_text(self) -> bool:
        """Whether the stream holds raw text lines that still need ``assign_line_ids``."""
        return set(_SPLIT_SCHEMA.names) <= set(self.rows.columns)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Stream:
        """Return a copy with a stateless transformation appended."""
        return replace(self, prepare=lambda rows: func(self.prepare(rows)))

    def prepared(self) -> Stream:
        """Return a copy with the stateless transformations applied to the streaming plan, enabling scan pruning."""
        return replace(self, rows=self.prepare(self.rows), prepare=_identity)

    def for_budget(self, max_edits: int | None, sample_rate: float = 1.0) -> Stream:
        """Return this stream sized for a job that stops after ``max_edits`` sampled edits (``None`` for no limit)."""
        if max_edits is None:
            return self
        return replace(
            self,
            rows_needed=(
                _BUDGET_MARGIN * max(max_edits, 1) / sample_rate
                if sample_rate
                else math.inf
            ),
        )


def folder_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    live: bool = True,
    files_per_batch: int | None = None,
) -> Stream:
    """Stream a single Parquet file, or a folder's Parquet files in arrival order.

    Order-sensitive jobs read new files in bounded ID ranges, regardless of file size or row order. Other jobs read
    whole files up to a byte limit. With ``files_per_batch``, micro-batches are limited by file count instead, unless
    order matters and the files were written by a relay, whose files are unordered within a batch.
    """
    rows = _read_files(
        spark, path, schema, **_batch_limit_options(spark, files_per_batch)
    )
    if files_per_batch and not (
        folders.exists(spark, f"{path}/{_SINK_LOG}") or _has_batch_layout(spark, path)
    ):
        return Stream(rows, live)
    return Stream(rows, live, backlog=_build_backlog(spark, path, schema))


def archive_stream(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    order_by: Sequence[str] = (),
) -> Stream:
    """Read a stored table in place as a bounded stream. ``order_by`` names unique numeric or timestamp columns.

    Order-sensitive jobs read it range by range, regardless of file layout; other jobs read it in batches of files.
    """
    max_bytes = min(batch_bytes(spark), 1 + folders.size(spark, path) // ARCHIVE_PARTS)
    backlog = _build_backlog(spark, path, schema, ARCHIVE_PARTS)
    return Stream(
        _read_files(spark, path, schema, maxBytesPerTrigger=max_bytes),
        False,
        order_by,
        backlog,
    )


def mark_batch_layout(spark: SparkSession, folder: str) -> None:
    """Mark a folder so that streaming readers treat its subfolders as atomically written batches."""
    folders.make_folder(spark, f"{folder}/{_BATCH_LAYOUT_MARKER}")


def _has_batch_layout(spark: SparkSession, path: str) -> bool:
    return not folders.is_file(spark, path) and folders.exists(
        spark, f"{path}/{_BATCH_LAYOUT_MARKER}"
    )


def _build_backlog(
    spark: SparkSession, path: str, schema: str | StructType, min_ranges: int = 1
) -> Backlog:
    is_unpartitioned = folders.is_file(spark, path) or _has_batch_layout(spark, path)
    return Backlog(
        _read_files(spark, path, schema), None if is_unpartitioned else path, min_ranges
    )


def _batch_limit_options(
    spark: SparkSession, files_per_batch: int | None
) -> dict[str, int]:
    return (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": batch_bytes(spark)}
    )


def _read_files(
    spark: SparkSession, path: str, schema: str | StructType, **options: int
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=_has_batch_layout(spark, path), **options
    )
    if folders.is_file(spark, path):
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{{{name}}}"
    return reader.parquet(path)


def socket_stream(spark: SparkSession, host: str, port: int) -> Stream:
    """Stream newline-delimited text from a TCP server. Sockets are not replayable, so downtime causes data loss."""
    # With multiple partitions, Spark distributes lines round-robin and their order is lost.
    lines_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, numPartitions=1)
        .load()
    )
    return _raw_text_stream(lines_df, ("0L", "''", "0L"), live=True)


def text_stream(
    spark: SparkSession,
    folder: str,
    live: bool = True,
    files_per_batch: int | None = None,
) -> Stream:
    """Stream the text files a recorder writes to a folder, oldest first and then by name. Large files are split."""
    lines_df = spark.readStream.options(
        **_batch_limit_options(spark, files_per_batch)
    ).text(folder)
    split_exprs = (
        "unix_micros(_metadata.file_modification_time)",
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    return _raw_text_stream(lines_df, split_exprs, live)


def _raw_text_stream(
    lines_df: DataFrame, split_exprs: Sequence[str], live: bool
) -> Stream:
    split_cols = (
        f"{expr} AS {name}" for expr, name in zip(split_exprs, _SPLIT_SCHEMA.names)
    )
    return Stream(
        lines_df.selectExpr("current_timestamp() AS received_at", "value", *split_cols),
        live,
    )


def assign_line_ids(batch_df: DataFrame, first_id: int) -> tuple[DataFrame, int]:
    """Return a micro-batch of raw text with consecutive ``line_id`` values, along with the next unused ID.

    A line's ID is ``first_id`` plus the line count of all preceding splits plus its position in its own split. IDs
    thus derive from positions assigned by the reading tasks, and do not depend on how files are split or batched.
    """
    indexed_df = batch_df.select(monotonically_increasing_id().alias("position"), "*")
    splits = sorted(
        indexed_df.groupBy(*_SPLIT_SCHEMA.names)
        .agg(F.min("position"), count("*"))
        .collect()
    )
    *start_ids, next_id = accumulate(
        (line_count for *_, line_count in splits), initial=first_id
    )
    id_offsets = [
        {**split.asDict(), "shift": start_id - split[-2]}
        for split, start_id in zip(splits, start_ids)
    ]
    offsets_table = pa.Table.from_pylist(
        id_offsets, _SPLIT_SCHEMA.append(pa.field("shift", pa.int64()))
    )
    joined_df = repartition_if_needed(indexed_df).join(
        batch_df.sparkSession.createDataFrame(offsets_table), _SPLIT_SCHEMA.names
    )
    return (
        joined_df.selectExpr("position + shift AS line_id", "received_at", "value"),
        next_id,
    )
