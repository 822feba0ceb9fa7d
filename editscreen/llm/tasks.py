"""Utilities for running this package's Arrow and NumPy code in Spark tasks with bounded batch sizes."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from editscreen.functions.sampling import in_sample, seeded_random_int
from editscreen.sources import folders
from editscreen.sources.scratch import temporary_folder

Batches = Iterable[pa.RecordBatch]
Record = dict[str, Any]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-tasks.zip"
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SAMPLE_SEED = 104_729


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MiB, unless already configured. Call this from entry points."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, "8m")


def distribute_package(spark: SparkSession) -> None:
    """Make the package importable on the executors, once per application.

    Does nothing if the package was loaded from an archive (e.g. via ``--py-files``), as it is already distributed.
    """
    sc = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{temporary_folder(spark)}/{_ARCHIVE_NAME}"
    folders.write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Distribute the package to the executors and apply ``func`` with ``mapInArrow``."""
    distribute_package(df.sparkSession)

    def iter_and_release_memory(batches: Batches) -> Batches:
        # Workers are reused across tasks, and Arrow's memory pool would otherwise hold on to its peak allocation.
        for batch in batches:
            yield batch
            pa.default_memory_pool().release_unused()

    return df.mapInArrow(lambda batches: func(iter_and_release_memory(batches)), schema)


def map_records(
    df: DataFrame,
    func: Callable[[Iterable[Record]], Iterable[Record]],
    schema: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Apply ``func`` to each partition's records via ``map_batches``, emitting ``batch_size`` rows at a time."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for records in batched(
            func(record for batch in batches for record in batch.to_pylist()),
            batch_size,
        ):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return map_batches(df, process_partition, spark_schema)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Distribute the package to the executors and wrap ``func`` with ``arrow_udf``."""
    distribute_package(spark)
    return arrow_udf(func, return_type)


def column_ddl(df: DataFrame, name: str) -> str:
    """Return a column's DDL, for declaring a pass-through column in an output schema."""
    return f"`{name}` {df.select(name).dtypes[0][1]}"


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation in the query plan, so reading it starts no Python task."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def bounded_sample(
    df: DataFrame, key_cols: Sequence[str], max_rows: int, row_count: int | None = None
) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by hashing ``key_cols``, dropping most before any shuffle."""
    row_count = df.count() if row_count is None else row_count
    sampled_df = df.where(
        in_sample(
            *key_cols,
            rate=min(1.0, 2 * (max_rows + 16) / max(row_count, 1)),
            seed=_SAMPLE_SEED,
        )
    )
    return sampled_df.orderBy(seeded_random_int(*key_cols, seed=_SAMPLE_SEED)).limit(
        max_rows
    )


def iter_row_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices of a string or binary column, each holding at most ``max_bytes`` or one oversized row."""
    end_offsets = np.cumsum(
        pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def split_batches(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches to bound working memory. Each holds at most ``max_bytes`` of ``column``, or one oversized row."""
    for batch in batches:
        for row_slice in iter_row_slices(batch[column], max_bytes):
            yield batch[row_slice]


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary column. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary column from the slices of ``data`` between consecutive ``offsets``."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_list_column(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
