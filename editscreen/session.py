"""Spark session setup, and the session configuration that sizes the library's joins and shuffles."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.editscreen.broadcastBytes"
MIN_SLICE_ROWS = "spark.editscreen.minSliceRows"
BATCH_BYTES = "spark.editscreen.batchBytes"
STEP_ROWS = "spark.editscreen.stepRows"
STATE_PARTITIONS = "spark.editscreen.statePartitions"

# JSON objects may contain duplicate keys. Spark only allows them through this session config, not a parser option.
ALLOW_DUPLICATE_JSON_KEYS = "spark.sql.variant.allowDuplicateKeys"

_SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    ALLOW_DUPLICATE_JSON_KEYS: "true",
    # Recording the Python call site of every Column operation takes longer than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch uses more generated classes than the default cache size of 100, so each batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

Result = TypeVar("Result")


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. Omit ``master`` under ``spark-submit``, which sets it."""
    builder = SparkSession.builder.appName("editscreen").config(
        map={**_SESSION_DEFAULTS, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def prepare_for_decoding(spark: SparkSession) -> SparkSession:
    """Configure a session not created by ``build_session`` to decode JSON lines. Intended for entry points."""
    spark.conf.set(ALLOW_DUPLICATE_JSON_KEYS, "true")
    return spark


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone a session and apply config overrides without affecting the caller's own queries."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        # A builder can leave SparkContext configs on a session, where they have no effect and cannot be set.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    for key, value in overrides.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum raw size in bytes of a single broadcast (32 MiB by default)."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def fits_broadcast(spark: SparkSession, payload_bytes: int) -> bool:
    """Return whether a table of the given raw size is small enough to broadcast."""
    return payload_bytes <= broadcast_bytes(spark)


def min_slice_rows(spark: SparkSession) -> int:
    """Return the row count below which a key is not worth splitting across tasks."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "20000"))


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch of a file source (128 MiB per core by default)."""
    return int(
        spark.conf.get(
            BATCH_BYTES, str(128 * 2**20 * spark.sparkContext.defaultParallelism)
        )
    )


def step_rows(spark: SparkSession) -> int:
    """Return the approximate row limit per backlog range (two million per shuffle partition by default)."""
    return int(spark.conf.get(STEP_ROWS, str(2_000_000 * shuffle_partitions(spark))))


def state_partitions(spark: SparkSession) -> int:
    """Return a new run's number of state store partitions, which cannot change later (one per core by default)."""
    return int(
        spark.conf.get(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism))
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order.

    The actions inherit the caller's job group, so cancelling the caller cancels them too.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
