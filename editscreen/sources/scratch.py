"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from editscreen.sources import folders


def get_scratch_root(spark: SparkSession) -> str:
    """Return the library's subfolder of the checkpoint directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = tempfile.mkdtemp(prefix="editscreen-")
    # MLlib only truncates lineage during boosting if the SparkContext itself has a checkpoint directory.
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/editscreen"


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique default output path for a job. It is not deleted when the application exits."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> str:
    """Create an empty folder for intermediate data that is deleted when the application exits."""
    return folders.temporary_subfolder(spark, get_scratch_root(spark))


def scoped_temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide an empty folder scoped to a ``with`` block, for jobs that may run for months."""
    return folders.borrowed_subfolder(spark, get_scratch_root(spark))


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The data is written to shared storage so that it survives executor loss, and as Parquet so
    that later reads benefit from column and partition pruning.
    """
    spark = df.sparkSession
    folder = temporary_folder(spark)
    df.write.parquet(folder, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(folder)


class IterativeMaterializer:
    """Materialize an iteratively updated DataFrame, deleting each version once the next has been written."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = temporary_folder(spark)
        self._own = folders.OwnedFolders(spark)

    def replace(self, df: DataFrame) -> DataFrame:
        """Materialize and return the next version. Earlier versions can no longer be read."""
        version_path = f"{self._folder}/{uuid.uuid4().hex}"
        self._own.write_once(version_path, df.write.parquet)
        self._own.keep_only({version_path})
        return self._spark.read.schema(df.schema).parquet(version_path)
