"""Read the Parquet tables in a data folder using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from editscreen import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLES``."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def repartition_if_needed(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame by its first column if it has so few partitions that at least half the cores would idle.

    Large DataFrames already have enough partitions and are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, df[0])
        if df.rdd.getNumPartitions() <= num_cores // 2
        else df
    )


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text and repartition it if needed, since parsing costs far more than the shuffle."""
    return repartition_if_needed(read_table(spark, data_dir, name))
