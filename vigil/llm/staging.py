"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vigil.session import new_run_dir


def staged(df: DataFrame, job: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    Later steps start from the written table: its lineage is cut, a lost
    executor costs nothing that was already computed, and a join on it gets a
    plain shuffle whose skewed partitions Spark can split. ``folder`` is a new one by default.
    """
    path = folder or new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for a table that nothing reads afterwards; it is deleted at the end."""
    folder = new_run_dir(spark, job)
    try:
        yield folder
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
