"""Reading the stored Parquet tables the jobs start from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_records(spark: SparkSession, base_dir: str, name: str, source: str) -> DataFrame:
    """The records of one source file from a table that holds several, one struct column each."""
    return read_table(spark, base_dir, name).where(F.col(source).isNotNull()).select(f"{source}.*")
