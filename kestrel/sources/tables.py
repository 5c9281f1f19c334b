"""Named Parquet tables in a folder (one ``<name>.parquet`` per table)."""

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

