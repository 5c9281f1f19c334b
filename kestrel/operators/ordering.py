"""Global ordering that stays balanced when many rows share a sort key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def global_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """``df`` sorted by ``order`` across all partitions.

    A global sort range-partitions on its keys, and a range partitioner cannot
    split a run of equal keys, so a key shared by a large share of the rows would
    land in one task. A unique row id appended as the last sort key lets the
    partitioner split such runs; it only orders rows that ``order`` leaves tied.
    """
    return df.withColumn("_seq", F.monotonically_increasing_id()).orderBy(*order, F.col("_seq")).drop("_seq")
