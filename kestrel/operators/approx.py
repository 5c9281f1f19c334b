"""Approximate aggregates: distinct counts and quantiles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(col: Column | str, rsd: float = 0.01) -> Column:
    """HyperLogLog++ estimate of the distinct non-NULL values, with relative standard deviation ``rsd``.

    Each task builds a fixed-size sketch and only the sketches are merged.
    """
    return F.approx_count_distinct(col, rsd).cast("double")


def approx_quantiles(df: DataFrame, value: str, quantiles: Sequence[float], accuracy: int = 10_000) -> DataFrame:
    """One row per requested quantile: (quantile, value) with rank error at most 1/accuracy of the rows.

    Uses mergeable Greenwald-Khanna summaries, so memory is bounded by ``accuracy``
    per task regardless of the number of rows.
    """
    qs = [float(q) for q in quantiles]
    est = df.agg(F.percentile_approx(value, qs, accuracy).alias("_v"))
    return est.select(
        F.posexplode(F.array(*[F.lit(q) for q in qs])).alias("_i", "quantile"), F.col("_v")
    ).select(F.col("quantile"), F.get(F.col("_v"), F.col("_i")).alias(value))

