"""Rounding and statistics of groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(x: Column, places: int) -> Column:
    """Round half away from zero (Spark's ``round`` uses HALF_UP, which is exactly that)."""
    return F.round(x, places)


def pearson_r(x: Column | str, y: Column | str) -> Column:
    """Aggregate: the Pearson correlation of ``x`` and ``y``; NULL with fewer than two points or a zero variance.

    Spark keeps central moments, so equal values give a variance of exactly zero, which
    differences of large sums don't.
    """
    return F.when(
        (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0),
        F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y)),
    )
