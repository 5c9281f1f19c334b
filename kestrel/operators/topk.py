"""Top rows per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int = 1,
    rank_col: str | None = None,
) -> DataFrame:
    """The first ``k`` rows of each group under the total order ``order``.

    ``order`` must break every tie for the result to be deterministic. Spark plans
    ``row_number() <= k`` with a partial group limit before the shuffle, so each
    task sends at most ``k`` rows per group however large the group is.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    name = rank_col or "_rank"
    w = Window.partitionBy(*group).orderBy(*order)
    ranked = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
    return ranked if rank_col else ranked.drop(name)


def rows_at_group_max(df: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Every row whose ``value`` equals the largest non-NULL ``value`` of its group (ties kept).

    Groups whose values are all NULL give no rows.
    """
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    return (
        df.where(F.col(value).isNotNull())
        .withColumn("_rank", F.rank().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )
