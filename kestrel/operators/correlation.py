"""Correlation and regression between two per-point quantities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.stats import pearson_r, round_half_away


def moments(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, sum_x, sum_y (64-bit), sum_xx, sum_yy, sum_xy (double).

    A single aggregation pass: each task folds its points into partial sums and
    only those partial rows are exchanged. No points give n = 0 and zero sums.
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    return points.agg(
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(x).cast("bigint"), F.lit(0).cast("bigint")).alias("sum_x"),
        F.coalesce(F.sum(y).cast("bigint"), F.lit(0).cast("bigint")).alias("sum_y"),
        F.coalesce(F.sum(xd * xd), F.lit(0.0)).alias("sum_xx"),
        F.coalesce(F.sum(yd * yd), F.lit(0.0)).alias("sum_yy"),
        F.coalesce(F.sum(xd * yd), F.lit(0.0)).alias("sum_xy"),
    )


def rounded_correlation(r: Column) -> list[Column]:
    """r and r_squared (from the unrounded r), both rounded to 6 places."""
    return [round_half_away(r, 6).alias("r"), round_half_away(r * r, 6).alias("r_squared")]


def correlation(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row: r and r_squared; NULL when there are fewer than two points or a variance is zero."""
    return points.agg(pearson_r(x, y).alias("_r")).select(*rounded_correlation(F.col("_r")))


def regression(points: DataFrame, x: str, y: str) -> DataFrame:
    """One row: n, slope and intercept of the least-squares line y = slope*x + intercept,
    and the unrounded Pearson r. Slope and intercept are NULL when n < 2 or x is constant."""
    slope = F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0), F.covar_pop(x, y) / F.var_pop(x))
    fitted = points.agg(
        F.count(F.lit(1)).alias("n"), slope.alias("slope"), F.avg(x).alias("_x"), F.avg(y).alias("_y"), pearson_r(x, y).alias("r")
    )
    return fitted.select("n", "slope", (F.col("_y") - F.col("slope") * F.col("_x")).alias("intercept"), "r")
