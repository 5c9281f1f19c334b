"""Writing results as text or CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.operators.ordering import global_sort


def sink_tsv(df: DataFrame, path: str, columns: Sequence[str], order: Sequence[Column | str] = ()) -> None:
    """Write one 'col1 TAB col2 ...' line per row; fails if ``path`` exists. NULL is an empty field.

    With ``order`` the lines are globally sorted (range-partitioned) so that part
    files read in name order give the sorted sequence.
    """
    out = global_sort(df, order) if order else df
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")
    out.select(line).write.mode("errorifexists").text(path)


def sink_sorted_text(
    df: DataFrame,
    path: str,
    columns: Sequence[str],
    order: Sequence[Column | str] = (),
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write one delimited line per row, ordered by ``order`` across part files.

    Without ``order`` the rows are written in the order ``df`` already has (for a
    result sorted with ``kestrel.operators.ordering.global_sort``).
    """
    line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]).alias("value")
    out = global_sort(df, order) if order else df
    out.select(line).write.mode(mode).text(path)


def sink_csv(df: DataFrame, path: str, order: Sequence[Column | str] = ()) -> None:
    """Write headerless CSV, replacing existing output. Values are written unchanged:
    leading and trailing blanks are kept, NULL is an empty field. With ``order`` the
    rows are sorted across part files; without it they keep the order ``df`` has."""
    out = global_sort(df, order) if order else df
    out.write.mode("overwrite").option("header", "false").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)


def sink_iteration_snapshot(state: DataFrame, path: str, iteration: int) -> None:
    """Write one search-state snapshot to ``<path>/iter-<iteration>`` as CSV; fails if it exists, so that
    snapshots of two searches never mix."""
    state.write.mode("errorifexists").option("header", "false").option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(f"{path}/iter-{iteration}")


def sink_path(path_rows: DataFrame, path: str) -> None:
    """Write a path (columns step, node) as one node per line, source first; fails if ``path`` exists."""
    path_rows.orderBy("step").select(F.col("node").cast("string").alias("value")).write.mode("errorifexists").text(path)
