"""End-to-end jobs over files: read input paths, compute, write output paths.

These are the command-line entry points (see ``kestrel.__main__``). Each reads
its input with a source from ``kestrel.sources``, runs a plan from
``kestrel.plans`` and writes with a sink, so the same computation serves raw
files here and Parquet tables elsewhere.
"""

import logging
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import DEFAULT_MAX_HOPS, backtrack_paths, destinations, snapshot_state
from kestrel.operators.lineage import materialize
from kestrel.operators.parse import parse_adjacency, parse_json_strict
from kestrel.plans import comments, graph, pageviews, weather, weblogs, words
from kestrel.sources.connector import FILE_FORMATS, scan_connector_table
from kestrel.sources.csv import OBSERVATION_SCHEMA, OBSERVATION_SCHEMA_6, scan_csv
from kestrel.sources.sinks import sink_csv, sink_iteration_snapshot, sink_path, sink_sorted_text, sink_tsv
from kestrel.sources.text import scan_text

log = logging.getLogger("kestrel.jobs")

# File name of the link list inside the shortest-path job's input folder.
LINKS_FILE = "links-simple-sorted.txt"


def _identified(lines: DataFrame) -> DataFrame:
    """(line_id, value) from (file, value): the id holds the file, the line and its occurrence number.

    Equal lines of a file are told apart by number only, so the ids are the same however
    Spark splits the files.
    """
    counted = lines.groupBy("file", "value").agg(F.count(F.lit(1)).alias("n"))
    copies = counted.select("file", "value", F.explode(F.sequence(F.lit(1), "n")).alias("copy"))
    return copies.select(F.to_json(F.struct("file", "copy", "value")).alias("line_id"), "value")


def word_count_job(spark: SparkSession, inputs: str, output: str) -> None:
    """word TAB count lines in word order; fails if ``output`` exists."""
    counts = words.word_count(scan_text(spark, inputs))
    sink_tsv(counts, output, ["word", "count"], order=["word"])


def _counted(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, with its row count collected by whichever job reads it."""
    seen = Observation(name)
    return df.observe(seen, F.count(F.lit(1)).alias("rows")), seen


def subreddit_average_job(spark: SparkSession, inputs: str, output: str) -> int:
    """subreddit TAB mean lines in subreddit order. Returns and logs the number of skipped lines,
    counted in the same pass that computes the means."""
    lines, total = _counted(scan_text(spark, inputs), "comment lines")
    parsed, good = _counted(parse_json_strict(lines, keep=()), "usable comment lines")
    means = comments.score_stats(parsed).select("subreddit", "avg_score")
    sink_tsv(means, output, ["subreddit", "avg_score"], order=["subreddit"])
    skipped = total.get["rows"] - good.get["rows"]
    if skipped:
        log.warning("skipped %d comment lines that are not usable JSON records", skipped)
    return skipped


def relative_score_job(spark: SparkSession, inputs: str, output: str, on_bad: str = "fail") -> None:
    """relative_score TAB author lines, best first, then by author."""
    # The result is already sorted, best first, then by author.
    result = comments.relative_score(scan_text(spark, inputs), on_bad=on_bad)
    sink_sorted_text(result, output, ["relative_score", "author"])


def _observations(spark: SparkSession, inputs: str, columns: int) -> DataFrame:
    if columns not in (6, 8):
        raise ValueError("columns must be 6 or 8")
    return scan_csv(spark, inputs, OBSERVATION_SCHEMA if columns == 8 else OBSERVATION_SCHEMA_6)


def daily_max_range_job(spark: SparkSession, inputs: str, output: str, columns: int = 6) -> None:
    """Headerless CSV (date, station, range) ordered by range descending, then date and station; replaces output."""
    obs = _observations(spark, inputs, columns)
    sink_csv(weather.daily_max_range(obs), output)


def daily_max_range_sql_job(spark: SparkSession, inputs: str, output: str, columns: int = 8) -> None:
    """The same output, answered with SQL over a named view of the readings."""
    obs = _observations(spark, inputs, columns)
    sink_csv(weather.daily_max_range_sql(obs), output)


def hourly_top_page_job(spark: SparkSession, inputs: str, output: str) -> None:
    """hour TAB views TAB title lines; a malformed line fails the job."""
    result = pageviews.hourly_top_page(scan_text(spark, inputs))
    sink_tsv(result, output, ["hour", "views", "title"], order=["hour"])


def log_correlation_job(spark: SparkSession, inputs: str) -> tuple[float | None, float | None]:
    """Print and return r and r squared for the access-log lines under ``inputs``."""
    row = weblogs.log_correlation(scan_text(spark, inputs)).first()
    print(f"r = {row['r']}")
    print(f"r^2 = {row['r_squared']}")
    return row["r"], row["r_squared"]


def table_correlation_job(
    spark: SparkSession, keyspace: str, table: str, source_format: str = "org.apache.spark.sql.cassandra", options=None
) -> tuple[float | None, float | None]:
    """Print and return r and r squared over a keyed request table read by keyspace and name."""
    records = scan_connector_table(spark, source_format, keyspace, table, ["host", "bytes"], options)
    row = weblogs.table_correlation(records).first()
    print(f"r = {row['r']}")
    print(f"r^2 = {row['r_squared']}")
    return row["r"], row["r_squared"]


def append_new_requests(rows: DataFrame, path: str, source_format: str = "parquet", options=None) -> None:
    """Add the ``rows`` whose (host, id) the file-backed table at ``path`` doesn't hold yet; it is created if missing."""
    opts = dict(options or {})
    try:
        stored = rows.sparkSession.read.format(source_format).options(**opts).load(path).select("host", "id")
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        rows = rows.join(stored, ["host", "id"], "left_anti")
    rows.write.format(source_format).options(**opts).mode("append").save(path)


def store_log_lines(lines: DataFrame, store: Callable[[DataFrame], None]) -> int:
    """Hand the request rows of (line_id, value) access-log lines to ``store``; returns and logs how many lines were dropped.

    Both counts are taken by the job that stores the rows."""
    lines, total = _counted(lines, "access-log lines")
    rows, kept = _counted(weblogs.log_table_rows(lines), "stored requests")
    store(rows)
    dropped = total.get["rows"] - kept.get["rows"]
    log.warning("dropped %d access-log lines that do not match the log format", dropped)
    return dropped


def load_log_table_job(
    spark: SparkSession,
    inputs: str,
    keyspace: str,
    table: str,
    source_format: str = "org.apache.spark.sql.cassandra",
    options=None,
) -> int:
    """Parse access-log lines and store them in the keyed table (host, id); returns the dropped-line count.

    Ids derive from each line's file, text and occurrence number, so rerunning over the
    same files writes the same keys: a keyed store overwrites them, and a file
    table only gains the requests it doesn't hold yet. Requests of other files stay.
    """
    # Lines end at LF alone, so a carriage return before it belongs to the line, which then doesn't match.
    text = spark.read.text(inputs, lineSep="\n").select("value", F.col("_metadata.file_path").alias("file"))
    opts = dict(options or {})
    if source_format.lower() in FILE_FORMATS:
        pattern = opts.pop("path_pattern", "{root}/{keyspace}/{table}")
        path = pattern.format(root=opts.pop("root", ""), keyspace=keyspace, table=table)
        return store_log_lines(_identified(text), lambda rows: append_new_requests(rows, path, source_format, opts))
    return store_log_lines(
        _identified(text),
        lambda rows: rows.write.format(source_format).options(**opts).option("keyspace", keyspace).option("table", table).mode("append").save(),
    )


def shortest_path_job(
    spark: SparkSession, inputs: str, output: str, source: int, dest: int, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """Search from ``source`` toward ``dest``; write ``iter-<i>`` after each round and ``path``.

    Reads ``links-simple-sorted.txt`` (a file, or a folder of part files) from the ``inputs`` folder. The path file
    holds one node per line, source first; it is empty when ``dest`` is not
    reached within ``max_hops``.
    """
    adjacency = materialize(parse_adjacency(scan_text(spark, os.path.join(inputs, LINKS_FILE))), name="adjacency")
    line_nodes = adjacency.select("node")

    def snapshot(i: int, layers: list[DataFrame]) -> None:
        reached = layers[0]
        for layer in layers[1:]:
            reached = reached.unionByName(layer)
        sink_iteration_snapshot(snapshot_state(line_nodes, reached), output, i)

    result = graph.search_to(adjacency, source, dest, max_hops, on_round=snapshot)
    path = backtrack_paths(result.layers, destinations(spark, [dest])).select("step", "node")
    sink_path(path, os.path.join(output, "path"))
    return path
