"""Streaming jobs over folders of appended input files.

Each ``start_*`` function starts a streaming query and returns it; with
``available_now=True`` it processes everything present and stops, otherwise it
keeps running. ``read_*`` functions return the current result from the
job's output table. ``checkpoint`` folders must be on shared, reliable storage.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kestrel.functions.logs import ACCESS_LOG_PATTERN
from kestrel.functions.text import words
from kestrel.operators.correlation import correlation
from kestrel.operators.parse import (
    parse_access_log,
    parse_access_log_rejects,
    parse_json_rejects,
    parse_json_strict,
    parse_pagecounts,
)
from kestrel.operators.topk import rows_at_group_max
from kestrel.plans.pageviews import content_pages
from kestrel.plans.visits import DEFAULT_GAP, joined_sessions, requests_by_slot, timed_requests
from kestrel.plans.weather import usable_readings
from kestrel.plans.weblogs import log_table_rows
from kestrel.sources.csv import OBSERVATION_SCHEMA
from kestrel.streaming.versioned import read_latest, read_latest_single, upsert_writer

LINE_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("value", T.StringType())])
CORPUS_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("value", T.StringType()),
    ]
)


def line_stream(
    spark: SparkSession, source: str, schema: T.StructType = LINE_SCHEMA, files_per_batch: int | None = None, fmt: str = "parquet"
) -> DataFrame:
    """New files of ``source`` as a stream of rows; ``files_per_batch`` bounds each micro-batch."""
    reader = spark.readStream.schema(schema).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "csv":
        reader = reader.option("header", "false").option("mode", "PERMISSIVE")
    return reader.load(source)


def _start(df: DataFrame, writer, checkpoint: str, available_now: bool, mode: str = "update", name: str | None = None) -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(writer).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# --- word counts ------------------------------------------------------------------------


def start_word_count(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running (word, count) over text lines; each batch upserts the words whose counts changed."""
    lines = line_stream(spark, source, CORPUS_SCHEMA, files_per_batch)
    counts = lines.select(F.explode(words(F.col("value"))).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )
    return _start(counts, upsert_writer(table), checkpoint, available_now)


def read_word_count(spark: SparkSession, table: str) -> DataFrame:
    return read_latest_single(spark, table, ["word"], ["count"])


# --- subreddit averages -----------------------------------------------------------------


def start_subreddit_average(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Running count and score total per subreddit over strictly parsed comment lines,
    plus a second query that sets rejected lines aside in ``quarantine`` with their reason."""
    lines = line_stream(spark, source, LINE_SCHEMA, files_per_batch)
    stats = (
        parse_json_strict(lines, keep=())
        .groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("score").cast("bigint").alias("score_total"))
    )
    q1 = _start(stats, upsert_writer(table), os.path.join(checkpoint, "stats"), available_now)
    rejects = parse_json_rejects(line_stream(spark, source, LINE_SCHEMA, files_per_batch))
    w = rejects.writeStream.outputMode("append").format("parquet").option("path", quarantine)
    w = w.option("checkpointLocation", os.path.join(checkpoint, "quarantine"))
    q2 = (w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")).start()
    return q1, q2


def read_subreddit_average(spark: SparkSession, table: str) -> DataFrame:
    latest = read_latest_single(spark, table, ["subreddit"], ["comments", "score_total"])
    return latest.select("subreddit", (F.col("score_total") / F.col("comments")).alias("avg_score"))


# --- hourly top page --------------------------------------------------------------------


def start_hourly_top_page(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    lang: str = "en",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Current most-viewed content page per hour. The state per hour is the best
    (views, title) seen so far, ordered by views descending then title ascending via
    the key (bitwise NOT views, title), so a late line for an old hour still updates it."""
    lines = line_stream(spark, source, LINE_SCHEMA, files_per_batch)
    pages = content_pages(parse_pagecounts(lines, on_bad="fail", keep=()).where(F.col("lang") == lang))
    best = pages.groupBy("hour").agg(F.min(F.struct(F.bitwise_not("views").alias("k"), "title")).alias("best"))
    winners = best.select("hour", F.bitwise_not("best.k").alias("views"), F.col("best.title").alias("title"))
    return _start(winners, upsert_writer(table), checkpoint, available_now)


def read_hourly_top_page(spark: SparkSession, table: str) -> DataFrame:
    return read_latest_single(spark, table, ["hour"], ["views", "title"]).select("hour", "views", "title")


# --- host totals and correlation ----------------------------------------------------------


def start_host_totals(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Running (host, requests, bytes). Dropped lines are counted in the query's observed
    metrics (``lastProgress['observedMetrics']['access_log_lines']``)."""
    lines = line_stream(spark, source, LINE_SCHEMA, files_per_batch)
    observed = lines.observe(
        "access_log_lines",
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.coalesce(F.col("value").rlike(ACCESS_LOG_PATTERN), F.lit(False))).alias("dropped"),
    )
    totals = (
        parse_access_log(observed, keep=())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
    )
    return _start(totals, upsert_writer(table), checkpoint, available_now)


def read_host_totals(spark: SparkSession, table: str) -> DataFrame:
    return read_latest_single(spark, table, ["host"], ["requests", "bytes"]).select("host", "requests", "bytes")


def start_log_correlation(
    spark: SparkSession, source: str, table: str, checkpoint: str, files_per_batch: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Keep the totals current that the host correlation is computed from (see ``start_host_totals``)."""
    return start_host_totals(spark, source, table, checkpoint, files_per_batch, available_now)


def read_stream_correlation(spark: SparkSession, table: str) -> DataFrame:
    """(r, r_squared) over the current per-host totals."""
    return correlation(read_host_totals(spark, table), "requests", "bytes")


# --- visits ---------------------------------------------------------------------------------


def start_log_sessions(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    gap: int = DEFAULT_GAP,
    delay: str = "31 days",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Each host's requests per slot of ``gap`` seconds, kept current as access-log lines arrive.

    A slot's sums stay in memory until the newest request is ``delay`` past its end, after which
    no line that counts can change them. Lines later than that may be dropped. ``read_log_sessions``
    joins the slots into visits, so a late request can also close the gap between two of them.
    """
    lines = line_stream(spark, source, LINE_SCHEMA, files_per_batch)
    # Watermarks need a point in time, so the clock of the log is read as UTC.
    utc = F.concat(F.col("time").cast("string"), F.lit("Z")).cast("timestamp")
    requests = timed_requests(lines).withColumn("clock", utc).withWatermark("clock", delay)
    return _start(requests_by_slot(requests, gap, clock="clock"), upsert_writer(table), checkpoint, available_now)


def read_log_sessions(spark: SparkSession, table: str, gap: int = DEFAULT_GAP) -> DataFrame:
    """(host, started, ended, requests, bytes): all visits so far, unfinished ones too."""
    slots = read_latest_single(spark, table, ["host", "slot"], ["started", "ended", "requests", "bytes"])
    return joined_sessions(slots, gap)


# --- keyed log table ----------------------------------------------------------------------


def start_log_table_upsert(
    spark: SparkSession,
    source: str,
    table: str,
    quarantine: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Parse arriving access-log lines into keyed rows (host, id, datetime, path, bytes)
    and store each micro-batch once; non-matching lines go to ``quarantine``.

    Ids derive from line ids, so a replayed batch rewrites the same keys. Both results are read from the
    batch's files, as a copy of its lines in memory would be several times as large.
    """
    lines = line_stream(spark, source, LINE_SCHEMA, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        log_table_rows(batch).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        parse_access_log_rejects(batch).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")

    return _start(lines, write, checkpoint, available_now, mode="append")


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    rows = read_latest(spark, table, ["host", "id"])
    return rows.select("host", "id", "datetime", "path", "bytes")


# --- daily widest temperature range -------------------------------------------------------


def start_daily_max_range(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    fmt: str = "csv",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep every station-day's TMIN and TMAX readings as state until partners arrive.

    Each micro-batch rewrites the pair ranges of the station-days it touched, as a
    new version of those keys. Readings with a NULL value are left out: their
    pairs have NULL ranges, which never reach a daily maximum.
    """
    readings = usable_readings(line_stream(spark, source, OBSERVATION_SCHEMA, files_per_batch, fmt=fmt)).where(
        F.col("value").isNotNull()
    )
    per_day = readings.groupBy("station", "date").agg(
        F.collect_list(F.when(F.col("observation") == "TMIN", F.col("value"))).alias("tmin"),
        F.collect_list(F.when(F.col("observation") == "TMAX", F.col("value"))).alias("tmax"),
    )

    def pairs(batch: DataFrame) -> DataFrame:
        # A station-day with no pair yet still records a version, so older pairs never linger.
        lo = batch.select("station", "date", "tmax", F.explode_outer("tmin").alias("vmin"))
        both = lo.select("station", "date", "vmin", F.explode_outer("tmax").alias("vmax"))
        return both.select("station", "date", F.round(F.col("vmax") / 10 - F.col("vmin") / 10, 1).alias("range"))

    return _start(per_day, upsert_writer(table, pairs), checkpoint, available_now)


def read_daily_max_range(spark: SparkSession, table: str) -> DataFrame:
    ranges = read_latest(spark, table, ["station", "date"])
    return rows_at_group_max(ranges, ["date"], "range").select("date", "station", "range")
