"""Visits to a web site: the requests of one client host that follow each other closely.

A visit ends where more than ``gap`` passes before the host's next request. Time is cut into slots as long as the
gap. Two requests of a host in one slot always belong to the same visit, so each task adds up its own requests per host and
slot first. What is left, at most one row per host and slot, is joined across the cuts. A host that makes a
large share of all requests is therefore no hot key.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.logs import log_timestamp
from kestrel.operators.lineage import materialize
from kestrel.operators.parse import parse_access_log
from kestrel.plans.weblogs import PARSE_ACCESS_LOG_SQL
from kestrel.sources.tables import read_table

# Longest silence within a visit, in seconds.
DEFAULT_GAP = 30 * 60


def timed_requests(lines: DataFrame, keep=()) -> DataFrame:
    """(keep..., host, time, path, bytes) of matching access-log lines with a valid time of day and date."""
    parsed = parse_access_log(lines, keep=keep)
    # Bound by a generator, so that each stamp is parsed once, not again by every filter and expression that uses it.
    time = F.explode(F.array(log_timestamp(F.col("datetime")))).alias("time")
    timed = parsed.select(*keep, "host", time, "path", "bytes")
    return timed.where(F.col("time").isNotNull())


def slot(time: Column | str, gap: int) -> Column:
    """The slot of ``gap`` seconds that ``time`` falls into, as (start, end)."""
    if gap < 1:
        raise ValueError("gap must be at least one second")
    return F.window(time, f"{gap} seconds")


def requests_by_slot(requests: DataFrame, gap: int = DEFAULT_GAP, clock: str = "time") -> DataFrame:
    """(host, slot, started, ended, requests, bytes): first and last time, number and size of a host's requests in each slot.

    ``clock`` is the column that slots are cut by.
    """
    return requests.groupBy("host", slot(clock, gap).alias("slot")).agg(
        F.min("time").alias("started"),
        F.max("time").alias("ended"),
        F.count(F.lit(1)).alias("requests"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def joined_sessions(slots: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """(host, started, ended, requests, bytes): one row per visit, from the rows of ``requests_by_slot``."""
    in_time = Window.partitionBy("host").orderBy("started")
    silence = F.col("started") - F.lag("ended").over(in_time)
    begins = F.coalesce(silence > F.make_dt_interval(secs=F.lit(gap)), F.lit(True))
    numbered = slots.withColumn("_begins", begins.cast("int")).withColumn("_visit", F.sum("_begins").over(in_time))
    return (
        numbered.groupBy("host", "_visit")
        .agg(
            F.min("started").alias("started"),
            F.max("ended").alias("ended"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
        .drop("_visit")
    )


def log_sessions(lines: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """(host, started, ended, requests, bytes): each host's visits, ``gap`` seconds being the longest silence within one."""
    return joined_sessions(requests_by_slot(timed_requests(lines), gap), gap)


def page_transitions(lines: DataFrame, gap: int = DEFAULT_GAP) -> DataFrame:
    """(from_page, to_page, transitions, share): how often a host's next page after ``from_page`` is ``to_page``.

    A page is a path up to its first '?' that ends in '/' or '.html'. Requests of a host at the same time
    follow each other by line id. ``share`` is the part of all steps from ``from_page``.

    Steps within a slot and those across the cuts between slots are found separately: a next page at most ``gap`` away lies
    in the same slot or the one after.
    """
    requests = timed_requests(lines, keep=("line_id",))
    page = F.substring_index("path", "?", 1)
    views = requests.select("host", "time", "line_id", page.alias("page"), slot("time", gap).alias("slot")).where(
        F.col("page").endswith("/") | F.col("page").endswith(".html")
    )
    views = materialize(views, name="page-views")
    order = ["time", "line_id"]
    inside = Window.partitionBy("host", "slot").orderBy(*order)
    steps = views.select(F.col("page").alias("from_page"), F.lead("page").over(inside).alias("to_page")).where("to_page IS NOT NULL")

    at = F.struct(*order, "page")
    edges = views.groupBy("host", "slot").agg(F.min(at).alias("first"), F.max(at).alias("last"))
    following = F.lead("first").over(Window.partitionBy("host").orderBy("slot"))
    near = F.col("next.time") - F.col("last.time") <= F.make_dt_interval(secs=F.lit(gap))
    across = edges.withColumn("next", following).where(near).select(
        F.col("last.page").alias("from_page"), F.col("next.page").alias("to_page")
    )

    counts = materialize(
        steps.unionByName(across).groupBy("from_page", "to_page").agg(F.count(F.lit(1)).alias("transitions")), name="transitions"
    )
    totals = counts.groupBy("from_page").agg(F.sum("transitions").alias("_all"))
    return counts.join(totals, "from_page").select(
        "from_page", "to_page", "transitions", (F.col("transitions") / F.col("_all")).alias("share")
    )


def log_sessions_at(spark: SparkSession, folder: str) -> DataFrame:
    """``log_sessions`` over the tables in ``folder``."""
    return log_sessions(read_table(spark, folder, "access_log_lines"))


def page_transitions_at(spark: SparkSession, folder: str) -> DataFrame:
    """``page_transitions`` over the tables in ``folder``."""
    return page_transitions(read_table(spark, folder, "access_log_lines"))


_TIMED_SQL = f"""
    SELECT * FROM (
        SELECT line_id, host, path, bytes, CAST(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS time
        FROM ({PARSE_ACCESS_LOG_SQL})
    ) WHERE time IS NOT NULL
"""

LOG_SESSIONS_SQL = f"""
    SELECT host, min(time) AS started, max(time) AS ended, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
    FROM (
        SELECT *, sum(begins) OVER (PARTITION BY host ORDER BY time, line_id) AS visit FROM (
            SELECT *, CASE WHEN time - lag(time) OVER (PARTITION BY host ORDER BY time, line_id) <= INTERVAL 30 MINUTE
                           THEN 0 ELSE 1 END AS begins
            FROM ({_TIMED_SQL})
        )
    ) GROUP BY host, visit
"""

PAGE_TRANSITIONS_SQL = f"""
    WITH pages AS (
        SELECT * FROM (SELECT host, time, line_id, split_part(path, '?', 1) AS page FROM ({_TIMED_SQL}))
        WHERE page LIKE '%/' OR page LIKE '%.html'
    ),
    steps AS (
        SELECT page AS from_page, lead(page) OVER w AS to_page, lead(time) OVER w - time AS silence
        FROM pages WINDOW w AS (PARTITION BY host ORDER BY time, line_id)
    )
    SELECT from_page, to_page, count(*)::BIGINT AS transitions,
           count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
    FROM steps WHERE silence <= INTERVAL 30 MINUTE GROUP BY from_page, to_page
"""
