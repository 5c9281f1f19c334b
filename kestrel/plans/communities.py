"""How forum groups hang together: the authors they share, and the threads in them."""

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.lineage import materialize
from kestrel.operators.overlap import shared_members
from kestrel.operators.parse import parse_json_strings
from kestrel.sources.tables import read_table

# The author name that stands for everyone whose account is gone.
DELETED_AUTHOR = "[deleted]"


def related_subreddits(lines: DataFrame) -> DataFrame:
    """(subreddit_a, subreddit_b, shared, similarity) for every two subreddits with a common author.

    ``shared`` is the number of common authors, ``similarity`` their part of all authors of the two. Lines count if
    subreddit and author are JSON strings, whatever their score. The deleted author is no one.
    """
    comments = parse_json_strings(lines, ["subreddit", "author"], keep=())
    members = comments.where(F.col("author") != DELETED_AUTHOR).distinct()
    pairs, sizes = shared_members(members, group="subreddit", member="author")
    a = sizes.select(F.col("subreddit").alias("subreddit_a"), F.col("members").alias("_a"))
    b = sizes.select(F.col("subreddit").alias("subreddit_b"), F.col("members").alias("_b"))
    named = pairs.withColumnsRenamed({"first": "subreddit_a", "second": "subreddit_b"})
    return named.join(a, "subreddit_a").join(b, "subreddit_b").select(
        "subreddit_a", "subreddit_b", "shared", (F.col("shared") / (F.col("_a") + F.col("_b") - F.col("shared"))).alias("similarity")
    )


def comment_threads(lines: DataFrame) -> DataFrame:
    """(thread, comments, depth): the number of comments and the longest chain of replies below each comment that starts a thread.

    A comment whose ``parent_id`` names no other comment starts one. Lines of one ``name`` are one comment, that of the
    smallest line id. Comments that only answer each other in a circle belong to no thread.

    Every comment knows an ancestor and how far up it is. Each round replaces the ancestor with that
    one's own ancestor, so distances double and a chain of n replies takes log2(n) rounds. Comments
    that have found their start move no more.
    """
    parsed = parse_json_strings(lines, ["name"], keep=("line_id",), optional=["parent_id"])
    first = parsed.groupBy("name").agg(F.min_by(F.struct("parent_id"), "line_id").alias("c")).select("name", "c.parent_id")
    comments = materialize(first, name="comments")
    names = comments.select(F.col("name").alias("parent_id"), F.lit(True).alias("_known"))
    answers = F.col("_known") & (F.col("parent_id") != F.col("name"))
    linked = comments.join(names, "parent_id", "left").select("name", F.when(answers, F.col("parent_id")).alias("up"))
    starts = F.when(F.col("up").isNull(), F.col("name"))
    state = materialize(linked.select("name", "up", starts.alias("thread"), F.col("up").isNotNull().cast("bigint").alias("above")), name="replies")
    found = [state.where("up IS NULL")]
    rest = state.where("up IS NOT NULL")
    left = None
    while True:
        known = reduce(DataFrame.unionByName, [*found, rest])
        ancestor = known.select(F.col("name").alias("up"), F.col("up").alias("_up"), "thread", F.col("above").alias("_above"))
        risen = rest.select("name", "up", "above").join(ancestor, "up")
        seen = Observation("replies without a start")
        risen = risen.select("name", F.col("_up").alias("up"), "thread", (F.col("above") + F.col("_above")).alias("above"))
        risen = materialize(risen.observe(seen, F.count_if(F.col("up").isNotNull()).alias("left")), name="replies")
        found.append(risen.where("up IS NULL"))
        rest = risen.where("up IS NOT NULL")
        # A round always finds the start of some comment, unless all that are left answer each other in circles.
        if seen.get["left"] in (0, left):
            break
        left = seen.get["left"]
    return reduce(DataFrame.unionByName, found).groupBy("thread").agg(
        F.count(F.lit(1)).alias("comments"), F.max("above").alias("depth")
    )


def related_subreddits_at(spark: SparkSession, folder: str) -> DataFrame:
    """``related_subreddits`` over the tables in ``folder``."""
    return related_subreddits(read_table(spark, folder, "comment_lines"))


def comment_threads_at(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_threads`` over the tables in ``folder``."""
    return comment_threads(read_table(spark, folder, "comment_lines"))


_OBJECTS_SQL = "SELECT * FROM comment_lines WHERE coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT'"


def _string_sql(name: str) -> str:
    return f"CASE WHEN json_type(value, '$.{name}') = 'VARCHAR' THEN json_extract_string(value, '$.{name}') END AS {name}"


RELATED_SUBREDDITS_SQL = f"""
    WITH members AS (
        SELECT DISTINCT subreddit, author FROM (SELECT {_string_sql("subreddit")}, {_string_sql("author")} FROM ({_OBJECTS_SQL}))
        WHERE subreddit IS NOT NULL AND author <> '[deleted]'
    ),
    sizes AS (SELECT subreddit, count(*) AS n FROM members GROUP BY subreddit),
    pairs AS (
        SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b, count(*)::BIGINT AS shared
        FROM members AS a JOIN members AS b ON a.author = b.author AND a.subreddit < b.subreddit GROUP BY ALL
    )
    SELECT subreddit_a, subreddit_b, shared, shared / (a.n + b.n - shared) AS similarity
    FROM pairs JOIN sizes AS a ON a.subreddit = subreddit_a JOIN sizes AS b ON b.subreddit = subreddit_b
"""

COMMENT_THREADS_SQL = f"""
    WITH RECURSIVE c AS (
        SELECT name, arg_min(coalesce(parent_id, ''), line_id) AS parent
        FROM (SELECT line_id, {_string_sql("name")}, {_string_sql("parent_id")} FROM ({_OBJECTS_SQL})) WHERE name IS NOT NULL GROUP BY name
    ),
    tree(name, thread, depth) AS (
        SELECT name, name, 0 FROM c WHERE parent = name OR parent NOT IN (SELECT name FROM c)
        UNION ALL
        SELECT c.name, t.thread, t.depth + 1 FROM tree AS t JOIN c ON c.parent = t.name AND c.name <> c.parent
    )
    SELECT thread, count(*)::BIGINT AS comments, max(depth)::BIGINT AS depth FROM tree GROUP BY thread
"""
