"""Forum comments given as JSON lines: per-subreddit scores and scores relative to them.

Two readings of a line exist. The strict one keeps a line only when its
subreddit is a JSON string and its score a JSON integer in the 32-bit range.
The converting one turns quoted, fractional and boolean scores into integers and
needs an author field; with ``on_bad="fail"`` any unusable line stops the job.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.grouped import lookup_join
from kestrel.operators.lineage import materialize
from kestrel.operators.ordering import global_sort
from kestrel.operators.parse import parse_json_coerce, parse_json_rejects, parse_json_strict
from kestrel.operators.topk import top_per_group
from kestrel.sources.tables import read_table


def subreddit_score_stats(lines: DataFrame) -> DataFrame:
    """(subreddit, comments, score_total, avg_score) over strictly parsed lines."""
    return score_stats(parse_json_strict(lines, keep=()))


def score_stats(parsed: DataFrame) -> DataFrame:
    """(subreddit, comments, score_total, avg_score) over parsed (subreddit, score) rows."""
    return (
        parsed.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("score").cast("bigint").alias("score_total"))
        .withColumn("avg_score", F.col("score_total") / F.col("comments"))
    )


def subreddit_average(lines: DataFrame) -> DataFrame:
    """(subreddit, avg_score): mean score per subreddit over strictly parsed lines, unrounded."""
    return subreddit_score_stats(lines).select("subreddit", "avg_score")


def subreddit_means(comments: DataFrame) -> DataFrame:
    """(subreddit, comments, avg_score) over converted comments (subreddit, score)."""
    return (
        comments.groupBy("subreddit")
        .agg(F.count(F.lit(1)).alias("comments"), F.sum("score").alias("_total"))
        .select("subreddit", "comments", (F.col("_total").cast("double") / F.col("comments")).alias("avg_score"))
    )


def positive_subreddit_means(lines: DataFrame) -> DataFrame:
    """(subreddit, comments, avg_score) for subreddits whose mean converted score is above zero."""
    comments = parse_json_coerce(lines, on_bad="drop", keep=())
    return subreddit_means(comments).where(F.col("avg_score") > 0)


def comment_with_mean(lines: DataFrame, on_bad: str = "drop") -> DataFrame:
    """(line_id, subreddit, author, score, avg_score): every converted comment with its subreddit's mean.

    The parsed comments are written once (under the checkpoint folder) and used both for the means and for
    the rows; the means are joined back by a broadcast when their measured size
    allows it, never by a window that would put a whole subreddit in one task.
    """
    comments = materialize(parse_json_coerce(lines, on_bad=on_bad, keep=("line_id",)), name="comments")
    means = subreddit_means(comments).select("subreddit", "avg_score")
    return lookup_join(comments, means, "subreddit").select(
        "line_id", "subreddit", "author", "score", "avg_score"
    )


def relative_score(lines: DataFrame, on_bad: str = "fail") -> DataFrame:
    """(relative_score, author): score over its subreddit's mean, best first, then by author.

    Only subreddits with a positive mean contribute; one row per comment.
    """
    comments = materialize(parse_json_coerce(lines, on_bad=on_bad, keep=()), name="comments")
    means = subreddit_means(comments).where(F.col("avg_score") > 0).select("subreddit", "avg_score")
    joined = lookup_join(comments, means, "subreddit")
    scored = joined.select((F.col("score") / F.col("avg_score")).alias("relative_score"), "author")
    return global_sort(scored, [F.col("relative_score").desc(), F.col("author").asc()])


def subreddit_best_comment(lines: DataFrame) -> DataFrame:
    """(subreddit, author, score, relative_score): the top-scoring comment of every subreddit
    with a positive mean; ties go to the smallest author, NULL authors last."""
    comments = parse_json_coerce(lines, on_bad="drop", keep=())
    best = F.min(F.struct((-F.col("score").cast("decimal(20,0)")).alias("s"), F.col("author").isNull().alias("unnamed"), "author"))
    stats = comments.groupBy("subreddit").agg(F.avg("score").alias("mean"), best.alias("best"), F.max("score").alias("score"))
    return stats.where(F.col("mean") > 0).select(
        "subreddit", "best.author", "score", (F.col("score") / F.col("mean")).alias("relative_score")
    )


def parse_json_strict_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_json_strict`` over the tables in ``folder``."""
    return parse_json_strict(read_table(spark, folder, "comment_lines"))


def parse_json_coerce_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_json_coerce`` over the tables in ``folder``."""
    return parse_json_coerce(read_table(spark, folder, "comment_lines"), on_bad="drop")


def subreddit_average_at(spark: SparkSession, folder: str) -> DataFrame:
    """``subreddit_average`` over the tables in ``folder``."""
    return subreddit_average(read_table(spark, folder, "comment_lines"))


def subreddit_score_stats_at(spark: SparkSession, folder: str) -> DataFrame:
    """``subreddit_score_stats`` over the tables in ``folder``."""
    return subreddit_score_stats(read_table(spark, folder, "comment_lines"))


def positive_subreddit_means_at(spark: SparkSession, folder: str) -> DataFrame:
    """``positive_subreddit_means`` over the tables in ``folder``."""
    return positive_subreddit_means(read_table(spark, folder, "comment_lines"))


def comment_with_mean_at(spark: SparkSession, folder: str) -> DataFrame:
    """``comment_with_mean`` over the tables in ``folder``."""
    return comment_with_mean(read_table(spark, folder, "comment_lines"), on_bad="drop")


def relative_score_at(spark: SparkSession, folder: str) -> DataFrame:
    """``relative_score`` over the tables in ``folder``."""
    return relative_score(read_table(spark, folder, "comment_lines"), on_bad="drop")


def subreddit_best_comment_at(spark: SparkSession, folder: str) -> DataFrame:
    """``subreddit_best_comment`` over the tables in ``folder``."""
    return subreddit_best_comment(read_table(spark, folder, "comment_lines"))


def parse_json_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_json_rejects`` over the tables in ``folder``."""
    return parse_json_rejects(read_table(spark, folder, "comment_lines"))


# Strict reading in DuckDB: an object whose subreddit is a string and whose score is an
# integer literal within 32 bits.
_STRICT_SQL = """
    SELECT line_id, value,
           CASE WHEN NOT coalesce(json_valid(value), false) OR json_type(value) <> 'OBJECT' THEN 'not_json'
                WHEN coalesce(json_type(value, '$.subreddit'), '') <> 'VARCHAR' THEN 'bad_subreddit'
                WHEN coalesce(json_type(value, '$.score'), '') NOT IN ('BIGINT', 'UBIGINT')
                     OR NOT coalesce(TRY_CAST(json_extract_string(value, '$.score') AS BIGINT)
                                     BETWEEN -2147483648 AND 2147483647, false) THEN 'bad_score'
           END AS reason
    FROM comment_lines
"""

PARSE_JSON_STRICT_SQL = f"""
    SELECT line_id, json_extract_string(value, '$.subreddit') AS subreddit,
           CAST(json_extract_string(value, '$.score') AS INTEGER) AS score
    FROM ({_STRICT_SQL}) WHERE reason IS NULL
"""

PARSE_JSON_REJECTS_SQL = f"SELECT line_id, value, reason FROM ({_STRICT_SQL}) WHERE reason IS NOT NULL"

SUBREDDIT_SCORE_STATS_SQL = f"""
    SELECT subreddit, count(*)::BIGINT AS comments, sum(score)::BIGINT AS score_total,
           sum(score)::DOUBLE / count(*) AS avg_score
    FROM ({PARSE_JSON_STRICT_SQL}) GROUP BY subreddit
"""

SUBREDDIT_AVERAGE_SQL = f"SELECT subreddit, avg_score FROM ({SUBREDDIT_SCORE_STATS_SQL})"

# Converting reading in DuckDB.
_COERCE_SQL = """
    SELECT line_id, subreddit, author, score FROM (
        SELECT line_id,
               json_extract_string(value, '$.subreddit') AS subreddit,
               json_extract_string(value, '$.author') AS author,
               json_exists(value, '$.author') AS has_author,
               CASE json_type(value, '$.score')
                   WHEN 'BIGINT' THEN TRY_CAST(json_extract_string(value, '$.score') AS BIGINT)
                   WHEN 'UBIGINT' THEN TRY_CAST(json_extract_string(value, '$.score') AS BIGINT)
                   WHEN 'DOUBLE' THEN TRY_CAST(trunc(TRY_CAST(json_extract_string(value, '$.score') AS DOUBLE)) AS BIGINT)
                   WHEN 'BOOLEAN' THEN CASE WHEN json_extract_string(value, '$.score') = 'true' THEN 1 ELSE 0 END
                   WHEN 'VARCHAR' THEN CASE WHEN regexp_matches(json_extract_string(value, '$.score'), '^\\s*[+-]?[0-9]+\\s*$')
                                            THEN TRY_CAST(trim(json_extract_string(value, '$.score'), ' \t\n\r\x0b\x0c') AS BIGINT) END
               END AS score,
               coalesce(json_valid(value), false) AND json_type(value) = 'OBJECT' AS is_object,
               json_type(value, '$.subreddit') = 'VARCHAR' AS subreddit_ok
        FROM comment_lines
    ) AS c
    WHERE is_object AND coalesce(subreddit_ok, false) AND coalesce(has_author, false) AND score IS NOT NULL
"""

PARSE_JSON_COERCE_SQL = _COERCE_SQL

POSITIVE_SUBREDDIT_MEANS_SQL = f"""
    SELECT subreddit, count(*)::BIGINT AS comments, sum(score)::DOUBLE / count(*) AS avg_score
    FROM ({_COERCE_SQL}) GROUP BY subreddit HAVING sum(score)::DOUBLE / count(*) > 0
"""

COMMENT_WITH_MEAN_SQL = f"""
    SELECT c.line_id, c.subreddit, c.author, c.score, m.avg_score
    FROM ({_COERCE_SQL}) AS c
    JOIN (SELECT subreddit, sum(score)::DOUBLE / count(*) AS avg_score FROM ({_COERCE_SQL}) GROUP BY subreddit) AS m
      USING (subreddit)
"""

RELATIVE_SCORE_SQL = f"""
    SELECT c.score / m.avg_score AS relative_score, c.author
    FROM ({_COERCE_SQL}) AS c
    JOIN ({POSITIVE_SUBREDDIT_MEANS_SQL}) AS m USING (subreddit)
"""

SUBREDDIT_BEST_COMMENT_SQL = f"""
    SELECT subreddit, author, score, score / avg_score AS relative_score FROM (
        SELECT c.subreddit, c.author, c.score, m.avg_score,
               row_number() OVER (PARTITION BY c.subreddit ORDER BY c.score DESC, c.author ASC NULLS LAST) AS rn
        FROM ({_COERCE_SQL}) AS c JOIN ({POSITIVE_SUBREDDIT_MEANS_SQL}) AS m USING (subreddit)
    ) WHERE rn = 1
"""
