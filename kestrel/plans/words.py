"""Word frequencies over text lines.

Words are the lower-cased pieces of a line between runs of ASCII punctuation
and ASCII white space (see ``kestrel.functions.text``).
"""

import math

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.text import words
from kestrel.operators.approx import approx_distinct
from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

# Word occurrences of corpus_lines in DuckDB's regex dialect; shared by the SQL statements below.
_WORDS_SQL = """
    SELECT line_id, file_name, w.word, w.position
    FROM (
        SELECT line_id, file_name,
               unnest(list_filter(regexp_split_to_array(lower(value), '[[:punct:][:space:]]+'), lambda x: x <> '')) AS word,
               generate_subscripts(list_filter(regexp_split_to_array(lower(value), '[[:punct:][:space:]]+'), lambda x: x <> ''), 1) AS position
        FROM corpus_lines
    ) AS w
"""


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """One row per word occurrence: (line_id, position, word), position 1-based within the line."""
    return lines.select("line_id", F.posexplode(words(F.col("value"))).alias("_pos", "word")).select(
        "line_id", (F.col("_pos") + 1).cast("int").alias("position"), "word"
    )


def word_count(lines: DataFrame) -> DataFrame:
    """(word, count) over all lines; counts are combined per task before the shuffle."""
    return (
        lines.select(F.explode(words(F.col("value"))).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def word_count_by_file(lines: DataFrame) -> DataFrame:
    """(file_name, word, count): word frequencies per source file."""
    return (
        lines.select("file_name", F.explode(words(F.col("value"))).alias("word"))
        .groupBy("file_name", "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_words(lines: DataFrame, k: int = 100) -> DataFrame:
    """(rank, word, count) for the ``k`` most frequent words, ties broken by word.

    Each task keeps only its own best ``k`` before the final merge, so no task
    sees more than ``k`` rows per input partition.
    """
    best = word_count(lines).orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    w = Window.orderBy(F.col("count").desc(), F.col("word").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "word", "count")


def corpus_word_totals(lines: DataFrame) -> DataFrame:
    """One row: lines, words (total occurrences) and distinct_words, from one scan.

    Blank lines still count as lines: they explode to a single NULL word, which
    is tallied as a line start but not as a word.
    """
    tokens = lines.select(F.posexplode_outer(words(F.col("value"))).alias("_pos", "word"))
    per_word = tokens.groupBy("word").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, 1).otherwise(0)).alias("_line_starts"),
    )
    return per_word.agg(
        F.coalesce(F.sum("_line_starts"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("_rows"))), F.lit(0)).cast("bigint").alias("words"),
        F.count("word").cast("bigint").alias("distinct_words"),
    )


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: distinct_words_est, a HyperLogLog++ estimate of the number of distinct words."""
    return lines.select(F.explode(words(F.col("value"))).alias("word")).agg(
        approx_distinct("word", rsd).alias("distinct_words_est")
    )


def approx_top_words(lines: DataFrame, support: float = 0.002, error: float = 0.0005) -> DataFrame:
    """(word, count_est) for every word occurring in at least ``support`` of all word occurrences.

    Each task keeps a sketch of frequent items whose size follows from ``error``, and only the
    sketches are merged. Estimates are never below the exact count and at most ``error`` of all
    occurrences above it, so no word below ``support - error`` appears.
    """
    if not 0 < error <= support:
        raise ValueError("need 0 < error <= support")
    # A sketch of m slots is off by at most 3.5 / m of all occurrences; it fills three quarters of them.
    tracked = math.ceil(2 * 3.5 / error)
    found = lines.select(F.explode(words(F.col("value"))).alias("word")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(word, {math.ceil(1 / support) * 2}, {tracked})").alias("top")
    )
    return found.select("n", F.inline("top").alias("word", "count_est")).where(F.col("count_est") >= support * F.col("n")).drop("n")


def tf_idf(lines: DataFrame) -> DataFrame:
    """(file_name, word, tf_idf): how characteristic each word is of each file it occurs in.

    The word's share of the file's words, times the natural logarithm of all files over the files that hold the word.
    Files without words count as files; a word that every file holds has weight 0.
    The lines are read once; what follows works on the counts per file and word.
    """
    tokens = lines.select("file_name", F.explode_outer(words(F.col("value"))).alias("word"))
    counts = materialize(tokens.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")), name="file-words")
    seen = Observation("files")
    totals = counts.groupBy("file_name").agg(F.sum(F.when(F.col("word").isNotNull(), F.col("n"))).alias("_all"))
    totals = materialize(totals.observe(seen, F.count(F.lit(1)).alias("files")), name="file-totals")
    found = counts.where(F.col("word").isNotNull())
    holders = found.groupBy("word").agg(F.count(F.lit(1)).alias("_files"))
    weight = F.col("n") / F.col("_all") * F.log(F.lit(seen.get["files"]) / F.col("_files"))
    return found.join(totals, "file_name").join(holders, "word").select("file_name", "word", weight.alias("tf_idf"))


def collocations(lines: DataFrame) -> DataFrame:
    """(first, second, count, score): pairs of neighbouring words that occur more often than chance explains.

    ``score`` is the log-likelihood ratio of the pair's two-by-two table of counts. Pairs don't reach across lines.
    """
    w = words(F.col("value"))
    pairs = lines.select(F.explode(F.array(w)).alias("w")).select(
        F.explode(F.expr("transform(slice(w, 2, size(w)), (x, i) -> struct(w[i] AS first, x AS second))")).alias("p")
    )
    seen = Observation("word pairs")
    counts = pairs.groupBy("p.first", "p.second").agg(F.count(F.lit(1)).alias("count"))
    counts = materialize(counts.observe(seen, F.sum("count").alias("n")), name="word-pairs")
    n = float(seen.get["n"] or 0)
    left = counts.groupBy("first").agg(F.sum("count").alias("_a"))
    right = counts.groupBy("second").agg(F.sum("count").alias("_b"))
    exact = "decimal(19,0)"
    frequent = counts.join(left, "first").join(right, "second").where(
        F.col("count").cast(exact) * F.lit(int(n)).cast(exact) > F.col("_a").cast(exact) * F.col("_b").cast(exact)
    )
    c, a, b = (F.col(x).cast("double") for x in ("count", "_a", "_b"))
    cells = [(c, a * b), (a - c, a * (n - b)), (b - c, (n - a) * b), (n - a - b + c, (n - a) * (n - b))]
    terms = [F.when(o > 0, o * F.log(o * n / e)).otherwise(0.0) for o, e in cells]
    return frequent.select("first", "second", "count", (2 * sum(terms[1:], terms[0])).alias("score"))


def tf_idf_at(spark: SparkSession, folder: str) -> DataFrame:
    """``tf_idf`` over the tables in ``folder``."""
    return tf_idf(read_table(spark, folder, "corpus_lines"))


def collocations_at(spark: SparkSession, folder: str) -> DataFrame:
    """``collocations`` over the tables in ``folder``."""
    return collocations(read_table(spark, folder, "corpus_lines"))


def word_count_at(spark: SparkSession, folder: str) -> DataFrame:
    """``word_count`` over the tables in ``folder``."""
    return word_count(read_table(spark, folder, "corpus_lines"))


def tokenize_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """``tokenize_lines`` over the tables in ``folder``."""
    return tokenize_lines(read_table(spark, folder, "corpus_lines"))


def word_count_by_file_at(spark: SparkSession, folder: str) -> DataFrame:
    """``word_count_by_file`` over the tables in ``folder``."""
    return word_count_by_file(read_table(spark, folder, "corpus_lines"))


def top_words_at(spark: SparkSession, folder: str) -> DataFrame:
    """``top_words`` over the tables in ``folder``."""
    return top_words(read_table(spark, folder, "corpus_lines"), k=100)


def corpus_word_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    """``corpus_word_totals`` over the tables in ``folder``."""
    return corpus_word_totals(read_table(spark, folder, "corpus_lines"))


def approx_distinct_words_at(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_distinct_words`` over the tables in ``folder``."""
    return approx_distinct_words(read_table(spark, folder, "corpus_lines"))


def approx_top_words_at(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_top_words`` over the tables in ``folder``."""
    return approx_top_words(read_table(spark, folder, "corpus_lines"))


WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM ({_WORDS_SQL}) GROUP BY word"

TOKENIZE_LINES_SQL = f"SELECT line_id, position::INTEGER AS position, word FROM ({_WORDS_SQL})"

WORD_COUNT_BY_FILE_SQL = (
    f"SELECT file_name, word, count(*)::BIGINT AS count FROM ({_WORDS_SQL}) GROUP BY file_name, word"
)

TOP_WORDS_SQL = f"""
    SELECT row_number() OVER (ORDER BY count DESC, word)::INTEGER AS rank, word, count
    FROM ({WORD_COUNT_SQL})
    ORDER BY count DESC, word
    LIMIT 100
"""

CORPUS_WORD_TOTALS_SQL = f"""
    SELECT (SELECT count(*) FROM corpus_lines)::BIGINT AS lines,
           (SELECT count(*) FROM ({_WORDS_SQL}))::BIGINT AS words,
           (SELECT count(DISTINCT word) FROM ({_WORDS_SQL}))::BIGINT AS distinct_words
"""

TF_IDF_SQL = f"""
    WITH counts AS ({WORD_COUNT_BY_FILE_SQL})
    SELECT file_name, word,
           count / sum(count) OVER (PARTITION BY file_name)
               * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / count(*) OVER (PARTITION BY word)) AS tf_idf
    FROM counts
"""

COLLOCATIONS_SQL = f"""
    WITH pairs AS (
        SELECT a.word AS first, b.word AS second, count(*)::DOUBLE AS c
        FROM ({_WORDS_SQL}) AS a JOIN ({_WORDS_SQL}) AS b ON a.line_id = b.line_id AND b.position = a.position + 1 GROUP BY ALL
    ),
    margins AS (
        SELECT *, sum(c) OVER (PARTITION BY first) AS a, sum(c) OVER (PARTITION BY second) AS b, sum(c) OVER () AS n FROM pairs
    ),
    cells AS (
        SELECT first, second, c, unnest([c, a - c, b - c, n - a - b + c]) AS o,
               unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS e
        FROM margins WHERE c * n > a * b
    )
    SELECT first, second, c::BIGINT AS count, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score FROM cells GROUP BY ALL
"""
