from collections import Counter
import math
import re

import pytest
from pyspark.sql import functions as F

from kestrel.plans import words
from tests.conftest import lines_df, rows

SAMPLE = [
    "Don't STOP_me, don't!",
    "e-mail $5 3.14",
    "",
    "   ",
    "\t«Été» été x",
    "ΣΊΣΥΦΟΣ café—bar 東京",
    None,
]


def brute_words(text):
    if text is None:
        return []
    return [w for w in re.split(r"[!-/:-@\[-`{-~ \t\n\x0b\x0c\r]+", text.lower()) if w]


def test_tokenizer_matches_ascii_punctuation_rule(spark):
    got = rows(words.tokenize_lines(lines_df(spark, SAMPLE)))
    expected = [(i, p + 1, w) for i, v in enumerate(SAMPLE) for p, w in enumerate(brute_words(v))]
    assert sorted(got) == sorted(expected)
    toks = [w for _, _, w in got]
    assert toks.count("don") == 2 and toks.count("t") == 2
    assert {"stop", "me", "e", "mail", "5", "3", "14", "«été»", "été x", "café—bar", "東京"} <= set(toks)


def test_word_count_sums_to_token_count(spark):
    df = lines_df(spark, SAMPLE * 3)
    counts = dict(rows(words.word_count(df)))
    expected = Counter(w for v in SAMPLE * 3 for w in brute_words(v))
    assert counts == dict(expected)


def test_corpus_totals_count_blank_lines(spark):
    df = lines_df(spark, SAMPLE)
    (lines, total, distinct), = rows(words.corpus_word_totals(df))
    all_words = [w for v in SAMPLE for w in brute_words(v)]
    assert (lines, total, distinct) == (len(SAMPLE), len(all_words), len(set(all_words)))


def test_corpus_totals_empty_input(spark):
    df = spark.createDataFrame([], "line_id long, value string")
    assert rows(words.corpus_word_totals(df)) == [(0, 0, 0)]


def test_top_words_breaks_ties_by_word(spark):
    df = lines_df(spark, ["b a c", "c b a", "d"])
    assert rows(words.top_words(df, k=3)) == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
    assert len(rows(words.top_words(df, k=10))) == 4


def test_word_count_by_file_sums_to_word_count(spark):
    df = spark.createDataFrame(
        [(0, "f1", 1, "A b"), (1, "f1", 2, "a"), (2, "f2", 1, "a, B")], "line_id long, file_name string, line_no int, value string"
    )
    assert sorted(rows(words.word_count_by_file(df))) == [("f1", "a", 2), ("f1", "b", 1), ("f2", "a", 1), ("f2", "b", 1)]


def test_approx_top_words_meets_bounds(spark):
    text = ["alpha " * 50 + "beta " * 20 + " ".join(f"w{i}" for i in range(400))]
    df = lines_df(spark, text)
    exact = Counter(brute_words(text[0]))
    n = sum(exact.values())
    got = dict(rows(words.approx_top_words(df, support=0.04, error=0.01)))
    for w, c in exact.items():
        if c >= 0.04 * n:
            assert w in got
        if c < 0.03 * n:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= 0.01 * n


def test_approx_distinct_words_within_five_percent(spark):
    df = lines_df(spark, [" ".join(f"w{i}" for i in range(j, j + 500)) for j in range(0, 20000, 250)])
    exact = len({w for r in df.collect() for w in brute_words(r.value)})
    (est,), = rows(words.approx_distinct_words(df))
    assert abs(est - exact) <= 0.05 * exact


def test_results_do_not_depend_on_partitioning(spark):
    df = lines_df(spark, [f"x{i % 7} y{i % 3} Z{i % 5}" for i in range(300)])
    a = sorted(rows(words.word_count(df.repartition(1))))
    b = sorted(rows(words.word_count(df.repartition(13))))
    assert a == b


def test_weights_of_words_by_file(spark):
    rows_in = [(0, "a", "x x y"), (1, "b", "x z"), (2, "c", ""), (3, "b", "!!")]
    df = spark.createDataFrame(rows_in, "line_id long, file_name string, value string")
    got = {(f, w): v for f, w, v in rows(words.tf_idf(df))}
    want = {("a", "x"): 2 / 3 * math.log(3 / 2), ("a", "y"): 1 / 3 * math.log(3), ("b", "x"): 1 / 2 * math.log(3 / 2), ("b", "z"): 1 / 2 * math.log(3)}
    assert got == pytest.approx(want)
    everywhere = words.tf_idf(df.where("line_id < 2").withColumn("value", F.lit("x")))
    assert sorted(rows(everywhere)) == [("a", "x", 0.0), ("b", "x", 0.0)]
