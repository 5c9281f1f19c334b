"""Inputs where one key holds a third of all rows: results stay whole and plans pre-aggregate."""

import json
from collections import Counter

from kestrel.operators.parse import parse_adjacency
from kestrel.plans import comments, graph, pageviews, words
from tests.conftest import lines_df, rows


def _executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_hot_word_is_combined_before_the_shuffle(spark):
    texts = ["hot " * 30 + f"w{i} x{i % 9}" for i in range(60)]
    df = lines_df(spark, texts).repartition(6)
    counts = dict(rows(words.word_count(df)))
    assert counts["hot"] == 30 * 60 and sum(counts.values()) == sum(len(t.split()) for t in texts)
    plan = _executed(words.word_count(df))
    assert "partial_count" in plan


def test_hot_subreddit_relative_scores(spark):
    # Comment records made up for the test: subreddit "big" holds a third of them.
    records = [{"subreddit": "big" if i % 3 == 0 else f"s{i % 7}", "author": f"u{i}", "score": i % 13 + 1} for i in range(900)]
    df = lines_df(spark, [json.dumps(r) for r in records]).repartition(5)
    result = comments.relative_score(df, on_bad="fail")
    totals, counts = Counter(), Counter()
    for r in records:
        totals[r["subreddit"]] += r["score"]
        counts[r["subreddit"]] += 1
    want = sorted((r["score"] / (totals[r["subreddit"]] / counts[r["subreddit"]]), r["author"]) for r in records)
    got = sorted(rows(result))
    assert len(got) == len(want) and all(abs(a[0] - b[0]) < 1e-12 and a[1] == b[1] for a, b in zip(got, want))
    assert "BroadcastHashJoin" in _executed(result)


def test_hot_hour_is_limited_before_the_shuffle(spark):
    lines = [f"h0 en P{i} {i % 50} 1" for i in range(300)] + [f"h{i % 20 + 1} en Q{i} {i} 1" for i in range(600)]
    df = lines_df(spark, lines).repartition(4)
    top = dict((h, (v, t)) for h, v, t in rows(pageviews.hourly_top_page(df)))
    assert top["h0"] == (49, "P149")
    assert len(top) == 21
    plan = pageviews.hourly_top_page(df)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hub_with_a_third_of_the_edges(spark):
    lines = ["1: 2 3", "2: " + " ".join(str(n) for n in range(10, 400)), "3: 4", "4: 5 6"] + [f"{n}: {n + 1000}" for n in range(10, 200)]
    adj = parse_adjacency(lines_df(spark, lines))
    got = {r[0]: (r[1], r[2]) for r in rows(graph.bfs_distances(adj, 1))}
    assert got[2] == (1, 1) and got[399] == (2, 2) and got[1150] == (150, 3) and got[6] == (4, 3)
    assert len(got) == 1 + 2 + 390 + 1 + 2 + 190


def test_global_sort_splits_a_run_of_equal_keys(spark):
    from pyspark.sql import functions as F

    from kestrel.operators.ordering import global_sort

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(3000).select((F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id"))).alias("k"))
        ordered = global_sort(df, [F.col("k").desc()])
        sizes = ordered.rdd.glom().map(len).collect()
        assert max(sizes) < 0.5 * 3000
        keys = [r.k for r in ordered.collect()]
        assert keys == sorted(keys, reverse=True)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
