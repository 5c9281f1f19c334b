"""Queries without an exact SQL statement, checked against exact answers on the shared tables."""

import bisect
import json
from collections import defaultdict

from kestrel.plans import steps, weblogs, words
from tests.compare import duckdb_rows
from tests.conftest import data_dir, lines_df, rows

FOLDER = data_dir("sf0.01")


def test_distinct_words_estimate_within_five_percent(spark):
    (est,), = rows(words.approx_distinct_words_at(spark, FOLDER))
    (_, _, exact), = rows(words.corpus_word_totals_at(spark, FOLDER))
    assert abs(est - exact) <= 0.05 * exact


def test_daily_distinct_hosts_within_five_percent(spark):
    est = {str(d): h for d, h in rows(weblogs.approx_daily_distinct_hosts_at(spark, FOLDER))}
    exact = defaultdict(set)
    for r in weblogs.parse_access_log_at(spark, FOLDER).collect():
        day, mon, year = r.datetime.split(":")[0].split("/")
        exact[(day, mon, year)].add(r.host)
    assert len(est) == len(exact)
    months = {m: i + 1 for i, m in enumerate("Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split())}
    for (day, mon, year), hosts in exact.items():
        key = f"{year}-{months[mon]:02d}-{int(day):02d}"
        assert abs(est[key] - len(hosts)) <= 0.05 * len(hosts)


def test_bytes_quantiles_within_one_percent_rank(spark):
    got = dict(rows(weblogs.approx_bytes_quantiles_at(spark, FOLDER)))
    _, sizes = duckdb_rows(FOLDER, f"SELECT bytes FROM ({weblogs.PARSE_ACCESS_LOG_SQL}) ORDER BY bytes")
    sizes = [s for (s,) in sizes]
    n = len(sizes)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for q, v in got.items():
        lo, hi = bisect.bisect_left(sizes, v), bisect.bisect_right(sizes, v)
        assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_sampled_correlation_close_to_full(spark):
    full = rows(weblogs.log_correlation_at(spark, FOLDER))[0][0]
    lines = spark.read.parquet(f"{FOLDER}/access_log_lines.parquet")
    everything = rows(weblogs.sampled_log_correlation(lines, fraction=1.0))[0]
    assert everything[3] == full
    fraction, n_lines, hosts, r, r2 = rows(weblogs.sampled_log_correlation(lines, fraction=0.3, seed=5))[0]
    assert fraction == 0.3 and 0 < n_lines < lines.count() and hosts > 1
    assert abs(r - full) < 0.1 and abs(r2 - r * r) < 1e-5


def test_json_fields_by_name(spark):
    # Comment records made up for the test.
    values = ['{"subreddit":"a","author":"x","score":3}', '{"author":null,"score":"7"}', "not json", '{"subreddit":5}']
    df = lines_df(spark, values)
    from pyspark.sql import functions as F
    from kestrel.functions.json import json_fields

    j = json_fields(F.try_parse_json("value"))
    got = rows(df.select("line_id", j.subreddit, j.author, F.try_variant_get(F.try_parse_json("value"), "$.score", "string")))
    assert got == [(0, "a", "x", "3"), (1, None, None, "7"), (2, None, None, None), (3, "5", None, None)]
    out = rows(steps.fn_json_field_at(spark, FOLDER))
    raw = {r.line_id: r.value for r in spark.read.parquet(f"{FOLDER}/comment_lines.parquet").collect()}
    assert len(out) == len(raw)
    for line_id, sub, author, score in out[:500]:
        try:
            obj = json.loads(raw[line_id])
        except ValueError:
            continue
        if isinstance(obj, dict) and isinstance(obj.get("subreddit"), str):
            assert sub == obj["subreddit"]
        if isinstance(obj, dict) and isinstance(obj.get("author"), str):
            assert author == obj["author"]


def test_frequent_words_within_their_bounds(spark):
    from collections import Counter

    from kestrel.plans import words

    exact = Counter({r.word: r["count"] for r in words.word_count_at(spark, data_dir("sf0.01")).collect()})
    total = sum(exact.values())
    found = {r.word: r.count_est for r in words.approx_top_words_at(spark, data_dir("sf0.01")).collect()}
    assert {w for w, n in exact.items() if n >= 0.002 * total} <= set(found)
    assert all(exact[w] >= 0.0015 * total and abs(n - exact[w]) <= 0.0005 * total for w, n in found.items())
