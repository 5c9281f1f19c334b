from collections import Counter
from itertools import combinations

from kestrel.operators.overlap import shared_members
from kestrel.plans import communities
from tests.conftest import lines_df, rows


def test_members_of_many_groups_are_paired_in_blocks(spark):
    groups = {"busy": [f"g{i:03d}" for i in range(60)], "b": ["g001", "g002", "x"], "c": ["x"], "d": ["g001", "g002"]}
    df = spark.createDataFrame([(g, m) for m, gs in groups.items() for g in gs], "team string, person string")
    pairs, sizes = shared_members(df, "team", "person", block=7)
    want = Counter(p for gs in groups.values() for p in combinations(sorted(gs), 2))
    assert {(a, b): n for a, b, n in rows(pairs)} == want
    assert dict(rows(sizes)) == Counter(g for gs in groups.values() for g in gs)


def test_related_subreddits_ignores_unusable_names(spark):
    # Comment records invented for the test.
    lines = [
        '{"subreddit":"a","author":"p"}',
        '{"subreddit":"b","author":"p","score":"x"}',
        '{"subreddit":"b","author":"p"}',
        '{"subreddit":"b","author":"q"}',
        '{"subreddit":"c","author":"[deleted]"}',
        '{"subreddit":"a","author":"[deleted]"}',
        '{"subreddit":"c","author":null}',
        '{"subreddit":7,"author":"p"}',
        '{"subreddit":"c","author":"P"}',
        "broken",
    ]
    assert rows(communities.related_subreddits(lines_df(spark, lines))) == [("a", "b", 1, 0.5)]


def test_threads_of_long_chains_circles_and_repeated_names(spark):
    # Comment records invented for the test.
    chain = ['{"name":"c0","parent_id":"gone"}'] + [f'{{"name":"c{i}","parent_id":"c{i - 1}"}}' for i in range(1, 21)]
    others = [
        '{"name":"c3","parent_id":"self"}',  # a later line of the same comment
        '{"name":"self","parent_id":"self"}',
        '{"name":"x","parent_id":"y"}',
        '{"name":"y","parent_id":"z"}',
        '{"name":"z","parent_id":"x"}',
        '{"name":"below","parent_id":"x"}',
        '{"name":"5","parent_id":5}',
        '{"name":"n"}',
        '{"parent_id":"n"}',
    ]
    got = sorted(rows(communities.comment_threads(lines_df(spark, chain + others))))
    assert got == [("5", 1, 0), ("c0", 21, 20), ("n", 1, 0), ("self", 1, 0)]
    assert rows(communities.comment_threads(lines_df(spark, ["broken"]))) == []
