import pytest

from kestrel.operators.parse import parse_json_coerce, parse_json_rejects, parse_json_strict
from kestrel.plans import comments
from tests.conftest import lines_df, rows

# Comment records invented for the tests.
BASIC = [
    '{"subreddit":"a","author":"p","score":1}',
    '{"subreddit":"a","author":"q","score":3}',
    '{"subreddit":"b","author":"r","score":-4}',
    '{"subreddit":"b","author":"s","score":2}',
    '{"subreddit":"c","author":"t","score":0}',
    '{"subreddit":"d","author":"u","score":-2}',
    '{"subreddit":"d","author":"v","score":10}',
]

# (score as written in the JSON, strict result, converted result); None means the line is rejected.
SCORES = [
    ("5", 5, 5),
    ('"5"', None, 5),
    ('" -12 "', None, -12),
    ("5.0", None, 5),
    ("5.9", None, 5),
    ("-5.9", None, -5),
    ("5e2", None, 500),
    ("true", None, 1),
    ("false", None, 0),
    ("3000000000", None, 3000000000),
    ("-2147483648", -2147483648, -2147483648),
    ("2147483648", None, 2147483648),
    ("99999999999999999999999", None, None),
    ('"5.9"', None, None),
    ('"1_0"', None, None),
    ("null", None, None),
    ("[1]", None, None),
]


def _line(score):
    return '{"subreddit":"s","author":"x","score":%s}' % score


def test_strict_and_converting_score_rules(spark):
    df = lines_df(spark, [_line(s) for s, _, _ in SCORES])
    strict = dict(rows(parse_json_strict(df).select("line_id", "score")))
    coerced = dict(rows(parse_json_coerce(df, on_bad="drop").select("line_id", "score")))
    for i, (s, want_strict, want_coerced) in enumerate(SCORES):
        assert strict.get(i) == want_strict, s
        assert coerced.get(i) == want_coerced, s


def test_reject_reasons_cover_every_line_once(spark):
    # Malformed records invented for the test.
    values = [
        "",
        "not json",
        '{"subreddit":"a","score":1',
        "[1, 2]",
        '{"subreddit":7,"score":1}',
        '{"score":1}',
        '{"subreddit":"a","score":"1"}',
        '{"subreddit":"a"}',
        '{"subreddit":"a","score":1,"score":2}',
        '{"subreddit":"ok","score":4}',
        None,
    ]
    df = lines_df(spark, values)
    rejected = {i: r for i, _, r in rows(parse_json_rejects(df))}
    accepted = {i for i, *_ in rows(parse_json_strict(df))}
    assert rejected == {
        0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: "bad_subreddit",
        5: "bad_subreddit", 6: "bad_score", 7: "bad_score", 10: "not_json",
    }
    assert accepted == {8, 9}


def test_subreddit_average_keeps_non_positive_means(spark):
    got = dict(rows(comments.subreddit_average(lines_df(spark, BASIC))))
    assert got == {"a": 2.0, "b": -1.0, "c": 0.0, "d": 4.0}


def test_relative_score_positive_means_only_best_first(spark):
    got = rows(comments.relative_score(lines_df(spark, BASIC), on_bad="fail"))
    assert got == [(2.5, "v"), (1.5, "q"), (0.5, "p"), (-0.5, "u")]


def test_relative_score_fails_on_bad_line_unless_dropping(spark):
    df = lines_df(spark, BASIC + ['{"subreddit":"a","author":"z","score":null}'])
    with pytest.raises(Exception, match="bad comment line"):
        rows(comments.relative_score(df, on_bad="fail"))
    assert len(rows(comments.relative_score(df, on_bad="drop"))) == 4


def test_author_missing_is_bad_but_null_author_is_kept(spark):
    df = lines_df(
        spark,
        ['{"subreddit":"a","score":3}', '{"subreddit":"a","author":null,"score":3}', '{"subreddit":"a","author":"w","score":1}'],
    )
    got = rows(parse_json_coerce(df, on_bad="drop"))
    assert sorted(got, key=lambda r: r[0]) == [(1, "a", None, 3), (2, "a", "w", 1)]


def test_comment_with_mean_and_best_comment(spark):
    extra = ['{"subreddit":"d","author":"a0","score":10}', '{"subreddit":"d","author":null,"score":10}']
    df = lines_df(spark, BASIC + extra)
    with_mean = rows(comments.comment_with_mean(df))
    assert len(with_mean) == len(BASIC) + 2
    assert all(abs(m - 7.0) < 1e-12 for _, s, _, _, m in with_mean if s == "d")
    best = {r[0]: r for r in rows(comments.subreddit_best_comment(df))}
    assert set(best) == {"a", "d"}
    assert best["d"][1:3] == ("a0", 10)
    assert best["a"] == ("a", "q", 3, 1.5)


def test_positive_means_and_stats(spark):
    df = lines_df(spark, BASIC + BASIC[:1])
    assert sorted(rows(comments.positive_subreddit_means(df))) == [("a", 3, 5 / 3), ("d", 2, 4.0)]
    stats = {r[0]: r[1:] for r in rows(comments.subreddit_score_stats(df))}
    assert stats["b"] == (2, -2, -1.0)


def test_relative_scores_average_one_per_subreddit(spark):
    values = [f'{{"subreddit":"g{i % 5}","author":"u{i}","score":{i % 11 + 1}}}' for i in range(200)]
    df = lines_df(spark, values)
    out = rows(comments.comment_with_mean(df))
    by_group = {}
    for _, g, _, s, m in out:
        by_group.setdefault(g, []).append(s / m)
    for ratios in by_group.values():
        assert abs(sum(ratios) / len(ratios) - 1.0) < 1e-9


def test_one_json_object_per_line_and_the_last_of_repeated_keys(spark):
    from kestrel.operators.parse import parse_json_rejects

    good = '{"subreddit":"a","score":1}'
    lines = [good, good + " trailing", good + good, good + "," + good, good + "]", '{"subreddit":"a","score":1,"score":2}', "[" + good + "]"]
    df = lines_df(spark, lines)
    assert rows(parse_json_strict(df)) == [(0, "a", 1), (5, "a", 2)]
    assert [(r[0], r[2]) for r in rows(parse_json_rejects(df))] == [(i, "not_json") for i in (1, 2, 3, 4, 6)]


def test_text_after_the_object_makes_a_line_bad(spark):
    # Malformed records invented for the test.
    good = '{"subreddit":"b","score":1}'
    lines = [good + end for end in ("", " ", ',"end"] x', ",1]", "] x", ", 5", " {}")]
    assert [r[0] for r in rows(parse_json_strict(lines_df(spark, lines)))] == [0, 1]
