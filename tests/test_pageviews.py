import pytest

from kestrel.operators.parse import parse_pagecount_rejects, parse_pagecounts
from kestrel.plans import pageviews
from tests.conftest import lines_df, rows

# Page-count lines invented for the test.
LINES = [
    "20240101-000000 en Main_Page 900 1",
    "20240101-000000 en Special:Search 800 1",
    "20240101-000000 de Berlin 700 1",
    "20240101-000000 en.m Mobile 600 1",
    "20240101-000000 en Beta 40 1",
    "20240101-000000 en Alpha 40 1",
    "20240101-010000 en special:lower 9 1 extra",
    "20240101-010000  en Gamma 5 1\t",
    "20240101-010000 en Gamma 5 1",
    "20240101-020000 fr Paris 3 1",
]


def test_top_page_per_hour_english_content_only(spark):
    got = sorted(rows(pageviews.hourly_top_page(lines_df(spark, LINES))))
    assert got == [("20240101-000000", 40, "Alpha"), ("20240101-010000", 9, "special:lower")]


def test_top_page_by_language(spark):
    got = sorted(rows(pageviews.hourly_top_page_by_lang(lines_df(spark, LINES))))
    assert ("20240101-000000", "de", 700, "Berlin") in got
    assert ("20240101-000000", "en.m", 600, "Mobile") in got
    assert [r for r in got if r[1] == "en"] == [
        ("20240101-000000", "en", 40, "Alpha"),
        ("20240101-010000", "en", 9, "special:lower"),
    ]


def test_top_k_ranks_and_line_order(spark):
    got = rows(pageviews.hourly_top_pages_k(lines_df(spark, LINES), k=3))
    hour1 = sorted(r for r in got if r[0] == "20240101-010000")
    assert hour1 == [("20240101-010000", 1, "special:lower", 9), ("20240101-010000", 2, "Gamma", 5), ("20240101-010000", 3, "Gamma", 5)]


def test_page_totals_count_distinct_hours(spark):
    got = {(r[0], r[1]): r[2:] for r in rows(pageviews.page_view_totals(lines_df(spark, LINES)))}
    assert got[("en", "Gamma")] == (10, 1)
    assert got[("en", "Main_Page")] == (900, 1)


@pytest.mark.parametrize("bad", ["20240101-000000 en Short 5", "20240101-000000 en Title x5 1", ""])
def test_malformed_line_fails_the_job(spark, bad):
    with pytest.raises(Exception, match="bad page-count line"):
        rows(pageviews.hourly_top_page(lines_df(spark, LINES + [bad])))


def test_rejects_and_drop_mode(spark):
    df = lines_df(spark, LINES + ["a b c d", "a b c +7 e", "a b c 99999999999999999999 e", "a b c 1.5 e", None])
    assert rows(parse_pagecount_rejects(df).select("line_id", "reason")) == [
        (10, "too_few_fields"), (12, "bad_views"), (13, "bad_views"), (14, "too_few_fields")
    ]
    kept = rows(parse_pagecounts(df, on_bad="drop"))
    assert len(kept) == len(LINES) + 1
    assert kept[-1][1:] == ("a", "b", "c", 7, "e")


def test_underlinked_pages_decode_titles_and_ignore_their_own_links(spark):
    counts = ["h en a%20b 2 1", "h en a_b 3 1", "h en %C3%A9 1 1", "h en x+y 1 1", "h en %C3 9 1", "h en 50% 4 1", "h de a_b 50 1"]
    counts += ["h en Special%3AX 5 1", "h en Main%5FPage 5 1", "h en unlisted 1 1"]
    titles = [(1, "a_b"), (2, "a_b"), (3, "é"), (4, "x+y"), (5, "%C3"), (6, "50%"), (7, "Special:X"), (8, "Main_Page"), (9, "unread")]
    edges = [(1, 2), (3, 1), (3, 2), (4, 2), (3, 3), (77, 3), (77, 3), (9, 7)]
    got = pageviews.underlinked_pages(
        lines_df(spark, counts),
        spark.createDataFrame(edges, "src long, dst long"),
        spark.createDataFrame(titles, "node long, title string"),
    )
    assert sorted(rows(got)) == sorted([("a_b", 5, 2), ("é", 1, 1), ("x+y", 1, 0), ("%C3", 9, 0), ("50%", 4, 0)])


def test_trending_pages_need_the_calendar_day_before(spark):
    lines = ["20240229-00 en A 5 1", "20240301-00 en A 6 1", "20240301-01 en A 1 1", "20240301-00 en B 2 1", "20240303-00 en A 9 1", "2024x301 en C 9 1"]
    got = [(str(d), *r) for d, *r in rows(pageviews.trending_pages(lines_df(spark, lines)))]
    assert got == [("2024-03-01", 1, "A", 7, 2), ("2024-03-01", 2, "B", 2, 2)]
