"""Hourly page-view counts given as whitespace-separated lines 'hour lang title views bytes'.

Lines compete individually: a title listed twice in one hour is two
candidates, not one summed count. Comparisons are exact and case-sensitive and
titles are never decoded.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import edges_from_adjacency
from kestrel.operators.lineage import materialize
from kestrel.operators.parse import parse_adjacency, parse_pagecount_rejects, parse_pagecounts
from kestrel.operators.topk import top_per_group
from kestrel.sources.tables import read_table

# Pages that are never "content": the main page and the special-page namespace (case-sensitive).
MAIN_PAGE = "Main_Page"
SPECIAL_PREFIX = "Special:"


def content_pages(pagecounts: DataFrame) -> DataFrame:
    """Rows whose title is neither the main page nor a special page."""
    return pagecounts.where((F.col("title") != MAIN_PAGE) & ~F.col("title").startswith(SPECIAL_PREFIX))


def hourly_top_page(lines: DataFrame, lang: str = "en") -> DataFrame:
    """(hour, views, title): the most-viewed content page of ``lang`` in each hour; ties go to the smallest title."""
    pages = content_pages(parse_pagecounts(lines, on_bad="fail", keep=()).where(F.col("lang") == lang))
    best = top_per_group(pages, ["hour"], [F.col("views").desc(), F.col("title").asc()])
    return best.select("hour", "views", "title")


def hourly_top_page_by_lang(lines: DataFrame) -> DataFrame:
    """(hour, lang, views, title): the most-viewed content page of every language project in each hour."""
    pages = content_pages(parse_pagecounts(lines, on_bad="fail", keep=()))
    best = top_per_group(pages, ["hour", "lang"], [F.col("views").desc(), F.col("title").asc()])
    return best.select("hour", "lang", "views", "title")


def hourly_top_pages_k(lines: DataFrame, k: int = 10, lang: str = "en") -> DataFrame:
    """(hour, rank, title, views): the ``k`` most-viewed content pages of ``lang`` per hour,
    ordered by views, then title, then line id."""
    pages = content_pages(parse_pagecounts(lines, on_bad="fail", keep=("line_id",)).where(F.col("lang") == lang))
    ranked = top_per_group(
        pages,
        ["hour"],
        [F.col("views").desc(), F.col("title").asc(), F.col("line_id").asc()],
        k=k,
        rank_col="rank",
    )
    return ranked.select("hour", F.col("rank").cast("int"), "title", "views")


def page_view_totals(lines: DataFrame) -> DataFrame:
    """(lang, title, views, hours): total views and number of distinct hours per page, all pages included.

    Two combining aggregations (per page-hour, then per page) instead of a
    distinct count, so each stage pre-aggregates before its shuffle.
    """
    pages = parse_pagecounts(lines, on_bad="fail", keep=())
    per_hour = pages.groupBy("lang", "title", "hour").agg(F.sum("views").alias("_views"))
    return per_hour.groupBy("lang", "title").agg(
        F.sum("_views").cast("bigint").alias("views"), F.count(F.lit(1)).alias("hours")
    )


def trending_pages(lines: DataFrame, k: int = 20, lang: str = "en") -> DataFrame:
    """(day, rank, title, views, gain): for each day the ``k`` content pages of ``lang`` whose views grew most since the day before.

    A page without views the day before gains all it has; ties go to the smallest title. Days
    whose calendar day before has no views at all give no rows.
    """
    pages = content_pages(parse_pagecounts(lines, on_bad="fail", keep=()).where(F.col("lang") == lang))
    digits = F.substring("hour", 1, 8)
    dated = pages.withColumn("day", F.when(digits.rlike("^[0-9]{8}$"), F.try_to_date(digits, "yyyyMMdd"))).where("day IS NOT NULL")
    daily = materialize(dated.groupBy("day", "title").agg(F.sum("views").alias("views")), name="daily-views")
    day_after = F.date_add("day", 1).alias("day")
    former = daily.select(day_after, "title", F.col("views").alias("_former"))
    comparable = daily.join(daily.select(day_after).distinct(), "day", "left_semi")
    gains = comparable.join(former, ["day", "title"], "left").withColumn("gain", F.col("views") - F.coalesce("_former", F.lit(0)))
    ranked = top_per_group(gains, ["day"], [F.col("gain").desc(), F.col("title").asc()], k=k, rank_col="rank")
    return ranked.select("day", F.col("rank").cast("int"), "title", "views", "gain")


def decoded_title(title: Column) -> Column:
    """``title`` with every %XX read as UTF-8 and blanks as '_'; unchanged if that gives no valid text."""
    escaped = F.regexp_replace(F.replace(title, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    text = F.try_url_decode(escaped)
    # What isn't UTF-8 is decoded to U+FFFD, so a title counts as broken if that appears where it isn't written.
    written = F.regexp_replace(escaped, "(?i)%EF%BF%BD|\ufffd", "_")
    broken = F.try_url_decode(written).contains("\ufffd")
    return F.when(text.isNull() | broken, title).otherwise(F.replace(text, F.lit(" "), F.lit("_")))


def underlinked_pages(lines: DataFrame, edges: DataFrame, titles: DataFrame, lang: str = "en") -> DataFrame:
    """(title, views, links): each page's views beside the number of pages that link to it.

    Pages are those with both a view count in ``lang`` and a row in ``titles`` (node, title). A page that several nodes stand for
    counts as one, and its links to itself don't count. Titles of the counts are decoded first.
    """
    counts = parse_pagecounts(lines, on_bad="fail", keep=()).where(F.col("lang") == lang)
    pages = content_pages(counts.select(decoded_title(F.col("title")).alias("title"), "views"))
    views = pages.groupBy("title").agg(F.sum("views").alias("views"))
    named = materialize(views.join(titles.select("node", "title"), "title"), name="named-pages")
    sources = titles.select(F.col("node").alias("src"), F.col("title").alias("_from"))
    linked = edges.join(named.select(F.col("node").alias("dst"), "title"), "dst").select("src", "title").distinct()
    others = linked.join(sources, "src", "left").where(~F.col("_from").eqNullSafe(F.col("title")))
    links = others.groupBy("title").agg(F.count(F.lit(1)).alias("links"))
    return named.select("title", "views").distinct().join(links, "title", "left").select(
        "title", "views", F.coalesce("links", F.lit(0)).alias("links")
    )


def underlinked_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """``underlinked_pages`` over the tables in ``folder``."""
    edges = edges_from_adjacency(parse_adjacency(read_table(spark, folder, "link_lines")))
    return underlinked_pages(read_table(spark, folder, "pagecount_lines"), edges, read_table(spark, folder, "node_titles"))


def trending_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """``trending_pages`` over the tables in ``folder``."""
    return trending_pages(read_table(spark, folder, "pagecount_lines"))


def parse_pagecounts_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_pagecounts`` over the tables in ``folder``."""
    return parse_pagecounts(read_table(spark, folder, "pagecount_lines"), on_bad="fail")


def parse_pagecount_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_pagecount_rejects`` over the tables in ``folder``."""
    return parse_pagecount_rejects(read_table(spark, folder, "pagecount_lines"))


def hourly_top_page_at(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_top_page`` over the tables in ``folder``."""
    return hourly_top_page(read_table(spark, folder, "pagecount_lines"))


def hourly_top_page_by_lang_at(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_top_page_by_lang`` over the tables in ``folder``."""
    return hourly_top_page_by_lang(read_table(spark, folder, "pagecount_lines"))


def hourly_top_pages_k_at(spark: SparkSession, folder: str) -> DataFrame:
    """``hourly_top_pages_k`` over the tables in ``folder``."""
    return hourly_top_pages_k(read_table(spark, folder, "pagecount_lines"), k=10)


def page_view_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    """``page_view_totals`` over the tables in ``folder``."""
    return page_view_totals(read_table(spark, folder, "pagecount_lines"))


_FIELDS_SQL = """
    SELECT line_id, value, f, len(f) AS n FROM (
        SELECT line_id, value, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f
        FROM pagecount_lines
    )
"""

PARSE_PAGECOUNTS_SQL = f"""
    SELECT line_id, f[1] AS hour, f[2] AS lang, f[3] AS title, CAST(f[4] AS BIGINT) AS views, f[5] AS bytes
    FROM ({_FIELDS_SQL})
"""

PARSE_PAGECOUNT_REJECTS_SQL = f"""
    SELECT line_id, value, CASE WHEN n < 5 THEN 'too_few_fields' ELSE 'bad_views' END AS reason
    FROM ({_FIELDS_SQL})
    WHERE n < 5 OR NOT regexp_matches(f[4], '^[+-]?[0-9]+$') OR TRY_CAST(f[4] AS BIGINT) IS NULL
"""

_CONTENT_SQL = f"SELECT * FROM ({PARSE_PAGECOUNTS_SQL}) WHERE title <> 'Main_Page' AND NOT starts_with(title, 'Special:')"

HOURLY_TOP_PAGE_SQL = f"""
    SELECT hour, views, title FROM (
        SELECT *, row_number() OVER (PARTITION BY hour ORDER BY views DESC, title) AS rn
        FROM ({_CONTENT_SQL}) WHERE lang = 'en'
    ) WHERE rn = 1
"""

HOURLY_TOP_PAGE_BY_LANG_SQL = f"""
    SELECT hour, lang, views, title FROM (
        SELECT *, row_number() OVER (PARTITION BY hour, lang ORDER BY views DESC, title) AS rn
        FROM ({_CONTENT_SQL})
    ) WHERE rn = 1
"""

HOURLY_TOP_PAGES_K_SQL = f"""
    SELECT hour, rn::INTEGER AS rank, title, views FROM (
        SELECT *, row_number() OVER (PARTITION BY hour ORDER BY views DESC, title, line_id) AS rn
        FROM ({_CONTENT_SQL}) WHERE lang = 'en'
    ) WHERE rn <= 10
"""

PAGE_VIEW_TOTALS_SQL = f"""
    SELECT lang, title, sum(views)::BIGINT AS views, count(DISTINCT hour)::BIGINT AS hours
    FROM ({PARSE_PAGECOUNTS_SQL}) GROUP BY lang, title
"""

TRENDING_PAGES_SQL = f"""
    WITH daily AS (
        SELECT day, title, sum(views)::BIGINT AS views
        FROM (SELECT TRY_CAST(try_strptime(left(hour, 8), '%Y%m%d') AS DATE) AS day, * FROM ({_CONTENT_SQL}) WHERE lang = 'en')
        WHERE day IS NOT NULL GROUP BY ALL
    ),
    gains AS (
        SELECT d.day, d.title, d.views, d.views - coalesce(f.views, 0) AS gain
        FROM daily AS d LEFT JOIN daily AS f ON f.day + 1 = d.day AND f.title = d.title
        WHERE d.day IN (SELECT day + 1 FROM daily)
    )
    SELECT day, rank, title, views, gain
    FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY gain DESC, title)::INTEGER AS rank FROM gains) WHERE rank <= 20
"""
