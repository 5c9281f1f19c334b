"""The single steps the jobs are made of, each runnable on its own over the whole tables.

Every function here applies one step (a filter, a projection, a lookup, a
scalar function, one stage of the graph search) to the table the jobs apply it
to, so the step can be inspected, timed and checked in isolation. They reuse the
same expressions as the jobs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.fields import whitespace_fields
from kestrel.functions.logs import ACCESS_LOG_PATTERN
from kestrel.functions.text import WORD_BREAK
from kestrel.operators.parse import parse_access_log, parse_adjacency, parse_json_lines, parse_pagecounts
from kestrel.plans import comments, graph, pageviews, weather, weblogs, words
from kestrel.sources.tables import read_table

# --- filters and projections -------------------------------------------------------------


def filter_quality_flag_at(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that passed quality checks (NULL quality flag)."""
    return read_table(spark, folder, "weather_obs").where(F.col("qflag").isNull())


def filter_observation_type_at(spark: SparkSession, folder: str) -> DataFrame:
    """(station, date, observation, value): passed readings that are daily maxima or minima."""
    return weather.usable_readings(read_table(spark, folder, "weather_obs"))


def filter_content_pages_at(spark: SparkSession, folder: str) -> DataFrame:
    """English page-count rows that are neither the main page nor special pages."""
    pages = parse_pagecounts(read_table(spark, folder, "pagecount_lines"), on_bad="fail")
    return pageviews.content_pages(pages.where(F.col("lang") == "en"))


def filter_positive_average_at(spark: SparkSession, folder: str) -> DataFrame:
    """(subreddit, avg_score) for subreddits whose mean converted score is above zero."""
    return comments.positive_subreddit_means(read_table(spark, folder, "comment_lines")).select("subreddit", "avg_score")


def project_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """(host, bytes): the two columns of parsed access-log lines the correlation needs."""
    return parse_access_log(read_table(spark, folder, "access_log_lines"), keep=()).select("host", "bytes")


def derive_columns_at(spark: SparkSession, folder: str) -> DataFrame:
    """(host, x, y, x2, y2, xy): per-host request count and bytes with their squares and product."""
    totals = weblogs.host_request_totals(read_table(spark, folder, "access_log_lines"))
    x, y = F.col("requests").cast("double"), F.col("bytes").cast("double")
    return totals.select(
        "host", F.col("requests").alias("x"), F.col("bytes").alias("y"), (x * x).alias("x2"), (y * y).alias("y2"), (x * y).alias("xy")
    )


def sum_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """(host, bytes): total response size per host."""
    parsed = parse_access_log(read_table(spark, folder, "access_log_lines"), keep=())
    return parsed.groupBy("host").agg(F.sum("bytes").cast("bigint").alias("bytes"))


def sort_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """(word, count) ordered by word, the order a key-sorted output file has."""
    return words.word_count(read_table(spark, folder, "corpus_lines")).orderBy("word")


def global_count_at(spark: SparkSession, folder: str) -> DataFrame:
    """(n): the number of distinct hosts with a matching access-log line."""
    totals = weblogs.host_request_totals(read_table(spark, folder, "access_log_lines"))
    return totals.agg(F.count(F.lit(1)).alias("n"))


# --- scalar functions ----------------------------------------------------------------------


def fn_lower_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, value): corpus lines lower-cased with full Unicode case mapping."""
    return read_table(spark, folder, "corpus_lines").select("line_id", F.lower("value").alias("value"))


def fn_split_whitespace_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, fields): page-count lines split at runs of white space."""
    return read_table(spark, folder, "pagecount_lines").select("line_id", whitespace_fields(F.col("value")).alias("fields"))


def fn_split_regex_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, pieces): lower-cased corpus lines split at punctuation and white space, empty pieces kept."""
    return read_table(spark, folder, "corpus_lines").select(
        "line_id", F.split(F.lower("value"), WORD_BREAK).alias("pieces")
    )


def fn_regex_capture_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, host, datetime, path, bytes): the four captured groups of matching log lines, as text."""
    lines = read_table(spark, folder, "access_log_lines").where(F.col("value").rlike(ACCESS_LOG_PATTERN))
    return lines.select(
        "line_id",
        *[F.regexp_extract("value", ACCESS_LOG_PATTERN, i).alias(n) for i, n in enumerate(["host", "datetime", "path", "bytes"], 1)],
    )


def fn_startswith_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, title, special): whether each page title starts with 'Special:' (case-sensitive)."""
    pages = parse_pagecounts(read_table(spark, folder, "pagecount_lines"), on_bad="fail")
    return pages.select("line_id", "title", F.col("title").startswith(pageviews.SPECIAL_PREFIX).alias("special"))


def fn_replace_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, node): the first field of each adjacency line with every ':' removed."""
    lines = read_table(spark, folder, "link_lines")
    return lines.select("line_id", F.replace(F.get(whitespace_fields(F.col("value")), 0), F.lit(":"), F.lit("")).alias("node"))


def fn_format_at(spark: SparkSession, folder: str) -> DataFrame:
    """(value): each hour's top page as the line 'hour TAB views TAB title'."""
    top = pageviews.hourly_top_page(read_table(spark, folder, "pagecount_lines"))
    return top.select(F.concat_ws("\t", "hour", F.col("views").cast("string"), "title").alias("value"))


def fn_cast_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, views): the fourth page-count field as a 64-bit integer, NULL when it is not one."""
    fields = whitespace_fields(F.col("value"))
    return read_table(spark, folder, "pagecount_lines").select("line_id", F.get(fields, 3).try_cast("bigint").alias("views"))


def fn_arithmetic_at(spark: SparkSession, folder: str) -> DataFrame:
    """(station, date, temp_max, temp_min, difference): degrees from tenths and their unrounded difference."""
    ranges = weather.station_day_ranges(read_table(spark, folder, "weather_obs"))
    return ranges.select("station", "date", "temp_max", "temp_min", (F.col("temp_max") - F.col("temp_min")).alias("difference"))


def fn_power_at(spark: SparkSession, folder: str) -> DataFrame:
    """(host, requests_squared, bytes_root): a square and a square root per host."""
    totals = weblogs.host_request_totals(read_table(spark, folder, "access_log_lines"))
    return totals.select("host", F.pow("requests", 2).alias("requests_squared"), F.sqrt("bytes").alias("bytes_root"))


def fn_round_at(spark: SparkSession, folder: str) -> DataFrame:
    """(station, date, range): daily ranges rounded to one place, half away from zero."""
    return weather.station_day_ranges(read_table(spark, folder, "weather_obs")).select("station", "date", "range")


def fn_array_access_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, first, rest): the first field of each adjacency line and the others as integers."""
    fields = whitespace_fields(F.col("value"))
    lines = read_table(spark, folder, "link_lines")
    return lines.select(
        "line_id",
        F.get(fields, 0).alias("first"),
        F.transform(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), lambda x: x.try_cast("bigint")).alias("rest"),
    )


def fn_array_build_at(spark: SparkSession, folder: str) -> DataFrame:
    """(dest, path): each reachable destination's path as an array, source first."""
    paths = graph.multi_target_paths(parse_adjacency(read_table(spark, folder, "link_lines")), graph.DEFAULT_SOURCE, graph.DEFAULT_DESTS)
    return paths.groupBy("dest").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("step", "node"))), lambda s: s["node"]).alias("path")
    )


def fn_json_field_at(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, subreddit, author, score): top-level fields of comment lines read by name (NULL when absent)."""
    parsed = parse_json_lines(read_table(spark, folder, "comment_lines"))
    return parsed.select("line_id", *[F.try_variant_get("_v", f"$.{n}", "string").alias(n) for n in ("subreddit", "author", "score")])


def fn_struct_at(spark: SparkSession, folder: str) -> DataFrame:
    """(hour, best): the largest (views, title) pair of each hour's English content pages, compared as a struct."""
    pages = filter_content_pages_at(spark, folder)
    return pages.groupBy("hour").agg(F.max(F.struct("views", "title")).alias("best"))


# --- graph search stages ------------------------------------------------------------------


def _adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return parse_adjacency(read_table(spark, folder, "link_lines"))


def seed_distances_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): the initial search state, 0 for the source and NULL elsewhere."""
    nodes = _adjacency(spark, folder).select("node")
    source = graph.DEFAULT_SOURCE
    return nodes.select(
        "node",
        F.lit(None).cast("long").alias("predecessor"),
        F.when(F.col("node") == source, F.lit(0)).cast("int").alias("distance"),
    )


def edge_list_at(spark: SparkSession, folder: str) -> DataFrame:
    """(src, dst): one row per neighbour entry of every adjacency line (the edge list)."""
    return _adjacency(spark, folder).select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))


def explode_neighbors_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): one candidate per out-edge of every reached node, one hop farther than it."""
    adj = _adjacency(spark, folder)
    reached = graph.bfs_distances(adj, graph.DEFAULT_SOURCE).select("node", "distance")
    return adj.join(reached, "node").select(
        F.explode("neighbors").alias("node"), F.col("node").alias("predecessor"), (F.col("distance") + 1).alias("distance")
    )


def bfs_early_stop_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): the nodes reached when the search stops after the round
    that reaches the destination."""
    result = graph.search_to(_adjacency(spark, folder), graph.DEFAULT_SOURCE, graph.DEFAULT_DEST)
    return result.reached


def join_state_adjacency_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance, neighbors): every node with its own line, its final search
    state (NULL when unreached) and its neighbour list."""
    adj = _adjacency(spark, folder)
    reached = graph.bfs_distances(adj, graph.DEFAULT_SOURCE)
    return adj.join(reached, "node", "left").select("node", "predecessor", "distance", "neighbors")


def lookup_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): the search state of the destination node alone."""
    reached = graph.bfs_distances(_adjacency(spark, folder), graph.DEFAULT_SOURCE)
    return reached.where(F.col("node") == graph.DEFAULT_DEST)


def union_all_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): the seed state followed by the first round's candidates,
    duplicates kept, as the search appends them before keeping the nearest."""
    adj = _adjacency(spark, folder)
    seed = seed_distances_at(spark, folder)
    first = adj.where(F.col("node") == graph.DEFAULT_SOURCE).select(
        F.explode("neighbors").alias("node"), F.col("node").alias("predecessor"), F.lit(1).alias("distance")
    )
    return seed.unionByName(first)


def argmin_by_key_at(spark: SparkSession, folder: str) -> DataFrame:
    """(node, predecessor, distance): for every node in the appended state, the nearest entry,
    ties to the smallest predecessor."""
    appended = union_all_at(spark, folder).where(F.col("distance").isNotNull())
    best = appended.groupBy("node").agg(F.min(F.struct("distance", "predecessor")).alias("b"))
    return best.select("node", F.col("b.predecessor").alias("predecessor"), F.col("b.distance").alias("distance"))


FILTER_QUALITY_FLAG_SQL = "SELECT * FROM weather_obs WHERE qflag IS NULL"

FILTER_OBSERVATION_TYPE_SQL = """
    SELECT station, date, observation, value FROM weather_obs
    WHERE qflag IS NULL AND observation IN ('TMAX', 'TMIN')
"""

FILTER_CONTENT_PAGES_SQL = f"""
    SELECT * FROM ({pageviews.PARSE_PAGECOUNTS_SQL})
    WHERE lang = 'en' AND title <> 'Main_Page' AND NOT starts_with(title, 'Special:')
"""

FILTER_POSITIVE_AVERAGE_SQL = f"SELECT subreddit, avg_score FROM ({comments.POSITIVE_SUBREDDIT_MEANS_SQL})"

PROJECT_COLUMNS_SQL = f"SELECT host, bytes FROM ({weblogs.PARSE_ACCESS_LOG_SQL})"

DERIVE_COLUMNS_SQL = f"""
    SELECT host, requests AS x, bytes AS y, requests::DOUBLE * requests AS x2, bytes::DOUBLE * bytes AS y2,
           requests::DOUBLE * bytes AS xy
    FROM ({weblogs.HOST_REQUEST_TOTALS_SQL})
"""

SUM_BY_KEY_SQL = f"SELECT host, bytes FROM ({weblogs.HOST_REQUEST_TOTALS_SQL})"

GLOBAL_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM ({weblogs.HOST_REQUEST_TOTALS_SQL})"

FN_LOWER_SQL = "SELECT line_id, lower(value) AS value FROM corpus_lines"

FN_SPLIT_WHITESPACE_SQL = """
    SELECT line_id, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS fields FROM pagecount_lines
"""

FN_SPLIT_REGEX_SQL = "SELECT line_id, regexp_split_to_array(lower(value), '[[:punct:][:space:]]+') AS pieces FROM corpus_lines"

FN_REGEX_CAPTURE_SQL = f"""
    SELECT line_id, host, datetime, path, bytes::VARCHAR AS bytes FROM ({weblogs.PARSE_ACCESS_LOG_SQL})
"""

FN_STARTSWITH_SQL = f"""
    SELECT line_id, title, starts_with(title, 'Special:') AS special FROM ({pageviews.PARSE_PAGECOUNTS_SQL})
"""

FN_REPLACE_SQL = """
    SELECT line_id, replace(list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '')[1], ':', '') AS node
    FROM link_lines
"""

FN_FORMAT_SQL = f"SELECT hour || chr(9) || views::VARCHAR || chr(9) || title AS value FROM ({pageviews.HOURLY_TOP_PAGE_SQL})"

FN_CAST_SQL = f"""
    SELECT line_id, TRY_CAST(f[4] AS BIGINT) AS views FROM (
        SELECT line_id, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f FROM pagecount_lines
    )
"""

FN_ARITHMETIC_SQL = f"""
    SELECT station, date, temp_max, temp_min, temp_max - temp_min AS difference FROM ({weather.STATION_DAY_RANGES_SQL})
"""

FN_POWER_SQL = f"""
    SELECT host, pow(requests, 2) AS requests_squared, sqrt(bytes) AS bytes_root FROM ({weblogs.HOST_REQUEST_TOTALS_SQL})
"""

FN_ROUND_SQL = f"SELECT station, date, range FROM ({weather.STATION_DAY_RANGES_SQL})"

FN_ARRAY_ACCESS_SQL = """
    SELECT line_id, f[1] AS first, list_transform(f[2:], lambda x: TRY_CAST(x AS BIGINT)) AS rest FROM (
        SELECT line_id, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f FROM link_lines
    )
"""

FN_ARRAY_BUILD_SQL = f"SELECT dest, list(node ORDER BY step) AS path FROM ({graph.MULTI_TARGET_PATHS_SQL}) GROUP BY dest"

SEED_DISTANCES_SQL = f"""
    SELECT node, NULL::BIGINT AS predecessor, CASE WHEN node = 1 THEN 0 END::INTEGER AS distance
    FROM ({graph.PARSE_ADJACENCY_SQL})
"""

EDGE_LIST_SQL = f"SELECT node AS src, unnest(neighbors) AS dst FROM ({graph.PARSE_ADJACENCY_SQL})"

EXPLODE_NEIGHBORS_SQL = f"""
    SELECT unnest(a.neighbors) AS node, a.node AS predecessor, d.distance + 1 AS distance
    FROM ({graph.PARSE_ADJACENCY_SQL}) AS a JOIN ({graph.BFS_DISTANCES_SQL}) AS d ON a.node = d.node
"""

JOIN_STATE_ADJACENCY_SQL = f"""
    SELECT a.node, d.predecessor, d.distance, a.neighbors
    FROM ({graph.PARSE_ADJACENCY_SQL}) AS a LEFT JOIN ({graph.BFS_DISTANCES_SQL}) AS d ON a.node = d.node
"""

LOOKUP_BY_KEY_SQL = f"SELECT * FROM ({graph.BFS_DISTANCES_SQL}) WHERE node = 40"

UNION_ALL_SQL = f"""
    SELECT * FROM ({SEED_DISTANCES_SQL})
    UNION ALL
    SELECT unnest(neighbors) AS node, node AS predecessor, 1 AS distance FROM ({graph.PARSE_ADJACENCY_SQL}) WHERE node = 1
"""

ARGMIN_BY_KEY_SQL = f"""
    SELECT node, min(predecessor) AS predecessor, distance FROM (
        SELECT *, min(distance) OVER (PARTITION BY node) AS nearest FROM ({UNION_ALL_SQL}) WHERE distance IS NOT NULL
    ) WHERE distance = nearest GROUP BY node, distance
"""

BFS_EARLY_STOP_SQL = f"""
    SELECT * FROM ({graph.BFS_DISTANCES_SQL})
    WHERE distance <= coalesce((SELECT greatest(distance, 1) FROM ({graph.BFS_DISTANCES_SQL}) WHERE node = 40), 6)
"""

SORT_BY_KEY_SQL = words.WORD_COUNT_SQL

FN_STRUCT_SQL = f"SELECT hour, max({{'views': views, 'title': title}}) AS best FROM ({FILTER_CONTENT_PAGES_SQL}) GROUP BY hour"
