"""Shortest directed paths in a graph given as adjacency lines 'node: n1 n2 ...'.

Edges cost one hop. Among equally near predecessors the smallest node id is
kept, so distances, predecessors and paths are deterministic. Nodes without a
line of their own have no out-edges but can still be reached.
"""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.graph import (
    DEFAULT_MAX_HOPS,
    SearchResult,
    backtrack_paths,
    bfs,
    destinations,
    edges_from_adjacency,
    snapshots,
)
from kestrel.operators.lineage import discard, materialize
from kestrel.operators.page_rank import page_rank as rank_nodes
from kestrel.operators.parse import parse_adjacency, parse_adjacency_rejects
from kestrel.sources.tables import read_table

# Parameters used by the folder-level entry points: the search source, the single
# destination of the path job, and the destinations of the multi-target job.
DEFAULT_SOURCE = 1
DEFAULT_DEST = 40
DEFAULT_DESTS = tuple(range(1, 41))
DEFAULT_SOURCE_TITLE = "Amber_Bridge"
DEFAULT_DEST_TITLE = "Silver_Windmill"

# Sketches that a round of ``degrees_of_separation`` moves at once, in bytes, and the fewest bits of one.
SKETCH_BYTES = 2 << 30
SMALLEST_SKETCH = 8


def bfs_distances(adjacency: DataFrame, source: int, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(node, predecessor, distance) for every node within ``max_hops`` of ``source``."""
    spark = adjacency.sparkSession
    return bfs(spark, edges_from_adjacency(adjacency), source, max_hops).reached


def reachable_by_distance(adjacency: DataFrame, source: int, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(distance, nodes): how many nodes are first reached at each hop count."""
    reached = bfs_distances(adjacency, source, max_hops)
    return reached.groupBy("distance").agg(F.count(F.lit(1)).alias("nodes"))


def search_to(adjacency: DataFrame, source: int, dest: int, max_hops: int = DEFAULT_MAX_HOPS, on_round=None) -> SearchResult:
    """Search from ``source`` until the round that reaches ``dest``, at most ``max_hops`` rounds."""
    spark = adjacency.sparkSession
    return bfs(spark, edges_from_adjacency(adjacency), source, max_hops, dest=dest, on_round=on_round)


def shortest_path(adjacency: DataFrame, source: int, dest: int, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(step, node): one shortest path from ``source`` to ``dest``, step 0 being the source.

    Empty when ``dest`` is unreachable within ``max_hops``.
    """
    result = search_to(adjacency, source, dest, max_hops)
    spark = adjacency.sparkSession
    return backtrack_paths(result.layers, destinations(spark, [dest])).select("step", "node")


def multi_target_paths(
    adjacency: DataFrame, source: int, dests, max_hops: int = DEFAULT_MAX_HOPS
) -> DataFrame:
    """(dest, step, node): a shortest path to each destination, from one search that stops
    once every destination is reached."""
    spark = adjacency.sparkSession
    layers = bfs(spark, edges_from_adjacency(adjacency), source, max_hops, dest=list(dests)).layers
    return backtrack_paths(layers, destinations(spark, dests))


def bfs_snapshots(adjacency: DataFrame, source: int, dest: int, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(iteration, node, predecessor, distance): the search state after every round."""
    result = search_to(adjacency, source, dest, max_hops)
    return snapshots(adjacency.select("node"), result)


def dangling_link_targets(adjacency: DataFrame) -> DataFrame:
    """(node, in_links, sources): nodes that are pointed to but have no line of their own.

    Each line's neighbours are sorted, so that the first of equal ones marks the line as a source.
    Occurrences are then combined per target in every task before the shuffle.
    """
    sorted_lists = adjacency.select(F.explode(F.array(F.sort_array("neighbors"))).alias("n"))
    marked = F.expr("transform(n, (x, i) -> struct(x AS node, coalesce(x <> get(n, i - 1), true) AS first))")
    per_node = sorted_lists.select(F.inline(marked)).groupBy("node").agg(
        F.count(F.lit(1)).alias("in_links"), F.count_if("first").alias("sources")
    )
    return per_node.join(adjacency.select("node"), "node", "left_anti")


def page_rank(adjacency: DataFrame, titles: DataFrame) -> DataFrame:
    """(node, title, rank): every node's importance, with its title from (node, title) rows, NULL if it has none."""
    ranks = rank_nodes(edges_from_adjacency(adjacency), adjacency.select("node"))
    return ranks.join(titles.select("node", "title"), "node", "left").select("node", "title", "rank")


def title_path(adjacency: DataFrame, titles: DataFrame, source: str, dest: str, max_hops: int = DEFAULT_MAX_HOPS) -> DataFrame:
    """(step, node, title): a shortest path between the pages titled ``source`` and ``dest``.

    A title that several nodes have means the smallest of them. An unknown title gives no rows.
    """
    found = titles.where(F.col("title").isin(source, dest)).groupBy("title").agg(F.min("node").alias("node"))
    ends = {r["title"]: r["node"] for r in found.collect()}  # two rows at most
    if source not in ends or dest not in ends:
        return titles.where(F.lit(False)).select(F.lit(0).alias("step"), "node", "title")
    path = shortest_path(adjacency, ends[source], ends[dest], max_hops)
    return path.join(titles.select("node", "title"), "node", "left").select("step", "node", "title")


def degrees_of_separation(adjacency: DataFrame, max_hops: int = DEFAULT_MAX_HOPS, sketch_bits: int = 12) -> DataFrame:
    """(hops, pairs): the estimated number of node pairs joined by a path of at most 0, 1, ... ``max_hops`` links.

    Every node keeps a HyperLogLog sketch of the nodes it reaches, of fixed size. A round merges
    into it those of the nodes it links to, so a path longer by one link costs one join and no pair is
    ever written out. Sketches of 12 bits are off by about 2% (standard error).

    A round moves a sketch over every link. For large graphs the reached nodes are dealt into 2, 4, 8 or 16 classes that
    are counted one after the other, with sketches smaller by that factor. Their errors are independent, so the sum is as exact as one
    large sketch, while the disk holds the sketches of one class at a time.
    """
    spark = adjacency.sparkSession
    edges = materialize(edges_from_adjacency(adjacency).where(F.col("src") != F.col("dst")).distinct(), name="edges")
    nodes = materialize(adjacency.select("node").union(edges.select("dst")).distinct(), name="nodes")
    moved, bits = edges.count() << sketch_bits, sketch_bits
    while moved > SKETCH_BYTES and bits > SMALLEST_SKETCH:
        moved, bits = moved >> 1, bits - 1
    classes = 1 << (sketch_bits - bits)
    pairs = [0.0] * (max_hops + 1)
    for number in range(classes):
        some = nodes.where(F.pmod(F.xxhash64("node"), F.lit(classes)) == number)
        for hops, found in enumerate(_pairs_by_hops(some, edges, max_hops, bits)):
            pairs[hops] += found
    return spark.createDataFrame(list(enumerate(pairs)), "hops int, pairs double")


def _pairs_by_hops(targets: DataFrame, edges: DataFrame, max_hops: int, sketch_bits: int) -> list[float]:
    """The estimated number of pairs whose second node is in ``targets``, within 0, 1, ... ``max_hops`` links."""
    own = targets.groupBy("node").agg(F.hll_sketch_agg("node", F.lit(sketch_bits)).alias("reached"))
    pairs: list[float] = []
    before = None
    for hops in range(max_hops + 1):
        seen = Observation(f"pairs within {hops} hops")
        state = materialize(own.observe(seen, F.sum(F.hll_sketch_estimate("reached")).alias("pairs")), name="reached")
        if before is not None:
            discard(before)
        before = state
        pairs.append(max(float(seen.get["pairs"] or 0), *pairs[-1:], 0.0))
        passed = edges.join(state.withColumnRenamed("node", "dst"), "dst").select(F.col("src").alias("node"), "reached")
        own = state.unionByName(passed).groupBy("node").agg(F.hll_union_agg("reached").alias("reached"))
    discard(before)
    return pairs


def degrees_of_separation_at(spark: SparkSession, folder: str) -> DataFrame:
    """``degrees_of_separation`` over the tables in ``folder``."""
    return degrees_of_separation(parse_adjacency(_links(spark, folder)))


def _links(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "link_lines")


def parse_adjacency_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_adjacency`` over the tables in ``folder``."""
    return parse_adjacency(_links(spark, folder), on_bad="fail")


def parse_adjacency_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_adjacency_rejects`` over the tables in ``folder``."""
    return parse_adjacency_rejects(_links(spark, folder))


def bfs_distances_at(spark: SparkSession, folder: str) -> DataFrame:
    """``bfs_distances`` over the tables in ``folder``."""
    return bfs_distances(parse_adjacency(_links(spark, folder)), DEFAULT_SOURCE)


def reachable_by_distance_at(spark: SparkSession, folder: str) -> DataFrame:
    """``reachable_by_distance`` over the tables in ``folder``."""
    return reachable_by_distance(parse_adjacency(_links(spark, folder)), DEFAULT_SOURCE)


def shortest_path_at(spark: SparkSession, folder: str) -> DataFrame:
    """``shortest_path`` over the tables in ``folder``."""
    return shortest_path(parse_adjacency(_links(spark, folder)), DEFAULT_SOURCE, DEFAULT_DEST)


def multi_target_paths_at(spark: SparkSession, folder: str) -> DataFrame:
    """``multi_target_paths`` over the tables in ``folder``."""
    return multi_target_paths(parse_adjacency(_links(spark, folder)), DEFAULT_SOURCE, DEFAULT_DESTS)


def bfs_snapshots_at(spark: SparkSession, folder: str) -> DataFrame:
    """``bfs_snapshots`` over the tables in ``folder``."""
    return bfs_snapshots(parse_adjacency(_links(spark, folder)), DEFAULT_SOURCE, DEFAULT_DEST)


def dangling_link_targets_at(spark: SparkSession, folder: str) -> DataFrame:
    """``dangling_link_targets`` over the tables in ``folder``."""
    return dangling_link_targets(parse_adjacency(_links(spark, folder), keep=("line_id",)))


def page_rank_at(spark: SparkSession, folder: str) -> DataFrame:
    """``page_rank`` over the tables in ``folder``."""
    return page_rank(parse_adjacency(_links(spark, folder)), read_table(spark, folder, "node_titles"))


def title_path_at(spark: SparkSession, folder: str) -> DataFrame:
    """``title_path`` over the tables in ``folder``."""
    titles = read_table(spark, folder, "node_titles")
    return title_path(parse_adjacency(_links(spark, folder)), titles, DEFAULT_SOURCE_TITLE, DEFAULT_DEST_TITLE)


# Adjacency lines as an edge table in DuckDB.
_ADJ_SQL = """
    SELECT line_id, CAST(replace(f[1], ':', '') AS BIGINT) AS node,
           list_transform(f[2:], lambda x: CAST(x AS BIGINT)) AS neighbors
    FROM (SELECT line_id, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f FROM link_lines)
"""

PARSE_ADJACENCY_SQL = f"SELECT node, neighbors FROM ({_ADJ_SQL})"

PARSE_ADJACENCY_REJECTS_SQL = """
    SELECT line_id, value FROM (
        SELECT line_id, value, list_filter(regexp_split_to_array(value, '\\s+'), lambda x: x <> '') AS f FROM link_lines
    ) WHERE len(f) = 0
        OR TRY_CAST(replace(f[1], ':', '') AS BIGINT) IS NULL
        OR NOT regexp_full_match(replace(f[1], ':', ''), '[+-]?[0-9]+')
        OR len(list_filter(f[2:], lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0
"""

DANGLING_LINK_TARGETS_SQL = f"""
    SELECT e.node, count(*)::BIGINT AS in_links, count(DISTINCT e.line_id)::BIGINT AS sources
    FROM (SELECT line_id, unnest(neighbors) AS node FROM ({_ADJ_SQL})) AS e
    WHERE e.node NOT IN (SELECT node FROM ({_ADJ_SQL}))
    GROUP BY e.node
"""

# Breadth-first distances as a recursive query: every (node, hops) walk up to six hops,
# then the fewest hops per node and the smallest predecessor one hop closer.
_EDGES_SQL = f"SELECT DISTINCT node AS src, unnest(neighbors) AS dst FROM ({_ADJ_SQL})"

BFS_DISTANCES_SQL = f"""
    WITH RECURSIVE edges AS ({_EDGES_SQL}),
    walk(node, hops) AS (
        SELECT 1::BIGINT, 0
        UNION
        SELECT e.dst, w.hops + 1 FROM walk AS w JOIN edges AS e ON e.src = w.node WHERE w.hops < 6
    ),
    dist AS (SELECT node, min(hops) AS distance FROM walk GROUP BY node)
    SELECT d.node,
           (SELECT min(e.src) FROM edges AS e JOIN dist AS p ON p.node = e.src
             WHERE e.dst = d.node AND p.distance = d.distance - 1) AS predecessor,
           d.distance::INTEGER AS distance
    FROM dist AS d
"""

REACHABLE_BY_DISTANCE_SQL = f"SELECT distance, count(*)::BIGINT AS nodes FROM ({BFS_DISTANCES_SQL}) GROUP BY distance"

# Paths: follow predecessors back from each destination within six hops.
_PATHS_SQL = f"""
    WITH RECURSIVE dist AS ({BFS_DISTANCES_SQL}),
    path(dest, step, node, pred) AS (
        SELECT node, distance, node, predecessor FROM dist WHERE node IN ({{dests}})
        UNION ALL
        SELECT p.dest, d.distance, d.node, d.predecessor FROM path AS p JOIN dist AS d ON d.node = p.pred
    )
    SELECT dest, step::INTEGER AS step, node FROM path
"""

SHORTEST_PATH_SQL = f"SELECT step, node FROM ({_PATHS_SQL.format(dests='40')})"

MULTI_TARGET_PATHS_SQL = _PATHS_SQL.format(dests=", ".join(str(d) for d in range(1, 41)))

TITLE_PATH_SQL = f"""
    SELECT p.step, p.node, t.title
    FROM ({_PATHS_SQL.format(dests="(SELECT min(node) FROM node_titles WHERE title = 'Silver_Windmill')")}) AS p
    LEFT JOIN node_titles AS t USING (node)
"""

# Snapshots: rounds run until the destination (40) is within i + 1 hops, at most six.
BFS_SNAPSHOTS_SQL = f"""
    WITH dist AS ({BFS_DISTANCES_SQL}),
    rounds AS (
        SELECT coalesce((SELECT greatest(distance, 1) FROM dist WHERE node = 40), 6) AS n
    ),
    nodes AS (
        SELECT coalesce(l.node, d.node) AS node, l.node IS NOT NULL AS has_line, d.predecessor, d.distance
        FROM (SELECT DISTINCT node FROM ({_ADJ_SQL})) AS l FULL OUTER JOIN dist AS d ON l.node = d.node
    )
    SELECT i.iteration::INTEGER AS iteration, n.node,
           CASE WHEN n.distance <= i.iteration + 1 THEN n.predecessor END AS predecessor,
           CASE WHEN n.distance <= i.iteration + 1 THEN n.distance END AS distance
    FROM nodes AS n, (SELECT range AS iteration FROM range((SELECT n FROM rounds))) AS i
    WHERE n.has_line OR n.distance <= i.iteration + 1
"""
