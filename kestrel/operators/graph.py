"""Breadth-first search over a directed graph held as an edge table.

The edges are dealt out and sorted by source node once and kept that way, so that each
round moves only the newest layer (the frontier) to the edges it needs. The search keeps
one materialized DataFrame per distance layer. After the join one combining
aggregation over the candidates and the earlier layers keeps, per node, the
smallest distance and the smallest predecessor at that distance; nodes whose
smallest distance is the current one form the new layer. Layers are written
under the checkpoint folder, so the plan does not grow from round to round and
a lost executor costs at most one round.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.lineage import materialize

STATE_SCHEMA = T.StructType(
    [
        T.StructField("node", T.LongType()),
        T.StructField("predecessor", T.LongType()),
        T.StructField("distance", T.IntegerType()),
    ]
)

# Number of rounds the search runs at most; a path has at most this many edges.
DEFAULT_MAX_HOPS = 6


def edges_from_adjacency(adjacency: DataFrame) -> DataFrame:
    """(src, dst) for every neighbour entry of (node, neighbors) rows. Repeats are harmless downstream."""
    return adjacency.select(F.col("node").alias("src"), F.explode("neighbors").alias("dst"))


@contextmanager
def kept_by_source(edges: DataFrame) -> Iterator[DataFrame]:
    """The distinct (src, dst) edges, dealt out and sorted by ``src``, for as long as the block runs.

    They are moved once. A join on ``src`` inside the block finds them in place and in order, so
    Spark shuffles or broadcasts only the other side. Blocks lost with an executor are computed again.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = edges.select(F.col("src").cast("long").alias("src"), F.col("dst").cast("long").alias("dst"))
    kept = pairs.repartition(parts, "src").dropDuplicates(["src", "dst"]).sortWithinPartitions("src").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept.count()  # Spark knows where the rows lie only once they are there
        yield kept
    finally:
        kept.unpersist()


def expand(frontier: DataFrame, edges: DataFrame, distance: int) -> DataFrame:
    """(node, predecessor, distance): one candidate per out-edge of the nodes in ``frontier``."""
    return frontier.select(F.col("node").alias("src")).join(edges, "src").select(
        F.col("dst").alias("node"), F.col("src").alias("predecessor"), F.lit(distance).alias("distance")
    )


@dataclass
class SearchResult:
    """Outcome of a breadth-first search.

    ``layers[d]`` holds the nodes first reached at distance ``d`` as
    (node, predecessor, distance); ``rounds`` is the number of rounds run and
    ``found`` whether the destination (if one was given) was reached.
    """

    layers: list[DataFrame]
    rounds: int
    found: bool

    @property
    def reached(self) -> DataFrame:
        """All reached nodes with their distance and smallest predecessor."""
        return reduce(DataFrame.unionByName, self.layers)


def bfs(
    spark: SparkSession,
    edges: DataFrame,
    source: int,
    max_hops: int = DEFAULT_MAX_HOPS,
    dest: int | Sequence[int] | None = None,
    on_round: Callable[[int, list[DataFrame]], None] | None = None,
) -> SearchResult:
    """Hop distance and smallest predecessor of every node within ``max_hops`` of ``source``.

    Round ``i`` (from 0) finds the nodes at distance ``i + 1``. With ``dest`` (one
    node or a list) the search stops after the round that reaches it, or the last
    of them (a destination equal to the source counts as reached before round 0,
    which still runs). ``on_round(i, layers)`` is called after each round that
    runs, e.g. to write a snapshot; rounds after the frontier empties change
    nothing and are not recomputed.
    """
    if max_hops < 0:
        raise ValueError("max_hops must be non-negative")
    targets = None if dest is None else sorted({int(d) for d in ([dest] if isinstance(dest, int) else dest)})
    with kept_by_source(edges) as kept:
        return _search(spark, kept, source, max_hops, targets, on_round)


def _search(spark, edges, source, max_hops, targets, on_round) -> SearchResult:
    seed = spark.createDataFrame([(int(source), None, 0)], STATE_SCHEMA)
    layers = [seed]
    reached_targets = 1 if targets and int(source) in targets else 0
    found = bool(targets) and reached_targets == len(targets)
    frontier_empty = False
    rounds = 0
    for i in range(max_hops):
        if not frontier_empty:
            candidates = expand(layers[-1], edges, i + 1)
            seen = reduce(
                DataFrame.unionByName,
                [layer.select("node", F.lit(None).cast("long").alias("predecessor"), F.col("distance")) for layer in layers],
            )
            # One combining aggregation both picks the smallest predecessor and drops
            # nodes reached in an earlier round (their smaller distance wins).
            layer = (
                candidates.unionByName(seen)
                .groupBy("node")
                .agg(F.min("distance").alias("distance"), F.min("predecessor").alias("predecessor"))
                .where(F.col("distance") == i + 1)
                .select("node", "predecessor", F.col("distance").cast("int").alias("distance"))
            )
            # The layer's size and how many destinations it holds are collected by
            # the same job that writes it.
            stats = Observation(f"bfs-layer-{i + 1}")
            hit = F.col("node").isin(targets) if targets else F.lit(False)
            new = materialize(
                layer.observe(
                    stats,
                    F.count(F.lit(1)).alias("size"),
                    F.coalesce(F.sum(hit.cast("int")), F.lit(0)).alias("hits"),
                ),
                name=f"bfs-layer-{i + 1}",
            )
            if stats.get["size"] == 0:
                frontier_empty = True
            else:
                layers.append(new)
                reached_targets += stats.get["hits"]
                found = bool(targets) and reached_targets == len(targets)
        rounds = i + 1
        if on_round is not None:
            on_round(i, layers)
        if found:
            break
    return SearchResult(layers=layers, rounds=rounds, found=found)


def backtrack_paths(layers: Sequence[DataFrame], dests: DataFrame) -> DataFrame:
    """Paths from the source to each destination: (dest, step, node), step 0 being the source.

    ``dests`` has one column ``dest``, ``layers`` are those of a ``SearchResult``. The walk goes from the
    farthest layer inward. A cursor holds one row per destination met so far and is joined to
    the one layer that holds its nodes, so no hop reads or moves the whole state. A node's step is
    its distance. Unreached destinations give no rows.
    """
    wanted = dests.select(F.col("dest").cast("long")).distinct()
    start = wanted.select("dest", F.col("dest").alias("node"), F.array().cast("array<long>").alias("path"))
    cursor = start
    for distance in reversed(range(len(layers))):
        here = cursor.join(layers[distance].select("node", "predecessor"), "node")
        met = here.select("dest", F.col("predecessor").alias("node"), F.concat(F.array("node"), "path").alias("path"))
        cursor = met.unionByName(start) if distance else met
    return cursor.select("dest", F.posexplode("path").alias("step", "node"))


def snapshot_state(line_nodes: DataFrame, reached: DataFrame) -> DataFrame:
    """The full search state: every node with its own line plus every reached node,
    with (predecessor, distance) for reached nodes and NULLs for the rest."""
    return line_nodes.select("node").distinct().join(reached, "node", "full_outer").select(
        "node", "predecessor", "distance"
    )


def snapshots(line_nodes: DataFrame, result: SearchResult) -> DataFrame:
    """(iteration, node, predecessor, distance) for every round the search ran.

    Snapshot ``i`` shows distances up to ``i + 1``; nodes farther away that have
    their own line appear with NULLs. Built from one join of the line nodes with
    the final state, instead of one join per round.
    """
    flagged = line_nodes.select("node").distinct().withColumn("has_line", F.lit(True))
    state = flagged.join(result.reached, "node", "full_outer").select(
        "node", "predecessor", "distance", F.coalesce("has_line", F.lit(False)).alias("has_line")
    )
    rounds = F.sequence(F.lit(0), F.lit(max(result.rounds, 1) - 1))
    per_round = state.select("*", F.explode(rounds).alias("iteration"))
    if result.rounds == 0:
        per_round = per_round.where(F.lit(False))
    known = F.coalesce(F.col("distance") <= F.col("iteration") + 1, F.lit(False))
    return per_round.where(known | F.col("has_line")).select(
        F.col("iteration").cast("int").alias("iteration"),
        "node",
        F.when(known, F.col("predecessor")).alias("predecessor"),
        F.when(known, F.col("distance")).alias("distance"),
    )


def destinations(spark: SparkSession, dests: Sequence[int]) -> DataFrame:
    """A one-column (dest) table of destination nodes."""
    return spark.createDataFrame([(int(d),) for d in dests], "dest long")
