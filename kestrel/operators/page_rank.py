"""Importance of the nodes of a directed graph by who links to them."""

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from kestrel.operators.graph import kept_by_source
from kestrel.operators.lineage import materialize

DEFAULT_DAMPING = 0.85
# Changes up to this part of the allowed one wait at their node. More of them would add up elsewhere and cost further rounds.
PASSED_ON = 0.25


def page_rank(edges: DataFrame, nodes: DataFrame, damping: float = DEFAULT_DAMPING, tolerance: float = 1e-3) -> DataFrame:
    """(node, rank) for every node of ``edges`` (src, dst) and ``nodes`` (node); ranks sum to 1 within ``tolerance``.

    A node shares ``damping`` of its rank equally among the nodes it links to, or among all nodes
    if it links to none. The rest is shared among all nodes. Repeated links count once, a node's
    link to itself not at all.

    Each round hands on only what is still missing: a node passes the change of its rank to the nodes it links to, and not before
    the change matters. What no node has passed on yet is the amount by which the ranks miss their equation. Rounds go
    on until this is at most ``tolerance`` times what every node gets for nothing, (1 - damping) / nodes. Then every rank is
    within ``tolerance`` of the solution, relative to its size, as both are spread along the same links.

    The links stay in place, dealt out by source node. A round moves the changes to them and the
    shares back, added up per task first, so that a node with very many links pointing to it is no hot key.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError("damping must lie between 0 and 1, and tolerance above 0")
    with kept_by_source(edges.where(F.col("src") != F.col("dst"))) as links:
        degrees = [links.select(F.col("src").alias("node"), F.lit(1).alias("out"))]
        # Every node counts, those without links too.
        degrees += [df.select(F.col(c).alias("node"), F.lit(0)) for df, c in ((links, "dst"), (edges, "src"), (nodes, "node"))]
        size = Observation("graph size")
        counted = reduce(DataFrame.union, degrees).groupBy("node").agg(F.sum("out").alias("out"))
        sizes = [F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("out") == 0).alias("dead_ends")]
        state = materialize(counted.observe(size, *sizes), name="graph-nodes")
        n = size.get["nodes"]
        if not n:
            return state.select("node", F.lit(0.0).alias("rank"))
        free = (1 - damping) / n
        least = tolerance * free * PASSED_ON
        # All ranks start as 1 / n, which every node still has to pass on.
        state = state.select("node", "out", F.lit(0.0).cast("float").alias("rank"), F.lit(1.0 / n).cast("float").alias("rest"))
        dead_rest = size.get["dead_ends"] / n
        base = free - 1.0 / n
        while True:
            seen = Observation("ranks")
            new = _passed_on(state, links, damping, least, base + damping * dead_rest / n).observe(
                seen,
                F.sum(F.when((F.col("out") == 0) & (F.abs("rest") > least), F.col("rest")).otherwise(0.0)).alias("dead_rest"),
                F.max(F.abs("rest")).alias("most"),
            )
            state = materialize(new, name="ranks")
            if seen.get["most"] <= tolerance * free:
                return state.select("node", (F.col("rank").cast("double") + F.col("rest")).alias("rank"))
            dead_rest, base = seen.get["dead_rest"], 0.0


def _passed_on(state: DataFrame, links: DataFrame, damping: float, least: float, base: float) -> DataFrame:
    """(node, out, rank, rest) after every ``rest`` above ``least`` has moved into its node's rank and, damped, over ``links``.

    Every node's new rest starts from ``base``.
    """
    moves = F.abs("rest") > least
    shares = state.where(moves & (F.col("out") > 0)).select(F.col("node").alias("src"), (damping * F.col("rest") / F.col("out")).cast("float").alias("rest"))
    received = shares.join(links, "src").select(F.col("dst").alias("node"), F.lit(0).cast("long").alias("out"), F.lit(0.0).cast("float").alias("rank"), "rest")
    none = F.lit(0.0).cast("float")
    own = state.select("node", "out", (F.col("rank") + F.when(moves, F.col("rest")).otherwise(none)).alias("rank"), F.when(moves, none).otherwise(F.col("rest")).alias("rest"))
    # A node's own row has its rank; the others only add to its rest.
    summed = own.unionByName(received).groupBy("node").agg(F.max("out").alias("out"), F.sum("rank").alias("rank"), F.sum("rest").alias("rest"))
    # Single precision is a thousand times finer than any useful tolerance, and half as much to write and move.
    return summed.select("node", "out", F.col("rank").cast("float").alias("rank"), (F.col("rest") + F.lit(base)).cast("float").alias("rest"))
