"""Connected components of an undirected graph given as a table of links."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.lineage import materialize


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): every node of a link with the smallest node of its component.

    Distributed union-find by alternating star contraction. A first step hangs the larger
    neighbours of every node below its smallest neighbour, a second one its smaller
    neighbours; together they turn each component into a star around its smallest node in a
    number of passes that grows with the logarithm of its size. A hub's links are never
    gathered: its smallest neighbour is a combining minimum, and the join that hands it to the
    links can be split. Each pass writes its links, so a lost executor costs one pass at most.

    Repeated links and self-links are allowed; links with a NULL end are ignored. No links give
    an empty table.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    # Written once with the self-links, which are read again at the end.
    found = materialize(ends.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    alone = found.where("a = b").select(F.col("a").alias("node"))
    down = found.where("a <> b")
    before = None
    while True:
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        root = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hung = both.where("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        moved = hung.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        down = materialize(moved.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct(), "links")
        # Equal links from one pass to the next mean that every component is a star.
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    members = down.select(F.col("a").alias("node"), F.col("b").alias("component"))
    rest = down.select("b").union(alone).distinct().select(F.col("b").alias("node"))
    return members.unionByName(rest.join(members, "node", "left_anti").select("node", F.col("node").alias("component")))
