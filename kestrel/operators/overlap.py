"""Overlap of groups through the members they share."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.grouped import lookup_join
from kestrel.operators.lineage import materialize

# Largest number of groups of one member that a single task pairs with each other, roughly.
DEFAULT_BLOCK = 1000


def shared_members(memberships: DataFrame, group: str, member: str, block: int = DEFAULT_BLOCK) -> tuple[DataFrame, DataFrame]:
    """((first, second, shared), (group, members)): the number of members that every two groups have in common, and each group's size.

    ``memberships`` holds each (group, member) once; ``first`` is before ``second``. Only groups with a common member give a row.

    The groups of one member are paired by a join on the member. A member of more than ``block``
    groups would make all its pairs in one task, so its groups are dealt into blocks and each two blocks meet
    under a key of their own. Every task adds up the pairs it finds before they are moved.
    """
    rows = materialize(memberships.select(F.col(group).alias("group"), F.col(member).alias("member")), name="memberships")
    sizes = rows.groupBy("group").agg(F.count(F.lit(1)).alias("members")).withColumnRenamed("group", group)
    wide = rows.groupBy("member").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    wide = wide.select("member", F.ceil(F.col("n") / block).cast("int").alias("blocks"))
    dealt = lookup_join(rows, wide, "member", how="left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("group"), F.col("blocks")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    firsts = dealt.select("member", F.col("group").alias("first"), own.alias("_i"), every.alias("_j"))
    seconds = dealt.select("member", F.col("group").alias("second"), every.alias("_i"), own.alias("_j"))
    met = firsts.join(seconds, ["member", "_i", "_j"]).where(F.col("first") < F.col("second"))
    return met.groupBy("first", "second").agg(F.count(F.lit(1)).alias("shared")), materialize(sizes, name="group-sizes")
