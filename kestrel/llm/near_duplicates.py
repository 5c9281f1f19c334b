"""Near-duplicate documents by bottom-k sketches of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets reaches the
threshold; a component is everything reachable over links.

1. One hash function maps each document to its set of shingle hashes. The smallest hashes are
   its sketch. Documents with equal sets are one from here on.
2. Inverted lists of retained hashes give candidates. Similar documents share most of their
   sketch, so it is enough to list a document under its rarest retained hashes, and a passage that
   a third of all documents quote makes no long lists.
3. Candidates pass when the sketch of their union says they may be similar, and are then
   compared on their full sets.

Short lists yield all their pairs but those whose sketches differ too much, as the parity maps that
the lists carry show. A long list, such as thousands of copies with small edits, is
first compared with its most typical member only, which connects nearly all of it. Pairs within a
component need no comparison any more, so only the few documents outside the list's largest
component are then compared with the others.

NULL texts and texts without words have an empty set and are linked with nothing. Extra columns
are ignored. Rows that repeat a doc_id count as one document and each get its result.
"""

import math

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.mapping import map_documents
from kestrel.llm.shingles import SLACK, WordHashes, parity_map, places_apart, shingle_set
from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

# Retained hashes of a document.
SKETCH = 48
# Similar documents (0.8 and more) share at least this part of their retained hashes: of 48
# draws that each hit with probability 0.8, fewer than 20 hit once in 10^8 cases.
SHARED = 20 / 48
# Lists up to this length yield all their pairs.
SHORT_LIST = 12
# A sketch estimate below this rules a similarity of 0.8 out (five standard errors).
LOWEST_ESTIMATE = 0.5
# Places of the parity maps of full sets, which differ in far more hashes than sketches.
SET_BITS = 1024


def _sketches(docs: DataFrame, width: int) -> DataFrame:
    """(doc_id, n, set_id, sketch, parity) per document.

    ``set_id`` is a 128-bit hash of the whole set, ``parity`` the parity map of the sketch.
    """

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(text), width) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "n": [len(s) for s in sets],
                    "set_id": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "sketch": [s[:SKETCH] for s in sets],
                    "parity": [parity_map(s[:SKETCH]) for s in sets],
                }
            )

    return map_documents(docs.select("doc_id", "text"), sketch, "n long, set_id binary, sketch array<long>, parity array<long>")


def _sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles, parity): the full sets of the documents in ``ids``, which may repeat, and their parity maps."""

    def full(batches):
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(text), width) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "shingles": sets, "parity": [parity_map(s, SET_BITS) for s in sets]})

    wanted = materialize(ids.distinct(), "ids")
    texts = docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return materialize(texts.mapInPandas(full, "doc_id long, shingles array<long>, parity array<long>"), "shingles")


def _rare_lists(sketches: DataFrame, threshold: float) -> DataFrame:
    """(list, doc_id, shared): each document under the rarest retained hashes that others retain too.

    Documents that share at least s of r retained hashes share one of the first r - s + 1 in any
    common order; here rare hashes come first. Hashes that nobody else retains take up places
    in that order but make no list.

    The sizes of similar sets differ by the threshold at most, so lists are split by classes of
    size that grow by this factor, and a document is listed in its own class and the next.
    """
    rows = sketches.select("doc_id", "n", F.size("sketch").alias("kept"), F.explode("sketch").alias("list"))
    common = rows.groupBy("list").agg(F.count("*").alias("df")).where("df > 1")
    shared = rows.join(common, "list").groupBy("doc_id").agg(
        F.first("n").alias("n"), F.first("kept").alias("kept"), F.sort_array(F.collect_list(F.struct("df", "list"))).alias("lists")
    )
    places = F.expr(f"kept - CAST(ceil(kept * {SHARED}) AS int) + 1 - (kept - size(lists))")
    size_class = F.floor(F.log("n") / (-math.log(threshold) * 1.000001))
    return (
        shared.withColumn("places", places)
        .where("places > 0")
        .withColumn("class", size_class)
        .select("doc_id", "class", F.size("lists").alias("shared"), F.explode(F.expr("slice(lists, 1, places)")).alias("l"))
        .select("doc_id", "shared", "l.list", F.explode(F.array("class", F.col("class") + 1)).alias("class"))
        .select(F.xxhash64("list", "class").alias("list"), "doc_id", "shared")
    )


def _possible(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) that their sketches don't rule out."""
    a = sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sa"))
    b = sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sb"))
    union = F.expr(f"slice(sort_array(array_union(sa, sb)), 1, {SKETCH})")
    estimated = pairs.join(a, "a").join(b, "b").withColumn("u", union)
    return estimated.where(F.expr(f"size(array_intersect(array_intersect(u, sa), sb)) >= {LOWEST_ESTIMATE} * size(u)")).select("a", "b")


def _linked(pairs: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) whose full sets reach the threshold. Only documents in a pair get their set built again."""
    sets = _sets(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")), width)
    a = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("fa"))
    b = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("fb"))
    compared = pairs.join(a, "a").join(b, "b").withColumn("both", F.size(F.array_intersect("fa", "fb")))
    return compared.where(f"both >= {threshold} * (size(fa) + size(fb) - both)").select("a", "b")


def _short_pairs(short: DataFrame, sketches: DataFrame) -> DataFrame:
    """(a, b): the pairs within each of the ``short`` lists whose sketches may share enough.

    Most documents that meet here merely have a rare shingle in common. Similar ones share the
    part ``SHARED`` of their retained hashes, so that the maps of their sketches can't differ in more
    places than the other hashes of both.
    """
    members = short.join(sketches.select("doc_id", F.size("sketch").alias("kept"), "parity"), "doc_id")
    x, y = (members.select("list", *[F.col(c).alias(f"{side}_{c}") for c in ("doc_id", "kept", "parity")]) for side in "xy")
    near = f"{places_apart('x_parity', 'y_parity')} <= (1 - {SHARED}D) * (x_kept + y_kept) + {SLACK}D"
    met = x.join(y, (x["list"] == y["list"]) & F.expr(f"x_doc_id < y_doc_id AND {near}"))
    return met.select(F.col("x_doc_id").alias("a"), F.col("y_doc_id").alias("b")).distinct()


def _typical_pairs(lists: DataFrame) -> DataFrame:
    """(a, b): the most typical member of each list, which shares most of its hashes with others, and every other member."""
    typical = lists.groupBy("list").agg(F.max(F.struct("shared", (-F.col("doc_id")).alias("least"))).alias("t")).select("list", (-F.col("t.least")).alias("t"))
    pairs = lists.join(typical, "list").where("doc_id <> t")
    return pairs.select(F.least("doc_id", "t").alias("a"), F.greatest("doc_id", "t").alias("b")).distinct()


def _outside_pairs(lists: DataFrame, groups: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """(a, b): in each list, the documents outside its largest component with all of other components.

    Pairs that can't be similar are left out by an exact bound. Shingles that only one of these
    documents has are in no intersection, so two documents have at most m in common, the smaller
    count of their other shingles, and at least both sizes less m together. The parity maps of two
    sets bound from below how many shingles only one of them has, which is at most the part
    (1 - threshold) / (1 + threshold) of both sizes for similar ones. Copies with too many edits of
    their own are ruled out by this without being compared.
    """
    placed = lists.select("list", "doc_id").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    placed = materialize(placed.select("list", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed")
    sizes = placed.groupBy("list", "component").agg(F.count("*").alias("n"))
    main = sizes.groupBy("list").agg(F.max(F.struct("n", "component")).alias("m"), F.count("*").alias("parts")).where("parts > 1")
    split = materialize(placed.join(main.select("list", F.col("m.component").alias("main")), "list"), "split")

    involved = _sets(docs, split.select("doc_id"), width)
    holders = involved.select("doc_id", F.explode("shingles").alias("s")).groupBy("s").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    own = holders.where("n = 1").groupBy("doc_id").agg(F.count("*").alias("own"))
    shared = involved.select("doc_id", "parity", F.size("shingles").alias("n")).join(own, "doc_id", "left").select(
        "doc_id", "parity", "n", (F.col("n") - F.coalesce("own", F.lit(0))).alias("shared")
    )
    split = materialize(split.join(shared.where(f"shared >= {threshold} * n"), "doc_id"), "split")
    outside = split.where("component <> main").select("list", *[F.col(c).alias(f"x_{c}") for c in ("doc_id", "component", "n", "shared", "parity")])
    possible = f"(1 + {threshold}D) * least(shared, x_shared) + {SLACK}D >= {threshold}D * (n + x_n)"
    near = f"(1 + {threshold}D) * {places_apart('parity', 'x_parity', SET_BITS)} <= (1 - {threshold}D) * (n + x_n) + {SLACK}D"
    pairs = outside.join(split, "list").where(f"component <> x_component AND {possible} AND {near}")
    return pairs.select(F.least("doc_id", "x_doc_id").alias("a"), F.greatest("doc_id", "x_doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per document; the smallest doc_id of a component is kept."""
    sketches = materialize(_sketches(docs, width), "sketches")
    texts = sketches.where("n > 0")
    alike = materialize(
        texts.groupBy("set_id").agg(F.min("doc_id").alias("first"), F.min("n").alias("n"), F.min_by("sketch", "doc_id").alias("sketch"), F.min_by("parity", "doc_id").alias("parity")),
        "sets",
    )
    one = alike.select(F.col("first").alias("doc_id"), "n", "sketch", "parity")
    lists = materialize(_rare_lists(one, threshold), "lists")
    long = lists.groupBy("list").agg(F.count("*").alias("members")).where("members > 1")
    lists = materialize(lists.join(long, "list"), "lists")

    pairs = _short_pairs(lists.where(f"members <= {SHORT_LIST}"), one)
    long = lists.where(f"members > {SHORT_LIST}")
    pairs = materialize(_possible(pairs.union(_typical_pairs(long)).distinct(), one), "pairs")
    links = materialize(_linked(pairs, docs, width, threshold), "links")
    groups = materialize(connected_components(links, "a", "b"), "groups")
    pairs = materialize(_possible(_outside_pairs(long, groups, docs, width, threshold), one), "pairs")
    if not pairs.isEmpty():
        groups = connected_components(links.union(_linked(pairs, docs, width, threshold)), "a", "b")
    named = alike.select("set_id", "first").join(groups, F.col("first") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first").alias("component_id")
    )
    return sketches.select("doc_id", "n", "set_id").join(named, "set_id", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
        (F.coalesce("component_id", "doc_id") == F.col("doc_id")).alias("kept"),
    )


def keep_one_of_each(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the near duplicates of an earlier document (by doc_id)."""
    dropped = near_duplicates(docs, width, threshold).where("NOT kept").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def near_duplicates_at(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates of ``documents`` on pairs of words."""
    return near_duplicates(read_table(spark, folder, "documents"), width=2)
