"""Exact top-k search by inner product with a Voronoi partition of the vectors.

Every vector belongs to the cell of its nearest pivot. A summary of each cell, its pivot and
radius, bounds how well any of its vectors can score for a query: at most the query's product with
the pivot plus the query's length times the radius. A query that already knows k better scores
skips the cell. So queries visit only cells that may matter, are answered there block by
block, and the partial answers are merged.

Components are turned into integers first, so scores are exact and ties are real ties, which go to
the smaller id. Vectors that are NULL, or hold NULL or non-finite components, take no part, nor do
those whose length is not the most common one (of equally common ones, the largest). Rows that repeat an id are candidates of their own.
Queries that repeat id and vector are one query; different vectors under one id are each answered in full.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

SCALE = 1024
# Pivots, drawn by a hash of the id; the summaries sent to every task grow with this only.
PIVOTS = 256
# Vectors of a cell that one task compares at a time, and queries that visit them together.
BLOCK_ROWS = 20_000
QUERY_BLOCK = 512
# Below every score; its negative is a number too.
WORST = -(2**62)


def whole_vectors(rows: DataFrame, vector_id: str, vector: str) -> DataFrame:
    """(id, v): usable vectors with integer components floor(1024 * x)."""
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE).cast("long"))
    usable = F.forall(F.col(vector).cast("array<double>"), lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return rows.where(F.col(vector_id).isNotNull() & usable & (F.size(vector) > 0)).select(
        F.col(vector_id).cast("long").alias("id"), whole.alias("v")
    )


def _matrix(vectors) -> np.ndarray:
    return np.array(list(vectors), np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int):
    """Row numbers and columns of each row's k best scores, ties to the smaller id, without the row's own id."""
    order = np.argsort(ids, kind="stable")
    scores, ids = scores[:, order], ids[order]
    taken = ids[None, :] != own[:, None]
    ranked = np.where(taken, scores, WORST)
    keep = min(k, ranked.shape[1])
    # Everything at least as good as the k-th best, then cut in order of score and id.
    bar = -np.partition(-ranked, keep - 1, axis=1)[:, keep - 1 : keep]
    row, col = np.nonzero((ranked >= bar) & taken)
    order_in_row = np.lexsort((ids[col], -ranked[row, col], row))
    row, col = row[order_in_row], col[order_in_row]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    first = place < k
    return row[first], ids[col[first]], ranked[row[first], col[first]]


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best of ``vectors`` (id, v) for each of ``queries`` (id, v)."""
    context = vectors.sparkSession.sparkContext
    width = vectors.groupBy(F.size("v").alias("width")).count().agg(F.max(F.struct("count", "width"))["width"]).first()[0]
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    vectors = vectors.where(F.size("v") == width)
    drawn = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).toPandas()
    queries = queries.where(F.size("v") == width).select("id", "v").distinct().withColumn("key", F.xxhash64("v"))
    pivots = context.broadcast((drawn["id"].to_numpy(np.int64), _matrix(drawn["v"])))

    def assign(batches):
        centers = pivots.value[1].astype(float)
        for batch in batches:
            x = _matrix(batch["v"]).astype(float).reshape(-1, width)
            square = (x * x).sum(1)[:, None] - 2 * x @ centers.T + (centers * centers).sum(1)
            cell = square.argmin(1)
            away = np.sqrt(((x - centers[cell]) ** 2).sum(1))
            yield pd.DataFrame({"id": batch["id"], "v": batch["v"], "cell": cell, "away": away})

    cells = materialize(vectors.mapInPandas(assign, "id long, v array<long>, cell int, away double"), "cells")
    summary = cells.groupBy("cell").agg(F.max("away").alias("radius"), F.count("*").alias("rows")).toPandas()
    bounds = context.broadcast((summary["cell"].to_numpy(), summary["radius"].to_numpy()))
    # A cell with many vectors (a third of all may be equal) is dealt to several tasks.
    parts = {int(c): int(-(-n // BLOCK_ROWS)) for c, n in zip(summary["cell"], summary["rows"])}
    blocks = context.broadcast(parts)

    def visits(batches):
        pivot_ids, centers = pivots.value
        cell, radius = bounds.value
        for batch in batches:
            for start in range(0, len(batch), QUERY_BLOCK):
                block = batch.iloc[start : start + QUERY_BLOCK]
                q, own, keys = _matrix(block["v"]), block["id"].to_numpy(), block["key"].to_numpy()
                products = q @ centers.T
                # The k-th best score among the pivots, which are vectors too, is a score to beat.
                known = np.where(pivot_ids[None, :] == own[:, None], WORST, products)
                bar = np.sort(known, axis=1)[:, -k] if known.shape[1] >= k else np.full(len(q), WORST)
                highest = products[:, cell] + np.sqrt((q.astype(float) ** 2).sum(1))[:, None] * radius * (1 + 1e-9) + 1
                for c, needs in zip(cell, (highest >= bar[:, None]).T):
                    if needs.any():
                        ids, key, flat = own[needs], keys[needs], q[needs].ravel()
                        for part in range(blocks.value[int(c)]):
                            yield pd.DataFrame({"cell": [c], "part": [part], "ids": [ids], "keys": [key], "queries": [flat]})

    asked = queries.mapInPandas(visits, "cell int, part int, ids array<long>, keys array<long>, queries array<long>")
    split = F.element_at(F.create_map(*[F.lit(x) for pair in parts.items() for x in pair]), F.col("cell"))
    dealt = cells.select("cell", F.pmod(F.xxhash64("id"), split).cast("int").alias("part"), "id", "v")

    def answer(key, data, questions):
        if not len(data) or not len(questions):
            return pd.DataFrame({"query_id": [], "key": [], "vec_id": [], "score": []}).astype("int64")
        x, ids, found = _matrix(data["v"]), data["id"].to_numpy(), []
        for own, keys, flat in zip(questions["ids"], questions["keys"], questions["queries"]):
            q = np.asarray(flat, np.int64).reshape(-1, width)
            row, vec, score = _best(_products(q, x), ids, np.asarray(own), k)
            found.append(pd.DataFrame({"query_id": np.asarray(own)[row], "key": np.asarray(keys)[row], "vec_id": vec, "score": score}))
        return pd.concat(found)

    partial = (
        dealt.groupBy("cell", "part")
        .cogroup(asked.groupBy("cell", "part"))
        .applyInPandas(answer, "query_id long, key long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact integer products; in floating point, which is faster, while every sum fits its 53 bits."""
    largest = float(np.abs(q).max(initial=0)) * float(np.abs(x).max(initial=0)) * q.shape[1]
    return (q.astype(float) @ x.T.astype(float)).astype(np.int64) if largest < 2**52 else q @ x.T


def nearest_vectors_at(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches in ``embeddings`` for every vector whose id is divisible by 100."""
    vectors = whole_vectors(read_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return top_k(vectors, vectors.where("id % 100 = 0"))
