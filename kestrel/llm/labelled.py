"""Bounded samples of labelled documents for fitting classifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows a classifier is fitted on, at most.
LABELLED_ROWS = 20_000


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int = LABELLED_ROWS) -> DataFrame:
    """``docs`` with ``label`` for at most ``rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label don't count; repeated labels of a document count once (the
    larger). The chosen ids are few enough to be sent to every task, so texts aren't shuffled.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).groupBy("doc_id").agg(F.max(label).alias("label"))
    return docs.join(F.broadcast(chosen), "doc_id")
