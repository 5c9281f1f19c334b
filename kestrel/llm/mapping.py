"""Python functions over documents that leave their ids as they are."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_as_text(docs: DataFrame) -> DataFrame:
    """``docs`` with doc_id as text, which pandas keeps exact; integers beside a NULL become floating point there."""
    return docs.withColumn("doc_id", F.col("doc_id").cast("string"))


def id_as_number(rows: DataFrame) -> DataFrame:
    """The way back from :func:`id_as_text`."""
    return rows.withColumn("doc_id", F.col("doc_id").cast("long"))


def map_documents(docs: DataFrame, function: Callable, columns: str) -> DataFrame:
    """``docs`` through ``function`` as by ``mapInPandas``; it yields doc_id and the further ``columns``."""
    return id_as_number(id_as_text(docs).mapInPandas(function, f"doc_id string, {columns}"))
