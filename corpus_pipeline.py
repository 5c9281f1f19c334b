"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, documents, folder of the tables) and returns
the documents it keeps, the last one the packed pieces. Each result is written as Parquet and read
again, so a stage works on real files and a lost executor costs one stage at most.
"""

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.line_duplicates import drop_repeated_lines
from kestrel.llm.near_duplicates import keep_one_of_each
from kestrel.llm.packing import pack_documents
from kestrel.llm.quality_classifier import fit_quality, keep_quality
from kestrel.llm.quality_rules import keep_good
from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_good(docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_quality(docs, fit_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_repeated_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return keep_one_of_each(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_classifier),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed pieces of ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
