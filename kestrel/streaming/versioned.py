"""A keyed table kept as micro-batch versions on files.

Every micro-batch writes its changed rows into its own folder
``<table>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so each batch lands exactly once. Readers keep, per key, the rows of
the newest batch that wrote the key. This gives upsert semantics on plain file
storage without rewriting the whole table per batch.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BATCH_COLUMN = "batch_id"


def write_version(batch: DataFrame, table: str, batch_id: int) -> None:
    """Store ``batch`` as version ``batch_id`` of ``table``, replacing a previous attempt."""
    batch.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def upsert_writer(table: str, prepare: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each micro-batch as a version of ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(prepare(batch) if prepare else batch, table, batch_id)

    return write


def read_latest(spark: SparkSession, table: str, key: Sequence[str], schema=None) -> DataFrame:
    """Rows of the newest version of every key. A key written by several rows in its
    newest version (a multi-row value) keeps all of them."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    versions = reader.parquet(table)
    newest = Window.partitionBy(*key)
    return (
        versions.withColumn("_newest", F.max(BATCH_COLUMN).over(newest))
        .where(F.col(BATCH_COLUMN) == F.col("_newest"))
        .drop("_newest", BATCH_COLUMN)
    )


def read_latest_single(spark: SparkSession, table: str, key: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Newest value of every key when each version holds one row per key.

    Resolved with ``max_by`` in a combining aggregation, so a key with many
    versions is reduced inside each task before the shuffle.
    """
    versions = spark.read.parquet(table)
    return versions.groupBy(*key).agg(
        *[F.max_by(c, BATCH_COLUMN).alias(c) for c in value_cols]
    )
