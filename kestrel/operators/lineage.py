"""Materializing intermediate results so that later stages and iterations reuse them."""

import logging
import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

# Session setting: shuffle files of a query are deleted when it ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names (``spark.checkpoint.dir``), if any."""
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    return None


def _delete_at_exit(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    With a checkpoint folder the rows are written there as Parquet and read back:
    one job, the result survives the loss of the executors that computed it, and
    the planner sees its real size (so a small result is broadcast). A plain
    ``checkpoint()`` stores rows without column compression. The copy lives as long
    as the Spark application, since results read from it lazily; the file system
    deletes it when the application ends. Shuffle files of the job are deleted as soon as the
    rows are written, so long chains of stages need no more disk than their largest. Without a checkpoint folder the rows are
    persisted to memory and disk instead; a lost block is then recomputed from the
    lineage, which stays correct but costs more.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark)
    if base:
        path = os.path.join(base, f"kestrel-{name}-{uuid.uuid4().hex}")
        before = spark.conf.get(SHUFFLE_CLEANUP)
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP, before)
        _delete_at_exit(spark, path)
        copy = spark.read.schema(df.schema).parquet(path)
        copy.materialized_at = path
        return copy
    log.warning("spark.checkpoint.dir is not set; persisting instead of checkpointing")
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def discard(kept: DataFrame) -> None:
    """Free the copy behind a result of ``materialize`` that nothing reads any more, before the application ends."""
    path = getattr(kept, "materialized_at", None)
    if path is None:
        kept.unpersist()
        return
    target = kept.sparkSession._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(kept.sparkSession._jsc.hadoopConfiguration()).delete(target, True)
