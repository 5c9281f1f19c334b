"""Per-group statistics and attaching them back to rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.lineage import materialize

# Largest side, in estimated bytes, that is shipped whole to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def average_by_key(df: DataFrame, key: str | Sequence[str], value: str) -> DataFrame:
    """(key, n, total, avg): row count, 64-bit total and mean of ``value`` per key.

    Partial (count, sum) pairs are combined before the shuffle, so a key holding a
    large share of the rows still sends one small record per task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(value).cast("bigint").alias("total"),
    ).withColumn("avg", F.col("total").cast("double") / F.col("n"))


def _size_metrics(df: DataFrame) -> list:
    """Row count and total length of all string columns, for estimating a table's size."""
    strings = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    text = sum((F.coalesce(F.octet_length(c), F.lit(0)) for c in strings), F.lit(0))
    return [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(text), F.lit(0)).alias("text_bytes")]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = DEFAULT_BROADCAST_BYTES,
) -> DataFrame:
    """Join ``rows`` to a per-key ``lookup`` table, broadcasting the lookup only when it is small.

    The lookup (one row per key, typically an aggregate) is computed once and
    written under the checkpoint folder; the same job measures its rows and text
    bytes. It is then either broadcast, so the large side is never shuffled, or
    joined by a shuffle on the key where adaptive execution splits skewed
    partitions.
    """
    size = Observation("lookup size")
    lookup = materialize(lookup.observe(size, *_size_metrics(lookup)), name="lookup")
    fixed = sum(8 for f in lookup.schema.fields if not isinstance(f.dataType, T.StringType))
    estimated = size.get["rows"] * (16 + fixed) + size.get["text_bytes"]
    if estimated <= max_broadcast_bytes:
        return rows.join(F.broadcast(lookup), on, how)
    return rows.join(lookup, on, how)
