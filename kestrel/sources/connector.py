"""Tables held in an external store, addressed by keyspace and table name."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Data-source formats that address a table by a file path rather than by name.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "text", "avro")


def scan_connector_table(
    spark: SparkSession,
    source_format: str,
    keyspace: str,
    table: str,
    columns: Sequence[str] | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``keyspace.table`` through the data source ``source_format``.

    For a keyed store such as Cassandra the connector receives ``keyspace`` and
    ``table`` as options, and connection settings (hosts, credentials) come from
    ``options`` or the session. For file formats the location is built from the
    ``path_pattern`` option (default ``"{root}/{keyspace}/{table}"``) and ``root``.

    Only ``columns`` are selected, so a connector that supports pruning reads no
    other column. Rows are returned unchanged: no filter, de-duplication or order.
    """
    opts = dict(options or {})
    if source_format.lower() in FILE_FORMATS:
        pattern = opts.pop("path_pattern", "{root}/{keyspace}/{table}")
        root = opts.pop("root", "")
        path = pattern.format(root=root, keyspace=keyspace, table=table)
        df = spark.read.format(source_format).options(**opts).load(path)
    else:
        df = spark.read.format(source_format).options(**opts).option("keyspace", keyspace).option("table", table).load()
    if columns:
        df = df.select(*columns)
    return df
