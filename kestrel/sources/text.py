"""Plain text files as one row per line."""

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a text file, a folder of text files or a glob as rows of ``value``.

    Each row is one line without its line break; blank lines become empty strings
    and white space is kept. Large files are split across tasks. Partition columns
    of a partitioned folder are not returned. Lines end at LF, CR LF or CR, or at ``line_sep`` alone.
    """
    return spark.read.text(path, lineSep=line_sep).select("value")
