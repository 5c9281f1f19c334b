"""Headerless weather CSV files read with a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Daily station readings: the full eight-column layout.
OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("station", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("observation", T.StringType()),
        T.StructField("value", T.IntegerType()),
        T.StructField("mflag", T.StringType()),
        T.StructField("qflag", T.StringType()),
        T.StructField("sflag", T.StringType()),
        T.StructField("obstime", T.StringType()),
    ]
)

# The first six columns only; later fields of each line are ignored.
OBSERVATION_SCHEMA_6 = T.StructType(OBSERVATION_SCHEMA.fields[:6])


def scan_csv(spark: SparkSession, path: str, schema: T.StructType = OBSERVATION_SCHEMA) -> DataFrame:
    """Read headerless CSV with ``schema``; the schema is declared, never inferred.

    PERMISSIVE mode: an empty field is NULL, a single blank stays a blank, a
    non-numeric value becomes NULL, and extra fields are ignored.
    """
    return (
        spark.read.schema(schema)
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
