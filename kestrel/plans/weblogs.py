"""Web-server access logs: per-host totals, their correlation, and the keyed request table.

Raw lines are accepted only when they match the common log format in full
(see ``kestrel.functions.logs.ACCESS_LOG_PATTERN``). Each host is one data point:
x is its number of requests and y its total bytes.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.logs import log_day, log_timestamp
from kestrel.functions.stats import pearson_r
from kestrel.operators.approx import approx_distinct, approx_quantiles
from kestrel.operators.correlation import correlation, moments, regression, rounded_correlation
from kestrel.operators.parse import parse_access_log, parse_access_log_rejects
from kestrel.sources.connector import scan_connector_table
from kestrel.sources.tables import read_table


def host_request_totals(lines: DataFrame) -> DataFrame:
    """(host, requests, bytes) per exact host string over matching lines."""
    return (
        parse_access_log(lines, keep=())
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def table_host_totals(records: DataFrame) -> DataFrame:
    """(host, requests, bytes) from the keyed request table; NULL hosts are ignored and
    a host whose sizes are all NULL totals 0."""
    return (
        records.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("bytes").cast("bigint"), F.lit(0).cast("bigint")).alias("bytes"),
        )
    )


def correlation_moments(lines: DataFrame) -> DataFrame:
    """(n, sum_x, sum_y, sum_xx, sum_yy, sum_xy) over hosts, x = requests and y = bytes."""
    return moments(host_request_totals(lines), "requests", "bytes")


def log_correlation(lines: DataFrame) -> DataFrame:
    """(r, r_squared) between hosts' request counts and byte totals, rounded to 6 places.

    The per-host totals and the correlation are one aggregation each, fused into a
    single job over a single scan.
    """
    return correlation(host_request_totals(lines), "requests", "bytes")


def table_correlation(records: DataFrame) -> DataFrame:
    """``log_correlation`` over the keyed request table instead of raw lines."""
    return correlation(table_host_totals(records), "requests", "bytes")


def host_bytes_regression(lines: DataFrame) -> DataFrame:
    """(n, slope, intercept, r): least-squares line predicting a host's bytes from its requests."""
    return regression(host_request_totals(lines), "requests", "bytes")


def daily_log_correlation(lines: DataFrame) -> DataFrame:
    """(day, hosts, r, r_squared): the host correlation computed separately for each calendar day."""
    parsed = parse_access_log(lines, keep=()).select("host", "bytes", log_day(F.col("datetime")).alias("day"))
    per_host = (
        parsed.where(F.col("day").isNotNull())
        .groupBy("day", "host")
        .agg(F.count(F.lit(1)).alias("x"), F.sum("bytes").alias("y"))
    )
    r = per_host.groupBy("day").agg(F.count(F.lit(1)).alias("hosts"), pearson_r("x", "y").alias("_r"))
    return r.select("day", "hosts", *rounded_correlation(F.col("_r")))


def request_id(line_id) -> F.Column:
    """A stable UUID-shaped request id derived from the line id, so reloading a line
    produces the same key and overwrites instead of duplicating."""
    h = F.sha2(F.concat(F.lit("access-log-line:"), F.col(line_id).cast("string")), 256)
    return F.concat_ws(
        "-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4), F.substring(h, 17, 4), F.substring(h, 21, 12)
    )


def log_table_rows(lines: DataFrame) -> DataFrame:
    """(host, id, datetime, path, bytes): one keyed-table row per matching line.

    ``datetime`` is the bracketed wall-clock time as TIMESTAMP_NTZ (offset ignored),
    NULL when it is not a valid time.
    """
    parsed = parse_access_log(lines, keep=("line_id",))
    return parsed.select(
        "host",
        request_id("line_id").alias("id"),
        log_timestamp(F.col("datetime")).alias("datetime"),
        "path",
        "bytes",
    )


def approx_bytes_quantiles(lines: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """(quantile, bytes): approximate response-size quantiles over all matching lines."""
    return approx_quantiles(parse_access_log(lines, keep=()), "bytes", quantiles, accuracy)


def approx_daily_distinct_hosts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(day, hosts_est): HyperLogLog++ estimate of distinct hosts per day."""
    parsed = parse_access_log(lines, keep=()).select("host", log_day(F.col("datetime")).alias("day"))
    return parsed.where(F.col("day").isNotNull()).groupBy("day").agg(approx_distinct("host", rsd).alias("hosts_est"))


def sampled_log_correlation(lines: DataFrame, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """(fraction, lines, hosts, r, r_squared): the host correlation estimated from a sample of the lines.

    A hash of ``line_id`` picks the lines, so the sample doesn't depend on how the input is split.
    Request counts and byte totals shrink by the same factor, to which r is insensitive;
    hosts with few requests may drop out of the sample."""
    sample = lines.where(F.pmod(F.xxhash64("line_id", F.lit(seed)), F.lit(1_000_000)) < fraction * 1_000_000)
    totals = host_request_totals(sample).agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("lines"), F.count(F.lit(1)).alias("hosts"), pearson_r("requests", "bytes").alias("_r")
    )
    return totals.select(F.lit(float(fraction)).alias("fraction"), "lines", "hosts", *rounded_correlation(F.col("_r")))


def host_path_counts(lines: DataFrame) -> DataFrame:
    """(host, segment, requests, bytes) per host and top-level path segment over matching lines.

    The segment is what stands between the path's leading '/' and the next '/' or '?'."""
    segment = F.regexp_extract("path", r"(?s)^/?([^/?]*)", 1)
    return (
        parse_access_log(lines, keep=())
        .groupBy("host", segment.alias("segment"))
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("bytes"))
    )


def host_path_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    """``host_path_counts`` over the tables in ``folder``."""
    return host_path_counts(read_table(spark, folder, "access_log_lines"))


def parse_access_log_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_access_log`` over the tables in ``folder``."""
    return parse_access_log(read_table(spark, folder, "access_log_lines"))


def parse_access_log_rejects_at(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_access_log_rejects`` over the tables in ``folder``."""
    return parse_access_log_rejects(read_table(spark, folder, "access_log_lines"))


def host_request_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    """``host_request_totals`` over the tables in ``folder``."""
    return host_request_totals(read_table(spark, folder, "access_log_lines"))


def table_host_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    """``table_host_totals`` over the tables in ``folder``."""
    return table_host_totals(read_table(spark, folder, "log_records"))


def correlation_moments_at(spark: SparkSession, folder: str) -> DataFrame:
    """``correlation_moments`` over the tables in ``folder``."""
    return correlation_moments(read_table(spark, folder, "access_log_lines"))


def log_correlation_at(spark: SparkSession, folder: str) -> DataFrame:
    """``log_correlation`` over the tables in ``folder``."""
    return log_correlation(read_table(spark, folder, "access_log_lines"))


def host_bytes_regression_at(spark: SparkSession, folder: str) -> DataFrame:
    """``host_bytes_regression`` over the tables in ``folder``."""
    return host_bytes_regression(read_table(spark, folder, "access_log_lines"))


def daily_log_correlation_at(spark: SparkSession, folder: str) -> DataFrame:
    """``daily_log_correlation`` over the tables in ``folder``."""
    return daily_log_correlation(read_table(spark, folder, "access_log_lines"))


def load_log_table_at(spark: SparkSession, folder: str) -> DataFrame:
    """``load_log_table`` over the tables in ``folder``."""
    return log_table_rows(read_table(spark, folder, "access_log_lines"))


def approx_bytes_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_bytes_quantiles`` over the tables in ``folder``."""
    return approx_bytes_quantiles(read_table(spark, folder, "access_log_lines"))


def approx_daily_distinct_hosts_at(spark: SparkSession, folder: str) -> DataFrame:
    """``approx_daily_distinct_hosts`` over the tables in ``folder``."""
    return approx_daily_distinct_hosts(read_table(spark, folder, "access_log_lines"))


def sampled_log_correlation_at(spark: SparkSession, folder: str) -> DataFrame:
    """``sampled_log_correlation`` over the tables in ``folder``."""
    return sampled_log_correlation(read_table(spark, folder, "access_log_lines"))


def scan_connector_table_at(spark: SparkSession, folder: str) -> DataFrame:
    """The keyed request table read through the Parquet data source, addressing the folder
    as the keyspace and ``log_records`` as the table."""
    import os

    root, keyspace = os.path.split(os.path.normpath(folder))
    return scan_connector_table(
        spark,
        "parquet",
        keyspace,
        "log_records",
        columns=["host", "bytes"],
        options={"root": root, "path_pattern": "{root}/{keyspace}/{table}.parquet"},
    )


def table_correlation_at(spark: SparkSession, folder: str) -> DataFrame:
    """``table_correlation`` over the tables in ``folder``."""
    return table_correlation(scan_connector_table_at(spark, folder))


# The access-log pattern for DuckDB, whose \s is ASCII-only.
_TEXT = r"([^\s\pZ\x{85}]+)"
_PATTERN_SQL = f"""'^{_TEXT} - - \\[{_TEXT} [+-][0-9]+\\] "[A-Z]+ {_TEXT} HTTP/[0-9]\\.[0-9]" [0-9]+ ([0-9]+)$'"""

_PARSED_SQL = f"""
    SELECT line_id, s.h AS host, s.d AS datetime, s.p AS path, CAST(s.b AS BIGINT) AS bytes FROM (
        SELECT line_id, regexp_extract(value, {_PATTERN_SQL}, ['h', 'd', 'p', 'b']) AS s
        FROM access_log_lines
        WHERE regexp_full_match(value, {_PATTERN_SQL})
    )
"""

PARSE_ACCESS_LOG_SQL = _PARSED_SQL

PARSE_ACCESS_LOG_REJECTS_SQL = f"""
    SELECT line_id, value FROM access_log_lines WHERE line_id NOT IN (SELECT line_id FROM ({_PARSED_SQL}))
"""

HOST_REQUEST_TOTALS_SQL = f"""
    SELECT host, count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes FROM ({_PARSED_SQL}) GROUP BY host
"""

TABLE_HOST_TOTALS_SQL = """
    SELECT host, count(*)::BIGINT AS requests, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM log_records WHERE host IS NOT NULL GROUP BY host
"""

CORRELATION_MOMENTS_SQL = f"""
    SELECT count(*)::BIGINT AS n, coalesce(sum(requests), 0)::BIGINT AS sum_x, coalesce(sum(bytes), 0)::BIGINT AS sum_y,
           coalesce(sum(requests::DOUBLE * requests), 0)::DOUBLE AS sum_xx,
           coalesce(sum(bytes::DOUBLE * bytes), 0)::DOUBLE AS sum_yy,
           coalesce(sum(requests::DOUBLE * bytes), 0)::DOUBLE AS sum_xy
    FROM ({HOST_REQUEST_TOTALS_SQL})
"""


# The Pearson correlation of x and y over a group; NULL without variance.
_R_SQL = "CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END"


def _correlation_sql(totals_sql: str) -> str:
    points = f"SELECT requests AS x, bytes AS y FROM ({totals_sql})"
    return f"SELECT round(r, 6) AS r, round(r * r, 6) AS r_squared FROM (SELECT {_R_SQL} AS r FROM ({points}))"


LOG_CORRELATION_SQL = _correlation_sql(HOST_REQUEST_TOTALS_SQL)

TABLE_CORRELATION_SQL = _correlation_sql(TABLE_HOST_TOTALS_SQL)

HOST_BYTES_REGRESSION_SQL = f"""
    SELECT count(*)::BIGINT AS n, covar_pop(y, x) / nullif(var_pop(x), 0) AS slope,
           avg(y) - covar_pop(y, x) / nullif(var_pop(x), 0) * avg(x) AS intercept, {_R_SQL} AS r
    FROM (SELECT requests AS x, bytes AS y FROM ({HOST_REQUEST_TOTALS_SQL}))
"""

DAILY_LOG_CORRELATION_SQL = f"""
    WITH d AS (
        SELECT host, bytes, TRY_CAST(try_strptime(split_part(datetime, ':', 1), '%d/%b/%Y') AS DATE) AS day
        FROM ({_PARSED_SQL})
    ),
    per_host AS (SELECT day, host, count(*) AS x, sum(bytes) AS y FROM d WHERE day IS NOT NULL GROUP BY day, host)
    SELECT day, hosts, round(r, 6) AS r, round(r * r, 6) AS r_squared
    FROM (SELECT day, count(*)::BIGINT AS hosts, {_R_SQL} AS r FROM per_host GROUP BY day)
"""

HOST_PATH_COUNTS_SQL = f"""
    SELECT host, split_part(regexp_replace(split_part(path, '?', 1), '^/', ''), '/', 1) AS segment,
           count(*)::BIGINT AS requests, sum(bytes)::BIGINT AS bytes
    FROM ({_PARSED_SQL}) GROUP BY ALL
"""

LOAD_LOG_TABLE_SQL = f"""
    SELECT host, datetime_ts AS datetime, path, bytes FROM (
        SELECT host, TRY_CAST(try_strptime(datetime, '%d/%b/%Y:%H:%M:%S') AS TIMESTAMP) AS datetime_ts, path, bytes
        FROM ({_PARSED_SQL})
    )
"""

SCAN_CONNECTOR_TABLE_SQL = "SELECT host, bytes FROM log_records"
