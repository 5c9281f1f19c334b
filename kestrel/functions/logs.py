"""Common-log-format access lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted access-log line, matched in full:
# host, "- -", [timestamp offset], "METHOD path HTTP/d.d", status, bytes.
# White space is what Unicode calls so; digits are ASCII; nothing may follow the bytes.
ACCESS_LOG_PATTERN = r'(?U)^(\S+) - - \[(\S+) [+-][0-9]+\] "[A-Z]+ (\S+) HTTP/[0-9]\.[0-9]" [0-9]+ ([0-9]+)\z'


_STAMP = r"^[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$"


def log_day(stamp: Column) -> Column:
    """DATE of the 'dd/Mon/yyyy' part of a log time stamp; NULL when that part is not a valid day.

    The time of day after it is not looked at. Spark's date parser reads the part
    directly (month names in any case, one- or two-digit days); the length check
    keeps longer day fields out.
    """
    date_part = F.substring_index(stamp, ":", 1)
    return F.when(
        F.length(F.substring_index(date_part, "/", 1)) <= 2,
        F.try_to_date(date_part, "d/MMM/yyyy"),
    )


def log_timestamp(stamp: Column) -> Column:
    """TIMESTAMP_NTZ of a 'dd/Mon/yyyy:hh:mm:ss' stamp (wall-clock time, offset ignored);
    NULL when it is not a valid time."""
    parts = F.split(stamp, ":")
    time = F.make_dt_interval(F.lit(0), *(F.get(parts, i).try_cast("int") for i in (1, 2)), F.get(parts, 3).try_cast("decimal(18,6)"))
    return F.when(stamp.rlike(_STAMP), log_day(stamp).cast("timestamp_ntz") + time)
