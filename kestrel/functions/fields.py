"""Splitting delimited lines into fields and checking integer fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits. The 64-bit range is checked by a cast afterwards.
INTEGER_TEXT = r"^[+-]?[0-9]+$"


def whitespace_fields(line: Column) -> Column:
    """Fields of ``line`` split at runs of Unicode white space, ignoring leading and trailing blanks."""
    return F.array_remove(F.split(line, r"(?U)\s+"), F.lit(""))


def is_integer_text(text: Column) -> Column:
    """True when ``text`` is a decimal integer that fits in 64 bits; False otherwise, never NULL."""
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("bigint").isNotNull(), F.lit(False))
