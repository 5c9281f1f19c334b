"""Column expressions shared by the jobs. All are built from Spark's own functions."""

from kestrel.functions.text import WORD_BREAK, words
from kestrel.functions.json import (
    JsonFields,
    coerced_score,
    field_type,
    is_object,
    json_fields,
    strict_score_ok,
)
from kestrel.functions.logs import ACCESS_LOG_PATTERN, log_day, log_timestamp
from kestrel.functions.fields import INTEGER_TEXT, is_integer_text, whitespace_fields
from kestrel.functions.stats import pearson_r, round_half_away

__all__ = [
    "WORD_BREAK",
    "words",
    "JsonFields",
    "coerced_score",
    "field_type",
    "is_object",
    "json_fields",
    "strict_score_ok",
    "ACCESS_LOG_PATTERN",
    "log_day",
    "log_timestamp",
    "INTEGER_TEXT",
    "is_integer_text",
    "whitespace_fields",
    "pearson_r",
    "round_half_away",
]
