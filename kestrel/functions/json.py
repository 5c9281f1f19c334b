"""Field rules for JSON comment lines.

Lines are parsed once into a VARIANT with ``try_parse_json``; the variant keeps
the JSON type of every value, which is what the strict rules need (an integer
literal is ``BIGINT``, ``5.0`` is a ``DECIMAL``, ``"5"`` a ``STRING``). A line that
is not valid JSON parses to NULL.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
# A score held in a JSON string: optional blanks, an optional sign, ASCII digits, optional blanks.
_SCORE_TEXT = r"^\s*([+-]?[0-9]+)\s*$"


def field(v: Column, name: str) -> Column:
    """The value of top-level field ``name`` as a VARIANT; SQL NULL when the field is missing."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def field_type(v: Column, name: str) -> Column:
    """JSON type of a top-level field: 'STRING', 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'BOOLEAN',
    'VOID' for JSON null, 'OBJECT<...>', 'ARRAY<...>'; SQL NULL when the field is missing."""
    return F.schema_of_variant(field(v, name))


def is_object(v: Column, line: Column | None = None) -> Column:
    """True when the parsed line is a JSON object; False for NULL (unparseable) lines.

    Given the raw ``line``, a parsed value is an object exactly when its first
    non-blank character is '{', which is much cheaper to test than the type of
    the whole value.
    """
    if line is not None:
        return F.coalesce(v.isNotNull() & line.rlike(r"^[ \t\n\r]*\{"), F.lit(False))
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def strict_score_ok(v: Column) -> Column:
    """Score is a JSON integer literal (no fraction, no exponent) in the signed 32-bit range."""
    score = F.try_variant_get(v, "$.score", "bigint")
    return F.coalesce(
        field_type(v, "score").isin(_INTEGER_TYPES) & score.between(-(2**31), 2**31 - 1),
        F.lit(False),
    )


def coerced_score(v: Column) -> Column:
    """Score converted to a 64-bit integer, or NULL when it cannot be converted.

    A JSON integer is taken as is; a number with a fraction or exponent is truncated
    toward zero; true is 1 and false 0; a string must hold an optionally signed
    decimal integer with optional blanks around it. Anything else, or a value
    outside 64 bits, gives NULL.
    """
    kind = field_type(v, "score")
    text = F.try_variant_get(v, "$.score", "string")
    digits = F.regexp_extract(text, _SCORE_TEXT, 1)
    return (
        F.when(kind == "STRING", F.when(text.rlike(_SCORE_TEXT), digits.try_cast("bigint")))
        .when(
            kind.isin(_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT", "BOOLEAN"),
            F.try_variant_get(v, "$.score", "bigint"),
        )
    )


@dataclass(frozen=True)
class JsonFields:
    """Column expressions over one parsed comment line."""

    variant: Column
    is_object: Column
    subreddit_is_string: Column
    subreddit: Column
    author_present: Column
    author: Column
    strict_score_ok: Column
    strict_score: Column
    coerced_score: Column


def json_fields(v: Column, line: Column | None = None) -> JsonFields:
    """Field expressions over ``v``, a line already parsed with ``try_parse_json`` from ``line``."""
    return JsonFields(
        variant=v,
        is_object=is_object(v, line),
        subreddit_is_string=F.coalesce(field_type(v, "subreddit") == "STRING", F.lit(False)),
        subreddit=F.try_variant_get(v, "$.subreddit", "string"),
        author_present=field(v, "author").isNotNull(),
        author=F.try_variant_get(v, "$.author", "string"),
        strict_score_ok=strict_score_ok(v),
        strict_score=F.try_variant_get(v, "$.score", "int"),
        coerced_score=coerced_score(v),
    )
