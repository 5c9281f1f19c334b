"""Parsers that turn tables of raw lines into typed tables.

Each parser takes a DataFrame with a string column ``value`` (one raw line per
row) and returns typed columns; ``keep`` names input columns to carry through,
such as a line id. Each has a companion that lists the lines it cannot use, so
that accepted plus rejected lines always cover the input exactly once.

``on_bad`` chooses what happens to an unusable line: ``"fail"`` stops the job
with an error naming the problem, ``"drop"`` skips the line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.fields import is_integer_text, whitespace_fields
from kestrel.functions.json import field_type, is_object, json_fields
from kestrel.functions.logs import ACCESS_LOG_PATTERN

ON_BAD = ("fail", "drop")


def _check_on_bad(on_bad: str) -> None:
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}, got {on_bad!r}")


def _guard(df: DataFrame, bad: Column, on_bad: str, message: Column) -> DataFrame:
    """Drop rows where ``bad`` holds, or fail the job on the first such row."""
    _check_on_bad(on_bad)
    if on_bad == "drop":
        return df.where(~bad)
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _bind(lines: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """(keep..., value, <name>...) with each expression evaluated exactly once per row.

    The values come out of a one-element ``inline``, a generator, so the optimizer
    cannot push a later filter below it and re-evaluate an expensive parse inside
    every branch of the filter condition.
    """
    bound = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return lines.select(*keep, "value", bound)


# --- JSON comment lines -------------------------------------------------------------------


def parse_json_lines(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """(keep..., value, _v): the one JSON value of each line as a VARIANT, parsed once; NULL for other lines.

    Nothing may follow the value. It is read as the first entry of a list whose second and last
    entry must be the hash of the whole line, which a line can't hold itself. Of a repeated key the last value counts; the
    variant parser does that only with a session option, which this function sets and leaves set,
    since the parser reads it when the query runs.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64("value")
    wrapped = _bind(lines, keep, _w=F.try_parse_json(F.concat(F.lit("["), "value", F.lit(","), mark.cast("string"), F.lit("]"))))
    alone = (F.try_variant_get("_w", "$[1]", "bigint") == mark) & F.try_variant_get("_w", "$[2]", "variant").isNull()
    return _bind(wrapped, keep, _v=F.when(alone, F.try_variant_get("_w", "$[0]", "variant")))


def _json_stage(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    parsed = parse_json_lines(lines, keep)
    j = json_fields(F.col("_v"), F.col("value"))
    return parsed.select(
        *keep,
        "value",
        j.is_object.alias("_is_object"),
        j.subreddit_is_string.alias("_subreddit_ok"),
        j.subreddit.alias("_subreddit"),
        j.author_present.alias("_author_present"),
        j.author.alias("_author"),
        j.strict_score_ok.alias("_strict_ok"),
        j.strict_score.alias("_strict_score"),
        j.coerced_score.alias("_coerced_score"),
    )


def parse_json_strings(
    lines: DataFrame, fields: Sequence[str], keep: Sequence[str] = ("line_id",), optional: Sequence[str] = ()
) -> DataFrame:
    """(keep..., <field>..., <optional>...): top-level fields of JSON objects that are JSON strings.

    Lines that lack one of ``fields`` are skipped; an ``optional`` one is NULL where it is no string.
    """
    v = F.col("_v")
    text = {n: F.when(field_type(v, n) == "STRING", F.try_variant_get(v, f"$.{n}", "string")) for n in (*fields, *optional)}
    objects = parse_json_lines(lines, keep).where(is_object(v, F.col("value")))
    return objects.select(*keep, *[c.alias(n) for n, c in text.items()]).dropna(subset=list(fields))


def _strict_reason() -> Column:
    return (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(~F.col("_subreddit_ok"), F.lit("bad_subreddit"))
        .when(~F.col("_strict_ok"), F.lit("bad_score"))
    )


def parse_json_strict(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Comment lines whose subreddit is a JSON string and whose score is a JSON integer
    literal in the signed 32-bit range: (keep..., subreddit, score int). Other lines are skipped."""
    staged = _json_stage(lines, keep)
    return staged.where(_strict_reason().isNull()).select(
        *keep, F.col("_subreddit").alias("subreddit"), F.col("_strict_score").alias("score")
    )


def parse_json_rejects(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The lines ``parse_json_strict`` skips, with the first reason that applies:
    'not_json', 'bad_subreddit' or 'bad_score'."""
    staged = _json_stage(lines, keep).withColumn("reason", _strict_reason())
    return staged.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def _coerce_reason() -> Column:
    return (
        F.when(~F.col("_is_object"), F.lit("not_json"))
        .when(~F.col("_subreddit_ok"), F.lit("bad_subreddit"))
        .when(~F.col("_author_present"), F.lit("missing_author"))
        .when(F.col("_coerced_score").isNull(), F.lit("bad_score"))
    )


def parse_json_coerce(lines: DataFrame, on_bad: str = "fail", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Comment lines as (keep..., subreddit, author, score bigint), with the score converted:
    integers as is, fractions truncated toward zero, booleans to 1/0, integer strings parsed.

    A line is bad when it is not a JSON object, its subreddit is missing or not a
    string, its author is missing, or its score cannot be converted.
    """
    staged = _json_stage(lines, keep).withColumn("_reason", _coerce_reason())
    guarded = _guard(
        staged,
        F.col("_reason").isNotNull(),
        on_bad,
        F.concat(F.lit("bad comment line ("), F.col("_reason"), F.lit("): "), F.substring("value", 1, 200)),
    )
    return guarded.select(
        *keep,
        F.col("_subreddit").alias("subreddit"),
        F.col("_author").alias("author"),
        F.col("_coerced_score").alias("score"),
    )


# --- Page-count lines ---------------------------------------------------------------------


def _pagecount_stage(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    fields = whitespace_fields(F.col("value"))
    return _bind(lines, keep, _f=F.coalesce(fields, F.array().cast("array<string>")))


def _pagecount_reason() -> Column:
    views = F.get(F.col("_f"), 3)
    return F.when(F.size("_f") < 5, F.lit("too_few_fields")).when(~is_integer_text(views), F.lit("bad_views"))


def parse_pagecounts(lines: DataFrame, on_bad: str = "fail", keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Page-count lines 'hour lang title views bytes' as typed columns; extra fields ignored.

    A line with fewer than five fields, or views that are not a 64-bit decimal
    integer, is bad.
    """
    staged = _pagecount_stage(lines, keep).withColumn("_reason", _pagecount_reason())
    guarded = _guard(
        staged,
        F.col("_reason").isNotNull(),
        on_bad,
        F.concat(F.lit("bad page-count line ("), F.col("_reason"), F.lit("): "), F.substring("value", 1, 200)),
    )
    f = F.col("_f")
    return guarded.select(
        *keep,
        F.get(f, 0).alias("hour"),
        F.get(f, 1).alias("lang"),
        F.get(f, 2).alias("title"),
        F.get(f, 3).try_cast("bigint").alias("views"),
        F.get(f, 4).alias("bytes"),
    )


def parse_pagecount_rejects(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Page-count lines the parser cannot use, with reason 'too_few_fields' or 'bad_views'."""
    staged = _pagecount_stage(lines, keep).withColumn("reason", _pagecount_reason())
    return staged.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


# --- Access-log lines ---------------------------------------------------------------------


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Matching access-log lines as (keep..., host, datetime, path, bytes bigint).

    ``datetime`` is the bracketed stamp before the offset, as text. Lines that do
    not match the pattern in full (a '-' size, a named user, a lower-case method,
    a blank in the path, a truncated line, ...) are dropped.
    """
    joined = F.regexp_replace(F.col("value"), ACCESS_LOG_PATTERN, "$1 $2 $3 $4")
    g = F.split(F.col("_joined"), " ")
    return (
        _bind(lines, keep, _joined=joined)
        # The anchored pattern changes a line exactly when the line matches.
        .where(F.col("_joined") != F.col("value"))
        .select(
            *keep,
            F.get(g, 0).alias("host"),
            F.get(g, 1).alias("datetime"),
            F.get(g, 2).alias("path"),
            F.get(g, 3).try_cast("bigint").alias("bytes"),
        )
    )


def parse_access_log_rejects(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """The access-log lines ``parse_access_log`` drops, unchanged."""
    return lines.where(~F.coalesce(F.col("value").rlike(ACCESS_LOG_PATTERN), F.lit(False))).select(*keep, "value")


# --- Adjacency lines ----------------------------------------------------------------------


def _adjacency_stage(lines: DataFrame, keep: Sequence[str]) -> DataFrame:
    fields = F.coalesce(whitespace_fields(F.col("value")), F.array().cast("array<string>"))
    staged = _bind(lines, keep, _f=fields)
    node_text = F.replace(F.get(F.col("_f"), 0), F.lit(":"), F.lit(""))
    rest = F.slice(F.col("_f"), 2, F.greatest(F.size("_f") - 1, F.lit(0)))
    malformed = (
        (F.size("_f") == 0)
        | ~is_integer_text(node_text)
        | F.exists(rest, lambda x: ~is_integer_text(x))
    )
    return staged.select(
        *keep,
        "value",
        node_text.try_cast("bigint").alias("_node"),
        F.transform(rest, lambda x: x.try_cast("bigint")).alias("_neighbors"),
        malformed.alias("_malformed"),
    )


def parse_adjacency(lines: DataFrame, on_bad: str = "fail", keep: Sequence[str] = ()) -> DataFrame:
    """Adjacency lines 'node: n1 n2 ...' as (keep..., node bigint, neighbors array<bigint>).

    Neighbours keep their line order, repeats and self-loops; 'n:' gives an empty
    list. A blank line or a field that is not a 64-bit integer is bad.
    """
    staged = _adjacency_stage(lines, keep)
    guarded = _guard(
        staged,
        F.col("_malformed"),
        on_bad,
        F.concat(F.lit("bad adjacency line: "), F.substring(F.coalesce("value", F.lit("<null>")), 1, 200)),
    )
    return guarded.select(*keep, F.col("_node").alias("node"), F.col("_neighbors").alias("neighbors"))


def parse_adjacency_rejects(lines: DataFrame, keep: Sequence[str] = ("line_id",)) -> DataFrame:
    """Adjacency lines that cannot be parsed into a node and integer neighbours."""
    return _adjacency_stage(lines, keep).where(F.col("_malformed")).select(*keep, "value")
