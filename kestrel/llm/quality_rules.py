"""Rule-based quality filtering of documents with a short-circuit cascade.

A rule is an SQL condition that rejects a document. Every document that any rule
rejects goes, so the order of the rules never changes the outcome, only the work:
``order_rules`` measures on a sample how long each rule takes and how many documents
it rejects, and ``cascade`` evaluates them by rejections per second, stopping at the
first one that fires.

Texts: NULL counts as empty. Words are runs of characters other than the six ASCII
white-space characters. Repeated rows are judged alike, each on its own; extra columns
pass through, and a clashing name of a measure is replaced by the measure.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
WINDOW = 5
# Documents of the sample on which rules are timed. It decides their order, never a verdict.
SAMPLE_ROWS = 2000


@dataclass(frozen=True)
class Rule:
    """A named condition over the columns of the documents; true rejects a document."""

    name: str
    rejects: str
    # Names of the measures (see ``MEASURES``) the condition reads.
    needs: tuple[str, ...] = ()


def bind(docs: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once: a later filter on it can't copy ``value`` into the scan."""
    return docs.select("*", F.explode(F.array(value)).alias(name))


def _words() -> Column:
    text = F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACE))
    return F.when(text == "", F.array().cast("array<string>")).otherwise(F.split(text, SPACES))


def with_words(docs: DataFrame) -> DataFrame:
    """Adds ``_words`` (array of words) and ``n_words``."""
    return bind(docs, "_words", _words()).withColumn("n_words", F.size("_words").cast("long"))


def _word_chars(docs: DataFrame) -> DataFrame:
    return bind(docs, "word_chars", F.length(F.array_join("_words", "")).cast("long"))


def _symbols(docs: DataFrame) -> DataFrame:
    kept = F.regexp_replace(F.coalesce("text", F.lit("")), r"[^#*$%&|<>]+", "")
    return bind(docs, "n_symbols", F.length(kept).cast("long"))


def _duplicate_lines(docs: DataFrame) -> DataFrame:
    lines = F.filter(F.split(F.coalesce("text", F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return (
        bind(docs, "_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .drop("_lines")
    )


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Words that lie in a window of five words found at least twice in the text.

    Windows are compared by 64-bit hash. Most texts repeat none, which a distinct count of
    the hashes shows; only for the others are hashes sorted with their positions, so that
    equal windows become neighbours. Work stays at n log n for texts of any length.
    """
    window = "transform(sequence(0, size(_words) - 5), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2], _words[i + 3], _words[i + 4]))"
    starts = (
        docs.withColumn("_hashes", F.expr(f"CASE WHEN size(_words) > {WINDOW} THEN {window} ELSE array() END"))
        .withColumn(
            "_sorted",
            F.expr(
                "CASE WHEN size(array_distinct(_hashes)) = size(_hashes) THEN array()"
                " ELSE sort_array(transform(_hashes, (h, i) -> struct(h, i))) END"
            ),
        )
        .withColumn(
            "_starts",
            F.expr(
                "sort_array(transform(filter(_sorted, (x, j) -> x.h = get(_sorted, j - 1).h OR x.h = get(_sorted, j + 1).h),"
                " x -> x.i))"
            ),
        )
    )
    covered = F.expr(
        f"aggregate(_starts, struct(-{WINDOW} AS last, 0L AS words),"
        f" (a, i) -> struct(i AS last, a.words + least({WINDOW}, i - a.last) AS words), a -> a.words)"
    )
    return bind(starts, "n_repeat_words", covered).drop("_hashes", "_sorted", "_starts")


MEASURES = {
    "word_chars": _word_chars,
    "n_symbols": _symbols,
    "n_dup_lines": _duplicate_lines,
    "n_repeat_words": _repeated_words,
}

# Too short, or mostly repetition: no use as training text whatever else holds.
BASE_RULES = (
    Rule("too_few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words", ("n_repeat_words",)),
)
# Loose bounds, so that ordinary prose with a few odd lines passes.
STYLE_RULES = (
    Rule("symbols", "4 * n_symbols > n_words", ("n_symbols",)),
    Rule("repeated_lines", "n_lines >= 6 AND 2 * n_dup_lines > n_lines", ("n_dup_lines",)),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words", ("word_chars",)),
)


def measure(docs: DataFrame, names: Sequence[str] = tuple(MEASURES)) -> DataFrame:
    """``docs`` with ``n_words`` and the named measures."""
    out = with_words(docs)
    for name in names:
        out = MEASURES[name](out)
    return out.drop("_words")


def order_rules(docs: DataFrame, rules: Sequence[Rule], sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by documents rejected per second of work, most first, as measured on a sample."""
    sample = docs.select("text").limit(sample_rows).persist()
    try:
        sample.count()
        found = []
        for rule in rules:
            began = time.perf_counter()
            rejected = measure(sample, rule.needs).filter(rule.rejects).count()
            found.append((rejected / (time.perf_counter() - began), rule))
        return [rule for _, rule in sorted(found, key=lambda x: -x[0])]
    finally:
        sample.unpersist()


def cascade(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """The documents that no rule rejects, with their own columns.

    Each rule measures and filters what the rules before it left, so a costly measure is
    taken only of documents that the cheap rules kept.
    """
    columns = docs.columns
    out = docs.withColumn("_doc", F.struct(*[F.col(f"`{c}`") for c in columns]))
    out = with_words(out.select("_doc", F.col("_doc.text").alias("text")))
    for rule in rules:
        for name in rule.needs:
            if name not in out.columns:
                out = MEASURES[name](out)
        out = out.filter(~F.coalesce(F.expr(rule.rejects), F.lit(False)))
    return out.select("_doc.*")


def first_rejection(rules: Sequence[Rule]) -> Column:
    """Name of the first of ``rules`` that rejects a measured document, NULL if none does."""
    fired = None
    for rule in rules:
        fired = F.when(F.expr(rule.rejects), rule.name) if fired is None else fired.when(F.expr(rule.rejects), rule.name)
    return fired


def quality_measures(docs: DataFrame, rules: Sequence[Rule] = STYLE_RULES) -> DataFrame:
    """One row per document with every measure, ``base_failed``, ``kept`` and the rule that rejected it."""
    ordered = order_rules(docs, rules)
    base = F.coalesce(F.expr(" OR ".join(f"({r.rejects})" for r in BASE_RULES)), F.lit(False))
    return (
        measure(docs.select("doc_id", "text"))
        .withColumn("base_failed", base)
        .withColumn("rejected_by", F.when(F.col("base_failed"), first_rejection(BASE_RULES)).otherwise(first_rejection(ordered)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            F.col("rejected_by").isNull().alias("kept"), "rejected_by",
        )
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass all rules, the cheapest effective rule first."""
    rules = (*BASE_RULES, *STYLE_RULES)
    return cascade(docs, order_rules(docs, rules))


def quality_measures_at(spark: SparkSession, folder: str) -> DataFrame:
    return quality_measures(read_table(spark, folder, "documents"))
