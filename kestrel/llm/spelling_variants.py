"""Spelling variants of words: exact neighbours by one inserted, deleted or replaced letter.

All prefixes of all words are the nodes of a trie, all suffixes those of a trie of the reversed words.
Every node has a number, so leaving out one letter of a word is a pair of numbers: the node before the letter and
the node after it. Two words that differ in one letter have such a pair in common. A word with one letter more
has a pair in common with the other word as it stands, cut in two at the same place. Equal
numbers mean equal letters, so what meets under a pair is exact and needs no comparison.

A pair is shared by at most one word as it stands and one word per letter of the alphabet, so these
groups stay small however many words there are. Each word gets the number and the best of the others of its
groups; pairs of words are never written out.

Numbers of nodes near the root follow from their letters. Below, words are dealt out by their first letters and
sorted, so that a task meets all words of a node in a row and has to remember one word only.
"""

from collections import Counter
from collections.abc import Callable

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.lineage import materialize

# Nodes of up to this many letters are numbered by them; 21 bits hold any letter.
NEAR_ROOT = 3
LETTER_BITS = 21
# Bits for the number of a node within its task. Such numbers are negative, those near the root are not.
TASK_BITS = 38

# Texts whose words a task adds up at a time.
COUNTED = 2500

# Latin letters U+00C0 to U+00FF and a-z stay, A-Z becomes a-z, and everything else parts words.
_LETTERS = bytes(b if b >= 0xC0 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def letter_runs(text: str | None) -> list[bytes]:
    """The longest runs of A-Z, a-z and U+00C0 to U+00FF in ``text``, with A-Z lower-cased, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def count_words(docs: DataFrame, shortest: int = 1, fewest: int = 1, edit: Callable[[int, str], str] | None = None) -> DataFrame:
    """(word, n): the letter runs of all texts with at least ``shortest`` letters, and how often each occurs, if ``fewest`` times or more.

    NULL texts have no words. Each task adds up the words of some thousand texts before they are moved.
    ``edit`` changes each text first, given its doc_id. It runs in the same Python process as the count,
    so a task needs no second one.
    """

    def count(batches):
        for batch in (b.slice(i, COUNTED) for b in batches for i in range(0, b.num_rows, COUNTED)):
            seen = Counter()
            for row in zip(*batch.columns):
                *doc_id, text = (value.as_py() for value in row)
                seen.update(letter_runs(edit(*doc_id, text) if edit and text else text))
            found = [w for w in seen if len(w) >= shortest]
            words = pa.array([w.decode("latin-1") for w in found], pa.string())
            yield pa.RecordBatch.from_arrays([words, pa.array([seen[w] for w in found], pa.int64())], ["word", "n"])

    partial = docs.select(*["doc_id"] * bool(edit), "text").mapInArrow(count, "word string, n long")
    return partial.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def _with_nodes(words: DataFrame, name: str, reverse: bool) -> DataFrame:
    """``words`` with the numbers of the nodes on each word's way down the trie, root first, as column ``name``."""
    kept = words.columns

    def number(batches):
        task = TaskContext.get().partitionId() << TASK_BITS
        made, last, way = 0, "", [0]
        for batch in batches:
            ways = []
            for word in batch.column("_way").to_pylist():
                same = 0
                while same < len(word) and same < len(last) and word[same] == last[same]:
                    same += 1
                del way[same + 1 :]
                for i in range(same, len(word)):
                    if i < NEAR_ROOT:
                        way.append(way[-1] << LETTER_BITS | ord(word[i]) + 1)
                    else:
                        made += 1
                        way.append(-(task | made))
                last = word
                ways.append(way[:])
            columns = [batch.column(c) for c in kept] + [pa.array(ways, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, [*kept, name])

    way = F.reverse("word") if reverse else F.col("word")
    # Words that share a node numbered by a task must meet in it.
    dealt = words.withColumn("_way", way).repartition(F.substring("_way", 1, NEAR_ROOT + 1)).sortWithinPartitions("_way")
    return dealt.mapInArrow(number, T.StructType([*words.schema.fields, T.StructField(name, T.ArrayType(T.LongType()))]))


def _groups(words: DataFrame) -> DataFrame:
    """(words): for each pair of nodes that several ``words`` (place, word) share, its words as (place, whole, last) in order of place.

    ``whole`` marks the word that is cut there, the others lack a letter. Where equal letters
    follow each other, leaving out either gives the same word; ``last`` marks the last of them.
    """
    spelt = words.withColumn("letters", F.regexp_extract_all("word", F.lit("(?s)."), F.lit(0)))
    numbered = materialize(_with_nodes(_with_nodes(spelt, "heads", False), "tails", True).drop("word"), "trie-nodes")
    # tails[k] is the node of the last k letters.
    size = "size(letters)"
    lacking = f"""transform(letters, (x, i) -> struct(
        heads[i] AS head, tails[{size} - i - 1] AS tail, false AS whole, coalesce(x <> get(letters, i + 1), true) AS last))"""
    whole = f"transform(heads, (x, i) -> struct(x AS head, tails[{size} - i] AS tail, true AS whole, false AS last))"
    pairs = numbered.select("place", F.inline(F.expr(f"concat({lacking}, {whole})")))
    shared = pairs.groupBy("head", "tail").agg(F.collect_list(F.struct("place", "whole", "last")).alias("words"))
    return shared.where("size(words) > 1").select(F.array_sort("words").alias("words"))


def near_words(words: DataFrame) -> DataFrame:
    """(place, n_near, best): for each of the distinct ``words`` (place, word) with a neighbour, the number of neighbours and the first place of one."""
    others = F.expr(
        """transform(words, w -> struct(
            w.place AS place,
            IF(w.whole, size(filter(words, x -> x.last)),
               size(filter(words, x -> NOT x.whole)) - 1 + IF(w.last AND exists(words, x -> x.whole), 1, 0)) AS near,
            IF(w.place = words[0].place, words[1].place, words[0].place) AS other))"""
    )
    found = _groups(words).select(F.inline(others))
    return found.groupBy("place").agg(F.sum("near").alias("n_near"), F.min("other").alias("best"))


def spelling_variants(words: DataFrame, factor: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each of the distinct ``words`` (word, n).

    ``form`` is the word's most frequent neighbour, if that occurs at least ``factor`` times as often as the word, else NULL, and
    ``form_n`` how often it does; ties go to the first word in code-point order. ``root`` is where following the forms ends, the word
    itself without one. ``n_near`` is the number of neighbours. NULL and empty words are left out. An empty table gives an empty result.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2")
    # The number of a word's place is smaller the more frequent it is, and then the earlier in code-point order.
    ordered = words.select("word", F.col("n").cast("long").alias("n")).where("word <> ''").orderBy(F.desc("n"), "word")
    words = materialize(ordered.withColumn("place", F.monotonically_increasing_id()), "words")
    near = words.join(near_words(words.select("place", "word")), "place", "left")
    best = words.select(F.col("place").alias("best"), F.col("word").alias("form"), F.col("n").alias("form_n"))
    named = near.join(best, "best", "left").withColumn("_same", F.coalesce(F.col("form_n") >= factor * F.col("n"), F.lit(False)))
    named = materialize(
        named.select(
            "word", F.when(F.col("_same"), F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(F.col("_same"), F.col("form_n")).alias("form_n")
        ),
        "forms",
    )
    return named.join(_roots(named), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(named: DataFrame) -> DataFrame:
    """(word, root) for all words with a form. Each step up is to a word at least twice as frequent, so there are few."""
    forms = named.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    above = forms.select(F.col("word").alias("root"), F.col("root").alias("up"))
    while True:
        moved = Observation("words with a further form")
        risen = forms.join(above, "root", "left").observe(moved, F.count("up").alias("n"))
        forms = materialize(risen.select("word", F.coalesce("up", "root").alias("root")), "roots")
        if not moved.get["n"]:
            return forms
