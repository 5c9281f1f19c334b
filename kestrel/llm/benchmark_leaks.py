"""Benchmark passages in training documents, found with suffix arrays of the documents.

Each task orders the suffixes of its documents, one shard of bounded size after the other, by their first words.
Every suffix of a benchmark item is then looked up by binary search, which gives all places in the shard where its
first ``width`` words stand. From there the match is followed to its end, so that the longest common passages
come out with their places.

Words are runs of letters, digits and characters beyond ASCII; A-Z is lower-cased. An item shorter than ``width``
words counts as found where it stands as a whole; an item without words is found nowhere. Words that no item has
can't be part of a match, so suffixes that reach one too early are left out of the order.

NULL texts have no words. Repeated rows each get their result, and extra columns are ignored. Without any items no document is affected.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

# Bytes of text whose suffixes are ordered at a time (a longer document is a shard of its own).
SHARD_BYTES = 8 << 20
# Bytes of benchmark text that every task gets at once; a larger benchmark is searched for in several passes.
BLOCK_BYTES = 8 << 20

_WORD_BYTES = bytes(b if b >= 0x80 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))

MATCHES = "array<struct<item_id: string, item_start: bigint, start: bigint, words: bigint>>"
_MATCHES = pa.list_(pa.struct([("item_id", pa.string()), ("item_start", pa.int64()), ("start", pa.int64()), ("words", pa.int64())]))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class SuffixArray:
    """The suffixes of a row of word numbers in the order of their first ``width`` words.

    Numbers lie above 0 and below 2 ** ``bits``; 0 parts texts and stands at the end. Suffixes with fewer
    than ``shortest`` words before the next 0 are left out. Each key packs as many words as 63 bits hold.
    """

    def __init__(self, words: np.ndarray, width: int, shortest: int, bits: int):
        self.words = words
        at = np.arange(len(words))
        stop = np.minimum.accumulate(np.where(words == 0, at, len(words))[::-1])[::-1]
        starts = np.flatnonzero(stop - at >= shortest)
        padded = np.concatenate([words, np.zeros(width, words.dtype)])
        keys = []
        for first, last in key_spans(width, bits):
            key = np.zeros(len(starts), np.int64)
            for i in range(first, last):
                key = key << bits | padded[starts + i]
            keys.append(key)
        order = np.lexsort(keys[::-1])
        self.places = starts[order]
        self.keys = [key[order] for key in keys]

    def places_of(self, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """(row, places) for each row of keys ``low`` to ``high`` that some suffix lies between."""
        begin = np.searchsorted(self.keys[0], low[:, 0], "left")
        end = np.searchsorted(self.keys[0], high[:, 0], "right")
        for row in np.flatnonzero(end > begin):
            a, b = begin[row], end[row]
            for k in range(1, len(self.keys)):
                if low[row, k - 1] != high[row, k - 1]:
                    break
                part = self.keys[k][a:b]
                a, b = a + np.searchsorted(part, low[row, k], "left"), a + np.searchsorted(part, high[row, k], "right")
            if b > a:
                yield row, self.places[a:b]


def key_spans(width: int, bits: int) -> list[tuple[int, int]]:
    """The first and last word (exclusive) of each key."""
    held = 63 // bits
    return [(i, min(i + held, width)) for i in range(0, width, held)]


class Items:
    """Benchmark items and the keys of their suffixes."""

    def __init__(self, rows: list[tuple[str, str]], width: int):
        self.rows, self.width = rows, width

    def __getstate__(self):
        return {"rows": self.rows, "width": self.width}

    @cached_property
    def numbers(self) -> dict[bytes, int]:
        """Words of the items, numbered from 1."""
        return {w: i for i, w in enumerate(sorted({w for _, text in self.rows for w in words_of(text)}), 1)}

    @cached_property
    def texts(self) -> list[np.ndarray]:
        return [np.array([self.numbers[w] for w in words_of(text)], np.int64) for _, text in self.rows]

    @cached_property
    def shortest(self) -> int:
        return min((min(len(t), self.width) for t in self.texts if len(t)), default=self.width)

    @cached_property
    def bits(self) -> int:
        return (len(self.numbers) + 1).bit_length()

    @cached_property
    def suffixes(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(item, start) of each suffix with ``width`` words, or of each shorter item, and its lowest and highest keys."""
        counts = [max(1, len(t) - self.width + 1) if len(t) else 0 for t in self.texts]
        which = np.array([(item, start) for item, n in enumerate(counts) for start in range(n)], np.int64).reshape(-1, 2)
        begins = np.cumsum([0, *map(len, self.texts)])
        words = np.concatenate([*self.texts, np.zeros(self.width, np.int64)])
        at = begins[which[:, 0]] + which[:, 1]
        ends = begins[which[:, 0] + 1]
        low, high = [], []
        for first, last in key_spans(self.width, self.bits):
            low.append(np.zeros(len(at), np.int64))
            high.append(np.zeros(len(at), np.int64))
            for i in range(first, last):
                # Past the end of a short item, any word may follow.
                inside = at + i < ends
                low[-1] = low[-1] << self.bits | np.where(inside, words[at + i], 0)
                high[-1] = high[-1] << self.bits | np.where(inside, words[at + i], (1 << self.bits) - 1)
        return which, np.stack(low, axis=1), np.stack(high, axis=1)

    def search(self, texts: list[list[bytes]]) -> list[list[dict]]:
        """For each text the longest passages it has in common with an item, of ``width`` words at least."""
        get = self.numbers.get
        ends = np.cumsum([len(t) + 1 for t in texts])
        words = np.zeros(ends[-1] if len(ends) else 0, np.int64)
        for text, end in zip(texts, ends):
            words[end - 1 - len(text) : end - 1] = [get(w, 0) for w in text]
        found: list[list[dict]] = [[] for _ in texts]
        which, low, high = self.suffixes
        for row, places in SuffixArray(words, self.width, self.shortest, self.bits).places_of(low, high):
            item, start = map(int, which[row])
            passage = self.texts[item][start:]
            if start:
                # Where the word before is the same too, the suffix before has found this passage.
                places = places[(places == 0) | (words[places - 1] != self.texts[item][start - 1])]
            length = np.full(len(places), min(len(passage), self.width))
            going = np.arange(len(places))
            while len(going) and length[going[0]] < len(passage):
                n = length[going[0]]
                going = going[words[places[going] + n] == passage[n]]
                length[going] += 1
            for text, place, n in zip(np.searchsorted(ends, places, "right"), places, length):
                begin = ends[text] - 1 - len(texts[text])
                found[text].append({"item_id": self.rows[item][0], "item_start": start, "start": int(place - begin), "words": int(n)})
        return found


def _shards(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in shards of bounded size."""
    shard, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        if shard and size + len(text) > SHARD_BYTES:
            yield shard
            shard, size = [], 0
        shard.append(words_of(text))
        size += len(text)
    if shard:
        yield shard


def find_passages(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """(doc_id, n_words, matches) per document of ``docs`` (doc_id, text).

    ``matches`` has the longest passages of at least ``width`` words in common with one of the ``items`` (item_id,
    text), as (item_id, item_start, start, words), places counted in words from 0.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    items = items.select(F.col("item_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select("doc_id", "text", F.lit(0).cast("long").alias("n_words"), F.array().cast(MATCHES).alias("matches"))
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        found = _search_block(found, Items([tuple(r) for r in block.collect()], width), last=k == blocks - 1)
        if k < blocks - 1:
            found = materialize(found, "searched")
    return found


def _search_block(found: DataFrame, items: Items, last: bool) -> DataFrame:
    """``found`` with the matches of some more items, and without the texts after the ``last`` ones."""
    shared = found.sparkSession.sparkContext.broadcast(items)

    def search(batches):
        for batch in batches:
            counts, matches = [], []
            for shard in _shards(batch.column("text")):
                counts += map(len, shard)
                matches += shared.value.search(shard)
            before = batch.column("matches")
            if len(before.flatten()):
                matches = [old + new for old, new in zip(before.to_pylist(), matches)]
            columns = {"doc_id": batch.column("doc_id"), "text": batch.column("text"), "n_words": pa.array(counts, pa.int64()), "matches": pa.array(matches, _MATCHES)}
            if last:
                del columns["text"]
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return found.mapInArrow(search, f"doc_id long, {'' if last else 'text string, '}n_words long, matches {MATCHES}")


def contamination(found: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated) per row of ``find_passages``.

    ``n_hit`` counts the document's words that lie in a match, ``items_sha256`` is the digest of the ids of the
    items found, in string order and joined by commas.
    """
    # Matches in order of their start; each adds the words beyond those before it.
    covered = F.expr(
        """aggregate(array_sort(transform(matches, m -> struct(m.start AS start, m.start + m.words AS stop))),
                     struct(0L AS stop, 0L AS n),
                     (a, m) -> struct(greatest(a.stop, m.stop) AS stop, a.n + greatest(0L, m.stop - greatest(a.stop, m.start)) AS n)).n"""
    )
    ids = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id",
        "n_words",
        covered.alias("n_hit"),
        F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = 10) -> DataFrame:
    """``docs`` without the documents that have a passage in common with an item. Rows of one doc_id stay or go together."""
    affected = find_passages(docs, items, width).where("size(matches) > 0").select("doc_id").distinct()
    return docs.join(affected, "doc_id", "left_anti").select(docs.columns)


def contamination_at(spark: SparkSession, folder: str) -> DataFrame:
    """Which ``documents`` hold passages of ``benchmark``."""
    return contamination(find_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")))
