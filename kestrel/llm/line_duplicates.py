"""Removing lines that repeat, exactly or with small edits, across all documents.

Each line gets a signature: the hashes of all its runs of nine bytes are dealt out to bins, and the
smallest of each bin stays. Lines that are alike have many of these in common, so neighbouring ones
make a band. Of pairs with as many edited characters as the threshold allows, 98 of 100 or more share a
band, and nearly all of those with fewer edits.

Lines of one band are candidates, compared on all their shingles of five characters. In short bands
all lines are compared with each other, in long ones with the band's most typical line, which connects
most of them. For short lines and those of few words, and where a long band still has lines of several
components, an exact join on their rarest shingles finds every similar pair that is left. Similar lines form
components by distributed union-find, and one line of each, the first by document and position, stays.

Exact repeats are one line from the bands on, so a line that a third of all documents hold costs as
much as any other.

White space around a line doesn't distinguish it. Lines without a word are left
alone and never removed. NULL texts have no lines. Repeated rows hold repeated lines; rows with the
same doc_id are treated as one document, and rows without one take no part. Extra columns pass through.
"""

import math
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.components import connected_components
from kestrel.llm.shingles import SLACK, mix, places_apart
from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

# White space that lines may have around them.
BLANKS = " \t\r\x0b\f"
# Bytes of a signature shingle and characters of a compared one.
SIGNED, COMPARED = 9, 5
# Bands of a line, and the bins that make one.
BANDS, RUN = 11, 3
# Lines with fewer characters than this are short. Too few signature shingles outlast an edit there.
SHORT_LINE = 80
# Lines with fewer bytes have no bands: all lines that are similar to them are short ones.
BANDED = 64
# Bytes or characters that are hashed at once, so that the arrays stay in the processor's cache.
PIECE = 1 << 15
# Different lines that a task remembers; beyond it the memory starts anew.
REMEMBERED_LINES = 500_000
# Bands up to this number of distinct lines yield all their pairs.
SHORT_BAND = 24
# Places of a line's parity map; fewer don't tell lines of a thousand characters apart. For short lines fewer do.
LINE_BITS, SHORT_BITS = 1024, 256
# Listed shingles before its own that an entry of a line carries.
BEFORE = 4
# Lines with fewer blanks than this have few words.
FEW_BLANKS = 12
# Bits of a shingle's hash. In an array of hashes the number of the line stands above them.
HASHED = 48
# Lines whose shingles are counted to put the rare ones first, and the most shingles whose count is kept.
COUNTED_LINES, COUNTED_SHINGLES = 10_000, 200_000
# The bin of a line without a shingle for it.
EMPTY = np.uint64(2**64 - 1)


def lines_of(docs: DataFrame) -> DataFrame:
    """(doc_id, line_no, line): lines with a word, without white space around them."""
    exploded = docs.where("doc_id IS NOT NULL").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "raw"))
    # Trimming goes through all characters, and most lines need none.
    ends = reduce(or_, [F.startswith("raw", F.lit(c)) | F.endswith("raw", F.lit(c)) for c in BLANKS])
    return exploded.select("doc_id", "line_no", F.when(ends, F.btrim("raw", F.lit(BLANKS))).otherwise(F.col("raw")).alias("line")).where("line <> ''")


def _smallest(lines: list[bytes]) -> np.ndarray:
    """The smallest hash in each bin, a row for each of the ``lines``."""
    bins = BANDS * RUN
    found = np.full(len(lines) * bins, EMPTY)
    for rows, pieces in _pieces(lines):
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        # Eight bytes from every place on, and the eight that end with the shingle.
        eight = np.frombuffer(b"".join(pieces), np.uint8).astype(np.uint64)
        for width in (1, 2, 4):
            eight = eight[:-width] | eight[width:] << np.uint64(8 * width)
        hashes = mix(eight[: 8 - SIGNED] * np.uint64(0x9E3779B97F4A7C15) + eight[SIGNED - 8 :])
        # Shingles that run on into the next line don't count.
        across = (ends[:-1, None] - np.arange(1, SIGNED)).ravel()
        hashes[across] = EMPTY
        row = np.repeat(np.array(rows, np.int64), lengths)[: len(hashes)]
        place = ((hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(found, row * bins + place, hashes)
    return found.reshape(-1, bins)


def _pieces(lines: list[bytes]):
    """(rows, pieces): the ``lines`` that have bands in lots of bounded size; longer lines are cut, but no shingle is lost."""
    rows, pieces, size = [], [], 0
    for row, line in enumerate(lines):
        if len(line) < BANDED:
            continue
        for start in range(0, len(line) - SIGNED + 1, PIECE):
            rows.append(row)
            pieces.append(line[start : start + PIECE + SIGNED - 1])
            size += len(pieces[-1])
            if size >= PIECE:
                yield rows, pieces
                rows, pieces, size = [], [], 0
    if rows:
        yield rows, pieces


def _lists(values: np.ndarray, filled: np.ndarray) -> pa.ListArray:
    """A list for each row of ``values``, of those that are ``filled``."""
    offsets = np.concatenate([[0], np.cumsum(filled.sum(axis=1))])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values[filled].view(np.int64)))


def _band_hashes(lines: list[bytes]) -> pa.ListArray:
    """The hashes of the bands of each line; bands without a shingle are left out."""
    smallest = _smallest(lines).reshape(len(lines), BANDS, RUN)
    bands = smallest[:, :, 0]
    for i in range(1, RUN):
        bands = mix(bands) + smallest[:, :, i]
    return _lists(bands, (smallest != EMPTY).any(axis=2))


def _bands(lines: DataFrame) -> DataFrame:
    """(doc_id, line_no, node, apart, bands): the line's hash, whether it is short or has few words, and the hashes of its bands.

    A task gives the bands of equal lines once.
    """

    def signed(batches):
        seen = set()
        for batch in batches:
            lines = batch.column("line").to_pylist()
            apart = pa.array([line.count(b" ") < FEW_BLANKS or _is_short(line) for line in lines], pa.bool_())
            for i, node in enumerate(batch.column("node").to_pylist()):
                if node in seen:
                    lines[i] = b""
                seen.add(node)
            if len(seen) > REMEMBERED_LINES:
                seen.clear()
            kept = ["doc_id", "line_no", "node"]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), apart, _band_hashes(lines)], [*kept, "apart", "bands"])

    read = lines.select("doc_id", "line_no", F.xxhash64("line").alias("node"), F.col("line").cast("binary").alias("line"))
    types = read.select("doc_id", "line_no", "node", F.lit(True).alias("apart"), F.array("node").alias("bands")).schema
    return read.mapInArrow(signed, types)


def _is_short(line: bytes) -> bool:
    # A character has four bytes at most.
    return len(line) < SHORT_LINE or len(line) < 4 * SHORT_LINE and len(line.decode("utf-8", "replace")) < SHORT_LINE


def _shared_bands(signed: DataFrame) -> DataFrame:
    """(band, node, n): the different lines of each band with more than one, and their number."""

    def neighbours(batches):
        """The rows, sorted by band, whose band the row before or after them has too."""
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            # The last row waits for the one that follows it.
            rows = pa.Table.from_batches([batch] if last is None else [last[0], batch]).combine_chunks()
            band = rows.column("band").to_numpy()
            same = band[1:] == band[:-1]
            found = np.concatenate([[last is not None and last[1]], same]) | np.concatenate([same, [False]])
            yield from rows.slice(0, len(band) - 1).filter(pa.array(found[:-1])).to_batches()
            last = rows.slice(len(band) - 1).to_batches()[0], bool(found[-1])
        if last is not None and last[1]:
            yield last[0]

    members = signed.select("node", F.explode("bands").alias("band")).repartition("band").sortWithinPartitions("band")
    shared = materialize(members.mapInArrow(neighbours, "node long, band long").distinct(), "bands")
    return shared.join(shared.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band")


def _candidates(shared: DataFrame) -> DataFrame:
    """(a, b): all pairs of lines in short bands; in long ones the line that is in most long bands with every other."""
    short, long = shared.where(f"n <= {SHORT_BAND}"), shared.where(f"n > {SHORT_BAND}")
    pairs = short.select("band", F.col("node").alias("a")).join(short.select("band", F.col("node").alias("b")), "band").where("a < b")
    often = long.join(long.groupBy("node").agg(F.count("*").alias("often")), "node")
    typical = often.groupBy("band").agg(F.max(F.struct("often", "node")).alias("t")).select("band", F.col("t.node").alias("t"))
    spokes = long.join(typical, "band").where("node <> t").select(F.least("node", "t").alias("a"), F.greatest("node", "t").alias("b"))
    return pairs.select("a", "b").union(spokes).distinct()


def _split(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(node): the lines of long bands that hold lines of several components."""
    long = shared.where(f"n > {SHORT_BAND}").join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("component"))
    split = long.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    return long.join(split, "band", "left_semi").select("node").distinct()


def _rest(texts: DataFrame, groups: DataFrame, threshold: float, bits: int = LINE_BITS) -> DataFrame:
    """(a, b): pairs among ``texts`` of different components, with all those that reach the threshold.

    In any common order of shingles, here the rarest first, the first one that two lines share has all
    their common ones from there on. So it stands early enough in both for the rest to reach the threshold,
    and lines need to be listed under their first shingles only.

    Most lines that meet there share little else. The parity maps they carry bound from below how many
    shingles only one of two lines has. For similar ones that is at most the part (1 - threshold) /
    (1 + threshold) of both, so the others are ruled out where they meet.
    """
    met = _met(materialize(_listed(texts, groups, threshold, bits), "listed"), threshold, bits)
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def _counted(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the most common shingles in order, and in how many of some lines each occurs.

    They only say which shingles come first. Every order finds all pairs, so a part of the lines, chosen by their hashes, is enough.
    """

    def shingles(batches):
        for batch in batches:
            for lines in _lots(batch.column("line").to_pylist()):
                yield pa.RecordBatch.from_arrays([pa.array((_shingle_keys(lines) & np.uint64(2**HASHED - 1)).view(np.int64))], ["s"])

    some = texts.where(F.pmod("node", F.lit(texts.count() // COUNTED_LINES + 1)) == 0).select(F.col("line").cast("binary").alias("line"))
    counts = some.mapInArrow(shingles, "s long").groupBy("s").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "s").limit(COUNTED_SHINGLES)
    found = counts.toPandas().sort_values("s")
    return found["s"].to_numpy(np.uint64), found["n"].to_numpy(np.int64)


def _listed(texts: DataFrame, groups: DataFrame, threshold: float, bits: int = LINE_BITS) -> DataFrame:
    """(node, component, size, parity, s, before, rest): the lines of ``texts`` under each of their first shingles.

    ``before`` holds the shingles just before ``s``, ``rest`` counts those from ``s`` on.
    """
    known, counts = _counted(texts)

    def entries(nodes, components, lines):
        keys = _shingle_keys(lines)
        line, hashes = (keys >> np.uint64(HASHED)).astype(np.int64), keys & np.uint64(2**HASHED - 1)
        odd = np.bincount(line * bits + (hashes & np.uint64(bits - 1)).astype(np.int64), minlength=len(lines) * bits) & 1
        parity = np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(len(lines), -1)
        n = np.zeros(len(keys), np.int64)
        if len(known):
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            n = np.where(known[at] == hashes, counts[at], 0)
        hashes = hashes[np.lexsort((hashes, n, line))]
        sizes = np.bincount(line, minlength=len(lines))
        place = np.arange(len(line)) - (np.cumsum(sizes) - sizes)[line]
        rest = sizes[line] - place
        first = np.flatnonzero(rest >= threshold * sizes[line])
        line, place = line[first], place[first]
        back = np.arange(1, BEFORE + 1)
        before = _lists(hashes[np.maximum(first[:, None] - back, 0)], place[:, None] >= back)
        maps = _lists(parity[line], np.ones((len(line), bits // 64), bool))
        held = [column.take(pa.array(line)) for column in (nodes, components)]
        columns = [*held, pa.array(sizes[line]), maps, pa.array(hashes[first].view(np.int64)), before, pa.array(rest[first])]
        return pa.RecordBatch.from_arrays(columns, ["node", "component", "size", "parity", "s", "before", "rest"])

    def listed(batches):
        for batch in batches:
            start = 0
            for lines in _lots(batch.column("line").to_pylist()):
                part = batch.slice(start, len(lines))
                start += len(lines)
                yield entries(part.column("node"), part.column("component"), lines)

    placed = texts.join(groups, "node", "left").select("node", F.coalesce("component", "node").alias("component"), F.col("line").cast("binary").alias("line"))
    return placed.mapInArrow(listed, "node long, component long, size long, parity array<long>, s long, before array<long>, rest long")


def _sides(listed: DataFrame, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The entries of ``listed`` as the larger and as the smaller line of a pair, each with the ``class`` of size to meet in.

    The smaller line has at least the part ``threshold`` of the other's shingles. Classes grow by this factor, so it waits in its
    own and in the one above. Both lines are as large as the smaller one at least, so for a similar pair the common
    shingles make up the part 2 * threshold / (1 + threshold) of it. It waits only under its first shingles that leave so many, the rare ones.
    """
    size_class = F.floor(F.log("size") / (-math.log(threshold) * 1.000001)) if threshold < 1 else F.col("size")
    larger = listed.withColumn("class", size_class.cast("long"))
    waiting = larger.where(f"(1 + {threshold}) * rest >= 2 * {threshold} * size")
    return larger, waiting.withColumn("class", F.explode(F.array("class", F.col("class") + 1)))


def _met(listed: DataFrame, threshold: float, bits: int = LINE_BITS) -> DataFrame:
    """(node_a, node_b, ...): lines of different components that meet under a shingle and may reach the threshold, the larger one first.

    Similar lines share most of their shingles. They are joined where they first meet, and again only after
    a stretch without a common shingle: if both carry a common one from just before, they have met there.
    """
    columns = ("node", "size", "rest", "component", "parity", "before")
    a, b = (side.select("s", "class", *[F.col(c).alias(f"{c}_{x}") for c in columns]) for x, side in zip("ab", _sides(listed, threshold)))
    near = f"(1 + {threshold}D) * {places_apart('parity_a', 'parity_b', bits)} <= (1 - {threshold}D) * (size_a + size_b) + {SLACK}D"
    reach = f"(1 + {threshold}D) * least(rest_a, rest_b) + {SLACK}D >= {threshold}D * (size_a + size_b)"
    once = "(size_a > size_b OR size_a = size_b AND node_a < node_b)"
    new = f"{once} AND component_a <> component_b AND {reach} AND {near} AND NOT arrays_overlap(before_a, before_b)"
    return a.join(b, (a["s"] == b["s"]) & (a["class"] == b["class"]) & F.expr(new))


def _texts(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, line): the different lines whose hashes are in ``nodes``."""
    found = lines.select(F.xxhash64("line").alias("node"), "line").join(nodes, "node", "left_semi")
    return materialize(found.groupBy("node").agg(F.min("line").alias("line")), "lines")


def _lots(lines: list[bytes]):
    """The ``lines`` in lots of bounded size; a longer line is a lot of its own."""
    start = size = 0
    for i, line in enumerate(lines):
        # A line counts for some bytes more, as it also takes room of its own.
        size += len(line) + 32
        if size > PIECE and i > start:
            yield lines[start:i]
            start, size = i, len(line) + 32
    if lines:
        yield lines[start:]


def _shingle_keys(lines: list[bytes]) -> np.ndarray:
    """The sorted distinct hashes of the shingles of each line, below the line's number."""
    texts = [line.decode("utf-8", "replace") for line in lines]
    points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32).astype(np.uint64)
    number = np.repeat(np.arange(len(texts), dtype=np.uint64), np.fromiter(map(len, texts), np.int64, len(texts)))
    runs = max(0, len(points) - COMPARED + 1)
    hashes = np.zeros(runs, np.uint64)
    for i in range(COMPARED):
        hashes = (hashes + points[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
    keys = number[:runs] << np.uint64(HASHED) | mix(hashes) >> np.uint64(64 - HASHED)
    keys = np.sort(keys[number[:runs] == number[len(number) - runs :]])
    # Many times faster than numpy.unique, which looks every value up.
    return keys[np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)]]


def _alike(left: list[bytes], right: list[bytes], threshold: float) -> np.ndarray:
    """Whether the shingle sets of the lines at each place of ``left`` and ``right`` reach the threshold."""
    x, y = _shingle_keys(left), _shingle_keys(right)
    both = np.sort(np.concatenate([x, y]))
    both = both[1:][both[1:] == both[:-1]]
    n, m, shared = (np.bincount((keys >> np.uint64(HASHED)).astype(np.int64), minlength=len(left)) for keys in (x, y, both))
    return (n + m > 0) & (shared >= threshold * (n + m - shared))


def _similar(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The ``pairs`` (a, b) of line hashes whose lines reach the threshold on their full shingle sets."""

    def compared(batches):
        for batch in batches:
            right, start, alike = batch.column("line_b").to_pylist(), 0, []
            for left in _lots(batch.column("line_a").to_pylist()):
                alike.append(_alike(left, right[start : start + len(left)], threshold))
                start += len(left)
            if alike:
                yield batch.select(["a", "b"]).filter(pa.array(np.concatenate(alike)))

    a, b = (texts.select(F.col("node").alias(x), F.col("line").alias(f"line_{x}")) for x in "ab")
    # Similar lines have similar lengths, which most candidates that merely share common words don't.
    possible = pairs.join(a, "a").join(b, "b").where(
        f"least(length(line_a), length(line_b)) + {COMPARED} >= {threshold} * greatest(length(line_a), length(line_b)) - {COMPARED}"
    )
    binary = [F.col(c).cast("binary").alias(c) for c in ("line_a", "line_b")]
    return possible.select("a", "b", *binary).mapInArrow(compared, "a long, b long")


def repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """(doc_id, line_no, first_doc_id, first_line_no): every line to remove and the line that stays for it."""
    lines = lines_of(docs)
    signed = materialize(_bands(lines), "signatures")
    shared = materialize(_shared_bands(signed), "bands")
    pairs = materialize(_candidates(shared), "pairs")
    apart = materialize(signed.where("apart").select("node").distinct(), "apart")
    # Lines of long bands are all in a pair, so these are the texts of every comparison.
    texts = _texts(lines, materialize(pairs.select(F.explode(F.array("a", "b")).alias("node")).union(apart).distinct(), "nodes"))
    links = materialize(_similar(pairs, texts, threshold), "links")
    groups = materialize(connected_components(links, "a", "b"), "groups")
    split = materialize(_split(shared, groups), "split")
    rest = _rest(texts.join(apart, "node", "left_semi"), groups, threshold, SHORT_BITS)
    if not split.isEmpty():
        rest = rest.union(_rest(texts.join(split, "node", "left_semi"), groups, threshold)).distinct()
    rest = materialize(rest, "pairs")
    if not rest.isEmpty():
        groups = connected_components(links.union(_similar(rest, texts, threshold)), "a", "b")
    placed = signed.select("doc_id", "line_no", "node").join(groups, "node", "left").select(
        "doc_id", "line_no", F.coalesce("component", "node").alias("component")
    )
    first = placed.groupBy("component").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    return placed.join(first, "component").where("struct(doc_id, line_no) <> first").select(
        "doc_id", "line_no", F.col("first.doc_id").alias("first_doc_id"), F.col("first.line_no").alias("first_line_no")
    )


def drop_repeated_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines; a document all of whose lines repeat earlier ones goes."""
    found = repeated_lines(docs, threshold).groupBy("doc_id").agg(F.collect_set("line_no").alias("_repeated"))
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_repeated"))
    bound = docs.join(found, "doc_id", "left").withColumn("_lines", F.when(F.col("_repeated").isNotNull(), lines))
    rest = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i)), "\n")
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(rest)
    columns = [F.explode(F.array(text)).alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns]
    return bound.select("_repeated", *columns).where(F.col("_repeated").isNull() | F.col("text").rlike(r"[^\x20\x09-\x0D]")).drop("_repeated")


def repeated_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines of ``documents``."""
    return repeated_lines(read_table(spark, folder, "documents"))
