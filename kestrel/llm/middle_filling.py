"""Texts rearranged for filling in the middle, kept as compressed frames that can be entered anywhere.

A text is stored as independently compressed zstandard frames, each with the number of characters and of line
breaks up to its end. To cut the text after some line, only the frame that holds the cut is decompressed; the
frames between two cuts are taken over as they are. The rearranged text is such a row of frames again. Digests
read the frames in order, one at a time, so no text has to be held in memory uncompressed.

A unit is a line with its line break, or what follows the last one. NULL texts count as empty. Empty texts, and
those that hold a mark themselves, stay as they are ('plain'). Repeated rows each get their result, a NULL doc_id
counts as the empty string in the draw of the cuts, and extra columns are ignored.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from kestrel.sources.tables import read_table

# Characters of a frame at most.
FRAME = 1 << 16
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

FRAMES = "array<struct<data: binary, chars: bigint, breaks: bigint>>"
_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("chars", pa.int64()), ("breaks", pa.int64())]))


@cache
def _packer() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=1)


@cache
def _unpacker() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


class Frames:
    """A text as compressed frames, with the characters and line breaks up to the end of each."""

    def __init__(self, text: str = ""):
        self.data: list[bytes] = []
        self.chars: list[int] = [0]
        self.breaks: list[int] = [0]
        self.write(text)

    @classmethod
    def of_rows(cls, rows: list[dict]) -> "Frames":
        """The frames of a column of type ``FRAMES``."""
        new = cls()
        for row in rows:
            new._add(row["data"], row["chars"] - new.chars[-1], row["breaks"] - new.breaks[-1])
        return new

    def rows(self) -> list[dict]:
        return [{"data": d, "chars": c, "breaks": b} for d, c, b in zip(self.data, self.chars[1:], self.breaks[1:])]

    def _add(self, data: bytes, chars: int, breaks: int) -> None:
        self.data.append(data)
        self.chars.append(self.chars[-1] + chars)
        self.breaks.append(self.breaks[-1] + breaks)

    def write(self, text: str) -> None:
        """Add ``text`` at the end."""
        for i in range(0, len(text), FRAME):
            part = text[i : i + FRAME]
            self._add(_packer().compress(part.encode("utf-8", "replace")), len(part), part.count("\n"))

    def bytes_of(self, i: int) -> bytes:
        return _unpacker().decompress(self.data[i])

    def text_of(self, i: int) -> str:
        return self.bytes_of(i).decode()

    @property
    def units(self) -> int:
        """Number of lines, the last one included if it has no line break."""
        return self.breaks[-1] + (bool(self.data) and not self.bytes_of(len(self.data) - 1).endswith(b"\n"))

    def after(self, units: int) -> int:
        """Number of characters in the first ``units`` lines."""
        if units > self.breaks[-1]:
            return self.chars[-1]
        if not units:
            return 0
        i = bisect_left(self.breaks, units) - 1
        part = self.text_of(i)
        return self.chars[i] + len(part) - len(part.split("\n", units - self.breaks[i])[-1])

    def parts(self, start: int, end: int) -> Iterator[tuple[int, str | None]]:
        """The frames from character ``start`` to ``end``: (frame, None) for whole ones, (frame, text) where one is cut."""
        i = bisect_left(self.chars, start + 1) - 1
        while start < end:
            stop = min(end, self.chars[i + 1])
            whole = start == self.chars[i] and stop == self.chars[i + 1]
            yield i, None if whole else self.text_of(i)[start - self.chars[i] : stop - self.chars[i]]
            start, i = stop, i + 1

    def copy(self, source: "Frames", start: int, end: int) -> None:
        """Add the characters from ``start`` to ``end`` of another text."""
        for i, text in source.parts(start, end):
            if text is None:
                self._add(source.data[i], source.chars[i + 1] - source.chars[i], source.breaks[i + 1] - source.breaks[i])
            else:
                self.write(text)

    def find(self, mark: str, start: int = 0) -> int:
        """Where ``mark`` is first found from character ``start`` on; -1 if nowhere."""
        seen, tail = start, ""
        for i, text in self.parts(start, self.chars[-1]):
            text = tail + (self.text_of(i) if text is None else text)
            at = text.find(mark)
            if at >= 0:
                return seen - len(tail) + at
            seen += len(text) - len(tail)
            tail = text[-(len(mark) - 1) :]
        return -1

    def sha256(self, *ranges: tuple[int, int]) -> str:
        """Digest of the UTF-8 text, or of the given ranges of characters one after the other."""
        digest = hashlib.sha256()
        for start, end in ranges or [(0, self.chars[-1])]:
            for i, text in self.parts(start, end):
                digest.update(self.bytes_of(i) if text is None else text.encode())
        return digest.hexdigest()


def rearrange(text: Frames, doc_id: int | None, seed: int, share: int, suffix_first: int) -> tuple[str, int | None, int | None, Frames]:
    """(form, prefix characters, middle characters, rearranged text)."""
    drawn = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    h1, h2, h3, h4 = (int.from_bytes(drawn[i : i + 4]) for i in range(0, 16, 4))
    if h3 % 100 >= share or not text.data or any(text.find(mark) >= 0 for mark in (PREFIX, SUFFIX, MIDDLE)):
        return "plain", None, None, text
    n = text.units
    first, second = map(text.after, sorted((h1 % (n + 1), h2 % (n + 1))))
    prefix, suffix = (PREFIX, 0, first), (SUFFIX, second, text.chars[-1])
    form, order = ("spm", (suffix, prefix)) if h4 % 100 < suffix_first else ("psm", (prefix, suffix))
    new = Frames()
    for mark, start, end in (*order, (MIDDLE, first, second)):
        new.write(mark)
        new.copy(text, start, end)
    return form, first, second - first, new


def original(output: Frames, form: str) -> list[tuple[int, int]]:
    """The ranges of characters of a rearranged text that give the original, one after the other."""
    if form == "plain":
        return [(0, output.chars[-1])]
    marks = (PREFIX, SUFFIX, MIDDLE) if form == "psm" else (SUFFIX, PREFIX, MIDDLE)
    starts, at = [], 0
    for mark in marks:
        at = output.find(mark, at)
        starts.append(at)
    ends = [*starts[1:], output.chars[-1]]
    found = {mark: (start + len(mark), end) for mark, start, end in zip(marks, starts, ends)}
    return [found[PREFIX], found[MIDDLE], found[SUFFIX]]


def fill_in_middle(docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) per document.

    A text of ``n`` lines is cut in three at two places drawn from ``seed`` and its doc_id. ``form`` 'psm' puts the suffix
    before the middle, 'spm' puts it before the prefix too, for ``suffix_first`` percent of the texts; each
    part follows its mark. ``share`` is the percentage of texts to rearrange. ``output`` holds the frames
    of the rearranged text; ``Frames.of_rows`` reads them.
    """

    def fill(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                stored = Frames(text.as_py() or "")
                form, prefix, middle, output = rearrange(stored, doc_id, seed, share, suffix_first)
                rows.append((stored.units, form, prefix, middle, output.rows()))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), _FRAMES)
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    schema = f"doc_id long, n long, form string, prefix_chars long, middle_chars long, output {FRAMES}"
    return docs.select("doc_id", "text").mapInArrow(fill, schema)


def output_digests(filled: DataFrame) -> DataFrame:
    """``filled`` with the SHA-256 of each output and of the text rebuilt from it, instead of the frames."""

    def digest(batches):
        for batch in batches:
            found = []
            for form, rows in zip(batch.column("form").to_pylist(), batch.column("output")):
                output = Frames.of_rows(rows.as_py())
                found.append((output.sha256(), output.sha256(*original(output, form))))
            columns = [pa.array([f[i] for f in found], pa.string()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], *columns], [*batch.schema.names[:5], "output_sha256", "restored_sha256"])

    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output").mapInArrow(digest, schema)


def filled_digests_at(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of ``documents`` rearranged for filling in the middle."""
    return output_digests(fill_in_middle(read_table(spark, folder, "documents")))
