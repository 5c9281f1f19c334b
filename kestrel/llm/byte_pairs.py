"""Byte-pair encoding of texts in linear time, and decoding.

Plain byte-pair encoding merges the best-ranked neighbours again and again. The result is the
only token sequence in which every two adjacent tokens are what the merges make of their joined
bytes. So the encoder walks from left to right taking the longest token, falls back to a
shorter one where two neighbours are not compatible, and remembers positions that led nowhere;
each position is given up once at most.

The automaton works on characters, so bytes are mapped to the 256 characters of Latin-1.

NULL texts count as empty, and empty texts have no tokens. Repeated rows each get their
result; extra columns are ignored.
"""

import base64
import hashlib
import os
from functools import cached_property
from itertools import chain

import ahocorasick
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.mapping import map_documents
from kestrel.sources.tables import read_table

# Contractions, then letters, numbers or other signs with at most one leading blank, then white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Distinct pieces, and token pairs, that a task remembers; beyond it the memory starts anew.
REMEMBERED = 400_000


class _Memory(dict):
    """Remembers the results of a function while there is room."""

    def __init__(self, function):
        self.function = function

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value
        return value


class BytePairs:
    """Encoder and decoder for a vocabulary of byte strings and their ranks (which are the ids)."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def bytes_of(self) -> dict[int, bytes]:
        return {i: token for token, i in self.ranks.items()}

    @cached_property
    def digits_of(self) -> dict[int, str]:
        return {i: str(i) for i in self.ranks.values()}

    @cached_property
    def _split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            found.add_word(token.decode("latin-1"), (len(token), i))
        found.make_automaton()
        return found

    @cached_property
    def _pieces(self) -> _Memory:
        return _Memory(self._encode_piece)

    @cached_property
    def _compatible(self) -> _Memory:
        return _Memory(self._stay_apart)

    @cached_property
    def _halves(self) -> _Memory:
        return _Memory(self._last_merge)

    def _last_merge(self, token: int) -> tuple[int, int] | None | bool:
        """The two tokens that ``token`` is merged from; None for a single byte, False if merges never make it."""
        data = self.bytes_of[token]
        parts = [data[i : i + 1] for i in range(len(data))]
        if len(parts) == 1:
            return None
        none = len(self.ranks) + 256
        while len(parts) > 2:
            best, at = min((self.ranks.get(a + b, none), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == none:
                return False
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _stay_apart(self, pair: tuple[int, int]) -> bool:
        """Whether merging the joined bytes of two tokens gives these two tokens.

        Undoes the merges on either side of the border, latest first. A merge across the border
        that was due before the one undone would have happened. Of equal merges the left one is due first.
        """
        left, right = pair
        due = len(self.ranks) + 256
        while True:
            if self.ranks.get(self.bytes_of[left] + self.bytes_of[right], due) < due:
                return False
            before, after = self._halves[left], self._halves[right]
            if before is False or after is False:
                return False
            if before is None and after is None:
                return True
            if after is None or (before is not None and left > right):
                due, left = left, before[1]
            else:
                due, right = right + 1, after[0]

    def _encode_piece(self, piece: str) -> tuple[int, ...]:
        data = piece.encode("utf-8", "replace")
        if data in self.ranks:
            return (self.ranks[data],)
        # Tokens by the position they start at, shorter ones first.
        starting: list[list[tuple[int, int]]] = [[] for _ in data]
        for end, (length, token) in self._automaton.iter(data.decode("latin-1")):
            starting[end - length + 1].append((length, token))
        tokens: list[int] = []
        ends: list[int] = []
        tried = [len(s) for s in starting]
        dead = bytearray(len(data) + 1)
        at = 0
        while at < len(data):
            while tried[at]:
                tried[at] -= 1
                length, token = starting[at][tried[at]]
                if dead[at + length]:
                    continue
                if self._compatible[tokens[-1], token] if tokens else self._halves[token] is not False:
                    tokens.append(token)
                    ends.append(at)
                    at += length
                    break
            else:
                # No token fits here after the one before: that one gives way to a shorter one.
                dead[at] = 1
                tokens.pop()
                at = ends.pop()
        return tuple(tokens)

    def encode(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self._pieces.__getitem__, self._split(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: a base64 token and its rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """(doc_id, ids) per document."""
    coder = docs.sparkSession.sparkContext.broadcast(BytePairs(ranks, pattern))

    def encode(batches):
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "ids": [coder.value.encode(t or "") for t in batch["text"]]})

    return map_documents(docs.select("doc_id", "text"), encode, "ids array<int>")


def round_trip_digests(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """Per document the number of tokens, the SHA-256 of its ids (decimal, joined by commas) and of the bytes they decode to."""
    coder = docs.sparkSession.sparkContext.broadcast(BytePairs(ranks, pattern))

    def digest(batches):
        pairs = coder.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = pairs.encode(text or "")
                digits = ",".join(map(pairs.digits_of.__getitem__, ids)).encode()
                rows.append((doc_id, len(ids), hashlib.sha256(digits).hexdigest(), hashlib.sha256(pairs.decode(ids)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return map_documents(docs.select("doc_id", "text"), digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def round_trip_digests_at(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of ``documents`` under the multilingual vocabulary in the folder TOKENIZER_DIR."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return round_trip_digests(read_table(spark, folder, "documents"), ranks)
