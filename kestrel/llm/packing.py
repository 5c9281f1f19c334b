"""Packing documents into training sequences of a fixed length by lexical retrieval.

Documents that share rare words are put next to each other. Every task indexes the documents
it reads, shard by shard, in an inverted index with BM25 weights. A sequence starts with a seed
document; the index returns its nearest unused neighbours, and they fill the rest of the window
greedily. The document that reaches the end of the window is cut there, and its rest seeds the
next sequence, so windows are full. What is left at the end of a task is dealt to windows whose
lengths are powers of two, which need no padding either.

Shards are consecutive documents of the input, so nothing is shuffled and memory is bounded by a
shard's tokens plus one document.

NULL and empty texts consist of the end-of-text token alone. Repeated rows are packed each; extra
columns are ignored.
"""

import os
import zlib
from functools import cached_property

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from kestrel.llm.byte_pairs import PATTERN, read_ranks
from kestrel.llm.mapping import map_documents
from kestrel.sources.tables import read_table

WINDOW = 2048
END_OF_TEXT = 1
# Tokens that are indexed together.
SHARD_TOKENS = 2_000_000
# The heaviest terms of a seed that make up its query.
QUERY_TERMS = 24
# Usual BM25 parameters: saturation of repeated terms, and how far long documents are marked down.
K1, B = 1.2, 0.75


class Tokenizer:
    """Text to token ids by a vocabulary of byte strings; strings of special tokens are ordinary text."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    def __getstate__(self):
        return {"ranks": self.ranks}

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    def ids(self, text: str | None) -> np.ndarray:
        return np.array([*self.encoding.encode_ordinary(text or ""), END_OF_TEXT], np.uint32)


class Index:
    """Inverted index of documents given as token ids."""

    def __init__(self, documents: list[np.ndarray]):
        sizes = np.array([len(d) for d in documents])
        owner = np.repeat(np.arange(len(documents)), sizes)
        both, counts = np.unique((np.concatenate(documents).astype(np.int64) << 32) | owner, return_counts=True)
        term, self.postings = both >> 32, both & 0xFFFFFFFF
        self.terms, self.start, df = np.unique(term, return_index=True, return_counts=True)
        self.stop = self.start + df
        rarity = np.log1p((len(documents) - df + 0.5) / (df + 0.5))
        length = K1 * (1 - B + B * sizes / sizes.mean())
        self.weights = np.repeat(rarity, df) * counts * (K1 + 1) / (counts + length[self.postings])
        # The heaviest terms of each document.
        order = np.lexsort((-self.weights, self.postings))
        place = np.arange(len(order)) - np.searchsorted(self.postings[order], self.postings[order])
        top = order[place < QUERY_TERMS]
        number = np.repeat(np.arange(len(self.terms)), df)[top]
        self.queries = np.split(number, np.searchsorted(self.postings[top], np.arange(1, len(documents))))

    def neighbours(self, document: int) -> np.ndarray:
        """Documents that share a query term with ``document``, best first."""
        lists = [slice(self.start[t], self.stop[t]) for t in self.queries[document]]
        found = np.concatenate([self.postings[s] for s in lists])
        near, place = np.unique(found, return_inverse=True)
        scores = np.bincount(place, np.concatenate([self.weights[s] for s in lists]))
        return near[np.argsort(-scores, kind="stable")]


def pack_shard(documents: list[np.ndarray], taken: list[int], last: bool):
    """Yields windows as lists of (document, start, length) until less than one is left.

    ``taken`` holds how many tokens of each document earlier windows have; it is brought up to
    date. With ``last`` the rest is dealt too, to windows as long as powers of two.
    """
    left = sum(len(d) for d in documents) - sum(taken)
    if left < (1 if last else WINDOW):
        return
    index, seed, unused = Index(documents), None, 0
    while left >= WINDOW or (last and left):
        room = min(WINDOW, 1 << (left.bit_length() - 1))
        left -= room
        window, near = [], iter(())
        while room:
            if seed is None:
                seed = next((d for d in near if taken[d] < len(documents[d])), None)
            if seed is None:
                while taken[unused] == len(documents[unused]):
                    unused += 1
                seed = unused
            length = min(room, len(documents[seed]) - taken[seed])
            window.append((seed, taken[seed], length))
            taken[seed] += length
            room -= length
            if taken[seed] == len(documents[seed]):
                if room and len(window) == 1:
                    near = iter(index.neighbours(seed).tolist())
                seed = None
        yield window


def pack(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per piece of a document: where it starts, its length, and its place in a sequence.

    ``ids_crc32`` is the CRC-32 of the piece's ids as little-endian unsigned 32-bit integers.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(Tokenizer(ranks))

    def rows(batches):
        sequence = TaskContext.get().partitionId() << 40
        ids, documents, taken = [], [], []

        def packed(last: bool) -> pd.DataFrame:
            nonlocal sequence, ids, documents, taken
            out = []
            for window in pack_shard(documents, taken, last):
                offset = 0
                for d, start, length in window:
                    piece = documents[d][start : start + length].astype("<u4")
                    out.append((ids[d], start, length, zlib.crc32(piece.tobytes()), len(documents[d]), sequence, offset))
                    offset += length
                sequence += 1
            rest = [d for d in range(len(documents)) if taken[d] < len(documents[d])]
            ids, documents, taken = [ids[d] for d in rest], [documents[d] for d in rest], [taken[d] for d in rest]
            return pd.DataFrame(out, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        waiting = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id)
                documents.append(tokenizer.value.ids(text))
                taken.append(0)
                waiting += len(documents[-1])
                if waiting >= SHARD_TOKENS:
                    yield packed(last=False)
                    waiting = 0
        yield packed(last=True)

    columns = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return map_documents(docs.select("doc_id", "text"), rows, columns)


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` packed by the vocabulary in the folder TOKENIZER_DIR."""
    return pack(docs, read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def packed_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(read_table(spark, folder, "documents"))
