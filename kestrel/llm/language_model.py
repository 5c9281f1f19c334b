"""Log-probabilities of whole texts under a word-pair language model of the corpus itself.

The model is a weighted automaton. Its states are words, plus one for the start and end of a
text. A state has an arc for every word that followed it in training, weighted with the discounted
probability, and a failure arc, which pays the discounted mass and falls back to the single-word
model. Scoring reads a text once from left to right, keeps the current state and adds up weights.

The model holds every pair of the corpus, so no task can hold all of it. Documents are dealt to
shards. A shard asks for the states and arcs its own texts can reach, the totals of the corpus are
computed where the questions about the same states meet, and each shard then runs its part of
the automaton. A frequent word has followers in proportion to its frequency; its arcs are dealt
to many tasks.

NULL and empty texts consist of the end alone. Repeated rows count and are scored each; extra
columns are ignored. A corpus without training documents gives every token the same probability.
"""

import math
from collections import Counter

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labelled import fold
from kestrel.llm.mapping import id_as_number
from kestrel.llm.shingles import mix
from kestrel.operators.lineage import materialize
from kestrel.sources.tables import read_table

# Mass taken from each seen pair for unseen ones.
DISCOUNT = 0.75
# Bytes of text in a shard, which bounds a task's part of the automaton.
SHARD_BYTES = 6_000_000
# Words above this share of a sample have their arcs dealt over SPREAD tasks. It decides where work
# is done, never a result.
FREQUENT, SPREAD, SAMPLE_ROWS = 0.002, 32, 1000
# The word for the start and end of a text; no real word is empty.
EDGE = b""


def words_of(text: str | None) -> list[bytes]:
    """Runs of characters that are not ASCII white space, A-Z lower-cased."""
    return (text or "").encode("utf-8", "replace").lower().split()


class Shard:
    """The distinct words, states and arcs of some texts, in an order that depends only on their content."""

    def __init__(self, texts, training, frequent: set[bytes], buckets: int):
        words = {EDGE: 0}
        self.texts = [[words.setdefault(w, len(words)) for w in words_of(text)] for text in texts]
        n = self.n_words = len(words)
        # Each text as (state, next word) steps from start to end.
        steps = [len(ids) + 1 for ids in self.texts]
        flat = np.fromiter((i for ids in self.texts for i in (*ids, 0)), np.int64, sum(steps))
        before = np.zeros_like(flat)
        before[1:] = flat[:-1]
        learned = np.repeat(np.asarray(training, bool), steps)
        pairs, place = np.unique(before * n + flat, return_inverse=True)
        state, word = pairs // n, pairs % n

        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, n)
        often = np.fromiter((w in frequent for w in words), bool, n)
        # A frequent word has SPREAD further states, which hold its arcs.
        spread = (hashes[often][:, None] + np.arange(1, SPREAD + 1, dtype=np.uint64)).ravel()
        keys = mix(np.concatenate([hashes, spread]))
        first = np.full(n, -1)
        first[often] = n + SPREAD * np.arange(often.sum())
        holder = np.where(often[state], first[state] + (hashes[word] % np.uint64(SPREAD)).astype(np.int64), state)

        bucket = (keys % np.uint64(buckets)).astype(np.int64)
        self.states = np.lexsort((keys, bucket))
        rank = np.empty_like(self.states)
        rank[self.states] = np.arange(len(keys))
        ends = (mix(hashes[word]) >> np.uint64(32)).astype(np.uint32)
        self.arcs = np.lexsort((ends, rank[holder]))
        self.pairs, self.often, self.first = pairs, often, first
        self._keys, self._ends, self._bucket, self._holder = keys, ends, bucket, holder
        self._seen = np.bincount(flat[learned], minlength=len(keys))
        self._pair_seen = np.bincount(place[learned], minlength=len(pairs))

    def questions(self) -> pd.DataFrame:
        """One row per bucket that holds states of this shard, with what its training texts count there."""
        keys, seen = self._keys[self.states], self._seen[self.states]
        degree = np.bincount(self._holder, minlength=len(keys))[self.states]
        ends, counts = self._ends[self.arcs], self._pair_seen[self.arcs]
        buckets, start = np.unique(self._bucket[self.states], return_index=True)
        stop = [*start[1:], len(keys)]
        arc = np.concatenate([[0], np.cumsum(degree)])
        return pd.DataFrame(
            {
                "bucket": buckets,
                "keys": [keys[a:b].tobytes() for a, b in zip(start, stop)],
                "seen": [seen[a:b].tobytes() for a, b in zip(start, stop)],
                "degree": [degree[a:b].tobytes() for a, b in zip(start, stop)],
                "ends": [ends[arc[a] : arc[b]].tobytes() for a, b in zip(start, stop)],
                "counts": [counts[arc[a] : arc[b]].astype(np.int32).tobytes() for a, b in zip(start, stop)],
            }
        )

    def automaton(self, answers: pd.DataFrame, tokens: int, types: int) -> "Automaton":
        """This shard's part of the automaton from the totals of the corpus."""
        answers = answers.sort_values("bucket")

        def joined(column: str, order: np.ndarray) -> np.ndarray:
            out = np.empty(len(order), np.int64)
            out[order] = np.frombuffer(b"".join(answers[column]), np.int64)
            return out

        seen, followers, counts = joined("seen", self.states), joined("followers", self.states), joined("counts", self.arcs)
        n = self.n_words
        for word in np.flatnonzero(self.often):
            followers[word] += followers[self.first[word] : self.first[word] + SPREAD].sum()
        seen, followers = seen[:n], followers[:n]
        single = (seen + 1) / (tokens + types + 1)
        mass = np.where(seen > 0, DISCOUNT * followers / np.maximum(seen, 1), 1.0)
        known = counts > 0
        state, word = self.pairs[known] // n, self.pairs[known] % n
        weight = np.log10((counts[known] - DISCOUNT) / seen[state] + mass[state] * single[word])
        return Automaton(n, dict(zip(self.pairs[known].tolist(), weight.tolist())), np.log10(mass).tolist(), np.log10(single).tolist(), (seen > 0).tolist())


class Automaton:
    """Arcs by state * n_words + word, failure weights by state, and single-word weights."""

    def __init__(self, n_words: int, arcs: dict[int, float], failure: list[float], single: list[float], known: list[bool]):
        self.n_words, self.arcs, self.failure, self.single, self.known = n_words, arcs, failure, single, known

    def score(self, ids: list[int]) -> float:
        """The log10 probability of a text, its end included."""
        arc, n, state, total = self.arcs.get, self.n_words, 0, 0.0
        for word in (*ids, 0):
            weight = arc(state * n + word)
            total += self.failure[state] + self.single[word] if weight is None else weight
            state = word
        return total


def _totals(key: tuple, questions: pd.DataFrame) -> pd.DataFrame:
    """Adds up what all shards counted for the states of one bucket; answers keep the order of the questions."""

    def all_of(column: str, kind) -> np.ndarray:
        return np.frombuffer(b"".join(questions[column]), kind)

    keys, state = np.unique(all_of("keys", np.uint64), return_inverse=True)
    seen = np.bincount(state, all_of("seen", np.int64), len(keys)).astype(np.int64)
    owner = np.repeat(state, all_of("degree", np.int64))
    arcs, arc = np.unique((owner.astype(np.uint64) << np.uint64(32)) | all_of("ends", np.uint32), return_inverse=True)
    counts = np.bincount(arc, all_of("counts", np.int32), len(arcs)).astype(np.int64)
    followers = np.bincount((arcs[counts > 0] >> np.uint64(32)).astype(np.int64), minlength=len(keys))
    states = np.cumsum([0, *(len(k) // 8 for k in questions["keys"])])
    ends = np.cumsum([0, *(len(e) // 4 for e in questions["ends"])])
    first = np.arange(len(questions)) == 0
    return pd.DataFrame(
        {
            "shard": questions["shard"],
            "bucket": questions["bucket"],
            "seen": [seen[state[a:b]].tobytes() for a, b in zip(states, states[1:])],
            "followers": [followers[state[a:b]].tobytes() for a, b in zip(states, states[1:])],
            "counts": [counts[arc[a:b]].tobytes() for a, b in zip(ends, ends[1:])],
            "tokens": np.where(first, seen.sum(), 0),
            "types": np.where(first, (seen > 0).sum(), 0),
        }
    )


def _frequent(docs: DataFrame) -> set[bytes]:
    """Words with a large share of a sample of texts, and the edge, which every text has."""

    def count(batches):
        for batch in batches:
            found = Counter(w for text in batch["text"] for w in words_of(text))
            yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    words = docs.select("text").limit(SAMPLE_ROWS).mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    best = words.orderBy(F.desc("n")).limit(int(1 / FREQUENT)).collect()
    least = FREQUENT * sum(row.n for row in best)
    return {EDGE} | {bytes(row.word) for row in best if row.n >= least}


def score_texts(docs: DataFrame, training: str) -> DataFrame:
    """One row per document: token counts, ``base_score`` (single words) and ``score`` (the automaton).

    The model learns from the documents for which the SQL condition ``training`` holds.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = int(size // SHARD_BYTES) + 1
    frequent = docs.sparkSession.sparkContext.broadcast(_frequent(docs))
    dealt = docs.select(
        F.col("doc_id").cast("string"), "text", F.coalesce(F.expr(training), F.lit(False)).alias("training"),
        F.pmod(F.xxhash64("doc_id"), F.lit(shards)).alias("shard"),
    )

    def ask(key, texts):
        found = Shard(texts["text"], texts["training"], frequent.value, shards).questions()
        found.insert(0, "shard", key[0])
        return found

    questions = dealt.groupBy("shard").applyInPandas(
        ask, "shard long, bucket long, keys binary, seen binary, degree binary, ends binary, counts binary"
    )
    answers = materialize(
        questions.groupBy("bucket").applyInPandas(
            _totals, "shard long, bucket long, seen binary, followers binary, counts binary, tokens long, types long"
        ),
        "totals",
    )
    tokens, types = (int(x or 0) for x in answers.agg(F.sum("tokens"), F.sum("types")).first())

    def score(key, texts, answers):
        part = Shard(texts["text"], texts["training"], frequent.value, shards)
        automaton = part.automaton(answers, tokens, types)
        rows = [
            (
                doc_id, not training, len(ids) + 1, sum(map(automaton.known.__getitem__, (*ids, 0))), tokens,
                math.fsum(map(automaton.single.__getitem__, (*ids, 0))), automaton.score(ids),
            )
            for doc_id, training, ids in zip(texts["doc_id"], texts["training"], part.texts)
        ]
        return pd.DataFrame(rows, columns=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    schema = "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    parts = answers.select("shard", "bucket", "seen", "followers", "counts")
    return id_as_number(dealt.groupBy("shard").cogroup(parts.groupBy("shard")).applyInPandas(score, schema))


def text_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``, learned from six of seven folds; the seventh is held out."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs.withColumn("_fold", fold(F.col("doc_id"), 7)), "_fold <> 2")
