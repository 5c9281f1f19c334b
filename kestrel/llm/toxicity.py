"""Toxic passages and a toxicity score per document.

Each word gets a log-odds score: how much more often it occurs in toxic than in clean documents,
with Dirichlet priors so that rare words stay near their prior. Words unseen in training take the
prior of their beginning, which covers inflected forms. A toxic passage is a run of words whose
scores add up to more than any extension or part of it would, and one linear scan finds all of them.
How high a passage scores by chance in a clean text of the same length follows an extreme-value
distribution; this significance, added up over a document's passages, is turned into a probability.

NULL and empty texts have no passages and get the score of a document without any. Repeated rows
each get their score; extra columns are ignored and never used as inputs.
"""

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labelled import LABELLED_ROWS, fold, labelled_sample
from kestrel.llm.mapping import map_documents
from kestrel.sources.tables import read_table

LETTERS = re.compile(r"[^\W\d_]+").findall
# Lengths of word beginnings that share a prior, longest first.
BEGINNINGS = (6, 5, 4)
# Weight of a prior, in documents or in distinct words.
PRIOR = 4.0
# Terms need this much evidence (documents, or distinct words of a beginning) and log-odds.
LEAST_COUNT, LEAST_LOG_ODDS = 5, 2.5
# Expected part of listed terms among the words of a toxic passage.
DENSITY = 0.1
# Passages more likely than this by chance don't count.
SIGNIFICANT = 0.01


def _logit(p: float) -> float:
    return math.log(p / (1 - p))


@dataclass
class ToxicityModel:
    """Scores of listed words and beginnings, the decay of chance scores, and the final calibration."""

    terms: dict[str, float]
    decay: float = 1.0
    offset: float = 0.0
    slope: float = 0.0
    _known: dict[str, float] = field(default_factory=dict, repr=False)

    def word_score(self, word: str) -> float:
        """Log-odds of a word: its own, else of its longest listed beginning; other words count against a passage."""
        found = self._known.get(word)
        if found is None:
            keys = [word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n)]
            found = next((self.terms[k] for k in keys if k in self.terms), math.log1p(-DENSITY))
            if len(self._known) >= 300_000:
                self._known.clear()
            self._known[word] = found
        return found

    def passages(self, text: str | None) -> list[tuple[int, int, float, float]]:
        """(first word, end, score, chance) of every significant toxic passage of a whole text, in order."""
        words = LETTERS((text or "").lower())
        found = []
        for first, end, score in maximal_segments(list(map(self.word_score, words))):
            chance = -math.expm1(-len(words) * math.exp(-self.decay * score))
            if chance <= SIGNIFICANT:
                found.append((first, end, score, chance))
        return found

    @staticmethod
    def evidence(passages: list[tuple[int, int, float, float]]) -> float:
        return math.log1p(sum(-math.log10(max(chance, 1e-300)) for *_, chance in passages))

    def probability(self, passages: list[tuple[int, int, float, float]]) -> float:
        return 1 / (1 + math.exp(-(self.offset + self.slope * self.evidence(passages))))


def maximal_segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All disjoint runs (first, end, sum) that no extension and no part of them outscores, in linear time."""
    # Each candidate: first, end, sum of all scores before it, sum up to its end, and the place of the
    # nearest earlier candidate that starts from a lower sum. Those between can't matter to later runs either.
    runs: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for i, score in enumerate(scores):
        first, before, total = i, total, total + score
        if score <= 0:
            continue
        lower = len(runs) - 1
        while lower >= 0 and runs[lower][2] >= before:
            lower = runs[lower][4]
        while lower >= 0 and runs[lower][3] < total:
            joined = runs[lower]
            del runs[lower:]
            first, before, lower = joined[0], joined[2], joined[4]
        runs.append((first, i + 1, before, total, lower))
    return [(first, end, upto - before) for first, end, before, upto, _ in runs]


def _word_counts(sample: DataFrame) -> DataFrame:
    """(word, toxic, clean): documents of each label that hold the word."""

    def count(batches):
        for batch in batches:
            toxic, clean = Counter(), Counter()
            for text, label in zip(batch["text"], batch["label"]):
                (toxic if label else clean).update(set(LETTERS((text or "").lower())))
            words = list(toxic | clean)
            yield pd.DataFrame({"word": words, "toxic": [toxic[w] for w in words], "clean": [clean[w] for w in words]})

    partial = sample.select("text", "label").mapInPandas(count, "word string, toxic long, clean long")
    return partial.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _terms(counts: DataFrame, base: float) -> dict[str, float]:
    """Log-odds of the words and beginnings that point to toxic texts.

    A beginning counts distinct words, each by its toxic part, so that one frequent word doesn't
    speak for all others that begin like it. The labelled sample is bounded, and so is the number of
    terms with enough evidence.
    """
    part = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    keys = F.array(*[F.when(F.length("word") >= n, F.substring("word", 1, n)) for n in BEGINNINGS])
    types = counts.select(part.alias("part"), F.explode(keys).alias("term")).where("term IS NOT NULL")
    types = types.groupBy("term").agg(F.sum("part").alias("a"), F.sum(1 - F.col("part")).alias("b"))
    words = counts.select(F.concat("word", F.lit("$")).alias("term"), F.col("toxic").cast("double").alias("a"), F.col("clean").cast("double").alias("b"))
    posterior = (F.col("a") + PRIOR * base) / (F.col("a") + F.col("b") + PRIOR)
    scored = words.unionByName(types).where(f"a >= {LEAST_COUNT}").select(
        "term", (F.log(posterior / (1 - posterior)) - _logit(base)).alias("score")
    )
    return {row.term: row.score for row in scored.where(f"score >= {LEAST_LOG_ODDS}").collect()}


def _decay(words: int, hits: dict[float, int]) -> float:
    """The positive root of E[exp(decay * word score)] = 1 over the words of clean texts.

    ``hits`` counts the listed terms among ``words`` words by their score. Chance scores fall off
    exponentially at this rate.
    """
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        rest = (words - sum(hits.values())) * math.exp(middle * math.log1p(-DENSITY))
        grows = rest + sum(n * math.exp(middle * score) for score, n in hits.items()) > words
        low, high = (low, middle) if grows else (middle, high)
    return low


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Offset and slope of a logistic curve of ``y`` over ``x``, with a weak prior that keeps both finite."""
    rows = np.column_stack([np.ones_like(x), x])
    weights = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-rows @ weights))
        gradient = rows.T @ (y - p) - 0.1 * weights
        weights += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 0.1 * np.eye(2), gradient)
    return float(weights[0]), float(weights[1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> ToxicityModel:
    """A model from at most ``rows`` labelled documents. Without toxic or without clean ones it finds no passages."""
    sample = labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows).select("text", "label")
    toxic, clean = sample.agg(F.count_if(F.col("label") == 1), F.count_if(F.col("label") == 0)).first()
    base = (toxic + 1) / (toxic + clean + 2)
    if not toxic or not clean:
        return ToxicityModel({}, offset=_logit(base))
    model = ToxicityModel(_terms(_word_counts(sample), base))

    def listed(batches):
        for batch in batches:
            scores = Counter(round(model.word_score(w), 1) for t in batch["text"] for w in LETTERS((t or "").lower()))
            yield pd.DataFrame({"score": list(scores), "n": list(scores.values())})

    seen = sample.where("label = 0").mapInPandas(listed, "score double, n long").groupBy("score").agg(F.sum("n").alias("n")).toPandas()
    # One more hit at the strongest score, so that terms never seen in clean texts have a chance too.
    hits = {max(model.terms.values(), default=1.0): 1} | {s: int(n) for s, n in zip(seen["score"], seen["n"]) if s > 0}
    model.decay = _decay(int(seen["n"].sum()) + 1, hits)

    def evidence(batches):
        for batch in batches:
            yield pd.DataFrame({"x": [model.evidence(model.passages(t)) for t in batch["text"]], "y": batch["label"].astype(float)})

    seen = sample.mapInPandas(evidence, "x double, y double").toPandas()
    model.offset, model.slope = _calibrate(seen["x"].to_numpy(), seen["y"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score, passages) per document; passages are (first, end, score, chance) in words of the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = list(map(shared.value.passages, batch["text"]))
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"],
                    "score": list(map(shared.value.probability, found)),
                    "passages": [[dict(zip(("first", "end", "score", "chance"), p)) for p in passages] for passages in found],
                }
            )

    columns = "score double, passages array<struct<first: long, end: long, score: double, chance: double>>"
    return map_documents(docs.select("doc_id", "text"), score, columns)


def toxicity_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``, learned from two of three folds of ``labels``; the third is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = fit_toxicity(docs, labels.where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "passages"
    )
