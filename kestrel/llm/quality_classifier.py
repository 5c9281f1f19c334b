"""Document quality by co-training two classifiers on separate views.

One classifier reads the text, the other the page's metadata (source, language, length). Both
start from the same labelled rows. In each round either one labels the unlabelled documents it is
sure about, and these join the training rows of the other. At the end each view is calibrated on
labelled rows set aside, and a small logistic model combines the two into one probability.

NULL and empty texts have the features of an empty text, NULL metadata is a value of its own.
Repeated rows each get their score; extra columns pass through untouched.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.labelled import LABELLED_ROWS, fold, labelled_sample
from kestrel.llm.mapping import map_documents
from kestrel.sources.tables import read_table

ROUNDS = 5
# Unlabelled documents that the views label for each other, at most.
UNLABELLED_ROWS = 10_000
# A view hands on labels it gives at least this probability, at most so many of each kind a round.
SURE, HANDED_ON = 0.98, 500
# Features of a text.
TEXT_WIDTH = 11
# Hash buckets of source and language names.
NAMES = 64
# Documents below this probability of being good go. Low, since a good document lost costs more.
LEAST_QUALITY = 0.3


def text_features(text: str | None) -> list[float]:
    """Shape of a whole text: length, word lengths, repetition, and kinds of characters."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    n, size = max(len(words), 1), max(len(data), 1)

    def share(characters: bytes) -> float:
        return np.log((size - len(data.translate(None, characters))) / size + 1e-3)

    return [
        np.log1p(len(words)),
        np.log(len(data) / n + 1),
        len(set(words)) / n / (1 + np.log1p(n) / 10),
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1),
        np.log(len(lines) / n + 1e-3),
        share(b"#*$%&|<>"),
        share(b"0123456789"),
        share(b".,;:!?"),
        share(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        share(b"\"'()[]{}/\\_=+~^@`-"),
    ]


def metadata_features(source: str | None, lang: str | None, n_chars: float | None) -> list[float]:
    """Hashed source and language, and the recorded length."""
    found = [0.0] * (NAMES + 3)
    for kind, name in (("source", source), ("lang", lang)):
        found[xxhash.xxh3_64_intdigest(f"{kind}={name}") % NAMES] += 1.0
    known = n_chars is not None and n_chars == n_chars
    length = np.log1p(max(float(n_chars), 0)) if known else 0.0
    found[-3:] = [float(known), length, length * length / 10]
    return found


class Logistic:
    """Logistic regression with a ridge penalty on standardised features."""

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = 1.0):
        self.mean, self.scale = x.mean(0), x.std(0) + 1e-6
        rows = self._rows(x)
        self.weights = np.zeros(rows.shape[1])
        penalty = np.eye(rows.shape[1]) * ridge
        for _ in range(30):
            p = 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30)))
            step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + penalty, rows.T @ (y - p) - penalty @ self.weights)
            self.weights += step
            if np.abs(step).max() < 1e-6:
                break

    def _rows(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), np.clip((x - self.mean) / self.scale, -8, 8)])

    def margin(self, x: np.ndarray) -> np.ndarray:
        return np.clip(self._rows(x) @ self.weights, -30, 30)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.margin(x)))


@dataclass
class QualityModel:
    """The two views and what combines their calibrated margins; without training data every score is 1."""

    views: tuple[Logistic, Logistic] | None = None
    calibrations: tuple[Logistic, Logistic] | None = None
    combined: Logistic | None = None

    def scores(self, text: np.ndarray, metadata: np.ndarray) -> np.ndarray:
        """Columns: combined, text view, metadata view."""
        if self.views is None:
            return np.ones((len(text), 3))
        margins = [c.margin(v.margin(x)[:, None]) for v, c, x in zip(self.views, self.calibrations, (text, metadata))]
        both = self.combined.probability(np.column_stack(margins))
        return np.column_stack([both, *(1 / (1 + np.exp(-m)) for m in margins)])


def co_train(labelled: tuple[np.ndarray, np.ndarray], y: np.ndarray, unlabelled: tuple[np.ndarray, np.ndarray]) -> QualityModel:
    """Trains on the feature tables of both views; every fourth labelled row is set aside for calibration."""
    aside = np.arange(len(y)) % 4 == 3
    if len(set(y[~aside])) < 2 or len(set(y[aside])) < 2:
        return QualityModel()
    rows = [[x[~aside]] for x in labelled]
    targets = [[y[~aside]], [y[~aside]]]
    free = [np.ones(len(unlabelled[0]), bool) for _ in range(2)]
    for _ in range(ROUNDS):
        views = [Logistic(np.concatenate(x), np.concatenate(t)) for x, t in zip(rows, targets)]
        for teacher, pupil in ((0, 1), (1, 0)):
            p = views[teacher].probability(unlabelled[teacher])
            for label, sureness in ((1.0, p), (0.0, 1 - p)):
                sure = np.flatnonzero(free[pupil] & (sureness >= SURE))
                taught = sure[np.argsort(-sureness[sure], kind="stable")][:HANDED_ON]
                free[pupil][taught] = False
                rows[pupil].append(unlabelled[pupil][taught])
                targets[pupil].append(np.full(len(taught), label))
    views = tuple(Logistic(np.concatenate(x), np.concatenate(t)) for x, t in zip(rows, targets))
    margins = [v.margin(x[aside])[:, None] for v, x in zip(views, labelled)]
    calibrations = tuple(Logistic(m, y[aside]) for m in margins)
    both = np.column_stack([c.margin(m) for c, m in zip(calibrations, margins)])
    return QualityModel(views, calibrations, Logistic(both, y[aside]))


def _table(rows: list, width: int) -> np.ndarray:
    return np.array(rows, float).reshape(len(rows), width)


def _features(batch: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    rows = zip(batch["source"], batch["lang"], batch["n_chars"])
    return _table([text_features(t) for t in batch["text"]], TEXT_WIDTH), _table([metadata_features(*row) for row in rows], NAMES + 3)


def _collected(sample: DataFrame) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """Both feature tables and the labels of a bounded sample."""

    def features(batches):
        for batch in batches:
            text, metadata = _features(batch)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"], "t": list(text), "m": list(metadata)})

    columns = ["doc_id", "text", "source", "lang", "n_chars", "label"]
    found = sample.select(columns).mapInPandas(features, "doc_id long, label double, t array<double>, m array<double>").toPandas()
    found = found.sort_values("doc_id", key=lambda ids: [xxhash.xxh3_64_intdigest(str(i)) for i in ids], kind="stable")
    tables = (_table(found["t"].tolist(), TEXT_WIDTH), _table(found["m"].tolist(), NAMES + 3))
    return tables, found["label"].to_numpy(float)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS, unlabelled_rows: int = UNLABELLED_ROWS) -> QualityModel:
    """A model from at most ``rows`` labelled and ``unlabelled_rows`` documents without a label."""
    docs = docs.select("doc_id", "text", "source", "lang", "n_chars")
    labelled, y = _collected(labelled_sample(docs, labels, "quality", rows).withColumn("label", F.col("label").cast("double")))
    known = labels.where("quality IS NOT NULL").select("doc_id")
    ids = docs.select("doc_id").where("doc_id IS NOT NULL").join(known, "doc_id", "left_anti").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(unlabelled_rows)
    others = docs.join(F.broadcast(ids.distinct()), "doc_id").withColumn("label", F.lit(None).cast("double"))
    if not len(y):
        return QualityModel()
    return co_train(labelled, y, _collected(others)[0])


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score, text_score, metadata_score, kept) per document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = pd.DataFrame(shared.value.scores(*_features(batch)), columns=["score", "text_score", "metadata_score"])
            found.insert(0, "doc_id", batch["doc_id"].to_numpy())
            found["kept"] = found["score"] >= LEAST_QUALITY
            yield found

    columns = "score double, text_score double, metadata_score double, kept boolean"
    return map_documents(docs.select("doc_id", "text", "source", "lang", "n_chars"), score, columns)


def keep_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """The documents that score well enough, with their own columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches):
        for batch in batches:
            features = _features(batch.select(["text", "source", "lang", "n_chars"]).to_pandas())
            yield batch.filter(pa.array(shared.value.scores(*features)[:, 0] >= LEAST_QUALITY))

    return docs.mapInArrow(keep, docs.schema)


def quality_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of ``documents``, learned from four of five folds of ``labels``; the fifth is held out."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = fold(F.col("doc_id"), 5) == 1
    return score_quality(docs, fit_quality(docs, labels.where(~held_out))).withColumn("held_out", held_out)
