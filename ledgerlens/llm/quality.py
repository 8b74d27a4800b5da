"""Quality classifier: an ordinal regression on graded documents.

A document's grade is 0 (toxic), 1 (poor text) or 2 (good text). One weight vector
over hashed text features is shared by all grades, and ordered thresholds split its
score: P(grade <= k) = sigmoid(threshold_k - weights . features)."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from ledgerlens.llm.text import text_bytes
from ledgerlens.sources.tables import table_path

GRADES = 3
#: Labelled documents used for fitting, those with the smallest hashed ids.
FIT_ROWS = 10_000
FEATURES = 1 << 18
#: Features seen in fewer of the labelled documents get no weight.
MIN_DOCUMENTS = 5
#: Weight of the penalty, over the root of the number of labelled documents.
PENALTY = 0.02
STEPS = 200
_KNOWN_WORDS = 200_000
_PARTS = re.compile(r"[^\W_]+|[\W_]+")
_SCORES = "doc_id long, expected_grade double, p_not_toxic double, p_good double, kept boolean"


class WordFeatures(dict):
    """The hashed features of a word: its letter and digit runs and its symbol runs,
    only those in `wanted` if given. Remembers a bounded number of words."""

    def __init__(self, wanted: dict[int, float] | None = None):
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple({xxh3_64_intdigest(part) % FEATURES for part in _PARTS.findall(word.decode("utf-8"))})
        if self.wanted is not None:
            found = tuple(feature for feature in found if feature in self.wanted)
        if len(self) >= _KNOWN_WORDS:
            self.clear()
        self[word] = found
        return found


def text_features(text: bytes, known: WordFeatures) -> set[int]:
    """Hashed features that occur in a text: parts of its words, and how far its words
    repeat for its length."""
    words = text.lower().split()
    distinct = set(words)
    found = {feature for word in distinct for feature in known[word]}
    if words:
        repeats = b"distinct %d of %d" % (10 * len(distinct) // len(words), len(words).bit_length())
        found.add(xxh3_64_intdigest(repeats) % FEATURES)
    return found


@dataclass
class OrdinalModel:
    weights: dict[int, float]
    thresholds: np.ndarray

    def at_least(self, features: set[int]) -> np.ndarray:
        """P(grade >= k) for k from 1."""
        score = sum(self.weights.get(feature, 0.0) for feature in features)
        return 1 / (1 + np.exp(self.thresholds - score))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_ordinal(rows: list[np.ndarray], grades: np.ndarray, penalty: float = PENALTY,
                steps: int = STEPS) -> OrdinalModel:
    """Fit weights and thresholds by proximal gradient steps on the mean log loss with
    an absolute-value penalty, which leaves only telling features."""
    flat = np.concatenate(rows) if rows else np.array([], np.int64)
    used, column, seen = np.unique(flat, return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(rows)), [len(x) for x in rows])
    often = seen[column] >= MIN_DOCUMENTS
    row, column = row[often], column[often]
    n = len(rows)
    weights, squares = np.zeros(len(used)), np.full(len(used), 1e-8)
    share = (np.bincount(grades, minlength=GRADES) + 1).cumsum()[:-1] / (n + GRADES)
    thresholds, theta_squares = np.log(share / (1 - share)), np.full(GRADES - 1, 1e-8)
    rate, penalty = 0.3, penalty / max(n, 1) ** 0.5
    for _ in range(steps):
        score = np.bincount(row, weights[column], minlength=n)
        below = _sigmoid(np.append(thresholds, np.inf)[grades] - score)
        under = np.where(grades > 0, _sigmoid(np.append(thresholds, 0)[grades - 1] - score), 0)
        below = np.where(grades == GRADES - 1, 1, below)
        mass = np.maximum(below - under, 1e-12)
        upper, lower = below * (1 - below) / mass, under * (1 - under) / mass
        slope = np.bincount(column, ((upper - lower) / n)[row], minlength=len(used))
        theta_slope = np.array([lower[grades == k + 1].sum() - upper[grades == k].sum()
                                for k in range(GRADES - 1)]) / n
        squares += slope ** 2
        theta_squares += theta_slope ** 2
        step = rate / np.sqrt(squares)
        weights = weights - step * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        thresholds = np.sort(thresholds - rate / np.sqrt(theta_squares) * theta_slope)
    kept = np.flatnonzero(weights)
    return OrdinalModel(dict(zip(used[kept].tolist(), weights[kept].tolist())), thresholds)


def fit_quality(documents: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> OrdinalModel | None:
    """Fit on at most `fit_rows` labelled documents; None without any.

    `labels` has doc_id, quality (0 or 1) and toxic (0 or 1); rows with a null are left
    out. Only the sample's hashed features reach the driver."""
    grades = (labels.where("doc_id is not null and quality is not null and toxic is not null")
              .select(F.col("doc_id").alias("labelled"),
                      F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).otherwise(2).alias("grade"))
              .orderBy(F.xxhash64("labelled"), "labelled", "grade").limit(fit_rows))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures()
        for batch in batches:
            found = [np.array(sorted(text_features(text, known)), np.int32).tobytes()
                     for text in text_bytes(batch.column(2))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                  names=["doc_id", "grade", "features"])

    rows = (documents.select("doc_id", "text").join(F.broadcast(grades), F.col("doc_id") == F.col("labelled"))
            .select(F.col("doc_id").cast("long"), "grade", "text")
            .mapInArrow(features, "doc_id long, grade int, features binary").toArrow().sort_by("doc_id"))
    if not rows.num_rows:
        return None
    return fit_ordinal([np.frombuffer(x, np.int32) for x in rows["features"].to_pylist()],
                       rows["grade"].to_numpy())


def grade_documents(documents: DataFrame, model: OrdinalModel | None) -> DataFrame:
    """Per row of `documents` (doc_id, text): expected_grade, p_not_toxic (grade 1 or 2),
    p_good (grade 2) and kept, which asks that good be the likelier side.

    An empty or null text has no features and gets the grades' base rates. Without a
    model the grades are null and every document is kept."""
    if model is None:
        unknown = F.lit(None).cast("double")
        return documents.select(F.col("doc_id").cast("long"), unknown.alias("expected_grade"),
                                unknown.alias("p_not_toxic"), unknown.alias("p_good"), F.lit(True).alias("kept"))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordFeatures(model.weights)
        for batch in batches:
            tails = np.array([model.at_least(text_features(text, known)) for text in text_bytes(batch.column(1))])
            tails = tails.reshape(-1, GRADES - 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, (tails.sum(axis=1), tails[:, 0], tails[:, 1],
                                                                    tails[:, 1] >= 0.5))],
                                  names=["doc_id", "expected_grade", "p_not_toxic", "p_good", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(grade, _SCORES)


def graded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected grade and keep decision of every document of the corpus."""
    documents = spark.read.parquet(table_path(base_dir, "documents"))
    return grade_documents(documents, fit_quality(documents, spark.read.parquet(table_path(base_dir, "labels"))))
