"""Quality scores by Bradley-Terry ranking of documents.

Pairs of labelled texts say which one is better. Logistic loss on the difference
of their features gives each text a strength, such that the better text of a pair
wins with the probability sigmoid(strength difference). A quantile of the
strengths, the share of poor texts among the labelled ones, becomes the border
between keeping and rejecting; scores are strengths mapped to 0..1 with that
border at 0.7.

Features describe form, not subject: shares of character classes, word lengths,
repetition of words and of five-word runs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.toxicity import held_out
from tenantlens.llm.wordhash import shingle_hashes, text_slices, word_hashes

KEEP_SCORE = 0.7


@dataclass(frozen=True)
class RankingSettings:
    """Training settings: Newton steps, and the penalty on squared weights."""

    steps: int = 20
    l2: float = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Strength = weights . ((features - centre) / spread); ``border`` is the strength of score 0.7."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    border: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        strength = _standard(features, self.centre, self.spread) @ self.weights
        return 1 / (1 + np.exp(-np.clip(strength - self.border + np.log(KEEP_SCORE / (1 - KEEP_SCORE)), -35, 35)))


def _classes() -> np.ndarray:
    """A row of flags for each character class, over the byte values."""
    byte = [chr(b) if b < 128 else "" for b in range(256)]
    return np.array([[c.isupper() for c in byte], [c.isdigit() for c in byte], [c == "\n" for c in byte],
                     [c in ".,;:" and c != "" for c in byte], [c in "|/\\_=<>{}[]~^" and c != "" for c in byte],
                     [c in "!?" and c != "" for c in byte], [c in "#$%&*@+" and c != "" for c in byte], [c.isspace() for c in byte],
                     [b >= 192 for b in range(256)]])


_CLASSES = _classes()


def text_features(texts: pa.Array) -> np.ndarray:
    """One row of features for each text. Texts without words have zeros throughout."""
    rows = []
    for _, data, offsets in text_slices(texts):
        words, counts = word_hashes(data, offsets)
        shingles, runs = shingle_hashes(words, counts)
        size = np.maximum(np.diff(offsets), 1)
        share = [np.diff(np.concatenate([[0], np.cumsum(flags[data])])[offsets]) / size for flags in _CLASSES]
        word_ends, run_ends = np.cumsum(counts), np.cumsum(runs)
        repeats = np.zeros((len(counts), 4))
        for k, (n, end, m, run_end) in enumerate(zip(counts, word_ends, runs, run_ends)):
            if n:
                own = words[end - n: end]
                distinct, often = np.unique(own, return_counts=True)
                repeats[k] = (np.mean(own[1:] == own[:-1]) if n > 1 else 0, len(distinct) / n, often.max() / n,
                              1 - len(np.unique(shingles[run_end - m: run_end])) / m)
        length = np.log1p(counts)
        rows.append(np.column_stack([*share, repeats, length, np.diff(offsets) / np.maximum(counts, 1), repeats[:, 1] * length]))
    found = np.concatenate(rows) if rows else np.zeros((0, len(_CLASSES) + 7))
    found[found[:, len(_CLASSES) + 4] == 0] = 0
    return found


def _standard(features: np.ndarray, centre: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Standardised features and their bent forms, so that a class share may be too low as well as too high."""
    z = np.clip((features - centre) / spread, -6, 6)
    return np.column_stack([z, np.abs(z), np.maximum(z - 1, 0), np.maximum(-z - 1, 0)])


#: Strengths at which the odds against all opponents are worked out; between them they are interpolated.
_GRID = np.linspace(-35, 35, 1401)

#: Adds up ``measure(features, labels)`` over all labelled texts.
Total = Callable[[Callable[[np.ndarray, np.ndarray], np.ndarray]], np.ndarray]


def _strength_at(total: Total, strength: Callable[[np.ndarray], np.ndarray], rank: int) -> float:
    """The strength that ``rank`` texts fall below, found by counting below ever closer borders."""
    low, high = -1e4, 1e4
    for _ in range(4):
        edges = np.linspace(low, high, 1001)
        below = total(lambda features, labels: np.searchsorted(np.sort(strength(features)), edges).astype(float))
        at = min(int(np.searchsorted(below, rank, "right")), len(edges) - 1)
        low, high = edges[max(at - 1, 0)], edges[at]
    return float(low)


def _rank(total: Total, settings: RankingSettings) -> QualityModel:
    """Fit strengths to all pairs of a better and a poorer text.

    A text's part in the loss depends on its own strength and on how many opponents have
    which strength. So each step counts strengths first and then adds up slopes, and all
    pairs count without being made.
    """
    moments = total(lambda features, labels: np.concatenate([[np.sum(labels == 0), np.sum(labels == 1)], features.sum(0), (features**2).sum(0)]))
    counts, (sums, squares) = moments[:2], np.split(moments[2:], 2)
    texts = max(counts.sum(), 1)
    centre = sums / texts
    spread = np.sqrt(np.maximum(squares / texts - centre**2, 0)) + 1e-6
    weights = np.zeros(_standard(centre[None], centre, spread).shape[1])
    if not counts.all():
        return QualityModel(centre, spread, weights, 0.0)
    by_label = total(lambda features, labels: np.stack([_standard(features[labels == k], centre, spread).sum(0) for k in (0, 1)]))
    middle = (by_label / counts[:, None]).mean(0)
    loses = 1 / (1 + np.exp(_GRID[:, None] - _GRID))
    for _ in range(settings.steps):
        def strengths(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            place = np.rint((np.clip((_standard(features, centre, spread) - middle) @ weights, -35, 35) + 35) * 20).astype(int)
            return np.stack([np.bincount(place[labels == k], minlength=len(_GRID)) for k in (0, 1)]).astype(float)

        poorer, better = total(strengths) / counts[:, None]
        pull = np.stack([loses.T @ better, -(loses @ poorer)])
        curve = np.stack([(loses * (1 - loses)) @ rivals for rivals in (better, poorer)])

        def slopes(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
            found = np.zeros((len(weights) + 1, len(weights)))
            for k in (0, 1):
                x = _standard(features[labels == k], centre, spread) - middle
                strength = x @ weights
                found[0] += np.interp(strength, _GRID, pull[k]) @ x / counts[k]
                found[1:] += (x.T * np.interp(strength, _GRID, curve[k])) @ x / counts[k]
            return found

        gradient, *bend = total(slopes)
        # Twice the bend of the single texts is at least that of their pairs, so a step never goes too far.
        weights = weights - np.linalg.solve(2 * np.array(bend) + settings.l2 * np.eye(len(weights)), gradient + settings.l2 * weights)
    # The border cuts off as large a share of the texts as is labelled poorer.
    highest_cut, lowest_kept = (_strength_at(total, lambda features: _standard(features, centre, spread) @ weights, int(counts[0]) - k) for k in (1, 0))
    return QualityModel(centre, spread, weights, highest_cut + (counts[1] / texts) * (lowest_kept - highest_cut))


def train_ranking(features: np.ndarray, labels: np.ndarray, settings: RankingSettings = RankingSettings()) -> QualityModel:
    """Fit strengths to texts at hand, labelled 1 (better) or 0 (poorer).

    Without texts of both labels every text has the same strength, just above the border.
    """
    return _rank(lambda measure: measure(features, labels), settings)


def fit(docs: DataFrame, labels: DataFrame, settings: RankingSettings = RankingSettings()) -> QualityModel:
    """Train on all labelled documents: ``labels`` has doc_id and quality (1 better, 0 poorer; other values are ignored).

    Features are joined with the labels, so no text is moved, and stay on the executors; only sums leave them.
    """
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [row.tobytes() for row in text_features(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "features"])

    described = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, "doc_id long, features binary")
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label")).where("label in (0, 1)")
    rows = described.join(known, "doc_id").select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    width = text_features(pa.array([""])).shape[1]

    def total(measure: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts = (measure(np.frombuffer(b"".join(batch.column("features").to_pylist())).reshape(-1, width), batch.column("label").to_numpy()) for batch in batches)
            found = reduce(np.add, parts, 0.0)
            if np.ndim(found):
                yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], ["sums"])

        none = measure(np.zeros((0, width)), np.zeros(0, int))
        return sum((np.frombuffer(row.sums).reshape(none.shape) for row in rows.mapInArrow(add_up, "sums binary").collect()), none)

    try:
        return _rank(total, settings)
    finally:
        rows.unpersist()


def quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every document, read whole. Null and empty texts score as texts without features."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.scores(text_features(batch.column("text"))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"), 4, 2)))
    return quality_scores(docs, model).select("doc_id", held_out(F.col("doc_id"), 4, 2).alias("held_out"), "score",
                                              (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))
