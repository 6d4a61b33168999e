"""Toxicity scores: logistic regression over hashed word n-grams, trained by FTRL-proximal.

A text is described by the set of its words, word pairs and pairs with one word
between them, hashed into a fixed number of coordinates. Per-coordinate learning
rates let rare coordinates learn quickly, and the L1 term keeps most weights at
exactly zero, so the trained model is a short list that every task receives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tenantlens.llm.wordhash import mix, text_slices, word_hashes

HASH_BITS = 20
#: Words are runs of letters and digits; bytes of non-ASCII letters belong to them.
_BREAKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_PAIR = (np.uint64(0xA24BAED4963EE407), np.uint64(0x9FB21C651E98DF25))
_SKIP = (np.uint64(0xD6E8FEB86659FD93), np.uint64(0xC2B2AE3D27D4EB4F))


@dataclass(frozen=True)
class FtrlSettings:
    """Training settings; ``rows_per_label`` bounds the labelled texts that are used."""

    rows_per_label: int = 5000
    epochs: int = 4
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 10.0
    l2: float = 0.1


def text_coordinates(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct coordinates of each text, in order of the texts."""
    shift = np.uint64(64 - HASH_BITS)
    for _, data, offsets in text_slices(texts):
        words, counts = word_hashes(data, offsets, _BREAKS)
        rows = np.repeat(np.arange(len(counts)), counts)
        found, owners = [words >> shift], [rows]
        for gap, factors in ((1, _PAIR), (2, _SKIP)):
            together = rows[gap:] == rows[:-gap]
            found.append((mix(words[:-gap] * factors[0] + words[gap:] * factors[1]) >> shift)[together])
            owners.append(rows[gap:][together])
        # Text and coordinate in one number, so that one sort puts all texts in order.
        keys = np.concatenate(owners).astype(np.int64) << HASH_BITS | np.concatenate(found).astype(np.int64)
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
        borders = np.searchsorted(keys, np.arange(len(counts) + 1) << HASH_BITS)
        coordinates = (keys & ((1 << HASH_BITS) - 1)).astype(np.int32)
        for begin, end in zip(borders[:-1].tolist(), borders[1:].tolist()):
            yield coordinates[begin:end]


def train_ftrl(examples: list[np.ndarray], labels: np.ndarray, settings: FtrlSettings = FtrlSettings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Nonzero coordinates, their weights, and the intercept.

    Without examples of both labels the model is an intercept alone.
    """
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias, bias_n = 0.0, 0.0
    labels = np.asarray(labels, float)
    if len(set(labels.tolist())) < 2:
        return np.zeros(0, np.int32), np.zeros(0), 4.0 if len(labels) and labels[0] else -4.0

    def weights(at: np.ndarray) -> np.ndarray:
        rate = (settings.beta + np.sqrt(n[at])) / settings.alpha + settings.l2
        return -np.sign(z[at]) * np.maximum(np.abs(z[at]) - settings.l1, 0) / rate

    order = np.random.default_rng(7)
    for _ in range(settings.epochs):
        for k in order.permutation(len(examples)):
            at = examples[k]
            w = weights(at)
            gradient = 1 / (1 + np.exp(-np.clip(w.sum() + bias, -35, 35))) - labels[k]
            before = n[at]
            z[at] += gradient - (np.sqrt(before + gradient**2) - np.sqrt(before)) / settings.alpha * w
            n[at] = before + gradient**2
            bias_n += gradient**2
            bias -= settings.alpha * gradient / (settings.beta + np.sqrt(bias_n))
    found = np.flatnonzero(np.abs(z) > settings.l1).astype(np.int32)
    return found, weights(found), bias


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """(text, label) of at most ``per_label`` documents of each label, the same ones every time.

    The chosen labels are few by that bound, so they are sent to the documents and no text is moved to find them.
    """
    rows = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label")).where("labelled_id is not null")
    chosen = [rows.where(F.col("label") == k).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_label) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), F.col("doc_id") == F.col("labelled_id")).select("text", "label")


def fit(docs: DataFrame, labels: DataFrame, settings: FtrlSettings = FtrlSettings()) -> tuple[np.ndarray, np.ndarray, float]:
    """Train on labelled documents: ``labels`` has doc_id and toxic (0 or 1; other values are ignored)."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c.tobytes() for c in text_coordinates(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column("label")], ["coordinates", "label"])

    rows = labelled_sample(docs, labels, "toxic", settings.rows_per_label).mapInArrow(describe, "coordinates binary, label int").toArrow()
    examples = [np.frombuffer(c, np.int32) for c in rows.column("coordinates").to_pylist()]
    order = sorted(range(len(examples)), key=lambda k: examples[k].tobytes())  # whatever order the rows came in
    return train_ftrl([examples[k] for k in order], rows.column("label").to_numpy()[order], settings)


def toxicity_scores(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float]) -> DataFrame:
    """(doc_id, score) of every document, read whole; null and empty texts get the model's base score."""
    at, values, bias = model

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS)
        weights[at] = values
        for batch in batches:
            sums = np.array([weights[c].sum() for c in text_coordinates(batch.column("text"))], float) + bias
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(sums, -35, 35))))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below the threshold, with all their columns."""
    at, values, bias = model
    limit = float(np.log(threshold / (1 - threshold))) - bias

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(1 << HASH_BITS)
        weights[at] = values
        for batch in batches:
            yield batch.filter(pa.array([bool(weights[c].sum() < limit) for c in text_coordinates(batch.column("text"))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: F.Column, folds: int, fold: int) -> F.Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(doc_id.cast("string")) % folds == fold


def run_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, predicted."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = fit(docs, labels.where(~held_out(F.col("doc_id"), 5, 0)))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
