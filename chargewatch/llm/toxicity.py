"""Toxicity grades by ordinal regression on the words of a text.

A cumulative-link model: one weight per word, shared by all grades, and an
increasing threshold between each grade and the next.  The chance that a text is
worse than grade k is the logistic function of its weights' sum minus threshold k.
The result is the expected grade.  With two grades there is one threshold.

Words are hashed.  The less a word tells grades apart on the labelled sample, the more
its weight is shrunk, so rare words of a few labelled texts have little say.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chargewatch.llm.decontaminate import word_hashes
from chargewatch.llm.labels import labelled_sample
from chargewatch.llm.words import TextSlice, slices

FEATURE_BITS = 20
STEPS = 300
# Penalty of a word whose texts differ from the rest by one standard error in their mean grade;
# it falls with the fourth power of that difference.
RIDGE = 100.0


@dataclass
class Grades:
    """``levels`` are the grades in order, ``weights`` a value per hashed word."""

    levels: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def worse_than(self, sums: np.ndarray) -> np.ndarray:
        """Chance of a grade above each level but the last, per text."""
        return 1 / (1 + np.exp(self.thresholds - sums[:, None]))


def _features(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hashed word) pairs in order."""
    hashes, bounds = word_hashes(part)
    owner = np.repeat(np.arange(len(part)), np.diff(bounds))
    pairs = np.sort((owner << FEATURE_BITS) | (hashes & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64))
    pairs = pairs[np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)]]
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def fit_grades(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Grades | None:
    """Fit on the labelled sample, equal texts counted once; None with fewer than two grades."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                owner, found = _features(part)
                words = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()), pa.array(found, pa.int32()))
                yield pa.record_batch({"label": batch.column("label").slice(part.first, len(part)), "words": words})

    sample = labelled_sample(docs, labels, label).dropDuplicates(["text"]).select("label", "text")
    rows = sample.mapInArrow(read, "label double, words array<int>").toPandas()
    levels, grade = np.unique(rows["label"].to_numpy(float), return_inverse=True)
    if len(levels) < 2:
        return None
    sizes = rows["words"].map(len).to_numpy()
    owner, word = np.repeat(np.arange(len(rows)), sizes), np.concatenate(rows["words"].tolist()).astype(np.int64)
    n = np.bincount(word, minlength=1 << FEATURE_BITS)
    apart = np.bincount(word, grade[owner] - grade.mean(), len(n)) / (grade.std() * np.sqrt(np.maximum(n, 1)))
    ridge = RIDGE / np.maximum(np.abs(apart), 1.0) ** 4
    # Below one standard error nothing is left of a weight, so these words need no place in memory.
    telling = np.abs(apart) >= 1
    owner, word = owner[telling[word]], word[telling[word]]

    share = np.clip(np.cumsum(np.bincount(grade))[:-1] / len(grade), 1e-6, 1 - 1e-6)
    model = Grades(levels, np.log(share / (1 - share)), np.zeros(len(n)))
    speed_w, speed_t = np.full(len(n), 1e-3), np.full(len(share), 1e-3)
    logistic = lambda x: 1 / (1 + np.exp(-np.clip(x, -40, 40)))
    for _ in range(STEPS):
        sums = np.bincount(owner, model.weights[word], len(rows))
        edges = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        below, upto = logistic(edges[grade] - sums), logistic(edges[grade + 1] - sums)
        below[grade == 0], upto[grade == len(levels) - 1] = 0, 1
        likely = np.maximum(upto - below, 1e-9)
        slope = np.bincount(word, (below + upto - 1)[owner], len(n)) - ridge * model.weights
        rise = np.bincount(grade, upto * (1 - upto) / likely, len(levels))[:-1]
        rise -= np.bincount(grade, below * (1 - below) / likely, len(levels))[1:]
        speed_w += slope**2
        speed_t += rise**2
        model.weights += 0.5 * slope / np.sqrt(speed_w)
        model.thresholds = np.maximum.accumulate(model.thresholds + 0.5 * rise / np.sqrt(speed_t))
    return model


def grade_documents(docs: DataFrame, model: Grades | None) -> DataFrame:
    """``doc_id``, ``severity`` (the expected grade) and ``toxic`` (worse than the
    lowest grade more likely than not) for every row.

    Null and empty texts get what a text without any known word gets.  Without a
    model nothing is toxic and the severity is null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch.column("text")):
                severity, toxic = np.full(len(part), np.nan), np.zeros(len(part), bool)
                if model is not None:
                    owner, word = _features(part)
                    worse = model.worse_than(np.bincount(owner, model.weights[word], len(part)))
                    severity, toxic = model.levels[0] + worse @ np.diff(model.levels), worse[:, 0] >= 0.5
                ids = batch.column("doc_id").slice(part.first, len(part))
                yield pa.record_batch({"doc_id": ids, "severity": pa.array(severity, from_pandas=True), "toxic": pa.array(toxic)})

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, severity double, toxic boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return grade_documents(docs, fit_grades(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
