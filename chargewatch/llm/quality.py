"""Document quality rules: fixed limits and boosted trees over text statistics.

One pass over the texts computes each document's statistics in numpy and
scores them with the trees (:mod:`chargewatch.llm.boosting`), which were fitted
on a bounded sample of labelled documents.  More symbols, repeated lines or
repeated passages can only lower a document's score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from chargewatch.llm.boosting import Forest, fit
from chargewatch.llm.labels import labelled_sample
from chargewatch.llm.words import NON_SPACE, RangeHash, TextSlice, grams, runs, slices, table

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WORDS = 8
# Documents that score lower are rejected.
MIN_SCORE = 0.5

_SYMBOLS = table(b"#*$%&|<>")
_UPPER = table(bytes(range(65, 91)))
_DIGITS = table(bytes(range(48, 58)))
_STOPS = table(b".,;:!?")
_LINE = table(but=b"\n")
_POINTS = table(bytes(range(0x80)) + bytes(range(0xC0, 0x100))) & NON_SPACE

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What the trees see, and how the score may move with it.
FEATURES = {
    "log_words": 0, "word_length": 0, "symbols_per_word": -1, "repeated_lines": -1, "repeated_words": -1,
    "upper_share": 0, "digit_share": 0, "stops_per_word": 0, "distinct_words": 0, "words_per_line": 0,
}


def _repeats(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value occurs twice or more with its owner."""
    order = np.lexsort((values, owner))
    same = (owner[order][1:] == owner[order][:-1]) & (values[order][1:] == values[order][:-1])
    out = np.zeros(len(values), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _distinct(owner: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    order = np.lexsort((values, owner))
    fresh = np.ones(len(values), bool)
    fresh[1:] = (owner[order][1:] != owner[order][:-1]) | (values[order][1:] != values[order][:-1])
    return np.bincount(owner[order][fresh], minlength=n)


def statistics(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The counts of ``COUNTS`` and the values of ``FEATURES``, a row per text."""
    n = len(part)

    def per_text(member: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(member[part.data]), part.offsets))

    words, hashed = runs(part, NON_SPACE), RangeHash(part.data)
    hashes, text_of, n_words = hashed.of(words.starts, words.ends), words.text_of(), words.counts()
    found, first = grams(hashes, words.bounds, REPEAT_WORDS)
    again = first[_repeats(text_of[first], found)]
    steps = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(steps, again, 1)
    np.add.at(steps, again + REPEAT_WORDS, -1)
    n_repeat = np.bincount(text_of[np.cumsum(steps)[:-1] > 0], minlength=n)

    lines = runs(part, _LINE)
    full = np.searchsorted(words.starts, lines.ends) > np.searchsorted(words.starts, lines.starts)
    line_of = lines.text_of()[full]
    n_lines = np.bincount(line_of, minlength=n)
    n_dup = n_lines - _distinct(line_of, hashed.of(lines.starts[full], lines.ends[full]), n)

    chars, symbols = per_text(_POINTS), per_text(_SYMBOLS)
    some, letters = np.maximum(n_words, 1), np.maximum(chars, 1)
    features = np.stack([
        np.log1p(n_words), chars / some, symbols / some, n_dup / np.maximum(n_lines, 1), n_repeat / some,
        per_text(_UPPER) / letters, per_text(_DIGITS) / letters, per_text(_STOPS) / some,
        _distinct(text_of, hashes, n) / some, n_words / np.maximum(n_lines, 1),
    ], axis=1)
    return np.stack([n_words, chars, symbols, n_dup, n_repeat], axis=1), features


def fit_quality(docs: DataFrame, labels: DataFrame) -> Forest | None:
    """Trees fitted on the labelled sample; None if it lacks good or bad documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                columns = dict(zip(FEATURES, map(pa.array, statistics(part)[1].T)))
                yield pa.record_batch(columns | {"label": batch.column("label").slice(part.first, len(part))})

    schema = ", ".join(f"{name} double" for name in [*FEATURES, "label"])
    sample = labelled_sample(docs, labels, "quality").select("text", "label").mapInArrow(read, schema).toPandas()
    sample = sample.sort_values([*FEATURES, "label"])  # the same trees whatever order the rows come in
    y = (sample["label"].to_numpy() > 0).astype(float)
    if len(set(y)) < 2:
        return None
    return fit(sample[list(FEATURES)].to_numpy(), y, np.array(list(FEATURES.values())))


def judge(part: TextSlice, trees: Forest | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Counts, whether a fixed limit is broken, score, and whether to keep each text."""
    counts, features = statistics(part)
    failed = (counts[:, 0] < MIN_WORDS) | (100 * counts[:, 4] > MAX_REPEAT_PERCENT * counts[:, 0])
    score = np.ones(len(part)) if trees is None else trees.probabilities(features)
    return counts, failed, score, ~failed & (score >= MIN_SCORE)


def quality_verdicts(docs: DataFrame, trees: Forest | None) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``score`` and ``kept`` for every row.

    A null text has no words and so fails.  Without trees only the fixed limits count.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                counts, failed, score, kept = judge(part, trees)
                columns = {name: pa.array(x, pa.int64()) for name, x in zip(COUNTS, counts.T)}
                yield pa.record_batch({"doc_id": batch.column("doc_id").slice(part.first, len(part))} | columns | {
                    "base_failed": pa.array(failed), "kept": pa.array(kept), "score": pa.array(score)})

    counts = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select("doc_id", "text").mapInArrow(read, f"doc_id long, {counts}, base_failed boolean, kept boolean, score double")


def keep_good(docs: DataFrame, trees: Forest | None) -> DataFrame:
    """The rows of ``docs`` whose text passes, with all their columns."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [judge(part, trees)[3] for part in slices(batch.column("text"))]
            if kept:
                yield batch.filter(pa.array(np.concatenate(kept)))

    return docs.mapInArrow(read, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts on the ``documents`` table, learned from ``labels``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return quality_verdicts(docs, fit_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
