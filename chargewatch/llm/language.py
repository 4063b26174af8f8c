"""Language of a text by hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1.  A letter trigram's vector binds
its letters' vectors, each rotated by its place, by multiplication.  A text's
vector bundles (adds) those of its trigrams, and a language's prototype those of
all its texts.  A text gets the language whose prototype is nearest by cosine.

Bundling is linear, so a text's product with a prototype is the sum over its
trigrams' products, which are computed once per trigram.  Trigram vectors are
nearly orthogonal, which gives a text's length from its trigram counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.words import TextSlice, slices

DIMENSIONS = 2048
SYMBOLS = 64
UNKNOWN = "und"

# 0 stands for anything but letters.  Bytes of letters beyond ASCII share the symbols after z.
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[65:91] = _SYMBOL[97:123] = np.arange(1, 27)
_SYMBOL[128:] = 27 + np.arange(128) % (SYMBOLS - 27)


def trigrams(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The text and number of every trigram; runs of other characters count as one, as do both ends of a text."""
    symbols = _SYMBOL[part.data]
    owner = np.repeat(np.arange(len(part)), np.diff(part.offsets))
    first = np.ones(len(symbols), bool)
    first[1:] = owner[1:] != owner[:-1]
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    symbols, owner = symbols[keep], owner[keep]
    back = [np.where(np.concatenate([np.full(min(k, len(owner)), -1), owner[:-k]]) == owner,
                     np.concatenate([np.zeros(min(k, len(owner)), np.int64), symbols[:-k]]), 0) for k in (2, 1)]
    return owner, (back[0] * SYMBOLS + back[1]) * SYMBOLS + symbols


def _vectors(numbers: np.ndarray) -> np.ndarray:
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    a, b, c = numbers // SYMBOLS**2, numbers // SYMBOLS % SYMBOLS, numbers % SYMBOLS
    return np.roll(letters, 2, axis=1)[a] * np.roll(letters, 1, axis=1)[b] * letters[c]


def fit_prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages in ``lang`` and, per trigram, its vector's product with each prototype of length 1.

    Tasks send trigram counts, so at most one row per language and trigram arrives.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part in slices(batch.column("text")):
                langs = np.array(batch.column("lang").slice(part.first, len(part)).to_pylist(), object)
                owner, found = trigrams(part)
                for lang in set(langs):
                    mine = np.bincount(found[(langs == lang)[owner]], minlength=SYMBOLS**3)
                    totals[lang] = totals.get(lang, 0) + mine
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "trigram": pa.array(seen), "n": pa.array(total[seen])})

    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("text", "lang")
    counts = known.mapInArrow(count, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    seen = np.unique(counts["trigram"].to_numpy(np.int64))
    totals = np.zeros((len(seen), len(languages)))
    totals[np.searchsorted(seen, counts["trigram"]), np.searchsorted(languages, counts["lang"])] = counts["n"]
    blocks = [slice(i, i + 4096) for i in range(0, len(seen), 4096)]
    prototypes = np.zeros((DIMENSIONS, len(languages)), np.float32)
    for block in blocks:
        prototypes += _vectors(seen[block]).T.astype(np.float32) @ totals[block].astype(np.float32)
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=0), 1e-9)
    products = np.zeros((SYMBOLS**3, len(languages)), np.float32)
    for block in blocks:
        products[seen[block]] = _vectors(seen[block]).astype(np.float32) @ prototypes
    return languages, products


def predict_languages(docs: DataFrame, languages: list[str], products: np.ndarray) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (the cosine, 0 if negative) for every row.

    Null texts and texts without letters are ``und`` with score 0, as is everything if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(products)
    names = np.array([*languages, UNKNOWN], object)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                n = len(part)
                owner, found = trigrams(part)
                sums = np.stack([np.bincount(owner, column[found], n) for column in shared.value.T] + [np.zeros(n)], axis=1)
                pairs = np.sort(owner * SYMBOLS**3 + found)
                edges = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
                squares = np.bincount(pairs[edges] // SYMBOLS**3, np.diff(np.append(edges, len(pairs))) ** 2.0, n)
                letters = batch.column("has_letters").slice(part.first, n).to_numpy(zero_copy_only=False)
                best = np.where(letters & (len(languages) > 0), sums[:, : max(len(languages), 1)].argmax(axis=1), len(languages))
                score = sums[np.arange(n), best] / np.sqrt(np.maximum(squares, 1) * DIMENSIONS)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, n),
                    "lang_pred": pa.array(names[best], pa.string()),
                    "score": pa.array(np.clip(score, 0, 1)),
                })

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.select("doc_id", "text", letters.alias("has_letters")).mapInArrow(read, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of the ``documents`` table, learned from three quarters of it; ``held_out`` marks the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = predict_languages(docs, *fit_prototypes(docs.where(~held_out)))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")
