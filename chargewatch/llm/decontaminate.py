"""Benchmark passages in training documents, found by winnowing.

A passage is a *window* of 10 consecutive words of a benchmark item.  Both
sides are fingerprinted alike: of every 6 consecutive 5-word grams the one with
the smallest hash is kept (Schleimer et al., "Winnowing: Local Algorithms for
Document Fingerprinting", 2003).  Any shared 10 words hold 6 such grams and so
share a kept one: the smallest of the six, under which the benchmark's window is
registered.  That guarantees that no window is missed.  A document's kept grams
that match a benchmark fingerprint are extended to all windows around them, and
these are joined with the benchmark's windows.

Items with fewer than 10 words are one window each.  For each such length that
occurs, every run of that many words counts as a fingerprint.

Before anything is shuffled, document fingerprints are tested against a bitmap
of the benchmark's.  Its size is fixed whatever the benchmark's size; chance
hits only cost a comparison in the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.llm.bitmaps import bitmap, has
from chargewatch.llm.words import RangeHash, TextSlice, grams, runs, slices, table
from chargewatch.sinks.versioned import materialize

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Digits, letters and everything beyond ASCII; upper case counts as lower case.
WORD_BYTES = table(bytes(range(0x30, 0x3A)) + bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))


def word_hashes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    words = runs(part, WORD_BYTES)
    return RangeHash(part.data, lower=True).of(words.starts, words.ends), words.bounds


def smallest_grams(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest gram (hash, index of the first word) in each window of
    ``WINDOW_WORDS`` words inside a text, in the order of the windows."""
    found, first = grams(hashes, bounds, GRAM_WORDS)
    span = WINDOW_WORDS - GRAM_WORDS + 1
    n = len(found) - span + 1
    if n <= 0:
        return found[:0], first[:0]
    best = np.arange(n)
    for j in range(1, span):
        later = np.arange(n) + j
        best = np.where(found[later] < found[best], later, best)
    # A run of grams that crosses from one text into the next is no window.
    best = best[first[span - 1 :] - first[:n] == span - 1]
    return found[best], first[best]


def winnow(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept grams of every text (hash, index of the first word): those that are
    the smallest of a window."""
    found, first = smallest_grams(hashes, bounds)
    first, kept = np.unique(first, return_index=True)
    return found[kept], first


def _windows(items: DataFrame) -> DataFrame:
    """``length``, ``window``, ``prints`` (its fingerprint) and ``item_id`` of every benchmark window."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, bounds = word_hashes(part)
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                for length in range(1, WINDOW_WORDS + 1):
                    found, first = grams(hashes, bounds, length)
                    if length < WINDOW_WORDS:
                        whole = np.diff(bounds)[owner[first]] == length
                        found, first = found[whole], first[whole]
                        prints = found
                    else:
                        # Any document with the window keeps this gram, whatever stands around it.
                        prints, _ = smallest_grams(hashes, bounds)
                    yield pa.record_batch({
                        "length": pa.array(np.full(len(found), length), pa.int32()),
                        "window": pa.array(found.view(np.int64)),
                        "prints": pa.array(prints.view(np.int64)),
                        "item_id": batch.column("item_id").take(pa.array(part.first + owner[first])),
                    })

    return items.select("item_id", "text").mapInArrow(read, "length int, window long, prints long, item_id string")


def _hits(docs: DataFrame, known: np.ndarray, lengths: list[int]) -> DataFrame:
    """A row per document (``n_words``) and one per window worth comparing (``length``, ``window``, ``first``)."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                hashes, bounds = word_hashes(part)
                owner = np.repeat(np.arange(len(part)), np.diff(bounds))
                rows = [(np.arange(len(part)), np.diff(bounds), None, None, None)]
                for length in lengths:
                    found, first = grams(hashes, bounds, length)
                    if length < WINDOW_WORDS:
                        near = has(shared.value, found)
                    else:
                        kept, at = winnow(hashes, bounds)
                        at = at[has(shared.value, kept)]
                        # All windows that contain the gram start up to 5 words before it.
                        around = (at[:, None] - np.arange(WINDOW_WORDS - GRAM_WORDS + 1)).ravel()
                        near = np.isin(first, around)
                    rows.append((owner[first[near]], None, length, found[near], (first - bounds[owner[first]])[near]))
                for text, n_words, length, window, first in rows:
                    n = len(text)
                    column = lambda x, kind: pa.nulls(n, kind) if x is None else pa.array(x, kind)
                    yield pa.record_batch({
                        "doc_id": batch.column("doc_id").take(pa.array(part.first + text)),
                        "text_key": batch.column("text_key").take(pa.array(part.first + text)),
                        "n_words": column(n_words, pa.int64()),
                        "length": pa.nulls(n, pa.int32()) if length is None else pa.array(np.full(n, length), pa.int32()),
                        "window": column(None if window is None else window.view(np.int64), pa.int64()),
                        "first": column(first, pa.int64()),
                    })

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        read, "doc_id long, text_key long, n_words long, length int, window long, first long"
    )


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any benchmark window),
    ``item_ids`` (items with a window in the document, sorted as text).

    Null texts have no words.  Each input row gives a row; equal rows give
    equal results.  Items with a null id count under the id ``null``.
    """
    windows = materialize(_windows(items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text"))
                          .distinct(), "benchmark-windows")
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect())
    read = materialize(_hits(docs, bitmap(windows, "prints"), lengths), "document-windows")
    texts = read.where(F.col("n_words").isNotNull()).select("doc_id", "text_key", "n_words")
    found = read.where(F.col("window").isNotNull()).select("doc_id", "text_key", "length", "window", "first")
    key = ["doc_id", "text_key"]
    spots = windows.select("length", "window").distinct()
    found = materialize(found.join(materialize(spots, "window-keys"), ["length", "window"], "left_semi").distinct(), "window-hits")

    reach = F.max(F.col("first") + F.col("length")).over(
        Window.partitionBy(*key).orderBy("first", "length").rowsBetween(Window.unboundedPreceding, -1)
    )
    fresh = F.col("first") + F.col("length") - F.greatest("first", F.coalesce("reach", F.lit(0)))
    covered = found.withColumn("reach", reach).groupBy(*key).agg(F.sum(F.greatest(fresh, F.lit(0))).alias("n_hit"))
    named = found.select(*key, "length", "window").distinct().join(windows.select("length", "window", "item_id").distinct(), ["length", "window"])
    named = named.select(*key, "item_id").distinct().groupBy(*key).agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    hits = covered.join(named, key).select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), "n_hit", "item_ids")
    return texts.join(hits, texts["doc_id"].eqNullSafe(hits["d"]) & (texts["text_key"] == hits["t"]), "left").select(
        "doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a benchmark window."""
    hit = contaminated_words(docs, items).where("n_hit > 0").select("doc_id", "text_key").distinct()
    same = docs["doc_id"].eqNullSafe(hit["doc_id"]) & (F.xxhash64(docs["text"]) == hit["text_key"])
    return docs.join(hit, same, "left_anti")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of the ``documents`` table: counts, the items found and a verdict."""
    found = contaminated_words(
        spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet")
    )
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )
