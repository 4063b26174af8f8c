"""Removes long passages that occur more than once in a corpus, byte for byte.

A byte goes if any string of ``WINDOW`` bytes that covers it starts anywhere else.
Comparing all such windows would ship several times the corpus.  Instead:

1. Every window is assigned its *anchor*, the ``GRAM``-byte string in it with the
   smallest hash.  Equal windows have equal anchors at the same place.  The windows
   of one anchor are neighbours, so a text becomes a row per anchor, about one per
   hundred bytes.  Anchors that occur once cannot belong to a repeat and drop out.
2. Anchors whose surroundings, all their windows together, occur twice are repeats
   throughout.
3. What remains are the edges of passages.  One window hash per byte is compared
   for each distinct surrounding.  The windows of an anchor overlap, so the first and
   last repeated one give the range to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.bitmaps import among, one_row
from chargewatch.llm.words import RangeHash, TextSlice, mix, slices
from chargewatch.sinks.versioned import materialize

WINDOW = 400
GRAM = 220
# Some twenty numbers per byte of text are held at a time, so texts are worked off in small parts.
PART_BYTES = 1 << 18
_HIGH = np.uint64(0xFFFFFFFF00000000)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every run of ``width`` values, from running minima within blocks."""
    n = len(values) - width + 1
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(np.uint64).max)]).reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1 : width - 1 + n])


def anchors(part: TextSlice) -> dict[str, np.ndarray]:
    """A row per anchor: its text, its hash (``gram``), the hash of its
    surroundings (``around``), and its first and last window in the text."""
    hashed, at = RangeHash(part.data), np.arange(max(0, len(part.data) - GRAM + 1))
    grams = hashed.of(at, at + GRAM)
    if len(grams) < WINDOW - GRAM + 1:
        return {name: np.zeros(0, np.int64) for name in ("text", "gram", "around", "first", "last")}
    # Of equal hashes the leftmost counts.
    anchor = (_least((grams & _HIGH) | at.astype(np.uint64), WINDOW - GRAM + 1) & ~_HIGH).astype(np.int64)
    text = np.repeat(np.arange(len(part)), np.diff(part.offsets))[: len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + WINDOW <= part.offsets[text + 1])
    new = np.ones(len(inside), bool)
    new[1:] = (anchor[inside][1:] != anchor[inside][:-1]) | (text[inside][1:] != text[inside][:-1])
    first, last = inside[new], inside[np.append(new[1:], True)[: len(new)]]
    anchor, text = anchor[first], text[first]
    around = mix(hashed.of(first, last + WINDOW) + (anchor - first).astype(np.uint64))
    begin = part.offsets[text]
    return {"text": text, "gram": grams[anchor].view(np.int64), "around": around.view(np.int64), "first": first - begin, "last": last - begin}


def anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each ``text``, with its ``text_key``."""
    for batch in batches:
        for part in slices(batch.column("text"), PART_BYTES):
            rows = anchors(part)
            keys = batch.column("text_key").take(pa.array(part.first + rows.pop("text")))
            yield pa.record_batch({"text_key": keys} | {k: pa.array(v, pa.int64()) for k, v in rows.items()})


def _edge_windows(texts: DataFrame) -> DataFrame:
    """``window`` (hash), ``around`` and ``step`` (bytes after the first) of every window of the anchors in ``edges``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text"), PART_BYTES):
                edges = batch.column("edges").slice(part.first, len(part))
                around, first, last = (edges.flatten().field(i).to_numpy(zero_copy_only=False) for i in range(3))
                n = last - first + 1
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                begin = np.repeat(part.offsets[:-1], edges.value_lengths().to_numpy(zero_copy_only=False))
                at = np.repeat(begin + first, n) + step
                found = RangeHash(part.data).of(at, at + WINDOW)
                yield pa.record_batch({
                    "window": pa.array(found.view(np.int64)), "around": pa.array(np.repeat(around, n)), "step": pa.array(step, pa.int32())})

    return texts.select("text", "edges").mapInArrow(read, "window long, around long, step int")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``text_key`` (``xxhash64`` of the text) and ``ranges`` (start and end in
    bytes, in order, may overlap) for every text that holds repeated passages."""
    texts = docs.where(F.octet_length("text") >= WINDOW).select(F.xxhash64("text").alias("text_key"), "text")
    rows = materialize(texts.mapInArrow(anchor_batches, "text_key long, gram long, around long, first long, last long"), "anchors")
    counts = rows.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min("around").alias("a"), F.max("around").alias("b"))
    shared = materialize(counts.where("n > 1").select("gram", (F.col("a") != F.col("b")).alias("differ")), "repeated-anchors")
    rows = materialize(among(rows, "gram", one_row(shared, "gram")).join(shared, "gram"), "candidate-anchors")

    whole = rows.groupBy("around").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("around", F.lit(True).alias("whole"))
    place = F.struct("text_key", "first", "last")
    edges = rows.where("differ").groupBy("around").agg(F.min(place).alias("p")).select("p.text_key", F.struct("around", "p.first", "p.last").alias("edge"))
    edges = materialize(edges.groupBy("text_key").agg(F.collect_list("edge").alias("edges")), "passage-edges")
    edge_texts = among(texts, "text_key", one_row(edges, "text_key")).dropDuplicates(["text_key"])
    windows = materialize(_edge_windows(edge_texts.join(edges, "text_key")), "edge-windows")
    again = windows.groupBy("window").agg(F.min("around").alias("a"), F.max("around").alias("b")).where("a <> b").select("window")
    parts = windows.join(again, "window").groupBy("around").agg(F.min("step").alias("low"), F.max("step").alias("high"))

    # Stored, so that the join can deal out the rows of a passage that very many texts share.
    marks = whole.unionByName(parts, allowMissingColumns=True).groupBy("around").agg(*[F.max(c).alias(c) for c in ("whole", "low", "high")])
    found = rows.join(materialize(marks, "passage-marks"), "around")
    start = F.when(F.col("whole"), F.col("first")).otherwise(F.col("first") + F.col("low"))
    end = F.when(F.col("whole"), F.col("last")).otherwise(F.col("first") + F.col("high")) + WINDOW
    found = found.select("text_key", start.alias("start"), end.alias("end")).where("start IS NOT NULL").distinct()
    return found.groupBy("text_key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes) for every row.

    Null counts as empty.  All copies of a passage go, also within one text and in
    rows that repeat a ``doc_id``.  Matches never cross texts.  Other columns are ignored.
    """
    ranges = materialize(repeated_ranges(docs), "repeated-ranges")
    touched = one_row(ranges, "text_key")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 256):
                out = []
                for row in batch.slice(i, 256).to_pylist():
                    raw, kept, end, spans = (row["text"] or "").encode("utf-8"), [], 0, 0
                    for place in row["ranges"] or ():
                        if place["start"] > end or not spans:
                            kept.append(raw[end : place["start"]])
                            spans += 1
                        end = max(end, place["end"])
                    rest = b"".join([*kept, raw[end:]])
                    out.append({"doc_id": row["doc_id"], "n_bytes": len(raw), "n_removed": len(raw) - len(rest), "n_spans": spans, "kept": rest})
                yield pa.RecordBatch.from_pylist(out, pa.schema([
                    ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]))

    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    some = among(rows, "text_key", touched).join(ranges, "text_key", "left").mapInArrow(cut, schema)
    # Texts that stay whole are not copied to Python.
    whole = among(rows, "text_key", touched, "left_anti").select("doc_id", F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("kept"))
    none = F.lit(0).cast("long")
    return some.unionByName(whole.select(
        F.col("doc_id").cast("long"), F.octet_length("kept").cast("long").alias("n_bytes"), none.alias("n_removed"), none.alias("n_spans"), "kept"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table and a digest of what remains."""
    found = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
