"""Ranked full-text search of many queries at once, with terms dealt to a chain of owners.

Documents are read in blocks, and each block gives one row per wanted term: the
documents that hold it and how often.  Every term has an owner; owners are visited
from rare terms to common ones.  At each owner, a bundle of queries meets the owner's
rows of a block by ``cogroup``, adds their contributions to the scores that it carries
(for each query, the documents met so far) and travels on.  All sums are integers, so
their order does not matter.

A bundle drops a document once even the largest possible rest cannot lift it to the
best ``top`` scores that the query already has in the block.  This loses no result:
common terms, which stand in most documents, then only add to few carried scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.llm.bitmaps import bitmap, has
from chargewatch.llm.words import RangeHash, runs, slices, table
from chargewatch.sinks.versioned import materialize

TOP = 10
BLOCK_DOCS = 4096
BUNDLE = 256
# Shares of all documents at which the next owner takes over a term.
OWNERS = (0.005, 0.05)
# A term's contribution is below its weight times this.
PEAK = 1_000_000

TERM = table(but=bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]))
BLOCK_SCHEMA = "block long, term long, n long, total long, places array<int>, times array<int>, ids array<long>"


def query_terms(items: DataFrame) -> DataFrame:
    """``item_id``, ``term`` (hash) and ``times`` for every term of every query."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                words = runs(part, TERM)
                terms = RangeHash(part.data, lower=True).of(words.starts, words.ends)
                ids = batch.column("item_id").take(pa.array(part.first + words.text_of()))
                yield pa.record_batch({"item_id": ids, "term": pa.array(terms.view(np.int64))})

    texts = items.where("item_id IS NOT NULL").select("item_id", "text").distinct()
    return texts.mapInArrow(read, f"item_id {items.schema['item_id'].dataType.simpleString()}, term long").groupBy(
        "item_id", "term").agg(F.count(F.lit(1)).alias("times"))


def _block(number: int, ids: list[np.ndarray], lengths: list[np.ndarray], owners: list[np.ndarray], terms: list[np.ndarray]) -> pa.RecordBatch:
    """A row for the block itself (null ``term``; ``times`` holds the lengths) and one per term in it."""
    ids, lengths, owner, term = (np.concatenate(x) for x in (ids, lengths, owners, terms))
    order = np.argsort(ids, kind="stable")
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(ids))
    place = place[owner]
    by = np.lexsort((place, term))
    term, place = term[by], place[by]
    new = np.ones(len(term), bool)
    new[1:] = (term[1:] != term[:-1]) | (place[1:] != place[:-1])
    first = np.flatnonzero(new)
    times = np.diff(np.append(first, len(term)))
    term, place = term[first], place[first]
    start = np.flatnonzero(np.append(True, term[1:] != term[:-1])) if len(term) else np.zeros(0, np.int64)
    n = np.diff(np.append(start, len(term)))
    total = np.add.reduceat(times, start) if len(start) else start
    bounds = np.concatenate([[0, 0], np.cumsum(n)])
    sizes = lengths[order]
    return pa.record_batch({
        "block": pa.array(np.full(len(start) + 1, number)),
        "term": pa.array([None, *term[start].tolist()], pa.int64()),
        "n": pa.array(np.append((sizes > 0).sum(), n)),
        "total": pa.array(np.append(sizes.sum(), total)),
        "places": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(place.astype(np.int32))),
        "times": pa.ListArray.from_arrays(pa.array(np.append(0, bounds[1:] + len(sizes)), pa.int32()),
                                          pa.array(np.concatenate([sizes, times]).astype(np.int32))),
        "ids": pa.array([ids[order], *[None] * len(start)], pa.list_(pa.int64())),
    })


def term_blocks(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The documents in blocks, with the places of those ``terms`` (and maybe of a few others)."""
    wanted = docs.sparkSession.sparkContext.broadcast(bitmap(terms, "term"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held, rows = TaskContext.get().partitionId() << 32, 0, ([], [], [], [])
        for batch in batches:
            for part in slices(batch.column("text")):
                words = runs(part, TERM)
                found = RangeHash(part.data, lower=True).of(words.starts, words.ends)
                some = has(wanted.value, found)
                new = (batch.column("doc_id").slice(part.first, len(part)).to_numpy(), words.counts(), held + words.text_of()[some],
                       found[some].view(np.int64))
                for column, values in zip(rows, new):
                    column.append(values)
                held += len(part)
                if held >= BLOCK_DOCS:
                    yield _block(number, *rows)
                    number, held, rows = number + 1, 0, ([], [], [], [])
        if held:
            yield _block(number, *rows)

    return materialize(docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text").mapInArrow(read, BLOCK_SCHEMA), "term-blocks")


def _visit(docs: int, terms: int, owner: int, last: bool, top: int):
    """What happens when the bundles of a block reach an owner."""

    def visit(bundle: pa.Table, rows: pa.Table) -> pa.Table:
        head = rows.filter(pa.compute.is_null(rows.column("term"))).to_pylist()[0]
        norm = 25 + 75 * np.array(head["times"], np.int64) * docs // max(1, terms)
        rest = [m["rest"][owner] for m in sorted(head["members"], key=lambda m: m["slot"])]
        scores = np.zeros((len(rest), len(norm)), np.int64)
        for slot, places, carried in zip(*(bundle.column(c) for c in ("slot", "places", "scores"))):
            scores[slot.as_py(), places.values.to_numpy()] = carried.values.to_numpy()
        rows = rows.filter(pa.compute.is_valid(rows.column("term")))
        for weight, places, times, users in zip(*(rows.column(c) for c in ("weight", "places", "times", "users"))):
            at, tf = places.values.to_numpy(), times.values.to_numpy().astype(np.int64)
            part = weight.as_py() * (1_000_000_000 * tf // (1000 * tf + 8 * norm[at]))
            for user in users.as_py():
                scores[user["slot"], at] += user["times"] * part
        out = []
        for slot, row in enumerate(scores):
            at = np.flatnonzero(row)
            if len(at) > top:
                best = np.partition(row[at], -top)[-top]
                at = at[row[at] + (0 if last else rest[slot]) >= best]
            if last:
                # Places are in the order of the ids, so a stable sort settles ties.
                at = at[np.argsort(-row[at], kind="stable")[:top]]
            out.append((at, row[at]))
        keep = [slot for slot, (at, _) in enumerate(out) if len(at)]
        bounds = pa.array(np.concatenate([[0], np.cumsum([len(out[s][0]) for s in keep])]).astype(np.int32))
        places = np.concatenate([np.zeros(0, np.int64), *[out[s][0] for s in keep]])
        carried = pa.ListArray.from_arrays(bounds, pa.array(np.concatenate([np.zeros(0, np.int64), *[out[s][1] for s in keep]])))
        same = {k: pa.array([head[k]] * len(keep), pa.int64()) for k in ("bundle", "block")}
        if last:
            ids = np.array(head["ids"], np.int64)[places]
            return pa.table(same | {"slot": pa.array(keep, pa.int32()), "ids": pa.ListArray.from_arrays(bounds, pa.array(ids)), "scores": carried})
        return pa.table(same | {"slot": pa.array(keep, pa.int32()),
                                "places": pa.ListArray.from_arrays(bounds, pa.array(places.astype(np.int32))), "scores": carried})

    return visit


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best documents for each query: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored.  Null texts have no terms, and rows without an id are left out.
    Rows that repeat a ``doc_id`` are documents of their own.  Equal rows of ``items``
    count once; different texts of one ``item_id`` are one query.
    """
    asked = materialize(query_terms(items), "query-terms")
    blocks = term_blocks(docs, asked)
    stats = materialize(blocks.groupBy("term").agg(F.sum("n").alias("df"), F.sum("total").alias("total")), "term-counts")
    whole = stats.where("term IS NULL").first()
    n_docs, n_terms = (whole["df"], whole["total"]) if whole else (0, 0)

    share = F.col("df") / max(1, n_docs)
    weighted = asked.join(stats.where("term IS NOT NULL"), "term").select(
        "item_id", "term", "times", sum((share >= edge).cast("int") for edge in OWNERS).alias("owner"),
        F.floor(1000 * F.log((2 * n_docs + 2) / (2 * F.col("df") + 1))).alias("weight"))
    # The most that the owners after each one can still add to a query's scores.
    later = [F.sum(F.when(F.col("owner") > o, F.col("times") * F.col("weight")).otherwise(0)) * PEAK for o in range(len(OWNERS) + 1)]
    queries = weighted.groupBy("item_id").agg(F.array(*later).alias("rest"))
    bundles = -(-queries.count() // BUNDLE)
    bundle = F.pmod(F.xxhash64("item_id"), F.lit(max(1, bundles))).alias("bundle")
    slot = (F.row_number().over(Window.partitionBy("bundle").orderBy("item_id")) - 1).alias("slot")
    queries = materialize(queries.select("item_id", "rest", bundle).select("*", slot), "query-bundles")
    users = materialize(weighted.join(queries.select("item_id", "bundle", "slot"), "item_id").groupBy("term", "owner", "weight", "bundle").agg(
        F.collect_list(F.struct("slot", "times")).alias("users")), "term-owners")

    members = queries.groupBy("bundle").agg(F.collect_list(F.struct("slot", "rest")).alias("members"))
    heads = blocks.where("term IS NULL").select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, bundles - 1)).cast("long"))).alias("bundle"))
    heads = heads.join(members, "bundle")
    met = blocks.drop("ids").where("term IS NOT NULL").join(users, "term")
    carried = docs.sparkSession.createDataFrame([], "bundle long, block long, slot int, places array<int>, scores array<long>")
    columns = ("bundle", "block", "term", "weight", "places", "times", "users", "members", "ids")
    for owner in range(len(OWNERS) + 1):
        last = owner == len(OWNERS)
        rows = met.where(F.col("owner") == owner).unionByName(heads, allowMissingColumns=True).select(*columns)
        schema = "bundle long, block long, slot int, " + ("ids" if last else "places") + f" array<{'long' if last else 'int'}>, scores array<long>"
        carried = carried.groupBy("bundle", "block").cogroup(rows.groupBy("bundle", "block")).applyInArrow(
            _visit(n_docs, n_terms, owner, last, top), schema)

    found = carried.select("bundle", "slot", F.explode(F.arrays_zip("ids", "scores")).alias("hit"))
    found = found.join(queries.select("bundle", "slot", "item_id"), ["bundle", "slot"]).select("item_id", "hit.ids", "hit.scores")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("scores"), "ids"))
    return found.select("item_id", rank.alias("rank"), F.col("ids").alias("doc_id"), F.col("scores").alias("score")).where(F.col("rank") <= top)


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that read most like each item of the ``benchmark`` table."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
