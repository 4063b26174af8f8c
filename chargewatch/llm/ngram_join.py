"""Near-duplicate documents by an exact Jaccard join on word n-grams.

A document's set holds the hashes of its distinct 5-word shingles.  Two
documents link when their sets' Jaccard similarity is at least 0.75.  The hash
order of the shingles is cut into *fragments*, contiguous hash ranges that are
counted apart and summed (vertical partitioning, as in Rong et al., "Fast and
Scalable Distributed Set Similarity Joins for Big Data Analytics", 2017):

1. ``candidates``: every fragment counts, per document, how many of its leading
   shingles occur in another document.  The sum over the fragments bounds any
   overlap the document can have, so documents without a near copy drop out
   before their sets are shuffled.
2. ``leading_shingles``: the survivors' distinct sets are ordered from rare to
   common shingles.  Linked sets share one of their first shingles in it.
3. ``linked``: candidate pairs get their overlap fragment by fragment, summed
   per pair.

Groups of near copies are not compared pair by pair.  Each set is first
compared with few hubs per leading shingle; only pairs that these links leave in
different components are compared afterwards, so no link between components is
missed.  Documents with equal sets are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.bitmaps import bitmap, has
from chargewatch.llm.words import NON_SPACE, RangeHash, TextSlice, grams, mix, runs, slices
from chargewatch.operators.components import connected_components
from chargewatch.sinks.versioned import materialize

SHINGLE_WORDS = 5
MIN_PERCENT = 75
# Share of a set that is looked at beyond the shortest prefix when candidates are chosen.
EXTRA_PREFIX = 0.15
FRAGMENTS = 8
# Text per fragment of the search for candidates, and leading shingles that are sent together.
FRAGMENT_BYTES = 1 << 25
BLOCK_SHINGLES = 1 << 19
# Shingles per fragment when the sets that hold them are counted.
FRAGMENT_SHINGLES = 1 << 21
# Logarithm of the ratio of sizes that share a hub.
HUB_SPAN = 0.1
# 64-bit words of a set's sketch, in which every member flips one bit.
SKETCH_WORDS = 16


def shingle_sets(part: TextSlice, k: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """All texts' sets, one after another and each in hash order, and their bounds.

    A text with fewer than ``k`` words has its whole word sequence as the only member.
    """
    words = runs(part, NON_SPACE)
    hashes = RangeHash(part.data, lower=True).of(words.starts, words.ends)
    counts = words.counts()
    found, first = grams(hashes, words.bounds, k)
    owner = [words.text_of()[first]]
    members = [found]
    for n in range(1, k):
        if len(short := np.flatnonzero(counts == n)):
            total = np.zeros(len(short), np.uint64)
            for j in range(n):
                total = mix(total + hashes[words.bounds[short] + j])
            owner.append(short)
            members.append(total)
    owner, members = np.concatenate(owner), np.concatenate(members)
    order = np.lexsort((members, owner))
    owner, members = owner[order], members[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (members[1:] != members[:-1])
    owner, members = owner[fresh], members[fresh]
    return members, np.searchsorted(owner, np.arange(len(part) + 1))


def _with_sets(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_key`` (equal for equal sets), ``sketch`` and the set
    itself, of documents whose id may be in the bitmap ``wanted``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(has(wanted, batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64))))
            for part in slices(batch.column("text")):
                sets, bounds = shingle_sets(part)
                ids = batch.column("doc_id").slice(part.first, len(part))
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(1)), dtype=np.uint64)])
                more = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(sets ^ np.uint64(2)), dtype=np.uint64)])
                text = np.repeat(np.arange(len(part)), np.diff(bounds))
                sketch = np.zeros((len(part), SKETCH_WORDS), np.uint64)
                np.bitwise_xor.at(sketch, (text, (sets >> np.uint64(6)) % np.uint64(SKETCH_WORDS)), np.uint64(1) << (sets & np.uint64(63)))
                key = np.stack([np.diff(x[bounds]) for x in (sums, more)], axis=1).tobytes()
                yield pa.record_batch({
                    "doc_id": ids,
                    "n_shingles": pa.array(np.diff(bounds), pa.int64()),
                    "set_key": pa.Array.from_buffers(pa.binary(16), len(part), [None, pa.py_buffer(key)]).cast(pa.binary()),
                    "sketch": pa.array(list(sketch.view(np.int64)), pa.list_(pa.int64())),
                    "shingles": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64))),
                })

    return docs.select("doc_id", "text").mapInArrow(
        read, "doc_id long, n_shingles long, set_key binary, sketch array<long>, shingles array<long>"
    )


def _leading(sizes: np.ndarray) -> np.ndarray:
    """Length of the prefixes that ``candidates`` compares: a set that links with
    another shares more than ``EXTRA_PREFIX`` of the smaller one within them."""
    needed = -(-sizes * MIN_PERCENT // 100)
    return np.minimum(sizes, sizes - needed + (sizes * EXTRA_PREFIX).astype(np.int64) + 1)


def _fragment_of(shingles: np.ndarray, fragments: int) -> np.ndarray:
    """The contiguous hash range, out of ``fragments`` equal ones, that each shingle lies in."""
    return np.minimum((shingles.astype(np.float64) * (fragments / 2.0**64)).astype(np.int64), fragments - 1)


def _runs_of(values: np.ndarray) -> list[tuple[int, int]]:
    """Bounds of the runs of equal values."""
    cuts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return list(zip(cuts, np.append(cuts[1:], len(values))))


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def _fragments(rows: np.ndarray, sizes: np.ndarray, sets: np.ndarray, owner: np.ndarray, fragments: int) -> pa.RecordBatch:
    """A block of documents cut into fragments: leading shingles ``sets`` with the ``owner`` of each."""
    order = np.argsort(sets, kind="stable")
    sets, owner = sets[order], owner[order]
    first = np.ones(len(sets), bool)
    first[1:] = sets[1:] != sets[:-1]
    alone = first & np.append(first[1:], True)[: len(first)]
    here = np.bincount(owner[~alone], minlength=len(rows))
    # -1 stands for a shingle whose documents are counted already.
    sets, owner = sets[first], np.where(alone, owner, -1)[first]
    fragment = _fragment_of(sets, fragments)
    order = np.lexsort((owner, fragment))
    sets, owner, fragment = sets[order], owner[order], fragment[order]
    # Within a fragment 32 bits tell shingles apart; a rare mix-up only raises a bound.
    place = (sets * np.uint64(fragments) >> np.uint64(32)).astype(np.uint32)
    spans = _runs_of(fragment)
    cuts = np.array([a for a, _ in spans], np.int64)
    target = int(mix(rows[:1].view(np.uint64))[0] % np.uint64(fragments))
    return pa.record_batch({
        "fragment": pa.array(np.append(fragment[cuts], target), pa.int32()),
        "rows": pa.array([None] * len(cuts) + [rows.tobytes()], pa.binary()),
        "sizes": pa.array([None] * len(cuts) + [sizes.astype(np.int64).tobytes()], pa.binary()),
        "counts": pa.array([None] * len(cuts) + [here.astype(np.int64).tobytes()], pa.binary()),
        "shingles": pa.array([place[a:b].tobytes() for a, b in spans] + [None], pa.binary()),
        "owners": pa.array([np.append(rows, -1)[owner[a:b]].tobytes() for a, b in spans] + [None], pa.binary()),
        "counted": pa.array([np.packbits(owner[a:b] < 0).tobytes() for a, b in spans] + [None], pa.binary()),
    })


def candidates(docs: DataFrame, fragments: int | None = None) -> DataFrame:
    """``doc_id`` and ``n_shingles`` of all documents, and ``near``: whether
    enough of the leading shingles occur elsewhere for a link to be possible.

    The number of fragments follows the amount of text, so that one always fits a task.
    Each block of documents ships a row per fragment.  A shingle that several documents
    of the block hold is counted there and sent once, so a passage in a third of
    all documents adds one entry per block to its fragment.  Fragments answer with one
    row of counts per group of documents.
    """
    if fragments is None:
        size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        fragments = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // FRAGMENT_BYTES))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n_docs, n_sets = [], 0, 0
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            for part in slices(batch.column("text")):
                sets, bounds = shingle_sets(part)
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(part)), sizes)
                lead = np.arange(len(sets)) - bounds[owner] < _leading(sizes)[owner]
                held.append((ids[part.first : part.first + len(part)], sizes, sets[lead], n_docs + owner[lead]))
                n_docs, n_sets = n_docs + len(part), n_sets + len(held[-1][2])
                if n_sets >= BLOCK_SHINGLES:
                    yield _fragments(*map(np.concatenate, zip(*held)), fragments)
                    held, n_docs, n_sets = [], 0, 0
        if held:
            yield _fragments(*map(np.concatenate, zip(*held)), fragments)

    def count(blocks: pa.Table) -> pa.Table:
        sets, owner = _joined(blocks["shingles"], np.uint32), _joined(blocks["owners"], np.int64)
        counted = [np.unpackbits(np.frombuffer(bits, np.uint8), count=len(x) // 4).astype(bool)
                   for bits, x in zip(blocks.column("counted").to_pylist(), blocks.column("shingles").to_pylist()) if x]
        counted = np.concatenate(counted) if counted else np.zeros(0, bool)
        order = np.argsort(sets, kind="stable")
        same = sets[order][1:] == sets[order][:-1]
        shared = np.zeros(len(sets), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        found, n = np.unique(owner[shared & ~counted], return_counts=True)
        rows, sizes, here = (_joined(blocks[name], np.int64) for name in ("rows", "sizes", "counts"))
        rows, sizes, shared = np.append(rows, found), np.append(sizes, np.zeros(len(found), np.int64)), np.append(here, n)
        group = (mix(rows.view(np.uint64)) % np.uint64(fragments)).astype(np.int64)
        order = np.lexsort((rows, group))
        spans = _runs_of(group[order])
        return pa.table({"group": pa.array([group[order[a]] for a, _ in spans], pa.int32())} | {
            name: pa.array([values[order[a:b]].astype(np.int64).tobytes() for a, b in spans], pa.binary())
            for name, values in (("rows", rows), ("sizes", sizes), ("shared", shared))
        })

    def total(parts: pa.Table) -> pa.Table:
        rows, where = np.unique(_joined(parts["rows"], np.int64), return_inverse=True)
        sizes, shared = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        np.maximum.at(sizes, where, _joined(parts["sizes"], np.int64))
        np.add.at(shared, where, _joined(parts["shared"], np.int64))
        return pa.table({"doc_id": rows, "n_shingles": sizes, "shared": shared})

    blocks = docs.select("doc_id", "text").mapInArrow(
        split, "fragment int, rows binary, sizes binary, counts binary, shingles binary, owners binary, counted binary"
    )
    counts = blocks.groupBy("fragment").applyInArrow(count, "group int, rows binary, sizes binary, shared binary")
    summed = counts.groupBy("group").applyInArrow(total, "doc_id long, n_shingles long, shared long")
    least = F.floor(F.col("n_shingles") * (EXTRA_PREFIX * MIN_PERCENT / 100) - 1e-6)
    return summed.select("doc_id", "n_shingles", (F.col("shared") >= F.greatest(F.lit(1), least)).alias("near"))


def _sketches_agree() -> Column:
    """Whether two sets can link by their sketches: each differing bit takes a member that only one has."""
    apart = sum((F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 + MIN_PERCENT) * apart <= (100 - MIN_PERCENT) * (F.col("size_a") + F.col("size_b"))


def _blocks(sets: DataFrame) -> DataFrame:
    """``sets`` packed into blocks of about ``BLOCK_SHINGLES`` members."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            nodes = batch.column("node").to_numpy(zero_copy_only=False).astype(np.int64)
            members = batch.column("shingles").flatten().to_numpy(zero_copy_only=False)
            sizes = batch.column("shingles").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            bounds = np.append(0, np.cumsum(sizes))
            for a, b in _runs_of(bounds[:-1] // BLOCK_SHINGLES):
                yield pa.record_batch({
                    "block": pa.array([block], pa.int64()),
                    "nodes": pa.array([nodes[a:b].tobytes()], pa.binary()),
                    "sizes": pa.array([sizes[a:b].tobytes()], pa.binary()),
                    "members": pa.array([members[bounds[a] : bounds[b]].tobytes()], pa.binary()),
                })
                block += 1

    return sets.select("node", "shingles").mapInArrow(pack, "block long, nodes binary, sizes binary, members binary")


def leading_shingles(sets: DataFrame) -> DataFrame:
    """``shingle``, ``node``, ``size`` and ``left`` for the shared shingles among the
    first of each set, ordered from rare to common, that any linked set must also
    have; ``left`` counts the set's shingles from this one on.

    Blocks of sets send each of their shingles once to its fragment, with the number of
    sets that hold it, and get back the totals of those that occur in several sets.
    """
    blocks = materialize(_blocks(sets), "set-blocks")
    n = sets.agg(F.sum("size")).first()[0] or 0
    fragments = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // FRAGMENT_SHINGLES))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, members in zip(batch.column("block").to_pylist(), batch.column("members").to_pylist()):
                shingles, holders = np.unique(np.frombuffer(members, np.uint64), return_counts=True)
                fragment = _fragment_of(shingles, fragments)
                spans = _runs_of(fragment)
                yield pa.record_batch({
                    "fragment": pa.array([fragment[a] for a, _ in spans], pa.int32()),
                    "block": pa.array([block] * len(spans), pa.int64()),
                    "shingles": pa.array([shingles[a:b].tobytes() for a, b in spans], pa.binary()),
                    "holders": pa.array([holders[a:b].astype(np.int64).tobytes() for a, b in spans], pa.binary()),
                })

    def tally(parts: pa.Table) -> pa.Table:
        shingles, where = np.unique(_joined(parts["shingles"], np.uint64), return_inverse=True)
        totals = np.zeros(len(shingles), np.int64)
        np.add.at(totals, where, _joined(parts["holders"], np.int64))
        bounds = np.append(0, np.cumsum([len(x) // 8 for x in parts["shingles"].to_pylist()]))
        common = [where[a:b][totals[where[a:b]] > 1] for a, b in zip(bounds, bounds[1:])]
        return pa.table({
            "block": parts["block"],
            "shingles": pa.array([shingles[x].tobytes() for x in common], pa.binary()),
            "holders": pa.array([totals[x].tobytes() for x in common], pa.binary()),
        })

    def lead(block: pa.Table, common: pa.Table) -> pa.Table:
        nodes, sizes = _joined(block["nodes"], np.int64), _joined(block["sizes"], np.int64)
        members, known = _joined(block["members"], np.uint64), _joined(common["shingles"], np.uint64)
        order = np.argsort(known)
        known, holders = known[order], _joined(common["holders"], np.int64)[order]
        at = np.searchsorted(known, members)
        shared = np.append(known, 0)[at] == members
        shared &= at < len(known)
        owner, members, holders = np.repeat(np.arange(len(nodes)), sizes)[shared], members[shared], holders[at[shared]]
        order = np.lexsort((members, holders, owner))
        owner, members = owner[order], members[order]
        n = np.bincount(owner, minlength=len(nodes))
        rank = np.arange(len(owner)) - (np.cumsum(n) - n)[owner]
        # Shingles of one set alone come first in the order and cannot be met elsewhere.
        first = rank < (n - -(-sizes * MIN_PERCENT // 100) + 1)[owner]
        owner = owner[first]
        return pa.table({"node": nodes[owner], "size": sizes[owner], "shingle": members[first].view(np.int64), "left": n[owner] - rank[first]})

    parts = blocks.select("block", "members").mapInArrow(split, "fragment int, block long, shingles binary, holders binary")
    common = parts.groupBy("fragment").applyInArrow(tally, "block long, shingles binary, holders binary")
    return blocks.groupBy("block").cogroup(common.groupBy("block")).applyInArrow(lead, "node long, size long, shingle long, left long")


def _can_link(a: str, b: str) -> Column:
    """Whether two sets can link if this is the first shingle that they share."""
    most = F.least(f"left_{a}", f"left_{b}")
    return (100 + MIN_PERCENT) * most >= MIN_PERCENT * (F.col(f"size_{a}") + F.col(f"size_{b}"))


def set_pieces(sets: DataFrame) -> DataFrame:
    """Each set cut into its shingles per fragment."""
    here = F.filter("shingles", lambda x: F.shiftrightunsigned(x, 64 - (FRAGMENTS - 1).bit_length()) == F.col("fragment"))
    fragments = F.explode(F.sequence(F.lit(0), F.lit(FRAGMENTS - 1))).alias("fragment")
    return sets.select("node", "size", "shingles", fragments).select("node", "size", "fragment", here.alias("piece")).where(F.size("piece") > 0)


def linked(pairs: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose sets are similar enough: overlaps are counted
    per fragment and summed per pair."""
    left = pieces.select(F.col("node").alias("a"), F.col("size").alias("size_a"), "fragment", F.col("piece").alias("piece_a"))
    right = pieces.select(F.col("node").alias("b"), F.col("size").alias("size_b"), "fragment", F.col("piece").alias("piece_b"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select(
        "a", "b", "size_a", "size_b", F.size(F.array_intersect("piece_a", "piece_b")).alias("overlap")
    )
    overlap = F.sum("overlap")
    return (
        partial.groupBy("a", "b", "size_a", "size_b").agg(overlap.alias("overlap"))
        .where(100 * F.col("overlap") >= MIN_PERCENT * (F.col("size_a") + F.col("size_b") - F.col("overlap")))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest ``doc_id``
    that links reach) for every document.

    Null texts and texts without words have an empty set and link with nothing.
    Rows with a null ``doc_id`` are left out; rows that repeat a ``doc_id`` are
    taken as one document with the union of their links.  Other columns are ignored.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    counted = materialize(candidates(docs), "shingle-candidates")
    near = counted.where("near").select("doc_id")
    # The bitmap keeps most other texts out of the join, whatever its size lets through.
    members = _with_sets(docs, bitmap(near, "doc_id")).where("n_shingles > 0").select("doc_id", "n_shingles", "set_key")
    members = materialize(members.join(near, "doc_id", "left_semi"), "set-keys")
    nodes = materialize(members.groupBy("set_key", F.col("n_shingles").alias("size")).agg(F.min("doc_id").alias("node")), "shingle-nodes")
    same = members.select("doc_id", "set_key").join(nodes, "set_key").select(F.col("doc_id").alias("a"), F.col("node").alias("b"))
    chosen = materialize(nodes.groupBy("node", "size").agg(F.min("set_key").alias("set_key")), "chosen-sets")
    # Only now are sets sent, one for all its copies: hashing their texts again costs less than a shuffle of every copy's set.
    # The keys of the join serve for leaving out repeated rows too, so sets are shuffled once.
    sets = chosen.join(_with_sets(docs, bitmap(chosen, "node")).withColumnRenamed("doc_id", "node").drop("n_shingles"), ["node", "set_key"])
    sets = sets.dropDuplicates(["node", "set_key"]).select("node", "size", "sketch", "shingles")
    sets = materialize(sets, "distinct-sets")

    pieces = materialize(set_pieces(sets), "shingle-fragments")

    leading = materialize(leading_shingles(sets), "leading-shingles")
    # A hub for each shingle and range of sizes; sets meet that of their own range and of the next.
    span = F.floor(F.log(F.col("size").cast("double")) / HUB_SPAN)
    hubs = leading.groupBy("shingle", span.alias("span")).agg(F.min("node").alias("b"))
    spans = leading.select("shingle", F.col("node").alias("a"), F.explode(F.array(span, span + 1)).alias("span"))
    pairs = spans.join(hubs, ["shingle", "span"]).where(F.col("a") != F.col("b"))
    a, b = (sets.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("size", "sketch")]) for x in "ab")
    # Sets that share a common shingle by chance go before any of their members are sent.
    pairs = pairs.select("a", "b").distinct().join(a, "a").join(b, "b").where(_sketches_agree()).select("a", "b").distinct()
    pairs = materialize(pairs, "hub-pairs")
    links = materialize(linked(pairs, pieces), "hub-links")

    reached = connected_components(links).withColumnRenamed("component", "group")
    placed = leading.join(reached, "node", "left").withColumn("group", F.coalesce("group", "node"))
    placed = materialize(placed, "placed-shingles")
    split = materialize(placed.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"))
                        .where("low < high").select("shingle"), "split-shingles")
    open_ = materialize(placed.join(split, "shingle", "left_semi").join(sets.select("node", "sketch"), "node"), "open-shingles")
    a, b = (open_.select("shingle", *[F.col(c).alias(f"{c}_{x}") for c in ("node", "size", "left", "group", "sketch")]) for x in "ab")
    possible = (F.col("group_a") < F.col("group_b")) & _can_link("a", "b") & _sketches_agree()
    rest = a.join(b, "shingle").where(possible)
    rest = rest.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    links = links.unionByName(linked(materialize(rest, "open-pairs"), pieces)).unionByName(same)

    found = materialize(connected_components(links), "near-duplicate-groups")
    return counted.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without near duplicates: of each component the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document and stay or go together; rows
    without one stay.
    """
    copies = near_duplicates(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")
