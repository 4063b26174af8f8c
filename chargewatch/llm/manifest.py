"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

The rows of a group are the leaves of a binary hash tree, and the roots of the
groups are the leaves of a last one.  A tree is stored as aligned subtrees of
``2**HEIGHT`` leaves, one table row each; their roots are the leaves of the next
layer, which is stored the same way, until one subtree is left.  No task ever
holds more than one subtree.

Inside a row the digests lie in the van Emde Boas order: the tree is cut at half
its height, the top part comes first, then the bottom parts from left to right,
each laid out by the same rule.  A walk from a leaf to the root then touches few
memory blocks whatever their size.  ``address`` computes where a node lies; it
serves both building and reading.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from chargewatch.sinks.versioned import materialize

HEIGHT = 12
# A level without a sibling has the digest ''; the node is then hashed alone.
STEP = pa.struct([("left", pa.bool_()), ("digest", pa.string())])
PATH = ArrayType(StructType([StructField("left", BooleanType()), StructField("digest", StringType())]))


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of one ``depth`` lie in a stored tree of ``levels`` levels."""
    at, index = np.zeros(len(index), np.int64), np.asarray(index, np.int64)
    while levels > 1:
        top = levels // 2
        if depth < top:
            levels = top
            continue
        below, bottom = depth - top, levels - top
        at += (1 << top) - 1 + (index >> below) * ((1 << bottom) - 1)
        index, depth, levels = index & ((1 << below) - 1), below, bottom
    return at


def _climb(size: int, height: int) -> int:
    """Levels between the leaves of a subtree and its root, in a tree of ``size`` leaves."""
    return min(height, (size - 1).bit_length())


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in their ``tree`` (from 0, by ``order``, nulls first) and the tree's ``size``.

    Rows are sorted into ranges, and a range starts where the ranges before it end,
    so a tree may hold any share of the rows.
    """
    spread = rows.repartitionByRange("tree", *order).withColumn("range", F.spark_partition_id())
    spread = materialize(spread, "manifest-leaves")
    counts = spread.groupBy("tree", "range").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    starts = counts.select(
        "tree", "range", F.sum("n").over(whole).alias("size"),
        (F.sum("n").over(whole.orderBy("range")) - F.col("n")).alias("start"),
    )
    here = F.row_number().over(Window.partitionBy("tree", "range").orderBy(*order)) - 1
    placed = spread.withColumn("place", here.cast("long")).join(starts, ["tree", "range"])
    return placed.withColumn("place", F.col("place") + F.col("start")).drop("range", "start")


def store(leaves: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The layers of all trees, lowest first, from leaves with ``tree``, ``place``, ``size`` and ``digest``.

    Each row is a stored subtree: ``tree``, ``block`` (its number in the layer),
    ``size`` (leaves of the whole tree in this layer), ``nodes`` and ``root``.
    """
    levels = height + 1

    def build(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows.column("size")[0].as_py()
        nodes = np.zeros(((1 << levels) - 1, 32), np.uint8)
        level = rows.column("digest").to_pylist()
        for up in range(_climb(size, height) + 1):
            if up:
                level = [hashlib.sha256("".join(level[i : i + 2]).encode()).hexdigest() for i in range(0, len(level), 2)]
            at = address(levels, height - up, np.arange(len(level)))
            nodes[at] = np.frombuffer(bytes.fromhex("".join(level)), np.uint8).reshape(-1, 32)
        return pa.table({"tree": rows.column("tree")[:1], "block": pa.array([rows.column("place")[0].as_py() >> height]),
                         "size": pa.array([size]), "nodes": pa.array([nodes.tobytes()]), "root": pa.array(level)})

    layers, rows = [], leaves.select("tree", "place", "size", "digest")
    while True:
        blocks = rows.groupBy("tree", F.shiftright("place", height)).applyInArrow(
            build, "tree string, block long, size long, nodes binary, root string")
        layers.append(materialize(blocks, "manifest-blocks"))
        high = layers[-1].where(F.col("size") > (1 << height))
        if high.isEmpty():
            return layers
        rows = high.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / (1 << height)).alias("size"),
                           F.col("root").alias("digest"))


def tree_roots(layers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """``tree`` and ``digest`` of the root of every tree."""
    tops = [layer.where(F.col("size") <= (1 << height)).select("tree", F.col("root").alias("digest")) for layer in layers]
    out = tops[0]
    for top in tops[1:]:
        out = out.unionByName(top)
    return out


def with_paths(leaves: DataFrame, layers: list[DataFrame], height: int = HEIGHT) -> DataFrame:
    """``leaves`` with ``path``: the siblings met on the way from each leaf to its tree's root."""
    levels = height + 1

    def read(rows: pa.Table, block: pa.Table) -> pa.Table:
        size, place = block.column("size")[0].as_py(), rows.column("place").to_numpy()
        start = block.column("block")[0].as_py() << height
        raw = block.column("nodes")[0].as_py()
        above = block.column("above")[0].as_py() or []
        at, left = [], []
        for up in range(_climb(size, height)):
            other = (place - start >> up) ^ 1
            there = other < -(-min(size - start, 1 << height) >> up)
            at.append(np.where(there, address(levels, height - up, other), -1))
            left.append(other < place - start >> up)
        used, where = np.unique(np.array(at, np.int64).reshape(-1, len(place)).T, return_inverse=True)
        names = ["" if i < 0 else raw[32 * i : 32 * i + 32].hex() for i in used.tolist()]
        where = np.hstack([where.reshape(len(place), -1), np.tile(len(names) + np.arange(len(above)), (len(place), 1))])
        left = np.hstack([np.array(left, bool).reshape(-1, len(place)).T, np.tile([s["left"] for s in above], (len(place), 1)).astype(bool)])
        digests = pa.array(names + [s["digest"] for s in above], pa.string()).take(pa.array(where.ravel().astype(np.int64)))
        steps = pa.StructArray.from_arrays([pa.array(left.ravel()), digests], fields=list(STEP))
        bounds = np.arange(len(place) + 1) * where.shape[1]
        return rows.drop_columns("block").append_column("path", pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), steps))

    above = None
    for layer, rows in reversed(list(zip(layers, [leaves, *layers[:-1]]))):
        if rows is not leaves:
            rows = rows.where(F.col("size") > (1 << height)).select("tree", F.col("block").alias("place"))
        path = F.lit(None).cast(PATH)
        if above is None:
            layer = layer.withColumn("above", path)
        else:
            layer = layer.join(above.select("tree", F.col("place").alias("block"), F.col("path").alias("above")), ["tree", "block"], "left")
        rows = rows.withColumn("block", F.shiftright("place", height))
        schema = StructType([f for f in rows.schema if f.name != "block"] + [StructField("path", PATH)])
        above = rows.groupBy("tree", "block").cogroup(layer.groupBy("tree", "block")).applyInArrow(read, schema)
    return above


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and the siblings on its path lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda node, step: F.sha2(
        F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, step["digest"])), 256))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row: each value as ``<bytes>:<text>``, null as ``-``."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]), 256)


def prove(rows: DataFrame, order: Sequence[str], height: int = HEIGHT) -> DataFrame:
    """``rows`` with ``subroot`` (of their tree), ``root`` (of the dataset) and ``path`` (from leaf to root).

    ``rows`` has ``tree`` (never null; trees are ordered by it), ``digest`` and the
    ``order`` columns, nulls first.  Other columns are kept, but for those named like
    the three new ones.  Equal rows are leaves of their own.  An empty table gives an
    empty result.
    """
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    by = [f"order_{i}" for i in range(len(order))]
    leaves = rows.select("tree", "digest", *[F.col(c).alias(b) for c, b in zip(order, by)], F.struct(*kept).alias("row"))
    leaves = materialize(numbered(leaves, by), "manifest-places")
    layers = store(leaves, height)
    tops = materialize(numbered(tree_roots(layers, height).select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"]),
                       "manifest-tops")
    last = store(tops, height)
    root = tree_roots(last, height).select("tree", F.col("digest").alias("root"))
    tops = with_paths(tops, last, height).join(root, "tree").select(
        F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("last"))
    found = with_paths(leaves, layers, height).join(tops, "tree")
    return found.select("row.*", "subroot", "root", F.concat("path", "last").alias("path"))


COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for every row of the ``documents`` table, one tree per language, and what they say
    about a copy in which some rows have another ``n_chars``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(*COLUMNS)
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 0, F.lit(False))
    rows = docs.select(
        "doc_id", F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree"),
        row_digest([F.col(c) for c in COLUMNS]).alias("digest"),
        row_digest([F.col(c) + changed.cast("long") if c == "n_chars" else F.col(c) for c in COLUMNS]).alias("seen"),
    )
    found = prove(rows, ["doc_id", "digest"]).withColumn("folded_root", folded("seen", "path"))
    return found.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(F.concat_ws("", F.transform("path", lambda step: step["digest"])), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"),
    )
