import hashlib
import zlib

import numpy as np
import pytest

from chargewatch.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """Root and, per leaf, the list of its siblings with their side."""
    level, paths, groups = list(leaves), [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        for i, members in enumerate(groups):
            other = i ^ 1
            for m in members:
                paths[m].append((other < i, level[other] if other < len(level) else ""))
        level = [sha(*level[i : i + 2]) for i in range(0, len(level), 2)]
        groups = [sum(groups[i : i + 2], []) for i in range(0, len(groups), 2)]
    return level[0], paths


def plain_manifest(rows):
    """The same columns as ``document_manifest``, computed row by row."""
    def leaf(row):
        return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])

    trees = {}
    for row in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(row[2], []).append(row)
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {name: plain_tree([leaf(r) for r in trees[name]]) for name in names}
    root, last = plain_tree([tops[name][0] for name in names])
    out = {}
    for name, above in zip(names, last):
        subroot, paths = tops[name]
        for row, path in zip(trees[name], paths):
            path = path + above
            seen = list(row)
            if zlib.crc32(str(row[0]).encode()) % 7 == 0 and row[3] is not None:
                seen[3] += 1
            node = leaf(seen)
            for left, other in path:
                node = sha(other, node) if left else sha(node, other)
            out[row[0]] = (row[0], leaf(row), subroot, root, sha(*[d for _, d in path]), node, node == root)
    return out


@pytest.mark.parametrize("levels", range(1, 9))
def test_addresses_are_a_permutation_with_whole_subtrees_together(levels):
    at = np.concatenate([manifest.address(levels, d, np.arange(1 << d)) for d in range(levels)])
    assert sorted(at) == list(range(2**levels - 1))
    top = levels // 2
    for r in range(1 << top if levels > 1 else 0):
        below = np.concatenate([manifest.address(levels, top + d, (r << d) + np.arange(1 << d)) for d in range(levels - top)])
        assert below.max() - below.min() == len(below) - 1


def test_documents_match_a_plain_tree(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    want = plain_manifest([tuple(r) for r in docs.select(*manifest.COLUMNS).collect()])
    found = manifest.document_manifest(spark, sf_small)
    assert found.dtypes == [(c, "string") if c not in ("doc_id", "verified") else (c, {"doc_id": "bigint", "verified": "boolean"}[c])
                            for c in ("doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified")]
    assert {r[0]: tuple(r) for r in found.collect()} == want
    assert len({v[6] for v in want.values()}) == 2


@pytest.mark.parametrize("sizes", [(1,), (1, 2, 3), (4, 5, 17), (16, 64, 65, 9)])
def test_small_blocks_recurse_over_their_roots(spark, sizes):
    rows = [(f"t{t}", i, sha(str(t), str(i)), "x", "y", 1, "z") for t, n in enumerate(sizes) for i in range(n)]
    leaves = spark.createDataFrame(rows, "tree string, id long, digest string, block string, above string, size int, root string").repartition(3)
    found = manifest.prove(leaves, ["id"], height=2).withColumn("again", manifest.folded("digest", "path")).collect()
    trees = [plain_tree([r[2] for r in rows if r[0] == f"t{t}"]) for t in range(len(sizes))]
    root, last = plain_tree([t[0] for t in trees])
    assert len(found) == len(rows)
    for r in found:
        t = int(r["tree"][1:])
        assert r["root"] == r["again"] == root and r["subroot"] == trees[t][0]
        assert [tuple(s) for s in r["path"]] == trees[t][1][r["id"]] + last[t]


def test_nulls_repeats_and_empty_tables(spark):
    rows = [(None, "a"), (1, "a"), (1, "a"), (2, None)]
    docs = spark.createDataFrame(rows, "id long, text string")
    leaves = docs.select("id", manifest.row_digest([docs["id"], docs["text"]]).alias("digest")).selectExpr("'' AS tree", "*")
    found = manifest.prove(leaves, ["id", "digest"]).withColumn("again", manifest.folded("digest", "path")).collect()
    root, _ = plain_tree([sha("-", "1:a"), sha("1:1", "1:a"), sha("1:1", "1:a"), sha("1:2", "-")])
    assert [r["again"] for r in found] == [root] * 4 == [r["root"] for r in found]
    assert manifest.prove(leaves.where("false"), ["id", "digest"]).collect() == []
