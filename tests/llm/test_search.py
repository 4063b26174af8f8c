import math
import re
from collections import Counter

import numpy as np
import pytest

from chargewatch.llm import ranked_search

TERMS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {i: i + 32 for i in range(65, 91)}


def plain_search(docs, items, top=10):
    """Scores every document for every query, in exact integers."""
    texts = [(i, Counter(TERMS.findall((t or "").translate(ASCII_LOWER)))) for i, t in docs if i is not None]
    n_docs, n_terms = sum(1 for _, c in texts if c), sum(sum(c.values()) for _, c in texts)
    df = Counter(t for _, c in texts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, counts in texts:
            score = 0
            for term, times in Counter(TERMS.findall((text or "").translate(ASCII_LOWER))).items():
                if tf := counts.get(term):
                    weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1)))
                    norm = 25 + 75 * sum(counts.values()) * n_docs // n_terms
                    score += times * weight * (1_000_000_000 * tf // (1000 * tf + 8 * norm))
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def found(df):
    return sorted(map(tuple, df.select("item_id", "rank", "doc_id", "score").collect()))


def test_documents_match_a_plain_ranking(spark, sf_small, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUNDLE", 7)
    docs, items = (spark.read.parquet(f"{sf_small}/{t}.parquet") for t in ("documents", "benchmark"))
    want = plain_search(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    got = ranked_search.benchmark_neighbours(spark, sf_small)
    assert got.dtypes[1:] == [("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert found(got) == want and len(want) > 20


def test_odd_rows_and_ties(spark, docs, rows, no_docs):
    # Made-up queries, of which one has no term, one repeats and one is met nowhere.
    queries = [(1, rows[6][1]), (1, rows[6][1]), (2, None), (3, "zzzz qqqq"), (4, "One ONE two été a x"), (5, "İstanbul ſ ab"), (None, "one")]
    items = spark.createDataFrame([(*q, "x", "y") for q in queries], "item_id int, text string, term string, rank string")
    want = plain_search(rows, [q for q in set(queries) if q[0] is not None])
    assert found(ranked_search.search(docs, items)) == want
    assert found(ranked_search.search(no_docs, items)) == found(ranked_search.search(docs, items.where("false"))) == []


@pytest.mark.parametrize("size", [3, 50])
def test_small_blocks_lose_nothing_to_pruning(spark, monkeypatch, size):
    monkeypatch.setattr(ranked_search, "OWNERS", (0.02, 0.1, 0.3))
    monkeypatch.setattr(ranked_search, "BLOCK_DOCS", size)
    random = np.random.default_rng(5)
    rows = [(i, " ".join(f"w{int(w)}" for w in random.zipf(1.3, int(random.integers(1, 60))) if w < 500)) for i in range(400)]
    queries = [(i, rows[i * 7][1]) for i in range(20)]
    got = ranked_search.search(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), 3)
    assert found(got) == plain_search(rows, queries, 3)


def plain_neighbours(rows, step, top=20):
    """Every usable vector compared with every query, in doubles."""
    kept = sorted({(i, tuple(v)) for i, v, *_ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)})
    ids, vectors = np.array([i for i, _ in kept]), np.array([v for _, v in kept], float)
    out = {}
    for i, v in zip(ids, vectors):
        if i % step == 0:
            scores = (vectors * v).sum(axis=1)
            out[int(i)] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:top]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out
