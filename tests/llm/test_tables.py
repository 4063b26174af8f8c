"""The jobs that read whole tables: names, types and digests of their columns, against plain Python."""

import collections
import hashlib
import math
import random
import re

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from chargewatch.llm import bpe, decontaminate, repeats, secrets
from tests.llm.conftest import PASSAGE, prose


def sha256(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def counted(df):
    return collections.Counter(tuple(row) for row in df.collect())


@pytest.fixture(scope="module")
def tables(spark, docs, tmp_path_factory):
    """A folder with ``documents``, ``benchmark`` and ``labels``."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(10, PASSAGE), (9, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_token_digests(spark, tables, rows):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    want = collections.Counter()
    for i, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        want[(i, len(ids), sha256(" ".join(map(str, ids))), sha256(tokenizer.decode(ids, skip_special_tokens=False)))] += 1
    got = bpe.document_tokens(spark, tables)
    assert got.dtypes == [("doc_id", "bigint"), ("n_tokens", "bigint"), ("ids_sha256", "string"), ("decoded_sha256", "string")]
    assert counted(got) == want


def test_repeat_digests(spark, tables, rows):
    raw = [(i, (text or "").encode()) for i, text in rows]
    windows = collections.Counter(text[k : k + 400] for _, text in raw for k in range(len(text) - 399))
    want = collections.Counter()
    for i, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if windows[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, x in zip(text, gone) if not x)
        want[(i, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha256(kept))] += 1
    got = repeats.document_repeats(spark, tables)
    assert [t for _, t in got.dtypes] == ["bigint"] * 4 + ["string"]
    assert got.columns == ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
    assert counted(got) == want


def test_benchmark_digests(spark, tables, rows):
    got = decontaminate.benchmark_overlap(spark, tables)
    assert got.dtypes == [("doc_id", "bigint"), ("n_words", "bigint"), ("n_hit", "bigint"), ("n_items", "bigint"),
                          ("items_sha256", "string"), ("contaminated", "boolean")]
    assert got.count() == len(rows)
    # Ids are ordered as text: 10 comes before 9.
    whole = {i for i, text in rows if PASSAGE in (text or "")}
    found = {r.doc_id: r for r in got.collect()}
    assert whole and {(found[i].n_items, found[i].items_sha256, found[i].contaminated) for i in whole} == {(2, sha256("10,9"), True)}
    assert (found[5].n_words, found[5].n_hit, found[5].items_sha256, found[5].contaminated) == (0, 0, sha256(""), False)


def test_secret_digests(spark, tables, rows):
    got = secrets.document_secrets(spark, tables)
    assert got.dtypes == [("doc_id", "bigint"), *[(f"n_{kind}", "bigint") for kind in ("assign", "access", "hex")],
                          ("base_sha256", "string"), ("spans", "string")]
    assert got.count() == len(rows)
    for row in got.collect():
        spans = [span for span in row.spans.split(",") if span]
        base = [span for span in spans if span.split(":")[0] in ("assign", "access", "hex")]
        assert row.base_sha256 == sha256(",".join(base))
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(kind + ":") for s in base) for kind in ("assign", "access", "hex")]
    assign = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = collections.Counter((i, sum(len(m[1]) >= 6 for m in assign.finditer(text or ""))) for i, text in rows)
    assert counted(got.select("doc_id", "n_assign")) == want


def test_entropy_of_windows(spark):
    # Made-up strings; the highest entropy of any window, counted anew for each.
    letters, pick = "abcdef0123456789", random.Random(5)
    texts = ["".join(pick.choices(letters[: pick.randint(1, 16)], k=pick.randint(1, 70))) for _ in range(60)]

    def entropy(text):
        return -sum(n / len(text) * math.log2(n / len(text)) for n in collections.Counter(text).values())

    n = secrets.WINDOW
    want = [max((entropy(t[k : k + n]) for k in range(len(t) - n + 1)), default=0.0) for t in texts]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = table.select("i", secrets.peak_entropy(F.col("text"), letters).alias("peak")).orderBy("i").collect()
    assert [r.peak for r in got] == pytest.approx(want, abs=1e-9)


def test_pipeline_keeps_clean_texts(spark, tables, rows):
    """Short, repetitive and contaminated texts go, one of each group of copies stays, secrets are masked."""
    got = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, tables).collect()}
    of = {text: i for i, text in reversed(rows)}
    assert of[prose(3, 60)] in got and of[prose(3, 60) + " end"] not in got
    assert not {i for i, text in rows if text is None or len(text.split()) < 20 or PASSAGE in text} & set(got)
