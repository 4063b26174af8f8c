"""Operators with one right answer, against plain Python over the same rows."""

import base64
import collections
import hashlib
import random
import re
import string
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargewatch.llm import archives, bitmaps, bpe, decontaminate, globs, ngram_join, quality, repeats, secrets
from chargewatch.sinks.versioned import work_root
from tests.llm.conftest import PASSAGE, prose


def counted(df, *columns):
    return collections.Counter(tuple(row) for row in df.select(*columns).collect())


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_bpe_agrees_with_whole_texts(docs, rows, no_docs):
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    got = {(r.doc_id, tuple(r.ids), r.decoded) for r in bpe.encode_documents(docs, bpe.tokenizer_path()).collect()}
    ids = {i: tokenizer.encode(text or "", add_special_tokens=False).ids for i, text in rows}
    assert got == {(i, tuple(x), tokenizer.decode(x, skip_special_tokens=False)) for i, x in ids.items()}
    assert bpe.encode_documents(no_docs, bpe.tokenizer_path()).count() == 0


def test_special_tokens_keep_their_case(spark):
    # Made-up texts with a special token and the same letters in capitals, in both orders.
    texts = ["one <|endoftext|> two <|ENDOFTEXT|> One", "one <|ENDOFTEXT|> two <|endoftext|> One"]
    tokenizer = Tokenizer.from_file(bpe.tokenizer_path())
    want = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(texts)}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    assert {r.doc_id: r.ids for r in bpe.encode_documents(docs, bpe.tokenizer_path()).collect()} == want


def test_near_duplicates(docs, rows, no_docs):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {tuple(r) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in sets}
    assert {r.doc_id for r in ngram_join.keep_one_of_each(docs).collect()} == set(group.values())
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_benchmark_passages(spark, docs, rows, no_docs):
    items = [(1, PASSAGE), (2, "two"), (3, None), (4, ""), (5, prose(8, 9)), (5, prose(8, 9)), (6, " ".join(PASSAGE.split()[20:34]))]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    windows = collections.defaultdict(set)
    for item, text in items:
        words = find(text)
        n = min(10, len(words))
        for k in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[k : k + n])].add(str(item))
    want = collections.Counter()
    for i, text in rows:
        words, hit, named = find(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k : k + n])):
                    hit.update(range(k, k + n))
                    named |= found
        want[(i, len(words), len(hit), ",".join(sorted(named)))] += 1
    table = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.contaminated_words(docs, table)
    assert counted(got, "doc_id", "n_words", "n_hit", F.array_join("item_ids", ",")) == want
    clean = {i for i, _, hit, _ in want if not hit}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, table).collect()} == clean
    assert decontaminate.contaminated_words(docs, table.where("false")).where("n_hit > 0").count() == 0
    assert decontaminate.contaminated_words(no_docs, table).count() == 0


def test_quotes_of_an_items_end(spark):
    # Made-up items; each document quotes only the last words of one, alone or inside other text.
    items = [(i, prose(1000 + i, 60)) for i in range(150)]
    quotes = [" ".join(text.split()[-10 - i % 5 :]) for i, text in items]
    texts = quotes + [f"{prose(2000 + i, 30)} {quote} {prose(3000 + i, 30)}" for i, quote in enumerate(quotes)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontaminate.contaminated_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    got = {r.doc_id: (r.n_hit, r.item_ids) for r in found.collect()}
    assert got == {i: (10 + i % 150 % 5, [str(i % 150)]) for i in range(300)}


def test_quality_counts(docs, rows, no_docs):
    want = collections.Counter()
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = collections.Counter(tuple(words[k : k + 8]) for k in range(len(words) - 7))
        again = {j for k in range(len(words) - 7) if grams[tuple(words[k : k + 8])] > 1 for j in range(k, k + 8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        want[(i, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again), failed, not failed)] += 1
    assert counted(quality.quality_verdicts(docs, None), "doc_id", *quality.COUNTS, "base_failed", "kept") == want
    assert quality.keep_good(docs, None).count() == sum(n for row, n in want.items() if row[-1])
    assert quality.quality_verdicts(no_docs, None).count() == 0


def test_secret_patterns(docs, rows, no_docs):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    want = set()
    for i, text in rows:
        text = text or ""
        want |= {(i, "assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 6}
        want |= {(i, "access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20}
        want |= {(i, "hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24}
        if "Zx9K" in text:
            want.add((i, "entropy_text", 4, 28))
    found = secrets.find_secrets(docs)
    assert found.count() == len(rows)
    assert {tuple(r) for r in found.select("doc_id", F.inline("secrets")).collect()} == want
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert all(masked[i] == text for i, text in rows if i not in {w[0] for w in want})
    assert masked[[i for i, text in rows if "Zx9K" in (text or "")][0]] == "key [secret] ok"
    assert secrets.find_secrets(no_docs).count() == secrets.mask_secrets(no_docs).count() == 0


def test_keys_without_a_keyword(spark):
    # Made-up keys: random characters of each alphabet and length.
    lower, upper, digits = string.ascii_lowercase, string.ascii_uppercase, string.digits
    alphabets = {"hex": digits + "ABCDEF", "base32": upper + "234567", "base36": lower + digits, "base64url": upper + lower + digits + "-_"}
    kinds = [(name, n) for name in alphabets for n in (20, 23, 24, 32, 35)]
    pick = random.Random(11)
    keys = [(kind, "".join(pick.choices(alphabets[kind[0]], k=kind[1]))) for kind in kinds for _ in range(500)]
    clean = [
        "internationalization", "Donaudampfschifffahrtsgesellschaft", "convertToStringArrayList2", "12345678901234567890123", "-" * 20_000,
        "com/en/products/category-12/page_3", "2024-01-02T10-30-00-report", "550e8400-e29b-41d4-a716-446655440000", "MAX_RETRY_COUNT_PER_HOST_2", "z1" * 30, "valueIsInRangeOfValues", "A" * 100_000,
    ]
    texts = [f"see {key} there" for _, key in keys] + [f"see {text} there" for text in clean]
    found = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in found.collect()}
    hits = collections.Counter(kind for i, (kind, key) in enumerate(keys) if spans[i] == [(4, 4 + len(key))])
    assert {kind: hits[kind] for kind in kinds if hits[kind] < 475} == {}
    assert [text[:40] for i, text in enumerate(clean, len(keys)) if spans[i]] == []


def test_repeated_passages(docs, rows, no_docs):
    raw = [(i, (text or "").encode()) for i, text in rows]
    windows = collections.Counter(text[k : k + 400] for _, text in raw for k in range(len(text) - 399))
    want = collections.Counter()
    for i, text in raw:
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if windows[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\1" * 400
        runs = len(re.findall(b"\1+", bytes(gone)))
        want[(i, len(text), sum(gone), runs, hashlib.sha1(bytes(b for b, x in zip(text, gone) if not x)).hexdigest())] += 1
    assert counted(repeats.remove_repeats(docs), "doc_id", "n_bytes", "n_removed", "n_spans", F.sha1("kept")) == want
    assert repeats.remove_repeats(no_docs).count() == 0


def test_archives_round_trip(spark):
    pages = [(3, "http://a/\r\nb", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "x", None), (4, "y", ""), (5, "z", "big " * 300_000), (None, "n", "alone"), (1, None, "<p>é</p>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    paths = archives.archive_pages(table, f"{work_root(spark)}/archive-test")
    got = collections.Counter(
        (r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in archives.read_archives(paths).collect())
    first = {"<p>é</p>": 1, "": 2}
    want = collections.Counter()
    for page, _, html in pages:
        payload = (html or "").encode()
        refers_to = first.get(html or "", page) if first.get(html or "", page) != page else None
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        want[(page, len(payload), digest, refers_to, None if refers_to else payload)] += 1
    assert got == want
    assert archives.read_archives(archives.archive_pages(table.where("false"), f"{work_root(spark)}/archive-test")).count() == 0


@pytest.mark.parametrize("url, rule, verdict", [
    ("http://WWW.Example.com/en/1?q", "www.example.com/en/", "allow"), ("https://a.example.com/en/", "example.com/en/", "block"),
    ("https://badexample.com/en/", "com/", "allow"), ("http://x.net/es/#a", "net/es/", "block"), ("http://x.org/a.com/en/", None, "allow"),
    ("http://example.com", None, "allow"), ("example.com/en/", None, "allow"), (None, None, "allow"), ("", None, "allow"),
    ("http://x.org/login", None, "block"), ("http://x.org/" + "a" * 5000 + ".exe", None, "block"),
])
def test_url_rules(spark, url, rule, verdict):
    row = globs.judge_urls(spark.createDataFrame([(1, url, "x")], "page_id long, url string, rule string")).first()
    assert (row.rule, row.verdict) == (rule, verdict)


def test_anchors_of_many_texts_take_little_memory():
    texts = [prose(i, 300) for i in range(2000)]
    batch = pa.record_batch({"text_key": pa.array(range(len(texts)), pa.int64()), "text": texts})
    tracemalloc.start()
    found = {key for rows in repeats.anchor_batches([batch]) for key in rows.column("text_key").to_pylist()}
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == set(range(len(texts)))
    assert peak < 50_000_000


def test_only_texts_with_repeats_go_through_python(spark, docs):
    plan = repeats.remove_repeats(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1
    keys = [0, 1, -1, 63, 64, -(2**63), 2**63 - 1, 2**24 + 5, 12345678901]
    rows = spark.createDataFrame([(k,) for k in keys], "id long")
    found = bitmaps.one_row(rows.where("id < 60"), "id")
    # -1 and the largest number share their low bits, as do the smallest number and 0.
    assert {r.id for r in bitmaps.among(rows, "id", found).collect()} == {0, 1, -1, -(2**63), 2**63 - 1}
    assert {r.id for r in bitmaps.among(rows, "id", found, "left_anti").collect()} == {63, 64, 2**24 + 5, 12345678901}
