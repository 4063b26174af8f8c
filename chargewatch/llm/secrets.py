"""Secrets in documents: known patterns and strings of high entropy.

Everything runs as DataFrame expressions.  Texts are scanned once; only the
lengths and texts of matches travel on, and running sums over the parts between
them give their places in code points.

Patterns find assignments such as ``token = "..."``, access keys and long hex
strings.  Other credentials are found by entropy.  A window slides over each
candidate string, a run of one character class; the counts of its characters
are updated for the one that enters and the one that leaves, and with them the
Shannon entropy.  A candidate counts if any window reaches the limit of its
class, unless the allow-list knows it as harmless.  Random keys of few different
characters have less entropy, so narrow classes have lower limits.  Words reach
these limits too; it is the allow-list that tells them from keys, by where their
digits and capitals stand.  A key that happens to be built like words, as one
without digits often is, passes for words.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargewatch.sinks.versioned import materialize

# Kind: pattern, group that holds the secret, least length of that group.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
WINDOW = 20
# Kind: characters of the class, least entropy of a window in bits per character.
# Of random windows, fewer than 1 in 200 stay below the limit of their class.
CLASSES = {
    "entropy_hex": ("0123456789abcdefABCDEF", 2.8),
    "entropy_lower": ("abcdefghijklmnopqrstuvwxyz0123456789", 3.2),
    "entropy_upper": ("ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 3.2),
    "entropy_text": ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", 3.5),
}
# Candidates that are no secrets whatever their entropy.
ALLOWED = (
    # Words, numbers and words that end in a number, alone or as parts of paths, slugs and
    # identifiers: no part of 6 characters or more has a letter after a digit, or
    # three capitalized words in a row with only one or two small letters each.
    r"^(?!(.*[+/_-])?(?=[A-Za-z0-9]{6})[A-Za-z0-9]*([0-9][A-Za-z]|([A-Z]{1,4}[a-z]{1,2}){3}[A-Z]))",
    r"(?i)^[a-z/_-]*[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",  # UUIDs
    r"(?i)example|sample|placeholder|abcdefghijklm|0123456789",  # documentation
)
KINDS = [*PATTERNS, *CLASSES]
# Every match but an assignment holds a run of 20 such characters.  Looking for
# its start alone spares most texts the other scans.
_FOUND = "array<struct<kind:int,i:int,gap:int,length:int,valid:boolean,found:string>>"
_LONG_RUN = r"(?:^|[^A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20}"
MASK = "[secret]"
SECRETS = "array<struct<kind:string,start:bigint,end:bigint>>"


def peak_entropy(text: Column, letters: str) -> Column:
    """The highest entropy of any ``WINDOW`` consecutive characters of ``text``, 0 if it is shorter."""

    def term(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n.cast("double"))).otherwise(0.0)

    def state(codes: Column, counts: Column, total: Column, peak: Column) -> Column:
        return F.struct(codes.alias("codes"), counts.alias("counts"), total.alias("total"), peak.alias("peak"))

    def slide(s: Column, i: Column) -> Column:
        # A character enters; beyond the first window the one at its start leaves.
        comes, goes = F.get(s["codes"], i), F.when(i >= WINDOW, F.get(s["codes"], i - WINDOW)).otherwise(-1)
        counts = F.transform(s["counts"], lambda n, k: n + (k == comes).cast("int") - (k == goes).cast("int"))
        more, less = F.get(s["counts"], comes), F.get(s["counts"], goes)
        gained = term(more + 1) - term(more) - F.when(goes >= 0, term(less) - term(less - 1)).otherwise(0.0)
        total = s["total"] + F.when(comes == goes, 0.0).otherwise(gained)
        entropy = math.log2(WINDOW) - total / WINDOW
        return state(s["codes"], counts, total, F.when(i >= WINDOW - 1, F.greatest(s["peak"], entropy)).otherwise(s["peak"]))

    codes = F.transform(F.split(text, ""), lambda c: F.instr(F.lit(letters), c) - 1)
    start = state(codes, F.array_repeat(F.lit(0), len(letters)), F.lit(0.0), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(0), F.length(text) - 1), start, slide, lambda s: s["peak"])


def _matches(kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """All matches of a pattern: how many characters lie between it and the match before, its length and text."""
    parts = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(0)).alias("found"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)).alias("secret"),
        F.split("text", pattern, -1).alias("between"),
    )
    place = F.transform(parts, lambda m, i: F.struct(
        F.lit(KINDS.index(kind)).alias("kind"), i.alias("i"), F.length(m["between"]).alias("gap"),
        F.length(m["found"]).alias("length"), (F.length(m["secret"]) >= least).alias("valid"), m["found"].alias("found"),
    ))
    text = F.col("text")
    possible = text.contains("=") | text.contains(":") if kind == "assign" else F.col("long_run")
    return F.when(possible & text.rlike(pattern), place).otherwise(F.array().cast(_FOUND))


def _scan(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``matches`` of every row."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("long_run", F.col("text").rlike(_LONG_RUN))
    found = [_matches(kind, *rule) for kind, rule in PATTERNS.items()]
    for kind, (letters, _) in CLASSES.items():
        found.append(_matches(kind, "[" + letters.replace("-", r"\-") + "]{%d,}" % WINDOW))
    return materialize(texts.select("doc_id", F.xxhash64("text").alias("text_key"), F.concat(*found).alias("matches")), "secret-matches")


def _spans(scanned: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``kind`` (its number), ``start`` and ``end`` of every secret."""
    key = ["doc_id", "text_key"]
    rows = scanned.where(F.size("matches") > 0).dropDuplicates(key).select(*key, F.inline("matches")).where(F.col("found").isNotNull())
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy(*key, "kind").orderBy("i"))
    rows = rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length")).where("valid")

    # Of the other candidates, those that overlap a pattern's match are reported already.
    known = F.col("kind") < len(PATTERNS)
    here = Window.partitionBy(*key).orderBy("start")
    before = F.max(F.when(known, F.col("end"))).over(here.rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(known, F.col("start"))).over(here.rangeBetween(0, Window.unboundedFollowing))
    apart = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
    rows = rows.withColumns({"before": before, "after": after}).where(known | apart)
    secret = known
    harmless = F.lit(False)
    for pattern in ALLOWED:
        harmless = harmless | F.col("found").rlike(pattern)
    for kind, (letters, least) in CLASSES.items():
        hot = F.when((F.col("kind") == KINDS.index(kind)) & ~harmless, peak_entropy(F.col("found"), letters) >= least)
        secret = secret | F.coalesce(hot, F.lit(False))
    # A run of a narrow class can lie inside one of a wider class; the outermost is the secret.
    earlier = Window.partitionBy(*key).orderBy("start", F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.where(secret).withColumn("reach", F.coalesce(F.max(F.when(~known, F.col("end"))).over(earlier), F.lit(0)))
    return rows.where(known | (F.col("reach") < F.col("end"))).select(*key, "kind", "start", "end")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``secrets`` (kind, start and end in code
    points, in order of start and kind) for every row.

    A null text counts as empty.  Rows that repeat a ``doc_id`` are judged each
    by its own text.  Other columns are ignored.
    """
    scanned = _scan(docs)
    ordered = F.sort_array(F.collect_list(F.struct("start", "kind", "end")))
    spans = _spans(scanned).groupBy("doc_id", "text_key").agg(ordered.alias("places")).toDF("d", "t", "places")
    names = F.array(*map(F.lit, KINDS))
    secrets = F.transform("places", lambda p: F.struct(F.get(names, p["kind"]).alias("kind"), p["start"].alias("start"), p["end"].alias("end")))
    same = scanned["doc_id"].eqNullSafe(spans["d"]) & (scanned["text_key"] == spans["t"])
    return scanned.select("doc_id", "text_key").join(spans, same, "left").select(
        "doc_id", "text_key", F.coalesce(secrets, F.array().cast(SECRETS)).alias("secrets")
    )


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``MASK`` in place of every secret, and ``n_chars``, if there is one, to match.

    Rows without secrets stay as they are.
    """
    rows = Window.partitionBy("doc_id", "text_key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    # Text is kept from where all earlier secrets end to where the next one starts.
    spans = _spans(_scan(docs)).withColumn("from", F.coalesce(F.max("end").over(rows), F.lit(0)))
    kept = F.collect_list(F.when(F.col("start") >= F.col("from"), F.struct("from", "start")))
    spans = spans.groupBy("doc_id", "text_key").agg(F.sort_array(kept).alias("kept"), F.max("end").alias("last"))
    text, found = docs["text"], spans["last"].isNotNull()
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    masked = F.concat(
        F.array_join(F.transform(spans["kept"], lambda k: F.concat(cut(k["from"], k["start"]), F.lit(MASK))), ""),
        cut(spans["last"], F.length(text)),
    )
    new = {"text": masked, "n_chars": F.length(masked)}
    columns = [F.when(found, new[f.name]).otherwise(docs[f.name]).cast(f.dataType).alias(f.name) if f.name in new else docs[f.name]
               for f in docs.schema]
    same = docs["doc_id"].eqNullSafe(spans["doc_id"]) & (F.xxhash64(F.coalesce(text, F.lit(""))) == spans["text_key"])
    return docs.join(spans, same, "left").select(*columns)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table: counts per pattern and the places of all."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    shown = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    patterns = F.filter("secrets", lambda s: s["kind"].isin(*PATTERNS))
    return found.select(
        "doc_id",
        *[F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(F.array_join(F.transform(patterns, shown), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("secrets", shown), ",").alias("spans"),
    )
