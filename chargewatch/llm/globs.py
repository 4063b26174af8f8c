"""URL rules as one bit-parallel wildcard automaton.

All glob patterns are packed into one row of bits, a bit per pattern position
over as many 64-bit words as needed.  One step per character (shift, mask, keep)
moves all patterns on at once, and numpy takes that step for all URLs of a batch.
``*`` matches any characters; left of a pattern's first ``/`` it stops at ``/``, so
that a host pattern cannot match in the path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargewatch.llm.words import TextSlice, slices

# Host, path prefix, verdict.  A rule covers its host's subdomains; the longest that fits decides.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
# Pages that no rule covers are blocked if they are downloads, log-in or cart pages.
OTHER_BLOCKED = ("*/*.exe", "*/*.zip", "*/*.apk", "*/login*", "*/cart/*", "*/checkout/*")


class Globs:
    """Patterns compiled into masks; ``find`` tells which of them match each text."""

    def __init__(self, patterns: list[str]):
        accept, keep, start, final = [], [], [], []  # a set of bytes, or a bit, per position
        for pattern in patterns:
            raw, head = pattern.encode("utf-8"), True
            start.append(len(accept))
            accept.append(b"")
            keep.append(b"")
            for byte in raw:
                if byte == ord("*"):
                    keep[-1] = bytes(b for b in range(256) if not (head and b == ord("/")))
                else:
                    head = head and byte != ord("/")
                    accept.append(bytes([byte]))
                    keep.append(b"")
            final.append(len(accept) - 1)
        self.words = len(accept) // 64 + 1
        self.moves, self.stays = self._masks(accept), self._masks(keep)
        self.start = np.zeros(self.words, np.uint64)
        for at in start:
            self.start[at // 64] |= np.uint64(1 << at % 64)
        self.final = np.array(final)

    def _masks(self, sets: list[bytes]) -> np.ndarray:
        out = np.zeros((256, self.words), np.uint64)
        for at, members in enumerate(sets):
            out[list(members), at // 64] |= np.uint64(1 << at % 64)
        return out

    def find(self, part: TextSlice) -> np.ndarray:
        """A boolean per text and pattern."""
        sizes = np.diff(part.offsets)
        order = np.argsort(-sizes, kind="stable")
        starts, lengths = part.offsets[:-1][order], sizes[order]
        state = np.tile(self.start, (len(part), 1))
        going = len(part)
        for step in range(int(sizes.max(initial=0))):
            going = int(np.searchsorted(-lengths[:going], -step))  # texts longer than this step
            byte, now = part.data[starts[:going] + step], state[:going]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:going] = (moved & self.moves[byte]) | (now & self.stays[byte])
        found = np.empty((len(part), len(self.final)), bool)
        found[order] = (state[:, self.final // 64] >> (self.final % 64).astype(np.uint64) & np.uint64(1)).astype(bool)
        return found


def judge_urls(pages: DataFrame, rules: tuple = RULES, other: tuple = OTHER_BLOCKED) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every row.

    The host is what follows the first ``://``, in lower case; a null url or one
    without ``://`` has neither host nor path and is allowed.  Fragments and query
    strings are ignored.  Other columns are ignored.
    """
    ranked = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    # With a dot before the host, *.example.com covers the host and its subdomains.
    globs = Globs([f"*.{host}{path}*" for host, path, _ in ranked] + list(other))
    names = np.array([host + path for host, path, _ in ranked] + [None] * (len(other) + 1), object)
    verdicts = np.array([verdict for *_, verdict in ranked] + ["block"] * len(other) + ["allow"], object)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("url")):
                found = np.column_stack([globs.find(part), np.ones(len(part), bool)])
                which = found.argmax(axis=1)
                rows = batch.slice(part.first, len(part))
                yield pa.record_batch({
                    "page_id": rows.column("page_id"), "host": rows.column("host"), "path": rows.column("path"),
                    "rule": pa.array(names[which], pa.string()), "verdict": pa.array(verdicts[which], pa.string()),
                })

    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    url = F.coalesce("url", F.lit(""))
    rows = pages.select(
        "page_id", F.translate(F.regexp_extract(url, parts, 1), upper, lower).alias("host"), F.regexp_extract(url, parts, 2).alias("path")
    )
    return rows.withColumn("url", F.concat(F.lit("."), "host", "path")).mapInArrow(
        read, "page_id long, host string, path string, rule string, verdict string"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL rule verdicts on the ``pages`` table."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))
