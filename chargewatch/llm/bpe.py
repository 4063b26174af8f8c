"""BPE encoding and decoding of whole texts with reuse of repeated chunks.

A rolling hash over the last few bytes decides where a text is cut, so the same
passage is cut alike wherever it stands, and a chunk that a worker has met in any
document is not encoded again.  A cut may fall inside a word and would change its
tokens there.  Each join is therefore repaired: the stretch around the cut grows
to the next break on either side and is encoded anew as a chunk of its own.  A
break is a space, or a stop or comma after a letter.  There the tokens agree exactly
with those of the whole text, because the tokenizer drops spaces and joins nothing
across a break.  Texts for a tokenizer without that property are encoded whole.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from chargewatch.llm.words import NON_SPACE, RangeHash, TextSlice, slices, table

HASH_BYTES = 3
# Mean distance of cuts.  Short chunks are the ones that come back most.
MEAN_CHUNK_BYTES = 2
# Chunks that a worker remembers before it forgets those that never came back.
KEPT_CHUNKS = 1_000_000

_STOPS = table(b".,;:!?")
_LETTERS = table(bytes(range(65, 91)) + bytes(range(97, 123)))
# Left and right of a break.
_PROBES = [(a, gap + b) for a, b in (("of the", "end."), ("it's", "12"), ("été", "'s"), ("a,", ", b")) for gap in (" ", "\n", "  \t")]
_PROBES += [(a, stop + b) for a in ("end", "it's", "A") for stop in ".,;:!?" for b in ("", " to", "b", "'s", "..")]
# Stands between chunks that are encoded in one call.
_MARK = "\x01"
_CHUNKS_PER_CALL = 256


def _ranges(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``values[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return values[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]


class ChunkEncoder:
    """Encodes slices of texts with one tokenizer, remembering chunks."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.has_breaks = all(self._ids(a + b) == self._ids(a) + self._ids(b) for a, b in _PROBES)
        special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.has_breaks &= not set("".join(special)) & set(" \t\n.,;:!?")
        self.folds_case = all(self._ids(chr(i)) == self._ids(chr(i + 32)) for i in range(65, 91))
        # Special tokens keep their case.  A chunk can hold one only if it has the token's first sign.
        signs = [[c for c in token if c.isascii() and not c.isalnum()][:1] for token in special]
        self.folds_case &= all(signs)
        self.signs = table("".join(c for sign in signs for c in sign).encode())
        self.mark = self._ids(_MARK)
        self.tokens = np.full(self.tokenizer.get_vocab_size(with_added_tokens=True), None, object)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.tokens[i] = token
        self.keys = np.zeros(0, np.uint64)  # sorted; the columns below follow it
        self.starts, self.sizes, self.uses = (np.zeros(0, np.int64) for _ in range(3))
        self.decoded = np.zeros(0, object)
        self.pool = np.zeros(0, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _arrange(self, chosen: np.ndarray) -> None:
        for name in ("keys", "starts", "sizes", "uses", "decoded"):
            setattr(self, name, getattr(self, name)[chosen])

    def _forget(self) -> None:
        again = np.flatnonzero(self.uses > 1)
        self._arrange(again if len(again) < KEPT_CHUNKS // 2 else again[:0])
        self.pool = _ranges(self.pool, self.starts, self.sizes)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def chunk_bounds(self, part: TextSlice, hashed: RangeHash) -> np.ndarray:
        chosen = np.zeros(len(part.data) + 1, bool)
        chosen[part.offsets] = True
        if self.has_breaks:
            breaks = ~NON_SPACE[part.data]
            breaks[1:] |= _STOPS[part.data[1:]] & _LETTERS[part.data[:-1]]
            breaks = np.append(np.flatnonzero(breaks), len(part.data))
            at = np.arange(HASH_BYTES, len(part.data))
            cuts = at[hashed.of(at - HASH_BYTES, at) % np.uint64(MEAN_CHUNK_BYTES) == 0]
            after = np.searchsorted(breaks, cuts)
            chosen[breaks[np.maximum(after - 1, 0)]] = True
            chosen[breaks[after]] = True
        return np.flatnonzero(chosen)

    def _encode_new(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids and the number of ids per text."""
        if not self.has_breaks or len(self.mark) != 1 or any(_MARK in text for text in texts):
            rows = [self._ids(text) for text in texts]
            return np.array([i for row in rows for i in row], np.int32), np.array([len(row) for row in rows], np.int64)
        calls = [f" {_MARK} ".join(texts[i : i + _CHUNKS_PER_CALL]) + f" {_MARK}" for i in range(0, len(texts), _CHUNKS_PER_CALL)]
        rows = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(calls, add_special_tokens=False)]
        ids = np.concatenate(rows) if rows else np.zeros(0, np.int32)
        marks = np.flatnonzero(ids == self.mark[0])
        return ids[ids != self.mark[0]], np.diff(marks, prepend=-1) - 1

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        ids, sizes = self._encode_new(texts)
        ends = np.cumsum(sizes)
        tokens = self.tokens[ids].tolist()
        decoded = np.array([" ".join(tokens[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())] + [None], object)[:-1]
        self.keys = np.concatenate([self.keys, keys])
        self.starts = np.concatenate([self.starts, ends - sizes + len(self.pool)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.uses = np.concatenate([self.uses, np.zeros(len(keys), np.int64)])
        self.decoded = np.concatenate([self.decoded, decoded])
        self._arrange(np.argsort(self.keys))
        self.pool = np.concatenate([self.pool, ids])

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Token ids of all texts, each text's bounds in them, and the decoded texts."""
        if len(self.keys) > KEPT_CHUNKS:
            self._forget()
        hashed = RangeHash(part.data, lower=self.folds_case)
        bounds = self.chunk_bounds(part, hashed)
        hashes = hashed.of(bounds[:-1], bounds[1:])
        if self.folds_case:
            signs = np.append(0, np.cumsum(self.signs[part.data]))[bounds]
            exact = np.flatnonzero(np.diff(signs))
            if len(exact):
                hashes[exact] = RangeHash(part.data).of(bounds[exact], bounds[exact + 1])
        order = np.argsort(hashes)
        fresh = np.ones(len(order), bool)
        fresh[1:] = hashes[order][1:] != hashes[order][:-1]
        found, first = hashes[order][fresh], order[fresh]
        at = np.searchsorted(self.keys, found)
        new = np.append(self.keys, np.uint64(0))[at] != found
        new |= at == len(self.keys)
        raw, at = part.data.tobytes(), first[new]
        self._learn(found[new], [raw[a:b].decode("utf-8") for a, b in zip(bounds[at].tolist(), bounds[at + 1].tolist())])

        slots = np.empty(len(order), np.int64)
        at = np.searchsorted(self.keys, found)
        self.uses[at] += np.diff(np.flatnonzero(np.append(fresh, True)))
        slots[order] = at[np.cumsum(fresh) - 1]
        sizes = self.sizes[slots]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = _ranges(self.pool, self.starts[slots], sizes)
        chunk_of = np.searchsorted(bounds, part.offsets)
        token_bounds = ends[chunk_of]
        if self.tokenizer.decoder is not None:
            rows = [ids[a:b].tolist() for a, b in zip(token_bounds[:-1], token_bounds[1:])]
            return ids, token_bounds, self.tokenizer.decode_batch(rows, skip_special_tokens=False)
        # Without a decoder the tokens are joined by spaces, and so are the chunks.
        full = np.flatnonzero(sizes)
        pieces = self.decoded[slots[full]].tolist()
        at = np.searchsorted(full, chunk_of).tolist()
        return ids, token_bounds, [" ".join(pieces[a:b]) for a, b in zip(at[:-1], at[1:])]


_encoders: dict[int, ChunkEncoder] = {}


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (token ids of the whole text, without special tokens)
    and ``decoded`` (the text those ids stand for) for every row.

    Null and empty texts have no tokens.  Other columns are ignored.
    ``tokenizer_file`` is read once, where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(definition.value)
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = ChunkEncoder(definition.value)
        for batch in batches:
            for part in slices(batch.column("text")):
                ids, bounds, decoded = _encoders[key].encode(part)
                yield pa.record_batch({
                    "doc_id": batch.column("doc_id").slice(part.first, len(part)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)),
                    "decoded": pa.array(decoded, pa.string()),
                })

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, ids array<int>, decoded string")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of the ids and decoded texts of the ``documents`` table."""
    encoded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path())
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
