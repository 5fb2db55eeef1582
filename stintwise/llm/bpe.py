"""Byte-level BPE encoding and decoding of text columns.

Each match of the split pattern is encoded by itself.  A minimal perfect hash resolves the
matches that are vocabulary entries as a whole; for the others a heap picks the merges over
a linked list of byte spans, which takes n log n steps for a match of n bytes.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import share
from stintwise.sources.tables import read_table

#: How the vocabulary's tokenizer splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded matches a Python worker remembers at most, and the longest of them in characters.
MEMO_ENTRIES, MEMO_CHARS = 300_000, 40
#: Matches of one text held in memory at a time, and bytes of ids after which a worker hands over its encoded texts.
BLOCK, HANDED_OVER = 1 << 16, 1 << 20
_MASK = (1 << 64) - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: per line a base64 token and its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def _slot(h, shift):
    """Mixes a 64-bit hash with a displacement; works on integers and on unsigned arrays."""
    x = (h + shift * 0x9E3779B97F4A7C15) & _MASK
    x = ((x ^ (x >> 31)) * 0xBF58476D1CE4E5B9) & _MASK
    return x ^ (x >> 29)


class PerfectHash:
    """Minimal perfect hash of a fixed set of byte strings: n keys fill exactly n places.

    Keys are hashed into small groups; each group, largest first, gets the first displacement
    that moves its keys to free places.  Groups of one key name their place directly.
    """

    def __init__(self, keys: list[bytes]):
        n = len(keys)
        self.n_groups = max(1, n // 4)
        hashes = np.array([xxhash.xxh3_64_intdigest(k) for k in keys], dtype=np.uint64)
        group = (hashes % np.uint64(self.n_groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if n else []
        taken = np.zeros(n, dtype=bool)
        place = np.zeros(n, dtype=np.int64)
        shifts = [0] * self.n_groups
        tries = np.arange(64, dtype=np.uint64)
        for own in sorted((m for m in members if len(m) > 1), key=len, reverse=True):
            base = np.uint64(0)
            while True:
                with np.errstate(over="ignore"):
                    x = hashes[own][:, None] + (tries + base) * np.uint64(0x9E3779B97F4A7C15)
                    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
                    at = ((x ^ (x >> np.uint64(29))) % np.uint64(n)).astype(np.int64)
                spread = np.sort(at, axis=0)
                good = ~taken[at].any(axis=0) & (np.diff(spread, axis=0) > 0).all(axis=0)
                if good.any():
                    k = int(np.argmax(good))
                    break
                base += np.uint64(len(tries))
            place[own] = at[:, k]
            taken[at[:, k]] = True
            shifts[int(group[own[0]])] = int(base) + k
        free = iter(np.flatnonzero(~taken).tolist())
        for own in (m for m in members if len(m) == 1):
            place[own[0]] = at = next(free)
            shifts[int(group[own[0]])] = -at - 1
        self.shifts = shifts
        self.keys = [b""] * n
        for k, at in zip(keys, place.tolist()):
            self.keys[at] = k

    def find(self, key: bytes) -> int:
        """Place of ``key``, or -1 if it isn't one of the keys."""
        if not self.keys:
            return -1
        h = xxhash.xxh3_64_intdigest(key)
        shift = self.shifts[h % self.n_groups]
        at = -shift - 1 if shift < 0 else _slot(h, shift) % len(self.keys)
        return at if self.keys[at] == key else -1


class Encoder:
    """Encodes text to token ids packed as little-endian unsigned 32-bit integers, and back."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.whole = PerfectHash(list(ranks))
        self.place_ids = [ranks[k].to_bytes(4, "little") for k in self.whole.keys]
        self._start()

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("memo", "split", "by_id", "lengths", "single", "pairs")}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._start()

    def _start(self) -> None:
        encode = self.encode_match

        class Memo(dict):
            def __missing__(self, match: str) -> bytes:
                ids = encode(match.encode("utf-8", "replace"))
                if len(match) <= MEMO_CHARS:
                    if len(self) >= MEMO_ENTRIES:
                        self.clear()
                    self[match] = ids
                return ids

        self.memo, self.split = Memo(), regex.compile(self.pattern)
        self.by_id = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            self.by_id[rank] = token
        self.single = [self.ranks.get(bytes([b])) for b in range(256)]
        self.pairs = {tuple(k): r for k, r in self.ranks.items() if len(k) == 2}.get
        self.lengths = np.array([len(t) for t in self.by_id], dtype=np.int64)

    def encode_match(self, piece: bytes) -> bytes:
        """Packed ids of one match of the split pattern."""
        at = self.whole.find(piece)
        return self.place_ids[at] if at >= 0 else self.merge(piece)

    def merge(self, piece: bytes) -> bytes:
        """Merge by lowest rank, leftmost first.  ends[i] is the end of the span that starts at byte i, 0 once merged away."""
        rank_of, pairs, n = self.ranks.get, self.pairs, len(piece)
        ids = [self.single[b] for b in piece]
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # starts[i]: start of the span before the one at i
        heap = [(r, i, i + 2) for i, pair in enumerate(zip(piece, piece[1:])) if (r := pairs(pair)) is not None]
        heapify(heap)
        while heap:
            r, i, end = heappop(heap)
            middle = ends[i]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ids[i], ends[i], ends[middle] = r, end, 0
            if end < n:
                starts[end] = i
                if (r := rank_of(piece[i : ends[end]])) is not None:
                    heappush(heap, (r, i, ends[end]))
            if i and (r := rank_of(piece[starts[i] : end])) is not None:
                heappush(heap, (r, starts[i], end))
        return array("I", [r for r, end in zip(ids, ends) if end]).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Packed ids of a whole text; a null text counts as empty."""
        if not text:
            return b""
        if len(text) <= 4 * BLOCK:
            return b"".join(map(self.memo.__getitem__, self.split.findall(text)))
        found, out = (m.group() for m in self.split.finditer(text)), []
        while block := list(islice(found, BLOCK)):
            out.append(b"".join(map(self.memo.__getitem__, block)))
        return b"".join(out)

    def decode(self, packed: bytes | None) -> bytes:
        """UTF-8 bytes of packed ids."""
        ids = np.frombuffer(packed or b"", dtype="<u4")
        return b"".join([b"".join(map(self.by_id.__getitem__, ids[i : i + BLOCK].tolist())) for i in range(0, len(ids), BLOCK)])


def encoded_parts(encoder: Encoder, texts: pa.Array) -> Iterator[pa.StructArray]:
    """Ids of each text and the bytes they decode to, in parts of bounded size: a batch of texts may be large, and its results twice that."""
    packed: list[bytes] = []

    def part() -> pa.StructArray:
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary()), pa.array(map(encoder.decode, packed), pa.binary())], ["ids", "decoded"])

    size = 0
    for text in texts:
        packed.append(encoder.encode(text.as_py()))
        size += len(packed[-1])
        if size >= HANDED_OVER:
            yield part()
            packed, size = [], 0
    yield part()


@cache
def load_encoder(path: str) -> Encoder:
    """Encoder of a rank file; the file is read by the calling process only."""
    return Encoder(read_ranks(path))


def encoder_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode_texts(docs: DataFrame, encoder: Encoder, *, text: str = "text", ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the packed token ids of each whole text and the bytes they decode to.

    Rows stay where they are: the encoder's tables (about the size of its rank file) are
    broadcast, and nothing is shuffled.  A null text counts as empty.  Columns that already
    have the names ``ids`` or ``decoded`` are replaced.
    """
    shared = share(docs, encoder)
    fields = "struct<ids:binary,decoded:binary>"

    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from encoded_parts(shared.value, texts)

    both = F.arrow_udf(convert, fields)(F.col(text))
    out = docs.withColumn("_bpe", both)
    return out.withColumns({ids: F.col("_bpe.ids"), decoded: F.col("_bpe.decoded")}).drop("_bpe")


def encoded_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every whole document, with digests of its token ids and of what they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = encode_texts(docs, load_encoder(encoder_path(tokenizer_dir)))
    return out.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
