"""How the tokens of two vocabularies correspond, over a whole corpus.

Both tokenizers encode each text; byte offsets where tokens of both end cut it into groups, and
tokens of one group are linked.  Per pair of linked ids, an inverted list holds the documents that
have it as a compressed bitmap, one list per block of documents, with further planes for pairs
linked several times in a document.  Counting bits gives each pair's number of documents; reading
the lists again returns that number to the documents as scores.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.bpe import SPLIT_PATTERN
from stintwise.llm.common import share, written
from stintwise.sources.tables import read_table

#: Words in a block of documents; a longer text is a block of its own.
BLOCK_WORDS = 1_000_000
#: Words whose links a Python worker remembers between blocks at most.
MEMO_WORDS = 1_000_000
#: Pair scores up to this number (some 40 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_PAIRS = 1_000_000

#: A word with its blank, or several if other white space stands between them.
_WORDS = re.compile(r"\s*\S+(?:(?! \S)\s+\S*)*|\s+")
_IRREGULAR = re.compile(r" \s|\s |\A\s|\s\Z")


def byte_level_ranks(vocabulary: str) -> dict[bytes, int]:
    """Token bytes and ids of a byte-level BPE vocabulary file (JSON) whose ids are in merge order.

    Such files write each byte as one printable character: itself where it is one, else the next from U+0100 on.
    """
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    model = json.loads(vocabulary)["model"]
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the vocabulary's ids are not in merge order")
    return {bytes(byte_of[c] for c in token): i for token, i in model["vocab"].items()}


def gap_coded(places: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps as gaps between set bits: one byte a gap, and a byte 255 for every 255 bits more.

    ``places`` holds the set bits of all bitmaps, ascending in each, ``first`` where each starts.
    Returns the bytes and the offsets of the bitmaps in them.
    """
    gaps = np.diff(places, prepend=0)
    gaps[first] = places[first]
    ends = np.cumsum(gaps // 255 + 1)
    out = np.full(ends[-1] if len(ends) else 0, 255, np.uint8)
    out[ends - 1] = gaps % 255
    return out, np.append(np.append(0, ends)[first], len(out))


def set_bits(coded: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Set bits of :func:`gap_coded` bitmaps, and which bitmap each belongs to."""
    ends = np.flatnonzero(coded != 255)
    total = np.cumsum(coded, dtype=np.int64)
    owner = np.searchsorted(offsets, ends, side="right") - 1
    return total[ends] - np.append(0, total)[offsets[owner]], owner


class Aligner:
    """Links tokens of a byte-level BPE (``a``, JSON) with those of a SentencePiece model (``b``), word by word.

    A token of either vocabulary never goes on from a word into the blank after it, so words are
    encoded and linked separately, and the result is remembered.
    """

    def __init__(self, a: str, b: bytes):
        self.ranks, self.model = byte_level_ranks(a), b
        self._start()

    def __getstate__(self):
        return {"ranks": self.ranks, "model": self.model}

    def __setstate__(self, state):
        self.__dict__ |= state
        self._start()

    def _start(self) -> None:
        self.a = tiktoken.Encoding("a", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        self.bytes_a = [b""] * (max(self.ranks.values()) + 1)
        for token, i in self.ranks.items():
            self.bytes_a[i] = token
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.by_word = not any(re.search("[^▁]▁", p) for p in pieces)
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else b"" if self.b.is_control(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.n_b = len(pieces)
        self.forget()

    def forget(self) -> None:
        self.memo: dict[str, int] = {}
        self.groups, self.sizes = [], array("q")  # per word: groups as text; tokens of a and b, groups, entries in pairs
        self.pairs, self.times = array("q"), array("q")  # a * n_b + b, and how often the word links them

    def words(self, text: str) -> list[str]:
        """The text's words without the blank before each."""
        if not self.by_word:
            return [text]
        return text.split(" ") if not _IRREGULAR.search(text) else [w[1:] for w in _WORDS.findall(" " + text)]

    def numbers(self, text: str) -> list[int]:
        """The numbers of a text's words; new ones are learnt."""
        words, memo = self.words(text), self.memo
        new = [w for w in dict.fromkeys(words) if w not in memo]
        # Words with white space at an end are encoded by themselves, the others together.
        plain = [w for w in new if w and not w[0].isspace() and not w[-1].isspace()]
        if len(plain) > 1:
            self.learn_together(plain)
        for w in new:
            if w not in memo:
                self.learn(w, self.a.encode_ordinary(" " + w), self.b.encode(w))
        return list(map(memo.__getitem__, words))

    def learn_together(self, words: list[str]) -> None:
        """Encode words as one text and align each; does nothing if a tokenizer doesn't keep that text."""
        text = " ".join(words)
        sides = []
        for ids, tokens in ((self.a.encode_ordinary(" " + text), self.bytes_a), (self.b.encode(text), self.bytes_b)):
            if b"".join(map(tokens.__getitem__, ids)) != (" " + text).encode("utf-8", "replace"):
                return
            starts = [i for i, t in enumerate(ids) if tokens[t][:1] == b" "]
            if len(starts) != len(words) or text.count(" ") != len(words) - 1:
                return
            sides.append([ids[i:j] for i, j in zip(starts, [*starts[1:], len(ids)])])
        for word, a, b in zip(words, *sides):
            self.learn(word, a, b)

    def learn(self, word: str, a: list[int], b: list[int]) -> None:
        """Align a word's tokens; one that a tokenizer doesn't keep has no groups."""
        tokens_a, tokens_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        data = b"".join(tokens_a)
        groups, pairs, times = [], [], []
        if data == b"".join(tokens_b) and data == (" " + word).encode("utf-8", "replace"):
            i = j = 0
            while i < len(a):
                i0, j0 = i, j
                ahead = len(tokens_a[i]) - len(tokens_b[j])  # bytes by which a's tokens reach further than b's
                i, j = i + 1, j + 1
                while ahead:
                    if ahead < 0:
                        ahead += len(tokens_a[i])
                        i += 1
                    else:
                        ahead -= len(tokens_b[j])
                        j += 1
                own_a, own_b = a[i0:i], b[j0:j]
                groups.append(f"{str(own_a)[1:-1]}|{str(own_b)[1:-1]}")
                if len(own_a) * len(own_b) > 64:
                    several = Counter(own_b).items()
                    for x, n in Counter(own_a).items():
                        pairs += [x * self.n_b + y for y, _ in several]
                        times += [n * m for _, m in several]
                else:
                    pairs += [x * self.n_b + y for x in own_a for y in own_b]
                    times += [1] * (len(own_a) * len(own_b))
        self.groups.append(";".join(groups).replace(" ", ""))
        self.sizes.extend((len(a), len(b), len(groups), len(pairs)))
        self.pairs.extend(pairs)
        self.times.extend(times)
        self.memo[word] = len(self.groups) - 1


class Block:
    """Documents whose words are linked but not yet written."""

    def __init__(self, aligner: Aligner):
        self.aligner, self.docs, self.groups, self.words, self.n_words = aligner, [], [], [], 0

    def add(self, doc, text: str | None) -> None:
        own = self.aligner
        words = np.array(own.numbers(text) if text else [], np.int64)
        self.docs.append(doc)
        self.words.append(words)
        self.groups.append(";".join(map(own.groups.__getitem__, words.tolist())))
        self.n_words += len(words) + 1

    def finish(self) -> tuple[np.ndarray, list, dict]:
        """Per document: tokens of a and b, groups and links; its groups as text; and the bitmaps of all pairs."""
        own, n = self.aligner, len(self.docs)
        sizes = np.array(own.sizes).reshape(-1, 4)
        starts = np.cumsum(sizes[:, 3]) - sizes[:, 3]
        words, doc = np.concatenate(self.words), np.repeat(np.arange(n), [len(w) for w in self.words])
        lost = np.bincount(doc[sizes[words, 2] == 0], minlength=n) > 0
        words, doc = words[~lost[doc]], doc[~lost[doc]]
        groups = ["" if gone else text for gone, text in zip(lost.tolist(), self.groups)]

        # One entry per word and linked pair; equal ones of a document are counted together.
        reps = sizes[words, 3]
        at = np.repeat(starts[words] - (np.cumsum(reps) - reps), reps) + np.arange(reps.sum())
        doc_of, times = np.repeat(doc, reps), np.array(own.times)[at]
        per_doc = np.stack([*(np.bincount(doc, sizes[words, k], n) for k in range(3)), np.bincount(doc_of, times, n)]).astype(np.int64)
        key = np.array(own.pairs)[at] * n + doc_of
        order = np.argsort(key)
        key = key[order]
        first = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.add.reduceat(times[order], first) if len(first) else times
        pair, place = np.divmod(key[first], n)

        # Plane 0 says that a document has the pair, plane k+1 holds bit k of how often more than once.
        parts = []
        for plane in range(1 + int(times.max(initial=1) - 1).bit_length()):
            has = times - 1 >> plane - 1 & 1 == 1 if plane else slice(None)
            p, d = pair[has], place[has]
            begin = np.flatnonzero(np.diff(p, prepend=-1))
            parts.append((p[begin], np.full(len(begin), plane), np.diff(np.append(begin, len(p))), *gap_coded(d, begin)))
        return per_doc, groups, parts


def _binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def linked_documents(docs: DataFrame, aligner: Aligner, *, key: str, text: str) -> DataFrame:
    """Rows of two kinds: a document with its counts and groups, or a pair's bitmap for a block of documents."""
    shared = share(docs, aligner)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    counts = ["n_a", "n_b", "n_groups", "n_links"]
    kinds = "block long, place int, n_a long, n_b long, n_groups long, n_links long, groups string, a int, b int, plane int, n_docs long, docs binary"
    schema = StructType([rows.schema["key"], *StructType.fromDDL(kinds)])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        number = TaskContext.get().partitionId() << 32
        out, names = None, schema.fieldNames()

        def finished(block: Block) -> Iterator[pa.RecordBatch]:
            nonlocal number
            per_doc, groups, planes = block.finish()
            n = len(groups)
            keys = pa.concat_arrays(block.docs) if n else None
            cols = {"key": keys, "block": pa.array(np.full(n, number)), "place": pa.array(np.arange(n, dtype=np.int32)), "groups": pa.array(groups, pa.string())}
            yield filled(cols | dict(zip(counts, map(pa.array, per_doc))), n, keys.type)
            for pair, plane, n_docs, coded, offsets in planes:
                a, b = np.divmod(pair, own.n_b)
                cols = {"block": pa.array(np.full(len(a), number)), "a": pa.array(a.astype(np.int32)), "b": pa.array(b.astype(np.int32))}
                cols |= {"plane": pa.array(plane.astype(np.int32)), "n_docs": pa.array(n_docs.astype(np.int64)), "docs": _binary(coded, offsets)}
                yield filled(cols, len(a), keys.type)
            number += 1
            if len(own.memo) > MEMO_WORDS:
                own.forget()

        types = {"block": pa.int64(), "place": pa.int32(), "groups": pa.string(), "a": pa.int32(), "b": pa.int32(), "plane": pa.int32(), "n_docs": pa.int64(), "docs": pa.binary()}
        types |= dict.fromkeys(counts, pa.int64())

        def filled(cols: dict, n: int, key_type: pa.DataType) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([cols[c] if c in cols else pa.nulls(n, types.get(c, key_type)) for c in names], names)

        for batch in batches:
            for i in range(batch.num_rows):
                out = out or Block(own)
                out.add(batch.column(0).slice(i, 1), batch.column(1)[i].as_py())
                if out.n_words >= BLOCK_WORDS:
                    yield from finished(out)
                    out = None
        if out:
            yield from finished(out)

    return rows.mapInArrow(convert, schema)


def token_alignment(
    docs: DataFrame, aligner: Aligner, *, key: str = "doc_id", text: str = "text", groups: Callable[[Column], Column] = lambda g: g
) -> DataFrame:
    """Per row of ``docs``: its key, token counts ``n_a`` and ``n_b``, ``n_groups``, ``n_links`` and two scores.

    ``count_sum`` adds up, over all links, the number of documents that hold the linked pair;
    ``n_best`` counts the links whose pair is the commonest of its a-token (ties included).
    ``groups`` are written as ``a1,a2|b1;a3|b2``; the argument ``groups`` turns them into what
    is to be kept, such as a digest.  Null and empty texts, and those that a tokenizer doesn't keep
    byte for byte, have no tokens: zeros and an empty string.  Every row is a document of its own,
    also if rows are equal or the key is null; other columns are ignored.
    """
    rows = linked_documents(docs, aligner, key=key, text=text)
    rows = written(rows.withColumn("groups", groups(F.col("groups"))), "token-links")

    lists = rows.filter("a is not null").select("block", "a", "b", "plane", "n_docs", "docs")
    counts = lists.filter("plane = 0").groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    counts = written(counts, "token-pairs")
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    scores = counts.join(most, "a").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    found = lists.drop("n_docs")
    if counts.count() <= BROADCAST_PAIRS:
        found = found.join(F.broadcast(scores), ["a", "b"])
    else:  # blocks come together again, so that a document's scores are added up early
        found = found.join(scores, ["a", "b"]).repartition("block").sortWithinPartitions("block")
    times = F.when(F.col("plane") == 0, 1).otherwise(F.expr("shiftleft(1L, plane - 1)"))
    found = found.select("block", "docs", times.alias("times"), "count", "best")

    def returned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("docs").cast(pa.large_binary())
            offsets = np.frombuffer(docs.buffers()[1], np.int64)[docs.offset : docs.offset + len(docs) + 1]
            coded = np.frombuffer(docs.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            place, owner = set_bits(coded, offsets - offsets[0])
            block, times, count, best = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "times", "count", "best"))
            values = np.stack([times * best, times * count])
            begin = np.flatnonzero(np.diff(block, prepend=-1))
            bits = np.searchsorted(owner, np.append(begin, len(block)))
            for i, lo, hi in zip(begin, bits, bits[1:]):
                sums = [np.bincount(place[lo:hi], v[owner[lo:hi]]).astype(np.int64) for v in values]
                some = np.flatnonzero(sums[1])
                columns = [np.full(len(some), block[i]), some.astype(np.int32), *(v[some] for v in sums)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["block", "place", "n_best", "count_sum"])

    sums = found.mapInArrow(returned, "block long, place int, n_best long, count_sum long")
    sums = sums.groupBy("block", "place").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    own = rows.filter("place is not null").select("block", "place", F.col("key").alias(key), "n_a", "n_b", "n_groups", "n_links", "groups")
    zeros = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return own.join(sums, ["block", "place"], "left").select(key, "n_a", "n_b", "n_groups", "n_links", *zeros, "groups")


def load_aligner(folder: str | None = None) -> Aligner:
    """Aligner of the two vocabularies in ``folder``, by default the one that TOKENIZER_DIR names; only the caller reads it."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return Aligner(a.read(), b.read())


def aligned_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of both vocabularies correspond in every whole document, with a digest of its token groups."""
    docs = read_table(spark, data_dir, "documents")
    out = token_alignment(docs, load_aligner(tokenizer_dir), groups=lambda g: F.when(g == "", "").otherwise(F.sha2(g, 256)))
    return out.withColumnRenamed("groups", "groups_sha256")
