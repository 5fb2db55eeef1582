"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles.  A shingle weighs its count times the mean
inverse document frequency of its words, so stock phrases count less.  A large group of copies
counts about once in these frequencies, so a pair's similarity doesn't depend on how many more
copies there are.  Consistent samples of the sets agree as often as the sets' weighted Jaccard similarity; documents that agree on a whole
band of samples are candidates, and only those whose exact weighted similarity is high enough
are linked.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import connected_components, share
from stintwise.operators.ordinal import checkpointed
from stintwise.sources.tables import read_table


@dataclass(frozen=True)
class NearDuplicateConfig:
    """At similarity 0.8, 14 bands of 5 samples miss about one pair in 250.

    Words in at least ``frequent`` of the documents have their own document frequency; rarer ones
    count as that rare.  There are at most (mean distinct words / frequent) of them at any size.
    """

    words: int = 5
    similarity: float = 0.8
    bands: int = 14
    samples: int = 5
    frequent: float = 0.001
    seed: int = 5


#: Documents of a band that all others of the band are compared with first.
LEADS = 6
#: Documents, and bytes of text, on each side of a block of comparisons, about.
BLOCK, BLOCK_BYTES = 256, 8 << 20

#: Bands of unweighted samples that show large groups of copies, before words have weights.
PLAIN_BANDS, PLAIN_SAMPLES = 8, 4
#: A document without copies counts as this many units, so that shares of documents add up exactly.
UNIT = 1 << 24

_ODD = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
#: Letters and digits; other ASCII characters part words.
_WORD = np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
_BYTE = np.random.default_rng(17).integers(1, 1 << 63, 256, dtype=np.uint64)
_PLAIN = np.random.default_rng(29).integers(1, 1 << 63, (PLAIN_BANDS * PLAIN_SAMPLES, 1), dtype=np.uint64) | np.uint64(1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _band_keys(samples: np.ndarray) -> np.ndarray:
    """One key per row of samples."""
    out = np.arange(1, len(samples) + 1, dtype=np.uint64)
    for column in samples.T:
        out = _mix(out * _ODD + column)
    return out.astype(np.int64)


def plain_bands(shingles: np.ndarray) -> np.ndarray:
    """One key per band of samples that agree as often as the sets' plain Jaccard similarity."""
    if not len(shingles):
        return np.zeros(0, dtype=np.int64)
    step = max(1, (1 << 16) // len(shingles))
    least = [(shingles * _PLAIN[at : at + step]).min(axis=1) for at in range(0, len(_PLAIN), step)]
    return _band_keys(np.concatenate(least).reshape(PLAIN_BANDS, PLAIN_SAMPLES))


class Shingler:
    """Hashes of words and of runs of words, from sums of byte values times powers of an odd number."""

    def __init__(self) -> None:
        self.powers = self.inverse = np.ones(1, dtype=np.uint64)

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Running sums over the text's word bytes, and where each word starts and ends; case and punctuation don't count."""
        raw = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), dtype=np.uint8)
        word = _WORD[raw]
        keep = word.copy()
        keep[1:] |= word[:-1]  # one separator after each word
        keep[0] = False
        raw, word = raw[keep], word[keep]
        if len(raw) > len(self.powers):
            self.powers, self.inverse = (np.cumprod(np.concatenate([[np.uint64(1)], np.full(2 * len(raw), x)]), dtype=np.uint64) for x in (_ODD, _INVERSE))
        values = _BYTE[np.where(word, raw, 32)] * self.powers[: len(raw)]
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])
        ends = np.flatnonzero(~word)
        return sums, np.concatenate([[0], ends[:-1] + 1])[: len(ends)].astype(np.int64), ends

    def hashes(self, text: str, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the words and of the runs of ``n`` words; a text of fewer words is one run."""
        sums, starts, ends = self.spans(text)
        if not len(ends):
            return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.uint64)
        n = min(n, len(ends))
        # The inverse power of its start makes a run's hash the same wherever it stands.
        words = _mix((sums[ends] - sums[starts]) * self.inverse[starts])
        starts = starts[: len(starts) - n + 1]
        runs = _mix((sums[ends[n - 1 :]] - sums[starts]) * self.inverse[starts])
        return words, runs


class WeightedShingles:
    """Weighted shingle sets of texts, and their consistent samples."""

    def __init__(self, cfg: NearDuplicateConfig, words: np.ndarray, idf: np.ndarray):
        order = np.argsort(words)
        self.cfg, self.words, self.idf = cfg, words[order], idf[order]

    def __getstate__(self):
        return {"cfg": self.cfg, "words": self.words, "idf": self.idf}

    def __setstate__(self, state):
        self.__dict__ |= state
        draw = np.random.default_rng(self.cfg.seed)
        n = self.cfg.bands * self.cfg.samples
        self.multipliers = draw.integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)
        self.r = draw.gamma(2, 1, 1 << 16).astype(np.float32)
        self.log_c = np.log(draw.gamma(2, 1, 1 << 16)).astype(np.float32)
        self.beta = draw.random(1 << 16).astype(np.float32)
        self.shingler = Shingler()

    def weigh(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Sorted distinct shingles of a text and their weights."""
        words, runs = self.shingler.hashes(text, self.cfg.words)
        if not len(runs):
            return runs, np.zeros(0)
        weight = np.ones(len(words))
        if len(self.words):
            at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
            weight = np.where(self.words[at] == words, self.idf[at], 1.0)
        sums = np.concatenate([[0.0], np.cumsum(weight)])
        n = len(words) - len(runs) + 1
        shingles, first, count = np.unique(runs, return_index=True, return_counts=True)
        return shingles, np.round((sums[first + n] - sums[first]) / n, 6) * count

    def bands(self, text: str) -> list[int]:
        """One key per band of samples; equal sets have equal keys."""
        shingles, weights = self.weigh(text)
        if not len(shingles):
            return []
        log_w, picked = np.log(weights).astype(np.float32), []
        step = max(1, (1 << 16) // len(shingles))
        for at in range(0, len(self.multipliers), step):
            x = (shingles * self.multipliers[at : at + step, None]) >> np.uint64(48)
            r, beta = self.r[x], self.beta[x]
            t = np.floor(log_w / r + beta)
            # ln a = ln c - r (t - beta) - r: the least one is the sample.
            best = np.argmin(self.log_c[x] - r * (t - beta + 1), axis=1)
            level = t[np.arange(len(best)), best].astype(np.int64).astype(np.uint64)
            picked.append(shingles[best] + level * _ODD)
        return _band_keys(np.concatenate(picked).reshape(self.cfg.bands, self.cfg.samples)).tolist()

    def similarity(self, a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
        """Weighted Jaccard similarity: shared weight over united weight."""
        _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
        common = np.minimum(a[1][i], b[1][j]).sum()
        return float(common / max(a[1].sum() + b[1].sum() - common, 1e-12))

    def similarities(self, ones: list[tuple[np.ndarray, np.ndarray]], others: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        """For each of ``ones``, its weighted Jaccard similarity to all of ``others``."""
        shingles, place = np.unique(np.concatenate([s for s, _ in others]), return_inverse=True)
        weights, owner = np.concatenate([w for _, w in others]), np.repeat(np.arange(len(others)), [len(w) for _, w in others])
        sums = np.bincount(owner, weights, len(others))
        for s, w in ones:
            at = np.minimum(np.searchsorted(shingles, s), len(shingles) - 1)
            known = shingles[at] == s
            mine = np.zeros(len(shingles))
            mine[at[known]] = w[known]
            common = np.bincount(owner, np.minimum(mine[place], weights), len(others))
            yield common / np.maximum(w.sum() + sums - common, 1e-12)


def crowded_bands(texts: DataFrame, least: float, cfg: NearDuplicateConfig) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the plain bands that at least ``least`` texts share, and how many share each."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler()
        for batch in batches:
            keys = [plain_bands(shingler.hashes(t.as_py(), cfg.words)[1]) for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, dtype=np.int64), *keys]))], ["band"])

    sizes = texts.mapInArrow(sign, "band long").groupBy("band").count().filter(F.col("count") >= max(least, 2)).toPandas().sort_values("band")
    return sizes["band"].to_numpy(np.int64), sizes["count"].to_numpy(np.int64)


def weighted_shingles(docs: DataFrame, cfg: NearDuplicateConfig) -> WeightedShingles:
    """Word weights from the document frequencies over all texts, in which a large group of copies counts about once.

    A text counts as one over the size of its largest band.  Bands with less than a tenth of the
    documents that make a word frequent are too small to matter, which bounds the number of the others.
    """
    texts = docs.select("text").dropna()
    crowded = share(docs, crowded_bands(texts, cfg.frequent / 10 * texts.count(), cfg))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler, (bands, sizes) = Shingler(), crowded.value
        for batch in batches:
            own, units, size = [], [], 0
            for t in [*batch.column(0), None]:
                if t is not None:
                    words, runs = shingler.hashes(t.as_py(), cfg.words)
                    found = sizes[:0]
                    if len(bands):
                        keys = plain_bands(runs)
                        at = np.minimum(np.searchsorted(bands, keys), len(bands) - 1)
                        found = sizes[at[bands[at] == keys]]
                    own.append(np.unique(words))
                    units.append(max(UNIT // int(found.max(initial=1)), 1))
                    size += len(own[-1])
                if own and (t is None or size > 4_000_000):
                    words, place = np.unique(np.concatenate(own), return_inverse=True)
                    n = np.bincount(place, np.repeat(units, [len(w) for w in own]), len(words)).astype(np.int64)
                    # The row without a word has the number of documents.
                    absent = np.arange(len(words) + 1) == len(words)
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(words.astype(np.int64), 0), mask=absent), pa.array(np.append(n, sum(units)))], ["word", "n"])
                    own, units, size = [], [], 0

    seen = checkpointed(texts.mapInArrow(count, "word long, n long").groupBy("word").agg((F.sum("n") / UNIT).alias("n")))
    total = next((r.n for r in seen.filter("word is null").collect()), 1.0)
    often = seen.filter("word is not null").filter(F.col("n") >= max(cfg.frequent * total, 2)).toPandas()
    idf = np.log(max(total, 1) / often["n"].to_numpy(float)) / -np.log(cfg.frequent)
    return WeightedShingles(cfg, often["word"].to_numpy(np.int64).astype(np.uint64), np.maximum(idf, 0.05))


def near_duplicates(docs: DataFrame, cfg: NearDuplicateConfig = NearDuplicateConfig()) -> DataFrame:
    """One row per document id: doc_id, class_id (smallest id it is linked to, directly or not) and kept.

    ``docs`` has doc_id and text.  Equal texts are one class.  Texts without a word, null ones
    included, link only with equal texts, null counting as empty.  Rows without an id are left out;
    of repeated ids with different texts, each links its id to others.

    Equal texts are compared once.  In each band, all documents are first compared with a few of
    them, which links a group of any size in comparisons proportional to its members; documents that
    then still are in other components than most of their band's are compared with all of these, in
    blocks, so that a text is sent once for each block and not for each pair.
    """
    texts = docs.filter("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = share(docs, weighted_shingles(texts, cfg))

    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = model.value
        for batch in batches:
            yield pa.array([own.bands(t.as_py()) for t in batch], pa.list_(pa.int64()))

    signed = checkpointed(
        texts.select("doc_id", F.xxhash64("text").alias("h1"), F.crc32(F.col("text").cast("binary")).alias("h2"), F.octet_length("text").alias("bytes"), F.arrow_udf(sign, "array<long>")("text").alias("bands"))
    )
    reps = signed.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"), F.first("bands").alias("bands"), F.first("bytes").alias("bytes"))
    members = signed.select("doc_id", "h1", "h2").join(reps.select("h1", "h2", "rep"), ["h1", "h2"]).select("doc_id", "rep")
    copies = members.filter("doc_id <> rep").select(F.col("doc_id").alias("u"), F.col("rep").alias("v"))

    keyed = reps.select("rep", F.explode("bands").alias("band"))
    leads = F.array_distinct(F.array(F.min("rep"), *[F.min_by("rep", F.xxhash64("rep", F.lit(k))) for k in range(1, LEADS)]))
    bands = keyed.groupBy("band").agg(leads.alias("leads"), F.count("*").alias("size")).filter("size > 1").select("band", "leads")
    crowded = checkpointed(keyed.join(bands, "band"))
    led = crowded.select("rep", F.explode("leads").alias("lead")).filter("rep <> lead")
    led = checkpointed(verified(texts, led.select(F.least("lead", "rep").alias("a"), F.greatest("lead", "rep").alias("b")).distinct(), model, cfg))
    first = connected_components(led.select(F.col("a").alias("u"), F.col("b").alias("v")))

    # Bands whose documents aren't one component yet: those outside the largest component meet all others.
    placed = crowded.join(first.withColumnRenamed("node", "rep"), "rep", "left").withColumn("component", F.coalesce("component", "rep"))
    mixed = placed.groupBy("band", "component").count().groupBy("band").agg(F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("parts"))
    open_bands = checkpointed(placed.join(mixed.filter("parts > 1").drop("parts"), "band"))
    rest = open_bands.filter("not array_contains(leads, rep)").select("band", "rep", "component", (F.col("component") == F.col("main")).alias("in_main"))
    more = linked_in_blocks(texts, rest.join(reps.select("rep", "bands", "bytes"), "rep"), model, cfg)

    links = first.select(F.col("node").alias("u"), F.col("component").alias("v")).union(more.select("a", "b")).union(copies)
    classes = connected_components(links)
    ids = signed.select("doc_id").distinct()
    out = ids.join(classes.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return out.select("doc_id", F.coalesce("component", "doc_id").alias("class_id"), F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))


def verified(texts: DataFrame, pairs: DataFrame, model, cfg: NearDuplicateConfig) -> DataFrame:
    """The pairs (a, b) of ids whose texts are similar enough."""

    def compare(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        own, last, left = model.value, None, None
        for ids, ones, others in batches:
            out = []
            for i, a, b in zip(ids.to_pylist(), ones, others):
                if i != last:  # pairs often come with the same first text one after the other
                    last, left = i, (a.as_py(), None)
                if left[0] != (text := a.as_py()) or left[1] is None:
                    left = (text, own.weigh(text))
                out.append(own.similarity(left[1], own.weigh(b.as_py())))
            yield pa.array(out, pa.float64())

    similarity: Column = F.arrow_udf(compare, "double")("a", "text_a", "text_b")
    right = pairs.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
    both = right.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    return both.withColumn("similarity", similarity).filter(F.col("similarity") >= cfg.similarity).select("a", "b")


def linked_in_blocks(texts: DataFrame, rest: DataFrame, model, cfg: NearDuplicateConfig) -> DataFrame:
    """Pairs (a, b) of ids that share a band, are in different components and have similar enough texts.

    ``rest`` has band, rep, component, in_main (whether that is the band's largest component), bands
    and bytes.  A band is a grid: its documents outside the largest component by all its documents,
    cut into blocks of bounded size that are compared apart from each other.
    """

    def cuts(where: Column) -> Column:
        bytes_in = F.coalesce(F.sum(F.when(where, F.col("bytes"))), F.lit(0))
        return F.greatest(F.ceil(F.count_if(where) / BLOCK), F.ceil(bytes_in / BLOCK_BYTES)).cast("int")

    grid = rest.groupBy("band").agg(cuts(~F.col("in_main")).alias("rows"), cuts(F.lit(True)).alias("columns")).filter("rows > 0")
    placed = rest.join(grid, "band")
    what = ["band", "rep", "component", "in_main", "bands"]

    def side(rows: DataFrame, number: int, own: str, other: str) -> DataFrame:
        at = F.pmod(F.xxhash64("rep"), F.col(own)).cast("int").alias(own)
        return rows.select(*what, F.lit(number).alias("side"), at, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    blocks = side(placed.filter("not in_main"), 0, "rows", "columns").unionByName(side(placed, 1, "columns", "rows"))
    cell = ["band", "rows", "columns"]
    sent = blocks.join(texts.withColumnRenamed("doc_id", "rep"), "rep").select(*cell, "side", "rep", "component", "in_main", "bands", "text")

    def links(own: WeightedShingles, band: int, ones: list, others: list) -> Iterator[tuple]:
        if not ones or not others:
            return
        (ids, parts, _, keys, sets), (ids_2, parts_2, main, keys_2, sets_2) = zip(*ones), zip(*others)
        ids_2, keys, keys_2 = np.array(ids_2), np.array(keys), np.array(keys_2)
        for i, similarity in enumerate(own.similarities(sets, sets_2)):
            # Each pair counts once: in the first band it shares, and from one of its sides.
            first = keys[i][np.argmax(keys_2 == keys[i], axis=1)] == band
            fresh = first & (np.array(parts_2) != parts[i]) & (np.array(main) | (ids_2 > ids[i]))
            yield from ((ids[i], others[j][0]) for j in np.flatnonzero(fresh & (similarity >= cfg.similarity)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, last, sides, kind = model.value, None, ([], []), None

        def found() -> pa.RecordBatch:
            pairs = list(links(own, last[0], *sides))
            return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], kind) for k in (0, 1)], ["a", "b"])

        for batch in batches:
            kind = batch.schema.field("rep").type
            plain = zip(*(batch.column(c).to_pylist() for c in (*cell, "side", "rep", "component", "in_main", "bands")))
            for (band, row, column, number, *about), text in zip(plain, batch.column("text")):
                if last != (band, row, column):
                    if last:
                        yield found()
                    last, sides = (band, row, column), ([], [])
                sides[number].append((*about, own.weigh(text.as_py())))
        if last:
            yield found()

    kind = texts.schema["doc_id"].dataType.simpleString()
    return sent.repartition(*cell).sortWithinPartitions(*cell).mapInArrow(compare, f"a {kind}, b {kind}")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document, and whether it is the one to keep."""
    return near_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))
