"""Periodic runs of words: stretches that repeat with a fixed period, found in documents of any length.

Periods are sorted into octaves.  For each octave a document is cut into overlapping tiles a few
periods long, which are solved independently: around fixed points of a tile, Z-functions to both
sides say how far the words agree with those one period further.  Fragments of a run that goes
through several tiles are then brought together by document and period and joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stintwise.llm.common import share, sized, written

#: A run has at least this many words, and at least two periods.
LEAST_WORDS = 12
#: Points of a tile around which it is solved.
POINTS = 8
#: Words of documents that are looked at together.
TOGETHER = 1 << 20


def _octaves(n: int) -> Iterator[tuple[int, int, int]]:
    """Octaves of periods in ``n`` words: distance of points, shortest and longest period.

    Up to period 7 one octave serves all, since runs have 12 words at least.
    """
    step = 4
    while max(2 * step, LEAST_WORDS) <= n or step == 4:
        yield step, 1 if step == 4 else step, 2 * step - 1
        step *= 2


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hash of neighbouring windows from the hashes of both."""
    x = (a ^ (b * np.uint64(0x9E3779B97F4A7C15)) ^ (b >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def tiles(words: list[list[bytes]]) -> Iterator[tuple[int, int, int, int, int, np.ndarray]]:
    """Tiles that may hold a run: (document, step, first point, bits of the points to solve, start, word numbers).

    A run of an octave contains a window of ``step`` words that comes again within the octave's
    longest period, so points without such a window before them are left out; nothing else is.
    """
    numbers = defaultdict(count().__next__)
    lengths = np.array([len(w) for w in words])
    first = np.cumsum(lengths) - lengths
    ids = np.fromiter((numbers[w] for doc in words for w in doc), np.int32, lengths.sum())
    doc = np.repeat(np.arange(len(words)), lengths)
    at = np.arange(len(ids))  # starts of windows that are still of interest, with their hashes
    hashes = ids.astype(np.uint64)
    width = 1
    for step, _, longest in _octaves(int(lengths.max(initial=0))):
        while width < step:
            nearby = np.searchsorted(at, at + width)
            whole = (nearby < len(at)) & (at[np.minimum(nearby, len(at) - 1)] == at + width) if len(at) else np.zeros(0, bool)
            whole[whole] = doc[at[whole]] == doc[at[whole] + width]
            at, hashes = at[whole], _mixed(hashes[whole], hashes[nearby[whole]])
            width *= 2
        order = np.argsort(hashes, kind="stable")
        same = (np.diff(hashes[order]) == 0) & (doc[at[order[1:]]] == doc[at[order[:-1]]])
        again = np.zeros(len(at), bool)
        again[order[:-1][same]] = again[order[1:][same]] = True
        near = order[:-1][same & (np.diff(at[order]) <= longest)]
        starts = np.sort(at[near])
        # Words outside any repeated window can't be in a longer one either.
        at, hashes = at[again], hashes[again]
        if not len(at):
            return
        d = doc[starts]
        point = -(-(starts - first[d]) // step)
        tile = np.stack([d, point // POINTS])
        opens = np.flatnonzero(np.append(True, np.diff(tile).any(axis=0))[: len(d)])
        wanted = np.bitwise_or.reduceat(1 << point % POINTS, opens).tolist() if len(d) else []
        for (d, k), points in zip(tile[:, opens].T.tolist(), wanted):
            begin = max(k * POINTS * step - max(2 * step, 16), 0)
            end = min((k + 1) * POINTS * step + max(3 * step, 32), lengths[d])
            yield d, step, k * POINTS * step, points, begin, ids[first[d] + begin : first[d] + end]


def agreement(x: list[int]) -> list[int]:
    """Z-function: how many words from each place on agree with those from the start on."""
    n = len(x)
    z = [0] * n
    lo = hi = 0
    for i in range(1, n):
        if i < hi:
            k = z[i - lo]
            if k < hi - i:
                z[i] = k
                continue
            k = hi - i
        elif x[i] != x[0]:
            continue
        else:
            k = 1
        while i + k < n and x[k] == x[i + k]:
            k += 1
        z[i], lo, hi = k, i, i + k
    return z


def fragments(x: list[int], step: int, first_point: int, points: int, start: int, least: int = LEAST_WORDS) -> list[tuple[int, int, int]]:
    """Runs in a tile whose period is in its octave, as far as the tile shows them: (period, start, end)."""
    longest = 2 * step - 1
    shortest = 1 if step == 4 else step
    back, ahead = max(2 * step, 16), max(4 * step, 32)
    open_runs: dict[int, list[int]] = {}
    out = []
    for point in range(first_point - start, min(first_point - start + POINTS * step, len(x)), step):
        points, wanted = points >> 1, points & 1
        if not wanted:
            continue
        right = x[point : point + ahead]
        after = agreement(right)  # after[q]: words from the point on that come again q further
        periods = min(longest, len(right) - 1)
        left = x[max(point - back, 0) : point + periods][::-1]
        own = left[periods:]
        before = agreement([*own, -1, *left])  # the same towards the front, at len(own) + 1 + periods - q
        top = len(own) + 1 + periods
        for q in range(shortest, periods + 1):
            b, a = before[top - q], after[q]
            if b + a < q or b + a + q < least or _shorter(q, b, a, before, after, top):
                continue
            lo, hi = start + point - b, start + point + q + a
            run = open_runs.get(q)
            if run and lo <= run[1] - q:
                run[0], run[1] = min(run[0], lo), max(run[1], hi)
            else:
                if run:
                    out.append((q, *run))
                open_runs[q] = [lo, hi]
    return out + [(q, *run) for q, run in open_runs.items()]


def _shorter(q: int, b: int, a: int, before: list[int], after: list[int], top: int) -> bool:
    """Whether a proper divisor of ``q`` is a period of the same stretch."""
    rest, prime = q, 2
    while rest > 1:
        if prime * prime > rest:
            prime = rest
        if rest % prime == 0:
            d = q // prime
            if before[top - d] >= b and d + after[d] >= q + a:
                return True
            while rest % prime == 0:
                rest //= prime
        prime += 1
    return False


def find_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", least: int = LEAST_WORDS) -> DataFrame:
    """All runs: (key, text_hash, start, length, period), counted in words from 0.

    A run is a stretch of at least ``least`` words and two periods that neither neighbouring word
    extends; its period is the smallest.  Words are what stands between ASCII blanks.  Equal rows
    have their runs once; null texts have none.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).filter("text is not null")
    shared = share(docs)
    own = [rows.schema["key"], rows.schema["text_hash"]]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(rows: list[int], words: list[list[bytes]], batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            out, size = [], 0
            for tile in tiles(words):
                out.append(tile)
                size += len(tile[5])
                if size >= TOGETHER:
                    yield packed(rows, out, batch)
                    out, size = [], 0
            if out:
                yield packed(rows, out, batch)

        def packed(rows: list[int], found: list[tuple], batch: pa.RecordBatch) -> pa.RecordBatch:
            doc, step, point, points, start, ids = zip(*found)
            at = pa.array([rows[d] for d in doc])
            columns = [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(c, pa.int64()) for c in (step, point, points, start))]
            return pa.RecordBatch.from_arrays([*columns, pa.array([i.tobytes() for i in ids], pa.binary())], ["key", "text_hash", "step", "point", "points", "start", "ids"])

        for batch in batches:
            rows, words, size = [], [], 0
            for i, value in enumerate(batch.column(2)):
                found = value.as_py().encode("utf-8", "replace").split()
                if len(found) >= least:
                    rows.append(i)
                    words.append(found)
                    size += len(found)
                if size >= TOGETHER:
                    yield from solved(rows, words, batch)
                    rows, words, size = [], [], 0
            if rows:
                yield from solved(rows, words, batch)

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assert shared.value is None  # the package's source has arrived
        for batch in batches:
            at, found = [], []
            for i, (*tile, ids) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("step", "point", "points", "start", "ids")))):
                own = fragments(np.frombuffer(ids, np.int32).tolist(), *tile, least)
                at += [i] * len(own)
                found += own
            if found:
                at = pa.array(at, pa.int64())
                columns = [batch.column(0).take(at), batch.column(1).take(at), *(pa.array(c, pa.int64()) for c in zip(*found))]
                yield pa.RecordBatch.from_arrays(columns, ["key", "text_hash", "period", "start", "end"])

    cut_up = rows.mapInArrow(cut, StructType([*own, *StructType.fromDDL("step long, point long, points long, start long, ids binary")]))
    # A long document's tiles are solved by many tasks.
    spread = cut_up.repartition("key", "text_hash", "step", "point")
    parts = spread.mapInArrow(solve, StructType([*own, *StructType.fromDDL("period long, start long, end long")])).distinct()

    # Fragments of one run share at least a period; different runs of one period share less.
    along = Window.partitionBy("key", "text_hash", "period").orderBy("start", "end")
    reach = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("start") > reach - F.col("period"), F.lit(True)).cast("long")
    numbered = parts.withColumn("opens", opens).withColumn("run", F.sum("opens").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy("key", "text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return runs.select("key", "text_hash", "start", (F.col("end") - F.col("start")).alias("length"), "period")


def collapse(text: Column, runs: Column) -> Column:
    """The text's words joined by one blank, without those that repeat an earlier period of a run; a null text is empty."""

    def kept(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for value, own in zip(texts, found):
                words = (value.as_py() or "").encode("utf-8", "replace").split()
                if own.is_valid and len(own):
                    keep = np.ones(len(words), bool)
                    for run in own.as_py():
                        keep[run["start"] + run["period"] : run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(keep)]
                out.append(b" ".join(words).decode())
            yield pa.array(out, pa.string())

    return F.arrow_udf(kept, "string")(text, runs)


def with_runs(docs: DataFrame, *, key: str = "doc_id", text: str = "text", runs: str = "runs", collapsed: str = "collapsed") -> DataFrame:
    """``docs`` with each text's runs (start, length, period; by start, then period) and the text without their repetitions.

    All rows and columns stay, except that columns named like the two new ones are replaced.
    Null and empty texts have no runs and collapse to an empty text.
    """
    found = find_runs(docs, key=key, text=text)
    grouped = found.groupBy("key", "text_hash").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
    in_order = F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period")))
    grouped = written(grouped.select(F.struct("key", "text_hash").alias("at"), in_order.alias("runs")), "runs")
    own = F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"))
    rows = docs.select(F.struct(*docs.drop(runs, collapsed).columns).alias("row"), F.col(text).alias("text"), own.alias("own"))
    joined = rows.join(sized(grouped, F.size("runs")), F.col("own").eqNullSafe(F.col("at")), "left")
    return joined.select("row.*", F.coalesce("runs", F.array()).alias(runs), collapse(F.col("text"), F.col("runs")).alias(collapsed))


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text."""
    found = with_runs(docs.select("doc_id", "text"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("least"), r["start"].alias("start"), r["period"].alias("period")))
    top = found.withColumn("top", F.array_min(ranked))
    return top.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.least")).alias("length"),
        F.col("top.period").alias("period"),
        F.floor(-1000 * F.col("top.least") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
