"""Toxicity scores of texts whose offensive words may be disguised.

Disguised spellings (digits and signs for letters, spaced-out letters, stretched letters) are
undone first: each such word is a lattice of possible characters, and a Viterbi search picks
the reading that a character trigram model of the corpus finds likeliest.  Words without
such characters have one reading only and stay as they are.  A logistic regression over the
restored words and their beginnings then scores the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import fold, share
from stintwise.sources.tables import read_table

#: Letters that a digit or sign may stand for.
STANDS_FOR = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "+": "t", "€": "e", "*": "aeiou",
}
#: Letters of the character model; every other character is index 0, a word end.
ALPHABET = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
#: Labelled documents to learn from at most, features kept, remembered words, and characters handled at a time.
TRAIN_ROWS, FEATURES, MEMO_ENTRIES, BLOCK = 20_000, 5_000, 300_000, 1 << 20
#: Log-costs of reading a sign as a letter, and of a letter gap that is a real word end.
SIGN_COST, GAP_COST = 0.5, 2.0

_SIGNS = re.escape("".join(STANDS_FOR))
_SPACED = re.compile(rf"(?<!\S)(?:[^\W\d_]|[{_SIGNS}])(?:[ \t]{{1,3}}(?:[^\W\d_]|[{_SIGNS}])){{3,}}(?!\S)")
_EDGES = ".,;:?\"'()[]{}<>«»“”„…-_/\\|&%#~`^="
_DOTTED = re.compile(rf"^(?:[^\W\d_]|[{_SIGNS}])(?:[._\-*/|~](?:[^\W\d_]|[{_SIGNS}])){{2,}}$")


class CharacterModel:
    """Log-probabilities of a character after the two before it."""

    def __init__(self, counts: np.ndarray):
        by_pair = counts.reshape(64 * 64, 64) + 0.1
        self.log = np.log(by_pair / by_pair.sum(axis=1, keepdims=True)).reshape(64, 64, 64).tolist()
        self.index = {c: i + 1 for i, c in enumerate(ALPHABET)}

    def decode(self, lattice: list[list[tuple[str, float]]]) -> str:
        """Likeliest string through a lattice; each step has (characters, cost) choices.  Equal paths: the first choice.

        A path is a chain of its last characters and the path before them, so the work grows evenly with the length.
        """
        best = {(0, 0): (0.0, None)}
        for choices in lattice:
            after: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in best.items():
                for added, cost in choices:
                    x, y, s = a, b, score - cost
                    for c in added:
                        k = self.index.get(c, 0)
                        s += self.log[x][y][k]
                        x, y = y, k
                    if (x, y) not in after or s > after[x, y][0]:
                        after[x, y] = (s, (path, added))
            best = after
        path = max(((s + self.log[a][b][0], t) for (a, b), (s, t) in best.items()), key=lambda p: p[0])[1]
        parts = []
        while path:
            path, added = path
            parts.append(added)
        return "".join(reversed(parts))


def lattice_of(word: str) -> list[list[tuple[str, float]]]:
    """Readings of each run of equal characters: signs as letters, runs of three or more as one or two, gaps as nothing or a word end."""
    steps = []
    for c, run in groupby(word):
        n = len(list(run))
        if c in " \t":
            steps.append([("", 0.0), (" ", GAP_COST)] if n == 1 else [(" ", 0.0)])
        elif c in STANDS_FOR:
            steps.append([(x * k, SIGN_COST) for x in STANDS_FOR[c] for k in range(1, min(n, 2) + 1)])
        else:
            steps.append([(c, 0.0), (c * 2, 0.0)] if n > 2 else [(c * n, 0.0)])
    return steps


def restore_word(word: str, model: CharacterModel) -> str:
    """A lower-case word without its disguise; numbers and plain words stay as they are."""
    core = word.strip(_EDGES)
    if core.isalpha() and not any(a == b == c for a, b, c in zip(core, core[1:], core[2:])):
        return core
    if _DOTTED.match(core):
        core = core[::2]
    core = core.rstrip("!*+")
    letters = sum(c.isalpha() for c in core)
    if letters < 2 or any(not c.isalpha() and c not in STANDS_FOR for c in core):
        return core
    return model.decode(lattice_of(core))


def restored_words(text: str, model: CharacterModel, memo: dict[str, str]) -> set[str]:
    """Distinct restored words of a whole text, spaced-out words included."""
    text = text.lower()
    words = {memo[w] for w in set(text.split())}
    for spaced in _SPACED.finditer(text):
        words.update(model.decode(lattice_of(spaced.group())).split())
    return words


class Restorer(dict):
    """Remembers the restored form of the words seen last."""

    def __init__(self, model: CharacterModel):
        self.model = model

    def __missing__(self, word: str) -> str:
        if len(self) >= MEMO_ENTRIES:
            self.clear()
        self[word] = out = restore_word(word, self.model)
        return out


def features(word: str) -> list[str]:
    """A word and its beginnings of 4 to 6 letters."""
    return [word, *(f"{word[:k]}~" for k in (4, 5, 6) if len(word) > k)] if len(word) > 2 else []


def character_model(docs: DataFrame, text: str = "text") -> CharacterModel:
    """Trigram counts of all texts; at most 64^3 sums reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(0x110000, dtype=np.int32)
        for i, c in enumerate(ALPHABET):
            table[ord(c)] = i + 1
        total = np.zeros(64**3, dtype=np.int64)
        for batch in batches:
            for value in batch.column(0):
                t = value.as_py()
                for at in range(0, len(t), BLOCK):
                    k = table[np.frombuffer(f"  {t[at : at + BLOCK]} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
                    total += np.bincount(k[:-2] << 12 | k[1:-1] << 6 | k[2:], minlength=64**3)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int32()), pa.array(total[at], pa.int64())], ["gram", "n"])

    share(docs)
    seen = docs.select(text).dropna().mapInArrow(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
    return CharacterModel(np.bincount(seen["gram"].astype(int), weights=seen["n"].astype(float), minlength=64**3))


class ToxicityModel:
    """Weights of word features; ``score`` gives the chance of label 1."""

    def __init__(self, characters: CharacterModel, weights: dict[str, float], bias: float):
        self.characters, self.weights, self.bias = characters, weights, bias

    def scorer(self):
        """A function from text to score that remembers words between calls."""
        restored, weights = Restorer(self.characters), self.weights

        class Known(dict):
            def __missing__(self, word: str) -> tuple[str, ...]:
                if len(self) >= MEMO_ENTRIES:
                    self.clear()
                self[word] = out = tuple(f for f in features(word) if f in weights)
                return out

        known = Known()

        def score(text: str | None) -> float:
            found: set[str] = set()
            for word in restored_words(text or "", self.characters, restored):
                if own := known[word]:
                    found.update(own)
            return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.bias + math.fsum(weights[f] for f in found)))))

        return score


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, n: int, *, steps: int = 500, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    """Logistic regression on sets of feature numbers, by accelerated gradient steps scaled to each feature's frequency."""
    at = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    of = np.concatenate([*rows, np.zeros(0, dtype=int)]).astype(int)
    longest = 1 + max((len(r) for r in rows), default=0)
    step = 4 / (longest * np.bincount(of, minlength=n) + 4 * ridge)
    w, last, b, last_b = np.zeros(n), np.zeros(n), 0.0, 0.0
    for k in range(steps):
        m = k / (k + 3)
        v, vb = w + m * (w - last), b + m * (b - last_b)
        p = 1 / (1 + np.exp(-np.clip(np.bincount(at, weights=v[of], minlength=len(rows)) + vb, -30, 30)))
        gap = p - labels
        last, last_b = w, b
        w = v - step * (np.bincount(of, weights=gap[at], minlength=n) + ridge * v)
        b = vb - 4 / (longest * len(rows)) * gap.sum()
    return w, b


def train(docs: DataFrame, labels: DataFrame, *, max_rows: int = TRAIN_ROWS) -> ToxicityModel:
    """Learn from labelled documents; the character model covers all of ``docs``.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1; null is left out).  With more
    than ``max_rows`` labels, those with the lowest hash of their id are used.  Without both
    classes, every score is the share of label 1.
    """
    characters = character_model(docs)
    labels = labels.select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("_toxic")).dropna()
    total = labels.agg(F.count("*"), F.sum("_toxic")).first()
    if not total[1] or total[0] == total[1]:
        return ToxicityModel(characters, {}, 30.0 if total[1] else -30.0)
    bound = 1_000_000 * max_rows // max(total[0], max_rows)
    chosen = labels.filter(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < bound)
    sample = docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id")).select(F.coalesce("text", F.lit("")).alias("text"), "_toxic")
    shared = share(docs, characters)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, seen = Restorer(shared.value), (Counter(), Counter())
        for batch in batches:
            for t, label in zip(batch.column(0), batch.column(1).to_pylist()):
                words = restored_words(t.as_py(), shared.value, memo)
                seen[label > 0].update({f for w in words for f in features(w)})
        names = [*seen[1], *(seen[0].keys() - seen[1].keys())]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([s[k] for k in names], pa.int64()) for s in seen)], ["f", "clean", "toxic"])

    rate = total[1] / total[0]
    kinds = sample.mapInArrow(count, "f string, clean long, toxic long").groupBy("f").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    telling = kinds.filter((F.col("toxic") >= 3) & (F.col("toxic") > 3 * rate * (F.col("toxic") + F.col("clean"))))
    gain = F.col("toxic") * F.log(F.col("toxic") / (F.col("toxic") + F.col("clean") + 1) / rate)
    names = [r.f for r in telling.orderBy(gain.desc(), "f").limit(FEATURES).collect()]
    number = share(docs, {f: i for i, f in enumerate(names)})

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, known = Restorer(shared.value), number.value
        for batch in batches:
            rows = []
            for t in batch.column(0):
                words = restored_words(t.as_py(), shared.value, memo)
                rows.append(sorted({known[f] for w in words for f in features(w) if f in known}))
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.int32())), batch.column(1)], ["found", "_toxic"])

    rows = sample.mapInArrow(find, "found array<int>, _toxic int").toPandas()
    if not len(rows):
        return ToxicityModel(characters, {}, math.log(rate / (1 - rate)))
    weights, bias = fit_weights([np.asarray(r, dtype=int) for r in rows["found"]], rows["_toxic"].to_numpy(float), len(names))
    return ToxicityModel(characters, {f: float(w) for f, w in zip(names, weights) if abs(w) > 1e-6}, float(bias))


def score_texts(docs: DataFrame, model: ToxicityModel, *, text: str = "text", out: str = "toxicity") -> DataFrame:
    """Add the toxicity score of each whole text; null and empty texts get that of a text without telling words.

    Rows stay where they are.  A column named ``out`` is replaced.
    """
    shared = share(docs, model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value.scorer()
        for texts in batches:
            yield pa.array([own(t.as_py()) for t in texts], pa.float64())

    return docs.withColumn(out, F.arrow_udf(score, "double")(F.col(text)))


def document_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Model from the labels table, but for the fifth of the documents that is held out."""
    labels = read_table(spark, data_dir, "labels").filter(fold(F.col("doc_id"), 5) != 0)
    return train(docs.select("doc_id", "text"), labels)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score and decision for every document, with the held-out fifth marked."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_texts(docs, document_model(spark, docs, data_dir), out="score")
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
