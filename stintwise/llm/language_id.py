"""Language identification by error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier over character trigrams
predicts each bit, and the language whose codeword has the least weighted loss wins, so a few
wrong bits are outvoted.  Close losses mark a text as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import fold, share
from stintwise.sources.tables import read_table

#: Trigram buckets, characters handled at a time, and the least gap in score of an unambiguous text.
BUCKETS, BLOCK, CLEAR_GAP = 1 << 15, 1 << 20, 0.2
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def trigrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the character trigrams, a block at a time; runs of other characters count as one space."""
    letters = _letters()
    for at in range(0, len(text), BLOCK):
        codes = np.frombuffer(f" {text[at : at + BLOCK]} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
        known = letters[codes]
        keep = known.copy()
        keep[1:] |= known[:-1]
        keep[0] = True
        codes = np.where(known, codes, np.uint32(32))[keep]
        if known.any():
            h = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
            yield ((h ^ (h >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(17)


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` classes, a row each: every split of the classes for up to 6, else the best of 200 random codes."""
    if n <= 6:
        bits = [[1] + [1 if k >> i & 1 else -1 for i in range(n - 1)] for k in range(2 ** (n - 1) - 1)]
        return np.array(bits, dtype=float).T.reshape(n, -1)
    draw, best = np.random.default_rng(7), (0, None)
    for _ in range(200):
        code = draw.choice([-1.0, 1.0], size=(n, int(np.ceil(12 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = min((code.shape[1] - code[i] @ code[i + 1 :].T).min() for i in range(n - 1))
        best = max(best, (apart, code), key=lambda x: x[0])
    return best[1]


class LanguageModel:
    """Bit classifiers and codewords from trigram counts by language."""

    def __init__(self, counts: dict[str, np.ndarray]):
        self.names = sorted(counts)
        if not self.names:
            return
        chance = np.array([counts[k] + 0.5 for k in self.names])
        chance /= chance.sum(axis=1, keepdims=True)
        self.code = codewords(len(self.names))
        yes = self.code > 0
        self.weights = np.stack([np.log(chance[b].mean(axis=0) / chance[~b].mean(axis=0)) for b in yes.T], axis=1) if self.code.size else np.zeros((BUCKETS, 0))
        # What a text of each language is expected to get; a bit weighs by how surely its classifier knows the language.
        expected = chance @ self.weights
        self.scale = np.abs(expected).mean(axis=0) + 1e-9
        sure = np.maximum(expected * self.code, 1e-6) / self.scale
        self.trust = sure / np.maximum(sure.sum(axis=1, keepdims=True), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, score from 0 to 1, and whether the two best languages are close."""
        total, n = 0, 0
        for grams in trigrams(text or ""):
            n += len(grams)
            if self.names:
                total = total + self.weights[grams].sum(axis=0)
        if not n or not self.names:
            return UNDETERMINED, 0.0, True
        if len(self.names) == 1:
            return self.names[0], 1.0, False
        margin = np.clip(total / n / self.scale, -3, 3)
        loss = (self.trust * np.exp(-self.code * margin)).sum(axis=1)
        chance = np.exp(-4 * (loss - loss.min()))
        chance /= chance.sum()
        second, first = np.argsort(chance, kind="stable")[-2:]
        return self.names[first], float(chance[first]), bool(chance[first] - chance[second] < CLEAR_GAP)


def train(rows: DataFrame, *, text: str = "text", label: str = "lang") -> LanguageModel:
    """Fit on all rows with a text and a label.

    Tasks count trigrams by language, Spark adds the counts up, and one row of fixed size per
    language reaches the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for t, name in zip(batch.column(0), batch.column(1).to_pylist()):
                own = counts.setdefault(name, np.zeros(BUCKETS, dtype=np.int64))
                for grams in trigrams(t.as_py()):
                    own += np.bincount(grams, minlength=BUCKETS)
        for name, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(own[at], pa.int64())], ["name", "bucket", "n"])

    share(rows)
    seen = rows.select(text, label).dropna().mapInArrow(count, "name string, bucket int, n long")
    total = seen.groupBy("name", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = {}
    for name, own in total.groupby("name"):
        counts[name] = np.bincount(own["bucket"], weights=own["n"], minlength=BUCKETS)
    return LanguageModel(counts)


def identify(docs: DataFrame, model: LanguageModel, *, text: str = "text", out: str = "language") -> DataFrame:
    """Add a struct ``out`` of lang_pred, score and ambiguous.

    Texts that are null or have no letter get ``und`` with score 0, as does every text when the
    training rows had no language.  A column named ``out`` is replaced.
    """
    shared = share(docs, model)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            found = [own.predict(t.as_py()) for t in texts]
            columns = zip(*found) if found else ([], [], [])
            yield pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, (pa.string(), pa.float64(), pa.bool_()))], ["lang_pred", "score", "ambiguous"])

    return docs.withColumn(out, F.arrow_udf(predict, "struct<lang_pred:string,score:double,ambiguous:boolean>")(F.col(text)))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two thirds of the labelled ones; the others are held out."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(docs.filter(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "language.*")
