"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section by itself would count tokens that the document as a whole never has.
Here the whole text is encoded once; the byte spans of its tokens are then matched with the
sections' character spans, and a token that crosses a boundary goes by a stated rule.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.bpe import Encoder, encoder_path, load_encoder
from stintwise.llm.common import share
from stintwise.sources.tables import read_table

#: Who gets a token that lies in several sections: the section of its first byte, the one with
#: most of its bytes (the earlier if equal), or each by its share of the bytes.
RULES = ("first", "most", "share")


def line_spans(text: str) -> np.ndarray:
    """Character spans of the lines, each with its line end; an empty text has one empty line."""
    ends = np.cumsum([len(line) + 1 for line in text.split("\n")])
    ends[-1] -= 1
    return np.column_stack([np.concatenate([[0], ends[:-1]]), ends])


def attribute_tokens(text: str, ids: np.ndarray, lengths: np.ndarray, spans: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens of each section.  ``spans`` are sorted, don't overlap and may leave gaps, whose tokens count nowhere.

    ``lengths`` has the byte length of every token id.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; choose one of {RULES}")
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    if len(raw) != len(text):
        spans = np.append(np.flatnonzero((raw & 0xC0) != 0x80), len(raw))[spans]
    spans = spans.astype(np.int64)
    full = np.flatnonzero(spans[:, 1] > spans[:, 0])
    counts = np.zeros(len(spans))
    if not len(full) or not len(ids):
        return counts
    starts, ends = spans[full, 0], spans[full, 1]
    stop = np.cumsum(lengths[ids])
    start = stop - lengths[ids]
    first = np.searchsorted(starts, start, side="right") - 1
    last = np.searchsorted(starts, stop - 1, side="right") - 1
    if rule == "first":
        inside = (first >= 0) & (start < ends[first])
        counts[full] = np.bincount(first[inside], minlength=len(full))
        return counts
    inside = (first == last) & (first >= 0) & (stop <= ends[last])
    own = np.bincount(first[inside], minlength=len(full)).astype(float)
    for a, b, i, j in zip(start[~inside], stop[~inside], first[~inside], last[~inside]):
        k = np.arange(max(i, 0), j + 1)
        overlap = np.maximum(0, np.minimum(ends[k], b) - np.maximum(starts[k], a))
        if not overlap.any():
            continue
        if rule == "share":
            own[k] += overlap / (b - a)
        else:
            own[k[np.argmax(overlap)]] += 1
    counts[full] = own
    return counts


def count_section_tokens(
    docs: DataFrame,
    encoder: Encoder,
    *,
    key: str = "doc_id",
    text: str = "text",
    sections: Callable[[str], np.ndarray] = line_spans,
    rule: str = "first",
) -> DataFrame:
    """One row per document and section: ``key``, section, start, end (characters) and n_tokens.

    ``sections`` gives the sorted character spans of a text.  A null text counts as empty.  With
    the rules ``first`` and ``most`` the counts are whole numbers.  Nothing is shuffled.
    """
    shared = share(docs, encoder)

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = shared.value
        for texts in batches:
            spans, counts = [], []
            for value in texts:
                t = value.as_py() or ""
                spans.append(sections(t))
                counts.append(attribute_tokens(t, np.frombuffer(own.encode(t), dtype="<u4"), own.lengths, spans[-1], rule))
            offsets = np.concatenate([[0], np.cumsum([len(c) for c in counts])]).astype(np.int32)
            flat = np.concatenate([*spans, np.zeros((0, 2), dtype=np.int64)])
            order = np.arange(len(flat)) - np.repeat(offsets[:-1], np.diff(offsets))
            fields = [pa.array(order, pa.int32()), pa.array(flat[:, 0], pa.int64()), pa.array(flat[:, 1], pa.int64()), pa.array(np.concatenate([*counts, []]), pa.float64())]
            yield pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, ["section", "start", "end", "n_tokens"]))

    found = F.arrow_udf(count, "array<struct<section:int,start:long,end:long,n_tokens:double>>")(F.col(text))
    return docs.select(F.col(key), F.explode(found).alias("_s")).select(key, "_s.*")


def line_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every line of every document; a token across a line end belongs to the line it starts in."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = count_section_tokens(docs, load_encoder(encoder_path(tokenizer_dir)))
    return out.withColumn("n_tokens", F.col("n_tokens").cast("long"))
