"""Toxicity, language, BPE and token-count jobs on small made-up texts."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from stintwise.llm import bpe, language_id, token_counts, toxicity

DOCS = "doc_id long, text string, ids string, score double"


@pytest.fixture(scope="module")
def encoder():
    return bpe.load_encoder(bpe.encoder_path())


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=encoder.ranks, special_tokens={})


def ids_of(packed: bytes) -> list[int]:
    return np.frombuffer(packed, dtype="<u4").tolist()


def test_perfect_hash_fills_every_place_once(encoder):
    assert sorted(map(encoder.whole.find, encoder.ranks)) == list(range(len(encoder.ranks)))
    assert encoder.whole.find(b"no such entry") == -1
    assert bpe.PerfectHash([]).find(b"a") == -1


@settings(max_examples=200, deadline=None)
@given(text=st.text(max_size=200))
def test_encoding_equals_tiktoken_and_decodes_to_the_text(encoder, reference, text):
    assert ids_of(encoder.encode(text)) == reference.encode_ordinary(text)
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_very_long_texts_and_words(encoder, reference):
    for text in ("a b\n" * 100_000, "xyz" * 20_000):
        assert encoder.decode(encoder.encode(text)) == text.encode()
    assert ids_of(encoder.encode("ab" * 500)) == reference.encode_ordinary("ab" * 500)


def test_encoding_odd_rows_keeps_clashing_columns(spark, encoder):
    docs = spark.createDataFrame([(1, None, "x", 1.0), (2, "", "y", None), (None, "two words", None, 2.0), (None, "two words", None, 2.0)], DOCS)
    rows = bpe.encode_texts(docs, encoder, ids="packed").collect()
    assert [len(r.packed) // 4 for r in rows] == [0, 0, 2, 2]
    assert [r.ids for r in rows] == ["x", "y", None, None]
    assert bpe.encode_texts(docs.limit(0), encoder).count() == 0


def test_large_batches_are_handed_over_in_parts(spark, encoder):
    texts = [None if k % 7 == 0 else f"{k} a b\n" * (2_000 * (k % 5)) for k in range(60)]
    parts = list(bpe.encoded_parts(encoder, pa.array(texts)))
    longest = max(len(encoder.encode(t)) for t in texts)
    assert len(parts) > 1 and max(sum(len(i.as_py()) for i in p.field("ids")) for p in parts) < bpe.HANDED_OVER + longest
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    rows = bpe.encode_texts(docs, encoder).collect()
    assert [(r.doc_id, r.ids, r.decoded) for r in rows] == [(k, encoder.encode(t), (t or "").encode()) for k, t in enumerate(texts)]


def test_encoded_documents_round_trip(spark, tiny_dir):
    rows = bpe.encoded_documents(spark, tiny_dir).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(tiny_dir, "documents.parquet")).collect()}
    assert {r.doc_id: r.decoded_sha256 for r in rows} == {k: hashlib.sha256(t.encode()).hexdigest() for k, t in texts.items()}


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_token_attribution_against_each_byte(encoder, rule):
    text = "Füür\n\n\n  alle 123 \n日本語 text\n"
    spans = token_counts.line_spans(text)
    assert "".join(text[a:b] for a, b in spans) == text
    ids = np.frombuffer(encoder.encode(text), dtype="<u4")
    owner = [k for k, (a, b) in enumerate(spans) for c in text[a:b] for _ in c.encode()]
    expected, at = np.zeros(len(spans)), 0
    for n in encoder.lengths[ids]:
        own = np.bincount(owner[at : at + n], minlength=len(spans))
        if rule == "first":
            expected[owner[at]] += 1
        elif rule == "most":
            expected[np.argmax(own)] += 1
        else:
            expected += own / n
        at += n
    assert np.allclose(token_counts.attribute_tokens(text, ids, encoder.lengths, spans, rule), expected)


def test_section_counts_of_odd_rows(spark, encoder):
    docs = spark.createDataFrame([(1, None, "", 0.0), (2, "a\nb", "", 0.0)], DOCS)
    rows = token_counts.count_section_tokens(docs, encoder).orderBy("doc_id", "section").collect()
    assert [(r.doc_id, r.section, r.start, r.end, r.n_tokens) for r in rows] == [(1, 0, 0, 0, 0.0), (2, 0, 0, 2, 2.0), (2, 1, 2, 3, 1.0)]


@pytest.mark.parametrize("n", [2, 4, 9])
def test_codewords_differ_in_several_bits(n):
    code = language_id.codewords(n)
    apart = min((code[i] != code[j]).sum() for i in range(n) for j in range(i))
    assert apart >= {2: 1, 4: 4, 9: 8}[n]


def test_held_out_languages(spark, sf_dir):
    found = language_id.document_languages(spark, sf_dir)
    truth = spark.read.parquet(os.path.join(sf_dir, "documents.parquet")).select("doc_id", "lang")
    rows = found.filter("held_out").join(truth, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97


def test_languages_of_odd_rows(spark):
    rows = [("the cat and the hat", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("die", None)]
    model = language_id.train(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([("the hat",), ("die Katze",), (None,), ("",), ("12 ?!",)], "text string")
    out = [r.language for r in language_id.identify(docs, model).collect()]
    assert [r.lang_pred for r in out] == ["en", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in out)
    untrained = language_id.train(spark.createDataFrame([], "text string, lang string"))
    assert language_id.identify(docs, untrained).first().language.lang_pred == "und"


def test_disguised_words_are_restored():
    """The insults and their disguises are made up for the test."""
    counts = np.zeros((64, 64, 64))
    index = {c: i + 1 for i, c in enumerate(toxicity.ALPHABET)}
    for word in ["idiot", "stupid", "loser", "good", "little", "a", "x"] * 50:
        codes = [0, 0, *map(index.get, word), 0]
        for a, b, c in zip(codes, codes[1:], codes[2:]):
            counts[a, b, c] += 1
    model = toxicity.CharacterModel(counts.reshape(-1))
    memo = toxicity.Restorer(model)
    for text, word in [("1d10t!", "idiot"), ("$tup1d", "stupid"), ("loooooser", "loser"), ("s t u p i d", "stupid"), ("i.d.i.o.t", "idiot"), ("st*pid", "stupid")]:
        assert word in toxicity.restored_words(f"a {text} x", model, memo), text
    assert toxicity.restored_words("in 2024 good", model, memo) == {"in", "2024", "good"}
    # Length doesn't matter: stretched words, and an insult anywhere in a long spaced-out passage.
    assert toxicity.restored_words("l" + "o" * 100 + "ser", model, memo) == {"loser"}
    for before in range(190, 204):
        assert "stupid" in toxicity.restored_words("x  " * before + "s t u p i d  " + "x  " * 50, model, memo), before
    assert len(toxicity.restored_words("a1" * 200_000, model, memo)) == 1


def test_held_out_toxicity(spark, sf_dir):
    scored = toxicity.document_toxicity(spark, sf_dir)
    labels = spark.read.parquet(os.path.join(sf_dir, "labels.parquet"))
    rows = scored.filter("held_out").join(labels, "doc_id").collect()
    hit = [r.predicted for r in rows if r.toxic == 1]
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.95 and np.mean(hit) > 0.7


def test_toxicity_without_both_classes(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None), (3, "")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([(1, 0), (2, None)], "doc_id long, toxic int"))
    assert [round(r.toxicity, 6) for r in toxicity.score_texts(docs, model).collect()] == [0.0, 0.0, 0.0]
