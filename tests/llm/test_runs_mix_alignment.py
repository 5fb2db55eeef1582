"""Periodic runs, source mixes and token alignment against plain versions of the same rules."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from stintwise.llm import periodic_runs, source_mixing, token_alignment

# All texts and rows here are made up for the tests.


def plain_runs(words: list[str], least: int = 12) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i + q >= max(least, 2 * q):
                found.setdefault((i, j + q - i), q)
            i = j + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_equal_those_of_comparing_all_distances(spark):
    rng = random.Random(3)
    texts = [None, "", " \t", "a " * 11, "a " * 12, "x y " * 40, "ab" * 50]
    texts += [" ".join(rng.choice("ab") for _ in range(rng.randint(1, 120))) for _ in range(60)]
    for _ in range(40):  # nested and broken repetitions
        unit = [rng.choice("abcdefgh") for _ in range(rng.randint(1, 90))]
        words = (unit * rng.randint(1, 9))[rng.randint(0, 5) :] + [rng.choice("abc") for _ in range(rng.randint(0, 20))]
        texts.append(" ".join(words * rng.randint(1, 3)))
    unit = [str(rng.random()) for _ in range(7001)]
    texts.append("\n".join(unit * 3 + ["end"]))  # much longer than a tile
    texts += texts[10:20]
    docs = spark.createDataFrame([(i % 120, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, _own string")
    got = periodic_runs.with_runs(docs).collect()
    assert len(got) == len(texts)
    want = Counter()
    for i, t in enumerate(texts):
        words = [w.decode() for w in (t or "").encode().split()]
        runs = plain_runs(words) if len(words) < 9000 else [(0, 21003, 7001)]
        want[i % 120, tuple(runs), collapsed(words, runs), "kept"] += 1
    assert Counter((r.doc_id, tuple(tuple(x) for x in r.runs), r.collapsed, r._own) for r in got) == want


def test_runs_of_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert periodic_runs.run_digests(none).collect() == []
    assert source_mixing.mix_sources(none.select("doc_id", F.array("text").alias("sources"), F.lit(1).alias("size"))).documents.collect() == []


def flow_figures(sent, supplies, copies=3):
    """Words sent, and their cost."""
    used = {p: sum(own.values()) for p, own in sent.items()}
    return sum(used.values()), sum(1 + (i // supplies[p]) for p, n in used.items() for i in range(n))


def test_flow_is_the_cheapest_of_all():
    rng = random.Random(5)
    for _ in range(150):
        sources = ["a", "b", None][: rng.randint(1, 3)]
        members = {str(i): rng.sample(sources, rng.randint(1, len(sources))) for i in range(rng.randint(1, 3))}
        supplies = {p: rng.randint(0, 2) for p in members}
        targets = {s: rng.randint(0, 4) for s in sources}
        sent = source_mixing.cheapest_flow(supplies, members, targets)
        edges = [(p, s) for p in members for s in members[p]]
        best = (0, 0)
        for amounts in itertools.product(*[range(min(3 * supplies[p], targets[s]) + 1) for p, s in edges]):
            trial: dict = {p: {} for p in members}
            for (p, s), n in zip(edges, amounts):
                trial[p][s] = n
            fits = all(sum(own.get(s, 0) for own in trial.values()) <= targets[s] for s in sources)
            if fits and all(sum(trial[p].values()) <= 3 * supplies[p] for p in members):
                words, cost = flow_figures(trial, supplies)
                best = min(best, (-words, cost))
        words, cost = flow_figures(sent, supplies)
        assert (-words, cost) == best, (supplies, members, targets, sent)


def test_mix_meets_the_targets(spark):
    rng = random.Random(7)
    names = [["a"], ["a", "b"], ["b", "c", "c"], [None], ["d"], [], None]
    rows = [(i, names[min(rng.randrange(9), 6)], rng.choice([0, 1, 5, 30, 90, None, 2000 if i % 90 == 0 else 7])) for i in range(3000)]
    rows += rows[:50]
    docs = spark.createDataFrame(rows, "doc_id long, sources array<string>, size long")
    mix = source_mixing.mix_sources(docs)
    got = mix.documents.collect()
    assert len(got) == len(rows)
    filled = Counter()
    for r in got:
        assert r.taken == len(r.taken_for) * (r["size"] or 0) and len(r.taken_for) <= 3
        assert set(r.taken_for) <= set(r.sources or [])
        for s in r.taken_for:
            filled[s] += r["size"]
    assert sum(mix.targets.values()) == pytest.approx(sum(r[2] or 0 for r in rows if r[1]))
    for s, target in mix.targets.items():
        assert target <= 3 * mix.sizes[s] and abs(filled[s] - target) <= max(0.02 * target, 2000)
    again = source_mixing.mix_sources(docs.orderBy(F.rand(1))).documents.collect()
    assert Counter(map(str, again)) == Counter(map(str, got))


def test_targets_stop_at_three_copies():
    assert source_mixing.source_targets({"a": 100, "b": 10, None: 90}, 200) == {"a": 42.5, "b": 30.0, None: 127.5}


def plain_alignment(aligner, texts):
    """Groups and links of each text, both tokenizers applied to the whole."""
    out = []
    for text in texts:
        a, b = (aligner.a.encode_ordinary(" " + text), aligner.b.encode(text)) if text else ([], [])
        parts = [[aligner.bytes_a[i] for i in a], [aligner.bytes_b[i] for i in b]]
        if not text or any(b"".join(p) != (" " + text).encode() for p in parts):
            out.append(([], [], "", []))
            continue
        ends = [list(itertools.accumulate(map(len, p))) for p in parts]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = [[[], []] for _ in cuts]
        for side, ids in enumerate((a, b)):
            for i, end in zip(ids, ends[side]):
                groups[next(k for k, c in enumerate(cuts) if c >= end)][side].append(i)
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        out.append((a, b, written, [(x, y) for g in groups for x in g[0] for y in g[1]]))
    return out


def test_alignment_equals_that_of_whole_texts(spark, monkeypatch):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    monkeypatch.setattr(token_alignment, "BLOCK_WORDS", 300)
    rng = random.Random(11)
    words = ["the", "stint", "Wörter", "1234", "it's", "日本語", "a\nb", "\n\n", "", "\t", "🏁", "<s>", "aaaaaaaaaaaa", "naïve,", "tyre-life"]
    texts = [None, "", " ", "  x", "x  ", "\n", "▁", "a▁b", "<|endoftext|>", "a" * 3000, "日本" * 400]
    texts += [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(150)]
    texts += texts[20:40]
    docs = spark.createDataFrame([(i if i % 7 else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, block int").repartition(3)
    aligner = token_alignment.load_aligner()
    got = token_alignment.token_alignment(docs, aligner).collect()
    plain = plain_alignment(aligner, texts)
    held = Counter(pair for *_, links in plain for pair in set(links))
    most = Counter()
    for (a, _), n in held.items():
        most[a] = max(most[a], n)
    want = Counter()
    for i, (a, b, written, links) in enumerate(plain):
        n_groups = written.count(";") + 1 if written else 0
        best = sum(held[x] == most[x[0]] for x in links)
        want[i if i % 7 else None, len(a), len(b), n_groups, len(links), best, sum(held[x] for x in links), written] += 1
    assert Counter(map(tuple, got)) == want
