"""Jobs that compare, shard or repair rows, against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import os
import pickle

import numpy as np
import pytest

import corpus_pipeline
from stintwise.llm import chat_repair, common, decontamination, line_templates, near_duplicates, sharding, vector_forest

WORDS = np.array(["".join(w) for w in itertools.product("bdfgklmnprst", "aeiou", "lmnrst")])


def prose(seed: int, n: int) -> list[str]:
    return np.random.default_rng(seed).choice(WORDS, n).tolist()


def test_components_of_a_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 130)] + [(50, 50)]
    found = common.connected_components(spark.createDataFrame(edges, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {k: 0 for k in range(1, 21)} | {k: 100 for k in range(101, 130)}


def test_shards_are_gapless_and_grow_into_the_new_one(spark):
    rows = spark.range(5_000).selectExpr("id as doc_id", "id % 7 as shard")
    out = sharding.assign_shards(rows.drop("shard"), "doc_id", 8, ["doc_id"]).toPandas()
    assert (out["grown_shard"] == out["shard"]).mean() > 0.85
    assert set(out["grown_shard"][out["grown_shard"] != out["shard"]]) == {8}
    for _, own in out.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own))) and 500 < len(own) < 750
    odd = spark.createDataFrame([(None,), (None,), (3,)], "doc_id long")
    assert sharding.assign_shards(odd, "doc_id", 1, ["doc_id"]).selectExpr("sum(slot)").first()[0] == 3


def test_vector_links_against_all_pairs(spark, monkeypatch):
    draw = np.random.default_rng(1)
    base = draw.standard_normal((300, 16))
    near = np.concatenate([base[:40] + draw.normal(0, 0.08, (40, 16)), base[[5] * 60] + draw.normal(0, 0.05, (60, 16)), base[[7] * 30]])
    rows = [(k, v.tolist()) for k, v in enumerate(np.concatenate([base, near]))]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] + [1.0] * 15), (904, [1.0, 2.0])]
    cfg = vector_forest.ForestConfig(leaf_rows=60, block_rows=50)
    out = vector_forest.linked_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), cfg).toPandas().set_index("vec_id").sort_index()
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    np.fill_diagonal(linked, False)
    found = out["n_links"].to_numpy()[: len(rows)]
    assert (found <= linked.sum(axis=1)).all() and found.sum() >= 0.97 * linked.sum()
    assert (out.loc[900:, "n_links"] == 0).all() and out.loc[900:, "kept"].all()
    assert out.loc[430 - 1, "component_id"] == 7


def near_docs() -> list[tuple[int, str | None]]:
    rows: list[tuple[int, str | None]] = [(k, " ".join(prose(k, 120))) for k in range(60)]
    for k in range(40):  # one changed word: 5 of 116 shingles
        words = prose(3, 120)
        words[10 + 2 * k] = "changed"
        rows.append((100 + k, " ".join(words).upper()))
    return rows + [(200, rows[5][1]), (201, None), (202, ""), (203, "one two")]


def test_near_duplicates_are_one_class_each(spark):
    found = near_duplicates.near_duplicates(spark.createDataFrame(near_docs(), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert {classes[100 + k] for k in range(40)} == {3} and classes[200] == 5 and classes[202] == 201
    assert all(classes[k] == k for k in [*range(60), 203])
    assert near_duplicates.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("copies", [10, 100, 400])
def test_near_copies_are_linked_however_many_there_are(spark, copies):
    """Two words of 200 differ in each copy, so any two copies share at least 176 of 216 shingles."""
    base, texts = [f"w{i}" for i in range(200)], [" ".join(prose(k, 120)) for k in range(200)]
    for k in range(copies):
        words = base.copy()
        words[3 + k % 97], words[100 + (7 * k) % 97] = f"x{k}", f"y{k}"
        texts.append(" ".join(words))
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    classes = {r.doc_id: r.class_id for r in found.collect()}
    assert {classes[k] for k in range(200, 200 + copies)} == {200} and all(classes[k] == k for k in range(200))


def test_blocks_find_the_links_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 7)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(120)]
    texts = [" ".join(w if rng.random() > 0.01 else f"x{rng.integers(10**6)}" for w in base) for _ in range(40)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cfg = near_duplicates.NearDuplicateConfig()
    model = near_duplicates.weighted_shingles(docs, cfg)
    sent = pickle.loads(pickle.dumps(model))
    sets = [sent.weigh(t) for t in texts]
    # Documents 0 to 9 are one component; all share the bands 5 and 6, where a pair must count once.
    rows = [(band, i, 0 if i < 10 else i, i < 10, [5, 6], len(t)) for i, t in enumerate(texts) for band in (5, 6)]
    rest = spark.createDataFrame(rows, "band long, rep long, component long, in_main boolean, bands array<long>, bytes int")
    found = [tuple(sorted(r)) for r in near_duplicates.linked_in_blocks(docs, rest, common.share(docs, model), cfg).collect()]
    expected = {(i, j) for j in range(10, 40) for i in range(j) if sent.similarity(sets[i], sets[j]) >= cfg.similarity}
    assert len(found) == len(set(found)) and set(found) == expected and 20 < len(expected) < 700


def test_sample_agreement_follows_weighted_similarity():
    cfg = near_duplicates.NearDuplicateConfig(bands=400, samples=1)
    model = near_duplicates.WeightedShingles(cfg, np.zeros(0, dtype=np.uint64), np.zeros(0))
    model.__setstate__(model.__getstate__())
    words = prose(1, 300)
    a, b = " ".join(words[:200]), " ".join(words[60:260])
    exact = model.similarity(model.weigh(a), model.weigh(b))
    assert exact == pytest.approx(136 / 256)
    assert np.mean(np.equal(model.bands(a), model.bands(b))) == pytest.approx(exact, abs=0.08)


def test_reparameterised_questions_are_found(spark):
    """Question and documents are made up for the test."""
    question = "A train leaves Paris at 10 km per hour and meets another from Paris after 25 minutes, so how far did it go on that day"
    text = " ".join(prose(1, 50)) + ". {} " + " ".join(prose(2, 50))
    docs = [
        (1, text.format(question)),
        (2, text.format(question.replace("Paris", "Rome").replace("10", "12.5").replace("25", "7"))),
        (3, text.format(question.replace("leaves Paris", "leaves Rome"))),
        (4, text.format("nothing")), (5, None), (6, ""), (None, question),
    ]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, question), (8, None), (9, "too short")], "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (2, 7)]


def test_recurring_lines_go_and_copies_stay(spark):
    """Documents are made up for the test."""
    passage = " ".join(prose(99, 60))
    docs = [(k, " ".join(prose(k, 90)) + f"\nVisit number {k} of this page today\n{passage}\n" + " ".join(prose(500 + k, 40)), k) for k in range(12)]
    docs += [(100 + k, "\n".join(" ".join(prose(700 + i, 12)) for i in range(6)), k) for k in range(8)]
    docs += [(200, None, None), (201, "", None), (201, "", None)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string, at long"), removed="gone")
    rows = {r.doc_id: r for r in out.collect()}
    given = {k: t for k, t, _ in docs}
    assert out.count() == len(docs) and out.columns == ["doc_id", "text", "at", "gone"]
    for k in range(12):
        lines = given[k].split("\n")
        assert rows[k].text == f"{lines[0]}\n{lines[3]}" and rows[k].gone == 2
    assert all(rows[k].text == given[k] for k in [*range(100, 108), 200, 201])


def test_short_lines_go_only_when_repeated(spark):
    """Documents are made up for the test."""
    docs = [(k, " ".join(prose(k, 50)) + f"\nit was the {' '.join(prose(900 + k, 1 + k % 2))}\nread it all again") for k in range(20)]
    rows = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in rows} == {k: t.removesuffix("\nread it all again") for k, t in docs}


@pytest.mark.parametrize("n", [30, 300, 3000])
def test_templates_with_two_names_recur_at_any_size(spark, n):
    """Lines are made up for the test."""
    draw = np.random.default_rng(n)
    lines = [(k, f"this message was sent by {WORDS[i]} from the city of {WORDS[j]} to all of our readers") for k, (i, j) in enumerate(draw.integers(0, 300, (n, 2)))]
    own = [(n + k, "this message was " + " ".join(prose(k, 14))) for k in range(n)]
    found = line_templates.recurring_lines(spark.createDataFrame(lines + own, "key long, text string"), line_templates.TemplateConfig())
    assert sorted(r.key for r in found.collect()) == list(range(n))


def cheapest(roles: list[str]) -> float:
    """Least repair cost by trying every reading of every turn."""
    best = np.inf
    for plan in itertools.product([(r, m) for r in (1, 2, 3) for m in (0, 1)], repeat=len(roles)):
        costs = {0: 0.0}
        for role, (read, merged) in zip(roles, plan):
            own, after = chat_repair.role_costs(role)[read], {}
            for s, t, m, between in chat_repair.STEPS:
                if s in costs and t == read and m == merged:
                    after[t] = min(after.get(t, np.inf), costs[s] + own + chat_repair.MERGE * m + chat_repair.INSERT * len(between))
            costs = after
        best = min([best, *(c + chat_repair.INSERT * (3 - max(s, 1)) for s, c in costs.items())])
    return best


def test_chat_repair_is_legal_and_cheapest(spark, monkeypatch):
    """Chats are made up for the test."""
    monkeypatch.setattr(chat_repair, "CHUNK", 2)
    draw = np.random.default_rng(4)
    names = ["system", "user", "assistant", "tool", None]
    chats = {k: [names[i] for i in draw.choice(5, draw.integers(1, 5), p=[0.15, 0.35, 0.35, 0.1, 0.05])] for k in range(25)}
    rows = [(k, i, role, f"t{i}", "x") for k, roles in chats.items() for i, role in enumerate(roles)]
    out = chat_repair.repair_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")).toPandas()
    assert len(out) == len(rows)
    for k, own in out.sort_values("position").groupby("conv_id"):
        text = "".join(own["rendered"])
        order = [line[2:-2] for line in text.split("\n") if line.startswith("<|")]
        body = order[1:] if order[0] == "system" else order
        assert body == ["user", "assistant"] * (len(body) // 2) and body
        read = {r: i for i, r in enumerate(chat_repair.ROLES)}
        given = sum(chat_repair.role_costs(a)[read[b]] for a, b in zip(chats[k], own["role"])) + chat_repair.MERGE * (own["action"] == "merge").sum()
        added = len(order) - (own["action"] != "merge").sum()
        assert given + chat_repair.INSERT * added == pytest.approx(cheapest(chats[k]))


def test_pipeline_stages_keep_columns_and_clean_documents(spark, odd_dir, scratch):
    docs = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).withColumn("count", near_duplicates.F.lit(1))
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs.count()
        stage(spark, docs, odd_dir).write.parquet(f"{scratch}/{name}")
        after = spark.read.parquet(f"{scratch}/{name}")
        assert after.columns[: len(docs.columns)] == docs.columns and 0.8 * before < after.count() <= before
        docs = after
    assert docs.filter("n_tokens is null").count() == 0
