"""Links, passages and rows that are easily lost; all texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from stintwise.llm import decontamination, line_templates, vector_forest
from tests.llm.test_corpus_jobs import prose


def test_shared_passages_go_from_short_documents_too(spark):
    passage = " ".join(prose(1, 60))
    docs = [(k, f"{' '.join(prose(10 + k, 40))}\n{passage}\nSubscribe now", 0) for k in range(10)]
    docs += [(k, f"{passage}\n{' '.join(prose(10 + k, 12))}", 0) for k in range(10, 20)]
    whole = "\n".join(" ".join(prose(100 + i, 12)) for i in range(6))
    docs += [(k, whole + (f"\n{' '.join(prose(200 + k, 5))}" if k % 2 else ""), 0) for k in range(20, 32)]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(docs, "doc_id long, text string, _gone long"))
    got = {r.doc_id: r.text for r in out.collect()}
    assert out.columns == ["doc_id", "text", "_gone"]
    assert all(passage not in got[k] and "Subscribe" not in got[k] and len(got[k].split()) == (40 if k < 10 else 12) for k in range(20))
    assert all(got[k] == text for k, text, _ in docs if k >= 20)


def test_every_place_of_a_question_counts(spark):
    question = "A car leaves Korvanta with 40 litres of fuel and burns 3 litres per lap so how many laps can it drive before Korvanta runs dry for all 40 of them"
    altered = question.replace("40 litres", "50 litres").replace("all 40", "all 60")
    changed = question.replace("burns", "uses")
    docs = [(1, f"{altered} . {' '.join(prose(3, 50))} . {question}"), (2, altered), (3, changed), (4, "we ask who won it and go"), (5, "who won them"), (6, None)]
    asked = [(7, question), (8, "who won it"), (9, None), (10, "")]
    found = decontamination.contaminated(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(asked, "item_id int, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 7), (3, 7), (4, 8)]


def test_vectors_of_each_length_link(spark):
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, 0.1, 0.0]), (3, [1.0, 2.0]), (4, [1.0, 2.0]), (5, [1.0, 0.0]), (6, None), (7, [0.0])]
    got = vector_forest.linked_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (1, 1), 2: (1, 1), 3: (1, 3), 4: (1, 3), 5: (0, 5), 6: (0, 6), 7: (0, 7)}


def test_pipeline_tells_rows_apart_by_id_and_text(spark, tiny_dir):
    texts = [" ".join(prose(k, 40)) for k in range(4)]
    leak = spark.read.parquet(f"{tiny_dir}/benchmark.parquet").filter(F.length("text") > 60).first().text
    docs = spark.createDataFrame([(1, texts[0], "x"), (1, texts[1], "x"), (None, texts[2], "x"), (None, leak, "x"), (2, texts[3], "y"), (2, texts[3], "y"), (3, texts[3], None)], "doc_id long, text string, row string")
    out = corpus_pipeline.drop_near_duplicates(spark, docs, tiny_dir)
    assert out.columns == docs.columns and sorted(r.text for r in out.collect()) == sorted([*texts, leak])
    out = corpus_pipeline.drop_contaminated(spark, out, tiny_dir)
    assert sorted(r.text for r in out.collect()) == sorted(texts)
