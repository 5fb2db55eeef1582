"""Turns the raw documents table into a clean, tokenised training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; :func:`run` writes it as Parquet
and reads it back as the next stage's ``docs``.  All stages but the last keep the columns of
``docs``.  Stages that compare documents tell rows apart by id and text, so rows that share an id or
have none are documents of their own; equal rows are one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm import bpe, decontamination, line_templates, near_duplicates, toxicity
from stintwise.sources.tables import read_table


def _with_rows(docs: DataFrame) -> DataFrame:
    """Each document as ``doc``, next to a key made of its id and text."""
    return docs.select(F.struct(*docs.columns).alias("doc"), F.xxhash64("doc_id", "text").alias("row"))


def _named_rows(docs: DataFrame) -> DataFrame:
    return _with_rows(docs).select(F.col("row").alias("doc_id"), "doc.text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score 0.5 or more for toxicity."""
    model = toxicity.document_model(spark, docs, data_dir)
    out = next(name for i in range(len(docs.columns) + 1) if (name := f"toxicity_{i}") not in docs.columns)
    return toxicity.score_texts(docs, model, out=out).filter(F.col(out) < 0.5).drop(out)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines that recur across documents out of the texts."""
    return line_templates.drop_recurring_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate class, and one of equal rows."""
    extra = near_duplicates.near_duplicates(_named_rows(docs)).filter("not kept").select(F.col("doc_id").alias("row"))
    return _with_rows(docs).join(extra, "row", "left_anti").dropDuplicates(["row"]).select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark question."""
    leaks = decontamination.contaminated(_named_rows(docs), read_table(spark, data_dir, "benchmark"))
    return _with_rows(docs).join(leaks.select(F.col("doc_id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add token ids (packed unsigned 32-bit integers) and their number; every text must decode to itself."""
    out = bpe.encode_texts(docs, bpe.load_encoder(bpe.encoder_path()), ids="token_ids", decoded="_decoded")
    same = F.col("_decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = F.when(same, F.col("token_ids")).otherwise(F.raise_error(F.lit("a text doesn't decode to itself")).cast("binary"))
    return out.withColumns({"token_ids": checked, "n_tokens": (F.octet_length("token_ids") / 4).cast("long")}).drop("_decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table; their outputs go to a new folder in the checkpoint folder."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running the pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = f"{folder}/corpus-{uuid.uuid4().hex}/{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
