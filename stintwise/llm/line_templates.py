"""Recurring lines removed from documents by log-template parsing.

A tree of fixed depth sorts lines by their number of words and their first words.  Within a leaf,
words that vary from line to line become wildcards, so lines that differ in a number or a name
are one template.  Lines whose template recurs in several documents are dropped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.common import sized, written
from stintwise.operators.ordinal import checkpointed
from stintwise.sources.tables import read_table


@dataclass(frozen=True)
class TemplateConfig:
    """A template recurs if it is in at least ``documents`` of them; ``depth`` leading words lead to a leaf.

    At least ``constant`` of a template's words after the leading ones, which all lines of a leaf
    share, must be the same in that many documents.  Its words must belong together: of the leaf's
    lines with its rarest constant word, at least ``together`` are its own.  So names stay variable
    in a table of any size, and common words alone make no template.  Lines of fewer than ``words``
    words go only if they are equal and have no variable word.  A document of which more than
    ``copied`` (by words) recurs may be a copy as a whole, so it says nothing about its lines: a
    line goes, from every document that has it, if ``documents`` others have it too.  Lines that only copies share stay in all of
    them, for document-level deduplication to decide.
    """

    documents: int = 5
    depth: int = 3
    constant: float = 0.6
    together: float = 0.8
    words: int = 3
    copied: float = 0.8


def masked_lines(text: Column) -> Column:
    """Lines in lower case, with single blanks; words with a digit are variable from the start."""
    masked = F.regexp_replace(F.lower(text), r"(?<!\S)[^\s\p{N}]*+\p{N}\S*", "*")
    return F.transform(F.split(F.regexp_replace(masked, r"[^\S\n ][^\S\n]*| [^\S\n]+", " "), "\n"), lambda line: F.trim(line))


def word_count(line: Column) -> Column:
    return F.when(line == "", 0).otherwise(F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit(""))) + 1)


def recurring_lines(rows: DataFrame, cfg: TemplateConfig) -> DataFrame:
    """Lines (key, at, with their words, template and the document's ``total`` words) whose template recurs; ``rows`` has a document ``key`` and its text."""

    def leaf(line: Column) -> Column:
        return F.xxhash64(word_count(line), F.substring_index(line, " ", cfg.depth))

    # Lines are masked once; both passes read the written result.
    lines = F.transform(masked_lines(F.col("text")), lambda line, i: F.struct(i.alias("at"), line.alias("line"), word_count(line).alias("words")))
    counted = F.filter("lines", lambda x: (x["words"] >= cfg.words) | ((x["words"] > 0) & ~F.contains(x["line"], F.lit("*"))))
    split = rows.select("key", lines.alias("lines")).select(
        "key", F.aggregate("lines", F.lit(0), lambda n, x: n + x["words"]).alias("total"), counted.alias("lines")
    )
    split = split.select("key", "total", F.transform("lines", lambda x: x.withField("leaf", leaf(x["line"]))).alias("lines"))
    split = written(split, "lines")
    leaves = split.select(F.explode(F.array_distinct("lines.leaf")).alias("leaf")).groupBy("leaf").count()
    busy = checkpointed(leaves.filter(F.col("count") >= cfg.documents).select("leaf"))
    kept = checkpointed(split.select("key", "total", F.explode("lines").alias("x")).select("key", "total", "x.*").join(sized(busy), "leaf"))

    # Equal lines are one variant that counts as often as documents have it.
    variants = kept.select("key", "leaf", "words", "line").distinct().groupBy("leaf", "words", "line").count()
    variants = checkpointed(variants.withColumn("variant", F.xxhash64("line")))
    equal = variants.filter(F.col("count") >= cfg.documents).select("leaf", "variant", F.lit(True).alias("equal"))

    # A line's words, commonest in their place first, are a chain of templates, each with one more constant than the one before.
    rest = F.slice(F.split("line", " "), cfg.depth + 1, F.greatest(F.col("words") - cfg.depth, F.lit(0)))
    places = variants.select("leaf", "variant", "words", "count", F.posexplode(rest).alias("place", "word"))
    firm = places.groupBy("leaf", "place", "word").agg(F.sum("count").alias("n")).filter(F.col("n") >= cfg.documents)
    chain = Window.partitionBy("leaf", "variant").orderBy(F.desc("n")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    steps = places.join(firm, ["leaf", "place", "word"]).select("leaf", "variant", "words", "count", "n", F.count("*").over(chain).alias("held"), F.bit_xor(F.xxhash64("place", "word")).over(chain).alias("template"))
    steps = checkpointed(steps.filter(F.col("held") >= cfg.constant * (F.col("words") - cfg.depth)).distinct())
    bound = steps.groupBy("leaf", "template", "n").agg(F.sum("count").alias("lines")).filter((F.col("lines") >= cfg.documents) & (F.col("lines") >= cfg.together * F.col("n")))
    widest = steps.join(bound, ["leaf", "template", "n"]).groupBy("leaf", "variant").agg(F.min_by("template", "held").alias("template"))

    named = kept.select("key", "total", "at", "words", "leaf", F.xxhash64("line").alias("variant"))
    named = named.join(sized(checkpointed(equal)), ["leaf", "variant"], "left").join(sized(checkpointed(widest)), ["leaf", "variant"], "left")
    named = checkpointed(named.filter("equal or template is not null"))
    often = named.select("key", "leaf", "template").dropna().distinct().groupBy("leaf", "template").count().filter(F.col("count") >= cfg.documents).select("leaf", "template", F.lit(True).alias("often"))
    found = named.join(sized(checkpointed(often)), ["leaf", "template"], "left").filter("equal or often")
    return found.select("key", "total", "at", "words", "leaf", F.when(F.col("often"), F.col("template")).otherwise(F.col("variant")).alias("line"))


def shared_passages(found: DataFrame, cfg: TemplateConfig) -> DataFrame:
    """Those of the recurring lines (key, at) that don't recur merely because whole documents are copies.

    Documents that aren't mostly made of recurring lines show which ones are shared passages.
    """
    own = F.sum("words").over(Window.partitionBy("key")) <= cfg.copied * F.col("total")
    found = checkpointed(found.select("key", "at", "leaf", "line", own.alias("own")))
    shared = found.filter("own").select("key", "leaf", "line").distinct().groupBy("leaf", "line").count()
    shared = checkpointed(shared.filter(F.col("count") >= cfg.documents).select("leaf", "line"))
    return found.join(sized(shared), ["leaf", "line"], "left_semi").select("key", "at")


def drop_recurring_lines(docs: DataFrame, cfg: TemplateConfig = TemplateConfig(), *, key: str = "doc_id", text: str = "text", removed: str | None = None) -> DataFrame:
    """``docs`` without the lines whose template recurs across documents; all columns and rows stay.

    ``removed`` names an added column with the number of lines dropped.  Equal rows count as one
    document.  A null text stays null; a document that holds nothing else becomes empty.
    """
    own = F.xxhash64(F.col(key), F.col(text))
    rows = docs.select(own.alias("key"), F.col(text).alias("text")).filter("text is not null")
    gone = shared_passages(recurring_lines(rows, cfg), cfg).groupBy("key").agg(F.collect_set("at").alias("gone"))
    gone = checkpointed(gone.select(F.col("key").alias("at"), "gone"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), own.alias("own"), F.col(text).alias("text"))
    joined = rows.join(sized(gone, F.size("gone")), F.col("own") == F.col("at"), "left")
    left = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("gone", i)), "\n")
    values = {c: F.col("doc")[c] for c in docs.columns}
    values[text] = F.when(F.col("gone").isNotNull(), left).otherwise(F.col("text"))
    if removed:
        values[removed] = F.coalesce(F.size("gone"), F.lit(0))
    return joined.select(*[v.alias(c) for c, v in values.items()])


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs, removed="lines_dropped")
