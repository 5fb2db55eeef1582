"""Documents that contain benchmark questions, also with other numbers, names and units.

Texts are reduced to templates: numbers, units and names become typed placeholders.  Documents
and questions are joined on windows of template words.  Where most of a question is found, its
slots are compared: a re-used question puts one value wherever the original has one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.llm.common import once
from stintwise.operators.ordinal import checkpointed
from stintwise.sources.tables import read_table

#: Words in a window, and the share of a question's windows that a document must have.
WINDOW, COVERAGE = 5, 0.5
#: Words that may be put in or left out before the rest of a question still counts as the same place.
SLACK = 16
#: Question windows up to this number (some 30 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_WINDOWS = 500_000
#: Units that may follow a number.
UNITS = "km|cm|mm|m|kg|mg|g|lb|lbs|oz|ml|l|s|sec|min|h|hours?|days?|weeks?|years?|miles?|meters?|metres?|dollars?|euros?|usd|eur|percent"


def template_words(text: Column, values: bool = False) -> Column:
    """Template words of a text: # for a number, ¤ for a unit after one, @ for a name; other words in lower case.

    A name is a capitalised word after one that doesn't end a sentence.  Punctuation doesn't count.
    With ``values``, placeholders keep what they stand for (as #125 for 12.5), word by word the same otherwise.
    """
    own = "$0" if values else ""
    plain = F.translate(F.coalesce(text, F.lit("")), "#@¤", "   ")
    named = F.lower(F.regexp_replace(plain, r"(?<=[\p{Ll}\p{N},] )\p{Lu}[\p{L}\p{M}]*", f"@{own}"))
    units = F.regexp_replace(named, rf"(?<=\p{{N}}) ?(?:{UNITS})(?![\p{{L}}\p{{N}}])", " ¤ ")
    if values:
        units = F.regexp_replace(units, r"(?<=\p{N})[.,:](?=\p{N})", "")
    numbered = F.regexp_replace(units, r"\p{N}(?:[.,:]?\p{N})*", f" #{own} ")
    return F.filter(F.split(numbered, r"[^\p{L}\p{M}\p{N}#@¤]+"), lambda w: w != "")


def windows(words: Column, n: int) -> Column:
    """Hashes of all runs of ``n`` words, by place."""

    def runs(hashes: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(hashes) - n)
        return F.when(F.size(hashes) >= n, F.transform(places, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(n)])))

    return once(F.transform(words, lambda w: F.xxhash64(w)), runs)


def same_slots(question: Column, found: Column, shift: Column) -> Column:
    """Whether each value in the question's slots stands for one value in the text, ``shift`` words further on."""

    def paired(words: Column) -> Column:
        pairs = F.transform(question, lambda w, i: F.struct(w.alias("q"), F.when(i + shift >= 0, F.get(words, i + shift)).alias("d")))
        return F.filter(pairs, lambda p: p["q"].rlike("^[#@]") & (F.substring(p["q"], 1, 1) == F.substring(p["d"], 1, 1)))

    slots = once(found, paired)
    return once(slots, lambda s: F.size(F.array_distinct(s)) == F.size(F.array_distinct(F.transform(s, lambda p: p["q"]))))


def contaminated(docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Documents that hold a benchmark question: one row (doc_id, item_id, coverage) per pair.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  ``coverage`` is the share of the
    question's windows that the document has near one place; its slots must be re-filled
    consistently there.  Every place in a document counts, so a changed question before the real one
    hides nothing.  Questions of fewer than ``window`` words match as a whole, numbers and names
    included.  Null texts count as empty; rows without an id match nothing; repeated rows are one.
    """
    items = benchmark.filter("item_id is not null").select("item_id", F.col("text").alias("question"))
    size = F.size(template_words(F.col("question")))
    short = sorted(r[0] for r in items.filter((size > 0) & (size < window)).select(size).distinct().collect())

    def keys(text: Column, lengths: list[int]) -> Column:
        exact = [windows(template_words(text, values=True), n) for n in lengths]
        return F.concat(*[F.coalesce(k, F.array().cast("array<bigint>")) for k in [windows(template_words(text), window), *exact]])

    # A short question has one window, that of its own length.
    own = F.when(size >= window, windows(template_words(F.col("question")), window))
    for n in short:
        own = own.when(size == n, windows(template_words(F.col("question"), values=True), n))
    asked = checkpointed(items.select("item_id", F.posexplode(own).alias("at", "key")).groupBy("item_id", "key").agg(F.min("at").alias("at")))
    sizes = asked.groupBy("item_id").agg(F.count("*").alias("size"))
    small = asked.count() <= BROADCAST_WINDOWS
    sized = F.broadcast if small else lambda df: df

    texts = docs.filter("doc_id is not null").select("doc_id", "text")
    spread = texts.select("doc_id", F.posexplode(keys(F.col("text"), short)).alias("place", "key"))
    shift = F.col("place") - F.col("at")
    # Windows belong together if their shifts differ by less than SLACK; zones overlap by half, so one holds them all.
    zone = F.explode(F.array(F.floor(shift / SLACK), F.floor(shift / SLACK) + 1)).alias("zone")
    hits = spread.join(sized(asked), "key").select("doc_id", "item_id", "at", shift.alias("shift"), zone)
    hits = hits.groupBy("doc_id", "item_id", "zone", "at").agg(F.min("shift").alias("shift"))
    pairs = hits.groupBy("doc_id", "item_id", "zone").agg(F.count("*").alias("hits"), F.mode("shift", True).alias("shift"))
    likely = pairs.join(sized(sizes), "item_id").withColumn("coverage", F.col("hits") / F.col("size")).filter(F.col("coverage") >= coverage)
    likely = checkpointed(likely.groupBy("doc_id", "item_id", "shift").agg(F.max("coverage").alias("coverage")))

    few = likely.count() <= BROADCAST_WINDOWS
    questions = items.select("item_id", template_words(F.col("question"), values=True).alias("question"))
    found = texts.join(F.broadcast(likely) if few else likely, "doc_id").join(questions, "item_id")
    same = (F.size("question") < window) | same_slots(F.col("question"), template_words(F.col("text"), values=True), F.col("shift"))
    return found.filter(same).groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a question of the benchmark table."""
    return contaminated(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
