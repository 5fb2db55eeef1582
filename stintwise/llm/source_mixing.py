"""Documents mixed so that each source supplies its share of the words, with as little repetition as possible.

Sources may overlap.  Documents that belong to the same set of sources are one supply; a
minimum-cost flow sends the supplies' words to the sources' targets, where a second copy of a word
costs more than a first and a third more than a second.  Each supply then takes documents in a
seeded order up to its flow.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.llm.common import written
from stintwise.sources.tables import read_table

#: Copies of a document in the mix at most, and the weights that sources get in turn.
COPIES, WEIGHTS = 3, (1, 2, 3)
#: Parts of a supply whose words are added up separately.
PARTS = 1 << 12


def word_count(text: Column) -> Column:
    """Words between ASCII blanks; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: dict[str | None, int], total: int, weights: tuple[int, ...] = WEIGHTS, copies: int = COPIES) -> dict[str | None, float]:
    """Words each source should supply of ``total``: by weight, but at most ``copies`` times its size.

    Weights go round the sources in order of their names, a source without a name last.  What
    a full source can't take is shared among the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, shares, out = float(total), sum(weight.values()), {}
    for s in sorted(names, key=lambda s: copies * sizes[s] / weight[s]):
        out[s] = min(float(copies * sizes[s]), left * weight[s] / shares)
        left, shares = left - out[s], shares - weight[s]
    return out


def cheapest_flow(supplies: dict[str, int], members: dict[str, list], targets: dict[str | None, float], copies: int = COPIES) -> dict[str, dict]:
    """Words each supply sends to each of its sources: as many as the targets can take, at least cost.

    The n-th copy costs n everywhere, so the cheapest flow first sends what single copies allow, then
    what a second one adds, and so on.  A supply may push others off a source that have another one.
    """
    sent: dict[str, dict] = {p: {} for p in supplies}
    users: dict[str | None, set] = {s: set() for s in targets}
    room = {s: int(round(t)) for s, t in targets.items()}
    for copy in range(1, copies + 1):
        for supply, size in supplies.items():
            while (own := copy * size - sum(sent[supply].values())) > 0:
                came: dict = {s: (supply, None) for s in members[supply]}  # how the search got to a source
                queue, found = deque(came), False
                while queue and not found:
                    end = queue.popleft()
                    found = room[end] > 0
                    for other in () if found else users[end]:
                        for t in members[other]:
                            if t not in came:
                                came[t] = (other, end)
                                queue.append(t)
                if not found:
                    break
                path, s, other = [], end, None
                while other != supply:
                    other, before = came[s]
                    path.append((other, before, s))
                    s = before
                amount = min([own, room[end], *(sent[p][b] for p, b, _ in path[:-1])])
                room[end] -= amount
                for p, before, s in path:
                    sent[p][s] = sent[p].get(s, 0) + amount
                    users[s].add(p)
                for p, before, _ in path[:-1]:
                    sent[p][before] -= amount
                    if not sent[p][before]:
                        del sent[p][before]
                        users[before].discard(p)
    return sent


@dataclass
class Mix:
    """What a mix takes: ``documents`` with the added columns, and each source's ``sizes`` and ``targets``."""

    documents: DataFrame
    sizes: dict[str | None, int]
    targets: dict[str | None, float]


def mix_sources(docs: DataFrame, *, key: str = "doc_id", sources: str = "sources", size: str = "size", weights: tuple[int, ...] = WEIGHTS, copies: int = COPIES, seed: int = 17) -> Mix:
    """Choose documents, some several times, so that each source supplies its target of all words that have a source.

    ``sources`` is an array of names; a null name is a source too, a document without any isn't
    taken.  Added are ``taken`` (words, copies counted) and ``taken_for`` (per copy, the source whose
    target it fills); columns of these names are replaced.  The same rows and seed give the same
    mix in any order of rows.  Rows that are equal in key and size may stand for each other.  Only
    the sets of sources and a few documents of each are gathered on the driver.
    """
    names = F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))
    draw = F.xxhash64(F.lit(seed), F.col(key), F.col(size))
    own = F.struct(*docs.drop("taken", "taken_for").columns).alias("row")
    rows = docs.select(own, F.col(key).alias("_key"), F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("_size"), names.alias("_names"), draw.alias("_draw"))
    rows = written(rows.withColumns({"_supply": F.to_json("_names"), "_part": F.pmod("_draw", F.lit(PARTS))}), "mix")

    found = rows.groupBy("_supply").agg(F.sum("_size").alias("words"), F.first("_names").alias("names")).collect()
    supplies, members = {r["_supply"]: r["words"] for r in found}, {r["_supply"]: r["names"] for r in found}
    sizes: dict[str | None, int] = {}
    for supply, own in members.items():
        for s in own:
            sizes[s] = sizes.get(s, 0) + supplies[supply]
    targets = source_targets(sizes, sum(n for supply, n in supplies.items() if members[supply]), weights, copies)
    sent = cheapest_flow(supplies, members, targets, copies)

    # Each supply's documents lie on a line in seeded order, copy after copy; the mix takes the line up to the flow.
    lines = []
    for supply, own in sent.items():
        ends, upto = [], 0
        for s, words in own.items():
            upto += words
            ends.append((upto, s))
        lines.append((supply, supplies[supply], upto, ends))
    spark = docs.sparkSession
    lines = spark.createDataFrame(lines, "_supply string, _all long, _flow long, _ends array<struct<upto: long, source: string>>")
    parts = rows.groupBy("_supply", "_part").agg(F.sum("_size").alias("_sum"))
    before = Window.partitionBy("_supply").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("_supply", "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    along = Window.partitionBy("_supply", "_part").orderBy("_draw", "_key", "_size").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_place", F.coalesce(F.sum("_size").over(along), F.lit(0))).join(parts, ["_supply", "_part"])
    placed = placed.withColumn("_place", F.col("_place") + F.col("_before")).join(F.broadcast(lines), "_supply")
    whole = F.floor((F.col("_flow") - F.col("_place") - F.col("_size")) / F.nullif("_all", F.lit(0))) + 1
    placed = placed.withColumn("_copies", F.when(F.col("_size") > 0, F.greatest(F.lit(0), F.least(F.lit(copies), whole))).otherwise(0).cast("int"))
    placed = written(placed.drop("_names", "_before", "_part"), "mix")

    # The document that crosses the end is left out; smaller ones, a few of each order of size, fill its place.
    kind = [F.floor(F.log2("_size")).alias("kind"), F.pmod("_draw", F.lit(4)).alias("turn")]
    more = F.when(F.col("_copies") < copies, F.struct("_size", "_place"))
    spare = placed.filter("_size > 0").groupBy("_supply", *kind).agg(F.sum(F.col("_copies") * F.col("_size")).alias("taken"), F.min_by(more, F.when(more.isNotNull(), F.struct("_draw", "_place"))).alias("more"))
    spare = spare.collect()
    gaps = {supply: sum(own.values()) for supply, own in sent.items()}
    for r in spare:
        gaps[r["_supply"]] -= r["taken"]
    fill = []
    for r in sorted((r for r in spare if r["more"]), key=lambda r: (-r["more"]["_size"], r["more"]["_place"])):
        if r["more"]["_size"] <= gaps[r["_supply"]]:
            gaps[r["_supply"]] -= r["more"]["_size"]
            fill.append((r["_supply"], r["more"]["_place"], r["more"]["_size"], 1))
    fill = spark.createDataFrame(fill, "_supply string, _place long, _size long, _more int")
    out = placed.join(F.broadcast(fill), ["_supply", "_place", "_size"], "left").withColumn("_n", F.col("_copies") + F.coalesce("_more", F.lit(0)))

    def source_of(copy: Column) -> Column:
        at = F.least(copy * F.col("_all") + F.col("_place"), F.col("_flow") - 1)
        return F.get(F.filter("_ends", lambda e: e["upto"] > at), F.lit(0))["source"]

    taken_for = F.when(F.col("_n") > 0, F.transform(F.sequence(F.lit(0), F.col("_n") - 1), source_of)).otherwise(F.array().cast("array<string>"))
    return Mix(out.select("row.*", (F.col("_n") * F.col("_size")).alias("taken"), taken_for.alias("taken_for")), sizes, targets)


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    docs = read_table(spark, data_dir, "documents")
    mix = mix_sources(docs.select("doc_id", "source", F.array("source").alias("sources"), word_count(F.col("text")).alias("size")))
    about = spark.createDataFrame([(s, mix.sizes[s], t) for s, t in mix.targets.items()], "name string, source_size long, target double")
    out = mix.documents.join(F.broadcast(about), F.col("source").eqNullSafe(F.col("name")))
    return out.select("doc_id", "size", "source_size", "target", "taken")
