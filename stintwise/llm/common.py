"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.ordinal import checkpointed
from stintwise.operators.sharing import share as share
from stintwise.sources.sinks import output_folder


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in a new folder of the checkpoint folder: compressed, and read column by column."""
    path = output_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Entries of a table that is broadcast at most, some 30 bytes each.
BROADCAST_ENTRIES = 1_000_000


def sized(rows: DataFrame, entries: Column | None = None) -> DataFrame:
    """``rows`` marked for a broadcast if they are few, else unchanged; ``entries`` counts those a row holds (default 1).

    The rows are counted, so they should be written or checkpointed before.
    """
    held = rows.agg(F.sum(F.lit(1) if entries is None else entries + 1)).first()[0] or 0
    return F.broadcast(rows) if held <= BROADCAST_ENTRIES else rows


def once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once per row however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fold(doc_id: Column, n: int) -> Column:
    """Stable fold 0 to n-1 of a document: CRC-32 of its id as text, modulo ``n``; a null id is in fold 0."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % n, F.lit(0)).cast("int")


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node of an undirected graph: (node, component), component being its smallest node.

    ``edges`` has the columns ``u`` and ``v``; loops and repeats are allowed, nulls are not.  Nodes
    without an edge to another node are absent from the result.  Large-star and small-star steps
    alternate until every node has one edge, to its component's smallest node, which takes a
    number of steps logarithmic in the size of a component.  Each step works on grouped minima, so no component or
    neighbourhood is ever gathered in one task, and ends in a checkpoint.
    """
    links = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).filter("u <> v").distinct()
    links = checkpointed(links)
    while True:
        ends = links.select("u", F.lit(1).alias("up")).union(links.select("v", F.lit(0)))
        roles = ends.groupBy("u").agg(F.sum("up").alias("ups"), F.min("up").alias("least"))
        if roles.filter("ups > 1 or ups = 1 and least = 0").isEmpty():
            return links.select(F.col("u").alias("node"), F.col("v").alias("component"))
        both = links.select("u", "v").union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (
            links.join(least, "u")
            .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*")
            .filter("u <> v")
            .distinct()
        )
        links = checkpointed(links)
