"""Shards by jump consistent hashing.

A row's key alone decides how it jumps through growing shard counts, so no ring or
assignment table exists, and one more shard takes over only the rows that move into it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stintwise.sources.tables import read_table

#: Rows that one task numbers at a time.
ROWS_PER_BLOCK = 100_000


def jump_hash(key: Column, shards: int) -> Column:
    """Shard 0 to ``shards``-1 of a key by jump consistent hashing.

    From shard b the key jumps to floor((b + 1) / u), u in (0, 1] being drawn from the key
    and b, until it would leave the range.  For every shard count the jumps are the same, so
    each key stays or moves to the newest shard when one is added.
    A null key is an ordinary key of its own.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    seed = F.xxhash64(key)

    def jump(at: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(seed, at), 33) + 1) / F.lit(float(1 << 31))
        return F.floor((at + 1) / draw).cast("long")

    start = F.struct(F.lit(0).cast("long").alias("at"), jump(F.lit(0).cast("long")).alias("next"))
    end = F.aggregate(
        F.sequence(F.lit(1), F.lit(shards)),
        start,
        lambda s, _: F.when(s["next"] < shards, F.struct(s["next"].alias("at"), jump(s["next"]).alias("next"))).otherwise(s),
        lambda s: s["at"],
    )
    return end.cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int, order: list[str]) -> DataFrame:
    """Add ``shard``, ``grown_shard`` (with one more shard) and ``slot``, the row's place in its shard from 0.

    Slots are gapless and follow hash blocks, then ``order`` within a block.  Only block
    sizes are summed over a whole shard, so a shard of any size is numbered by many tasks.
    Repeated rows get slots of their own; an empty table stays empty.
    """
    n_blocks = max(1, -(-rows.count() // (ROWS_PER_BLOCK * shards)))
    placed = rows.withColumns(
        {
            "shard": jump_hash(F.col(key), shards),
            "grown_shard": jump_hash(F.col(key), shards + 1),
            "_block": F.pmod(F.xxhash64(*order), F.lit(n_blocks)),
        }
    )
    before = Window.partitionBy("shard").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("shard", "_block").count()
    starts = sizes.select("shard", "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("shard", "_block").orderBy(*order)
    numbered = placed.withColumn("_place", F.row_number().over(within))
    return numbered.join(starts, ["shard", "_block"]).withColumn("slot", F.col("_start") + F.col("_place") - 1).drop("_block", "_start", "_place")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Shard every document by its id, with the size and checksum of its text.

    Null texts count as empty: size 1, checksum 0.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    out = assign_shards(rows, "doc_id", shards, ["doc_id", "text_crc32", "size"])
    return out.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
