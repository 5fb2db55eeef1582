"""Distributed positions and exact order statistics.

Global orderings (time folds, empirical CDFs, rank correlations, exact
percentiles of huge groups) must not funnel a group through one task.
``positions`` range-partitions the rows by (group, order) so that a hot
group spreads over many partitions, numbers rows inside each partition,
and adds per-partition offsets taken from a small count table (one row per
partition and group it touches).  The numbered rows are checkpointed to
``spark.checkpoint.dir`` so the partition layout that the offsets describe
is pinned and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe


def checkpointed(df: DataFrame) -> DataFrame:
    """Reliable checkpoint in the session's checkpoint folder."""
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a folder every executor can reach) before running this query")
    return df.checkpoint(eager=True)


# Largest fitted table that is sent whole to every task.
MAX_LOOKUP_ROWS = 100_000


def lookup_table(df: DataFrame) -> DataFrame:
    """``df`` pinned, and joined by broadcast if it is counted at ``MAX_LOOKUP_ROWS`` or fewer.

    Categories have few values, so a shuffle on them would put most laps into one task.
    """
    table = checkpointed(df)
    return F.broadcast(table) if table.count() <= MAX_LOOKUP_ROWS else table


def positions(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | tuple[str, ...] = (),
    *,
    pos_col: str = "position",
    size_col: str | None = "group_size",
) -> DataFrame:
    """Add a 0-based ``pos_col`` within each group in ``order_cols`` order.

    The order should be total (end with a unique column) for a
    deterministic numbering.  ``size_col`` (when given) holds the group size.
    """
    group_cols = list(group_cols)
    ordered = df.orderBy(*group_cols, *order_cols)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)
    )
    tagged = checkpointed(tagged)
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_local").alias("_first")
    )
    within = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(within.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    if size_col:
        offsets = offsets.withColumn(size_col, F.sum("_cnt").over(within))
    keys = ["_pid", *group_cols]
    offsets = offsets.select(
        *[F.col(k).alias(f"_o{i}") for i, k in enumerate(keys)],
        "_offset",
        "_first",
        *([size_col] if size_col else []),
    )
    cond = [tagged[k].eqNullSafe(offsets[f"_o{i}"]) for i, k in enumerate(keys)]
    joined = tagged.join(offsets, cond, "inner")
    extra = [(F.col("_offset") + F.col("_local") - F.col("_first")).alias(pos_col)]
    if size_col:
        extra.append(F.col(size_col))
    return joined.select(*[tagged[c] for c in df.columns], *extra)


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group_cols: list[str] | tuple[str, ...] = (),
    *,
    names: list[str] | None = None,
    count_col: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group.

    For n non-null values the q-quantile sits at h = (n - 1) q between the
    order statistics floor(h) and ceil(h).  Equal values are counted first, so
    a value that fills a third of a group is one row from then on; the distinct
    values are spread by range and their running counts show which of them
    holds each position.  No group is ever gathered in one place.
    Groups with no non-null value are absent.
    Output: the group columns, then one column per quantile in ``names``,
    then (with ``count_col``) the number of non-null values of the group.
    """
    group_cols = list(group_cols)
    names = names or [f"q{i}" for i in range(len(probs))]
    if count_col and not group_cols:
        raise ValueError("count_col needs group columns")
    v = F.col(value)
    rows = df.filter(v.isNotNull() & ~F.isnan(v)).select(*group_cols, v.cast("double").alias("_v"))
    counts = rows.groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c"))
    parts = checkpointed(counts.orderBy(*group_cols, "_v").withColumn("_pid", F.spark_partition_id()))
    keys = ["_pid", *group_cols]
    running = Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = Window.partitionBy(*group_cols)
    earlier = within.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.groupBy(*keys).agg(F.sum("_c").alias("_sum")).select(
        *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_offset"), F.sum("_sum").over(within).alias("_n")
    )
    placed = join_null_safe(parts.withColumn("_end", F.sum("_c").over(running)), offsets, keys)
    end = F.col("_offset") + F.col("_end")
    aggs = [F.max("_n").alias("_n")]
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(float(p))
        for name, at in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            aggs.append(F.max(F.when((at < end) & (at >= end - F.col("_c")), F.col("_v"))).alias(f"_{name}{i}"))
    found = placed.groupBy(*group_cols).agg(*aggs)
    out = []
    for i, (name, p) in enumerate(zip(names, probs)):
        h = (F.col("_n") - 1) * F.lit(float(p))
        out.append((F.col(f"_lo{i}") + (h - F.floor(h)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(name))
    return found.select(*group_cols, *out, *([F.col("_n").alias(count_col)] if count_col else []))
