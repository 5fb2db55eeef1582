"""Order statistics of everything before a step, such as the median of all earlier races.

A step is a whole number that orders the rows, for example a race.  Equal values of a step are counted
first.  The counts are then spread by value over many partitions; how many rows each partition holds
before a step tells which one has the wanted rank.  Only those partitions are searched, so no group is
gathered in one place and no row is copied once per later step.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordinal import checkpointed


def race_step(season: str = "Season", round_number: str = "RoundNumber"):
    """One whole number per race that grows from race to race; null if season or round is."""
    return F.col(season).cast("bigint") * F.lit(2**32) + F.col(round_number)


def rows_before(rows: DataFrame, group: list[str], step: str = "step") -> DataFrame:
    """``n_before`` per group and step: rows of the group in all earlier steps (0 for its first)."""
    sizes = rows.groupBy(*group, step).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(*group, step, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("n_before"))


def _pick(values: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
    """The value at each asked rank among the rows of earlier steps, within one partition of values."""
    values = values.sort_values("_v", kind="stable")
    v, step, count = (values[c].to_numpy() for c in ("_v", "_step", "_c"))
    found = np.empty(len(asked))
    for at, same in asked.reset_index(drop=True).groupby("_step"):
        running = np.cumsum(np.where(step < at, count, 0))
        found[same.index] = v[np.searchsorted(running, same["_rank"].to_numpy())]
    return asked.assign(_v=found)


def earlier_order_statistics(rows: DataFrame, value: str, asked: DataFrame, group: list[str], *, step: str = "step", rank: str = "rank") -> DataFrame:
    """For each row of ``asked`` (group, step, rank): the rank-th smallest ``value`` of the group's earlier steps.

    Ranks start at 1 and count equal values each time.  Null and NaN values don't count; ranks beyond
    the number of earlier values give no row.  Output: the columns of ``asked`` and ``value``.
    """
    v = F.col(value).cast("double")
    counts = rows.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*group, F.col(step).alias("_step"), v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    parts = checkpointed(counts.orderBy(*group, "_v").withColumn("_part", F.spark_partition_id()))
    asked = asked.select(*group, F.col(step).alias("_step"), F.col(rank).cast("bigint").alias("_rank")).distinct()

    # Per partition and asked step, the rows of earlier steps: marks without rows of their own stand for the asked steps.
    sizes = parts.groupBy(*group, "_part", "_step").agg(F.sum("_c").alias("_c"))
    marks = join_null_safe(sizes.select(*group, "_part").distinct(), asked.select(*group, "_step").distinct(), group)
    both = sizes.withColumn("_mark", F.lit(False)).unionByName(marks.withColumns({"_c": F.lit(0).cast("bigint"), "_mark": F.lit(True)}))
    earlier = Window.partitionBy(*group, "_part").orderBy("_step").rangeBetween(Window.unboundedPreceding, -1)
    held = both.withColumn("_held", F.coalesce(F.sum("_c").over(earlier), F.lit(0))).filter("_mark")
    up_to = Window.partitionBy(*group, "_step").orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = held.select(*group, "_step", "_part", "_held", F.sum("_held").over(up_to).alias("_end"))
    placed = join_null_safe(asked, held, [*group, "_step"]).filter((F.col("_rank") <= F.col("_end")) & (F.col("_rank") > F.col("_end") - F.col("_held")))
    placed = checkpointed(placed.select(*group, "_part", "_step", (F.col("_rank") - F.col("_end") + F.col("_held")).alias("_rank"), F.col("_rank").alias("_asked")))

    keys = [*group, "_part"]
    searched = join_null_safe(parts, placed.select(*keys).distinct(), keys, "left_semi")
    placed = placed.toDF(*placed.columns)  # new column identities, as both sides come from the same counts
    schema = placed.withColumn("_v", F.lit(0.0)).schema
    found = searched.groupBy(*keys).cogroup(placed.groupBy(*keys)).applyInPandas(_pick, schema)
    return found.select(*group, F.col("_step").alias(step), F.col("_asked").alias(rank), F.col("_v").alias(value))
