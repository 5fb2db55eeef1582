"""Who is ahead on track when a car crosses the start line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_car_ahead(laps: DataFrame) -> DataFrame:
    """``car_ahead`` and ``gap_ahead_s``: the other driver that crossed the line last before this lap began.

    ``laps`` has one row per lap with ``SessionKey``, ``Driver`` and ``LapStartTime``.  Crossings at the same
    moment don't count as ahead of each other; of several drivers at the moment before, the first by code point
    is taken.  A lap without a start time, or with no other driver before it, has nulls.

    Crossings are first reduced to one row per moment with its first two drivers, which is all that any lap can
    ask for.  If the moment before holds only the lap's own driver, as when a car circulates alone, the answer
    is the moment before that driver's run began; it is carried along the run, so one ordered pass finds both.
    """
    crossed = laps.filter("LapStartTime IS NOT NULL AND Driver IS NOT NULL")
    moment = ["SessionKey", "LapStartTime"]
    first = crossed.groupBy(*moment, "Driver").agg(F.lit(1).alias("_one")).groupBy(*moment)
    # Sorting a moment's drivers gathers at most the field, as each driver counts once.
    moments = first.agg(F.slice(F.array_sort(F.collect_list("Driver")), 1, 2).alias("_drivers"))
    order = Window.partitionBy("SessionKey").orderBy("LapStartTime")
    here = F.struct(F.col("LapStartTime").alias("at"), F.col("_drivers").alias("drivers"))
    alone = F.when(F.size("_drivers") == 1, F.col("_drivers")[0])
    seen = moments.withColumns({"_here": here, "_alone": alone}).withColumns({"_last": F.lag("_here").over(order), "_last_alone": F.lag("_alone").over(order)})
    run_start = F.when(~F.coalesce(F.col("_alone") == F.col("_last_alone"), F.lit(False)), F.col("_last"))
    seen = seen.withColumn("_before_run", F.last(run_start, ignorenulls=True).over(order))
    seen = seen.select(F.col("SessionKey").alias("_session"), F.col("LapStartTime").alias("_at"), "_last", F.lag("_before_run").over(order).alias("_earlier"))

    found = laps.join(seen, laps["SessionKey"].eqNullSafe(seen["_session"]) & (laps["LapStartTime"] == seen["_at"]), "left")
    own_only = (F.size("_last.drivers") == 1) & (F.col("_last.drivers")[0] == F.col("Driver"))
    ahead = F.when(own_only, F.col("_earlier")).otherwise(F.col("_last"))
    found = found.withColumn("_ahead", ahead)
    others = F.filter("_ahead.drivers", lambda d: d != F.col("Driver"))
    micros = F.timestamp_diff("MICROSECOND", F.col("_ahead.at"), F.col("LapStartTime"))
    return found.select(*[laps[c] for c in laps.columns], F.get(others, F.lit(0)).alias("car_ahead"), (micros / 1e6).alias("gap_ahead_s"))
