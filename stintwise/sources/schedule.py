"""Race schedule resolution from a cached and a remote schedule source."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def resolve_race_schedule(rows: DataFrame, *, preferred: str = "cache", fallback: str = "remote") -> DataFrame:
    """One source per season, round numbers, and a session key per row.

    A season uses its ``preferred`` rows when it has any, else its
    ``fallback`` rows.  When any chosen round number of a season is null,
    every row of that season is renumbered 1..n by (start_date nulls last,
    event_name).  Location falls back to the circuit name when null.
    """
    season = Window.partitionBy("season")
    has_preferred = F.max((F.col("source") == preferred).cast("int")).over(season) == 1
    chosen = rows.withColumn("_has_pref", has_preferred).filter(
        F.when(F.col("_has_pref"), F.col("source") == preferred).otherwise(F.col("source") == fallback)
    )
    ordered = season.orderBy(F.col("start_date").asc_nulls_last(), "event_name", "schedule_id")
    numbered = chosen.withColumns(
        {
            "_any_null": F.max(F.col("round_number").isNull().cast("int")).over(season) == 1,
            "_pos": F.row_number().over(ordered),
        }
    )
    rn = F.when(F.col("_any_null"), F.col("_pos")).otherwise(F.col("round_number")).cast("int")
    return numbered.select(
        "schedule_id",
        "season",
        rn.alias("round_number"),
        "event_name",
        F.coalesce("location", "circuit_name").alias("location"),
        "start_date",
        "source",
        F.format_string("%d_%02d", F.col("season"), rn).alias("session_key"),
    )
