"""Checks and samples of the lap data before and after a build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.categories import union_all
from stintwise.plans.common import feature_rows
from stintwise.sources import tables

COUNTS = ["laps", "extra_deliveries", "untimed_laps", "drivers", "missing_laps", "weather_samples"]


def lap_feed_counts(raw: DataFrame) -> DataFrame:
    """Per session: laps, repeated deliveries, laps without a time, drivers and gaps in their lap numbers.

    Counted in steps that each shrink the data: deliveries to laps, laps to lap numbers of a
    driver, and those to drivers, so that no session or driver is gathered in one task.
    """
    fields = ["Season", "RoundNumber", "Driver", "LapNumber", "LapTimeSeconds"]
    laps = raw.groupBy("lap_id").agg(*[F.max_by(c, "ingested_at").alias(c) for c in fields], F.count("*").alias("rows"))
    untimed = F.col("LapTimeSeconds").isNull() | F.isnan("LapTimeSeconds")
    driver = ["Season", "RoundNumber", "Driver"]
    numbers = laps.groupBy(*driver, "LapNumber").agg(
        F.count("*").alias("laps"), F.sum(F.col("rows") - 1).alias("extra_deliveries"), F.count_if(untimed).alias("untimed_laps")
    )
    gaps = F.greatest(F.max("LapNumber"), F.lit(0)) - F.count_if(F.col("LapNumber") >= 1)
    drivers = numbers.groupBy(*driver).agg(*[F.sum(c).alias(c) for c in COUNTS[:3]], gaps.alias("missing_laps"))
    return drivers.groupBy(F.col("Season").alias("season"), F.col("RoundNumber").alias("round_number")).agg(
        *[F.sum(c).alias(c) for c in COUNTS[:3]], F.count("Driver").alias("drivers"), F.sum("missing_laps").alias("missing_laps")
    )


def session_completeness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the schedule, the lap feed and the weather feed hold for each session, and which laps are missing.

    The three feeds are counted on their own and then added up, so a session that only one of them
    knows is listed too, with zeros for the others.
    """
    laps = lap_feed_counts(tables.read_laps(spark, data_dir))
    weather = tables.read_weather(spark, data_dir).groupBy(F.col("Season").alias("season"), F.col("RoundNumber").alias("round_number"))
    schedule = tables.read_race_sessions(spark, data_dir).filter("round_number is not null").select("season", "round_number").distinct()
    feeds = [laps, weather.agg(F.count("Time").alias("weather_samples")), schedule.withColumn("scheduled", F.lit(True))]
    kinds = {"scheduled": "boolean"} | dict.fromkeys(COUNTS, "long")
    same = [f.select("season", "round_number", *[(F.col(c) if c in f.columns else F.lit(None)).cast(t).alias(c) for c, t in kinds.items()]) for f in feeds]
    return union_all(same).groupBy("season", "round_number").agg(
        F.coalesce(F.bool_or("scheduled"), F.lit(False)).alias("scheduled"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]
    )


SESSION_COMPLETENESS_AUDIT_SQL = """
WITH lap AS (
  SELECT *, count(*) OVER (PARTITION BY lap_id) - 1 AS extra FROM laps
  QUALIFY row_number() OVER (PARTITION BY lap_id ORDER BY ingested_at DESC) = 1
),
gap AS (
  SELECT Season, RoundNumber, Driver,
         greatest(max(LapNumber), 0) - count(DISTINCT LapNumber) FILTER (LapNumber >= 1) AS missing
  FROM lap GROUP BY ALL
),
gaps AS (SELECT Season, RoundNumber, count(*) AS drivers, sum(missing) AS missing FROM gap GROUP BY ALL),
fed AS (
  SELECT Season, RoundNumber, count(*) AS laps, sum(extra) AS extra,
         count(*) FILTER (LapTimeSeconds IS NULL OR isnan(LapTimeSeconds)) AS untimed
  FROM lap GROUP BY ALL
),
sky AS (SELECT Season, RoundNumber, count("Time") AS samples FROM weather GROUP BY ALL),
plan AS (SELECT DISTINCT season, round_number FROM race_sessions WHERE round_number IS NOT NULL),
pairs AS (
  SELECT Season AS season, RoundNumber AS round_number FROM fed
  UNION SELECT Season, RoundNumber FROM sky UNION SELECT * FROM plan
)
SELECT p.season, p.round_number, plan.season IS NOT NULL AS scheduled, coalesce(fed.laps, 0)::BIGINT AS laps,
       coalesce(fed.extra, 0)::BIGINT AS extra_deliveries, coalesce(fed.untimed, 0)::BIGINT AS untimed_laps,
       coalesce(gaps.drivers, 0)::BIGINT AS drivers, coalesce(gaps.missing, 0)::BIGINT AS missing_laps,
       coalesce(sky.samples, 0)::BIGINT AS weather_samples
FROM pairs p
LEFT JOIN plan ON plan.season = p.season AND plan.round_number = p.round_number
LEFT JOIN fed ON fed.Season = p.season AND fed.RoundNumber = p.round_number
LEFT JOIN gaps ON gaps.Season = p.season AND gaps.RoundNumber = p.round_number
LEFT JOIN sky ON sky.Season = p.season AND sky.RoundNumber = p.round_number
"""


def driver_series_sample(spark: SparkSession, data_dir: str, *, seed: int = 42) -> DataFrame:
    """All laps of one driver's race, drawn at random with the chance of a series growing with its laps.

    The lap with the lowest seeded hash names the series, so neither row order nor partitions matter.
    """
    series = ["Season", "RoundNumber", "Driver"]
    laps = feature_rows(spark, data_dir).select("lap_id", *series, "LapNumber", "LapTimeSeconds")
    drawn = F.min_by(F.struct(*series), F.struct(F.xxhash64("lap_id", F.lit(seed)), F.col("lap_id")))
    named = laps.dropna(subset=series).agg(drawn.alias("s")).filter("s is not null").select("s.*")
    return laps.join(F.broadcast(named), series, "left_semi").select("lap_id", *series, "LapNumber", "LapTimeSeconds")
