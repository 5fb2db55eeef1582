"""Lap-level queries: ingest, cleaning, sequence, physics and category features."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import schemas
from stintwise.functions.expressions import track_status_flag
from stintwise.operators import categories, cleaning, physics, sequence
from stintwise.operators.asof import asof_nearest
from stintwise.plans.common import (
    CLEAN_LAPS_CTE,
    DISTINCT_LAPS_CTE,
    FEATURE_ROWS_CTE,
    HISTORY_CTE,
    circuit_names,
    clean,
    clean_with_history,
    feature_rows,
)
from stintwise.sources import schedule, sinks, tables
from stintwise.sources.ingest import distinct_laps
from stintwise.sources.ingest import ingest_raw_laps as publish_laps

LAP_TABLE_COLUMNS = (
    "lap_id, Season, RoundNumber, SessionKey, EventName, Circuit, SessionDate, Driver, DriverNumber, Team, "
    "LapNumber, LapTimeSeconds, LapStartTime, Stint, TyreLife, Compound, TrackStatus, IsAccurate, Deleted, "
    "PitInTime, PitOutTime, ingested_at"
)


def ingest_raw_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lap table by season into a new folder under the checkpoint folder, and read it back.

    It has one row per lap (the latest delivery) with the circuit filled; the numbers of rows
    read and written are kept in ``ingest.metadata.json`` beside it.
    """
    folder = sinks.output_folder(spark, "lap-table")
    report = publish_laps(spark, tables.table_path(data_dir, "laps"), f"{folder}/laps.parquet")
    sinks.write_metadata(spark, asdict(report), f"{folder}/ingest.metadata.json")
    return spark.read.schema(schemas.LAPS).parquet(report.path).select(*schemas.LAP_COLUMNS)


INGEST_RAW_LAPS_SQL = (
    "WITH "
    + DISTINCT_LAPS_CTE
    + f"""
SELECT {LAP_TABLE_COLUMNS.replace(' Circuit,', " CASE WHEN Circuit IS NULL OR Circuit = '' THEN EventName ELSE Circuit END AS Circuit,")}
FROM distinct_laps"""
)


def clean_laps_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps kept by the default cleaning cascade, columns as in the feed."""
    return clean(spark, data_dir).select(*[c.strip() for c in LAP_TABLE_COLUMNS.split(",")])


CLEAN_LAPS_CASCADE_SQL = "WITH " + CLEAN_LAPS_CTE + f"\nSELECT {LAP_TABLE_COLUMNS} FROM clean"


def cleaning_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps removed by each cascade step, rows remaining and percent retained."""
    return cleaning.cleaning_reason_counts(distinct_laps(spark, data_dir))


CLEANING_REASON_COUNTS_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + """,
labelled AS (
  SELECT lap_id, CASE
    WHEN LapTimeSeconds IS NULL THEN 'null_lap_time'
    WHEN IsAccurate IS NOT TRUE THEN 'not_accurate'
    WHEN PitOutTime IS NOT NULL THEN 'pit_out'
    WHEN PitInTime IS NOT NULL THEN 'pit_in'
    WHEN coalesce(regexp_matches(TrackStatus, '[4567]'), false) THEN 'track_status'
    WHEN coalesce(Deleted, false) THEN 'deleted'
    WHEN NOT coalesce(LapNumber > 0, false) THEN 'lap_number'
    WHEN lap_id NOT IN (SELECT lap_id FROM clean) THEN 'outlier'
  END AS reason FROM distinct_laps
),
steps(step, reason) AS (VALUES (1, 'null_lap_time'), (2, 'not_accurate'), (3, 'pit_out'), (4, 'pit_in'),
  (5, 'track_status'), (6, 'deleted'), (7, 'lap_number'), (8, 'outlier')),
counted AS (
  SELECT s.step, s.reason, (SELECT count(*) FROM labelled l WHERE l.reason = s.reason) AS removed FROM steps s
)
SELECT step, reason, removed,
  (SELECT count(*) FROM distinct_laps) - sum(removed) OVER (ORDER BY step) AS remaining,
  100.0 * ((SELECT count(*) FROM distinct_laps) - sum(removed) OVER (ORDER BY step)) / (SELECT count(*) FROM distinct_laps) AS pct_retained
FROM counted"""
)


def lap_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous lap times and their rolling mean per driver series of clean laps."""
    return clean_with_history(spark, data_dir).select(
        "lap_id", "SessionKey", "Driver", "LapNumber", "LapTimeSeconds",
        "LapTimeLag1", "LapTimeLag2", "LapTimeLag3", "RollingMean3",
    )


LAP_HISTORY_FEATURES_SQL = (
    "WITH "
    + HISTORY_CTE
    + """
SELECT lap_id, SessionKey, Driver, LapNumber, LapTimeSeconds, LapTimeLag1, LapTimeLag2, LapTimeLag3, RollingMean3
FROM history"""
)


def fuel_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining fuel per clean lap from an exact or fuzzy circuit rate match."""
    rates = tables.read_fuel_rates(spark, data_dir)
    names = circuit_names(spark, data_dir)
    return physics.add_fuel_load(clean(spark, data_dir), rates, names).select(
        "lap_id", "circuit_used", "fuel_rate", "EstimatedFuelWeight", "FuelEffect"
    )


FUEL_LOAD_FEATURES_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + """,
named AS (
  SELECT lap_id, LapNumber,
    regexp_replace(CASE WHEN Circuit IS NULL OR Circuit = '' THEN EventName ELSE Circuit END, '^\\s+|\\s+$', '', 'g') AS circuit_used
  FROM clean
),
names AS (SELECT DISTINCT circuit_used FROM named),
rated AS (
  SELECT n.circuit_used, coalesce(
    (SELECT kg_per_lap FROM fuel_rates r WHERE r.circuit_key = n.circuit_used),
    (SELECT kg_per_lap FROM fuel_rates r
      WHERE contains(lower(r.circuit_key), lower(n.circuit_used)) OR contains(lower(n.circuit_used), lower(r.circuit_key))
      ORDER BY list_order LIMIT 1),
    1.85) AS fuel_rate
  FROM names n
)
SELECT lap_id, circuit_used, fuel_rate,
  greatest(100 - LapNumber * fuel_rate, 5.0) AS EstimatedFuelWeight,
  greatest(100 - LapNumber * fuel_rate, 5.0) / 100 AS FuelEffect
FROM named JOIN rated USING (circuit_used)"""
)


def tyre_degradation_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound-based grip loss, remaining grip and tyre age category per clean lap."""
    return physics.add_tyre_degradation(clean(spark, data_dir)).select(
        "lap_id", "comp", "TireDegradation", "EstimatedGrip", "TireAgeCategory"
    )


TYRE_DEGRADATION_CASE = """
  CASE comp WHEN 'SOFT' THEN 0.035 WHEN 'MEDIUM' THEN 0.025 WHEN 'HARD' THEN 0.018
            WHEN 'INTERMEDIATE' THEN 0.02 WHEN 'WET' THEN 0.015 ELSE 0.025 END"""
BASE_GRIP_CASE = """
  CASE comp WHEN 'SOFT' THEN 1.00 WHEN 'MEDIUM' THEN 0.97 WHEN 'HARD' THEN 0.94
            WHEN 'INTERMEDIATE' THEN 0.92 WHEN 'WET' THEN 0.88 ELSE 0.97 END"""

TYRE_DEGRADATION_FEATURES_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + f""",
c AS (
  SELECT lap_id, coalesce(upper(regexp_replace(Compound, '^\\s+|\\s+$', '', 'g')), 'UNKNOWN') AS comp,
         coalesce(TyreLife, 0) AS life
  FROM clean
)
SELECT lap_id, comp,
  least(life * {TYRE_DEGRADATION_CASE}, 0.5) AS TireDegradation,
  greatest({BASE_GRIP_CASE} - least(life * {TYRE_DEGRADATION_CASE}, 0.5), 0.5) AS EstimatedGrip,
  CASE WHEN life >= 0 AND life <= 10 THEN 'fresh' WHEN life > 10 AND life <= 20 THEN 'mid'
       WHEN life > 20 AND life <= 30 THEN 'old' WHEN life > 30 AND life <= 100 THEN 'worn' END AS TireAgeCategory
FROM c"""
)


def tyre_dropoff_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, square and beyond-cliff transforms of tyre age per clean lap."""
    return physics.add_tyre_dropoff(clean(spark, data_dir)).select(
        "lap_id", "TyreLife", "TyreLifeLog", "TyreLifeSq", "TyreLifeCliff"
    )


TYRE_DROPOFF_FEATURES_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + """
SELECT lap_id, TyreLife,
  CASE WHEN TyreLife IS NOT NULL THEN ln(1 + greatest(TyreLife, 0)) END AS TyreLifeLog,
  TyreLife * TyreLife AS TyreLifeSq,
  CASE WHEN TyreLife IS NOT NULL THEN greatest(TyreLife - 18, 0) END AS TyreLifeCliff
FROM clean"""
)


def track_evolution_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race progress and field laps laid before each lap number, per clean lap."""
    return physics.add_track_evolution(clean(spark, data_dir)).select(
        "lap_id", "SessionKey", "LapNumber", "TotalLaps", "SessionProgress",
        "CumulativeFieldLaps", "FieldLapProgress", "TrackEvolution",
    )


TRACK_EVOLUTION_FEATURES_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + """,
per_lap AS (SELECT SessionKey, LapNumber, count(*) AS c FROM clean GROUP BY SessionKey, LapNumber),
cum AS (
  SELECT SessionKey, LapNumber,
    coalesce(sum(c) OVER (PARTITION BY SessionKey ORDER BY LapNumber ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum
  FROM per_lap
),
sess AS (
  SELECT SessionKey, max(LapNumber) AS TotalLaps, count(*) FILTER (WHERE LapNumber = 1) AS starters
  FROM clean GROUP BY SessionKey
)
SELECT lap_id, SessionKey, LapNumber, TotalLaps,
  greatest(LapNumber - 1, 0) / greatest(TotalLaps, 1) AS SessionProgress,
  CAST(cum AS DOUBLE) AS CumulativeFieldLaps,
  cum / greatest(starters * TotalLaps, 1) AS FieldLapProgress,
  ln(1 + cum) / ln(1 + greatest(starters * TotalLaps, 1)) AS TrackEvolution
FROM clean JOIN cum USING (SessionKey, LapNumber) JOIN sess USING (SessionKey)"""
)


def enrich_laps_with_weather_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct lap with the nearest weather sample of its session."""
    laps = distinct_laps(spark, data_dir)
    weather = tables.read_weather(spark, data_dir).select(
        "SessionKey", "Time", "sample_id",
        *[F.when(F.isnan(c), None).otherwise(F.col(c)).alias(c) for c in ("AirTemp", "TrackTemp", "Humidity")],
        "Rainfall",
    )
    return asof_nearest(
        laps,
        weather,
        by=["SessionKey"],
        left_time="LapStartTime",
        right_time="Time",
        right_cols=["AirTemp", "TrackTemp", "Humidity", "Rainfall"],
        right_tiebreak="sample_id",
        matched_time_alias="weather_time",
        key_rows=tables.read_laps(spark, data_dir).select("SessionKey"),
    )


def enrich_laps_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest weather sample per lap within its session."""
    return enrich_laps_with_weather_rows(spark, data_dir).select(
        "lap_id", "SessionKey", "LapStartTime", "weather_time", "AirTemp", "TrackTemp", "Humidity", "Rainfall"
    )


ENRICH_LAPS_WITH_WEATHER_CTE = (
    DISTINCT_LAPS_CTE
    + """,
w AS (
  SELECT SessionKey, Time, sample_id,
    CASE WHEN isnan(AirTemp) THEN NULL ELSE AirTemp END AS AirTemp,
    CASE WHEN isnan(TrackTemp) THEN NULL ELSE TrackTemp END AS TrackTemp,
    CASE WHEN isnan(Humidity) THEN NULL ELSE Humidity END AS Humidity, Rainfall
  FROM weather WHERE Time IS NOT NULL
),
back AS (
  SELECT l.lap_id, w.Time AS bt, w.sample_id AS bs
  FROM distinct_laps l JOIN w ON w.SessionKey = l.SessionKey AND w.Time <= l.LapStartTime
  QUALIFY row_number() OVER (PARTITION BY l.lap_id ORDER BY w.Time DESC, w.sample_id DESC) = 1
),
fwd AS (
  SELECT l.lap_id, w.Time AS ft, w.sample_id AS fs
  FROM distinct_laps l JOIN w ON w.SessionKey = l.SessionKey AND w.Time > l.LapStartTime
  QUALIFY row_number() OVER (PARTITION BY l.lap_id ORDER BY w.Time, w.sample_id) = 1
),
pick AS (
  SELECT l.lap_id, l.SessionKey, l.LapStartTime,
    CASE WHEN b.bt IS NULL THEN f.fs WHEN f.ft IS NULL THEN b.bs
         WHEN l.LapStartTime - b.bt <= f.ft - l.LapStartTime THEN b.bs ELSE f.fs END AS sid
  FROM distinct_laps l LEFT JOIN back b USING (lap_id) LEFT JOIN fwd f USING (lap_id)
),
enriched AS (
  SELECT p.lap_id, p.SessionKey, p.LapStartTime, w.Time AS weather_time, w.AirTemp, w.TrackTemp, w.Humidity, w.Rainfall
  FROM pick p LEFT JOIN w ON w.sample_id = p.sid
)"""
)

ENRICH_LAPS_WITH_WEATHER_SQL = "WITH " + ENRICH_LAPS_WITH_WEATHER_CTE + "\nSELECT * FROM enriched"


def weather_grip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track-temperature grip effect and wet flag per lap."""
    return physics.add_weather_grip(enrich_laps_with_weather_rows(spark, data_dir)).select(
        "lap_id", "TrackTemp", "TempGripEffect", "IsWet"
    )


WEATHER_GRIP_FEATURES_SQL = (
    "WITH "
    + ENRICH_LAPS_WITH_WEATHER_CTE
    + """
SELECT lap_id, TrackTemp,
  CASE WHEN TrackTemp IS NOT NULL THEN 1 - least(abs(TrackTemp - 35) / 100, 0.2) END AS TempGripEffect, coalesce(Rainfall, false) AS IsWet
FROM enriched"""
)


def track_status_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """green / yellow / neutralized / unknown bucket of each lap's status code."""
    return distinct_laps(spark, data_dir).select(
        "lap_id", "TrackStatus", track_status_flag("TrackStatus").alias("TrackStatusFlag")
    )


TRACK_STATUS_FLAGS_SQL = (
    "WITH "
    + DISTINCT_LAPS_CTE
    + """
SELECT lap_id, TrackStatus,
  CASE WHEN TrackStatus IS NULL THEN 'unknown' WHEN regexp_matches(TrackStatus, '[4567]') THEN 'neutralized'
       WHEN regexp_matches(TrackStatus, '[23]') THEN 'yellow' ELSE 'green' END AS TrackStatusFlag
FROM distinct_laps"""
)


def normalise_lap_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver, team, circuit and compound text of clean laps with valid compounds."""
    return categories.normalise_lap_categories(clean(spark, data_dir)).select(
        "lap_id", "Driver", "Team", "Circuit", "Compound"
    )


NORMALISE_LAP_CATEGORIES_SQL = (
    "WITH " + FEATURE_ROWS_CTE + "\nSELECT lap_id, Driver, Team, Circuit, Compound FROM feature_rows"
)

RARE_CATEGORY_COLUMNS = ["Driver", "Team", "Circuit", "TrackStatusFlag", "TireAgeCategory"]


def category_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with the track-status flag and the tyre-age category."""
    rows = physics.add_tyre_degradation(feature_rows(spark, data_dir))
    return rows.withColumn("TrackStatusFlag", track_status_flag("TrackStatus"))


def collapse_rare_categories_with_summary(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    out, summary = categories.collapse_rare_categories(category_rows(spark, data_dir), RARE_CATEGORY_COLUMNS)
    return out.select("lap_id", *RARE_CATEGORY_COLUMNS), summary


def collapse_rare_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category values seen on fewer than 50 rows replaced by OTHER, per column.

    The number of rare values and of rows replaced per column goes to a new report table under
    the checkpoint folder.
    """
    rows, summary = collapse_rare_categories_with_summary(spark, data_dir)
    summary.write.parquet(f"{sinks.output_folder(spark, 'rare-categories')}/report.parquet")
    return rows


COLLAPSE_RARE_CATEGORIES_SQL = (
    "WITH "
    + FEATURE_ROWS_CTE
    + """,
r AS (
  SELECT lap_id, Driver, Team, Circuit,
    CASE WHEN TrackStatus IS NULL THEN 'unknown' WHEN regexp_matches(TrackStatus, '[4567]') THEN 'neutralized'
         WHEN regexp_matches(TrackStatus, '[23]') THEN 'yellow' ELSE 'green' END AS TrackStatusFlag,
    CASE WHEN coalesce(TyreLife, 0) BETWEEN 0 AND 10 THEN 'fresh' WHEN coalesce(TyreLife, 0) > 10 AND coalesce(TyreLife, 0) <= 20 THEN 'mid'
         WHEN coalesce(TyreLife, 0) > 20 AND coalesce(TyreLife, 0) <= 30 THEN 'old'
         WHEN coalesce(TyreLife, 0) > 30 AND coalesce(TyreLife, 0) <= 100 THEN 'worn' END AS TireAgeCategory
  FROM feature_rows
)
SELECT lap_id,
  CASE WHEN count(*) OVER (PARTITION BY Driver) < 50 THEN 'OTHER' ELSE Driver END AS Driver,
  CASE WHEN count(*) OVER (PARTITION BY Team) < 50 THEN 'OTHER' ELSE Team END AS Team,
  CASE WHEN count(*) OVER (PARTITION BY Circuit) < 50 THEN 'OTHER' ELSE Circuit END AS Circuit,
  CASE WHEN count(*) OVER (PARTITION BY TrackStatusFlag) < 50 THEN 'OTHER' ELSE TrackStatusFlag END AS TrackStatusFlag,
  CASE WHEN count(*) OVER (PARTITION BY TireAgeCategory) < 50 THEN 'OTHER' ELSE TireAgeCategory END AS TireAgeCategory
FROM r"""
)


def lap_change_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pit laps, stint changes and track-status changes per driver series."""
    laps = distinct_laps(spark, data_dir).filter(F.col("LapNumber") > 0)
    return sequence.add_change_markers(laps).select(
        "lap_id", "SessionKey", "Driver", "LapNumber", "stint_change", "status_change", "is_pit_lap"
    )


LAP_CHANGE_MARKERS_SQL = (
    "WITH "
    + DISTINCT_LAPS_CTE
    + """
SELECT lap_id, SessionKey, Driver, LapNumber,
  CASE WHEN row_number() OVER s = 1 THEN false
       ELSE CAST(Stint AS VARCHAR) IS DISTINCT FROM lag(CAST(Stint AS VARCHAR)) OVER s END AS stint_change,
  CASE WHEN row_number() OVER s = 1 THEN true
       ELSE TrackStatus IS DISTINCT FROM lag(TrackStatus) OVER s END AS status_change,
  PitInTime IS NOT NULL OR PitOutTime IS NOT NULL AS is_pit_lap
FROM distinct_laps WHERE LapNumber > 0
WINDOW s AS (PARTITION BY SessionKey, Driver ORDER BY LapNumber, lap_id)"""
)


def stint_degradation_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares seconds lost per lap of tyre life within each stint."""
    rows = clean(spark, data_dir).filter(F.col("TyreLife").isNotNull() & F.col("Stint").isNotNull())
    return rows.groupBy("SessionKey", "Driver", "Stint").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("LapTimeSeconds", "TyreLife").alias("slope"),
        F.regr_intercept("LapTimeSeconds", "TyreLife").alias("intercept"),
    )


STINT_DEGRADATION_SLOPE_SQL = (
    "WITH "
    + CLEAN_LAPS_CTE
    + """
SELECT SessionKey, Driver, Stint, count(*) AS n,
  CASE WHEN count(*) >= 2 AND var_pop(TyreLife) > 0 THEN regr_slope(LapTimeSeconds, TyreLife) END AS slope,
  CASE WHEN count(*) >= 2 AND var_pop(TyreLife) > 0 THEN regr_intercept(LapTimeSeconds, TyreLife) END AS intercept
FROM clean WHERE TyreLife IS NOT NULL AND Stint IS NOT NULL
GROUP BY SessionKey, Driver, Stint"""
)


def resolve_race_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """One schedule source per season, round numbers and session keys."""
    return schedule.resolve_race_schedule(tables.read_race_sessions(spark, data_dir))


RESOLVE_RACE_SCHEDULE_SQL = """
WITH chosen AS (
  SELECT * FROM race_sessions r
  WHERE source = CASE WHEN (SELECT bool_or(source = 'cache') FROM race_sessions x WHERE x.season = r.season)
                      THEN 'cache' ELSE 'remote' END
),
numbered AS (
  SELECT *, bool_or(round_number IS NULL) OVER (PARTITION BY season) AS any_null,
    row_number() OVER (PARTITION BY season ORDER BY start_date NULLS LAST, event_name, schedule_id) AS pos
  FROM chosen
)
SELECT schedule_id, season, CAST(CASE WHEN any_null THEN pos ELSE round_number END AS INTEGER) AS round_number,
  event_name, coalesce(location, circuit_name) AS location, start_date, source,
  printf('%d_%02d', season, CASE WHEN any_null THEN pos ELSE round_number END) AS session_key
FROM numbered"""
