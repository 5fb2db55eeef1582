"""Streaming queries: each runs its stream over the lap feed to completion
(available-now trigger) into a new folder under the checkpoint folder and
returns the final result read from the sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.plans.common import DISTINCT_LAPS_CTE
from stintwise.plans.laps import INGEST_RAW_LAPS_SQL
from stintwise.sources.sinks import output_folder
from stintwise.streaming import lap_stream as S


def _paths(spark: SparkSession, name: str) -> S.StreamPaths:
    root = output_folder(spark, name)
    return S.StreamPaths(checkpoint=f"{root}/_checkpoint", output=f"{root}/table")


def streaming_lap_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the streamed feed into the lap table by lap_id, latest delivery winning."""
    paths = _paths(spark, "lap-upsert")
    S.start_lap_upsert(S.read_lap_stream(spark, data_dir), paths)
    return S.read_lap_table(spark, paths.output)


STREAMING_LAP_UPSERT_SQL = INGEST_RAW_LAPS_SQL


def late_arrival_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed row as on_time, late (over an hour after the lap ended) or unknown."""
    paths = _paths(spark, "late-arrivals")
    S.start_late_quarantine(S.read_lap_stream(spark, data_dir), paths)
    return S.read_arrivals(spark, paths.output)


LATE_ARRIVAL_QUARANTINE_SQL = """
SELECT lap_id, ingested_at,
  CASE WHEN LapStartTime IS NULL OR LapTimeSeconds IS NULL OR isnan(LapTimeSeconds) THEN 'unknown'
       WHEN ingested_at > LapStartTime + to_microseconds(CAST(round(LapTimeSeconds * 1e6) AS BIGINT)) + INTERVAL 1 HOUR THEN 'late'
       ELSE 'on_time' END AS status
FROM laps"""


def live_session_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-driver board per session: laps done, last lap, best valid lap, position."""
    paths = _paths(spark, "leaderboard")
    S.start_lap_upsert(S.read_lap_stream(spark, data_dir), paths)
    return S.read_leaderboard(spark, paths.output)


LIVE_SESSION_LEADERBOARD_SQL = (
    "WITH " + DISTINCT_LAPS_CTE + """,
b AS (
  SELECT SessionKey, Driver, count(DISTINCT LapNumber) FILTER (WHERE LapNumber > 0) AS laps, max(LapNumber) AS last_lap,
    min(LapTimeSeconds) FILTER (WHERE LapTimeSeconds IS NOT NULL AND IsAccurate IS TRUE AND NOT coalesce(Deleted, false)) AS best_lap
  FROM distinct_laps GROUP BY SessionKey, Driver
)
SELECT *, CAST(rank() OVER (PARTITION BY SessionKey ORDER BY best_lap ASC NULLS LAST) AS INTEGER) AS position FROM b"""
)


def streaming_field_pace_by_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running field median lap time per session and lap number."""
    paths = _paths(spark, "field-pace")
    S.start_lap_upsert(S.read_lap_stream(spark, data_dir), paths)
    return S.read_field_pace(spark, paths.output)


STREAMING_FIELD_PACE_BY_LAP_SQL = (
    "WITH " + DISTINCT_LAPS_CTE + """
SELECT SessionKey, LapNumber, count(LapTimeSeconds) AS n, median(LapTimeSeconds) AS median_time
FROM distinct_laps WHERE LapNumber > 0 GROUP BY SessionKey, LapNumber"""
)
