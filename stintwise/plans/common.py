"""Shared row sets the named queries start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.functions.expressions import fill_circuit
from stintwise.operators.physics import circuit_used
from stintwise.sources.tables import read_laps

from stintwise.operators.categories import normalise_lap_categories
from stintwise.operators.cleaning import clean_laps
from stintwise.operators.sequence import add_lap_history
from stintwise.sources.ingest import distinct_laps


def circuit_names(spark: SparkSession, data_dir: str, *, normalised: bool = False) -> DataFrame:
    """Distinct fuel-lookup names of every delivered lap, from a two-column scan.

    A superset of the names of any cleaned lap set, so the fuel rate table
    can be built without re-running the cleaning plan.  ``normalised``
    applies the category fill that ``normalise_lap_categories`` gives Circuit.
    """
    laps = read_laps(spark, data_dir).select("Circuit", "EventName")
    if normalised:
        laps = laps.withColumn("Circuit", F.coalesce(fill_circuit("Circuit", "EventName"), F.lit("UNKNOWN")))
    return laps.select(circuit_used().alias("circuit_used")).distinct()


def clean(spark: SparkSession, data_dir: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
    """Clean laps with the default cascade, partitioned by session; of all seasons or only those named."""
    return clean_laps(distinct_laps(spark, data_dir, seasons))


def clean_with_history(spark: SparkSession, data_dir: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
    return add_lap_history(clean(spark, data_dir, seasons))


def feature_rows(spark: SparkSession, data_dir: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
    """Clean laps with lap history, normalised categories and valid compounds."""
    return normalise_lap_categories(clean_with_history(spark, data_dir, seasons))


# DuckDB SQL fragments shared by the oracle queries of this package.  They
# state the same row sets as above: latest delivery per lap, the cleaning
# cascade, lap history and normalised categories.
DISTINCT_LAPS_CTE = """
distinct_laps AS (
  SELECT * EXCLUDE (LapTimeSeconds),
         CASE WHEN isnan(LapTimeSeconds) THEN NULL ELSE LapTimeSeconds END AS LapTimeSeconds
  FROM laps
  QUALIFY row_number() OVER (PARTITION BY lap_id ORDER BY ingested_at DESC) = 1
)"""

CLEAN_LAPS_CTE = (
    DISTINCT_LAPS_CTE
    + """,
passed AS (
  SELECT * FROM distinct_laps
  WHERE LapTimeSeconds IS NOT NULL
    AND IsAccurate IS TRUE
    AND PitOutTime IS NULL
    AND PitInTime IS NULL
    AND NOT coalesce(regexp_matches(TrackStatus, '[4567]'), false)
    AND NOT coalesce(Deleted, false)
    AND LapNumber > 0
),
grp_stats AS (
  SELECT *, count(*) OVER g AS _n, median(LapTimeSeconds) OVER g AS _med
  FROM passed WINDOW g AS (PARTITION BY SessionKey, Driver)
),
grp_mad AS (
  SELECT *, median(abs(LapTimeSeconds - _med)) OVER (PARTITION BY SessionKey, Driver) AS _mad
  FROM grp_stats
),
clean AS (
  SELECT * EXCLUDE (_n, _med, _mad) FROM grp_mad
  WHERE _n < 15 OR LapTimeSeconds <= _med
     OR (_mad > 0 AND 0.6745 * (LapTimeSeconds - _med) / _mad <= 6.0)
)"""
)

HISTORY_CTE = (
    CLEAN_LAPS_CTE
    + """,
history AS (
  SELECT *,
    lag(LapTimeSeconds, 1) OVER s AS LapTimeLag1,
    lag(LapTimeSeconds, 2) OVER s AS LapTimeLag2,
    lag(LapTimeSeconds, 3) OVER s AS LapTimeLag3,
    avg(LapTimeSeconds) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS RollingMean3
  FROM clean WINDOW s AS (PARTITION BY SessionKey, Driver ORDER BY LapNumber, lap_id)
)"""
)

FEATURE_ROWS_CTE = (
    HISTORY_CTE
    + """,
feature_rows AS (
  SELECT * REPLACE (
      coalesce(Driver, 'UNKNOWN') AS Driver,
      coalesce(Team, 'UNKNOWN') AS Team,
      coalesce(CASE WHEN Circuit IS NULL OR Circuit = '' THEN EventName ELSE Circuit END, 'UNKNOWN') AS Circuit,
      upper(regexp_replace(Compound, '^\\s+|\\s+$', '', 'g')) AS Compound)
  FROM history
  WHERE upper(regexp_replace(Compound, '^\\s+|\\s+$', '', 'g')) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
)"""
)
