"""Traffic on track: the car ahead of each lap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise.operators.traffic import add_car_ahead
from stintwise.plans.common import DISTINCT_LAPS_CTE
from stintwise.sources.ingest import latest_per_lap
from stintwise.sources.tables import read_laps


def traffic_gap_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every lap, also pit and deleted ones, the car ahead at the start line and the seconds to it."""
    laps = latest_per_lap(read_laps(spark, data_dir).select("lap_id", "ingested_at", "SessionKey", "Driver", "LapStartTime"))
    return add_car_ahead(laps).select("lap_id", "car_ahead", "gap_ahead_s")


TRAFFIC_GAP_FEATURES_SQL = (
    "WITH " + DISTINCT_LAPS_CTE + """,
pairs AS (
  SELECT a.lap_id, b.Driver, epoch_us(a.LapStartTime) - epoch_us(b.LapStartTime) AS gap
  FROM distinct_laps a JOIN distinct_laps b
    ON a.SessionKey = b.SessionKey AND a.Driver <> b.Driver AND b.LapStartTime < a.LapStartTime
  QUALIFY row_number() OVER (PARTITION BY a.lap_id ORDER BY b.LapStartTime DESC, b.Driver) = 1
)
SELECT l.lap_id, p.Driver AS car_ahead, p.gap / 1e6 AS gap_ahead_s FROM distinct_laps l LEFT JOIN pairs p USING (lap_id)"""
)
