"""Declared schemas of the input tables.

Sources are always read with these schemas so that a file with a drifting
layout fails fast instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

LAPS = T.StructType(
    [
        T.StructField("lap_id", T.LongType()),
        T.StructField("Season", T.IntegerType()),
        T.StructField("RoundNumber", T.IntegerType()),
        T.StructField("SessionKey", T.StringType()),
        T.StructField("EventName", T.StringType()),
        T.StructField("Circuit", T.StringType()),
        T.StructField("SessionDate", T.TimestampNTZType()),
        T.StructField("Driver", T.StringType()),
        T.StructField("DriverNumber", T.StringType()),
        T.StructField("Team", T.StringType()),
        T.StructField("LapNumber", T.IntegerType()),
        T.StructField("LapTimeSeconds", T.DoubleType()),
        T.StructField("LapStartTime", T.TimestampNTZType()),
        T.StructField("Stint", T.DoubleType()),
        T.StructField("TyreLife", T.DoubleType()),
        T.StructField("Compound", T.StringType()),
        T.StructField("TrackStatus", T.StringType()),
        T.StructField("IsAccurate", T.BooleanType()),
        T.StructField("Deleted", T.BooleanType()),
        T.StructField("PitInTime", T.TimestampNTZType()),
        T.StructField("PitOutTime", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
    ]
)

LAP_COLUMNS = [f.name for f in LAPS.fields]

WEATHER = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("Season", T.IntegerType()),
        T.StructField("RoundNumber", T.IntegerType()),
        T.StructField("SessionKey", T.StringType()),
        T.StructField("Time", T.TimestampNTZType()),
        T.StructField("AirTemp", T.DoubleType()),
        T.StructField("TrackTemp", T.DoubleType()),
        T.StructField("Humidity", T.DoubleType()),
        T.StructField("Rainfall", T.BooleanType()),
    ]
)

RACE_SESSIONS = T.StructType(
    [
        T.StructField("schedule_id", T.LongType()),
        T.StructField("season", T.IntegerType()),
        T.StructField("round_number", T.IntegerType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("circuit_name", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
    ]
)

FUEL_RATES = T.StructType(
    [
        T.StructField("circuit_key", T.StringType()),
        T.StructField("kg_per_lap", T.DoubleType()),
        T.StructField("list_order", T.IntegerType()),
    ]
)

LAP_PREDICTIONS = T.StructType(
    [
        T.StructField("pred_id", T.LongType()),
        T.StructField("lap_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("seed", T.IntegerType()),
        T.StructField("actual_seconds", T.DoubleType()),
        T.StructField("predicted_seconds", T.DoubleType()),
        T.StructField("draws", T.ArrayType(T.DoubleType())),
    ]
)

PREDICTION_DRAWS = T.StructType([T.StructField("pred_id", T.LongType()), T.StructField("draws", T.ArrayType(T.DoubleType()))])

BY_NAME = {
    "laps": LAPS,
    "weather": WEATHER,
    "race_sessions": RACE_SESSIONS,
    "fuel_rates": FUEL_RATES,
    "lap_predictions": LAP_PREDICTIONS,
    "prediction_draws": PREDICTION_DRAWS,
}
