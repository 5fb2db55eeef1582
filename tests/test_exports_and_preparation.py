"""CSV exports read back, input preparation saved with a model, and driver samples."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stintwise import schemas
from stintwise.plans import audits
from stintwise.plans.common import feature_rows
from stintwise.sources.csv_feed import CSV_FORMAT, duration_seconds, read_laps_csv


def test_durations(spark):
    texts = {"0 days 00:01:32.123000": 92.123, "1 days 01:00:00": 90000.0, "1:32.5": 92.5, "92.25": 92.25, "": None, "n/a": None, None: None, "0 days 00:49:59.999999": 2999.999999}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", duration_seconds(F.col("t")).alias("s")).collect()
    assert {r.t: r.s for r in rows} == texts


def test_csv_keeps_odd_text_and_drops_unreadable_numbers(spark, scratch):
    # Team names made up to hold everything that CSV treats specially.
    odd = ['a,b', 'say "hi"', 'back\\slash', 'two\nlines', 'cr\r\nlf', '  blanks ', '', None, '"', '日本', "\\", 'x"', ",", "NULL"]
    old = spark.createDataFrame([(str(i), "2023", t, "0 days 00:01:30.000001", "n/a", "2023-05-01 12:00:00.123456") for i, t in enumerate(odd)], "lap_id string, Season string, TeamName string, LapTime string, TyreLife string, ingested_at string")
    new = old.select((F.col("lap_id") + 100).cast("string").alias("lap_id"), F.lit("12.5").alias("TyreLife"), F.col("TeamName").alias("Team"), F.lit("7.0").alias("LapNumber"), "ingested_at", F.lit("x").alias("unknown"))
    for name, part in (("old", old), ("new", new)):
        part.write.options(**CSV_FORMAT).csv(f"{scratch}/{name}")
    got = {r.lap_id: r for r in read_laps_csv(spark, [f"{scratch}/old", f"{scratch}/new"]).collect()}
    assert len(got) == 2 * len(odd)
    for i, text in enumerate(odd):
        assert got[i].Team == got[i + 100].Team == text
        assert (got[i].LapTimeSeconds, got[i].TyreLife, got[i].Season, got[i].ingested_at.microsecond) == (90.000001, None, 2023, 123456)
        assert (got[i + 100].LapTimeSeconds, got[i + 100].TyreLife, got[i + 100].LapNumber) == (None, 12.5, 7)
    assert read_laps_csv(spark, []).schema == schemas.LAPS


def test_a_drawn_series_is_whole_and_repeatable(spark, sf_dir):
    every = feature_rows(spark, sf_dir).select("lap_id", "Season", "RoundNumber", "Driver").toPandas()
    drawn = set()
    for seed in (42, 42, 1):
        got = audits.driver_series_sample(spark, sf_dir, seed=seed).toPandas()
        (key,) = set(got[["Season", "RoundNumber", "Driver"]].itertuples(index=False, name=None))
        same = every[(every.Season == key[0]) & (every.RoundNumber == key[1]) & (every.Driver == key[2])]
        assert sorted(got.lap_id) == sorted(same.lap_id)
        drawn.add(key)
    assert len(drawn) == 2


def small_races(spark):
    """Made-up laps of two drivers in three races."""
    rng, rows = random.Random(1), []
    for race in range(3):
        for driver in "AB":
            for lap in range(1, 16):
                life = float(lap) if rng.random() < 0.8 else None
                rows.append((len(rows), f"2024_{race}", 2024, race, driver, f"T{driver}", "Ring", "SOFT", float(lap), 1.0, life, 90.0 + rng.random(), 90.0, 90.5, 90.2, None, 90 + lap * 0.1))
    names = "lap_id long, SessionKey string, Season int, RoundNumber int, Driver string, Team string, Circuit string, Compound string, LapNumber double, Stint double, TyreLife double, LapTimeLag1 double, LapTimeLag2 double, LapTimeLag3 double, RollingMean3 double, Nothing double, LapTimeSeconds double"
    return spark.createDataFrame(rows, names)
