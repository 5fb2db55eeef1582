"""Race-by-race replays against separate fits, and running order statistics against sorting."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintwise.operators.running import earlier_order_statistics
from stintwise.plans import replays
from stintwise.plans.fitted import PREPROCESSED_FEATURES, numeric_feature_rows

Y = "LapTimeSeconds"


def separate_fit(past: pd.DataFrame, race: pd.DataFrame, alpha: float = 1.0) -> tuple[float, float]:
    """MAE and RMSE of one ridge fit by the normal equations."""
    names = [f for f in PREPROCESSED_FEATURES if past[f].notna().any()]
    fill = past[names].median()
    x, new = past[names].fillna(fill), race[names].fillna(fill)
    mean, scale = x.mean(), x.std(ddof=0).replace(0, 1.0)
    z, centre = ((x - mean) / scale).to_numpy(), past[Y].mean()
    b = np.linalg.solve(z.T @ z + alpha * np.eye(len(names)), z.T @ (past[Y] - centre).to_numpy())
    e = ((new - mean) / scale).to_numpy() @ b + centre - race[Y].to_numpy()
    return np.abs(e).mean(), np.sqrt((e**2).mean())


def test_each_race_equals_a_separate_fit(spark, sf_dir):
    laps = numeric_feature_rows(spark, sf_dir).select("Season", "RoundNumber", Y, *PREPROCESSED_FEATURES)
    # One input has no value before the season, so the first fit must do without it.
    laps = laps.withColumn("TyreLifeLog", F.when(F.col("Season") == 2025, F.col("TyreLifeLog"))).cache()
    rows = laps.toPandas().astype({f: float for f in PREPROCESSED_FEATURES})
    got = replays.backtest_races(laps, 2025).toPandas().sort_values("RoundNumber")
    assert list(got.RoundNumber) == sorted(rows[rows.Season == 2025].RoundNumber.unique())
    for r in got.itertuples():
        past = rows[(rows.Season < 2025) | ((rows.Season == 2025) & (rows.RoundNumber < r.RoundNumber))]
        race = rows[(rows.Season == 2025) & (rows.RoundNumber == r.RoundNumber)]
        assert (r.n_fit, r.n) == (len(past), len(race))
        assert (r.mae, r.rmse) == pytest.approx(separate_fit(past, race), rel=1e-6)
    # Later races change nothing, and a season without an earlier race has no row for its first one.
    last = got.RoundNumber.max()
    shorter = replays.backtest_races(laps.filter(~((F.col("Season") == 2025) & (F.col("RoundNumber") == last))), 2025)
    pd.testing.assert_frame_equal(shorter.toPandas().sort_values("RoundNumber").reset_index(drop=True), got[got.RoundNumber < last].reset_index(drop=True), rtol=1e-9)
    first = int(rows.Season.min())
    assert replays.backtest_races(laps, first).count() == rows[rows.Season == first].RoundNumber.nunique() - 1


def test_earlier_order_statistics_against_sorting(spark):
    rng = np.random.default_rng(4)
    rows = pd.DataFrame({"g": rng.choice(["a", "b"], 3000), "step": rng.integers(0, 9, 3000), "v": np.round(rng.normal(size=3000), 2)})
    rows.loc[rng.random(3000) < 0.3, "v"] = 0.25  # a value that fills a third of all rows
    rows.loc[:20, "v"] = np.nan
    asked = pd.DataFrame([(g, s, k) for g in "ab" for s in range(10) for k in (1, 7, 400, 1200, 9999)], columns=["g", "step", "rank"])
    spread = spark.createDataFrame(rows).repartition(7)
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # so that values lie in several partitions
        got = earlier_order_statistics(spread, "v", spark.createDataFrame(asked), ["g"]).toPandas()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    want = {}
    for q in asked.itertuples():
        known = np.sort(rows[(rows.g == q.g) & (rows.step < q.step)].v.dropna())
        if q.rank <= len(known):
            want[(q.g, q.step, q.rank)] = known[q.rank - 1]
    assert {(r.g, r.step, r.rank): r.v for r in got.itertuples()} == want
