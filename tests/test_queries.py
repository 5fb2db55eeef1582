"""Queries without a single SQL answer: checked by brute force, invariants and round trips."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stintwise.plans import errors, fitted, laps, slices, streams, uncertainty, reports
from stintwise.sources import ingest
from stintwise.streaming import lap_stream
from tests.oracle import duck


def _scored_pandas(sf_dir):
    p = pd.read_parquet(os.path.join(sf_dir, "lap_predictions.parquet"))
    p = p[p.predicted_seconds.notna()].copy()
    p["abs_error"] = (p.predicted_seconds - p.actual_seconds).abs()
    return p


def test_abs_error_cdf_positions_are_a_permutation_per_tie_group(spark, sf_dir):
    got = slices.abs_error_cdf(spark, sf_dir).toPandas()
    p = _scored_pandas(sf_dir)
    assert len(got) == len(p) and got.pred_id.is_unique
    for (model, seed), g in p.groupby(["model", "seed"]):
        n = len(g)
        want = (100.0 * np.arange(1, n + 1) / n)
        mine = got[(got.model == model) & (got.seed == seed)].sort_values(["abs_error", "cum_pct"])
        assert np.allclose(mine.cum_pct.values, want)
        # Ties: the set of cum_pct values of equal errors is fixed.
        ref = np.sort(g.abs_error.values)
        assert np.allclose(np.sort(mine.abs_error.values), ref)


def _rank_ok(values, q, got, tol_frac=0.001):
    v = np.sort(values)
    n = len(v)
    target = math.ceil(q * n)
    ranks = np.where(np.isclose(v, got))[0] + 1
    return ranks.size > 0 and np.min(np.abs(ranks - target)) <= max(1, tol_frac * n)


def test_approx_percentiles_rank_error(spark, sf_dir):
    got = errors.approx_error_percentiles(spark, sf_dir).collect()
    p = _scored_pandas(sf_dir)
    for r in got:
        vals = p[(p.model == r.model) & (p.seed == r.seed)].abs_error.values
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(vals, q, r[col]), (r.model, r.seed, col)


def test_approx_median_lap_by_circuit(spark, sf_dir):
    got = reports.approx_median_lap_by_circuit(spark, sf_dir).collect()
    clean = laps.clean_laps_cascade(spark, sf_dir).select("Circuit", "LapTimeSeconds").toPandas()
    for r in got:
        vals = clean[clean.Circuit.isna()] if r.Circuit is None else clean[clean.Circuit == r.Circuit]
        assert len(vals) == r.n
        assert _rank_ok(vals.LapTimeSeconds.values, 0.5, r.approx_median)


def test_prediction_sample_is_fixed_distinct_and_bounded(spark, sf_dir):
    a = slices.prediction_sample_for_review(spark, sf_dir).toPandas()
    b = slices.prediction_sample_for_review(spark, sf_dir).toPandas()
    p = _scored_pandas(sf_dir)
    assert len(a) == min(3000, len(p))
    assert a.pred_id.is_unique and set(a.pred_id) <= set(p.pred_id)
    assert sorted(a.pred_id) == sorted(b.pred_id)
    c = slices.prediction_sample_for_review(spark, sf_dir, seed=7).toPandas()
    assert set(c.pred_id) != set(a.pred_id)


def _numpy_boot(values_fn, n, rng, draws):
    out = []
    for _ in range(draws):
        out.append(values_fn(rng.integers(0, n, n)))
    return np.array(out)


def test_bootstrap_intervals_match_resampling(spark, sf_dir):
    got = uncertainty.bootstrap_metric_intervals(spark, sf_dir).toPandas()
    p = _scored_pandas(sf_dir)
    rng = np.random.default_rng(3)
    assert len(got) == 3 * p.groupby(["model", "seed"]).ngroups
    for (model, seed), g in p.groupby(["model", "seed"]):
        e = (g.predicted_seconds - g.actual_seconds).values
        y = g.actual_seconds.values
        fns = {
            "mae": lambda i: np.abs(e[i]).mean(),
            "rmse": lambda i: np.sqrt((e[i] ** 2).mean()),
            "r2": lambda i: 1 - (e[i] ** 2).sum() / ((y[i] - y[i].mean()) ** 2).sum(),
        }
        for metric, fn in fns.items():
            vals = _numpy_boot(fn, len(e), rng, 500)
            se = vals.std()
            row = got[(got.model == model) & (got.seed == seed) & (got.metric == metric)].iloc[0]
            lo, hi = np.percentile(vals, [2.5, 97.5])
            assert abs(row.lo - lo) <= 0.5 * se and abs(row.hi - hi) <= 0.5 * se, (model, seed, metric)
            assert row.point == pytest.approx(fn(np.arange(len(e))))


def test_stratified_mae_intervals(spark, sf_dir):
    got = uncertainty.stratified_mae_with_intervals(spark, sf_dir).toPandas()
    et = errors.build_error_table(spark, sf_dir).filter("model = 'boosted_trees' AND seed = 7").toPandas()
    rng = np.random.default_rng(5)
    assert list(got.mae) == sorted(got.mae)
    for _, r in got.iterrows():
        g = et[et.Circuit.isna()] if r.Circuit is None else et[et.Circuit == r.Circuit]
        assert len(g) == r.n and g.abs_error.mean() == pytest.approx(r.mae)
        if r.n < 50:
            assert pd.isna(r.lo) and pd.isna(r.hi)
            continue
        v = g.abs_error.values
        means = _numpy_boot(lambda i: v[i].mean(), len(v), rng, 10_000)
        se = v.std() / math.sqrt(len(v))
        lo, hi = np.percentile(means, [2.5, 97.5])
        assert abs(r.lo - lo) <= 0.5 * se and abs(r.hi - hi) <= 0.5 * se


def test_target_encoding_within_training_range(spark, sf_dir):
    te = fitted.target_encoding(spark, sf_dir)
    train = fitted.labelled_rows(spark, sf_dir).filter("split = 'train'").agg(F.min("LapTimeSeconds"), F.max("LapTimeSeconds")).first()
    for c in ("Driver__te", "Team__te", "Circuit__te"):
        lo, hi = te.agg(F.min(c), F.max(c)).first()
        assert train[0] <= lo <= hi <= train[1]
    assert set(r[0] for r in te.select("split").distinct().collect()) <= {"val", "test"}


def test_folds_never_train_on_later_rows(spark, sf_dir):
    f = fitted.expanding_time_folds(spark, sf_dir).toPandas()
    n = len(f)
    assert sorted(f.position) == list(range(n))
    for k in range(1, 5):
        test = f[f.test_fold == k]
        assert len(test) == n // 5
        assert f[f.position < test.position.min()].test_fold.fillna(0).max() < k


def test_group_mean_intervals_per_run_and_value(spark, sf_dir):
    got = uncertainty.group_mean_bootstrap_intervals(spark, sf_dir, column="Compound").toPandas()
    et = errors.build_error_table(spark, sf_dir).toPandas()
    want = et.groupby(["model", "seed", "Compound"], dropna=False).abs_error.agg(["size", "mean"]).reset_index()
    assert len(got) == len(want)
    rng = np.random.default_rng(11)
    for _, r in got.iterrows():
        g = et[(et.model == r.model) & (et.seed == r.seed)]
        g = g[g.Compound.isna()] if r.value is None else g[g.Compound == r.value]
        assert len(g) == r.n and g.abs_error.mean() == pytest.approx(r.mae)
        v = g.abs_error.values
        if len(v) < 30:
            continue
        means = _numpy_boot(lambda i: v[i].mean(), len(v), rng, 10_000)
        se = v.std() / math.sqrt(len(v))
        lo, hi = np.percentile(means, [2.5, 97.5])
        assert abs(r.lo - lo) <= 0.5 * se and abs(r.hi - hi) <= 0.5 * se, (r.model, r.seed, r.value)


def test_ingest_writes_partitioned_table_and_skips_existing(spark, sf_dir, scratch):
    out = os.path.join(scratch, "laps_table")
    first = ingest.ingest_raw_laps(spark, os.path.join(sf_dir, "laps.parquet"), out)
    assert first.built and first.rows_read >= first.rows_written > 0
    assert any(name.startswith("Season=") for name in os.listdir(out))
    again = ingest.ingest_raw_laps(spark, os.path.join(sf_dir, "laps.parquet"), out)
    assert not again.built and again.rows_written == first.rows_written
    rebuilt = ingest.ingest_raw_laps(spark, os.path.join(sf_dir, "laps.parquet"), out, rebuild=True)
    assert rebuilt.built and rebuilt.rows_written == first.rows_written
    empty = os.path.join(scratch, "empty.parquet")
    spark.read.parquet(os.path.join(sf_dir, "laps.parquet")).limit(0).write.parquet(empty)
    with pytest.raises(ValueError):
        ingest.ingest_raw_laps(spark, empty, os.path.join(scratch, "never"))


def test_stream_upsert_survives_restart(spark, sf_dir, scratch):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    feed = os.path.join(scratch, "feed")
    os.makedirs(feed)
    raw = pq.read_table(os.path.join(sf_dir, "laps.parquet"))
    ids = raw.column("lap_id")
    pq.write_table(raw.filter(pc.equal(pc.bit_wise_and(ids, 1), 0)), os.path.join(feed, "part1.parquet"))
    paths = lap_stream.StreamPaths(os.path.join(scratch, "ckpt"), os.path.join(scratch, "table"))
    lap_stream.start_lap_upsert(lap_stream.read_lap_stream(spark, feed, "*.parquet"), paths)
    # The job stops; more of the feed arrives, including a re-send of already loaded laps.
    odd_or_tenth = pc.or_(pc.equal(pc.bit_wise_and(ids, 1), 1), pc.equal(pc.multiply(pc.divide(ids, 10), 10), ids))
    pq.write_table(raw.filter(odd_or_tenth), os.path.join(feed, "part2.parquet"))
    lap_stream.start_lap_upsert(lap_stream.read_lap_stream(spark, feed, "*.parquet"), paths)
    lap_stream.start_lap_upsert(lap_stream.read_lap_stream(spark, feed, "*.parquet"), paths)
    table = lap_stream.read_lap_table(spark, paths.output)
    want = laps.ingest_raw_laps(spark, sf_dir)
    assert table.count() == want.count() == table.select("lap_id").distinct().count()
    assert table.exceptAll(want).count() == 0


def test_failure_guards(spark, sf_dir):
    from stintwise.operators import splits

    only_train = fitted.labelled_rows(spark, sf_dir).filter("split = 'train'")
    with pytest.raises(ValueError):
        splits.require_splits(only_train)
    with pytest.raises(ValueError):
        slices.race_series_extract(spark, sf_dir, text="no such race anywhere")


def test_collapse_summary_counts(spark, sf_dir):
    out, summary = laps.collapse_rare_categories_with_summary(spark, sf_dir)
    s = {r.column_name: (r.rare_values, r.rows_replaced) for r in summary.collect()}
    assert set(s) == set(laps.RARE_CATEGORY_COLUMNS)
    for c, (_, rows) in s.items():
        assert out.filter(F.col(c) == "OTHER").count() >= rows


def test_enhanced_features_cover_held_out_rows(spark, sf_dir):
    out = fitted.enhanced_features_transform(spark, sf_dir)
    held = fitted.labelled_rows(spark, sf_dir).filter("split IN ('val', 'test')").count()
    assert out.count() == held
    for c in ("TyreDegradationRate", "RollingMean3_vs_field", "driver_circuit_median_pace",
              "team_circuit_median_pace", "driver_compound_median_degradation", "TypicalStintLen_compound"):
        assert out.filter(F.col(c).isNull()).count() == 0, c


def _lap_scan_columns(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "laps" in line]
    assert scans
    return {c.split("#")[0].strip() for line in scans for c in line.split("[", 1)[1].split("]", 1)[0].split(",")}


def test_deduplicated_laps_read_only_the_columns_a_query_uses(spark, tiny_dir):
    cols = _lap_scan_columns(reports.category_value_counts(spark, tiny_dir))
    assert {"Compound", "TrackStatus", "Team", "lap_id", "ingested_at"} <= cols
    assert not cols & {"LapStartTime", "PitInTime", "PitOutTime", "SessionDate", "TyreLife"}
