"""Hand-made rows for the edge rules of each operator (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.operators import cleaning, fitted, physics, profiles, sequence, splits
from stintwise.operators.categories import collapse_rare_categories
from stintwise.operators.metrics import correlation
from stintwise.operators.ordinal import exact_quantiles, positions
from stintwise.operators.series import directional_accuracy, sequence_quality_pack, within_stint_trend
from stintwise.operators.uncertainty import add_draw_stats, coverage_by_spread_bins, uncertainty_by_tyre_age


def _laps(spark, rows, schema="SessionKey string, Driver string, lap_id long, LapNumber int, LapTimeSeconds double"):
    return spark.createDataFrame(rows, schema)


def _outlier_keep(spark, values):
    rows = [("s", "d", i, i + 1, float(v)) for i, v in enumerate(values)]
    added, keep = cleaning.outlier_keep()
    df = _laps(spark, rows)
    for n, e in added:
        df = df.withColumn(n, e)
    return sorted(r["LapTimeSeconds"] for r in df.filter(keep).collect())


def test_outlier_rule_group_sizes_and_zero_mad(spark):
    # 14 laps: below the minimum group size, nothing is removed.
    assert len(_outlier_keep(spark, [90.0] * 13 + [500.0])) == 14
    # 15 laps with one huge value: the spike goes.
    kept = _outlier_keep(spark, [90.0 + 0.1 * i for i in range(14)] + [500.0])
    assert 500.0 not in kept and len(kept) == 14
    # All equal: MAD is 0 and nothing lies above the median.
    assert len(_outlier_keep(spark, [90.0] * 16)) == 16
    # 15 equal plus one larger: MAD 0 removes everything above the median.
    assert _outlier_keep(spark, [90.0] * 15 + [90.5]) == [90.0] * 15


def test_outlier_rule_monotone_in_z(spark, sf_dir):
    from stintwise.sources.ingest import distinct_laps

    laps = distinct_laps(spark, sf_dir)
    counts = [cleaning.clean_laps(laps, outlier_z=z).count() for z in (2.0, 6.0, 20.0)]
    assert counts == sorted(counts)


def test_lag_and_rolling_mean_skip_nothing_and_use_no_future(spark):
    rows = [("s", "d", i, i + 1, v) for i, v in enumerate([1.0, None, 3.0, 4.0, 5.0])]
    out = sequence.add_lap_history(_laps(spark, rows)).orderBy("LapNumber").collect()
    assert [r["RollingMean3"] for r in out] == [None, 1.0, 1.0, 2.0, 3.5]
    assert [r["LapTimeLag1"] for r in out] == [None, 1.0, None, 3.0, 4.0]


def test_field_laps_before_each_lap_number(spark):
    rows = [("a", "d1", 1, 1, 90.0), ("a", "d1", 2, 2, 90.0), ("a", "d2", 3, 2, 90.0),
            ("b", "d1", 4, 1, 90.0), ("b", "d2", 5, 1, 90.0), ("b", "d3", 6, 1, 90.0),
            ("b", "d1", 7, 2, 90.0)]
    out = physics.add_track_evolution(_laps(spark, rows)).collect()
    got = {r["lap_id"]: r["CumulativeFieldLaps"] for r in out}
    assert got == {1: 0.0, 2: 1.0, 3: 1.0, 4: 0.0, 5: 0.0, 6: 0.0, 7: 3.0}


@pytest.mark.parametrize(
    "life,cat",
    [(0, "fresh"), (5, "fresh"), (10, "fresh"), (11, "mid"), (20, "mid"), (25, "old"), (100, "worn"), (101, None), (-1, None)],
)
def test_tyre_age_category(spark, life, cat):
    df = spark.createDataFrame([(float(life), "SOFT")], "TyreLife double, Compound string")
    assert physics.add_tyre_degradation(df).first()["TireAgeCategory"] == cat


def test_null_tyre_life_counts_as_fresh(spark):
    df = spark.createDataFrame([(None, " soft ")], "TyreLife double, Compound string")
    r = physics.add_tyre_degradation(df).first()
    assert (r["comp"], r["TireDegradation"], r["EstimatedGrip"], r["TireAgeCategory"]) == ("SOFT", 0.0, 1.0, "fresh")


def test_quantile_bins_drop_duplicate_edges(spark):
    df = spark.createDataFrame([(float(x), 1.0) for x in [1, 1, 1, 1, 2, 3, 4, 5]], "x double, y double")
    out = profiles.quantile_bin_means(df, "x", "y", 4).orderBy("bin").collect()
    assert [(r["lo"], r["hi"], r["n"]) for r in out] == [(1.0, 1.5, 4), (1.5, 3.25, 2), (3.25, 5.0, 2)]


def test_rare_collapse_threshold_and_null_class(spark):
    rows = [("a",)] * 49 + [("b",)] * 50 + [(None,)] * 3
    df = spark.createDataFrame(rows, "c string")
    out, summary = collapse_rare_categories(df, ["c"], min_count=50)
    counts = {r["c"]: r["count"] for r in out.groupBy("c").count().collect()}
    assert counts == {"OTHER": 52, "b": 50}
    s = summary.first()
    assert (s["rare_values"], s["rows_replaced"]) == (2, 52)


def test_target_encoding_unseen_null_and_single_row(spark):
    train = spark.createDataFrame([("a", 10.0), ("a", 20.0), ("b", 30.0), (None, 40.0)], "c string, y double")
    enc = fitted.fit_target_encoding(train, ["c"], "y", smoothing=10.0)
    g = 25.0
    test = spark.createDataFrame([("a",), ("b",), ("z",), (None,)], "c string")
    got = {r["c"]: r["c__te"] for r in enc.transform(test).collect()}
    assert got["a"] == pytest.approx((2 * 15 + 10 * g) / 12)
    assert got["b"] == pytest.approx((1 * 30 + 10 * g) / 11)
    assert got[None] == pytest.approx((1 * 40 + 10 * g) / 11)
    assert got["z"] == pytest.approx(g)


def test_exact_median_matches_numpy_not_sketch(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (5.0,), (None,)], "x double")
    assert exact_quantiles(df, "x", [0.5]).first()[0] == 3.0


def test_expanding_folds_ranges(spark):
    df = spark.range(103).select(
        F.lit(2022).alias("Season"), F.lit(1).alias("RoundNumber"), F.lit("d").alias("Driver"),
        F.lit(1.0).alias("Stint"), F.col("id").cast("int").alias("LapNumber"), F.col("id").alias("lap_id"),
    )
    out = splits.expanding_time_folds(df).collect()
    ranges = {}
    for r in out:
        if r["test_fold"] is not None:
            lo, hi = ranges.get(r["test_fold"], (10**9, -1))
            ranges[r["test_fold"]] = (min(lo, r["position"]), max(hi, r["position"]))
    assert ranges == {1: (23, 42), 2: (43, 62), 3: (63, 82), 4: (83, 102)}
    assert sorted(r["position"] for r in out) == list(range(103))


def test_positions_spread_a_hot_group(spark):
    df = spark.range(5000).select((F.col("id") % 3 == 0).cast("int").alias("g"), F.rand(7).alias("v"), "id")
    out = positions(df.repartition(16), ["v", "id"], ["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append(r["position"])
    for g, pos in by_group.items():
        assert sorted(pos) == list(range(len(pos)))


def test_directional_accuracy_ignores_flat_changes_and_single_laps(spark):
    rows = [
        # made-up series: changes up, flat, down; predictions up, up, up
        ("m", 1, 1, "A", 1.0, 1, 1, 90.0, 90.0),
        ("m", 1, 2, "A", 1.0, 2, 2, 91.0, 91.0),
        ("m", 1, 3, "A", 1.0, 3, 3, 91.0, 92.0),
        ("m", 1, 4, "A", 1.0, 4, 4, 90.0, 93.0),
        ("m", 1, 5, "B", 1.0, 1, 5, 88.0, 80.0),
    ]
    df = spark.createDataFrame(
        rows, "model string, seed int, pred_id long, Driver string, Stint double, LapNumber int, lap_id long, y double, p double"
    ).withColumns({"Season": F.lit(2025), "RoundNumber": F.lit(1)})
    r = directional_accuracy(df).first()
    assert (r["pairs"], r["accuracy_pct"]) == (2, 50.0)


def test_coverage_bins_count_inner_edges_below(spark):
    # Spreads 0, 1, 1.5, 2, 3 with made-up intervals: edges at the deciles of these spreads.
    rows = [(float(s), 0.0, 1.0, 0.5) for s in [0, 1, 1.5, 2, 3]]
    df = spark.createDataFrame(rows, "draw_std double, lo double, hi double, actual_seconds double").withColumn(
        "covered", F.lit(True)
    )
    out = coverage_by_spread_bins(df).collect()
    edges = np.unique(np.quantile([0, 1, 1.5, 2, 3], np.linspace(0, 1, 11)))
    expect = {}
    for s in [0, 1, 1.5, 2, 3]:
        b = int((edges[1:-1] < s).sum())
        expect[b] = expect.get(b, 0) + 1
    assert {r["bin"]: r["n"] for r in out} == expect


def test_fuel_rate_exact_beats_fuzzy_then_list_order_then_default(spark):
    rates = spark.createDataFrame(
        [("Monza Circuit", 1.5, 0), ("Monza", 1.9, 1), ("Silverstone", 1.7, 2), ("Bahrain", 1.6, 3)],
        "circuit_key string, kg_per_lap double, list_order int",
    )
    names = spark.createDataFrame(
        [("Monza",), ("monza",), ("silverstone grand prix",), ("Nowhere",), ("",)], "circuit_used string"
    )
    got = {r["circuit_used"]: r["fuel_rate"] for r in physics.fuel_rate_table(names, rates).collect()}
    # "Monza": the exact key wins over the earlier fuzzy entry "Monza Circuit".
    assert got["Monza"] == 1.9
    # Lower-case "monza" has no exact key: the first fuzzy entry in list order.
    assert got["monza"] == 1.5
    assert got["silverstone grand prix"] == 1.7
    assert got["Nowhere"] == 1.85
    # The empty name is contained in every key: the first list entry.
    assert got[""] == 1.5


def test_fuel_load_with_a_wider_name_table_matches_names_from_the_laps(spark):
    rates = spark.createDataFrame([("Monza", 2.0, 0)], "circuit_key string, kg_per_lap double, list_order int")
    laps = spark.createDataFrame(
        [(1, "Monza", "Italian GP", 10), (2, None, "Monza", 60), (3, "  ", "Bahrain", 30)],
        "lap_id long, Circuit string, EventName string, LapNumber int",
    )
    extra = spark.createDataFrame([("Unused",)], "circuit_used string")
    names = laps.select(physics.circuit_used().alias("circuit_used")).unionByName(extra)
    a = physics.add_fuel_load(laps, rates).orderBy("lap_id").collect()
    b = physics.add_fuel_load(laps, rates, names).orderBy("lap_id").collect()
    assert [r.asDict() for r in a] == [r.asDict() for r in b]
    # A blank circuit strips to the empty name, which every key contains.
    assert [r["EstimatedFuelWeight"] for r in b] == [80.0, 5.0, 40.0]


def test_latest_delivery_of_a_heavily_resent_lap(spark):
    from stintwise.sources.ingest import session_laps

    t0 = dt.datetime(2025, 3, 1, 12, 0, 0)
    hot = [("s1", "VER", 7, float(i), t0 + dt.timedelta(seconds=i)) for i in range(3000)]
    rest = [("s1", "VER", 8, 91.0, t0), ("s2", "HAM", 9, 92.0, t0), ("s2", "HAM", 9, 92.0, t0)]
    raw = spark.createDataFrame(
        hot + rest, "SessionKey string, Driver string, lap_id long, LapTimeSeconds double, ingested_at timestamp"
    ).repartition(8)
    got = {r["lap_id"]: r["LapTimeSeconds"] for r in session_laps(raw).collect()}
    assert got == {7: 2999.0, 8: 91.0, 9: 92.0}


def test_correlation_is_null_for_a_constant_side_and_skips_half_pairs(spark):
    rows = [("flat", 1.0, 2.0), ("flat", 1.0, 3.0), ("one", 1.0, 1.0), ("line", 1.0, 2.0), ("line", 2.0, 4.0), ("line", 9.0, None), ("line", None, 7.0)]
    df = spark.createDataFrame(rows, "g string, x double, y double")
    found = {r["g"]: r["r"] for r in df.groupBy("g").agg(correlation("x", "y").alias("r")).collect()}
    assert found["flat"] is None and found["one"] is None
    assert found["line"] == pytest.approx(1.0)


# Lap times of one stint that rise by the same step each lap; made up for the test.
STEADY_STINT = [(i, i, "m", 1, 64.0 + i, 64.0 + i * i, 2024, 1, "AAA", 1.0, i) for i in range(1, 6)]
SERIES_SCHEMA = "pred_id long, lap_id long, model string, seed int, y double, p double, Season int, RoundNumber int, Driver string, Stint double, LapNumber int"


def test_trend_of_a_stint_with_equal_changes_is_null(spark):
    out = within_stint_trend(spark.createDataFrame(STEADY_STINT, SERIES_SCHEMA)).collect()
    assert [(r["level"], r["n"], r["r"]) for r in out] == [("stint", 5, None)]


def test_sequence_quality_of_a_run_without_any_trend(spark):
    out = sequence_quality_pack(spark.createDataFrame(STEADY_STINT, SERIES_SCHEMA)).collect()
    assert len(out) == 1 and out[0]["trend_r"] is None and out[0]["directional_accuracy_pct"] == 100.0


def test_draw_statistics_are_worked_out_once_for_a_row(spark):
    rows = spark.createDataFrame([(1, 2.0, [3.0, 1.0, None, float("nan"), 2.0]), (2, 2.0, [])], "id int, actual_seconds double, draws array<double>")
    stats = add_draw_stats(rows)
    first, empty = stats.orderBy("id").collect()
    assert (first["draw_mean"], first["covered"]) == (2.0, True) and first["draw_std"] == pytest.approx((2 / 3) ** 0.5)
    assert empty["draw_std"] is None and empty["lo"] is None
    # Once for the filter and once for the output, however many statistics are read.
    plan = stats.filter("draw_std > 0").select("draw_std", "lo", "hi")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sort_array(") == 2


def test_tyre_age_uncertainty_reads_its_input_once(spark):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def spread(x):
        seen.add(1)
        return x

    rows = spark.createDataFrame([(float(i), float(i), True) for i in range(1, 12)], "TyreLife double, s double, covered boolean")
    out = uncertainty_by_tyre_age(rows.select("TyreLife", spread("s").alias("draw_std"), "covered")).orderBy("ord").collect()
    assert [(r["n"], r["median_std"]) for r in out] == [(5, 3.0), (6, 8.5), (0, None)]
    assert seen.value == 11


def test_rare_category_collapse_keeps_a_common_value_spread(spark):
    # Nine of ten rows share one value; a shuffle on it would put them into one partition.
    rows = spark.range(0, 4000, 1, 8).select("id", F.when(F.col("id") % 10 == 0, F.concat(F.lit("x"), "id")).otherwise("common").alias("c"))
    out, summary = collapse_rare_categories(rows, ["c"])
    assert out.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0] <= 500
    assert {r["c"]: r["count"] for r in out.groupBy("c").count().collect()} == {"common": 3600, "OTHER": 400}
    assert summary.first()["rows_replaced"] == 400


def test_target_encoding_keeps_a_common_value_spread(spark):
    train = spark.range(0, 4000, 1, 8).select("id", F.when(F.col("id") % 10 == 0, "rare").otherwise("common").alias("c"), F.col("id").cast("double").alias("y"))
    out = fitted.fit_target_encoding(train, ["c"], "y").transform(train)
    assert out.groupBy(F.spark_partition_id().alias("p")).count().agg(F.max("count")).first()[0] <= 500
    assert out.count() == 4000
