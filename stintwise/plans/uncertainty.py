"""Uncertainty and bootstrap queries over sampled and point predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators import bootstrap, uncertainty
from stintwise.operators.metrics import RUN
from stintwise.plans.common import DISTINCT_LAPS_CTE
from stintwise.plans.errors import error_table, scored
from stintwise.plans.slices import REVIEW_RUN
from stintwise.sources import tables
from stintwise.sources.ingest import distinct_laps


def draw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_lap_predictions(spark, data_dir).filter(F.col("draws").isNotNull())


def interval_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return uncertainty.add_draw_stats(draw_rows(spark, data_dir))


def prediction_intervals_from_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, spread and central 90% interval of each row's sampled predictions."""
    return interval_rows(spark, data_dir).select("pred_id", "lap_id", "draw_mean", "draw_std", "lo", "hi", "covered")


DRAWS_CTE = """
d AS (SELECT pred_id, lap_id, actual_seconds AS y, list_sort(list_filter(draws, lambda x: x IS NOT NULL AND NOT isnan(x))) AS ds
      FROM lap_predictions WHERE draws IS NOT NULL),
st AS (
  SELECT pred_id, lap_id, y, ds,
    list_avg(ds) AS draw_mean,
    sqrt(list_avg(list_transform(ds, lambda x: (x - list_avg(ds)) * (x - list_avg(ds))))) AS draw_std,
    list_aggr(ds, 'quantile_cont', 0.05) AS lo, list_aggr(ds, 'quantile_cont', 0.95) AS hi
  FROM d
)"""

PREDICTION_INTERVALS_FROM_DRAWS_SQL = (
    "WITH " + DRAWS_CTE + "\nSELECT pred_id, lap_id, draw_mean, draw_std, lo, hi, lo <= y AND y <= hi AS covered FROM st"
)


def interval_coverage_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nominal versus observed coverage of central intervals at five levels."""
    return uncertainty.coverage_by_level(draw_rows(spark, data_dir))


INTERVAL_COVERAGE_BY_LEVEL_SQL = "WITH " + DRAWS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT {L} AS level, count(*) AS n, avg(CAST(list_aggr(ds, 'quantile_cont', {(1 - L) / 2:.3f}) <= y "
    f"AND y <= list_aggr(ds, 'quantile_cont', {1 - (1 - L) / 2:.3f}) AS DOUBLE)) AS observed FROM st"
    for L in uncertainty.COVERAGE_LEVELS
)


def coverage_by_uncertainty_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage and mid-point error per quantile bin of predictive spread."""
    return uncertainty.coverage_by_spread_bins(interval_rows(spark, data_dir))


COVERAGE_BY_UNCERTAINTY_BINS_SQL = (
    "WITH " + DRAWS_CTE + """,
e AS (SELECT list_sort(list_distinct(quantile_cont(draw_std, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM st),
b AS (SELECT st.*, CASE WHEN len(e.edges) < 3 THEN 0 ELSE len(list_filter(e.edges[2:len(e.edges) - 1], lambda v: v < st.draw_std)) END AS bin
      FROM st, e WHERE draw_std IS NOT NULL)
SELECT CAST(bin AS INTEGER) AS bin, avg(draw_std) AS center, count(*) AS n, avg(CAST(lo <= y AND y <= hi AS DOUBLE)) AS coverage,
       avg(abs((lo + hi) / 2 - y)) AS mid_abs_error
FROM b GROUP BY bin"""
)


def uncertainty_by_tyre_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictive spread and interval coverage by tyre-age bucket."""
    laps = distinct_laps(spark, data_dir).select("lap_id", "TyreLife")
    return uncertainty.uncertainty_by_tyre_age(interval_rows(spark, data_dir).join(laps, "lap_id", "left"))


UNCERTAINTY_BY_TYRE_AGE_SQL = (
    "WITH " + DISTINCT_LAPS_CTE + "," + DRAWS_CTE + """,
j AS (SELECT st.*, CASE WHEN l.TyreLife BETWEEN 0 AND 5 THEN 'fresh' WHEN l.TyreLife > 5 AND l.TyreLife <= 15 THEN 'mid'
                        WHEN l.TyreLife > 15 AND l.TyreLife <= 60 THEN 'old' END AS bucket
      FROM st LEFT JOIN distinct_laps l USING (lap_id)),
bk(ord, bucket) AS (VALUES (1, 'fresh'), (2, 'mid'), (3, 'old'))
SELECT bk.ord, bk.bucket, count(j.pred_id) AS n, avg(j.draw_std) AS mean_std, median(j.draw_std) AS median_std,
       avg(CAST(j.lo <= j.y AND j.y <= j.hi AS DOUBLE)) AS coverage
FROM bk LEFT JOIN j USING (bucket) GROUP BY bk.ord, bk.bucket"""
)


def bootstrap_metric_intervals(spark: SparkSession, data_dir: str, n_boot: int = 500, seed: int = 42) -> DataFrame:
    """Bootstrap 95% intervals of MAE, RMSE and R2 per run (Poisson bootstrap)."""
    return bootstrap.metric_intervals(scored(spark, data_dir), RUN, n_boot=n_boot, seed=seed)


def group_mean_bootstrap_intervals(
    spark: SparkSession, data_dir: str, column: str = "Compound", n_boot: int = 2000, seed: int = 42
) -> DataFrame:
    """MAE per run and value of ``column`` (null included) with a bootstrap 95% interval from ``n_boot`` resamples."""
    et = error_table(spark, data_dir)
    out = bootstrap.mean_intervals(et, "abs_error", [*RUN, column], row_id="pred_id", n_boot=n_boot, seed=seed, min_n=1)
    return out.select(*RUN, F.col(column).alias("value"), "n", F.col("mean").alias("mae"), "lo", "hi")


def stratified_mae_with_intervals(spark: SparkSession, data_dir: str, n_boot: int = 400, seed: int = 42) -> DataFrame:
    """MAE per circuit for one run with bootstrap 95% intervals where n >= 50, sorted by MAE."""
    et = error_table(spark, data_dir).filter((F.col("model") == REVIEW_RUN[0]) & (F.col("seed") == REVIEW_RUN[1]))
    out = bootstrap.mean_intervals(et, "abs_error", ["Circuit"], row_id="pred_id", n_boot=n_boot, seed=seed)
    return out.select("Circuit", "n", F.col("mean").alias("mae"), "lo", "hi").orderBy("mae")


def compare_uncertainty_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Honesty and width of the intervals of the network's and the forest's draws, on laps that both predict."""
    preds = tables.read_lap_predictions(spark, data_dir)
    network = preds.select(F.lit("network").alias("source"), "lap_id", "actual_seconds", "draws")
    forest = tables.read_prediction_draws(spark, data_dir).join(preds.drop("draws"), "pred_id")
    return uncertainty.compare_sources(network.union(forest.select(F.lit("forest"), "lap_id", "actual_seconds", "draws")))


COMPARE_UNCERTAINTY_SOURCES_SQL = """
WITH every AS (
  SELECT 'network' AS source, lap_id, actual_seconds AS y, draws FROM lap_predictions
  UNION ALL SELECT 'forest', p.lap_id, p.actual_seconds, d.draws FROM prediction_draws d JOIN lap_predictions p USING (pred_id)
),
finite AS (SELECT source, lap_id, y, list_filter(draws, lambda x: isfinite(x)) AS ds FROM every),
usable AS (SELECT * FROM finite WHERE len(ds) > 0),
both_sources AS (SELECT lap_id FROM usable GROUP BY lap_id HAVING count(DISTINCT source) = 2),
""" + ",\n".join(
    f"l{i} AS (SELECT source, {level}::DOUBLE AS level, y, list_aggr(ds, 'quantile_cont', {(1 - level) / 2}) AS lo, "
    f"list_aggr(ds, 'quantile_cont', {1 - (1 - level) / 2}) AS hi FROM usable SEMI JOIN both_sources USING (lap_id))"
    for i, level in enumerate(uncertainty.COVERAGE_LEVELS)
) + """
SELECT source, level, count(*) AS n, avg(CAST(lo - 1e-9 <= y AND y <= hi + 1e-9 AS DOUBLE)) AS coverage, avg(hi - lo) AS mean_width,
  avg(hi - lo + 2 / (1 - level) * greatest(lo - y, y - hi, 0)) AS interval_score
FROM (""" + " UNION ALL ".join(f"SELECT * FROM l{i}" for i in range(len(uncertainty.COVERAGE_LEVELS))) + ") GROUP BY source, level"
