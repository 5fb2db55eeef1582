"""Queries over model predictions: the error table and per-run metric packs.

A run is one (model, seed) pair.  All metrics are grouped aggregations over
the scored predictions; no prediction table is ever pulled to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators import metrics
from stintwise.operators import errors as err_ops
from stintwise.plans.common import DISTINCT_LAPS_CTE
from stintwise.sources import tables
from stintwise.sources.sinks import output_folder
from stintwise.sources.ingest import distinct_laps


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.error_rows(tables.read_lap_predictions(spark, data_dir))


def error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    preds = tables.read_lap_predictions(spark, data_dir)
    return err_ops.build_error_table(preds, distinct_laps(spark, data_dir))


def build_error_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error table as Parquet into a new folder under the checkpoint folder, and read it back.

    It has the signed, absolute and percent error of each prediction with its lap's slicing columns.
    """
    path = output_folder(spark, "error-table")
    err_ops.write_error_table(error_table(spark, data_dir).select(*err_ops.ERROR_TABLE_COLUMNS), path)
    return spark.read.parquet(path).select(*err_ops.ERROR_TABLE_COLUMNS)


ERRORS_CTE = """
errs AS (
  SELECT *, actual_seconds AS y, predicted_seconds AS p, predicted_seconds - actual_seconds AS error,
         abs(predicted_seconds - actual_seconds) AS abs_error
  FROM lap_predictions WHERE predicted_seconds IS NOT NULL
)"""

ERROR_TABLE_CTE = (
    DISTINCT_LAPS_CTE
    + ","
    + ERRORS_CTE
    + """,
error_table AS (
  SELECT e.pred_id, e.lap_id, e.model, e.seed, l.Season, l.RoundNumber, l.EventName, l.Circuit, l.Driver, l.Team,
    coalesce(upper(regexp_replace(l.Compound, '^\\s+|\\s+$', '', 'g')), 'UNKNOWN') AS Compound,
    CASE WHEN coalesce(l.TyreLife, 0) BETWEEN 0 AND 10 THEN 'fresh' WHEN coalesce(l.TyreLife, 0) > 10 AND coalesce(l.TyreLife, 0) <= 20 THEN 'mid'
         WHEN coalesce(l.TyreLife, 0) > 20 AND coalesce(l.TyreLife, 0) <= 30 THEN 'old'
         WHEN coalesce(l.TyreLife, 0) > 30 AND coalesce(l.TyreLife, 0) <= 100 THEN 'worn' ELSE 'UNKNOWN' END AS TireAgeCategory,
    l.LapNumber, l.Stint, l.TyreLife, e.actual_seconds AS y_true, e.predicted_seconds AS y_pred, e.error, e.abs_error,
    100 * e.abs_error / greatest(e.actual_seconds, 1) AS pct_error
  FROM errs e LEFT JOIN distinct_laps l USING (lap_id)
)"""
)

BUILD_ERROR_TABLE_SQL = "WITH " + ERROR_TABLE_CTE + "\nSELECT * FROM error_table"


def core_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and bias metrics of each run over all its predicted laps."""
    return metrics.core_metrics(scored(spark, data_dir))


CORE_METRICS_BY_MODEL_SQL = (
    "WITH "
    + ERRORS_CTE
    + """,
m AS (SELECT model, seed, median(error) AS median_error FROM errs GROUP BY ALL)
SELECT model, seed, count(*) AS n, avg(abs_error) AS mae, avg(error * error) AS mse, sqrt(avg(error * error)) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(error * error) / (var_pop(y) * count(*)) END AS r2,
  CASE WHEN count(*) > 23 THEN 1 - (1 - (1 - sum(error * error) / nullif(var_pop(y) * count(*), 0))) * (count(*) - 1) / (count(*) - 23) END AS adj_r2,
  CASE WHEN var_pop(y) > 0 THEN 1 - var_pop(error) / var_pop(y) END AS explained_variance,
  median(abs_error) AS medae, max(abs_error) AS max_error, avg(error) AS bias, any_value(m.median_error) AS median_error,
  stddev_pop(error) AS std_error, median(abs(error - m.median_error)) AS mad_error,
  avg(y) AS mean_true, stddev_pop(y) AS std_true, avg(p) AS mean_pred, stddev_pop(p) AS std_pred
FROM errs JOIN m USING (model, seed) GROUP BY model, seed"""
)


def percentage_error_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAPE, sMAPE, RMSPE, MSLE and RMSLE per run."""
    return metrics.percentage_metrics(scored(spark, data_dir))


PERCENTAGE_ERROR_METRICS_SQL = (
    "WITH "
    + ERRORS_CTE
    + """
SELECT model, seed,
  100 * avg(abs(error) / greatest(abs(y), 1e-6)) AS mape_pct,
  100 * avg(2 * abs(error) / (abs(y) + abs(p) + 1e-6)) AS smape_pct,
  100 * sqrt(avg(pow(error / greatest(y, 1e-6), 2))) AS rmspe_pct,
  avg(pow(ln(1 + greatest(p, 1e-6)) - ln(1 + greatest(y, 1e-6)), 2)) AS msle,
  sqrt(avg(pow(ln(1 + greatest(p, 1e-6)) - ln(1 + greatest(y, 1e-6)), 2))) AS rmsle
FROM errs GROUP BY model, seed"""
)


def error_percentiles_and_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """|e| percentiles and shares within 0.3 ... 5 seconds per run."""
    return metrics.percentiles_and_hit_rates(scored(spark, data_dir))


ERROR_PERCENTILES_AND_HIT_RATES_SQL = (
    "WITH "
    + ERRORS_CTE
    + """
SELECT model, seed,
  quantile_cont(abs_error, 0.5) AS p50_abs_error, quantile_cont(abs_error, 0.75) AS p75_abs_error,
  quantile_cont(abs_error, 0.9) AS p90_abs_error, quantile_cont(abs_error, 0.95) AS p95_abs_error,
  quantile_cont(abs_error, 0.99) AS p99_abs_error,
  100 * avg(CAST(abs_error <= 0.3 AS DOUBLE)) AS within_0_3_pct, 100 * avg(CAST(abs_error <= 0.5 AS DOUBLE)) AS within_0_5_pct,
  100 * avg(CAST(abs_error <= 1 AS DOUBLE)) AS within_1_pct, 100 * avg(CAST(abs_error <= 2 AS DOUBLE)) AS within_2_pct,
  100 * avg(CAST(abs_error <= 3 AS DOUBLE)) AS within_3_pct, 100 * avg(CAST(abs_error <= 5 AS DOUBLE)) AS within_5_pct
FROM errs GROUP BY model, seed"""
)


def correlation_metrics_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman correlation of predicted and actual lap times per run."""
    return metrics.correlation_metrics(scored(spark, data_dir))


CORRELATION_METRICS_BY_MODEL_SQL = (
    "WITH "
    + ERRORS_CTE
    + """,
r AS (
  SELECT model, seed, y, p,
    rank() OVER (PARTITION BY model, seed ORDER BY y) + (count(*) OVER (PARTITION BY model, seed, y) - 1) / 2.0 AS ry,
    rank() OVER (PARTITION BY model, seed ORDER BY p) + (count(*) OVER (PARTITION BY model, seed, p) - 1) / 2.0 AS rp
  FROM errs
)
SELECT model, seed,
  CASE WHEN count(*) >= 2 AND var_pop(y) > 0 AND var_pop(p) > 0 THEN corr(y, p) END AS pearson_r,
  CASE WHEN count(*) >= 2 AND var_pop(ry) > 0 AND var_pop(rp) > 0 THEN corr(ry, rp) END AS spearman_r
FROM r GROUP BY model, seed"""
)


def legacy_metric_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R2, MAPE over non-zero truths, residual std and max error per run."""
    return metrics.legacy_metrics(scored(spark, data_dir))


LEGACY_METRIC_SET_SQL = (
    "WITH "
    + ERRORS_CTE
    + """
SELECT model, seed, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
  CASE WHEN var_pop(y) * count(*) > 0 THEN 1 - sum(error * error) / (var_pop(y) * count(*)) END AS r2,
  100 * avg(CASE WHEN y <> 0 THEN abs(error) / abs(y) END) AS mape,
  stddev_pop(error) AS std_residuals, max(abs_error) AS max_error
FROM errs GROUP BY model, seed"""
)


def residual_summary_and_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residual summary per run with a reliability score from error variance."""
    return metrics.residual_summary(scored(spark, data_dir))


RESIDUAL_SUMMARY_AND_RELIABILITY_SQL = (
    "WITH "
    + ERRORS_CTE
    + """
SELECT model, seed, avg(error) AS mean_residual, stddev_samp(error) AS std_residual,
  quantile_cont(abs_error, 0.95) AS p95_abs, max(abs_error) AS max_abs,
  100 * avg(CAST(abs_error < 0.5 AS DOUBLE)) AS within_0_5, 100 * avg(CAST(abs_error < 1 AS DOUBLE)) AS within_1,
  least(greatest(100 / (1 + var_pop(error)), 0), 100) AS reliability
FROM errs GROUP BY model, seed"""
)


def seed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample std of MAE and RMSE across the seeds of each model."""
    return metrics.seed_summary(scored(spark, data_dir))


RUNS_CTE = ERRORS_CTE + """,
runs AS (SELECT model, seed, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse FROM errs GROUP BY model, seed)"""

SEED_RUN_SUMMARY_SQL = (
    "WITH "
    + RUNS_CTE
    + """
SELECT model, count(*) AS runs, avg(mae) AS mae_mean, stddev_samp(mae) AS mae_std, avg(rmse) AS rmse_mean, stddev_samp(rmse) AS rmse_std
FROM runs GROUP BY model"""
)


def improvement_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent MAE and RMSE improvement of each run over the ridge baseline."""
    return metrics.improvement_vs_baseline(scored(spark, data_dir), "ridge")


IMPROVEMENT_VS_BASELINE_SQL = (
    "WITH "
    + RUNS_CTE
    + """,
b AS (SELECT mae AS bmae, rmse AS brmse FROM runs WHERE model = 'ridge' ORDER BY seed LIMIT 1)
SELECT model, seed, mae, rmse,
  coalesce((SELECT round(100 * (bmae - r.mae) / bmae, 2) FROM b), 0.0) AS mae_improvement_pct,
  coalesce((SELECT round(100 * (brmse - r.rmse) / brmse, 2) FROM b), 0.0) AS rmse_improvement_pct
FROM runs r"""
)


def best_model_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest-MAE run overall and among the tree ensembles."""
    return metrics.best_runs(scored(spark, data_dir))


BEST_MODEL_SELECTION_SQL = (
    "WITH "
    + RUNS_CTE
    + """
SELECT * FROM (SELECT 'all' AS scope, model, seed, mae FROM runs ORDER BY mae, model, seed LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'subset', model, seed, mae FROM runs WHERE model IN ('boosted_trees', 'random_forest')
               ORDER BY mae, model, seed LIMIT 1)"""
)


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of |e| per run from a mergeable sketch."""
    return metrics.approx_percentiles(scored(spark, data_dir))
