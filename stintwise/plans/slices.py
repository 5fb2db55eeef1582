"""Error slices over the long error table: by category, race, lap and series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise.operators import series
from stintwise.operators.joins import join_null_safe
from stintwise.operators.metrics import RUN, correlation, grouped_error_stats
from stintwise.operators.ordinal import checkpointed, positions
from stintwise.plans.common import CLEAN_LAPS_CTE, clean
from stintwise.plans.errors import ERROR_TABLE_CTE, ERRORS_CTE, error_table, scored

REVIEW_RUN = ("boosted_trees", 7)
PIVOT_MODELS = ["ridge", "boosted_trees", "random_forest", "mc_net"]


def error_by_category(spark: SparkSession, data_dir: str, category: str = "Circuit") -> DataFrame:
    """MAE, sample std and count of |e| per run and category value, ranked by MAE."""
    et = error_table(spark, data_dir)
    stats = et.groupBy(*RUN, F.col(category).alias("value")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"), F.stddev_samp("abs_error").alias("std")
    )
    overall = et.groupBy(*RUN).agg(F.avg("abs_error").alias("overall_mae"))
    ranked = stats.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*RUN).orderBy(F.col("mae").desc(), F.col("value").asc_nulls_last()))
    )
    return join_null_safe(ranked, overall, RUN).select(*RUN, "value", "n", "mae", "std", "rank", "overall_mae")


def compound_model_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE per compound and run where at least ten laps back it."""
    return (
        error_table(spark, data_dir)
        .groupBy("Compound", *RUN)
        .agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
        .filter(F.col("n") >= 10)
    )


COMPOUND_MODEL_MAE_SQL = (
    "WITH " + ERROR_TABLE_CTE + """
SELECT Compound, model, seed, count(*) AS n, avg(abs_error) AS mae FROM error_table
GROUP BY Compound, model, seed HAVING count(*) >= 10"""
)

WEEKEND = ["Season", "RoundNumber", "EventName"]


def round_event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, MAE, RMSE and R2 per run and race weekend."""
    st = grouped_error_stats(error_table(spark, data_dir), [*RUN, *WEEKEND])
    return st.select(*RUN, *WEEKEND, "n", "mae", "rmse", F.when(F.col("n") > 1, F.col("r2")).alias("r2"))


ROUND_EVENT_METRICS_SQL = (
    "WITH " + ERROR_TABLE_CTE + """
SELECT model, seed, Season, RoundNumber, EventName, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
  CASE WHEN count(*) > 1 AND var_pop(y_true) > 0 THEN 1 - sum(error * error) / (var_pop(y_true) * count(*)) END AS r2
FROM error_table GROUP BY model, seed, Season, RoundNumber, EventName"""
)


def round_model_mae_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race weekends by models: MAE over all seeds, rounded to three places."""
    et = error_table(spark, data_dir)
    return et.groupBy(*WEEKEND).pivot("model", PIVOT_MODELS).agg(F.round(F.avg("abs_error"), 3))


ROUND_MODEL_MAE_PIVOT_SQL = (
    "WITH " + ERROR_TABLE_CTE + "\nSELECT Season, RoundNumber, EventName, "
    + ", ".join(f"round(avg(abs_error) FILTER (WHERE model = '{m}'), 3) AS {m}" for m in PIVOT_MODELS)
    + "\nFROM error_table GROUP BY Season, RoundNumber, EventName"
)


def lap_number_error_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE with a one-std band per lap number and run, where at least 20 laps exist."""
    st = grouped_error_stats(error_table(spark, data_dir), [*RUN, "LapNumber"]).filter(F.col("n") >= 20)
    return st.select(
        *RUN, "LapNumber", "n", "mae", "std",
        (F.col("mae") - F.col("std")).alias("lower"), (F.col("mae") + F.col("std")).alias("upper"),
    )


LAP_NUMBER_ERROR_BAND_SQL = (
    "WITH " + ERROR_TABLE_CTE + """
SELECT model, seed, LapNumber, count(*) AS n, avg(abs_error) AS mae, stddev_samp(abs_error) AS std,
  avg(abs_error) - stddev_samp(abs_error) AS lower, avg(abs_error) + stddev_samp(abs_error) AS upper
FROM error_table GROUP BY model, seed, LapNumber HAVING count(*) >= 20"""
)


def abs_error_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical CDF of |e| per run: 1-based position and cumulative percent."""
    errs = scored(spark, data_dir).select("pred_id", *RUN, "abs_error")
    numbered = positions(errs, ["abs_error", "pred_id"], RUN, pos_col="_pos", size_col="_n")
    return numbered.select(
        "pred_id", *RUN, "abs_error", (100.0 * (F.col("_pos") + 1) / F.col("_n")).alias("cum_pct")
    )


def review_run(et: DataFrame, run: tuple[str, int] = REVIEW_RUN) -> DataFrame:
    return et.filter((F.col("model") == run[0]) & (F.col("seed") == run[1]))


def tyre_error_correlation_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of tyre age with |e| per circuit and compound for one run."""
    rows = review_run(error_table(spark, data_dir))
    g = rows.groupBy("Circuit", "Compound").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("TyreLife").alias("ages"),
        correlation("TyreLife", "abs_error").alias("_r"),
    )
    return g.select("Circuit", "Compound", "n", "ages", F.when((F.col("n") >= 80) & (F.col("ages") >= 3), F.col("_r")).alias("r"))


TYRE_ERROR_CORRELATION_GRID_SQL = (
    "WITH " + ERROR_TABLE_CTE + """
SELECT Circuit, Compound, count(*) AS n, count(DISTINCT TyreLife) AS ages,
  CASE WHEN count(*) >= 80 AND count(DISTINCT TyreLife) >= 3 AND var_pop(TyreLife) > 0 AND var_pop(abs_error) > 0
       THEN corr(TyreLife, abs_error) END AS r
FROM error_table WHERE model = 'boosted_trees' AND seed = 7 GROUP BY Circuit, Compound"""
)


def driver_timing_tower(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten driver-team pairs with the lowest MAE for one run."""
    rows = review_run(error_table(spark, data_dir))
    g = rows.groupBy("Driver", "Team").agg(F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"))
    top = g.orderBy("mae", F.col("Driver").asc_nulls_last(), F.col("Team").asc_nulls_last()).limit(10)
    w = Window.orderBy("mae", F.col("Driver").asc_nulls_last(), F.col("Team").asc_nulls_last())
    return top.withColumn("position", F.row_number().over(w)).select("position", "Driver", "Team", "n", "mae")


DRIVER_TIMING_TOWER_SQL = (
    "WITH " + ERROR_TABLE_CTE + """
SELECT CAST(row_number() OVER (ORDER BY mae, Driver, Team) AS INTEGER) AS position, Driver, Team, n, mae FROM (
  SELECT Driver, Team, count(*) AS n, avg(abs_error) AS mae FROM error_table
  WHERE model = 'boosted_trees' AND seed = 7 GROUP BY Driver, Team ORDER BY mae, Driver, Team LIMIT 10)"""
)


def series_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored laps in their driver's race, pinned: each figure of a query reads them instead of cleaning all laps again."""
    return checkpointed(series.series_rows(scored(spark, data_dir), clean(spark, data_dir)))


def directional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lap-to-lap changes whose direction each run got right."""
    return series.directional_accuracy(series_input(spark, data_dir))


SERIES_CTE = (
    CLEAN_LAPS_CTE
    + ","
    + ERRORS_CTE
    + """,
srows AS (
  SELECT e.pred_id, e.lap_id, e.model, e.seed, e.actual_seconds AS y, e.predicted_seconds AS p,
         c.Season, c.RoundNumber, c.Driver, c.Stint, c.LapNumber
  FROM errs e JOIN clean c USING (lap_id)
)"""
)

DIRECTIONAL_ACCURACY_SQL = (
    "WITH " + SERIES_CTE + """,
d AS (
  SELECT model, seed, y - lag(y) OVER w AS dy, p - lag(p) OVER w AS dp FROM srows
  WINDOW w AS (PARTITION BY model, seed, Season, RoundNumber, Driver ORDER BY LapNumber, lap_id)
),
runs AS (SELECT DISTINCT model, seed FROM srows)
SELECT r.model, r.seed, count(d.dy) AS pairs, 100 * avg(CAST(sign(d.dp) = sign(d.dy) AS DOUBLE)) AS accuracy_pct
FROM runs r LEFT JOIN (SELECT * FROM d WHERE dy IS NOT NULL AND dy <> 0) d USING (model, seed)
GROUP BY r.model, r.seed"""
)


def within_stint_trend_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of predicted and actual lap-to-lap changes per stint, weighted per run."""
    return series.within_stint_trend(series_input(spark, data_dir))


WITHIN_STINT_TREND_CORRELATION_SQL = (
    "WITH " + SERIES_CTE + """,
d AS (
  SELECT model, seed, Season, RoundNumber, Driver, Stint, y - lag(y) OVER w AS dy, p - lag(p) OVER w AS dp,
         count(*) OVER (PARTITION BY model, seed, Season, RoundNumber, Driver, Stint) AS n
  FROM srows WINDOW w AS (PARTITION BY model, seed, Season, RoundNumber, Driver, Stint ORDER BY LapNumber, lap_id)
),
st AS (
  SELECT model, seed, Season, RoundNumber, Driver, Stint, max(n) AS n,
    CASE WHEN var_pop(dy) > 0 AND var_pop(dp) > 0 THEN corr(dy, dp) END AS r
  FROM d WHERE n >= 3 GROUP BY model, seed, Season, RoundNumber, Driver, Stint
)
SELECT 'stint' AS level, model, seed, Season, RoundNumber, Driver, Stint, n, r FROM st
UNION ALL
SELECT 'run', model, seed, NULL, NULL, NULL, NULL, count(*), sum((n - 1) * r) / sum(n - 1)
FROM st WHERE r IS NOT NULL GROUP BY model, seed"""
)


def cumulative_race_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total race-time error per driver race and its median and mean magnitude per run."""
    return series.cumulative_race_error(series_input(spark, data_dir))


CUMULATIVE_RACE_ERROR_SQL = (
    "WITH " + SERIES_CTE + """,
races AS (SELECT model, seed, Season, RoundNumber, Driver, count(*) AS laps, sum(p - y) AS cum_error, abs(sum(p - y)) AS abs_cum_error
          FROM srows GROUP BY ALL)
SELECT 'race' AS level, model, seed, Season, RoundNumber, Driver, laps, cum_error, abs_cum_error,
       CAST(NULL AS DOUBLE) AS median_abs, CAST(NULL AS DOUBLE) AS mean_abs FROM races
UNION ALL
SELECT 'run', model, seed, NULL, NULL, NULL, NULL, NULL, NULL, median(abs_cum_error), avg(abs_cum_error) FROM races GROUP BY model, seed"""
)


def sequence_quality_pack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run: MAPE, share within 0.3 s, directional accuracy, trend r and cumulative race error."""
    return series.sequence_quality_pack(series_input(spark, data_dir))


SEQUENCE_QUALITY_PACK_SQL = (
    "WITH " + SERIES_CTE + """,
base AS (
  SELECT model, seed, 100 * avg(CASE WHEN y <> 0 THEN abs(p - y) / abs(y) END) AS mape_pct,
         100 * avg(CAST(abs(p - y) <= 0.3 AS DOUBLE)) AS within_threshold_pct
  FROM srows GROUP BY model, seed
),
d AS (
  SELECT model, seed, y - lag(y) OVER w AS dy, p - lag(p) OVER w AS dp FROM srows
  WINDOW w AS (PARTITION BY model, seed, Season, RoundNumber, Driver ORDER BY LapNumber, lap_id)
),
da AS (
  SELECT model, seed, 100 * avg(CAST(sign(dp) = sign(dy) AS DOUBLE)) AS directional_accuracy_pct
  FROM d WHERE dy IS NOT NULL AND dy <> 0 GROUP BY model, seed
),
sd AS (
  SELECT model, seed, Season, RoundNumber, Driver, Stint, y - lag(y) OVER w AS dy, p - lag(p) OVER w AS dp,
         count(*) OVER (PARTITION BY model, seed, Season, RoundNumber, Driver, Stint) AS n
  FROM srows WINDOW w AS (PARTITION BY model, seed, Season, RoundNumber, Driver, Stint ORDER BY LapNumber, lap_id)
),
st AS (
  SELECT model, seed, max(n) AS n, CASE WHEN var_pop(dy) > 0 AND var_pop(dp) > 0 THEN corr(dy, dp) END AS r
  FROM sd WHERE n >= 3 GROUP BY model, seed, Season, RoundNumber, Driver, Stint
),
tr AS (SELECT model, seed, sum((n - 1) * r) / sum(n - 1) AS trend_r FROM st WHERE r IS NOT NULL GROUP BY model, seed),
races AS (SELECT model, seed, abs(sum(p - y)) AS abs_cum_error FROM srows GROUP BY model, seed, Season, RoundNumber, Driver),
cr AS (SELECT model, seed, median(abs_cum_error) AS median_abs_cum_error, avg(abs_cum_error) AS mean_abs_cum_error
       FROM races GROUP BY model, seed)
SELECT model, seed, mape_pct, within_threshold_pct, directional_accuracy_pct, trend_r,
       median_abs_cum_error, mean_abs_cum_error
FROM base LEFT JOIN da USING (model, seed) LEFT JOIN tr USING (model, seed) LEFT JOIN cr USING (model, seed)"""
)


def race_series_extract(
    spark: SparkSession, data_dir: str, season: int = 2025, text: str = "grand prix", driver: str | None = None
) -> DataFrame:
    """One race's actual and predicted laps, found by season and event or circuit text."""
    et = error_table(spark, data_dir)
    t = text.lower()
    hits = et.filter(
        (F.col("Season") == season)
        & (F.coalesce(F.lower("EventName").contains(t), F.lit(False)) | F.coalesce(F.lower("Circuit").contains(t), F.lit(False)))
    )
    if driver is not None:
        hits = hits.filter(F.col("Driver") == driver)
    first = hits.agg(F.min(F.struct("Season", "RoundNumber")).alias("r")).collect()[0]["r"]
    if first is None:
        raise ValueError(f"no race of season {season} matches {text!r}" + (f" with driver {driver!r}" if driver else ""))
    race = hits.filter(F.col("RoundNumber") == first["RoundNumber"])
    return race.select("pred_id", *RUN, "RoundNumber", "Driver", "LapNumber", "y_true", "y_pred")


RACE_SERIES_EXTRACT_SQL = (
    "WITH " + ERROR_TABLE_CTE + """,
hits AS (SELECT * FROM error_table WHERE Season = 2025
         AND (coalesce(contains(lower(EventName), 'grand prix'), false) OR coalesce(contains(lower(Circuit), 'grand prix'), false)))
SELECT pred_id, model, seed, RoundNumber, Driver, LapNumber, y_true, y_pred FROM hits
WHERE RoundNumber = (SELECT min(RoundNumber) FROM hits)"""
)


def prediction_sample_for_review(spark: SparkSession, data_dir: str, size: int = 3000, seed: int = 42) -> DataFrame:
    """A fixed-seed uniform sample without replacement of at most ``size`` scored rows.

    Rows are ranked by a seeded 64-bit hash of their id (a pseudo-random
    permutation) and the first ``size`` kept: a distributed top-k, so no
    partition ships more than ``size`` rows.
    """
    errs = scored(spark, data_dir)
    return (
        errs.orderBy(F.xxhash64(F.col("pred_id"), F.lit(seed)), "pred_id")
        .limit(size)
        .select("pred_id", "model", "actual_seconds", "predicted_seconds")
    )
