"""Replays of a season race by race: what each model would have known, and how wrong it would have been."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.backtest import ridge_before_each_step
from stintwise.operators.joins import join_null_safe
from stintwise.operators.metrics import RUN
from stintwise.operators.ordinal import checkpointed
from stintwise.operators.running import earlier_order_statistics, race_step, rows_before
from stintwise.plans.datasets import TARGET
from stintwise.plans.errors import ERROR_TABLE_CTE, error_table
from stintwise.plans.fitted import PREPROCESSED_FEATURES, numeric_feature_rows


def backtest_races(laps: DataFrame, season: int, features: list[str] = PREPROCESSED_FEATURES, alpha: float = 1.0) -> DataFrame:
    """Error of a ridge model in each race of ``season``, fitted anew on all races before it."""
    opening = F.lit(season).cast("bigint") * F.lit(2**32) - F.lit(2**31)
    # Races before the season are fitted together, so they count as one step.
    step = F.greatest(race_step(), opening)
    rows = laps.filter((F.col("Season") <= season) & F.col("RoundNumber").isNotNull())
    rows = rows.select("Season", "RoundNumber", TARGET, *[F.col(f).alias(f"x_{f}") for f in features], step.alias("step"))
    found = ridge_before_each_step(rows, [f"x_{f}" for f in features], TARGET, alpha=alpha)
    error = F.col("prediction") - F.col(TARGET)
    return found.groupBy("Season", "RoundNumber").agg(
        F.max("n_fit").alias("n_fit"), F.count(F.lit(1)).alias("n"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse")
    )


def race_by_race_backtest(spark: SparkSession, data_dir: str, season: int = 2025) -> DataFrame:
    """Replay ``season``: before each race, refit the ridge lap-time model on all earlier races and score that race."""
    return backtest_races(numeric_feature_rows(spark, data_dir), season)


def rolling_intervals(errors: DataFrame) -> DataFrame:
    """Per run and race, the half width that covers 90% of a new lap going by the run's errors in earlier races.

    With n earlier errors it is the k-th smallest, k = ceil(0.9 (n + 1)); a race with too few earlier errors has no row.
    """
    e = F.col("abs_error")
    usable = F.col("step").isNotNull() & e.isNotNull() & ~F.isnan(e) & (e < float("inf"))
    rows = checkpointed(errors.withColumn("step", race_step()).filter(usable).select(*RUN, "Season", "RoundNumber", "step", "abs_error"))
    past = rows_before(rows, RUN).withColumn("rank", F.floor((9 * F.col("n_before") + 18) / 10)).filter("rank <= n_before")
    widths = earlier_order_statistics(rows, "abs_error", past, RUN).withColumnRenamed("abs_error", "half_width")
    known = join_null_safe(past, widths.drop("rank"), [*RUN, "step"])
    judged = join_null_safe(rows, known, [*RUN, "step"])
    covered = (F.col("abs_error") <= F.col("half_width") + 1e-9).cast("double")
    return judged.groupBy(*RUN, "Season", "RoundNumber").agg(
        F.max("n_before").alias("n_past"), F.max("half_width").alias("half_width"), F.count(F.lit(1)).alias("n"), F.avg(covered).alias("coverage")
    )


def rolling_error_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """90% prediction intervals of each model run from its errors in earlier races, checked race by race."""
    return rolling_intervals(error_table(spark, data_dir))


ROLLING_ERROR_INTERVALS_SQL = (
    "WITH " + ERROR_TABLE_CTE + """,
e AS (
  SELECT model, seed, Season, RoundNumber, abs_error FROM error_table
  WHERE Season IS NOT NULL AND RoundNumber IS NOT NULL AND isfinite(abs_error)
),
races AS (SELECT model, seed, Season, RoundNumber, count(*) AS n FROM e GROUP BY ALL),
past AS (
  SELECT r.model, r.seed, r.Season, r.RoundNumber, r.n, list_sort(list(e.abs_error)) AS errors
  FROM races r JOIN e ON e.model = r.model AND e.seed = r.seed AND (e.Season, e.RoundNumber) < (r.Season, r.RoundNumber)
  GROUP BY ALL
),
widths AS (
  SELECT * EXCLUDE (errors), len(errors) AS n_past, errors[(9 * (len(errors) + 1) + 9) // 10] AS half_width
  FROM past WHERE (9 * (len(errors) + 1) + 9) // 10 <= len(errors)
)
SELECT w.*, (SELECT avg(CAST(e.abs_error <= w.half_width + 1e-9 AS DOUBLE)) FROM e
             WHERE e.model = w.model AND e.seed = w.seed AND e.Season = w.Season AND e.RoundNumber = w.RoundNumber) AS coverage
FROM widths w"""
)
