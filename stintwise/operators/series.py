"""Sequence-quality metrics of predictions along each driver's race."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe
from stintwise.operators.metrics import RUN, correlation
from stintwise.operators.ordinal import exact_quantiles

RACE_KEYS = ["Season", "RoundNumber", "Driver"]


def series_rows(scored: DataFrame, clean: DataFrame) -> DataFrame:
    """Scored predictions (with y and p) of clean laps, placed in their driver's race."""
    laps = clean.select("lap_id", *RACE_KEYS, "Stint", "LapNumber")
    return scored.select("pred_id", "lap_id", *RUN, "y", "p").join(laps, "lap_id", "inner")


def _deltas(rows: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*RUN, *keys).orderBy("LapNumber", "lap_id")
    return rows.withColumns({"dy": F.col("y") - F.lag("y").over(w), "dp": F.col("p") - F.lag("p").over(w)})


def directional_accuracy(rows: DataFrame) -> DataFrame:
    """Share of non-flat lap-to-lap changes whose direction the prediction matches."""
    d = _deltas(rows, RACE_KEYS).filter(F.col("dy").isNotNull() & (F.col("dy") != 0))
    runs = rows.select(*RUN).distinct()
    acc = d.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("pairs"),
        (100.0 * F.avg((F.signum("dp") == F.signum("dy")).cast("double"))).alias("accuracy_pct"),
    )
    return join_null_safe(runs, acc, RUN, "left").select(
        *RUN, F.coalesce("pairs", F.lit(0)).cast("bigint").alias("pairs"), "accuracy_pct"
    )


def within_stint_trend(rows: DataFrame, min_laps: int = 3) -> DataFrame:
    """Per stint: Pearson r of lap-to-lap deltas; per run: (n - 1)-weighted mean r."""
    keys = [*RACE_KEYS, "Stint"]
    d = _deltas(rows, keys).withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*RUN, *keys)))
    d = d.filter(F.col("_n") >= min_laps)
    stints = d.groupBy(*RUN, *keys).agg(
        F.max("_n").alias("n"), correlation("dy", "dp").alias("r")
    )
    stint_rows = stints.select(F.lit("stint").alias("level"), *RUN, *keys, "n", "r")
    ok = stints.filter(F.col("r").isNotNull())
    runs = ok.groupBy(*RUN).agg(
        (F.sum((F.col("n") - 1) * F.col("r")) / F.sum(F.col("n") - 1)).alias("r"), F.count(F.lit(1)).alias("n")
    )
    run_rows = runs.select(
        F.lit("run").alias("level"), *RUN,
        *[F.lit(None).cast(t).alias(k) for k, t in zip(keys, ["int", "int", "string", "double"])],
        "n", "r",
    )
    return stint_rows.unionByName(run_rows)


def cumulative_race_error(rows: DataFrame) -> DataFrame:
    """Total race-time error per driver race, plus median and mean magnitude per run."""
    races = rows.groupBy(*RUN, *RACE_KEYS).agg(
        F.count(F.lit(1)).alias("laps"), F.sum(F.col("p") - F.col("y")).alias("cum_error")
    ).withColumn("abs_cum_error", F.abs("cum_error"))
    race_rows = races.select(
        F.lit("race").alias("level"), *RUN, *RACE_KEYS, "laps", "cum_error", "abs_cum_error",
        F.lit(None).cast("double").alias("median_abs"), F.lit(None).cast("double").alias("mean_abs"),
    )
    med = exact_quantiles(races, "abs_cum_error", [0.5], RUN, names=["median_abs"])
    mean = races.groupBy(*RUN).agg(F.avg("abs_cum_error").alias("mean_abs"))
    per_run = join_null_safe(mean, med, RUN, "left")
    run_rows = per_run.select(
        F.lit("run").alias("level"), *RUN,
        F.lit(None).cast("int").alias("Season"), F.lit(None).cast("int").alias("RoundNumber"),
        F.lit(None).cast("string").alias("Driver"), F.lit(None).cast("bigint").alias("laps"),
        F.lit(None).cast("double").alias("cum_error"), F.lit(None).cast("double").alias("abs_cum_error"),
        "median_abs", "mean_abs",
    )
    return race_rows.unionByName(run_rows)


def sequence_quality_pack(rows: DataFrame, threshold_s: float = 0.3) -> DataFrame:
    """One row per run: the headline sequence-quality figures side by side.

    MAPE over non-zero truths, share of laps within ``threshold_s`` seconds,
    directional accuracy, the weighted within-stint trend correlation and
    the median and mean magnitude of cumulative race error.  Each part is
    an aggregate per run; they meet in null-safe joins of one row per run.
    """
    err = F.col("p") - F.col("y")
    base = rows.groupBy(*RUN).agg(
        (100.0 * F.avg(F.when(F.col("y") != 0, F.abs(err) / F.abs("y")))).alias("mape_pct"),
        (100.0 * F.avg((F.abs(err) <= threshold_s).cast("double"))).alias("within_threshold_pct"),
    )
    direction = directional_accuracy(rows).select(*RUN, F.col("accuracy_pct").alias("directional_accuracy_pct"))
    trend = within_stint_trend(rows).filter(F.col("level") == "run").select(*RUN, F.col("r").alias("trend_r"))
    race = cumulative_race_error(rows).filter(F.col("level") == "run").select(
        *RUN, F.col("median_abs").alias("median_abs_cum_error"), F.col("mean_abs").alias("mean_abs_cum_error")
    )
    out = join_null_safe(base, direction, RUN, "left")
    out = join_null_safe(out, trend, RUN, "left")
    out = join_null_safe(out, race, RUN, "left")
    return out.select(
        *RUN, "mape_pct", "within_threshold_pct", "directional_accuracy_pct", "trend_r",
        "median_abs_cum_error", "mean_abs_cum_error",
    )
