"""Predictive-uncertainty statistics from sampled predictions (draw arrays).

Per-row statistics are higher-order array expressions evaluated inside the
JVM; coverage tables are grouped aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.ordinal import checkpointed, exact_quantiles

COVERAGE_LEVELS = [0.5, 0.7, 0.8, 0.9, 0.95]


def clean_draws(draws: str = "draws") -> Column:
    """Sorted finite draws of a row."""
    return F.sort_array(F.filter(F.col(draws), lambda x: x.isNotNull() & ~F.isnan(x)))


def sorted_percentile(sorted_arr: Column, q: float) -> Column:
    """Linear-interpolation percentile of an ascending array (positions (n - 1) q)."""
    n = F.size(sorted_arr)
    h = (n - 1) * F.lit(q)
    lo = F.floor(h).cast("int")
    hi = F.ceil(h).cast("int")
    v_lo = F.element_at(sorted_arr, lo + 1)
    v_hi = F.element_at(sorted_arr, hi + 1)
    return F.when(n > 0, v_lo + (h - lo) * (v_hi - v_lo))


def add_draw_stats(rows: DataFrame, level: float = 0.9, draws: str = "draws", y: str = "actual_seconds") -> DataFrame:
    """draw_mean, population draw_std, central ``level`` interval and coverage.

    The sorted draws and their mean are bound by one-element transforms, so each is worked out once
    for a row however often it is used.
    """
    a = (1.0 - level) / 2.0

    def moments(d: Column, mean: Column) -> Column:
        squares = F.aggregate(d, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
        return F.struct(
            mean.alias("draw_mean"), F.sqrt(squares / F.size(d)).alias("draw_std"),
            sorted_percentile(d, a).alias("lo"), sorted_percentile(d, 1.0 - a).alias("hi"),
        )

    def stats(d: Column) -> Column:
        mean = F.aggregate(d, F.lit(0.0), lambda s, x: s + x) / F.size(d)
        return F.when(F.size(d) > 0, F.transform(F.array(mean), lambda m: moments(d, m))[0])

    out = rows.withColumn("_s", F.transform(F.array(clean_draws(draws)), stats)[0])
    out = out.select(*rows.columns, "_s.*")
    return out.withColumn("covered", (F.col("lo") <= F.col(y)) & (F.col(y) <= F.col("hi")))


def coverage_by_level(rows: DataFrame, levels: list[float] = COVERAGE_LEVELS, draws: str = "draws", y: str = "actual_seconds") -> DataFrame:
    """Observed share of rows inside the central interval at each nominal level."""
    d = rows.select(clean_draws(draws).alias("_d"), F.col(y).alias("_y"))
    per_level = []
    for L in levels:
        a = (1.0 - L) / 2.0
        inside = (sorted_percentile(F.col("_d"), a) <= F.col("_y")) & (F.col("_y") <= sorted_percentile(F.col("_d"), 1.0 - a))
        per_level.append(F.avg(inside.cast("double")).alias(f"l{len(per_level)}"))
    wide = d.agg(F.count(F.lit(1)).alias("n"), *per_level)
    long = wide.select(
        F.explode(
            F.array(*[F.struct(F.lit(float(L)).alias("level"), F.col("n"), F.col(f"l{i}").alias("observed")) for i, L in enumerate(levels)])
        ).alias("r")
    )
    return long.select("r.*")


def coverage_by_spread_bins(stats: DataFrame, n_bins: int = 10, y: str = "actual_seconds") -> DataFrame:
    """Coverage and mid-point error per quantile bin of draw_std.

    Edges are exact quantiles 0, 0.1, ..., 1 (distinct); a row's bin is the
    number of inner edges strictly below its spread.  The edge list (at
    most 11 numbers) is inlined in the bin expression.  The statistics are
    pinned, as both the edges and the bins read them.
    """
    rows = checkpointed(stats.select("draw_std", "lo", "hi", "covered", y)).filter(F.col("draw_std").isNotNull())
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles(rows, "draw_std", probs, names=[f"e{i}" for i in range(len(probs))]).collect()
    edges = sorted(set(x for x in q[0] if x is not None)) if q else []
    if len(edges) < 3:
        b = F.lit(0)
    else:
        b = sum(((F.col("draw_std") > F.lit(e)).cast("int") for e in edges[1:-1]), F.lit(0))
    mid = (F.col("lo") + F.col("hi")) / 2.0
    return rows.groupBy(b.alias("bin")).agg(
        F.avg("draw_std").alias("center"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("covered").cast("double")).alias("coverage"),
        F.avg(F.abs(mid - F.col(y))).alias("mid_abs_error"),
    )


TYRE_AGE_BUCKETS = [(1, "fresh"), (2, "mid"), (3, "old")]


def tyre_age_bucket(life: str = "TyreLife") -> Column:
    """fresh [0, 5], mid (5, 15], old (15, 60], else null."""
    t = F.col(life)
    return F.when((t >= 0) & (t <= 5), "fresh").when((t > 5) & (t <= 15), "mid").when((t > 15) & (t <= 60), "old")


def uncertainty_by_tyre_age(stats: DataFrame) -> DataFrame:
    """Spread and coverage per tyre-age bucket; every bucket listed in order."""
    rows = checkpointed(stats.select(tyre_age_bucket().alias("bucket"), "draw_std", "covered")).filter(F.col("bucket").isNotNull())
    g = rows.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("draw_std").alias("mean_std"), F.avg(F.col("covered").cast("double")).alias("coverage")
    )
    med = exact_quantiles(rows, "draw_std", [0.5], ["bucket"], names=["median_std"])
    spark = stats.sparkSession
    buckets = spark.createDataFrame(TYRE_AGE_BUCKETS, "ord int, bucket string")
    out = buckets.join(g, "bucket", "left").join(med, "bucket", "left")
    return out.select("ord", "bucket", F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"), "mean_std", "median_std", "coverage")


def compare_sources(rows: DataFrame, n_sources: int = 2, levels: list[float] = COVERAGE_LEVELS, y: str = "actual_seconds") -> DataFrame:
    """Coverage, mean width and interval score per ``source`` and level, on laps that all ``n_sources`` predict.

    ``rows`` has source, lap_id, draws and the actual value.  Missing and infinite draws don't count, and rows
    without any other are left out.  The interval score adds to the width 2 / (1 - level) times the distance of
    a missed value from the interval, so narrow intervals only pay off while they are honest.
    """
    finite = F.filter("draws", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("source", "lap_id", F.col(y).alias("_y"), F.sort_array(finite).alias("_d")).filter(F.size("_d") > 0)
    names = rows.groupBy("lap_id").agg(F.count_distinct("source").alias("_n"))
    shared = names.filter(F.col("_n") == n_sources).select(F.col("lap_id").alias("_lap"))
    rows = rows.join(shared, F.col("lap_id") == F.col("_lap"), "left_semi")
    found = []
    for level in levels:
        a = (1.0 - level) / 2.0
        found.append(F.struct(F.lit(float(level)).alias("level"), sorted_percentile(F.col("_d"), a).alias("lo"), sorted_percentile(F.col("_d"), 1.0 - a).alias("hi")))
    each = rows.select("source", "_y", F.inline(F.array(*found)))
    width, missed = F.col("hi") - F.col("lo"), F.greatest(F.col("lo") - F.col("_y"), F.col("_y") - F.col("hi"), F.lit(0.0))
    return each.groupBy("source", "level").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((missed <= 1e-9).cast("double")).alias("coverage"),
        F.avg(width).alias("mean_width"),
        F.avg(width + 2.0 / (1.0 - F.col("level")) * missed).alias("interval_score"),
    )
