"""The lap-cleaning cascade and its statistics.

Row filters run in a fixed order; the last step removes high-side outliers
per (session, driver) with a median/MAD rule.  Windows partitioned by
``SessionKey``-prefixed keys reuse the session partitioning of
:func:`stintwise.sources.ingest.session_laps`, so the whole cascade needs
one exchange.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.expressions import has_neutralised_status

OUTLIER_GROUP = ("SessionKey", "Driver")


@dataclass(frozen=True)
class CleaningConfig:
    exclude_lap1: bool = False
    remove_outliers: bool = True
    outlier_z: float = 6.0
    outlier_min_samples: int = 15


def row_steps(exclude_lap1: bool = False) -> list[tuple[str, Column]]:
    """Ordered (reason, keep-condition) pairs of the row filters."""
    steps = [
        ("null_lap_time", F.col("LapTimeSeconds").isNotNull() & ~F.isnan("LapTimeSeconds")),
        ("not_accurate", F.col("IsAccurate").eqNullSafe(True)),
        ("pit_out", F.col("PitOutTime").isNull()),
        ("pit_in", F.col("PitInTime").isNull()),
        ("track_status", ~F.coalesce(has_neutralised_status("TrackStatus"), F.lit(False))),
        ("deleted", ~F.col("Deleted").eqNullSafe(True)),
        ("lap_number", F.col("LapNumber") > 0),
    ]
    if exclude_lap1:
        steps.append(("first_lap", F.col("LapNumber") > 1))
    return steps


def first_failed_step(exclude_lap1: bool = False) -> Column:
    """Name of the first row filter a lap fails, null when it passes them all."""
    expr = None
    for reason, keep in row_steps(exclude_lap1):
        fail = ~F.coalesce(keep, F.lit(False))
        expr = F.when(fail, F.lit(reason)) if expr is None else expr.when(fail, F.lit(reason))
    return expr.otherwise(F.lit(None).cast("string"))


def apply_row_filters(laps: DataFrame, exclude_lap1: bool = False) -> DataFrame:
    out = laps
    for _, keep in row_steps(exclude_lap1):
        out = out.filter(F.coalesce(keep, F.lit(False)))
    return out


def outlier_keep(
    value: str = "LapTimeSeconds",
    group_cols: tuple[str, ...] = OUTLIER_GROUP,
    outlier_z: float = 6.0,
    outlier_min_samples: int = 15,
) -> tuple[list[tuple[str, Column]], Column]:
    """Columns to add and the keep condition of the robust high-side rule.

    Keep when the group is smaller than ``outlier_min_samples``, the value is
    at most the group median, or ``0.6745 * (v - med) / mad <= outlier_z``
    with ``mad > 0`` (a zero MAD removes everything above the median).
    """
    w = Window.partitionBy(*group_cols)
    v = F.col(value)
    added = [
        ("_n", F.count(F.lit(1)).over(w)),
        ("_med", F.median(v).over(w)),
    ]
    added.append(("_mad", F.median(F.abs(v - F.col("_med"))).over(w)))
    keep = (
        (F.col("_n") < outlier_min_samples)
        | (v <= F.col("_med"))
        | ((F.col("_mad") > 0) & (F.lit(0.6745) * (v - F.col("_med")) / F.col("_mad") <= outlier_z))
    )
    return added, keep


def clean_laps(
    laps: DataFrame,
    *,
    exclude_lap1: bool = False,
    remove_outliers: bool = True,
    outlier_z: float = 6.0,
    outlier_min_samples: int = 15,
) -> DataFrame:
    """Apply the cascade to distinct laps; output keeps the input columns."""
    out = apply_row_filters(laps, exclude_lap1)
    if not remove_outliers:
        return out
    added, keep = outlier_keep(outlier_z=outlier_z, outlier_min_samples=outlier_min_samples)
    for name, expr in added:
        out = out.withColumn(name, expr)
    return out.filter(keep).drop(*[n for n, _ in added])


def cleaning_reason_counts(
    laps: DataFrame,
    *,
    exclude_lap1: bool = False,
    remove_outliers: bool = True,
    outlier_z: float = 6.0,
    outlier_min_samples: int = 15,
) -> DataFrame:
    """Laps removed per step in cascade order, rows remaining, percent retained.

    One pass labels every lap with the first step it fails (the outlier step
    is judged on the rows that pass the row filters), then one grouped count
    over the labels; the running totals are a window over those few rows.
    """
    reasons = [r for r, _ in row_steps(exclude_lap1)] + ["outlier"]
    labelled = laps.withColumn("_reason", first_failed_step(exclude_lap1))
    passed = labelled.filter(F.col("_reason").isNull())
    if remove_outliers:
        added, keep = outlier_keep(outlier_z=outlier_z, outlier_min_samples=outlier_min_samples)
        for name, expr in added:
            passed = passed.withColumn(name, expr)
        passed = passed.withColumn("_reason", F.when(~keep, F.lit("outlier")))
    failed = labelled.filter(F.col("_reason").isNotNull())
    tagged = failed.select("_reason").unionByName(passed.select("_reason"))
    # At most one row per step plus one for kept laps: the windows below run
    # over that tiny table, never over laps.
    everything = Window.partitionBy()
    counts = (
        tagged.groupBy("_reason")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("total", F.sum("n").over(everything))
    )
    steps = laps.sparkSession.createDataFrame(
        [(i + 1, r) for i, r in enumerate(reasons)], "step int, reason string"
    )
    joined = steps.join(counts, steps.reason == counts._reason, "left").withColumn(
        "total", F.max("total").over(everything)
    )
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    removed = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    remaining = F.col("total") - F.sum(removed).over(w)
    return joined.select(
        "step",
        "reason",
        removed.alias("removed"),
        remaining.cast("bigint").alias("remaining"),
        (100.0 * remaining / F.col("total")).alias("pct_retained"),
    )
