"""Sequence features over ordered per-driver lap series.

Windows are keyed by ``SessionKey`` first, so they reuse the session hash
partitioning of the distinct-lap table and only add a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DRIVER_SERIES = ("SessionKey", "Driver")


def add_lap_history(
    laps: DataFrame,
    *,
    value: str = "LapTimeSeconds",
    group_cols: tuple[str, ...] = DRIVER_SERIES,
    order_cols: tuple[str, ...] = ("LapNumber", "lap_id"),
) -> DataFrame:
    """Lags 1-3 of the lap time and the mean of up to three previous laps.

    Rows are the laps given (usually clean laps), so gaps left by cleaning
    are skipped: the previous row is the previous kept lap.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    v = F.col(value)
    return laps.withColumns(
        {
            "LapTimeLag1": F.lag(v, 1).over(w),
            "LapTimeLag2": F.lag(v, 2).over(w),
            "LapTimeLag3": F.lag(v, 3).over(w),
            "RollingMean3": F.avg(v).over(w.rowsBetween(-3, -1)),
        }
    )


def add_change_markers(
    laps: DataFrame,
    *,
    group_cols: tuple[str, ...] = DRIVER_SERIES,
    order_cols: tuple[str, ...] = ("LapNumber", "lap_id"),
) -> DataFrame:
    """Per driver series: stint change, track-status change and pit-lap flags.

    Values compare as text with null equal to null; the first row counts as
    a status change but not as a stint change.
    """
    w = Window.partitionBy(*group_cols).orderBy(*order_cols)
    first = F.row_number().over(w) == 1
    stint = F.col("Stint").cast("string")
    status = F.col("TrackStatus").cast("string")
    return laps.withColumns(
        {
            "stint_change": F.when(first, F.lit(False)).otherwise(~stint.eqNullSafe(F.lag(stint, 1).over(w))),
            "status_change": F.when(first, F.lit(True)).otherwise(~status.eqNullSafe(F.lag(status, 1).over(w))),
            "is_pit_lap": F.col("PitInTime").isNotNull() | F.col("PitOutTime").isNotNull(),
        }
    )
