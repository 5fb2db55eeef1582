"""The long error table: one row per scored prediction with slicing columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.expressions import normalise_compound, tyre_age_category
from stintwise.operators.metrics import error_rows

ERROR_TABLE_COLUMNS = [
    "pred_id", "lap_id", "model", "seed", "Season", "RoundNumber", "EventName", "Circuit", "Driver", "Team",
    "Compound", "TireAgeCategory", "LapNumber", "Stint", "TyreLife", "y_true", "y_pred", "error", "abs_error",
    "pct_error",
]

SLICE_COLUMNS = ["Season", "RoundNumber", "EventName", "Circuit", "Driver", "Team", "Compound", "LapNumber", "Stint", "TyreLife"]


def build_error_table(preds: DataFrame, laps: DataFrame) -> DataFrame:
    """Scored predictions joined (left, on lap_id) to their distinct lap.

    Both sides are keyed by lap_id with a handful of predictions per lap,
    so the shuffle join has no hot key.
    """
    errs = error_rows(preds)
    lap_cols = laps.select("lap_id", *SLICE_COLUMNS)
    joined = errs.join(lap_cols, "lap_id", "left")
    return joined.select(
        "pred_id", "lap_id", "model", "seed", "Season", "RoundNumber", "EventName", "Circuit", "Driver", "Team",
        F.coalesce(normalise_compound("Compound"), F.lit("UNKNOWN")).alias("Compound"),
        tyre_age_category(F.coalesce(F.col("TyreLife"), F.lit(0.0)), otherwise="UNKNOWN").alias("TireAgeCategory"),
        "LapNumber", "Stint", "TyreLife",
        F.col("actual_seconds").alias("y_true"),
        F.col("predicted_seconds").alias("y_pred"),
        "error", "abs_error",
        (100.0 * F.col("abs_error") / F.greatest(F.col("actual_seconds"), F.lit(1.0))).alias("pct_error"),
    )


def write_error_table(errors: DataFrame, path: str) -> None:
    """Persist the error table as Parquet, partitioned by model for slice pruning."""
    errors.write.mode("overwrite").partitionBy("model").parquet(path)
