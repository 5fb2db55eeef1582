"""Category normalisation and rare-value collapse."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.functions.expressions import VALID_COMPOUNDS, fill_circuit, normalise_compound
from stintwise.operators.ordinal import lookup_table


def normalise_lap_categories(laps: DataFrame) -> DataFrame:
    """Fill driver, team and circuit text and keep only valid compounds.

    Driver and Team nulls become ``UNKNOWN``; Circuit falls back to the
    event name when null or empty, then ``UNKNOWN``; Compound is stripped
    and upper-cased and rows with any other value are dropped.
    """
    return laps.withColumns(
        {
            "Driver": F.coalesce(F.col("Driver"), F.lit("UNKNOWN")),
            "Team": F.coalesce(F.col("Team"), F.lit("UNKNOWN")),
            "Circuit": F.coalesce(fill_circuit("Circuit", "EventName"), F.lit("UNKNOWN")),
            "Compound": normalise_compound("Compound"),
        }
    ).filter(F.col("Compound").isin(*VALID_COMPOUNDS))


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(column_name, value, n) for every value of every column, null included.

    One ``unpivot`` and one grouped count: a single aggregation with
    map-side combining, whatever the number of columns.
    """
    as_text = df.select(*[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot([], cols, "column_name", "value")
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def rare_values(df: DataFrame, cols: list[str], min_count: int = 50) -> DataFrame:
    return value_counts(df, cols).filter(F.col("n") < min_count)


def collapse_rare_categories(
    df: DataFrame,
    cols: list[str],
    *,
    min_count: int = 50,
    other_label: str = "OTHER",
) -> tuple[DataFrame, DataFrame]:
    """Replace values held by fewer than ``min_count`` rows by ``other_label``.

    Columns are treated independently and null is a value of its own.
    Returns the rewritten rows and a summary (column_name, rare_values,
    rows_replaced).  The rare table holds only values below the threshold,
    so it is small next to the rows; it is pinned and joined by broadcast
    unless it is very long.
    """
    rare = lookup_table(rare_values(df, cols, min_count))
    out = df
    for c in cols:
        r = rare.filter(F.col("column_name") == c).select(F.col("value").alias(f"_rare_{c}"), F.lit(True).alias(f"_is_rare_{c}"))
        out = out.join(r, out[c].cast("string").eqNullSafe(r[f"_rare_{c}"]), "left")
        out = out.withColumn(c, F.when(F.col(f"_is_rare_{c}"), F.lit(other_label)).otherwise(F.col(c))).drop(
            f"_rare_{c}", f"_is_rare_{c}"
        )
    summary = rare.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rare_values"), F.sum("n").cast("bigint").alias("rows_replaced")
    )
    all_cols = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    summary = all_cols.join(summary, "column_name", "left").fillna(0, ["rare_values", "rows_replaced"])
    return out, summary


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
