"""The model report of a season: error tables by slice, also written as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators.metrics import RUN, r2_expr
from stintwise.operators.ordinal import checkpointed
from stintwise.plans.errors import ERROR_TABLE_CTE, error_table
from stintwise.sources.csv_feed import CSV_FORMAT
from stintwise.sources.sinks import output_folder

#: What each report slices the errors by.
REPORTS = {
    "overall": "CAST(NULL AS STRING)",
    "race": "CAST(Season AS STRING) || '-' || CAST(RoundNumber AS STRING)",
    "circuit": "Circuit",
    "compound": "Compound",
    "team": "Team",
    "driver": "Driver",
}


def report_tables(errors: DataFrame) -> DataFrame:
    """Rows, MAE, RMSE and R2 of every model run in every slice of every report, from one pass over the errors.

    A missing value and an empty one are slices of their own, and no slice is too small to appear.
    """
    slices = F.array(*[F.struct(F.lit(name).alias("report"), F.expr(by).alias("slice")) for name, by in REPORTS.items()])
    rows = errors.select(*RUN, "error", "y_true", F.inline(slices))
    return rows.groupBy("report", "slice", *RUN).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.when(F.min("y_true") < F.max("y_true"), r2_expr("error", "y_true")).alias("r2"),
    )


def model_report_tables(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Error tables overall and by race, circuit, compound, team and driver; each is also one CSV file.

    ``output_dir`` must be new (by default it is a new folder under the checkpoint folder).  It gets one folder
    per report, whose file has a header, leaves missing values empty and writes an empty text as ``""``.
    """
    out = output_dir or output_folder(spark, "model-report")
    tables = checkpointed(report_tables(error_table(spark, data_dir)))
    for name in REPORTS:
        one = tables.filter(F.col("report") == name).coalesce(1).sortWithinPartitions("slice", *RUN)
        one.write.options(**CSV_FORMAT).csv(f"{out}/{name}")
    return tables


def _slice_sql(name: str, by: str) -> str:
    return f"""SELECT '{name}' AS report, {by} AS slice, model, seed, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse,
  CASE WHEN min(y_true) < max(y_true) THEN 1 - sum(error * error) / (var_pop(y_true) * count(*)) END AS r2
FROM error_table GROUP BY ALL"""


MODEL_REPORT_TABLES_SQL = "WITH " + ERROR_TABLE_CTE + "\n" + "\nUNION ALL\n".join(_slice_sql(*r) for r in REPORTS.items())
