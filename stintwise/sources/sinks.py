"""Sinks: Parquet and CSV tables, JSON metadata sidecars and a run-log table."""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its (Hadoop) file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on its (Hadoop) file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def is_written(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` was committed; leftovers of a broken-off one don't count."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` unless a committed write (``_SUCCESS``) is already there.

    A failed earlier attempt leaves only hidden ``_temporary`` files, so
    appending is safe; nothing is ever deleted.  Returns whether it wrote.
    """
    if is_written(df.sparkSession, path):
        return False
    df.write.mode("append").parquet(path)
    return True


def output_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the session's checkpoint folder (shared by all executors)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or pass an explicit output path")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def write_parquet_and_csv(df: DataFrame, parquet_path: str, csv_path: str | None, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet (optionally partitioned) and as CSV with a header."""
    w = df.write.mode("overwrite")
    (w.partitionBy(*partition_by) if partition_by else w).parquet(parquet_path)
    if csv_path:
        df.write.mode("overwrite").option("header", True).csv(csv_path)


def write_metadata(spark: SparkSession, metadata: dict, path: str) -> None:
    """One-row JSON dataset holding build parameters and feature lists."""
    spark.createDataFrame([(json.dumps(metadata, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite"
    ).text(path)


def read_metadata(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads(rows[0]["value"]) if rows else {}


RUN_LOG = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("model", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


def run_log_folder(spark: SparkSession) -> str:
    """The run-log table that all runs under one checkpoint folder append to."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or pass a folder for the run log")
    return f"{base.rstrip('/')}/run-log"


def append_run_log(spark: SparkSession, path: str, *, run_id: str, model: str, params: dict, metrics: list[tuple]) -> None:
    """Append a run's parameters (stringified) and metrics as rows of a Parquet run-log table.

    ``metrics`` rows are (model, split, mae, rmse, r2).
    """
    now = dt.datetime.now().replace(microsecond=0)
    rows = [(run_id, now, model, "param", k, None, str(v)) for k, v in sorted(params.items())]
    for m, split, *vals in metrics:
        for name, v in zip(("mae", "rmse", "r2"), vals):
            rows.append((run_id, now, m, "metric", name, split, repr(float(v)) if v is not None else None))
    spark.createDataFrame(rows, RUN_LOG).write.mode("append").parquet(path)
