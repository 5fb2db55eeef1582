"""Streaming jobs on the lap feed: upsert, late-arrival quarantine,
live leaderboard and field pace.

Every sink is written by ``foreachBatch`` into one folder per micro-batch
(``batch_id=N``), skipped when that batch already committed, so a restart
from the checkpoint neither loses nor duplicates rows.  Keyed results are
merged on read (latest batch per key), which keeps every batch write
proportional to the batch, not to the table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise import schemas
from stintwise.functions.expressions import fill_circuit, nan_to_null
from stintwise.sources.ingest import latest_per_lap
from stintwise.sources.sinks import is_folder, path_exists, write_once


@dataclass(frozen=True)
class StreamPaths:
    checkpoint: str
    output: str


def read_lap_stream(spark: SparkSession, folder: str, name: str = "laps.parquet", max_files: int | None = None) -> DataFrame:
    """The lap feed ``name`` of ``folder``, one file or a folder of part files, as a stream with the declared schema."""
    r = spark.readStream.schema(schemas.LAPS)
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    feed = f"{folder.rstrip('/')}/{name}"
    return r.parquet(feed) if is_folder(spark, feed) else r.option("pathGlobFilter", name).parquet(folder)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def _run(stream_writer, available_now: bool = True):
    q = (stream_writer.trigger(availableNow=True) if available_now else stream_writer).start()
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


# ---- upsert -------------------------------------------------------------


def upsert_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    """Write the batch's latest delivery per lap (circuit filled, NaN as null)."""
    rows = latest_per_lap(batch).withColumn("Circuit", fill_circuit("Circuit", "EventName"))
    write_once(rows, _batch_path(output, batch_id))


def start_lap_upsert(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, bid: upsert_batch(df, bid, paths.output)
    )
    return _run(writer, available_now)


def read_lap_table(spark: SparkSession, output: str) -> DataFrame:
    """The upserted lap table: one row per lap_id, latest ingested_at winning."""
    changes = spark.read.parquet(output)
    rest = [c for c in schemas.LAP_COLUMNS if c != "lap_id"]
    latest = changes.groupBy("lap_id").agg(
        F.max_by(F.struct(*rest), F.struct("ingested_at", "batch_id")).alias("_r")
    )
    return latest.select("lap_id", "_r.*").select(*schemas.LAP_COLUMNS)


# ---- late arrivals ------------------------------------------------------


def arrival_status(lag: str = "1 hour") -> Column:
    """on_time / late / unknown from lap end (start + lap time) and ingest time."""
    t = nan_to_null("LapTimeSeconds")
    end = F.col("LapStartTime") + F.make_dt_interval(secs=t.cast("decimal(18,6)"))
    known = F.col("LapStartTime").isNotNull() & t.isNotNull()
    late = F.col("ingested_at") > end + F.expr(f"INTERVAL {lag}")
    return F.when(~known, F.lit("unknown")).when(late, F.lit("late")).otherwise(F.lit("on_time"))


def quarantine_batch(batch: DataFrame, batch_id: int, output: str) -> None:
    tagged = batch.withColumn("status", arrival_status())
    write_once(tagged.filter(F.col("status") == "late"), _batch_path(f"{output}/quarantine", batch_id))
    write_once(tagged.filter(F.col("status") != "late"), _batch_path(f"{output}/onward", batch_id))


def start_late_quarantine(stream: DataFrame, paths: StreamPaths, available_now: bool = True):
    writer = stream.writeStream.option("checkpointLocation", paths.checkpoint).foreachBatch(
        lambda df, bid: quarantine_batch(df, bid, paths.output)
    )
    return _run(writer, available_now)


def read_arrivals(spark: SparkSession, output: str) -> DataFrame:
    """Every delivered row with its status, from the quarantine and onward tables."""
    cols = ["lap_id", "ingested_at", "status"]
    schema = T.StructType(list(schemas.LAPS.fields) + [T.StructField("status", T.StringType()), T.StructField("batch_id", T.IntegerType())])
    parts = []
    for sub in ("quarantine", "onward"):
        if path_exists(spark, f"{output}/{sub}"):
            parts.append(spark.read.schema(schema).parquet(f"{output}/{sub}").select(*cols))
    if not parts:
        return spark.createDataFrame([], "lap_id bigint, ingested_at timestamp_ntz, status string")
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


# ---- live leaderboard ---------------------------------------------------
#
# The board and the field pace are read from the upserted lap table, so a
# re-sent lap counts once, with its latest values, and the stream itself
# keeps no state per driver or lap.


def valid_lap_time() -> Column:
    t = nan_to_null("LapTimeSeconds")
    ok = t.isNotNull() & F.col("IsAccurate").eqNullSafe(True) & ~F.col("Deleted").eqNullSafe(True)
    return F.when(ok, t)


BOARD_KEYS = ["SessionKey", "Driver"]


def read_leaderboard(spark: SparkSession, output: str) -> DataFrame:
    laps = read_lap_table(spark, output).withColumn("valid_time", valid_lap_time())
    board = laps.groupBy(*BOARD_KEYS).agg(
        F.count_distinct(F.when(F.col("LapNumber") > 0, F.col("LapNumber"))).alias("laps"),
        F.max("LapNumber").alias("last_lap"),
        F.min("valid_time").alias("best_lap"),
    )
    w = Window.partitionBy("SessionKey").orderBy(F.col("best_lap").asc_nulls_last())
    return board.select(
        *BOARD_KEYS, F.col("laps").cast("bigint"), "last_lap", "best_lap", F.rank().over(w).cast("int").alias("position")
    )


# ---- field pace ---------------------------------------------------------

PACE_KEYS = ["SessionKey", "LapNumber"]


def read_field_pace(spark: SparkSession, output: str) -> DataFrame:
    """n and exact median lap time per (session, lap number > 0); groups hold one field lap."""
    laps = read_lap_table(spark, output).filter(F.col("LapNumber") > 0)
    return laps.groupBy(*PACE_KEYS).agg(F.count("LapTimeSeconds").alias("n"), F.median("LapTimeSeconds").alias("median_time"))
