"""Lap feed ingest: one row per lap, latest delivery winning.

The raw feed repeats laps (exact copies and later re-sends that differ only
in ``ingested_at``) and arrives in arrival order.  ``latest_per_lap`` keeps
the most recent delivery of each ``lap_id``; ``ingest_raw_laps`` publishes
the lap table partitioned by season.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise import schemas
from stintwise.functions.expressions import fill_circuit, nan_to_null
from stintwise.sources.sinks import is_written
from stintwise.sources.tables import read_laps


def latest_per_lap(raw: DataFrame, co_keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep the latest delivery of every ``lap_id``; NaN lap times become null.

    ``co_keys`` are columns that all copies of a lap share (for example
    ``SessionKey``).  Grouping by them as well lets the deduplication run
    inside an existing hash partitioning on those keys without another
    shuffle.  Without ``co_keys`` the grouping is by ``lap_id`` only and
    Spark combines copies map-side before the exchange.
    """
    keys = list(co_keys) + ["lap_id"]
    rest = [c for c in raw.columns if c not in keys]
    # One max_by per column rather than one over a struct of all columns:
    # Catalyst drops the aggregates a query never reads, so the scan reads
    # only the columns that query needs.  Ties on ingested_at are exact
    # copies, so every column comes from the same delivery.
    latest = raw.groupBy(*keys).agg(*[F.max_by(c, "ingested_at").alias(c) for c in rest])
    out = latest.select(*raw.columns)
    if "LapTimeSeconds" in out.columns:
        out = out.withColumn("LapTimeSeconds", nan_to_null("LapTimeSeconds"))
    return out


def session_laps(raw: DataFrame) -> DataFrame:
    """Distinct laps hash-partitioned by ``SessionKey`` and ``Driver``.

    Copies are collapsed first by a grouped aggregate, which Spark combines
    map-side before its exchange, so a lap delivered many times (even a
    third of the feed) shrinks to one row per map task before any data
    moves.  The distinct laps are then hash-partitioned by session and
    driver; every per-(session, driver) window downstream (cleaning, lags,
    stint features) reuses that one partitioning.  Partitioning by driver
    as well spreads one very large session over many tasks; the
    session-wide steps (track evolution, nearest weather) pre-aggregate or
    salt instead of gathering a session into one task.
    """
    return latest_per_lap(raw, co_keys=("SessionKey", "Driver")).repartition("SessionKey", "Driver")


def distinct_laps(spark: SparkSession, data_dir: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
    """The deduplicated lap feed of ``data_dir``, partitioned by session.

    With ``seasons``, only these are read: a session lies in one season, so the filter can go
    before the deduplication, where the scan takes it.
    """
    raw = read_laps(spark, data_dir)
    return session_laps(raw if seasons is None else raw.filter(F.col("Season").isin(*seasons)))


def with_filled_circuit(laps: DataFrame) -> DataFrame:
    return laps.withColumn("Circuit", fill_circuit("Circuit", "EventName"))


def ingest_table(raw: DataFrame) -> DataFrame:
    """Ingest rows: one per lap, latest delivery, circuit filled, NaN as null."""
    return with_filled_circuit(latest_per_lap(raw)).select(*schemas.LAP_COLUMNS)


@dataclass
class IngestReport:
    path: str
    built: bool
    rows_read: int
    rows_written: int


def ingest_raw_laps(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    *,
    rebuild: bool = False,
) -> IngestReport:
    """Publish the lap table at ``output_path``, partitioned by ``Season``.

    Skips the build when a committed output exists unless ``rebuild``; fails when the
    feed holds no rows.  The table is rebuilt from the whole feed with one
    row per lap (latest delivery wins), so re-running is idempotent and a
    re-sent lap leaves one row.  Returns rows read and rows written.

    The write is not repartitioned by season: a season holds a quarter of
    all laps, so each task writes its own file per season instead.
    """
    if is_written(spark, output_path) and not rebuild:
        written = spark.read.schema(schemas.LAPS).parquet(output_path).count()
        return IngestReport(output_path, False, 0, written)
    raw = spark.read.schema(schemas.LAPS).parquet(feed_path)
    rows_read = raw.count()
    if rows_read == 0:
        raise ValueError(f"lap feed {feed_path} holds no rows")
    table = ingest_table(raw)
    table.write.mode("overwrite").partitionBy("Season").parquet(output_path)
    rows_written = spark.read.schema(schemas.LAPS).parquet(output_path).count()
    return IngestReport(output_path, True, rows_read, rows_written)
