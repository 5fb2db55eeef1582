"""Declared-schema readers for the lap-timing tables.

Every reader takes the folder that holds the tables; each table is one
Parquet dataset named ``<table>.parquet`` inside it (a file or a folder of
part files, partitioned or not).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stintwise import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (no inference)."""
    schema = schemas.BY_NAME.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "laps")


def read_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather")


def read_race_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "race_sessions")


def read_fuel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fuel_rates")


def read_lap_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lap_predictions")


def read_prediction_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_draws")
