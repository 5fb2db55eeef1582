"""Lap tables from a timing provider's CSV export.

Exports hold durations as text, numbers that may be text such as ``n/a``, and a team column whose
name differs between deliveries.  Each folder has its own header.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stintwise import schemas
from stintwise.sources.ingest import latest_per_lap

#: How exports are written: quotes are doubled, an empty field is null and a quoted empty one is ''.
CSV_FORMAT = {
    "header": True, "sep": ",", "quote": '"', "escape": '"', "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}

#: Stands for a quoted empty field while reading, as the reader takes '' for null.
_EMPTY = "\x00"

#: Names under which a column is delivered, the preferred one first.
OTHER_NAMES = {"Team": ["Team", "TeamName"], "LapTimeSeconds": ["LapTimeSeconds", "LapTime"]}

_DURATION = r"^\s*(?:(\d+) days? )?(?:(\d+):)?(\d+):(\d+)(?:\.(\d{1,6})\d*)?\s*$"


def duration_seconds(text: Column) -> Column:
    """Seconds of a duration like ``0 days 00:01:32.123000``, ``1:32.123`` or ``92.123``; null if it is none of these."""

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(text, _DURATION, i).try_cast("long"), F.lit(0))

    micros = F.rpad(F.regexp_extract(text, _DURATION, 5), 6, "0").try_cast("long")
    whole = ((part(1) * 24 + part(2)) * 60 + part(3)) * 60 + part(4)
    # One division of whole microseconds gives the double nearest to the written value.
    clock = (whole * 1_000_000 + F.coalesce(micros, F.lit(0))) / F.lit(1e6)
    return F.when(text.rlike(_DURATION), clock).otherwise(text.try_cast("double"))


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as ``kind``; what can't be read as such is null.  Whole numbers may be written with a decimal point."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, (T.IntegerType, T.LongType)):
        number = text.try_cast("double")
        return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number).try_cast(kind))
    return text.try_cast(kind)


def read_laps_csv(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The typed lap table of an export: one row per ``lap_id``, the latest delivery winning.

    Each folder is read with its own header; a column that a folder lacks is null, further ones are
    ignored.  Text keeps its blanks, quotes and line breaks, and null and '' stay distinct.
    """
    parts = []
    for folder in folders:
        rows = spark.read.options(**CSV_FORMAT, multiLine=True, inferSchema=False, emptyValue=_EMPTY).csv(folder)
        columns = []
        for field in schemas.LAPS:
            name = next((n for n in OTHER_NAMES.get(field.name, [field.name]) if n in rows.columns), None)
            text = F.when(F.col(f"`{name}`") == _EMPTY, "").otherwise(F.col(f"`{name}`")) if name else F.lit(None).cast("string")
            value = duration_seconds(text) if field.name == "LapTimeSeconds" else typed(text, field.dataType)
            columns.append(value.cast(field.dataType).alias(field.name))
        parts.append(rows.select(*columns))
    if not parts:
        return spark.createDataFrame([], schemas.LAPS)
    return latest_per_lap(reduce(DataFrame.unionByName, parts))
