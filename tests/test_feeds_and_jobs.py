"""Feeds given as a file or a folder, broken-off writes, long reference lists and the published tables."""

from __future__ import annotations

import datetime as dt
import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from stintwise.operators import models as M
from stintwise.operators import physics
from stintwise.plans import errors, laps, reports, slices, streams
from stintwise.sources import ingest, sinks


@pytest.fixture(scope="module")
def folder_feed(spark, tiny_dir, tmp_path_factory):
    """The lap feed as a folder of part files."""
    folder = str(tmp_path_factory.mktemp("feed"))
    spark.read.parquet(f"{tiny_dir}/laps.parquet").repartition(3).write.parquet(f"{folder}/laps.parquet")
    return folder


@pytest.mark.parametrize("query", [streams.streaming_lap_upsert, streams.late_arrival_quarantine, streams.live_session_leaderboard, streams.streaming_field_pace_by_lap])
def test_streams_read_a_file_and_a_folder_alike(spark, tiny_dir, folder_feed, query):
    one, other = (sorted(map(str, query(spark, d).collect())) for d in (tiny_dir, folder_feed))
    assert one and one == other


def test_a_broken_off_write_is_built_again(spark, tiny_dir, scratch):
    out = f"{scratch}/laps"
    os.makedirs(f"{out}/_temporary/0")
    feed = f"{tiny_dir}/laps.parquet"
    first = ingest.ingest_raw_laps(spark, feed, out)
    assert first.built and first.rows_read >= first.rows_written > 0
    again = ingest.ingest_raw_laps(spark, feed, out)
    assert not again.built and again.rows_written == first.rows_written


def test_fuel_lookup_with_a_long_rate_list(spark):
    rates = spark.range(physics.MAX_FUEL_RATE_ROWS + 5).select(
        F.format_string("ring-%05d", "id").alias("circuit_key"), (F.col("id") / 1000).alias("kg_per_lap"), F.col("id").alias("list_order")
    )
    names = spark.createDataFrame([("ring-00007",), ("Old Ring-00009 East",), ("elsewhere",), (None,)], "circuit_used string")
    found = {r.circuit_used: r.fuel_rate for r in physics.fuel_rate_table(names, rates).collect()}
    assert found["ring-00007"] == 0.007 and found["Old Ring-00009 East"] == 0.009
    assert found["elsewhere"] == found[None] == physics.X.DEFAULT_FUEL_RATE


def test_sequence_figures_share_one_pass_over_the_laps(spark, tiny_dir):
    assert spark.read.parquet(f"{tiny_dir}/laps.parquet").inputFiles()
    found = slices.sequence_quality_pack(spark, tiny_dir)
    assert found.count() and not found.inputFiles()


def test_race_extract_rejects_an_unknown_driver(spark, sf_dir):
    with pytest.raises(ValueError, match="no race"):
        slices.race_series_extract(spark, sf_dir, driver="nobody")


def test_missing_share_comes_in_descending_order(spark, tiny_dir):
    shares = [r.pct_missing for r in reports.missing_share_by_column(spark, tiny_dir).collect()]
    assert shares == sorted(shares, reverse=True) and shares[0] > 0


def test_published_tables_and_reports_are_written(spark, sf_dir, scratch, monkeypatch):
    for module in (sinks, errors):
        monkeypatch.setattr(module, "output_folder", lambda _, name: f"{scratch}/{name}")
    assert laps.ingest_raw_laps(spark, sf_dir).count() == spark.read.parquet(f"{scratch}/lap-table/laps.parquet").count()
    report = sinks.read_metadata(spark, f"{scratch}/lap-table/ingest.metadata.json")
    assert report["rows_read"] > report["rows_written"] > 0
    assert errors.build_error_table(spark, sf_dir).count() == spark.read.parquet(f"{scratch}/error-table").count()
    laps.collapse_rare_categories(spark, sf_dir)
    found = spark.read.parquet(f"{scratch}/rare-categories/report.parquet").collect()
    assert {r.column_name for r in found} == set(laps.RARE_CATEGORY_COLUMNS)


def test_category_errors_against_pandas(spark, sf_dir):
    found = slices.error_by_category(spark, sf_dir).toPandas()
    rows = errors.error_table(spark, sf_dir).toPandas()
    expected = rows.groupby(["model", "seed", "Circuit"], dropna=False)["abs_error"].mean()
    assert np.allclose(sorted(found["mae"]), sorted(expected))


def test_boosting_stops_after_rounds_without_improvement():
    curve = [5.0, 4.0, 3.0, 3.5, 3.4, 3.3, 1.0, 1.0]

    class Boosted:
        def __init__(self, n):
            self.n = n

        def fit(self, _):
            return self

        def evaluateEachIteration(self, *_):
            return curve[: self.n]

    best, seen = M.early_stopping_iterations(lambda maxIter: Boosted(maxIter), None, None, patience=3, max_trees=8, start=2)
    assert (best, len(seen)) == (3, 6)
