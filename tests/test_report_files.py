"""Report files read back, and cars ahead in cases that real laps rarely show."""

from __future__ import annotations

import csv
import datetime as dt
import glob

from pyspark.sql import functions as F

from stintwise.operators.traffic import add_car_ahead
from stintwise.plans import report_files


def test_reports_read_back_as_returned(spark, sf_dir, scratch, monkeypatch):
    errors = report_files.error_table(spark, sf_dir)
    # Empty and missing teams, which must stay two slices in the file.
    drawn = F.pmod(F.xxhash64("lap_id"), F.lit(7))
    team = F.when(drawn == 0, "").when(drawn == 1, None).otherwise(F.col("Team"))
    monkeypatch.setattr(report_files, "error_table", lambda *_: errors.withColumn("Team", team))
    got = report_files.model_report_tables(spark, sf_dir, f"{scratch}/report").collect()
    for name in report_files.REPORTS:
        (path,) = glob.glob(f"{scratch}/report/{name}/*.csv")
        with open(path, newline="", encoding="utf-8") as f:
            lines = f.read().splitlines()
        assert lines[0] == "report,slice,model,seed,n,mae,rmse,r2"
        # The reader takes both kinds of empty field for '', so the quotes are looked at in the line itself.
        found = {}
        for line, row in zip(lines[1:], csv.reader(lines[1:])):
            text = row[1] or ("" if line.startswith(f'{name},"",') else None)
            found[(text, row[2], int(row[3]))] = (int(row[4]), *(float(x) if x else None for x in row[5:]))
        assert found == {(r.slice, r.model, r.seed): (r.n, r.mae, r.rmse, r.r2) for r in got if r.report == name}
    teams = {r.slice for r in got if r.report == "team"}
    assert {"", None} < teams


def test_car_ahead_behind_lone_drivers_and_ties(spark):
    # Made-up crossings: (session, driver, second).
    laps = [("s", "B", 1), ("s", "A", 1), ("s", "C", 2), ("s", "C", 3), ("s", "C", 4), ("s", "A", 4), ("s", "A", 5), ("s", "A", 6), ("t", "A", 7), ("t", "A", 8), ("s", "A", None), (None, "A", 1), (None, "B", 2)]
    rows = [(i, s, d, None if t is None else dt.datetime(2025, 1, 1, 0, 0, t, 250000 if i == 2 else 0)) for i, (s, d, t) in enumerate(laps)]
    got = add_car_ahead(spark.createDataFrame(rows, "lap_id int, SessionKey string, Driver string, LapStartTime timestamp_ntz")).collect()
    want = {}
    for i, s, d, t in rows:
        before = [(u, e) for _, r, e, u in rows if r == s and e != d and t and u and u < t]
        last = max((u for u, _ in before), default=None)
        want[i] = (min(e for u, e in before if u == last), (t - last).total_seconds()) if before else (None, None)
    assert {r.lap_id: (r.car_ahead, r.gap_ahead_s) for r in got} == want
