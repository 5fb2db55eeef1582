"""Updates of the lap feature table, and season filters that the scan takes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stintwise.plans import fitted


def test_the_scan_takes_the_season_filter(spark, tiny_dir, capsys):
    fitted.train_rows(spark, tiny_dir).explain("formatted")
    pushed = [line for line in capsys.readouterr().out.splitlines() if line.startswith("PushedFilters")]
    assert pushed and all("In(Season" in line for line in pushed)
