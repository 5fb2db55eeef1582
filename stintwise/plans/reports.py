"""Dataset overview reports over lap, feature and split rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stintwise import schemas
from stintwise.operators import physics, profiles, splits
from stintwise.operators.categories import normalise_lap_categories, value_counts
from stintwise.plans.common import CLEAN_LAPS_CTE, DISTINCT_LAPS_CTE, FEATURE_ROWS_CTE, HISTORY_CTE, clean, clean_with_history, feature_rows
from stintwise.plans.fitted import LABELLED_CTE, labelled_rows
from stintwise.plans.laps import ENRICH_LAPS_WITH_WEATHER_CTE, enrich_laps_with_weather_rows
from stintwise.sources.ingest import distinct_laps


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per split: laps, sessions, drivers, seasons and a short rounds description."""
    rows = labelled_rows(spark, data_dir)
    g = rows.groupBy("split").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("Season", "RoundNumber").alias("sessions"),
        F.count_distinct("Driver").alias("drivers"),
        F.array_join(F.sort_array(F.collect_set(F.col("Season").cast("string").cast("int"))).cast("array<string>"), ", ").alias("seasons"),
        F.sort_array(F.collect_set("RoundNumber")).alias("_rounds"),
    )
    n = F.size("_rounds")
    rounds = F.when(n <= 12, F.array_join(F.col("_rounds").cast("array<string>"), ", ")).otherwise(
        F.format_string("%d-%d (%d total)", F.array_min("_rounds"), F.array_max("_rounds"), n)
    )
    return g.select("split", "laps", "sessions", "drivers", "seasons", rounds.alias("rounds"))


SPLIT_SUMMARY_SQL = (
    "WITH " + LABELLED_CTE + """
SELECT split, count(*) AS laps, count(DISTINCT (Season, RoundNumber)) AS sessions, count(DISTINCT Driver) AS drivers,
  array_to_string(list_sort(list_distinct(list(Season))), ', ') AS seasons,
  CASE WHEN count(DISTINCT RoundNumber) <= 12 THEN array_to_string(list_sort(list_distinct(list(RoundNumber))), ', ')
       ELSE printf('%d-%d (%d total)', min(RoundNumber), max(RoundNumber), count(DISTINCT RoundNumber)) END AS rounds
FROM labelled GROUP BY split"""
)


def laps_per_season_and_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per season ('all') and per split and season."""
    # One pass: count rows per (split label, season), unlabelled rows
    # included, then derive the 'all' rows from that small aggregate.
    rows = feature_rows(spark, data_dir)
    per = rows.groupBy(splits.split_label().alias("split"), "Season").agg(F.count(F.lit(1)).alias("laps"))
    all_rows = per.groupBy(F.lit("all").alias("split"), "Season").agg(F.sum("laps").alias("laps"))
    return all_rows.unionByName(per.filter(F.col("split").isNotNull()))


LAPS_PER_SEASON_AND_SPLIT_SQL = (
    "WITH " + LABELLED_CTE + """
SELECT 'all' AS split, Season, count(*) AS laps FROM feature_rows GROUP BY Season
UNION ALL SELECT split, Season, count(*) FROM labelled GROUP BY split, Season"""
)


def mean_lap_time_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean lap time per driver (fastest 20), per team and per circuit, ranked ascending."""
    rows = feature_rows(spark, data_dir)
    # One pass over the rows: each lap is stacked once per dimension and a
    # single map-side-combined aggregation groups all three.
    dims = F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value"))
        for dim, col in (("driver", "Driver"), ("team", "Team"), ("circuit", "Circuit"))
    ])
    stacked = rows.select(F.explode(dims).alias("_d"), "LapTimeSeconds").select("_d.dimension", "_d.value", "LapTimeSeconds")
    all_dims = stacked.groupBy("dimension", "value").agg(
        F.avg("LapTimeSeconds").alias("mean_lap"), F.count(F.lit(1)).alias("n")
    )
    ranked = all_dims.withColumn(
        "rank", F.row_number().over(Window.partitionBy("dimension").orderBy("mean_lap", "value")).cast("int")
    )
    return ranked.filter((F.col("dimension") != "driver") | (F.col("rank") <= 20)).select("dimension", "value", "mean_lap", "n", "rank")


MEAN_LAP_TIME_RANKINGS_SQL = (
    "WITH " + FEATURE_ROWS_CTE + """,
g AS (
  SELECT 'driver' AS dimension, Driver AS value, avg(LapTimeSeconds) AS mean_lap, count(*) AS n FROM feature_rows GROUP BY Driver
  UNION ALL SELECT 'team', Team, avg(LapTimeSeconds), count(*) FROM feature_rows GROUP BY Team
  UNION ALL SELECT 'circuit', Circuit, avg(LapTimeSeconds), count(*) FROM feature_rows GROUP BY Circuit
),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dimension ORDER BY mean_lap, value) AS INTEGER) AS rank FROM g)
SELECT * FROM r WHERE dimension <> 'driver' OR rank <= 20"""
)


def quantile_bin_target_means(spark: SparkSession, data_dir: str, x: str = "RollingMean3") -> DataFrame:
    """Ten quantile bins of a lap feature with the mean lap time per bin."""
    return profiles.quantile_bin_means(clean_with_history(spark, data_dir), x, "LapTimeSeconds", 10)


QUANTILE_BIN_TARGET_MEANS_SQL = (
    "WITH " + HISTORY_CTE + """,
x AS (SELECT RollingMean3 AS x, LapTimeSeconds AS y FROM history WHERE RollingMean3 IS NOT NULL),
e AS (SELECT list_sort(list_distinct(quantile_cont(x, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS edges FROM x),
b AS (
  SELECT x.*, e.edges,
    CASE WHEN len(e.edges) < 2 THEN 0 ELSE len(list_filter(e.edges[2:len(e.edges) - 1], lambda v: v < x.x)) END AS bin
  FROM x, e
)
SELECT CAST(bin AS INTEGER) AS bin, any_value(edges[bin + 1]) AS lo, any_value(CASE WHEN len(edges) < 2 THEN edges[1] ELSE edges[bin + 2] END) AS hi,
       count(*) AS n, avg(y) AS mean_y
FROM b GROUP BY bin"""
)

CORRELATION_COLUMNS = ["LapTimeSeconds", "LapTimeLag1", "RollingMean3", "TyreLife", "TyreLifeLog", "SessionProgress", "TrackEvolution"]


def correlation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return physics.add_track_evolution(physics.add_tyre_dropoff(clean_with_history(spark, data_dir)))


def feature_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of lap features."""
    return profiles.correlation_matrix(correlation_rows(spark, data_dir), CORRELATION_COLUMNS)


CORRELATION_ROWS_CTE = (
    HISTORY_CTE
    + """,
per_lap AS (SELECT SessionKey, LapNumber, count(*) AS c FROM history GROUP BY SessionKey, LapNumber),
cum AS (SELECT SessionKey, LapNumber,
  coalesce(sum(c) OVER (PARTITION BY SessionKey ORDER BY LapNumber ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum FROM per_lap),
sess AS (SELECT SessionKey, max(LapNumber) AS TotalLaps, count(*) FILTER (WHERE LapNumber = 1) AS starters FROM history GROUP BY SessionKey),
corr_rows AS (
  SELECT h.*, CASE WHEN TyreLife IS NOT NULL THEN ln(1 + greatest(TyreLife, 0)) END AS TyreLifeLog,
    greatest(LapNumber - 1, 0) / greatest(TotalLaps, 1) AS SessionProgress,
    ln(1 + cum) / ln(1 + greatest(starters * TotalLaps, 1)) AS TrackEvolution
  FROM history h JOIN cum USING (SessionKey, LapNumber) JOIN sess USING (SessionKey)
)"""
)


def _corr_sql(a: str, b: str) -> str:
    both = f"{a} IS NOT NULL AND {b} IS NOT NULL"
    return (
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN count(*) FILTER (WHERE {both}) >= 2 "
        f"AND var_pop({a}) FILTER (WHERE {both}) > 0 AND var_pop({b}) FILTER (WHERE {both}) > 0 "
        f"THEN corr({a}, {b}) FILTER (WHERE {both}) END AS r, count(*) FILTER (WHERE {both}) AS n FROM corr_rows"
    )


FEATURE_CORRELATION_MATRIX_SQL = "WITH " + CORRELATION_ROWS_CTE + "\n" + "\nUNION ALL\n".join(
    _corr_sql(a, b) for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS
)


def target_correlation_ranking(spark: SparkSession, data_dir: str, target: str = "LapTimeSeconds") -> DataFrame:
    """Features ranked by absolute correlation with the lap time (top 20)."""
    m = feature_correlation_matrix(spark, data_dir).filter((F.col("a") == target) & (F.col("b") != target))
    w = Window.orderBy(F.abs("r").desc_nulls_last(), "feature")
    return m.select(F.col("b").alias("feature"), "r").withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 20)


TARGET_CORRELATION_RANKING_SQL = (
    "WITH " + CORRELATION_ROWS_CTE + ",\nm AS (" + "\nUNION ALL\n".join(
        _corr_sql("LapTimeSeconds", b) for b in CORRELATION_COLUMNS if b != "LapTimeSeconds"
    ) + """)
SELECT b AS feature, r, CAST(row_number() OVER (ORDER BY abs(r) DESC NULLS LAST, b) AS INTEGER) AS rank FROM m
QUALIFY rank <= 20"""
)


def missing_share_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of nulls per raw lap column (NaN lap times count as null)."""
    cols = [c for c in schemas.LAP_COLUMNS if c != "lap_id"]
    return profiles.missing_share(distinct_laps(spark, data_dir), cols)


MISSING_SHARE_BY_COLUMN_SQL = "WITH " + DISTINCT_LAPS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) AS pct_missing FROM distinct_laps"
    for c in schemas.LAP_COLUMNS if c != "lap_id"
)

PROFILE_COLUMNS = ["AirTemp", "TrackTemp", "Humidity", "Rainfall", "Driver", "Team", "Circuit", "Compound"]


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null count, distinct count and presence of the weather and category columns."""
    weather = enrich_laps_with_weather_rows(spark, data_dir).select("lap_id", "AirTemp", "TrackTemp", "Humidity", "Rainfall")
    cats = normalise_lap_categories(clean(spark, data_dir)).select("lap_id", "Driver", "Team", "Circuit", "Compound")
    return profiles.column_profile(weather.join(cats, "lap_id", "inner"), PROFILE_COLUMNS)


FEATURE_PROFILE_SQL = (
    "WITH " + FEATURE_ROWS_CTE + ",\n" + ENRICH_LAPS_WITH_WEATHER_CTE.replace(DISTINCT_LAPS_CTE + ",", "", 1) + """,
j AS (SELECT w.AirTemp, w.TrackTemp, w.Humidity, w.Rainfall, f.Driver, f.Team, f.Circuit, f.Compound
      FROM enriched w JOIN feature_rows f USING (lap_id))
""" + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(DISTINCT {c}) AS \"distinct\", count({c}) > 0 AS any_present FROM j"
        for c in PROFILE_COLUMNS
    )
)


def lap_time_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of clean lap times, empty bins included."""
    return profiles.equal_width_histogram(clean(spark, data_dir), "LapTimeSeconds", bins)


LAP_TIME_HISTOGRAM_SQL = (
    "WITH " + CLEAN_LAPS_CTE + """,
s AS (SELECT min(LapTimeSeconds) AS lo, max(LapTimeSeconds) AS hi, (max(LapTimeSeconds) - min(LapTimeSeconds)) / 50 AS w FROM clean),
b AS (SELECT CASE WHEN s.w = 0 THEN 0 ELSE least(CAST(floor((LapTimeSeconds - s.lo) / s.w) AS INTEGER), 49) END AS bin FROM clean, s),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY bin)
SELECT CAST(i AS INTEGER) AS bin, s.lo + i * s.w AS "left", s.lo + (i + 1) * s.w AS "right", coalesce(c.n, 0) AS n
FROM range(50) t(i) CROSS JOIN s LEFT JOIN c ON c.bin = i"""
)


def season_box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-number summary of clean lap times per season with 1.5 IQR outlier counts."""
    return profiles.box_summary(clean(spark, data_dir), "LapTimeSeconds", ["Season"])


SEASON_BOX_SUMMARY_SQL = (
    "WITH " + CLEAN_LAPS_CTE + """,
q AS (SELECT Season, min(LapTimeSeconds) AS "min", quantile_cont(LapTimeSeconds, 0.25) AS q1, quantile_cont(LapTimeSeconds, 0.5) AS median,
      quantile_cont(LapTimeSeconds, 0.75) AS q3, max(LapTimeSeconds) AS "max", count(*) AS n FROM clean GROUP BY Season)
SELECT q.*, (SELECT count(*) FROM clean c WHERE c.Season = q.Season
  AND (c.LapTimeSeconds < q.q1 - 1.5 * (q.q3 - q.q1) OR c.LapTimeSeconds > q.q3 + 1.5 * (q.q3 - q.q1))) AS outliers
FROM q"""
)


def grip_by_tyre_life(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median estimated grip per tyre age and dry compound."""
    rows = physics.add_tyre_degradation(feature_rows(spark, data_dir))
    dry = rows.filter(F.col("Compound").isin("SOFT", "MEDIUM", "HARD") & F.col("TyreLife").isNotNull())
    med = profiles.exact_quantiles(dry, "EstimatedGrip", [0.5], ["TyreLife", "Compound"], names=["median_grip"])
    counts = dry.groupBy("TyreLife", "Compound").agg(F.count(F.lit(1)).alias("n"))
    return med.join(counts, ["TyreLife", "Compound"]).select("TyreLife", "Compound", "median_grip", "n")


GRIP_BY_TYRE_LIFE_SQL = (
    "WITH " + FEATURE_ROWS_CTE + """,
g AS (
  SELECT TyreLife, Compound,
    greatest(CASE Compound WHEN 'SOFT' THEN 1.00 WHEN 'MEDIUM' THEN 0.97 ELSE 0.94 END
             - least(TyreLife * CASE Compound WHEN 'SOFT' THEN 0.035 WHEN 'MEDIUM' THEN 0.025 ELSE 0.018 END, 0.5), 0.5) AS grip
  FROM feature_rows WHERE Compound IN ('SOFT', 'MEDIUM', 'HARD') AND TyreLife IS NOT NULL
)
SELECT TyreLife, Compound, median(grip) AS median_grip, count(*) AS n FROM g GROUP BY TyreLife, Compound"""
)


def race_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows per race weekend."""
    return feature_rows(spark, data_dir).groupBy("Season", "RoundNumber", "EventName").agg(F.count(F.lit(1)).alias("laps"))


RACE_COMPOSITION_SQL = "WITH " + FEATURE_ROWS_CTE + "\nSELECT Season, RoundNumber, EventName, count(*) AS laps FROM feature_rows GROUP BY ALL"


def season_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Role of every season in the default split (train, val, test or unused)."""
    seasons = distinct_laps(spark, data_dir).select("Season").filter(F.col("Season").isNotNull()).distinct()
    role = (
        F.when(F.col("Season").isin(2022, 2023), "train").when(F.col("Season") == 2024, "val")
        .when(F.col("Season") == 2025, "test").otherwise("unused")
    )
    return seasons.select("Season", role.alias("role"))


SEASON_TIMELINE_SQL = """
SELECT DISTINCT Season, CASE WHEN Season IN (2022, 2023) THEN 'train' WHEN Season = 2024 THEN 'val'
  WHEN Season = 2025 THEN 'test' ELSE 'unused' END AS role
FROM laps WHERE Season IS NOT NULL"""


def category_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value counts of raw Compound, TrackStatus and Team, null included."""
    return value_counts(distinct_laps(spark, data_dir), ["Compound", "TrackStatus", "Team"])


CATEGORY_VALUE_COUNTS_SQL = "WITH " + DISTINCT_LAPS_CTE + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM distinct_laps GROUP BY {c}" for c in ("Compound", "TrackStatus", "Team")
)


def approx_median_lap_by_circuit(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median clean lap time per circuit from a mergeable sketch."""
    return clean(spark, data_dir).groupBy("Circuit").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("LapTimeSeconds", 0.5, accuracy).alias("approx_median")
    )


