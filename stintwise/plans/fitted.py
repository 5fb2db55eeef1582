"""Split, fold and train-fitted feature queries.

Training rows are the feature rows (clean laps with lap history and valid
compounds) of the training seasons; nothing fitted here reads a validation
or test row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stintwise.operators import fitted, physics, splits
from stintwise.operators.categories import normalise_lap_categories
from stintwise.operators.ordinal import checkpointed
from stintwise.plans.common import FEATURE_ROWS_CTE, HISTORY_CTE, clean_with_history, feature_rows

TRAIN_SEASONS = (2022, 2023)
PREPROCESSED_FEATURES = [
    "LapNumber", "Stint", "TyreLife", "LapTimeLag1", "LapTimeLag2", "LapTimeLag3",
    "RollingMean3", "TyreLifeLog", "SessionProgress", "TrackEvolution",
]


def labelled_rows(spark: SparkSession, data_dir: str, cfg: splits.SplitConfig = splits.SplitConfig()) -> DataFrame:
    return splits.season_round_split(feature_rows(spark, data_dir), cfg)


def train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_rows(spark, data_dir, TRAIN_SEASONS)


def season_round_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """train / val / test label per feature row; fails when a split is empty."""
    out = labelled_rows(spark, data_dir).select("lap_id", "Season", "RoundNumber", "split")
    splits.require_splits(out)
    return out


SPLIT_CASE = """CASE WHEN Season IN (2022, 2023) THEN 'train' WHEN Season = 2024 THEN 'val'
       WHEN Season = 2025 AND RoundNumber <= 6 THEN 'test' END"""

LABELLED_CTE = FEATURE_ROWS_CTE + f""",
labelled AS (
  SELECT * FROM (SELECT *, {SPLIT_CASE} AS split FROM feature_rows) WHERE split IS NOT NULL
)"""

SEASON_ROUND_SPLIT_SQL = "WITH " + LABELLED_CTE + "\nSELECT lap_id, Season, RoundNumber, split FROM labelled"


def chronological_half_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier seasons plus the first half of 2023's rounds vs the second half."""
    return splits.chronological_half_split(feature_rows(spark, data_dir), 2023).select(
        "lap_id", "Season", "RoundNumber", "split"
    )


CHRONOLOGICAL_HALF_SPLIT_SQL = (
    "WITH "
    + FEATURE_ROWS_CTE
    + """,
r AS (SELECT DISTINCT RoundNumber FROM feature_rows WHERE Season = 2023 AND RoundNumber IS NOT NULL),
ranked AS (SELECT RoundNumber, row_number() OVER (ORDER BY RoundNumber) AS idx, count(*) OVER () AS cnt FROM r)
SELECT f.lap_id, f.Season, f.RoundNumber,
  CASE WHEN f.Season < 2023 THEN 'train' WHEN k.idx <= floor(k.cnt / 2) THEN 'train' ELSE 'test' END AS split
FROM feature_rows f LEFT JOIN ranked k ON f.Season = 2023 AND k.RoundNumber = f.RoundNumber
WHERE f.Season < 2023 OR (f.Season = 2023 AND k.RoundNumber IS NOT NULL)"""
)


def stint_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical stint length per compound, fitted on training rows."""
    return fitted.stint_length_profile(train_rows(spark, data_dir))


TRAIN_CTE = FEATURE_ROWS_CTE + """,
train AS (SELECT * FROM feature_rows WHERE Season IN (2022, 2023))"""

STINT_LENGTH_PROFILE_SQL = (
    "WITH "
    + TRAIN_CTE
    + """,
stints AS (SELECT Season, RoundNumber, Driver, Stint, Compound, max(TyreLife) AS stint_laps
           FROM train GROUP BY ALL)
SELECT Compound, median(stint_laps) AS typical_stint_laps, count(stint_laps) AS stints
FROM stints GROUP BY Compound HAVING count(stint_laps) > 0
UNION ALL
SELECT NULL, median(stint_laps), count(stint_laps) FROM stints HAVING count(stint_laps) > 0"""
)


def pace_median_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median training lap time per driver at circuit, team at circuit, driver, team, overall."""
    return fitted.pace_median_tables(train_rows(spark, data_dir))


PACE_MEDIAN_TABLES_SQL = (
    "WITH "
    + TRAIN_CTE
    + """
SELECT 'driver_circuit' AS level, Driver AS key1, Circuit AS key2, median(LapTimeSeconds) AS median_lap, count(*) AS n FROM train GROUP BY Driver, Circuit
UNION ALL SELECT 'team_circuit', Team, Circuit, median(LapTimeSeconds), count(*) FROM train GROUP BY Team, Circuit
UNION ALL SELECT 'driver', Driver, NULL, median(LapTimeSeconds), count(*) FROM train GROUP BY Driver
UNION ALL SELECT 'team', Team, NULL, median(LapTimeSeconds), count(*) FROM train GROUP BY Team
UNION ALL SELECT 'global', NULL, NULL, median(LapTimeSeconds), count(*) FROM train"""
)


def driver_compound_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median per-lap degradation rate by driver and compound, by driver, overall."""
    return fitted.driver_compound_degradation(train_rows(spark, data_dir))


DRIVER_COMPOUND_DEGRADATION_SQL = (
    "WITH "
    + TRAIN_CTE
    + """,
rated AS (
  SELECT Driver, Compound, (LapTimeLag1 - LapTimeLag2) / greatest(TyreLife - 1, 1) AS rate
  FROM train WHERE TyreLife IS NOT NULL AND LapTimeLag1 IS NOT NULL AND LapTimeLag2 IS NOT NULL
)
SELECT 'driver_compound' AS level, Driver, Compound, median(rate) AS median_rate, count(*) AS n FROM rated GROUP BY Driver, Compound
UNION ALL SELECT 'driver', Driver, NULL, median(rate), count(*) FROM rated GROUP BY Driver
UNION ALL SELECT 'global', NULL, NULL, coalesce(median(rate), 0.0), count(*) FROM rated"""
)


def stint_context_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position in stint, stint length, phase flags and cyclic race position per feature row."""
    return fitted.add_stint_context(feature_rows(spark, data_dir)).select(
        "lap_id", "StintLap", "StintLength", "is_start", "is_end", "is_middle", "LapSin", "LapCos"
    )


STINT_CONTEXT_FEATURES_SQL = (
    "WITH "
    + FEATURE_ROWS_CTE
    + """,
s AS (
  SELECT lap_id,
    CAST(row_number() OVER (PARTITION BY Season, RoundNumber, Driver, Stint ORDER BY LapNumber, lap_id) AS INTEGER) AS StintLap,
    count(LapNumber) OVER (PARTITION BY Season, RoundNumber, Driver, Stint) AS StintLength,
    2 * pi() * LapNumber / nullif(max(LapNumber) OVER (PARTITION BY Season, RoundNumber), 0) AS phase
  FROM feature_rows
)
SELECT lap_id, StintLap, StintLength,
  CAST(StintLap <= 3 AS DOUBLE) AS is_start,
  CAST(StintLap >= StintLength - 2 AS DOUBLE) AS is_end,
  CAST(NOT (StintLap <= 3) AND NOT (StintLap >= StintLength - 2) AS DOUBLE) AS is_middle,
  sin(phase) AS LapSin, cos(phase) AS LapCos
FROM s"""
)


def pace_vs_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Own rolling pace minus the field's mean rolling pace at the same race lap."""
    return fitted.add_pace_vs_field(feature_rows(spark, data_dir)).select("lap_id", "FieldMean", "PaceVsField")


PACE_VS_FIELD_SQL = (
    "WITH "
    + FEATURE_ROWS_CTE
    + """
SELECT lap_id, avg(RollingMean3) OVER (PARTITION BY Season, RoundNumber, LapNumber) AS FieldMean,
  coalesce(RollingMean3 - avg(RollingMean3) OVER (PARTITION BY Season, RoundNumber, LapNumber), 0.0) AS PaceVsField
FROM feature_rows"""
)


def enhanced_features_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 21 train-fitted enhancement columns applied to validation and test rows."""
    labelled = checkpointed(labelled_rows(spark, data_dir))
    state = fitted.fit_enhancer(labelled.filter(F.col("split") == "train"))
    held_out = labelled.filter(F.col("split").isin("val", "test"))
    return fitted.transform_enhanced(held_out, state).select("lap_id", "split", *fitted.ENHANCED_COLUMNS)


TARGET_ENCODED_COLUMNS = ["Driver", "Team", "Circuit"]


def target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed mean lap time per category, fitted on train, applied to val and test rows."""
    labelled = checkpointed(labelled_rows(spark, data_dir))
    enc = fitted.fit_target_encoding(labelled.filter(F.col("split") == "train"), TARGET_ENCODED_COLUMNS, "LapTimeSeconds")
    held_out = labelled.filter(F.col("split").isin("val", "test"))
    return enc.transform(held_out).select("lap_id", "split", *[f"{c}__te" for c in TARGET_ENCODED_COLUMNS])


def _te_sql() -> str:
    parts = []
    for c in TARGET_ENCODED_COLUMNS:
        parts.append(
            f"""coalesce((SELECT (count(*) * avg(t.LapTimeSeconds) + 10 * (SELECT avg(LapTimeSeconds) FROM labelled WHERE split = 'train'))
                   / (count(*) + 10) FROM labelled t WHERE t.split = 'train' AND t.{c} IS NOT DISTINCT FROM h.{c}
                   HAVING count(*) > 0),
                  (SELECT avg(LapTimeSeconds) FROM labelled WHERE split = 'train')) AS {c}__te"""
        )
    return "WITH " + LABELLED_CTE + "\nSELECT lap_id, split,\n  " + ",\n  ".join(parts) + "\nFROM labelled h WHERE split IN ('val', 'test')"


TARGET_ENCODING_SQL = _te_sql()


def expanding_time_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four expanding-window validation folds over training rows in time order."""
    train = train_rows(spark, data_dir)
    return splits.expanding_time_folds(train).select("lap_id", "position", "test_fold")


EXPANDING_TIME_FOLDS_SQL = (
    "WITH "
    + LABELLED_CTE
    + """,
p AS (
  SELECT lap_id, row_number() OVER (ORDER BY Season, RoundNumber, Driver, Stint NULLS LAST, LapNumber, lap_id) - 1 AS position,
         count(*) OVER () AS n
  FROM labelled WHERE split = 'train'
)
SELECT lap_id, position,
  CAST(CASE WHEN n // 5 > 0 AND position >= n - 4 * (n // 5) THEN (position - (n - 4 * (n // 5))) // (n // 5) + 1 END AS INTEGER) AS test_fold
FROM p"""
)


def numeric_feature_rows(spark: SparkSession, data_dir: str, seasons: tuple[int, ...] | None = None) -> DataFrame:
    """Feature rows of all seasons, or of those named, with history, tyre drop-off and track evolution columns.

    Track evolution counts every clean lap of a session, so it is computed
    before the compound filter.
    """
    rows = physics.add_track_evolution(physics.add_tyre_dropoff(clean_with_history(spark, data_dir, seasons)))
    return normalise_lap_categories(rows)


def model_rows(spark: SparkSession, data_dir: str, cfg: splits.SplitConfig = splits.SplitConfig()) -> DataFrame:
    """The numeric feature rows of the train, validation and test seasons, labelled."""
    return splits.season_round_split(numeric_feature_rows(spark, data_dir), cfg)


def feature_preprocessing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, imputed mean and scale of each numeric model feature on training rows."""
    train = numeric_feature_rows(spark, data_dir, TRAIN_SEASONS)
    return fitted.preprocessing_stats(train, PREPROCESSED_FEATURES)


MODEL_ROWS_CTE = (
    HISTORY_CTE
    + """,
per_lap AS (SELECT SessionKey, LapNumber, count(*) AS c FROM history GROUP BY SessionKey, LapNumber),
cum AS (
  SELECT SessionKey, LapNumber,
    coalesce(sum(c) OVER (PARTITION BY SessionKey ORDER BY LapNumber ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS cum
  FROM per_lap
),
sess AS (SELECT SessionKey, max(LapNumber) AS TotalLaps, count(*) FILTER (WHERE LapNumber = 1) AS starters FROM history GROUP BY SessionKey),
evolved AS (
  SELECT h.*,
    CASE WHEN TyreLife IS NOT NULL THEN ln(1 + greatest(TyreLife, 0)) END AS TyreLifeLog,
    greatest(LapNumber - 1, 0) / greatest(TotalLaps, 1) AS SessionProgress,
    ln(1 + cum) / ln(1 + greatest(starters * TotalLaps, 1)) AS TrackEvolution
  FROM history h JOIN cum USING (SessionKey, LapNumber) JOIN sess USING (SessionKey)
),
model_rows AS (
  SELECT * FROM (
    SELECT * REPLACE (
        coalesce(Driver, 'UNKNOWN') AS Driver,
        coalesce(Team, 'UNKNOWN') AS Team,
        coalesce(CASE WHEN Circuit IS NULL OR Circuit = '' THEN EventName ELSE Circuit END, 'UNKNOWN') AS Circuit,
        upper(regexp_replace(Compound, '^\\s+|\\s+$', '', 'g')) AS Compound),
      """
    + SPLIT_CASE
    + """ AS split
    FROM evolved
    WHERE upper(regexp_replace(Compound, '^\\s+|\\s+$', '', 'g')) IN ('SOFT', 'MEDIUM', 'HARD', 'INTERMEDIATE', 'WET')
  ) WHERE split IS NOT NULL
)"""
)


def _prep_sql() -> str:
    blocks = []
    for f in PREPROCESSED_FEATURES:
        blocks.append(
            f"""SELECT '{f}' AS feature, m AS median, avg(coalesce({f}, m)) AS mean,
  CASE WHEN stddev_pop(coalesce({f}, m)) = 0 THEN 1.0 ELSE stddev_pop(coalesce({f}, m)) END AS scale,
  bool_or({f} IS NULL) AS has_missing
FROM tr, (SELECT median({f}) AS m FROM tr) GROUP BY m"""
        )
    return "WITH " + MODEL_ROWS_CTE + ",\ntr AS (SELECT * FROM model_rows WHERE split = 'train')\n" + "\nUNION ALL\n".join(blocks)


FEATURE_PREPROCESSING_STATS_SQL = _prep_sql()
