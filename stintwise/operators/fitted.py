"""Train-fitted features: historical medians, typical stint lengths,
degradation rates, stint and field context, and target encoding.

Fitting reads training rows only and produces small tables (one row per
key); applying them is a left join per table that Spark broadcasts when the
measured size allows (AQE) and shuffles otherwise.  Medians are exact and
distributed (:func:`stintwise.operators.ordinal.exact_quantiles`), so a hot
key such as the global level never lands in one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.categories import union_all
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordinal import exact_quantiles, lookup_table

# Names of the 21 enhancement columns, in their published order.
ENHANCED_COLUMNS = [
    "LapNumber_sin",
    "LapNumber_cos",
    "TyreDegradationRate",
    "lap_in_stint",
    "stint_len",
    "stint_is_start",
    "stint_is_middle",
    "stint_is_end",
    "RollingMean3_field_mean",
    "RollingMean3_vs_field",
    "TypicalStintLen_compound",
    "TyreLife_frac_typical",
    "is_SOFT",
    "is_MEDIUM",
    "is_HARD",
    "TyreLife_x_SOFT",
    "TyreLife_x_MEDIUM",
    "TyreLife_x_HARD",
    "driver_circuit_median_pace",
    "team_circuit_median_pace",
    "driver_compound_median_degradation",
]

# Race and stint identity.  SessionKey is a one-to-one function of
# (Season, RoundNumber); leading with it lets these windows reuse the
# session hash partitioning without changing the groups.
RACE = ["SessionKey", "Season", "RoundNumber"]
STINT = RACE + ["Driver", "Stint"]


def degradation_rate(lag1: str = "LapTimeLag1", lag2: str = "LapTimeLag2", life: str = "TyreLife"):
    """(lag1 - lag2) / max(life - 1, 1); null when any input is null."""
    return F.when(
        F.col(life).isNotNull(),
        (F.col(lag1) - F.col(lag2)) / F.greatest(F.col(life) - 1.0, F.lit(1.0)),
    )


def stint_lengths(train: DataFrame) -> DataFrame:
    """Max tyre age per (Season, RoundNumber, Driver, Stint, Compound); null keys are groups."""
    return train.groupBy("Season", "RoundNumber", "Driver", "Stint", "Compound").agg(
        F.max("TyreLife").alias("stint_laps")
    )


def stint_length_profile(train: DataFrame) -> DataFrame:
    """Median stint length per compound plus one overall row (Compound null)."""
    stints = stint_lengths(train)
    overall = stints.withColumn("Compound", F.lit(None).cast("string")).withColumn("_lvl", F.lit(1))
    both = union_all([stints.withColumn("_lvl", F.lit(0)), overall])
    med = exact_quantiles(both, "stint_laps", [0.5], ["_lvl", "Compound"], names=["typical_stint_laps"])
    counts = both.filter(F.col("stint_laps").isNotNull()).groupBy("_lvl", "Compound").agg(
        F.count(F.lit(1)).alias("stints")
    )
    return join_null_safe(med, counts, ["_lvl", "Compound"]).select("Compound", "typical_stint_laps", "stints")


PACE_LEVELS = [
    ("driver_circuit", "Driver", "Circuit"),
    ("team_circuit", "Team", "Circuit"),
    ("driver", "Driver", None),
    ("team", "Team", None),
    ("global", None, None),
]


def _levels(rows: DataFrame, value: str, levels, key_names=("key1", "key2")) -> DataFrame:
    """Stack the rows once per level with that level's keys (5 levels: 5 copies).

    One projection explodes an array with one entry per level, so the rows
    are computed once however many levels there are.
    """
    entries = [
        F.struct(
            F.lit(level).alias("level"),
            (F.col(k1) if k1 else F.lit(None).cast("string")).alias(key_names[0]),
            (F.col(k2) if k2 else F.lit(None).cast("string")).alias(key_names[1]),
            F.col(value).alias("_value"),
        )
        for level, k1, k2 in levels
    ]
    return rows.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def pace_median_tables(train: DataFrame, value: str = "LapTimeSeconds") -> DataFrame:
    """Median lap time and row count at five levels (driver at circuit ... overall)."""
    stacked = _levels(train, value, PACE_LEVELS)
    keys = ["level", "key1", "key2"]
    # n comes from the same numbering pass as the median: it counts rows
    # with a lap time, which every training row has after cleaning.
    med = exact_quantiles(stacked, "_value", [0.5], keys, names=["median_lap"], count_col="n")
    return med.select(*keys, "median_lap", "n")


DEGRADATION_LEVELS = [
    ("driver_compound", "Driver", "Compound"),
    ("driver", "Driver", None),
    ("global", None, None),
]


def driver_compound_degradation(train: DataFrame) -> DataFrame:
    """Median non-null degradation rate by driver and compound, by driver, overall (0.0 if none)."""
    rated = train.withColumn("_rate", degradation_rate()).filter(F.col("_rate").isNotNull())
    stacked = _levels(rated, "_rate", DEGRADATION_LEVELS, ("Driver", "Compound"))
    keys = ["level", "Driver", "Compound"]
    med = exact_quantiles(stacked, "_value", [0.5], keys, names=["median_rate"])
    counts = stacked.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    found = join_null_safe(med, counts, keys).select(*keys, "median_rate", "n")
    spark = train.sparkSession
    empty_global = spark.createDataFrame(
        [("global", None, None, 0.0, 0)], "level string, Driver string, Compound string, median_rate double, n bigint"
    )
    fallback = empty_global.join(found.filter(F.col("level") == "global"), "level", "left_anti")
    return found.unionByName(fallback)


def add_stint_context(rows: DataFrame) -> DataFrame:
    """StintLap, StintLength, stint phase flags and cyclic lap position in the race.

    The stint windows hold one driver's stint.  The race's last lap number
    is a grouped aggregate (one row per race) joined back on null-safe
    keys, so no task gathers all laps of a race.
    """
    stint = Window.partitionBy(*STINT)
    lap_in = F.row_number().over(stint.orderBy("LapNumber", "lap_id"))
    race_max = rows.groupBy(*RACE).agg(F.max("LapNumber").alias("RaceMaxLap"))
    race_max = race_max.select(*[F.col(k).alias(f"_r_{k}") for k in RACE], "RaceMaxLap")
    cond = None
    for k in RACE:
        eq = rows[k].eqNullSafe(race_max[f"_r_{k}"])
        cond = eq if cond is None else cond & eq
    out = (
        rows.join(race_max, cond, "left")
        .select(*rows.columns, "RaceMaxLap")
        .withColumns(
            {
                "StintLap": F.when(F.col("LapNumber").isNotNull(), lap_in).cast("int"),
                "StintLength": F.count("LapNumber").over(stint),
            }
        )
    )
    start = F.col("StintLap") <= 3
    end = F.col("StintLap") >= F.col("StintLength") - 2
    phase = F.try_divide(F.lit(2.0 * math.pi) * F.col("LapNumber"), F.nullif(F.col("RaceMaxLap"), F.lit(0)))
    return out.withColumns(
        {
            "is_start": start.cast("double"),
            "is_end": end.cast("double"),
            "is_middle": (~start & ~end).cast("double"),
            "LapSin": F.sin(phase),
            "LapCos": F.cos(phase),
        }
    )


def add_pace_vs_field(rows: DataFrame) -> DataFrame:
    """FieldMean of RollingMean3 at the same race lap; PaceVsField = own minus field (null as 0)."""
    field = Window.partitionBy(*RACE, "LapNumber")
    out = rows.withColumn("FieldMean", F.avg("RollingMean3").over(field))
    return out.withColumn("PaceVsField", F.coalesce(F.col("RollingMean3") - F.col("FieldMean"), F.lit(0.0)))


@dataclass
class EnhancementState:
    """Tables fitted on training rows; applied with left joins."""

    stint_profile: DataFrame
    pace: DataFrame
    degradation: DataFrame


def fit_enhancer(train: DataFrame) -> EnhancementState:
    return EnhancementState(
        stint_profile=lookup_table(stint_length_profile(train)),
        pace=lookup_table(pace_median_tables(train)),
        degradation=lookup_table(driver_compound_degradation(train)),
    )


def _lookup(df: DataFrame, table: DataFrame, on: dict[str, str], value: str, alias: str) -> DataFrame:
    """Left join ``table`` (renamed keys) on the row columns named in ``on``."""
    right = table.select(*[F.col(k).alias(f"_k_{k}") for k in on.values()], F.col(value).alias(alias))
    cond = [df[row_col] == right[f"_k_{tab_col}"] for row_col, tab_col in on.items()]
    return df.join(right, cond, "left").drop(*[f"_k_{k}" for k in on.values()])


def transform_enhanced(rows: DataFrame, state: EnhancementState) -> DataFrame:
    """Add the 21 enhancement columns with pair, single-key and global fallbacks."""
    out = add_pace_vs_field(add_stint_context(rows))
    life = F.col("TyreLife")
    comp = F.upper(F.col("Compound").cast("string"))
    out = out.withColumns(
        {
            "LapNumber_sin": F.col("LapSin"),
            "LapNumber_cos": F.col("LapCos"),
            "TyreDegradationRate": F.coalesce(degradation_rate(), F.lit(0.0)),
            "lap_in_stint": F.col("StintLap").cast("double"),
            "stint_len": F.col("StintLength").cast("double"),
            "stint_is_start": F.col("is_start"),
            "stint_is_middle": F.col("is_middle"),
            "stint_is_end": F.col("is_end"),
            "RollingMean3_field_mean": F.col("FieldMean"),
            "RollingMean3_vs_field": F.col("PaceVsField"),
            "is_SOFT": (comp == "SOFT").cast("double"),
            "is_MEDIUM": (comp == "MEDIUM").cast("double"),
            "is_HARD": (comp == "HARD").cast("double"),
        }
    )
    out = out.withColumns({f"TyreLife_x_{c}": life * F.col(f"is_{c}") for c in ("SOFT", "MEDIUM", "HARD")})
    prof = state.stint_profile
    out = _lookup(out, prof.filter(F.col("Compound").isNotNull()), {"Compound": "Compound"}, "typical_stint_laps", "_typ")
    glob_typ = prof.filter(F.col("Compound").isNull()).select("typical_stint_laps")
    out = _with_scalar(out, glob_typ, "_typ_g")
    out = out.withColumn("TypicalStintLen_compound", F.coalesce("_typ", "_typ_g"))
    out = out.withColumn("TyreLife_frac_typical", life / F.greatest(F.col("TypicalStintLen_compound"), F.lit(1.0)))
    pace = state.pace

    def lvl(name: str) -> DataFrame:
        return pace.filter(F.col("level") == name)

    out = _lookup(out, lvl("driver_circuit"), {"Driver": "key1", "Circuit": "key2"}, "median_lap", "_dc")
    out = _lookup(out, lvl("team_circuit"), {"Team": "key1", "Circuit": "key2"}, "median_lap", "_tc")
    out = _lookup(out, lvl("driver"), {"Driver": "key1"}, "median_lap", "_d")
    out = _lookup(out, lvl("team"), {"Team": "key1"}, "median_lap", "_t")
    out = _with_scalar(out, lvl("global").select(F.col("median_lap").alias("_g")), "_g")
    deg = state.degradation

    def dl(name: str) -> DataFrame:
        return deg.filter(F.col("level") == name)

    out = _lookup(out, dl("driver_compound"), {"Driver": "Driver", "Compound": "Compound"}, "median_rate", "_ddc")
    out = _lookup(out, dl("driver"), {"Driver": "Driver"}, "median_rate", "_dd")
    out = _with_scalar(out, dl("global").select(F.col("median_rate").alias("_dg")), "_dg")
    out = out.withColumns(
        {
            "driver_circuit_median_pace": F.coalesce("_dc", "_d", "_g"),
            "team_circuit_median_pace": F.coalesce("_tc", "_t", "_g"),
            "driver_compound_median_degradation": F.coalesce("_ddc", "_dd", "_dg"),
        }
    )
    return out.drop("_typ", "_typ_g", "_dc", "_tc", "_d", "_t", "_g", "_ddc", "_dd", "_dg")


def _with_scalar(df: DataFrame, one_row: DataFrame, name: str) -> DataFrame:
    """Attach a fitted scalar (a one-row table) to every row as a literal.

    The scalar is read with one tiny action so the big side needs no join.
    """
    rows = one_row.limit(1).collect()
    value = rows[0][0] if rows else None
    return df.withColumn(name, F.lit(value).cast("double"))


@dataclass
class TargetEncoding:
    """Smoothed category means fitted on training rows."""

    cols: list[str]
    smoothing: float
    global_mean: float
    table: DataFrame  # column_name, value, enc

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``<c>__te`` per column; unseen values get the training mean."""
        out = df
        for c in self.cols:
            t = self.table.filter(F.col("column_name") == c).select(
                F.col("value").alias(f"_te_v_{c}"), F.col("enc").alias(f"{c}__te")
            )
            out = out.join(t, out[c].cast("string").eqNullSafe(t[f"_te_v_{c}"]), "left").drop(f"_te_v_{c}")
            out = out.withColumn(f"{c}__te", F.coalesce(F.col(f"{c}__te"), F.lit(self.global_mean)))
        return out


def fit_target_encoding(train: DataFrame, cols: list[str], target: str, smoothing: float = 10.0) -> TargetEncoding:
    """(n * mean + s * global) / (n + s) per column value; null is a value of its own.

    One ``unpivot`` and one grouped aggregation cover every column.
    """
    g = train.agg(F.avg(target)).collect()[0][0]
    long = train.select(*[F.col(c).cast("string").alias(c) for c in cols], F.col(target).alias("_y")).unpivot(
        ["_y"], cols, "column_name", "value"
    )
    stats = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"), F.avg("_y").alias("_m"))
    enc = (F.col("_n") * F.col("_m") + F.lit(smoothing) * F.lit(g)) / (F.col("_n") + F.lit(smoothing))
    return TargetEncoding(cols, smoothing, g, lookup_table(stats.select("column_name", "value", enc.alias("enc"))))


def preprocessing_stats(train: DataFrame, features: list[str]) -> DataFrame:
    """Median, mean and population std after median imputation, scale, has_missing.

    Medians are exact and distributed; the moments of the imputed values
    come from a second grouped pass after joining the per-feature medians
    (one row per feature).
    """
    long = train.select(*[F.col(c).cast("double").alias(c) for c in features]).unpivot(
        [], features, "feature", "x"
    )
    med = exact_quantiles(long, "x", [0.5], ["feature"], names=["median"])
    imputed = long.join(lookup_table(med), "feature", "left").withColumn("_xi", F.coalesce("x", "median"))
    moments = imputed.groupBy("feature").agg(
        F.first("median", ignorenulls=True).alias("median"),
        F.avg("_xi").alias("mean"),
        F.stddev_pop("_xi").alias("_std"),
        F.max(F.col("x").isNull()).alias("has_missing"),
    )
    return moments.select(
        "feature",
        "median",
        "mean",
        F.when(F.col("_std") == 0, F.lit(1.0)).otherwise(F.col("_std")).alias("scale"),
        "has_missing",
    )
