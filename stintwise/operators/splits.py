"""Time-aware splits and expanding-window validation folds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.ordinal import positions


@dataclass(frozen=True)
class SplitConfig:
    train_seasons: tuple[int, ...] = (2022, 2023)
    val_seasons: tuple[int, ...] = (2024,)
    test_season: int = 2025
    test_rounds: int | None = 6


def split_label(cfg: SplitConfig = SplitConfig()):
    season, rnd = F.col("Season"), F.col("RoundNumber")
    test = season == cfg.test_season
    if cfg.test_rounds is not None:
        test = test & (rnd <= cfg.test_rounds)
    return (
        F.when(season.isin(*cfg.train_seasons), F.lit("train"))
        .when(season.isin(*cfg.val_seasons), F.lit("val"))
        .when(F.coalesce(test, F.lit(False)), F.lit("test"))
    )


def season_round_split(rows: DataFrame, cfg: SplitConfig = SplitConfig()) -> DataFrame:
    """Label rows train / val / test by season; unlabelled rows are dropped."""
    return rows.withColumn("split", split_label(cfg)).filter(F.col("split").isNotNull())


def require_splits(labelled: DataFrame, names: tuple[str, ...] = ("train", "val", "test")) -> None:
    """Fail when any named split is empty (one small aggregation)."""
    present = {r["split"] for r in labelled.groupBy("split").count().collect()}
    missing = [n for n in names if n not in present]
    if missing:
        raise ValueError(f"empty split(s): {', '.join(missing)}")


def chronological_half_split(rows: DataFrame, split_season: int = 2023) -> DataFrame:
    """Seasons before ``split_season`` plus its first half of rounds vs its second half.

    The rounds table holds the distinct rounds of one season (a few dozen
    rows); its ordering window runs over that table only.
    """
    rounds = (
        rows.filter((F.col("Season") == split_season) & F.col("RoundNumber").isNotNull())
        .select("RoundNumber")
        .distinct()
    )
    everything = Window.partitionBy()
    ranked = rounds.withColumns(
        {
            "_idx": F.row_number().over(everything.orderBy("RoundNumber")),
            "_cutoff": F.floor(F.count(F.lit(1)).over(everything) / 2),
        }
    ).select("RoundNumber", (F.col("_idx") <= F.col("_cutoff")).alias("_is_train"), "_cutoff")
    stats = ranked.agg(F.max("_cutoff").alias("c"), F.count(F.lit(1)).alias("n")).collect()[0]
    if not stats["c"]:
        raise ValueError(f"season {split_season} has fewer than two rounds")
    season = rows.filter(F.col("Season") == split_season).join(ranked.drop("_cutoff"), "RoundNumber", "inner")
    season = season.withColumn("split", F.when(F.col("_is_train"), "train").otherwise("test")).drop("_is_train")
    earlier = rows.filter(F.col("Season") < split_season).withColumn("split", F.lit("train"))
    out = earlier.unionByName(season.select(*earlier.columns))
    require_splits(out, ("train", "test"))
    return out


FOLD_ORDER = ["Season", "RoundNumber", "Driver", "Stint", "LapNumber", "lap_id"]


def expanding_time_folds(train: DataFrame, k: int = 4, order_cols: list[str] = FOLD_ORDER) -> DataFrame:
    """position (0-based, time order) and test_fold 1..k of every training row.

    Nulls in the order columns sort last.
    size = floor(n / (k + 1)); fold f tests positions
    [n - (k + 1 - f) size, n - (k - f) size) and trains on all earlier ones.
    Rows before the first test range have a null fold.
    """
    order = [F.col(c).asc_nulls_last() for c in order_cols]
    numbered = positions(train, order, pos_col="position", size_col="_n")
    size = F.floor(F.col("_n") / (k + 1))
    first_test = F.col("_n") - k * size
    fold = F.when(
        (size > 0) & (F.col("position") >= first_test),
        F.floor((F.col("position") - first_test) / size).cast("int") + 1,
    )
    return numbered.withColumn("test_fold", F.when(fold <= k, fold)).drop("_n")
