"""Physics-inspired lap features: fuel load, tyre wear, track evolution, weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions import expressions as X
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordinal import checkpointed

# Largest fuel-rate list that is broadcast to the fuzzy name match; with a
# longer one Spark chooses how to join it.
MAX_FUEL_RATE_ROWS = 10_000

# Largest circuit-name rate table joined to the laps by broadcast; a larger
# one (never seen: names are circuits and events) is joined by shuffle.
MAX_BROADCAST_NAMES = 100_000


def circuit_used(circuit: str = "Circuit", event: str = "EventName"):
    """The name the fuel rate is looked up by: circuit, else event, stripped."""
    return X.strip_ws(X.fill_circuit(circuit, event))


def fuel_rate_table(names: DataFrame, rates: DataFrame, name_col: str = "circuit_used") -> DataFrame:
    """Rate per distinct circuit name: exact key, else first fuzzy match, else default.

    Fuzzy: the entry with the smallest ``list_order`` whose lower-cased key
    contains the lower-cased name or is contained in it.  Only distinct
    names meet the rate list, so the theta join is (names x list), never
    (laps x list); one join finds exact and fuzzy candidates together
    and one aggregate ranks them (exact first, then list order).
    """
    r = rates.select("circuit_key", "kg_per_lap", "list_order")
    sized = F.broadcast(r) if r.count() <= MAX_FUEL_RATE_ROWS else r
    distinct = names.select(name_col).distinct()
    name = distinct[name_col]
    lname, lkey = F.lower(name), F.lower(r.circuit_key)
    exact = name == r.circuit_key
    candidates = distinct.join(sized, exact | lkey.contains(lname) | lname.contains(lkey))
    rank = F.struct(F.when(exact, 0).otherwise(1).alias("e"), r.list_order.alias("o"))
    found = candidates.groupBy(name_col).agg(F.min_by(r.kg_per_lap, rank).alias("fuel_rate"))
    return join_null_safe(distinct, found, [name_col], "left").fillna(X.DEFAULT_FUEL_RATE, ["fuel_rate"])


def add_fuel_load(laps: DataFrame, rates: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """circuit_used, fuel_rate, EstimatedFuelWeight = max(100 - lap*rate, 5), FuelEffect.

    ``names`` (column ``circuit_used``, built with :func:`circuit_used`)
    must hold every name of the laps and may hold more, for example all
    names of the feed from a narrow scan, so the rate table does not re-run the
    plan that produced ``laps``.  The rate table has one row per name; it is
    broadcast when its counted size is within ``MAX_BROADCAST_NAMES`` and
    joined by shuffle otherwise.
    """
    named = laps.withColumn("circuit_used", circuit_used())
    table = fuel_rate_table(named if names is None else names, rates)
    if names is not None:
        table = checkpointed(table)
        if table.count() <= MAX_BROADCAST_NAMES:
            table = F.broadcast(table)
    weight = F.when(
        F.col("LapNumber").isNotNull(), F.greatest(F.lit(100.0) - F.col("LapNumber") * F.col("fuel_rate"), F.lit(5.0))
    )
    return (
        named.join(table, "circuit_used", "left")
        .withColumn("EstimatedFuelWeight", weight)
        .withColumn("FuelEffect", F.col("EstimatedFuelWeight") / 100.0)
    )


def add_tyre_degradation(laps: DataFrame) -> DataFrame:
    """comp, TireDegradation, EstimatedGrip and TireAgeCategory (null life counts as 0)."""
    comp = F.coalesce(X.normalise_compound("Compound"), F.lit("UNKNOWN"))
    life = F.coalesce(F.col("TyreLife"), F.lit(0.0))
    out = laps.withColumn("comp", comp)
    deg = F.least(life * X.lookup(X.DEGRADATION_RATE, "comp", X.DEFAULT_DEGRADATION_RATE), F.lit(0.5))
    return out.withColumns(
        {
            "TireDegradation": deg,
            "EstimatedGrip": F.greatest(X.lookup(X.BASE_GRIP, "comp", X.DEFAULT_BASE_GRIP) - deg, F.lit(0.5)),
            "TireAgeCategory": X.tyre_age_category(life),
        }
    )


def add_tyre_dropoff(laps: DataFrame) -> DataFrame:
    """log1p(max(life, 0)), life squared and max(life - 18, 0); null life stays null."""
    life = F.col("TyreLife")
    present = life.isNotNull()
    return laps.withColumns(
        {
            "TyreLifeLog": F.when(present, F.log1p(F.greatest(life, F.lit(0.0)))),
            "TyreLifeSq": life * life,
            "TyreLifeCliff": F.when(present, F.greatest(life - 18.0, F.lit(0.0))),
        }
    )


def add_track_evolution(laps: DataFrame, session_col: str = "SessionKey") -> DataFrame:
    """Race progress and rubber laid by the field before each lap number.

    All counts are over the rows given, within one session.  The laps are
    first counted per (session, lap number), a map-side-combined aggregate
    with one row per lap number of a race; the session-wide windows run
    over those counts and the result joins back on (session, lap number).
    So no task ever holds all laps of one session, however large it is.
    """
    lap = F.col("LapNumber")
    per_lap = laps.groupBy(session_col, "LapNumber").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(session_col)
    before = w.orderBy("LapNumber").rangeBetween(Window.unboundedPreceding, -1)
    field = per_lap.select(
        session_col,
        "LapNumber",
        F.max(lap).over(w).alias("TotalLaps"),
        F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("double").alias("CumulativeFieldLaps"),
        F.sum(F.when(lap == 1, F.col("_n")).otherwise(0)).over(w).alias("_starters"),
    )
    field = field.withColumnsRenamed({session_col: "_fs", "LapNumber": "_fl"})
    # Null-safe keys: no not-null filter is inferred for one side only, so
    # both branches keep the same plan up to the counts and Spark reuses
    # their shuffle instead of computing the laps twice.
    cond = laps[session_col].eqNullSafe(field["_fs"]) & laps["LapNumber"].eqNullSafe(field["_fl"])
    out = laps.join(field, cond, "left").select(*laps.columns, "TotalLaps", "CumulativeFieldLaps", "_starters")
    expected = F.greatest(F.col("_starters") * F.col("TotalLaps"), F.lit(1)).cast("double")
    return out.withColumns(
        {
            "SessionProgress": F.greatest(F.coalesce(lap, F.lit(0)) - 1, F.lit(0)).cast("double")
            / F.greatest(F.col("TotalLaps"), F.lit(1)).cast("double"),
            "FieldLapProgress": F.col("CumulativeFieldLaps") / expected,
            "TrackEvolution": F.log1p("CumulativeFieldLaps") / F.log1p(expected),
        }
    ).drop("_starters")


def add_weather_grip(laps: DataFrame) -> DataFrame:
    """TempGripEffect = 1 - min(|TrackTemp - 35| / 100, 0.2); IsWet only when rain is reported."""
    temp = F.col("TrackTemp")
    return laps.withColumns(
        {
            "TempGripEffect": F.when(
                temp.isNotNull(), F.lit(1.0) - F.least(F.abs(temp - 35.0) / 100.0, F.lit(0.2))
            ),
            "IsWet": F.coalesce(F.col("Rainfall"), F.lit(False)),
        }
    )
