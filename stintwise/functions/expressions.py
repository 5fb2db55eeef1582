"""Scalar column expressions for lap data.

All helpers return :class:`pyspark.sql.Column` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid tyre compounds after normalisation.
VALID_COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")

# Per-lap grip loss rate by compound; any other compound uses the default.
DEGRADATION_RATE = {"SOFT": 0.035, "MEDIUM": 0.025, "HARD": 0.018, "INTERMEDIATE": 0.02, "WET": 0.015}
DEFAULT_DEGRADATION_RATE = 0.025

# Base grip by compound; any other compound uses the default.
BASE_GRIP = {"SOFT": 1.00, "MEDIUM": 0.97, "HARD": 0.94, "INTERMEDIATE": 0.92, "WET": 0.88}
DEFAULT_BASE_GRIP = 0.97

# Fuel burnt per lap when a circuit has no entry in the rate list.
DEFAULT_FUEL_RATE = 1.85


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark treats NaN as a value that equals itself."""
    c = col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def strip_ws(c: str | Column) -> Column:
    """Remove white space (not only blanks) at both ends of a string."""
    return F.regexp_replace(col(c), r"^\s+|\s+$", "")


def normalise_compound(c: str | Column = "Compound") -> Column:
    """Upper-case and strip a compound name; null stays null."""
    return F.upper(strip_ws(c))


def fill_circuit(circuit: str | Column = "Circuit", event: str | Column = "EventName") -> Column:
    """Circuit, or the event name where the circuit is null or empty."""
    circuit = col(circuit)
    return F.when(circuit.isNull() | (circuit == ""), col(event)).otherwise(circuit)


def has_neutralised_status(status: str | Column = "TrackStatus") -> Column:
    """True when the status code contains any of 4, 5, 6, 7 (null when null)."""
    return col(status).cast("string").rlike("[4567]")


def track_status_flag(status: str | Column = "TrackStatus") -> Column:
    """Bucket a track-status code: unknown, neutralized, yellow or green."""
    s = col(status).cast("string")
    return (
        F.when(s.isNull(), F.lit("unknown"))
        .when(s.rlike("[4567]"), F.lit("neutralized"))
        .when(s.rlike("[23]"), F.lit("yellow"))
        .otherwise(F.lit("green"))
    )


def tyre_age_category(life: str | Column, otherwise: str | None = None) -> Column:
    """fresh [0,10], mid (10,20], old (20,30], worn (30,100], else ``otherwise``."""
    life = col(life)
    return (
        F.when((life >= 0) & (life <= 10), F.lit("fresh"))
        .when((life > 10) & (life <= 20), F.lit("mid"))
        .when((life > 20) & (life <= 30), F.lit("old"))
        .when((life > 30) & (life <= 100), F.lit("worn"))
        .otherwise(F.lit(otherwise))
    )


def lookup(mapping: dict[str, float], key: str | Column, default: float) -> Column:
    """Constant key to value lookup with a default for missing keys."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(float(v)))])
    return F.coalesce(m[col(key)], F.lit(float(default)))


def unknown_if_null(c: str | Column, label: str = "UNKNOWN") -> Column:
    return F.coalesce(col(c), F.lit(label))


def safe_ratio(num: Column, den: Column) -> Column:
    """Division that gives null on a zero or null denominator (ANSI safe)."""
    return F.try_divide(num, den)


def two_pi() -> Column:
    return F.lit(2.0 * math.pi)


def finite(c: str | Column) -> Column:
    """True for values that are neither null, NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))
