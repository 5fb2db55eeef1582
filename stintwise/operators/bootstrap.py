"""Bootstrap confidence intervals as distributed aggregations.

Resampling n rows with replacement is replaced by the Poisson bootstrap over
blocks.  One pass over the rows sums their error terms into a fixed number of
random blocks per group; each block then enters draw b with weight
k ~ Poisson(1), taken from a seeded 64-bit hash of (block, draw).  Results are
reproducible, and the work of the draws doesn't grow with the rows.  A group
with fewer rows than blocks is resampled almost row by row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe
from stintwise.operators.metrics import r2_expr


def _poisson1_cdf(kmax: int = 12) -> list[float]:
    cdf, acc = [], 0.0
    for k in range(kmax + 1):
        acc += math.exp(-1.0) / math.factorial(k)
        cdf.append(acc)
    return cdf


def poisson_weight(row_id: Column, draw: Column, seed: int) -> Column:
    """Poisson(1) variate from a uniform built from xxhash64(row, draw, seed)."""
    h = F.xxhash64(row_id, draw, F.lit(seed))
    u = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))
    expr = None
    for k, c in enumerate(_poisson1_cdf()):
        expr = F.when(u < F.lit(c), F.lit(k)) if expr is None else expr.when(u < F.lit(c), F.lit(k))
    return expr.otherwise(F.lit(len(_poisson1_cdf()))).cast("double")


#: Blocks that the rows of a group are summed into before they are resampled.
BLOCKS = 2_000


def _draw_sums(rows: DataFrame, group_cols: list[str], row_id: str, n_boot: int, seed: int, sums: dict[str, Column]) -> DataFrame:
    block = F.pmod(F.xxhash64(F.col(row_id), F.lit(seed)), F.lit(BLOCKS))
    blocks = rows.groupBy(*group_cols, block.alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), *[F.sum(expr).alias(name) for name, expr in sums.items()]
    )
    expanded = blocks.withColumn("_draw", F.explode(F.sequence(F.lit(0), F.lit(n_boot - 1))))
    expanded = expanded.withColumn("_w", poisson_weight(F.col("_block"), F.col("_draw"), seed))
    return expanded.groupBy(*group_cols, "_draw").agg(
        F.sum(F.col("_w") * F.col("_rows")).alias("_sw"), *[F.sum(F.col("_w") * F.col(name)).alias(name) for name in sums]
    )


def metric_intervals(
    errors: DataFrame,
    group_cols: list[str],
    *,
    row_id: str = "pred_id",
    n_boot: int = 500,
    ci: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Point MAE, RMSE and R2 per group with bootstrap percentile intervals (long form)."""
    e, y = F.col("error"), F.col("y")
    sums = {"_sae": F.abs(e), "_see": e * e, "_sy": y, "_syy": y * y}
    draws = _draw_sums(errors, group_cols, row_id, n_boot, seed, sums)
    ss_tot = F.col("_syy") - F.col("_sy") * F.col("_sy") / F.col("_sw")
    per_draw = draws.filter(F.col("_sw") > 0).select(
        *group_cols,
        (F.col("_sae") / F.col("_sw")).alias("mae"),
        F.sqrt(F.col("_see") / F.col("_sw")).alias("rmse"),
        F.when(ss_tot > 0, F.lit(1.0) - F.col("_see") / ss_tot).alias("r2"),
    )
    a = (1.0 - ci) / 2.0
    metrics = ["mae", "rmse", "r2"]
    long = per_draw.unpivot(group_cols, metrics, "metric", "value")
    bounds = long.groupBy(*group_cols, "metric").agg(F.percentile("value", [a, 1.0 - a]).alias("_b"))
    point = errors.groupBy(*group_cols).agg(
        F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), r2_expr("error", "y").alias("r2")
    ).unpivot(group_cols, metrics, "metric", "point")
    return point.join(bounds, [*group_cols, "metric"], "left").select(
        *group_cols, "metric", "point", F.col("_b")[0].alias("lo"), F.col("_b")[1].alias("hi")
    )


def mean_intervals(
    rows: DataFrame,
    value: str,
    group_cols: list[str],
    *,
    row_id: str,
    n_boot: int = 400,
    ci: float = 0.95,
    seed: int = 42,
    min_n: int = 50,
) -> DataFrame:
    """n, mean and bootstrap percentile interval of the mean per group (null below ``min_n``)."""
    draws = _draw_sums(rows, group_cols, row_id, n_boot, seed, {"_sv": F.col(value)})
    a = (1.0 - ci) / 2.0
    bounds = (
        draws.filter(F.col("_sw") > 0)
        .withColumn("_m", F.col("_sv") / F.col("_sw"))
        .groupBy(*group_cols)
        .agg(F.percentile("_m", [a, 1.0 - a]).alias("_b"))
    )
    stats = rows.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"))
    ok = F.col("n") >= min_n
    return join_null_safe(stats, bounds, group_cols, "left").select(
        *group_cols, "n", "mean", F.when(ok, F.col("_b")[0]).alias("lo"), F.when(ok, F.col("_b")[1]).alias("hi")
    )
