"""Dataset profiles: histograms, quantile bins, box summaries, correlations."""

from __future__ import annotations


from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stintwise.operators.joins import join_null_safe
from stintwise.operators.metrics import correlation
from stintwise.operators.ordinal import exact_quantiles


def _scalars(df: DataFrame) -> list:
    """Collect a one-row aggregate (a handful of numbers) to the driver."""
    return list(df.collect()[0])


def equal_width_histogram(df: DataFrame, value: str, bins: int = 50) -> DataFrame:
    """Counts in ``bins`` equal-width bins between min and max; the max falls in the last bin.

    Empty bins are listed with n = 0 (the bin table is generated by Spark).
    """
    v = F.col(value)
    rows = df.filter(v.isNotNull() & ~F.isnan(v))
    lo, hi = _scalars(rows.agg(F.min(v), F.max(v)))
    spark = df.sparkSession
    ids = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return ids.select("bin", F.lit(None).cast("double").alias("left"), F.lit(None).cast("double").alias("right"), F.lit(0).cast("bigint").alias("n"))
    width = (hi - lo) / bins
    if width == 0:
        b = F.lit(0)
    else:
        b = F.least(F.floor((v - F.lit(lo)) / F.lit(width)).cast("int"), F.lit(bins - 1))
    counts = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    edges = ids.withColumns(
        {"left": F.lit(lo) + F.col("bin") * F.lit(width), "right": F.lit(lo) + (F.col("bin") + 1) * F.lit(width)}
    )
    return edges.join(counts, "bin", "left").select("bin", "left", "right", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def quantile_edges(df: DataFrame, value: str, n_bins: int = 10) -> list[float]:
    """Distinct exact quantile edges 0, 1/n, ..., 1 (at most n + 1 numbers)."""
    probs = [i / n_bins for i in range(n_bins + 1)]
    q = exact_quantiles(df, value, probs, names=[f"e{i}" for i in range(len(probs))]).collect()
    if not q:
        return []
    return sorted(set(x for x in q[0] if x is not None))


def quantile_bin_means(df: DataFrame, x: str, y: str, n_bins: int = 10) -> DataFrame:
    """Right-closed quantile bins of ``x`` (the first holds the minimum) with mean ``y``."""
    rows = df.filter(F.col(x).isNotNull() & ~F.isnan(x))
    edges = quantile_edges(rows, x, n_bins)
    spark = df.sparkSession
    if len(edges) < 2:
        b = F.lit(0)
        bounds = [(0, edges[0] if edges else None, edges[0] if edges else None)]
    else:
        # bin i = number of inner edges strictly below x (right-closed bins).
        b = sum(((F.col(x) > F.lit(e)).cast("int") for e in edges[1:-1]), F.lit(0))
        bounds = [(i, edges[i], edges[i + 1]) for i in range(len(edges) - 1)]
    agg = rows.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("mean_y"))
    t = spark.createDataFrame(bounds, "bin int, lo double, hi double")
    return t.join(agg, "bin", "inner").select("bin", "lo", "hi", "n", "mean_y")


def box_summary(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """min, q1, median, q3, max, n and 1.5 IQR outlier count per group."""
    q = exact_quantiles(df, value, [0.0, 0.25, 0.5, 0.75, 1.0], group_cols, names=["min", "q1", "median", "q3", "max"])
    j = join_null_safe(df.select(*group_cols, value), q, group_cols)
    iqr = F.col("q3") - F.col("q1")
    out = (F.col(value) < F.col("q1") - 1.5 * iqr) | (F.col(value) > F.col("q3") + 1.5 * iqr)
    counts = j.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.sum(out.cast("int")).cast("bigint").alias("outliers"))
    return join_null_safe(q, counts, group_cols).select(*group_cols, "min", "q1", "median", "q3", "max", "n", "outliers")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pairwise-complete Pearson r and pair count for every ordered pair, in one aggregation.

    Correlation is symmetric, so each unordered pair is aggregated once and
    emitted in both orders.
    """
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            k = len(aggs) // 2
            aggs += [
                correlation(a, b).alias(f"_r{k}"),
                F.count(F.when(both, F.lit(1))).alias(f"_n{k}"),
            ]
            pairs.append((a, b, k))
    wide = df.agg(*aggs)
    order = {c: i for i, c in enumerate(cols)}
    emitted = []
    for a, b, k in pairs:
        for x, y in {(a, b), (b, a)}:
            emitted.append((order[x], order[y], F.struct(
                F.lit(x).alias("a"), F.lit(y).alias("b"), F.col(f"_r{k}").alias("r"), F.col(f"_n{k}").alias("n")
            )))
    emitted.sort(key=lambda t: (t[0], t[1]))
    long = wide.select(F.explode(F.array(*[e[2] for e in emitted])).alias("p")).select("p.*")
    return long.withColumn("r", F.when(F.col("n") >= 2, F.col("r")))


def missing_share(df: DataFrame, cols: list[str]) -> DataFrame:
    """Percent of nulls per column, most first (one aggregation, then unpivot of one row)."""
    wide = df.agg(*[(100.0 * F.avg(F.col(c).isNull().cast("double"))).alias(c) for c in cols])
    return wide.unpivot([], cols, "column_name", "pct_missing").orderBy(F.desc("pct_missing"), "column_name")


def column_profile(df: DataFrame, cols: list[str]) -> DataFrame:
    """non_null, distinct non-null and any_present per column."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__nn"), F.count_distinct(c).alias(f"{c}__d")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__nn").alias("non_null"), F.col(f"{c}__d").alias("distinct"))
        for c in cols
    ])).alias("p")).select("p.*")
    return long.withColumn("any_present", F.col("non_null") > 0)
