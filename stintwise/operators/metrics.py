"""Model-quality metrics as grouped aggregations.

Every metric is a partial aggregate (sums, counts, extremes, co-moments) so
a hot group, such as one model run holding a fifth of all predictions, is
combined map-side before any shuffle.  Order statistics (medians,
percentiles, ranks) use the distributed helpers in
:mod:`stintwise.operators.ordinal` instead of gathering a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stintwise.functions.expressions import col, safe_ratio
from stintwise.operators.joins import join_null_safe
from stintwise.operators.ordinal import exact_quantiles, positions

RUN = ["model", "seed"]
EPS = 1e-6


def error_rows(preds: DataFrame) -> DataFrame:
    """Predictions with a value: y, p, e = p - y and |e|."""
    return preds.filter(F.col("predicted_seconds").isNotNull()).withColumns(
        {
            "y": F.col("actual_seconds"),
            "p": F.col("predicted_seconds"),
            "error": F.col("predicted_seconds") - F.col("actual_seconds"),
            "abs_error": F.abs(F.col("predicted_seconds") - F.col("actual_seconds")),
        }
    )


def nan_null(c: Column) -> Column:
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def correlation(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows that hold both values; null when one side is constant there or holds a NaN."""
    x, y = col(x), col(y)
    both = x.isNotNull() & y.isNotNull()
    spread = F.stddev_pop(F.when(both, x)) * F.stddev_pop(F.when(both, y))
    return nan_null(safe_ratio(F.covar_pop(x, y), spread))


def r2_expr(e: str = "error", y: str = "y") -> Column:
    """1 - sum e^2 / sum (y - mean y)^2; null when the denominator is 0."""
    ss_tot = F.var_pop(y) * F.count(y)
    return F.when(ss_tot > 0, F.lit(1.0) - F.sum(F.col(e) * F.col(e)) / ss_tot)


def core_aggregates(e: str = "error", y: str = "y", p: str = "p") -> list[Column]:
    ae = F.abs(F.col(e))
    return [
        F.count(F.lit(1)).alias("n"),
        F.avg(ae).alias("mae"),
        F.avg(F.col(e) * F.col(e)).alias("mse"),
        F.sqrt(F.avg(F.col(e) * F.col(e))).alias("rmse"),
        r2_expr(e, y).alias("r2"),
        F.when(F.var_pop(y) > 0, F.lit(1.0) - F.var_pop(e) / F.var_pop(y)).alias("explained_variance"),
        F.max(ae).alias("max_error"),
        F.avg(e).alias("bias"),
        F.stddev_pop(e).alias("std_error"),
        F.avg(y).alias("mean_true"),
        F.stddev_pop(y).alias("std_true"),
        F.avg(p).alias("mean_pred"),
        F.stddev_pop(p).alias("std_pred"),
    ]


def core_metrics(errors: DataFrame, group_cols: list[str] = RUN, n_features: int = 22) -> DataFrame:
    """Accuracy and bias metrics per group, exact medians included."""
    base = errors.groupBy(*group_cols).agg(*core_aggregates())
    # Absolute and signed errors stacked by one exploding projection, so
    # the error table is read once for both medians.
    kinds = F.array(
        F.struct(F.lit("abs").alias("_kind"), F.col("abs_error").cast("double").alias("_v")),
        F.struct(F.lit("err").alias("_kind"), F.col("error").cast("double").alias("_v")),
    )
    stacked = errors.select(*group_cols, F.explode(kinds).alias("_s")).select(*group_cols, "_s._kind", "_s._v")
    meds = exact_quantiles(stacked, "_v", [0.5], [*group_cols, "_kind"], names=["_med"])
    med_abs = meds.filter(F.col("_kind") == "abs").select(*group_cols, F.col("_med").alias("medae"))
    med_err = meds.filter(F.col("_kind") == "err").select(*group_cols, F.col("_med").alias("median_error"))
    dev = join_null_safe(errors.select(*group_cols, "error"), med_err, group_cols).withColumn(
        "_dev", F.abs(F.col("error") - F.col("median_error"))
    )
    mad = exact_quantiles(dev, "_dev", [0.5], group_cols, names=["mad_error"])
    out = join_null_safe(join_null_safe(join_null_safe(base, med_abs, group_cols, "left"), med_err, group_cols, "left"), mad, group_cols, "left")
    f = n_features
    adj = F.when(F.col("n") > f + 1, F.lit(1.0) - (F.lit(1.0) - F.col("r2")) * (F.col("n") - 1) / (F.col("n") - f - 1))
    return out.select(
        *group_cols, "n", "mae", "mse", "rmse", "r2", adj.alias("adj_r2"), "explained_variance", "medae",
        "max_error", "bias", "median_error", "std_error", "mad_error", "mean_true", "std_true", "mean_pred", "std_pred",
    )


def percentage_metrics(errors: DataFrame, group_cols: list[str] = RUN) -> DataFrame:
    y, p, e = F.col("y"), F.col("p"), F.col("error")
    eps = F.lit(EPS)
    msle = F.avg(F.pow(F.log1p(F.greatest(p, eps)) - F.log1p(F.greatest(y, eps)), 2))
    return errors.groupBy(*group_cols).agg(
        (100.0 * F.avg(F.abs(e) / F.greatest(F.abs(y), eps))).alias("mape_pct"),
        (100.0 * F.avg(2.0 * F.abs(e) / (F.abs(y) + F.abs(p) + eps))).alias("smape_pct"),
        (100.0 * F.sqrt(F.avg(F.pow(e / F.greatest(y, eps), 2)))).alias("rmspe_pct"),
        msle.alias("msle"),
        F.sqrt(msle).alias("rmsle"),
    )


HIT_THRESHOLDS = [(0.3, "0_3"), (0.5, "0_5"), (1.0, "1"), (2.0, "2"), (3.0, "3"), (5.0, "5")]
ABS_PERCENTILES = [(0.5, "p50_abs_error"), (0.75, "p75_abs_error"), (0.9, "p90_abs_error"), (0.95, "p95_abs_error"), (0.99, "p99_abs_error")]


def percentiles_and_hit_rates(errors: DataFrame, group_cols: list[str] = RUN) -> DataFrame:
    q = exact_quantiles(errors, "abs_error", [p for p, _ in ABS_PERCENTILES], group_cols, names=[n for _, n in ABS_PERCENTILES])
    hits = errors.groupBy(*group_cols).agg(
        *[(100.0 * F.avg((F.col("abs_error") <= t).cast("double"))).alias(f"within_{n}_pct") for t, n in HIT_THRESHOLDS]
    )
    return join_null_safe(q, hits, group_cols)


def average_ranks(df: DataFrame, value: str, group_cols: list[str], rank_col: str, row_id: str) -> DataFrame:
    """1-based rank of ``value`` within groups, ties taking their average rank."""
    numbered = positions(df.select(*group_cols, row_id, value), [value, row_id], group_cols, pos_col="_pos", size_col=None)
    tie = numbered.groupBy(*group_cols, value).agg((F.avg("_pos") + 1).alias(rank_col))
    return join_null_safe(numbered.drop("_pos"), tie, [*group_cols, value])


def correlation_metrics(errors: DataFrame, group_cols: list[str] = RUN, row_id: str = "pred_id") -> DataFrame:
    """Pearson r of (y, p) and Spearman r (Pearson of tie-averaged ranks)."""
    pearson = errors.groupBy(*group_cols).agg(
        correlation("y", "p").alias("pearson_r"), F.count(F.lit(1)).alias("_n")
    )
    ry = average_ranks(errors, "y", group_cols, "_ry", row_id).select(*group_cols, row_id, "_ry")
    rp = average_ranks(errors, "p", group_cols, "_rp", row_id).select(*group_cols, row_id, "_rp")
    ranks = join_null_safe(ry, rp, [*group_cols, row_id])
    spearman = ranks.groupBy(*group_cols).agg(correlation("_ry", "_rp").alias("spearman_r"))
    out = join_null_safe(pearson, spearman, group_cols, "left")
    ok = F.col("_n") >= 2
    return out.select(*group_cols, F.when(ok, F.col("pearson_r")).alias("pearson_r"), F.when(ok, F.col("spearman_r")).alias("spearman_r"))


def legacy_metrics(errors: DataFrame, group_cols: list[str] = RUN) -> DataFrame:
    y, e = F.col("y"), F.col("error")
    return errors.groupBy(*group_cols).agg(
        F.avg(F.abs(e)).alias("mae"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        r2_expr().alias("r2"),
        (100.0 * F.avg(F.when(y != 0, F.abs(e) / F.abs(y)))).alias("mape"),
        F.stddev_pop(e).alias("std_residuals"),
        F.max(F.abs(e)).alias("max_error"),
    )


def residual_summary(errors: DataFrame, group_cols: list[str] = RUN) -> DataFrame:
    e, ae = F.col("error"), F.col("abs_error")
    base = errors.groupBy(*group_cols).agg(
        F.avg(e).alias("mean_residual"),
        F.stddev_samp(e).alias("std_residual"),
        F.max(ae).alias("max_abs"),
        (100.0 * F.avg((ae < 0.5).cast("double"))).alias("within_0_5"),
        (100.0 * F.avg((ae < 1.0).cast("double"))).alias("within_1"),
        F.least(F.greatest(F.lit(100.0) / (F.lit(1.0) + F.var_pop(e)), F.lit(0.0)), F.lit(100.0)).alias("reliability"),
    )
    p95 = exact_quantiles(errors, "abs_error", [0.95], group_cols, names=["p95_abs"])
    out = join_null_safe(base, p95, group_cols, "left")
    return out.select(*group_cols, "mean_residual", "std_residual", "p95_abs", "max_abs", "within_0_5", "within_1", "reliability")


def run_scores(errors: DataFrame, group_cols: list[str] = RUN) -> DataFrame:
    e = F.col("error")
    return errors.groupBy(*group_cols).agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"))


def seed_summary(errors: DataFrame) -> DataFrame:
    """Across seeds of each model: runs, mean and sample std of MAE and RMSE."""
    return run_scores(errors).groupBy("model").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("mae").alias("mae_mean"),
        F.stddev_samp("mae").alias("mae_std"),
        F.avg("rmse").alias("rmse_mean"),
        F.stddev_samp("rmse").alias("rmse_std"),
    )


def improvement_vs_baseline(errors: DataFrame, baseline_model: str = "ridge") -> DataFrame:
    """Percent MAE and RMSE improvement of every run over the baseline run (lowest seed)."""
    runs = run_scores(errors)
    base = (
        runs.filter(F.col("model") == baseline_model)
        .groupBy()
        .agg(F.min_by(F.struct("mae", "rmse"), "seed").alias("_b"))
        .select(F.col("_b.mae").alias("_bmae"), F.col("_b.rmse").alias("_brmse"))
    )
    # One row (or none): attach it as two scalar columns without a join.
    row = base.collect()
    bmae, brmse = (row[0][0], row[0][1]) if row and row[0][0] is not None else (None, None)

    def pct(col: str, b):
        if b is None:
            return F.lit(0.0)
        return F.round(100.0 * F.try_divide(F.lit(b) - F.col(col), F.lit(b)), 2)

    return runs.select("model", "seed", "mae", "rmse", pct("mae", bmae).alias("mae_improvement_pct"), pct("rmse", brmse).alias("rmse_improvement_pct"))


def best_runs(errors: DataFrame, subset: tuple[str, ...] = ("boosted_trees", "random_forest")) -> DataFrame:
    """Lowest-MAE run overall and within ``subset``; ties: smaller model name, then seed."""
    runs = run_scores(errors)
    order = F.struct("mae", "model", "seed")

    def best(df: DataFrame, scope: str) -> DataFrame:
        return df.groupBy().agg(F.min(order).alias("_b")).filter(F.col("_b").isNotNull()).select(
            F.lit(scope).alias("scope"), F.col("_b.model").alias("model"), F.col("_b.seed").alias("seed"), F.col("_b.mae").alias("mae")
        )

    return best(runs, "all").unionByName(best(runs.filter(F.col("model").isin(*subset)), "subset"))


def approx_percentiles(errors: DataFrame, group_cols: list[str] = RUN, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of |e| with a mergeable sketch (rank error <= n / accuracy)."""
    q = F.percentile_approx("abs_error", [0.5, 0.9, 0.99], accuracy)
    return errors.groupBy(*group_cols).agg(q.alias("_q")).select(
        *group_cols, F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def grouped_error_stats(errors: DataFrame, keys: list[str]) -> DataFrame:
    """n, MAE, sample std of |e|, RMSE and R2 per key set."""
    return errors.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("abs_error").alias("mae"),
        F.stddev_samp("abs_error").alias("std"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        r2_expr("error", "y_true").alias("r2"),
    )


def rank_within(df: DataFrame, part: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """1-based row number per group over an already aggregated (small) table."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*part).orderBy(*order)))
