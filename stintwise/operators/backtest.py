"""Ridge regression refitted before every step of a replay, from sums instead of repeated fits.

A fit needs only sums of products of inputs and label.  Each step's rows are summed once, and the sums of
all earlier steps add up to the system of the next fit.  Missing inputs are filled with a median that
changes from fit to fit, so present values and missing-value flags are summed apart and the median is
put in when solving.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stintwise.operators.ordinal import checkpointed
from stintwise.operators.running import earlier_order_statistics


def _products(rows: DataFrame, features: list[str], label: str) -> DataFrame:
    """Per step, the sums of all pairwise products of (1, label, values, missing flags) as rows (step, item, total)."""

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            x = batch[features].to_numpy(dtype=float)
            gone = np.isnan(x)
            z = np.column_stack([np.ones(len(x)), batch[label].to_numpy(dtype=float), np.where(gone, 0.0, x), gone])
            for step, at in batch.groupby("step").indices.items():
                totals[step] = totals.get(step, 0.0) + z[at].T @ z[at]
        for step, total in totals.items():
            yield pd.DataFrame({"step": step, "item": np.arange(total.size), "total": total.ravel()})

    partial = rows.select("step", label, *features).mapInPandas(summed, "step long, item int, total double")
    return partial.groupBy("step", "item").agg(F.sum("total").alias("total"))


def _solver(features: list[str], alpha: float):
    """Solves one step's system; features without any earlier value keep a weight of 0."""
    p = len(features)

    def solve(sums: pd.DataFrame, medians: pd.DataFrame) -> pd.DataFrame:
        z = sums.sort_values("item")["total"].to_numpy().reshape(2 + 2 * p, 2 + 2 * p)
        known = medians.groupby("feature")["x"].mean()  # of the two middle values
        fill = np.array([known.get(f, np.nan) for f in features])
        used = ~np.isnan(fill)
        fill = np.where(used, fill, 0.0)
        # Filled inputs are value + median * flag, which is linear in what was summed.
        to_inputs = np.zeros((2 + p, 2 + 2 * p))
        to_inputs[: 2 + p, : 2 + p] = np.eye(2 + p)
        to_inputs[2:, 2 + p :] = np.diag(fill)
        g = to_inputs @ z @ to_inputs.T
        n, mean = g[0, 0], g[0] / g[0, 0]
        spread = g / n - np.outer(mean, mean)
        scale = np.sqrt(np.clip(np.diag(spread)[2:], 0.0, None))
        varied = used & (scale > 1e-9 * np.maximum(1.0, np.abs(mean[2:])))
        scale = np.where(varied, scale, 1.0)
        a = n * spread[2:, 2:][np.ix_(varied, varied)] / np.outer(scale[varied], scale[varied])
        b = n * spread[2:, 1][varied] / scale[varied]
        weights = np.zeros(p)
        weights[varied] = np.linalg.solve(a + alpha * np.eye(len(a)), b) / scale[varied]
        return pd.DataFrame({"step": [sums["step"].iloc[0]], "n_fit": [int(round(n))], "intercept": [mean[1] - weights @ mean[2:]], "weights": [weights], "fill": [fill]})

    return solve


def ridge_before_each_step(rows: DataFrame, features: list[str], label: str, *, alpha: float = 1.0) -> DataFrame:
    """Predict each step's rows by a ridge regression fitted on the rows of all earlier steps.

    ``rows`` has a whole-number ``step``, never null, and a label without nulls.  Inputs are filled with their median,
    then standardised, by the fitted rows.  Rows of the first step have nothing before them and are left out.
    Output: the columns of ``rows``, ``n_fit`` and ``prediction``.
    """
    value = {f: F.when(~F.isnan(f), F.col(f).cast("double")) for f in features}
    rows = checkpointed(rows.withColumns(value))
    long = rows.select("step", *features).unpivot(["step"], features, "feature", "x").filter("x IS NOT NULL")
    sizes = long.groupBy("step", "feature").agg(F.count(F.lit(1)).alias("n"))
    # Every step asks for the middle of each feature's earlier values, also where the step itself has none.
    steps = rows.select("step").distinct()
    marks = steps.select("step", F.explode(F.array(*map(F.lit, features))).alias("feature"), F.lit(0).cast("bigint").alias("n"))
    earlier = Window.partitionBy("feature").orderBy("step").rangeBetween(Window.unboundedPreceding, -1)
    before = sizes.unionByName(marks).select("step", "feature", "n", F.sum("n").over(earlier).alias("before")).filter("n = 0 AND before > 0")
    middle = F.explode(F.array(F.floor((F.col("before") + 1) / 2), F.floor(F.col("before") / 2) + 1))
    medians = earlier_order_statistics(long, "x", before.select("step", "feature", middle.alias("rank")), ["feature"])
    medians = medians.toDF(*medians.columns)  # new column identities, as the sums come from the same rows

    so_far = Window.partitionBy("item").orderBy("step").rowsBetween(Window.unboundedPreceding, -1)
    systems = _products(rows, features, label).select("step", "item", F.sum("total").over(so_far).alias("total")).filter("total IS NOT NULL")
    fits = systems.groupBy("step").cogroup(medians.groupBy("step")).applyInPandas(
        _solver(features, alpha), "step long, n_fit long, intercept double, weights array<double>, fill array<double>"
    )
    found = rows.join(fits, "step")
    parts = [F.coalesce(F.col(f), F.col("fill")[i]) * F.col("weights")[i] for i, f in enumerate(features)]
    return found.select(*rows.columns, "n_fit", sum(parts, F.col("intercept")).alias("prediction"))
