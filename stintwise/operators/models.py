"""Regressors, time-fold search and early stopping.

Feature preparation (median imputation and standardisation with training
statistics) is plain column arithmetic; estimators are Spark ML but for
the random forest, which :mod:`stintwise.operators.forest` grows.  Ridge
uses the normal-equation solver with the penalty rescaled to Spark's
objective, so it solves exactly min sum (y - c - x.b)^2 + alpha |b|^2.
"""

from __future__ import annotations

import random
from dataclasses import asdict, dataclass, field
from itertools import combinations, product

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stintwise.operators.fitted import preprocessing_stats
from stintwise.operators.forest import RandomForestModel, RandomForestRegressor


@dataclass
class Standardiser:
    """Median imputation then (x - mean) / scale, statistics fitted on training rows."""

    features: list[str]
    stats: dict[str, tuple[float | None, float | None, float | None]]

    @classmethod
    def fit(cls, train: DataFrame, features: list[str]) -> "Standardiser":
        rows = preprocessing_stats(train, features).collect()
        return cls(features, {r["feature"]: (r["median"], r["mean"], r["scale"]) for r in rows})

    def columns(self) -> list[Column]:
        out = []
        for f in self.features:
            med, mean, scale = self.stats[f]
            x = F.coalesce(F.col(f).cast("double"), F.lit(med).cast("double"))
            out.append(((x - F.lit(mean if mean is not None else 0.0)) / F.lit(scale if scale else 1.0)).alias(f))
        return out

    def transform(self, df: DataFrame, keep: list[str]) -> DataFrame:
        return df.select(*keep, *self.columns())


def with_interactions(df: DataFrame, features: list[str], degree: int = 1) -> tuple[DataFrame, list[str]]:
    """Add pairwise products (no squares) for degree 2."""
    if degree < 2:
        return df, list(features)
    names = list(features)
    cols = {}
    for a, b in combinations(features, 2):
        cols[f"{a}*{b}"] = F.col(a) * F.col(b)
        names.append(f"{a}*{b}")
    return df.withColumns(cols), names


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def ridge(label: str, alpha: float, n_rows: int, label_std: float) -> LinearRegression:
    """Ridge with penalty alpha on sum of squares (Spark scales its penalty by n and the label's std)."""
    reg = alpha / max(n_rows, 1) * (label_std if label_std else 1.0)
    return LinearRegression(labelCol=label, regParam=reg, elasticNetParam=0.0, standardization=False, solver="normal")


def least_squares(label: str) -> LinearRegression:
    """Unpenalised linear regression: the normal equations, solved distributed by Spark ML."""
    return LinearRegression(labelCol=label, regParam=0.0, elasticNetParam=0.0, standardization=False, solver="auto")


def lasso(label: str, alpha: float = 0.001) -> LinearRegression:
    return LinearRegression(labelCol=label, regParam=alpha, elasticNetParam=1.0, standardization=False, maxIter=500, tol=1e-9)


def random_forest(label: str, seed: int = 42, num_trees: int = 200, max_depth: int = 30) -> RandomForestRegressor:
    """Forest of deep trees, each grown on laps drawn with replacement; a node chooses among a third of the inputs."""
    return RandomForestRegressor(labelCol=label, numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed)


def settings(estimator: Estimator | RandomForestRegressor) -> dict:
    """Parameters that an estimator fits with, by name."""
    return asdict(estimator) if isinstance(estimator, RandomForestRegressor) else {p.name: v for p, v in estimator.extractParamMap().items()}


BOOSTED_DEFAULTS = dict(maxIter=600, maxDepth=6, stepSize=0.05, subsamplingRate=0.8, featureSubsetStrategy="0.8", minInstancesPerNode=3)


def boosted_trees(label: str, seed: int = 42, **params) -> GBTRegressor:
    p = {**BOOSTED_DEFAULTS, **params}
    return GBTRegressor(labelCol=label, seed=seed, maxBins=64, **p)


def predict(model: Model | RandomForestModel, df: DataFrame, keep: list[str]) -> DataFrame:
    return model.transform(df).select(*keep, F.col("prediction").cast("double").alias("prediction"))


def mae_of(pred: DataFrame, label: str) -> float:
    return pred.agg(F.avg(F.abs(F.col("prediction") - F.col(label)))).collect()[0][0]


def early_stopping_iterations(
    make: callable,
    train: DataFrame,
    val: DataFrame,
    *,
    patience: int = 50,
    max_trees: int = 2000,
    start: int = 600,
) -> tuple[int, list[float]]:
    """Best tree count by validation MAE with ``patience`` rounds of no improvement.

    Boosting with a fixed seed is prefix-stable (the first k trees do not
    depend on the total), so the curve is grown by doubling the tree count
    until it holds the first ``patience`` rounds in a row without improvement,
    where training stops, or ``max_trees`` is reached.
    """
    n = min(start, max_trees)
    while True:
        model = make(maxIter=n).fit(train)
        curve = list(model.evaluateEachIteration(val, "absolute"))
        best = 0
        for i, mae in enumerate(curve):
            if mae < curve[best]:
                best = i
            elif i - best >= patience:
                return best + 1, curve[: i + 1]
        if n >= max_trees:
            return best + 1, curve
        n = min(2 * n, max_trees)


@dataclass
class SearchResult:
    params: dict
    mean_mae: float
    fold_mae: list[float] = field(default_factory=list)


def candidates(grid: dict[str, list], mode: str = "fast", n_iter: int | None = None, seed: int = 42) -> list[dict]:
    """Full grid, or up to ``n_iter`` (default min(12, sum of list lengths)) random candidates."""
    keys = sorted(grid)
    full = [dict(zip(keys, vals)) for vals in product(*[grid[k] for k in keys])]
    if mode == "full":
        return full
    k = n_iter or min(12, sum(len(v) for v in grid.values()))
    rng = random.Random(seed)
    return full if k >= len(full) else rng.sample(full, k)


def time_fold_search(
    folded: DataFrame,
    prepare: callable,
    fit_score: callable,
    grid: dict[str, list],
    *,
    mode: str = "fast",
    k: int = 4,
    n_iter: int | None = None,
    seed: int = 42,
) -> list[SearchResult]:
    """Score each candidate by mean MAE over the expanding time folds.

    ``folded`` carries ``position`` and ``test_fold``; fold f trains on all
    positions before its test range.  ``prepare(train, test)`` runs once per
    fold and may learn from the fold's training rows only; ``fit_score(params,
    prepared)`` returns the test MAE.
    """
    bounds = folded.filter(F.col("test_fold").isNotNull()).groupBy("test_fold").agg(F.min("position").alias("start")).collect()
    starts = {r["test_fold"]: r["start"] for r in bounds}
    results = [SearchResult(params, float("nan")) for params in candidates(grid, mode, n_iter, seed)]
    for f in range(1, k + 1):
        if f in starts:
            fold = prepare(folded.filter(F.col("position") < starts[f]), folded.filter(F.col("test_fold") == f))
            for r in results:
                r.fold_mae.append(fit_score(r.params, fold))
                r.mean_mae = sum(r.fold_mae) / len(r.fold_mae)
    return sorted(results, key=lambda r: r.mean_mae)

