"""Logistic models by the group: many of them in one pass per step, kept with their scaling.

A model minimises the summed log-loss plus half the squared weight norm over ``C``, intercept unpenalised, on
features scaled by the mean and population deviation of its own training rows.  That optimum is unique, so
it doesn't matter how it is reached: here by Newton's method.

* ``fit_logistic_groups`` -- a few groups, each of any size and allowed to overlap: every step is one grouped
  aggregate over all rows, which leaves one small row of sums per group for the driver to solve.
* ``fit_logistic_series`` -- any number of groups that each fit a task, such as price series: every group is
  solved where its rows are.

Both return one row per group: (*by, n_train, intercept, weights, means, deviations), a table that can be
written, read again later, and applied to any rows by ``score_logistic``.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODEL_COLUMNS = "n_train bigint, intercept double, weights array<double>, means array<double>, deviations array<double>"
MAX_STEPS = 100
#: A step that changes no weight by more than this ends the fit; Newton steps then leave an error near its square.
TOLERANCE = 1e-7


def _solve(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(hessian, gradient, rcond=None)[0]


class _Newton:
    """One model's way to its optimum; a step that makes the loss worse is halved."""

    def __init__(self, size: int, c: float):
        self.penalty = np.append(np.full(size, 1.0 / c), 0.0)
        self.at = np.zeros(size + 1)
        self.best, self.best_loss = self.at, np.inf
        self.done = False

    def step(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Move on from ``at``, where the unpenalised sums are as given."""
        loss += float(self.penalty @ self.at**2) / 2
        if loss > self.best_loss + 1e-9 * abs(self.best_loss):
            ahead = (self.best + self.at) / 2
        else:
            self.best, self.best_loss = self.at, loss
            ahead = self.at - _solve(gradient + self.penalty * self.at, hessian + np.diag(self.penalty))
        self.done = bool(np.abs(ahead - self.best).max() <= TOLERANCE * max(1.0, np.abs(ahead).max()))
        self.at = ahead


def _scaled(features: Sequence[str]) -> list[Column]:
    return [(F.col(f) - F.col("means")[i]) / F.col("deviations")[i] for i, f in enumerate(features)] + [F.lit(1.0)]


def _dot(values: Sequence[Column], weights: Column) -> Column:
    return sum((v * weights[i] for i, v in enumerate(values[1:], 1)), values[0] * weights[0])


def fit_logistic_groups(
    train: DataFrame, features: Sequence[str], by: Sequence[str], label: str = "label", c: float = 1.0, rescale: bool = True
) -> DataFrame:
    """One model per group of ``by``; groups that lack label 0 or label 1 get none.

    Without ``rescale`` the features are taken as they are.

    The groups' statistics pass through the driver, so there should be few of them; their rows don't.  Every
    step reads ``train`` again, so persist the rows that it is made from.
    """
    spark, size = train.sparkSession, len(features)
    train = train.select(*by, *features, F.col(label).cast("double").alias("y"))
    wide = lambda name, columns: F.array(*columns).alias(name)
    spread = lambda f: F.when(F.stddev_pop(f) > 0, F.stddev_pop(f)).otherwise(1.0)
    found = train.groupBy(*by).agg(
        F.count("*").alias("n_train"), F.sum("y").alias("ups"),
        wide("means", [F.avg(f) if rescale else F.lit(0.0) for f in features]),
        wide("deviations", [spread(f) if rescale else F.lit(1.0) for f in features]),
    ).where("ups > 0 and ups < n_train").collect()
    groups = {tuple(row[b] for b in by): row for row in found}
    fits = {key: _Newton(size, c) for key in groups}
    keys = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in train.select(*by).schema)
    schema = f"{keys}means array<double>, deviations array<double>, at array<double>"
    x = [F.col(f"x{i}") for i in range(size + 1)]
    pairs = [(i, j) for i in range(size + 1) for j in range(i, size + 1)]
    for _ in range(MAX_STEPS):
        open_ = {key: fit for key, fit in fits.items() if not fit.done}
        if not open_:
            break
        now = spark.createDataFrame(
            [(*key, groups[key]["means"], groups[key]["deviations"], fit.at.tolist()) for key, fit in open_.items()], schema
        )
        # One row per model is broadcast: as many as there are groups, whatever the table's size.
        rows = train.join(F.broadcast(now), list(by)) if by else train.crossJoin(F.broadcast(now))
        rows = rows.select(*by, "y", "at", *[v.alias(f"x{i}") for i, v in enumerate(_scaled(features))])
        rows = rows.withColumn("margin", _dot(x, F.col("at"))).withColumn("p", 1 / (1 + F.exp(-F.col("margin"))))
        loss = F.greatest("margin", F.lit(0.0)) - F.col("y") * F.col("margin") + F.log1p(F.exp(-F.abs("margin")))
        bend = F.col("p") * (1 - F.col("p"))
        sums = rows.groupBy(*by).agg(
            F.sum(loss).alias("loss"),
            wide("gradient", [F.sum((F.col("p") - F.col("y")) * v) for v in x]),
            wide("hessian", [F.sum(bend * x[i] * x[j]) for i, j in pairs]),
        )
        for row in sums.collect():
            hessian = np.zeros((size + 1, size + 1))
            for (i, j), value in zip(pairs, row["hessian"]):
                hessian[i, j] = hessian[j, i] = value
            fits[tuple(row[b] for b in by)].step(row["loss"], np.array(row["gradient"]), hessian)
    models = [
        (*key, row["n_train"], float(fits[key].at[-1]), fits[key].at[:-1].tolist(), row["means"], row["deviations"])
        for key, row in groups.items()
    ]
    return spark.createDataFrame(models, keys + MODEL_COLUMNS)


def _fit_one(x: np.ndarray, y: np.ndarray, c: float) -> tuple[float, list, list, list]:
    means, deviations = x.mean(axis=0), x.std(axis=0)
    deviations[deviations == 0] = 1.0
    x = np.column_stack([(x - means) / deviations, np.ones(len(x))])
    fit = _Newton(x.shape[1] - 1, c)
    for _ in range(MAX_STEPS):
        margin = x @ fit.at
        p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
        loss = float(np.sum(np.logaddexp(0, margin) - y * margin))
        fit.step(loss, x.T @ (p - y), (x * (p * (1 - p))[:, None]).T @ x)
        if fit.done:
            break
    return float(fit.at[-1]), fit.at[:-1].tolist(), means.tolist(), deviations.tolist()


def fit_logistic_series(
    train: DataFrame, features: Sequence[str], by: str, label: str = "label", c: float = 1.0
) -> DataFrame:
    """One model per value of ``by``, each fitted in one task; values that lack label 0 or label 1 get none."""
    features = list(features)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        y = rows[label].to_numpy(float)
        if y.min() == y.max():
            return pd.DataFrame()
        order = np.lexsort(rows[features].to_numpy(float).T)  # sums don't depend on how the rows arrive
        fitted = _fit_one(rows[features].to_numpy(float)[order], y[order], c)
        return pd.DataFrame([(rows[by].iloc[0], len(rows), *fitted)], columns=names)

    schema = f"`{by}` {train.schema[by].dataType.simpleString()}, {MODEL_COLUMNS}"
    names = [by, "n_train", "intercept", "weights", "means", "deviations"]
    return train.select(by, *features, label).groupBy(by).applyInPandas(fit, schema)


def score_logistic(rows: DataFrame, models: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """``rows`` with ``n_train`` and ``p_up``, the probability of label 1; null if one of the features is.

    Rows of groups without a model are left out.
    """
    scored = rows.join(models, list(by)) if by else rows.crossJoin(F.broadcast(models))
    margin = _dot(_scaled(features)[:-1], F.col("weights")) + F.col("intercept")
    return scored.select(*rows.columns, "n_train", (1 / (1 + F.exp(-margin))).alias("p_up"))
