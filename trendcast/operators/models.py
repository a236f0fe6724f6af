"""Direction classifiers: fitting on training rows, scoring probabilities, calling classes.

One model is fitted across all symbols by a distributed MLlib job: executors
compute gradient or split statistics over their partitions, the driver only
steps the optimiser with a handful of numbers.  Scored rows keep their keys, so
no positional alignment is ever needed.

* ``fit_logistic``      -- L2-penalised logistic regression (sum of log-losses
                           plus half the squared weight norm, C = 1, intercept
                           unpenalised): ``regParam = 1 / (C * n_train)`` without
                           MLlib's internal standardisation.
* ``fit_tree_model``    -- forests and boosted trees, grown by the executors.
* ``knn_direction``     -- exact k nearest neighbours within each symbol, as a
                           co-grouped search: a symbol's rows are bounded by its
                           trading days, so the distance matrix of a symbol is
                           small and never materialised as rows.
* ``fit_kernel_svm``    -- radial-kernel SVM approximated by random Fourier
                           features (Rahimi and Recht, 2007) and a linear SVM (see ``operators.hinge``),
                           with Platt (1999) scaling fitted on out-of-fold margins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.operators.hinge import NONE, FourierSums, fit_hinge, held_out_margins, pack_rows
from trendcast.operators.trees import TreeEnsemble, TreeSettings, fit_trees, score_trees, take_samples

VECTOR = "_features"
SEED = 42
#: Rows of a task in fits of many short steps, where starting tasks costs more than their work.
ROWS_PER_TASK = 20_000


def assemble(df: DataFrame, features: Sequence[str], out: str = VECTOR) -> DataFrame:
    """Add the feature vector column the estimators read."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error").transform(df)


def count_training_rows(train: DataFrame) -> int:
    """Number of training rows; fails clearly when there are none."""
    n = train.count()
    if n == 0:
        raise ValueError("no training rows remain: every symbol's complete rows fall in the test holdout")
    return n


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    c: float = 1.0,
    label: str = "label",
    n_train: int | None = None,
    max_iter: int = 1000,
    tol: float = 1e-12,
) -> Model:
    """Binary logistic regression minimising ``C * sum(log-loss) + |w|^2 / 2``."""
    n = n_train if n_train is not None else count_training_rows(train)
    lr = LogisticRegression(
        featuresCol=VECTOR,
        labelCol=label,
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return lr.fit(assemble(train, features))


@dataclass
class TreeModel:
    """A forest or boosted trees that score by named feature columns."""

    features: tuple[str, ...]
    ensemble: TreeEnsemble

    def score(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add ``p_up`` and ``prediction``; without a ``threshold`` a tie is called 0."""
        scored = score_trees(df, feature_array(self.features), self.ensemble)
        up = F.col("p_up") > 0.5 if threshold is None else F.col("p_up") >= threshold
        return scored.withColumn("prediction", F.when(up, 1).otherwise(0))


def feature_array(features: Sequence[str]) -> Column:
    return F.array(*[F.col(f).cast("double") for f in features])


def fit_tree_model(train: DataFrame, features: Sequence[str], settings: TreeSettings) -> TreeModel:
    """Trees grown on the executors from a bounded sample of ``train`` (see ``operators.trees``)."""
    samples = take_samples(train.withColumn("_all", F.lit(0)), feature_array(features), "_all")
    return TreeModel(tuple(features), fit_trees(train.sparkSession, samples, {0: (0, settings)})[0])


def score(model: Model, df: DataFrame, features: Sequence[str], threshold: float | None = None) -> DataFrame:
    """Add ``p_up`` (probability of label 1) and ``prediction``.

    With a ``threshold`` the prediction is ``p_up >= threshold``; without one it
    is the model's most probable class (0 on a tie).
    """
    out = model.transform(assemble(df, features))
    p_up = vector_to_array("probability")[1]
    if threshold is None:
        pred = F.col("prediction").cast("int")
    else:
        pred = F.when(p_up >= F.lit(threshold), 1).otherwise(0)
    return out.select(*df.columns, p_up.alias("p_up"), pred.alias("prediction"))


def logistic_terms(model: Model, features: Sequence[str]) -> list[tuple[str, float]]:
    """The fitted weights by feature name, then the intercept."""
    weights = [float(w) for w in model.coefficients.toArray()]
    return list(zip(features, weights)) + [("intercept", float(model.intercept))]


# ---------------------------------------------------------------------------
# k nearest neighbours within a symbol


def _knn_scores(features: Sequence[str], k: int, key: str, order: str):
    def run(_key, test: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({key: test[key], order: test[order]})
        if test.empty:
            return out.assign(p_up=pd.Series(dtype="float64"))
        if train.empty:
            return out.assign(p_up=np.nan)
        train = train.sort_values(order, kind="stable")
        x_tr = train[list(features)].to_numpy(dtype="float64")
        x_te = test[list(features)].to_numpy(dtype="float64")
        labels = train["label"].to_numpy(dtype="float64")
        diff = x_te[:, None, :] - x_tr[None, :, :]
        dist = np.zeros(diff.shape[:2])
        for j in range(diff.shape[2]):
            dist = dist + diff[:, :, j] * diff[:, :, j]
        # Stable sort on distance keeps the earlier date first among equal distances.
        nearest = np.argsort(dist, axis=1, kind="stable")[:, :k]
        return out.assign(p_up=labels[nearest].mean(axis=1))

    return run


def knn_direction(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    k: int = 5,
    key: str = "symbol",
    order: str = "date",
) -> DataFrame:
    """``p_up`` of each test row: share of label 1 among its ``k`` nearest training rows.

    Neighbours come from the same ``key`` (symbol), by Euclidean distance over
    ``features``; equal distances go to the earlier date.  NULL when the symbol
    has no training rows.  Test and training rows are co-grouped by symbol and
    each group is searched with NumPy; no pair rows are produced.
    """
    cols = [key, order, *features]
    schema = f"{key} string, {order} date, p_up double"
    # Fresh aliases give each side its own attributes: both sides usually come
    # from one holdout table, and a co-group of a table with itself is ambiguous.
    left = test.select(*[F.col(c).alias(c) for c in cols])
    right = train.select(*[F.col(c).alias(c) for c in (*cols, "label")])
    return left.groupBy(key).cogroup(right.groupBy(key)).applyInPandas(
        _knn_scores(features, k, key, order), schema
    )


# ---------------------------------------------------------------------------
# Radial-kernel SVM through random Fourier features


@dataclass
class KernelSvm:
    """A fitted approximate radial-kernel SVM with Platt-scaled probabilities."""

    features: tuple[str, ...]
    weights: np.ndarray
    offsets: np.ndarray
    svm: np.ndarray
    slope: float
    intercept: float

    def margin(self) -> Column:
        """Signed distance to the boundary; ``svm`` holds a weight per Fourier feature, then the intercept."""
        svm = self.svm

        @F.arrow_udf("double")
        def dot(x: pa.Array) -> pa.Array:
            return pa.array(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(svm) - 1) @ svm[:-1] + svm[-1])

        return dot(fourier_features(self.features, self.weights, self.offsets))

    def score(self, df: DataFrame, threshold: float | None = None) -> DataFrame:
        """Add ``p_up`` and ``prediction``."""
        p_up = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(self.slope) * self.margin() + F.lit(self.intercept))))
        scored = df.select("*", p_up.alias("p_up"))
        up = F.col("p_up") >= F.lit(0.5 if threshold is None else threshold)
        return scored.withColumn("prediction", F.when(up, 1).otherwise(0))


def fourier_features(features: Sequence[str], weights: np.ndarray, offsets: np.ndarray) -> Column:
    """``sqrt(2 / D) * cos(W x + b)`` as an array column: one matrix product per Arrow batch."""
    size = weights.shape[1]

    @F.arrow_udf("array<double>")
    def embed(x: pa.Array) -> pa.Array:
        rows = x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(weights))
        mapped = math.sqrt(2.0 / size) * np.cos(rows @ weights + offsets)
        return pa.ListArray.from_arrays(np.arange(len(x) + 1, dtype=np.int32) * size, mapped.ravel())

    return embed(feature_array(features))


def _scale_gamma(train: DataFrame, features: Sequence[str]) -> float:
    """``1 / (p * var(X))`` over all entries of the training matrix."""
    p = len(features)
    sums = train.agg(
        *[F.sum(F.col(f)).alias(f"s{j}") for j, f in enumerate(features)],
        *[F.sum(F.col(f) * F.col(f)).alias(f"q{j}") for j, f in enumerate(features)],
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = sums["n"] * p
    mean = sum(sums[f"s{j}"] for j in range(p)) / n
    var = sum(sums[f"q{j}"] for j in range(p)) / n - mean * mean
    return 1.0 / (p * var) if var > 0 else 1.0


def fit_kernel_svm(
    train: DataFrame,
    features: Sequence[str],
    c: float = 1.0,
    components: int = 256,
    folds: int = 5,
    label: str = "label",
    seed: int = SEED,
) -> KernelSvm:
    """Fit the approximate kernel SVM and its probability calibration.

    ``gamma`` follows the ``1 / (p * var(X))`` rule.  Each of ``folds`` hash
    folds of the training rows gets margins from an SVM fitted on the others;
    a one-feature logistic regression on those margins is the Platt sigmoid.
    The final SVM is fitted on all training rows.
    """
    features = tuple(features)
    n = count_training_rows(train)
    gamma = _scale_gamma(train, features)
    rng = np.random.default_rng(seed)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(len(features), components))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=components)
    fold = F.pmod(F.xxhash64(*[F.col(c_) for c_ in ("symbol", "date")]), F.lit(folds))
    blocks = pack_rows(train, features, F.col(label), fold).repartition(n // ROWS_PER_TASK + 1).persist()
    sums = FourierSums(weights, offsets)
    try:
        final = fit_hinge(blocks, sums, [NONE], c)[0]
        sizes = dict(train.groupBy(fold).count().collect())
        held_out = [part for part, rows in sorted(sizes.items()) if rows < n]
        slope, intercept = 1.0, 0.0
        if held_out:
            models = dict(zip(held_out, fit_hinge(blocks, sums, held_out, c, start=final)))
            margins = held_out_margins(blocks, sums, models).select("label", array_to_vector(F.array("margin")).alias("margin"))
            platt = LogisticRegression(featuresCol="margin", labelCol="label", regParam=0.0, maxIter=100).fit(margins)
            slope, intercept = float(platt.coefficients[0]), float(platt.intercept)
    finally:
        blocks.unpersist()
    return KernelSvm(features, weights, offsets, final, slope, intercept)
