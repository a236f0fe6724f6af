"""Direction-forecast experiments: presets of one parameterised job.

An experiment builds complete feature rows (optionally from a start date,
filtered before the indicators), holds out each symbol's latest rows, scales
the model features (with training statistics, with all rows, or not at all),
fits one model across all symbols and scores the held-out rows.

The prepared rows are cached while the model is fitted and the test rows are
scored; the scored rows are then checkpointed to the session's shared
checkpoint folder, which cuts the lineage (a lost executor never re-runs the
fit) before the cache is released.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import holdout, metrics, models, scaling
from trendcast.operators.trees import TreeSettings
from trendcast.plans.features import FLAGSHIP_COLUMNS, FLAGSHIP_FEATURES, labelled_rows, search_holdout_rows
from trendcast.plans.prices import FLAGSHIP_START, load_prices, load_series
from trendcast.operators import series as series_ops
from trendcast.workspace import checkpoint_root, new_workspace

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Experiment:
    """One forecasting configuration."""

    name: str
    features: tuple[str, ...]
    columns: tuple[str, ...]
    model: str
    params: dict = field(default_factory=dict)
    start: dt.date | None = None
    scaling: str | None = None
    threshold: float | None = None
    n_test: int = 30


FLAGSHIP = Experiment(
    name="flagship",
    features=FLAGSHIP_FEATURES,
    columns=FLAGSHIP_COLUMNS,
    model="logistic",
    params={"c": 1.0},
    start=FLAGSHIP_START,
    scaling="train",
    threshold=0.44,
)

RECENT = Experiment(
    name="recent",
    features=("ret", "rsi_14", "above_sma_5", "sma_5", "sma_21"),
    columns=("ret", "sma_5", "sma_21", "rsi_14", "above_sma_5", "next_close", "label"),
    model="logistic",
    params={"c": 1.0},
    start=dt.date(2023, 1, 1),
    scaling="all",
    threshold=0.45,
)

FOREST_VOLUME = Experiment(
    name="forest_volume",
    features=("close", "volume", "sma_7", "sma_21", "volatility_7"),
    columns=("ret", "sma_7", "sma_21", "volatility_7", "next_close", "label"),
    model="forest",
    params={"trees": 100, "depth": None, "min_rows_to_split": 5},
)

FOREST_MOMENTUM = Experiment(
    name="forest_momentum",
    features=("close", "sma_7", "sma_21", "rsi_14", "momentum_5"),
    columns=("ret", "sma_7", "sma_21", "rsi_14", "momentum_5", "next_close", "label"),
    model="forest",
    params={"trees": 200, "depth": 10},
)

BOOSTED_LAGS = Experiment(
    name="boosted_lags",
    features=("ret_lag_1", "ret_lag_2", "rsi_14", "sma_ratio_21", "sma_7"),
    columns=("ret", "ret_lag_1", "ret_lag_2", "ret_lag_3", "sma_7", "sma_21", "rsi_14", "sma_ratio_21",
             "next_close", "label"),
    model="boosting",
    params={"trees": 100, "rate": 0.1, "depth": 3},
)


@dataclass
class ExperimentResult:
    """Scored test rows (``symbol, date, label, p_up, prediction``) and the fitted model."""

    experiment: Experiment
    scored: DataFrame
    model: object
    n_train: int
    model_features: tuple[str, ...]

    def accuracy(self) -> DataFrame:
        return metrics.accuracy(self.scored)

    def confusion_matrix(self) -> DataFrame:
        return metrics.confusion_matrix(self.scored, by=())

    def classification_report(self) -> DataFrame:
        return metrics.classification_report(self.scored, by=())


def split_rows(series_df: DataFrame, exp: Experiment) -> DataFrame:
    """Complete rows from the experiment's start with the holdout split."""
    return holdout.holdout_split(labelled_rows(series_df, exp.columns, exp.start), exp.n_test)


def scale_rows(split: DataFrame, exp: Experiment) -> tuple[DataFrame, tuple[str, ...]]:
    """The experiment's scaling of its model features, and the names of the columns to fit on."""
    if exp.scaling == "train":
        return scaling.standardize_train(split, exp.features), tuple(f"z_{f}" for f in exp.features)
    if exp.scaling == "all":
        return scaling.standardize_all(split, exp.features), tuple(f"z_{f}" for f in exp.features)
    return split, exp.features


def prepare(series_df: DataFrame, exp: Experiment) -> tuple[DataFrame, tuple[str, ...]]:
    """Complete rows from the start, the holdout split, and the scaled model features."""
    return scale_rows(split_rows(series_df, exp), exp)


def fit_model(train: DataFrame, features: Sequence[str], model: str, params: dict, n_train: int):
    if model == "logistic":
        return models.fit_logistic(train, features, c=params.get("c") or 1.0, n_train=n_train)
    if model in ("forest", "boosting"):
        return models.fit_tree_model(train, features, TreeSettings(model, **params))
    if model == "svm":
        return models.fit_kernel_svm(train, features, c=params.get("c") or 1.0)
    raise ValueError(f"unknown model {model!r}")


def score_model(fitted, test: DataFrame, features: Sequence[str], threshold: float | None) -> DataFrame:
    if isinstance(fitted, (models.KernelSvm, models.TreeModel)):
        return fitted.score(test, threshold)
    return models.score(fitted, test, features, threshold)


def run_experiment(series_df: DataFrame, exp: Experiment) -> ExperimentResult:
    """Fit the experiment's model on its training rows and score its test rows."""
    spark = series_df.sparkSession
    checkpoint_root(spark)
    # The split rows feed both the scaling statistics and the scaled rows; caching
    # them computes the indicator windows once.
    split = split_rows(series_df, exp).persist(StorageLevel.MEMORY_AND_DISK)
    prepared, model_features = scale_rows(split, exp)
    prepared = prepared.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = prepared.where(F.col("split") == "train")
        test = prepared.where(F.col("split") == "test")
        n_train = models.count_training_rows(train)
        fitted = fit_model(train, model_features, exp.model, exp.params, n_train)
        scored = score_model(fitted, test, model_features, exp.threshold).select(
            "symbol", "date", "label", "p_up", "prediction"
        )
        scored = scored.checkpoint(eager=True)
    finally:
        prepared.unpersist()
        split.unpersist()
    return ExperimentResult(exp, scored, fitted, n_train, model_features)


def _log_report(result: ExperimentResult) -> None:
    acc = result.accuracy().first()
    log.info("%s: %d training rows, test accuracy %s", result.experiment.name, result.n_train,
             None if acc is None else acc["accuracy"])
    for row in result.confusion_matrix().collect():
        log.info("%s confusion: label=%s prediction=%s n=%s", result.experiment.name, row["label"],
                 row["prediction"], row["n"])
    for row in result.classification_report().collect():
        log.info("%s report: %s", result.experiment.name, row.asDict())


def forecast_logistic_result(spark: SparkSession, table_dir: str, report: bool = True) -> ExperimentResult:
    """The flagship experiment: logistic regression on five scaled features from 2020 on."""
    prices = series_ops.since(load_prices(spark, table_dir), FLAGSHIP.start)
    result = run_experiment(series_ops.price_series(prices), replace(FLAGSHIP, start=None))
    result = ExperimentResult(FLAGSHIP, result.scored, result.model, result.n_train, result.model_features)
    if report:
        _log_report(result)
    return result


def forecast_logistic(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Flagship: one pooled logistic model from 2020 on, latest 30 rows per symbol called at 0.44.

    The tables ``accuracy``, ``confusion_matrix`` and ``classification_report`` are written below
    ``output``, or a fresh folder under the session's checkpoint root.
    """
    result = forecast_logistic_result(spark, table_dir, report=False)
    folder = (output or new_workspace(spark, "forecast_logistic")).rstrip("/")
    for name in ("accuracy", "confusion_matrix", "classification_report"):
        getattr(result, name)().write.parquet(f"{folder}/{name}")
    return result.scored


def logistic_coefficients(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship model's fitted weights per scaled feature, the intercept, and the training row count."""
    result = forecast_logistic_result(spark, table_dir, report=False)
    terms = models.logistic_terms(result.model, FLAGSHIP.features)
    return spark.createDataFrame(
        [(t, c, result.n_train) for t, c in terms], "term string, coefficient double, n_train bigint"
    )


def forecast_recent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Recent-history logistic model from 2023 on with a trend flag, scaled on all rows, called at 0.45."""
    prices = series_ops.since(load_prices(spark, table_dir), RECENT.start)
    result = run_experiment(series_ops.price_series(prices), replace(RECENT, start=None))
    return result.scored


def forecast_forest_volume(spark: SparkSession, table_dir: str) -> DataFrame:
    """100-tree forest on price, volume, averages and volatility over all history."""
    scored = run_experiment(load_series(spark, table_dir), FOREST_VOLUME).scored
    return scored.select("symbol", "date", "label", "prediction")


def forecast_forest_momentum(spark: SparkSession, table_dir: str) -> DataFrame:
    """200-tree depth-10 forest on close, averages, strength index and five-day momentum."""
    scored = run_experiment(load_series(spark, table_dir), FOREST_MOMENTUM).scored
    return scored.select("symbol", "date", "label", "prediction")


def forecast_boosted_lags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Gradient-boosted trees on lagged returns, strength index and average ratio."""
    scored = run_experiment(load_series(spark, table_dir), BOOSTED_LAGS).scored
    return scored.select("symbol", "date", "label", "prediction")


def kernel_svm_direction(spark: SparkSession, table_dir: str) -> DataFrame:
    """Radial-kernel SVM with calibrated probabilities on the flagship setup, called at 0.44."""
    exp = replace(FLAGSHIP, name="kernel_svm", model="svm", start=None)
    prices = series_ops.since(load_prices(spark, table_dir), FLAGSHIP.start)
    return run_experiment(series_ops.price_series(prices), exp).scored


KNN_START = dt.date(2020, 1, 1)


def knn_direction(spark: SparkSession, table_dir: str, k: int = 5, threshold: float = 0.44) -> DataFrame:
    """Share of up labels among the five nearest training rows of the same symbol.

    Rows are the search holdout of the 2020 start (features over all history,
    scaled over all kept rows).
    """
    rows = search_holdout_rows(load_series(spark, table_dir), starts=(KNN_START,))
    z = [f"z_{f}" for f in FLAGSHIP_FEATURES]
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scores = models.knn_direction(train, test, z, k)
    return (
        test.select("symbol", "date", "label")
        .join(scores, ["symbol", "date"])
        .select(
            "symbol",
            "date",
            "label",
            "p_up",
            F.when(F.col("p_up") >= F.lit(threshold), 1).when(F.col("p_up") < F.lit(threshold), 0).alias("prediction"),
        )
    )


def _knn_sql() -> str:
    from trendcast.plans.features import SEARCH_HOLDOUTS_SQL

    holdouts = SEARCH_HOLDOUTS_SQL.strip()
    dist = " + ".join(f"(t.z_{f} - r.z_{f}) * (t.z_{f} - r.z_{f})" for f in FLAGSHIP_FEATURES)
    return f"""
WITH holdouts AS ({holdouts}),
rows AS (SELECT * FROM holdouts WHERE start_date = DATE '2020-01-01'),
pairs AS (
    SELECT t.symbol, t.date, r.label AS n_label,
           row_number() OVER (PARTITION BY t.symbol, t.date ORDER BY {dist}, r.date) AS rk
    FROM rows t JOIN rows r ON t.symbol = r.symbol AND r.split = 'train'
    WHERE t.split = 'test'
),
scores AS (SELECT symbol, date, avg(n_label) AS p_up FROM pairs WHERE rk <= 5 GROUP BY symbol, date)
SELECT t.symbol, t.date, t.label, s.p_up,
       CASE WHEN s.p_up >= 0.44 THEN 1 WHEN s.p_up < 0.44 THEN 0 END AS prediction
FROM rows t LEFT JOIN scores s USING (symbol, date)
WHERE t.split = 'test'
"""


KNN_DIRECTION_SQL = _knn_sql()


def approx_knn_direction(spark: SparkSession, table_dir: str, k: int = 5, threshold: float = 0.44) -> DataFrame:
    """Pooled nearest-neighbour scores over all symbols with an approximate, sort-based search.

    Same rows as ``knn_direction`` (2020 start of the search holdout), but the
    neighbours may come from any symbol.
    """
    from trendcast.operators import neighbours

    rows = search_holdout_rows(load_series(spark, table_dir), starts=(KNN_START,))
    z = [f"z_{f}" for f in FLAGSHIP_FEATURES]
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    scores = neighbours.approx_knn_direction(train, test, z, k)
    out = (
        test.select("symbol", "date", "label")
        .join(scores, ["symbol", "date"], "left")
        .select(
            "symbol",
            "date",
            "label",
            "p_up",
            F.when(F.col("p_up") >= F.lit(threshold), 1).when(F.col("p_up") < F.lit(threshold), 0).alias("prediction"),
        )
    )
    checkpoint_root(spark)
    out = out.checkpoint(eager=True)
    rows.unpersist()
    return out
