"""The flagship model beyond its fixed holdout: the coming session, past years, and one model per series.

All three use the flagship's features, penalty and threshold (0.44), and models that stand in a small table with the
statistics of their own training rows, so that they can score rows outside the experiment that made them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.functions.formatting import direction_arrow
from trendcast.operators import holdout, indicators, metrics, series
from trendcast.operators.forecasts import predict_at
from trendcast.operators.logistic import fit_logistic_groups, fit_logistic_series, score_logistic
from trendcast.plans.features import FLAGSHIP_COLUMNS, FLAGSHIP_FEATURES, TEST_ROWS, labelled_rows
from trendcast.plans.prices import FLAGSHIP_START, load_prices
from trendcast.workspace import new_workspace


def flagship_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """The series from the flagship's start on."""
    return series.price_series(series.since(load_prices(spark, table_dir), FLAGSHIP_START))


def fit_flagship(series_df: DataFrame) -> DataFrame:
    """The flagship's model, one row of a table: fitted on all but the latest rows of each symbol."""
    rows = holdout.holdout_split(labelled_rows(series_df, FLAGSHIP_COLUMNS), TEST_ROWS)
    train = rows.where("split = 'train'").select(*FLAGSHIP_FEATURES, "label").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        models = fit_logistic_groups(train, FLAGSHIP_FEATURES, by=())
        if models.isEmpty():
            labels = train.select("label").distinct().count()
            raise ValueError(
                "all training rows have the same label" if labels
                else "no training rows remain: every symbol's complete rows fall in the test holdout"
            )
    finally:
        train.unpersist()
    return models


def call_next_session(series_df: DataFrame, model: DataFrame) -> DataFrame:
    """Every symbol's newest day, its next close unknown, called by ``model``."""
    days = series.latest_rows(indicators.add_indicators(series_df, FLAGSHIP_FEATURES), 1)
    called = score_logistic(days, model, FLAGSHIP_FEATURES).withColumn("prediction", predict_at())
    return called.select("symbol", "date", "close", "p_up", "prediction", direction_arrow("prediction").alias("signal"))


def next_session_signals(spark: SparkSession, table_dir: str, model_path: str | None = None) -> DataFrame:
    """Call the coming session for every symbol with a model fitted on the flagship's training rows.

    The model is kept as a table at ``model_path``, or in a fresh folder under the session's checkpoint root;
    ``call_next_session`` applies it to later prices without another fit.  Symbols whose newest day lacks a
    feature get no call.
    """
    path = model_path or new_workspace(spark, "flagship_model")
    days = flagship_series(spark, table_dir)
    fit_flagship(days).write.parquet(path)
    return call_next_session(days, spark.read.parquet(path))


def walk_forward_forecasts(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """Score every calendar year with a model fitted only on what was known before it began.

    A row counts as known once its next close is.  The accuracy of each year is written as the table
    ``accuracy`` below ``output``, or a fresh folder under the session's checkpoint root.
    """
    days = flagship_series(spark, table_dir).withColumn("next_date", F.lead("date").over(series.by_symbol()))
    rows = labelled_rows(days, FLAGSHIP_COLUMNS).select(
        "symbol", "date", "label", *FLAGSHIP_FEATURES, F.year("date").alias("year"), F.year("next_date").alias("known")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        last = rows.agg(F.max("year")).first()[0] or 0
        later = F.explode(F.sequence(F.col("known") + 1, F.lit(last)))
        train = rows.where(F.col("known") < last).select(later.alias("year"), "label", *FLAGSHIP_FEATURES)
        models = fit_logistic_groups(train, FLAGSHIP_FEATURES, by=["year"])
        scored = score_logistic(rows, F.broadcast(models), FLAGSHIP_FEATURES, by=["year"]).withColumn("prediction", predict_at())
        folder = (output or new_workspace(spark, "walk_forward")).rstrip("/")
        scored.select("year", "symbol", "date", "label", "n_train", "p_up", "prediction").write.parquet(f"{folder}/forecasts")
    finally:
        rows.unpersist()
    scored = spark.read.parquet(f"{folder}/forecasts")
    metrics.accuracy_summary(scored, by=["year"]).write.parquet(f"{folder}/accuracy")
    return scored.drop("year")


def series_forecasts(spark: SparkSession, table_dir: str, output: str | None = None) -> DataFrame:
    """The flagship job for each series on its own: own scaling, own model, the latest 30 rows called.

    Below ``output``, or a fresh folder under the session's checkpoint root, stand the tables ``accuracy``
    (per symbol) and ``unfitted``: the symbols without a model and why.
    """
    folder = (output or new_workspace(spark, "series_forecasts")).rstrip("/")
    days = flagship_series(spark, table_dir)
    holdout.holdout_split(labelled_rows(days, FLAGSHIP_COLUMNS), TEST_ROWS).select(
        "symbol", "date", "split", "label", *FLAGSHIP_FEATURES
    ).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    fit_logistic_series(train, FLAGSHIP_FEATURES, "symbol").write.parquet(f"{folder}/models")
    models = spark.read.parquet(f"{folder}/models")
    scored = score_logistic(test, models, FLAGSHIP_FEATURES, by=["symbol"]).select(
        "symbol", "date", "label", "n_train", "p_up", predict_at().alias("prediction")
    )
    metrics.accuracy_summary(scored, by=["symbol"]).write.parquet(f"{folder}/accuracy")
    trained = rows.groupBy("symbol").agg(F.count_if(F.col("split") == "train").alias("n_train"))
    reason = (
        F.when(F.col("n_train").isNull(), "no complete feature rows")
        .when(F.col("n_train") == 0, "no training rows")
        .otherwise("all training rows have the same label")
    )
    unfitted = days.select("symbol").distinct().join(models, "symbol", "left_anti").join(trained, "symbol", "left")
    unfitted.select("symbol", reason.alias("reason")).write.parquet(f"{folder}/unfitted")
    return scored
