"""The forecast log: latest scores, real labels, predictions and validation.

Forecasts are written per run, symbol and date and may be re-scored later.
Labels are not stored; they follow from the series (next close strictly
higher).  All reductions here are aggregates keyed by the forecast key, with
map-side partial aggregation, so re-scored keys collapse before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.series import by_symbol, price_series

DEFAULT_THRESHOLD = 0.44


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """One row per ``(run_id, symbol, date)``: the latest ``scored_at``, ties to the largest id.

    A failed (NULL) score stays failed if it is the latest.
    """
    best = F.max(F.struct("scored_at", "forecast_id", "p_up")).alias("_w")
    return forecasts.groupBy("run_id", "symbol", "date").agg(best).select(
        "run_id", "symbol", "date", "_w.forecast_id", "_w.p_up", "_w.scored_at"
    )


def series_labels(prices: DataFrame) -> DataFrame:
    """Each series row that has a next row: ``symbol, date, close, label``.

    ``label`` is 1 when the next row's close is strictly higher, else 0.
    """
    series = price_series(prices)
    w = by_symbol()
    nxt = series.withColumns({"_next_date": F.lead("date").over(w), "_next_close": F.lead("close").over(w)})
    return nxt.where(F.col("_next_date").isNotNull()).select(
        "symbol",
        "date",
        "close",
        F.when(F.col("_next_close") > F.col("close"), 1).otherwise(0).alias("label"),
    )


def predict_at(p_up: str = "p_up", threshold: float = DEFAULT_THRESHOLD):
    """1 when ``p_up >= threshold``, 0 below it, NULL for a NULL score."""
    p = F.col(p_up)
    return F.when(p >= F.lit(threshold), 1).when(p < F.lit(threshold), 0)


def labelled_forecasts(
    forecasts: DataFrame, prices: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Latest scores lined up with the real direction and the predicted one.

    Scores whose ``(symbol, date)`` is not a series row with a next row are absent.
    """
    return attach_labels(latest_forecasts(forecasts), series_labels(prices), threshold)


def attach_labels(latest: DataFrame, labels: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Join latest scores to series labels and call the direction at ``threshold``."""
    joined = latest.join(labels, ["symbol", "date"], "inner")
    pred = predict_at("p_up", threshold)
    return joined.select(
        "run_id",
        "symbol",
        "date",
        "close",
        "label",
        "p_up",
        pred.alias("prediction"),
        (pred == F.col("label")).alias("hit"),
    )


def orphan_forecasts(forecasts: DataFrame, runs: DataFrame, prices: DataFrame) -> DataFrame:
    """Forecast rows that fail validation, with the first reason that applies.

    ``unknown_run`` (no such run), ``unknown_day`` (no price row for the symbol
    and date), ``before_start`` (dated before the run's start), ``no_next_day``
    (no later price date for the symbol).  Symbols compare exactly.
    """
    days = (
        prices.groupBy("symbol", "date")
        .agg(F.lit(True).alias("_day"))
        .withColumn("_last", F.max("date").over(Window.partitionBy("symbol")))
    )
    known = runs.select("run_id", F.col("start_date").alias("_start"), F.lit(True).alias("_run"))
    checked = forecasts.join(known, "run_id", "left").join(days, ["symbol", "date"], "left")
    reason = (
        F.when(F.col("_run").isNull(), "unknown_run")
        .when(F.col("_day").isNull(), "unknown_day")
        .when(F.col("_start").isNotNull() & (F.col("date") < F.col("_start")), "before_start")
        .when(F.col("date") >= F.col("_last"), "no_next_day")
    )
    return checked.select("forecast_id", "run_id", "symbol", "date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def signal_returns(latest: DataFrame, prices: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """What following each run's calls earned day by day, against holding every scored symbol.

    Per run and date over scored rows with a positive close and next close: the mean gain to the next close
    of the symbols called up (0 if there are none) and of all, both compounded over the run's dates, and the
    followed value relative to its peak so far (the start counts as 1).  No costs and no short positions.
    """
    days = price_series(prices)
    gains = days.withColumn("gain", F.lead("close").over(by_symbol()) / F.when(F.col("close") > 0, F.col("close")) - 1)
    called = F.col("p_up") >= F.lit(threshold)
    daily = (
        latest.where("p_up is not null")
        .join(gains.where("gain > -1").select("symbol", "date", "gain"), ["symbol", "date"])
        .groupBy("run_id", "date")
        .agg(
            F.count("*").alias("n"),
            F.count_if(called).alias("n_long"),
            F.coalesce(F.avg(F.when(called, F.col("gain"))), F.lit(0.0)).alias("strategy_ret"),
            F.avg("gain").alias("market_ret"),
        )
    )
    sofar = Window.partitionBy("run_id").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    values = daily.withColumns(
        {f"{who}_value": F.product(F.col(f"{who}_ret") + 1).over(sofar) for who in ("strategy", "market")}
    )
    peak = F.greatest(F.lit(1.0), F.max("strategy_value").over(sofar))
    return values.withColumn("value_to_peak", F.col("strategy_value") / peak)
