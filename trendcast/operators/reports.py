"""Desk-facing reports over scored rows: trend report, scorecard, metric banner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendcast.functions.formatting import direction_arrow, format_day_month_year, hit_mark, percent_text


def trend_report(scored: DataFrame, n: int = 5, by: Sequence[str] = ("run_id", "symbol")) -> DataFrame:
    """The ``n`` latest rows of each group with formatted date and real/predicted arrows."""
    w = Window.partitionBy(*by).orderBy(F.col("date").desc())
    ranked = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(
        *by,
        "date",
        "rank",
        format_day_month_year("date").alias("date_text"),
        direction_arrow("label").alias("real"),
        direction_arrow("prediction").alias("predicted"),
    )


def signal_scorecard(scored: DataFrame, keys: Sequence[str] = ("run_id", "symbol", "date")) -> DataFrame:
    """One line per scored row: date text, close, real and predicted arrows, hit or miss."""
    return scored.select(
        *keys,
        format_day_month_year("date").alias("date_text"),
        "close",
        direction_arrow("label").alias("real"),
        direction_arrow("prediction").alias("predicted"),
        hit_mark("prediction", "label").alias("result"),
    )


def format_metrics(summary: DataFrame, threshold: float, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Accuracy as percentage text (half to even on the exact fraction) and the threshold as text."""
    return summary.where(F.col("accuracy").isNotNull()).select(
        *by,
        "accuracy",
        percent_text("n_correct", "n_scored").alias("accuracy_text"),
        F.lit(f"{threshold:.2f}").alias("threshold_text"),
    )
