"""The whole daily job: landed exports to a trend report."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import reports, series
from trendcast.plans.forecasting import FLAGSHIP, run_experiment
from trendcast.plans.quotes import merged_prices


def quote_to_trend_report(spark: SparkSession, table_dir: str, table_path: str | None = None) -> DataFrame:
    """Clean and merge landed lines, build flagship features, fit, and report the last five test days.

    The merged price table is written to ``table_path`` (a fresh folder under the
    checkpoint root by default) and read back, so the model reads exactly the
    table the merge committed.
    """
    merged = merged_prices(spark, table_dir, table_path).select("symbol", "date", "close", "volume")
    recent = series.price_series(series.since(merged, FLAGSHIP.start))
    result = run_experiment(recent, replace(FLAGSHIP, start=None))
    report = reports.trend_report(result.scored, n=5, by=["symbol"])
    return report.join(result.scored.select("symbol", "date", "p_up"), ["symbol", "date"]).select(
        "symbol", "date", F.col("rank").cast("int").alias("rank"), "date_text", "real", "predicted", "p_up"
    )
