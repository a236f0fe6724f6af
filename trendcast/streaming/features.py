"""Indicators and labels maintained incrementally as daily prices stream in.

State is the series itself (one row per symbol and date) and the feature
table.  A batch merges its rows into the series; for each symbol it touches,
only the rows from the earliest new date on -- plus the row before it, whose
label depends on the next close -- are recomputed.  Their windows reach at most
20 rows back (the 21-row average), so the recomputation reads 21 rows of
context before the earliest new date and nothing else of the symbol's history.
Late and repeated rows are therefore handled exactly, and the final table
equals the batch computation over the whole price table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendcast.operators import indicators, series
from trendcast.sources.snapshots import Snapshots
from trendcast.streaming.common import read_stream, run, table_path
from trendcast.workspace import new_workspace

FEATURE_COLUMNS = ("ret", "sma_5", "sma_21", "volatility_5", "rsi_14", "momentum_3", "next_close", "label")
# The widest look-back of any feature column, in rows (the 21-row average).
REACH_BACK = 20

SERIES_SCHEMA = "symbol string, date date, close double, volume double"
FEATURES_SCHEMA = (
    "symbol string, date date, close double, ret double, sma_5 double, sma_21 double, "
    "volatility_5 double, rsi_14 double, momentum_3 double, next_close double, label int"
)


def recompute_from(series_df: DataFrame, changed: DataFrame) -> DataFrame:
    """Feature rows of the changed symbols from the row before each one's earliest change.

    ``changed`` holds ``symbol, _from`` (earliest new date per symbol).
    """
    w = Window.partitionBy("symbol").orderBy("date")
    indexed = series_df.join(changed, "symbol").withColumn("_idx", F.row_number().over(w))
    first_changed = F.min(F.when(F.col("date") >= F.col("_from"), F.col("_idx"))).over(Window.partitionBy("symbol"))
    indexed = indexed.withColumn("_idx_from", first_changed)
    region = indexed.where(F.col("_idx") >= F.col("_idx_from") - (REACH_BACK + 1))
    feats = indicators.add_indicators(region, FEATURE_COLUMNS)
    fresh = feats.where(F.col("_idx") >= F.col("_idx_from") - 1)
    return fresh.select("symbol", "date", "close", *FEATURE_COLUMNS)


def start_feature_updates(
    spark: SparkSession,
    source_dir: str,
    state_path: str,
    checkpoint: str,
    glob: str | None = None,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the feature stream over price Parquet files in ``source_dir``."""
    series_store = Snapshots(spark, f"{state_path}/series", SERIES_SCHEMA)
    feature_store = Snapshots(spark, f"{state_path}/features", FEATURES_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        incoming = batch.select("symbol", "date", "close", "volume")
        base = series_store.read_before(batch_id)
        rows = incoming if base is None else base.unionByName(incoming)
        merged = series_store.write(series.price_series(rows), batch_id)
        changed = incoming.groupBy("symbol").agg(F.min("date").alias("_from"))
        fresh = recompute_from(merged, changed)
        previous = feature_store.read_before(batch_id)
        if previous is None:
            table = fresh
        else:
            bounds = fresh.groupBy("symbol").agg(F.min("date").alias("_bound"))
            kept = (
                previous.join(bounds, "symbol", "left")
                .where(F.col("_bound").isNull() | (F.col("date") < F.col("_bound")))
                .drop("_bound")
            )
            table = kept.unionByName(fresh)
        feature_store.write(table, batch_id)

    stream = read_stream(spark, source_dir, "price_history", glob, max_files)
    return run(stream, apply, checkpoint, available_now)


def read_features(spark: SparkSession, state_path: str) -> DataFrame | None:
    return Snapshots(spark, f"{state_path}/features", FEATURES_SCHEMA).read()


def stream_feature_updates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the price table and return the maintained feature table."""
    root = new_workspace(spark, "feature_updates")
    query = start_feature_updates(spark, table_path(table_dir, "price_history"), f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return read_features(spark, f"{root}/state")
