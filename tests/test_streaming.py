"""Streaming jobs end where the batch jobs over the whole tables end, across restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tests.oracle import records
from trendcast.operators import forecasts, indicators, metrics, quotes, series
from trendcast.sources.prices import PriceTable
from trendcast.sources.tables import read_table
from trendcast.streaming import accuracy, features, ingest


def _land_in_parts(df, folder, parts, order_col=None):
    """Write ``df`` as ``parts`` Parquet files; returns their paths in landing order."""
    if order_col is not None:
        bucket = F.ntile(parts).over(Window.orderBy(order_col))
    else:
        bucket = F.pmod(F.xxhash64(*df.columns), F.lit(parts))
    staged = df.withColumn("_part", bucket)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}")
        staged.where(F.col("_part") == (i + 1 if order_col is not None else i)).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _sorted(df, cols):
    return sorted(records(df.toPandas(), cols), key=lambda r: tuple(str(v) for v in r))


def _restartable_run(spark, start, parts):
    """Feed ``parts`` in two runs sharing one checkpoint: half, stop, then the rest."""
    land = tempfile.mkdtemp(prefix="land-")
    root = tempfile.mkdtemp(prefix="state-")
    half = len(parts) // 2
    for group in (parts[:half], parts[half:]):
        for p in group:
            os.rename(p, os.path.join(land, os.path.basename(p)))
        query = start(land, root)
        query.awaitTermination()
    return root


def test_feature_stream_matches_batch(spark):
    table_dir = os.path.join(data_root(), "sf0.01")
    prices = read_table(spark, table_dir, "price_history")
    scratch = tempfile.mkdtemp(prefix="prices-")
    parts = _land_in_parts(prices, scratch, 4)
    root = _restartable_run(
        spark,
        lambda land, root: features.start_feature_updates(
            spark, land, f"{root}/state", f"{root}/checkpoint", glob="*.parquet", max_files=1
        ),
        [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")],
    )
    got = features.read_features(spark, f"{root}/state")
    cols = ["symbol", "date", "close", *features.FEATURE_COLUMNS]
    want = indicators.add_indicators(series.price_series(prices), features.FEATURE_COLUMNS).select(*cols)
    g, w = _sorted(got.select(*cols), cols), _sorted(want, cols)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (a, b)
            else:
                assert x == y, (a, b)


def test_quote_ingest_matches_batch_merge(spark):
    table_dir = os.path.join(data_root(), "sf0.01")
    lines = read_table(spark, table_dir, "quote_lines")
    scratch = tempfile.mkdtemp(prefix="lines-")
    parts = _land_in_parts(lines, scratch, 4, order_col="landed_at")
    root = _restartable_run(
        spark,
        lambda land, root: ingest.start_quote_ingest(
            spark, land, f"{root}/prices", f"{root}/quarantine", f"{root}/checkpoint", glob="*.parquet", max_files=1
        ),
        [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")],
    )
    cols = ["symbol", "date", "close", "volume", "exported_at"]
    got = PriceTable(spark, f"{root}/prices").read().select(*cols)
    want = quotes.merge_clean_lines(quotes.clean_quote_lines(lines, keep=("exported_at", "landed_at"))).select(*cols)
    assert _sorted(got, cols) == _sorted(want, cols)
    rejected = spark.read.parquet(f"{root}/quarantine").count()
    assert rejected == quotes.rejected_quote_lines(lines).count()


def test_accuracy_stream_matches_batch(spark):
    table_dir = os.path.join(data_root(), "odd")
    fc = read_table(spark, table_dir, "forecasts")
    prices = read_table(spark, table_dir, "price_history")
    scratch = tempfile.mkdtemp(prefix="scores-")
    parts = _land_in_parts(fc, scratch, 4, order_col="scored_at")
    labels = forecasts.series_labels(prices)
    root = _restartable_run(
        spark,
        lambda land, root: accuracy.start_forecast_accuracy(
            spark, land, labels, f"{root}/state", f"{root}/checkpoint", glob="*.parquet", max_files=1
        ),
        [os.path.join(p, f) for p in parts for f in os.listdir(p) if f.endswith(".parquet")],
    )
    cols = ["run_id", "n_scored", "n_correct", "accuracy", "n_unscored"]
    got = accuracy.read_accuracy(spark, f"{root}/state").select(*cols)
    want = metrics.accuracy_summary(forecasts.labelled_forecasts(fc, prices)).select(*cols)
    assert _sorted(got, cols) == _sorted(want, cols)
