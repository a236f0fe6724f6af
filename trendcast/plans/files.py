"""Jobs that load folders of price data into the tables the other jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendcast.operators.quotes import clean_quote_lines
from trendcast.sources.files import scan_export_files, scan_price_files
from trendcast.sources.prices import scan_prices, write_prices
from trendcast.workspace import new_workspace


def ingest_export_files(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Clean every export file below ``folder`` and return the price table written from it.

    One row per data line, repeats included: (symbol, date, close, volume).  The table is written as CSV to
    ``output``, or to a fresh folder under the session's checkpoint root.
    """
    clean = clean_quote_lines(scan_export_files(spark, folder))
    path = output or new_workspace(spark, "ingested_prices")
    write_prices(clean, path)
    return scan_prices(spark, path)


def load_price_files(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Load the price CSV files below ``folder`` as ``<table_dir>/price_history.parquet`` and return that table.

    Every indicator and model job then runs on ``table_dir``.  A table that is already there is never
    replaced.  See ``scan_price_files`` for what the files may look like and what stops the job.
    """
    path = f"{table_dir.rstrip('/')}/price_history.parquet"
    scan_price_files(spark, folder).write.parquet(path)
    return spark.read.parquet(path)
