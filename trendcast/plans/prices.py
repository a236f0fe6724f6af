"""Jobs over the clean price table: the series, its first look and its quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import profile, series
from trendcast.sources.tables import read_table

FLAGSHIP_START = dt.date(2020, 1, 1)


def load_prices(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "price_history")


def load_series(spark: SparkSession, table_dir: str) -> DataFrame:
    """The series: one row per symbol and date, NaN closes as NULL, largest values kept."""
    return series.price_series(load_prices(spark, table_dir))


# The series in DuckDB SQL; every series-based statement below starts from it.
SERIES_CTE = """
series AS (
    SELECT symbol, date,
           max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
           max(volume) AS volume
    FROM price_history
    GROUP BY symbol, date
)"""


def dedupe_price_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Reduce the price table to one row per symbol and date, counting source rows."""
    return series.dedupe_series(load_prices(spark, table_dir)).select(
        "symbol", "date", "close", "volume", "n_rows"
    )


DEDUPE_PRICE_HISTORY_SQL = """
SELECT symbol, date,
       max(CASE WHEN isnan(close) THEN NULL ELSE close END) AS close,
       max(volume) AS volume,
       count(*) AS n_rows
FROM price_history
GROUP BY symbol, date
"""


def chronological_index(spark: SparkSession, table_dir: str) -> DataFrame:
    """Number each symbol's trading days from the oldest (0-based ``row_idx``)."""
    return series.chronological_index(load_series(spark, table_dir)).select(
        "symbol", "date", "row_idx", "close", "volume"
    )


CHRONOLOGICAL_INDEX_SQL = f"""
WITH {SERIES_CTE}
SELECT symbol, date,
       row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS row_idx,
       close, volume
FROM series
"""


def earliest_rows(spark: SparkSession, table_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` trading days of every symbol, rank 1 for the oldest."""
    return series.earliest_rows(load_series(spark, table_dir), n).select(
        "symbol", "date", F.col("rank").cast("int").alias("rank"), "close", "volume"
    )


EARLIEST_ROWS_SQL = f"""
WITH {SERIES_CTE}
SELECT * FROM (
    SELECT symbol, date,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY date) AS INTEGER) AS rank,
           close, volume
    FROM series)
WHERE rank <= 5
"""


def latest_rows(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The last ``n`` trading days of every symbol, rank 1 for the newest."""
    return series.latest_rows(load_series(spark, table_dir), n).select(
        "symbol", "date", F.col("rank").cast("int").alias("rank"), "close", "volume"
    )


LATEST_ROWS_SQL = f"""
WITH {SERIES_CTE}
SELECT * FROM (
    SELECT symbol, date,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank,
           close, volume
    FROM series)
WHERE rank <= 10
"""


def prices_since(spark: SparkSession, table_dir: str, start: dt.date = FLAGSHIP_START) -> DataFrame:
    """The series from ``start`` on, the training window of the flagship model.

    The date filter is pushed into the Parquet scan and applied before the
    de-duplication aggregate.
    """
    prices = series.since(load_prices(spark, table_dir), start)
    return series.price_series(prices).select("symbol", "date", "close", "volume")


PRICES_SINCE_SQL = f"""
WITH {SERIES_CTE}
SELECT symbol, date, close, volume FROM series WHERE date >= DATE '2020-01-01'
"""


def flat_stretches(spark: SparkSession, table_dir: str, min_rows: int = 14) -> DataFrame:
    """Runs of at least ``min_rows`` unchanged closes, which leave the strength index undefined."""
    return series.flat_stretches(load_series(spark, table_dir), min_rows).select(
        "symbol", "first_date", "last_date", "n_rows", "close"
    )


FLAT_STRETCHES_SQL = f"""
WITH {SERIES_CTE},
marked AS (
    SELECT symbol, date, close,
           CASE WHEN close IS NULL
                  OR lag(close) OVER (PARTITION BY symbol ORDER BY date) IS NULL
                  OR close <> lag(close) OVER (PARTITION BY symbol ORDER BY date)
                THEN 1 ELSE 0 END AS start
    FROM series),
runs AS (
    SELECT *, sum(start) OVER (PARTITION BY symbol ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_rows, min(close) AS close
FROM runs
WHERE close IS NOT NULL
GROUP BY symbol, run
HAVING count(*) >= 14
"""


def price_table_profile(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row count, and each column's type and number of present values (NaN missing)."""
    return profile.column_profile(load_prices(spark, table_dir)).select(
        F.col("position").cast("int").alias("position"), "column", "data_type", "non_null", "n_rows"
    )


PRICE_TABLE_PROFILE_SQL = """
WITH counts AS (
    SELECT count(*) AS n_rows, count(symbol) AS c0, count(date) AS c1,
           count(*) FILTER (WHERE close IS NOT NULL AND NOT isnan(close)) AS c2,
           count(*) FILTER (WHERE volume IS NOT NULL AND NOT isnan(volume)) AS c3
    FROM price_history)
SELECT 0 AS position, 'symbol' AS "column", 'string' AS data_type, c0 AS non_null, n_rows FROM counts
UNION ALL SELECT 1, 'date', 'date', c1, n_rows FROM counts
UNION ALL SELECT 2, 'close', 'double', c2, n_rows FROM counts
UNION ALL SELECT 3, 'volume', 'double', c3, n_rows FROM counts
"""


def price_quality_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per symbol, faults of the price table that change indicators."""
    return profile.price_quality(load_prices(spark, table_dir)).select(
        "symbol",
        "n_rows",
        "n_dates",
        "n_exact_repeats",
        "n_conflicting_dates",
        F.col("n_zero_close").cast("long").alias("n_zero_close"),
        F.col("n_nan_close").cast("long").alias("n_nan_close"),
        F.col("n_null_volume").cast("long").alias("n_null_volume"),
        "first_date",
        "last_date",
    )


PRICE_QUALITY_REPORT_SQL = """
WITH distinct_rows AS (
    SELECT symbol, count(*) AS n FROM (SELECT DISTINCT symbol, date, close, volume FROM price_history)
    GROUP BY symbol),
conflicts AS (
    SELECT symbol, count(*) AS n FROM (
        SELECT symbol, date FROM price_history GROUP BY symbol, date HAVING count(DISTINCT close) > 1)
    GROUP BY symbol)
SELECT p.symbol,
       count(*) AS n_rows,
       count(DISTINCT p.date) AS n_dates,
       count(*) - any_value(d.n) AS n_exact_repeats,
       coalesce(any_value(c.n), 0) AS n_conflicting_dates,
       count(*) FILTER (WHERE p.close = 0) AS n_zero_close,
       count(*) FILTER (WHERE isnan(p.close)) AS n_nan_close,
       count(*) FILTER (WHERE p.volume IS NULL) AS n_null_volume,
       min(p.date) AS first_date,
       max(p.date) AS last_date
FROM price_history p
JOIN distinct_rows d USING (symbol)
LEFT JOIN conflicts c USING (symbol)
GROUP BY p.symbol
"""
