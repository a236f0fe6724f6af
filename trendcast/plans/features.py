"""Labelled feature tables, time-ordered holdouts and feature scaling."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.operators import holdout, indicators, profile, scaling, series
from trendcast.plans.indicators import INDICATORS_CTE, indicator_sql
from trendcast.plans.prices import FLAGSHIP_START, SERIES_CTE, load_prices, load_series

# Columns of the feature job: two averages and the target.
FEATURE_TABLE_COLUMNS = ("sma_7", "sma_21", "next_close", "label")

# The flagship model's inputs, and every column its rows must have.  sma_21 is no
# model input, but it is computed and sets the warm-up of a complete row.
FLAGSHIP_FEATURES = ("ret", "rsi_14", "sma_5", "volatility_5", "momentum_3")
FLAGSHIP_COLUMNS = ("ret", "sma_5", "sma_21", "volatility_5", "rsi_14", "momentum_3", "next_close", "label")

# Start dates of the search grid.
SEARCH_STARTS = (dt.date(2018, 1, 1), dt.date(2019, 1, 1), dt.date(2020, 1, 1), dt.date(2021, 1, 1))

TEST_ROWS = 30


def labelled_rows(
    series_df: DataFrame, columns: Sequence[str], start: dt.date | None = None
) -> DataFrame:
    """Complete feature rows: filter from ``start``, add ``columns``, drop rows with any NULL.

    Filtering happens *before* the indicators, so their warm-up falls after the
    start date.  Rows missing close, volume or any listed column are dropped,
    which removes each symbol's warm-up and last row.
    """
    df = indicators.add_indicators(series.since(series_df, start), columns)
    return indicators.complete_rows(df, ["close", "volume", *columns])


def feature_table_rows(series_df: DataFrame) -> DataFrame:
    return labelled_rows(series_df, FEATURE_TABLE_COLUMNS).select(
        "symbol", "date", "close", "volume", *FEATURE_TABLE_COLUMNS
    )


def feature_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The labelled feature table with 7- and 21-day averages, complete rows only."""
    return feature_table_rows(load_series(spark, table_dir))


FEATURE_TABLE_CTE = f"""{INDICATORS_CTE},
features AS (
    SELECT symbol, date, close, volume, sma_7, sma_21, next_close, label FROM ind
    WHERE close IS NOT NULL AND volume IS NOT NULL AND sma_7 IS NOT NULL
      AND sma_21 IS NOT NULL AND next_close IS NOT NULL
)"""

FEATURE_TABLE_SQL = f"WITH {FEATURE_TABLE_CTE} SELECT * FROM features"


def feature_table_tail(spark: SparkSession, table_dir: str, n: int = 10) -> DataFrame:
    """The ten newest rows of the labelled feature table per symbol."""
    tail = series.latest_rows(feature_table(spark, table_dir), n)
    return tail.select("symbol", "date", F.col("rank").cast("int").alias("rank"), "close", "sma_7", "sma_21", "label")


FEATURE_TABLE_TAIL_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT * FROM (
    SELECT symbol, date,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS rank,
           close, sma_7, sma_21, label
    FROM features)
WHERE rank <= 10
"""


def class_balance(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per symbol, the count and share of up and down labels in the feature table."""
    return profile.class_balance(feature_table(spark, table_dir)).select("symbol", "label", "n", "share")


CLASS_BALANCE_SQL = f"""
WITH {FEATURE_TABLE_CTE}
SELECT symbol, label, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY symbol) AS share
FROM features
GROUP BY symbol, label
"""


def flagship_rows(series_df: DataFrame, start: dt.date | None = FLAGSHIP_START) -> DataFrame:
    return labelled_rows(series_df, FLAGSHIP_COLUMNS, start).select(
        "symbol", "date", "close", "volume", *FLAGSHIP_COLUMNS
    )


def flagship_feature_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The flagship model's complete feature rows from 2020 on (filtered before the indicators)."""
    prices = series.since(load_prices(spark, table_dir), FLAGSHIP_START)
    return flagship_rows(series.price_series(prices), None)


FLAGSHIP_ROWS_CTE = f"""{SERIES_CTE},
recent AS (SELECT * FROM series WHERE date >= DATE '2020-01-01'),
{indicator_sql('recent')},
flagship AS (
    SELECT symbol, date, close, volume, ret, sma_5, sma_21, volatility_5, rsi_14, momentum_3, next_close, label
    FROM ind
    WHERE close IS NOT NULL AND volume IS NOT NULL AND ret IS NOT NULL AND sma_5 IS NOT NULL
      AND sma_21 IS NOT NULL AND volatility_5 IS NOT NULL AND rsi_14 IS NOT NULL
      AND momentum_3 IS NOT NULL AND next_close IS NOT NULL
),
split AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS INTEGER) AS row_from_end,
           CASE WHEN row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 30
                THEN 'test' ELSE 'train' END AS split
    FROM flagship
)"""

FLAGSHIP_FEATURE_ROWS_SQL = f"WITH {FLAGSHIP_ROWS_CTE} SELECT * FROM flagship"


def flagship_split(spark: SparkSession, table_dir: str, n_test: int = TEST_ROWS) -> DataFrame:
    """Flagship rows with ``split`` and ``row_from_end``."""
    return holdout.holdout_split(flagship_feature_rows(spark, table_dir), n_test)


def holdout_split(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each symbol's latest 30 complete flagship rows are test, earlier rows train."""
    return flagship_split(spark, table_dir).select(
        "symbol", "date", "split", F.col("row_from_end").cast("int").alias("row_from_end"), "label"
    )


HOLDOUT_SPLIT_SQL = f"WITH {FLAGSHIP_ROWS_CTE} SELECT symbol, date, split, row_from_end, label FROM split"


def split_row_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training and test rows per symbol, and per split over all symbols (NULL symbol)."""
    return holdout.split_row_counts(flagship_split(spark, table_dir))


SPLIT_ROW_COUNTS_SQL = f"""
WITH {FLAGSHIP_ROWS_CTE}
SELECT symbol, split, count(*) AS n FROM split GROUP BY symbol, split
UNION ALL
SELECT NULL AS symbol, split, count(*) AS n FROM split GROUP BY split
"""

Z_COLUMNS = [f"z_{f}" for f in FLAGSHIP_FEATURES]


def standardize_train(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship features scaled with training-row statistics pooled over symbols."""
    scaled = scaling.standardize_train(flagship_split(spark, table_dir), FLAGSHIP_FEATURES)
    return scaled.select("symbol", "date", "split", *Z_COLUMNS)


def _scaling_sql(where: str) -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{f}, CASE WHEN stddev_pop({f}) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
        for f in FLAGSHIP_FEATURES
    )
    zs = ", ".join(f"({f} - m_{f}) / s_{f} AS z_{f}" for f in FLAGSHIP_FEATURES)
    return f"""
WITH {FLAGSHIP_ROWS_CTE},
stats AS (SELECT {stats} FROM split {where})
SELECT symbol, date, split, {zs} FROM split CROSS JOIN stats
"""


STANDARDIZE_TRAIN_SQL = _scaling_sql("WHERE split = 'train'")


def standardize_all(spark: SparkSession, table_dir: str) -> DataFrame:
    """Flagship features scaled with statistics of all rows, train and test together."""
    scaled = scaling.standardize_all(flagship_split(spark, table_dir), FLAGSHIP_FEATURES)
    return scaled.select("symbol", "date", "split", *Z_COLUMNS)


STANDARDIZE_ALL_SQL = _scaling_sql("")


def search_holdout_rows(
    series_df: DataFrame,
    starts: Sequence[dt.date] = SEARCH_STARTS,
    n_test: int = TEST_ROWS,
    features: Sequence[str] = FLAGSHIP_FEATURES,
) -> DataFrame:
    """Per-start holdouts of the search, features computed once over all history.

    Complete rows are computed once, then each row is repeated for the starts it
    falls after (at most ``len(starts)`` copies, never a join), split per
    ``(start_date, symbol)`` and scaled with per-start statistics over all kept
    rows.  The window keys include the symbol, so the existing partitioning by
    symbol is reused and no new shuffle of the rows is needed.
    """
    return scaling.standardize_all(search_split_rows(series_df, starts, n_test), features, by=["start_date"])


def search_split_rows(
    series_df: DataFrame, starts: Sequence[dt.date] = SEARCH_STARTS, n_test: int = TEST_ROWS
) -> DataFrame:
    """Complete rows repeated for each start they fall after, split per start and symbol."""
    rows = labelled_rows(series_df, FLAGSHIP_COLUMNS)
    start_list = F.array(*[F.lit(s) for s in starts])
    expanded = rows.withColumn(
        "start_date", F.explode(F.filter(start_list, lambda s: s <= F.col("date")))
    )
    return holdout.holdout_split(expanded, n_test, key=["start_date", "symbol"])


def search_holdouts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The search's holdouts for each start date: split, label and z-scored features."""
    return search_holdout_rows(load_series(spark, table_dir)).select(
        "start_date", "symbol", "date", "split", "label", *Z_COLUMNS
    )


def _search_holdouts_sql() -> str:
    stats = ", ".join(
        f"avg({f}) AS m_{f}, CASE WHEN stddev_pop({f}) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}"
        for f in FLAGSHIP_FEATURES
    )
    zs = ", ".join(f"({f} - m_{f}) / s_{f} AS z_{f}" for f in FLAGSHIP_FEATURES)
    starts = ", ".join(f"(DATE '{s.isoformat()}')" for s in SEARCH_STARTS)
    return f"""
WITH {INDICATORS_CTE},
complete AS (
    SELECT * FROM ind
    WHERE close IS NOT NULL AND volume IS NOT NULL AND ret IS NOT NULL AND sma_5 IS NOT NULL
      AND sma_21 IS NOT NULL AND volatility_5 IS NOT NULL AND rsi_14 IS NOT NULL
      AND momentum_3 IS NOT NULL AND next_close IS NOT NULL
),
starts(start_date) AS (VALUES {starts}),
kept AS (
    SELECT s.start_date, c.*,
           CASE WHEN row_number() OVER (PARTITION BY s.start_date, c.symbol ORDER BY c.date DESC) <= 30
                THEN 'test' ELSE 'train' END AS split
    FROM complete c JOIN starts s ON c.date >= s.start_date
),
stats AS (SELECT start_date, {stats} FROM kept GROUP BY start_date)
SELECT start_date, symbol, date, split, label, {zs} FROM kept JOIN stats USING (start_date)
"""


SEARCH_HOLDOUTS_SQL = _search_holdouts_sql()
