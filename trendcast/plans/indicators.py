"""Per-symbol, per-day indicator jobs over the whole series.

Each job computes its indicators over every symbol's full series in one pass:
one shuffle by symbol (after the de-duplication aggregate), one sort by date,
and window operators that share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


from trendcast.operators import indicators, series
from trendcast.plans.prices import SERIES_CTE, load_series


def indicator_sql(source: str) -> str:
    """DuckDB CTEs ``ind0``/``ind1``/``ind`` computing every indicator over ``source``."""
    return f"""
ind0 AS (
    SELECT symbol, date, close, volume,
           close - lag(close) OVER w AS delta,
           close / nullif(lag(close) OVER w, 0) - 1 AS ret,
           CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS sma_5,
           CASE WHEN count(close) OVER w7 = 7 THEN avg(close) OVER w7 END AS sma_7,
           CASE WHEN count(close) OVER w21 = 21 THEN avg(close) OVER w21 END AS sma_21,
           close / nullif(lag(close, 3) OVER w, 0) AS momentum_3,
           close / nullif(lag(close, 5) OVER w, 0) AS momentum_5,
           lead(close) OVER w AS next_close,
           count(*) OVER w14 AS n14
    FROM {source}
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
           w21 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 20 PRECEDING AND CURRENT ROW)
),
ind1 AS (
    SELECT *,
           CASE WHEN n14 = 14 THEN avg(CASE WHEN delta > 0 THEN delta ELSE 0 END) OVER w14 END AS avg_gain,
           CASE WHEN n14 = 14 THEN avg(CASE WHEN delta < 0 THEN -delta ELSE 0 END) OVER w14 END AS avg_loss,
           CASE WHEN count(ret) OVER w5 = 5 THEN stddev_samp(ret) OVER w5 END AS volatility_5,
           CASE WHEN count(ret) OVER w7 = 7 THEN stddev_samp(ret) OVER w7 END AS volatility_7,
           lag(ret, 1) OVER w AS ret_lag_1,
           lag(ret, 2) OVER w AS ret_lag_2,
           lag(ret, 3) OVER w AS ret_lag_3
    FROM ind0
    WINDOW w AS (PARTITION BY symbol ORDER BY date),
           w5 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
           w7 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w14 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
),
ind AS (
    SELECT *,
           CASE WHEN avg_loss > 0 THEN 100 - 100 / (1 + avg_gain / avg_loss)
                WHEN avg_gain > 0 THEN 100.0 END AS rsi_14,
           close / nullif(sma_21, 0) AS sma_ratio_21,
           CASE WHEN close > sma_5 THEN 1 ELSE 0 END AS above_sma_5,
           CASE WHEN next_close > close THEN 1 ELSE 0 END AS label
    FROM ind1
)"""


INDICATORS_CTE = f"{SERIES_CTE},{indicator_sql('series')}"


def _indicator_job(spark: SparkSession, table_dir: str, names: list[str], columns: list[str]) -> DataFrame:
    return indicators.add_indicators(load_series(spark, table_dir), names).select(*columns)


def price_change(spark: SparkSession, table_dir: str) -> DataFrame:
    """Change of the close from the previous trading day."""
    return _indicator_job(spark, table_dir, ["delta"], ["symbol", "date", "close", "delta"])


PRICE_CHANGE_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, delta FROM ind"


def simple_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Simple return against the previous close, as a fraction."""
    return _indicator_job(spark, table_dir, ["ret"], ["symbol", "date", "close", "ret"])


SIMPLE_RETURNS_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, ret FROM ind"


def lagged_returns(spark: SparkSession, table_dir: str) -> DataFrame:
    """Returns of one, two and three trading days earlier."""
    names = ["ret", "ret_lag_1", "ret_lag_2", "ret_lag_3"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", *names])


LAGGED_RETURNS_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, ret, ret_lag_1, ret_lag_2, ret_lag_3 FROM ind"


def moving_averages(spark: SparkSession, table_dir: str) -> DataFrame:
    """Simple moving averages of the close over 5, 7 and 21 trading days."""
    names = ["sma_5", "sma_7", "sma_21"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", "close", *names])


MOVING_AVERAGES_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, sma_5, sma_7, sma_21 FROM ind"


def rolling_volatility(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sample deviation of daily returns over 5 and 7 trading days."""
    names = ["ret", "volatility_5", "volatility_7"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", *names])


ROLLING_VOLATILITY_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, ret, volatility_5, volatility_7 FROM ind"


def rsi_14(spark: SparkSession, table_dir: str) -> DataFrame:
    """14-day relative strength index on simple means of gains and losses."""
    names = ["avg_gain", "avg_loss", "rsi_14"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", *names])


RSI_14_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, avg_gain, avg_loss, rsi_14 FROM ind"


def momentum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Ratio of the close to the close three and five trading days earlier."""
    names = ["momentum_3", "momentum_5"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", "close", *names])


MOMENTUM_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, momentum_3, momentum_5 FROM ind"


def price_vs_average(spark: SparkSession, table_dir: str) -> DataFrame:
    """Close relative to its 21-day average, and whether it is above its 5-day average."""
    names = ["sma_ratio_21", "above_sma_5"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", "close", *names])


PRICE_VS_AVERAGE_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, sma_ratio_21, above_sma_5 FROM ind"


def next_day_label(spark: SparkSession, table_dir: str) -> DataFrame:
    """Next trading day's close and whether it is strictly higher: the target."""
    names = ["next_close", "label"]
    return _indicator_job(spark, table_dir, names, ["symbol", "date", "close", *names])


NEXT_DAY_LABEL_SQL = f"WITH {INDICATORS_CTE} SELECT symbol, date, close, next_close, label FROM ind"

SNAPSHOT_COLUMNS = ["ret", "sma_5", "sma_21", "volatility_5", "rsi_14", "momentum_3"]


def indicator_snapshot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each symbol's newest trading day with its indicators, a screen of where series stand."""
    full = indicators.add_indicators(load_series(spark, table_dir), SNAPSHOT_COLUMNS)
    newest = series.latest_rows(full, 1)
    return newest.select("symbol", "date", "close", "volume", *SNAPSHOT_COLUMNS)


INDICATOR_SNAPSHOT_SQL = f"""
WITH {INDICATORS_CTE}
SELECT symbol, date, close, volume, ret, sma_5, sma_21, volatility_5, rsi_14, momentum_3
FROM ind
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY date DESC) = 1
"""

