"""The price series: one row per symbol and trading date, ordered by date.

Every indicator reads *the series*: the price table reduced to one row per
``(symbol, date)``.  The reduction is an aggregate with map-side partial
aggregation, so repeated rows (however many copies one symbol holds) are
collapsed before the shuffle.  Series windows are then partitioned by symbol;
a series has at most one row per trading day, so a window partition is bounded
by the calendar, not by the size of the table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def by_symbol(key: str = "symbol", order: str = "date") -> Window:
    """Rows of one symbol, oldest first."""
    return Window.partitionBy(key).orderBy(F.col(order).asc())


def by_symbol_desc(key: str = "symbol", order: str = "date") -> Window:
    """Rows of one symbol, newest first."""
    return Window.partitionBy(key).orderBy(F.col(order).desc())


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL, so NULL is the only missing-value marker."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def dedupe_series(prices: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """One row per ``(symbol, date)``: the largest non-null close and volume, and ``n_rows``.

    A NaN close counts as missing; zero closes are kept.  The result does not
    depend on row order.
    """
    return prices.groupBy(key, order).agg(
        F.max(nan_to_null("close")).alias("close"),
        F.max("volume").alias("volume"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def price_series(prices: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """The series every indicator job reads: ``symbol, date, close, volume``."""
    return dedupe_series(prices, key, order).drop("n_rows")


def chronological_index(series: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Number each symbol's rows from 0, oldest first (``row_idx``)."""
    return series.withColumn("row_idx", (F.row_number().over(by_symbol(key, order)) - 1).cast("long"))


def earliest_rows(series: DataFrame, n: int = 5, key: str = "symbol", order: str = "date") -> DataFrame:
    """The ``n`` oldest rows of each symbol with ``rank`` 1 for the oldest."""
    ranked = series.withColumn("rank", F.row_number().over(by_symbol(key, order)))
    return ranked.where(F.col("rank") <= n)


def latest_rows(series: DataFrame, n: int = 10, key: str = "symbol", order: str = "date") -> DataFrame:
    """The ``n`` newest rows of each symbol with ``rank`` 1 for the newest."""
    ranked = series.withColumn("rank", F.row_number().over(by_symbol_desc(key, order)))
    return ranked.where(F.col("rank") <= n)


def since(df: DataFrame, start: dt.date | str | None, order: str = "date") -> DataFrame:
    """Rows dated on or after ``start`` (all rows when ``start`` is None)."""
    if start is None:
        return df
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    return df.where(F.col(order) >= F.lit(start))


def flat_stretches(
    series: DataFrame, min_rows: int = 14, key: str = "symbol", order: str = "date"
) -> DataFrame:
    """Maximal runs of equal non-null closes of at least ``min_rows`` rows.

    A run of 14 unchanged closes leaves the 14-day strength index undefined, so
    those rows silently fall out of training data.  NULL closes break runs.
    Gaps and islands: a row starts a new run unless it repeats the previous
    close; a running sum of starts numbers the runs.
    """
    w = by_symbol(key, order)
    prev = F.lag("close").over(w)
    starts = F.when(F.col("close").isNull() | prev.isNull() | (F.col("close") != prev), 1).otherwise(0)
    runs = series.select(key, order, "close").withColumn("_start", starts)
    runs = runs.withColumn("_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.where(F.col("close").isNotNull())
        .groupBy(key, "_run")
        .agg(
            F.min(order).alias("first_date"),
            F.max(order).alias("last_date"),
            F.count(F.lit(1)).alias("n_rows"),
            F.first("close").alias("close"),
        )
        .where(F.col("n_rows") >= min_rows)
        .drop("_run")
    )
