"""Rolling technical indicators over the series, per symbol in date order.

Frames count rows, not calendar days, and include the current row.  A rolling
value is NULL until its frame is full of non-null inputs: Spark would happily
aggregate a partial frame, so every rolling aggregate is guarded by a count over
the same frame.  Divisions use ``try_divide`` so a zero close gives NULL, never
infinity, and the code runs under ANSI mode.

All indicators of one call share the symbol partitioning and date ordering, so
Spark plans them as one shuffle, one sort and a few stacked ``Window`` nodes.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.operators.series import by_symbol

RSI_PERIOD = 14


def _frame(w: Window, n: int) -> Window:
    return w.rowsBetween(-(n - 1), 0)


def _full_mean(value: str, w: Window, n: int) -> Column:
    frame = _frame(w, n)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def price_change(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """``delta``: close minus the previous row's close."""
    return df.withColumn("delta", F.col("close") - F.lag("close").over(by_symbol(key, order)))


def simple_return(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """``ret``: close over the previous close, minus 1 (a fraction)."""
    prev = F.lag("close").over(by_symbol(key, order))
    return df.withColumn("ret", F.try_divide(F.col("close"), prev) - F.lit(1.0))


def lagged_returns(
    df: DataFrame, lags: Sequence[int] = (1, 2, 3), key: str = "symbol", order: str = "date"
) -> DataFrame:
    """``ret_lag_k``: the return ``k`` rows earlier.  Needs ``ret``."""
    w = by_symbol(key, order)
    return df.withColumns({f"ret_lag_{k}": F.lag("ret", k).over(w) for k in lags})


def moving_average(
    df: DataFrame, windows: Iterable[int] = (5,), key: str = "symbol", order: str = "date"
) -> DataFrame:
    """``sma_n``: mean close over the current and ``n - 1`` previous rows, full frames only."""
    w = by_symbol(key, order)
    return df.withColumns({f"sma_{n}": _full_mean("close", w, n) for n in windows})


def volatility(
    df: DataFrame, windows: Iterable[int] = (5,), key: str = "symbol", order: str = "date"
) -> DataFrame:
    """``volatility_n``: sample deviation of ``ret`` over full frames of ``n`` rows.  Needs ``ret``."""
    w = by_symbol(key, order)
    cols = {}
    for n in windows:
        frame = _frame(w, n)
        cols[f"volatility_{n}"] = F.when(F.count("ret").over(frame) == n, F.stddev_samp("ret").over(frame))
    return df.withColumns(cols)


def average_gain_loss(
    df: DataFrame, n: int = RSI_PERIOD, key: str = "symbol", order: str = "date"
) -> DataFrame:
    """``avg_gain``, ``avg_loss``: plain means of rises and of fall sizes over ``n`` rows.

    A missing change (first row, NULL close) counts as 0; NULL before row ``n``.
    """
    w = by_symbol(key, order)
    delta = F.col("close") - F.lag("close").over(w)
    staged = df.withColumns(
        {"_gain": F.greatest(delta, F.lit(0.0)), "_loss": F.greatest(-delta, F.lit(0.0))}
    )
    frame = _frame(w, n)
    full = F.count(F.lit(1)).over(frame) == n
    return staged.withColumns(
        {
            "avg_gain": F.when(full, F.avg("_gain").over(frame)),
            "avg_loss": F.when(full, F.avg("_loss").over(frame)),
        }
    ).drop("_gain", "_loss")


def rsi(df: DataFrame, n: int = RSI_PERIOD, key: str = "symbol", order: str = "date",
        keep_averages: bool = False) -> DataFrame:
    """``rsi_n``: ``100 - 100 / (1 + avg_gain / avg_loss)`` on simple means (not Wilder's).

    100 when there are gains but no losses; NULL on a flat frame.
    """
    staged = average_gain_loss(df, n, key, order)
    gain, loss = F.col("avg_gain"), F.col("avg_loss")
    value = F.when(loss > 0, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + gain / loss)).when(
        gain > 0, F.lit(100.0)
    )
    out = staged.withColumn(f"rsi_{n}", value)
    return out if keep_averages else out.drop("avg_gain", "avg_loss")


def momentum(
    df: DataFrame, lags: Iterable[int] = (3,), key: str = "symbol", order: str = "date"
) -> DataFrame:
    """``momentum_k``: close divided by the close ``k`` rows earlier (1 means unchanged)."""
    w = by_symbol(key, order)
    return df.withColumns(
        {f"momentum_{k}": F.try_divide(F.col("close"), F.lag("close", k).over(w)) for k in lags}
    )


def sma_ratio(df: DataFrame, n: int = 21) -> DataFrame:
    """``sma_ratio_n``: close over its ``n``-row average.  Needs ``sma_n``."""
    return df.withColumn(f"sma_ratio_{n}", F.try_divide(F.col("close"), F.col(f"sma_{n}")))


def above_sma(df: DataFrame, n: int = 5) -> DataFrame:
    """``above_sma_n``: 1 if the close is strictly above its average, else 0 (also in warm-up)."""
    return df.withColumn(f"above_sma_{n}", F.when(F.col("close") > F.col(f"sma_{n}"), 1).otherwise(0))


def next_close(df: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """``next_close``: the following row's close, NULL on the last row."""
    return df.withColumn("next_close", F.lead("close").over(by_symbol(key, order)))


def direction_label(df: DataFrame) -> DataFrame:
    """``label``: 1 if the next close is strictly higher, else 0 (ties, NULLs, last row).  Needs ``next_close``."""
    return df.withColumn("label", F.when(F.col("next_close") > F.col("close"), 1).otherwise(0))


def add_indicators(
    series: DataFrame, names: Iterable[str], key: str = "symbol", order: str = "date"
) -> DataFrame:
    """Add the named indicator columns to a series.

    Names: ``delta``, ``ret``, ``ret_lag_k``, ``sma_n``, ``volatility_n``,
    ``rsi_n``, ``avg_gain``/``avg_loss``, ``momentum_k``, ``sma_ratio_n``,
    ``above_sma_n``, ``next_close``, ``label``.  Dependencies (``ret`` for
    volatility and lags, ``sma_n`` for ratios and flags, ``next_close`` for the
    label) are computed as needed.
    """
    wanted = list(dict.fromkeys(names))

    def suffixes(prefix: str) -> list[int]:
        return [int(n[len(prefix):]) for n in wanted if n.startswith(prefix) and n[len(prefix):].isdigit()]

    lags = suffixes("ret_lag_")
    vols = suffixes("volatility_")
    ratios = suffixes("sma_ratio_")
    flags = suffixes("above_sma_")
    smas = sorted(set(suffixes("sma_")) | set(ratios) | set(flags))
    rsis = suffixes("rsi_")
    moms = suffixes("momentum_")
    need_ret = "ret" in wanted or bool(lags) or bool(vols)
    averages = "avg_gain" in wanted or "avg_loss" in wanted

    df = series
    if "delta" in wanted:
        df = price_change(df, key, order)
    if need_ret:
        df = simple_return(df, key, order)
    if smas:
        df = moving_average(df, smas, key, order)
    if moms:
        df = momentum(df, moms, key, order)
    for n in rsis:
        df = rsi(df, n, key, order, keep_averages=averages and n == RSI_PERIOD)
    if averages and RSI_PERIOD not in rsis:
        df = average_gain_loss(df, RSI_PERIOD, key, order)
    if "next_close" in wanted or "label" in wanted:
        df = next_close(df, key, order)
    if "label" in wanted:
        df = direction_label(df)
    if lags:
        df = lagged_returns(df, lags, key, order)
    if vols:
        df = volatility(df, vols, key, order)
    for n in ratios:
        df = sma_ratio(df, n)
    for n in flags:
        df = above_sma(df, n)
    return df


def complete_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Keep rows where every listed column is non-null (the warm-up and last row drop out)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)
