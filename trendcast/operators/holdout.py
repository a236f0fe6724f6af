"""Time-ordered holdouts: the latest rows of each symbol are test, the rest train."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def holdout_split(
    df: DataFrame, n_test: int = 30, key: str | list[str] = "symbol", order: str = "date"
) -> DataFrame:
    """Add ``row_from_end`` (1 for a symbol's latest row) and ``split`` (``test``/``train``).

    No shuffling of rows in time: the ``n_test`` latest rows are test.  A symbol
    with ``n_test`` rows or fewer is all test.  ``key`` may list several columns
    (for instance a start date and a symbol) to split each group separately.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order).desc())
    ranked = df.withColumn("row_from_end", F.row_number().over(w))
    return ranked.withColumn("split", F.when(F.col("row_from_end") <= n_test, "test").otherwise("train"))


def split_row_counts(split_rows: DataFrame, key: str = "symbol") -> DataFrame:
    """Rows per ``(symbol, split)``, plus one row per split with a NULL symbol for all symbols.

    One aggregate with a rollup; the grand total is dropped.
    """
    return (
        split_rows.rollup("split", key)
        .agg(F.count(F.lit(1)).alias("n"), F.grouping_id().alias("_g"))
        .where(F.col("_g") < 3)
        .select(key, "split", "n")
    )
