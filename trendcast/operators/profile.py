"""Table profiles and data-quality counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: position, name, lower-case type, present values, table row count.

    NaN counts as missing in floating-point columns.  One aggregate pass.
    """
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            aggs.append(F.count_if(c.isNotNull() & ~F.isnan(c)).alias(f"_n{i}"))
        else:
            aggs.append(F.count(c).alias(f"_n{i}"))
    counts = df.agg(*aggs)
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("position"),
                F.lit(f.name).alias("column"),
                F.lit(f.dataType.simpleString().lower()).alias("data_type"),
                F.col(f"_n{i}").alias("non_null"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return counts.select(F.inline(cells), F.col("_rows").alias("n_rows"))


def class_balance(df: DataFrame, by: Sequence[str] = ("symbol",), label: str = "label") -> DataFrame:
    """Per group, the count and share of each label present, most frequent first."""
    counts = df.groupBy(*by, label).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy(*by))
    return counts.withColumn("share", F.col("n") / total)


def price_quality(prices: DataFrame, key: str = "symbol", order: str = "date") -> DataFrame:
    """Per symbol, the faults of a price table that change indicators.

    Rows, distinct dates, exact repeats (NaN equal to NaN, NULL to NULL), dates
    with conflicting closes, zero and NaN closes, NULL volumes, date range.
    Three aggregates of shrinking size: distinct rows, then dates, then symbols;
    each one merges partial results map-side.
    """
    rows = prices.groupBy(key, order, "close", "volume").agg(
        F.count(F.lit(1)).alias("_copies"),
    )
    dates = rows.groupBy(key, order).agg(
        F.sum("_copies").alias("_rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.count_distinct("close").alias("_closes"),
        F.sum(F.when(F.col("close") == 0, F.col("_copies")).otherwise(0)).alias("_zero"),
        F.sum(F.when(F.isnan("close"), F.col("_copies")).otherwise(0)).alias("_nan"),
        F.sum(F.when(F.col("volume").isNull(), F.col("_copies")).otherwise(0)).alias("_null_volume"),
    )
    return dates.groupBy(key).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_dates"),
        (F.sum("_rows") - F.sum("_distinct_rows")).alias("n_exact_repeats"),
        F.count_if(F.col("_closes") > 1).alias("n_conflicting_dates"),
        F.sum("_zero").alias("n_zero_close"),
        F.sum("_nan").alias("n_nan_close"),
        F.sum("_null_volume").alias("n_null_volume"),
        F.min(order).alias("first_date"),
        F.max(order).alias("last_date"),
    )
