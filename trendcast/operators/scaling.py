"""Z-score scaling with pooled means and population deviations.

The statistics are one aggregate (partial per partition, merged once), so they
are a single row per group of ``by`` columns -- a size fixed by the grouping,
not by the data -- and are joined back as a broadcast.  A deviation of 0 is
replaced by 1, as a constant column should be left centred but unscaled.
MLlib's StandardScaler divides by the sample deviation, which is why the
statistics are computed here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scaling_stats(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Mean and population deviation (0 replaced by 1) of each feature, per ``by`` group."""
    aggs = []
    for f in features:
        aggs.append(F.avg(f).alias(f"_mean_{f}"))
        aggs.append(F.stddev_pop(f).alias(f"_sd_{f}"))
    stats = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return stats.withColumns(
        {f"_sd_{f}": F.when(F.col(f"_sd_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"_sd_{f}")) for f in features}
    )


def apply_scaling(
    df: DataFrame, stats: DataFrame, features: Sequence[str], by: Sequence[str] = (), prefix: str = "z_"
) -> DataFrame:
    """``prefix + f = (f - mean) / deviation`` using the statistics of ``scaling_stats``."""
    small = F.broadcast(stats)
    joined = df.join(small, list(by), "left") if by else df.crossJoin(small)
    scaled = joined.withColumns(
        {f"{prefix}{f}": (F.col(f) - F.col(f"_mean_{f}")) / F.col(f"_sd_{f}") for f in features}
    )
    return scaled.drop(*[c for f in features for c in (f"_mean_{f}", f"_sd_{f}")])


def standardize(
    df: DataFrame,
    features: Sequence[str],
    fit_on: Column | None = None,
    by: Sequence[str] = (),
    prefix: str = "z_",
) -> DataFrame:
    """Scale ``features`` with statistics of the rows matching ``fit_on`` (all rows if None)."""
    source = df if fit_on is None else df.where(fit_on)
    return apply_scaling(df, scaling_stats(source, features, by), features, by, prefix)


def standardize_train(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Scale with training-row statistics only, so test rows never leak into the scaling."""
    return standardize(df, features, F.col("split") == "train", by, prefix)


def standardize_all(df: DataFrame, features: Sequence[str], by: Sequence[str] = (), prefix: str = "z_") -> DataFrame:
    """Scale with statistics of all rows, train and test together."""
    return standardize(df, features, None, by, prefix)
