"""Bookkeeping of a model search: candidates, record-setters and the winner.

A candidate is one (start date, model, threshold) cell of the grid with its
accuracy.  The grid is a configuration -- a few start dates times a few models
times eleven thresholds -- so the candidate table has a fixed, small size no
matter how much price data was scored; the running maximum over it is a single
ordered window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEARCH_ORDER = ("start_date", "model_pos", "threshold", "run_id")


def _search_order(order: tuple[str, ...]) -> list:
    """Ascending search order.  A NULL start means all history, so it sorts first;
    a run without a declared model position sorts after the declared ones."""
    return [F.col(c).asc_nulls_first() if c == "start_date" else F.col(c).asc_nulls_last() for c in order]


def grid_candidates(sweep: DataFrame, runs: DataFrame, experiment: str = "grid") -> DataFrame:
    """Threshold-sweep rows of the grid's runs with their start date, model and model position."""
    grid = runs.where(F.col("experiment") == experiment).select("run_id", "start_date", "model", "model_pos")
    return sweep.join(grid, "run_id").select(
        "run_id", "start_date", "model", "model_pos", "threshold", "accuracy"
    )


def search_records(candidates: DataFrame, order: tuple[str, ...] = SEARCH_ORDER) -> DataFrame:
    """Candidates whose accuracy strictly beats every earlier one in search order (and 0)."""
    w = Window.orderBy(*_search_order(order)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    best_before = F.coalesce(F.max("accuracy").over(w), F.lit(0.0))
    staged = candidates.withColumn("_best_before", best_before)
    return staged.where(F.col("accuracy") > F.col("_best_before")).drop("_best_before")


def best_configuration(candidates: DataFrame, order: tuple[str, ...] = SEARCH_ORDER) -> DataFrame:
    """The single best candidate: highest accuracy, then earliest in search order.

    Empty when every accuracy is 0 or there is no candidate.
    """
    return (
        candidates.where(F.col("accuracy") > 0)
        .orderBy(F.col("accuracy").desc(), *_search_order(order))
        .limit(1)
    )
