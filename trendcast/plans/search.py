"""The model search: start dates x models x decision thresholds, scored on the holdout.

The grid comes from the run configurations (``forecast_runs`` rows of the ``grid`` experiment): each row is a
start date, features, their scaling, a number of test rows and a model with its settings.  Rows that differ in
the model only share one holdout.  All holdouts are written as one table, which every fit reads; models of a kind
are fitted together where they can be: trees in one job of independent tasks, logistic models in one aggregate
per step, neighbours in one co-grouped search.  The scored test rows are then swept over all thresholds at once.

The selection score is measured on the same rows it is chosen on, so it is a
selection score, not an out-of-sample accuracy.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.operators import metrics, models, search
from trendcast.operators.logistic import fit_logistic_groups, score_logistic
from trendcast.operators.trees import TreeEnsemble, TreeSettings, fit_trees, take_samples
from trendcast.plans.features import FLAGSHIP_COLUMNS, FLAGSHIP_FEATURES, TEST_ROWS, labelled_rows
from trendcast.plans.prices import load_series
from trendcast.sources.tables import read_table
from trendcast.workspace import checkpoint_root, new_workspace

SCORED = "run_id bigint, symbol string, date date, label int, p_up double"


@dataclass(frozen=True)
class Holdout:
    """The rows that a grid row trains and tests on; no start means all history."""

    start: dt.date | None
    features: tuple[str, ...]
    scaling: str | None
    test_rows: int


@dataclass(frozen=True)
class GridCell:
    run_id: int
    holdout: Holdout
    model: str
    c: float
    neighbours: int
    trees: TreeSettings | None


def _tree_settings(model: str, params: Mapping) -> TreeSettings | None:
    common = {"trees": params.get("trees") or 100, "depth": params.get("depth")}
    if model == "boosting":
        return TreeSettings("boosting", **common, rate=params.get("rate") or 0.1)
    if model in ("forest_small", "forest_large", "forest_full"):
        return TreeSettings("forest", **common, min_rows_to_split=5 if model == "forest_full" else 2)
    if model not in ("logistic", "knn", "svm"):
        raise ValueError(f"unknown model {model!r} in the grid")
    return None


def grid_cells(runs: DataFrame, experiment: str = "grid") -> list[GridCell]:
    """The grid's configurations (a handful of rows) as plain specs on the driver."""
    cells = []
    for r in runs.where(F.col("experiment") == experiment).collect():
        params = r["params"].asDict() if r["params"] is not None else {}
        test_rows = TEST_ROWS if r["test_rows"] is None else r["test_rows"]
        holdout = Holdout(r["start_date"], tuple(r["features"] or FLAGSHIP_FEATURES), r["scaling"], test_rows)
        trees = _tree_settings(r["model"], params)
        cells.append(GridCell(r["run_id"], holdout, r["model"], params.get("c") or 1.0, params.get("neighbours") or 5, trees))
    return sorted(cells, key=lambda cell: cell.run_id)


def holdout_rows(series_df: DataFrame, holdouts: Sequence[Holdout]) -> DataFrame:
    """(holdout, symbol, date, label, split, in_scale, x): each holdout's rows, by its place in ``holdouts``.

    ``x`` has the unscaled features, and ``in_scale`` marks the rows whose statistics scale them.
    """
    parts = []
    for features in dict.fromkeys(h.features for h in holdouts):
        kinds = F.array(*[
            F.struct(
                F.lit(i).alias("holdout"), F.lit(h.start).cast("date").alias("start"), F.lit(h.test_rows).alias("test_rows"),
                F.lit(h.scaling).cast("string").alias("scaling"),
            )
            for i, h in enumerate(holdouts) if h.features == features
        ])
        rows = labelled_rows(series_df, tuple(dict.fromkeys((*FLAGSHIP_COLUMNS, *features))))
        rows = rows.select(
            "symbol", "date", "label", models.feature_array(features).alias("x"),
            F.inline(F.filter(kinds, lambda kind: kind["start"].isNull() | (kind["start"] <= F.col("date")))),
        )
        newest = Window.partitionBy("symbol", "holdout").orderBy(F.col("date").desc())
        test = F.row_number().over(newest) <= F.col("test_rows")
        rows = rows.withColumn("split", F.when(test, "test").otherwise("train"))
        in_scale = (F.col("scaling") == "all") | ((F.col("scaling") == "train") & (F.col("split") == "train"))
        parts.append(rows.select("holdout", "symbol", "date", "label", "split", F.coalesce(in_scale, F.lit(False)).alias("in_scale"), "x"))
    return reduce(DataFrame.unionByName, parts)


def scale_holdouts(rows: DataFrame) -> DataFrame:
    """``x`` scaled within each holdout by mean and population deviation (0 replaced by 1), if it has a scaling."""
    spread = F.stddev_pop("v")
    statistics = (
        rows.where("in_scale").select("holdout", F.posexplode("x").alias("i", "v")).groupBy("holdout", "i")
        .agg(F.avg("v").alias("mean"), F.when(spread > 0, spread).otherwise(1.0).alias("deviation"))
        .groupBy("holdout").agg(F.array_sort(F.collect_list(F.struct("i", "mean", "deviation"))).alias("scale"))
    )
    scaled = F.transform("x", lambda v, i: (v - F.col("scale")[i]["mean"]) / F.col("scale")[i]["deviation"])
    x = F.when(F.col("scale").isNull(), F.col("x")).otherwise(scaled)
    return rows.join(F.broadcast(statistics), "holdout", "left").select(*[c for c in rows.columns if c != "x"], x.alias("x"))


def _wide(rows: DataFrame, size: int) -> tuple[DataFrame, list[str]]:
    names = [f"x{i}" for i in range(size)]
    return rows.select("*", *[F.col("x")[i].alias(name) for i, name in enumerate(names)]), names


def _of_cells(rows: DataFrame, cells: Mapping[GridCell, int]) -> DataFrame:
    """``rows`` of the cells' holdouts, once for each cell (``run_id``)."""
    table = rows.sparkSession.createDataFrame([(at, cell.run_id) for cell, at in cells.items()], "holdout int, run_id bigint")
    return rows.join(F.broadcast(table), "holdout")


def _score_logistic(train: DataFrame, test: DataFrame, cells: Mapping[GridCell, int]) -> DataFrame:
    first = next(iter(cells))
    train, names = _wide(_of_cells(train, cells), len(first.holdout.features))
    fitted = fit_logistic_groups(train, names, ["run_id"], c=first.c, rescale=False)
    return score_logistic(_wide(_of_cells(test, cells), len(names))[0], fitted, names, ["run_id"])


def _score_knn(train: DataFrame, test: DataFrame, cells: Mapping[GridCell, int]) -> DataFrame:
    first = next(iter(cells))
    series = F.concat_ws(":", "run_id", "symbol").alias("series")
    train, names = _wide(_of_cells(train, cells).select("*", series), len(first.holdout.features))
    test, _ = _wide(_of_cells(test, cells).select("*", series), len(names))
    return test.join(models.knn_direction(train, test, names, first.neighbours, key="series"), ["series", "date"])


def _score_svm(train: DataFrame, test: DataFrame, cells: Mapping[GridCell, int]) -> DataFrame:
    (cell, at), = cells.items()
    train, names = _wide(train.where(F.col("holdout") == at), len(cell.holdout.features))
    test, _ = _wide(test.where(F.col("holdout") == at), len(names))
    return models.fit_kernel_svm(train, names, cell.c).score(test).withColumn("run_id", F.lit(cell.run_id))


def _score_trees(train: DataFrame, test: DataFrame, cells: Mapping[GridCell, int]) -> DataFrame:
    samples = take_samples(_of_cells(train, cells).select(*train.columns).distinct(), F.col("x"), "holdout")
    ensembles = fit_trees(train.sparkSession, samples, {cell.run_id: (at, cell.trees) for cell, at in cells.items()})
    sent = train.sparkSession.sparkContext.broadcast([(cell.run_id, at, ensembles[cell.run_id]) for cell, at in cells.items()])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorers: list[tuple[int, int, TreeEnsemble]] = sent.value
        for batch in batches:
            for run_id, at, ensemble in scorers:
                rows = batch[batch["holdout"] == at]
                if len(rows):
                    p_up = ensemble.p_up(np.stack(rows["x"].to_numpy()))
                    yield rows[["symbol", "date", "label"]].assign(run_id=run_id, p_up=p_up)

    return test.select("holdout", "symbol", "date", "label", "x").mapInPandas(score, SCORED)


def _batches(cells: Mapping[GridCell, int]) -> list[tuple[Callable, dict[GridCell, int]]]:
    """Cells that are fitted together, and by what; the slowest come first."""

    def kind(cell: GridCell) -> tuple:
        if cell.trees:
            return (1,)
        size = len(cell.holdout.features)
        return {"svm": (0, cell.run_id), "logistic": (2, size, cell.c), "knn": (3, size, cell.neighbours)}[cell.model]

    fits = (_score_svm, _score_trees, _score_logistic, _score_knn)
    return [(fits[k[0]], {cell: cells[cell] for cell in part}) for k, part in groupby(sorted(cells, key=kind), key=kind)]


def search_scores(spark: SparkSession, table_dir: str, workers: int = 8) -> tuple[DataFrame, DataFrame]:
    """Scored test rows of every grid cell (``run_id, symbol, date, label, p_up``) and the runs."""
    checkpoint_root(spark)
    runs = read_table(spark, table_dir, "forecast_runs")
    cells = grid_cells(runs)
    if not cells:
        return spark.createDataFrame([], SCORED), runs
    holdouts = list(dict.fromkeys(cell.holdout for cell in cells))
    folder = new_workspace(spark, "model_search")
    holdout_rows(load_series(spark, table_dir), holdouts).write.parquet(f"{folder}/unscaled")
    scale_holdouts(spark.read.parquet(f"{folder}/unscaled")).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    trained = {r["holdout"] for r in train.select("holdout").distinct().collect()}
    for i, holdout in enumerate(holdouts):
        if i not in trained:
            raise ValueError(f"no training rows remain for {holdout}")

    def run(batch: tuple[Callable, dict[GridCell, int]]) -> DataFrame:
        score, part = batch
        return score(train, test, part).select("run_id", "symbol", "date", "label", "p_up").checkpoint()

    with ThreadPoolExecutor(workers) as pool:
        parts = list(pool.map(run, _batches({cell: holdouts.index(cell.holdout) for cell in cells})))
    return reduce(DataFrame.unionByName, parts), runs


def model_search(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every grid candidate's accuracy, whether it set a record in search order, and the winner."""
    scored, runs = search_scores(spark, table_dir)
    sweep = metrics.threshold_sweep(scored, by=["run_id"])
    candidates = search.grid_candidates(sweep, runs)
    records = search.search_records(candidates).select("run_id", "threshold", F.lit(True).alias("is_record"))
    best = search.best_configuration(candidates).select("run_id", "threshold", F.lit(True).alias("is_best"))
    flagged = (
        candidates.join(records, ["run_id", "threshold"], "left")
        .join(best, ["run_id", "threshold"], "left")
        .withColumns(
            {
                "is_record": F.coalesce("is_record", F.lit(False)),
                "is_best": F.coalesce("is_best", F.lit(False)),
            }
        )
    )
    order = Window.orderBy(
        F.col("start_date").asc_nulls_first(), F.col("model_pos").asc_nulls_last(), "threshold", "run_id"
    )
    return flagged.withColumn("search_pos", F.row_number().over(order)).select(
        "search_pos", "run_id", "start_date", "model", "model_pos", "threshold", "accuracy", "is_record", "is_best"
    )
