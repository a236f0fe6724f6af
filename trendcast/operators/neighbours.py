"""Approximate nearest neighbours over all symbols pooled, by sorted neighbourhoods.

Exact pooled search compares every test row with every training row, which
grows with the square of the data.  Here each row gets a space-filling-curve
key instead: the scaled features are rotated at random, quantised and their
bits interleaved (a Z-order or Morton code), so rows close in feature space
tend to be close in key order.  All rows are range-partitioned and sorted by
the key -- balanced partitions whatever the data's skew, since ties in the key
are split by symbol and date -- and each test row looks only at the ``width``
training rows on either side of it in key order.  Several independent
rotations are unioned to recover neighbours one ordering separates, then the
``k`` nearest candidates by true distance are kept.

Work is O(n log n) with one range shuffle per rotation; every task handles a
bounded slice of the sorted rows, and the ``width`` training rows on either side
of it, so that partition edges change nothing.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendcast.workspace import checkpoint_root

BITS = 10  # quantisation bits per dimension


def _morton(features: Sequence[str], rotation: np.ndarray, shift: np.ndarray, span: float = 4.0) -> Column:
    """Interleaved bits of the quantised, rotated coordinates."""
    cells = 1 << BITS
    quantised = []
    for j in range(rotation.shape[1]):
        y = F.lit(0.0)
        for i, f in enumerate(features):
            y = y + F.lit(float(rotation[i, j])) * F.col(f)
        cell = F.floor((y + F.lit(span)) / F.lit(2 * span) * F.lit(cells) + F.lit(float(shift[j])))
        quantised.append(F.least(F.greatest(cell, F.lit(0)), F.lit(cells - 1)).cast("long"))
    code = F.lit(0).cast("long")
    d = len(quantised)
    for bit in range(BITS):
        for j, q in enumerate(quantised):
            code = code.bitwiseOR(F.shiftleft(F.shiftright(q, bit).bitwiseAND(F.lit(1)), bit * d + j))
    return code


def _edge_rows(width: int):
    """The first and last ``width`` training rows of each partition."""

    def run(batches):
        frames = [frame[frame["_test"] == 0] for frame in batches]
        if frames:
            train = pd.concat(frames, ignore_index=True)
            yield train if len(train) <= 2 * width else pd.concat([train.head(width), train.tail(width)])

    return run


def _neighbour_candidates(features: Sequence[str], k: int, width: int, edges: pd.DataFrame | None = None):
    def run(batches):
        frames = list(batches)
        if not frames:
            return
        part = pd.concat(frames, ignore_index=True)
        if edges is not None and len(part):
            own = part["_part"].iloc[0]
            before, after = edges[edges["_part"] < own].tail(width), edges[edges["_part"] > own].head(width)
            part = pd.concat([before, part, after], ignore_index=True)
        is_test = part["_test"].to_numpy() == 1
        train = part[~is_test]
        test = part[is_test]
        if test.empty or train.empty:
            return
        train_pos = np.flatnonzero(~is_test)
        test_pos = np.flatnonzero(is_test)
        ins = np.searchsorted(train_pos, test_pos)
        offsets = np.arange(-width, width)
        idx = ins[:, None] + offsets[None, :]
        valid = (idx >= 0) & (idx < len(train_pos))
        idx = np.clip(idx, 0, len(train_pos) - 1)
        x_tr = train[list(features)].to_numpy(dtype="float64")
        x_te = test[list(features)].to_numpy(dtype="float64")
        dist = np.zeros(idx.shape)
        for j in range(x_tr.shape[1]):
            diff = x_te[:, j][:, None] - x_tr[idx, j]
            dist = dist + diff * diff
        dist = np.where(valid, dist, np.inf)
        order = np.argsort(dist, axis=1, kind="stable")[:, :k]
        rows = np.arange(len(test))[:, None]
        chosen = idx[rows, order]
        ok = np.isfinite(dist[rows, order])
        flat_t = np.repeat(np.arange(len(test)), order.shape[1])[ok.ravel()]
        flat_c = chosen.ravel()[ok.ravel()]
        yield pd.DataFrame(
            {
                "symbol": test["symbol"].to_numpy()[flat_t],
                "date": test["date"].to_numpy()[flat_t],
                "n_symbol": train["symbol"].to_numpy()[flat_c],
                "n_date": train["date"].to_numpy()[flat_c],
                "distance": dist[rows, order].ravel()[ok.ravel()],
                "n_label": train["label"].to_numpy()[flat_c].astype("int32"),
            }
        )

    return run


def approx_knn_direction(
    train: DataFrame,
    test: DataFrame,
    features: Sequence[str],
    k: int = 5,
    width: int = 16,
    rotations: int = 3,
    rows_per_partition: int = 200_000,
    seed: int = 42,
) -> DataFrame:
    """``p_up`` per test row from about ``k`` nearest training rows of any symbol.

    Ties in distance go to the earlier date, then the smaller symbol.
    """
    feats = list(features)
    both = train.select("symbol", "date", *feats, F.col("label").cast("int").alias("label"), F.lit(0).alias("_test"))
    both = both.unionByName(
        test.select("symbol", "date", *feats, F.lit(None).cast("int").alias("label"), F.lit(1).alias("_test"))
    )
    n_rows = both.count()
    partitions = max(1, math.ceil(n_rows / rows_per_partition))
    rng = np.random.default_rng(seed)
    schema = "symbol string, date date, n_symbol string, n_date date, distance double, n_label int"
    candidates = None
    for _ in range(rotations):
        rotation, _r = np.linalg.qr(rng.normal(size=(len(feats), len(feats))))
        shift = rng.uniform(0.0, 1.0, size=len(feats))
        keyed = both.withColumn("_code", _morton(feats, rotation, shift))
        ordered = keyed.repartitionByRange(partitions, "_code", "symbol", "date").sortWithinPartitions(
            "_code", "symbol", "date"
        )
        edges = None
        if partitions > 1:
            checkpoint_root(both.sparkSession)
            ordered = ordered.withColumn("_part", F.spark_partition_id()).checkpoint()
            edges = ordered.mapInPandas(_edge_rows(width), ordered.schema).toPandas()
            edges = edges.sort_values(["_part", "_code", "symbol", "date"], ignore_index=True)
        found = ordered.mapInPandas(_neighbour_candidates(feats, k, width, edges), schema)
        candidates = found if candidates is None else candidates.unionByName(found)
    unique = candidates.dropDuplicates(["symbol", "date", "n_symbol", "n_date"])
    w = Window.partitionBy("symbol", "date").orderBy("distance", "n_date", "n_symbol")
    nearest = unique.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
    return nearest.groupBy("symbol", "date").agg(F.avg("n_label").alias("p_up"))
