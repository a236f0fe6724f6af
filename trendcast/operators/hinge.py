"""Support-vector classifiers on random Fourier features that are computed anew whenever rows are read.

A model minimises ``C`` times the summed hinge loss plus half the squared weight norm, intercept unpenalised, by
Newton's method.  The corner of the hinge is rounded off for that (Chapelle, 2007): first so widely that one
step solves it, then narrowly.  Models that leave out different parts of the rows are fitted together.

Rows are kept as packed blocks of their few inputs, hundreds of times smaller than their features, and every
step leaves one sum per model, added up on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Half the width of the rounded corner; the last one is that of the result.
WIDTHS = (2.0, 0.1)
#: A fit ends with the step that lowers the loss by less than this share; before the last width by less than the first.
TOLERANCES = (1e-4, 1e-7)
MAX_STEPS = 100
#: Parts of a Newton step that are tried.
PARTS = 2.0 ** -np.arange(14)
#: No part of the rows is left out.
NONE = -1


def pack_rows(rows: DataFrame, features: Sequence[str], label: Column, part: Column) -> DataFrame:
    """Blocks of rows: side (-1 or 1, by the label 0 or 1), part and features as one binary value."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                block = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
                yield pa.RecordBatch.from_arrays([pa.array([block.astype(np.float32).tobytes()], pa.binary())], ["block"])

    inputs = [(2 * label - 1).cast("double").alias("side"), part.cast("double").alias("part")]
    inputs += [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)]
    return rows.select(*inputs).mapInArrow(pack, "block binary")


@dataclass(frozen=True)
class FourierSums:
    """Sums over blocks of rows for models (``at``: weights and intercept) that each leave out one part."""

    weights: np.ndarray
    offsets: np.ndarray

    def read(self, block: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Side, part, and features with a last one of 1."""
        rows = np.frombuffer(block, np.float32).reshape(-1, len(self.weights) + 2)
        mapped = rows[:, 2:] @ self.weights.astype(np.float32) + self.offsets.astype(np.float32)
        mapped = math.sqrt(2.0 / len(self.offsets)) * np.cos(mapped, out=mapped).astype(float)
        return rows[:, :1].astype(float), rows[:, 1:2], np.column_stack([mapped, np.ones(len(rows))])

    def slopes(self, at: np.ndarray, left_out: np.ndarray, width: float) -> Callable:
        """Gradient and Hessian of every model's loss."""

        def run(blocks: Iterator[Row]) -> Iterator[np.ndarray]:
            total = np.zeros((len(at), at.shape[1] + 1, at.shape[1]))
            for (block,) in blocks:
                side, part, x = self.read(block)
                gap = np.where(part == left_out, -np.inf, 1 - side * (x @ at.T))
                total[:, 0] -= (side * (np.clip(gap, -width, width) + width) / (2 * width)).T @ x
                for model, near in enumerate((np.abs(gap) < width).T):
                    total[model, 1:] += x[near].T @ x[near] / (2 * width)
            yield total

        return run

    def losses(self, at: np.ndarray, ahead: np.ndarray, left_out: np.ndarray, width: float) -> Callable:
        """Every model's loss where it is, and after each part of the step ``ahead``."""

        def run(blocks: Iterator[Row]) -> Iterator[np.ndarray]:
            total = np.zeros((1 + len(PARTS), len(at)))
            for (block,) in blocks:
                side, part, x = self.read(block)
                gap = np.where(part == left_out, -np.inf, 1 - side * (x @ at.T))
                change = side * (x @ ahead.T)
                for i, share in enumerate((0.0, *PARTS)):
                    moved = gap - share * change
                    corner = np.clip(moved, -width, width) + width
                    total[i] += (corner**2 / (4 * width) + np.maximum(moved - width, 0)).sum(axis=0)
            yield total

        return run


def fit_hinge(
    blocks: DataFrame, sums: FourierSums, left_out: Sequence[int], c: float, start: np.ndarray | None = None
) -> np.ndarray:
    """Weights and intercept of one model for each part in ``left_out``, which it isn't fitted on.

    ``start`` is a model near the optimum, such as that of all rows.
    """
    size = len(sums.offsets)
    penalty = np.append(np.full(size, 1.0 / c), 0.0)
    at = np.tile(np.zeros(size + 1) if start is None else start, (len(left_out), 1))
    parts = np.array(left_out)
    add = lambda job: blocks.rdd.mapPartitions(job).treeReduce(np.add)
    for width, tolerance in list(zip(WIDTHS, TOLERANCES))[0 if start is None else -1 :]:
        open_ = np.arange(len(at))
        for _ in range(MAX_STEPS):
            now = at[open_]
            slopes = add(sums.slopes(now, parts[open_], width))
            ahead = np.stack([
                -np.linalg.lstsq(s[1:] + np.diag(penalty), s[0] + penalty * w, rcond=None)[0] for s, w in zip(slopes, now)
            ])
            tried = now + np.append(0.0, PARTS)[:, None, None] * ahead
            loss = add(sums.losses(now, ahead, parts[open_], width)) + (penalty * tried**2).sum(axis=2) / 2
            best = loss.argmin(axis=0)
            models = np.arange(len(now))
            at[open_] = tried[best, models]
            open_ = open_[loss[0] - loss[best, models] > tolerance * loss[0]]
            if not len(open_):
                break
    return at


def held_out_margins(blocks: DataFrame, sums: FourierSums, models: dict[int, np.ndarray]) -> DataFrame:
    """(label, margin) of the rows of each part by its own model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_pylist():
                side, part, x = sums.read(block)
                margins = np.zeros(len(x))
                for key, model in models.items():
                    own = part[:, 0] == key
                    margins[own] = x[own] @ model
                yield pa.RecordBatch.from_arrays([pa.array((side[:, 0] + 1) / 2), pa.array(margins)], ["label", "margin"])

    return blocks.mapInArrow(run, "label double, margin double")
