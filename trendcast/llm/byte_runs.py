"""Whole columns of texts cut into runs of bytes, without a loop over texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_runs(texts: pa.Array, inside: np.ndarray, lower: bool = False) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All longest runs of bytes that ``inside`` (one flag per byte) allows, and the text that each comes from.

    A line feed must be outside, and bytes over 127 all inside or all outside.  With ``lower``, the letters A to Z
    become small; others stay.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    texts = pc.binary_join_element_wise(texts, pa.scalar("", pa.large_string()), pa.scalar("\n", pa.large_string()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]] if len(texts) else np.zeros(0, np.uint8)
    kept = inside[data]
    edges = np.flatnonzero(np.diff(kept, prepend=False))  # every text now ends outside, and so do its runs
    starts, ends = edges[::2], edges[1::2]
    cuts = np.append(0, np.cumsum(ends - starts))
    data = data[kept]
    if lower:
        data = data + 32 * ((data >= 65) & (data <= 90)).astype(np.uint8)
    runs = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(cuts), pa.py_buffer(data))
    return runs, np.searchsorted(bounds[1:] - bounds[0], starts, "right")


def bounded(batches: Iterator[pa.RecordBatch], column: int | str, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in parts of about ``size`` bytes of text, so that long texts don't add up in memory."""
    for batch in batches:
        yield from slices(batch, column, size) if batch.num_rows else [batch]


def slices(batch: pa.RecordBatch, column: int | str, size: int) -> Iterator[pa.RecordBatch]:
    """The batch in parts of about ``size`` bytes of ``column``; a longer text is a part of its own."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    firsts = [0, *(np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1), len(sizes)]
    for first, last in zip(firsts, firsts[1:]):
        if last > first:
            yield batch.slice(first, last - first)
