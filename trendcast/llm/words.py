"""Words of whole Arrow string columns as 64-bit hashes, without a Python loop over words.

A word is a run of ASCII letters, digits and any non-ASCII characters, in lower case; other ASCII
characters separate words.  Null texts have no words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, to stay within the processor's caches.
BLOCK = 1 << 18
_BASE = 0x100000001B3
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ", *range(128, 256)]] = True


def mix_bits(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, length: int) -> np.ndarray:
    out = np.full(length, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


@dataclass
class Words:
    """``hashes[first[d]:first[d + 1]]`` are the words of text ``d``; starts and ends are its byte offsets."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def split_words(texts: pa.Array, stem: int = 0) -> Words:
    """All words of ``texts``, in order; with ``stem``, words that begin with the same so many bytes are equal."""
    texts = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[: bounds[-1]] if data else np.zeros(0, np.uint8)
    inside = _IN_WORD[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(bounds[(bounds > 0) & (bounds < len(data))])  # words end with their text
    starts[edges] = inside[edges]
    ends[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashed = np.minimum(ends, starts + stem) if stem else ends
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + BLOCK, "right")))
        low, high = starts[at], ends[to - 1]
        length = 1 << max(18, int(high - low).bit_length())
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum((data[low:high].astype(np.uint64) + np.uint64(1)) * _powers(_BASE, length)[: high - low], out=sums[1:])
        back = _powers(pow(_BASE, -1, 1 << 64), length)[starts[at:to] - low]
        hashes[at:to] = mix_bits((sums[hashed[at:to] - low] - sums[starts[at:to] - low]) * back)
        at = to
    first = np.searchsorted(starts, bounds)
    owner = np.repeat(np.arange(len(texts)), np.diff(first))
    return Words(hashes, starts - bounds[owner], ends - bounds[owner], first)


def code_points(text: pa.Scalar, *places: int) -> list[int]:
    """Places of ``Words`` in a text as code points of the original.

    Words are cut from the text in small letters.  There a character may take more or fewer bytes, but it is
    still one character.
    """
    data = pc.utf8_lower(text).as_py().encode()
    return [len(data[:place].decode()) for place in places]


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if not len(words):
        return words
    runs = max(1, len(words) - width + 1)
    out = np.zeros(runs, np.uint64)
    for i in range(min(width, len(words))):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i : i + runs]
    return mix_bits(out)
