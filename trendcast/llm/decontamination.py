"""Benchmark passages in documents, found by SimHash fingerprints of item-sized windows.

Every item has a 64-bit fingerprint: bit b is the majority of bit b over the hashes of its word pairs.
Lengths are rounded down by less than a tenth, to a ladder of lengths, and an item is fingerprinted
over that many of its first words; a document is thus read once for items of all lengths, and an exact
copy always has the item's fingerprint.  For every length and every position the window's fingerprint is computed with bit-sliced counters, which count 64 bits at a time.  A multi-index over
16-bit blocks keeps each window that may lie within the radius: if two fingerprints differ in at most
``RADIUS`` bits, one of their four blocks differs in at most ``RADIUS // 4``, and every such block value
is marked.  Windows within the radius are then compared with the item by weighted five-word shingles.

A text shorter than an item has no window of its length.  It is compared as a whole with the items that
hold its shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.tables import read_table
from trendcast.llm.words import code_points, shingles, split_words

WIDTH = 5
SIMILARITY = 0.8
RADIUS = 15
#: Items go to every task; beyond so many bytes of text, split the benchmark and run it in parts.
MAX_BENCHMARK_BYTES = 64 << 20
#: Window positions at a time: the counters of one chunk stay in the processor's cache.
CHUNK = 1 << 16

RESULT = "doc_id long, item_id long, start long, end long, similarity double"


def fingerprints(words: np.ndarray, lengths: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """(length, fingerprints of all windows of that many words) for ascending ``lengths`` from 2.

    Plane p holds bit p of 64 counters a position.  All work is done in place, and each result must be
    used before the next is asked for.
    """
    pairs = shingles(words, 2)
    planes = np.zeros((max(lengths, default=0).bit_length(), len(pairs)), np.uint64)
    carry, spare, more, same = np.empty((4, len(pairs)), np.uint64)
    done = 0
    for length in lengths:
        if length > len(words):
            return
        for i in range(done, length - 1):
            n = len(pairs) - i
            carry[:n] = pairs[i:]
            for plane in planes[: (i + 1).bit_length(), :n]:
                np.bitwise_and(plane, carry[:n], out=spare[:n])
                np.bitwise_xor(plane, carry[:n], out=plane)
                carry, spare = spare, carry
        done = length - 1
        n, least = len(words) - done, done // 2 + 1
        # A bit is set if its counter is at least ``least``, compared from the highest plane down.
        more[:n], same[:n] = 0, ~np.uint64(0)
        for p in reversed(range(done.bit_length())):
            np.bitwise_and(same[:n], planes[p, :n], out=spare[:n])
            if not (least >> p) & 1:
                np.bitwise_or(more[:n], spare[:n], out=more[:n])
                np.bitwise_xor(same[:n], spare[:n], out=spare[:n])
            same, spare = spare, same
        np.bitwise_or(more[:n], same[:n], out=more[:n])
        yield length, more[:n]


def window_length(words: int) -> int:
    """The longest step of the ladder 2, 3, ... (each a tenth longer than the last) within ``words``."""
    length = 2
    while (longer := max(length + 1, length * 11 // 10)) <= words:
        length = longer
    return length


class Index:
    """Fingerprints and shingles of the items, by length of their windows."""

    def __init__(self, items: list[tuple[int, str]]):
        words = split_words(pa.array([text for _, text in items], pa.string()))
        self.items: dict[int, list[tuple[int, int, np.uint64, np.ndarray, np.ndarray]]] = defaultdict(list)
        for (item, _), low, high in zip(items, words.first[:-1], words.first[1:]):
            if (own := int(high - low)) > 1:
                text, length = words.hashes[low:high], window_length(own)
                ((_, print_),) = fingerprints(text[:length], [length])
                held = np.unique(shingles(text, WIDTH), return_counts=True)
                self.items[length].append((item, own, print_[0], *held))
        self.lengths = sorted(self.items)
        self.longest = max((item[1] for items in self.items.values() for item in items), default=0)
        # All items' shingles in order, with the item that has each.
        self.all = [item for items in self.items.values() for item in items]
        held = np.concatenate([np.zeros(0, np.uint64), *(item[3] for item in self.all)])
        order = np.argsort(held, kind="stable")
        self.runs, self.owner = held[order], np.repeat(np.arange(len(self.all)), [len(item[3]) for item in self.all])[order]
        self.marked = {n: self._mark([item[2] for item in self.items[n]]) for n in self.lengths}

    @staticmethod
    def _mark(prints: list[np.uint64]) -> np.ndarray:
        """For each value of a 16-bit block, the blocks (one bit each) in which an item comes near it."""
        marks = np.zeros(1 << 16, np.uint8)
        values = np.arange(1 << 16, dtype=np.uint16)
        for print_ in prints:
            for block, value in enumerate(np.array([print_]).view(np.uint16)):
                marks[np.bitwise_count(values ^ value) <= RADIUS // 4] |= np.uint8(1 << block)
        return marks

    def matches(self, words: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """(item, first word, words, similarity) of windows that hold an item; windows may overlap."""
        blocks = np.frombuffer(bytes([1, 2, 4, 8]), np.uint32)[0]
        runs, marks = shingles(words, WIDTH), np.empty(4 * len(words), np.uint8)
        for length, prints in fingerprints(words, self.lengths):
            hits = np.take(self.marked[length], prints.view(np.uint16), out=marks[: 4 * len(prints)], mode="clip")
            near = np.flatnonzero(np.bitwise_and(hits.view(np.uint32), blocks, out=hits.view(np.uint32)))
            for item, own, print_, held, counts in self.items[length]:
                close = near[np.bitwise_count(prints[near] ^ print_) <= RADIUS]
                close = close[close + own <= len(words)]
                if own >= WIDTH:  # so many of the window's shingles must be the item's to reach the similarity
                    windows = runs[close[:, None] + np.arange(own - WIDTH + 1)]
                    inside = held[np.searchsorted(held[:-1], windows)] == windows
                    close = close[inside.mean(axis=1) >= 2 * SIMILARITY / (1 + SIMILARITY) - 1e-9]
                for at in close:
                    similarity = _similarity(shingles(words[at : at + own], WIDTH), held, counts)
                    if similarity >= SIMILARITY:
                        yield item, int(at), own, similarity

    def short_texts(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, int, float]]:
        """(text, item, similarity) of whole texts that resemble a longer item; text d is ``words[first[d] : first[d + 1]]``."""
        if len(words) < WIDTH or not len(self.runs):
            return
        runs = shingles(words, WIDTH)
        known = np.r_[0, np.cumsum(self.runs[np.searchsorted(self.runs[:-1], runs)] == runs)]
        lengths = np.diff(first)
        texts = np.flatnonzero((lengths >= WIDTH) & (lengths < self.longest))
        low, high = first[texts], first[texts + 1] - WIDTH + 1
        # So many of the text's shingles must be an item's to reach the similarity.
        for d in texts[known[high] - known[low] >= SIMILARITY * (high - low)]:
            own = runs[first[d] : first[d + 1] - WIDTH + 1]
            spans = zip(*(np.searchsorted(self.runs, np.unique(own), side) for side in ("left", "right")))
            shared = np.bincount(np.concatenate([self.owner[a:b] for a, b in spans]), minlength=len(self.all))
            for n in np.flatnonzero(shared):
                item, length, _, held, counts = self.all[n]
                if length > lengths[d] and len(own) >= SIMILARITY * counts.sum():
                    similarity = _similarity(own, held, counts)
                    if similarity >= SIMILARITY:
                        yield int(d), item, similarity


def _similarity(runs: np.ndarray, held: np.ndarray, counts: np.ndarray) -> float:
    """Weighted similarity of ``runs`` and an item's different shingles with their counts."""
    found, times = np.unique(runs, return_counts=True)
    _, a, b = np.intersect1d(found, held, True, True)
    both = np.minimum(times[a], counts[b]).sum()
    return float(both / (times.sum() + counts.sum() - both))


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold a benchmark item, with its best place: (doc_id, item_id, start, end, similarity).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.  Start and end
    count code points.  Null and wordless texts match nothing, nor do items of a single word.  Items
    shorter than five words match where all their words stand in order.  An item given twice, or a
    repeated document row, is reported for each.
    """
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"the benchmark has {size} bytes of text; the limit is {MAX_BENCHMARK_BYTES}")
    index = docs.sparkSession.sparkContext.broadcast(Index([tuple(r) for r in items.collect()]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = index.value.lengths
        for batch in batches:
            found = _search(batch, index.value) if lengths else []
            columns = list(zip(*found)) or [[]] * 5
            types = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "start", "end", "similarity"]
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, RESULT)


def _search(batch: pa.RecordBatch, index: Index) -> list[tuple]:
    """Search all texts of a batch as one run of words; windows over the end of a text are left out.

    Texts that are shorter than an item are compared with it as a whole.
    """
    words, found = split_words(batch.column(1)), {}
    for low in range(0, len(words.hashes), CHUNK):
        for item, at, own, similarity in index.matches(words.hashes[low : low + CHUNK + index.longest - 1]):
            at += low
            doc = int(np.searchsorted(words.first, at, "right")) - 1
            if at + own <= words.first[doc + 1] and similarity > found.get((doc, item), (0,))[0]:
                found[doc, item] = similarity, words.starts[at], words.ends[at + own - 1]
    for doc, item, similarity in index.short_texts(words.hashes, words.first):
        if similarity > found.get((doc, item), (0,))[0]:
            found[doc, item] = similarity, words.starts[words.first[doc]], words.ends[words.first[doc + 1] - 1]
    rows = []
    for (doc, item), (similarity, start, end) in found.items():
        rows.append((batch.column(0)[doc].as_py(), item, *code_points(batch.column(1)[doc], start, end), similarity))
    return rows


def contaminated_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ``documents`` that hold a passage of ``benchmark``."""
    return find_passages(read_table(spark, table_dir, "documents"), read_table(spark, table_dir, "benchmark"))
