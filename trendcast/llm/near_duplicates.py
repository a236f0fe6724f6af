"""Near-duplicate documents by Order MinHash, verified by banded alignment.

A text is read as its sequence of five-word shingles, repeats labelled by their occurrence.  Each of
``SKETCHES`` hash functions picks the ``MINIMA`` smallest shingles and keeps them in text order, so two
texts agree on a sketch only if they share these shingles in the same order.  Texts are similar if
their longest common subsequence of shingles is at least ``SIMILARITY`` of all that either has.

Exact copies are one text throughout.  Texts that share a sketch are not compared in all pairs: each
is compared with a leader of its group, groups have leaders by different orders, and further rounds
choose new leaders in groups that still span several classes, as long as many of their pairs are linked.
Copies in hot groups are thus joined at the cost of one comparison each.  The groups that are still open
then hold texts that mostly differ: those that share a part of their short signatures are compared by all of it,
and those that may be similar by their texts: each text with the closest ones first, then with those that are
still in another class.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.byte_runs import bounded
from trendcast.llm.components import connected_components
from trendcast.llm.tables import read_table, whole_groups
from trendcast.llm.words import mix_bits, shingles, split_words
from trendcast.workspace import checkpoint_root

WIDTH = 5
SIMILARITY = 0.8
SKETCHES = 16
MINIMA = 3
#: Orders by which groups choose their leaders in one round: one per sketch, which keeps rounds few.
ORDERS = SKETCHES
#: Share of a round's pairs that must be linked for another round of leaders; fewer links are found at less cost by
#: comparing all that is left.
LINKED = 0.1
#: Ids of texts (16 bytes each) are broadcast up to so many, and joined by a shuffle beyond.
BROADCAST_IDS = 1_000_000
_SEEDS = mix_bits(np.arange(1, SKETCHES + 1, dtype=np.uint64))
#: Smallest shingles in a signature, of 16 bits each, and the share that similar texts have in common at least:
#: four standard errors below ``SIMILARITY``.
SIGNATURE = 256
LIKELY = SIMILARITY - 4 * (SIMILARITY * (1 - SIMILARITY) / SIGNATURE) ** 0.5
#: Texts of a group that one task compares with each other.
BLOCK = 1024
#: Signature values that texts must share to meet in one part: at similarity 0.8, all of the 42 parts miss a pair
#: with a chance of (1 - 0.8 ** 6) ** 42, or 0.0003 %, less than the sketches do.
BAND = 6
#: Texts that each text is first compared with among those that may be similar; every further turn takes four times as many.
CLOSEST = 32
_SIGNATURE_SEEDS = mix_bits(np.arange(1001, 1001 + SIGNATURE, dtype=np.uint64))


def occurrence_labelled(runs: np.ndarray) -> np.ndarray:
    """``runs`` with the second, third, ... occurrence of a value changed, so that all differ."""
    order = np.argsort(runs, kind="stable")
    first = np.r_[True, runs[order][1:] != runs[order][:-1]]
    if first.all():
        return runs
    at = np.arange(len(runs))
    nth = np.empty(len(runs), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(first, at, 0))
    return np.where(nth > 0, mix_bits(runs + nth), runs)


def order_sketches(runs: np.ndarray) -> np.ndarray:
    """One hash per function: its smallest labelled shingles, in text order."""
    runs = occurrence_labelled(runs)
    out, step = [], max(1, (1 << 20) // len(runs))
    for low in range(0, SKETCHES, step):
        seeds = _SEEDS[low : low + step, None]
        ranks = (runs ^ seeds) * (seeds | np.uint64(1))
        if len(runs) > MINIMA:
            picked = np.sort(np.argpartition(ranks, MINIMA - 1, axis=1)[:, :MINIMA], axis=1)
        else:
            picked = np.tile(np.arange(len(runs)), (len(seeds), 1))
        hashed = seeds[:, 0]
        for column in runs[picked].T:
            hashed = mix_bits(hashed * np.uint64(31) + column)
        out.append(hashed)
    return np.concatenate(out).view(np.int64)


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Common subsequence / (all of a and b less it), or 0 where that is below ``least``.

    An alignment good enough leaves at most ``band`` elements out, so it never strays further from the
    diagonal, and only matches within the band are looked at.
    """
    total = len(a) + len(b)
    band = int(total * (1 - least) / (1 + least) + 1e-9)
    if not total or abs(len(a) - len(b)) > band:
        return 0.0
    order = np.argsort(b, kind="stable")
    ordered = b[order]
    low, high = np.searchsorted(ordered, a), np.searchsorted(ordered, a, "right")
    if total - 2 * np.count_nonzero(high > low) > band:  # too few of a's are in b
        return 0.0
    if (high - low).sum() > 4 * total:
        common = _common_by_rows(a, b, band)
    else:
        times = high - low
        i = np.repeat(np.arange(len(a)), times)
        nth = np.arange(len(i)) - np.repeat(np.cumsum(times) - times, times)
        j = order[np.repeat(high, times) - 1 - nth]  # for each i the later matches first
        j = j[np.abs(i - j) <= band]
        if len(j) < 2 or (j[1:] > j[:-1]).all():
            common = len(j)
        else:
            ends: list[int] = []
            for x in j.tolist():
                at = bisect_left(ends, x)
                ends[at : at + 1] = [x]
            common = len(ends)
    similarity = common / (total - common)
    return similarity if similarity >= least else 0.0


def _common_by_rows(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the common subsequence row by row, for texts that repeat themselves a lot."""
    best = np.zeros(len(b) + 1, np.int64)
    for i, x in enumerate(a):
        low, high = max(0, i - band), min(len(b), i + band + 1)
        taken = best[low:high] + (b[low:high] == x)
        np.maximum(taken, best[low + 1 : high + 1], out=taken)
        np.maximum.accumulate(taken, out=taken)
        best[low + 1 : high + 1] = np.maximum(taken, best[low])
        best[high + 1 :] = best[high]
    return int(best[-1])


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 1):
        words = split_words(batch.column(1))
        filled = [d for d in range(batch.num_rows) if words.first[d + 1] > words.first[d]]
        keys = [order_sketches(shingles(words.hashes[words.first[d] : words.first[d + 1]], WIDTH)) for d in filled]
        lists = pa.ListArray.from_arrays(
            np.arange(len(keys) + 1, dtype=np.int32) * SKETCHES, np.concatenate([np.zeros(0, np.int64), *keys])
        )
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(filled, pa.int64())), lists], ["node", "keys"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(bounded(batches, 2), 3):  # the words of a text take many times its room
        left, right = split_words(batch.column(2)), split_words(batch.column(3))
        similar = [
            aligned_similarity(
                shingles(left.hashes[left.first[d] : left.first[d + 1]], WIDTH),
                shingles(right.hashes[right.first[d] : right.first[d + 1]], WIDTH),
            )
            > 0
            for d in range(batch.num_rows)
        ]
        yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))


def signature(runs: np.ndarray) -> np.ndarray:
    """16 bits of the smallest labelled shingle under each of many hash functions."""
    runs = occurrence_labelled(runs)
    least = np.full(SIGNATURE, ~np.uint64(0))
    for low in range(0, len(runs), 1 << 12):
        ranks = (runs[low : low + (1 << 12)] ^ _SIGNATURE_SEEDS[:, None]) * (_SIGNATURE_SEEDS[:, None] | np.uint64(1))
        np.minimum(least, ranks.min(axis=1), out=least)
    return mix_bits(least).astype(np.uint16)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, 1):
        words = split_words(batch.column(1))
        signed = [
            signature(shingles(words.hashes[words.first[d] : words.first[d + 1]], WIDTH)).tobytes() for d in range(batch.num_rows)
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed, pa.binary())], ["node", "signature"])


def _likely_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch: group, component, node, signature, home block and the two blocks that meet, by group."""
    for table in whole_groups(batches):
        (batch,) = table.to_batches()
        groups, home, first, second = (batch.column(c).to_numpy() for c in (0, 4, 5, 6))
        signed = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint16).reshape(-1, SIGNATURE)
        component = np.unique(np.array(batch.column(1).to_pylist(), object), return_inverse=True)[1]
        edges = np.r_[0, np.flatnonzero(groups[1:] != groups[:-1]) + 1, len(groups)]
        a, b, shared = [np.zeros(0, int)], [np.zeros(0, int)], [np.zeros(0, int)]
        for low, high in zip(edges[:-1], edges[1:]):
            for n in range(low, high - 1):
                others = np.arange(n + 1, high)
                others = others[(component[n + 1 : high] != component[n]) & ((first[n] == second[n]) | (home[n + 1 : high] != home[n]))]
                same = np.count_nonzero(signed[others] == signed[n], axis=1)
                near = same >= LIKELY * SIGNATURE
                a.append(np.full(np.count_nonzero(near), n))
                b.append(others[near])
                shared.append(same[near])
        node = batch.column(2)
        pairs = [node.take(pa.array(np.concatenate(x))) for x in (a, b)]
        yield pa.RecordBatch.from_arrays([*pairs, pa.array(np.concatenate(shared))], ["a", "b", "shared"])


def remaining_pairs(keys: DataFrame, classes: DataFrame | None, texts: DataFrame) -> DataFrame:
    """(a, b, shared): pairs of texts from different classes that may be similar by what their signatures share.

    Texts of all groups that span several classes are compared, whatever the size of their group.
    """
    grouped = with_components(keys, classes)
    mixed = grouped.groupBy("key").agg((F.min("component") != F.max("component")).alias("open")).where("open").select("key")
    open_ = grouped.join(mixed, "key").select("node", "component").distinct().checkpoint()
    signed = texts_of(open_.select("node"), texts).select("node", "text").mapInArrow(_sign, "node binary, signature binary")
    signed = open_.join(signed.dropDuplicates(["node"]), "node").checkpoint()
    # A part holds the texts with one run of smallest shingles in common; similar texts share one of many.
    bands = F.transform(F.sequence(F.lit(0), F.lit(SIGNATURE // BAND - 1)), lambda n: F.xxhash64(n, F.substring("signature", n * 2 * BAND + 1, 2 * BAND)))
    parts = signed.select(F.explode(bands).alias("key"), "node", "component")
    sizes = parts.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), (F.min("component") != F.max("component")).alias("open"))
    parts = parts.join(sizes.where("open"), "key").withColumn("home", F.pmod(F.xxhash64("node"), "blocks"))
    # Every two blocks of a part meet in one task.
    parts = parts.withColumn("away", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    parts = parts.withColumn("first", F.least("home", "away")).withColumn("second", F.greatest("home", "away"))
    # Signatures are large, so only texts of parts that are still open take theirs along.
    dealt = parts.join(signed.select("node", "signature"), "node").select(F.xxhash64("key", "first", "second").alias("group"), "component", "node", "signature", "home", "first", "second")
    found = dealt.repartition("group").sortWithinPartitions("group").mapInArrow(_likely_pairs, "a binary, b binary, shared long")
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "shared").distinct()


def text_id(text: str = "text"):
    return F.unhex(F.md5(text))


def with_components(keys: DataFrame, classes: DataFrame | None) -> DataFrame:
    """``keys`` with the component of each node; a node that ``classes`` lacks is one of its own."""
    if classes is None:
        return keys.withColumn("component", F.col("node"))
    return keys.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_texts(docs: DataFrame) -> DataFrame:
    """(node, component) of the texts that resemble another text; a node is the MD5 digest of a text."""
    checkpoint_root(docs.sparkSession)
    texts = docs.where("text is not null").select(text_id().alias("node"), "text")
    sketches = texts.mapInArrow(_sketch, "node binary, keys array<long>").dropDuplicates(["node"]).checkpoint()
    keys = sketches.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").count().where("count > 1").select("key")
    keys = keys.join(shared, "key").checkpoint()
    classes = links = compared = None
    for turn in count():
        grouped = with_components(keys, classes)
        rank = F.xxhash64("node", F.pmod("key", F.lit(ORDERS)), F.lit(turn))
        leaders = grouped.groupBy("key").agg(
            F.min_by(F.struct("node", "component"), rank).alias("leader"),
            (F.min("component") != F.max("component")).alias("open"),
        )
        pairs = (
            grouped.join(leaders.where("open"), "key")
            .where("component != leader.component")
            .select(F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b"))
            .distinct()
        )
        if compared is not None:
            pairs = pairs.join(compared, ["a", "b"], "left_anti")
        pairs = pairs.checkpoint()
        found = _similar_pairs(pairs, texts)
        compared = pairs if compared is None else compared.union(pairs)
        links = found if links is None else links.union(found)
        classes = connected_components(links).checkpoint()
        if found.count() <= LINKED * pairs.count():
            break
    left = remaining_pairs(keys, classes, texts).join(compared, ["a", "b"], "left_anti").checkpoint()
    for turn in count():
        # Close texts soon make one class of a group, whose other pairs then need no comparison.
        closest = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
        ranked = left.withColumn("now", F.row_number().over(closest) <= CLOSEST * 4**turn).checkpoint()
        links = links.union(_similar_pairs(ranked.where("now").select("a", "b"), texts))
        classes = connected_components(links).checkpoint()
        left = ranked.where("not now").drop("now")
        for end in ("a", "b"):
            left = left.join(classes.select(F.col("node").alias(end), F.col("component").alias(f"{end}_class")), end, "left")
        left = left.where("coalesce(a_class, a) != coalesce(b_class, b)").select("a", "b", "shared").checkpoint()
        if left.isEmpty():
            return classes


def _similar_pairs(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose texts are similar."""
    needed = texts_of(pairs.select(F.explode(F.array("a", "b")).alias("node")), texts).dropDuplicates(["node"])
    return (
        pairs.join(needed.withColumnRenamed("node", "a"), "a")
        .join(needed.select(F.col("node").alias("b"), F.col("text").alias("other")), "b")
        .select("a", "b", "text", "other")
        .mapInArrow(_verify, "a binary, b binary")
        .checkpoint()
    )


def texts_of(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """The rows of ``texts`` with the given ids; texts are shuffled only if the ids are too many to broadcast."""
    nodes = nodes.distinct().checkpoint()
    return texts.join(F.broadcast(nodes) if nodes.count() <= BROADCAST_IDS else nodes, nodes.columns, "left_semi")


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per different (doc_id, text): node, doc_id, times (equal rows), class_id and kept.

    ``docs`` needs doc_id and text.  A class holds the documents linked to each other directly or through
    others; its id is its smallest doc_id, null if it has none, and that document is the kept one.  Texts
    without words match only exact copies.  Rows with a null text are left out: each stands for itself.
    """
    rows = docs.where("text is not null").groupBy(text_id().alias("node"), "doc_id").agg(F.count("*").alias("times"))
    rows = rows.join(similar_texts(docs), "node", "left").withColumn("component", F.coalesce("component", "node"))
    rows = rows.checkpoint()
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "node")
    heads = rows.groupBy("component").agg(F.min(first).alias("head"))
    return rows.join(heads, "component").select(
        "node", "doc_id", "times", F.col("head.doc_id").alias("class_id"), first.eqNullSafe(F.col("head")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class; rows with a null text all stay.  Columns are unchanged."""
    kept = near_duplicate_classes(docs).where("kept").select("node", F.col("doc_id").alias("id"), "times")
    rows = docs.where("text is not null").select(F.struct("*").alias("row"), text_id().alias("own"))
    rows = rows.join(kept, (F.col("own") == F.col("node")) & F.col("row.doc_id").eqNullSafe(F.col("id")))
    single = rows.where("times = 1")
    repeated = rows.where("times > 1").dropDuplicates(["node"])
    return docs.where("text is null").union(single.union(repeated).select("row.*"))


def document_classes(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every one of the ``documents`` with its near-duplicate class."""
    docs = read_table(spark, table_dir, "documents")
    classes = near_duplicate_classes(docs).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("times"))))
    alone = docs.where("text is null").select("doc_id", F.col("doc_id").alias("class_id"), F.lit(True).alias("kept"))
    return classes.select("doc_id", "class_id", (F.col("kept") & (F.col("copy") == 1)).alias("kept")).union(alone)
