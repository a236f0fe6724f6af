"""Near-duplicate vectors by hierarchical navigable small-world graphs, one per shard.

Vectors are compared only within a label.  Each label's vectors are dealt to shards; every shard builds a
graph over its own and answers the queries of all vectors of the label.  Queries come in blocks of a few
shards' size, each to a task of its own that builds the same graph again, so no task holds more than one
shard and one block, however large the label is.  A query walks down the layers,
searches the lowest one with a beam and then spreads over all neighbours within the radius.
Before a shard answers, it holds a sample of its answers against exact ones and doubles the beam
until enough links are found.  Links are exact cosines in double precision.

Equal vectors are one point.  A query reports how many vectors it links to, and one link to each group
that its partners form within the shard, so that large groups never become all their pairs.
"""

from __future__ import annotations

from heapq import heappop, heappush, heapreplace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.components import connected_components
from trendcast.llm.tables import read_table
from trendcast.workspace import checkpoint_root

COSINE = 0.93
SHARD_ROWS = 4096
#: Size of a block of queries, in shards.
QUERY_SHARDS = 4
NEIGHBOURS = 12
BEAM = 32
AUDITED = 64
RECALL = 0.98

FOUND = "node binary, other binary, links long"


class Graph:
    """A navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, count = vectors, len(vectors)
        heights = -np.log(1 - np.random.default_rng(7).random(count)) / np.log(NEIGHBOURS)
        self.height = heights.astype(int)
        self.links = [np.full((count, 2 * NEIGHBOURS), -1, np.int32) for _ in range(self.height.max(initial=0) + 1)]
        self.seen, self.turn, self.entry = np.zeros(count, np.int64), 0, 0
        for n in range(1, count):
            self._insert(n)

    def _beam(self, query: np.ndarray, start: list[int], width: int, layer: int) -> list[tuple[float, int]]:
        """The ``width`` nearest points that a best-first search meets."""
        self.turn += 1
        self.seen[start] = self.turn
        best = sorted((float(self.vectors[s] @ query), s) for s in start)
        open_ = [(-c, s) for c, s in reversed(best)]
        best = best[-width:]
        while open_:
            cosine, at = heappop(open_)
            if len(best) == width and -cosine < best[0][0]:
                break
            near = self.links[layer][at]
            near = near[near >= 0]
            near = near[self.seen[near] != self.turn]
            self.seen[near] = self.turn
            for c, n in zip((self.vectors[near] @ query).tolist(), near.tolist()):
                if len(best) < width:
                    heappush(best, (c, n))
                elif c > best[0][0]:
                    heapreplace(best, (c, n))
                else:
                    continue
                heappush(open_, (-c, n))
        return best

    def _descend(self, query: np.ndarray, to: int) -> list[int]:
        start = [self.entry]
        for layer in range(self.height[self.entry], to, -1):
            start = [max(self._beam(query, start, 1, layer))[1]]
        return start

    def _spread(self, at: int, candidates: np.ndarray, most: int) -> np.ndarray:
        """Neighbours in different directions, each nearer to ``at`` than to those chosen before, then the nearest."""
        near = self.vectors[candidates]
        own = near @ self.vectors[at]
        order = np.argsort(-own, kind="stable")
        between = near @ near.T
        chosen: list[int] = []
        closest = np.full(len(candidates), -2.0)
        for c in order.tolist():
            if closest[c] < own[c]:
                chosen.append(c)
                if len(chosen) == most:
                    break
                np.maximum(closest, between[c], out=closest)
        rest = [c for c in order.tolist() if c not in chosen]
        return candidates[chosen + rest[: most - len(chosen)]]

    def _insert(self, n: int) -> None:
        top = self.height[n]
        start = self._descend(self.vectors[n], top)
        for layer in range(min(top, self.height[self.entry]), -1, -1):
            start = [i for _, i in self._beam(self.vectors[n], start, BEAM, layer)]
            chosen = self._spread(n, np.array(start), NEIGHBOURS)
            links = self.links[layer]
            links[n, : len(chosen)] = chosen
            for other in chosen.tolist():
                free = np.flatnonzero(links[other] < 0)
                if len(free):
                    links[other, free[0]] = n
                else:
                    kept = self._spread(other, np.append(links[other], n), 2 * NEIGHBOURS)
                    links[other] = kept
        if top > self.height[self.entry]:
            self.entry = n

    def within(self, query: np.ndarray, beam: int) -> np.ndarray:
        """Points with at least the least cosine: those in the beam, and all reached from them through others."""
        if not len(self.vectors):
            return np.zeros(0, int)
        best = self._beam(query, self._descend(query, 0), beam, 0)
        found = [np.array([n for c, n in best if c >= COSINE], int)]
        self.turn += 1
        self.seen[found[0]] = self.turn
        while len(found[-1]):
            near = np.unique(self.links[0][found[-1]])
            near = near[near >= 0]
            near = near[self.seen[near] != self.turn]
            self.seen[near] = self.turn
            found.append(near[self.vectors[near] @ query >= COSINE])
        return np.concatenate(found)

    def beam_for_recall(self) -> int:
        """The narrowest beam, doubled from ``BEAM``, that finds enough of a sample's links."""
        sample = np.unique(np.linspace(0, len(self.vectors) - 1, AUDITED).astype(int))
        wanted = (self.vectors[sample] @ self.vectors.T >= COSINE).sum()
        beam = BEAM
        while beam < len(self.vectors) and sum(len(self.within(self.vectors[s], beam)) for s in sample) < RECALL * wanted:
            beam *= 2
        return beam


def _search_shard(table: pa.Table) -> pa.Table:
    """Answer a block of queries of a shard; rows with ``own`` are its points, which block 0 answers for as well."""
    table = table.sort_by([("own", "descending"), ("node", "ascending")]).combine_chunks()
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    vectors = flat.reshape(table.num_rows, -1)
    vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    own = int(np.count_nonzero(table["own"].to_numpy()))
    copies = table["copies"].to_numpy()
    graph = Graph(vectors[:own])
    beam = graph.beam_for_recall()
    group = np.arange(own)
    linked = np.zeros((own, own), bool)
    for n in range(own):
        found = graph.within(vectors[n], beam)
        linked[n, found] = linked[found, n] = True  # a link found from one end holds for both
        joined = np.unique(group[np.append(found, n)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    np.fill_diagonal(linked, False)
    answered = own if table["block"][0].as_py() == 0 else 0
    rows = [(n, group[n], int(copies[:own][linked[n]].sum())) for n in range(answered)]
    for n in range(own, table.num_rows):
        found = graph.within(vectors[n], beam)
        links = int(copies[found].sum())
        rows += [(n, other, links if not i else 0) for i, other in enumerate(np.unique(group[found]))]
    at, other, links = (pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ())))
    node = table["node"]
    return pa.table({"node": node.take(at), "other": node.take(other), "links": links})


def link_vectors(embeddings: DataFrame, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``embeddings`` (vec_id, embedding, label).

    Links join vectors of one label with a cosine of at least 0.93.  Vectors that are null, empty or zero or
    hold a null or non-finite component, and those without a label, link with nothing; vectors of
    different lengths never link.  Repeated rows link with each other.  Other columns are ignored.
    """
    checkpoint_root(embeddings.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = F.col("label").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select(
        F.col("vec_id").cast("long"), "label", vector.alias("vector"),
        F.when(F.coalesce(usable, F.lit(False)), F.unhex(F.md5(F.to_json(F.struct("label", vector.alias("v")))))).alias("node"),
    )
    kind = ["label", F.size("vector").alias("length")]
    points = (
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.first("label").alias("label"), F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .select("*", kind[1])
        .checkpoint()
    )
    shards = points.groupBy("label", "length").agg(F.ceil(F.count("*") / shard_rows).alias("shards"))
    dealt = points.join(shards, ["label", "length"]).withColumn("home", F.pmod(F.xxhash64("node"), "shards"))
    queries = dealt.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1)))
    blocks = F.ceil(F.col("shards") / QUERY_SHARDS)
    own, block = F.col("home") == F.col("shard"), F.pmod(F.xxhash64("node", F.lit(1)), blocks)
    every = F.when(own, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(F.array(block))
    found = (
        queries.select("label", "length", "shard", F.explode(every).alias("block"), "node", "vector", "copies", own.alias("own"))
        .groupBy("label", "length", "shard", "block")
        .applyInArrow(_search_shard, FOUND)
        .checkpoint()
    )
    components = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    linked = (
        points.join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(components, "node", "left")
        .select("node", "first_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
        .checkpoint()
    )
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(names, "component").select("node", "n_links", "component_id")
    return rows.select("vec_id", "node").join(linked, "node", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_links(spark: SparkSession, table_dir: str) -> DataFrame:
    """Links among all ``embeddings``."""
    return link_vectors(read_table(spark, table_dir, "embeddings"))
