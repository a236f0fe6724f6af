"""Mixing of sources to target weights by Pareto order sampling.

A source's target may be below or above its size, up to ``max_repeats`` times.  Every document is
taken as often as the whole part of target / size says.  The rest is a sample: documents are ranked
by random odds divided by inclusion odds, and taken in that order until the source's words reach
its target.  What is left over at the cut is filled up in two more passes by documents that fit.

The cut of a source is found from sums over bins of the rank, so no source, however large, is sorted
or gathered in one task.  It leaves one small row per source, and each document is then judged by
its own rank: texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.tables import read_table
from trendcast.workspace import checkpoint_root

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
PASSES = 3
BINS = 4096
SEED = 17
#: Beyond so many sources their table is no longer broadcast.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: float
) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, source_size).  Sources take ``weights`` in turn, by code point, null last.
    A target stops at ``max_repeats`` times its source's size and the excess is shared again by
    weight.  The fixed point is a common level: target = min(cap, weight x level).  With sources
    ordered by cap / weight, the level is the largest of those that result from capping the first few.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("cap") / F.col("weight"), "position").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    before = lambda c: F.coalesce(F.sum(c).over(by_room), F.lit(0.0))
    wanted = F.lit(share) * F.sum("source_size").over(everywhere)
    return (
        sizes.withColumn("position", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("position") - 1) % len(weights) + 1))
        .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("level", (wanted - before("cap")) / (F.sum("weight").over(everywhere) - before("weight")))
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", F.least("cap", F.col("weight") * F.col("level")).alias("target"))
    )


def _rank(ratio: Column, identity: Column) -> Column:
    """Random odds / inclusion odds, mapped to 0..1 without changing the order."""
    u = (F.pmod(identity, F.lit(1 << 53)) + 0.5) / float(1 << 53)
    p = ratio - F.floor(ratio)
    return u * (1 - p) / (u * (1 - p) + p * (1 - u))


def _taken_before(cuts: Column) -> Column:
    return F.exists(cuts, lambda c: (F.col("rank") <= c["rank"]) & (F.col("size") <= c["size"]))


def _next_cut(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """``plan`` with one more cut per source: the rank up to which documents that fit are taken."""
    bin_ = F.floor(F.col("rank") * BINS)
    open_ = (
        docs.join(F.broadcast(plan) if plan.count() <= BROADCAST_SOURCES else plan, docs["source"].eqNullSafe(plan["source"]))
        .where((F.col("size") > 0) & (F.col("size") <= F.col("missing")) & ~_taken_before(F.col("cuts")))
        .select(docs["source"], "rank", "size", "missing", bin_.alias("bin"))
    )
    by_bin = Window.partitionBy("source").orderBy("bin")
    edge = (
        open_.groupBy("source", "bin", "missing")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(by_bin))
    )
    whole = F.col("total") <= F.col("missing")
    full = edge.groupBy(F.col("source").alias("s"), "missing").agg(
        F.min(F.when(~whole, F.col("bin"))).alias("edge"),
        F.coalesce(F.max(F.when(whole, F.col("total"))), F.lit(0)).alias("words"),
        F.coalesce((F.max(F.when(whole, F.col("bin"))) + 1) / BINS, F.lit(-1.0)).alias("rank_below"),
    )
    # Inside the bin that crosses the target, equal ranks (repeated rows) stay together.
    in_edge = open_.join(full.drop("missing"), F.col("source").eqNullSafe(F.col("s")) & (F.col("bin") == F.col("edge")))
    running = F.sum("size").over(Window.partitionBy("source").orderBy("rank").rangeBetween(Window.unboundedPreceding, 0))
    last = (
        in_edge.withColumn("sofar", running)
        .where(F.col("words") + F.col("sofar") <= F.col("missing"))
        .groupBy(F.col("source").alias("e"))
        .agg(F.max("rank").alias("rank_in"), F.max("sofar").alias("more"))
    )
    # A rank of just the next bin's start belongs to that bin.
    below = F.when(F.col("rank_below") > 0, F.col("rank_below") - 1e-15).otherwise(F.lit(-1.0))
    found = full.join(last, F.col("s").eqNullSafe(F.col("e")), "left").select(
        "s",
        F.struct(F.coalesce("rank_in", below).alias("rank"), F.col("missing").alias("size")).alias("cut"),
        (F.col("words") + F.coalesce("more", F.lit(0))).alias("got"),
    )
    return plan.join(found, F.col("source").eqNullSafe(F.col("s")), "left").select(
        *[c for c in plan.columns if c not in ("missing", "cuts")],
        (F.col("missing") - F.coalesce("got", F.lit(0))).alias("missing"),
        F.when(F.col("cut").isNull(), F.col("cuts")).otherwise(F.array_append("cuts", F.col("cut"))).alias("cuts"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and ``copies`` (how often the mix takes the row).

    Needs the columns doc_id, text and source; columns of ``docs`` named like an added one are replaced.
    A null text counts no words, a null source is a source of its own.  Documents without words are
    taken as often as the whole part of their source's ratio says.  Rows that repeat both id and text
    have one rank and are taken or left together.  The same rows always give the same mix.
    """
    checkpoint_root(docs.sparkSession)
    identity = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    added = ["size", "source_size", "target", "copies"]
    kept = [c for c in docs.columns if c.lower() not in added]
    sized = docs.select("source", word_count(F.col("text")).alias("size"), identity.alias("_id")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ratio = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    plan = source_targets(totals, weights, share, max_repeats).withColumn("ratio", ratio).select(
        "*",
        (F.col("target") - F.floor("ratio") * F.col("source_size")).alias("missing"),
        F.expr("cast(array() as array<struct<rank: double, size: double>>)").alias("cuts"),
    ).checkpoint()
    few = plan.count() <= BROADCAST_SOURCES
    sources = plan.select(F.col("source").alias("_source"), "source_size", "target", "ratio")
    ranked = (
        sized.join(F.broadcast(sources) if few else sources, F.col("source").eqNullSafe(F.col("_source")))
        .select("source", "size", _rank(F.col("ratio"), F.col("_id")).alias("rank"))
    )
    for _ in range(PASSES):
        plan = _next_cut(ranked, plan).checkpoint()
    plan = plan.withColumnRenamed("source", "_source")
    # The caller's columns travel as one, so that none is mistaken for a working column.
    judged = docs.select(F.struct(*kept).alias("row"), "source", word_count(F.col("text")).alias("size"), identity.alias("_id")).join(
        F.broadcast(plan) if few else plan, F.col("source").eqNullSafe(F.col("_source"))
    )
    sampled = (F.col("size") > 0) & _taken_before(F.col("cuts"))
    return judged.withColumn("rank", _rank(F.col("ratio"), F.col("_id"))).select(
        "row.*", "size", "source_size", "target", (F.floor("ratio") + sampled.cast("int")).cast("int").alias("copies")
    )


def source_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """What the mix takes of each of the ``documents``, in words."""
    mixed = mix(read_table(spark, table_dir, "documents").select("doc_id", "text", "source"))
    return mixed.select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )
