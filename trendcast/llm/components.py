"""Connected components of a graph that may be larger than any machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendcast.workspace import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Either keeps the components and makes them flatter; only links
    are moved, never whole components.  Self-links are ignored.
    """
    checkpoint_root(links.sparkSession)
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links, before = links.checkpoint(), None
    while before != (before := _fingerprint(links)):
        both = _each(links, ("a", "b"), ("b", "a"))
        larger = _with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = _each(_with_smallest(larger), ("b", "least"), ("a", "least"))
        links = moved.where("a > b").distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return roots.union(links.select("a", "b"))


def _each(links: DataFrame, *ends: tuple[str, str]) -> DataFrame:
    """For every row a link between each two of the given columns."""
    return links.select(F.inline(F.array(*(F.struct(F.col(a).alias("a"), F.col(b).alias("b")) for a, b in ends))))


def _with_smallest(links: DataFrame) -> DataFrame:
    """Every link with the smallest node among a and its neighbours."""
    least = links.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return links.join(least, "a")


def _fingerprint(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
