"""Merkle manifest of a dataset: one digest that vouches for every row, and a short proof for each.

Rows are the leaves.  Within a source they are ordered by id; every ``RUN`` consecutive nodes have a common
parent, whose digest covers theirs, and so on up to one node per source.  The sources' nodes form a tree of the
same kind up to the root.

The manifest is a content-addressed store: records of a digest and the digests of its children.  Rows are proved
by descent from the root.  At each level the digits of a row's rank choose the child to follow, and the children
not chosen are collected; from the row's end, these are its proof.  All rows below a node descend together, so
what moves is one path per node and not one per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.workspace import new_workspace

RUN = 3
#: The fields that a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """Digest of a row: each field's length in bytes, a colon and its text, or ``-`` for a null."""
    texts = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), f), F.lit("-")) for f in (c.cast("string") for c in fields)]
    return F.sha2(F.concat(*texts), 256)


def ranked(rows: DataFrame, group: str | None, order: Sequence[Column], folder: str) -> DataFrame:
    """``rows`` with ``place``: 0, 1, 2, ... within each value of ``group`` in the given order, nulls first.

    The rows are dealt to tasks by ranges of the order, so a large group is spread over many.  Written to ``folder``.
    """
    keys = [F.col(c).asc_nulls_first() for c in ([group] if group else [])] + list(order)
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.select("*", F.monotonically_increasing_id().alias("at"), F.spark_partition_id().alias("part")).write.parquet(folder)
    ordered = rows.sparkSession.read.parquet(folder)
    key = F.struct(F.col(group)) if group else F.struct(F.lit(0).alias("all"))
    # One row per task and group tells where the group's rows begin there.
    pieces = ordered.groupBy("part", key.alias("key")).agg(F.min("at").alias("first"), F.count("*").alias("count"))
    before = F.expr("sum(count) over (partition by key order by part rows between unbounded preceding and 1 preceding)")
    pieces = pieces.select("part", "key", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    placed = ordered.withColumn("key", key).join(pieces, ["part", "key"])
    return placed.select(*rows.columns, (F.col("at") + F.col("shift")).alias("place"))


def _height(count: Column) -> Column:
    """Levels above ``count`` leaves until one node is left."""
    powers = F.array(*[F.lit(RUN**i) for i in range(40)])
    return F.size(F.filter(powers, lambda p: p < count))


def _grow(leaves: DataFrame, store: str) -> DataFrame:
    """Write the nodes above ``leaves`` (tree, height, place, digest), level by level, and return the tops.

    ``height`` is that of the whole tree.  ``<store>/level=<n>`` has the nodes whose children are ``n - 1`` above the leaves.
    """
    spark = leaves.sparkSession
    tops, nodes = [leaves.where("height = 0")], leaves
    for level in range(1, (leaves.agg(F.max("height")).first()[0] or 0) + 1):
        run = F.array_sort(F.collect_list(F.struct("place", "digest")))
        nodes.where(F.col("height") >= level).groupBy("tree", "height", F.floor(F.col("place") / RUN).alias("place")).agg(
            F.transform(run, lambda node: node["digest"]).alias("children")
        ).withColumn("digest", F.sha2(F.array_join("children", ""), 256)).write.parquet(f"{store}/level={level}")
        nodes = spark.read.parquet(f"{store}/level={level}")
        tops.append(nodes.where(F.col("height") == level))
    return reduce(DataFrame.unionByName, [top.select("tree", "height", "digest") for top in tops])


def _segment(children: Column, digit: Column) -> Column:
    """The digests before and after the chosen child."""
    joined = lambda part: F.array_join(part, "")
    return F.struct(
        joined(F.slice(children, 1, digit)).alias("before"),
        joined(F.slice(children, digit + 2, F.lit(RUN))).alias("after"),
    )


def _descend(tops: DataFrame, store: str, highest: int, last: int) -> DataFrame:
    """(tree, place, digest, path) of all nodes ``last`` levels above the leaves.

    ``tops`` has (tree, height, digest, path).  A path lists the segments from the node up to the root.  Each level
    is written to ``<store>/paths=<n>`` before the next, so that plans stay small however high a tree is.
    """
    spark = tops.sparkSession
    at = lambda level: tops.where(F.col("height") == level).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path")
    nodes = at(highest)
    for level in range(highest, last, -1):
        records = spark.read.parquet(f"{store}/level={level}").select("digest", "children").dropDuplicates(["digest"])
        chosen = nodes.join(records, "digest").select("tree", "place", "path", "children", F.posexplode("children").alias("digit", "digest"))
        chosen.select(
            "tree", (F.col("place") * RUN + F.col("digit")).alias("place"), "digest",
            F.concat(F.array(_segment(F.col("children"), F.col("digit"))), "path").alias("path"),
        ).unionByName(at(level - 1)).write.parquet(f"{store}/paths={level - 1}")
        nodes = spark.read.parquet(f"{store}/paths={level - 1}")
    return nodes


def prove(
    docs: DataFrame, received: dict[str, Column] | None = None, fields: Sequence[str] = FIELDS, folder: str | None = None
) -> DataFrame:
    """Build the manifest of ``docs`` and check each row, as it was received, against the root.

    Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified), one row per row of ``docs``.
    ``received`` says by field what has arrived, where that may differ from the original; ``folded_root`` is what
    follows from it and the row's proof, and ``verified`` whether that is the root.  ``proof_sha256`` covers the
    digests of the proof from the leaf's run up to the root's.

    ``docs`` has source and ``fields``, of which the first orders the rows of a source; other columns are ignored.
    Rows with equal ids are ordered by their digest, null ids come first, and rows without a source form a source
    of their own, the first.  A single row is its own subroot and root, with an empty proof.  An empty table
    gives no rows.  The store stays below ``folder``, by default a fresh one under the session's checkpoint root.
    """
    spark = docs.sparkSession
    folder = folder or new_workspace(spark, "manifest")
    arrived = [(received or {}).get(f, F.col(f)) for f in fields]
    docs.select(
        F.col(fields[0]).alias("doc_id"), "source", leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest(arrived).alias("arrived"),
    ).write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")

    sources = digests.groupBy("source").count()
    sources = ranked(sources, None, [F.col("source").asc_nulls_first()], f"{folder}/sources").select(
        F.col("source").alias("name"), F.col("place").alias("tree"), _height(F.col("count")).alias("height")
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("digest").asc()]
    leaves = ranked(digests, "source", order, f"{folder}/ordered").join(sources, F.col("source").eqNullSafe(F.col("name")))
    leaves.select("tree", "height", "place", "digest", "doc_id", "arrived").write.parquet(f"{folder}/leaves")
    leaves = spark.read.parquet(f"{folder}/leaves")

    subroots = _grow(leaves.select("tree", "height", "place", "digest"), f"{folder}/rows")
    subroots.write.parquet(f"{folder}/subroots")
    subroots = spark.read.parquet(f"{folder}/subroots")
    trees, highest = subroots.agg(F.count("*"), F.max("height")).first()
    if not trees:
        return spark.createDataFrame(
            [], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
        )
    above = subroots.select(F.lit(0).alias("tree"), _height(F.lit(trees)).alias("height"), F.col("tree").alias("place"), "digest")
    top = _grow(above, f"{folder}/sources_above").first()
    start = spark.createDataFrame(
        [(0, top["height"], top["digest"], [])], "tree int, height int, digest string, path array<struct<before: string, after: string>>"
    )
    paths = _descend(start, f"{folder}/sources_above", top["height"], 0).select(F.col("place").alias("tree"), "path")
    subroots.join(paths, "tree").withColumnRenamed("digest", "subroot").write.parquet(f"{folder}/subroot_paths")
    subroots = spark.read.parquet(f"{folder}/subroot_paths")

    # The last step down joins the rows to the runs they stand in; a source of one row has none.
    tops = subroots.select("tree", "height", F.col("subroot").alias("digest"), "path")
    runs = subroots.where("height = 0").select("tree", F.lit(0).cast("long").alias("run"), F.lit(None).cast("array<string>").alias("children"), "path")
    if highest:
        parents = _descend(tops.where("height > 0"), f"{folder}/rows", highest, 1)
        records = spark.read.parquet(f"{folder}/rows/level=1").select("digest", "children").dropDuplicates(["digest"])
        parents = parents.join(records, "digest").select("tree", F.col("place").alias("run"), "children", "path")
        runs = runs.unionByName(parents)
    rows = leaves.withColumn("run", F.floor(F.col("place") / RUN)).join(runs, ["tree", "run"])
    digit = (F.col("place") % RUN).cast("int")
    own = F.when(F.col("children").isNull(), F.expr("array()")).otherwise(F.array(_segment(F.col("children"), digit)))
    rows = rows.withColumn("path", F.concat(own, "path")).join(subroots.select("tree", "subroot"), "tree")
    fold = F.aggregate("path", F.col("arrived"), lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
    siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
    return rows.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(top["digest"]).alias("root"),
        F.sha2(siblings, 256).alias("proof_sha256"), fold.alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
