"""Merkle audit of web archive replicas: find damaged records without comparing all of them.

A record's digest covers its bytes.  Records are grouped by the range of ``RANGE_BYTES`` their offset
falls in, ``FANOUT`` ranges form the next larger range, and so on up to one root per archive; the digest
of a range covers the digests and places of its parts in order.  Replicas with equal roots are
equal.  Where roots differ, only the parts of ranges that differ are compared, down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendcast.workspace import checkpoint_root

RANGE_BYTES = 1 << 20
FANOUT = 16


def response_record(url: Column, date: Column, body: Column) -> Column:
    """A WARC/1.1 response record as bytes; nulls count as empty."""
    body = F.encode(F.coalesce(body, F.lit("")), "UTF-8")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce(url, F.lit("")),
        F.lit("\r\nWARC-Date: "), F.date_format(date, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"),
    )
    return F.concat(F.encode(head, "UTF-8"), body, F.encode(F.lit("\r\n\r\n"), "UTF-8"))


def _combine(parts: DataFrame, place: Column) -> DataFrame:
    """Digests of the ranges that ``place`` puts the parts in."""
    listed = F.array_sort(F.collect_list(F.struct("at", "digest")))
    joined = F.array_join(F.transform(listed, lambda p: F.concat_ws(":", p["at"].cast("string"), p["digest"])), ",")
    return parts.groupBy("archive", place.alias("at")).agg(F.sha2(joined, 256).alias("digest"))


def record_digests(records: DataFrame) -> DataFrame:
    """(archive, at, digest) of each record; ``at`` is its offset."""
    record = F.coalesce("record", F.lit(b""))
    return records.select("archive", F.col("offset").cast("long").alias("at"), F.sha2(record, 256).alias("digest"))


def merkle_levels(digests: DataFrame, height: int) -> list[DataFrame]:
    """Records, ranges, ranges of ranges, ... ; the last level has one root per archive."""
    levels = [digests, _combine(digests, F.floor(F.col("at") / RANGE_BYTES)).checkpoint()]
    for _ in range(height):
        levels.append(_combine(levels[-1], F.floor(F.col("at") / FANOUT)).checkpoint())
    return levels


def audit(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Places where ``replica`` differs: (archive, offset, status, digest, replica_digest).

    Both have archive, offset and record (bytes; null counts as empty); other columns are ignored.  Status is
    ``changed``, ``missing`` (not in the replica) or ``extra`` (only there).  Records that moved are
    missing at one offset and extra at another.  Several records at one offset are compared as a set, and
    rows with a null archive or offset, which no reader could find, are left out.  Equal or empty
    replicas give no rows.
    """
    checkpoint_root(records.sparkSession)
    sides = [record_digests(r.where("archive is not null and offset is not null")).checkpoint() for r in (records, replica)]
    last = max(side.agg(F.max("at")).first()[0] or 0 for side in sides) // RANGE_BYTES
    height = 0
    while last:
        last, height = last // FANOUT, height + 1
    trees = [merkle_levels(side, height) for side in sides]
    differing = None
    for level in reversed(range(height + 2)):
        width = RANGE_BYTES if level == 0 else FANOUT
        parts = []
        for tree in trees:
            part = tree[level]
            if differing is not None:
                above = differing.select("archive", F.col("at").alias("above"))
                part = part.withColumn("above", F.floor(F.col("at") / width)).join(above, ["archive", "above"], "left_semi")
            if level == 0:
                part = part.groupBy("archive", "at").agg(F.array_join(F.array_sort(F.collect_list("digest")), ",").alias("digest"))
            parts.append(part.select("archive", "at", "digest"))
        differing = (
            parts[0].join(parts[1].withColumnRenamed("digest", "replica_digest"), ["archive", "at"], "full")
            .where(~F.col("digest").eqNullSafe(F.col("replica_digest")))
            .checkpoint()
        )
    status = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("changed")
    return differing.select("archive", F.col("at").alias("offset"), status.alias("status"), "digest", "replica_digest")
