"""How the words of sources differ, over the terms that enough documents of a language use.

The vocabulary is found by refining prefixes.  Terms are first counted by their first few bytes only, then by
longer prefixes, and at last whole.  A prefix that fewer than ``least`` documents use cannot begin a term that enough
use, so its terms are dropped before they are counted, moved or stored again: rare terms, most of any large
corpus, never reach a shuffle whole.  What survives a level goes to the next one as a bitmap of fixed size; a
term that slips through it is dropped by its own count at the end.

Frequencies are compared as whole numbers, so results are exact and equal on every run.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendcast.llm.byte_runs import byte_runs, slices
from trendcast.llm.tables import read_table
from trendcast.workspace import new_workspace

#: Documents of a language that must use a term.
LEAST_DOCUMENTS = 3
#: Bytes of the prefixes that are counted before whole terms.
PREFIXES = (4, 8)
#: Bits of the survivors' map, a multiple of Spark's 32,768 a row.
BITS = 1 << 24
#: Frequencies are parts of so many.
PARTS = 1_000_000_000
TOP_TERMS = 200

SLICE_BYTES = 8 << 20
#: Different terms that a task holds before it passes their counts on.
HELD_TERMS = 200_000
#: Frequencies compared at a time, and sources compared with all others by one task.
CELLS = 500_000
SOURCES = 100

#: Letters A to Z and a to z, and every character beyond ASCII.
IN_TERM = np.array([b > 127 or chr(b).isalpha() for b in range(256)])
COUNTS = "lang string, source string, term binary, documents long, n long"


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.diff(first, append=len(keys))


def _count(part: pa.RecordBatch, length: int | None, survivors: np.ndarray | None, before: int) -> pa.Table:
    """Documents and occurrences of each term by language and source, or of each prefix of ``length`` bytes by language."""
    terms, doc = byte_runs(part.column("text"), IN_TERM, lower=True)
    terms = terms.cast(pa.large_binary()).dictionary_encode()
    term, names = terms.indices.to_numpy().astype(np.int64), terms.dictionary
    langs, sources = part.column("lang").dictionary_encode(), part.column("source").dictionary_encode()
    lang, source = (c.indices.to_numpy().astype(np.int64) for c in (langs, sources))
    room = max(1, len(names)).bit_length()  # keys are bit fields, with the term or prefix last
    if survivors is not None:
        pairs, _ = _distinct(lang[doc] << room | term)
        heads = [zlib.crc32(b"\n", zlib.crc32(name.encode())) for name in langs.dictionary.to_pylist()]
        prefixes, own = pc.binary_slice(names, 0, before).to_pylist(), pairs & (1 << room) - 1
        bits = np.fromiter((zlib.crc32(prefixes[t], heads[g]) for t, g in zip(own.tolist(), (pairs >> room).tolist())), np.int64) % BITS
        alive = np.zeros((len(heads), len(names)), bool)
        alive[pairs >> room, own] = survivors[bits >> 3] >> (bits & 7).astype(np.uint8) & 1
        alive = alive[lang[doc], term]
        doc, term = doc[alive], term[alive]
    if length:
        short = pc.binary_slice(names, 0, length).dictionary_encode()
        names, term, group = short.dictionary, short.indices.to_numpy()[term].astype(np.int64), lang
    else:
        group = lang * len(sources.dictionary) + source
    _, n = _distinct(group[doc] << room | term)
    once, _ = _distinct(doc << room | term)
    keys, documents = _distinct(group[once >> room] << room | once & (1 << room) - 1)
    group, term = keys >> room, keys & (1 << room) - 1
    lang, source = (group, None) if length else np.divmod(group, len(sources.dictionary))
    columns = [
        langs.dictionary.take(pa.array(lang)), pa.repeat("", len(keys)) if length else sources.dictionary.take(pa.array(source)),
        names.take(pa.array(term)).cast(pa.binary()), pa.array(documents), pa.array(n),
    ]
    return pa.table(columns, names=["lang", "source", "term", "documents", "n"])


def _merge(held: list[pa.Table]) -> pa.Table:
    merged = pa.concat_tables(held).group_by(["lang", "source", "term"]).aggregate([("documents", "sum"), ("n", "sum")])
    return merged.rename_columns(["lang", "source", "term", "documents", "n"])


def count_terms(docs: DataFrame, length: int | None = None, survivors: bytes | None = None, before: int = 0) -> DataFrame:
    """Partial counts (lang, source, term, documents, n), to be summed; prefixes have no source.

    ``survivors`` is the bitmap of the prefixes of ``before`` bytes that are still of interest.
    """
    sent = docs.sparkSession.sparkContext.broadcast(survivors)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = None if sent.value is None else np.frombuffer(sent.value, np.uint8)
        held, rows = [], 0
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                counted = _count(part, length, bitmap, before)
                if length is None:  # few of a source's terms come again in the next slice
                    yield from counted.to_batches(max_chunksize=50_000)
                    continue
                held.append(counted)
                rows += len(counted)
                if rows > 2 * HELD_TERMS:
                    held = [_merge(held)]
                    rows = len(held[0])
                    if rows > HELD_TERMS:
                        yield from held[0].to_batches(max_chunksize=50_000)
                        held, rows = [], 0
        if held:
            yield from _merge(held).to_batches(max_chunksize=50_000)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS)


def _bitmap(prefixes: DataFrame) -> bytes:
    """One bit for each (lang, term), in ``BITS`` bits."""
    key = F.concat(F.col("lang").cast("binary"), F.lit(b"\n"), F.col("term"))
    bit = F.crc32(key) % BITS + 1  # Spark numbers bits from 1
    rows = prefixes.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")
    )
    out = bytearray(BITS // 8)
    for row, bits in rows.collect():  # BITS / 32,768 rows at most
        out[(row - 1) * 4096 : row * 4096] = bits
    return bytes(out)


def vocabulary(
    docs: DataFrame, folder: str, least: int = LEAST_DOCUMENTS, prefixes: Sequence[int] = PREFIXES
) -> DataFrame:
    """(lang, source, term, n, n_lang): occurrences of each term that ``least`` documents of its language use.

    ``docs`` has lang, source and text without nulls.  Counts are kept below ``folder``.
    """
    survivors, before = None, 0
    for length in prefixes:
        found = count_terms(docs, length, survivors, before).groupBy("lang", "term").agg(F.sum("documents").alias("documents"))
        survivors, before = _bitmap(found.where(F.col("documents") >= least)), length
    counts = count_terms(docs, None, survivors, before).groupBy("lang", "source", "term")
    counts.agg(F.sum("documents").alias("documents"), F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = docs.sparkSession.read.parquet(f"{folder}/counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n_lang"))
    kept = kept.where(F.col("documents") >= least).drop("documents")
    return counts.drop("documents").join(kept, ["lang", "term"])


def frequency(n: str, total: str, terms: str) -> Column:
    """``n`` of ``total`` occurrences in parts of ``PARTS``, each of ``terms`` terms counted once more."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(20, 0)) * {PARTS}) div ({total} + {terms})")


def _ranked(rows: DataFrame, part: str, top: int | None = None) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    rows = rows.withColumn("rank", F.row_number().over(order))
    rows = rows if top is None else rows.where(F.col("rank") <= top)
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")


def _compare(_key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Summed differences between the block's sources and all others, over the terms at hand."""
    sources = sources.sort_values("source", ignore_index=True)
    term, names = pd.factorize(terms["term"])
    p = np.repeat(sources["p_none"].to_numpy(np.int64)[:, None], len(names), axis=1)
    p[pd.Index(sources["source"]).get_indexer(terms["source"]), term] = terms["p"]
    parts = []
    for i in np.flatnonzero(sources["own"]):
        value = ((p[i] - p) ** 2 // p).sum(axis=1)
        parts.append(pd.DataFrame({"lang": sources["lang"], "source": sources["source"][i], "item": sources["source"], "value": value}).drop(i))
    return pd.concat(parts) if parts else pd.DataFrame()


def source_pairs(terms: DataFrame, sources: DataFrame) -> DataFrame:
    """(lang, source, item, value) for every two sources of a language, in both directions.

    ``terms`` has (lang, source, term, p) where a term occurs, ``sources`` has (lang, source, n_terms, p_none).  A
    task compares a block of sources with all others over a part of the terms, of at most about ``CELLS`` frequencies.
    """
    sizes = sources.groupBy("lang").agg(
        F.ceil(F.count("*") * F.max("n_terms") / CELLS).alias("parts"), F.ceil(F.count("*") / SOURCES).alias("blocks")
    ).withColumn("parts", F.greatest("parts", F.lit(1)))
    blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")
    dealt = terms.join(sizes, "lang").select(
        "lang", "source", "term", "p", F.pmod(F.xxhash64("term"), F.col("parts")).alias("part"), blocks
    )
    everywhere = (
        sources.join(sizes, "lang").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("*", blocks)
        .withColumn("own", F.pmod(F.xxhash64("source"), F.col("blocks")) == F.col("block"))
        .select("lang", "source", "p_none", "own", "part", "block")
    )
    keys = ["lang", "part", "block"]
    compared = dealt.groupBy(*keys).cogroup(everywhere.groupBy(*keys)).applyInPandas(
        _compare, "lang string, source string, item string, value long"
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def diverging_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS, top: int = TOP_TERMS, folder: str | None = None) -> DataFrame:
    """How each source's terms differ from other sources and from its language: (lang, source, part, item, value, rank).

    With p and q a term's frequencies, in parts of a thousand million, its difference is (p - q)^2 / q, rounded down.
    Part ``pair`` has every other source of the language with the sum over all terms.  Part ``term`` has the terms
    that the source uses more often than its language, up to rank ``top``.  Ranks go by falling value, then by item.

    ``docs`` has text, lang and source, where null counts as empty; other columns are ignored.  Documents without
    terms still make their source take part.  A language without common terms has pairs of value 0, a language
    with one source has no pairs, and an empty table gives no rows.  Repeated rows count as documents of their own.
    """
    folder = folder or new_workspace(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    vocabulary(docs, folder, least).write.parquet(f"{folder}/vocabulary")
    found = docs.sparkSession.read.parquet(f"{folder}/vocabulary")

    langs = found.groupBy("lang").agg(F.count_distinct("term").alias("n_terms"), F.sum("n").alias("total_lang"))
    totals = found.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.na.fill(0, ["total", "n_terms", "total_lang"])
    none = F.when(F.col("n_terms") > 0, frequency("0", "total", "greatest(n_terms, 1)")).otherwise(1)
    sources.withColumn("p_none", none).write.parquet(f"{folder}/sources")
    sources = docs.sparkSession.read.parquet(f"{folder}/sources")

    terms = found.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", frequency("n", "total", "n_terms").alias("p"), frequency("n_lang", "total_lang", "n_terms").alias("q")
    )
    pairs = source_pairs(terms, sources.select("lang", "source", "n_terms", "p_none"))
    more = terms.where("p > q").select(
        "lang", "source", F.col("term").cast("string").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value")
    )
    return _ranked(pairs, "pair").unionByName(_ranked(more, "term", top))


def document_divergence(spark: SparkSession, table_dir: str) -> DataFrame:
    """How the sources of all ``documents`` differ in their terms."""
    return diverging_terms(read_table(spark, table_dir, "documents"))
