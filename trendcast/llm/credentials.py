"""Scan for credentials: a keyword automaton first, anchored patterns only where it hits.

One pass of an Aho-Corasick automaton finds every keyword of every kind; a kind's pattern is tried
only at those places.  Long hexadecimal runs have no keyword and are found as runs.  Tokens that
carry their own checksum count only if it is right, so look-alikes are not reported.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.tables import read_table

#: Order of kinds that start at the same place.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]
KEYWORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
    "npm": ("npm_",),
}
PATTERNS = {
    "assign": re.compile(
        rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": re.compile(rb"AKIA[A-Z0-9]+"),
    "github": re.compile(rb"gh[pousr]_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
    "npm": re.compile(rb"npm_([A-Za-z0-9]{36})(?![A-Za-z0-9])"),
}
HEX = re.compile(rb"[0-9a-f]{32,}")
BASE62 = b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"

RESULT = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"


def checksum_holds(token: bytes) -> bool:
    """Whether the last six characters are the CRC-32 of those before, in base 62."""
    value, digits = zlib.crc32(token[:-6]), b""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit : digit + 1] + digits
    return token[-6:] == digits


VALID = {
    "assign": lambda m: len(m[1]) >= 8,
    "access": lambda m: len(m[0]) >= 16,
    "github": lambda m: checksum_holds(m[1]),
    "npm": lambda m: checksum_holds(m[1]),
}


@cache
def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, words in KEYWORDS.items():
        for word in words:
            found.add_word(word, (kind, len(word)))
    found.make_automaton()
    return found


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, ordered by start, then kind; matches of a kind never overlap."""
    data = text.encode("utf-8", "surrogatepass")
    spans = [(m.start(), KINDS.index("hex"), m.end()) for m in HEX.finditer(data)]
    ends = dict.fromkeys(PATTERNS, 0)
    # Latin-1 gives one character a byte, and lower() on bytes changes ASCII letters only.
    for last, (kind, length) in _automaton().iter(data.lower().decode("latin-1")):
        start = last - length + 1
        if start >= ends[kind] and (m := PATTERNS[kind].match(data, start)):
            ends[kind] = m.end()  # a match that fails its test still takes its place
            if VALID[kind](m):
                spans.append((start, KINDS.index(kind), m.end()))
    points, at, seen = {}, 0, 0
    for place in sorted({p for s in spans for p in (s[0], s[2])}):
        seen += len(data[at:place].decode("utf-8", "surrogatepass"))
        at, points[place] = place, seen
    return [(KINDS[k], points[start], points[end]) for start, k, end in sorted(spans)]


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column(1):
            spans = find_secrets(text.as_py() or "")
            joined = [",".join(f"{k}:{a}:{b}" for k, a, b in spans if k in kinds) for kinds in (BASE_KINDS, KINDS)]
            counts = [sum(k == kind for k, _, _ in spans) for kind in BASE_KINDS]
            rows.append((*counts, hashlib.sha256(joined[0].encode()).hexdigest(), joined[1]))
        columns = list(zip(*rows)) or [[]] * 5
        types = [pa.int64()] * 3 + [pa.string()] * 2
        arrays = [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types))]
        yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text), with counts and places of the secrets in its whole text.

    ``spans`` joins ``kind:start:end`` of all kinds by commas, in code points, end exclusive;
    ``base_sha256`` is the digest of the same string for the kinds without a checksum.  A null text counts
    as empty; repeated rows are scanned each; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(_scan, RESULT)


def document_secrets(spark: SparkSession, table_dir: str) -> DataFrame:
    """Secrets in every one of the ``documents``."""
    return scan(read_table(spark, table_dir, "documents"))
