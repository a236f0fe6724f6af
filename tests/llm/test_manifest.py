"""The manifest and its proofs against a plain recursive tree."""

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from trendcast.llm.manifest import prove


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    fields = (row["doc_id"], row["source"], row["lang"], row["n_chars"], text)
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def climb(nodes):
    """The top of ``nodes`` and each one's siblings up to it."""
    proofs, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [list(range(i, min(i + 3, len(nodes)))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for i in run:
                for leaf_no in groups[i]:
                    proofs[leaf_no] += [nodes[j] for j in run if j != i]
        groups = [[n for i in run for n in groups[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append((row["doc_id"] is not None, row["doc_id"] or 0, leaf(row, row["text"]), row))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    tops = []
    for name in names:
        sources[name].sort(key=lambda r: r[:3])
        tops.append(climb([r[2] for r in sources[name]]))
    root, above = climb([top for top, _ in tops])
    return [
        (row["doc_id"], own, top, root, digest(*proof, *higher))
        for name, (top, proofs), higher in zip(names, tops, above)
        for (_, _, own, row), proof in zip(sources[name], proofs)
    ]


def check(docs, received=None):
    rows = docs.collect()
    found = prove(docs, received).collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted((tuple(r)[:5] for r in found), key=key) == sorted(plain(rows), key=key)
    return found


@pytest.mark.parametrize("sizes", [[1], [2], [3], [1, 1], [4, 1, 3, 9], [10, 28, 1, 27, 2]])
def test_proofs_equal_those_of_a_plain_tree(documents, sizes):
    rows = [(s * 100 + i, f"text {i}\nof {s}", f"src{s}") for s, size in enumerate(sizes) for i in range(size)]
    random.Random(1).shuffle(rows)
    text = F.when(F.col("doc_id") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    for row in check(documents(rows).repartition(3), {"text": text}):
        assert row["verified"] == (row["doc_id"] % 2 == 1) == (row["folded_root"] == row["root"])


def test_nulls_repeats_and_unusual_texts(documents):
    rows = [(1, None, None), (2, "", "é"), (2, "", "é"), (None, "x" * 100_000, "z"), (None, "ü\n", None), (7, "a", ""), *[(9, "same", "z")] * 7]
    docs = documents(rows).withColumns({"place": F.lit(1), "tree": F.lit("x"), "digest": F.lit(None), "path": F.lit(2)})
    assert all(row["verified"] for row in check(docs))


def test_an_empty_table_has_no_proofs(documents):
    assert prove(documents([])).columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert prove(documents([])).count() == 0
