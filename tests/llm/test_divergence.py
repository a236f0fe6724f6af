"""Differences between sources against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from trendcast.llm import divergence
from trendcast.llm.divergence import diverging_terms

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def plain(rows, top):
    counts, users = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in ((r["text"] or "", r["lang"] or "", r["source"] or "") for r in rows):
        terms = TERM.findall(text.translate(LOWER))
        counts[lang, source].update(terms)
        users[lang].update(set(terms))
    out = []
    for lang in users:
        kept = [t for t, n in users[lang].items() if n >= 3]
        groups = {s: c for (g, s), c in counts.items() if g == lang}

        def shares(*sources):
            n = {t: sum(groups[s][t] for s in sources) for t in kept}
            return {t: 1 + 10**9 * (n[t] + 1) // (sum(n.values()) + len(kept)) for t in kept}

        everywhere, share = shares(*groups), {s: shares(s) for s in groups}
        gap = lambda p, q: (p - q) ** 2 // q
        for s in groups:
            pairs = [(sum(gap(share[s][t], share[o][t]) for t in kept), o) for o in groups if o != s]
            terms = [(gap(share[s][t], everywhere[t]), t) for t in kept if groups[s][t] and share[s][t] > everywhere[t]]
            for part, found, last in (("pair", pairs, None), ("term", terms, top)):
                found.sort(key=lambda f: (-f[0], f[1].encode()))
                out += [(lang, s, part, item, value, i) for i, (value, item) in enumerate(found[:last], 1)]
    return sorted(out)


def corpus(seed, size):
    luck = random.Random(seed)
    words = ["The", "the", "ÉCOLE", "école", "naïve", "a", "b2b", "x_y", "日本語", "İ", *(f"prefix{'abcdef'[i % 6] * (i // 6)}" for i in range(40))]
    texts = [" ".join(luck.choices(words, k=luck.randint(0, 40))) for _ in range(size)]
    return [(i, t, luck.choice(["src1", "src2", "Src", "é", "", None])) for i, t in enumerate(texts)]


@pytest.mark.parametrize("small", [False, True])
def test_equals_plain_counting(spark, documents, monkeypatch, small):
    if small:  # many parts of everything
        for name, value in {"SLICE_BYTES": 500, "HELD_TERMS": 20, "CELLS": 60, "SOURCES": 2, "PREFIXES": (1, 7)}.items():
            monkeypatch.setattr(divergence, name, value)
    docs = documents(corpus(1, 150)).selectExpr("doc_id as rank", "text", "source", "if(doc_id % 3 = 0, null, lang) as lang", "1 as term")
    got = diverging_terms(docs.repartition(5), top=7)
    assert got.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, got.collect())) == plain(docs.collect(), 7)


def test_sources_without_common_terms(documents):
    docs = documents([(1, "one", "a"), (2, None, "b"), (3, "", "c"), (4, "two", "a")])
    assert sorted(map(tuple, diverging_terms(docs).collect())) == plain(docs.collect(), 200)
    docs = documents([(i, "same words", "a") for i in range(5)] + [(9, "!", "b")])
    assert sorted(map(tuple, diverging_terms(docs).collect())) == plain(docs.collect(), 200)
    assert diverging_terms(documents([])).count() == 0


def test_rare_prefixes_are_dropped_before_whole_terms_are_counted(documents):
    docs = documents([(i, f"common rare{chr(97 + i)}{'x' * 9}" if i else "common rare", "a") for i in range(9)])
    whole = divergence.count_terms(docs).select("term").distinct().count()
    counted = divergence.count_terms(docs, 6)
    survivors = divergence._bitmap(counted.groupBy("lang", "term").sum("documents").where("`sum(documents)` >= 3"))
    refined = divergence.count_terms(docs, None, survivors, 6).select("term").distinct().collect()
    assert whole == 10 and [bytes(r["term"]) for r in refined] == [b"common"]
