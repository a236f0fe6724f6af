"""Near duplicates, shared passages, benchmark passages and vectors against brute force on made-up rows."""

from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.conftest import words
from trendcast.llm import near_duplicates, vectors
from trendcast.llm.components import connected_components
from trendcast.llm.decontamination import find_passages
from trendcast.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicate_classes
from trendcast.llm.vectors import link_vectors


def test_components_are_named_by_their_smallest_node(spark):
    links = [(1, 2), (3, 2), (3, 4), (9, 8), (5, 5)] + [(i, i + 1) for i in range(20, 40)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**dict.fromkeys([1, 2, 3, 4], 1), 8: 8, 9: 8, **dict.fromkeys(range(20, 41), 20)}


@pytest.mark.parametrize("alphabet", [3, 1000])
def test_alignment_equals_a_longest_common_subsequence(alphabet):
    rng = np.random.default_rng(1)
    for _ in range(60):
        a = rng.integers(0, alphabet, 60).astype(np.uint64)
        b = np.delete(a, rng.integers(0, 60, 5))
        b[rng.integers(0, len(b), 2)] = 7
        table = np.zeros((len(a) + 1, len(b) + 1), int)
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                table[i + 1, j + 1] = table[i, j] + 1 if x == y else max(table[i, j + 1], table[i + 1, j])
        wanted = table[-1, -1] / (len(a) + len(b) - table[-1, -1])
        assert aligned_similarity(a, b) == pytest.approx(wanted if wanted >= 0.8 else 0)


def test_near_duplicates_form_classes_and_one_of_each_stays(documents):
    base = words(0, 200).split()
    edited = [" ".join([*base[:k], "changed", *base[k + 1 :]]) for k in (10, 90, 150)]
    rows = [(5, " ".join(base)), (3, " ".join(base)), (5, " ".join(base)), *zip((7, 8, 9), edited)]
    rows += [(20, words(5000, 200)), (21, None), (22, None), (23, ""), (24, ""), (25, "two words"), (None, words(9000, 30))]
    docs = documents(rows)
    got = {(r.doc_id, r.class_id) for r in near_duplicate_classes(docs).collect()}
    assert got == {*((i, 3) for i in (3, 5, 7, 8, 9)), (20, 20), (23, 23), (24, 23), (25, 25), (None, None)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 20, 21, 22, 23, 25]


@pytest.mark.parametrize("block", [1024, 16])
def test_pairs_in_a_group_of_texts_from_one_template_are_found(documents, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    # The template alone makes all texts 0.6 similar; two by two they share most of the rest as well.
    rows = []
    for i in range(150):
        own = words(1000 * i + 10_000, 35)
        rows += [(2 * i + k, f"{words(0, 175)} {own} {words(1000 * i + 10_500 + 100 * k, 18)}") for k in (0, 1)]
    got = {r.doc_id: r.class_id for r in near_duplicate_classes(documents(rows)).collect()}
    assert got == {i: i // 2 * 2 for i in range(300)}


@pytest.mark.parametrize("block", [1, 1024])
def test_remaining_pairs_do_not_depend_on_the_size_of_groups(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    words = [f"w{i}" for i in range(200)]
    texts = {b"a": words, b"b": [*words[:-1], "end"], b"x": [f"x{i}" for i in range(200)], b"y": [f"y{i}" for i in range(200)]}
    table = spark.createDataFrame([(bytearray(n), " ".join(t)) for n, t in texts.items()], "node binary, text string")
    keys = spark.createDataFrame([(bytearray(n), k) for n, k in ((b"a", 1), (b"x", 1), (b"b", 2), (b"y", 2))], "node binary, key long")
    classes = table.select("node", F.col("node").alias("component"))
    near_duplicates.checkpoint_root(spark)
    found = near_duplicates.remaining_pairs(keys, classes, table).collect()
    assert [(bytes(r.a), bytes(r.b)) for r in found] == [(b"a", b"b")]


def test_groups_with_few_links_are_compared_in_full_after_one_round(documents, monkeypatch):
    rounds = []

    def one_link(pairs, texts):
        rounds.append(pairs.count())
        assert len(rounds) <= 2
        return pairs.limit(1).checkpoint()

    monkeypatch.setattr(near_duplicates, "_similar_pairs", one_link)
    near_duplicates.similar_texts(documents([(i, f"{words(0, 175)} {words(1000 * i + 10_000, 53)}") for i in range(30)]))
    assert len(rounds) == 2 and rounds[0] > 10


def test_texts_linked_in_the_last_round_are_not_compared_again(documents, monkeypatch):
    sizes, similar = [], near_duplicates._similar_pairs
    monkeypatch.setattr(near_duplicates, "_similar_pairs", lambda pairs, texts: sizes.append(pairs.count()) or similar(pairs, texts))
    monkeypatch.setattr(near_duplicates, "LINKED", 1.0)
    base = words(0, 200).split()
    near_duplicates.similar_texts(documents([(i, " ".join([*base[: 5 * i], "changed", *base[5 * i + 1 :]])) for i in range(30)]))
    assert sizes[0] >= 29 and sizes[1:] == [0]


def test_texts_that_close_ones_join_are_not_compared_in_all_pairs(documents, monkeypatch):
    sizes, similar = [], near_duplicates._similar_pairs

    def counted(pairs, texts):
        sizes.append(pairs.count())
        return similar(pairs, texts) if len(sizes) > 1 else pairs.limit(0).checkpoint()

    monkeypatch.setattr(near_duplicates, "_similar_pairs", counted)
    monkeypatch.setattr(near_duplicates, "CLOSEST", 2)
    base = words(0, 200).split()
    rows = [(i, " ".join([*base[: 3 * i], "changed", *base[3 * i + 1 :]])) for i in range(60)]
    classes = near_duplicates.similar_texts(documents(rows))
    assert classes.select("component").distinct().count() == 1 and sum(sizes[1:]) < 60 * 59 / 4


@pytest.mark.parametrize("long", [0, 1])
def test_pairs_of_long_texts_are_compared_a_few_at_a_time(monkeypatch, long):
    sizes, split = [], near_duplicates.split_words
    monkeypatch.setattr(near_duplicates, "split_words", lambda texts: sizes.append(texts.nbytes) or split(texts))
    texts = [["a few words"] * 40, ["a few words"] * 40]
    texts[long] = [words(0, 100_000)] * 40
    ids = pa.array([b"id"] * 40)
    found = near_duplicates._verify(iter([pa.RecordBatch.from_arrays([ids, ids, *map(pa.array, texts)], ["a", "b", "text", "other"])]))
    assert sum(batch.num_rows for batch in found) == 0
    assert max(sizes) < 6 << 20 < sum(sizes)


def test_near_duplicates_of_an_empty_table(documents):
    assert drop_near_duplicates(documents([])).count() == 0


def test_benchmark_passages_are_found_and_others_are_not(spark, documents):
    items = {1: words(0, 40), 2: words(100, 15), 3: words(200, 57), 4: "single"}
    benchmark = spark.createDataFrame([*items.items(), (5, None), (6, "")], "item_id long, text string")
    changed = items[3].replace("w203", "other")
    docs = documents([
        (10, f"{words(900, 50)} {items[1].upper()}, {words(950, 20)}"), (11, items[2]), (12, f"é {changed}"),
        (13, words(0, 20)), (14, None), (15, ""), (16, "single"), (17, words(5000, 3000)),
    ])
    rows = {(r.doc_id, r.item_id): r for r in find_passages(docs, benchmark).collect()}
    assert set(rows) == {(10, 1), (11, 2), (12, 3)}
    assert rows[11, 2][2:] == (0, len(items[2]), 1.0)
    assert rows[12, 3].start == 2 and 0.8 <= rows[12, 3].similarity < 1


def test_texts_shorter_than_a_benchmark_passage_are_found(spark, documents):
    item = words(0, 50)
    benchmark = spark.createDataFrame([(1, item), (2, words(500, 300))], "item_id long, text string")
    docs = documents([(10, words(0, 49)), (11, f"({words(3, 47)})"), (12, words(0, 38)), (13, words(900, 49)), (14, "w0 w1")])
    rows = {r.doc_id: r for r in find_passages(docs, benchmark).collect()}
    assert set(rows) == {10, 11}
    assert rows[10].similarity == pytest.approx(45 / 46) and rows[11][2:4] == (1, 1 + len(words(3, 47)))


def test_no_benchmark_or_no_documents_give_no_passages(spark, documents):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents([(1, words(0, 50))]), empty).count() == 0
    assert find_passages(documents([]), empty).count() == 0


def test_vector_links_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 16))
    vectors = centres[rng.integers(0, 30, 400)] + rng.normal(scale=0.25, size=(400, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(500, rows[0][1], 0), (501, None, 0), (502, [0.0] * 16, 0), (503, [float("nan")] * 16, 0), (504, rows[0][1], None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in link_vectors(table, shard_rows=80).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (np.arange(400)[:, None] % 2 == np.arange(400) % 2)
    wanted = near.sum(axis=1) - 1 + near[:, 0]
    found = sum(got[i].n_links for i in range(400))
    assert len(got) == len(rows) and 0.97 * wanted.sum() <= found <= wanted.sum()
    assert got[500].component_id == got[0].component_id
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (501, 502, 503, 504))


def test_no_task_holds_all_vectors_of_a_label(spark, monkeypatch):
    search = vectors._search_shard

    def bounded(table):
        assert table.num_rows < 400
        return search(table)

    monkeypatch.setattr(vectors, "_search_shard", bounded)
    rng = np.random.default_rng(4)
    unit = rng.normal(size=(60, 16))[rng.integers(0, 60, 800)] + rng.normal(scale=0.2, size=(800, 16))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in link_vectors(table, shard_rows=80).collect()}
    wanted = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    assert all(got[i] <= wanted[i] for i in range(800)) and sum(got.values()) >= 0.97 * wanted.sum()


def test_words_ignore_case_and_punctuation():
    import pyarrow as pa

    from trendcast.llm.words import split_words

    words_ = split_words(pa.array(["Ab, cd-É", None, "", "ab cd é", "abcd"]))
    assert words_.first.tolist() == [0, 3, 3, 3, 6, 7]
    assert (words_.hashes[:3] == words_.hashes[3:6]).all() and words_.hashes[6] not in words_.hashes[:6]
    assert SequenceMatcher(None, words_.starts[:3].tolist(), [0, 4, 7]).ratio() == 1
