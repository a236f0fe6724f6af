"""Token files against encoding every text by itself."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from trendcast.llm import token_files
from trendcast.llm.token_files import Encoder, open_sequences, read_token_files, write_token_files

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

TEXTS = [
    "Don't  stop\n\n at 3.14, ÉCOLE İstanbul  ΟΔΟΣ\t end\r\n", "", None, " ", "x" * 5000, "á ́b 日本語　テキスト",
    "<|endoftext|> is text here <|startoftext|>x", "👩‍👩‍👧 ok\x00\x0b\x1fz\x85q r", " ".join(f"w{i}" for i in range(3000)), "same", "same",
]


def ids(path, texts):
    return [e.ids for e in Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("path, by_word", [(WORDS, True), (BYTES, False)])
def test_columns_are_encoded_like_single_texts(path, by_word):
    encoder = Encoder(open(path, encoding="utf-8").read())
    assert encoder.by_word == by_word
    for _ in range(2):  # the second time most words are known
        got, counts = encoder.encode(pa.array(TEXTS))
        assert [g.tolist() for g in np.split(got, np.cumsum(counts)[:-1])] == ids(path, TEXTS)


encoder = Encoder(open(WORDS, encoding="utf-8").read())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(st.characters(codec="utf-8"), max_size=30), min_size=1, max_size=4))
def test_any_texts_have_the_ids_of_their_words(texts):
    got, counts = encoder.encode(pa.array(texts, pa.string()))
    assert [g.tolist() for g in np.split(got, np.cumsum(counts)[:-1])] == ids(WORDS, texts)


@pytest.mark.parametrize("length", [1, 7, 2048])
def test_files_give_back_every_document(spark, documents, tmp_path, monkeypatch, length):
    monkeypatch.setattr(token_files, "SLICE_BYTES", 300)
    monkeypatch.setattr(token_files, "SEQUENCES", 16)
    docs = documents([(i * 7 % 11, text) for i, text in enumerate(TEXTS)]).repartition(4)
    docs = docs.withColumnsRenamed({"source": "tie", "lang": "start"})
    files = write_token_files(docs, str(tmp_path / "out"), open(WORDS, encoding="utf-8").read(), length=length)
    rows = sorted(map(tuple, read_token_files(files).collect()))
    texts = dict((i * 7 % 11, text) for i, text in enumerate(TEXTS))
    start, wanted = 0, []
    for doc_id, found in zip(sorted(texts), ids(WORDS, [texts[i] for i in sorted(texts)])):
        found = np.array([*found, 1], "<u4")
        wanted.append((doc_id, start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    assert rows == wanted
    for path, total in files.select("path", "n_tokens").collect():
        table = open_sequences(path)
        assert table["ids"].type == pa.list_(pa.uint16(), length)
        assert sum(m.flatten().true_count for m in table["mask"].chunks) == total
        assert len(table) == -(-total // length)


def test_repeated_and_missing_ids_are_all_written(spark, documents, tmp_path):
    docs = documents([(5, "b"), (5, "b"), (5, "a"), (None, "c")])
    model = open(WORDS, encoding="utf-8").read()
    rows = read_token_files(write_token_files(docs, str(tmp_path / "out"), model)).orderBy("start").collect()
    assert [(r["doc_id"], r["start"], r["n_tokens"]) for r in rows] == [(None, 0, 2), (5, 2, 2), (5, 4, 2), (5, 6, 2)]
    assert write_token_files(documents([]), str(tmp_path / "none"), model).count() == 0
    assert read_token_files(spark.read.parquet(str(tmp_path / "none/files"))).count() == 0
