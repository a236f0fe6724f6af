"""Token ids of documents in files of equal-length sequences, for training jobs that read at random.

Documents are encoded in the order of their ids, an end token closes each, and the ids of a file run on without
gaps through sequences of ``length`` ids; only a file's last sequence is padded.  Every file is an Arrow stream
whose batches hold two fixed-size lists per sequence:

* ``ids``: token ids, 16 bits wide for tokenizers of up to 65,536 ids and 32 bits for larger ones,
* ``mask``: true for a token, false for padding.

A memory-mapped file gives any sequence and its mask without copying (``open_sequences``).  Beside it lies a
second stream that lists the file's documents in order: ``doc_id`` and ``n_tokens``.

Tasks write their files themselves, under names that no other attempt uses.  What counts is the table
``files`` in the same folder: it names one file per part, so what a lost or repeated task left behind is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendcast.llm.byte_runs import byte_runs, slices
from trendcast.llm.tables import read_table
from trendcast.workspace import new_workspace

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
LENGTH = 2048
#: Sequences of a batch; all but a file's last batch have as many.
SEQUENCES = 512
#: Text encoded at a time, and words whose ids a task remembers.
SLICE_BYTES = 4 << 20
KNOWN_WORDS = 1_000_000

NO_BLANKS = np.array([byte not in b" \t\n\r" for byte in range(256)])
LISTING = pa.schema({"doc_id": pa.int64(), "n_tokens": pa.int64()})
FILES = "part long, path string, n_tokens long"


class Encoder:
    """Token ids of whole columns of texts.

    Where a tokenizer drops white space, a text's ids are those of its words one after another.  Each different
    word is then encoded once.  Other tokenizers encode every text as it is.
    """

    PROBE = " a  b\n\tc\r\n, d1 "

    def __init__(self, model: str):
        self.tokenizer = Tokenizer.from_str(model)
        self.kind = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        apart = [i for word in self.PROBE.split() for i in self._ids([word])[0]]
        self.by_word = self._ids([self.PROBE])[0] == apart
        self._forget()

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.ids, self.ends = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            ids = self._ids(texts.to_pylist())
            return np.fromiter(chain.from_iterable(ids), self.kind), np.array([len(i) for i in ids], np.int64)
        words, owner = byte_runs(texts, NO_BLANKS)
        words = words.dictionary_encode()
        places = self._places(words.dictionary.to_pylist())[words.indices.to_numpy()]
        first, count = self.ends[places], self.ends[places + 1] - self.ends[places]
        before = np.cumsum(count) - count
        ids = self.ids[np.repeat(first - before, count) + np.arange(count.sum())]
        return ids, np.bincount(owner, count, len(texts)).astype(np.int64)

    def _places(self, words: list[str]) -> np.ndarray:
        if len(self.place) > KNOWN_WORDS:
            self._forget()
        new = [word for word in words if word not in self.place]
        if new:
            ids = self._ids(new)
            self.place.update(zip(new, range(len(self.place), len(self.place) + len(new))))
            self.ends = np.append(self.ends, self.ends[-1] + np.cumsum([len(i) for i in ids]))
            self.ids = np.append(self.ids, np.fromiter(chain.from_iterable(ids), self.kind))
        return np.array([self.place[word] for word in words], np.int64)


@lru_cache(1)
def encoder_of(model: str) -> Encoder:
    """The worker's encoder: the tasks that it runs one after another share the words that they know."""
    return Encoder(model)


class _SequenceWriter:
    """Fills sequences with ids as they come."""

    def __init__(self, sink, length: int, kind: type):
        self.length, self.held, self.count, self.total = length, [], 0, 0
        self.schema = pa.schema({"ids": pa.list_(pa.from_numpy_dtype(kind), length), "mask": pa.list_(pa.bool_(), length)})
        self.stream = pa.ipc.new_stream(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.count, self.total = self.count + len(ids), self.total + len(ids)
        full = self.length * SEQUENCES
        if self.count >= full:
            ids = np.concatenate(self.held)
            whole = len(ids) // full * full
            for first in range(0, whole, full):
                self._write(ids[first : first + full], np.ones(full, bool))
            self.held, self.count = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray, mask: np.ndarray) -> None:
        lists = [pa.FixedSizeListArray.from_arrays(pa.array(column), self.length) for column in (ids, mask)]
        self.stream.write_batch(pa.record_batch(lists, self.schema))

    def close(self) -> None:
        if self.count:
            room = (0, -self.count % self.length)
            self._write(np.pad(np.concatenate(self.held), room), np.pad(np.ones(self.count, bool), room))
        self.stream.close()


def write_token_files(docs: DataFrame, folder: str, model: str, end_id: int = END_ID, length: int = LENGTH) -> DataFrame:
    """Write the documents' ids below ``folder`` and return the table of files: (part, path, n_tokens).

    ``model`` is a tokenizer's JSON text and ``docs`` has doc_id and text; other columns are ignored.  A null or
    empty text has just its end token.  Rows without an id come first, rows with equal ids are ordered by
    their text, and repeated rows are all written.  An empty table gives no files.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    ordered = docs.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task keeps to the core it was given
        target = None
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                if target is None:
                    encoder = encoder_of(sent.value)
                    store, root = pa.fs.FileSystem.from_uri(folder)
                    number = TaskContext.get().partitionId()
                    target = f"{root}/{number:06d}-{uuid.uuid4().hex}"
                    store.create_dir(root)
                    sink, listing = (store.open_output_stream(f"{target}.{kind}.arrow") for kind in ("ids", "documents"))
                    sequences = _SequenceWriter(sink, length, encoder.kind)
                    index = pa.ipc.new_stream(listing, LISTING)
                ids, counts = encoder.encode(part.column("text"))
                sequences.add(np.insert(ids, np.cumsum(counts), end_id))
                index.write_batch(pa.record_batch([part.column("doc_id"), pa.array(counts + 1)], schema=LISTING))
        if target is not None:
            sequences.close(), index.close(), sink.close(), listing.close()
            path = folder.rstrip("/") + target[len(root.rstrip("/")) :]
            yield pa.RecordBatch.from_pydict({"part": [number], "path": [path], "n_tokens": [sequences.total]})

    ordered.mapInArrow(write, FILES).write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def open_sequences(path: str) -> pa.Table:
    """The sequences of a file on a local or mounted disk, memory-mapped: columns ``ids`` and ``mask``."""
    return pa.ipc.open_stream(pa.memory_map(f"{path.removeprefix('file://')}.ids.arrow")).read_all()


def read_token_files(files: DataFrame) -> DataFrame:
    """What the files hold of each document: (doc_id, start, n_tokens, ids_crc32).

    ``start`` counts the ids of all documents before it; the checksum covers its ids as little-endian 32-bit
    integers.  Files are read by as many tasks as there are files, a batch at a time.
    """
    count = files.count()
    # One row per file; their running total is all that is ordered in one place.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    spread = placed.repartitionByRange(max(1, count), "part").select("path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, start in ((r["path"], r["start"]) for batch in batches for r in batch.to_pylist()):
            store, name = pa.fs.FileSystem.from_uri(path)
            with store.open_input_file(f"{name}.ids.arrow") as ids, store.open_input_file(f"{name}.documents.arrow") as listing:
                runs = _ids_of(pa.ipc.open_stream(ids))
                for part in pa.ipc.open_stream(listing):
                    counts = part.column("n_tokens").to_numpy()
                    sums = _checksums(runs, counts)
                    starts = start + np.cumsum(counts) - counts
                    yield pa.record_batch([part.column("doc_id"), pa.array(starts), pa.array(counts), pa.array(sums)], names)
                    start += int(counts.sum())

    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _ids_of(stream: pa.RecordBatchReader) -> list:
    """[what is left of the current batch's ids, the stream of the following ones]"""
    later = (batch.column("ids").flatten().to_numpy()[batch.column("mask").flatten().to_numpy(zero_copy_only=False)] for batch in stream)
    return [np.zeros(0, np.uint32), later]


def _checksums(runs: list, counts: np.ndarray) -> np.ndarray:
    """The checksum of each next document of ``counts`` ids, taken off ``runs``."""
    sums = np.zeros(len(counts), np.int64)
    for i, count in enumerate(counts):
        value = 0
        while count:
            if not len(runs[0]):
                runs[0] = next(runs[1])
            taken, runs[0] = runs[0][:count], runs[0][count:]
            value, count = zlib.crc32(taken.astype("<u4").tobytes(), value), count - len(taken)
        sums[i] = value
    return sums


def document_tokens(spark: SparkSession, table_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write the ids of all ``documents`` to token files and read back what these hold of each document.

    ``tokenizer`` is the path of a tokenizer's JSON file, by default the one in the folder TOKENIZER_DIR.
    """
    model = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)).read_text("utf-8")
    folder = new_workspace(spark, "token_files")
    return read_token_files(write_token_files(read_table(spark, table_dir, "documents"), folder, model))
