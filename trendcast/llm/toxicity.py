"""Toxicity of documents from their nearest labelled examples.

Documents are TF-IDF vectors over all words of the examples; words that no example has say nothing about
labels and are left out.  Document frequencies come from the whole corpus.  A word's weight also grows with
how surely it marks toxic examples, so that a few telling words in a long text outweigh its topic, but every
word counts.

An inverted index holds the examples in blocks and, for every word and block, the largest weight there.  A
query's sum of these bounds every cosine in a block, and only blocks that may hold one of the nearest examples are
read: the neighbours are exact.  Words that many examples have are kept as full rows instead, and compared for
many texts at once.  The neighbours vote with their cosine, and the vote is calibrated on the examples
themselves, each scored without itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendcast.llm.byte_runs import bounded
from trendcast.llm.tables import read_table
from trendcast.llm.words import split_words

#: Labelled rows that are learned from at most; the examples and their index go to every task.
MAX_EXAMPLES = 2_048
#: Words count by their first so many bytes, which joins inflected and compound forms.
STEM = 6
#: Occurrences of a word that are told apart, each a term of its own.
LEVELS = 3
NEIGHBOURS = 15
BLOCK = 64
#: Terms that one example in so many has, or more, are frequent.
OFTEN = 32
#: Cosines that differ by less are equal.
ROUNDING = 1e-5
#: Texts whose frequent terms are compared with all examples at once.
BATCH = 256
#: Weight of the share of toxic examples in each vote.
PRIOR = 0.5
#: Examples that a word must be in, roughly, before its labels count for much.
DOUBT = 1.0

RESULT = "doc_id long, score double, evidence array<long>"


def held_out(doc_id: Column) -> Column:
    """One id in five, never learned from; null ids are not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def spans(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one span after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def count_terms(texts: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms (places in the sorted ``vocabulary``) and their counts for all texts, and where each text's begin."""
    words = split_words(texts, STEM)
    if not len(vocabulary):
        return np.zeros(0, int), np.zeros(len(texts) + 1, int)
    at = np.searchsorted(vocabulary[:-1], words.hashes)
    hits = np.flatnonzero(vocabulary[at] == words.hashes)
    text = np.searchsorted(words.first, hits, "right") - 1
    both, counts = np.unique(text * len(vocabulary) + at[hits], return_counts=True)
    counts = np.minimum(counts, LEVELS)
    text, stems = np.divmod(np.repeat(both, counts), len(vocabulary))
    terms = stems * LEVELS + spans(np.zeros(len(counts), int), counts)
    return terms, np.searchsorted(text, np.arange(len(texts) + 1))


class Index:
    """Labelled examples as blocks of an inverted index, with the calibration of their votes."""

    def __init__(self, vocabulary: np.ndarray, idf: np.ndarray, ids: np.ndarray, toxic: np.ndarray, terms: list):
        """``terms`` holds an array for each example; ``toxic`` is the share of its labels."""
        self.vocabulary, self.idf = vocabulary, idf
        self.share = float(toxic.mean()) if len(toxic) else 0.0
        lengths = np.array([len(t) for t in terms], int)
        flat = np.concatenate([np.zeros(0, int), *terms])
        self.having = np.bincount(flat, minlength=len(idf)).astype(float)
        self.marked = np.bincount(flat, np.repeat(toxic, lengths), minlength=len(idf))
        vectors = [self.vector(t) for t in terms]
        # Examples with the same main word lie together, which makes the bounds of blocks tight.
        main = [(t[w.argmax()], w.max()) if len(t) else (-1, 0.0) for t, w in zip(terms, vectors)]
        order = sorted(range(len(terms)), key=lambda n: (*main[n], ids[n]))
        self.ids, self.toxic = ids[order], toxic[order]
        term = np.concatenate([np.zeros(0, int), *(terms[n] for n in order)])
        example = np.repeat(np.arange(len(order)), lengths[order])
        weight = np.concatenate([np.zeros(0), *(vectors[n] for n in order)])
        # Frequent terms have a weight for every example, the others runs of examples, one for each block.
        often = np.flatnonzero(self.having * OFTEN > len(order))
        self.row = np.full(len(idf), -1)
        self.row[often] = np.arange(len(often))
        self.rows = np.zeros((len(often), max(1, -(-len(order) // BLOCK)) * BLOCK), np.float32)
        dense = self.row[term] >= 0
        self.rows[self.row[term[dense]], example[dense]] = weight[dense]
        term, example, weight = term[~dense], example[~dense], weight[~dense]
        by_term = np.argsort(term, kind="stable")
        term, self.example, self.weight = term[by_term], example[by_term], weight[by_term]
        starts = np.flatnonzero(np.diff(term * len(order) + self.example // BLOCK, prepend=-1))
        self.run = np.append(starts, len(term))
        self.block = self.example[starts] // BLOCK
        self.peak = np.maximum.reduceat(self.weight, starts) if len(starts) else np.zeros(0)
        self.entry = np.searchsorted(term[starts], np.arange(len(idf) + 1))
        self._calibrate([terms[n] for n in order])

    def vector(self, terms: np.ndarray, own: float | None = None) -> np.ndarray:
        """Weights of a text's terms, of length 1; ``own`` is the label of an example that is left out."""
        having, marked = self.having[terms], self.marked[terms]
        if own is not None:
            having, marked = having - 1, marked - own
        weights = self.idf[terms] * self.telling(having, marked)
        return weights / (np.sqrt((weights**2).sum()) or 1.0)

    def telling(self, having: np.ndarray, marked: np.ndarray) -> np.ndarray:
        """1 for words that say nothing, more the surer they mark toxic examples."""
        spread = np.sqrt(having * self.share * (1 - self.share) + DOUBT)
        return 1 + np.maximum(0, (marked - having * self.share) / spread) ** 2

    def nearest(self, texts: list[np.ndarray], labels: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text's terms, positions and cosines of the nearest examples, best first; of equally near ones, the first.

        With ``labels``, the texts are the examples themselves, in order, and each is searched without itself.
        """
        for start in range(0, len(texts), BATCH):
            part = texts[start : start + BATCH]
            vectors = [self.vector(t, None if labels is None else labels[start + n]) for n, t in enumerate(part)]
            frequent = np.zeros((len(part), len(self.rows) + 1), np.float32)  # the last column takes all other terms
            for n, (terms, weights) in enumerate(zip(part, vectors)):
                frequent[n, self.row[terms]] = weights
            scores = frequent[:, :-1] @ self.rows
            for n, (terms, weights) in enumerate(zip(part, vectors)):
                if labels is not None:
                    scores[n, start + n] = -np.inf
                yield self._finish(terms, weights, scores[n])

    def _finish(self, terms: np.ndarray, weights: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest examples, from their ``scores`` for frequent terms alone."""
        often = self.row[terms] >= 0
        least = np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] - ROUNDING
        first, last = self.entry[terms[~often]], self.entry[terms[~often] + 1]
        entries, weights = spans(first, last), np.repeat(weights[~often], last - first)
        blocks = self.block[entries]
        bounds = scores.reshape(-1, BLOCK).max(axis=1) + np.bincount(blocks, weights * self.peak[entries], len(scores) // BLOCK)
        chosen = (bounds >= least)[blocks]
        runs, weights = entries[chosen], weights[chosen]
        postings = spans(self.run[runs], self.run[runs + 1])
        weights = np.repeat(weights, self.run[runs + 1] - self.run[runs])
        scores = scores + np.bincount(self.example[postings], weights * self.weight[postings], len(scores))
        least = max(np.partition(scores, -NEIGHBOURS)[-NEIGHBOURS] - ROUNDING, ROUNDING)
        at = np.flatnonzero(scores >= least)
        at = at[np.lexsort((at, -(scores[at] / ROUNDING).round()))][:NEIGHBOURS]
        return at, scores[at]

    def vote(self, at: np.ndarray, cosines: np.ndarray) -> float:
        """Log-odds of the votes of examples, each weighted by its cosine."""
        share = min(max(self.share, 1e-3), 1 - 1e-3)
        toxic = (cosines @ self.toxic[at] + PRIOR * share) / (cosines.sum() + PRIOR)
        return float(np.log(toxic / (1 - toxic)))

    def _calibrate(self, examples: list[np.ndarray]) -> None:
        """Fit a logistic curve from votes to labels by Newton's method, with a weak pull to the votes as they are."""
        votes = [self.vote(*found) for found in self.nearest(examples, self.toxic)]
        x = np.column_stack([np.ones(len(votes)), votes])
        self.curve = start = np.array([0.0, 1.0])
        for _ in range(50):
            p = 1 / (1 + np.exp(-x @ self.curve))
            slope = x.T @ (p - self.toxic) + (self.curve - start)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(2), slope)
            self.curve = self.curve - step * min(1.0, 1 / (np.abs(step).max() or 1.0))
        self.curve[1] = max(self.curve[1], 1e-3)

    def score(self, texts: pa.Array) -> Iterator[tuple[float, list[int]]]:
        """How likely each text is toxic, and the ids of its nearest examples."""
        terms, first = count_terms(texts, self.vocabulary)
        for at, cosines in self.nearest([terms[a:b] for a, b in zip(first, first[1:])]):
            yield float(1 / (1 + np.exp(-self.curve @ (1, self.vote(at, cosines))))), self.ids[at[:3]].tolist()


def _stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, toxic, text) to (doc_id, toxic, stems): sorted hashes, each as often as its occurrences are told apart."""
    for batch in bounded(batches, 2):
        words, rows = split_words(batch.column(2), STEM), []
        for low, high in zip(words.first[:-1], words.first[1:]):
            stems, counts = np.unique(words.hashes[low:high], return_counts=True)
            rows.append(np.repeat(stems, np.minimum(counts, LEVELS)).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, pa.binary())], ["doc_id", "toxic", "stems"])


def document_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, np.ndarray]:
    """Number of ``docs``, and for each term the number of those that have it."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(len(shared.value) * LEVELS, np.int64), 0
        for batch in bounded(batches, 0):
            seen += np.bincount(count_terms(batch.column(0), shared.value)[0], minlength=len(seen))
            rows += batch.num_rows
        had = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[-1, had]), pa.array(np.r_[rows, seen[had]])], ["term", "docs"])

    found = docs.select("text").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    shared.destroy()
    seen = np.zeros(len(vocabulary) * LEVELS + 1, np.int64)  # the last place, -1, is for the documents
    seen[found["term"].to_numpy()] = found["docs"].to_numpy()
    return int(seen[-1]), seen[:-1]


def learn(docs: DataFrame, labels: DataFrame) -> Index:
    """Learn from documents whose id has a label and is not held out.

    ``docs`` needs doc_id and text, ``labels`` doc_id and toxic (0 or 1, null: no label).  An id labelled
    more than once is toxic if one label says so.  Beyond ``MAX_EXAMPLES`` labelled ids, those with the
    smallest hashes are taken.  Equal texts are one example, with the mean of their labels.  Document
    frequencies come from all of ``docs``.
    """
    sample = (
        labels.where("toxic is not null and doc_id is not null")
        .where(~held_out(F.col("doc_id")))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(MAX_EXAMPLES)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
    examples = texts.groupBy("text").agg(F.min("doc_id").cast("long").alias("doc_id"), F.avg("toxic").alias("toxic"))
    found = examples.select("doc_id", "toxic", "text").mapInArrow(_stems, "doc_id long, toxic double, stems binary").toArrow()
    found = found.sort_by("doc_id")
    stems = [np.frombuffer(x, np.uint64) for x in found["stems"].to_pylist()]
    vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *stems]))
    terms = [np.searchsorted(vocabulary, x) * LEVELS + np.arange(len(x)) - np.searchsorted(x, x) for x in stems]
    total, seen = document_frequencies(docs, vocabulary)
    return Index(vocabulary, np.log((1 + total) / (1 + seen)), found["doc_id"].to_numpy(), found["toxic"].to_numpy(), terms)


def score(docs: DataFrame, index: Index) -> DataFrame:
    """(doc_id, score, evidence) for every row of ``docs``: how likely it is toxic, and its nearest examples.

    Only the text is looked at.  Null and empty texts, and texts without a word of the examples, are as likely toxic
    as the examples are on the whole.  Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 1):
            found = list(shared.value.score(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s for s, _ in found], pa.float64()), pa.array([e for _, e in found], pa.list_(pa.int64()))],
                ["doc_id", "score", "evidence"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(nearest, RESULT)


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text scores 0.5 or more.  Columns are unchanged."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))
    text = docs.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, text):
            yield batch.filter(pa.array([s < 0.5 for s, _ in shared.value.score(batch.column(text))], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels``."""
    docs = read_table(spark, table_dir, "documents")
    scored = score(docs, learn(docs, read_table(spark, table_dir, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence"
    )
