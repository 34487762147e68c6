"""Exact ranked search for words, with upper bounds from hashed sketches.

The queries come as one batch.  What a word of a document can add to a query's
score is its impact: more for rare words and for words that are frequent in a
short document.  Each document's impacts are folded into a sketch: a word has a
cell by its hash, and a cell keeps the greatest impact of its words.  So the
cells of a query's words add up to at least the document's score, and one
multiplication of matrices gives these bounds for many documents and queries.

Documents are then scored exactly in the order of their bounds.  Once a query
has its k documents and no other bound reaches the k-th score, the rest can't
matter.  That score is kept for all further documents of a task, and the tasks'
best are merged at the end.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.llm.storage import stored

#: Queries with more text than this are searched in several passes over the documents.
BYTES_PER_PASS = 2**21
#: A query counts for so many bytes at least.
LEAST_BYTES = 2**9
CELLS = 2**10
DOCUMENTS_AT_ONCE = 2**10
BEST = 10
#: A document's length counts for so many hundredths in its words' impacts.
LENGTH_WEIGHT = 90

#: Bytes of UTF-8 text that words are made of: digits, letters and all beyond ASCII; capitals become small.
_WORD_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i >= 128 else 32 for i in range(256))


def words_of(text: str | None) -> list[bytes]:
    """The words of a text in order: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")


def matched_words(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """The numbered words of each document: doc_id, length in words, and its numbered words with how often they occur."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, words, times = [], [], []
            for text in batch.column("text").to_pylist():
                found = Counter(words_of(text))
                found.pop(b"", None)
                known = sorted((numbers[word], n) for word, n in found.items() if word in numbers)
                lengths.append(found.total())
                words.append([w for w, _ in known])
                times.append([n for _, n in known])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(
                words, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))], ["doc_id", "length", "words", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        match, "doc_id long, length long, words array<int>, times array<long>")


class Search:
    """The best documents so far of each query; ``queries`` are arrays of word numbers."""

    def __init__(self, queries: list[np.ndarray], weights: np.ndarray, documents: int, total: int, k: int):
        self.queries, self.weights, self.documents, self.total, self.k = queries, weights, documents, total, k
        self.cells = (np.arange(len(weights), dtype=np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(22)).astype(np.int64)
        # Sums of whole numbers are exact in floating point here, and products of such matrices are much faster.
        self.lookups = np.zeros((CELLS, len(queries)))
        for i, words in enumerate(queries):
            np.add.at(self.lookups[:, i], self.cells[words], 1)
        self.ids = [np.zeros(0, np.int64) for _ in queries]
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.scored = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, words: np.ndarray, times: np.ndarray) -> None:
        """Look through some documents; ``words`` and ``times`` have each document's ``sizes`` entries in turn."""
        row = np.repeat(np.arange(len(ids)), sizes)
        longer = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * self.documents // max(1, self.total)
        impacts = self.weights[words] * (1000000000 * times // (1000 * times + 8 * longer[row]))
        sketches = np.zeros(len(ids) * CELLS)
        np.maximum.at(sketches, row * CELLS + self.cells[words], impacts.astype(np.float64))
        bounds = (sketches.reshape(-1, CELLS) @ self.lookups).T
        places = row * len(self.weights) + words
        for i, query in enumerate(self.queries):
            least = max(1, self.scores[i][-1]) if len(self.scores[i]) == self.k else 1
            left = np.flatnonzero(bounds[i] >= least)
            left = left[np.argsort(-bounds[i][left], kind="stable")]
            at, step = 0, self.k
            while at < len(left) and bounds[i][left[at]] >= least:
                part = left[at:at + step]
                asked = part[:, None] * len(self.weights) + query
                found = np.minimum(np.searchsorted(places, asked), len(places) - 1)
                self._keep(i, ids[part], np.where(places[found] == asked, impacts[found], 0).sum(1))
                self.scored += len(part)
                at, step = at + step, 2 * step
                least = max(1, self.scores[i][-1]) if len(self.scores[i]) == self.k else 1

    def _keep(self, i: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.concatenate([self.ids[i], ids[scores > 0]]), np.concatenate([self.scores[i], scores[scores > 0]])
        top = np.lexsort((ids, -scores))[:self.k]
        self.ids[i], self.scores[i] = ids[top], scores[top]


def _search(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame:
    """One pass over the documents for some queries, given as id and words: the best that each task finds."""
    numbers = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words in items))))}
    keys = [key for key, _ in items]
    queries = [np.array(sorted(numbers[word] for word in words), np.int64) for _, words in items]
    found = stored(matched_words(docs, numbers))
    documents, total = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = {r["word"]: r["count"] for r in found.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(numbers))], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Search(queries, weights, documents, total, k)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                words, times = part.column("words"), part.column("times")
                state.add(part.column("doc_id").to_numpy(), part.column("length").to_numpy(), np.diff(words.offsets.to_numpy()),
                          words.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy())
        for key, ids, scores in zip(keys, state.ids, state.scores):
            yield pa.RecordBatch.from_arrays([pa.array([key] * len(ids), pa.int64()), pa.array(ids), pa.array(scores)],
                                             ["item_id", "doc_id", "score"])

    return found.where("doc_id is not null and size(words) > 0").mapInArrow(search, "item_id long, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = BEST, bytes_per_pass: int = BYTES_PER_PASS) -> DataFrame:
    """The k documents that match each item's words best: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` has item_id and text.  Null texts have
    no words.  The words of all rows with one item_id count as one item.  Rows
    without doc_id count as documents of the corpus but are not returned; of rows
    that repeat a doc_id each is ranked.  Equal scores rank by doc_id, and
    documents that share no word with an item are left out.
    """
    items = items.select(F.col("item_id").cast("long"), "text")
    size = items.groupBy("item_id").agg(F.greatest(F.lit(LEAST_BYTES), F.sum(F.octet_length("text"))).alias("bytes")).agg(
        F.coalesce(F.sum("bytes"), F.lit(0))).first()[0]
    passes, best = -(-size // bytes_per_pass), None
    for i in range(max(1, passes)):
        asked: dict[int | None, set[bytes]] = {}
        for r in items.where(F.pmod(F.xxhash64("item_id"), F.lit(max(1, passes))) == i).collect():
            asked.setdefault(r["item_id"], set()).update(words_of(r["text"]))
        found = _search(docs, [(key, words - {b""}) for key, words in asked.items()], k)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")
