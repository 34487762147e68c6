"""Text quality by supervised subword embeddings.

A text's features are its words, its pairs of neighbouring words and its runs of
two and three characters, punctuation and case included.  Each has a bucket by
its hash and each bucket a vector.  A text is the average of its features'
vectors, and a softmax layer turns that into the probability of the good label.
Vectors and layer are fitted together by stochastic gradient descent on a
bounded sample of labelled texts.

A pair of words is hashed by the difference of the words' hashes, so all
repetitions of a word at once share one bucket, whichever word it is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 2**12
DIMENSIONS = 16
#: The model learns from about so many labelled texts.
SAMPLE_ROWS = 4000
EPOCHS = 40
BATCH = 32
#: From this score on a text counts as good.
GOOD_FROM = 0.7
#: Long texts are taken in by pieces of so many characters.
PIECE = 2**20

_POWERS = np.cumprod(np.full(64, 0x01000193, np.uint32), dtype=np.uint32)
_DIGITS = (ord("0"), ord("9"))


def feature_counts(text: str | None) -> np.ndarray:
    """How often each bucket's features occur in a text; all zero for an empty one."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text or ""), PIECE):
        points = np.frombuffer(text[at:at + PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        # Which digit it is, or which white space, says nothing about quality.
        points = np.where((points >= _DIGITS[0]) & (points <= _DIGITS[1]), np.uint32(_DIGITS[0]), np.maximum(points, 32))
        inside = points > 32
        starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
        pairs = points[:-1] * np.uint32(0x01000193) + points[1:]
        found = [pairs + np.uint32(2), pairs[:-1] * np.uint32(0x01000193) + points[2:] + np.uint32(3)]
        if len(starts):
            place = np.arange(len(points)) - np.repeat(np.concatenate([[0], starts]), np.diff([0, *starts, len(points)]))
            words = np.add.reduceat(np.where(inside, points * _POWERS[place % len(_POWERS)], np.uint32(0)), starts, dtype=np.uint32)
            found += [words + np.uint32(1), words[1:] - words[:-1]]
        for hashes in found:
            counts += np.bincount(hashes * np.uint32(0x9E3779B1) >> np.uint32(20), minlength=BUCKETS)
    return counts


def _shares(counts: np.ndarray) -> np.ndarray:
    return counts / max(1, counts.sum())


@dataclass(frozen=True)
class QualityModel:
    """Each bucket's part in the log odds of the good label, and what they start from."""

    odds: np.ndarray
    start: float

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(_shares(feature_counts(text)) @ self.odds + self.start, -30, 30))))

    def column(self, text: str | Column) -> Column:
        """The score of whole texts, 0 to 1; empty and null ones get that of an average of nothing."""
        def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([self.score(text) for text in texts], dtype="float64")

        return F.pandas_udf(scores, "double").asNondeterministic()(text)


def fit(shares: np.ndarray, good: np.ndarray, seed: int = 11) -> QualityModel:
    """Fit the buckets' vectors and the softmax layer to texts' feature shares and their labels, 0 or 1.

    Without any text every score is one half.
    """
    if not len(good):
        return QualityModel(np.zeros(BUCKETS), 0.0)
    rng = np.random.default_rng(seed)
    # Features that are frequent everywhere say little: averages are taken relative to the sample's mean.
    mean = shares.mean(0)
    scale = np.float32(1 / max(1e-6, np.sqrt(((shares - mean) ** 2).sum(1).mean())))
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(0.5 * (1 - epoch / EPOCHS))
        order = rng.permutation(len(good))
        for at in range(0, len(good), BATCH):
            part = order[at:at + BATCH]
            x = (shares[part] - mean) * scale
            hidden = x @ vectors
            out = hidden @ layer + bias
            gap = np.exp(out - out.max(1, keepdims=True))
            gap /= gap.sum(1, keepdims=True)
            gap[np.arange(len(part)), good[part]] -= 1
            gap /= len(part)
            back = gap @ layer.T
            layer -= rate * (hidden.T @ gap)
            bias -= rate * gap.sum(0)
            vectors -= rate * (x.T @ back)
    # Both layers are linear, so each bucket's part in the result can be had beforehand.
    odds = (vectors.astype(np.float64) * scale) @ (layer[:, 1] - layer[:, 0])
    return QualityModel(odds, float(bias[1] - bias[0] - mean @ odds))


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Feature shares and labels of about ``rows`` labelled texts, the same ones in every run.

    A text that is labelled twice counts twice; labels other than 0 and 1, and
    those without a text, are left out.
    """
    labelled = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
    share = min(1.0, rows / max(1, labelled.count()))
    drawn = labelled.where(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(2**30)) / F.lit(2.0**30) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_shares(feature_counts(text)).astype(np.float32).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality"), pa.array(found, pa.binary())],
                                             ["doc_id", "quality", "shares"])

    # About ``rows`` small rows, whatever the size of the tables, so they can go to every task that reads texts.
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    found = texts.select(F.col("doc_id").cast("long"), F.col("quality").cast("int"), "text").mapInArrow(
        count, "doc_id long, quality int, shares binary").collect()
    found.sort(key=lambda r: (r["doc_id"], r["quality"], bytes(r["shares"])))
    return np.frombuffer(b"".join(r["shares"] for r in found), np.float32).reshape(-1, BUCKETS), np.array(
        [r["quality"] for r in found], np.int64)


def held_out() -> Column:
    """Documents never learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scored_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Learn from the labels of three quarters of the documents and score all: doc_id, held_out, score, predicted.

    ``docs`` has doc_id and text, ``labels`` has doc_id and quality.  Null and
    empty texts get a score too; without labels all scores are one half.  Each
    row of a repeated doc_id is scored by its own text.
    """
    model = fit(*labelled_sample(docs, labels.where(~held_out())))
    return docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= GOOD_FROM).cast("int"))
