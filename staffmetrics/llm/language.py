"""Language identification by averaged subword embeddings.

Every run of two to four letters, word edges included, and every single letter
has a bucket by its hash and each bucket an embedding.  A text is the average of
its subwords' embeddings; a linear softmax layer turns that into language
probabilities.  Both layers are fitted by stochastic gradient descent on a
bounded sample of labelled texts.  A part of the sample is kept back to
calibrate the temperature that makes probabilities match the observed accuracy.

Probabilities only compare the learned languages, so they can't tell that a text
is in none of them.  That is told by how typical its subwords are of any learned
language.  The typicality that a text needs is calibrated on the texts kept back:
nearly all of them have it, and nearly none has it when their own language is
left out.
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
#: The model learns from about so many labelled texts, shared evenly among the languages.
SAMPLE_ROWS = 3000
EPOCHS = 30
#: So many calibration texts may be odd ones, such as mislabelled texts or texts without prose.
ODD_SHARE = 0.01
#: With a single learned language there is none to leave out, and texts may be so much less typical than those seen.
LONE_MARGIN = 0.25
#: Standard errors by which a text may be less typical: a few subwords say little.
ERRORS_ALLOWED = 2
UNKNOWN = "und"
PIECE = 2**20

_letters: list[np.ndarray] = []


def _is_letter(points: np.ndarray) -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000))
    return _letters[0][points]


def subword_counts(text: str) -> np.ndarray:
    """How often each bucket's subwords occur in a text; all zero for a text without a letter."""
    counts = np.zeros(BUCKETS, np.int64)
    for at in range(0, len(text), PIECE):
        piece = " " + text[at:at + PIECE].lower() + " "
        points = np.frombuffer(piece.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _is_letter(points)
        code = np.where(letter, points, np.uint32(1))
        gram = code
        counts += np.bincount(_bucket(code[letter], 1), minlength=BUCKETS)
        for n in (2, 3, 4):
            gram = gram[:-1] * np.uint32(0x01000193) + code[n - 1:]
            # Only the first and the last character may be a word edge.
            whole = {2: lambda: letter[:-1] | letter[1:], 3: lambda: letter[1:-1],
                     4: lambda: letter[1:-2] & letter[2:-1]}[n]()
            counts += np.bincount(_bucket(gram[whole], n), minlength=BUCKETS)
    return counts


def _bucket(grams: np.ndarray, n: int) -> np.ndarray:
    return ((grams + np.uint32(n)) * np.uint32(0x9E3779B1) >> np.uint32(20)).astype(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """The layers as one, the calibration, and how typical each bucket is of each language.

    ``profiles`` holds a bucket's log frequency in a language, less the mean of
    that language's subwords and over their standard deviation.  Texts under the
    typicality ``rejection`` are rejected.
    """

    languages: tuple[str, ...]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float
    profiles: np.ndarray
    rejection: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        shares = counts / np.maximum(counts.sum(-1, keepdims=True), 1)
        return _softmax((shares @ self.logits + self.bias) / self.temperature)

    def typicality(self, counts: np.ndarray) -> float:
        shares = counts / max(counts.sum(), 1)
        return float((self.profiles @ shares).max() + _allowance(shares))

    def column(self, text: str | Column) -> Column:
        """lang_pred, score and rejected of a text column, whole texts.

        A text that is null or has no letter is ``und`` with score 0 and rejected.
        If no language was learned, all others are ``und`` with score 0 and not
        rejected, as nothing speaks against them.
        """
        def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            for texts in batches:
                rows = []
                for text in texts:
                    counts = subword_counts(text) if text else None
                    if counts is None or not counts.any():
                        rows.append((UNKNOWN, 0.0, True))
                        continue
                    if not self.languages:
                        rows.append((UNKNOWN, 0.0, False))
                        continue
                    p = self.probabilities(counts)
                    rows.append((self.languages[p.argmax()], float(p.max()), self.typicality(counts) < self.rejection))
                yield pd.DataFrame(rows, columns=["lang_pred", "score", "rejected"])

        return F.pandas_udf(predict, "lang_pred string, score double, rejected boolean").asNondeterministic()(text)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def _allowance(shares: np.ndarray) -> np.ndarray:
    return ERRORS_ALLOWED * np.sqrt((shares ** 2).sum(-1))


def _profiles(shares: np.ndarray, y: np.ndarray, learn: np.ndarray, kept: np.ndarray) -> tuple[np.ndarray, float]:
    """Profiles of the languages from the texts to learn from, and the rejection typicality from those kept back."""
    smooth = lambda q: np.log(0.99 * q + 0.01 / BUCKETS)
    number = np.bincount(y[learn], minlength=y.max() + 1)
    total = np.stack([shares[learn[y[learn] == k]].sum(0, dtype=np.float64) for k in range(len(number))])
    logs = smooth(total / np.maximum(number, 1)[:, None])
    weights = np.exp(logs) / np.exp(logs).sum(1, keepdims=True)
    mean = (weights * logs).sum(1, keepdims=True)
    spread = np.sqrt((weights * (logs - mean) ** 2).sum(1, keepdims=True)) + 1e-9
    profiles = (logs - mean) / spread
    known, foreign, learned = [], [], set(learn.tolist())
    for i in kept:
        own, x = y[i], shares[i].astype(np.float64)
        typical = profiles @ x
        if i in learned:
            # A text that was learned from must not count as typical of itself.
            rest = smooth((total[own] - x).clip(0) / max(number[own] - 1, 1))
            typical[own] = x @ ((rest - mean[own]) / spread[own])
        if typical.argmax() == own:
            known.append(typical[own] + _allowance(x))
            foreign.extend(np.delete(typical, own).max(keepdims=True) + _allowance(x) if len(number) > 1 else [])
    if not known:
        return profiles, -np.inf
    low = np.quantile(known, ODD_SHARE)
    # Where a left-out language can't be told from the others, known texts are kept.
    return profiles, float(min(low, np.quantile(foreign, 1 - ODD_SHARE)) if foreign else low - LONE_MARGIN)


def labelled_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """Subword counts and languages of about ``rows`` labelled texts, the same ones in every run."""
    labelled = docs.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    totals = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in totals.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows / len(totals) / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(2**30)) / F.lit(2.0**30) < share

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [subword_counts(x) for x in batch.column("text").to_pylist()]
            shares = [(x / max(1, x.sum())).astype(np.float32).tobytes() for x in found]
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "lang")), pa.array(shares, pa.binary())],
                                             ["doc_id", "lang", "shares"])

    found = labelled.where(drawn).mapInArrow(count, "doc_id long, lang string, shares binary").collect()
    found.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["lang"], bytes(r["shares"])))
    return np.frombuffer(b"".join(r["shares"] for r in found), np.float32).reshape(-1, BUCKETS), np.array(
        [r["lang"] for r in found])


def fit(shares: np.ndarray, langs: np.ndarray, seed: int = 7) -> LanguageModel:
    """Fit both layers by minibatch gradient descent, then calibrate on every fifth text."""
    rng = np.random.default_rng(seed)
    languages, y = np.unique(langs, return_inverse=True)
    order = rng.permutation(len(y))
    kept = order[::5] if len(y) >= 50 else order
    learn = np.setdiff1d(order, kept) if len(y) >= 50 else order
    # Subwords that are frequent everywhere say little: the average is taken relative to the corpus mean.
    mean = shares[learn].mean(0)
    scale = np.float32(1 / max(1e-9, np.sqrt(((shares[learn] - mean) ** 2).sum(1).mean())))
    embed = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), np.float32)
    for epoch in range(EPOCHS):
        rate = np.float32(0.5 * (1 - epoch / EPOCHS))
        rng.shuffle(learn)
        for at in range(0, len(learn), 32):
            part = learn[at:at + 32]
            x = (shares[part] - mean) * scale
            hidden = x @ embed
            gap = _softmax(hidden @ layer + bias)
            gap[np.arange(len(part)), y[part]] -= 1
            gap /= len(part)
            back = gap @ layer.T
            layer -= rate * (hidden.T @ gap)
            bias -= rate * gap.sum(0)
            embed -= rate * (x.T @ back)
    logits = (embed * scale) @ layer
    bias = bias - mean @ logits
    raw = shares[kept] @ logits + bias
    at = np.arange(len(kept))
    loss = lambda t: -np.log(np.maximum(_softmax(raw / t)[at, y[kept]], 1e-12)).mean()
    temperature = float(min(np.geomspace(0.25, 8, 41), key=loss))
    return LanguageModel(tuple(map(str, languages)), logits.astype(np.float64), bias.astype(np.float64), temperature,
                         *_profiles(shares, y, learn, kept))


def train(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """A model of the languages that ``lang`` names in a table of doc_id, text and lang; of none if no text is labelled."""
    shares, langs = labelled_sample(docs, rows)
    if not len(langs):
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros((0, BUCKETS)), 0.0)
    return fit(shares, langs)


def held_out() -> Column:
    """Documents never learned from: a quarter, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict all: doc_id, held_out, lang_pred, score, rejected."""
    model = train(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), model.column("text").alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score", "found.rejected")
