"""Exact search for the highest inner products by the threshold algorithm.

Every task cuts its candidates into blocks.  In each block every dimension has a
list of the candidates in the order of that component.  For a query the lists
are read from the end that suits the sign of its component, all to the same
depth, and each candidate met is scored in full.  What no list has shown yet can
score at most the sum of the products at the current depth, so reading stops
once that bound is below the k-th best score.

A query's k-th best score of a part of the candidates holds for all others too.
So the candidates are searched in rounds, each of several times as many as all
before, and tasks return only what can still be among the best.  Candidates are
never moved: the queries are written once a round, and the tasks read them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import dataset
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffmetrics.llm.storage import new_folder, open_folder, stored

CANDIDATES_PER_BLOCK = 2**15
#: The first round searches about so many candidates, and each further one so many times as many as all before.
FIRST_CANDIDATES = 2**13
TIMES_AS_MANY = 8
FIRST_DEPTH = 16
#: Below any score.
NO_SCORE = -(2**63)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of integer components; shorter vectors end in zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(vectors: pa.Array) -> int:
    """The number of components of the longest vector."""
    return int(np.diff(vectors.offsets.to_numpy()).max(initial=0))


class SortedLists:
    """A block of candidates with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.lists = np.argsort(-self.vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(self.vectors, self.lists.T, axis=0).T.copy()
        # Products of whole numbers this small are exact in floating point, which is much faster.
        most = float(np.abs(self.vectors).max(initial=0))
        self.limit = 2.0**52 / max(1.0, most * max(1, self.vectors.shape[1]))
        self.floats = self.vectors.astype(np.float64)
        self.scored = 0

    def scores(self, rows: np.ndarray | slice, query: np.ndarray) -> np.ndarray:
        if float(np.abs(query).max(initial=0)) < self.limit:
            return (self.floats[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def best(self, query: np.ndarray, own: int, k: int, least: int = NO_SCORE) -> tuple[np.ndarray, np.ndarray]:
        """ids and scores of the k best candidates other than ``own`` that score ``least`` or more, ties to the smaller id."""
        n, up = len(self.ids), np.flatnonzero(query > 0)
        down = np.flatnonzero(query < 0)
        seen = self.ids == own
        rows, scores, depth, before = np.zeros(0, np.int64), np.zeros(0, np.int64), min(FIRST_DEPTH, n), 0
        while True:
            met = np.zeros(n, bool)
            met[self.lists[up, before:depth]] = True
            met[self.lists[down, n - depth:n - before]] = True
            new = np.flatnonzero(met & ~seen) if depth < n else np.flatnonzero(~seen)
            seen[new] = True
            self.scored += len(new)
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.scores(new, query)])
            rows, scores = rows[scores >= least], scores[scores >= least]
            top = np.lexsort((self.ids[rows], -scores))[:k]
            rows, scores = rows[top], scores[top]
            if depth == n:
                break
            bound = query[up] @ self.values[up, depth - 1] + query[down] @ self.values[down, n - depth]
            if bound < (scores[-1] if len(rows) == k else least):
                break
            # When half of the candidates are known, scoring the rest at once costs less than looking for a place to stop.
            before, depth = depth, n if 2 * np.count_nonzero(seen) > n else min(n, 2 * depth)
        return self.ids[rows], scores


def integer_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """key and floor(scale * x) of each component, without vectors that are null or hold null or non-finite ones."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return df.select(F.col(key).cast("long").alias("key"), x.alias("x"), bad.alias("bad")).where(
        "key is not null and x is not null and not bad").select(
        "key", F.transform("x", lambda v: F.floor(v * scale).cast("long")).alias("vector"))


def _search(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each block's best candidates of each query: query, key, score.  ``queries`` have the ``least`` score that matters."""
    folder = new_folder(queries.sparkSession, "queries")
    queries.write.parquet(folder)

    def search_block(keys: list[np.ndarray], vectors: list[pa.Array]) -> Iterator[pa.RecordBatch]:
        width, lists = max(map(_width, vectors)), None
        files, path = open_folder(folder)
        for batch in dataset.dataset(path, filesystem=files, format="parquet").to_batches(batch_size=2**12):
            if lists is None or _width(batch.column("vector")) > width:
                width = max(width, _width(batch.column("vector")))
                lists = SortedLists(np.concatenate(keys), np.concatenate([_matrix(part, width) for part in vectors]))
            out = [[np.zeros(0, np.int64)] for _ in range(3)]
            for own, query, least in zip(batch.column("key").to_pylist(), _matrix(batch.column("vector"), width),
                                         batch.column("least").to_pylist()):
                ids, scores = lists.best(query, own, k, least)
                for column, values in zip(out, (np.full(len(ids), own), ids, scores)):
                    column.append(values)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in out], ["query", "key", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, vectors, n = [], [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, CANDIDATES_PER_BLOCK):
                part = batch.slice(at, CANDIDATES_PER_BLOCK)
                if n and n + part.num_rows > CANDIDATES_PER_BLOCK:
                    yield from search_block(keys, vectors)
                    keys, vectors, n = [], [], 0
                keys.append(part.column("key").to_numpy())
                vectors.append(part.column("vector"))
                n += part.num_rows
        if n:
            yield from search_block(keys, vectors)

    return candidates.select("key", "vector").mapInArrow(search, "query long, key long, score long")


def top_inner_products(candidates: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best candidates of each query: query, rank, key, score.

    Both tables have a long ``key`` and an integer array ``vector``.  A candidate
    with the query's own key is left out.  Equal scores rank by smaller key; with
    fewer than k candidates all are returned; vectors of different lengths count
    as ending in zeros.  Of candidates that repeat a key each takes part; queries
    that repeat a key share one list of k.
    """
    candidates, queries = stored(candidates), stored(queries)
    total, rounds = candidates.count(), 0
    while FIRST_CANDIDATES * TIMES_AS_MANY**rounds < total:
        rounds += 1
    place = F.pmod(F.xxhash64("key"), F.lit(TIMES_AS_MANY**rounds))
    ranked = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "key"))
    best = None
    for i in range(rounds + 1):
        part = candidates.where((place >= (TIMES_AS_MANY**(i - 1) if i else 0)) & (place < TIMES_AS_MANY**i))
        if best is None:
            found = _search(part, queries.withColumn("least", F.lit(NO_SCORE)), k)
        else:
            known = best.where(F.col("rank") == k).select(F.col("query").alias("key"), F.col("score").alias("least"))
            asked = queries.join(known, "key", "left").withColumn("least", F.coalesce("least", F.lit(NO_SCORE)))
            found = _search(part, asked, k).unionByName(best.drop("rank"))
        best = stored(found.withColumn("rank", ranked).where(F.col("rank") <= k))
    return best.select("query", "rank", "key", "score")


def nearest_vectors(embeddings: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """The k best partners of every vector whose id is divisible by ``every``: query_id, rank, vec_id, score."""
    vectors = stored(integer_vectors(embeddings))
    return top_inner_products(vectors, vectors.where(F.col("key") % every == 0), k).select(
        F.col("query").alias("query_id"), "rank", F.col("key").alias("vec_id"), "score")
