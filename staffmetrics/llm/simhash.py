"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is the majority of that bit over the hashes of a text's word
shingles.  Two fingerprints that differ in at most d bits, cut into b blocks,
agree in b - d blocks at least.  So each fingerprint is filed under every choice
of b - d of its blocks, and those that share a file are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffmetrics.llm.components import connected_components
from staffmetrics.llm.storage import stored

SHINGLE_WORDS = 4
MOST_BITS = 4
SEED = 42
_BITS = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.int64)


def text_fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of a text; zero for a text without words.

    Words end at ASCII white space and A-Z count as a-z.  A text of fewer words
    than a shingle is one shingle; repeated shingles count each time.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[s:e], SEED) for s, e in zip(starts.tolist(), ends[k - 1:].tolist())), np.uint64)
    by_byte = hashes.astype("<u8").view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * counts.ravel() > len(hashes), bitorder="little").tobytes(), "little")


def fingerprint(text: str | Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint column, as a signed 64-bit number."""
    def each(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(each, "long")(text)


def block_count(fingerprints: int, bits: int) -> int:
    """Blocks to cut into, so that few unrelated fingerprints agree in all chosen blocks."""
    blocks = bits + 1
    while (blocks - bits) * 64 // blocks < np.log2(max(2, fingerprints)) + 1 and comb(blocks + 1, bits) <= 500:
        blocks += 1
    return blocks


def file_masks(blocks: int, bits: int) -> list[int]:
    """One mask of fingerprint bits per choice of ``blocks - bits`` blocks."""
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    each = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(each, blocks - bits)]


def spanning_links(values: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all values which steps of at most ``bits`` bits connect, one per value joined."""
    left, found = np.arange(len(values)), ([], [])
    while len(left) > 1:
        edge, left = [left[0]], left[1:]
        while edge and len(left):
            at = edge.pop()
            near = np.bitwise_count(values[left] ^ values[at]) <= bits
            new = left[near]
            found[0].append(np.full(len(new), at))
            found[1].append(new)
            edge.extend(new.tolist())
            left = left[~near]
    return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in found)


def close_fingerprints(values: DataFrame, bits: int = MOST_BITS) -> DataFrame:
    """Links a, b between the distinct values of a long column ``fp``.

    They connect exactly what pairs at ``bits`` bits or fewer connect.  Within a
    file only as many links are made as join its members, never all pairs.
    """
    masks = file_masks(block_count(values.count(), bits), bits)
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    files = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("part"))
                      for i, m in enumerate(masks)))
    filed = values.select("fp", F.explode(files).alias("f")).select("fp", F.xxhash64("f.mask", "f.part").alias("file"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, fp = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _and_end(batches):
            if batch is not None:
                file = np.concatenate([file, batch.column("file").to_numpy()])
                fp = np.concatenate([fp, batch.column("fp").to_numpy()])
            cuts = np.flatnonzero(np.diff(file)) + 1
            # The last file may go on in the next batch.
            whole = len(file) if batch is None else int(cuts[-1]) if len(cuts) else 0
            edges = np.concatenate([[0], cuts[cuts < whole], [whole]])
            out = ([], [])
            for i in np.flatnonzero(np.diff(edges) > 1):
                own = fp[edges[i]:edges[i + 1]]
                a, b = spanning_links(own.view(np.uint64), bits)
                out[0].append(own[a])
                out[1].append(own[b])
            file, fp = file[whole:], fp[whole:]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, np.int64), *x])) for x in out], ["a", "b"])

    return filed.repartition("file").sortWithinPartitions("file").mapInArrow(link, "a long, b long")


def _and_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, bits: int = MOST_BITS) -> DataFrame:
    """Each document's fingerprint and component: doc_id, fingerprint, component_id.

    Documents are linked when their fingerprints differ in at most ``bits``
    bits; component_id is the smallest doc_id that links lead to.  Texts without
    words have fingerprint zero and link like others.  Rows that repeat a doc_id
    link by their own texts.  A row without doc_id links too, but never names a
    component unless no other row is in it.
    """
    prints = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fp")))
    values = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first")))
    linked = connected_components(close_fingerprints(values, bits))
    joined = values.join(linked.withColumnRenamed("node", "fp"), "fp", "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component"))
    names = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = stored(joined.join(names, "component").select("fp", "component_id"))
    return prints.join(groups, "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
