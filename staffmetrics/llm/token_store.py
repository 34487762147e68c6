"""Token ids in raw binary shards, with a minimal perfect hash index for keyed access.

Documents are put in key order, encoded, and their ids appended to shard files
as little-endian unsigned integers without any framing.  The index is split
into buckets of keys.  Each bucket holds a minimal perfect hash function (every
stored key has a slot of its own and no slot is empty) and, per slot, a
fingerprint of the key, the shard, the position in it and the number of ids.
A lookup therefore costs one function evaluation, one fingerprint comparison
and one ranged read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffmetrics.llm.storage import new_folder, open_folder, stored

SHARD_IDS = 32 * 2**20
KEYS_PER_BUCKET = 2**11
CACHED_WORDS = 8 * 10**5
#: A comma or stop between a letter and white space has ids of its own, so it is split off and the word known without it.
CLOSING_MARK = re.compile(rb"[.,](?<=[a-z].)(?=\s|$)")
ENTRY = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("position", "<u8"), ("n_ids", "<u4")])


class WordEncoder:
    """Encodes whole texts word by word, remembering the ids of the words it has seen.

    White space ends every token of these vocabularies, so the ids of a text are
    those of its words in a row.  The memory is emptied when it holds
    ``CACHED_WORDS`` words.
    """

    _shared: dict[str, WordEncoder] = {}

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.dtype = np.dtype("<u2") if size <= 2**16 else np.dtype("<u4")
        self.ends = np.zeros(size, bool)
        for token, i in self.tokenizer.get_vocab(with_added_tokens=True).items():
            self.ends[i] = token.endswith("</w>")
        self.words: dict[bytes, bytes] = {}

    @classmethod
    def of(cls, path: str) -> WordEncoder:
        """One encoder per file and Python process; later tasks find its memory filled."""
        if path not in cls._shared:
            cls._shared[path] = cls(path)
        return cls._shared[path]

    def _packed(self, ids) -> bytes:
        return np.asarray(ids, self.dtype).tobytes()

    def _learn(self, words: set[bytes]) -> None:
        """Encode new words: those of letters only many at a time, all others one by one."""
        plain, other = [], []
        for word in words:
            text = word.decode("utf-8", "replace")
            (plain if text.isalpha() else other).append((word, text))
        for i in range(0, len(plain), 512):
            part = plain[i:i + 512]
            ids = np.asarray(self.tokenizer.encode_batch_fast([" ".join(t for _, t in part)],
                                                              add_special_tokens=False)[0].ids, self.dtype)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            if len(cuts) == len(part):
                self.words.update(zip((w for w, _ in part), (x.tobytes() for x in np.split(ids, cuts[:-1]))))
            else:
                other += part
        for i in range(0, len(other), 512):
            part = other[i:i + 512]
            found = self.tokenizer.encode_batch_fast([t for _, t in part], add_special_tokens=False)
            self.words.update((w, self._packed(e.ids)) for (w, _), e in zip(part, found))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The packed ids of each text."""
        for i in range(0, len(texts), 256):
            # Lower-casing would turn other strings into special tokens, all of which have a "<".
            split = [(t if b"<" in t else CLOSING_MARK.sub(rb" \g<0>", t.lower())).split() for t in texts[i:i + 256]]
            words = set().union(*split)
            new = words.difference(self.words)
            if len(self.words) + len(new) > CACHED_WORDS:
                self.words.clear()
                new = words
            self._learn(new)
            for words in split:
                yield b"".join(map(self.words.__getitem__, words))


def mix64(keys: np.ndarray, seed: int) -> np.ndarray:
    """A one-to-one scrambling of 64-bit keys, different for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Minimal perfect hash of distinct 64-bit keys, by levels of bit arrays.

    At each level the keys that have a bit to themselves settle there; the
    others go on to the next, smaller level.  A key's slot is the number of set
    bits before its own.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = np.cumsum([0, *(int(x.sum()) for x in levels)])
        self.ranks = [np.cumsum(x, dtype=np.int64) - x for x in levels]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels = []
        while len(keys):
            at = mix64(keys, len(levels)) % np.uint64(2 * len(keys))
            times = np.bincount(at.astype(np.int64), minlength=2 * len(keys))
            levels.append(times == 1)
            keys = keys[times[at.astype(np.int64)] > 1]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of each key; -1 or some key's slot for keys that were not built in."""
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for k, level in enumerate(self.levels):
            at = (mix64(keys[left], k) % np.uint64(len(level))).astype(np.int64)
            hit = level[at]
            out[left[hit]] = self.before[k] + self.ranks[k][at[hit]]
            left = left[~hit]
        return out

    def to_bytes(self) -> bytes:
        sizes = np.array([len(self.levels), *map(len, self.levels)], "<u4").tobytes()
        return sizes + b"".join(np.packbits(x).tobytes() for x in self.levels)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        n = int(np.frombuffer(data, "<u4", 1)[0])
        sizes, at, levels = np.frombuffer(data, "<u4", n, 4), 4 + 4 * n, []
        for size in map(int, sizes):
            levels.append(np.unpackbits(np.frombuffer(data, np.uint8, -(-size // 8), at), count=size).astype(bool))
            at += -(-size // 8)
        return cls(levels)


@dataclass(frozen=True)
class TokenStore:
    """A written store.  shards: shard, file, start (ids in all shards before it); index: bucket, function, entries."""

    folder: str
    width: int
    buckets: int
    shards: DataFrame
    index: DataFrame

    def find(self, keys: DataFrame) -> DataFrame:
        """Look up a table with one long column ``key``: key, shard, position, n_ids of those that are stored."""
        def look(left: pa.Table, right: pa.Table) -> pa.Table:
            asked = left.column("key").to_numpy()
            if not len(asked) or not right.num_rows:
                return pa.table({k: pa.array([], pa.int64()) for k in ("key", "shard", "position", "n_ids")})
            slots = PerfectHash.from_bytes(right.column("function")[0].as_py()).slots(asked)
            entries = np.frombuffer(right.column("entries")[0].as_py(), ENTRY)
            found = entries[np.maximum(slots, 0)]
            good = (slots >= 0) & (found["fingerprint"] == mix64(asked, -1).astype(np.uint32))
            return pa.table({"key": asked[good]} | {
                k: found[k][good].astype(np.int64) for k in ("shard", "position", "n_ids")})

        asked = keys.where("key is not null").withColumn("bucket", _bucket("key", self.buckets))
        return asked.groupBy("bucket").cogroup(self.index.groupBy("bucket")).applyInArrow(
            look, "key long, shard long, position long, n_ids long")

    def read(self, keys: DataFrame, summary, schema: str) -> DataFrame:
        """Read the ids of stored keys; ``summary(ids)`` makes the values of ``schema`` from each id array.

        Returns key, start (ids of all documents before it), n_ids and those
        values.  Ids are read by range, in file order, one document at a time.
        """
        folder, dtype = self.folder, np.dtype(f"<u{self.width}")
        names = [x.split()[0] for x in schema.split(",")]

        def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            (files, base), name, file = open_folder(folder), None, None
            for batch in batches:
                out = []
                rows = zip(*(batch.column(k).to_pylist() for k in ("file", "position", "n_ids")))
                for path, position, n in rows:
                    if path != name:
                        name, file = path, files.open_input_file(f"{base}/{path}")
                    data = file.read_at(n * dtype.itemsize, position * dtype.itemsize)
                    if len(data) != n * dtype.itemsize:
                        raise ValueError(f"{path} ends before position {position + n}")
                    out.append(summary(np.frombuffer(data, dtype)))
                values = [pa.array(x) for x in zip(*out)] or [pa.array([], pa.int64()) for _ in names]
                yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("key", "start", "n_ids")), *values],
                                                 ["key", "start", "n_ids", *names])

        found = self.find(keys).join(self.shards.withColumnRenamed("start", "before"), "shard")
        located = found.select("key", (F.col("before") + F.col("position")).alias("start"), "n_ids", "file", "position")
        return located.repartition("file").sortWithinPartitions("file", "position").mapInArrow(
            fetch, f"key long, start long, n_ids long, {schema}")


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def write_token_store(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
                      end_id: int = 1) -> TokenStore:
    """Encode every text and write the ids, in ascending key order, with their index.

    A null or empty text has the end id alone.  Rows without a key are stored
    first but can't be looked up.  Of rows that repeat a key all ids are stored,
    and the index leads to the first.  An empty table gives an empty store.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "ids")
    width = WordEncoder.of(tokenizer).dtype.itemsize

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.of(tokenizer), TaskContext.get().partitionId()
        files, base = open_folder(folder)
        end = np.array([end_id], encoder.dtype).tobytes()
        number, position, name, file = 0, 0, None, None
        for batch in batches:
            rows = []
            texts = [x or b"" for x in batch.column("text").to_pylist()]
            for ids in encoder.encode(texts):
                if file is None or position >= SHARD_IDS:
                    if file:
                        file.close()
                        number += 1
                    else:
                        files.create_dir(base)
                    # Each attempt of a task has its own files; only those of the one that counts get into the index.
                    name, position = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.ids", 0
                    file = files.open_output_stream(f"{base}/{name}")
                n = len(ids) // encoder.dtype.itemsize + 1
                file.write(ids + end)
                rows.append((number, name, position, n))
                position += n
            columns = list(zip(*rows)) or [[]] * 4
            types = (pa.int32(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array([part] * len(rows), pa.int32()),
                 *(pa.array(x, t) for x, t in zip(columns, types))],
                ["key", "part", "number", "file", "position", "n_ids"])
        if file:
            file.close()

    ordered = docs.select(F.col(key).cast("long").alias("key"), F.col(text).cast("binary").alias("text")) \
        .repartitionByRange("key").sortWithinPartitions("key")
    places = stored(ordered.mapInArrow(write, "key long, part int, number int, file string, position long, n_ids long"))

    # One row per shard file: their number is the data's size over that of a file.
    in_order = Window.orderBy("part", "number")
    shards = stored(
        places.groupBy("part", "number", "file").agg(F.sum("n_ids").alias("ids")).select(
            "part", "number", "file", (F.row_number().over(in_order) - 1).cast("long").alias("shard"),
            (F.sum("ids").over(in_order) - F.col("ids")).alias("start")))

    buckets = max(1, -(-places.count() // KEYS_PER_BUCKET))

    def build(group: pa.Table) -> pa.Table:
        group = group.sort_by([("shard", "ascending"), ("position", "ascending")])
        keys, first = np.unique(group.column("key").to_numpy(), return_index=True)
        function = PerfectHash.build(keys)
        entries = np.zeros(len(keys), ENTRY)
        slots = function.slots(keys)
        entries["fingerprint"][slots] = mix64(keys, -1).astype(np.uint32)
        for k in ("shard", "position", "n_ids"):
            entries[k][slots] = group.column(k).to_numpy()[first]
        return pa.table({"bucket": group.column("bucket")[:1], "function": [function.to_bytes()],
                         "entries": [entries.tobytes()]})

    keyed = places.where("key is not null").join(shards, ["part", "number", "file"]).select(
        "key", "shard", "position", "n_ids", _bucket("key", buckets).alias("bucket"))
    index = stored(keyed.groupBy("bucket").applyInArrow(build, "bucket int, function binary, entries binary"))
    return TokenStore(folder, width, buckets, shards.select("shard", "file", "start"), index)


def ids_crc32(ids: np.ndarray) -> tuple[int]:
    """Checksum of the ids as little-endian unsigned 32-bit integers."""
    return (zlib.crc32(ids.astype("<u4").tobytes()),)


def token_ids(spark: SparkSession, docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents and read them back by key: doc_id, start, n_tokens, ids_crc32."""
    store = write_token_store(docs, tokenizer)
    return store.read(docs.select(F.col("doc_id").cast("long").alias("key")), ids_crc32, "ids_crc32 long").select(
        F.col("key").alias("doc_id"), "start", F.col("n_ids").alias("n_tokens"), "ids_crc32")
