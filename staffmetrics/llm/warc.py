"""Web pages in WARC archives compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds the compression dictionary
of its records, where one could be trained.  Pages whose payload occurred on an
earlier page become revisit records: they carry the headers and the digest, not
the payload.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffmetrics.llm.storage import new_folder, open_folder, stored

DICTIONARY_FRAME = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 2**16
#: A dictionary is trained on an archive's first records, up to this many bytes.
TRAINING_BYTES = 2**22
ARCHIVE_BYTES = 2**27
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that breaks the format: a bad frame, header, length or digest."""


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record with the HTTP message of a page; without payload if it revisits another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """Writes records to one archive; the first ones wait until the dictionary is trained."""

    def __init__(self, out):
        self.out, self.waiting, self.waiting_bytes, self.compressor, self.size = out, [], 0, None, 0

    def add(self, record: bytes) -> None:
        if self.compressor:
            self._put(self.compressor.compress(record))
            return
        self.waiting.append(record)
        self.waiting_bytes += len(record)
        if self.waiting_bytes >= TRAINING_BYTES:
            self._start()

    def _put(self, data: bytes) -> None:
        self.out.write(data)
        self.size += len(data)

    def _start(self) -> None:
        try:
            trained = zstandard.train_dictionary(DICTIONARY_BYTES, self.waiting)
        except zstandard.ZstdError:  # too few or too uniform records to learn from
            self.compressor = zstandard.ZstdCompressor(level=3)
        else:
            data = trained.as_bytes()
            self._put(DICTIONARY_FRAME.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data)
            self.compressor = zstandard.ZstdCompressor(level=3, dict_data=trained)
        for record in self.waiting:
            self._put(self.compressor.compress(record))
        self.waiting = []

    def close(self) -> None:
        if self.compressor is None:
            self._start()
        self.out.close()


def read_records(stream, chunk_bytes: int = 2**20) -> Iterator[bytes]:
    """The records of an archive, one at a time.

    Frames are decoded as they arrive, so only one record is held at once.
    Raises ArchiveError for anything that is no whole frame.
    """
    data = stream.read(8)
    dictionary = None
    if len(data) == 8 and int.from_bytes(data[:4], "little") & ~0xF == 0x184D2A50:
        size = int.from_bytes(data[4:], "little")
        content = stream.read(size)
        if len(content) != size:
            raise ArchiveError("the dictionary frame is cut short")
        if content[:4] == FRAME_MAGIC:
            content = zstandard.ZstdDecompressor().decompress(content)
        dictionary, data = zstandard.ZstdCompressionDict(content), b""
    decoder = zstandard.ZstdDecompressor(dict_data=dictionary)
    frame, parts = None, []
    while data or (data := stream.read(chunk_bytes)):
        frame = frame or decoder.decompressobj()
        try:
            parts.append(frame.decompress(data))
        except zstandard.ZstdError as e:
            raise ArchiveError(f"not a Zstandard frame: {e}") from e
        data = b""
        if frame.eof:
            data, frame = frame.unused_data, None
            yield b"".join(parts)
            parts = []
    if frame:
        raise ArchiveError("the last record is cut short")


def parse_record(record: bytes) -> dict:
    """Validate a record and return page_id, payload_bytes, payload_digest, record_type, refers_to and payload."""
    head, gap, rest = record.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")
    if not gap or lines[0] not in ("WARC/1.0", "WARC/1.1"):
        raise ArchiveError("a record without WARC version line or end of headers")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"}.difference(fields)
    if missing:
        raise ArchiveError(f"a record without {', '.join(sorted(missing))}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"{fields['warc-record-id']}: the block doesn't have {length} bytes")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    stated = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
    if not stated:
        raise ArchiveError(f"{fields['warc-record-id']}: no HTTP content length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if kind == "response" and (len(payload) != int(stated[1]) or sha1_base32(payload) != digest):
        raise ArchiveError(f"{fields['warc-record-id']}: the payload differs from its length or digest")
    page = lambda x: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", x)) else None
    return {"page_id": page(fields["warc-record-id"]), "payload_bytes": int(stated[1]), "payload_digest": digest,
            "record_type": kind, "refers_to": page(fields.get("warc-refers-to", "")), "payload": payload}


def earlier_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages whose payload an earlier page has: page_id, digest and refers_to, the smallest page_id with that payload."""
    digests = stored(pages.select("page_id", F.sha1("payload").alias("digest"), F.length("payload").alias("size"))
                     .where(F.col("size") >= least_bytes))
    firsts = stored(digests.groupBy("digest", "size").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"))
    return digests.join(firsts, ["digest", "size"]).where("page_id > refers_to").select(
        "page_id", "digest", "refers_to").distinct()


def write_archives(pages: DataFrame, least_bytes: int = 0) -> tuple[str, DataFrame]:
    """Write a record per row of page_id, url, html; returns the folder and a table of its archive files.

    A null html is an empty payload, a null url an empty address.  A row without
    page_id is a response of its own.  Of rows that repeat a page_id with one
    payload, all are responses or all revisits; with several payloads, each
    payload has a response somewhere.
    """
    spark = pages.sparkSession
    folder = new_folder(spark, "warc")
    date = datetime.datetime.now(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    base = pages.select("page_id", "url", F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (files, path), writer, names = open_folder(folder), None, []
        for batch in batches:
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if writer is None:
                    files.create_dir(path)
                    names.append(f"{uuid.uuid4().hex}.warc.zst")
                    writer = ArchiveWriter(files.open_output_stream(f"{path}/{names[-1]}"))
                writer.add(record_bytes(page_id, url, payload, refers_to, date))
                if writer.size >= ARCHIVE_BYTES:
                    writer.close()
                    writer = None
        if writer:
            writer.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    copies = stored(earlier_copies(base, least_bytes))
    records = base.withColumn("digest", F.sha1("payload")).join(copies, ["page_id", "digest"], "left").select("page_id", "url", "payload", "refers_to")
    return folder, stored(records.mapInArrow(write, "file string"))


def read_archives(folder: str, archives: DataFrame) -> DataFrame:
    """Read and validate the archives: page_id, payload_bytes, payload_digest, record_type, refers_to per record."""
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        for batch in batches:
            for name in batch.column("file").to_pylist():
                with files.open_input_stream(f"{path}/{name}") as stream:
                    rows = []
                    for record in read_records(stream):
                        fields = parse_record(record)
                        rows.append([fields[k] for k in names])
                        if len(rows) == 4096:
                            yield _batch(rows, names, types)
                            rows = []
                    if rows:
                        yield _batch(rows, names, types)

    # A task per archive: the table of names is so small that Spark would otherwise read all archives in one.
    return archives.repartitionByRange(max(1, archives.count()), "file").mapInArrow(
        read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def _batch(rows: list, names: tuple, types: tuple) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], list(names))


def archive_pages(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages and read the archives back."""
    return read_archives(*write_archives(pages))
