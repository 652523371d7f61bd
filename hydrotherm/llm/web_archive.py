"""Web archives of individually compressed records with a shared dictionary.

Every archive file starts with a skippable Zstandard frame that holds a dictionary, built
once from records of the whole table; every WARC record follows as a frame of its own, so
a reader can start at any record. Pages whose payload was archived before are written as
revisit records without it.

Archive files are written by tasks, and each task reports its files only when it
succeeds: files that a lost task left behind are in no listing and are never read.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import shared_dir, unique_name
from .common import stored

DICTIONARY_FRAME = 0x184D2A5D
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "urn:page:"
HEAD_BYTES = 500
READ_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, when: str) -> bytes:
    """One WARC record; a revisit keeps the page's HTTP head but not its payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = refers_to is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response", "WARC-Record-ID": f"<{RECORD}{'' if page_id is None else page_id}>", "WARC-Date": when,
        "WARC-Target-URI": None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": f"<{RECORD}{refers_to}>" if revisit else None, "WARC-Profile": PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(head) + (0 if revisit else len(payload)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return b"".join([b"WARC/1.1\r\n", lines.encode(), b"\r\n", head, b"" if revisit else payload, b"\r\n\r\n"])


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def read_record(record: bytes) -> dict:
    """Page columns of a WARC record; a response's payload must match its digest."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(fields[name][len(RECORD) + 1 : -1]) if fields.get(name, f"<{RECORD}>") != f"<{RECORD}>" else None
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
        "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest, "payload": None if revisit else payload,
    }


def build_dictionary(records: list[bytes], size: int = 1 << 15) -> bytes:
    """Dictionary trained on records; where they are too few or too small to train on, their own text serves as one."""
    try:
        return zstandard.train_dictionary(size, records, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b"".join(records)[:size]


def sample_records(pages: DataFrame, sample_bytes: int, when: str) -> list[bytes]:
    """Records of about `sample_bytes` in all, from pages drawn by a hash over the whole table, so that reruns draw the same."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    known = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.xxhash64("url", payload).alias("draw"))
    # A record's head is about as long as HEAD_BYTES.
    total = known.agg(F.coalesce(F.sum(F.octet_length("payload") + HEAD_BYTES), F.lit(0))).first()[0]
    share = min(1.0, sample_bytes / max(total, 1))
    drawn = known.where(F.pmod("draw", F.lit(1 << 30)) < share * (1 << 30))
    records, size = [], 0
    for row in drawn.orderBy("draw", "page_id").toLocalIterator():
        records.append(write_record(row["page_id"], row["url"], bytes(row["payload"]), None, when))
        size += len(records[-1])
        if size > 2 * sample_bytes:
            break
    if not records:
        # A small share of a small table can miss every page.
        records = [write_record(r["page_id"], r["url"], bytes(r["payload"]), None, when) for r in known.orderBy("draw", "page_id").limit(1).collect()]
    return records


class ArchiveFile:
    """One archive file being written."""

    def __init__(self, folder: str, words: bytes, level: int):
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.zst"
        self.path, self.records, self.out = f"{folder}/{name}", 0, system.open_output_stream(f"{path}/{name}", compression=None)
        self.compressor = zstandard.ZstdCompressor(level=level, dict_data=zstandard.ZstdCompressionDict(words))
        self.out.write(struct.pack("<II", DICTIONARY_FRAME, len(words)) + words)

    @property
    def size(self) -> int:
        return self.out.tell()

    def write(self, record: bytes) -> None:
        self.out.write(self.compressor.compress(record))
        self.records += 1

    def close(self) -> tuple[str, int, int]:
        size = self.size
        self.out.close()
        return self.path, self.records, size


def archive_records(path: str, chunk: int = 1 << 16) -> Iterator[bytes]:
    """Records of an archive file, one after another."""
    system, at = fs.FileSystem.from_uri(path)
    with system.open_input_stream(at, compression=None) as source:
        data, words = source.read(8), None
        if len(data) == 8 and struct.unpack("<II", data)[0] == DICTIONARY_FRAME:
            words = zstandard.ZstdCompressionDict(source.read(struct.unpack("<II", data)[1]))
            data = b""
        decompressor = zstandard.ZstdDecompressor(dict_data=words)
        while data := data or source.read(chunk):
            frame, parts = decompressor.decompressobj(), []
            while not frame.eof:
                if not (data := data or source.read(chunk)):
                    raise EOFError(f"{path} ends inside a record")
                parts.append(frame.decompress(data))
                data = frame.unused_data if frame.eof else b""
            yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str, sample_bytes: int = 1 << 22, file_bytes: int = 1 << 30, level: int = 3) -> DataFrame:
    """Archive every row of `pages` (page_id, url, html) and list the files: path, records, bytes.

    Null html is an empty payload. Of pages with equal payloads, the one with
    the smallest page_id is a response and the others revisit it; pages without
    a page_id never become the response that others refer to. Rows that repeat
    the response's page_id are responses too. One dictionary is built from about
    `sample_bytes` of records of the whole table and starts every file, however
    few records it holds. An empty table gives no file.
    """
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha1(payload.cast("binary")).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")
    planned = rows.join(first, "digest", "left").select("page_id", "url", "payload", refers_to)

    words = pages.sparkSession.sparkContext.broadcast(build_dictionary(sample_records(pages, sample_bytes, when)))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, done = None, []
        for batch in batches:
            for row in zip(*[c.to_pylist() for c in batch.columns]):
                file = file or ArchiveFile(folder, words.value, level)
                file.write(write_record(*row, when))
                if file.size > file_bytes:
                    done.append(file.close())
                    file = None
        if file:
            done.append(file.close())
        yield pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], t) for i, t in enumerate((pa.string(), pa.int64(), pa.int64()))], ["path", "records", "bytes"])

    return stored(planned.mapInArrow(write, "path string, records long, bytes long"), "archive-files")


def read_archives(files: DataFrame, batch_bytes: int = 1 << 23) -> DataFrame:
    """Records of the archive files named in `files.path`, a file to a task; revisits have a null payload."""
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in archive_records(path):
                    rows.append(read_record(record))
                    size += len(record)
                    if size > batch_bytes:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    spread = files.select("path").repartition(max(1, files.count()))
    return spread.mapInArrow(read, READ_SCHEMA)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list them as read back: payload size and digest, record type and the page revisited."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    archive = f"{shared_dir(spark)}/llm/{unique_name('archive')}"
    return read_archives(write_archives(pages, archive)).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
