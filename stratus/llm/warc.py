"""Web archives (WARC 1.1) compressed with a Zstandard dictionary of their own.

Every archive file starts with a skippable frame that holds a dictionary built
from the records in that file.  Each record is a frame of its own, compressed
with that dictionary, so a reader can start at any record.  Pages with equal
payloads are stored once: the others become ``revisit`` records.

Spark's text writer writes the files, so they can go to any store that Spark
can write to.  Each row is a whole archive of a bounded size and gets a file of
its own.  The writer ends rows with a separator; an empty skippable frame
serves, which Zstandard readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import io
import re
import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.session import run_folder
from stratus.sources.tables import read_table

DICTIONARY_MAGIC = 0x184D2A5D
EMPTY_FRAME = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
DICTIONARY_BYTES = 64 << 10
# Records of this size in total, from the start of a file, train its dictionary.
SAMPLE_BYTES = 2 << 20
# An archive is closed by the record with which it reaches this size.
ARCHIVE_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
REPORT = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
             f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def build_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary from sample records; too few to train on serve as they are."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=1024, d=8)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(records)[-DICTIONARY_BYTES:], zstandard.DICT_TYPE_RAWCONTENT)


def build_archive(records: Iterator[bytes], most: int = ARCHIVE_BYTES) -> bytes:
    """One archive of the next records: its dictionary, then a frame for each; empty if none are left."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= min(SAMPLE_BYTES, most):
            break
    if not sample:
        return b""
    dictionary = build_dictionary(sample)
    content = dictionary.as_bytes()
    archive = bytearray(struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    for record in sample:
        archive += compressor.compress(record)
    while len(archive) < most and (record := next(records, None)) is not None:
        archive += compressor.compress(record)
    return bytes(archive)


def _write_rows(date: str, most: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (warc_record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                   for batch in batches for page_id, url, html, refers_to in zip(*batch.columns))
        while archive := build_archive(records, most):
            yield pa.RecordBatch.from_arrays([pa.array([archive], pa.binary())], names=["archive"])
    return run


def write_archives(pages: DataFrame, path: str, written_at: datetime | None = None, archive_bytes: int = ARCHIVE_BYTES) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) below ``path``, in files of about ``archive_bytes``.

    Of rows with equal payloads that with the largest ``page_id`` holds the
    payload and the others refer to it.  A null ``html`` is an empty payload.
    Rows repeated with the same id are all responses, as are those without id.
    """
    date = (written_at or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html",
                        F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    keys = rows.select("page_id", "digest")
    # Only digests and ids are grouped; payloads move once, to their archive.
    shared = keys.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1").drop("n")
    revisits = keys.join(shared, "digest").filter("page_id < refers_to").distinct()
    archives = (rows.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")
                .mapInArrow(_write_rows(date, archive_bytes), "archive binary"))
    (archives.select(F.col("archive").cast("string")).write.option("lineSep", EMPTY_FRAME)
     .option("maxRecordsPerFile", 1).text(path))


def read_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive file."""
    magic, size = struct.unpack_from("<II", content)
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not start with a dictionary frame")
    dictionary = zstandard.ZstdCompressionDict(content[8:8 + size])
    with zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(
            memoryview(content)[8 + size:], read_across_frames=True) as stream:
        lines = io.BufferedReader(stream, 1 << 20)
        while first := lines.readline():
            if first != b"WARC/1.1\r\n":
                raise ValueError("a record does not start with its version")
            headers = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in iter(lines.readline, b"\r\n"))
            block = lines.read(int(headers["Content-Length"]))
            lines.read(4)
            yield headers, block


def _read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda uri: int(uri[10:-1]) if uri and len(uri) > 11 else None
    for batch in batches:
        for content in batch.column(0):
            rows = []
            for headers, block in read_records(content.as_py()):
                http, _, payload = block.partition(b"\r\n\r\n")
                size = int(re.search(rb"Content-Length: (\d+)", http)[1])
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                if headers["WARC-Type"] == "response" and (
                        len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
                rows.append((page(headers["WARC-Record-ID"]), size, digest, headers["WARC-Type"],
                             page(headers.get("WARC-Refers-To"))))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)],
                                             names=[field.split()[0] for field in REPORT.split(", ")])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record below ``path``, with each stored payload checked."""
    files = spark.read.schema("path string, modificationTime timestamp, length long, content binary").format("binaryFile")
    return files.load(path).filter("length > 0").select("content").mapInArrow(_read_rows, REPORT)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page in the shared folder and list the records read back."""
    path = run_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), path)
    return read_archives(spark, path)
