"""WARC archives of web pages: writing, reading, and revisit records for repeated payloads.

Archives are folders of files that Spark's own readers and writers handle, on any
file system; each file is one gzip stream of consecutive WARC/1.1 records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.storage import broadcast_if_small, shared_folder, stored
from ledgerlens.sources.tables import table_path

#: Bounds the size of an archive file, which a reading task holds in memory.
RECORDS_PER_FILE = 2000
_BATCH_BYTES = 8 << 20
_DATE = "2024-01-01T00:00:00Z"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = pa.schema([("record", pa.binary())])
_HEADER_COLUMNS = ("file string, ordinal int, page_id long, record_type string, payload_bytes long, "
                   "payload_digest string, refers_to long")


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")


def _record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def _page_id(record_id: str | None) -> int | None:
    digits = re.fullmatch(r"<urn:page:(-?\d+)>", record_id or "")
    return int(digits[1]) if digits else None


def build_record(page_id: int | None, url: str, payload: bytes, digest: str, n_bytes: int,
                 refers_to: int | None = None) -> bytes:
    """A response record, or with `refers_to` a revisit record, which keeps the HTTP
    headers of the full payload and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {n_bytes}\r\n\r\n"
    block = http.encode("ascii") + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {_record_id(page_id)}", f"WARC-Date: {_DATE}", f"WARC-Target-URI: {url}",
            f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    """Header lines up to the next empty one, by lower-case name."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def read_records(compressed: bytes) -> Iterator[tuple[dict[str, str], int, bytes]]:
    """Each record's WARC headers, the full payload's length by its HTTP headers, and
    the payload it holds. Lengths alone delimit a record, so a payload may hold anything."""
    with gzip.open(io.BytesIO(compressed)) as stream:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:40]!r}")
            headers = _headers(stream)
            block = io.BytesIO(stream.read(int(headers["content-length"])))
            block.readline()
            http = _headers(block)
            yield headers, int(http["content-length"]), block.read()


def _batched(records: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """Records without their last line feed, which the text writer adds again."""
    batch, size = [], 0
    for record in records:
        batch.append(record[:-1])
        size += len(record)
        if size >= _BATCH_BYTES:
            yield pa.record_batch([pa.array(batch, pa.binary())], schema=_RECORD)
            batch, size = [], 0
    yield pa.record_batch([pa.array(batch, pa.binary())], schema=_RECORD)


def _write(records: DataFrame, path: str) -> None:
    (records.select(F.col("record").cast("string")).write.option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one response record per row of `pages` (page_id, url, html) into the new
    folder `path`. A null html is an empty payload; characters that a header cannot
    hold are percent-encoded in the address."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for page_id, url, html in zip(*batch.columns):
                    payload = (html.as_py() or "").encode("utf-8")
                    address = quote(url.as_py() or "", safe="%/:=&?~#+!$,;'@()*[]")
                    yield build_record(page_id.as_py(), address, payload, payload_digest(payload), len(payload))
        return _batched(records())

    _write(pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(build, "record binary"), path)


def _archive_files(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
            .select(F.col("path").alias("file"), "content"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in `path`: file and ordinal within it,
    page_id, record_type, payload_bytes and payload_digest of the full payload, and
    refers_to for revisits. The digest of a payload at hand is computed from it."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(*batch.columns):
                rows = []
                for ordinal, (headers, n_bytes, payload) in enumerate(read_records(content.as_py())):
                    kind = headers["warc-type"]
                    digest = (payload_digest(payload) if kind == "response"
                              else headers["warc-payload-digest"].removeprefix("sha1:"))
                    rows.append({"file": file.as_py(), "ordinal": ordinal,
                                 "page_id": _page_id(headers["warc-record-id"]), "record_type": kind,
                                 "payload_bytes": len(payload) if kind == "response" else n_bytes,
                                 "payload_digest": digest, "refers_to": _page_id(headers.get("warc-refers-to"))})
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("file", pa.string()), ("ordinal", pa.int32()), ("page_id", pa.int64()),
                        ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("refers_to", pa.int64())])
    return _archive_files(spark, path).mapInArrow(parse, _HEADER_COLUMNS)


def resolve_revisits(spark: SparkSession, path: str, out_path: str, min_bytes: int = 0) -> None:
    """Copy the archives in `path` to the new folder `out_path`, each payload once.

    Of the records with equal payloads of at least `min_bytes` bytes, the one with the
    largest page_id stays a response; the others become revisits of it with fresh
    headers. Only headers are shuffled by digest; payloads stay in their file. Records
    without a page_id stay as they are, and so do all records of the page with the
    largest page_id if it was archived more than once."""
    headers = stored(read_headers(spark, path).where("page_id is not null"), "warc-headers")
    originals = (headers.where(F.col("payload_bytes") >= min_bytes).groupBy("payload_digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1").select("payload_digest", "original"))
    revisits = stored(
        headers.where(F.col("payload_bytes") >= min_bytes).join(originals, "payload_digest")
        .where("page_id != original").groupBy("file")
        .agg(F.collect_list(F.struct("ordinal", "original")).alias("revisits")), "revisits")

    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def records() -> Iterator[bytes]:
            for batch in batches:
                for content, entries in zip(*batch.columns):
                    originals = {entry["ordinal"]: entry["original"] for entry in entries.as_py() or []}
                    for ordinal, (found, n_bytes, payload) in enumerate(read_records(content.as_py())):
                        original = originals.get(ordinal)
                        yield build_record(
                            _page_id(found["warc-record-id"]), found.get("warc-target-uri", ""),
                            payload if original is None else b"",
                            found["warc-payload-digest"].removeprefix("sha1:"), n_bytes, original)
        return _batched(records())

    _write(_archive_files(spark, path).join(broadcast_if_small(revisits, 10_000), "file", "left")
           .select("content", "revisits").mapInArrow(rewrite, "record binary"), out_path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, resolve repeated payloads, and list the records of the
    resulting archives: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    raw, resolved = shared_folder(spark, "warc"), shared_folder(spark, "warc-resolved")
    write_archives(spark.read.parquet(table_path(base_dir, "pages")), raw)
    resolve_revisits(spark, raw, resolved)
    return read_headers(spark, resolved).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
