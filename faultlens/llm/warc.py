"""Web archives (WARC) in a shared folder, written and read through an index.

Every task writes its own archive file and returns one index row per record: file, offset,
length, URL and digest.  Only files named in the index count, so what a lost task has left is
never read.  To read records back, their index rows are sorted by file and offset, and close
ranges become one read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlens.llm.storage import stored
from faultlens.session import job_dir

ARCHIVE_BYTES = 256 << 20
#: Ranges less than GAP apart are read together, up to READ bytes at a time.
GAP, READ = 64 << 10, 8 << 20
#: A task reads back about so many bytes.
TASK_BYTES = 16 << 20
INDEX = "page_id long, archive string, offset long, length long, url string, digest string"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(text: Column) -> Column:
    """The SHA-1 of a text's UTF-8 bytes in upper-case base 32: five hex digits make four characters."""
    parts = [F.lpad(F.conv(F.substring(F.sha1(text.cast("binary")), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _place(folder: str):
    """The file system and path of a folder given as a path or URI."""
    local = re.fullmatch(r"(?:file:/*)?(/.*|[^:/][^:]*)", folder)
    return (fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")) if local else fs.FileSystem.from_uri(folder)


def _record(page_id: int, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None, date: str) -> bytes:
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="%/:=&?~#+!$,;'@()*[]"))
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    lines += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _writer(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        store.create_dir(path, recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            rows = []
            for page_id, url, html, size, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                if out is None or at >= ARCHIVE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                data = gzip.compress(_record(page_id, url, (html or "").encode(), size, digest, refers_to, date), 6, mtime=0)
                out.write(data)
                rows.append((page_id, name, at, len(data), url, digest))
                at += len(data)
            if out is not None and rows:
                out.flush()
            columns = zip(*rows) if rows else [[]] * 6
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["page_id", "archive", "offset", "length", "url", "digest"])
        if out is not None:
            out.close()

    return run


def write_archives(pages: DataFrame, folder: str, least_revisit_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write one record per page into new archives in ``folder`` and return their index.

    ``pages`` has ``page_id``, ``url`` and ``html``; a null ``html`` is an empty payload.  Of
    pages with equal payloads of at least ``least_revisit_bytes``, the one with the smallest id
    is stored as a response and the others as revisits of it, without the payload.  Rows
    without a ``page_id`` can't be referred to and are left out.  Of rows that repeat a
    ``page_id``, each gets a record.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"), F.octet_length(html).cast("long").alias("size"), base32_sha1(html).alias("digest"))
    sums = stored(pages.where(F.col("size") >= least_revisit_bytes).select("page_id", "digest"), "page-digests")
    first = sums.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    revisits = sums.join(first, "digest").where("page_id != first").select("page_id", F.col("first").alias("refers_to"), "digest").distinct()
    rows = pages.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to")
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(rows.mapInArrow(_writer(folder, date), INDEX), "archive-index")


def parse_record(record: bytes) -> tuple:
    """The fields of RECORD from one uncompressed WARC record; a wrong payload digest is an error."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: ([0-9]+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    number = {k: int(re.search("[0-9-]+", fields[k].rpartition(":")[2])[0]) for k in ("WARC-Record-ID", "WARC-Refers-To") if k in fields}
    if fields["WARC-Type"] == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return number["WARC-Record-ID"], fields.get("WARC-Target-URI"), fields["WARC-Type"], number.get("WARC-Refers-To"), size, digest, payload if fields["WARC-Type"] == "response" else None


def _ranges(rows: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int, list[tuple[int, int]]]]:
    """Sorted (archive, offset, length) joined into reads: archive, start, end and the records within."""
    archive, start, end, inside = None, 0, 0, []
    for name, offset, length in rows:
        if inside and (name != archive or offset - end > GAP or offset + length - start > READ):
            yield archive, start, end, inside
            inside = []
        if not inside:
            archive, start, end = name, offset, offset
        inside.append((offset, length))
        end = max(end, offset + length)
    if inside:
        yield archive, start, end, inside


def _reader(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _place(folder)
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        for batch in batches:
            for archive, start, end, inside in _ranges(sorted(zip(*(c.to_pylist() for c in batch.columns)))):
                with store.open_input_file(f"{path}/{archive}") as file:
                    data = file.read_at(end - start, start)
                rows = [parse_record(gzip.decompress(data[o - start : o - start + n])) for o, n in inside]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    return run


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` rows name, parsed; ``payload`` is null for revisits."""
    wanted = index.select("archive", "offset", "length")
    tasks = (wanted.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES + 1
    wanted = wanted.repartitionByRange(tasks, "archive", "offset").sortWithinPartitions("archive", "offset")
    return wanted.mapInArrow(_reader(folder), RECORD)


def archive_round_trip(pages: DataFrame, least_revisit_bytes: int = 0) -> DataFrame:
    """Archive all pages in a new shared folder and read every record back."""
    folder = job_dir(pages.sparkSession, "web-archives")
    return read_records(write_archives(pages, folder, least_revisit_bytes), folder)
