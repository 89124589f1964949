"""Write crawled pages to WARC archives whose records can be read one by one.

Many tools write an archive as one gzip stream, which has to be inflated from
its start to reach any record. The normaliser inflates such a file once, as a
stream, writes every record again as a gzip member of its own, and writes a
sidecar index beside it: a line ``offset length record-id`` for each record.

Archives lie in a folder that driver and executors share. Each task attempt
writes under a name of its own, and only names that Spark has committed are
read on, so lost executors and repeated tasks leave no half-written archive in
the result.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandlens.llm.textscan import pieces
from demandlens.llm.workers import prepare_workers
from demandlens.session import cut_lineage, shared_root

# Inflated bytes after which a new archive is begun, as is usual for WARC files.
ARCHIVE_BYTES = 1 << 30
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_id(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(record: str | None) -> int | None:
    """The page id that a record id was made from."""
    digits = (record or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One response record, or a revisit record without the payload if an
    earlier record holds it."""
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    headers = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_id(page_id)}",
               f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~')}", f"WARC-Date: {date}",
               f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", "Content-Type: application/http;msgtype=response",
               f"Content-Length: {len(block)}"]
    if revisit:
        headers += [f"WARC-Refers-To: {record_id(refers_to)}", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(headers).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def read_headers(stream: BinaryIO) -> tuple[bytes, dict[str, str]]:
    """Header lines up to the blank one, as they stand and by lower-case name."""
    lines = []
    while (line := stream.readline()) and line not in (b"\r\n", b"\n"):
        lines.append(line)
    named = (line.decode("utf-8", "replace").partition(":") for line in lines[1:])
    return b"".join(lines) + line, {name.strip().lower(): value.strip() for name, _, value in named}


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and whole bytes of each record of an inflated archive."""
    while True:
        raw, headers = read_headers(stream)
        if not headers:
            return
        yield headers, raw + stream.read(int(headers["content-length"]) + 4)


def normalise(source: BinaryIO, target: BinaryIO, index: BinaryIO) -> int:
    """Inflate a gzip archive once, rewrite each record as its own member, and
    write where each one stands. Returns the number of records."""
    offset = count = 0
    with gzip.GzipFile(fileobj=source) as inflated:
        for headers, raw in records(io.BufferedReader(inflated, 1 << 20)):
            member = gzip.compress(raw, mtime=0)
            target.write(member)
            index.write(f"{offset} {len(member)} {headers['warc-record-id']}\n".encode())
            offset, count = offset + len(member), count + 1
    return count


def describe(member: bytes) -> tuple:
    """What the record in one gzip member says about its page's payload. The
    payload of a response is read and measured, a revisit tells its own."""
    stream = io.BytesIO(gzip.decompress(member))
    _, headers = read_headers(stream)
    _, http = read_headers(stream)
    size, digest = int(http["content-length"]), headers["warc-payload-digest"].removeprefix("sha1:")
    if headers["warc-type"] == "response":
        payload = stream.read()[:-4]
        if (len(payload), payload_digest(payload)) != (size, digest):
            raise ValueError(f"damaged record {headers['warc-record-id']}")
    return page_of(headers["warc-record-id"]), size, digest, headers["warc-type"], page_of(headers.get("warc-refers-to"))


def _write(folder: str, date: str):
    """Write the pages of a task as archives of one gzip stream each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, out, written = "", None, 0
        for batch in batches:
            for begin, end, data, offsets in pieces(batch["html"]):
                page_ids, urls, refers = (batch[c][begin:end].to_pylist() for c in ("page_id", "url", "refers_to"))
                for i, (page_id, url, refer) in enumerate(zip(page_ids, urls, refers)):
                    if out is None:
                        name, written = f"{uuid.uuid4().hex}.stream.warc.gz", 0
                        file = store.open_output_stream(f"{root}/{name}", compression=None)
                        out = gzip.GzipFile(fileobj=file, mode="wb", compresslevel=1, mtime=0)
                    written += out.write(record(page_id, url, data[offsets[i]:offsets[i + 1]].tobytes(), refer, date))
                    if written >= ARCHIVE_BYTES:
                        out.close(), file.close()
                        out = None
                        yield pa.RecordBatch.from_arrays([pa.array([name])], names=["archive"])
        if out is not None:
            out.close(), file.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], names=["archive"])
    return run


def _normalise(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                new = f"{uuid.uuid4().hex}.warc.gz"
                with store.open_input_stream(f"{root}/{name}", compression=None) as source, \
                        store.open_output_stream(f"{root}/{new}", compression=None) as target, \
                        store.open_output_stream(f"{root}/{new}.idx", compression=None) as index:
                    count = normalise(source, target, index)
                yield pa.RecordBatch.from_arrays([pa.array([new]), pa.array([count], pa.int64())], names=["archive", "records"])
    return run


def _read(folder: str):
    """Read every record of an archive by its place in the sidecar index."""
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["archive"].to_pylist():
                rows = []
                with store.open_input_file(f"{root}/{name}") as archive, \
                        store.open_input_stream(f"{root}/{name}.idx", compression=None) as index:
                    for line in io.BufferedReader(index):
                        offset, length, _ = line.split(b" ", 2)
                        archive.seek(int(offset))
                        rows.append(describe(archive.read(int(length))))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)
    names = [c.split()[0] for c in RECORD.split(", ")]
    return run


def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages (page_id, url, html) with refers_to, the smallest page id with an
    equal payload, where that is another page. Only digests are grouped."""
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("digest", F.sha2("html", 256))
    digests = rows.select("page_id", "digest", F.octet_length("html").alias("size"))
    first = digests.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n"))
    # Joined back by id and payload: an id may stand for several payloads, and many ids for one.
    revisits = (digests.join(first.filter("n > 1"), "digest").filter("NOT page_id <=> refers_to")
                .select(F.col("page_id").alias("_id"), F.col("digest").alias("_digest"), "refers_to").distinct())
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    return rows.join(revisits, same, "left").select("page_id", "url", "html", "refers_to")


def write_archives(pages: DataFrame, folder: str, date: str, least_bytes: int = 0) -> DataFrame:
    """Archive every page (page_id, url, html) below ``folder`` and return the
    archives (archive, records) with one gzip member per record.

    Of pages with equal payloads of at least ``least_bytes`` bytes the one with
    the smallest id is a response record, and the others revisit it. The
    payload is the html in UTF-8, empty for null. Rows that repeat a page id
    and its payload are alike. A page without an id refers to an equal one
    with an id; without any, it is a response. Other columns are ignored.
    """
    prepare_workers(pages.sparkSession)
    streams = cut_lineage(with_first_copies(pages, least_bytes).mapInArrow(_write(folder, date), "archive string"))
    return cut_lineage(streams.mapInArrow(_normalise(folder), "archive string, records long"))


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record: page_id, payload_bytes, payload_digest, record_type
    and refers_to."""
    prepare_workers(archives.sparkSession)
    return archives.mapInArrow(_read(folder), RECORD)


def archive_folder(spark) -> str:
    """A new folder for archives below the shared checkpoint folder."""
    root = shared_root(spark)
    return f"{root if '://' in root or root.startswith('file:') else 'file://' + root}/warc-{uuid.uuid4().hex}"
