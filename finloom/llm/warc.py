"""Web archives: write pages as WARC records and read them back.

Every record is a gzip member of its own. The reader goes through an archive once, inflating it piece by piece,
takes records apart by their content length and checks every digest. Archives are written under a new name for each
attempt of a task, and only those of finished tasks are listed, so lost executors leave no broken archives behind.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from typing import BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finloom.llm.frames import saved, sized

ARCHIVE_BYTES = 64 << 20
PIECE = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


class Record(NamedTuple):
    headers: dict[str, str]
    block: bytes


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit if ``refers_to`` names an equal page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + payload if refers_to is None else http
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    digest = lambda data: "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    headers = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page), "WARC-Date": date,
               "Content-Type": "application/http; msgtype=response", "WARC-Payload-Digest": digest(payload), "WARC-Block-Digest": digest(block)}
    if url is not None:
        headers["WARC-Target-URI"] = "".join(c if c > " " else f"%{ord(c):02X}" for c in url)
    if refers_to is not None:
        headers |= {"WARC-Profile": PROFILE, "WARC-Refers-To": name(refers_to)}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + f"Content-Length: {len(block)}\r\n\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """Records of an archive in order. Raises ``ValueError`` on broken framing, a cut-off archive or a wrong digest."""
    rest = b""
    while rest := rest or stream.read(PIECE):
        unpacker, data, end, length = zlib.decompressobj(31), bytearray(), -1, 0
        while not unpacker.eof:
            if not rest and not (rest := stream.read(PIECE)):
                raise ValueError("the archive ends within a record")
            data += unpacker.decompress(rest)
            rest = unpacker.unused_data
        end = data.find(b"\r\n\r\n")
        version, *lines = bytes(data[:max(end, 0)]).decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        length = int(headers.get("Content-Length", -1))
        if not version.startswith("WARC/") or length < 0 or data[end + 4 + length:] != b"\r\n\r\n":
            raise ValueError("a record's length doesn't fit its header")
        block = bytes(data[end + 4:end + 4 + length])
        checks = {"WARC-Block-Digest": block}
        if headers["WARC-Type"] == "response":
            checks["WARC-Payload-Digest"] = block[block.find(b"\r\n\r\n") + 4:]
        for name, checked in checks.items():
            if name in headers and base64.b32decode(headers[name].removeprefix("sha1:")) != hashlib.sha1(checked).digest():
                raise ValueError(f"{name} of {headers['WARC-Record-ID']} is wrong")
        yield Record(headers, block)


def _write(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    store, root = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name, out, size, count = "", None, 0, 0
    done: list[tuple[str, int]] = []
    for batch in batches:
        for row in range(batch.num_rows):
            page, url, html, refers_to = (batch.column(k)[row].as_py() for k in range(4))
            if out is None:
                name, size, count = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            packed = record(page, url, (html or "").encode(), refers_to, date)
            out.write(packed)
            size, count = size + len(packed), count + 1
            if size >= ARCHIVE_BYTES:
                out.close()
                done.append((name, count))
                out = None
    if out is not None:
        out.close()
        done.append((name, count))
    yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()), pa.array([c for _, c in done], pa.int64())], names=["path", "records"])


def _read(batches: Iterator[pa.RecordBatch], payloads: bool) -> Iterator[pa.RecordBatch]:
    number = lambda name: int(found) if name and (found := name[len("<urn:page:"):-1]) else None
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    for batch in batches:
        for path in batch.column(0).to_pylist():
            store, place = pyarrow.fs.FileSystem.from_uri(path)
            rows, held = [], 0
            with store.open_input_stream(place, compression=None) as stream:
                for headers, block in read_records(stream):
                    http, _, payload = block.partition(b"\r\n\r\n")
                    size = int(http.rpartition(b"Content-Length: ")[2])
                    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    rows.append((number(headers["WARC-Record-ID"]), headers.get("WARC-Target-URI"), headers["WARC-Type"],
                                 number(headers.get("WARC-Refers-To")), size, digest, payload if payloads and headers["WARC-Type"] == "response" else None))
                    held += len(payload) if payloads else 0
                    if len(rows) == 5000 or held > PIECE << 6:
                        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write ``pages(page_id, url, html)`` as archives into ``folder``, a place that all executors share.

    Of pages with equal html of ``least`` bytes or more, the one with the largest id is written whole and the others
    revisit it; shorter pages are all written whole. Null html counts as empty. Repeated rows with the largest id are each
    written whole. Returns ``path`` and ``records`` of every archive; other files in the folder are left-overs of lost tasks.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", html.alias("html"),
                         F.when(F.octet_length(html) >= least, F.unhex(F.sha1(html))).alias("digest"))
    equal = (pages.filter("digest IS NOT NULL").groupBy("digest").agg(F.max("page_id").alias("first"), F.count("*").alias("n"))
             .filter("n > 1").drop("n"))
    pages = pages.join(sized(saved(equal)), "digest", "left")
    refers_to = F.when(F.col("first") != F.coalesce("page_id", F.lit(-1)), F.col("first"))
    return saved(pages.select("page_id", "url", "html", refers_to.alias("refers_to")).mapInArrow(partial(_write, folder=folder, date=date), "path string, records long"))


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``archives(path)``: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes`` and
    ``payload_digest`` (hex SHA-1) of the full payload, and the ``payload`` of responses unless it isn't wanted."""
    return archives.select("path").mapInArrow(partial(_read, payloads=payloads), COLUMNS)
