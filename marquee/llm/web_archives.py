"""Web archives packaged in ZIP files: WARC records and their index as stored members.

Writing gives each task's pages as ZIP archives on shared storage.  A member ``archive/pages.warc.gz`` holds
the records, each compressed on its own, and ``indexes/pages.jsonl`` tells where each begins.  Both members
are stored without further compression, so any record can be read in place: the reader parses the ZIP
directory (also the 64-bit one), finds the members and the index, and fetches ranges of records.  Nothing is
extracted to a disk.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import new_work_dir
from marquee.sources.tables import stored

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/pages.jsonl"
ARCHIVE_BYTES = 64 << 20
READ_BYTES = 4 << 20
LEAST_REVISIT_BYTES = 1000
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BIG = 0xFFFFFFFF


def _name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response with the same one."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    headers = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id)),
               ("WARC-Date", date), ("WARC-Payload-Digest", f"sha1:{digest}"),
               ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if url is not None:
        # A line break inside a URL would end the header.
        headers.insert(2, ("WARC-Target-URI", "".join(f"%{ord(c):02X}" if c < " " or c == "\x7f" else c for c in url)))
    if refers_to is not None:
        headers += [("WARC-Refers-To", _name(refers_to)), ("WARC-Profile", _PROFILE)]
    lines = "".join(f"{key}: {value}\r\n" for key, value in headers)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """Page, type, payload and digest of a record; the length of a revisit's payload is that of its response."""
    head, _, rest = record.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(headers["Content-Length"])].partition(b"\r\n\r\n")
    length = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = headers["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != length or hashlib.sha1(payload).hexdigest() != digest):
        raise ValueError(f"record {headers['WARC-Record-ID']} is damaged")
    number = lambda key: int(headers[key].removeprefix("<urn:page:").removesuffix(">"))
    return {"page_id": number("WARC-Record-ID"), "url": headers.get("WARC-Target-URI"), "record_type": headers["WARC-Type"],
            "payload": None if revisit else payload, "payload_bytes": length, "payload_digest": digest,
            "refers_to": number("WARC-Refers-To") if revisit else None}


@dataclass
class _Archive:
    """An archive being written: records go out at once, the index is kept until the end."""

    path: str
    sink: BinaryIO
    package: zipfile.ZipFile
    records: BinaryIO
    index: list[str]
    size: int = 0

    @staticmethod
    def create(store: fs.FileSystem, folder: str) -> _Archive:
        path = f"{folder}/{uuid.uuid4().hex}.zip"
        sink = store.open_output_stream(path)
        package = zipfile.ZipFile(sink, "w", zipfile.ZIP_STORED)
        return _Archive(path, sink, package, package.open(RECORDS, "w", force_zip64=True), [])

    def add(self, page_id: int, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.records.write(packed)
        self.index.append(json.dumps({"page_id": page_id, "offset": self.size, "length": len(packed)}))
        self.size += len(packed)

    def close(self) -> tuple[str, int]:
        self.records.close()
        self.package.writestr(INDEX, "\n".join(self.index))
        self.package.close()
        self.sink.close()
        return self.path, len(self.index)


def _write(folder: str, date: str) -> Callable:
    """Write the pages of a task and name the finished archives.

    Names are new for each attempt, so a task that runs twice leaves an archive that nothing refers to.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        archive, done = None, []
        for batch in batches:
            columns = (batch.column(name) for name in ("page_id", "url", "html", "refers_to"))
            for page_id, url, html, refers_to in zip(*columns):
                archive = archive or _Archive.create(store, base)
                payload = (html.as_py() or "").encode()
                archive.add(page_id.as_py(), warc_record(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date))
                if archive.size >= ARCHIVE_BYTES:
                    done.append(archive.close())
                    archive = None
        if archive:
            done.append(archive.close())
        if done:
            yield pa.record_batch([pa.array(column) for column in zip(*done)], ["archive", "records"])

    return run


@dataclass
class Member:
    """Where a stored member's bytes lie in its archive."""

    start: int
    size: int


def stored_members(file: pa.NativeFile) -> dict[str, Member]:
    """Read a ZIP file's central directory, in its 32-bit or 64-bit form, and locate the members."""
    total = file.size()
    tail_start = max(0, total - 65_557 - 20)
    tail = file.read_at(total - tail_start, tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, size, start = struct.unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        wide_end = file.read_at(56, struct.unpack_from("<Q", tail, locator + 8)[0])
        count, size, start = struct.unpack_from("<QQQ", wide_end, 32)
    directory, place, members = file.read_at(size, start), 0, {}
    for _ in range(count):
        method, = struct.unpack_from("<H", directory, place + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, place + 20)
        header, = struct.unpack_from("<I", directory, place + 42)
        name_end = place + 46 + name_size
        name = directory[place + 46:name_end].decode()
        extra, at = directory[name_end:name_end + extra_size], 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:  # the 64-bit values of those fields that are full
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                plain = next(wide) if plain == _BIG else plain
                packed = next(wide) if packed == _BIG else packed
                header = next(wide) if header == _BIG else header
            at += 4 + length
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", file.read_at(4, header + 26))
            members[name] = Member(header + 30 + own_name + own_extra, packed)
        place = name_end + extra_size + comment_size
    return members


def archive_records(file: pa.NativeFile) -> Iterator[dict]:
    """All records of an archive, fetched in ranges of a few megabytes."""
    members = stored_members(file)
    records, index = members[RECORDS], members[INDEX]
    entries = [json.loads(line) for line in file.read_at(index.size, index.start).splitlines()]
    first = 0
    while first < len(entries):
        start, last = entries[first]["offset"], first
        while last + 1 < len(entries) and entries[last + 1]["offset"] + entries[last + 1]["length"] - start <= READ_BYTES:
            last += 1
        data = file.read_at(entries[last]["offset"] + entries[last]["length"] - start, records.start + start)
        for entry in entries[first:last + 1]:
            begin = entry["offset"] - start
            yield parse_record(gzip.decompress(data[begin:begin + entry["length"]]))
        first = last + 1


_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                     ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())])
_RECORD_SQL = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
               "payload_digest string, refers_to long")


def _read(folder: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (path for batch in batches for path in batch.column("archive").to_pylist()):
            with store.open_input_file(path) as file:
                held, size = [], 0
                for record in archive_records(file):
                    held.append(record)
                    size += record["payload_bytes"]
                    if size >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(held, _RECORD)
                        held, size = [], 0
                if held:
                    yield pa.RecordBatch.from_pylist(held, _RECORD)

    return run


def _with_responses(pages: DataFrame) -> DataFrame:
    """Add ``refers_to``: for copies of a payload, the page whose record holds it."""
    payload = F.coalesce("html", F.lit(""))
    digests = pages.select("page_id", F.sha2(payload, 256).alias("digest"), F.xxhash64(payload).alias("mark"),
                           F.octet_length(payload).alias("size"))
    large = digests.where(F.col("size") >= LEAST_REVISIT_BYTES).drop("size").distinct()
    holders = large.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("holders")).where("holders > 1")
    revisits = stored(large.join(holders, "digest").where("page_id <> refers_to").select("page_id", "mark", "refers_to"), "revisits")
    # The mark tells rows with the same id but other payloads apart.
    return (pages.select("page_id", "url", "html", F.xxhash64(payload).alias("mark"))
            .join(revisits, ["page_id", "mark"], "left").drop("mark"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as a WARC record into ZIP archives in ``folder``, a place that all executors share.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.  Of equal payloads of 1,000
    bytes or more, the page with the largest id holds the response and the others revisit it.  Each row gives one
    record, also where an id comes again; equal rows with the largest id all hold the response.  A null
    ``html`` is an empty payload, a null ``url`` leaves out its header, and no pages give no archive.  Returns
    ``archive`` (path) and ``records`` for each finished archive.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return stored(_with_responses(pages).mapInArrow(_write(folder, date), "archive string, records long"), "archive-list")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Read all records of the archives that ``write_archives`` listed; each archive is one unit of work."""
    return archives.select("archive").repartition(max(1, archives.count())).mapInArrow(_read(folder), _RECORD_SQL)


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Archive all pages in a new folder on shared storage and read the records back."""
    folder = new_work_dir(pages.sparkSession, "web-archives")
    return read_archives(write_archives(pages, folder), folder)
