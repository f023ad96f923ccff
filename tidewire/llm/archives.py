"""WARC records in ZIP packages: writing, and reading by byte range.

A package is a ZIP file that stores its members uncompressed: WARC files, of
which every record is compressed on its own, and for each an index with one
line per record (offset and length).  The reader fetches the end of the file,
follows the central directory (ZIP64 where sizes call for it) to the members,
and reads records straight from the package by their ranges.

Packages are reached through ``pyarrow.fs``, which opens local, HDFS and
object-store paths alike.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewire.llm.common import map_rows, stored

LEAST_REVISIT_BYTES = 1000
PACKAGE_BYTES = 64_000_000
RANGE_BYTES = 16_000_000
RANGES_PER_TASK = 32
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def digest_label(payload_digest: str) -> str:
    """A hexadecimal SHA-1 as WARC headers give it."""
    return "sha1:" + base64.b32encode(bytes.fromhex(payload_digest)).decode()


# Writing ---------------------------------------------------------------------


def warc_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One compressed record.  A revisit keeps the HTTP head of the response,
    with its content length, and leaves out the payload."""
    head = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = head if refers_to is not None else head + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<urn:page:{page_id}>"),
        ("WARC-Date", UNKNOWN_DATE),
        ("WARC-Target-URI", (url or "").replace("\r", "%0D").replace("\n", "%0A")),
        ("WARC-Payload-Digest", digest_label(digest)),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields[5:5] = [("WARC-Profile", IDENTICAL), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode("utf-8") + b"\r\n" + block + b"\r\n\r\n", 3, mtime=0)


def package(records: list[tuple[int, bytes]]) -> bytes:
    """A ZIP package of compressed records and their index."""
    lines, at = [], 0
    for page_id, record in records:
        lines.append(json.dumps({"page_id": page_id, "offset": at, "length": len(record)}))
        at += len(record)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as members:
        for name, data in (("archive/data.warc.gz", b"".join(r for _, r in records)), ("indexes/data.jsonl", "\n".join(lines).encode())):
            members.writestr(zipfile.ZipInfo(name), data)
    return out.getvalue()


def mark_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id, refers_to`` for pages whose payload another page keeps: of
    equal payloads of at least ``least_bytes`` the largest id is the one kept."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    sums = stored(
        pages.filter(F.octet_length("html") >= least_bytes).select("page_id", F.sha1(payload).alias("digest")), "payload-digests"
    )
    kept = sums.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("pages")).filter("pages > 1")
    return stored(sums.join(kept, "digest").filter("page_id < refers_to").select("page_id", "refers_to").distinct(), "revisits")


def write_packages(pages: DataFrame, folder: str, package_bytes: int = PACKAGE_BYTES) -> DataFrame:
    """Write one record per row of ``pages`` (``page_id, url, html``) into ZIP
    packages in ``folder``; returns their paths as ``package, n_records``.

    Each task writes packages of its own under new names, and only the
    returned list says which count, so a repeated task does no harm.  Null
    pages have an empty payload.  Other columns are ignored.
    """
    revisits = mark_revisits(pages).withColumnRenamed("page_id", "_page")
    rows = pages.select("page_id", "url", "html").join(revisits, F.col("page_id") == F.col("_page"), "left")

    def run(batches: Iterator[list]) -> Iterator[list]:
        held: list[tuple[int, bytes]] = []
        size = 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch):
                payload = (html or "").encode("utf-8")
                record = warc_record(page_id, url, payload, hashlib.sha1(payload).hexdigest(), refers_to)
                held.append((page_id, record))
                size += len(record)
                if size >= package_bytes:
                    yield [[write_package(folder, held)], [len(held)]]
                    held, size = [], 0
        if held:
            yield [[write_package(folder, held)], [len(held)]]

    return stored(map_rows(rows, ["page_id", "url", "html", "refers_to"], "package string, n_records long", run), "packages")


def write_package(folder: str, records: list[tuple[int, bytes]]) -> str:
    from pyarrow import fs

    path = f"{folder.rstrip('/')}/{uuid.uuid4().hex}.wacz"
    files, inner = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    files.create_dir(inner.rpartition("/")[0], recursive=True)
    with files.open_output_stream(inner) as out:
        out.write(package(records))
    return path


# Reading ---------------------------------------------------------------------


@dataclass(frozen=True)
class Member:
    """A stored file inside a ZIP package."""

    name: str
    header: int  # where its local header starts
    size: int
    method: int


class ZipPackage:
    """Reads parts of a ZIP file's stored members by position."""

    def __init__(self, file):
        """``file`` offers ``size()``, ``seek`` and ``read``."""
        self.file = file
        self.members = {member.name: member for member in self._directory()}

    def read_at(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        data = self.file.read(length)
        if len(data) != length:
            raise ValueError(f"the package ends before byte {start + length}")
        return data

    def _directory(self) -> Iterator[Member]:
        size = self.file.size()
        tail_start = max(0, size - 65_557)  # the end record and the longest comment
        tail = self.read_at(tail_start, size - tail_start)
        at = tail.rfind(b"PK\x05\x06")
        if at < 0:
            raise ValueError("not a ZIP package: no end of central directory")
        entries, length, start = struct.unpack_from("<10xHII", tail, at)
        if 0xFFFF == entries or 0xFFFFFFFF in (length, start):
            locator = self.read_at(tail_start + at - 20, 20)
            if locator[:4] != b"PK\x06\x07":
                raise ValueError("the ZIP64 locator is missing")
            (end64,) = struct.unpack_from("<8xQ", locator)
            signature, entries, length, start = struct.unpack_from("<4s28xQQQ", self.read_at(end64, 56))
            if signature != b"PK\x06\x06":
                raise ValueError("the ZIP64 end record is missing")
        directory, at = self.read_at(start, length), 0
        for _ in range(entries):
            signature, method, packed, full, n_name, n_extra, n_comment, header = struct.unpack_from("<4s6xH8xIIHHH8xI", directory, at)
            if signature != b"PK\x01\x02":
                raise ValueError("the central directory is damaged")
            name = directory[at + 46 : at + 46 + n_name].decode("utf-8")
            extra = directory[at + 46 + n_name : at + 46 + n_name + n_extra]
            # Fields that don't fit stand in a ZIP64 block, in this order.
            wide = iter(_wide_fields(extra))
            full = next(wide) if full == 0xFFFFFFFF else full
            packed = next(wide) if packed == 0xFFFFFFFF else packed
            header = next(wide) if header == 0xFFFFFFFF else header
            yield Member(name, header, packed, method)
            at += 46 + n_name + n_extra + n_comment

    def start_of(self, member: Member) -> int:
        """Where a stored member's bytes begin in the package."""
        if member.method:
            raise ValueError(f"{member.name} is compressed; its parts can't be read alone")
        signature, n_name, n_extra = struct.unpack("<4s22xHH", self.read_at(member.header, 30))
        if signature != b"PK\x03\x04":
            raise ValueError(f"{member.name} has no local header")
        return member.header + 30 + n_name + n_extra


def _wide_fields(extra: bytes) -> list[int]:
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            return [x for (x,) in struct.iter_unpack("<Q", extra[at + 4 : at + 4 + length // 8 * 8])]
        at += 4 + length
    return []


def open_package(path: str) -> ZipPackage:
    from pyarrow import fs

    files, inner = fs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    return ZipPackage(files.open_input_file(inner))


def record_ranges(path: str, range_bytes: int = RANGE_BYTES) -> Iterator[tuple[int, list[int]]]:
    """Stretches of neighbouring records in a package: where each starts in the
    file, and the lengths of its records."""
    opened = open_package(path)
    for name, member in sorted(opened.members.items()):
        if not name.startswith("indexes/"):
            continue
        archive = opened.members[name.replace("indexes/", "archive/").replace(".jsonl", ".warc.gz")]
        base = opened.start_of(archive)
        start, lengths = None, []
        for line in opened.read_at(opened.start_of(member), member.size).splitlines():
            place = json.loads(line)
            begins = base + place["offset"]
            if lengths and (begins != start + sum(lengths) or sum(lengths) + place["length"] > range_bytes):
                yield start, lengths
                lengths = []
            start = start if lengths else begins
            lengths.append(place["length"])
        if lengths:
            yield start, lengths


def parse_record(record: bytes) -> tuple[int, str, str, int, str, int | None, bytes | None]:
    """page id, url, type, payload bytes, payload digest, page referred to, and
    the payload of a response (null for a revisit)."""
    data = gzip.decompress(record)
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    block = block[: int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    declared = next(int(line[15:]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:"))
    page_id = int(fields["WARC-Record-ID"].strip("<>").rpartition(":")[2])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    if fields["WARC-Type"] == "revisit":
        refers_to = int(fields["WARC-Refers-To"].strip("<>").rpartition(":")[2])
        return page_id, fields["WARC-Target-URI"], "revisit", declared, digest, refers_to, None
    if len(payload) != declared or hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"the payload of record {page_id} is damaged")
    return page_id, fields["WARC-Target-URI"], "response", declared, digest, None, payload


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """The records of the packages listed in column ``package``: ``page_id,
    url, record_type, payload_bytes, payload_digest, refers_to`` and, unless
    left out, ``payload``.

    Stretches of records are dealt to tasks, so one large package is read by
    many.  An empty list gives an empty result.
    """

    def list_ranges(batches: Iterator[list]) -> Iterator[list]:
        for (paths,) in batches:
            for path in paths:
                for start, lengths in record_ranges(path):
                    yield [[path], [start], [lengths]]

    def read(batches: Iterator[list]) -> Iterator[list]:
        for paths, starts, lengths in batches:
            for path, start, sizes in zip(paths, starts, lengths):
                data, at, rows = open_package(path).read_at(start, sum(sizes)), 0, []
                for size in sizes:
                    row = parse_record(data[at : at + size])
                    rows.append(row if with_payload else row[:-1])
                    at += size
                yield list(zip(*rows))

    ranges = stored(map_rows(packages, ["package"], "package string, start long, lengths array<long>", list_ranges), "record-ranges")
    # The rows are tiny, but each stands for up to RANGE_BYTES to read, which
    # adaptive execution can't know; so the number of tasks is set here.
    n_ranges, usual = ranges.count(), int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = max(1, min(n_ranges, usual), -(-n_ranges // RANGES_PER_TASK))
    dealt = ranges.repartition(tasks, "package", "start")
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long"
    return map_rows(dealt, ["package", "start", "lengths"], schema + (", payload binary" if with_payload else ""), read)
