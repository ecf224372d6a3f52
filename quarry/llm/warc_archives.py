"""Web archives packaged as ZIP files, read by range without extraction.

A package holds WARC files and their indexes as stored members, so every record
can be read with one range request: the reader parses the central directory
(the ZIP64 one where sizes or counts need it), finds the members under
``archive/`` and ``indexes/``, and adds the offsets of an index to the place of
its archive. Indexes are CDXJ lines, plain or gzipped, and records are gzip
members of their own or plain. Of pages with equal payloads one is archived in
full, the others are revisit records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.texts import slices
from quarry.session import new_version_path, ship_library, write_version

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = "data.warc.gz", "index.cdx"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Bytes of index, and of records, read at once.
READ_BYTES = 8 << 20
#: Index entries that are sorted by place before their records are read, and unwanted bytes between two that share a request.
ENTRIES = 100_000
GAP = 1 << 16


def payload_digest(payload: bytes) -> str:
    """Bare upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC 1.1 record as a gzip member; a revisit keeps the HTTP header and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": PROFILE}
    head["Content-Length"] = str(len(block))
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 2, mtime=0)


def _headers(lines: bytes) -> dict[str, str]:
    """Header fields by name in lower case; the first line is no field."""
    fields = (line.partition(":") for line in lines.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record; a record without an HTTP message is all payload."""
    raw = zlib.decompress(data, 31) if data[:2] == b"\x1f\x8b" else data
    head, _, rest = raw.partition(b"\r\n\r\n")
    warc = _headers(head)
    block = rest[: int(warc["content-length"])]
    if not block.startswith(b"HTTP/"):
        return warc, {}, block
    http, _, payload = block.partition(b"\r\n\r\n")
    return warc, _headers(http), payload


def url_key(url: str) -> str:
    """The key by which indexes are sorted: host names from the top level down, then the path; a malformed URL is its own key."""
    try:
        parts = urlsplit(url)
    except ValueError:
        return url
    host = ",".join(reversed(parts.netloc.lower().split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


class ZipPackage:
    """Stored members of a ZIP file in any store, found through its central directory."""

    def __init__(self, path: str):
        store, inner = fs.FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)
        self.members = {name: (at, size) for name, at, size in self._directory()}

    def _directory(self) -> Iterator[tuple[str, int, int]]:
        size = self.file.size()
        tail_at = max(0, size - (1 << 16) - 22)
        tail = self.file.read_at(size - tail_at, tail_at)
        end = tail.rfind(b"PK\x05\x06")
        if end < 0:
            raise ValueError("no end of central directory: not a ZIP file")
        entries, length, start = struct.unpack_from("<HII", tail, end + 10)
        if entries == 0xFFFF or length == 0xFFFFFFFF or start == 0xFFFFFFFF:
            (at,) = struct.unpack("<8xQ4x", self.file.read_at(20, tail_at + end - 20))
            entries, length, start = struct.unpack("<32xQQQ", self.file.read_at(56, at))
        directory, at = self.file.read_at(length, start), 0
        for _ in range(entries):
            flags_method = struct.unpack_from("<H", directory, at + 10)[0]
            packed, plain, name, extra, comment = struct.unpack_from("<IIHHH", directory, at + 20)
            local = struct.unpack_from("<I", directory, at + 42)[0]
            title = directory[at + 46 : at + 46 + name].decode()
            wide = self._zip64(directory[at + 46 + name : at + 46 + name + extra])
            plain, packed, local = (next(wide) if value == 0xFFFFFFFF else value for value in (plain, packed, local))
            if flags_method == 0:
                yield title, local, packed
            at += 46 + name + extra + comment

    @staticmethod
    def _zip64(extra: bytes) -> Iterator[int]:
        """The 64-bit values of the ZIP64 extra field, in order."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                yield from struct.unpack_from(f"<{length // 8}Q", extra, at + 4)
            at += 4 + length

    def start(self, member: str) -> int:
        """Place of a stored member's first byte: its local header may be longer than the directory says."""
        at = self.members[member][0]
        name, extra = struct.unpack("<26xHH", self.file.read_at(30, at))
        return at + 30 + name + extra

    def lines(self, member: str) -> Iterator[bytes]:
        """Lines of a stored text member, plain or gzipped, read in bounded ranges."""
        at, left, rest = self.start(member), self.members[member][1], b""
        unpack = zlib.decompressobj(31) if member.endswith(".gz") else None
        while left:
            part = self.file.read_at(min(left, READ_BYTES), at)
            at, left = at + len(part), left - len(part)
            if unpack:
                plain = [unpack.decompress(part)]
                while unpack.unused_data:
                    part, unpack = unpack.unused_data, zlib.decompressobj(31)
                    plain.append(unpack.decompress(part))
                part = b"".join(plain)
            *whole, rest = (rest + part).split(b"\n")
            yield from whole
        if rest:
            yield rest

    def entries(self) -> Iterator[tuple[int, int]]:
        """Place in the package and length of each record that an index lists."""
        archives = {name.removeprefix(ARCHIVES): self.start(name) for name in self.members if name.startswith(ARCHIVES) and name.endswith((".warc", ".warc.gz"))}
        for member in self.members:
            if member.startswith(INDEXES) and member.endswith((".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")):
                for line in self.lines(member):
                    if (begin := line.find(b"{")) >= 0 and "offset" in (entry := json.loads(line[begin:])):
                        yield archives[entry["filename"]] + int(entry["offset"]), int(entry["length"])

    def records(self) -> Iterator[bytes]:
        """Each archived record, located by the indexes; neighbours share a range request."""
        entries = self.entries()
        while block := sorted(islice(entries, ENTRIES)):
            begin = 0
            for k in range(1, len(block) + 1):
                end = sum(block[k - 1])
                if k == len(block) or block[k][0] > end + GAP or end - block[begin][0] >= READ_BYTES:
                    first = block[begin][0]
                    data = self.file.read_at(end - first, first)
                    yield from (data[at - first : at - first + length] for at, length in block[begin:k])
                    begin = k


def write_package(path: str, records: Iterator[tuple[int | None, str | None, bytes, int | None]]) -> int:
    """Write one package, record by record; return the number of records."""
    store, inner = fs.FileSystem.from_uri(path)
    store.create_dir(inner.rpartition("/")[0], recursive=True)
    index, at = [], 0
    with store.open_output_stream(inner) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(ARCHIVES + ARCHIVE, "w", force_zip64=True) as archive:
            for page_id, url, payload, refers_to in records:
                record = warc_record(page_id, url, payload, refers_to)
                archive.write(record)
                entry = {"url": url or "", "offset": str(at), "length": str(len(record)), "filename": ARCHIVE}
                index.append(f"{''.join(url_key(url or '').split())} 19700101000000 {json.dumps(entry)}\n".encode())
                at += len(record)
        package.writestr(INDEXES + INDEX, b"".join(sorted(index)))
    return len(index)


def write_archives(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html`` of all pages under ``folder``; return the packages' paths.

    A null html is an empty payload. Among equal payloads of at least
    ``min_bytes`` the page with the largest id is the response (all rows that
    share this id, if it is repeated); rows without an id are responses too.
    """
    spark = pages.sparkSession
    ship_library(spark)
    rows = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    digests = rows.select("page_id", F.sha1("html").alias("digest"), F.octet_length("html").alias("n")).filter((F.col("n") >= min_bytes) & F.col("page_id").isNotNull())
    latest = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).filter("least < refers_to")
    revisits = digests.join(latest, "digest").filter("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()
    marked = rows.withColumn("digest", F.sha1("html")).join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "html", "refers_to")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = f"{folder}/{uuid.uuid4().hex}.wacz"
        plain = (row for part in slices(batches, "html") for row in part.to_pylist())
        n = write_package(path, ((r["page_id"], r["url"], r["html"].encode(), r["refers_to"]) for r in plain))
        yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return write_version(marked.mapInArrow(write, "path string, records long"), "archive_list")


RECORDS = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, intact boolean, payload binary"
_RECORDS = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())]
)


def _page(name: str | None) -> int | None:
    """The page id in a record's name; records of other writers have none."""
    found = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(found) if found.lstrip("-").isdecimal() else None


def record_row(data: bytes) -> dict:
    """The row of one record. Size and digest are those of the payload itself, but for revisits, which name them in their headers."""
    try:
        warc, http, payload = parse_record(data)
    except (zlib.error, KeyError, ValueError):
        return {"intact": False}
    kind, named = warc.get("warc-type"), warc.get("warc-payload-digest", "")
    row = {"page_id": _page(warc.get("warc-record-id")), "url": warc.get("warc-target-uri"), "record_type": kind, "refers_to": _page(warc.get("warc-refers-to"))}
    if kind == "revisit":
        size = http.get("content-length", "")
        return row | {"payload_bytes": int(size) if size.isdecimal() else None, "payload_digest": named.removeprefix("sha1:") or None}
    digest = payload_digest(payload)
    return row | {"payload_bytes": len(payload), "payload_digest": digest, "intact": named == f"sha1:{digest}" if named.startswith("sha1:") else None, "payload": payload}


def read_archives(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per record that the indexes of the packages in column ``path`` list, with its payload if wanted.

    ``intact`` tells whether the payload has the digest that its header names; it
    is null for revisits, which have no payload, and where no SHA-1 is named. A record
    that can't be unpacked is a row of nulls that isn't intact.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                found, held = [], 0
                for data in ZipPackage(path).records():
                    row = record_row(data)
                    if not with_payload:
                        row.pop("payload", None)
                    found.append(row)
                    held += len(row.get("payload") or b"") + 100
                    if held >= READ_BYTES:
                        yield pa.RecordBatch.from_pylist(found, _RECORDS)
                        found, held = [], 0
                yield pa.RecordBatch.from_pylist(found, _RECORDS)

    tasks = int(packages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packages.select("path").repartitionByRange(tasks, "path").mapInArrow(read, RECORDS)


def archives_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    records = read_archives(write_archives(pages, new_version_path(spark, "archives")), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "intact")
