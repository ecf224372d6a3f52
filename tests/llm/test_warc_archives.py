"""Archives against a plain version, and packages that other writers could have made."""

import base64
import gzip
import hashlib
import json
import zipfile
from collections import Counter

import pytest

from quarry.llm.warc_archives import ZipPackage, read_archives, url_key, warc_record, write_archives

#: Made-up pages: equal, null and empty payloads, a repeated row, a shared id, and a row without one.
PAGES = [
    (0, "http://h.org/0", "<p>a</p>"),
    (1, "http://h.org/1?x=1 2", None),
    (2, None, ""),
    (3, "http://[h/3", "<p>a</p>"),
    (4, "", "ñ" * 70_000),
    (5, "http://a.h.org", "<p>a</p>"),
    (5, "http://a.h.org", "<p>a</p>"),
    (6, "http://h.org/6", "<p>b</p>"),
    (6, "http://h.org/6", "<p>c</p>"),
    (None, "http://h.org/n", "<p>a</p>"),
]


def test_archives_return_every_page(spark, tmp_path):
    pages = spark.createDataFrame([(*p, "x", 1) for p in PAGES], "page_id long, url string, html string, digest string, refers_to long")
    latest = {}
    for page, _, html in PAGES:
        if page is not None:
            latest[html or ""] = max(page, latest.get(html or "", page))
    want = Counter()
    for page, _, html in PAGES:
        data = (html or "").encode()
        last = None if page is None or latest[html or ""] == page else latest[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want[page, len(data), digest, "response" if last is None else "revisit", last, None if last is not None else data] += 1
    got = read_archives(write_archives(pages, f"file://{tmp_path}")).collect()
    assert Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to, None if r.payload is None else bytes(r.payload)) for r in got) == want
    assert {r.intact for r in got if r.record_type == "response"} == {True}
    assert read_archives(write_archives(pages.limit(0), f"file://{tmp_path}")).count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_packages_of_other_writers(spark, tmp_path, packed):
    """Made-up package: two archives, one of plain records, an index in two gzip parts, a damaged payload and a damaged record."""
    records = [warc_record(k, f"http://h.org/{k}", f"text {k}".encode(), None) for k in range(4)]
    plain = gzip.decompress(records[1])
    records[1] = plain.replace(b"text 1", b"test 1")
    records[2] = records[2][:40] + bytes(20) + records[2][60:]
    info = b"WARC/1.1\r\nWARC-Type:warcinfo\r\nWARC-Record-ID: <urn:uuid:7>\r\nContent-Length: 9\r\n\r\nsoftware:\r\n\r\n"
    files = {"b.warc.gz": [records[0], records[2], records[3]], "a.warc": [info, records[1]]}
    lines = []
    for name, parts in files.items():
        at = 0
        for part in parts:
            lines.append(f"org,h)/ 2024 {json.dumps({'offset': str(at), 'length': str(len(part)), 'filename': name})}\n".encode())
            at += len(part)
    path = tmp_path / "made.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("datapackage.json", "{}", zipfile.ZIP_DEFLATED)
        for name, parts in files.items():
            package.writestr(f"archive/{name}", b"".join(parts))
        index = b"".join(map(gzip.compress, (b"".join(lines[:2]), b"".join(lines[2:])))) if packed else b"".join(lines)
        package.writestr("indexes/index.cdx" + ".gz" * packed, index)
    got = read_archives(spark.createDataFrame([(f"file://{path}",)], "path string")).collect()
    assert Counter((r.page_id, r.record_type, r.intact, r.payload and bytes(r.payload)) for r in got) == Counter(
        [(0, "response", True, b"text 0"), (1, "response", False, b"test 1"), (None, None, False, None), (3, "response", True, b"text 3"), (None, "warcinfo", None, b"software:")]
    )


def test_directories_with_64_bit_counts(tmp_path):
    """More members than 16 bits can count need the ZIP64 directory."""
    path = tmp_path / "many.wacz"
    with zipfile.ZipFile(path, "w") as package:
        for k in range(66_000):
            package.writestr(f"pages/{k}", b"")
        with package.open("archive/x.warc", "w", force_zip64=True) as member:
            member.write(b"a record")
        package.writestr("indexes/x.cdxj", b'k 1 {"offset": 2, "length": 6, "filename": "x.warc"}')
    package = ZipPackage(f"file://{path}")
    assert len(package.members) == 66_002 and list(package.records()) == [b"record"]


def test_index_keys_begin_with_the_top_level():
    assert url_key("https://www.Example.org/a/b?c=d") == "org,example,www)/a/b?c=d"
