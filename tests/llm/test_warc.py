"""Web archives written and read back, whole and deliberately damaged.  The pages are made up."""

import gzip
import hashlib
import os

import pytest

from eventide.llm.queries import page_archives
from eventide.llm.warc import member, read_archives, record, salvage, write_archives

LONG = "<p>" + "copy " * 40
PAGES = [
    (3, "http://a.example/1", LONG), (1, "http://a.example/ü\r\nWARC-Type: x", LONG), (2, None, LONG), (None, "u", LONG),
    (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", ""), (8, "u", "WARC/1.0\r\n\r\n" * 30), (9, "u", "é\x00🎉" * 5000),
    (10, "u", "x" * 99), (11, "u", "x" * 99), (12, "u", "y" * 100), (13, "u", "y" * 100), (13, "u", "y" * 100), (14, "u", "ü" * 50),
]


def expected(pages):
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` by comparing all payloads."""
    rows = []
    for i, _, html in pages:
        data = (html or "").encode()
        first = min((j for j, _, h in pages if h == html and j is not None), default=None) if len(data) >= 100 else i
        rows.append((i, len(data), hashlib.sha256(data).hexdigest(), "response" if first == i else "revisit",
                     None if first == i else first))
    return sorted(rows, key=str)


def frame(spark, pages):
    return spark.createDataFrame([(*p, "clash") for p in pages], "page_id bigint, url string, html string, digest string")


def test_pages_of_a_folder(spark, tmp_path):
    frame(spark, PAGES).repartition(3).write.parquet(f"{tmp_path}/pages.parquet")
    found = page_archives(spark, str(tmp_path))
    assert found.columns == ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(PAGES)


def test_files_are_plain_gzip_and_keep_payloads(spark, tmp_path):
    write_archives(frame(spark, PAGES), f"{tmp_path}/a", "2024-01-01T00:00:00Z")
    data = b"".join(gzip.decompress(open(f"{tmp_path}/a/{f}", "rb").read()) for f in os.listdir(f"{tmp_path}/a") if f[0] not in "._")
    assert data.count(b"\r\nWARC-Record-ID:") == len(PAGES)
    rows = read_archives(spark, f"{tmp_path}/a").collect()
    assert {r.record_id: r.payload.decode() for r in rows if r.record_type == "response"} == \
        {str(i): h or "" for i, _, h in PAGES if i not in (None, 2, 3, 13)}
    assert {r.url for r in rows if r.record_id == "1"} == {"http://a.example/%C3%BC%0D%0AWARC-Type:%20x"}


def test_empty_table(spark, tmp_path):
    write_archives(frame(spark, PAGES).limit(0), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").collect() == []


def made(i, packed, html=b"page " * 50):
    one = record(str(i), "u", html, hashlib.sha256(html).hexdigest(), None, "2024-01-01T00:00:00Z")
    return member(one) + b"\0" if packed else one


@pytest.mark.parametrize("packed", [True, False])
def test_records_after_damage_are_found(packed):
    """Bytes are changed, cut out and put in on purpose."""
    records = [made(i, packed) for i in range(6)]
    hurt = bytearray(records[1])
    hurt[-30] ^= 255
    parts = [records[0], bytes(hurt), records[2], b"junk WARC/1.0\r\n\x1f\x8b\x08 junk", records[3], records[4][:-70], records[5],
             records[5][:80]]
    data = b"".join(parts)
    found = list(salvage(data))
    assert [r.get("record_id") for r in found] == ["0", None, "2", None, "3", None, "5", None]
    assert [data[r["start"]:r["end"]] for r in found] == parts
    assert all(r["problem"] for r in found[1::2])


def test_large_records_and_mixed_files(spark, tmp_path):
    big = bytes(range(256)) * 70_000
    data = made(1, True, big) + made(2, False) + made(3, True)
    (tmp_path / "mixed.warc").write_bytes(data)
    rows = read_archives(spark, f"{tmp_path}/mixed.warc", payload=False).collect()
    assert [(r.record_id, r.payload_bytes, r.problem) for r in rows] == [("1", len(big), None), ("2", 250, None), ("3", 250, None)]
