"""Web archives: round trips, copies as references, and recovery from damage."""

from __future__ import annotations

import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from jobsmith.llm import warc
from jobsmith.llm.jobs import archive_pages

COLUMNS = "record_id string, uri string, payload binary, refers_to string"


def records(n):
    """``n`` made-up records; some payloads hold the marks that the reader looks for."""
    draw = random.Random(n)
    tricks = [b"", b"\r\n\r\n", b"WARC/1.1\r\n", b"\x1f\x8b\x08", "đ".encode()]
    payloads = [b"<p>%d</p>" % i + draw.choice(tricks) + draw.randbytes(draw.randrange(3000)) for i in range(n)]
    return payloads, [warc.write_record(f"urn:r:{i}", "http://a.example/ b", "2024-03-01T00:00:00Z", p, None) for i, p in enumerate(payloads)]


def read(data):
    found = list(warc.salvage(pa.BufferReader(data)))
    return [r for r in found if "problem" not in r], [r for r in found if "problem" in r]


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_damage_costs_only_the_records_it_hits(pack):
    payloads, plain = records(40)
    parts = [pack(r) for r in plain]
    whole, gaps = read(b"".join(parts))
    assert [r["payload"] for r in whole] == payloads and gaps == []
    assert whole[0]["uri"] == "http://a.example/%20b"
    starts = [sum(map(len, parts[:i])) for i in range(41)]
    draw = random.Random(3)
    for _ in range(60):
        data, hit = bytearray(b"".join(parts)), sorted(draw.sample(range(40), 3))
        for i in hit:  # damage made for this test: one byte of the payload changed
            data[starts[i + 1] - 20] ^= 0x55
        kept, gaps = read(bytes(data))
        assert [r["record_id"] for r in kept] == [f"urn:r:{i}" for i in range(40) if i not in hit]
        covered = {at for g in gaps for at in range(g["offset"], g["offset"] + g["length"])}
        assert covered == {at for i in hit for at in range(starts[i], starts[i + 1])}


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_lost_and_foreign_bytes(pack):
    payloads, plain = records(6)
    a, b, c, d, e, f = map(pack, plain)
    kept, gaps = read(b"junk" + a + b[40:] + c + d[:-50] + e + f[:-9])
    assert [r["payload"] for r in kept] == [payloads[0], payloads[2], payloads[4]]
    assert [(g["offset"], g["length"]) for g in gaps][0] == (0, 4) and len(gaps) == 4
    assert sum(g["length"] for g in gaps) + sum(r["length"] for r in kept) == 4 + sum(map(len, (a, b, c, d, e, f))) - 99


def test_an_archive_packed_as_one_member():
    payloads, plain = records(5)
    kept, gaps = read(gzip.compress(b"".join(plain)))
    assert [r["payload"] for r in kept] == payloads and gaps == []
    kept, gaps = read(gzip.compress(plain[0] + plain[1][60:] + plain[2]))
    assert [r["payload"] for r in kept] == [payloads[0], payloads[2]] and len(gaps) == 1


def test_empty_file():
    assert read(b"") == ([], [])


def test_copies_refer_to_the_greatest_key(spark):
    long, other = b"x" * 1000, b"y" * 2000
    rows = [(i, long) for i in range(50)] + [(60, other), (61, b"x" * 999), (62, b"x" * 999), (63, None), (None, long), (70, b"")]
    table = spark.createDataFrame(rows, "record_id long, payload binary")
    found = {r.record_id: r.refers_to for r in warc.point_to_copies(table).collect()}
    assert found == {i: 49 if i < 49 else None for i, _ in rows if i is not None} | {60: None, 61: None, 62: None, 63: None, None: None, 70: None}


def test_pages_come_back(spark, tmp_path):
    copy = "<p>" + "ô" * 600  # over 1,000 bytes, under 1,000 characters
    rows = [(1, None, None), (2, "http://a\r\nb", ""), (3, "u", copy), (4, "u", copy), (5, "u", "short"), (6, "u", "short"), (9, "u", copy)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: tuple(r)[1:] for r in archive_pages(spark, str(tmp_path)).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        head = 9 if page in (3, 4) else None
        assert found[page] == (len(data), hashlib.sha1(data).hexdigest(), "revisit" if head else "response", head)
    assert len(found) == len(rows)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert archive_pages(spark, str(tmp_path)).collect() == []
