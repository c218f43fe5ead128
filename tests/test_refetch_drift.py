"""Field drift between fetches of one URL against a plain Python computation."""

from __future__ import annotations

from datetime import datetime

from jobsmith.operators.pages import refetch_drift
from jobsmith.schemas import POSTING_FIELDS

T = datetime(2024, 5, 1, 12)
COLS = "page_id long, url string, fetched_at timestamp, " + ", ".join(f"{f} string" for f in POSTING_FIELDS)

# made-up extracted fetches: (page_id, url, fetched_at, Title, Salary, Location, Experience, Description)
ROWS = [
    (1, "u1", T, "Dev", "10 - 20 triệu", "Hà Nội", "2 năm", "mô tả"),
    (2, "u1", T.replace(hour=13), "Dev", "Thỏa thuận", "Hà Nội", "2 năm", "mô tả"),
    (3, "u1", T.replace(hour=14), "Dev", None, "Hà Nội", "2 năm", "mô tả"),
    (4, "u2", T, "Kế toán", "", "Đà Nẵng", None, "a"),
    (5, "u2", T, "Kế toán", None, "Đà Nẵng", None, "a"),
    (6, "u3", T, "Same", "1", "x", "y", "z"),
    (7, "u3", T.replace(hour=15), "Same", "1", "x", "y", "z"),
    (8, "u4", T, "Once", "1", "x", "y", "z"),
]


def _expected():
    by_url = {}
    for row in ROWS:
        by_url.setdefault(row[1], []).append(row)
    out = {}
    for url, rows in by_url.items():
        rows.sort(key=lambda r: (r[2], r[0]))
        for i, f in enumerate(POSTING_FIELDS):
            vals = [r[3 + i] for r in rows]
            distinct = {(v is None, v) for v in vals}
            if len(distinct) >= 2:
                out[(url, f)] = (len(rows), len(distinct), vals[0], vals[-1], rows[0][2], rows[-1][2])
    return out


def test_refetch_drift_matches_python(spark):
    df = spark.createDataFrame(ROWS, COLS)
    got = {
        (r.url, r.field): (r.fetches, r["values"], r.first_value, r.last_value, r.first_fetched, r.last_fetched)
        for r in refetch_drift(df).collect()
    }
    assert got == _expected()
