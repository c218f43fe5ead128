"""Posting lifetime per industry and location against a pandas computation."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pandas as pd

from jobsmith.operators.postings import posting_lifetime

T0 = datetime(2024, 3, 1, 8, 0, 0)


def _rows():
    # made-up postings: (industry, primary_location, sends, first_seen, last_seen)
    return [
        ("Sales", "Hà Nội", 1, T0, T0),
        ("Sales", "Hà Nội", 3, T0, T0 + timedelta(days=2, hours=12)),
        ("Sales", "Hà Nội", 2, T0 + timedelta(days=1), T0 + timedelta(days=1, seconds=1)),
        ("Sales", "Hà Nội", 4, T0, T0 + timedelta(days=9)),
        ("Other", None, 1, T0, T0),
        ("Other", None, 2, T0, T0 + timedelta(days=1)),
        ("Other", "", 5, T0, T0 + timedelta(days=30)),
        ("Logistics", "Đà Nẵng", 2, T0, T0 + timedelta(microseconds=1)),
    ]


def _expected(rows):
    df = pd.DataFrame(rows, columns=["industry", "primary_location", "sends", "first_seen", "last_seen"])
    df["days"] = (df["last_seen"] - df["first_seen"]).dt.total_seconds() / 86_400.0
    out = {}
    for (ind, loc), g in df.groupby(["industry", "primary_location"], dropna=False):
        vals = sorted(g["days"])
        median = vals[math.ceil(0.5 * len(vals)) - 1]
        loc = None if isinstance(loc, float) and math.isnan(loc) else loc
        out[(ind, loc)] = (len(g), int((g["sends"] == 1).sum()), g["days"].mean(), median, max(vals))
    return out


def test_posting_lifetime_matches_pandas(spark):
    rows = _rows()
    df = spark.createDataFrame(
        rows, "industry string, primary_location string, sends bigint, first_seen timestamp, last_seen timestamp"
    )
    got = {
        (r.industry, r.primary_location): (r.postings, r.seen_once, r.avg_days, r.median_days, r.max_days)
        for r in posting_lifetime(df).collect()
    }
    want = _expected(rows)
    assert set(got) == set(want)
    for k, (n, once, avg, med, mx) in want.items():
        g = got[k]
        assert g[:2] == (n, once)
        assert math.isclose(g[2], avg, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g[3], med, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(g[4], mx, rel_tol=1e-9, abs_tol=1e-12)
