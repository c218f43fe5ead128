"""Distinct postings, near duplicates and repost groups against brute force.

The brute-force versions work in plain Python on the collected inputs of the
small test tables; the Spark jobs must agree with them exactly (near
duplicates: every pair exact, at least 90% of true pairs found).
"""

from __future__ import annotations

import itertools
import os

import regex

from jobsmith.operators.postings import curated_postings, distinct_postings
from jobsmith.operators.reposts import repost_groups
from jobsmith.plans import common as C
from jobsmith.schemas import POSTING_FIELDS


def test_distinct_postings(spark, medium):
    decoded = C.decoded_unique(spark, medium)
    rows = [r.asDict() for r in decoded.collect()]
    groups: dict[tuple, list[dict]] = {}
    for r in rows:
        key = tuple(r[f] for f in POSTING_FIELDS)
        if all(v is None for v in key):
            continue
        groups.setdefault(key, []).append(r)
    want = {}
    for key, members in groups.items():
        first = min(members, key=lambda r: (r["kafka_timestamp"], r["partition"], r["offset"]))
        want[(first["partition"], first["offset"])] = (
            key,
            first["kafka_timestamp"],
            max(r["kafka_timestamp"] for r in members),
            len(members),
        )
    got = {
        (r["source_partition"], r["source_offset"]): (
            tuple(r[f] for f in POSTING_FIELDS), r["first_seen"], r["last_seen"], r["sends"]
        )
        for r in distinct_postings(decoded).collect()
    }
    assert got == want


def _shingles(text):
    words = [w for w in regex.split(r"[^\p{L}\p{M}\p{N}]+", text.lower()) if w] if text is not None else []
    if len(words) < 5:
        return None
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def test_repost_groups(spark, medium):
    curated = curated_postings(C.distinct(spark, medium)).persist()
    rows = [r.asDict() for r in curated.collect()]
    ids = sorted((r["source_partition"], r["source_offset"]) for r in rows)
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def link(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    by_desc, by_tcp = {}, {}
    for r in rows:
        i = (r["source_partition"], r["source_offset"])
        if r["Description"] not in (None, ""):
            by_desc.setdefault(r["Description"], []).append(i)
        tcp = (r["title_cleaned"], r["company_name"], r["primary_location"])
        if None not in tcp and r["company_name"] != "":
            by_tcp.setdefault(tcp, []).append(i)
    for members in itertools.chain(by_desc.values(), by_tcp.values()):
        for m in members[1:]:
            link(members[0], m)
    comp: dict = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    want = {}
    for members in comp.values():
        least = min(members)
        for m in members:
            want[m] = (least, len(members))
    got = {
        (r["source_partition"], r["source_offset"]): ((r["group_partition"], r["group_offset"]), r["group_size"])
        for r in repost_groups(spark, curated).collect()
    }
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_distinct_postings_ignore_landed_copies(spark, data_root):
    """Copies of an envelope change nothing: the same postings, sightings and send counts."""
    for name in ("sf0.01", "odd"):
        folder = os.path.join(data_root, name)
        if not os.path.isdir(folder):
            continue
        once = distinct_postings(C.decoded_unique(spark, folder))
        landed = distinct_postings(C.decoded_landed(spark, folder))
        assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, landed.collect()), key=repr)
