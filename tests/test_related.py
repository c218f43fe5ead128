"""Related postings against a comparison of all postings with all others."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow as pa

from jobsmith.operators import related
from jobsmith.operators.related import related_postings

from tests.test_search import terms


def plain_similarities(postings, groups):
    """For each posting, the similarity of every posting of another group that shares a word with it."""
    held = {(p.source_partition, p.source_offset): set(terms(p.Title) + terms(p.Description)) for p in postings}
    holders = Counter(t for words in held.values() for t in words)
    weight = {t: math.log(len(held) / n) ** 2 for t, n in holders.items()}
    length = {place: sum(weight[t] for t in words) for place, words in held.items()}
    out = defaultdict(dict)
    for a, of_a in held.items():
        for b, of_b in held.items():
            if groups[a] != groups[b] and (shared := sum(weight[t] for t in of_a & of_b)) > 0:
                out[a][b] = shared / math.sqrt(length[a] * length[b])
    return out


def check(found, exact, best, reached):
    listed = defaultdict(list)
    for r in sorted(found, key=lambda r: r["rank"]):
        listed[r.source_partition, r.source_offset].append(((r.related_partition, r.related_offset), r.similarity, r["rank"]))
    assert {place: len(rows) for place, rows in listed.items()} == {place: min(best, len(o)) for place, o in exact.items() if o}
    for place, rows in listed.items():
        assert [rank for *_, rank in rows] == list(range(1, len(rows) + 1))
        assert len({other for other, *_ in rows}) == len(rows)
        assert all(abs(exact[place][other] - similarity) < 1e-9 for other, similarity, _ in rows)
        assert all(a[1] >= b[1] for a, b in zip(rows, rows[1:]))
    total = sum(sum(sorted(o.values(), reverse=True)[:best]) for o in exact.values())
    assert sum(r.similarity for r in found) >= reached * total


def by_place(groups):
    return {(g.source_partition, g.source_offset): (g.group_partition, g.group_offset) for g in groups.collect()}


def test_odd_postings(spark):
    columns = "source_partition int, source_offset long, Title string, Description string, title_cleaned string, company_name string, primary_location string"
    rows = [(0, n, "Kế toán", "sổ sách", None, None, None) for n in range(40)]  # made up: one description in many reposts
    rows += [(1, 0, "KẾ TOÁN", "Sổ sách", None, None, None), (1, 1, "Lái xe", None, None, None, None), (1, 2, "xe", "", None, None, None)]
    rows += [(2, 0, None, None, None, None, None), (2, 1, "phi công", "", None, None, None), (2, 2, "kế", None, None, None, None)]
    postings = spark.createDataFrame(rows, columns)
    groups = {(p, n): (0, 0) if p == 0 else (p, n) for p, n, *_ in rows}
    check(related_postings(postings, best=3).collect(), plain_similarities(postings.collect(), groups), best=3, reached=1 - 1e-9)
    assert related_postings(postings.limit(0)).collect() == []
    assert related_postings(postings.limit(1)).collect() == []


def test_terms_travel_in_few_bytes():
    """Term names are packed before postings are laid out in several orders, and come back whole."""
    names = [[(n << 32) + n % 3 + 1 for n in range(first, 4000, 37)] for first in range(50)] + [[]]
    packed = related._pack(pa.array(names, pa.list_(pa.int64())))
    assert [list(found) for found in related._unpack(packed)] == names
    assert sum(map(len, packed.to_pylist())) < 2 * sum(map(len, names))
