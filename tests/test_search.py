"""Posting search against scores computed posting by posting."""

from __future__ import annotations

import math
import re
import unicodedata

from jobsmith.operators.search import search_postings
from jobsmith.plans import common, postings_reports


def terms(text):
    parts = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (text or "").lower())
    return parts.split()


def plain_search(postings, searches, best):
    texts = {(p.source_partition, p.source_offset): terms(p.Title) + terms(p.Description) for p in postings}
    mean = sum(map(len, texts.values())) / len(texts)
    out = {}
    for search in searches:
        scores = {}
        for term in set(terms(search)):
            holders = sum(term in words for words in texts.values())
            rarity = math.log(1 + (len(texts) - holders + 0.5) / (holders + 0.5))
            for place, words in texts.items():
                if f := words.count(term):
                    scores[place] = scores.get(place, 0) + rarity * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * len(words) / mean))
        ranked = sorted((-round(s, 6), place) for place, s in scores.items())[:best]
        out |= {(search, n + 1): (*place, -s) for n, (s, place) in enumerate(ranked)}
    return out


def test_search_by_category(spark, medium):
    postings = common.distinct(spark, medium).collect()
    searches = {r.category for r in common.read_table(spark, medium, "crawl_seeds").collect()} - {None}
    found = postings_reports.posting_search(spark, medium).collect()
    expected = plain_search(postings, searches, 10)
    got = {(r.search, r["rank"]): (r.source_partition, r.source_offset, r.score) for r in found}
    assert got.keys() == expected.keys()
    assert all(abs(got[k][2] - expected[k][2]) < 2e-6 for k in got)
    assert sum(got[k][:2] != expected[k][:2] for k in got) <= 2  # a rounded score may fall to either side


def test_odd_texts_and_searches(spark):
    rows = [(0, 1, "Kế toán", None), (0, 2, None, None), (1, 0, "KẾ TOÁN kế", "sổ sách"), (1, 1, "Lái xe", "ke toan")]  # made up
    postings = spark.createDataFrame(rows, "source_partition int, source_offset long, Title string, Description string")
    searches = spark.createDataFrame([("kế toán",), ("Kế  Toán",), (None,), ("",), ("phi công",)], "search string")
    found = search_postings(postings, searches, best=1).collect()
    assert sorted((r.search, r["rank"], r.source_partition, r.source_offset) for r in found) == [("Kế  Toán", 1, 0, 1), ("kế toán", 1, 0, 1)]
    assert search_postings(postings.limit(0), searches).collect() == []
    assert re.match(r"\d", str(found[0].score))
