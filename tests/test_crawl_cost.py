"""The crawl cost report against a plain count, on the stored tables."""

from __future__ import annotations

import os

import pytest

from jobsmith.operators.crawl_cost import crawl_cost
from jobsmith.plans import crawl_jobs
from jobsmith.sources.tables import read_table


def plain_cost(pages, stats, extracted, prefix):
    before, out = {}, {}
    for p in sorted(pages, key=lambda p: (p.fetched_at, p.page_id)):
        same = p.status == 200 and p.url in before and before[p.url] == p.html
        if p.status == 200:
            before[p.url] = p.html
        latency, size = stats.get(p.page_id, (None, None))
        day = out.setdefault((p.fetched_at.date(), "posting" if p.url.startswith(prefix) else "other"), [0] * 7)
        row = (1, p.page_id in extracted, latency is None or size is None, latency or 0, size or 0, same, (size or 0) * same)
        for i, n in enumerate(row):
            day[i] += n
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_crawl_cost_report(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    pages, stats = (read_table(spark, path, t) for t in ("crawl_pages", "fetch_stats"))
    extracted = {r.page_id for r in crawl_jobs.crawl_extract_postings(spark, path).collect()}
    prefix = "https://tuyendung.example/viec-lam/"
    expected = plain_cost(pages.collect(), {s.page_id: (s.latency_ms, s.response_bytes) for s in stats.collect()}, extracted, prefix)
    found = crawl_cost(pages, stats, prefix, slices=7).collect()
    assert {(r.fetch_date, r.kind): list(r)[2:] for r in found} == expected
    assert sum(r.unchanged for r in found) > 0
