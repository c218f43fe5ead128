"""Parsing pages in batches of any size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from jobsmith.functions import html

# Made up: a posting page with a long description and many links.
PAGE = (
    "<div class='box-header'><h2>Title {n}</h2></div><div class='box-job-info'>" + "word {n} " * 200 + "</div>"
    + "<a href='https://example.test/{n}'>x</a>" * 20
)


def test_memory_does_not_follow_the_batch():
    def peak(pages: int) -> int:
        batch = pa.array([PAGE.replace("{n}", str(n)) for n in range(pages)])
        tracemalloc.start()
        try:
            html._parse_pages(batch)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(2000) < 2 * peak(200)


def test_rows_stay_in_place(spark):
    pages = [(n, None if n % 7 == 0 else PAGE.replace("{n}", str(n))) for n in range(250)]
    rows = spark.createDataFrame(pages, "n int, html string").coalesce(1).select("n", html.page_fields("html").alias("page")).collect()
    assert {r.n: r.page.title for r in rows} == {n: page and f"Title {n}" for n, page in pages}


def test_results_are_handed_on_before_the_batch_is_done():
    def held(pages: int) -> int:
        batch = pa.array([PAGE.replace("{n}", str(n)) for n in range(pages)])
        before = pa.total_allocated_bytes()
        return max(pa.total_allocated_bytes() - before for _ in html._parse_batches(iter([batch])))

    assert held(6000) < 3 * held(1000)


def test_rows_stay_in_place_over_several_answers(spark):
    page = F.concat(F.lit("<div class='box-header'><h2>Title "), "id", F.lit("</h2></div>"))
    rows = spark.range(0, 2 * html.PAGES_PER_ANSWER + 7, numPartitions=1).select("id", html.page_fields(page)["title"].alias("title"))
    assert rows.filter(F.col("title") != F.concat(F.lit("Title "), "id")).isEmpty()
    assert rows.count() == 2 * html.PAGES_PER_ANSWER + 7
