"""Fields and links of hand-written posting pages, and merging them into the stored sheet."""

from __future__ import annotations

import datetime as dt

import pytest

from jobsmith.operators.merge import merge_keep_first
from jobsmith.operators.pages import extract_postings
from jobsmith.schemas import POSTING_FIELDS

AT = dt.datetime(2024, 3, 1)
BOX = "<div class='x box-header'><h2> Kế &amp; toán<br>trưởng </h2>{items}</div><h2>not this</h2>"
INFO = "<div class='box-job-info'><div>Mô tả</div><script>hidden</script><!-- no -->A&nbsp;B</div><div class='box-job-info'>second</div>"


def item(text: str) -> str:
    return f"<div class='box-item-header'><span>{text}</span></div>"


PAGES = {
    "whole": (200, BOX.format(items=item("10 triệu") + item("Hà Nội") + item("2 năm")) + INFO),
    "blank and extra items": (200, BOX.format(items=item(" ") + item("10 triệu") + item("") + item("Huế") + item("1 năm") + item("more")) + INFO),
    "few items": (200, BOX.format(items=item("10 triệu")) + INFO),
    "items outside the box": (200, BOX.format(items="") + item("10 triệu") + INFO),
    "no title": (200, "<div class='box-header'>" + item("10 triệu") + "</div>" + INFO),
    "title outside the box": (200, "<h2>Kế toán</h2><div class='box-header'></div>" + INFO),
    "no details": (200, BOX.format(items=item("10 triệu"))),
    "gone": (404, BOX.format(items="") + INFO),
    "failed": (503, None),
    "empty": (200, ""),
}
HEADERS = {
    "whole": ("10 triệu", "Hà Nội", "2 năm"),
    "blank and extra items": ("10 triệu", "Huế", "1 năm"),
    "few items": ("10 triệu", "", ""),
    "items outside the box": ("", "", ""),
}


def test_fields_of_whole_pages(spark):
    rows = [(n, url, AT, status, html) for n, (url, (status, html)) in enumerate(PAGES.items())]
    found = extract_postings(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")).collect()
    assert {r.url: (r.Salary, r.Location, r.Experience) for r in found} == HEADERS
    assert {r.Title for r in found} == {"Kế & toán\ntrưởng"}
    assert {r.Description for r in found} == {"Mô tả\nA\xa0B"}


@pytest.fixture
def sheets(spark):
    def make(stored, new):
        texts = ", ".join(f"{f} string" for f in POSTING_FIELDS)
        rows = [[(n, url, title, None, None, None, None) for n, (url, title) in enumerate(part)] for part in (stored, new)]
        old = spark.createDataFrame(rows[0], f"seq long, url string, {texts}")
        return old, spark.createDataFrame([(*r[:2], AT - dt.timedelta(days=r[0]), *r[2:]) for r in rows[1]], f"page_id long, url string, fetched_at timestamp, {texts}")

    return make


def test_stored_rows_win_over_new_ones(sheets):
    stored, new = sheets([("a", "a0"), ("a", "a1"), (None, "n0")], [("a", "a2"), ("b", "b0"), ("b", "b1"), (None, "n1")])
    found = {(r.url, r.Title, r.origin) for r in merge_keep_first(stored, new).collect()}
    assert found == {("a", "a0", "stored"), (None, "n0", "stored"), ("b", "b1", "new")}  # b1 was fetched before b0


def test_an_empty_sheet_takes_every_new_row(sheets):
    stored, new = sheets([], [("b", "b0"), ("b", "b1"), (None, "n1"), (None, "n2")])
    assert sorted(r.Title for r in merge_keep_first(stored, new).collect()) == ["b0", "b1", "n1", "n2"]
