"""The listing frontier of made-up seeds and first pages."""

import datetime as dt

import pytest

from jobsmith.functions.html import inner_span
from jobsmith.operators.pages import LISTING_TEMPLATE, expand_frontier

SPAN = '<span id="job-listing-paginate-text">1 /&nbsp;{}</span>'
ID = "job-listing-paginate-text"


def frontier_size(spark, fetches):
    url = LISTING_TEMPLATE.format(r="1", b="2", page_number=1)
    rows = [(i, url, dt.datetime(2024, 3, 1 + i), status, html) for i, (status, html) in enumerate(fetches)]
    pages = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, status int, html string")
    seeds = spark.createDataFrame([("1", "2", True), ("3", "4", False)], "r string, b string, active boolean")
    return expand_frontier(seeds, pages).count()


@pytest.mark.parametrize(
    "fetches, pages",
    [
        ([(200, SPAN.format(3)), (200, SPAN.format(5)), (503, None)], 5),
        ([(200, SPAN.format(3)), (200, None)], 200),
        ([(200, "<!-- " + SPAN.format(3) + " -->\n" + SPAN.format(4))], 4),
        ([(200, SPAN.format(3).replace("id=", "data-id=") + SPAN.format(6))], 6),
        ([(200, f'<p>\n<span id="{ID}"><span>1</span> /&nbsp;7</span>')], 7),
        ([(200, SPAN.format(0))], 0),
        ([(200, SPAN.format(25_001))], 25_001),
        ([(200, SPAN.format(99999999999))], 200),
        ([], 200),
    ],
)
def test_page_count_comes_from_the_latest_good_fetch(spark, fetches, pages):
    assert frontier_size(spark, fetches) == pages


def test_inner_span_keeps_the_markup():
    assert inner_span(f'a\n<b>\n<span class="x" id={ID}>1 <i>/&nbsp;2</i></span> rest', ID) == "1 <i>/&nbsp;2</i>"
    assert inner_span(f"<span id={ID}>open", ID) == "open"
    assert inner_span(f"<p>{ID}</p>", ID) is None
    assert inner_span(None, ID) is None
