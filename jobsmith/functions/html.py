"""Extracting posting fields and links from stored HTML pages.

Spark has no HTML parser, and regular expressions cannot balance nested
``div`` elements, so this is the one Python step of the engine: a vectorised
(Arrow-batched) UDF that runs the standard library's ``html.parser``
over each page in the executors.  It returns one struct per page and is
marked non-deterministic so the optimiser never evaluates it twice when a
filter on its output is pushed down.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Executors may not have this package installed; ship these functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("has_header_box", T.BooleanType()),
        T.StructField("headers", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
        T.StructField("links", T.ArrayType(T.StringType())),
        T.StructField("job_links", T.ArrayType(T.StringType())),
    ]
)

# Parsed pages turned into Arrow data at a time, so that a task's memory doesn't grow with its batches.
PAGES_AT_A_TIME = 100
# Parsed pages handed back to Spark at a time; a batch of pages never has all its results in memory.
PAGES_PER_ANSWER = 1000

# Elements that never have content or an end tag.
VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose start and end break a line of visible text.
BLOCK = frozenset(
    (
        "address article aside blockquote dd details div dl dt fieldset figcaption figure footer "
        "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table tbody thead tfoot "
        "tr td th ul"
    ).split()
)
HIDDEN = frozenset(("script", "style", "template", "noscript"))


def _classes(attrs) -> set[str]:
    for k, v in attrs:
        if k == "class" and v:
            return set(v.split())
    return set()


class PostingPageParser(HTMLParser):
    """One pass over a page, tracking open elements to know where boxes end."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.stack: list[tuple[str, tuple[str, ...]]] = []
        self.header_box_seen = False
        self.title_seen = False
        self.info_seen = False
        self.title: list[str] | None = None
        self.headers: list[list[str]] = []
        self.description: list[str] | None = None
        self.links: list[str] = []
        self.job_links: list[str] = []
        self.active: dict[str, int] = {}
        self.hidden = 0

    def _open(self, tag, roles):
        self.stack.append((tag, roles))
        for r in roles:
            self.active[r] = self.active.get(r, 0) + 1
        if tag in HIDDEN:
            self.hidden += 1

    def _close_top(self):
        tag, roles = self.stack.pop()
        for r in roles:
            self.active[r] -= 1
        if tag in HIDDEN:
            self.hidden -= 1
        return tag

    def _emit(self, text):
        if self.hidden:
            return
        if self.active.get("title"):
            self.title.append(text)
        if self.active.get("header"):
            self.headers[-1].append(text)
        if self.active.get("info"):
            self.description.append(text)

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            href = dict(attrs).get("href")
            if href is not None:
                self.links.append(href)
                if "job-link" in _classes(attrs):
                    self.job_links.append(href)
        if tag in BLOCK or tag == "br":
            self._emit("\n")
        if tag in VOID:
            return
        roles = []
        cls = _classes(attrs) if tag == "div" else set()
        if tag == "div" and "box-header" in cls and not self.header_box_seen:
            self.header_box_seen = True
            roles.append("box")
        if tag == "h2" and self.active.get("box") and not self.title_seen:
            self.title_seen = True
            self.title = []
            roles.append("title")
        if tag == "div" and "box-item-header" in cls and self.active.get("box"):
            self.headers.append([])
            roles.append("header")
        if tag == "div" and "box-job-info" in cls and not self.info_seen:
            self.info_seen = True
            self.description = []
            roles.append("info")
        self._open(tag, tuple(roles))

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack and self.stack[-1][0] == tag:
            self._close_top()

    def handle_endtag(self, tag):
        if tag in BLOCK:
            self._emit("\n")
        if not any(t == tag for t, _ in self.stack):
            return
        while self.stack and self._close_top() != tag:
            pass

    def handle_data(self, data):
        self._emit(data)

    def result(self):
        def text(parts):
            return None if parts is None else "".join(parts).strip()

        return {
            "title": text(self.title),
            "has_header_box": self.header_box_seen,
            "headers": [text(h) for h in self.headers],
            "description": text(self.description),
            "links": self.links,
            "job_links": self.job_links,
        }


def parse_page(html: str | None) -> dict | None:
    """Fields and links of one page; None for a NULL page."""
    if html is None:
        return None
    parser = PostingPageParser()
    parser.feed(html)
    parser.close()
    return parser.result()


def _parse_pages(html: pa.Array) -> pa.Array:
    """The parser's struct for every page; a few pages at a time are held as Python objects."""
    pa.default_memory_pool().release_unused()  # what earlier pages left would add up
    parsed = []
    for at in range(0, max(len(html), 1), PAGES_AT_A_TIME):
        rows = [parse_page(page.as_py()) or {} for page in html.slice(at, PAGES_AT_A_TIME)]
        parsed.append(pa.array(rows, to_arrow_type(PAGE_SCHEMA)))
    return pa.concat_arrays(parsed)


def _parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The parser's structs of all batches, handed on before the rest of a batch is parsed."""
    for html in batches:
        for at in range(0, len(html), PAGES_PER_ANSWER):
            yield _parse_pages(html.slice(at, PAGES_PER_ANSWER))


def page_fields(html: Column) -> Column:
    """Struct of title, header box flag, header texts, description, links and job links."""
    return F.arrow_udf(_parse_batches, PAGE_SCHEMA).asNondeterministic()(html)


class _SpanFinder(HTMLParser):
    """Finds where the inner HTML of the first span with an id starts and ends."""

    def __init__(self, html: str, span_id: str):
        super().__init__(convert_charrefs=True)
        self.html, self.span_id = html, span_id
        self.start = self.end = None
        self.depth = 0
        self.feed(html)
        self.close()

    def _position(self) -> int:
        line, column = self.getpos()
        at = 0
        for _ in range(line - 1):
            at = self.html.index("\n", at) + 1
        return at + column

    def handle_starttag(self, tag, attrs):
        if tag != "span" or self.end is not None:
            return
        if self.start is not None:
            self.depth += 1
        elif dict(attrs).get("id") == self.span_id:
            self.start = self._position() + len(self.get_starttag_text())

    def handle_endtag(self, tag):
        if tag != "span" or self.start is None or self.end is not None:
            return
        if self.depth:
            self.depth -= 1
        else:
            self.end = self._position()


def inner_span(html: str | None, span_id: str) -> str | None:
    """Inner HTML of the first span with the id, up to the page's end if never closed; None without one."""
    if html is None or span_id not in html:
        return None
    found = _SpanFinder(html, span_id)
    return None if found.start is None else html[found.start : found.end]


def span_html(html: Column, span_id: str) -> Column:
    """Inner HTML of each page's first span with the id."""

    def spans(pages: pd.Series) -> pd.Series:
        return pd.Series([inner_span(page, span_id) for page in pages], dtype=object)

    return F.pandas_udf(spans, returnType="string")(html)
