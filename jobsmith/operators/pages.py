"""Crawl stages over stored page fetches: frontier, extraction, links and coverage.

The crawler's browser work is replaced by a table of stored fetches
(``page_id, url, fetched_at, status, html``).  Listing-page counts,
posting fields and links come from the HTML parser.  Seeds are a small
configuration table, but no join here forces a broadcast: adaptive execution
picks one from measured sizes.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.functions import fields as R
from jobsmith.functions.html import page_fields, span_html
from jobsmith.functions.time import utc_date
from jobsmith.rules import DEFAULT_RULES, Rules
from jobsmith.schemas import POSTING_FIELDS

LISTING_TEMPLATE = "https://tuyendung.example/viec-lam-c{r}c{b}?page={page_number}&category_family={r}~{b}&sort=new"
POSTING_PREFIX = "https://tuyendung.example/viec-lam/"
DEFAULT_PAGE_COUNT = 200
PAGE_BLOCK = 10_000

# Id of the span that states the page count.
PAGINATE_SPAN = "job-listing-paginate-text"
PAGE_COUNT = r"/&nbsp;\s*(\d+)"


def fill_template(template: str, r: Column, b: Column, page_number: Column) -> Column:
    """The template with {r}, {b} and {page_number} replaced by column values."""
    parts = re.split(r"(\{r\}|\{b\}|\{page_number\})", template)
    values = {"{r}": r, "{b}": b, "{page_number}": page_number.cast("string")}
    return F.concat(*[values[p] if p in values else F.lit(p) for p in parts if p != ""])


def template_regex(template: str) -> tuple[str, dict[str, int]]:
    """A Java regex matching filled templates, and the group number of each placeholder.

    A placeholder's first appearance captures it; later ones must repeat it.
    The page number must be a positive integer without leading zeros.
    """
    out, groups = [], {}
    for p in re.split(r"(\{r\}|\{b\}|\{page_number\})", template):
        if p in ("{r}", "{b}", "{page_number}"):
            if p in groups:
                out.append(f"\\{groups[p]}")
            else:
                groups[p] = len(groups) + 1
                out.append("([1-9][0-9]*)" if p == "{page_number}" else "(.+)")
        elif p:
            out.append("\\Q" + p + "\\E")
    return "^" + "".join(out) + "$", groups


def page_count(html: Column, default: int = DEFAULT_PAGE_COUNT) -> Column:
    """Page count from the pagination span; the default when it or its number is missing."""
    digits = F.regexp_extract(span_html(html, PAGINATE_SPAN), PAGE_COUNT, 1)
    return F.coalesce(digits.try_cast("int"), F.lit(default))


def ok_pages(pages: DataFrame) -> DataFrame:
    return pages.filter((F.col("status") == 200) & F.col("html").isNotNull())


def latest_fetch(pages: DataFrame, by: tuple[str, ...] = ("url",), cols: tuple[str, ...] = ()) -> DataFrame:
    """Latest row per key by fetched_at, then highest page_id; a partial aggregate."""
    order = F.struct(F.col("fetched_at"), F.col("page_id"))
    payload = F.struct(*[F.col(c) for c in ("page_id", "fetched_at", *cols)])
    agg = pages.groupBy(*by).agg(F.max_by(payload, order).alias("_last"), F.count(F.lit(1)).alias("fetches"))
    return agg.select(*by, "_last.*", "fetches")


def expand_frontier(
    seeds: DataFrame, pages: DataFrame, template: str = LISTING_TEMPLATE, default: int = DEFAULT_PAGE_COUNT
) -> DataFrame:
    """One listing URL per active seed and page 1..count, count read from page 1."""
    active = seeds.filter(F.col("active")).select("r", "b")
    first_url = fill_template(template, F.col("r"), F.col("b"), F.lit(1))
    wanted = active.withColumn("_url", first_url)
    # Only fetches of the seeds' first pages are grouped, never the whole crawl.
    candidates = pages.filter(F.col("status") == 200).join(wanted.select("_url"), F.col("url") == F.col("_url"), "left_semi")
    fetched = latest_fetch(candidates.select("url", "page_id", "fetched_at", "html"), cols=("html",))
    counts = wanted.join(fetched, wanted["_url"] == fetched["url"], "left").select(
        "r", "b", page_count(F.col("html"), default).alias("_n")
    )
    # Numbered in blocks, so that a count near the int limit never becomes one array.
    last = F.col("_n").cast("long")
    blocks = counts.filter("_n >= 1").select(
        "r", "b", last.alias("_last"), F.explode(F.sequence(F.lit(1).cast("long"), last, F.lit(PAGE_BLOCK).cast("long"))).alias("_from")
    )
    pages_of_block = F.sequence("_from", F.least(F.col("_from") + PAGE_BLOCK - 1, "_last"))
    rows = blocks.select("r", "b", F.explode(pages_of_block).alias("_number")).withColumn(
        "page_number", F.col("_number").cast("int")
    )
    return rows.select("r", "b", "page_number", fill_template(template, F.col("r"), F.col("b"), F.col("page_number")).alias("url"))


def header_slot(headers: Column, i: int) -> Column:
    non_blank = F.filter(headers, lambda h: h != "")
    return F.coalesce(F.get(non_blank, i), F.lit(""))


def parsed_pages(pages: DataFrame) -> DataFrame:
    """Status-200 fetches with the parser's struct in ``_doc``."""
    return ok_pages(pages).withColumn("_doc", page_fields(F.col("html")))


def extract_postings(pages: DataFrame) -> DataFrame:
    """Posting fields of pages with a header box holding an h2 and a detail box."""
    doc = parsed_pages(pages)
    kept = doc.filter(F.col("_doc.title").isNotNull() & F.col("_doc.description").isNotNull())
    h = F.col("_doc.headers")
    return kept.select(
        "page_id",
        "url",
        "fetched_at",
        F.col("_doc.title").alias("Title"),
        header_slot(h, 0).alias("Salary"),
        header_slot(h, 1).alias("Location"),
        header_slot(h, 2).alias("Experience"),
        F.col("_doc.description").alias("Description"),
    )


def coverage_gaps(frontier: DataFrame, pages: DataFrame) -> DataFrame:
    fetched = pages.filter(F.col("status") == 200).select(F.col("url").alias("_u")).distinct()
    return frontier.join(fetched, frontier["url"] == fetched["_u"], "left_anti")


def link_edges(pages: DataFrame) -> DataFrame:
    """Distinct (src, dst) for every http(s) href in a status-200 fetch of src."""
    doc = parsed_pages(pages).select(F.col("url").alias("src"), F.explode(F.col("_doc.links")).alias("dst"))
    return doc.filter(F.col("dst").startswith("http://") | F.col("dst").startswith("https://")).distinct()


def page_yield(pages: DataFrame, prefix: str = POSTING_PREFIX) -> DataFrame:
    posting = pages.filter(F.col("url").startswith(prefix))
    ok = (F.col("status") == 200) & F.col("html").isNotNull()
    doc = posting.withColumn("_doc", page_fields(F.when(ok, F.col("html"))))
    kept = ok & F.col("_doc.title").isNotNull() & F.col("_doc.description").isNotNull()
    daily = doc.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.coalesce(kept, F.lit(False))).alias("extracted"),
    )
    return daily.withColumn("dropped", F.col("ok") - F.col("extracted"))


def latest_snapshot(pages: DataFrame) -> DataFrame:
    return latest_fetch(pages.select("url", "page_id", "fetched_at", "status"), cols=("status",)).select(
        "url", "page_id", "fetched_at", "status", "fetches"
    )


def listing_job_links(seeds: DataFrame, pages: DataFrame, template: str = LISTING_TEMPLATE) -> DataFrame:
    """(category, url) for every job-link href on a status-200 listing page of a seed."""
    pattern, groups = template_regex(template)
    listing = ok_pages(pages).select(
        F.regexp_extract("url", pattern, groups["{r}"]).alias("r"),
        F.regexp_extract("url", pattern, groups["{b}"]).alias("b"),
        "html",
    ).filter(F.col("r") != "")
    linked = listing.join(seeds.select("r", "b", "category"), ["r", "b"]).select(
        "category", F.explode(page_fields(F.col("html")).getField("job_links")).alias("url")
    )
    return linked.distinct()


def salary_fields(salary: Column, rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    cleaned = R.squish(salary)
    lo = R.salary_min(cleaned, rules)
    hi = R.salary_max(cleaned, lo, rules)
    neg = R.is_negotiable(cleaned, rules)
    return {
        "salary_min": lo,
        "salary_max": hi,
        "salary_average": R.salary_average(lo, hi),
        "salary_category": R.salary_category(neg, lo, hi, rules),
    }


def category_salary_stats(seeds: DataFrame, pages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    links = listing_job_links(seeds, pages)
    extracted = extract_postings(pages)
    latest = latest_fetch(extracted, cols=("Salary",)).select("url", "Salary")
    avg = salary_fields(F.col("Salary"), rules)["salary_average"]
    salaries = latest.select(F.col("url").alias("_u"), avg.alias("salary_average"))
    joined = links.join(salaries, links["url"] == salaries["_u"])
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_average").alias("with_salary"),
        F.avg("salary_average").alias("avg_salary"),
    )


def refetch_drift(extracted: DataFrame, fields: tuple[str, ...] = POSTING_FIELDS) -> DataFrame:
    """Posting fields whose extracted value differs between fetches of the same URL.

    One row per URL and field that took at least two values (NULL counting as
    a value) over the URL's kept fetches, with the number of fetches and of
    values, and the first and last value by fetch time.  A single grouped
    aggregate covers all fields; values are compared by a 64-bit digest, so
    long descriptions are not shuffled for the distinct count, and the
    aggregate combines map-side, so a URL fetched very often is folded before
    the shuffle.
    """
    order = F.struct(F.col("fetched_at"), F.col("page_id"))

    def digest(f: str) -> Column:
        return F.xxhash64(F.col(f).isNull(), F.coalesce(F.col(f), F.lit("")))

    aggs = []
    for f in fields:
        aggs += [
            F.count_distinct(digest(f)).alias(f"_n_{f}"),
            F.min_by(F.col(f), order).alias(f"_first_{f}"),
            F.max_by(F.col(f), order).alias(f"_last_{f}"),
        ]
    per_url = extracted.groupBy("url").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
        *aggs,
    )
    per_field = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"_n_{f}").alias("values"),
                F.col(f"_first_{f}").alias("first_value"),
                F.col(f"_last_{f}").alias("last_value"),
            )
            for f in fields
        ]
    )
    return (
        per_url.select("url", "fetches", "first_fetched", "last_fetched", F.inline(per_field))
        .filter(F.col("values") >= 2)
        .select("url", "field", "fetches", "values", "first_value", "last_value", "first_fetched", "last_fetched")
    )
