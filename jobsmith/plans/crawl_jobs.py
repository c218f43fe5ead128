"""Crawl-side jobs: frontier, extraction, archive, sheet merge, publishing and link reach."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsmith.operators import lifecycle
from jobsmith.operators import pages as G
from jobsmith.operators.crawl_cost import crawl_cost
from jobsmith.operators.graph import reachable
from jobsmith.operators.history import version_history
from jobsmith.operators.merge import append_rows, merge_keep_first
from jobsmith.operators.messages import decode_messages, encode_messages, never_sent
from jobsmith.operators.rebalance import spread_evenly
from jobsmith.plans import common as C
from jobsmith.schemas import POSTING_FIELDS
from jobsmith.session import run_folder
from jobsmith.sources import archive as A
from jobsmith.sources.sinks import TopicSink, publish
from jobsmith.sources.tables import read_table, store

log = logging.getLogger(__name__)


def _pages(spark, data_dir):
    return read_table(spark, data_dir, C.CRAWL_PAGES)


def crawl_listing_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing-page URLs of every active seed, sized from its stored first page."""
    return G.expand_frontier(read_table(spark, data_dir, C.CRAWL_SEEDS), _pages(spark, data_dir))


def crawl_extract_postings(spark, data_dir):
    """Raw posting fields of stored posting pages that have a title and a detail box."""
    return G.extract_postings(_pages(spark, data_dir))


def crawl_coverage_gaps(spark, data_dir):
    """Frontier URLs without a successful fetch."""
    return G.coverage_gaps(crawl_listing_frontier(spark, data_dir), _pages(spark, data_dir))


def crawl_link_reachability(spark, data_dir):
    """Every URL reachable from the frontier through stored links, with its least hops."""
    pages = _pages(spark, data_dir)
    start = crawl_listing_frontier(spark, data_dir).select("url").distinct()
    reached = reachable(spark, start, G.link_edges(pages))
    fetched = pages.filter(F.col("status") == 200).select(F.col("url").alias("_u")).distinct()
    return reached.join(fetched, reached["url"] == fetched["_u"], "left").select(
        "url", "hops", F.col("_u").isNotNull().alias("fetched")
    )


def posting_page_yield(spark, data_dir, prefix: str = G.POSTING_PREFIX):
    """Daily posting pages fetched, fetched successfully and kept by extraction."""
    return G.page_yield(_pages(spark, data_dir), prefix)


def latest_page_snapshot(spark, data_dir):
    """The latest fetch of every URL and how many fetches it had."""
    return G.latest_snapshot(_pages(spark, data_dir))


def crawl_refetch_drift(spark, data_dir):
    """Posting fields that change between kept fetches of the same page URL, to tune re-crawl frequency."""
    return G.refetch_drift(G.extract_postings(_pages(spark, data_dir)))


def crawl_cost_report(spark, data_dir, prefix: str = G.POSTING_PREFIX):
    """Daily time and traffic of the crawl, and how much of it fetched pages that had not changed."""
    return crawl_cost(_pages(spark, data_dir), read_table(spark, data_dir, C.FETCH_STATS), prefix)


def posting_version_history(spark, data_dir, out: str | None = None):
    """Every version of each stored posting with the time it was valid, written as a table."""
    history = version_history(read_table(spark, data_dir, C.POSTING_SHEET))
    return store(history, out or run_folder(spark, "posting_versions"))


def withdrawn_postings(spark, data_dir, prefix: str = G.POSTING_PREFIX):
    """Postings that the site has taken down, and how often the topic still advertised them."""
    landed = C.decoded_landed(spark, data_dir)
    return lifecycle.withdrawn_postings(_pages(spark, data_dir), read_table(spark, data_dir, C.POSTING_SHEET), landed, prefix)


def posting_journey(spark, data_dir, prefix: str = G.POSTING_PREFIX):
    """When each posting address reached every stage from listing link to topic, and the first stage it missed."""
    landed = C.decoded_landed(spark, data_dir)
    return lifecycle.posting_journey(_pages(spark, data_dir), read_table(spark, data_dir, C.POSTING_SHEET), landed, prefix)


def category_salary_stats(spark, data_dir):
    """Salary statistics per crawler category through listing links to extracted postings."""
    return G.category_salary_stats(read_table(spark, data_dir, C.CRAWL_SEEDS), _pages(spark, data_dir))


def read_posting_archive(spark, data_dir, report: str | None = None):
    """Rows of the stored JSON archive files.

    The names of corrupt files are written, all of them, as a Parquet report
    (a new folder under the shared root unless ``report`` is given) and the log
    says how many there are and where; the files themselves are left in place.
    """
    files = A.read_archive_table(spark, data_dir, C.ARCHIVE_FILES)
    report = report or run_folder(spark, "corrupt_archive_files")
    A.corrupt_files(files).write.mode("errorifexists").parquet(report)
    bad = spark.read.parquet(report).count()
    if bad:
        log.warning("%d corrupt archive files left in place; their names are in %s", bad, report)
    return A.parse_archive(files)


def archive_postings(spark, data_dir, folder: str | None = None):
    """Append newly extracted postings to the archive as JSON Lines and read it all back."""
    folder = folder or run_folder(spark, "posting_archive")
    new = G.extract_postings(_pages(spark, data_dir)).select(*POSTING_FIELDS)
    A.append_archive(new, folder)
    stored = read_posting_archive(spark, data_dir).select(*POSTING_FIELDS)
    return append_rows(stored, A.read_appended(spark, folder))


def merge_postings_keep_first(spark, data_dir, out: str | None = None):
    """Merge extracted postings into the stored sheet, stored rows winning; written to a new folder."""
    out = out or run_folder(spark, "merged_sheet")
    stored = read_table(spark, data_dir, C.POSTING_SHEET)
    merged = merge_keep_first(stored, G.extract_postings(_pages(spark, data_dir)))
    merged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def crawl_to_topic(spark, data_dir, sink: TopicSink | None = None):
    """Extract, merge into the sheet, and publish postings new to the sheet."""
    merged = merge_postings_keep_first(spark, data_dir)
    new = merged.filter(F.col("origin") == "new")
    sink = sink or TopicSink(folder=run_folder(spark, "crawl_envelopes"))
    result = publish(encode_messages(new, keep=("url",)), sink)
    log.info("crawl_to_topic sent: successful=%d failed=%d total=%d", result.successful, result.failed, result.total)
    return result.sent.select("url", "key", "value")


def archive_to_topic(spark, data_dir, sink: TopicSink | None = None):
    """Publish the archived postings that never reached the topic; a second run sends only what is still missing."""
    archived = read_posting_archive(spark, data_dir)
    landed = decode_messages(read_table(spark, data_dir, C.JOB_MESSAGES))
    sink = sink or TopicSink(folder=run_folder(spark, "archive_envelopes"))
    result = publish(encode_messages(never_sent(archived, landed), keep=POSTING_FIELDS), sink)
    log.info("archive_to_topic: successful=%d failed=%d total=%d", result.successful, result.failed, result.total)
    return result.sent.select(*POSTING_FIELDS, "key", "value")


def rebalance_topic(spark, data_dir, partitions: int = 6, sink: TopicSink | None = None):
    """Publish the postings topic anew, its postings spread evenly over the partitions."""
    sink = sink or TopicSink(topic="jobs_topic_even", folder=run_folder(spark, "even_envelopes"))
    spread = spread_evenly(read_table(spark, data_dir, C.JOB_MESSAGES), partitions)
    sent = publish(spread, sink, max_value_bytes=None).sent
    return sent.select(
        F.col("source_topic").alias("topic"), F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.col("partition").alias("new_partition"), F.col("offset").alias("new_offset"),
    )


def publish_postings(spark, data_dir, sink: TopicSink | None = None):
    """Publish every stored posting as a keyed JSON envelope and tally the batch."""
    sheet = read_table(spark, data_dir, C.POSTING_SHEET)
    sink = sink or TopicSink(folder=run_folder(spark, "sheet_envelopes"))
    result = publish(encode_messages(sheet, keep=("seq",)), sink)
    log.info("publish_postings: successful=%d failed=%d total=%d", result.successful, result.failed, result.total)
    return result.sent.select("seq", "key", "value")
