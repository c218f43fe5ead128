"""Following posting addresses from the site to the topic, and those that the site has taken down.

A message belongs to an address when its five fields equal those of a stored
posting of that address.  Both sides are compared by a digest, so texts stay where
they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsmith.functions.html import page_fields
from jobsmith.operators.messages import content_digest, has_content

STAGES = ("linked", "fetched", "extracted", "stored", "published")


def _contents(sheet: DataFrame, prefix: str) -> DataFrame:
    """(url, content) of every different stored posting under the prefix that has any field."""
    return sheet.filter(F.col("url").startswith(prefix) & has_content()).select("url", content_digest().alias("content")).distinct()


def withdrawn_postings(pages: DataFrame, sheet: DataFrame, landed: DataFrame, prefix: str) -> DataFrame:
    """Addresses whose last telling fetch found the page gone.

    A fetch tells something if its status is 200 (there) or 404 (gone).  Each row
    has the last fetch that found the page (``last_there``), the first after it
    that did not (``gone_at``), the messages of the posting sent later than that
    and the time of its last message.  ``landed`` are decoded envelopes; those
    that landed twice count once.
    """
    order = F.struct("fetched_at", "page_id")
    there = F.col("status") == 200
    told = pages.filter(F.col("url").startswith(prefix) & F.col("status").isin(200, 404)).select("url", "status", "fetched_at", "page_id")
    ends = told.groupBy("url").agg(F.max(F.when(there, order)).alias("last"), F.max_by("status", order).alias("now")).filter("now = 404")
    later = F.col("last").isNull() | (order > F.col("last"))
    gone = (
        told.filter(~there)
        .join(ends, "url")
        .filter(later)
        .groupBy("url", F.col("last.fetched_at").alias("last_there"))
        .agg(F.min("fetched_at").alias("gone_at"))
    )
    contents = _contents(sheet, prefix).join(gone.select("url", "gone_at"), "url")
    sent = landed.filter(has_content()).select(content_digest().alias("content"), "topic", "partition", "offset", "kafka_timestamp").distinct()
    times = sent.groupBy("content", "kafka_timestamp").agg(F.count(F.lit(1)).alias("n"))
    after = F.when(F.col("kafka_timestamp") > F.col("gone_at"), F.col("n")).otherwise(0)
    messages = contents.join(times, "content").groupBy("url").agg(F.sum(after).alias("sends_after"), F.max("kafka_timestamp").alias("last_sent"))
    return gone.join(messages, "url", "left").select(
        "url", "last_there", "gone_at", F.coalesce("sends_after", F.lit(0)).cast("bigint").alias("sends_after"), "last_sent"
    )


def posting_journey(pages: DataFrame, sheet: DataFrame, landed: DataFrame, prefix: str) -> DataFrame:
    """The earliest time at which each posting address reached every stage, and the first stage it never reached.

    An address counts if it was linked from a listing, fetched with any result or
    stored.  Each page is parsed once, for its own fields and the links it holds.
    """
    ok = F.col("status") == 200
    at, never = F.col("fetched_at"), F.lit(None).cast("timestamp")
    read = pages.select("url", "status", "fetched_at", page_fields(F.when(ok, F.col("html"))).alias("page"))
    kept = F.col("page.title").isNotNull() & F.col("page.description").isNotNull()

    def reached(url, linked=never, fetched=never, extracted=never):
        return F.struct(url.alias("url"), linked.alias("linked"), fetched.alias("fetched"), extracted.alias("extracted"))

    own = F.array(reached(F.col("url"), fetched=F.when(ok, at), extracted=F.when(kept, at)))
    links = F.transform(F.coalesce("page.job_links", F.array().cast("array<string>")), lambda url: reached(url, linked=at))
    crawled = read.select(F.inline(F.concat(own, links)))

    first_sent = landed.filter(has_content()).groupBy(content_digest().alias("content")).agg(F.min("kafka_timestamp").alias("published"))
    stored = sheet.select("url", F.col("captured_at").alias("stored"))
    published = _contents(sheet, prefix).join(first_sent, "content").select("url", "published")
    every = crawled.unionByName(stored, allowMissingColumns=True).unionByName(published, allowMissingColumns=True)
    times = every.filter(F.col("url").startswith(prefix)).groupBy("url").agg(*(F.min(stage).alias(f"{stage}_at") for stage in STAGES))
    missing = F.coalesce(*(F.when(F.col(f"{stage}_at").isNull(), stage) for stage in STAGES))
    return times.withColumn("missing", missing)
