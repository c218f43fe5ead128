"""What fetching pages costs, and how much of it brings nothing new."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.functions.html import page_fields
from jobsmith.functions.time import utc_date
from jobsmith.operators.ordered import stretches
from jobsmith.operators.pages import POSTING_PREFIX
from jobsmith.session import run_folder
from jobsmith.sources.tables import store


def crawl_cost(pages: DataFrame, fetch_stats: DataFrame, prefix: str = POSTING_PREFIX, slices: int | None = None) -> DataFrame:
    """Fetches, time and bytes per UTC day and kind of page, with the share of pages found unchanged.

    A successful fetch is unchanged when the successful one of its url before it
    brought the same page.  Fetches without a transfer record count as
    unmeasured.  Every page is read and parsed once.
    """
    ok = F.col("status") == 200
    doc = page_fields(F.when(ok, F.col("html")))
    fetches = pages.select("page_id", "url", "fetched_at", ok.alias("ok"), F.sha2("html", 256).alias("content"), doc.alias("_doc"))
    kept = F.col("_doc.title").isNotNull() & F.col("_doc.description").isNotNull()
    fetches = store(fetches.withColumn("extracted", kept).drop("_doc"), run_folder(pages.sparkSession, "fetches"))

    good = stretches(fetches.filter("ok").select("page_id", "url", "fetched_at", "content"), "url", ("fetched_at", "page_id"), "content", slices)
    unchanged = good.select("page_id", (~F.col("starts")).alias("unchanged"))
    known = fetches.join(unchanged, "page_id", "left").join(fetch_stats.select("page_id", "latency_ms", "response_bytes"), "page_id", "left")
    same = F.coalesce("unchanged", F.lit(False))
    kind = F.when(F.col("url").startswith(prefix), "posting").otherwise("other")

    def total(value: Column | str) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return known.groupBy(utc_date(F.col("fetched_at")).alias("fetch_date"), kind.alias("kind")).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if("extracted").alias("extracted"),
        F.count_if(F.col("response_bytes").isNull() | F.col("latency_ms").isNull()).alias("unmeasured"),
        total("latency_ms").alias("latency_ms"),
        total("response_bytes").alias("response_bytes"),
        F.count_if(same).alias("unchanged"),
        total(F.when(same, F.col("response_bytes"))).alias("unchanged_bytes"),
    )
