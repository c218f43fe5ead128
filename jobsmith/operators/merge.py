"""Merging new postings into a stored sheet keyed by page URL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsmith.schemas import POSTING_FIELDS

MERGED_COLUMNS = ("url", "origin", "seq", "page_id", *POSTING_FIELDS)


def append_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Bag union aligned by column name; duplicates stay."""
    return old.unionByName(new, allowMissingColumns=True)


def merge_keep_first(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Union, then keep per url the first row: stored rows (by seq) before new ones
    (by fetched_at, page_id).  NULL urls form one group.

    The first row is chosen with ``min`` over an ordering struct, an aggregate
    with a map-side partial step, so a URL captured many times never needs a
    sort of all its rows in one task.  With no stored rows at all, every new
    row passes without deduplication.
    """
    s = stored.select(
        "url",
        F.lit(0).alias("_o"),
        F.col("seq").cast("bigint").alias("seq"),
        F.lit(None).cast("timestamp").alias("fetched_at"),
        F.lit(None).cast("bigint").alias("page_id"),
        *POSTING_FIELDS,
    )
    n = new.select(
        "url",
        F.lit(1).alias("_o"),
        F.lit(None).cast("bigint").alias("seq"),
        F.col("fetched_at"),
        F.col("page_id").cast("bigint").alias("page_id"),
        *POSTING_FIELDS,
    )
    origin = F.when(F.col("_o") == 0, F.lit("stored")).otherwise(F.lit("new"))
    if stored.isEmpty():
        return n.select("url", origin.alias("origin"), "seq", "page_id", *POSTING_FIELDS)
    both = append_rows(s, n)
    first = F.min(F.struct("_o", "seq", "fetched_at", "page_id", *POSTING_FIELDS)).alias("_k")
    merged = both.groupBy("url").agg(first)
    return merged.select("url", "_k.*").select("url", origin.alias("origin"), "seq", "page_id", *POSTING_FIELDS)
