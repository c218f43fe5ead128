"""Shared inputs of the jobs: envelopes, decoded messages and distinct postings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsmith.operators.messages import decode_messages, dedupe_envelopes
from jobsmith.operators.postings import curated_postings, distinct_postings
from jobsmith.sources.tables import read_table

JOB_MESSAGES = "job_messages"
LOG_MESSAGES = "log_messages"
SEND_LOG = "send_log"
CRAWL_PAGES = "crawl_pages"
FETCH_STATS = "fetch_stats"
CRAWL_SEEDS = "crawl_seeds"
POSTING_SHEET = "posting_sheet"
ARCHIVE_FILES = "archive_files"


def job_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, JOB_MESSAGES)


def unique_job_envelopes(spark: SparkSession, data_dir: str, with_values: bool = False) -> DataFrame:
    """Envelopes landed once each; ``with_values`` is for jobs that use the messages' values."""
    return dedupe_envelopes(job_envelopes(spark, data_dir), long_rows=with_values)


def decoded_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes landed once each, decoded, with topic, partition and offset kept.

    Decoding comes first, so that only the fields a job uses are moved to find repeats.
    """
    return dedupe_envelopes(decoded_landed(spark, data_dir))


def decoded_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed envelope decoded, copies included, with topic, partition and offset kept."""
    return decode_messages(job_envelopes(spark, data_dir), keep=("topic", "partition", "offset"))


def distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings; landed copies are folded by the content grouping itself."""
    return distinct_postings(decoded_landed(spark, data_dir))


def curated_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    return curated_postings(distinct(spark, data_dir))
