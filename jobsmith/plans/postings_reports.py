"""Jobs over the postings topic: decoding, curation, distinct postings and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsmith.functions.salary import salary_terms
from jobsmith.functions.time import utc_date
from jobsmith.operators import companies, history, places
from jobsmith.operators import postings as P
from jobsmith.operators import topic as T
from jobsmith.operators.curate import with_curated_fields
from jobsmith.operators.messages import decode_messages, dedupe_envelopes, quarantine
from jobsmith.operators.search import search_postings
from jobsmith.plans import common as C
from jobsmith.sources.tables import read_table


def decode_job_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every envelope as key text, the six payload fields and the message time."""
    return decode_messages(C.job_envelopes(spark, data_dir))


def dedupe_landed_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One envelope per (topic, partition, offset)."""
    return C.unique_job_envelopes(spark, data_dir, with_values=True)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Envelopes without a usable payload, with the reason."""
    _, bad = quarantine(C.job_envelopes(spark, data_dir))
    return bad


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per posting content with its first send, send count and sightings."""
    return C.distinct(spark, data_dir)


def _curated_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_envelopes(with_curated_fields(C.decoded_landed(spark, data_dir)))


def salary_stats_by_city(spark, data_dir):
    """Salary statistics of distinct postings per primary location."""
    return P.salary_stats_by_city(C.curated_distinct(spark, data_dir))


def salary_band_by_city(spark, data_dir):
    """Distinct postings per primary location and salary band."""
    return P.salary_band_by_city(C.curated_distinct(spark, data_dir))


def level_salary_stats(spark, data_dir):
    """Salary, experience and negotiability per experience level."""
    return P.level_salary_stats(C.curated_distinct(spark, data_dir))


def industry_city_mix(spark, data_dir):
    """How each industry splits between major cities and elsewhere."""
    return P.industry_city_mix(C.curated_distinct(spark, data_dir))


def top_hiring_companies(spark, data_dir):
    """The twenty companies with the most distinct postings."""
    return P.top_hiring_companies(C.curated_distinct(spark, data_dir))


def company_profile(spark, data_dir):
    """Per-company volume, places, salary range, sends and activity period."""
    return P.company_profile(C.curated_distinct(spark, data_dir))


def company_size_distribution(spark, data_dir):
    """Distinct postings per stated company size."""
    return P.company_size_distribution(C.curated_distinct(spark, data_dir))


def english_remote_share(spark, data_dir):
    """Share of postings per industry asking for English and offering remote work."""
    return P.english_remote_share(C.curated_distinct(spark, data_dir))


def salary_rank_in_city(spark, data_dir):
    """The ten best-paid distinct postings of each location, ties sharing a rank."""
    return P.salary_rank_in_city(C.curated_distinct(spark, data_dir))


def salary_cube(spark, data_dir):
    """Counts and mean salary over all subsets of location, level and industry."""
    return P.salary_cube(C.curated_distinct(spark, data_dir))


def salary_histogram(spark, data_dir, width: float = 5.0):
    """Distinct postings per fixed-width average-salary band."""
    return P.salary_histogram(C.curated_distinct(spark, data_dir), width)


def title_term_counts(spark, data_dir):
    """Word frequencies in cleaned titles of distinct postings."""
    return P.title_term_counts(C.curated_distinct(spark, data_dir))


def sample_postings_by_city(spark, data_dir, fraction: float = 0.01, seed: int = 7):
    """A repeatable stratified sample of distinct postings for manual review."""
    return P.sample_postings_by_city(C.curated_distinct(spark, data_dir), fraction, seed)


def salary_by_skill(spark, data_dir):
    """Salary per word of the titles and descriptions of distinct postings that state one."""
    return P.salary_by_skill(C.curated_distinct(spark, data_dir))


def posting_lifetime(spark, data_dir):
    """Days between first and last send of distinct postings, per industry and location."""
    return P.posting_lifetime(C.curated_distinct(spark, data_dir))


def normalise_salaries(spark, data_dir):
    """Currency and bounds of each distinct posting's salary text."""
    postings = C.distinct(spark, data_dir).select(
        "source_partition", "source_offset", F.col("Salary").alias("salary_text"), salary_terms(F.col("Salary")).alias("s")
    )
    return postings.select("source_partition", "source_offset", "salary_text", "s.*")


def company_directory(spark, data_dir):
    """The spellings of each hiring company and the postings under them."""
    return companies.company_directory(C.distinct(spark, data_dir))


def normalise_locations(spark, data_dir):
    """Every place that each distinct posting names."""
    return places.named_places(C.distinct(spark, data_dir))


def open_postings_daily(spark, data_dir):
    """Postings opened, closed and open per UTC day and primary location."""
    return history.open_postings_daily(C.curated_distinct(spark, data_dir))


def weekly_salary_trend(spark, data_dir):
    """Mean and median salary of new postings per week and industry."""
    return history.weekly_salary_trend(C.curated_distinct(spark, data_dir))


def posting_search(spark, data_dir, best: int = 10):
    """The postings that best match each category of the site."""
    searches = read_table(spark, data_dir, C.CRAWL_SEEDS).select(F.col("category").alias("search"))
    return search_postings(C.distinct(spark, data_dir), searches, best)


def approx_salary_quantiles_by_city(spark, data_dir):
    """Approximate median and 90th percentile of average salary per location."""
    return P.approx_salary_quantiles_by_city(C.curated_distinct(spark, data_dir))


def daily_posting_counts(spark, data_dir):
    """Messages, distinct contents and first sightings per UTC day."""
    return P.daily_posting_counts(C.decoded_landed(spark, data_dir))


def daily_trend_7d(spark, data_dir):
    """Seven-day trailing mean of new postings with missing days as zero."""
    return P.daily_trend_7d(C.decoded_landed(spark, data_dir))


def approx_distinct_companies_daily(spark, data_dir, rsd: float = 0.01):
    """HyperLogLog estimate of distinct hiring companies per UTC day."""
    cur = _curated_unique(spark, data_dir)
    named = F.when(F.col("company_name") != "", F.col("company_name"))
    return cur.groupBy(utc_date(F.col("kafka_timestamp")).alias("day")).agg(
        F.approx_count_distinct(named, rsd).alias("companies")
    )


def approx_top_titles(spark, data_dir, k: int = 20):
    """The most frequent cleaned titles; counts come from one partial aggregation."""
    cur = _curated_unique(spark, data_dir)
    counts = cur.groupBy("title_cleaned").agg(F.count(F.lit(1)).alias("est_messages"))
    return counts.orderBy(F.col("est_messages").desc(), F.col("title_cleaned").asc_nulls_first()).limit(k)


def job_id_collisions(spark, data_dir):
    """job ids shared by postings of different content."""
    return T.job_id_collisions(with_curated_fields(C.decoded_landed(spark, data_dir)))


def unparsed_salary_report(spark, data_dir):
    """Salary texts the rules cannot turn into amounts, with counts."""
    return T.unparsed_salary_report(_curated_unique(spark, data_dir))


def unparsed_experience_report(spark, data_dir):
    """Experience texts holding digits that still yield zero years."""
    return T.unparsed_experience_report(_curated_unique(spark, data_dir))


def offset_gap_report(spark, data_dir):
    """Holes in each topic partition's offsets."""
    return T.offset_gaps(C.job_envelopes(spark, data_dir))


def late_message_report(spark, data_dir, lateness_seconds: float = 3600.0):
    """Messages appended after later-stamped messages of their partition."""
    return T.late_messages(C.unique_job_envelopes(spark, data_dir), lateness_seconds)


def send_topic_reconciliation(spark, data_dir):
    """Acknowledged sends missing from the topic, and landings without acknowledgement."""
    return T.send_topic_reconciliation(read_table(spark, data_dir, C.SEND_LOG), C.job_envelopes(spark, data_dir))


def message_key_skew(spark, data_dir):
    """The twenty hottest message keys and their partition spread."""
    return T.message_key_skew(C.unique_job_envelopes(spark, data_dir))


def delivery_tally(spark, data_dir):
    """successful / failed / total sends per producer batch."""
    return T.batch_delivery_tally(read_table(spark, data_dir, C.SEND_LOG))


def capture_to_publish_lag(spark, data_dir):
    """Seconds from capture of a stored posting to its first message."""
    sheet = read_table(spark, data_dir, C.POSTING_SHEET)
    return T.capture_to_publish_lag(sheet, decode_messages(C.job_envelopes(spark, data_dir)))


def unpublished_sheet_rows(spark, data_dir):
    """Stored postings whose content never reached the topic."""
    sheet = read_table(spark, data_dir, C.POSTING_SHEET)
    return T.unpublished_sheet_rows(sheet, decode_messages(C.job_envelopes(spark, data_dir)))


def sheet_salary_changes(spark, data_dir):
    """Stored page URLs whose salary text changed between captures."""
    return T.sheet_salary_changes(read_table(spark, data_dir, C.POSTING_SHEET))
