"""Distinct postings and the reports built on them.

A *distinct posting* is one five-field content (Title, Salary, Location,
Experience, Description compared exactly, NULL equal to NULL) seen on the
postings topic.  Grouping by content is a single aggregation whose partial
(map-side) step folds the many re-sends of a posting before the shuffle, so a
hot posting never lands whole on one reducer.  The curated values of a
distinct posting are those of its first send, so they are computed from the
content and ``first_seen`` without joining back to the messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import words
from jobsmith.functions.time import seconds_between, utc_date
from jobsmith.operators.curate import with_curated_fields
from jobsmith.operators.messages import content_digest, has_content
from jobsmith.rules import DEFAULT_RULES, Rules
from jobsmith.schemas import POSTING_FIELDS


def distinct_postings(decoded: DataFrame) -> DataFrame:
    """Decoded envelopes (with topic, partition, offset) -> one row per content.

    Contents are told apart by a digest, and their texts are folded before the
    shuffle, so a posting sent many times moves once per task.  Envelopes that
    landed more than once leave the first and last sighting unchanged; ``sends``
    counts each (topic, partition, offset) once.  It comes from an aggregate of
    its own that moves no text, and which the optimizer drops from reports that
    do not use it.
    """
    rows = decoded.withColumn("_content", content_digest())
    first = F.min(F.struct(F.col("kafka_timestamp"), F.col("partition"), F.col("offset")))
    grouped = rows.groupBy("_content").agg(
        first.alias("_first"), F.max("kafka_timestamp").alias("last_seen"), F.any_value(F.struct(*POSTING_FIELDS)).alias("_texts")
    )
    sends = rows.groupBy("_content").agg(F.count_distinct("topic", "partition", "offset").alias("sends"))
    # Empty contents form a single group, dropped only here: an earlier filter would parse each message twice.
    filled = grouped.filter(F.coalesce(*(F.col(f"_texts.{f}") for f in POSTING_FIELDS)).isNotNull())
    return filled.join(sends, "_content", "left").select(
        F.col("_first.partition").alias("source_partition"),
        F.col("_first.offset").alias("source_offset"),
        *(F.col(f"_texts.{f}").alias(f) for f in POSTING_FIELDS),
        F.col("_first.kafka_timestamp").alias("first_seen"),
        "last_seen",
        "sends",
    )


def curated_postings(distinct: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None) -> DataFrame:
    """Distinct postings with the curated values of their first send."""
    return with_curated_fields(distinct.withColumn("kafka_timestamp", F.col("first_seen")), rules, clock)


def salary_stats_by_city(p: DataFrame) -> DataFrame:
    return p.groupBy("primary_location").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count("salary_average").alias("with_salary"),
        F.avg("salary_average").alias("avg_salary"),
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"),
    )


def salary_band_by_city(p: DataFrame) -> DataFrame:
    return p.groupBy("primary_location", "salary_category").agg(F.count(F.lit(1)).alias("postings"))


def level_salary_stats(p: DataFrame) -> DataFrame:
    return p.groupBy("experience_level").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_average").alias("avg_salary"),
        F.avg("experience_years").alias("avg_years"),
        (F.count_if(F.col("salary_negotiable")) / F.count(F.lit(1))).alias("negotiable_share"),
    )


def industry_city_mix(p: DataFrame) -> DataFrame:
    counts = p.groupBy("industry", "is_major_city").agg(F.count(F.lit(1)).alias("postings"))
    # At most (industries x 2) rows, so the per-industry window is tiny.
    total = F.sum("postings").over(Window.partitionBy("industry"))
    return counts.select("industry", "is_major_city", "postings", (F.col("postings") / total).alias("share"))


def _named_companies(p: DataFrame) -> DataFrame:
    return p.filter(F.col("company_name").isNotNull() & (F.col("company_name") != ""))


def top_hiring_companies(p: DataFrame, k: int = 20) -> DataFrame:
    counts = _named_companies(p).groupBy("company_name").agg(F.count(F.lit(1)).alias("postings"))
    # orderBy + limit plans as a per-partition top-k followed by a k-row merge.
    top = counts.orderBy(F.col("postings").desc(), F.col("company_name").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("postings").desc(), F.col("company_name").asc()))
    return top.select(rank.cast("int").alias("rank"), "company_name", "postings")


def company_profile(p: DataFrame) -> DataFrame:
    return _named_companies(p).groupBy("company_name").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("primary_location").alias("places"),
        F.min("salary_min").alias("min_salary"),
        F.max("salary_max").alias("max_salary"),
        F.sum("sends").alias("sends"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def company_size_distribution(p: DataFrame) -> DataFrame:
    return p.groupBy("company_size").agg(F.count(F.lit(1)).alias("postings"))


def english_remote_share(p: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return p.groupBy("industry").agg(
        n.alias("postings"),
        (F.count_if(F.col("requires_english")) / n).alias("english_share"),
        (F.count_if(F.col("remote_work")) / n).alias("remote_share"),
    )


def top_k_with_ties(
    df: DataFrame, group: str, value: str, k: int, id_cols: tuple[str, ...], salt_buckets: int = 64
) -> DataFrame:
    """Rows whose rank (1 + rows of the group with a greater ``value``) is at most k.

    A hot group is first cut into ``salt_buckets`` slices by a hash of the row id;
    a row whose rank in the whole group is at most k also ranks at most k in its
    slice, so each slice keeps only its own top k (with ties).  The survivors'
    rank among survivors equals their true rank whenever it is at most k.  The
    final rank comes from per-(group, value) counts, so no task ever sorts a
    whole hot group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in id_cols]), F.lit(salt_buckets))
    sliced = df.withColumn("_salt", salt)
    slice_rank = F.rank().over(Window.partitionBy(group, "_salt").orderBy(F.col(value).desc()))
    survivors = sliced.withColumn("_r", slice_rank).filter(F.col("_r") <= k).drop("_r", "_salt")
    per_value = survivors.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    greater = F.sum("_n").over(
        Window.partitionBy(group).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    )
    ranks = per_value.select(
        F.col(group).alias("_g"), F.col(value).alias("_v"), (F.coalesce(greater, F.lit(0)) + 1).cast("int").alias("rank")
    ).filter(F.col("rank") <= k)
    cond = [F.col(group).eqNullSafe(F.col("_g")), F.col(value) == F.col("_v")]
    return survivors.join(ranks, on=cond).select(*df.columns, "rank")


def salary_rank_in_city(p: DataFrame, k: int = 10) -> DataFrame:
    paid = p.filter(F.col("salary_average").isNotNull()).select(
        "source_partition", "source_offset", "primary_location", "salary_average"
    )
    ranked = top_k_with_ties(paid, "primary_location", "salary_average", k, ("source_partition", "source_offset"))
    return ranked.select("source_partition", "source_offset", "primary_location", "rank", "salary_average")


def salary_cube(p: DataFrame) -> DataFrame:
    return p.cube("primary_location", "experience_level", "industry").agg(
        F.grouping_id().cast("int").alias("gid"),
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_average").alias("avg_salary"),
    ).select("gid", "primary_location", "experience_level", "industry", "postings", "avg_salary")


def salary_histogram(p: DataFrame, width: float = 5.0) -> DataFrame:
    low = (F.floor(F.col("salary_average") / F.lit(float(width))) * F.lit(float(width))).cast("double")
    return (
        p.filter(F.col("salary_average").isNotNull())
        .groupBy(low.alias("bucket_low"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )


def title_term_counts(p: DataFrame) -> DataFrame:
    terms = p.select("source_partition", "source_offset", F.explode(words(F.col("title_cleaned"))).alias("term"))
    per_posting = terms.groupBy("source_partition", "source_offset", "term").agg(F.count(F.lit(1)).alias("n"))
    return per_posting.groupBy("term").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("n").cast("bigint").alias("occurrences")
    )


def salary_by_skill(p: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Salary of distinct postings with a stated average, per word of their title and description.

    Each posting counts once per distinct word (the words are made distinct
    inside the row, so no shuffle is needed for that), which prices a skill
    word such as a tool or language by the postings that mention it.  Counts,
    mean, minimum and maximum are exact; the median is a bounded-memory sketch,
    so a word found in most postings is not gathered into one task.
    """
    def some_words(c: str) -> Column:
        return F.coalesce(words(F.col(c)), F.array().cast("array<string>"))

    terms = F.array_distinct(F.concat(some_words("title_cleaned"), some_words("Description")))
    priced = p.filter(F.col("salary_average").isNotNull()).select("salary_average", F.explode(terms).alias("term"))
    return priced.groupBy("term").agg(
        F.count(F.lit(1)).alias("postings"),
        F.avg("salary_average").alias("avg_salary"),
        F.percentile_approx("salary_average", 0.5, accuracy).alias("median_salary"),
        F.min("salary_average").alias("min_salary"),
        F.max("salary_average").alias("max_salary"),
    )


def uniform01(seed: int, *cols: str) -> Column:
    """A repeatable pseudo-random number in [0, 1) from a hash of ``cols`` and ``seed``."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_postings_by_city(p: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Independent Bernoulli draw per posting, the same probability in every location.

    The draw hashes the posting's own id with the seed, so it does not depend on
    partitioning or task order and repeats exactly for the same input and seed.
    """
    u = uniform01(seed, "source_partition", "source_offset")
    return p.filter(u < F.lit(float(fraction))).select(
        "source_partition", "source_offset", "primary_location", "title_cleaned", "salary_category"
    )


def approx_salary_quantiles_by_city(p: DataFrame, accuracy: int = 10_000) -> DataFrame:
    q = F.percentile_approx("salary_average", [0.5, 0.9], accuracy)
    return (
        p.filter(F.col("salary_average").isNotNull())
        .groupBy("primary_location")
        .agg(F.count(F.lit(1)).alias("postings"), q.alias("_q"))
        .select("primary_location", "postings", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def _contents_by_day(landed: DataFrame) -> DataFrame:
    """(day, content, messages) of decoded envelopes; content is null where all fields are.  No text is moved."""
    content = F.when(has_content(), content_digest()).alias("content")
    once = landed.select("topic", "partition", "offset", utc_date(F.col("kafka_timestamp")).alias("day"), content).distinct()
    return once.groupBy("day", "content").agg(F.count(F.lit(1)).alias("messages"))


def _new_by_day(by_day: DataFrame) -> DataFrame:
    first = by_day.filter(F.col("content").isNotNull()).groupBy("content").agg(F.min("day").alias("day"))
    return first.groupBy("day").agg(F.count(F.lit(1)).alias("new_postings"))


def daily_posting_counts(landed: DataFrame) -> DataFrame:
    """messages, distinct contents and first sightings per UTC day, envelopes that landed twice counting once."""
    by_day = _contents_by_day(landed)
    per_day = by_day.groupBy("day").agg(F.sum("messages").alias("messages"), F.count("content").alias("contents"))
    return per_day.join(_new_by_day(by_day), "day", "left").select(
        "day", "messages", "contents", F.coalesce(F.col("new_postings"), F.lit(0)).cast("bigint").alias("new_postings")
    )


def daily_trend_7d(landed: DataFrame) -> DataFrame:
    """Trailing seven-day mean of new postings over a gap-free calendar."""
    span = landed.agg(
        F.min(utc_date(F.col("kafka_timestamp"))).alias("lo"), F.max(utc_date(F.col("kafka_timestamp"))).alias("hi")
    )
    days = span.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))
    filled = days.join(_new_by_day(_contents_by_day(landed)), "day", "left").select(
        "day", F.coalesce(F.col("new_postings"), F.lit(0)).cast("bigint").alias("new_postings")
    )
    # One row per calendar day, so the global window sees only the date range.
    w = Window.orderBy("day").rowsBetween(-6, 0)
    return filled.select("day", "new_postings", F.avg("new_postings").over(w).alias("avg_7d"))


def posting_lifetime(p: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long distinct postings stay on the topic, per industry and primary location.

    A posting's lifetime is the time from its first to its last send, in days;
    a posting sent once lives zero days.  Counts, mean and maximum are exact;
    the median is a bounded-memory sketch, so one huge group never has to hold
    all of its values in one task.
    """
    days = seconds_between(F.col("last_seen"), F.col("first_seen")) / 86_400.0
    return (
        p.select("industry", "primary_location", "sends", days.alias("_days"))
        .groupBy("industry", "primary_location")
        .agg(
            F.count(F.lit(1)).alias("postings"),
            F.count_if(F.col("sends") == 1).alias("seen_once"),
            F.avg("_days").alias("avg_days"),
            F.percentile_approx("_days", 0.5, accuracy).alias("median_days"),
            F.max("_days").alias("max_days"),
        )
    )
