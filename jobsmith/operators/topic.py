"""Reports over the landed topic, the producer's send log and the stored sheet.

Per-partition sequence questions (offset holes, late arrivals) are answered
without sorting a whole topic partition in one task: offsets are cut into
fixed-width blocks, each block is ordered on its own, and a small per-block
summary carries what crosses block borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import utf8_text
from jobsmith.functions.time import seconds_between
from jobsmith.operators.messages import content_digest, delivery_tally
from jobsmith.schemas import POSTING_FIELDS

# Offsets per block for per-partition sequence work.
OFFSET_BLOCK = 1 << 20


def _with_block(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)))


def offset_gaps(envelopes: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Each maximal run of absent offsets inside a topic partition's offset range."""
    offsets = _with_block(envelopes.select("topic", "partition", "offset").distinct(), block)
    within = Window.partitionBy("topic", "partition", "_block").orderBy("offset")
    inner = offsets.select("topic", "partition", "offset", F.lead("offset").over(within).alias("_next"))
    summary = offsets.groupBy("topic", "partition", "_block").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi")
    )
    across = Window.partitionBy("topic", "partition").orderBy("_block")
    borders = summary.select(
        "topic", "partition", F.col("_hi").alias("offset"), F.lead("_lo").over(across).alias("_next")
    )
    steps = inner.unionByName(borders).filter(F.col("_next") - F.col("offset") > 1)
    return steps.select(
        "topic",
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("_next") - 1).alias("gap_end"),
        (F.col("_next") - F.col("offset") - 1).alias("missing"),
    )


def late_messages(envelopes: DataFrame, lateness_seconds: float = 3600.0, block: int = OFFSET_BLOCK) -> DataFrame:
    """Rows whose timestamp trails the greatest earlier-offset timestamp by more than the bound."""
    rows = _with_block(envelopes.select("topic", "partition", "offset", "timestamp"), block)
    before = Window.partitionBy("topic", "partition", "_block").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1
    )
    inner = rows.withColumn("_in_block", F.max("timestamp").over(before))
    summary = rows.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    prior_blocks = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("topic", "partition", "_block", F.max("_bmax").over(prior_blocks).alias("_carry"))
    joined = inner.join(carry, ["topic", "partition", "_block"], "left")
    prior = F.greatest(F.col("_in_block"), F.col("_carry"))
    lag = seconds_between(F.col("prior_max"), F.col("timestamp"))
    return (
        joined.withColumn("prior_max", prior)
        .filter(F.col("prior_max").isNotNull())
        .withColumn("lateness_seconds", lag)
        .filter(F.col("lateness_seconds") > F.lit(float(lateness_seconds)))
        .select("topic", "partition", "offset", "timestamp", "prior_max", "lateness_seconds")
    )


def send_topic_reconciliation(send_log: DataFrame, envelopes: DataFrame, topic: str = "jobs_topic") -> DataFrame:
    """Positions acknowledged but not landed, and landed but not acknowledged."""
    acked = (
        send_log.filter(F.col("ok") & F.col("partition").isNotNull() & F.col("offset").isNotNull())
        .groupBy("partition", "offset")
        .agg(F.min("send_id").alias("send_id"))
        .withColumn("_acked", F.lit(True))
    )
    landed = (
        envelopes.filter(F.col("topic") == topic).select("partition", "offset").distinct().withColumn("_landed", F.lit(True))
    )
    both = acked.join(landed, ["partition", "offset"], "full_outer")
    return both.filter(F.col("_acked").isNull() | F.col("_landed").isNull()).select(
        "partition",
        "offset",
        F.when(F.col("_landed").isNull(), F.lit("acked_missing")).otherwise(F.lit("unacked_landed")).alias("status"),
        F.when(F.col("_landed").isNull(), F.col("send_id")).alias("send_id"),
    )


def message_key_skew(envelopes: DataFrame, k: int = 20) -> DataFrame:
    """The k keys with most messages, their share of all messages and partitions used."""
    per_key_partition = envelopes.groupBy("key", "partition").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_key_partition.groupBy("key").agg(
        F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("int").alias("partitions")
    )
    total = envelopes.select(F.count(F.lit(1))).scalar()
    order = [F.col("rows").desc(), F.col("key").asc_nulls_first()]
    top = per_key.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        utf8_text(F.col("key")).alias("key_text"),
        "rows",
        (F.col("rows") / total).alias("share"),
        "partitions",
    )


def job_id_collisions(curated: DataFrame) -> DataFrame:
    """job ids carried by rows of at least two different contents; envelopes that landed twice count once."""
    once = curated.select("topic", "partition", "offset", "job_id", content_digest().alias("content")).distinct()
    per_content = once.groupBy("job_id", "content").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_content.groupBy("job_id")
        .agg(F.sum("_n").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("contents"))
        .filter(F.col("contents") >= 2)
    )


def unparsed_salary_report(curated: DataFrame) -> DataFrame:
    kind = F.when(F.col("salary_min").isNull(), F.lit("no_amount")).when(
        F.col("salary_max").isNull(), F.lit("no_upper")
    )
    rows = curated.filter(
        F.col("salary_cleaned").isNotNull() & (F.col("salary_cleaned") != "") & ~F.col("salary_negotiable")
    ).withColumn("kind", kind)
    return rows.filter(F.col("kind").isNotNull()).groupBy("salary_cleaned", "kind").agg(F.count(F.lit(1)).alias("rows"))


def unparsed_experience_report(curated: DataFrame) -> DataFrame:
    rows = curated.filter(
        F.col("experience_cleaned").isNotNull()
        & F.col("experience_cleaned").rlike("[0-9]")
        & (F.col("experience_years") == 0)
    )
    return rows.groupBy("experience_cleaned").agg(F.count(F.lit(1)).alias("rows"))


def _content_first_seen(decoded: DataFrame) -> DataFrame:
    """Earliest message time per five-field content (pre-aggregated before any join)."""
    return decoded.groupBy(*POSTING_FIELDS).agg(F.min("kafka_timestamp").alias("first_published"))


def _content_match(left: DataFrame, right: DataFrame):
    return [left[f].eqNullSafe(right[f]) for f in POSTING_FIELDS]


def capture_to_publish_lag(sheet: DataFrame, decoded: DataFrame) -> DataFrame:
    first = _content_first_seen(decoded).select(*[F.col(f).alias(f"_{f}") for f in POSTING_FIELDS], "first_published")
    cond = [sheet[f].eqNullSafe(first[f"_{f}"]) for f in POSTING_FIELDS]
    joined = sheet.join(first, cond, "inner")
    return joined.select(
        "seq",
        "captured_at",
        "first_published",
        seconds_between(F.col("first_published"), F.col("captured_at")).alias("lag_seconds"),
    )


def unpublished_sheet_rows(sheet: DataFrame, decoded: DataFrame) -> DataFrame:
    contents = decoded.select(*[F.col(f).alias(f"_{f}") for f in POSTING_FIELDS]).distinct()
    cond = [sheet[f].eqNullSafe(contents[f"_{f}"]) for f in POSTING_FIELDS]
    return sheet.join(contents, cond, "left_anti").select("seq", "url", "captured_at")


def sheet_salary_changes(sheet: DataFrame) -> DataFrame:
    """URLs whose stored Salary took at least two values (NULL counting as one)."""
    return (
        sheet.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.struct("Salary")).alias("salaries"),
            F.min_by("Salary", "seq").alias("first_salary"),
            F.max_by("Salary", "seq").alias("last_salary"),
        )
        .filter(F.col("salaries") >= 2)
    )


def batch_delivery_tally(send_log: DataFrame) -> DataFrame:
    return delivery_tally(send_log, F.col("ok"), by=("batch_id",))
