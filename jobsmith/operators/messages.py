"""Encoding postings into keyed JSON envelopes and decoding envelopes back.

Decoding parses each value once against the fixed payload
schema: names are case-sensitive, extra fields are ignored, a non-string JSON
value in a string field keeps its JSON text, a number digit for digit, and a value that is not
exactly one JSON object gives all-NULL fields.  Everything stays row-local, so decoding never
shuffles and streams as well as it batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.schemas import PAYLOAD_NAMES, PAYLOAD_SCHEMA, POSTING_FIELDS
from jobsmith.functions.json import is_json, json_object_as_written
from jobsmith.functions.text import utf8_text

# Default cap on a serialised value; larger messages are not sent.
DEFAULT_MAX_VALUE_BYTES = 1_048_576

# What tells landings apart.
PLACE = ["topic", "partition", "offset"]
# Repeated places are summed up in so many slots, a table that stays small however long the topic is.
SLOTS = 1_048_576


def message_key(title: Column) -> Column:
    """The raw title as UTF-8 bytes; NULL title gives 'unknown', empty gives NULL."""
    return F.encode(F.nullif(F.coalesce(title, F.lit("unknown")), F.lit("")), "UTF-8")


def stamp_ingestion(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Set ``ingestion_time`` to the clock in fractional epoch seconds."""
    clock = F.current_timestamp() if clock is None else clock
    return df.withColumn("ingestion_time", F.unix_micros(clock).cast("double") / 1e6)


def message_value(df: DataFrame) -> Column:
    """UTF-8 JSON of the five posting fields and ``ingestion_time``, nulls kept."""
    payload = F.struct(*[F.col(n) for n in PAYLOAD_NAMES])
    return F.encode(F.to_json(payload, {"ignoreNullFields": "false"}), "UTF-8")


def encode_messages(df: DataFrame, clock: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Postings (five fields) -> ``keep`` columns plus ``key`` and ``value`` bytes."""
    stamped = stamp_ingestion(df, clock)
    return stamped.select(
        *keep, message_key(F.col("Title")).alias("key"), message_value(stamped).alias("value")
    )


def decode_messages(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelopes -> ``keep`` columns, ``job_key``, six payload fields, ``kafka_timestamp``."""
    return envelopes.select(
        *keep,
        F.col("key").cast("string").alias("job_key"),
        json_object_as_written(F.col("value").cast("string"), PAYLOAD_SCHEMA).alias("_payload"),
        F.col("timestamp").alias("kafka_timestamp"),
    ).select(*keep, "job_key", *[F.col(f"_payload.{n}").alias(n) for n in PAYLOAD_NAMES], "kafka_timestamp")


def dedupe_envelopes(envelopes: DataFrame, long_rows: bool = False) -> DataFrame:
    """One row per (topic, partition, offset): rows sharing those are the same landing.

    With ``long_rows`` the places alone are compared first.  Each slot of hashes keeps the
    least and the greatest hash of its repeated places, and only rows between these are
    moved; the others are passed on where they are read.  That pays for rows with their
    values, and the less so the more repeated places there are for each of the ``SLOTS``.
    """
    if not long_rows:
        return envelopes.dropDuplicates(PLACE)
    place = F.xxhash64(*PLACE)
    slot = F.pmod(place, F.lit(SLOTS))
    repeated = envelopes.groupBy(*PLACE).count().filter("count > 1")
    slots = F.broadcast(repeated.groupBy(slot.alias("slot")).agg(F.min(place).alias("least"), F.max(place).alias("greatest")))
    may_repeat = (slot == slots["slot"]) & place.between(slots["least"], slots["greatest"])
    single = envelopes.join(slots, may_repeat, "left_anti")
    return single.unionByName(envelopes.join(slots, may_repeat, "left_semi").dropDuplicates(PLACE))


def bad_value_reason(value: Column) -> Column:
    """Why an envelope value carries no usable payload, or NULL when it is good."""
    text = value.cast("string")
    keys = F.json_object_keys(text)
    names = F.array(*[F.lit(n) for n in PAYLOAD_NAMES])
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(F.length(value) == 0, F.lit("empty"))
        .when(~F.is_valid_utf8(text) | ~is_json(text), F.lit("malformed"))
        .when(keys.isNull(), F.lit("not_object"))
        .when(~F.arrays_overlap(keys, names), F.lit("no_payload_fields"))
    )


def quarantine(envelopes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split envelopes into (good rows unchanged, bad rows with reason and raw text)."""
    tagged = envelopes.withColumn("_reason", bad_value_reason(F.col("value")))
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).select(
        "partition", "offset", "timestamp", F.col("_reason").alias("reason"), utf8_text(F.col("value")).alias("raw")
    )
    return good, bad


def content_columns() -> list[Column]:
    return [F.col(f) for f in POSTING_FIELDS]


def content_digest() -> Column:
    """A 256-bit digest of the five posting fields; null differs from every text."""
    return F.sha2(F.to_json(F.struct(*content_columns()), {"ignoreNullFields": "false"}), 256)


def never_sent(postings: DataFrame, decoded: DataFrame) -> DataFrame:
    """Each different posting once, unless all its fields are null or a decoded message holds the same.

    Messages are compared by digest, so their texts stay where they are.
    """
    new = postings.select(*POSTING_FIELDS).filter(has_content()).withColumn("_content", content_digest()).dropDuplicates(["_content"])
    sent = decoded.select(content_digest().alias("_content"))
    return new.join(sent, "_content", "left_anti").drop("_content")


def has_content() -> Column:
    """False when all five posting fields are NULL."""
    return F.coalesce(*content_columns()).isNotNull()


def delivery_tally(df: DataFrame, ok: Column, by: tuple[str, ...] = ()) -> DataFrame:
    """successful / failed / total counts; a NULL outcome counts as failed."""
    good = F.coalesce(ok, F.lit(False))
    aggs = [
        F.count_if(good).alias("successful"),
        F.count_if(~good).alias("failed"),
        F.count(F.lit(1)).alias("total"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
