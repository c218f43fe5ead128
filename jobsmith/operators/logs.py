"""Routing schemaless JSON log events into daily buckets, and log reports.

Each log value is decoded once into a VARIANT (``try_parse_json``); top-level
fields are read with ``try_variant_get`` only when they are JSON strings, so a
number in ``level`` never masquerades as text.  Undecodable values are kept
raw and flagged rather than dropped.  The bucket is the UTC day of the
event's own ISO-8601 ``@timestamp`` (with offset or Z), else of the message
time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsmith.functions.json import is_json_object, json_object
from jobsmith.functions.text import utf8_text
from jobsmith.functions.time import iso_instant, utc_date

LOG_FIELDS = ("level", "logger", "host", "message")


def _string_field(payload: Column, path: str) -> Column:
    node = F.try_variant_get(payload, path, "variant")
    return F.when(F.schema_of_variant(node) == "STRING", F.try_variant_get(payload, path, "string"))


def _variant(raw: Column, named: T.StructType) -> Column:
    return F.coalesce(F.try_parse_json(raw), F.to_variant_object(json_object(raw, named)))


def bucket_name(event_time: Column, prefix: str = "logs-") -> Column:
    return F.concat(F.lit(prefix), F.date_format(utc_date(event_time), "yyyy.MM.dd"))


def route_logs(envelopes: DataFrame, prefix: str = "logs-", keep: tuple[str, ...] = ()) -> DataFrame:
    """Log envelopes -> ``keep`` columns and one routed row per envelope, undecodable ones flagged."""
    raw = utf8_text(F.col("value"))
    step = envelopes.select(*keep, "partition", "offset", "timestamp", raw.alias("raw"))
    # An object that repeats a name has no variant; its fields are then read by name, the last one counting.
    named = T.StructType([T.StructField(f, T.StringType()) for f in ("@timestamp", *LOG_FIELDS)])
    step = step.select("*", is_json_object(F.col("raw")).alias("is_json"), _variant(F.col("raw"), named).alias("_v"))
    stamp = _string_field(F.col("_v"), "$['@timestamp']")
    fields = [F.when(F.col("is_json"), _string_field(F.col("_v"), f"$.{f}")).alias(f) for f in LOG_FIELDS]
    step = step.select(
        *keep,
        "partition",
        "offset",
        "timestamp",
        F.when(F.col("is_json"), iso_instant(stamp)).alias("_stamp"),
        "is_json",
        *fields,
        "raw",
    )
    event_time = F.coalesce(F.col("_stamp"), F.col("timestamp"))
    return step.select(
        *keep,
        "partition",
        "offset",
        "timestamp",
        event_time.alias("event_time"),
        bucket_name(event_time, prefix).alias("bucket"),
        "is_json",
        *LOG_FIELDS,
        "raw",
        F.col("_stamp").isNotNull().alias("stamp_from_payload"),
    )


def level_norm(level: Column, is_json: Column) -> Column:
    norm = F.upper(F.trim(level))
    return F.when(is_json & norm.isNotNull() & (norm != ""), norm).otherwise(F.lit("UNKNOWN"))


def level_daily_counts(routed: DataFrame) -> DataFrame:
    return routed.groupBy("bucket", level_norm(F.col("level"), F.col("is_json")).alias("level_norm")).agg(
        F.count(F.lit(1)).alias("events")
    )


def parse_failures(routed: DataFrame) -> DataFrame:
    return (
        routed.groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(~F.col("is_json")).alias("not_json"))
        .withColumn("share", F.col("not_json") / F.col("events"))
    )


def error_rate_by_logger(routed: DataFrame) -> DataFrame:
    is_error = F.upper(F.trim(F.col("level"))) == "ERROR"
    return (
        routed.filter(F.col("is_json"))
        .groupBy("bucket", "logger")
        .agg(F.count(F.lit(1)).alias("events"), F.count_if(F.coalesce(is_error, F.lit(False))).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("events"))
    )


def late_events(routed: DataFrame) -> DataFrame:
    """Events routed to an earlier UTC day than their message arrived on."""
    ev_day = utc_date(F.col("event_time"))
    msg_day = utc_date(F.col("timestamp"))
    return routed.filter(F.col("stamp_from_payload") & (ev_day < msg_day)).select(
        "partition", "offset", "event_time", "timestamp", F.datediff(msg_day, ev_day).alias("days_late")
    )
