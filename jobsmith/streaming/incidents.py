"""Grouping the errors of each service into incidents, whatever order they arrive in.

Two errors of one logger belong together when no more than a gap of time lies
between them.  Time is cut into slots as long as the gap, so errors in one slot
always belong together.  The stream keeps a summary per logger and slot that does
not depend on the order of its rows: first and last error, hosts, and a bitmap of
the offsets seen, by which a message that landed twice counts once.  A late error
only changes its slot, and incidents are joined from slots when they are read;
so no error is dropped, and one may join two incidents.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsmith.operators.logs import route_logs
from jobsmith.streaming.queries import changelog_state

GAP = dt.timedelta(hours=1)

_KEYS = ("logger", "slot", "topic", "partition", "block")
_STATE = (
    "logger string, slot long, topic string, partition int, block long,"
    "started_at timestamp, ended_at timestamp, offsets binary, hosts array<string>"
)


def _micros(gap: dt.timedelta) -> int:
    return max(1, gap // dt.timedelta(microseconds=1))


def error_slots(envelopes: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Log envelopes -> a summary of errors per logger, slot and block of offsets of a topic partition."""
    routed = route_logs(envelopes, keep=("topic",))
    errors = routed.filter(F.col("is_json") & (F.upper(F.trim("level")) == "ERROR"))
    return errors.groupBy(
        "logger",
        F.floor(F.unix_micros("event_time") / F.lit(_micros(gap))).alias("slot"),
        "topic",
        "partition",
        F.bitmap_bucket_number("offset").alias("block"),
    ).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("offsets"),
        F.collect_set("host").alias("hosts"),
    )


def join_slots(slots: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """Summaries of slots -> one row per incident.  A logger's slots, not its errors, pass one task."""
    per_slot = slots.groupBy("logger", "slot").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum(F.bitmap_count("offsets")).alias("errors"),
        F.array_distinct(F.flatten(F.collect_list("hosts"))).alias("hosts"),
    )
    in_time = Window.partitionBy("logger").orderBy("slot")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    numbered = per_slot.withColumn("_new", F.coalesce(pause > _micros(gap), F.lit(True)).cast("int")).withColumn(
        "_incident", F.sum("_new").over(in_time)
    )
    return (
        numbered.groupBy("logger", "_incident")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("errors").alias("errors"),
            F.size(F.array_distinct(F.flatten(F.collect_list("hosts")))).cast("bigint").alias("hosts"),
        )
        .drop("_incident")
    )


def read_incidents(spark: SparkSession, path: str, gap: dt.timedelta = GAP) -> DataFrame:
    """All incidents so far, open ones included, from what a stream of ``error_slots`` wrote with the same gap."""
    return join_slots(changelog_state(spark, path, _KEYS, spark.createDataFrame([], _STATE).schema), gap)
