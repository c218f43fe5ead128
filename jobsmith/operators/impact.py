"""What outages cost: the sends around each incident that failed or got lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ("sends", "failed", "unknown", "lost")


def incident_impact(incidents: DataFrame, sends: DataFrame, landed: DataFrame, gap: dt.timedelta, topic: str = "jobs_topic") -> DataFrame:
    """Per incident (logger, started_at, ended_at), the sends from ``gap`` before it to ``gap`` after it, by outcome.

    ``lost`` sends were acknowledged with a place at which ``landed`` (topic,
    partition, offset) has no message.  A send counts for every incident it is
    near.  Time is cut into slots as long as the gap, and incidents and sends meet
    by slot.
    """
    micros = max(1, gap // dt.timedelta(microseconds=1))
    there = landed.filter(F.col("topic") == topic).select("partition", "offset").distinct().withColumn("there", F.lit(True))
    placed = F.col("partition").isNotNull() & F.col("offset").isNotNull()
    outcomes = {
        "sends": F.lit(True),
        "failed": ~F.col("ok"),
        "unknown": F.col("ok").isNull(),
        "lost": F.col("ok") & placed & F.col("there").isNull(),
    }
    counted = (
        sends.select("sent_at", "ok", "partition", "offset")
        .join(there, ["partition", "offset"], "left")
        .groupBy(F.unix_micros("sent_at").alias("at"))
        .agg(*(F.count_if(test).alias(name) for name, test in outcomes.items()))
        .withColumn("slot", F.floor(F.col("at") / F.lit(micros)))
    )
    low, high = F.unix_micros("started_at") - micros, F.unix_micros("ended_at") + micros
    near = incidents.select("logger", "started_at", "ended_at", low.alias("low"), high.alias("high"))
    slots = F.sequence(F.floor(F.col("low") / F.lit(micros)), F.floor(F.col("high") / F.lit(micros)))
    touched = near.withColumn("slot", F.explode(slots)).join(counted, "slot").filter("at between low and high")
    every = touched.select("logger", "started_at", "ended_at", *COUNTS).unionByName(
        incidents.select("logger", "started_at", "ended_at", *(F.lit(0).cast("bigint").alias(c) for c in COUNTS))
    )
    return every.groupBy("logger", "started_at", "ended_at").agg(*(F.sum(c).alias(c) for c in COUNTS))
