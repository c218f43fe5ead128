"""Batch sinks: Parquet tables, envelope folders and Kafka topics."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from jobsmith.operators.messages import DEFAULT_MAX_VALUE_BYTES
from jobsmith.session import run_folder
from jobsmith.sources.tables import store


def append_table(df: DataFrame, path: str) -> None:
    """Append to an unpartitioned Parquet table; write errors propagate."""
    df.write.mode("append").parquet(path)


@dataclass(frozen=True)
class TopicSink:
    """Where envelopes go: a Kafka topic, or an envelope folder (Parquet) when no broker."""

    topic: str = "jobs_topic"
    bootstrap_servers: str | None = None
    folder: str | None = None
    kafka_options: dict = field(
        default_factory=lambda: {
            "kafka.acks": "all",
            "kafka.retries": "3",
            "kafka.compression.type": "gzip",
            "kafka.batch.size": "16384",
            "kafka.linger.ms": "5",
            "kafka.max.block.ms": "60000",
            "kafka.max.in.flight.requests.per.connection": "1",
        }
    )


@dataclass
class PublishResult:
    sent: DataFrame
    successful: int
    failed: int
    total: int


def publish(envelopes: DataFrame, sink: TopicSink, max_value_bytes: int | None = DEFAULT_MAX_VALUE_BYTES) -> PublishResult:
    """Send ``key``/``value`` envelopes; values over the size cap are not sent and count as failed.

    Envelopes are first stored in a folder of their own and sent from there, so
    ``sent`` holds exactly what this call sent, whatever the topic held before.
    Counts are gathered while they are stored.  A broker or file-system error
    fails the job.  A ``partition`` column says where each envelope goes; without
    one the broker decides by key.
    """
    if not (sink.bootstrap_servers or sink.folder):
        raise ValueError("a topic sink needs bootstrap servers or a folder")
    fits = F.lit(True) if max_value_bytes is None else F.length(F.col("value")) <= max_value_bytes
    obs = Observation("publish")
    tagged = envelopes.withColumn("_fits", F.coalesce(fits, F.lit(True))).observe(
        obs,
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("_fits")).alias("failed"),
    )
    to_send = tagged.filter(F.col("_fits")).drop("_fits").withColumn("topic", F.lit(sink.topic))
    sent = store(to_send, run_folder(envelopes.sparkSession, "sent"))
    if sink.bootstrap_servers:
        (
            sent.select("key", "value", *(c for c in ("partition",) if c in sent.columns))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", sink.bootstrap_servers)
            .option("topic", sink.topic)
            .options(**sink.kafka_options)
            .save()
        )
    else:
        sent.write.mode("append").parquet(sink.folder)
    metrics = obs.get
    total, failed = int(metrics.get("total", 0)), int(metrics.get("failed", 0))
    return PublishResult(sent=sent, successful=total - failed, failed=failed, total=total)
