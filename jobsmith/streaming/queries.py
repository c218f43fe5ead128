"""Streaming queries built from the same stages as the batch jobs.

Sinks are the native Parquet file sink (its commit log makes replay after a
failure exactly-once and hides files of unfinished batches) or, for stateful
aggregates in update mode, a changelog: each micro-batch's updated rows are
written to ``<path>/_epoch=<n>`` with overwrite, so a replayed batch
replaces its own output; the current state is the newest row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from jobsmith.operators.curate import curate, with_curated_fields
from jobsmith.operators.logs import level_norm, route_logs
from jobsmith.operators.messages import content_digest, decode_messages, delivery_tally, has_content
from jobsmith.rules import DEFAULT_RULES, Rules
from jobsmith.schemas import POSTING_FIELDS


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "availableNow":
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def curated_stream(envelopes: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The curated columns of a stream; its progress reports the rows of each batch as ``curated``.

    A batch's time is a constant in Spark's compiled code.  Added after the rows are
    counted, it has code of its own, and the field rules need not be compiled for every batch.
    """
    fields = curate(decode_messages(envelopes), rules, clock=F.lit(None).cast("timestamp"))
    counted = fields.observe("curated", F.count(F.lit(1)).alias("rows"))
    return counted.withColumn("processing_timestamp", F.current_timestamp())


def write_stream(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger: str | None = "30 seconds",
    partition_by: tuple[str, ...] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Append every micro-batch to a Parquet folder with a checkpoint."""
    writer = df.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer.outputMode("append"), trigger).start()


def write_changelog(
    df: DataFrame, path: str, checkpoint: str, trigger: str | None = "30 seconds", name: str | None = None
) -> StreamingQuery:
    """Update-mode aggregate -> idempotent per-batch folders of changed rows."""

    def land(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_epoch={batch_id}")

    writer = df.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(land)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start()


def changelog_state(spark: SparkSession, path: str, keys: tuple[str, ...], schema) -> DataFrame:
    """Current state of a changelog: per key, the row of the newest batch."""
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField("_epoch", T.LongType())])).parquet(path)
    values = [c for c in log.columns if c not in (*keys, "_epoch")]
    newest = F.max_by(F.struct(*values), F.col("_epoch")).alias("_v")
    return log.groupBy(*keys).agg(newest).select(*keys, "_v.*")


def city_hourly_counts(envelopes: DataFrame, delay: str = "4 days", rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Postings per UTC hour window and primary location, watermark-bounded."""
    cur = with_curated_fields(decode_messages(envelopes), rules)
    agg = (
        cur.withWatermark("kafka_timestamp", delay)
        .groupBy(F.window("kafka_timestamp", "1 hour"), F.col("primary_location"))
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    return agg.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "primary_location",
        "postings",
    )


def dedup_postings(envelopes: DataFrame) -> DataFrame:
    """Emit each five-field content the first time it is read; state keyed by a digest."""
    decoded = decode_messages(envelopes, keep=("partition", "offset"))
    rows = decoded.filter(has_content()).withColumn("_ck", content_digest())
    return rows.dropDuplicates(["_ck"]).select(
        *POSTING_FIELDS,
        F.col("partition").alias("source_partition"),
        F.col("offset").alias("source_offset"),
        F.col("kafka_timestamp").alias("timestamp"),
    )


def log_level_counts(envelopes: DataFrame) -> DataFrame:
    routed = route_logs(envelopes)
    return routed.groupBy("bucket", level_norm(F.col("level"), F.col("is_json")).alias("level_norm")).agg(
        F.count(F.lit(1)).alias("events")
    )


def delivery_tally_stream(send_log: DataFrame) -> DataFrame:
    return delivery_tally(send_log, F.col("ok"), by=("batch_id",))
