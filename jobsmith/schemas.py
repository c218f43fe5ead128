"""Schemas of envelopes, payloads and the curated posting table."""

from __future__ import annotations

from pyspark.sql import types as T

# The layout a Kafka source produces, also used for envelope folders on disk.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

POSTING_FIELDS = ("Title", "Salary", "Location", "Experience", "Description")

RAW_POSTING_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in POSTING_FIELDS])

PAYLOAD_SCHEMA = T.StructType(
    list(RAW_POSTING_SCHEMA.fields) + [T.StructField("ingestion_time", T.DoubleType())]
)

PAYLOAD_NAMES = POSTING_FIELDS + ("ingestion_time",)

CURATED_COLUMNS = (
    "job_id",
    "title_cleaned",
    "salary_cleaned",
    "salary_min",
    "salary_max",
    "salary_average",
    "salary_negotiable",
    "salary_category",
    "location_cleaned",
    "primary_location",
    "is_major_city",
    "experience_cleaned",
    "experience_years",
    "experience_level",
    "company_name",
    "company_size",
    "industry",
    "requires_english",
    "remote_work",
    "kafka_timestamp",
    "processing_timestamp",
)

SEND_LOG_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("payload_bytes", T.IntegerType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("error", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
