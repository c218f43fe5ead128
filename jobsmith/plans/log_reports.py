"""Jobs over the logs topic: routing into daily buckets and daily log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsmith.operators import logs as L
from jobsmith.operators.messages import dedupe_envelopes
from jobsmith.plans.common import LOG_MESSAGES
from jobsmith.sources.tables import read_table

ROUTED_COLUMNS = (
    "partition", "offset", "timestamp", "event_time", "bucket", "is_json",
    "level", "logger", "host", "message", "raw",
)


def routed_unique_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of envelopes landed once each, routed first so that only the fields a report uses are moved."""
    return dedupe_envelopes(L.route_logs(read_table(spark, data_dir, LOG_MESSAGES), keep=("topic",)))


def log_level_daily_counts(spark, data_dir):
    """Log events per daily bucket and normalised level."""
    return L.level_daily_counts(routed_unique_logs(spark, data_dir))


def log_parse_failures(spark, data_dir):
    """Daily count and share of log events that are not JSON objects."""
    return L.parse_failures(routed_unique_logs(spark, data_dir))


def error_rate_by_logger(spark, data_dir):
    """Daily error rate of each logger."""
    return L.error_rate_by_logger(routed_unique_logs(spark, data_dir))


def late_log_events(spark, data_dir):
    """Events whose own timestamp routes them to an earlier day than their arrival."""
    return L.late_events(routed_unique_logs(spark, data_dir))
