"""Triggers of the streams and the buckets of routed logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from jobsmith.operators.logs import bucket_name
from jobsmith.streaming import queries


def test_trigger_kinds():
    class Writer:
        def trigger(self, **kind):
            return kind

    assert queries._trigger(Writer(), "30 seconds") == {"processingTime": "30 seconds"}
    assert queries._trigger(Writer(), None) == queries._trigger(Writer(), "availableNow") == {"availableNow": True}


def test_buckets_are_utc_days(spark):
    times = [dt.datetime(2024, 3, 1, 0, 0, tzinfo=dt.timezone(dt.timedelta(hours=7))), dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)]
    found = spark.createDataFrame([(t,) for t in times], "t timestamp").coalesce(1).select(bucket_name(F.col("t"))).collect()
    assert [r[0] for r in found] == ["logs-2024.02.29", "logs-2024.03.01"]
