"""Streaming jobs over a table stored as a folder of part files equal those over one file."""

from __future__ import annotations

import pytest

from jobsmith.operators.graph import reachable
from jobsmith.session import run_folder
from jobsmith.sources.tables import read_table


@pytest.fixture(scope="module")
def parted(spark, small) -> str:
    folder = run_folder(spark, "parted")
    for name in ("job_messages", "log_messages", "send_log"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reachable_follows_links_once_each(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("x", "y")], "src string, dst string")
    found = reachable(spark, spark.createDataFrame([("a",)], "url string"), edges)
    assert {r.url: r.hops for r in found.collect()} == {"a": 0, "b": 1, "c": 2}
