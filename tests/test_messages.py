"""Envelope encoding and decoding: exact round trip and odd values."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsmith.operators import messages
from jobsmith.operators.messages import decode_messages, dedupe_envelopes, encode_messages, quarantine
from jobsmith.plans import postings_reports
from jobsmith.schemas import ENVELOPE_SCHEMA, POSTING_FIELDS, RAW_POSTING_SCHEMA

TS = dt.datetime(2024, 5, 6, 7, 8, 9)

# Made-up postings for the test, with NULLs, empty strings and non-ASCII text.
POSTINGS = [
    ("Kế toán", "10 - 15 triệu", "Hà Nội", "1 năm", "Mô tả\ncông việc"),
    (None, None, None, None, None),
    ("", "", "", "", ""),
    ('Quote " and \\ slash', "Thỏa thuận", None, "Không yêu cầu", "emoji \U0001F600"),
]


def _envelopes(spark, values):
    rows = [(None, v, "jobs_topic", 0, i, TS, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_round_trip(spark):
    df = spark.createDataFrame(POSTINGS, RAW_POSTING_SCHEMA).withColumn("_i", F.monotonically_increasing_id())
    enc = encode_messages(df, F.lit(TS).cast("timestamp"), keep=("_i",))
    env = enc.select(
        "_i", "key", "value", F.lit("jobs_topic").alias("topic"), F.lit(0).alias("partition"),
        F.col("_i").alias("offset"), F.lit(TS).cast("timestamp").alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    got = decode_messages(env, keep=("_i",)).orderBy("_i").collect()
    assert [tuple(r[f] for f in POSTING_FIELDS) for r in got] == POSTINGS
    assert [r["job_key"] for r in got] == ["Kế toán", "unknown", None, 'Quote " and \\ slash']
    assert all(r["ingestion_time"] == TS.replace(tzinfo=dt.timezone.utc).timestamp() for r in got)


def test_odd_values_decode_to_nulls_or_text(spark):
    values = [
        b"not json",
        b"[1, 2]",
        json.dumps({"Title": 5, "Salary": {"a": 1}}).encode(),
        json.dumps({"title": "lower-case name"}).encode(),
        None,
        b"",
        json.dumps({"Title": "x", "extra": 1}).encode(),
    ]
    got = decode_messages(_envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r["Title"] for r in got] == [None, None, "5", None, None, None, "x"]
    assert got[2]["Salary"] == '{"a":1}'


def test_quarantine_keeps_good_rows(spark):
    values = [b"not json", json.dumps({"Title": "ok"}).encode(), None, b"{}"]
    good, bad = quarantine(_envelopes(spark, values))
    assert sorted(r["offset"] for r in good.collect()) == [1]
    assert sorted(r["offset"] for r in bad.collect()) == [0, 2, 3]
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_dedupe_keeps_one_row_per_position(spark):
    env = _envelopes(spark, [b"{}", b"{}"]).unionByName(_envelopes(spark, [b"{}"]))
    assert dedupe_envelopes(env).count() == 2
    assert set(dedupe_envelopes(env).columns) == {f.name for f in ENVELOPE_SCHEMA.fields}
    assert isinstance(env.schema["value"].dataType, T.BinaryType)


def _landings(spark, places):
    """Made-up envelopes at (topic, partition, offset); those at one place are equal."""
    rows = [(None, repr(p).encode() if p[2] else None, *p, TS, 0) for p in places]
    return spark.createDataFrame(rows, T.StructType([T.StructField(f.name, f.dataType) for f in ENVELOPE_SCHEMA.fields]))


@pytest.mark.parametrize("slots", [1, 7, messages.SLOTS])
def test_long_rows_are_deduped_alike(spark, monkeypatch, slots):
    monkeypatch.setattr(messages, "SLOTS", slots)
    places = [("a", 0, 1), ("a", 0, 2), ("a", 1, 1), ("b", 0, 1), (None, 0, 1), ("a", None, 1), ("a", 0, None), (None, None, None)]
    for copied in ([], places[:1] * 50, places):
        env = _landings(spark, places + copied)
        once = dedupe_envelopes(env, long_rows=True)
        assert once.columns == env.columns
        assert Counter(map(repr, once.collect())) == Counter(map(repr, _landings(spark, places).collect()))
    assert dedupe_envelopes(_landings(spark, []), long_rows=True).count() == 0


def test_values_of_single_landings_are_not_shuffled(spark, tmp_path, capsys):
    _landings(spark, [("a", 0, n) for n in [*range(1, 1000), 5]]).write.parquet(f"{tmp_path}/job_messages.parquet")
    once = postings_reports.dedupe_landed_envelopes(spark, str(tmp_path))
    assert once.count() == 999
    once.explain("extended")
    plan = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].splitlines()
    grouped = next(n for n, line in enumerate(plan) if "Aggregate" in line and "value" in line)
    assert "Join LeftSemi" in plan[grouped + 1]  # only rows that may repeat are grouped with their values


def test_numbers_keep_their_digits(spark):
    # Made-up messages; the last is no JSON, as a number may not begin with 0.
    texts = ['15.50', '1e3', '-0', '1E400', '12345678901234567890123', '"7.10"', '{"a": 1}', 'true', '01.5']
    values = [f'{{"Title" : {t} , "Salary": "\\"Title\\": 1.0", "ingestion_time": 2.50}}'.encode() for t in texts]
    got = decode_messages(_envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r["Title"] for r in got] == [*texts[:5], "7.10", '{"a":1}', "true", None]
    assert {r["Salary"] for r in got[:-1]} == {'"Title": 1.0'} and {r["ingestion_time"] for r in got[:-1]} == {2.5}
