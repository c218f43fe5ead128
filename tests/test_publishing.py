"""Publishing to a topic folder, and archived postings that never arrived.  All postings are made up."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from jobsmith.operators.messages import decode_messages, encode_messages
from jobsmith.plans.crawl_jobs import archive_to_topic
from jobsmith.schemas import ENVELOPE_SCHEMA, POSTING_FIELDS, RAW_POSTING_SCHEMA
from jobsmith.sources import archive
from jobsmith.sources.sinks import TopicSink, publish


def postings(spark, *titles):
    return spark.createDataFrame([(t, "5 triệu", None, "", "x" * 50) for t in titles], RAW_POSTING_SCHEMA)


def test_sent_holds_this_batch_only(spark, tmp_path):
    sink = TopicSink(folder=f"{tmp_path}/topic")
    first = publish(encode_messages(postings(spark, "a", "b"), keep=("Title",)), sink)
    second = publish(encode_messages(postings(spark, "c", "d" * 500), keep=("Title",)), sink, max_value_bytes=400)
    assert [r.Title for r in second.sent.collect()] == ["c"]
    assert (second.successful, second.failed, second.total) == (1, 1, 2)
    topic = spark.read.parquet(sink.folder)
    assert sorted(r.Title for r in topic.collect()) == ["a", "b", "c"]
    stamps = topic.select("Title", F.col("value").cast("string").alias("v")).collect()
    sent = first.sent.unionByName(second.sent).select("Title", F.col("value").cast("string").alias("v")).collect()
    assert sorted(stamps) == sorted(sent)


def land(spark, sent, folder, first):
    """What a broker does: give the envelopes places and times."""
    rows = [(r.key, r.value, "jobs_topic", 0, first + n, None, 0) for n, r in enumerate(sent.collect())]
    at = F.timestamp_seconds(F.lit(1_710_000_000))
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn("timestamp", at).write.mode("append").parquet(f"{folder}/job_messages.parquet")


def test_archive_is_published_once(spark, tmp_path):
    bodies = [
        json.dumps([{"Title": "a", "Salary": 15}, {"Title": "a", "Salary": "15"}, {"Title": "b"}, {"other": 1}, 7]),
        json.dumps({"Title": "c", "Description": "nhiều\ndòng"}, indent=2),
        '[{"Title": "cut off"',
        "",
    ]
    files = spark.createDataFrame([(f"f{i}", b) for i, b in enumerate(bodies)], "file_name string, body string")
    files.withColumn("modified_at", F.current_timestamp()).write.parquet(f"{tmp_path}/archive_files.parquet")
    land(spark, encode_messages(postings(spark, "elsewhere").unionByName(spark.createDataFrame([("b", None, None, None, None)], RAW_POSTING_SCHEMA))), tmp_path, 0)

    sent = archive_to_topic(spark, str(tmp_path))
    rows = {tuple(r[f] for f in POSTING_FIELDS) for r in sent.collect()}
    assert sent.count() == 2 and rows == {("a", "15", None, None, None), ("c", None, None, None, "nhiều\ndòng")}
    decoded = decode_messages(sent.withColumn("timestamp", F.current_timestamp())).select(*POSTING_FIELDS)
    assert {tuple(r) for r in decoded.collect()} == rows
    land(spark, sent, tmp_path, 10)
    assert archive_to_topic(spark, str(tmp_path)).count() == 0


def test_missing_archive_holds_no_postings(spark, tmp_path):
    land(spark, encode_messages(postings(spark, "a")), tmp_path, 0)
    assert archive_to_topic(spark, str(tmp_path)).count() == 0
    assert archive.parse_archive(archive.read_archive_folder(spark, f"{tmp_path}/nowhere")).count() == 0


def test_archive_round_trip(spark, tmp_path):
    rows = [("Kế \"toán\"", None, "", " x ", "a\r\nb c"), (None,) * 5]
    for _ in range(2):
        archive.append_archive(spark.createDataFrame(rows, RAW_POSTING_SCHEMA), f"{tmp_path}/archive")
    assert sorted(map(tuple, archive.read_appended(spark, f"{tmp_path}/archive").collect()), key=str) == sorted(rows * 2, key=str)
    (tmp_path / "stored").mkdir()
    (tmp_path / "stored" / "one.json").write_text('[{"Title": 15.50}]')
    stored = archive.parse_archive(archive.read_archive_folder(spark, f"{tmp_path}/stored")).collect()
    assert [r.Title for r in stored] == ["15.50"]
