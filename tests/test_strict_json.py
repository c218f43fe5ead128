"""Text that is nearly JSON, in every place where the library reads JSON.  All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsmith.functions.json import is_json
from jobsmith.functions.time import iso_instant
from jobsmith.operators.logs import route_logs
from jobsmith.operators.messages import decode_messages, quarantine
from jobsmith.sources.archive import corrupt_files, parse_archive

NOT_JSON = [
    '{"Title":"a"} trailing',
    '{"Title":"a"}{"Title":"b"}',
    '{"Title":"a"},{"Title":"b"}',
    '{"Title":"a"}],[{"Title":"b"}',
    '{"Title":"a"}] x',
    "{'Title':'a'}",
    '{"Title":"a\nb"}',
    '{"Title":NaN}',
    '{"Title":"a"',
    "   ",
]


def envelopes(spark, values):
    rows = [(None, bytearray(v, "utf-8"), "t", 0, i, dt.datetime(2024, 3, 2, 12), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"
    )


def test_only_one_whole_value_is_json(spark):
    good = ['{"a":1}', " [1, 2]\n", "15", '"x"', "null", '{"a":1,"a":2}']
    df = spark.createDataFrame([(t,) for t in [*good, *NOT_JSON, "", None]], "t string")
    got = [r[0] for r in df.select(is_json(F.col("t"))).collect()]
    assert got == [True] * len(good) + [False] * (len(NOT_JSON) + 2)


def test_near_json_decodes_to_nothing_and_is_quarantined(spark):
    df = envelopes(spark, NOT_JSON)
    assert {tuple(r)[1:7] for r in decode_messages(df).collect()} == {(None,) * 6}
    good, bad = quarantine(df)
    assert good.count() == 0
    assert {r.reason for r in bad.collect()} == {"malformed"}


def test_quarantine_reasons(spark):
    good, bad = quarantine(envelopes(spark, ["", "[1]", "7", '{"title":"a"}', '{"Title":null}']))
    assert [r.reason for r in bad.orderBy("offset").collect()] == ["empty", "not_object", "not_object", "no_payload_fields"]
    assert [r.offset for r in good.collect()] == [4]


def test_ingestion_time_takes_json_numbers_only(spark):
    values = ['{"Title":"a","ingestion_time":%s}' % t for t in ('"NaN"', '"12"', "12.5", "true", "null")]
    rows = decode_messages(envelopes(spark, values), keep=("offset",)).orderBy("offset").collect()
    assert [r.ingestion_time for r in rows] == [None, None, 12.5, None, None]
    assert {r.Title for r in rows} == {"a"}


def test_archive_takes_objects_only_and_reports_corrupt_files(spark):
    bodies = {
        "mixed": '[{"Title":"a"},"{\\"Title\\":\\"text\\"}",5,null,[{"Title":"n"}],{"Title":15}]',
        "lone": '{"Title":"b"}',
        "repeated": '[{"Title":"c","Title":"d"}]',
        "two": '{"Title":"a"}\n{"Title":"b"}',
        "break": '[{"Title":"a\nb"}]',
        "none": "[]",
        "empty": "",
    }
    files = spark.createDataFrame(list(bodies.items()), "file_name string, body string")
    got = sorted((r.file_name, r.Title) for r in parse_archive(files).collect())
    assert got == [("lone", "b"), ("mixed", "15"), ("mixed", "a"), ("repeated", "d")]
    assert sorted(r.file_name for r in corrupt_files(files).collect()) == ["break", "two"]


def test_logs_flag_near_json_and_read_repeated_names(spark):
    values = ['{"level":"INFO"} x', "{'level':'INFO'}", '{"level":"INFO","level":"ERROR"}', '{"level":3,"host":"h"}']
    rows = route_logs(envelopes(spark, values)).orderBy("offset").collect()
    assert [(r.is_json, r.level, r.host) for r in rows] == [
        (False, None, None), (False, None, None), (True, "ERROR", None), (True, None, "h"),
    ]


@pytest.mark.parametrize(
    "text, seconds",
    [
        ("2024-03-01T10:00+07:00", 1709262000),
        ("20240301T100000Z", 1709287200),
        ("2024-03-01T10:00:00.250Z", 1709287200.25),
        ("2024-03-01T10Z", 1709287200),
        ("2024-03-01 10:00:00+0700", 1709262000),
        ("2024-03-01T10:00:00", None),
        ("2024-13-01T10:00:00Z", None),
        ("yesterday", None),
    ],
)
def test_iso_instants(spark, text, seconds):
    got = spark.range(1).select(F.unix_micros(iso_instant(F.lit(text)))).first()[0]
    assert got == (None if seconds is None else int(seconds * 1_000_000))
