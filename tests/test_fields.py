"""Curation rules on hand-written field values, including odd spellings."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsmith.operators.curate import with_curated_fields
from jobsmith.rules import NEGOTIABLE_FIXED
from jobsmith.schemas import POSTING_FIELDS, RAW_POSTING_SCHEMA

TS = dt.datetime(2024, 1, 2, 3, 4, 5)

SALARY_CASES = [
    ("10 - 40 triệu", 10, 40, 25.0, False, "High"),
    ("15 triệu", 15, 15, 15.0, False, "Medium"),
    ("8 - 10 triệu", 8, 10, 9.0, False, "Medium"),
    ("6 - 9 triệu", 6, 9, 7.5, False, "Low"),
    ("Tới 30 triệu", 30, 30, 30.0, False, "High"),
    ("Trên 20 triệu", 20, 20, 20.0, False, "High"),
    ("7.5 - 12.5 triệu", 5, None, 5.0, False, "Low"),
    ("1,000 - 2,000 USD", 1, None, 1.0, False, "Low"),
    ("500 USD", 500, 500, 500.0, False, "High"),
    ("10 - 15 Triệu", 10, None, 10.0, False, "Medium"),
    ("8 đến 40 triệu", 40, 40, 40.0, False, "High"),
    ("10 – 15 triệu", 15, 15, 15.0, False, "Medium"),
    ("Thoả thuận", None, None, None, False, "Not Specified"),
    ("Thỏa thuận", None, None, None, True, "Negotiable"),
    ("THOA THUAN 25 triệu", 25, 25, 25.0, True, "Negotiable"),
    ("vài triệu", None, None, None, False, "Not Specified"),
    ("  10   -  19 triệu ", 10, 19, 14.5, False, "Medium"),
    ("", None, None, None, False, "Not Specified"),
    (None, None, None, None, False, "Not Specified"),
]

LOCATION_CASES = [
    ("Hà Nội", "Hà Nội", True),
    ("Hồ Chí Minh & 3 nơi khác", "Hồ Chí Minh", True),
    ("Hải Phòng & 7 nơi khác", "Hải Phòng", False),
    ("Hồ Chí Minh, Hà Nội", "Hồ Chí Minh", True),
    ("Bình Dương, Đà Nẵng", "Bình Dương", True),
    ("Cần Thơ, Huế & 2 nơi khác", "Cần Thơ, Huế", False),
    ("TP.HCM", "TP.HCM", False),
    ("  HÀ   NỘI ", "HÀ NỘI", True),
    ("\tHà\xa0Nội", " Hà\xa0Nội", False),
    ("& 2 nơi khác", "", False),
    (None, None, False),
]

EXPERIENCE_CASES = [
    ("Không yêu cầu 2 năm", 0, "Fresher"),
    ("1 năm", 1, "Junior"),
    (" 2   năm ", 2, "Junior"),
    ("3 năm", 3, "Mid-Level"),
    ("99999999999 năm", None, "Senior"),
    ("6năm", 6, "Senior"),
    ("Dưới 1 năm", 1, "Junior"),
    ("Trên 5 năm", 5, "Mid-Level"),
    ("1 - 3 năm", 3, "Mid-Level"),
    ("1.5 năm", 5, "Mid-Level"),
]


def _curate_one_field(spark, field, values, rules=None):
    rows = []
    for v in values:
        rec = {f: None for f in POSTING_FIELDS}
        rec[field] = v
        rows.append((*[rec[f] for f in POSTING_FIELDS], TS))
    schema = T.StructType([*RAW_POSTING_SCHEMA.fields, T.StructField("kafka_timestamp", T.TimestampType())])
    df = spark.createDataFrame(rows, schema).withColumn(
        "_i", F.monotonically_increasing_id()
    )
    out = with_curated_fields(df, rules) if rules else with_curated_fields(df)
    return [r.asDict() for r in out.orderBy("_i").collect()]


def test_salary_rules(spark):
    got = _curate_one_field(spark, "Salary", [c[0] for c in SALARY_CASES])
    for case, row in zip(SALARY_CASES, got):
        want = dict(zip(("salary_min", "salary_max", "salary_average", "salary_negotiable", "salary_category"), case[1:]))
        assert {k: row[k] for k in want} == want, case[0]


def test_negotiable_fix_accepts_both_spellings(spark):
    got = _curate_one_field(spark, "Salary", ["Thoả thuận", "Thỏa thuận"], NEGOTIABLE_FIXED)
    assert [r["salary_negotiable"] for r in got] == [True, True]
    assert [r["salary_category"] for r in got] == ["Negotiable", "Negotiable"]


def test_location_rules(spark):
    got = _curate_one_field(spark, "Location", [c[0] for c in LOCATION_CASES])
    for case, row in zip(LOCATION_CASES, got):
        assert (row["primary_location"], row["is_major_city"]) == case[1:], repr(case[0])


def test_experience_rules(spark):
    got = _curate_one_field(spark, "Experience", [c[0] for c in EXPERIENCE_CASES])
    for case, row in zip(EXPERIENCE_CASES, got):
        assert (row["experience_years"], row["experience_level"]) == case[1:], repr(case[0])


DESCRIPTION_CASES = [
    # (description, company name, company size, English, remote)
    ("x\nCÔNG TY TNHH An Phú \n100-499 nhân viên\nCÔNG TY B", "CÔNG TY TNHH An Phú ", "100-499 nhân viên", False, False),
    ("Công ty A\n25 nhân viên, 30 nhân viên", "", "25 nhân viên", False, False),
    ("CÔNG TY\nA", "", "", False, False),
    ("Tiếng Anh khá; REMOTE", "", "", True, True),
    ("english, làm việc tại nhà", "", "", True, True),
    ("bán hàng Online", "", "", False, True),
    ("1.000 nhân viên", "", "000 nhân viên", False, False),
    (None, None, None, False, False),
]


def test_description_rules(spark):
    got = _curate_one_field(spark, "Description", [c[0] for c in DESCRIPTION_CASES])
    for case, row in zip(DESCRIPTION_CASES, got):
        assert tuple(row[c] for c in ("company_name", "company_size", "requires_english", "remote_work")) == case[1:], repr(case[0])


def test_titles_are_trimmed_and_squeezed(spark):
    cases = {"  Kế   toán\t\n trưởng ": "Kế toán trưởng", "\tA": " A", "": "", None: None, "A\xa0 B": "A\xa0 B"}
    assert [r["title_cleaned"] for r in _curate_one_field(spark, "Title", list(cases))] == list(cases.values())


def test_first_matching_industry_wins(spark):
    titles = {"LOGISTICS Sales": "Logistics", "Telesales kinh doanh": "Sales", "Trưởng phòng Kinh Doanh": "Business Development", "Kế toán": "Other", None: "Other"}
    assert [r["industry"] for r in _curate_one_field(spark, "Title", list(titles))] == list(titles.values())
    texts = {"ngành Logistics": "Logistics", "sales, kinh doanh": "Other"}
    assert [r["industry"] for r in _curate_one_field(spark, "Description", list(texts))] == list(texts.values())


def test_job_id_and_processing_time(spark):
    seconds = int(TS.timestamp())
    rows = [(None, None, "Hà Nội, Huế", None, "CÔNG TY A", TS), (None, None, None, None, "x", TS), (None, None, "Huế", None, None, None)]
    schema = T.StructType([*RAW_POSTING_SCHEMA.fields, T.StructField("kafka_timestamp", T.TimestampType())])
    found = with_curated_fields(spark.createDataFrame(rows, schema).coalesce(1), clock=F.lit(TS)).collect()
    assert [r.job_id for r in found] == [f"CÔNG TY A_Hà Nội_{seconds}", f"_{seconds}", "Huế"]
    assert {r.processing_timestamp for r in found} == {TS}


def test_all_null_payload_curates_to_defaults(spark):
    (row,) = _curate_one_field(spark, "Title", [None])
    assert row["salary_category"] == "Not Specified"
    assert row["is_major_city"] is False
    assert row["experience_years"] == 0
