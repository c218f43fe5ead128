"""Daily field coverage of curated rows against a plain Python count."""

from __future__ import annotations

from datetime import datetime

from jobsmith.operators.curate import field_coverage, field_defaults

COLS = (
    "title_cleaned string, salary_min int, salary_max int, salary_average double, salary_category string, "
    "primary_location string, experience_years int, company_name string, company_size string, industry string, "
    "kafka_timestamp timestamp"
)

# made-up curated rows; the last timestamp sits one microsecond before midnight UTC
ROWS = [
    ("dev", 10, 20, 15.0, "High", "Hà Nội", 2, "CÔNG TY A", "50 nhân viên", "Sales", datetime(2024, 1, 1, 1)),
    ("", None, None, None, "Not Specified", "", 0, "", "", "Other", datetime(2024, 1, 1, 2)),
    (None, 5, None, 5.0, "Low", None, None, None, None, "Other", datetime(2024, 1, 1, 23, 59, 59, 999999)),
    ("kế toán", None, None, None, "Negotiable", "Đà Nẵng", 3, "CÔNG TY B", "", "Logistics", datetime(2024, 1, 2)),
]


def _is_default(field, v):
    if field in ("title_cleaned", "primary_location", "company_name", "company_size"):
        return v is None or v == ""
    if field in ("salary_min", "salary_max", "salary_average"):
        return v is None
    if field == "salary_category":
        return v == "Not Specified"
    if field == "experience_years":
        return (v or 0) == 0
    return v == "Other"


def test_field_coverage_counts(spark):
    df = spark.createDataFrame(ROWS, COLS)
    names = df.columns
    want = {}
    for row in ROWS:
        rec = dict(zip(names, row))
        day = rec["kafka_timestamp"].date()
        for field, _ in field_defaults():
            n, d = want.get((day, field), (0, 0))
            want[(day, field)] = (n + 1, d + int(_is_default(field, rec[field])))
    got = {(r.day, r.field): (r.rows, r.defaulted, r.share) for r in field_coverage(df).collect()}
    assert set(got) == set(want)
    for k, (n, d) in want.items():
        assert got[k] == (n, d, d / n)
