"""Each job that has a plain SQL statement of its result must return exactly that result."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pytest

from jobsmith.plans import checked_sql, crawl_jobs, postings_reports

JOBS = {
    "delivery_tally": postings_reports.delivery_tally,
    "offset_gap_report": postings_reports.offset_gap_report,
    "dedupe_landed_envelopes": postings_reports.dedupe_landed_envelopes,
    "send_topic_reconciliation": postings_reports.send_topic_reconciliation,
    "latest_page_snapshot": crawl_jobs.latest_page_snapshot,
    "sheet_salary_changes": postings_reports.sheet_salary_changes,
    "message_key_skew": postings_reports.message_key_skew,
    "decode_job_messages": postings_reports.decode_job_messages,
    "distinct_postings": postings_reports.distinct_postings,
    "daily_posting_counts": postings_reports.daily_posting_counts,
    "unpublished_sheet_rows": postings_reports.unpublished_sheet_rows,
    "capture_to_publish_lag": postings_reports.capture_to_publish_lag,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _rows(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def duckdb_result(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(n for n in checked_sql.all_sql() if n in JOBS))
def test_job_matches_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    sql = checked_sql.all_sql()[name]
    expected = _rows(duckdb_result(path, sql))
    got = _rows(JOBS[name](spark, path).collect())
    assert len(got) == len(expected)
    assert got == expected


def test_every_statement_has_a_job():
    assert set(checked_sql.all_sql()) <= set(JOBS)
