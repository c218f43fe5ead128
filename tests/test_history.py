"""Version history, stock of open postings and weekly salaries against plain Python versions.  All rows are made up."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import statistics

import pytest

from jobsmith.operators.history import open_postings_daily, version_history, weekly_salary_trend
from jobsmith.operators.ordered import stretches

START = dt.datetime(2024, 3, 1)
SHEET = "seq long, url string, Title string, Salary string, Location string, Experience string, Description string, captured_at timestamp"


def plain_versions(rows):
    out = []
    known = sorted((r for r in rows if r[1] is not None), key=lambda r: (r[1], r[7], r[0]))
    for url, captures in itertools.groupby(known, key=lambda r: r[1]):
        versions = [list(v) for _, v in itertools.groupby(captures, key=lambda r: r[2:7])]
        for n, version in enumerate(versions):
            until = versions[n + 1][0][7] if n + 1 < len(versions) else None
            out.append((url, n + 1, version[0][0], *version[0][2:7], version[0][7], until, len(version)))
    return sorted(out, key=lambda r: r[:2])


@pytest.mark.parametrize("slices", [1, 5, 16])
def test_version_history(spark, slices):
    draw = random.Random(slices)
    rows = []
    for seq in range(400):
        url = draw.choice(["hot", "hot", "hot", None, *map(str, range(40))])
        fields = ("t", draw.choice([None, "", "10"]), "x", "y", draw.choice(["d", "d", "e"]))
        rows.append((seq, url, *fields, START + dt.timedelta(hours=draw.randrange(60))))
    draw.shuffle(rows)
    found = [tuple(r) for r in version_history(spark.createDataFrame(rows, SHEET), slices).collect()]
    assert sorted(found, key=lambda r: r[:2]) == plain_versions(rows)


def test_version_history_of_an_empty_sheet(spark):
    assert version_history(spark.createDataFrame([], SHEET)).collect() == []


def test_null_groups_and_values_form_stretches(spark):
    rows = [(None, 1, None), (None, 2, None), (None, 3, "a"), ("g", 1, "a"), ("g", 2, None)]
    found = stretches(spark.createDataFrame(rows, "g string, n int, v string"), "g", ("n",), "v", 3).collect()
    assert {(r.g, r.n): (r.stretch, r.starts) for r in found} == {
        (None, 1): (1, True), (None, 2): (1, False), (None, 3): (2, True), ("g", 1): (1, True), ("g", 2): (2, True),
    }


def postings(draw, n):
    for _ in range(n):
        first = START + dt.timedelta(hours=draw.randrange(24 * 40))
        last = first + dt.timedelta(hours=draw.choice([0, 5, 24 * 9, 24 * 30]))
        yield draw.choice([None, "", "Huế", "Hà Nội"]), draw.choice(["Sales", "Other"]), draw.choice([None, 7.5, 8.0, 12.0, 20.0]), first, last


POSTING = "primary_location string, industry string, salary_average double, first_seen timestamp, last_seen timestamp"


def test_open_postings_daily(spark):
    rows = list(postings(random.Random(2), 60))
    expected = {}
    for place, _, _, first, last in rows:
        day = first.date()
        while day <= last.date():
            counts = expected.setdefault((day, place), [0, 0, 0])
            counts[0] += 1
            counts[1] += day == first.date()
            counts[2] += day == last.date()
            day += dt.timedelta(days=1)
    found = open_postings_daily(spark.createDataFrame(rows, POSTING)).collect()
    assert {(r.day, r.primary_location): [r.open_postings, r.opened, r.closed] for r in found} == expected
    assert len(found) == len(expected)


def test_weekly_salary_trend(spark):
    rows = list(postings(random.Random(3), 80)) + [(None, "Sales", None, dt.datetime(2024, 8, 4, 23), dt.datetime(2024, 8, 5))]
    weeks = {}
    for _, industry, salary, first, _ in rows:
        weeks.setdefault((first.date() - dt.timedelta(days=first.weekday()), industry), []).append(salary)
    found = weekly_salary_trend(spark.createDataFrame(rows, POSTING)).collect()
    assert len(found) == len(weeks)
    for r in found:
        salaries = weeks[r.week_start, r.industry]
        paid = [s for s in salaries if s is not None]
        assert (r.postings, r.with_salary) == (len(salaries), len(paid))
        assert r.median_salary == (statistics.median(paid) if paid else None)
        assert r.avg_salary == (pytest.approx(statistics.mean(paid)) if paid else None)
