"""Salary per title and description word against a plain Python computation."""

from __future__ import annotations

import math

import regex

from jobsmith.operators.postings import salary_by_skill

SPLIT = regex.compile(r"[^\p{L}\p{M}\p{N}]+")

# made-up postings: (title_cleaned, Description, salary_average)
ROWS = [
    ("lập trình viên java", "Java, SQL và Git. JAVA!", 20.0),
    ("kế toán", "Excel; sql", 9.5),
    ("java dev", None, 30.0),
    (None, "python\tpython", 15.0),
    ("", "", 12.0),
    ("tester", "không lương", None),
    ("data", "Python + SQL", 15.0),
]


def _words(text):
    return [w for w in SPLIT.split(text.lower()) if w] if text is not None else []


def _expected():
    by_term = {}
    for title, desc, salary in ROWS:
        if salary is None:
            continue
        for term in set(_words(title) + _words(desc)):
            by_term.setdefault(term, []).append(salary)
    out = {}
    for term, vals in by_term.items():
        vals.sort()
        out[term] = (len(vals), sum(vals) / len(vals), vals[math.ceil(0.5 * len(vals)) - 1], vals[0], vals[-1])
    return out


def test_salary_by_skill_matches_python(spark):
    df = spark.createDataFrame(ROWS, "title_cleaned string, Description string, salary_average double")
    got = {
        r.term: (r.postings, r.avg_salary, r.median_salary, r.min_salary, r.max_salary)
        for r in salary_by_skill(df).collect()
    }
    want = _expected()
    assert set(got) == set(want)
    for term, (n, avg, med, lo, hi) in want.items():
        g = got[term]
        assert g[0] == n and math.isclose(g[1], avg) and g[2:] == (med, lo, hi)
