"""Salary terms, company spellings, the roles board and repost rates against plain Python versions."""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from collections import Counter

import pytest

from jobsmith.functions.salary import salary_terms
from jobsmith.operators.companies import company_directory
from jobsmith.plans import common, postings_reports

# Made-up salary texts and what they say.
SALARIES = {
    "10 - 15 triệu": ("VND", 10, 15),
    "15–10 Triệu": ("VND", 10, 15),
    "7,5 triệu": ("VND", 7.5, 7.5),
    "Tới 20 triệu": ("VND", None, 20),
    unicodedata.normalize("NFD", "Lên tới 20 triệu"): ("VND", None, 20),
    "Trên  1,000 USD": ("USD", 1000, None),
    "$1.000.000": ("USD", 1_000_000, 1_000_000),
    "1,000.50 usd": ("USD", 1000.5, 1000.5),
    "1.0005 usd": ("USD", 1.0005, 1.0005),
    "1.5.000 usd": ("USD", None, None),
    "5..6 usd": ("USD", 5, 6),
    "1 2 3 triệu": ("VND", None, None),
    "10 triệu hoặc 500 USD": (None, None, None),
    "trieu 10": (None, None, None),
    "triệu": ("VND", None, None),
    "": (None, None, None),
    None: (None, None, None),
}


def test_salary_terms(spark):
    table = spark.createDataFrame([(t,) for t in SALARIES], "t string")
    found = table.select("t", salary_terms(table["t"]).alias("s")).select("t", "s.*").collect()
    assert {r.t: (r.currency, r.low, r.high) for r in found} == SALARIES


def plain_spelling(description):
    text = unicodedata.normalize("NFC", description or "")
    lines = [re.sub(r"\s+", " ", line).strip() for line in text.split("\n")]
    named = [line for line in lines if line.upper().startswith(("CÔNG TY ", "CHI NHÁNH CÔNG TY "))]
    return named[-1] if named else None


def plain_directory(descriptions):
    spellings = Counter(filter(None, map(plain_spelling, descriptions)))
    company = {s: s.upper().removeprefix("CHI NHÁNH ") for s in spellings}
    total = Counter()
    for spelling, n in spellings.items():
        total[company[spelling]] += n
    return {(s, company[s], n, total[company[s]]) for s, n in spellings.items()}


def test_company_directory(spark, medium):
    # Made-up descriptions with odd spaces, line ends and accents, beside the stored ones.
    odd = [None, "", "CÔNG TY", " Công ty  A \r\nmô tả", "x CÔNG TY B", "Chi nhánh công ty A\ncông ty b", unicodedata.normalize("NFD", "CÔNG TY A")]
    table = spark.createDataFrame([(t,) for t in odd], "Description string").unionByName(common.distinct(spark, medium).select("Description"))
    descriptions = [r.Description for r in table.collect()]
    assert {tuple(r) for r in company_directory(table).collect()} == plain_directory(descriptions)


def test_normalise_salaries_keeps_every_posting(spark, small):
    found = postings_reports.normalise_salaries(spark, small)
    assert found.count() == common.distinct(spark, small).count()
