"""The salary and industry models."""

import pytest
from pyspark.sql import functions as F

from jobsmith.operators.models import BANDS, industry_text_classifier, salary_band_classifier
from jobsmith.operators.salary_model import salary_imputation
from jobsmith.plans.common import curated_distinct


def test_salary_imputation_fills_every_gap_within_the_observed_range(spark, small):
    postings = curated_distinct(spark, small)
    filled, report = salary_imputation(postings)
    stated = {(r.source_partition, r.source_offset): r.salary_average for r in postings.collect()}
    known = [v for v in stated.values() if v is not None]
    rows = filled.collect()
    assert len(rows) == len(stated) and report.held_out_rows > 0
    for r in rows:
        value = stated[r.source_partition, r.source_offset]
        assert r.imputed == (value is None)
        assert min(known) <= r.salary_estimate <= max(known)
        assert r.imputed or r.salary_estimate == value


def test_salary_imputation_without_any_salary_estimates_nothing(spark, small):
    postings = curated_distinct(spark, small).withColumn("salary_average", F.lit(None).cast("double"))
    filled, report = salary_imputation(postings)
    assert {(r.imputed, r.salary_estimate) for r in filled.collect()} == {(True, None)}
    assert report.held_out_rows == 0


def test_salary_bands_are_predicted_where_none_is_stated(spark, small):
    rows = salary_band_classifier(curated_distinct(spark, small))[0].collect()
    assert rows and all(r.predicted_band in BANDS and r.salary_category not in BANDS for r in rows)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_salary_estimates_beat_the_median(spark, data_root, size):
    _, report = salary_imputation(curated_distinct(spark, f"{data_root}/{size}"))
    assert report.beats_baseline(higher_is_better=False), report


def test_fields_that_tell_the_salary_are_used(spark):
    # Made-up postings whose size of company decides the salary.
    kinds = "source_partition int, source_offset long, title_cleaned string, company_size string, primary_location string,"
    kinds += "industry string, experience_level string, Title string, Salary string, Location string, Experience string, Description string, salary_average double"
    rows = [(0, k, f"t{k}", f"{k % 3}", "x", "i", "e", f"t{k}", None, None, None, f"text {k}", None if k % 10 == 0 else 10.0 * (k % 3) + k % 2) for k in range(600)]
    filled, report = salary_imputation(spark.createDataFrame(rows, kinds))
    assert report.model_value < 1 < report.baseline_value
    assert all(abs(r.salary_estimate - 10.0 * (r.source_offset % 3)) <= 1 for r in filled.collect())


def test_industries_are_told_by_other_words_than_the_keywords(spark):
    # Made-up postings; the words beside the keywords say which industry it is.
    beside = {"Sales": ("telesales", "gọi khách"), "Business Development": ("kinh doanh", "hợp đồng"), "Other": ("", "sửa máy")}
    rows = []
    for k in range(300):
        industry = list(beside)[k % 3]
        keyword, others = beside[industry]
        missed = k % 20 == 0  # the rule finds no keyword here
        rows.append((0, k, f"{'' if missed else keyword} {others} {k}", f"{others} {k * 7}", "Other" if missed else industry, str(k), None, None, None))
    kinds = "source_partition int, source_offset long, title_cleaned string, Description string, industry string, Title string, Salary string, Location string, Experience string"
    labelled, report = industry_text_classifier(spark.createDataFrame(rows, kinds))
    assert report.beats_baseline(higher_is_better=True)
    assert all(r.predicted_industry == list(beside)[r.source_offset % 3] for r in labelled.collect())
