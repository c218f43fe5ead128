"""Estimating the salary of postings that state none from those that do.

Postings that agree in certain fields tend to pay alike.  An estimate is the median
salary of the postings that agree in the most telling of them, or of all postings.
The same description, as in a repost, always counts.  Other fields count only if
they prove themselves: medians learned on one half of the training postings must
come clearly closer to the salaries of the other half than the overall median does.
So fields that say nothing about pay do no harm.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.functions.text import words
from jobsmith.operators.models import ModelReport, holdout_flag
from jobsmith.session import run_folder
from jobsmith.sources.tables import store

log = logging.getLogger(__name__)

#: Fields by which postings are compared after their description, the most telling ones first.
SIGNS = (
    ("title_cleaned", "company_size", "primary_location"),
    ("title_cleaned", "experience_level"),
    ("industry", "experience_level", "primary_location"),
    ("industry", "experience_level"),
    ("company_size",),
)
#: Postings that a group needs so that its median counts, except for the same description.
LEAST_POSTINGS = 5
#: Postings on which a sign is tried at least, and by how many standard errors it must do better.
LEAST_TRIED, CLEARLY = 30, 3.0


def _median(c: str) -> Column:
    """A bounded sketch; its value is always one of those observed."""
    return F.percentile_approx(c, 0.5, 10_000)


def _keys() -> list[Column]:
    """One key per sign, the description's words first; null where a posting has none of the fields."""
    described = words(F.col("Description"))
    text = F.when(F.size(described) > 0, F.xxhash64(described)).alias("sign_0")
    return [text, *(F.xxhash64(*fields).alias(f"sign_{k}") for k, fields in enumerate(SIGNS, 1))]


def _medians(paid: DataFrame, sign: int) -> DataFrame:
    least = LEAST_POSTINGS if sign else 1
    groups = paid.filter(F.col(f"sign_{sign}").isNotNull()).groupBy(f"sign_{sign}")
    return groups.agg(_median("salary_average").alias(f"median_{sign}"), F.count("*").alias("n")).filter(F.col("n") >= least).drop("n")


def _proves_itself(train: DataFrame, sign: int, overall: float) -> bool:
    tried = train.filter("half = 1").join(_medians(train.filter("half = 0"), sign), f"sign_{sign}")
    gain = F.abs(F.col("salary_average") - overall) - F.abs(F.col("salary_average") - F.col(f"median_{sign}"))
    found = tried.agg(F.avg(gain).alias("mean"), F.stddev(gain).alias("spread"), F.count("*").alias("n")).first()
    return found["n"] >= LEAST_TRIED and found["mean"] > CLEARLY * found["spread"] / found["n"] ** 0.5


def _estimate(rows: DataFrame, train: DataFrame, signs: list[int], overall: float) -> DataFrame:
    """``rows`` with ``estimate``."""
    for sign in signs:
        rows = rows.join(_medians(train, sign), f"sign_{sign}", "left")
    return rows.withColumn("estimate", F.coalesce(*(F.col(f"median_{sign}") for sign in signs), F.lit(overall)))


def salary_imputation(postings: DataFrame, folds: int = 5) -> tuple[DataFrame, ModelReport]:
    """Fill NULL salary averages of curated distinct postings with estimates.

    One posting in ``folds`` that state a salary is held out, by a hash of its
    content.  The report compares the mean absolute error on these with that of
    the median of all others.  Estimates lie within the salaries observed.  When
    no posting states a salary there is nothing to learn from, and every estimate
    is NULL.
    """
    half = F.pmod(F.xxhash64("source_partition", "source_offset"), F.lit(2)).alias("half")
    kept = postings.select("source_partition", "source_offset", "salary_average", holdout_flag(folds).alias("held"), half, *_keys())
    rows = store(kept, run_folder(postings.sparkSession, "salary_model"))
    columns = ("source_partition", "source_offset", F.col("salary_average").isNull().alias("imputed"))
    observed = rows.filter(F.col("salary_average").isNotNull())
    train = observed.filter("not held")
    overall = train.agg(_median("salary_average")).first()[0]
    if overall is None:
        return rows.select(*columns, F.col("salary_average").alias("salary_estimate")), ModelReport("salary_imputation", "mae", 0.0, 0.0, 0)

    signs = [0, *(k for k in range(1, len(SIGNS) + 1) if _proves_itself(train, k, overall))]
    error, plain = (F.avg(F.abs(F.col("salary_average") - guess)) for guess in (F.col("estimate"), F.lit(overall)))
    held = _estimate(observed.filter("held"), train, signs, overall).agg(error.alias("mae"), plain.alias("median"), F.count("*").alias("n")).first()
    report = ModelReport("salary_imputation", "mae", held["mae"] or 0.0, held["median"] or 0.0, held["n"])
    log.info("salary_imputation: held-out error %.3f, of the median %.3f, on %d postings; fields that count: %s",
             report.model_value, report.baseline_value, report.held_out_rows, ["Description", *(SIGNS[k - 1] for k in signs[1:])])
    filled = _estimate(rows, train, signs, overall)
    return filled.select(*columns, F.coalesce("salary_average", "estimate").alias("salary_estimate")), report
