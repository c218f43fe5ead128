"""The curated posting table: field rules applied to decoded messages.

``with_curated_fields`` adds every curated column and keeps the input columns;
``curate`` returns exactly the 21 curated columns in table order.  Both are
pure projections (no shuffle, no Python), so a streaming query and a batch
backfill share them.  Lower-cased title and description are projected once and
reused by the keyword rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.functions import fields as R
from jobsmith.functions.time import utc_date
from jobsmith.rules import DEFAULT_RULES, Rules
from jobsmith.schemas import CURATED_COLUMNS


def with_curated_fields(parsed: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None) -> DataFrame:
    """Decoded postings (Title..Description, kafka_timestamp) plus all curated columns."""
    clock = F.current_timestamp() if clock is None else clock
    keep = [F.col(c) for c in parsed.columns]
    step1 = parsed.select(
        *keep,
        R.squish(F.col("Title")).alias("title_cleaned"),
        R.squish(F.col("Salary")).alias("salary_cleaned"),
        R.squish(F.col("Location")).alias("location_cleaned"),
        R.squish(F.col("Experience")).alias("experience_cleaned"),
        F.lower(F.col("Description")).alias("_desc_lower"),
    )
    step2 = step1.select(
        "*",
        F.lower(F.col("title_cleaned")).alias("_title_lower"),
        R.salary_min(F.col("salary_cleaned"), rules).alias("salary_min"),
        R.is_negotiable(F.col("salary_cleaned"), rules).alias("salary_negotiable"),
        R.primary_location(F.col("location_cleaned")).alias("primary_location"),
        R.is_major_city(F.col("location_cleaned"), rules).alias("is_major_city"),
        R.experience_years(F.col("experience_cleaned"), rules).alias("experience_years"),
        R.company_name(F.col("Description"), rules).alias("company_name"),
        R.company_size(F.col("Description"), rules).alias("company_size"),
        R.requires_english(F.col("_desc_lower"), rules).alias("requires_english"),
        R.is_remote(F.col("_desc_lower"), rules).alias("remote_work"),
    )
    step3 = step2.select(
        "*",
        R.salary_max(F.col("salary_cleaned"), F.col("salary_min"), rules).alias("salary_max"),
        R.experience_level(F.col("experience_years"), rules).alias("experience_level"),
        R.industry(F.col("_title_lower"), F.col("_desc_lower"), rules).alias("industry"),
        R.job_id(F.col("company_name"), F.col("primary_location"), F.col("kafka_timestamp")).alias("job_id"),
        clock.alias("processing_timestamp"),
    )
    return step3.select(
        "*",
        R.salary_average(F.col("salary_min"), F.col("salary_max")).alias("salary_average"),
        R.salary_category(F.col("salary_negotiable"), F.col("salary_min"), F.col("salary_max"), rules).alias(
            "salary_category"
        ),
    ).drop("_desc_lower", "_title_lower")


def curate(parsed: DataFrame, rules: Rules = DEFAULT_RULES, clock: Column | None = None) -> DataFrame:
    """Decoded postings -> the 21 curated columns, one row per input row."""
    return with_curated_fields(parsed, rules, clock).select(*CURATED_COLUMNS)


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) == "")


def field_defaults() -> tuple[tuple[str, Column], ...]:
    """Curated fields, each with a test for the value its rule gives when it finds nothing in the text."""
    return (
        ("title_cleaned", _blank("title_cleaned")),
        ("salary_min", F.col("salary_min").isNull()),
        ("salary_max", F.col("salary_max").isNull()),
        ("salary_average", F.col("salary_average").isNull()),
        ("salary_category", F.col("salary_category") == "Not Specified"),
        ("primary_location", _blank("primary_location")),
        ("experience_years", F.coalesce(F.col("experience_years"), F.lit(0)) == 0),
        ("company_name", _blank("company_name")),
        ("company_size", _blank("company_size")),
        ("industry", F.col("industry") == "Other"),
    )


def field_coverage(curated: DataFrame) -> DataFrame:
    """Per UTC day of message time and curated field: rows, rows left empty or at the default, and their share.

    One grouped aggregate counts every field at once (combined map-side, so a
    busy day is folded before the shuffle); the small per-day result is then
    turned into one row per field.
    """
    defaults = field_defaults()
    counts = curated.groupBy(utc_date(F.col("kafka_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(test).alias(f"_d_{name}") for name, test in defaults],
    )
    per_field = F.array(*[F.struct(F.lit(name).alias("field"), F.col(f"_d_{name}").alias("defaulted")) for name, _ in defaults])
    return counts.select("day", "rows", F.inline(per_field)).select(
        "day", "field", "rows", "defaulted", (F.col("defaulted") / F.col("rows")).alias("share")
    )
