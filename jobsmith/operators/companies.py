"""The spellings under which companies hire."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import composed

#: How a line that names the company begins, in upper case, and what marks a branch.
COMPANY, BRANCH = "CÔNG TY ", "CHI NHÁNH "


def company_line(description: Column) -> Column:
    """The last line that begins with a company's or branch's name, with single spaces and its own case."""
    lines = F.transform(F.split(composed(description), "\n"), lambda line: F.trim(F.regexp_replace(line, r"(?U)\s+", " ")))
    named = F.filter(lines, lambda line: F.upper(line).rlike(f"^(?:{BRANCH})?{COMPANY}"))
    return F.try_element_at(named, F.lit(-1))


def company_directory(postings: DataFrame) -> DataFrame:
    """Each spelling, the company it stands for, and the postings under this and under all its spellings.

    A company is its upper-cased name without the mark of a branch.
    """
    spellings = (
        postings.select(company_line(F.col("Description")).alias("spelling"))
        .filter("spelling is not null")
        .groupBy("spelling")
        .agg(F.count(F.lit(1)).alias("postings"))
    )
    company = F.regexp_replace(F.upper("spelling"), f"^{BRANCH}", "")
    of_company = F.sum("postings").over(Window.partitionBy("company"))
    return spellings.withColumn("company", company).select("spelling", "company", "postings", of_company.alias("company_postings"))
