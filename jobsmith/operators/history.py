"""What stored postings said over time, and which postings were open when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.time import utc_date
from jobsmith.operators.messages import content_digest
from jobsmith.operators.ordered import stretches
from jobsmith.schemas import POSTING_FIELDS
from jobsmith.session import run_folder
from jobsmith.sources.tables import store


def version_history(sheet: DataFrame, slices: int | None = None) -> DataFrame:
    """One row per version of each page: its content, when it was valid and how many captures confirm it.

    A version begins with a page's first capture and with each capture whose
    fields differ from those of the capture before.  It is valid until the next
    one begins, so versions leave no gap.  Rows without a url are left out.

    Only digests of the fields are put in order; texts are fetched for the first
    capture of each version.
    """
    known = sheet.filter(F.col("url").isNotNull())
    ordered = stretches(known.select("url", "captured_at", "seq", content_digest().alias("content")), "url", ("captured_at", "seq"), "content", slices)
    versions = ordered.groupBy("url", "stretch").agg(
        F.min(F.struct("captured_at", "seq")).alias("first"), F.count(F.lit(1)).alias("captures")
    )
    versions = store(versions.select("url", "stretch", "first.*", "captures"), run_folder(sheet.sparkSession, "versions"))
    after = versions.select("url", (F.col("stretch") - 1).alias("stretch"), F.col("captured_at").alias("valid_to"))
    dated = versions.join(after, ["url", "stretch"], "left")
    return dated.join(known.select("seq", *POSTING_FIELDS), "seq").select(
        "url",
        F.col("stretch").cast("int").alias("version"),
        "seq",
        *POSTING_FIELDS,
        F.col("captured_at").alias("valid_from"),
        "valid_to",
        "captures",
    )


def open_postings_daily(postings: DataFrame) -> DataFrame:
    """Per UTC day and primary location, how many postings opened, closed and were open.

    A posting is open from the day of its first send to that of its last.  Only
    days on which something opens or closes are counted up, by running sums; the
    days between them are filled in from the last sum.
    """
    ends = F.array(
        F.struct(utc_date(F.col("first_seen")).alias("day"), F.lit(1).alias("opened"), F.lit(0).alias("closed")),
        F.struct(utc_date(F.col("last_seen")).alias("day"), F.lit(0).alias("opened"), F.lit(1).alias("closed")),
    )
    moves = (
        postings.select("primary_location", F.inline(ends))
        .groupBy("primary_location", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    by_day = Window.partitionBy("primary_location").orderBy("day")
    left = F.sum(F.col("opened") - F.col("closed")).over(by_day)  # still open on the day after
    days = moves.withColumn("left", left).withColumn("next", F.lead("day").over(by_day))
    quiet = F.when((F.col("left") > 0) & (F.datediff("next", "day") > 1), F.sequence(F.date_add("day", 1), F.date_sub("next", 1)))
    rows = F.concat(
        F.array(F.struct("day", (F.col("left") + F.col("closed")).alias("open_postings"), "opened", "closed")),
        F.transform(
            F.coalesce(quiet, F.array().cast("array<date>")),
            lambda d: F.struct(d.alias("day"), F.col("left").alias("open_postings"), F.lit(0).cast("bigint").alias("opened"), F.lit(0).cast("bigint").alias("closed")),
        ),
    )
    return days.select("primary_location", F.inline(rows)).select("day", "primary_location", "open_postings", "opened", "closed")


def weekly_salary_trend(postings: DataFrame) -> DataFrame:
    """Mean and exact median average salary of new postings per industry and week, which starts on Monday.

    Postings are first counted per distinct salary.  The median is read off the
    running sums of these counts, so no task holds the salaries of a whole group.
    """
    seen = utc_date(F.col("first_seen"))
    week = F.date_sub(seen, F.weekday(seen)).alias("week_start")
    group = ("week_start", "industry")
    counts = postings.groupBy(week, "industry", F.col("salary_average").alias("v")).agg(F.count(F.lit(1)).alias("n"))
    paid = F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)
    in_group = Window.partitionBy(*group)
    upto = F.sum(paid).over(in_group.orderBy(F.col("v").asc_nulls_first()))
    ranked = counts.withColumns({"upto": upto, "paid": paid, "total": F.sum(paid).over(in_group)})

    def holds(rank: Column) -> Column:  # the value at this place among the sorted ones, from 1
        return F.when((F.col("upto") - F.col("paid") < rank) & (rank <= F.col("upto")), F.col("v"))

    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("postings"),
        F.sum("paid").alias("with_salary"),
        (F.sum(F.col("v") * F.col("n")) / F.sum(F.when(F.col("v").isNotNull(), F.col("n")))).alias("avg_salary"),
        ((F.max(holds(low)) + F.max(holds(high))) / 2).alias("median_salary"),
    )
