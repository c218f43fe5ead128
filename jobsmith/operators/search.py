"""Searching postings by words, best matches first.

An index of terms is built for the words that are searched for: which posting
holds which of them how often.  Searches are then joined to it by term, so the
work grows with the matches and not with searches times postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import words
from jobsmith.session import run_folder
from jobsmith.sources.tables import store

#: How fast further mentions of a term stop counting, and how far long postings are marked down (BM25).
SATURATION, LENGTH_SHARE = 1.2, 0.75

ID = ("source_partition", "source_offset")


def term_index(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """(source_partition, source_offset, length, term, times) for every posting and each of ``terms`` (term) in it.

    Each posting has one more row, without a term, so that all of them count in
    the statistics.  ``length`` is its number of words, repeats included.
    """
    nothing = F.array().cast("array<string>")
    texts = F.concat(*(F.coalesce(words(F.col(c)), nothing) for c in ("Title", "Description")))
    split = postings.select(*ID, texts.alias("_words")).select(*ID, F.size("_words").alias("length"), "_words")
    found = split.select(*ID, "length", F.explode("_words").alias("term")).join(terms.distinct(), "term", "left_semi")
    counted = found.groupBy(*ID, "length", "term").agg(F.count(F.lit(1)).alias("times"))
    every = split.select(*ID, "length", F.lit(None).cast("string").alias("term"), F.lit(0).cast("bigint").alias("times"))
    return counted.select(*every.columns).unionByName(every)


def search_postings(postings: DataFrame, searches: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` postings for each of ``searches`` (search), ranked by how well their words match.

    A rare term counts more than a common one, further mentions of a term count
    less and less, and a mention in a long posting counts less than in a short
    one.  Equal scores are ranked by partition and offset.  Null searches and
    postings that hold none of a search's words give no rows.
    """
    spark = postings.sparkSession
    asked = searches.select("search").distinct().select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("term"))
    index = store(term_index(postings, asked.select("term")), run_folder(spark, "term_index"))

    every = index.filter("term is null").agg(F.count(F.lit(1)).alias("n"), F.avg("length").alias("mean")).first()
    matches = index.filter("term is not null")
    holders = matches.groupBy("term").agg(F.count(F.lit(1)).alias("holders"))
    rarity = F.log1p((F.lit(every["n"]) - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighed = asked.join(holders, "term").select("search", "term", rarity.alias("rarity"))

    relative = F.col("length") / F.lit(every["mean"] or 1.0)
    damped = F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * relative)
    gain = F.col("rarity") * (SATURATION + 1) * F.col("times") / damped
    scores = matches.join(weighed, "term").groupBy("search", *ID).agg(F.round(F.sum(gain), 6).alias("score"))
    # Spark keeps the best rows of each task before it brings a search's rows together.
    in_order = Window.partitionBy("search").orderBy(F.desc("score"), *ID)
    return scores.withColumn("rank", F.row_number().over(in_order)).filter(F.col("rank") <= best).select("search", "rank", *ID, "score")
