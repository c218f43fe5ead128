"""Repost groups: connected components over shared description or shared title, company and place.

Links are never materialised as all pairs inside a key group.  Each group is a
star instead: every member links to the group's least member, found with one
aggregation per key.  Components of the star edges are then found by
large-star and small-star steps (``graph.connected_components``).  Keys are hashed with
SHA-256 before the join back, so long descriptions are not shuffled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsmith.functions.time import MICROS_PER_DAY
from jobsmith.operators.graph import connected_components
from jobsmith.session import run_folder
from jobsmith.sources.tables import store


def _star_edges(posts: DataFrame, key) -> DataFrame:
    keyed = posts.select("id", key.alias("_k")).filter(F.col("_k").isNotNull())
    reps = keyed.groupBy("_k").agg(F.min("id").alias("rep"))
    return keyed.join(reps, "_k").filter(F.col("id") != F.col("rep")).select(F.col("id").alias("a"), F.col("rep").alias("b"))


def repost_groups(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """Curated distinct postings -> (source id, group's least id, group size)."""
    posts = postings.select(
        F.struct("source_partition", "source_offset").alias("id"),
        "Description",
        "title_cleaned",
        "company_name",
        "primary_location",
    )
    desc_key = F.when(F.col("Description").isNotNull() & (F.col("Description") != ""), F.sha2("Description", 256))
    tcp_ok = (
        F.col("title_cleaned").isNotNull()
        & F.col("company_name").isNotNull()
        & (F.col("company_name") != "")
        & F.col("primary_location").isNotNull()
    )
    tcp_key = F.when(
        tcp_ok, F.sha2(F.to_json(F.array("title_cleaned", "company_name", "primary_location")), 256)
    )
    edges = _star_edges(posts, desc_key).unionByName(_star_edges(posts, tcp_key))
    labels = connected_components(spark, posts.select("id"), edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    out = labels.join(sizes, "label")
    return out.select(
        F.col("id.source_partition").alias("source_partition"),
        F.col("id.source_offset").alias("source_offset"),
        F.col("label.source_partition").alias("group_partition"),
        F.col("label.source_offset").alias("group_offset"),
        "group_size",
    )


def open_roles(spark: SparkSession, postings: DataFrame, days: int = 30) -> DataFrame:
    """One row per role sent within ``days`` days of the newest send, with the terms of its latest posting.

    A role is a group of reposts.  ``postings`` are curated distinct postings.
    """
    terms = (
        "title_cleaned", "company_name", "primary_location", "industry", "experience_level",
        "salary_min", "salary_max", "salary_negotiable",
    )
    groups = repost_groups(spark, postings).drop("group_size")
    latest = F.struct("last_seen", -F.col("source_partition"), -F.col("source_offset"))
    roles = (
        postings.select("source_partition", "source_offset", *terms, "sends", "first_seen", "last_seen")
        .join(groups, ["source_partition", "source_offset"])
        .groupBy("group_partition", "group_offset")
        .agg(
            F.max_by(F.struct(*terms), latest).alias("now"),
            F.count(F.lit(1)).alias("postings"),
            F.sum("sends").alias("sends"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    roles = store(roles, run_folder(spark, "roles"))
    newest = roles.agg(F.max("last_seen").alias("as_of")).first()["as_of"]
    open_since = F.unix_micros(F.lit(newest)) - days * MICROS_PER_DAY
    return roles.filter(F.unix_micros("last_seen") >= open_since).select(
        "group_partition", "group_offset", "now.*", "postings", "sends", "first_seen", "last_seen"
    )


def repost_rates(spark: SparkSession, postings: DataFrame) -> DataFrame:
    """Per named company, its curated distinct postings and how many of them sit in a group of two or more."""
    sizes = repost_groups(spark, postings).select("source_partition", "source_offset", "group_size")
    named = postings.filter(F.col("company_name") != "").select("source_partition", "source_offset", "company_name")
    return (
        named.join(sizes, ["source_partition", "source_offset"])
        .groupBy("company_name")
        .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("group_size") >= 2).alias("reposted"))
        .withColumn("repost_rate", F.col("reposted") / F.col("postings"))
    )
