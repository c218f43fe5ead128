"""The most similar other roles of every posting, by the rare words they share.

Comparing all postings that share a word would grow with the square of their
number.  Postings are instead laid out in several orders in which similar ones
tend to stand close together, and each is compared exactly with those in its
stretch of an order.  The work grows with the postings, however many of them
share a word.  Few postings find too few partners that way; they are compared
with some holders of each of their words, enough to fill their list.

Reposts with the same words are one *profile*: they are compared once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.functions.text import words
from jobsmith.operators.reposts import repost_groups
from jobsmith.session import run_folder
from jobsmith.sources.tables import store

ID = ("source_partition", "source_offset")
GROUP = ("group_partition", "group_offset")

#: Orders that postings are laid out in, and the sort keys of each.
ORDERS, KEYS = 8, 3
#: Profiles compared with one another in a stretch, and words that are multiplied at a time.
STRETCH, WORDS_AT_A_TIME = 512, 4096

LINKS = "profile binary, other binary, similarity double"


def related_postings(postings: DataFrame, best: int = 5) -> DataFrame:
    """The ``best`` postings most similar to each of ``postings`` that are no reposts of it.

    ``postings`` are curated distinct postings.  A word of title and description
    that n of N postings hold weighs ln(N / n); the similarity is the cosine of
    the postings' weights.  Each value is exact, but a more similar posting may be
    missed.  A posting has fewer than ``best`` rows only if fewer others share a
    word with it that not all postings hold; without such words it has none.
    """
    spark = postings.sparkSession
    used = (*ID, "Title", "Description", "title_cleaned", "company_name", "primary_location")
    posts = store(postings.select(*used), run_folder(spark, "related_texts"))
    members = store(_profiled(posts, repost_groups(spark, posts)), run_folder(spark, "related_members"))
    total = members.count()
    profiles = store(_weighed(members, total), run_folder(spark, "related_profiles"))

    near = store(_best_links(_compare_stretches(profiles, total, best), best), run_folder(spark, "related_links"))
    links = _best_links(near.unionByName(_links_by_word(profiles, near, best)), best)

    in_profile = Window.partitionBy("profile").orderBy(*ID)
    shown = members.select("profile", *ID).withColumn("_n", F.row_number().over(in_profile)).filter(F.col("_n") <= best)
    shown = shown.select(F.col("profile").alias("other"), *(F.col(c).alias(c.replace("source", "related")) for c in ID))
    by_similarity = Window.partitionBy("profile").orderBy(F.desc("similarity"), "related_partition", "related_offset")
    ranked = links.join(shown, "other").withColumn("rank", F.row_number().over(by_similarity)).filter(F.col("rank") <= best)
    return members.select("profile", *ID).join(ranked, "profile").select(
        *ID, "rank", "related_partition", "related_offset", "similarity"
    )


def _profiled(posts: DataFrame, groups: DataFrame) -> DataFrame:
    """Every posting with its repost group, its distinct terms (hashed) and the profile that both make up."""
    nothing = F.array().cast("array<string>")
    texts = F.concat(*(F.coalesce(words(F.col(c)), nothing) for c in ("Title", "Description")))
    terms = F.array_sort(F.transform(F.array_distinct(texts), lambda t: F.xxhash64(t)))
    termed = posts.select(*ID, terms.alias("terms")).join(groups.select(*ID, *GROUP), [*ID])
    return termed.withColumn("profile", F.unhex(F.md5(F.to_json(F.struct(*GROUP, "terms")))))


def _sort_key(order: int, key: int) -> Column:
    """The least of the terms' random numbers, which tend to be lower the more a term weighs.

    Two profiles have the same key with a probability near the weight they share.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64("term", F.lit(order), F.lit(key)), 11) + F.lit(0.5)) / F.lit(2.0**53)
    return F.min(-F.log(drawn) / F.col("weight"))


def _weighed(members: DataFrame, total: int) -> DataFrame:
    """One row per profile with its terms and squared weights, their sum and the sort keys of every order.

    A term is named by the number of its holders and its place among the terms
    with as many, which packs well.
    """
    one_each = members.groupBy("profile", *GROUP).agg(F.any_value("terms").alias("terms"), F.count(F.lit(1)).alias("postings"))
    held = one_each.select("profile", *GROUP, "postings", F.explode("terms").alias("term"))
    holders = held.groupBy("term").agg(F.sum("postings").alias("n")).filter(F.col("n") < total)
    place = F.row_number().over(Window.partitionBy("n").orderBy("term"))
    weight = F.pow(F.log(F.lit(float(total)) / F.col("n")), F.lit(2.0))
    weights = holders.select("term", weight.alias("weight"), (F.shiftleft("n", 32) + place).alias("name"))
    keys = [_sort_key(order, key).alias(f"key_{order}_{key}") for order in range(ORDERS) for key in range(KEYS)]
    gathered = held.join(weights, "term").groupBy("profile", *GROUP, "postings").agg(
        F.collect_list(F.struct(F.col("name").alias("term"), "weight")).alias("terms"), F.sum("weight").alias("length"), *keys
    )
    orders = F.array(*(F.struct(*(F.col(f"key_{order}_{key}").alias(f"k{key}") for key in range(KEYS))) for order in range(ORDERS)))
    return gathered.select("profile", *GROUP, "postings", "terms", "length", orders.alias("orders"))


def _best_links(links: DataFrame, best: int) -> DataFrame:
    """The ``best`` partners of each profile; a pair found several times counts once."""
    once = links.repartition("profile").groupBy("profile", "other").agg(F.max("similarity").alias("similarity"))
    in_order = Window.partitionBy("profile").orderBy(F.desc("similarity"), "other")
    return once.withColumn("_n", F.row_number().over(in_order)).filter(F.col("_n") <= best).drop("_n")


def _pack(terms: pa.Array) -> pa.Array:
    """Each list of term names as a few bytes: the gaps between them, alike bytes together, compressed."""
    gaps = (np.diff(np.sort(names.values.to_numpy()), prepend=0) for names in terms)
    return pa.array([zlib.compress(g.view(np.uint8).reshape(-1, 8).T.tobytes()) for g in gaps], pa.binary())


def _unpack(packed: pa.Array) -> list[np.ndarray]:
    gaps = (np.frombuffer(zlib.decompress(p.as_py()), np.uint8).reshape(8, -1).T for p in packed)
    return [np.cumsum(np.ascontiguousarray(g).view(np.int64).ravel()) for g in gaps]


def _compare_stretches(profiles: DataFrame, total: int, best: int) -> DataFrame:
    """Links of every profile to the ``best`` of other groups in its stretch of each order."""
    packed = profiles.select("profile", *GROUP, F.arrow_udf(_pack, "binary")("terms.term").alias("terms"), "length", "orders")
    placed = packed.select("profile", *GROUP, "terms", "length", F.posexplode("orders").alias("order", "keys"))
    in_order = ("order", "keys", "profile")
    laid_out = placed.repartitionByRange(*in_order).sortWithinPartitions(*in_order).drop("order", "keys")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pieces = -(-batch.num_rows // STRETCH)
            edges = [batch.num_rows * i // pieces for i in range(pieces + 1)] if pieces else []
            for start, end in zip(edges, edges[1:]):
                yield _links_within(batch.slice(start, end - start), total, best)

    return laid_out.mapInArrow(compare, LINKS)


def _shared_weight(terms: list[np.ndarray], total: int) -> np.ndarray:
    """For every two rows, the sum of the squared weights of the terms that both hold."""
    flat = np.concatenate(terms)
    rows = np.repeat(np.arange(len(terms)), [len(names) for names in terms])
    _, term, holders = np.unique(flat, return_inverse=True, return_counts=True)
    weight = np.log(total / (flat >> 32))
    shared = holders > 1
    column = np.cumsum(shared) - 1
    kept = shared[term]
    rows, columns, weight = rows[kept], column[term[kept]], weight[kept]
    sums = np.zeros((len(terms), len(terms)))
    for start in range(0, int(shared.sum()), WORDS_AT_A_TIME):
        part = (columns >= start) & (columns < start + WORDS_AT_A_TIME)
        held = np.zeros((len(terms), WORDS_AT_A_TIME))
        held[rows[part], columns[part] - start] = weight[part]
        sums += held @ held.T
    return sums


def _links_within(stretch: pa.RecordBatch, total: int, best: int) -> pa.RecordBatch:
    length = np.sqrt(stretch.column("length").to_numpy())
    similarity = _shared_weight(_unpack(stretch.column("terms")), total) / np.outer(length, length)
    partition, offset = (stretch.column(c).to_numpy() for c in GROUP)
    similarity[(partition[:, None] == partition) & (offset[:, None] == offset)] = 0.0
    nearest = np.argsort(-similarity, axis=1, kind="stable")[:, :best]
    rows = np.repeat(np.arange(len(nearest)), nearest.shape[1])
    others = nearest.ravel()
    found = similarity[rows, others]
    some = found > 0
    names = stretch.column("profile")
    columns = [names.take(pa.array(rows[some])), names.take(pa.array(others[some])), pa.array(np.minimum(found[some], 1.0))]
    return pa.RecordBatch.from_arrays(columns, ["profile", "other", "similarity"])


def _links_by_word(profiles: DataFrame, near: DataFrame, best: int) -> DataFrame:
    """Links by single words for the profiles whose ``near`` links lead to fewer than ``best`` postings.

    Of each word's holders, ``best`` of a group and twice as many in all are
    enough: without the profile's own group, ``best`` are left or all there are.
    """
    sizes = profiles.select(F.col("profile").alias("other"), "postings")
    filled = near.join(sizes, "other").groupBy("profile").agg(F.sum("postings").alias("n")).filter(F.col("n") >= best)
    short = profiles.join(filled, "profile", "left_anti").select("profile", *GROUP, "terms", "length")
    asked = short.select("profile", *(F.col(c).alias(f"own_{c}") for c in GROUP), F.explode("terms.term").alias("term"))

    held = profiles.select(F.col("profile").alias("other"), *GROUP, F.explode("terms.term").alias("term"))
    held = held.join(asked.select("term").distinct(), "term", "left_semi")
    in_group = F.row_number().over(Window.partitionBy("term", *GROUP).orderBy("other"))
    some = held.withColumn("_n", in_group).filter(F.col("_n") <= best).drop("_n")
    in_term = F.row_number().over(Window.partitionBy("term").orderBy("other"))
    some = some.withColumn("_n", in_term).filter(F.col("_n") <= 2 * best).drop("_n")

    foreign = (F.col("own_group_partition") != F.col("group_partition")) | (F.col("own_group_offset") != F.col("group_offset"))
    pairs = asked.join(some, "term").filter(foreign).select("profile", "other").distinct()
    partner = profiles.select(F.col("profile").alias("other"), F.col("terms").alias("other_terms"), F.col("length").alias("other_length"))
    both = pairs.join(short.select("profile", "terms", "length"), "profile").join(partner, "other")
    shared = F.aggregate(F.array_intersect("terms", "other_terms"), F.lit(0.0), lambda sum_, t: sum_ + t["weight"])
    similarity = F.least(shared / F.sqrt(F.col("length") * F.col("other_length")), F.lit(1.0))
    return both.select("profile", "other", similarity.alias("similarity"))
