"""Placing documents into shards by jump consistent hashing.

A document's shard follows from its key and the number of shards alone, with no
table of ring positions to keep.  One more shard takes over its even part of
the keys and moves no other key (Lamping and Veach, 2014).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.llm.tables import Steps

#: Parts of a shard numbered side by side; more parts only make each one smaller.
SLICES = 256


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    keys = keys.astype(np.uint64)
    shard, following = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        draw = ((keys[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def shard_of(key: Column | str, shards: int) -> Column:
    """The shard of a key of any type; all null keys share one shard."""

    def place(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False).view(np.uint64), shards).astype(np.int32))

    return F.arrow_udf(place, "int")(F.xxhash64(key))


def number_within_shards(placed: DataFrame, order: list[str]) -> DataFrame:
    """Add ``slot``: the row's place in its ``shard``, from 0 without gaps.

    A shard is numbered in slices, so no task sorts a whole shard.  Rows equal
    in all ``order`` columns are interchangeable.
    """
    sliced = Steps(placed, "shards")(placed.withColumn("slice", F.pmod(F.xxhash64(*order), F.lit(SLICES)).cast("int")))
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("shard", "slice").agg(F.count("*").alias("n")).select(
        "shard", "slice", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    within = F.row_number().over(Window.partitionBy("shard", "slice").orderBy(*order))
    return (
        sliced.withColumn("slot", within)
        .join(starts, ["shard", "slice"])
        .withColumn("slot", F.col("start") + F.col("slot") - 1)
        .select(*placed.columns, "slot")
    )


def shard_table(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Where every document goes: (key, size, text_crc32, law, shard, slot, grown_shard).

    ``size`` is the text's UTF-8 bytes plus the 8 of its key; a null text counts
    as empty.  ``grown_shard`` is the shard after one more is added.  ``law``
    names what decides a shard: the ``key``.
    """
    placed = docs.select(
        key,
        (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col(text), F.lit(""))).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(key, shards).alias("shard"),
        shard_of(key, shards + 1).alias("grown_shard"),
    )
    return number_within_shards(placed, [key, "text_crc32", "size"]).select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def spread_over_shards(docs: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """``docs`` with their ``shard``, moved so that files hold few shards each.

    An existing ``shard`` column is replaced.  Partitions follow the shard but
    are split where one grows large, so no task holds a whole shard.
    """
    return docs.withColumn("shard", shard_of(docs[key], shards)).hint("rebalance", "shard")
