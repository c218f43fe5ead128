"""Spreading a topic's postings evenly over new partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsmith.operators.messages import content_digest, decode_messages, dedupe_envelopes, has_content
from jobsmith.operators.ordered import sums_before


def spread_evenly(envelopes: DataFrame, partitions: int) -> DataFrame:
    """Envelopes with a new ``partition`` and ``offset``; the old places are kept as ``source_...``.

    All envelopes of one posting go to the same partition.  Postings are laid end
    to end, and the line is cut into equal parts; a posting belongs to the part in
    which it begins.  So no partition exceeds an equal share by more than one
    posting.  Within a partition, offsets follow the time of the messages.
    """
    place = ("topic", "partition", "offset")
    content = F.when(has_content(), content_digest()).otherwise(F.concat_ws("/", *place))
    decoded = decode_messages(envelopes, keep=place).select(*place, content.alias("content"))
    placed = dedupe_envelopes(decoded)
    postings = placed.groupBy("content").agg(F.count(F.lit(1)).alias("n")).withColumn("all", F.lit(0))
    laid = sums_before(postings, "all", ("content",), "n", "before")
    total = laid.agg(F.sum("n")).first()[0] or 1
    parts = laid.select("content", F.floor(F.col("before") * partitions / total).cast("int").alias("new_partition"))

    moved = placed.join(parts, "content").select(*place, "new_partition")
    once = dedupe_envelopes(envelopes.select(*place, "key", "value", "timestamp"))
    timed = dedupe_envelopes(envelopes.select(*place, "timestamp")).join(moved, list(place)).withColumn("one", F.lit(1))
    numbered = sums_before(timed, "new_partition", ("timestamp", *place), "one", "new_offset")
    return once.join(numbered.select(*place, "new_partition", "new_offset"), list(place)).select(
        *(F.col(c).alias(f"source_{c}") for c in place),
        F.col("new_partition").alias("partition"),
        F.col("new_offset").alias("offset"),
        "timestamp",
        "key",
        "value",
    )
