"""Comparing and adding up rows in order, when one group may hold a large share of all rows.

A window over a whole group puts the group in one task.  Here the sorted rows are
cut into slices of about equal size; each slice is worked on by itself, and a
summary with one row per group and slice carries over what crosses their borders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.session import run_folder
from jobsmith.sources.tables import store


def _in_slices(rows: DataFrame, group: str, order: tuple[str, ...], slices: int | None) -> DataFrame:
    """``rows`` sorted into ``_slice``s, by group and order."""
    slices = slices or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid = rows.repartitionByRange(slices, group, *order).withColumn("_slice", F.spark_partition_id())
    return store(laid, run_folder(rows.sparkSession, "ordered"))


def sums_before(rows: DataFrame, group: str, order: tuple[str, ...], amount: str, name: str, slices: int | None = None) -> DataFrame:
    """``rows`` with ``name``: the sum of ``amount`` over the rows before this one in its group.

    ``order`` must tell the rows of a group apart, and groups must not be null.
    """
    laid = _in_slices(rows, group, order, slices)

    def before(window, value) -> Column:
        return F.coalesce(F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    totals = laid.groupBy(group, "_slice").agg(F.sum(amount).alias("_total"))
    starts = totals.select(group, "_slice", before(Window.partitionBy(group).orderBy("_slice"), "_total").alias("_start"))
    inner = laid.withColumn(name, before(Window.partitionBy(group, "_slice").orderBy(*order), amount))
    return inner.join(starts, [group, "_slice"]).select(*rows.columns, (F.col("_start") + F.col(name)).alias(name))


def stretches(rows: DataFrame, group: str, order: tuple[str, ...], value: str, slices: int | None = None) -> DataFrame:
    """``rows`` with ``stretch`` and ``starts``.

    Within its group, in ``order``, a row continues the stretch of the row before
    it when both have the same ``value`` (null equals null), else it starts the
    next one; stretches count from 1.  ``order`` must tell the rows of a group
    apart.  Null groups form one group.
    """
    laid = _in_slices(rows, group, order, slices)
    within = Window.partitionBy(group, "_slice").orderBy(*order)
    turns = (F.row_number().over(within) > 1) & ~F.col(value).eqNullSafe(F.lag(value).over(within))
    inner = laid.withColumn("_turn", turns.cast("long")).withColumn("_turns", F.sum("_turn").over(within))

    place = F.struct(*order)
    ends = inner.groupBy(group, "_slice").agg(
        F.min(F.struct(place.alias("at"), F.col(value).alias("v"))).alias("_first"),
        F.max(F.struct(place.alias("at"), F.col(value).alias("v"))).alias("_last"),
        F.sum("_turn").alias("_inside"),
    )
    across = Window.partitionBy(group).orderBy("_slice")
    goes_on = F.lag("_last").over(across).isNotNull() & F.col("_first.v").eqNullSafe(F.lag("_last.v").over(across))
    borders = ends.withColumn("_opens", (~goes_on).cast("long")).select(
        F.col(group).alias("_group"),
        F.col("_slice").alias("_at"),
        "_opens",
        (F.sum(F.col("_opens") + F.col("_inside")).over(across) - F.col("_inside")).alias("_before"),
        F.col("_first.at").alias("_place"),
    )
    same = inner[group].eqNullSafe(borders["_group"]) & (inner["_slice"] == borders["_at"])
    opens = (F.col("_opens") == 1) & (place == F.col("_place"))
    return inner.join(borders, same).select(
        *rows.columns,
        (F.col("_before") + F.col("_turns")).alias("stretch"),
        ((F.col("_turn") == 1) | opens).alias("starts"),
    )
