"""Mixing sources to target weights by capped water-filling and seeded repetition.

Sources share a budget of words by weight.  None is repeated more often than
``max_epochs`` times; what a capped source cannot take is shared by weight
among the rest until no source is above its cap.  Each document is then taken
as many whole times as its source is, and a seeded part of the documents once
more, so that a source's words meet its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsmith.llm.tables import Steps, unused_name

#: A source's documents are dealt into 2 ** 12 slices by the top bits of their seeded hash.
SLICE_BITS = 12


def word_count(text: Column | str) -> Column:
    """Words between white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weights_in_turn(docs: DataFrame, weights: list[float], source: str = "source") -> DataFrame:
    """(source, weight): the weights dealt in turn to the sources by code point, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1
    dealt = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    return docs.select(source).distinct().select(source, dealt.cast("double").alias("weight"))


def fill_targets(sources: DataFrame, budget: Column, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table of one row per source with ``source_size`` and ``weight``.

    With sources ordered by cap over weight, the level that the sources from i
    on would share if all before i were capped is (budget - caps before i) /
    weights from i.  The common level is the greatest of these; a source gets
    its weight times that level, or its cap if that is less.
    """
    cap = max_epochs * F.col("source_size")
    order = Window.orderBy((cap / F.col("weight")).asc_nulls_last(), "weight", "source_size")
    caps_before = F.coalesce(F.sum(cap).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights_from = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = F.when(weights_from > 0, (budget - caps_before) / weights_from)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        sources.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .withColumn("target", F.coalesce(F.least(cap, F.col("weight") * F.col("_level")), F.lit(0.0)))
        .drop("_level")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    key: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """``docs`` with ``_size``, ``_source_size``, ``_target`` (in words) and ``_copies``: how often the mix takes the row.

    All sources together get ``share`` times the words there are, by
    ``weights`` (source, weight); a source without a weight gets none.  A null
    source is a source like any other.  The choice depends on seed, key and
    text alone, so a rerun takes the same documents.  Of rows that are equal, as
    many are taken as the target asks for.  Columns of ``docs`` that bear the
    name of an added one are replaced.
    """
    keep = Steps(docs, "mixing")

    def priority_of(docs: DataFrame) -> Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), docs[key], docs[text]), 1)

    measured = keep(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), priority_of(docs).alias("priority")))
    measured = measured.withColumn("slice", F.shiftright("priority", 63 - SLICE_BITS))
    slices = keep(measured.groupBy("source", "slice").agg(F.sum("size").alias("size")))

    totals = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = weights.toDF("_named", "weight")
    weighed = totals.join(named, totals["source"].eqNullSafe(named["_named"]), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0.0)).alias("weight")
    )
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    budget = share * F.sum("source_size").over(everything)
    filled = fill_targets(weighed.withColumn("_budget", budget), F.col("_budget"), max_epochs).drop("_budget", "weight")
    times = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = keep(
        filled.withColumn("times", times.cast("long")).withColumn(
            "rest", F.col("target") - F.col("times") * F.col("source_size")
        )
    )

    # The slice in which a source's seeded order reaches the rest of its target, and the row there.
    of_source = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    reached = slices.withColumn("until", F.sum("size").over(of_source))
    rest = plan.select(F.col("source").alias("_s"), "rest")
    last = (
        reached.join(rest, reached["source"].eqNullSafe(rest["_s"]))
        .filter("until > rest")
        .groupBy("source")
        .agg(F.min_by(F.struct("slice", (F.col("rest") - F.col("until") + F.col("size")).alias("room")), "slice").alias("l"))
        .select(F.col("source").alias("_s"), F.col("l.slice").alias("_slice"), "l.room")
    )
    in_order = Window.partitionBy("source").orderBy("priority").rangeBetween(Window.unboundedPreceding, 0)
    ends = (
        measured.join(last, measured["source"].eqNullSafe(last["_s"]) & (F.col("slice") == F.col("_slice")))
        .withColumn("until", F.sum("size").over(in_order))
        .groupBy("source")
        .agg(
            F.max(F.when(F.col("until") <= F.col("room"), F.col("priority"))).alias("cut"),
            F.max(F.when(F.col("until") <= F.col("room"), F.col("until"))).alias("used"),
            F.first("room").alias("room"),
            F.first("slice").alias("slice"),
        )
        .select(
            F.col("source").alias("_s"),
            F.coalesce("cut", F.shiftleft("slice", 63 - SLICE_BITS) - 1).alias("cut"),
            (F.col("room") - F.coalesce("used", F.lit(0))).alias("gap"),
        )
    )
    ends = keep(ends)
    # What closes the gap left before the cut: the document that does so best or, where rows that are equal
    # follow the cut, as many of them as fit.
    beyond = measured.join(ends, measured["source"].eqNullSafe(ends["_s"]) & (F.col("priority") > F.col("cut")))
    off = F.abs(F.col("size") - F.col("gap"))
    choices = keep(
        beyond.groupBy("source", "gap").agg(
            F.min(F.struct("priority", "size")).alias("next"),
            F.min(F.when(off < F.col("gap"), F.struct(off.alias("off"), "priority"))).alias("best"),
        ).select(F.col("source").alias("_c"), "gap", "next", F.col("best.priority").alias("best"))
    )
    chosen = measured["source"].eqNullSafe(choices["_c"]) & measured["priority"].isin(choices["next.priority"], choices["best"])
    closing = (
        measured.join(choices, chosen)
        .groupBy("_c", "gap", "next", "best")
        .agg(
            F.count_if(F.col("priority") == F.col("next.priority")).alias("equal"),
            F.count_if(F.col("priority") == F.col("best")).alias("like_best"),
        )
        .select(
            "_c",
            F.when(F.col("equal") > 1, F.col("next.priority")).otherwise(F.col("best")).alias("closing"),
            F.when(F.col("equal") > 1, F.round(F.col("gap") / F.col("next.size"))).otherwise(1).cast("long").alias("wanted"),
            F.when(F.col("equal") > 1, F.col("equal")).otherwise(F.col("like_best")).alias("there"),
        )
    )
    rules = plan.join(ends, plan["source"].eqNullSafe(ends["_s"]), "left")
    rules = keep(
        rules.join(closing, rules["source"].eqNullSafe(closing["_c"]), "left").select(
            "source", "source_size", "target", "times", "cut", "closing", "wanted", "there"
        )
    )
    added = ("_size", "_source_size", "_target", "_copies")
    own = [docs[c] for c in docs.columns if c not in added]
    closes = priority_of(docs).eqNullSafe(rules["closing"])
    some = F.coalesce(closes & (rules["wanted"] < rules["there"]), F.lit(False))
    again = F.coalesce((priority_of(docs) <= rules["cut"]) | closes, F.lit(False))

    def described(copies: Column) -> list[Column]:
        sizes = word_count(docs[text]).alias("_size"), rules["source_size"].alias("_source_size"), rules["target"].alias("_target")
        return [*own, *sizes, copies.alias("_copies")]

    joined = docs.join(rules, docs[source].eqNullSafe(rules["source"]))
    if rules.filter("wanted < there").isEmpty():
        return joined.select(*described(rules["times"] + again.cast("long")))
    whole = joined.filter(~some).select(*described(rules["times"] + again.cast("long")))
    counted = _number_rows(joined.filter(some).select(*described(rules["times"]), rules["wanted"].alias("_wanted")), keep, source)
    part = counted.withColumn("_copies", F.col("_copies") + (F.col("_number") < F.col("_wanted")).cast("long"))
    return whole.unionByName(part.select(*whole.columns))


def _number_rows(rows: DataFrame, keep: Steps, source: str) -> DataFrame:
    """Add ``_number``, from 0 without gaps in each source, for rows of which any order will do.

    Rows are counted where they lie, so no task gathers a source.
    """
    placed = keep(rows.withColumn("_at", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_at", 33))
    parts = placed.groupBy(F.col(source).alias("_of"), F.col("_part").alias("_in")).agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_of").orderBy("_in").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    within = F.row_number().over(Window.partitionBy(source, "_part").orderBy("_at"))
    same = placed[source].eqNullSafe(starts["_of"]) & (placed["_part"] == starts["_in"])
    return placed.withColumn("_number", within).join(starts, same).withColumn("_number", F.col("_start") + F.col("_number") - 1)


def repeat_by_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: every row as often as ``_copies`` says, without the helper columns."""
    copy = unused_name(mixed, "copy")
    taken = mixed.filter("_copies > 0").withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    return taken.drop("_size", "_source_size", "_target", "_copies", copy)


def draw_mix(docs: DataFrame, weights: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", **settings) -> DataFrame:
    """The mix of ``docs`` in their own columns, whatever their names; ``settings`` are those of ``mix_sources``."""
    plain = {c: f"c{k}" for k, c in enumerate(docs.columns)}
    mixed = mix_sources(docs.toDF(*plain.values()), weights, key=plain[key], source=plain[source], text=plain[text], **settings)
    return repeat_by_copies(mixed).toDF(*docs.columns)
