"""The places that a posting names, in one spelling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsmith.functions.text import composed

#: Short forms and the places they stand for.
ALIASES = {"tp.hcm": "hồ chí minh"}
#: "3 other places", which names none.
ELSEWHERE = "^[0-9]+ ?nơi khác$"


def place_names(location: Column, aliases: Mapping[str, str] = ALIASES) -> Column:
    """The different places of a location text in lower case, in the order they are first named."""
    text = F.lower(composed(F.regexp_replace(location, r"(?U)\s+", " ")))
    pieces = F.transform(F.split(text, "[,&]"), lambda piece: F.trim(piece))
    named = F.filter(pieces, lambda piece: (piece != "") & ~piece.rlike(ELSEWHERE))

    def place(piece: Column) -> Column:
        for short, whole in aliases.items():
            piece = F.when(piece == short, F.lit(whole)).otherwise(piece)
        return piece

    return F.array_distinct(F.transform(named, place))


def named_places(postings: DataFrame, aliases: Mapping[str, str] = ALIASES) -> DataFrame:
    """One row per distinct posting and place it names, numbered from 1; postings that name none have no row."""
    named = postings.select("source_partition", "source_offset", F.posexplode(place_names(F.col("Location"), aliases)).alias("n", "place"))
    return named.select("source_partition", "source_offset", (F.col("n") + 1).alias("position"), "place")
