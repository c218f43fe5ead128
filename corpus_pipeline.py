"""From raw documents to the shards of a training corpus, stage by stage.

Each stage takes the documents that the one before it kept and returns those to
go on with.  ``run`` writes every stage's result as a Parquet table under the
cluster's shared folder and reads it back for the next one, so a lost executor
repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsmith.llm.decontamination import drop_leaking
from jobsmith.llm.jobs import SHARDS, SOURCE_WEIGHTS, language_model
from jobsmith.llm.language import keep_languages
from jobsmith.llm.mixing import draw_mix, weights_in_turn
from jobsmith.llm.near_duplicates import drop_near_duplicates
from jobsmith.llm.sharding import spread_over_shards
from jobsmith.llm.tables import Steps
from jobsmith.sources.tables import read_table

#: Languages of the corpus; None for all that the labelled documents teach.
LANGUAGES: tuple[str, ...] | None = None


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the language found into ``lang``; drop texts in no language or none of ``LANGUAGES``."""
    return keep_languages(docs, language_model(spark, sf_dir), LANGUAGES)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that is 80 percent alike."""
    return drop_near_duplicates(docs, percent=80)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_leaking(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return draw_mix(docs, weights_in_turn(docs, SOURCE_WEIGHTS))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's shard and lay the corpus out by it."""
    return spread_over_shards(docs, SHARDS)


STAGES = [
    ("language", identify_languages),
    ("near_duplicates", drop_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The sharded corpus made from the ``documents`` of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    keep = Steps(docs, "corpus")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
