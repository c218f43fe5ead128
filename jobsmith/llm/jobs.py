"""Corpus jobs over a folder of stored tables; each is ``job(spark, data_dir) -> DataFrame``.

A job applies one operator of this package, with its usual settings, to a whole
table.  Tokenizer and vocabulary files are found in the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsmith.llm.decontamination import find_leaks
from jobsmith.llm.language import LanguageModel, identify_language, learn_languages, read_pieces
from jobsmith.llm.licenses import license_report
from jobsmith.llm.mixing import mix_sources, weights_in_turn
from jobsmith.llm.near_duplicates import near_duplicate_groups
from jobsmith.llm.sharding import shard_table
from jobsmith.llm.tables import Steps
from jobsmith.llm.tokens import read_tokenizer, token_table
from jobsmith.llm.toxicity import learn_toxicity, score_toxicity
from jobsmith.llm.warc import point_to_copies, read_archives, write_archives
from jobsmith.session import run_folder
from jobsmith.sources.tables import read_table

log = logging.getLogger(__name__)

SHARDS = 24
SOURCE_WEIGHTS = [3, 1, 2]
TOKEN_LIMIT = 1024
TOXIC_FROM = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(parts: int) -> Column:
    """One of ``parts`` folds of the documents, by the checksum of their id's digits."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % parts


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return shard_table(read_table(spark, data_dir, "documents"), SHARDS)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return license_report(read_table(spark, data_dir, "documents")).drop("spans")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_table(
        read_table(spark, data_dir, "documents"), read_tokenizer(tokenizer_file("byte_bpe_50k.json")), TOKEN_LIMIT
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Learned from the documents outside the held-out fold, number 1 of 3."""
    docs = read_table(spark, data_dir, "documents")
    return learn_languages(docs.filter(fold(3) != 1), read_pieces(tokenizer_file("piece_bpe_32k.model")))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, with a third of them held out from learning."""
    found = identify_language("text", language_model(spark, data_dir))
    docs = read_table(spark, data_dir, "documents").select("doc_id", (fold(3) == 1).alias("held_out"), found.alias("found"))
    return docs.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, linked from 85 percent similarity."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), percent=85)


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes from every document."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, weights_in_turn(docs, SOURCE_WEIGHTS), share=1.5, max_epochs=2.0).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
    )


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, with a quarter of them held out from learning."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = learn_toxicity(docs.filter(fold(4) != 2), labels)
    scored = docs.select("doc_id", (fold(4) == 2).alias("held_out"), score_toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as web archives, copies as references, and list what the archives hold.

    Damaged stretches found on reading are left out of the result; the log says
    how many there are and which table names their places.
    """
    pages = read_table(spark, data_dir, "pages")
    keep = Steps(pages, "page_archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = point_to_copies(pages.select("page_id", F.col("url").alias("uri"), payload.alias("payload")), key="page_id")
    named = marked.withColumns({"record_id": F.concat(F.lit("urn:page:"), "page_id"), "refers_to": F.concat(F.lit("urn:page:"), "refers_to")})
    found = keep(read_archives(keep(write_archives(named, run_folder(spark, "warc")))).drop("payload"))
    gaps = keep(found.filter("problem is not null").select("file", "offset", "length", "problem"))
    if not gaps.isEmpty():
        log.warning("%d damaged stretches of archives are listed in %s", gaps.count(), gaps.inputFiles()[0].rsplit("/", 1)[0])

    def page(record: str) -> Column:
        return F.substring_index(record, ":", -1).cast("long")

    return found.filter("problem is null").select(
        page("record_id").alias("page_id"),
        F.col("payload_length").alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        page("refers_to").alias("refers_to"),
    )
