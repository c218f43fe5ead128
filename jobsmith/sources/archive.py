"""The JSON posting archive: stored files of arrays or lone objects, plus appended JSON Lines.

Stored archive files are read whole (one row per file) and parsed on the
executors: an array gives one row per object element, a lone object one row,
and an empty file or ``[]`` none.  Non-empty files that are not valid JSON are
reported as corrupt and left in place.  New postings are appended as JSON
Lines files in their own folder, so no stored file is ever rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobsmith.functions.json import is_json, json_objects, numbers_as_text
from jobsmith.schemas import POSTING_FIELDS, RAW_POSTING_SCHEMA
from jobsmith.sources.tables import read_table


def no_files_yet(spark: SparkSession, missing: AnalysisException) -> DataFrame:
    """An empty archive when ``missing`` says that its path does not exist; any other error is raised."""
    if missing.getCondition() != "PATH_NOT_FOUND":
        raise missing
    return spark.createDataFrame([], "file_name string, modified_at timestamp, body string")


def read_archive_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The stored table of archive files, empty when it is not there yet."""
    try:
        return read_table(spark, data_dir, name)
    except AnalysisException as missing:
        return no_files_yet(spark, missing)


def read_archive_folder(spark: SparkSession, path: str) -> DataFrame:
    """Whole files of a folder as (file_name, modified_at, body); a folder that is not there yet has none."""
    try:
        files = spark.read.option("wholetext", True).text(path)
    except AnalysisException as missing:
        return no_files_yet(spark, missing)
    return files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def _is_blank(body: Column) -> Column:
    return F.regexp_replace(body, r"\s+", "") == ""


def _object_fields(obj_text: Column) -> list[Column]:
    parsed = F.from_json(obj_text, RAW_POSTING_SCHEMA)
    return [parsed.getField(f).alias(f) for f in POSTING_FIELDS]


def parse_archive(files: DataFrame) -> DataFrame:
    """(file_name, body) rows -> one posting row per archived object."""
    objects = files.select("file_name", F.explode(json_objects(numbers_as_text(F.col("body"), POSTING_FIELDS))).alias("_obj"))
    return objects.select("file_name", *_object_fields(F.col("_obj")))


def corrupt_files(files: DataFrame) -> DataFrame:
    """Non-empty files that are not valid JSON; they are reported, never touched."""
    return files.filter(~_is_blank(F.col("body")) & ~is_json(F.col("body"))).select("file_name")


def append_archive(postings: DataFrame, folder: str) -> None:
    """Append postings as UTF-8 JSON Lines (non-ASCII unescaped, nulls kept)."""
    postings.select(*POSTING_FIELDS).write.mode("append").option("ignoreNullFields", "false").json(folder)


def read_appended(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(RAW_POSTING_SCHEMA).json(folder)
