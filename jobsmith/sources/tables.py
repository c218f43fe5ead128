"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One stored table; Parquet column pruning and filter pushdown apply."""
    return spark.read.parquet(table_path(data_dir, name))


def store(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to a new table and read back.

    What follows starts from the table, so a lost executor repeats no earlier work.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
