"""Steps between jobs: tables written once under the cluster's shared folder and read back."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame

from jobsmith.session import run_folder


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


class Steps:
    """Writes frames as Parquet tables of one run.

    Reading a table back cuts the lineage, so a lost executor repeats one step
    and not the whole run, and it gives Spark the table's true size, by which
    it decides whether a join may broadcast it.
    """

    def __init__(self, df: DataFrame, job: str):
        self.spark = df.sparkSession
        self.root = run_folder(self.spark, job)
        self.seq = itertools.count()

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{next(self.seq)}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
