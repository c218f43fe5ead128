"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "jobsmith", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on, UTC time and Arrow transfer."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


#: Folders handed out since the innermost ``temporary_runs`` began; None outside of one.
_handed_out: ContextVar[list[str] | None] = ContextVar("handed_out", default=None)


def shared_root(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is ``spark.checkpoint.dir``.  Only a session on one machine may leave that
    unset and use its warehouse; on a cluster that could be a folder which other
    machines do not see, so the setting is required there.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the shared root."""
    folder = f"{shared_root(spark)}/jobsmith/{job}/{uuid.uuid4().hex}"
    if (made := _handed_out.get()) is not None:
        made.append(folder)
    return folder


@contextlib.contextmanager
def temporary_runs(spark: SparkSession) -> Iterator[None]:
    """Remove the run folders of all jobs called inside the block when it ends.

    Jobs leave their intermediate tables in place because the DataFrames they
    return still read them.  Write results that are to stay inside the block, to
    a folder of your own.  Folders made before the block, by other threads or by
    the batches of a stream are left alone.
    """
    made: list[str] = []
    outer = _handed_out.set(made)
    try:
        yield
    finally:
        _handed_out.reset(outer)
        jvm, hadoop = spark._jvm, spark._jsc.hadoopConfiguration()
        for folder in made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(hadoop).delete(path, True)
