"""Where jobs put their intermediate tables, and how those are removed."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest

from jobsmith.plans.crawl_jobs import merge_postings_keep_first
from jobsmith.session import run_folder, shared_root, temporary_runs
from jobsmith.sources.tables import store


def _local(path: str) -> str:
    return path.removeprefix("file:")


def test_tables_of_a_block_are_removed_and_others_stay(spark, tmp_path):
    before = run_folder(spark, "kept")
    store(spark.range(3), before)
    with temporary_runs(spark):
        made, unused = run_folder(spark, "step"), run_folder(spark, "step")
        store(spark.range(5), made).write.parquet(str(tmp_path / "result"))
        assert os.path.isdir(_local(made))
    assert not os.path.exists(_local(made)) and not os.path.exists(_local(unused))
    assert spark.read.parquet(before).count() == 3
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5


def test_tables_are_removed_after_a_failure_too(spark):
    with pytest.raises(RuntimeError), temporary_runs(spark):
        made = run_folder(spark, "step")
        store(spark.range(5), made)
        raise RuntimeError
    assert not os.path.exists(_local(made))


def test_a_whole_job_leaves_nothing_behind(spark, small, tmp_path):
    root = f"{_local(shared_root(spark))}/jobsmith/merged_sheet"
    earlier = set(os.listdir(root)) if os.path.isdir(root) else set()
    with temporary_runs(spark):
        merge_postings_keep_first(spark, small).write.parquet(str(tmp_path / "sheet"))
        assert set(os.listdir(root)) > earlier
    assert set(os.listdir(root)) == earlier
    assert spark.read.parquet(str(tmp_path / "sheet")).count() > 0


def _session(master: str, **conf: str) -> SimpleNamespace:
    settings = {"spark.sql.warehouse.dir": "/warehouse/", **conf}
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda name, default=None: settings.get(name, default)), sparkContext=context)


def test_a_cluster_must_name_its_shared_folder():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_session("spark://main:7077"))
    assert shared_root(_session("local[4]")) == "/warehouse"
    assert shared_root(_session("spark://main:7077", **{"spark.checkpoint.dir": "hdfs://store/shared/"})) == "hdfs://store/shared"
