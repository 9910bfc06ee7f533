from __future__ import annotations

import threading
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from headsign.session import (
    IterationCheckpointer,
    run_in_parallel,
    materialize,
    new_scratch_path,
    temporary_stages,
)


def get_storage_folder(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    staging_dir = get_storage_folder(materialize(spark.range(3)))
    assert staging_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "stage")


def test_temporary_stages_deletes_only_data_materialized_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with temporary_stages():
        inner_dfs = [
            materialize(outer_df),
            *run_in_parallel(spark, lambda: materialize(outer_df)),
        ]
        staging_dirs = [get_storage_folder(df) for df in inner_dfs]
        assert all(path.exists() for path in staging_dirs)
    assert not any(path.exists() for path in staging_dirs)
    assert outer_df.count() == 3


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    df = spark.range(3)
    checkpoint_dirs = []
    with temporary_stages():
        for _ in range(3):
            df, metrics = checkpointer.advance(
                df.selectExpr("id + 1 AS id"), top=F.max("id")
            )
            checkpoint_dirs.append(get_storage_folder(df))
        assert [path.exists() for path in checkpoint_dirs] == [False, False, True]
        assert metrics["top"] == 5
    assert not checkpoint_dirs[-1].exists()


def test_parallel_tasks_inherit_local_properties_without_sharing_them(spark):
    context = spark.sparkContext
    write_barrier = threading.Barrier(2)

    def run_task(name):
        inherited_team = context.getLocalProperty("team")
        context.setLocalProperty("task", name)
        write_barrier.wait(timeout=60)
        return inherited_team, context.getLocalProperty("task")

    context.setLocalProperty("team", "data")
    results = run_in_parallel(spark, lambda: run_task("a"), lambda: run_task("b"))
    assert results == [("data", "a"), ("data", "b")]
