"""Tests for atomic writes, versioned outputs, scratch storage and run directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from editscreen.session import STEP_ROWS, clone_session, step_rows
from editscreen.sources import folders
from editscreen.sources.scratch import (
    IterativeMaterializer,
    materialize,
    get_scratch_root,
)
from editscreen.streaming.runs import Run
from tests.support import Interrupted, settings


def test_interrupted_publish_keeps_previous_version_current(spark, tmp_path):
    root = str(tmp_path)
    (tmp_path / "notes.txt").write_text("somebody else's file")
    folders.publish_table(spark.range(1), root)

    def write_and_fail(path):
        spark.range(2).write.parquet(path)
        raise Interrupted

    with pytest.raises(Interrupted):
        folders.publish(spark, root, write_and_fail)
    assert spark.read.parquet(folders.resolve_version(spark, root)).count() == 1
    folders.publish_table(spark.range(3), root)
    assert spark.read.parquet(folders.resolve_version(spark, root)).count() == 3
    assert (tmp_path / "notes.txt").exists() and (tmp_path / "v000001").exists()


def test_slower_concurrent_publish_fails_without_adding_rows(spark, tmp_path):
    def write_with_concurrent_publish(path):
        spark.range(5).write.parquet(path)
        folders.publish_table(spark.range(1), str(tmp_path))

    with pytest.raises(OSError, match="another job"):
        folders.publish(spark, str(tmp_path), write_with_concurrent_publish)
    assert (
        spark.read.parquet(folders.resolve_version(spark, str(tmp_path))).count() == 1
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_iterative_materializer_keeps_only_latest_version(spark):
    materializer = IterativeMaterializer(spark)
    df = spark.range(1)
    for _ in range(3):
        df = materializer.replace(df.selectExpr("id + 1 AS id"))
    version_dir = Path(df.inputFiles()[0].removeprefix("file://")).parent
    assert df.first().id == 3 and list(version_dir.parent.iterdir()) == [version_dir]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_cloned_session_inherits_config_and_isolates_overrides(spark):
    spark.builder.config("spark.executor.memory", "1234m").getOrCreate()
    with settings(spark, {STEP_ROWS: "5"}):
        cloned_session = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert step_rows(cloned_session) == 5
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (spark, cloned_session)
    ] == ["8", "3"]


def test_resumed_run_restores_totals_and_fresh_run_starts_empty(spark, tmp_path):
    initial_run = Run(spark, str(tmp_path))
    for step in (9, 10):
        initial_run.append("rows", step, spark.range(2))
        initial_run.append("rows", step, spark.range(50))
        initial_run.record(step, {"rows": 2})
    resumed_run = Run(spark, str(tmp_path))
    assert (
        resumed_run.total("rows"),
        resumed_run.read("rows", "id BIGINT").count(),
    ) == (4, 4)
    assert [resumed_run.is_due(step) for step in (9, 10, 11)] == [False, False, True]

    Run(spark, str(tmp_path), fresh=True)
    current_run = Run(spark, str(tmp_path))
    assert (
        current_run.total("rows"),
        current_run.read("rows", "id BIGINT").count(),
    ) == (0, 0)
