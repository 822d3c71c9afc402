"""Test that task retries are idempotent and that scratch data stays on shared storage."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.support import FILES_SCHEMA, append_parquet
from tillcast.errors import TillcastError
from tillcast.plans import splitting
from tillcast.sources import filesystem, task_files


def fail_first_attempts(monkeypatch, module, name: str, marker_path: Path) -> None:
    """Patch a function so each task's first attempt fails right after calling it. Retries are unaffected."""
    original = getattr(module, name)

    def call_then_fail(*args):
        result = original(*args)
        if TaskContext.get().attemptNumber() == 0:
            marker_path.touch()
            raise ConnectionError("machine lost")
        return result

    monkeypatch.setattr(module, name, call_then_fail)


def test_retried_tasks_write_and_list_each_file_once(
    spark, tmp_path, output, monkeypatch
):
    source = append_parquet(
        spark,
        [("", f"{number}.csv", str(number)) for number in range(40)],
        FILES_SCHEMA,
        tmp_path / "files",
    )
    fail_first_attempts(monkeypatch, task_files, "write_whole", tmp_path / "died")
    result = splitting.split_fragment_files(spark, source, output)
    written_ids = sorted(
        int(path.read_text()) for path in Path(result.report["folder"]).glob("*/*.csv")
    )
    assert (
        (tmp_path / "died").exists()
        and written_ids == list(range(40))
        and result.table.count() == 40
    )


def test_temporary_folder_is_removed_without_affecting_siblings(spark):
    sibling_folder = filesystem.new_scratch_path(spark, "test")
    filesystem.make_folder(spark, sibling_folder)
    with filesystem.temporary_folder(spark, "test") as folder:
        filesystem.write_bytes(spark, f"{folder}/file", b"content")
    assert filesystem.exists(spark, sibling_folder) and not filesystem.exists(
        spark, folder
    )


def test_cluster_requires_shared_scratch_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert filesystem.new_scratch_path(configured_session, "test").startswith(
        "hdfs:///scratch/tillcast/test-"
    )
    with pytest.raises(TillcastError, match="spark.checkpoint.dir"):
        filesystem.new_scratch_path(
            SimpleNamespace(sparkContext=context, conf={}), "test"
        )


def test_cluster_rejects_local_outputs_outside_shared_folder(
    spark, tmp_path, output, monkeypatch
):
    source = append_parquet(
        spark, [("", "a.csv", "")], FILES_SCHEMA, tmp_path / "files"
    )
    monkeypatch.setattr(task_files, "is_local", lambda _: False)
    with pytest.raises(TillcastError, match="executors of a cluster do not share"):
        splitting.split_fragment_files(spark, source, output)
    assert (
        splitting.split_fragment_files(
            spark, source, filesystem.new_scratch_path(spark, "test")
        ).table.count()
        == 1
    )
