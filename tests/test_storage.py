"""Tests that commits are atomic and idempotent, and that scratch tables are stored in the shared folder."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from factloom.session import run_concurrently
from factloom.storage import (
    SharedPath,
    TableFolder,
    scratch_scope,
    shared_folder,
    stage,
)
from tests.comparing import assert_same_rows


def test_read_returns_last_replace_plus_later_appends(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    folder.append({"one": spark.range(0, 1), "other": spark.range(5, 6)})
    folder.replace({"one": spark.range(1, 2)}).append({"one": spark.range(2, 3)})
    reopened = TableFolder(spark, tmp_path)
    assert_same_rows(reopened.read("one"), [(1,), (2,)])
    assert_same_rows(reopened.read("other"), [(5,)])


def test_failed_write_commits_no_tables(spark, tmp_path):
    folder = TableFolder(spark, tmp_path).replace({"good": spark.range(1)})
    with pytest.raises(Exception, match="made-up failure"):
        folder.replace(
            {
                "good": spark.range(5),
                "bad": spark.range(1).filter(F.raise_error("made-up failure").isNull()),
            }
        )
    assert_same_rows(folder.read("good"), [(0,)])
    with pytest.raises(FileNotFoundError):
        folder.read("bad")


def test_append_with_batch_number_is_idempotent(spark, tmp_path):
    folder = TableFolder(spark, tmp_path)
    for batch_no in (0, 1, 1, 0):
        folder.append({"rows": spark.range(batch_no, batch_no + 1)}, batch_no)
    assert_same_rows(folder.read("rows"), [(0,), (1,)])


def test_replace_does_not_delete_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    folder = TableFolder(spark, tmp_path).replace({"rows": spark.range(1)})
    paths_before = set(tmp_path.rglob("*"))
    folder.replace({"rows": folder.read("rows").union(spark.range(1, 2))})
    assert paths_before < set(tmp_path.rglob("*"))


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3)).inputFiles()
    assert files and all(
        shared_folder(spark).removeprefix("file:") in path for path in files
    )


def test_latest_commit_lookup_needs_few_existence_checks(spark, tmp_path, monkeypatch):
    TableFolder(spark, tmp_path).replace({"rows": spark.range(1)})
    first_commit = (tmp_path / "_commits/1.json").read_text()
    for version in range(2, 3001):
        (tmp_path / f"_commits/{version}.json").write_text(
            first_commit.replace('"version": 1', f'"version": {version}')
        )
    exists_calls = []
    original_exists = SharedPath.exists
    monkeypatch.setattr(
        SharedPath,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    assert TableFolder(spark, tmp_path).version() == 3000 and len(exists_calls) < 30


def test_scratch_scope_deletes_tables_not_referenced_by_result(spark, tmp_path):
    def first_file_exists(files: list[str]) -> bool:
        return Path(files[0].removeprefix("file:")).exists()

    with scratch_scope():
        with scratch_scope() as keep:
            (intermediate_df,) = run_concurrently(
                spark, [lambda: stage(spark.range(3))]
            )
            keep(result_df := stage(intermediate_df).filter("id > 1"))
        assert not first_file_exists(intermediate_df.inputFiles())
        assert_same_rows(result_df, [(2,)])
    assert not first_file_exists(result_df.inputFiles())

    SharedPath(spark, str(tmp_path)).release_temporary()
    assert tmp_path.exists()
