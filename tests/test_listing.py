"""Tests for distributed file listing on real folders. All test files are synthetic."""

import os
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from casetally.definitions import build_sql_definition
from casetally.errors import InputError
from casetally.sources import filesystem
from casetally.sources.drops import (
    get_latest_files,
    scan_drop_folders,
    with_file_contents,
)
from casetally.sources.exports import find_latest_export
from casetally.sources.layouts import CASES, QUEUE, RESOLUTIONS
from tests.support.compare import (
    assert_same_rows,
    connect_duckdb,
    collect_rows,
    read_stored_rows,
)
from tests.support.files import drop

VISIBLE_FILES = {
    "top.csv": b"1",
    "a+b é/empty %41.csv": b"",
    "a+b é/[x]/deeper/still/y=1.csv": b"22",
    **{f"team {n}/case_data_{n}.csv": b"x" * (n % 3) for n in range(40)},
}
HIDDEN_FILES = [
    "_reports/case_data_1.csv",
    ".git/config",
    "team 1/.partial.csv",
    "team 1/_lock",
]


@pytest.fixture
def tree(tmp_path):
    for name, body in (VISIBLE_FILES | dict.fromkeys(HIDDEN_FILES, b"no")).items():
        drop((tmp_path / name).parent, Path(name).name, body, 86_400.25)
    (tmp_path / "no files").mkdir()
    return tmp_path


def assert_all_files_listed(files_df, root):
    relative_path = F.substr(
        F.concat_ws("/", "folder", "file_name"), F.lit(len(root) + 2)
    )
    modified_at = datetime(1970, 1, 2, microsecond=250_000)
    expected = [
        (name, modified_at, len(body), body) for name, body in VISIBLE_FILES.items()
    ]
    assert_same_rows(
        with_file_contents(files_df).select(
            relative_path, "modified_at", "size", "body"
        ),
        expected,
    )


def test_lists_and_reads_files_without_collecting_paths_to_driver(
    spark, tree, monkeypatch
):
    os.symlink(tree / "gone", tree / "broken link.csv")
    with monkeypatch.context() as patch:
        for method_name in (
            "inputFiles",
            "collect",
            "toLocalIterator",
            "toArrow",
            "toPandas",
        ):
            patch.setattr(type(spark.range(0)), method_name, None)
        patch.setattr(filesystem, "list_folder", None)
        files_df = scan_drop_folders(spark, str(tree))
    assert files_df.inputFiles() == []
    assert files_df.select(F.spark_partition_id()).distinct().count() > 2
    assert_all_files_listed(files_df, f"file:{tree}")


def test_hadoop_only_filesystem_falls_back_to_driver_listing(spark, tree, caplog):
    mount_key = "fs.viewfs.mounttable.teams.link./drops"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tree.as_uri())
    assert_all_files_listed(
        scan_drop_folders(spark, "viewfs://teams/drops"), "viewfs://teams/drops"
    )
    assert "the driver lists it" in caplog.text


def test_listing_is_snapshot_and_modified_file_gets_new_id(spark, tmp_path):
    for name in ("kept", "changed", "removed"):
        drop(tmp_path, name, b"old")
    snapshot_df = scan_drop_folders(spark, str(tmp_path))
    drop(tmp_path, "changed", b"newer")
    (tmp_path / "removed").unlink()
    unchanged_df = snapshot_df.join(
        scan_drop_folders(spark, str(tmp_path)), "file_id", "left_semi"
    )
    assert collect_rows(unchanged_df.select("file_name")) == [("kept",)]
    assert collect_rows(
        with_file_contents(snapshot_df.where("file_name = 'removed'")).select("body")
    ) == [(b"",)]


def test_latest_exports_on_disk_match_sql_definition(spark, sample_dir, tmp_path):
    for file in read_stored_rows(sample_dir, "export_files"):
        mtime = file["modified_at"].replace(tzinfo=UTC).timestamp()
        drop(tmp_path / file["folder"], file["file_name"], file["body"], mtime)
    latest_df = get_latest_files(
        scan_drop_folders(spark, str(tmp_path)), [CASES, RESOLUTIONS, QUEUE]
    )
    with connect_duckdb(sample_dir) as connection:
        expected = connection.sql(build_sql_definition("latest_exports"))
        columns = f"'file:{tmp_path}/' || folder, kind, candidates, file_name"
        assert_same_rows(
            latest_df.drop("file_id", "modified_at"),
            expected.select(columns).fetchall(),
        )


def test_find_latest_export_is_not_recursive(spark, tree):
    assert find_latest_export(spark, str(tree), CASES) is None
    assert find_latest_export(spark, str(tree / "team 3"), CASES)[2:] == (86_400_250, 0)
    with pytest.raises(InputError, match="no folder"):
        scan_drop_folders(spark, str(tree / "missing"))
