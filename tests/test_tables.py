"""Tests for destination tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from headrace import Warehouse
from headrace.storage.scratch import new_scratch_folder
from tests.compare import assert_same_rows


def _make_df(spark, *rows):
    return spark.createDataFrame(rows, "key int, version int")


def _list_batch_folders(table):
    return [name for name in table.location.names() if name.startswith("batch")]


def test_batch_retry_supersedes_previous_attempt(spark, warehouse):
    table = warehouse.table("t")
    table.append(_make_df(spark, (1, 1)), batch=0)
    table.append(_make_df(spark, (2, 1)), batch=1)
    table.append(_make_df(spark, (2, 1), (3, 1)), batch=1)
    assert_same_rows(
        Warehouse(spark, warehouse.root.path).read("t"), [(1, 1), (2, 1), (3, 1)]
    )


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("t")
    table.replace(_make_df(spark, (1, 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            _make_df(spark, (2, 2)).selectExpr(
                "key", "int(raise_error('made-up failure')) AS version"
            )
        )
    assert_same_rows(Warehouse(spark, warehouse.root.path).read("t"), [(1, 1)])


def test_replace_overwrites_schema_and_upsert_adds_columns(spark, warehouse):
    table = warehouse.table("t")
    table.replace(spark.range(1))
    table.replace(_make_df(spark, (1, 1)))
    table.upsert(
        _make_df(spark, (2, 1)).selectExpr("*", "'new' AS note"), ["key"], ["version"]
    )
    assert_same_rows(table.read(), [(1, 1, None), (2, 1, "new")])
    assert_same_rows(spark.sql(table.as_sql()), [(1, 1, None), (2, 1, "new")])


def test_patches_accumulate_until_compaction_threshold(spark, warehouse):
    table = warehouse.table("t")
    for changes_df in (
        _make_df(spark, (1, 5), (2, 5)),
        _make_df(spark, (1, 6), (2, 4), (3, 1)),
        _make_df(spark, (1, 7), (3, 0)),
    ):
        table.upsert(changes_df, ["key"], ["version"])
    expected_rows = [(1, 7), (2, 5), (3, 1)]
    assert _list_batch_folders(table) == [
        "batch_0_try_1_full",
        "batch_1_try_1_patch",
        "batch_2_try_1_patch",
    ]
    assert_same_rows(Warehouse(spark, warehouse.root.path).read("t"), expected_rows)

    for version in range(7):
        table.patch(
            spark.sql(f"SELECT int(NULL) AS key, {version} AS version"), ["key"]
        )
    assert _list_batch_folders(table)[8:] == [
        "batch_8_try_1_patch",
        "batch_8_try_2_full",
        "batch_9_try_1_patch",
    ]
    assert_same_rows(table.read(), [*expected_rows, (None, 6)])
    assert [
        Path(path).name for path in table.superseded_folders()
    ] == _list_batch_folders(table)[:9]


def test_untrusted_table_names_resolve_inside_warehouse(spark, warehouse):
    for name in ("../up", "a/b", "_hidden", "*", ".."):
        table = warehouse.table(name)
        table.replace(_make_df(spark, (len(name), 0)))
        assert (
            Path(table.location.path).resolve().parent
            == Path(warehouse.root.path) / "tables"
        )
        assert_same_rows(warehouse.read(name), [(len(name), 0)])


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError):
        warehouse.read("nothing")


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert new_scratch_folder(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "x")
