"""Tests that staged DataFrames are materialized once and their staging folders are cleaned up."""

import pytest

from headrace.storage.scratch import new_scratch_folder, staged


def _list_staging_folders(spark):
    return {
        name
        for name in (new_scratch_folder(spark, "probe") / "..").names()
        if name.startswith("batch-")
    }


def test_staging_materializes_rows_and_cleans_up_on_exit(spark):
    folders_before = _list_staging_folders(spark)
    with staged(spark.range(9).selectExpr("id", "current_timestamp() AS at")) as df:
        assert sorted(df.collect()) == sorted(df.select("*").collect())
        assert len(_list_staging_folders(spark) - folders_before) == 1
    assert _list_staging_folders(spark) == folders_before


def test_staging_empty_dataframe_preserves_columns(spark):
    with staged(spark.range(0).selectExpr("id", "map('a', id) AS entries")) as df:
        assert df.columns == ["id", "entries"] and df.isEmpty()


@pytest.mark.parametrize("value", ["id", "string(raise_error('made-up failure'))"])
def test_staging_cleans_up_on_failure(spark, value):
    folders_before = _list_staging_folders(spark)
    with pytest.raises(Exception, match="made-up failure"), staged(
        spark.range(9).selectExpr(f"{value} AS value")
    ):
        raise RuntimeError("made-up failure")
    assert _list_staging_folders(spark) == folders_before
