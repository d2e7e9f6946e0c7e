"""Tests that interrupted loads recover without losing or duplicating rows."""

from dataclasses import replace

import pytest
from pyspark import TaskContext

from headrace import TableConfig, ingest
from headrace.connectors import crm
from headrace.jobs import collaboration, loading_sql
from headrace.sinks.tables import Table
from tests.compare import assert_same_rows


def test_task_retries_and_cache_loss_preserve_rows_and_counts(spark, landed, warehouse):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    def decode(reader):
        df = crm.upserts(reader)
        return df.mapInArrow(fail_at_end_of_first_attempt, df.schema)

    def clear_cache(df, _):
        spark.catalog.clearCache()
        return df

    source = {
        "objects": replace(crm.TABLES["objects"], decode=decode, prepare=clear_cache)
    }
    [progress] = ingest(
        source, [TableConfig("objects", scd_type="scd_type_2")], landed.path, warehouse
    ).values()
    expected_rows = landed.sql(loading_sql.OBJECT_HISTORY)
    assert_same_rows(warehouse.read("objects").select(*expected_rows[0]), expected_rows)
    assert progress.accepted + progress.rejected == landed.table("crm_changes").num_rows
    assert progress.rejected == warehouse.rejects("objects").read().count()
