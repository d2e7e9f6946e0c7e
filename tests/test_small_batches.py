"""Tests that a small incremental batch reads and writes far less data than the target table holds."""

import hashlib
from datetime import timedelta
from pathlib import Path

import pytest

from headrace import ingest
from headrace.connectors import crm, web
from headrace.operators.incremental import filter_with_lookback
from headrace.sources.landing import CRM_CHANGES
from tests.landing import Landing, utc

_ROWS, _START = 100_000, utc("2025-01-01")


def _make_high_entropy_text(number):
    return hashlib.sha512(str(number).encode()).hexdigest()


def _make_deal(number):
    key = str(number % 90_000)
    updated_at = _START + timedelta(minutes=number)
    return {
        "object_type": "deals",
        "record_id": key,
        "updated_at": updated_at,
        "properties": _make_high_entropy_text(number),
    }


def _make_event(number):
    event_time = _START + timedelta(minutes=number)
    return {
        "property_id": "p",
        "visitor_id": int(_make_high_entropy_text(number)[:15], 16),
        "event_time": event_time,
    }


@pytest.fixture
def bytes_read(spark):
    """Yield a callable returning total file bytes read by all tasks. Disables vectored I/O, which is not counted."""
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    storage_stats = (
        spark._jvm.org.apache.hadoop.fs.FileSystem.getGlobalStorageStatistics()
    )
    yield lambda: storage_stats.get("file").getLong("bytesRead")
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def _get_parquet_size_bytes(folder):
    return sum(
        file.stat().st_size
        for file in Path(folder).rglob("*.parquet")
        if file.is_file()
    )


@pytest.mark.parametrize(
    ("source", "table", "landed_table", "make_row"),
    [
        (crm, "deals", "crm_changes", _make_deal),
        (web, "events", "web_events", _make_event),
        (web, "daily_events", "web_events", _make_event),
    ],
    ids=["merge", "append", "aggregate"],
)
def test_small_batch_avoids_full_scan_and_rewrite(
    tmp_path, warehouse, bytes_read, source, table, landed_table, make_row
):
    landing = Landing(tmp_path / "landing", as_folders=True)
    for row_numbers in (range(_ROWS), range(_ROWS, _ROWS + _ROWS // 100)):
        landing.add(landed_table, [make_row(number) for number in row_numbers])
        bytes_stored_before = _get_parquet_size_bytes(warehouse.root.path)
        bytes_read_before = bytes_read()
        ingest(source.TABLES, [table], landing.path, warehouse)
    assert bytes_read() - bytes_read_before < _get_parquet_size_bytes(tmp_path) / 4
    assert _get_parquet_size_bytes(warehouse.root.path) < bytes_stored_before * 1.05


def test_lookback_skips_data_older_than_all_cursors(spark, tmp_path, bytes_read):
    landing = Landing(tmp_path / "landing", as_folders=True)
    for row_numbers in (range(30_000), range(30_000, 30_300)):
        landing.add("crm_changes", [_make_deal(number) for number in row_numbers])
    cursors_df = spark.createDataFrame(
        [("deals", _make_deal(30_100)["updated_at"])],
        "object_type string, cursor timestamp",
    )
    changes_df = CRM_CHANGES.read(spark, landing.path)
    bytes_read_before = bytes_read()
    assert (
        len(
            filter_with_lookback(
                changes_df,
                cursors_df,
                ["object_type"],
                "updated_at",
                timedelta(hours=1),
            ).collect()
        )
        == 260
    )
    assert (
        0
        < bytes_read() - bytes_read_before
        < _get_parquet_size_bytes(landing.path) / 10
    )
