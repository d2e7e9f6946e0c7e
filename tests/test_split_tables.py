"""Tests for destinations split into one table per column value. All clinical resources are synthetic."""

import json
from hashlib import sha512
from pathlib import Path

import pytest

from headrace import TableConfig, Warehouse, ingest
from headrace.connectors import clinical
from headrace.functions.sql import union_by_name
from headrace.sinks.split import Member, SplitTable
from headrace.storage.folders import Location
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.odd_rows import make_fhir_bundle


def _make_resource(resource_id, day, note):
    return {
        "id": resource_id,
        "meta": {"lastUpdated": day and f"2025-03-{day:02}T00:00:00Z"},
        "note": note,
    }


def _load_bundles(landing, warehouse, *bundles, table="resources"):
    landing.add("clinical_bundles", list(bundles))
    [progress] = ingest(clinical.TABLES, [table], landing.path, warehouse).values()
    return progress


def _read_notes(warehouse, resource_type):
    rows = (
        Warehouse(warehouse.spark, warehouse.root.path)
        .table("resources", resource_type)
        .read()
        .collect()
    )
    return sorted((row.id, json.loads(row.raw_json)["note"]) for row in rows)


def test_job_count_does_not_grow_with_resource_types(
    landing, warehouse, jobs_begun, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    types = [f"Type{number}" for number in range(10)]

    def count_ingest_jobs(num_types):
        config = TableConfig(
            "resources",
            f"first_{num_types}",
            options={"resource_types": ",".join(types[:num_types])},
        )
        jobs_before = jobs_begun()
        ingest(clinical.TABLES, [config], landing.path, warehouse, publish=False)
        return jobs_begun() - jobs_before

    for day in (1, 2):
        landing.add(
            "clinical_bundles",
            [make_fhir_bundle(name, _make_resource("1", day, "")) for name in types],
        )
        assert count_ingest_jobs(10) <= count_ingest_jobs(2)


def test_keeps_latest_versions_per_resource_type(spark, landing, warehouse):
    special_char_type = "it's/{odd}=%"
    _load_bundles(
        landing,
        warehouse,
        make_fhir_bundle(
            "Goal",
            _make_resource("1", 5, "first"),
            _make_resource("1", 5, "last entry"),
            _make_resource("2", None, "undated"),
        ),
        make_fhir_bundle(
            "Device", _make_resource("1", 9, "newest"), _make_resource(None, 1, "no id")
        ),
    )
    columns = warehouse.read("resources").columns
    assert not [name for name in columns if name.startswith("_")]

    later_bundles = [
        make_fhir_bundle(
            "Goal",
            _make_resource("1", None, "undated"),
            _make_resource("2", None, "later bundle"),
            _make_resource("", 1, ""),
        ),
        make_fhir_bundle("Device", _make_resource("1", 8, "late")),
        make_fhir_bundle(special_char_type, _make_resource("1", 1, "new type")),
        make_fhir_bundle(None, _make_resource("1", 20, "no type")),
        {"resource_type": "Goal", "body": None},
    ]
    landing.add("clinical_bundles", later_bundles)
    landing.add_table("clinical_bundles", landing.table("clinical_bundles").slice(2, 3))
    assert _load_bundles(landing, warehouse).rejected == 2
    assert _read_notes(warehouse, "Goal") == [
        ("", ""),
        ("1", "last entry"),
        ("2", "later bundle"),
    ]
    assert _read_notes(warehouse, "Device") == [("1", "newest")]
    assert _read_notes(warehouse, special_char_type) == [("1", "new type")]
    assert (
        warehouse.read("resources").columns == columns
        and warehouse.read("resources").count() == 5
    )
    assert collect_sorted_rows(spark.table("resources")) == collect_sorted_rows(
        warehouse.read("resources")
    )
    assert not list(Path(warehouse.root.path).rglob("draft-*"))


def test_small_tables_share_scans_without_key_collisions(landing, warehouse):
    types = [f"Type{number}" for number in range(6)]
    large_bundle = make_fhir_bundle(
        "Large",
        *(
            _make_resource(str(key), 1, sha512(bytes(key)).hexdigest())
            for key in range(2000)
        ),
    )
    _load_bundles(
        landing,
        warehouse,
        large_bundle,
        *(make_fhir_bundle(name, _make_resource("1", 1, "old")) for name in types),
    )
    _load_bundles(
        landing,
        warehouse,
        *(make_fhir_bundle(name, _make_resource("1", 2, "new")) for name in types[:4]),
    )
    _load_bundles(
        landing, warehouse, make_fhir_bundle(types[0], _make_resource("1", 3, "newest"))
    )
    warehouse.table("resources", types[0]).compact()
    combined_df = Warehouse(warehouse.spark, warehouse.root.path).read("resources")
    assert combined_df._jdf.queryExecution().analyzed().collectLeaves().size() == 4
    expected_df = union_by_name(
        warehouse.table("resources", name).read() for name in ("Large", *types)
    )
    assert (
        collect_sorted_rows(combined_df) == collect_sorted_rows(expected_df)
        and combined_df.count() == 2006
    )

    evolved_table = warehouse.table("resources", types[5])
    evolved_table.replace(
        evolved_table.stored().selectExpr("*", "'x' AS added"), batch=0
    )
    assert warehouse.read("resources").filter("added = 'x'").count() == 1


def test_scd_type_2_keeps_history_per_resource_type(landing, warehouse):
    bundles = [
        make_fhir_bundle(name, _make_resource("1", 1, "a"), _make_resource("1", 2, "b"))
        for name in ("Goal", "Device")
    ]
    _load_bundles(
        landing,
        warehouse,
        *bundles,
        table=TableConfig("resources", scd_type="scd_type_2"),
    )
    history_df = (
        warehouse.table("resources", "Goal").read().select("table_name", "is_current")
    )
    assert_same_rows(history_df, [("Goal", False), ("Goal", True)])


def test_retry_recovers_from_partial_commit(landing, warehouse, monkeypatch):
    types = ("Goal", "Device", "Patient")
    _load_bundles(
        landing,
        warehouse,
        *(make_fhir_bundle(name, _make_resource("1", 1, "old")) for name in types),
    )
    original_create_text = Location.create_text
    success_markers = []

    def fail_on_second_success_marker(file, text):
        if file.path.endswith("_SUCCESS"):
            if success_markers:
                raise RuntimeError("made-up power cut")
            success_markers.append(file)
        original_create_text(file, text)

    with monkeypatch.context() as patcher, pytest.raises(
        RuntimeError, match="made-up power cut"
    ):
        patcher.setattr(Location, "create_text", fail_on_second_success_marker)
        _load_bundles(
            landing,
            warehouse,
            *(make_fhir_bundle(name, _make_resource("1", 2, "new")) for name in types),
        )
    assert sorted(_read_notes(warehouse, name) for name in types) == [
        [("1", "new")],
        [("1", "old")],
        [("1", "old")],
    ]

    assert _load_bundles(landing, warehouse).accepted == 6
    assert [_read_notes(warehouse, name) for name in types] == [[("1", "new")]] * 3


def test_upsert_shuffles_full_rows_once_and_scales_partitions_with_size(
    spark, warehouse, tmp_path
):
    columns = (
        "IF(id < 10, 'few', 'many') AS kind",
        "IF(id % 5 = 0, 0, id) AS key",
        "id AS version",
    )
    spark.range(60_000).selectExpr(
        *columns, "sha2(string(id), 512) AS payload"
    ).write.parquet(str(tmp_path / "rows"))
    members = [
        Member(kind, warehouse.table("t", kind), row_count)
        for kind, row_count in (("few", 10), ("many", 59_990))
    ]
    table = SplitTable(warehouse.load_folder("t"), "kind", members)
    df = spark.read.parquet(str(tmp_path / "rows"))
    plan = (
        table._winners(df, ["key"], ["version"], 0)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    full_row_subplan = plan[plan.index("SortMergeJoin") : plan.index("FileScan")]
    assert plan.count("Exchange") == 3 and full_row_subplan.count("Exchange") == 1

    table.upsert(df, ["key"], ["version"], 0)
    small_df, large_df = (member.table.read() for member in members)
    assert len(small_df.inputFiles()) == 1 < len(large_df.inputFiles())
    assert_same_rows(
        warehouse.read("t").filter("key = 0").select("kind", "version"),
        [("few", 5), ("many", 59_995)],
    )
