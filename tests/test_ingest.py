"""Tests for the ingest entry point: configuration, rejected records, cursors and load modes."""

import json
from dataclasses import asdict
from datetime import UTC, datetime

import pytest

from headrace import Mode, TableConfig, ingest
from headrace.__main__ import main
from headrace.connectors import chat, crm, experience, helpdesk, mail
from headrace.connectors.registry import SOURCES
from headrace.jobs import march_2025, plant_sql
from headrace.jobs.registry import JOBS, parse_settings
from headrace.plans.spec import TablePlan
from tests import expected
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.landing import utc
from tests.odd_rows import (
    make_crm_change,
    make_file_row,
    make_api_page,
    make_zip_archive,
)


def _plan(**settings):
    return TablePlan.resolve(
        crm.TABLES, TableConfig.of({"source_table": "deals", **settings})
    )


def test_plan_uses_source_defaults():
    plan = _plan()
    assert (plan.destination, plan.keeps_history) == ("deals", False)
    assert (plan.table.keys, plan.table.cursor, plan.table.mode) == (
        ("record_id",),
        "updated_at",
        "cdc_with_deletes",
    )


def test_config_overrides_source_defaults():
    plan = _plan(
        primary_keys="change_no",
        sequence_by="created_at",
        scd_type="Scd_Type_2",
        mode="CDC",
    )
    assert (plan.table.keys, plan.table.cursor, plan.table.mode) == (
        ("change_no",),
        "created_at",
        Mode.CDC,
    )
    assert plan.keeps_history
    assert _plan(scd_type="APPEND_ONLY").table.mode == Mode.APPEND


def test_destination_is_qualified_only_with_both_catalog_and_schema():
    assert _plan(destination_schema="s", destination_table="t").destination == "t"
    assert (
        _plan(destination_catalog="c", destination_schema="s").destination
        == "c.s.deals"
    )


def test_existing_destination_rejects_scd_type_change(landing, warehouse):
    landing.add("crm_changes", [make_crm_change("a", "01 10:00")])
    ingest(crm.TABLES, ["deals"], landing.path, warehouse)
    with pytest.raises(ValueError, match="use a new destination"):
        ingest(
            crm.TABLES,
            [TableConfig("deals", scd_type="scd_type_2")],
            landing.path,
            warehouse,
        )


def test_rejected_records_are_quarantined_with_reasons_and_counted(landing, warehouse):
    tickets = [
        {"id": 1, "updated_at": "2025-03-01T00:00:00Z"},
        {"subject": "kept for review"},
        {"id": 2},
    ]
    landing.add(
        "api_pages",
        [
            make_api_page("helpdesk_tickets", {"tickets": tickets}),
            make_api_page("helpdesk_tickets", "{"),
        ],
    )
    ingest(helpdesk.TABLES, ["tickets"], landing.path, warehouse)
    landing.add(
        "api_pages",
        [make_api_page("helpdesk_tickets", {"tickets": tickets}, status=503)],
    )
    progress = ingest(helpdesk.TABLES, ["tickets"], landing.path, warehouse)["tickets"]

    assert (progress.accepted, progress.rejected, progress.positions) == (
        1,
        4,
        {"api_pages/helpdesk_tickets": 3},
    )
    assert_same_rows(
        warehouse.rejects("tickets")
        .read()
        .selectExpr("* EXCEPT (decoded)", "get_json_object(decoded, '$.subject')"),
        [
            ("missing_id", 1, [1], "kept for review"),
            ("missing_updated_at", 1, [2], None),
            ("unreadable_body", 2, [0], None),
            ("failed_request", 3, [0], None),
        ],
    )


def test_scd2_patch_contains_only_trailing_versions(spark, landing, warehouse):
    for times in ([f"{day:02} 10:00" for day in range(1, 21)], ["19 12:00"]):
        landing.add(
            "crm_changes", [make_crm_change("a", time, {"at": time}) for time in times]
        )
        ingest(
            crm.TABLES,
            [TableConfig("deals", scd_type="scd_type_2")],
            landing.path,
            warehouse,
        )
    assert (
        spark.read.parquet(
            (warehouse.table("deals").location / "batch_1_try_1_patch").path
        ).count()
        == 3
    )
    versions = collect_sorted_rows(
        warehouse.read("deals").select("valid_from", "valid_to")
    )
    assert [end for _, end in versions] == [start for start, _ in versions[1:]] + [None]
    assert len(versions) == 21


@pytest.mark.parametrize("micro_batches", [None, 1])
def test_tombstone_suppresses_late_arriving_older_upsert(
    landing, warehouse, micro_batches
):
    for row, expected_count in (
        (make_crm_change("a", "02 10:00", deleted=True), 0),
        (make_crm_change("a", "01 10:00"), 0),
        (make_crm_change("a", "03 10:00"), 1),
    ):
        landing.add("crm_changes", [row])
        ingest(
            crm.TABLES, ["deals"], landing.path, warehouse, micro_batches=micro_batches
        )
        assert warehouse.read("deals").count() == expected_count


def test_scoped_cursors_are_monotonic_and_capped_at_current_time(landing, warehouse):
    def make_message(channel, time):
        return {
            "team_id": "t",
            "channel_id": channel,
            "message_id": channel + time,
            "modified_at": utc(time),
        }

    for rows in (
        [make_message("a", "2025-03-05"), make_message("b", "2025-03-06")],
        [make_message("a", "2025-03-01"), make_message("c", "2999-01-01")],
    ):
        landing.add("chat_messages", rows)
        ingest(chat.TABLES, ["messages"], landing.path, warehouse)
    cursor_a, cursor_b, cursor_c = collect_sorted_rows(
        warehouse.cursors("messages").read()
    )
    assert (cursor_a, cursor_b) == (
        ("t", "a", utc("2025-03-05"), 3),
        ("t", "b", utc("2025-03-06"), 2),
    )
    assert cursor_c[2] <= datetime.now(UTC)


def test_newly_added_scope_starts_from_its_own_offset(landing, warehouse):
    def make_export(survey_id):
        return make_file_row(
            "survey_exports",
            make_zip_archive(a_json={"responses": [{"responseId": survey_id}]}),
            survey_id,
        )

    for survey_ids, expected_ids in (("a", "a"), ("b", "abb"), ("a,b", "aaabbb")):
        landing.add(
            "export_files",
            [
                make_export("a"),
                make_export("b"),
                make_file_row("survey_exports", "no archive", "a"),
            ],
        )
        config = TableConfig("survey_responses", options={"survey_ids": survey_ids})
        [progress] = ingest(
            experience.TABLES, [config], landing.path, warehouse
        ).values()
        assert_same_rows(
            warehouse.read("survey_responses").select("survey_id"),
            [(survey_id,) for survey_id in expected_ids],
        )
    assert (progress.accepted, progress.rejected) == (6, 3)


def test_append_only_override_loads_only_rows_of_its_own_table(landing, warehouse):
    message = {"team_id": "t", "channel_id": "c", "message_id": "m"}
    landing.add(
        "chat_messages",
        [
            message,
            message,
            {**message, "parent_message_id": "p"},
            {**message, "removed": True},
        ],
    )
    ingest(
        chat.TABLES,
        [TableConfig("messages", scd_type="append_only")],
        landing.path,
        warehouse,
    )
    assert warehouse.read("messages").count() == 2


def test_snapshot_table_tracks_scd2_history_across_runs(landing, warehouse):
    for snapshot_no, names in enumerate(
        [{"a": "Ann", "b": "Bo"}, {"a": "Ann"}, {"a": "Anna", "b": "Bo"}]
    ):
        rows = [
            {"entity": "members", "entity_id": key, "display_name": name}
            for key, name in names.items()
        ]
        landing.add(
            "directory_snapshots", [{**row, "snapshot_no": snapshot_no} for row in rows]
        )
        ingest(
            chat.TABLES,
            [TableConfig("members", scd_type="scd_type_2")],
            landing.path,
            warehouse,
        )
    assert_same_rows(
        warehouse.read("members").select("display_name", "valid_from", "valid_to"),
        [("Ann", 0, 2), ("Anna", 2, None), ("Bo", 0, 1), ("Bo", 2, None)],
    )


def test_mail_supports_streaming_ingestion(landed, warehouse):
    ingest(mail.TABLES, ["threads"], landed.path, warehouse, micro_batches=3)
    assert_same_rows(
        warehouse.read("threads"), expected.collaboration.mail_threads(landed)
    )


@pytest.mark.parametrize(
    ("source", "table"),
    [
        ("crm", "typed_deals"),
        ("experience", "survey_responses"),
        ("attribution", "reports"),
        ("catalog", "resources"),
    ],
)
def test_streaming_load_matches_batch_load(landed, warehouse, source, table):
    ingest(SOURCES[source], [TableConfig(table, "at_once")], landed.path, warehouse)
    ingest(
        SOURCES[source],
        [TableConfig(table, "streamed")],
        landed.path,
        warehouse,
        micro_batches=2,
    )
    assert collect_sorted_rows(warehouse.read("streamed")) == collect_sorted_rows(
        warehouse.read("at_once")
    )


def test_stream_with_no_input_creates_empty_table(landing, warehouse):
    for rows in ([], [make_crm_change("a", "01 10:00")]):
        landing.add("crm_changes", rows)
        ingest(crm.TABLES, ["deals"], landing.path, warehouse, micro_batches=2)
        assert warehouse.read("deals").select("record_id").count() == len(rows)


def test_cli_ingests_and_lists_tables(landing, warehouse, tmp_path, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")
    landing.add(
        "crm_changes",
        [make_crm_change("a", "01 10:00"), make_crm_change(None, "01 10:00")],
    )
    config_path = tmp_path / "tables.json"
    config_path.write_text(
        json.dumps(
            [
                {
                    "source_table": "deals",
                    "destination_table": "log",
                    "scd_type": "append_only",
                }
            ]
        )
    )
    main(
        [
            "ingest",
            "crm",
            "deals",
            "--config",
            str(config_path),
            "--landing",
            landing.path,
            "--warehouse",
            warehouse.root.path,
        ]
    )
    main(["tables", "shop"])
    assert [json.loads(line) for line in capsys.readouterr().out.splitlines()] == [
        {"table": "deals", "accepted": 1, "rejected": 1},
        {"table": "log", "accepted": 2, "rejected": 0},
        {
            "table": "orders",
            "mode": "cdc_with_deletes",
            "keys": ["order_id"],
            "cursor": "updated_at",
            "options": {},
        },
    ]


def test_cli_lists_and_runs_jobs(spark, landed, tmp_path, capsys, setting):
    setting("spark.sql.session.timeZone", "UTC")
    main(["jobs"])
    assert (
        "sensor_summary: Summarise every tag's whole series" in capsys.readouterr().out
    )
    command = [
        "run",
        "sensor_hourly_time_weighted",
        "--landing",
        landed.path,
        "--output",
        str(tmp_path / "result"),
    ]
    with pytest.raises(SystemExit, match="needs the settings .'start', 'end'"):
        main(command)
    main(
        [
            *command,
            "--set",
            "start=2025-03-29",
            "end=2025-03-31T01:00+01:00",
            "step=3600",
        ]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        landed.sql(plant_sql.HOURLY_TIME_WEIGHTED),
    )


def test_structured_settings_are_parsed_from_json():
    report_json = json.dumps(asdict(march_2025.SHOPPING_BY_DEVICE), default=str)
    parsed = parse_settings(JOBS["web_custom_report"], {"report": report_json})[
        "report"
    ]
    assert (
        parsed.end_date == march_2025.SHOPPING_BY_DEVICE.end_date
        and "country" in parsed.dimensions
    )
    raw_settings = {
        "searches": json.dumps(march_2025.MAIL_SEARCHES),
        "run_time": "2025-03-09",
    }
    expected_settings = {
        "searches": march_2025.MAIL_SEARCHES,
        "run_time": utc("2025-03-09"),
    }
    assert (
        parse_settings(JOBS["mail_search_messages"], raw_settings) == expected_settings
    )
