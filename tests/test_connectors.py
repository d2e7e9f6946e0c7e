"""Tests for connector storage and options not covered by the job output columns. All data is synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import Observation
from pyspark.sql.types import TimestampType

from headrace import TableConfig, ingest
from headrace.connectors import attribution, drive, experience, mail, surveys
from headrace.connectors.clinical.profiles import BASE_PROFILE, UK_CORE_PROFILE, Profile
from headrace.connectors.clinical.tables import build_nested_tables
from headrace.connectors.registry import SOURCES
from headrace.functions.names import snake_case
from headrace.functions.variant import Json
from headrace.jobs import catalog, clinical, imaging, march_2025, plant, records
from headrace.plans.spec import TablePlan
from headrace.sources.pages import read_records
from headrace.sources.reader import Reader
from tests import expected
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.expected.values import JsonNumber, at, instant, parse, text
from tests.landing import utc
from tests.odd_rows import (
    make_fhir_bundle,
    make_crm_change,
    make_file_row,
    make_api_page,
    reading,
    record,
)

NOON_UTC = "2025-03-05T12:00:00Z"


@pytest.mark.parametrize("source", SOURCES)
def test_decoded_tables_have_required_columns(spark, landed, source):
    for name, table in SOURCES[source].items():
        columns = table.decode(Reader(spark, landed.path, table.options)).columns
        required = {
            *TablePlan.resolve(SOURCES[source], TableConfig(name)).required,
            *table.cursor_scope,
            "_arrival",
        }
        assert required | ({table.cursor, table.split_by} - {None}) <= set(
            columns
        ), name


def test_mailbox_settings_are_stored_per_mailbox(landing, warehouse):
    landing.add(
        "api_records",
        [
            record("mail_send_as", {"sendAsEmail": "team@mail.example"}, mailbox)
            for mailbox in "aab"
        ],
    )
    ingest(mail.TABLES, ["send_as"], landing.path, warehouse)
    assert_same_rows(warehouse.read("send_as").select("mailbox"), [("a",), ("b",)])


def test_batch_reader_applies_options_and_counts_bad_pages(spark, landing):
    pages = [
        make_api_page("sales_leads", body, "s")
        for body in ({"data": [{"id": 1}]}, "{", None)
    ]
    landing.add(
        "api_pages",
        [
            *pages,
            make_api_page("sales_leads", "{}", "s", 500),
            make_api_page("sales_leads", {"data": [{}]}, "other"),
        ],
    )
    counts = Observation()
    assert (
        read_records(
            spark, landing.path, "sales_leads", scope_ids=["s"], counts=counts
        ).count()
        == 1
    )
    assert counts.get == {"failed": 1, "unreadable": 2}
    with pytest.raises(ValueError, match="Unknown tables: leads"):
        read_records(spark, landing.path, "leads")


def test_sheet_as_table_uses_header_or_default_column_names(landing, warehouse):
    landing.add(
        "api_pages",
        [
            make_api_page(
                "sheet_values",
                {"values": [["Unit price (€)", "a", "A"], [1.5], [1, 2, 3, 4]]},
                "s",
            )
        ],
    )
    no_header_config = TableConfig(
        "sheet_values", "headless", options={"use_first_row_as_header": False}
    )
    ingest(drive.TABLES, ["sheet_values", no_header_config], landing.path, warehouse)
    sheet_df = drive.sheet_as_table(warehouse.read("sheet_values"), "s")
    assert sheet_df.columns == ["row_index", "Unit_price", "a", "A_2"]
    assert_same_rows(sheet_df, [(2, "1.5", "", ""), (3, "1", "2", "3")])
    assert drive.sheet_as_table(warehouse.read("headless"), "s").columns[1:] == [
        "_col0",
        "_col1",
        "_col2",
        "_col3",
    ]


def test_contacts_table_stores_all_values_under_snake_case_paths(landed, warehouse):
    ingest(experience.TABLES, ["mailing_list_contacts"], landed.path, warehouse)
    contacts_df = warehouse.read("mailing_list_contacts").selectExpr(
        "to_json(struct(*))"
    )
    stored = {
        at(contact, "contact_id"): contact
        for contact in (parse(row) for [row] in collect_sorted_rows(contacts_df))
    }
    fields = list(expected.surveys.contact_fields(landed))
    latest_locations = {
        value: (page_no, position)
        for page_no, position, _, path, value in fields
        if path == "contact_id"
    }
    id_by_location = {
        location: contact_id
        for contact_id, location in latest_locations.items()
        if contact_id is not None
    }
    assert set(stored) == set(id_by_location.values())
    for page_no, position, _, path, value in fields:
        if (page_no, position) in id_by_location:
            segments = [
                int(segment) if segment.isdigit() else segment
                for segment in path.split(".")
            ]
            assert (
                text(stored[id_by_location[page_no, position]], *segments) == value
            ), path


def test_images_are_stored_per_study_and_series(spark, landed, warehouse):
    imaging.imaging_instances_ingest(spark, landed.path, warehouse.root.path)
    downloads = {
        row["scope_id"]: row["content"]
        for row in landed.rows("export_files", "imaging_files")
    }
    image_dir = Path(warehouse.files("instances").path)
    instances_df = warehouse.read("instances")
    stored = collect_sorted_rows(
        instances_df.filter("file_size IS NOT NULL").select(
            "stored_path", "instance_uid"
        )
    )
    assert {image: image.read_bytes() for image in image_dir.glob("*/*/*")} == {
        image_dir / p: downloads[uid] for p, uid in stored
    }
    with_metadata_df = instances_df.filter("metadata IS NOT NULL")
    assert (
        with_metadata_df.count()
        == with_metadata_df.filter(
            "variant_get(metadata, '$.00080018.Value[0]', 'string') = instance_uid"
        ).count()
    )


def test_later_backfill_loads_rows_beyond_previous_window(spark, landing, warehouse):
    landing.add(
        "catalog_packages",
        [
            {"package_id": day, "metadata_modified": utc(f"2025-03-{day}")}
            for day in ("02", "20")
        ],
    )
    for run_start, expected_count in ((utc("2025-03-20"), 1), (utc("2025-03-21"), 2)):
        assert (
            catalog.catalog_packages_ingest(
                spark,
                landing.path,
                warehouse.root.path,
                start=utc("2025-03-01"),
                run_start=run_start,
            ).count()
            == expected_count
        )


def test_enriched_organizations_are_published_as_a_view(spark, landed):
    enriched_df = catalog.catalog_organizations_enrich(spark, landed.path)
    assert collect_sorted_rows(
        spark.table(catalog.ENRICHED_ORGANIZATIONS_VIEW)
    ) == collect_sorted_rows(enriched_df)


def test_readings_can_be_filtered_by_tag_and_time_range(spark, landing):
    landing.add(
        "sensor_readings",
        [reading(tag, f"2025-03-0{day}", "1") for tag in "ab" for day in (1, 2, 3)],
    )
    actual_df = plant.sensor_readings_ingest(
        spark, landing.path, tags=["a"], start=utc("2025-03-02"), end=utc("2025-03-03")
    )
    assert_same_rows(
        actual_df.select("tag_webid", "sample_time"), [("a", utc("2025-03-02"))]
    )


def test_empty_read_preserves_cursor(spark, landing, warehouse):
    landing.add(
        "crm_changes",
        [make_crm_change("a", "09 00:00"), make_crm_change("a", "12 00:00")],
    )
    for expected_count in (1, 0):
        assert (
            march_2025.incremental_slice(
                spark, landing.path, warehouse.root.path
            ).count()
            == expected_count
        )
        expected_cursors = [
            ("contacts", utc("2025-03-10")),
            ("deals", utc("2025-03-12")),
        ]
        assert_same_rows(warehouse.cursors("crm_slice").read(), expected_cursors)


def test_lookback_refresh_is_idempotent(spark, landed, warehouse):
    first, second = (
        collect_sorted_rows(
            march_2025.lookback_refresh(spark, landed.path, warehouse.root.path)
        )
        for _ in range(2)
    )
    assert second == [(*row[:-1], "kept") for row in first]


def test_failed_channel_catches_up_when_listed_again(spark, landing, warehouse):
    modified_at = utc("2025-03-20")
    landing.add(
        "chat_messages",
        [
            {"team_id": "t", "channel_id": channel, "modified_at": modified_at}
            for channel in "ab"
        ],
    )
    landing.add_table("chat_messages", landing.table("chat_messages"))
    for snapshot_no, channel_ids, expected_rows in (
        (
            1,
            "a",
            [("a", None, modified_at, 1, "advanced"), ("b", None, None, 0, "failed")],
        ),
        (
            2,
            "ab",
            [
                ("a", modified_at, modified_at, 0, "idle"),
                ("b", None, modified_at, 1, "advanced"),
            ],
        ),
    ):
        landing.add(
            "directory_snapshots",
            [
                {"snapshot_no": snapshot_no, "entity": "channels", "entity_id": c}
                for c in channel_ids
            ],
        )
        assert_same_rows(
            march_2025.scoped_cursors(spark, landing.path, warehouse.root.path).drop(
                "team_id"
            ),
            expected_rows,
        )


def test_strict_validation_failure_writes_nothing(spark, landed, warehouse):
    with pytest.raises(Exception, match="Invalid record"):
        records.validate_records(spark, landed.path, warehouse.root.path, strict=True)
    assert warehouse.table("valid_orders").stored() is None


def _assert_values_preserved(stored, source, data_type):
    """Recursively assert that source values are preserved for every field declared in the schema."""
    if isinstance(source, dict) and source:
        for key in (key for key in source if snake_case(key) in stored):
            _assert_values_preserved(
                stored[snake_case(key)],
                source[key],
                data_type[snake_case(key)].dataType,
            )
    elif isinstance(source, list):
        for stored_entry, source_entry in zip(stored, source, strict=True):
            _assert_values_preserved(stored_entry, source_entry, data_type.elementType)
    elif isinstance(source, JsonNumber):
        assert float(stored) == float(source)
    elif source in (None, {}):
        assert stored in (None, [])
    elif data_type == TimestampType():
        assert instant(stored) == instant(source)
        assert stored is not None or len(source) <= len("2025-03")
    else:
        assert stored == (float(source) if isinstance(stored, float) else source)


def test_nested_clinical_tables_preserve_source_values(spark, landed, warehouse):
    resources = {
        key: r
        for key, (_, r) in expected.clinical.latest_resources(landed).items()
        if key[0] in BASE_PROFILE.resources
    }
    result_df = clinical.clinical_nested_tables_ingest(
        spark, landed.path, warehouse.root.path
    )
    stored = {
        (table, key): row for table, key, _, row in collect_sorted_rows(result_df)
    }
    schemas = {table: warehouse.read(table).schema for table in BASE_PROFILE.resources}
    assert stored.keys() == resources.keys()
    for key, resource in resources.items():
        _assert_values_preserved(stored[key], resource, schemas[key[0]])
    assert stored["Patient", "2"]["name"] == []


def test_custom_profile_extends_uk_core_profile(landing, warehouse):
    custom_profile = Profile(
        {"Patient": lambda patient: {"gender": f"upper({patient['gender'].text})"}},
        base=UK_CORE_PROFILE,
    )
    patient = {
        "id": "1",
        "gender": "other",
        "identifier": [{"system": "https://x.example/Id/nhs-number", "value": "9"}],
    }
    landing.add("clinical_bundles", [make_fhir_bundle("Patient", patient)])
    ingest(build_nested_tables(custom_profile), ["Patient"], landing.path, warehouse)
    assert_same_rows(
        warehouse.read("Patient").select("gender", "nhs_number", "telecom"),
        [("OTHER", "9", [])],
    )


def test_creates_tables_only_for_requested_resource_types(spark, landing, warehouse):
    dated_resource = {"id": "1", "meta": {"lastUpdated": NOON_UTC}}
    landing.add(
        "clinical_bundles",
        [
            make_fhir_bundle("Patient", dated_resource, {"id": "2"}),
            make_fhir_bundle("Goal", {"id": "1"}),
            make_fhir_bundle("Device", dated_resource),
        ],
    )
    clinical.clinical_resources_ingest(
        spark, landing.path, warehouse.root.path, resource_types=["Patient", "Goal"]
    )
    assert json.loads(warehouse.table("resources", "Goal").read().first().raw_json) == {
        "id": "1"
    }
    assert warehouse.table("resources", "Device").stored() is None
    cursors_df = warehouse.cursors("resources").read().select("table_name", "cursor")
    assert_same_rows(cursors_df, [("Goal", None), ("Patient", utc("2025-03-05 12:00"))])


def test_report_preserves_undeclared_columns(landing, warehouse):
    report = "Tracker ID,Event Time,Ad Set,Blank\nt,2025-03-01 10:00:00,spring,"
    landing.add(
        "export_files", [make_file_row("attribution_reports", report, "app/installs")]
    )
    ingest(attribution.TABLES, ["reports"], landing.path, warehouse)
    assert warehouse.read("reports").first().other_columns == {"ad_set": "spring"}


def test_orders_conform_to_custom_schema(spark, landing):
    landing.add(
        "api_records",
        [
            record(
                "shop_orders", {"order_id": 7, "quantity": "2.9", "fees": {"tip": "1"}}
            )
        ],
    )
    conformed_df = records.conform_records(
        spark, landing.path, schema="quantity bigint, fees map<string,int>"
    )
    assert conformed_df.first().asDict() == {
        "record_no": 1,
        "quantity": 2,
        "fees": {"tip": 1},
    }


def test_duplicate_json_key_drops_no_records_with_default_session_config(
    spark, landing, setting
):
    setting("spark.sql.variant.allowDuplicateKeys", "false")
    landing.add(
        "api_pages", [make_api_page("code_issues", '[{"id": 1, "id": 2}, {"id": 3}]')]
    )
    assert_same_rows(
        read_records(spark, landing.path, "code_issues").select("record_id"),
        [("2",), ("3",)],
    )


def test_large_attachment_drops_no_resources_and_unparseable_json_raises(
    spark, landing
):
    def make_document(size):
        return {"id": "huge", "content": [{"attachment": {"data": "A" * size}}]}

    landing.add(
        "clinical_bundles",
        [
            make_fhir_bundle(
                "DocumentReference", make_document(25_000_000), {"id": "small"}
            )
        ],
    )
    assert_same_rows(
        clinical.clinical_document_references(spark, landing.path).select("id"),
        [("huge",), ("small",)],
    )
    with pytest.raises(Exception, match="broken or too large"):
        spark.range(1).selectExpr(
            Json("_").parse("""concat('"', repeat('A', 42000000 + int(id)))""")
        ).collect()
