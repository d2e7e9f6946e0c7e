"""Tests that load results do not depend on how input is split into runs and batches. All data is synthetic."""

import pytest

from headrace import TableConfig, Warehouse, ingest
from headrace.connectors import crm, imaging, mail, product, sales, web
from headrace.jobs import catalog
from headrace.streaming.ranges import RangeStream
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.landing import Landing, utc
from tests.odd_rows import make_crm_change, make_dicom, make_sync_page, record


def test_scd2_patch_preserves_changes_with_null_timestamps(landing, warehouse):
    def make_profile(key, name, day=None):
        last_seen = {"$last_seen": f"2025-03-0{day}T00:00:00"} if day else {}
        return record(
            "product_profiles",
            {"$distinct_id": key, "$properties": {"$name": name, **last_seen}},
        )

    runs = (
        [make_profile("a", "A", 2), make_profile("c", "C")],
        [make_profile("b", "B"), make_profile("a", "0")],
        [make_profile("b", "b", 1)],
    )
    for rows in runs:
        landing.add("api_records", rows)
        ingest(
            product.TABLES,
            [TableConfig("profiles", scd_type="scd_type_2")],
            landing.path,
            warehouse,
        )
    march_1 = utc("2025-03-01")
    march_2 = utc("2025-03-02")
    assert_same_rows(
        warehouse.read("profiles").select("name", "valid_from", "valid_to"),
        [
            ("0", None, march_2),
            ("A", march_2, None),
            ("B", None, march_1),
            ("b", march_1, None),
            ("C", None, None),
        ],
    )


def test_backdated_study_propagates_to_series_and_instances(landing, warehouse):
    def make_study(uid, study_date):
        return record(
            "imaging_studies", make_dicom(t0020000D=uid, t00080020=study_date)
        )

    children = [
        record("imaging_series", make_dicom(t0020000E=uid), parent)
        for uid, parent in ("as", "bs", "bt")
    ]
    children.append(record("imaging_instances", make_dicom(t00080018="i"), "s/a"))
    for rows, expected_series, expected_instances in (
        (
            [*children, make_study("s", "20250310"), make_study("t", "20250305")],
            [("a", "10"), ("b", "10")],
            [("10",)],
        ),
        ([make_study("s", "20250301")], [("a", "01"), ("b", "05")], [("01",)]),
        ([make_study("s", "")], [("b", "05")], []),
    ):
        landing.add("api_records", rows)
        tables = [
            "series",
            "instances",
            TableConfig("series", "versions", scd_type="scd_type_2"),
        ]
        ingest(imaging.TABLES, tables, landing.path, warehouse)
        for current_df in (
            warehouse.read("series"),
            warehouse.read("versions").filter("is_current"),
        ):
            assert_same_rows(
                current_df.selectExpr("series_uid", "right(study_date, 2)"),
                expected_series,
            )
        assert_same_rows(
            warehouse.read("instances").selectExpr("right(study_date, 2)"),
            expected_instances,
        )


@pytest.mark.parametrize("micro_batches", [None, 1], ids=["batch", "stream"])
@pytest.mark.parametrize("as_folders", [False, True], ids=["file", "folder"])
def test_append_keeps_late_duplicates_of_processed_offsets(
    tmp_path, warehouse, as_folders, micro_batches
):
    landing, expected_event_nos = Landing(tmp_path / "landing", as_folders), []
    for event_nos in ([1, 2, 2], [2, 3], [1, 1]):
        landing.add(
            "web_events",
            [{"event_no": event_no, "property_id": "p"} for event_no in event_nos],
        )
        expected_event_nos += event_nos
        ingest(
            web.TABLES, ["events"], landing.path, warehouse, micro_batches=micro_batches
        )
        assert_same_rows(
            warehouse.read("events").select("event_no"),
            [(event_no,) for event_no in expected_event_nos],
        )


def test_removed_line_item_falls_back_to_another_parent_or_is_deleted(
    landing, warehouse
):
    def make_quote(key, day, items):
        return {
            "id": key,
            "Modified_Time": f"2025-03-0{day}",
            "Quoted_Items": [{"id": item} for item in items],
        }

    for quotes, expected_rows in (
        ([make_quote("p", 1, "x"), make_quote("q", 2, "xy")], ["xq", "yq"]),
        ([make_quote("q", 3, ""), make_quote("p", 0, "z")], ["xp"]),
    ):
        landing.add("api_exchanges", [make_sync_page("sales_quotes", {"data": quotes})])
        ingest(sales.TABLES, ["quoted_items"], landing.path, warehouse)
        assert_same_rows(
            warehouse.read("quoted_items").select("id", "parent_id"),
            map(tuple, expected_rows),
        )


def test_extended_backfill_matches_fresh_backfill(spark, landed, warehouse):
    def run_backfill(start, warehouse_path):
        dates = {"start": utc(start), "run_start": utc("2025-03-31")}
        return collect_sorted_rows(
            catalog.catalog_packages_ingest(spark, landed.path, warehouse_path, **dates)
        )

    initial_rows = run_backfill("2025-03-20 05:00", warehouse.root.path)
    extended_rows = run_backfill("2025-03-01", warehouse.root.path)
    assert len(initial_rows) < len(extended_rows) and extended_rows == run_backfill(
        "2025-03-01", None
    )


def test_broader_mail_query_loads_previously_filtered_messages(landing, warehouse):
    def make_message(key, subject):
        headers = [{"name": "SUBJECT", "value": subject}]
        return record(
            "mail_first_load",
            {"id": key, "historyId": "1", "payload": {"headers": headers}},
            "box",
        )

    landing.add(
        "api_records",
        [
            make_message("a", "Weekly Report"),
            make_message("b", "report, weekly"),
            make_message("c", None),
        ],
    )
    for query, expected_count in (
        ('subject:"weekly report" -in:inbox', 1),
        ("weekly is:read", 2),
        (None, 3),
    ):
        ingest(
            mail.TABLES,
            [TableConfig("messages", options={"q": query})],
            landing.path,
            warehouse,
        )
        assert warehouse.read("messages").count() == expected_count


def test_published_view_shows_active_rows_across_runs(spark, landing, warehouse):
    tables = [
        "deals",
        TableConfig(
            "deals", destination_catalog="spark_catalog", destination_schema="sales"
        ),
    ]
    for rows, active_ids in (
        ([make_crm_change("a", "01 10:00"), make_crm_change("b", "01 10:00")], "ab"),
        (
            [
                make_crm_change("a", "02 10:00", deleted=True),
                make_crm_change("c", "02 10:00"),
            ],
            "bc",
        ),
        ([make_crm_change("c", "03 10:00", deleted=True)], "b"),
    ):
        landing.add("crm_changes", rows)
        ingest(crm.TABLES, tables, landing.path, Warehouse(spark, warehouse.root.path))
        for name in ("deals", "sales.deals"):
            view_df = spark.newSession().table(name)
            assert view_df.columns == warehouse.read("deals").columns
            assert_same_rows(view_df.select("record_id"), map(tuple, active_ids))


def test_each_range_is_one_multi_partition_batch_across_restarts(landed, warehouse):
    origin, batches = utc("2025-03-01"), {}
    stream = RangeStream(
        landed.path,
        "api_records",
        warehouse.root / "stream",
        origin,
        utc("2025-03-08") - origin,
    )

    def process_batch(batch_df, batch_id):
        is_replay = batch_id in batches
        partitions_df = batch_df.selectExpr("batch_end", "spark_partition_id() AS part")
        summary = partitions_df.selectExpr(
            "count(*)", "count(DISTINCT batch_end)", "count(DISTINCT part)"
        ).first()
        assert batches.setdefault(batch_id, summary) == summary
        if batch_id == 1 and not is_replay:
            raise RuntimeError("made-up power cut")

    with pytest.raises(Exception, match="made-up power cut"):
        stream.deliver(process_batch)
    stream.deliver(process_batch)
    assert sum(num_rows for num_rows, _, _ in batches.values()) == len(
        landed.table("api_records")
    )
    assert all(
        num_ranges == 1 and num_partitions >= min(num_rows, 2)
        for num_rows, num_ranges, num_partitions in batches.values()
    )
