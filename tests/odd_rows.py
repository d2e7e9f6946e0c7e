"""Edge-case rows for every landing table. All data, including malformed text, is synthetic."""

import io
import json
import zipfile

from tests.landing import utc


def as_json(value) -> str | None:
    """Serialize to JSON, passing None and strings through so tests can supply exact or malformed JSON."""
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_api_page(feed, body, scope=None, status=200):
    return {
        "feed": feed,
        "scope_id": scope,
        "http_status": status,
        "body": as_json(body),
    }


def make_sync_page(
    feed, body, scope="odd", sync=1, *, request=None, leads_to=None, status=200
):
    headers = (
        [{"name": "LINK", "value": f'<a>; rel="first", <{leads_to}>; rel="next"'}]
        if leads_to
        else None
    )
    pagination = {
        "sync_no": sync,
        "paging": "link",
        "request": request,
        "page_size": 2,
        "headers": headers,
    }
    return {**make_api_page(feed, body, scope, status), **pagination}


def record(feed, payload, scope=None):
    return {"feed": feed, "scope_id": scope, "payload": as_json(payload)}


def make_file_row(feed, content, scope=None):
    content = content.encode() if isinstance(content, str) else content
    return {
        "feed": feed,
        "scope_id": scope,
        "file_path": f"{feed}/{scope}",
        "content": content,
    }


def make_fhir_bundle(resource_type, *resources, since=None):
    body = {
        "resourceType": "Bundle",
        "entry": [{"resource": resource} for resource in resources],
    }
    return {"resource_type": resource_type, "since": since, "body": as_json(body)}


def make_crm_change(
    record_id, time, properties=None, *, object_type="deals", deleted=False, **columns
):
    timestamp = time and utc(f"2025-03-{time}")
    row = {
        "object_type": object_type,
        "record_id": record_id,
        "updated_at": timestamp,
        "archived": deleted,
    }
    return {**row, "properties": as_json(properties), **columns}


def reading(tag, time, value, **columns):
    return {
        "tag_webid": tag,
        "sample_time": time and utc(time),
        "raw_value": value,
        **columns,
    }


def make_dicom(**tags):
    """Build a DICOM JSON dataset from tags passed as ``t<hex>`` keyword arguments."""
    return {
        tag[1:]: {"Value": values if isinstance(values, list) else [values]}
        for tag, values in tags.items()
    }


def make_zip_archive(**members) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(name.replace("_", "."), as_json(content))
    return buffer.getvalue()


def _make_asset_row(kind, webid, parent=None, start=None, end=None, **columns):
    timestamps = {
        "start_time": start and utc(f"2025-03-{start}"),
        "end_time": end and utc(f"2025-03-{end}"),
    }
    return {
        "kind": kind,
        "webid": webid,
        "parent_webid": parent,
        **timestamps,
        **columns,
    }


def _make_web_event(visitor_id, time, name="page_view", **columns):
    timestamp = time and utc(f"2025-03-{time}")
    return {
        "property_id": "odd",
        "visitor_id": visitor_id,
        "event_time": timestamp,
        "event_name": name,
        **columns,
    }


def _make_chat_message(message_id, time, parent=None, **columns):
    ids = {
        "team_id": "odd",
        "channel_id": "odd",
        "message_id": message_id,
        "parent_message_id": parent,
    }
    return {**ids, "modified_at": time and utc(f"2025-03-{time}"), **columns}


def _make_package(package_id, time, **columns):
    return {
        "package_id": package_id,
        "metadata_modified": time and utc(f"2025-03-{time}"),
        **columns,
    }


def _make_email(message_id, history_id, thread="t", **fields):
    return {"id": message_id, "historyId": history_id, "threadId": thread, **fields}


def _make_history_record(history_id, **changes):
    return {
        "id": history_id,
        **{
            change_type: [{"message": {"id": message_id}} for message_id in ids]
            for change_type, ids in changes.items()
        },
    }


def _make_survey_response(response_id, modified_at, *answers):
    pages = [
        None,
        {},
        {
            "questions": [
                {},
                {"id": "q", "answers": list(answers)},
                {"answers": [{"text": "1"}]},
            ]
        },
    ]
    return record(
        "survey_responses",
        {"id": response_id, "date_modified": modified_at, "pages": pages},
        "odd",
    )


_NOON_UTC = "2025-03-05T12:00:00Z"
_NOON_UTC_WITH_OFFSET = "2025-03-05T17:30:00+05:30"
_DEEPLY_NESTED_JSON = '{"aB":[' * 6 + "1.10" + "]}" * 6

_ORDERS = (
    '{"order_id":1.50,"user_id":1e3,"quantity":9007199254740993.9,"amount":"-0.005","paid":0.0,"tags":[2.0,-0,null]}',
    '{"order_id":1,"updated_at":1741349099.50,"amount":9999999999.995,"weight":"1e999","quantity":"1e2","paid":" no"}',
    '{"updated_at":"2025-03-01T10:00+01:00","order_date":"2025-03-01T23:30:00-08:00","amount":"1e-999","tags":false}',
    '{"updated_at":"2025-02-30T10:00:00Z","order_date":"02/30/2025","quantity":".5","weight":"NaN","shipping":[]}',
    '{"updated_at":"1741349099","seen_at":20251301,"receipt":"abcd","paid":[],"quantity":true,"amount":"1d"}',
    '{"seen_at":"2025-03-01T24:00:00","receipt":"ABCDEF","paid":" YES ","fees":{"handling":"5.","a.b":{"c":1}}}',
    '{"seen_at":99999999999,"receipt":[],"tags":[null],"shipping":{},"lines":[[{"sku":{"x":null}}],{"sku":1}]}',
    '{"seen_at":100000000000,"receipt":[1,"2"],"we\\"ird: \\\\":"[{\\"a\\":1.0}","fees.dotted":1}',
    '{"seen_at":"-1","receipt":"é===","order_id":"\\u00e9\\ud83d\\ude00"}',
    '{"seen_at":"2025-03-09 02:30:00.123456","receipt":"","order_id":null}',
    '{"seen_at":1741349099.0,"receipt":[256],"order_id":true}',
    '{"seen_at":"/Date(-1+0100)/","receipt":7}',
    _DEEPLY_NESTED_JSON,
    "{}",
    '{"order_id":null}',
    '{"order_id":"a"} trailing',
    '{"order_id":"a"},{"order_id":"b"}',
    "null",
    "[1]",
    " ",
)

EDGE_CASE_ROWS = {
    "crm_changes": [
        make_crm_change(
            "odd", "05 10:00", {"amount": " 1.005 ", "dealstage": "", "is_closed": "N"}
        ),
        make_crm_change(
            "odd", "05 10:30", {"amount": " 1.005 ", "dealstage": "", "is_closed": "N"}
        ),
        make_crm_change(
            "odd",
            "07 00:00",
            "{broken",
            associations='{"contacts":[7,{"id":"8"},{},null],"deals":["odd"]}',
        ),
        make_crm_change("odd", "06 09:00", deleted=True),
        make_crm_change("odd", "06 09:00", {"dealstage": "tied with a delete"}),
        make_crm_change("odd", None, deleted=True, archived_at=utc("2025-03-06 11:00")),
        make_crm_change("never seen", "05 10:00", deleted=True),
        make_crm_change(
            "",
            "31 00:00",
            {"amount": "1e3"},
            associations='{"tickets":{"results":[{"id":1},{},2]}}',
        ),
        make_crm_change(None, "05 10:00"),
        make_crm_change("undated", None, object_type="calls"),
        make_crm_change(
            "odd", "05 10:00", "[]", object_type="unheard of", deleted=None
        ),
    ],
    "field_descriptors": [
        {
            "source_name": "crm",
            "table_name": "deals",
            "field_name": "Amount",
            "field_type": "NUMBER",
        },
        {"source_name": "crm", "table_name": "calls", "field_name": "it's `odd`"},
        {
            "source_name": "hr",
            "table_name": "Odd",
            "field_name": "b",
            "key_position": 1,
        },
        {
            "source_name": "hr",
            "table_name": "Odd",
            "field_name": "lastModifiedOn",
            "key_position": 1,
        },
        {"source_name": "hr", "table_name": "Odd", "field_name": "LastModifiedDate"},
        {"source_name": "sales", "table_name": "Odd", "field_name": "lastModifiedOn"},
    ],
    "directory_snapshots": [
        {
            "snapshot_no": 1,
            "entity": "members",
            "entity_id": "odd",
            "member_roles": ["a", None],
        },
        {
            "snapshot_no": 2,
            "entity": "members",
            "entity_id": "odd",
            "member_roles": ["a", None],
        },
        {
            "snapshot_no": 3,
            "entity": "members",
            "entity_id": "odd",
            "member_roles": [None, "a"],
        },
        {"snapshot_no": 5, "entity": "members", "entity_id": "odd", "member_roles": []},
        {
            "snapshot_no": 5,
            "entity": "members",
            "entity_id": "odd",
            "member_roles": [None, "a"],
        },
        {"snapshot_no": 8, "entity": "teams", "entity_id": "odd"},
        {"snapshot_no": 8, "entity": "robots", "entity_id": ""},
        {"snapshot_no": 0, "entity": "teams", "entity_id": None},
    ],
    "chat_messages": [
        _make_chat_message(
            "odd-1",
            "05 10:00",
            body={"content": "😀" * 120},
            reactions=[None, {"reaction_type": 'a"b'}],
        ),
        _make_chat_message("odd-2", "05 10:00"),
        _make_chat_message("odd-2", "05 10:00", parent="odd-1"),
        _make_chat_message("odd-3", None, removed=True),
        _make_chat_message("odd-3", "30 12:00"),
        _make_chat_message("odd-4", None, removed=True),
        _make_chat_message("odd-4", "31 12:00", body={"content": "😀" * 120}),
        _make_chat_message("odd-5", "05 10:00", parent="odd-5"),
        _make_chat_message(None, "05 10:00"),
    ],
    "catalog_packages": [
        _make_package(
            "odd-1",
            "31 05:59",
            name="set-7",
            notes="xCENSUSx",
            resources=[None, {"id": "r"}, {"id": "r", "size": 1}],
        ),
        _make_package(
            "odd-2",
            "31 06:00",
            title="cenſus",
            tags=[None, {"id": "", "name": ""}, {"id": "t"}, {"id": "t", "name": "n"}],
        ),
        _make_package(
            "odd-3",
            "01 00:00",
            organization={"id": "odd", "name": "central-office", "title": ""},
        ),
        _make_package(
            "odd-3",
            "02 00:00",
            state="deleted",
            organization={"id": "odd", "name": "central-office"},
        ),
        _make_package(None, "02 00:00", resources=[{"id": "orphan", "package_id": ""}]),
        _make_package("odd-4", None),
    ],
    "sensor_readings": [
        reading("odd", "1969-12-31 23:59:59.5", "1"),
        reading("odd", "2025-03-29 01:00", " -2.5e1 "),
        reading("odd", "2025-03-29 01:00:00.000001", "3"),
        reading("odd", "2025-03-29 05:30", "4"),
        reading("odd", "2025-03-29 05:30", "5", good=False),
        reading("odd", "2025-03-30 00:00", "+.5"),
        reading("odd", "2025-04-02 00:00", "9"),
        reading("only at the end", "2025-03-31 00:00", "7"),
        reading("only afterwards", "2025-04-01 00:00", "7"),
        reading("only before", "2025-03-01 00:00", "7"),
        *(
            reading("no numbers", f"2025-03-29 10:0{n}", text)
            for n, text in enumerate(("NaN", "1e999", "0x1", "1f", "\t1"))
        ),
        *(reading("tied", "2025-03-29 07:00", str(n)) for n in range(205)),
        reading("", "2025-03-29 10:00", "1"),
        reading(None, "2025-03-29 10:00", "1"),
        reading("odd", None, "1"),
    ],
    "plant_objects": [
        _make_asset_row("element", "chain-0", "", name="a\\b"),
        *(
            _make_asset_row("element", f"chain-{n}", f"chain-{n - 1}")
            for n in range(1, 40)
        ),
        _make_asset_row("element", "loop-1", "loop-2"),
        _make_asset_row("element", "loop-2", "loop-1"),
        _make_asset_row("element", "under the loop", "loop-2"),
        _make_asset_row("element", "its own parent", "its own parent"),
        _make_asset_row(
            "point",
            "odd",
            "chain-39",
            units=" ",
            description="  Two  words",
            attributes='{"b":{"z":1.0,"a":"é"},"":null}',
        ),
        _make_asset_row(
            "point",
            "only before",
            "loop-1",
            attributes="[1]",
            links=[None, {"rel": "a", "href": "1"}, {"rel": "a"}],
        ),
        _make_asset_row(
            "point",
            "silent",
            "chain-39",
            links=[{"rel": "a", "href": "1"}, {"href": "2"}, {"rel": "a", "href": "3"}],
        ),
        _make_asset_row(
            "event_frame",
            "open",
            "chain-39",
            "29 01:00",
            referenced_webids=["x", "x", None, "", "chain-39"],
        ),
        _make_asset_row(
            "event_frame", "instant", "chain-39", "29 01:00", "29 01:00:00.000001"
        ),
        _make_asset_row("event_frame", "whole day", "chain-39", "29 00:00", "30 00:00"),
        _make_asset_row("event_frame", "empty", "chain-39", "29 03:00", "29 03:00"),
        _make_asset_row("event_frame", "reversed", "chain-39", "30 03:10", "29 00:20"),
        _make_asset_row(
            "event_frame",
            "never begun",
            None,
            None,
            "31 00:00",
            referenced_webids=["x"],
        ),
        _make_asset_row("event_frame", "", "loop-1", "01 00:00"),
    ],
    "web_events": [
        _make_web_event(1, "05 23:45", name=None, audiences=[None]),
        _make_web_event(1, "05 23:45", country="ignored", audiences=["a"]),
        _make_web_event(1, "06 00:15", page_path="/later", revenue=1.5),
        _make_web_event(
            1, "06 00:45:00.000001", page_path="/HELP/me", audiences=["a", "a", None]
        ),
        _make_web_event(
            2,
            "05 10:00",
            name="purchase",
            item_list=[None, {}, {"price": 2.5}, {"quantity": 3}],
        ),
        _make_web_event(2, "05 10:00:10", name="purchase"),
        _make_web_event(None, "05 10:00", is_key_event=True),
        _make_web_event(3, None),
    ],
    "clinical_bundles": [
        make_fhir_bundle(
            "Patient",
            {"id": 1, "meta": {"lastUpdated": _NOON_UTC}, "gender": "first"},
            {
                "id": "1",
                "meta": {"lastUpdated": _NOON_UTC_WITH_OFFSET},
                "name": [{"given": ["A", None, "B"]}, None],
                "extension": [],
            },
            {"id": "1", "gender": "undated"},
            {
                "id": "2",
                "deceasedDateTime": "2025-03",
                "identifier": [None, {"system": "x/Id/nhs-number"}],
                "extension": None,
            },
            {"gender": "no id"},
            {},
            None,
            "text",
            since=utc("2025-03-05 12:00"),
        ),
        make_fhir_bundle(
            "Observation",
            {
                "id": "1",
                "code": {"coding": [{"code": "55284-4"}]},
                "component": [None, {"valueQuantity": {"value": "80"}}],
            },
        ),
        make_fhir_bundle(
            "AllergyIntolerance",
            {"id": "1", "reaction": [None, {}], "onsetDateTime": "2025-03-05"},
        ),
        make_fhir_bundle("../Odd Type", {"id": "1", "value": 1.0}),
        {"resource_type": "Patient", "body": '{"resourceType":"Bundle"}'},
        {
            "resource_type": "Patient",
            "body": '{"resourceType":"OperationOutcome","entry":[{"resource":{"id":"x"}}]}',
        },
    ],
    "api_records": [
        *(record("shop_orders", order) for order in _ORDERS),
        {**record("unheard of", None), "fetched_at": utc("2025-03-01 00:00")},
        {**record("unheard of", ""), "fetched_at": utc("2025-03-08 00:00:00.000001")},
        record(
            "catalog_organizations", {"id": "odd", "title": "base", "state": "base"}
        ),
        record("drive_files", {"id": "odd-1", "mimeType": "x.document"}),
        record(
            "drive_files", {"id": "odd-2", "mimeType": "x.document", "trashed": None}
        ),
        record(
            "mail_first_load", _make_email("a", "9", labelIds=["INBOX", None]), "odd"
        ),
        record("mail_first_load", _make_email("junk", "9", labelIds=["SPAM"]), "odd"),
        record("mail_first_load", _make_email("gone", "9", thread="emptied"), "odd"),
        record("mail_messages", _make_email("a", "10", thread="moved"), "odd"),
        record("mail_messages", _make_email("never added", "11"), "odd"),
        record(
            "mail_messages",
            _make_email("revived", 20, thread=None, labelIds=["TRASH"]),
            "odd",
        ),
        record(
            "mail_history",
            _make_history_record(
                None, messagesAdded=["a", "revived"], messagesDeleted=["a"]
            ),
            "odd",
        ),
        record(
            "mail_history",
            _make_history_record("9", messagesDeleted=["gone", "revived", None]),
            "odd",
        ),
        record(
            "mail_history",
            _make_history_record("30", messagesDeleted=["revived"]),
            "odd",
        ),
        record(
            "mail_labels", {"id": "odd", "name": "listed", "messagesTotal": 1}, "odd"
        ),
        record("mail_label_details", {"id": "odd"}, "odd"),
        record(
            "product_profiles",
            '{"$distinct_id":7,"$properties":{"a":2.50,"a!":null,"B":[1.0,"é"],"$last_seen":"x"}}',
        ),
        record("product_profiles", {"$distinct_id": "bare"}),
        record("product_cohorts", {"id": 0, "name": "zero"}),
        record("product_cohorts", {"id": 5}),
        *(
            record("product_cohort_members", {"$distinct_id": "d"}, scope)
            for scope in ("0", "5", "5", "05", None)
        ),
        record(
            "survey_details",
            {
                "id": 1,
                "pages": [
                    None,
                    {
                        "questions": [
                            None,
                            {"id": 2, "family": {}, "answers": {"choices": {}}},
                        ]
                    },
                ],
            },
        ),
        _make_survey_response(
            "r1", _NOON_UTC, {"choice_id": "dropped by the next version"}
        ),
        _make_survey_response(
            "r1",
            _NOON_UTC_WITH_OFFSET,
            {"choice_id": "a"},
            {"choice_id": "a", "text": " 2 "},
            {"choice_id": "b"},
            {},
        ),
        _make_survey_response(
            "r2", _NOON_UTC, {"choice_id": "", "text": 5}, {"text": "NaN"}, None
        ),
        record(
            "imaging_instances", make_dicom(t00080018="../i", t00200013="1.5"), "odd/.."
        ),
        record("imaging_instances", make_dicom(t00080018="unlisted"), "odd/other"),
        record(
            "imaging_series",
            make_dicom(t0020000e="..", t0020000D="", t00080020=[]),
            "odd",
        ),
        record(
            "imaging_studies",
            make_dicom(
                t0020000d="odd",
                t00080020="20250102",
                t00100010={"Alphabetic": "", "Phonetic": "p"},
            ),
        ),
        record("imaging_studies", make_dicom(t0020000D="odd", t00080020="20250101")),
        record(
            "imaging_metadata",
            make_dicom(
                t00080018="../i", t00080060="CT", t00280010="12", t00081140=[None]
            ),
            "odd/..",
        ),
    ],
    "api_pages": [
        make_api_page(
            "code_issues",
            [
                None,
                1,
                {
                    "id": "1",
                    "updated_at": _NOON_UTC,
                    "labels": [None, {}, {"name": "a"}],
                },
            ],
            "solo",
        ),
        make_api_page(
            "code_issues", [{"id": 2, "updated_at": _NOON_UTC}], "a/b", status=500
        ),
        make_api_page("code_reviews", [{"id": 1}, {}], "odd/repo/7"),
        make_api_page("code_reviews", [{"id": 2}], "odd/repo/8"),
        make_api_page("code_pulls", [{"number": 7}, {"number": "7"}], "odd/repo"),
        make_api_page("code_commits", [{}, {"commit": {"author": None}}], None),
        make_api_page("code_unheard_of", '[{"id":1.0,"x":[1e2,-0.0]}]'),
        make_api_page(
            "helpdesk_tickets",
            {
                "tickets": [
                    {"id": "1", "updated_at": _NOON_UTC, "tags": "single", "via": "web"}
                ]
            },
        ),
        make_api_page(
            "helpdesk_events",
            {
                "ticket_events": [
                    {
                        "id": 1,
                        "ticket_id": 2,
                        "child_events": [
                            None,
                            {"event_type": "Comment", "ticket_id": None},
                            {"event_type": "Comment", "id": None},
                        ],
                    }
                ]
            },
        ),
        make_api_page(
            "hr_ratings",
            {
                "d": [
                    {"feedbackId": "01", "validFrom": "/Date(-1)/"},
                    {"feedbackId": 1, "validFrom": "/Date(-2)/"},
                    {},
                ]
            },
        ),
        make_api_page(
            "sales_leads",
            '{"data":[{"id":1,"Modified_Time":"'
            + _NOON_UTC
            + '","Grade":4.50,"No_of_Employees":-3.9}]}',
        ),
        make_api_page("sales_leads", {"data": [{"id": 2, "Modified_Time": _NOON_UTC}]}),
        make_api_page(
            "sales_deleted_leads",
            {
                "data": [
                    {"id": "2", "deleted_time": _NOON_UTC_WITH_OFFSET},
                    {"id": 1, "deleted_time": "soon"},
                ]
            },
        ),
        make_api_page(
            "survey_contacts",
            '{"result":{"elements":[null,{"aBCd":{"embeddedData":{"keepMe":{"AndMe":1}},"X":[[],{}]}},'
            + _DEEPLY_NESTED_JSON
            + "]}}",
        ),
        make_api_page(
            "sheet_values",
            '{"values":[[null,"a b","a-b",1.50,"_"],null,[],[1e2,false,null," x ","y","extra"]]}',
            "odd/1",
        ),
        make_api_page("sheet_values", '{"values":[["cut off"', "odd/1"),
        make_api_page("sheet_values", {"values": [["a"], ["b"]]}, "odd/2"),
        make_api_page("sheet_values", {"values": [["a"]]}, "odd/2"),
        make_api_page(
            "web_report",
            {
                "dimensionHeaders": [{"name": "country"}, {"name": "date"}],
                "metricHeaders": [
                    None,
                    {"name": "activeUsers", "type": "TYPE_INTEGER"},
                ],
                "rows": [
                    {
                        "dimensionValues": [{"value": ""}, {"value": "20250301"}],
                        "metricValues": [{}, {"value": "1.0"}],
                    },
                    {"dimensionValues": [{"value": "x"}, {"value": "20250230"}]},
                    None,
                ],
            },
            "odd",
        ),
    ],
    "api_exchanges": [
        make_sync_page(
            "code_branches", [{"name": "a"}, None, {"name": ""}], leads_to="u"
        ),
        make_sync_page(
            "code_branches", [{"name": "abandoned"}], request="u", leads_to="v"
        ),
        make_sync_page("code_branches", [{"name": "off the way"}], request="v"),
        make_sync_page(
            "code_branches",
            [{"name": "b"}, {"name": "a", "commit": {"sha": 1}}],
            request="u",
            leads_to="u",
        ),
        make_sync_page("code_branches", {"message": "no list"}, request="u"),
        make_sync_page("code_branches", [], sync=2, leads_to="missing"),
        make_sync_page("code_branches", [], sync=3, status=500),
        make_sync_page("code_branches", [{"name": "b"}], sync=4),
        make_sync_page("code_repositories", '[{"id": 1.50}, {"id": "x"}]'),
        make_sync_page("plant_analyses", {"Items": [None, {"WebId": "w"}]}),
        make_sync_page("plant_analyses", {"Items": []}, request="2"),
        make_sync_page("plant_analyses", {"Items": [None, None]}, sync=2),
        make_sync_page(
            "helpdesk_tickets",
            {"tickets": [{"id": "-1", "updated_at": "2025-03-01", "É": None, "Z": {}}]},
        ),
    ],
    "export_files": [
        make_file_row(
            "attribution_reports",
            '\ufeff"TRACKER ID",Campaign,Event Time,Event Name\r\n'
            'a,"x,""y""\r\nz",2025-03-01 10:00:00,e\r\n\r\n'
            'b,5" disk,2025-03-01 10:00:00,e,extra\n'
            'c,"",2025-03-01 10:00:00\n'
            ",,2025-03-01 10:00:00,e\n"
            'd,"""",2025-03-01 25:00:00,e',
            "odd/in_app_events",
        ),
        make_file_row("attribution_reports", "\ufeff", "odd/installs"),
        make_file_row("attribution_reports", None, "odd/installs"),
        make_file_row(
            "product_events",
            '\n \r\n{"properties":{"$insert_id":1,"time":"5.5","$screen_width":"9.9","x":1.0}}\r\n{"a":1}{"a":2}\n[]',
        ),
        make_file_row(
            "survey_exports",
            make_zip_archive(
                notes_txt="x",
                a_json='{"responses":[null,{},{"responseId":"","values":'
                '{"_recordId":{"textEntry":"r"},"finished":"True","Q":1.50,"q":null}}]}',
            ),
            "odd",
        ),
        make_file_row(
            "survey_exports", make_zip_archive(notes_txt="no responses"), "odd"
        ),
        make_file_row("survey_exports", make_zip_archive(a_json="{cut off"), "odd"),
        make_file_row("survey_exports", make_zip_archive(a_json="{}")[:20], "odd"),
        make_file_row("document_texts", "older", "odd-1"),
        make_file_row("document_texts", None, "odd-1"),
        make_file_row("document_texts", "\ufeffkept\r\n", "odd-2"),
        make_file_row("imaging_files", b"", "../i"),
    ],
}
