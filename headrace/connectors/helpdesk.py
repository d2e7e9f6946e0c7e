"""Helpdesk connector for incremental exports. Comments have no dedicated export and are read from audit events."""

from pyspark.sql import DataFrame

from headrace.connectors.decoders import build_incremental_table
from headrace.functions.casts import typed_fields
from headrace.functions.sql import struct_of
from headrace.functions.variant import RECORD
from headrace.operators.reshape import shape
from headrace.plans.spec import SourceTable
from headrace.sources.landing import API_PAGES
from headrace.sources.reader import Reader
from headrace.sources.records import (
    explode_child_records,
    envelope,
    extract_page_records,
)
from headrace.sources.walks import time_cursor_pagination

TICKET = """
    id bigint, updated_at timestamp, created_at timestamp, subject string, description string, status string,
    priority string, requester_id bigint, assignee_id bigint, organization_id bigint, group_id bigint,
    via struct<channel: string>, tags array<string>, type string, due_at timestamp, submitter_id bigint,
    brand_id bigint, ticket_form_id bigint, problem_id bigint, external_id string, recipient string,
    is_public boolean, collaborator_ids array<bigint>, follower_ids array<bigint>,
    custom_fields array<struct<id: bigint, value: string>>,
    satisfaction_rating struct<score: string, comment: string>"""

# Schemas of the remaining exports, excluding the shared ID and timestamp fields.
_EXPORTS = {
    "organizations": "name string, domain_names array<string>, shared_tickets boolean, tags array<string>",
    "users": "name string, email string, role string, active boolean, organization_id bigint",
    "articles": "title string, body string, author_id bigint, section_id bigint, draft boolean",
    "brands": "name string, subdomain string, active boolean",
    "groups": "name string, description string, deleted boolean",
    "topics": "name string, description string, follower_count bigint",
}
_TIMES = "created_at timestamp, updated_at timestamp"

PAGED = time_cursor_pagination(
    envelope("tickets", "ticket_events", *_EXPORTS), "end_time", "end_of_stream"
)

_EVENT_FIELDS = "id bigint, ticket_id bigint, created_at timestamp"
_COMMENT = "author_id bigint, public boolean, body string"


def comments(reader: Reader) -> DataFrame:
    """Extract ticket comments from audit events.

    A comment inherits ``id``, ``ticket_id`` and ``created_at`` from its event only when the key is absent.
    Explicit nulls are preserved.
    """
    shared_fields = typed_fields(RECORD, _EVENT_FIELDS)
    events = extract_page_records(
        reader.new(API_PAGES, "helpdesk_events"), envelope("ticket_events")
    )
    events = shape(events, "page_no", "record", _event=struct_of(shared_fields))
    child_events = explode_child_records(events, RECORD["child_events"], "child_index")
    return shape(
        child_events.filter(
            f"record IS NULL OR {RECORD['event_type'].text} = 'Comment'"
        ),
        **{
            name: f"IF({RECORD[name].exists}, {expr}, _event.{name})"
            for name, expr in shared_fields.items()
        },
        event_id="_event.id",
        **typed_fields(RECORD, _COMMENT),
        page_no="page_no",
    )


TABLES = {
    "tickets": build_incremental_table(
        "helpdesk_tickets",
        envelope("tickets"),
        TICKET,
        "updated_at",
        landed_in=API_PAGES,
    ),
    # Redaction does not change a comment's timestamp, so use delivery order to select the latest version.
    "ticket_comments": SourceTable(comments, keys=("id",), cursor="page_no"),
    **{
        name: build_incremental_table(
            f"helpdesk_{name}",
            envelope(name),
            f"id bigint, {fields}, {_TIMES}",
            "updated_at",
        )
        for name, fields in _EXPORTS.items()
    },
}
