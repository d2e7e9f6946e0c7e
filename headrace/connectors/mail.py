"""Mail connector: an initial message load followed by a history log of additions and deletions.

Added messages are refetched in full. History entries and refetched messages can arrive out of order, so the
connector maintains per-message state with an order-independent merge, and derives the active messages and
their threads from that state.
"""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED, REJECTION_REASON
from headrace.connectors.decoders import build_payload_decoder
from headrace.connectors.mail_search import SEARCH_OPTIONS, build_message_filter
from headrace.functions.casts import Dialect, as_struct, typed_fields
from headrace.functions.names import camel_case
from headrace.functions.scalars import to_integer
from headrace.functions.sql import (
    aggregate,
    with_columns,
    idents,
    project,
    union_by_name,
    struct_of,
)
from headrace.functions.times import parse_epoch_millis
from headrace.functions.variant import RECORD
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import hydrate, lookup_join, semi_join
from headrace.operators.reshape import shape
from headrace.plans.spec import BatchContext, Mode, Prepare, SourceTable
from headrace.sources.landing import API_RECORDS
from headrace.sources.reader import Reader
from headrace.sources.records import parse_payloads, reject_unless

DIALECT = Dialect(key=camel_case, instant=lambda value: parse_epoch_millis(value.text))

MESSAGE = """
    thread_id string, internal_date timestamp, label_ids array<string>, snippet string, size_estimate bigint,
    payload struct<
        mime_type: string, filename: string, headers: array<struct<name: string, value: string>>,
        body: struct<size: bigint, data: string, attachment_id: string>, parts: string>"""
LABEL = (
    "id string, name string, type string, messages_total bigint, messages_unread bigint"
)

# Schemas for drafts and settings. The first field of each is its key within a mailbox.
_SETTINGS = {
    "drafts": f"id string, message struct<id string, {MESSAGE}>",
    "filters": "id string, criteria map<string,string>, action map<string,array<string>>",
    "profile": "email_address string, messages_total bigint, threads_total bigint, history_id bigint",
    "settings": "email_address string, auto_forwarding string, imap string, pop string, vacation string",
    "forwarding_addresses": "forwarding_email string, verification_status string",
    "send_as": "send_as_email string, display_name string, is_default boolean, verification_status string",
    "delegates": "delegate_email string, verification_status string",
}

_MAILBOX = {"mailbox": "scope_id"}
_MESSAGE_KEYS = ("mailbox", "id")
_THREAD_KEYS = ("mailbox", "thread_id")
_LABEL_FEEDS = ("mail_labels", "mail_label_details")

# History IDs are variable-length numeric strings, so they are compared as numbers.
_LATEST_VERSION = "greatest(first_copy, IF(added, later_copy, NULL))"
_ACTIVE_VERSION = (
    f"IF(deleted_in >= {_LATEST_VERSION}.history_id, NULL, {_LATEST_VERSION})"
)


def facts(reader: Reader) -> DataFrame:
    """Union the message state updates from the initial load, refetched messages and history log."""
    return union_by_name(
        [_read_message_versions(reader), _read_history_entries(reader)]
    )


def read_initial_load(reader: Reader) -> DataFrame:
    """Return the latest version of each message in the initial load, with the columns used by search filters."""
    valid_messages = _read_typed_messages(reader, "mail_first_load").dropna(
        subset=[*_MESSAGE_KEYS, "history_id"]
    )
    search_columns = ("thread_id", "internal_date", "label_ids", "snippet")
    versions = project(
        valid_messages,
        *_MESSAGE_KEYS,
        "history_id",
        "record_no",
        *search_columns,
        payload="struct(payload.headers)",
    )
    return get_latest_records(versions, _MESSAGE_KEYS, ["history_id", "record_no"])


def _read_typed_messages(reader: Reader, *feeds: str) -> DataFrame:
    fields = {
        "history_id": to_integer(RECORD["historyId"].text),
        **typed_fields(RECORD, MESSAGE, DIALECT),
    }
    records = parse_payloads(reader.new(API_RECORDS, *feeds))
    return shape(
        records, "feed", "record_no", **_MAILBOX, id=RECORD["id"].text, **fields
    )


def _read_message_versions(reader: Reader) -> DataFrame:
    messages = _read_typed_messages(reader, "mail_first_load", "mail_messages")
    filtered_messages = messages.filter(
        f"feed = 'mail_messages' OR {REJECTION_REASON} IS NOT NULL OR {build_message_filter(reader.options)}"
    )
    version_struct = (
        f"struct(history_id, record_no, {idents(as_struct(MESSAGE).names)})"
    )
    versions = shape(filtered_messages, "feed", *_MESSAGE_KEYS, _copy=version_struct)
    return shape(
        reject_unless(
            versions,
            "id IS NOT NULL AND _copy.history_id IS NOT NULL",
            "missing_id_or_history_id",
        ),
        *_MESSAGE_KEYS,
        history_id="_copy.history_id",
        first_copy="IF(feed = 'mail_first_load', _copy, NULL)",
        later_copy="IF(feed = 'mail_messages', _copy, NULL)",
    )


def _read_history_entries(reader: Reader) -> DataFrame:
    def extract_message_events(key: str, is_added: str) -> str:
        events_expr = RECORD[key].map_entries(
            lambda entry: struct_of(
                {"id": entry.at("message.id").text, "added": is_added}
            )
        )
        return f"coalesce({events_expr}, array())"

    entries = shape(
        parse_payloads(reader.new(API_RECORDS, "mail_history")),
        **_MAILBOX,
        history_id=to_integer(RECORD["id"].text),
        _named=f"concat({extract_message_events('messagesAdded', 'TRUE')}, {extract_message_events('messagesDeleted', 'FALSE')})",
    )
    # Keep entries that reference no messages, since they still advance the mailbox cursor.
    events = entries.selectExpr("* EXCEPT (_named)", "inline_outer(_named)")
    return with_columns(events, deleted_in="IF(added, NULL, history_id)")


def _aggregate_message_state(state_rows: DataFrame) -> DataFrame:
    return aggregate(
        state_rows,
        _MESSAGE_KEYS,
        first_copy="max(first_copy)",
        later_copy="max(later_copy)",
        added="any(added)",
        deleted_in="min(deleted_in)",
    )


def _merge_message_state(
    news: DataFrame, batch: BatchContext
) -> tuple[DataFrame | None, DataFrame]:
    """Merge a batch's updates into the stored message state and return the full previous and current state."""
    state_store = batch.state("facts")
    previous_state = state_store.stored(before=batch.number)
    updates = news.filter("id IS NOT NULL")
    state_rows = (
        updates
        if previous_state is None
        else union_by_name([updates, semi_join(previous_state, updates, _MESSAGE_KEYS)])
    )
    state_store.patch(_aggregate_message_state(state_rows), _MESSAGE_KEYS, batch.number)
    return previous_state, state_store.stored()


def message_changes(news: DataFrame, batch: BatchContext) -> DataFrame:
    """Return the active version or a tombstone for each message referenced in the batch."""
    previous_state, current_state = _merge_message_state(news, batch)
    changes = project(
        (
            current_state
            if previous_state is None
            else semi_join(current_state, news, _MESSAGE_KEYS)
        ),
        *_MESSAGE_KEYS,
        _live=_ACTIVE_VERSION,
    )
    return changes.selectExpr(
        *_MESSAGE_KEYS, "_live.*", f"_live IS NULL AS {DELETED}"
    ).drop("record_no")


def thread_changes(news: DataFrame, batch: BatchContext) -> DataFrame:
    """Recompute the current and previous threads of each message referenced in the batch.

    A tombstone is emitted only when a thread has no active messages left.
    """
    previous_state, current_state = _merge_message_state(news, batch)
    if previous_state is None:
        return _aggregate_threads(_get_active_messages(current_state))
    affected_threads = project(
        _get_active_messages(
            semi_join(
                union_by_name([previous_state, current_state]), news, _MESSAGE_KEYS
            )
        ),
        *_THREAD_KEYS,
    ).distinct()
    threads = _aggregate_threads(
        semi_join(_get_active_messages(current_state), affected_threads, _THREAD_KEYS)
    )
    return with_columns(
        lookup_join(affected_threads, threads, _THREAD_KEYS),
        **{DELETED: "message_count IS NULL"},
    )


def _get_active_messages(message_state: DataFrame) -> DataFrame:
    active_versions = project(message_state, *_MESSAGE_KEYS, _live=_ACTIVE_VERSION)
    return active_versions.select(
        *_MESSAGE_KEYS, "_live.thread_id", "_live.history_id", "_live.snippet"
    ).filter("thread_id IS NOT NULL")


def _aggregate_threads(messages: DataFrame) -> DataFrame:
    threads = aggregate(
        messages,
        _THREAD_KEYS,
        message_count="count(*)",
        _latest="max((history_id, id, snippet))",
    )
    return project(
        threads,
        *_THREAD_KEYS,
        "message_count",
        history_id="_latest.history_id",
        latest_message_id="_latest.id",
        snippet="_latest.snippet",
    )


def _read_label_records(reader: Reader) -> DataFrame:
    metadata_columns = {"feed": "feed", **_MAILBOX}
    return union_by_name(
        build_payload_decoder(feed, LABEL, DIALECT, stamps=metadata_columns)(reader)
        for feed in _LABEL_FEEDS
    )


def _enrich_labels(records: DataFrame, _: BatchContext) -> DataFrame:
    """Return each listed label's detail record, which includes counts, or its listing record if none was fetched."""
    latest_labels = get_latest_records(
        records, ["feed", *_MESSAGE_KEYS], [ARRIVAL_ORDER]
    )
    listing, details = (
        latest_labels.filter(f"feed = '{feed}'").drop("feed", ARRIVAL_ORDER)
        for feed in _LABEL_FEEDS
    )
    return hydrate(listing, details, _MESSAGE_KEYS, "has_detail")


def _build_history_table(
    keys: tuple[str, ...], prepare_changes: Prepare
) -> SourceTable:
    return SourceTable(
        facts,
        keys=keys,
        cursor="history_id",
        required=("mailbox",),
        tie_break=(),
        cursor_scope=("mailbox",),
        prepare=prepare_changes,
        options=SEARCH_OPTIONS,
    )


def _build_settings_table(name: str, schema: str) -> SourceTable:
    decode = build_payload_decoder(f"mail_{name}", schema, DIALECT, stamps=_MAILBOX)
    return SourceTable(decode, keys=("mailbox", schema.split()[0]), mode=Mode.SNAPSHOT)


TABLES = {
    "messages": _build_history_table(_MESSAGE_KEYS, message_changes),
    "threads": _build_history_table(_THREAD_KEYS, thread_changes),
    "labels": SourceTable(
        _read_label_records, _MESSAGE_KEYS, mode=Mode.SNAPSHOT, prepare=_enrich_labels
    ),
    **{name: _build_settings_table(name, schema) for name, schema in _SETTINGS.items()},
}
