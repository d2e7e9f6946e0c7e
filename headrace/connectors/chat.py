"""Chat connector for full directory snapshots and messages with inline delete markers."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.columns import ARRIVAL_ORDER, DELETED, REMOVAL
from headrace.functions.sql import literal, project
from headrace.operators.changes import get_latest_records
from headrace.operators.reshape import json_text
from headrace.plans.snapshots import SnapshotSeries
from headrace.plans.spec import Mode, SourceTable
from headrace.sources.landing import CHAT_MESSAGES, DIRECTORY_SNAPSHOTS
from headrace.sources.reader import Reader

DIRECTORY_TABLES = ("teams", "channels", "members")
MESSAGE_TABLES = ("messages", "message_replies")
MESSAGE_TABLE_EXPR = "IF(parent_message_id IS NULL, 'messages', 'message_replies')"

_ENTITY_KEYS = ("entity", "entity_id")
_ENTITY_VALUES = (
    "team_id",
    "display_name",
    "email",
    "member_roles",
    "visibility",
    "created_at",
)

# Delete markers have no modification timestamp, so use the fetch timestamp instead.
_CHANGED_AT = "IF(removed, fetched_at, modified_at)"


def build_directory_snapshots(snapshots_df: DataFrame) -> SnapshotSeries:
    return SnapshotSeries(
        snapshots_df.drop("fetched_at"),
        "snapshot_no",
        "row_no",
        _ENTITY_KEYS,
        _ENTITY_VALUES,
    )


def get_latest_snapshot(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.filter(
        F.expr("snapshot_no") == snapshots_df.selectExpr("max(snapshot_no)").scalar()
    )


def get_current_directory(snapshots_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest snapshot, deduplicated by ``entity`` and ``entity_id``."""
    df = project(
        get_latest_snapshot(snapshots_df).filter("entity_id IS NOT NULL"),
        *_ENTITY_KEYS,
        "row_no",
        *columns,
    )
    return get_latest_records(df, _ENTITY_KEYS, ["row_no"]).drop("row_no")


def get_active_messages(messages_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest version of each message and reply, excluding deleted ones."""
    changes_df = project(
        messages_df,
        "message_id",
        "parent_message_id",
        "delivery_no",
        *columns,
        modified_at=_CHANGED_AT,
        removed="removed IS TRUE",
    ).filter("message_id IS NOT NULL AND modified_at IS NOT NULL")
    latest_df = get_latest_records(
        changes_df, ["message_id"], ["modified_at", "removed", "delivery_no"]
    )
    return latest_df.filter("NOT removed").drop("removed", "delivery_no")


def removals(reader: Reader) -> DataFrame:
    deletes_df = reader.new(CHAT_MESSAGES, where="removed")
    metadata_columns = {REMOVAL: "TRUE", ARRIVAL_ORDER: "array(delivery_no)"}
    return project(
        deletes_df,
        "message_id",
        "team_id",
        "channel_id",
        modified_at=_CHANGED_AT,
        **metadata_columns,
    )


def _read_message_changes(reader: Reader, table: str) -> DataFrame:
    """Read message changes. Versions belonging to the sibling table become tombstones, so no ID is in both tables."""
    belongs_to_table = f"{MESSAGE_TABLE_EXPR} = {literal(table)}"
    content_columns = {
        name: name for name in ("importance", "subject", "sender", "body")
    }
    content_columns["reactions"] = json_text("reactions")
    return project(
        reader.new(CHAT_MESSAGES, where="removed IS NOT TRUE"),
        "message_id",
        "team_id",
        "channel_id",
        "parent_message_id",
        "created_at",
        "modified_at",
        **{
            name: f"IF({belongs_to_table}, {expr}, NULL)"
            for name, expr in content_columns.items()
        },
        **{
            DELETED: f"NOT {belongs_to_table}",
            REMOVAL: "FALSE",
            ARRIVAL_ORDER: "array(delivery_no)",
        },
    )


def _read_entities(reader: Reader, entity: str) -> DataFrame:
    entities_df = get_latest_snapshot(reader.new(DIRECTORY_SNAPSHOTS)).filter(
        f"entity = {literal(entity)}"
    )
    return project(
        entities_df,
        "entity_id",
        *_ENTITY_VALUES,
        "row_no",
        **{ARRIVAL_ORDER: "array(row_no)"},
    )


TABLES = {
    **{
        entity: SourceTable(
            partial(_read_entities, entity=entity),
            ("entity_id",),
            mode=Mode.SNAPSHOT,
            untracked=("row_no",),
            streams=False,
        )
        for entity in DIRECTORY_TABLES
    },
    **{
        table: SourceTable(
            partial(_read_message_changes, table=table),
            keys=("message_id",),
            cursor="modified_at",
            mode=Mode.CDC_WITH_DELETES,
            deletes=removals,
            tie_break=(REMOVAL, ARRIVAL_ORDER),
            cursor_scope=("team_id", "channel_id"),
        )
        for table in MESSAGE_TABLES
    },
}
