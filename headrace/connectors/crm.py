"""CRM connector for objects with string-valued properties and associations. Archived objects are treated as deletes."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED, SEQUENCE
from headrace.functions.casts import Dialect, Schema, typed_fields
from headrace.functions.sql import with_columns, coalesce, literal, project, struct_of
from headrace.functions.variant import Json
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import flag_matches
from headrace.operators.reshape import shape
from headrace.plans.spec import Mode, SourceTable
from headrace.sources.landing import CRM_CHANGES, repartition_for_parsing
from headrace.sources.reader import Reader
from headrace.sources.records import with_json_object

DIALECT = Dialect(empty_text_is_null=True)
PROPERTIES = Json("_properties")
KEYS = ("object_type", "record_id")
CHANGE_ORDER = (SEQUENCE, DELETED, "change_no")

_ASSOCIATIONS = Json("_associations")
_ARRIVAL_ORDER = {ARRIVAL_ORDER: "array(change_no)"}
_DELETED_AT = "coalesce(archived_at, updated_at)"

DEAL_PROPERTIES = "dealname string, dealstage string, amount decimal(18,2), closedate string, is_closed boolean"
DEAL_ASSOCIATIONS = {
    "contact_ids": "contacts",
    "company_ids": "companies",
    "ticket_ids": "tickets",
}


def upserts(reader: Reader, object_type: str | None = None) -> DataFrame:
    df = _read_changes(reader, object_type, "archived IS NOT TRUE")
    return project(
        df,
        *KEYS,
        "change_no",
        "created_at",
        "updated_at",
        "properties",
        "associations",
        **_ARRIVAL_ORDER,
    )


def tombstones(reader: Reader, object_type: str | None = None) -> DataFrame:
    """Return tombstones for archived objects, sequenced by ``archived_at`` with ``updated_at`` as the fallback."""
    df = _read_changes(reader, object_type, "archived")
    return project(df, *KEYS, "change_no", updated_at=_DELETED_AT, **_ARRIVAL_ORDER)


def _read_changes(reader: Reader, object_type: str | None, kind: str) -> DataFrame:
    df = reader.new(CRM_CHANGES, where=kind)
    return (
        df
        if object_type is None
        else df.filter(f"object_type = {literal(object_type)}")
    )


def build_object_table(object_type: str | None, mode: Mode = Mode.CDC) -> SourceTable:
    """Build a table for one standard or custom object type, or all types if None. JSON columns are left unparsed."""
    return SourceTable(
        partial(upserts, object_type=object_type),
        keys=("record_id",) if object_type else KEYS,
        cursor="updated_at",
        mode=mode,
        deletes=partial(tombstones, object_type=object_type),
        untracked=("change_no", "created_at"),
        cursor_scope=("object_type",),
    )


def build_typed_table(
    object_type: str, properties: Schema, associations: Mapping[str, str]
) -> SourceTable:
    """Build a table for one object type, with a typed properties struct and an ID array column per association."""

    def decode(reader: Reader) -> DataFrame:
        df = with_json_object(
            repartition_for_parsing(upserts(reader, object_type), "change_no"),
            "properties",
            PROPERTIES,
        )
        return shape(
            with_json_object(df, "associations", _ASSOCIATIONS),
            *KEYS,
            "change_no",
            "created_at",
            "updated_at",
            properties=struct_of(typed_fields(PROPERTIES, properties, DIALECT)),
            **{
                column: association_ids(_ASSOCIATIONS[target])
                for column, target in associations.items()
            },
        )

    return replace(
        build_object_table(object_type, Mode.CDC_WITH_DELETES), decode=decode
    )


def association_ids(links: Json) -> str:
    """Extract IDs from ``{results: [{id}]}`` or an array of IDs or objects. Entries without an ID become null."""
    return coalesce(
        links["results"].texts_of("id"),
        links.map_entries(
            lambda link: f"IF({link.is_object}, {link['id'].text}, {link.text})"
        ),
        "array()",
    )


def build_change_feed(changes_df: DataFrame, *columns: str) -> DataFrame:
    """Build a CDC feed of upserts and deletes, dropping rows with a null record ID or timestamp."""
    feed_df = project(
        changes_df,
        *KEYS,
        "change_no",
        *columns,
        **{
            DELETED: "archived IS TRUE",
            SEQUENCE: f"IF(archived, {_DELETED_AT}, updated_at)",
        },
    )
    return feed_df.filter(f"record_id IS NOT NULL AND {SEQUENCE} IS NOT NULL")


def _live(changes_df: DataFrame, *columns: str) -> DataFrame:
    return get_latest_records(
        build_change_feed(changes_df, *columns), KEYS, CHANGE_ORDER
    ).filter(f"NOT {DELETED}")


def get_association_links(changes_df: DataFrame) -> DataFrame:
    """Return one row per active object and distinct association target. ``target_live`` flags active targets."""
    targets_expr = _ASSOCIATIONS.parse(
        "associations", lambda links: links.map_members(association_ids)
    )
    by_type_df = _live(changes_df, "associations").selectExpr(
        *KEYS, f"explode({targets_expr}) AS (target_type, _ids)"
    )
    links_df = with_columns(
        by_type_df, target_id="explode(array_distinct(array_compact(_ids)))"
    ).drop("_ids")
    active_keys_df = project(
        _live(changes_df), target_type="object_type", target_id="record_id"
    )
    return flag_matches(
        links_df, active_keys_df, ["target_type", "target_id"], "target_live"
    )


TABLES = {
    "objects": build_object_table(None, Mode.CDC_WITH_DELETES),
    **{
        name: build_object_table(name, Mode.CDC_WITH_DELETES)
        for name in (
            "contacts",
            "companies",
            "deals",
            "tickets",
            "emails",
            "tasks",
            "notes",
        )
    },
    **{name: build_object_table(name) for name in ("calls", "meetings", "deal_split")},
    "typed_deals": build_typed_table("deals", DEAL_PROPERTIES, DEAL_ASSOCIATIONS),
}
