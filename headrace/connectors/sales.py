"""Sales suite connector: record modules with lookup and multi-select fields, related lists and deleted records."""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED, SEQUENCE
from headrace.connectors.decoders import (
    build_incremental_table,
    build_page_decoder,
    build_listing_table,
)
from headrace.functions.casts import Schema
from headrace.functions.sql import with_columns, literal, project
from headrace.functions.variant import RECORD, VERBATIM_RECORD
from headrace.operators.changes import build_change_feed, get_latest_records
from headrace.operators.joins import flag_matches, semi_join
from headrace.operators.reshape import explode_children
from headrace.plans.children import resolve_child_changes
from headrace.plans.spec import BatchContext, Decode, Mode, SourceTable
from headrace.sources.landing import API_EXCHANGES, API_PAGES
from headrace.sources.reader import Reader
from headrace.sources.records import envelope, extract_page_records, reject_unless
from headrace.sources.walks import page_number_pagination

ENVELOPE = envelope("data")
PAGED = page_number_pagination(
    envelope("data", "users", "roles", "profiles"), "info.more_records"
)
CURSOR = "Modified_Time"
LOOKUP = "struct<id: string, name: string, email: string>"

LEAD = f"""
    id string, Last_Name string, Email string, Lead_Status string, Annual_Revenue double,
    No_of_Employees bigint, Converted boolean, Owner {LOOKUP}, Interests array<string>, Grade string,
    Modified_Time timestamp"""
LINE_ITEM = f"""
    id string, Sequence_Number bigint, Product_Name {LOOKUP}, Quantity double, List_Price double, Discount double,
    Tax double, Total double, Net_Total double, Description string"""
_USER = f"id string, name string, email string, status string, confirm boolean, role {LOOKUP}, {CURSOR} timestamp"
_PERSON = "id string, First_Name string, Last_Name string, Email string, Phone string"


def build_tombstone_decoder(feed: str) -> Decode:
    """Build the tombstone decoder for the module whose records land in ``feed``."""
    deletes_feed = f"sales_deleted_{feed.removeprefix('sales_')}"
    return build_page_decoder(
        deletes_feed,
        ENVELOPE,
        f"id string, {CURSOR} timestamp",
        paths={CURSOR: "deleted_time"},
    )


def build_module_table(feed: str, schema: Schema) -> SourceTable:
    return SourceTable(
        build_page_decoder(feed, ENVELOPE, schema, record=VERBATIM_RECORD),
        keys=("id",),
        cursor=CURSOR,
        mode=Mode.CDC_WITH_DELETES,
        deletes=build_tombstone_decoder(feed),
    )


def build_junction_table(
    parent_module: str, related_feed: str, schema: Schema
) -> SourceTable:
    """Build a many-to-many table from a related list, rejecting rows whose parent is not in the module's listing."""

    def decode(reader: Reader) -> DataFrame:
        parent_columns = {
            "parent_id": "scope_id",
            "parent_module": literal(parent_module),
        }
        related_df = build_page_decoder(
            related_feed, ENVELOPE, schema, stamps=parent_columns
        )(reader)
        parents_df = extract_page_records(
            reader.new(API_PAGES, f"sales_{parent_module.lower()}"), ENVELOPE
        )
        flagged_df = flag_matches(
            related_df,
            project(parents_df, parent_id=RECORD["id"].text),
            ["parent_id"],
            "_listed",
        )
        validated_df = reject_unless(flagged_df, "_listed", "unlisted_parent").drop(
            "_listed"
        )
        return with_columns(validated_df, junction_id="concat(parent_id, '_', id)")

    return SourceTable(
        decode, keys=("parent_id", "id"), mode=Mode.SNAPSHOT, streams=False
    )


def build_subform_table(
    feed: str, parent_module: str, subform: str, item_schema: str = LINE_ITEM
) -> SourceTable:
    """Build a child table from one subform field of a module's current records.

    Items without an id are skipped. Items removed from the subform are deleted.
    """
    order_columns = [CURSOR, ARRIVAL_ORDER]

    def prepare_item_changes(versions_df: DataFrame, batch: BatchContext) -> DataFrame:
        parent_state = batch.state("parents")
        parent_state.upsert(
            versions_df.drop(SEQUENCE, DELETED), ["id"], order_columns, batch.number
        )
        exploded_df = explode_children(
            semi_join(parent_state.stored(), versions_df, ["id"]),
            "items",
            "item",
            "position",
        )
        items_df = exploded_df.filter("item.id IS NOT NULL").selectExpr(
            f"{literal(parent_module)} AS parent_module",
            "id AS parent_id",
            "item.*",
            *order_columns,
        )
        changed_parents_df = project(versions_df, parent_id="id")
        changes_df = resolve_child_changes(
            build_change_feed(items_df, None, CURSOR),
            changed_parents_df,
            batch,
            "parent_id",
            "id",
        )
        return get_latest_records(changes_df, ["id"], [SEQUENCE, ARRIVAL_ORDER]).drop(
            SEQUENCE
        )

    schema = f"id string, {CURSOR} timestamp, items array<struct<{item_schema}>>"
    return SourceTable(
        build_page_decoder(
            feed, ENVELOPE, schema, record=VERBATIM_RECORD, paths={"items": subform}
        ),
        keys=("id",),
        cursor=CURSOR,
        prepare=prepare_item_changes,
        options={"landed_in": API_EXCHANGES.name},
    )


TABLES = {
    "leads": build_module_table("sales_leads", LEAD),
    "campaign_leads": build_junction_table(
        "Campaigns",
        "sales_campaign_leads",
        f"{_PERSON}, Company string, Lead_Status string",
    ),
    "campaign_contacts": build_junction_table(
        "Campaigns", "sales_campaign_contacts", f"{_PERSON}, Account_Name {LOOKUP}"
    ),
    "deal_contacts": build_junction_table(
        "Deals",
        "sales_deal_contacts",
        "id string, name string, Email string, Contact_Role string",
    ),
    "quoted_items": build_subform_table("sales_quotes", "Quotes", "Quoted_Items"),
    "ordered_items": build_subform_table(
        "sales_orders", "Sales_Orders", "Ordered_Items"
    ),
    "users": build_incremental_table("sales_users", PAGED.records_in, _USER, CURSOR),
    "roles": build_listing_table(
        "sales_roles", PAGED, f"id string, name string, reporting_to {LOOKUP}"
    ),
    "profiles": build_listing_table(
        "sales_profiles", PAGED, "id string, name string, description string"
    ),
}
