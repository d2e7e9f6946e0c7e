"""A single append-only tombstone table that combines the delete markers of all sources that emit them."""

from pyspark.sql import DataFrame

from headrace.connectors import chat, crm, sales
from headrace.functions.sql import project, union_by_name
from headrace.operators.reshape import shape
from headrace.plans.spec import BatchContext, Mode, SourceTable
from headrace.sources.reader import Reader
from headrace.storage.days import by_day, on_days_of

COLUMNS = ("source_table", "record_id", "deleted_at")


def markers(reader: Reader) -> DataFrame:
    crm_df = crm.tombstones(reader)
    chat_df = chat.removals(reader)
    sales_df = sales.build_tombstone_decoder("sales_leads")(reader)
    return union_by_name(
        [
            shape(
                crm_df,
                source_table="'crm_' || object_type",
                record_id="record_id",
                deleted_at="updated_at",
            ),
            shape(
                chat_df,
                source_table="'chat_messages'",
                record_id="message_id",
                deleted_at="modified_at",
            ),
            shape(
                sales_df,
                source_table="'sales_leads'",
                record_id="id",
                deleted_at=sales.CURSOR,
            ),
        ]
    )


def _filter_new_tombstones(found: DataFrame, batch: BatchContext) -> DataFrame:
    tombstones_df = project(found, *COLUMNS).distinct()
    existing_df = batch.reader.destination.stored(before=batch.number)
    if existing_df is not None:
        tombstones_df = tombstones_df.join(
            on_days_of(existing_df, found, "deleted_at"), list(COLUMNS), "left_anti"
        )
    return by_day(tombstones_df, "deleted_at")


TABLES = {
    "tombstones": SourceTable(
        markers, mode=Mode.APPEND, required=COLUMNS, prepare=_filter_new_tombstones
    )
}
