"""CRM jobs."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from headrace.columns import ARRIVAL_ORDER, DELETED, SEQUENCE
from headrace.connectors import crm, descriptors
from headrace.functions.casts import typed_fields
from headrace.functions.grid import Grid
from headrace.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    literal,
    over,
    project,
    union_by_name,
    struct_of,
)
from headrace.functions.times import utc_date
from headrace.jobs.common import load
from headrace.operators.changes import get_current_state, get_latest_records
from headrace.operators.reshape import json_text
from headrace.sources.landing import CRM_CHANGES, FIELD_DESCRIPTORS
from headrace.sources.reader import Reader
from headrace.sources.records import with_json_object

# Maps each property type to the name and data type of its value column in long format.
_VALUE_COLUMNS = {
    "string": ("text_value", "string"),
    "decimal": ("number_value", descriptors.FIELD_TYPES["crm"]["number"]),
    "boolean": ("bool_value", "boolean"),
}


def crm_deals_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load non-deleted deals with typed properties and their associated contact, company and ticket IDs."""
    [deals] = load(spark, landing_dir, warehouse_dir, crm.TABLES, "typed_deals")
    id_list_exprs = (
        f"array_join({column}, ',', '') AS {column}" for column in crm.DEAL_ASSOCIATIONS
    )
    return deals.selectExpr("record_id", "updated_at", "properties.*", *id_list_exprs)


def crm_described_objects_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load each object type in the CRM's field descriptors, including custom types, into its own typed table.

    The table schemas differ, so the result has one row per non-deleted object with its typed properties as JSON.
    """
    source = {
        name: crm.build_typed_table(name, schema, {})
        for name, schema in _load_object_schemas(spark, landing_dir).items()
    }
    tables = load(spark, landing_dir, warehouse_dir, source, *source)
    common_columns = (*crm.KEYS, "change_no", "updated_at")
    object_dfs = [
        project(table, *common_columns, properties_json=json_text("properties"))
        for table in tables
    ]
    output_schema = "object_type string, record_id string, change_no bigint, updated_at timestamp, properties_json string"
    return (
        union_by_name(object_dfs)
        if object_dfs
        else spark.createDataFrame([], output_schema)
    )


def crm_typed_properties(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Unpivot properties to one row per change and schema field, cast using the object type's CRM schema."""
    schemas = _load_object_schemas(spark, landing_dir)
    rows_by_type = {
        f"object_type = {literal(name)}": _property_rows_sql(schema)
        for name, schema in schemas.items()
    }
    empty_array = f"array_repeat({_property_row_sql('', 'string', 'NULL')}, 0)"
    changes = CRM_CHANGES.read(spark, landing_dir).filter("archived IS NOT TRUE")
    parsed_changes = with_json_object(
        changes.select("change_no", *crm.KEYS, "properties").distinct(),
        "properties",
        crm.PROPERTIES,
    )
    rows = parsed_changes.selectExpr(
        "change_no",
        *crm.KEYS,
        f"inline({case_when(rows_by_type, otherwise=empty_array)})",
    )
    return rows.select(
        "change_no",
        "field_name",
        *crm.KEYS,
        "value_type",
        "text_value",
        "number_value",
        "bool_value",
    )


def _load_object_schemas(
    spark: SparkSession, landing_dir: str
) -> dict[str, StructType]:
    fields = descriptors.get_latest_fields(
        FIELD_DESCRIPTORS.read(spark, landing_dir), "crm"
    )
    return {
        object_type: schema
        for (_, object_type), schema in descriptors.build_schemas(fields).items()
    }


def _property_rows_sql(schema: StructType) -> str:
    value_exprs = typed_fields(crm.PROPERTIES, schema, crm.DIALECT).values()
    row_exprs = (
        _property_row_sql(field.name, field.dataType.typeName(), value)
        for field, value in zip(schema, value_exprs)
    )
    return f"array({', '.join(row_exprs)})"


def _property_row_sql(name: str, value_type: str, value: str) -> str:
    value_exprs = {
        column: f"CAST({value if type_name == value_type else 'NULL'} AS {ddl})"
        for type_name, (column, ddl) in _VALUE_COLUMNS.items()
    }
    return struct_of(
        {"field_name": literal(name), "value_type": literal(value_type), **value_exprs}
    )


def crm_association_links(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the associations of non-deleted CRM objects, flagging those whose target is deleted or unknown."""
    return crm.get_association_links(CRM_CHANGES.read(spark, landing_dir))


def crm_objects_as_of(
    spark: SparkSession, landing_dir: str, *, moment: datetime
) -> DataFrame:
    """Return a point-in-time snapshot of the CRM objects that existed just before ``moment``.

    Reads the upsert and tombstone feeds directly and filters on event time, regardless of arrival time.
    """
    reader = Reader(spark, landing_dir)
    upserts, deletes = (
        feed(reader).filter(f"updated_at < {literal(moment)}")
        for feed in (crm.upserts, crm.tombstones)
    )
    return get_current_state(
        upserts, crm.KEYS, "updated_at", deletes=deletes, tie_break=["change_no"]
    ).drop(ARRIVAL_ORDER)


def crm_deal_stages_as_of(
    spark: SparkSession, landing_dir: str, *, start: datetime, end: datetime
) -> DataFrame:
    """Return the deal count and total amount per stage at the end of each day.

    Changes are first deduplicated to the latest per deal and day. Identical date ranges are then aggregated
    before being exploded into days, so the cost scales with the number of changes rather than deals times days.
    """
    day_grid = Grid(start, end, timedelta(days=1))
    deals = CRM_CHANGES.read(spark, landing_dir).filter("object_type = 'deals'")
    changes = crm.build_change_feed(deals, "properties").filter(
        f"{SEQUENCE} < {literal(end)}"
    )
    bucketed_changes = with_columns(
        changes,
        first_day=f"greatest({day_grid.cell_of(f'unix_micros({SEQUENCE})')}, 0)",
    )
    latest_per_day = with_json_object(
        get_latest_records(
            bucketed_changes, ["record_id", "first_day"], crm.CHANGE_ORDER
        ),
        "properties",
        crm.PROPERTIES,
    )
    property_exprs = typed_fields(
        crm.PROPERTIES, "dealstage string, amount decimal(28,2)", crm.DIALECT
    )
    deal_versions = with_columns(
        project(latest_per_day, "record_id", "first_day", DELETED, **property_exprs),
        dealstage="coalesce(dealstage, '(none)')",
        last_day=f"lead(first_day, 1, {day_grid.cell_count}) {over(['record_id'], 'first_day')} - 1",
    )
    range_totals = aggregate(
        deal_versions.filter(f"NOT {DELETED}"),
        ["dealstage", "first_day", "last_day"],
        deals="count(*)",
        amount="sum(amount)",
    )
    daily_rows = with_columns(
        range_totals, day="explode(sequence(first_day, last_day))"
    )
    return aggregate(
        with_columns(
            daily_rows,
            as_of_date=utc_date(f"timestamp_micros({day_grid.cell_start('day')})"),
        ),
        ["as_of_date", "dealstage"],
        deal_count="sum(deals)",
        total_amount="try_cast(coalesce(sum(amount), 0) AS DECIMAL(28, 2))",
    )
