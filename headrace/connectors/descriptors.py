"""Runtime table and schema discovery from source-provided field descriptors."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import StructType

from headrace.connectors import hr, sales
from headrace.connectors.decoders import build_page_decoder
from headrace.functions.casts import ISO, as_type
from headrace.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    is_in,
    literal,
    project,
)
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import semi_join
from headrace.plans.spec import Mode, SourceTable
from headrace.storage.scratch import cached

MAX_DESCRIBED_FIELDS = 100_000

# Maps each source's lowercase type names to Spark types. Unlisted types default to string.
FIELD_TYPES = {
    "crm": {"number": "decimal(18,2)", "bool": "boolean"},
    "hr": {
        **dict.fromkeys(
            ("edm.byte", "edm.sbyte", "edm.int16", "edm.int32", "edm.int64"), "bigint"
        ),
        **dict.fromkeys(("edm.single", "edm.float", "edm.double"), "double"),
        **dict.fromkeys(("edm.datetime", "edm.datetimeoffset"), "timestamp"),
        "edm.decimal": "decimal(38,10)",
        "edm.boolean": "boolean",
        "edm.binary": "binary",
    },
    "sales": {
        **dict.fromkeys(("integer", "bigint"), "bigint"),
        **dict.fromkeys(("double", "currency", "percent"), "double"),
        **dict.fromkeys(("lookup", "ownerlookup", "consent_lookup"), sales.LOOKUP),
        "multiselectlookup": f"array<{sales.LOOKUP}>",
        "multiselectpicklist": "array<string>",
        "subform": "array<map<string,string>>",
        "boolean": "boolean",
        "date": "date",
        "datetime": "timestamp",
    },
}

# Candidate cursor fields for each source, in order of preference.
CURSOR_FIELDS = {
    "hr": ("lastModifiedDateTime", "lastModifiedDate", "lastModifiedOn"),
    "sales": (sales.CURSOR,),
}

_TABLE_KEYS = ("source_name", "table_name")
_IS_APPEND_ONLY = "source_name = 'sales' AND table_name = 'Attachments'"
_WIRE_FORMATS = {"hr": (hr.ENVELOPE, hr.DIALECT), "sales": (sales.ENVELOPE, ISO)}


def get_latest_fields(descriptors: DataFrame, *sources: str) -> DataFrame:
    """Return the latest descriptor for each field of the given sources."""
    return get_latest_records(
        descriptors.filter(is_in("source_name", sources)),
        [*_TABLE_KEYS, "field_name"],
        ["descriptor_no"],
    )


def catalog(descriptors: DataFrame) -> DataFrame:
    """Return ``field_count``, ``primary_keys``, ``cursor_field`` and ``ingestion_type`` per HR and sales table."""
    cursor_rank = case_when(
        {
            f"source_name = {literal(source)} AND field_name = {literal(name)}": str(
                rank
            )
            for source, names in CURSOR_FIELDS.items()
            for rank, name in enumerate(names)
        }
    )
    key_fields = (
        "collect_list(IF(key_position IS NULL, NULL, struct(key_position, field_name)))"
    )
    tables = aggregate(
        get_latest_fields(descriptors, *CURSOR_FIELDS),
        _TABLE_KEYS,
        field_count="count(*)",
        primary_keys=f"array_sort({key_fields}).field_name",
        cursor_field=f"IF({_IS_APPEND_ONLY}, NULL, min_by(field_name, {cursor_rank}))",
    )
    mode = case_when(
        {_IS_APPEND_ONLY: "'append'", "cursor_field IS NULL": "'snapshot'"},
        otherwise="'cdc'",
    )
    return with_columns(tables, ingestion_type=mode)


def build_schemas(fields: DataFrame) -> dict[tuple[str, str], StructType]:
    """Build a schema per source and table on the driver. Raise if there are over ``MAX_DESCRIBED_FIELDS`` fields."""
    rows = project(
        fields, *_TABLE_KEYS, "descriptor_no", "field_name", "field_type"
    ).take(MAX_DESCRIBED_FIELDS + 1)
    if len(rows) > MAX_DESCRIBED_FIELDS:
        raise ValueError(
            f"More than {MAX_DESCRIBED_FIELDS} described fields; ask for fewer tables at a time"
        )
    schemas: dict[tuple[str, str], StructType] = {}
    for source, table, _, name, source_type in sorted(rows):
        ddl = FIELD_TYPES[source].get((source_type or "").lower(), "string")
        schemas.setdefault((source, table), StructType()).add(name, as_type(ddl))
    return schemas


def discover_tables(
    descriptors: DataFrame, pages: DataFrame
) -> Mapping[str, SourceTable]:
    """Return the HR and sales tables that have both descriptors and landed pages, keyed by ``<source>.<table>``."""
    with cached(
        semi_join(descriptors, project(pages, table_name="feed"), ["table_name"])
    ) as matched_descriptors:
        schemas = build_schemas(get_latest_fields(matched_descriptors, *CURSOR_FIELDS))
        entries = catalog(matched_descriptors).take(len(schemas))
    return {
        f"{entry.source_name}.{entry.table_name}": _build_source_table(
            entry, schemas[entry.source_name, entry.table_name]
        )
        for entry in entries
    }


def _build_source_table(entry: Row, schema: StructType) -> SourceTable:
    record_envelope, dialect = _WIRE_FORMATS[entry.source_name]
    decode = build_page_decoder(entry.table_name, record_envelope, schema, dialect)
    table = SourceTable(
        decode,
        tuple(entry.primary_keys),
        entry.cursor_field,
        Mode(entry.ingestion_type),
    )
    if table.mode == Mode.CDC and not table.keys:
        # Changes cannot be merged without a primary key, so fall back to append mode.
        return replace(table, mode=Mode.APPEND)
    if (
        table.mode == Mode.CDC
        and entry.source_name == "sales"
        and table.keys == ("id",)
    ):
        return replace(
            table,
            mode=Mode.CDC_WITH_DELETES,
            deletes=sales.build_tombstone_decoder(entry.table_name),
        )
    return table
