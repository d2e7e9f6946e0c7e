"""Projections that change the shape of nested rows. Only :func:`facet_counts` shuffles."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from headrace.columns import ARRIVAL_ORDER, METADATA_COLUMNS
from headrace.functions.casts import ISO, Dialect, Schema, typed_fields
from headrace.functions.names import snake_case
from headrace.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    ident,
    is_in,
    literal,
    project,
)
from headrace.functions.variant import RECORD, Json, nesting_depth
from headrace.storage.scratch import materialize

_LEVELS_PER_STAGE = 8


def shape(records: DataFrame, /, *keep: str, **computed: str) -> DataFrame:
    """Select columns like ``project``, carrying the bookkeeping columns along."""
    carried = [
        name
        for name in records.columns
        if name in METADATA_COLUMNS and name not in computed
    ]
    return project(records, *keep, **computed, **{name: name for name in carried})


def conform_to_schema(
    records: DataFrame,
    schema: Schema,
    dialect: Dialect = ISO,
    *,
    record: Json = RECORD,
    paths: Mapping[str, str] | None = None,
    stamps: Mapping[str, str] | None = None,
) -> DataFrame:
    """Type JSON records against a schema of scalars, structs, lists and maps, dropping undeclared keys.

    ``stamps`` are leading columns computed from the rest of the row, such as the parent a record was
    requested for. :func:`headrace.functions.casts.typed` has the typing rules.
    """
    return shape(
        records, **(stamps or {}), **typed_fields(record, schema, dialect, paths)
    )


def explode_children(
    parents: DataFrame, children: str, name: str, index: str
) -> DataFrame:
    """One row per entry of an array expression, in the column ``name``, with its ``index`` from 0."""
    kept = [ident(column) for column in parents.columns if column != name]
    rows = parents.selectExpr(
        *kept, f"posexplode({children}) AS ({ident(index)}, _child)"
    )
    rows = rows.withColumnRenamed("_child", name)
    if ARRIVAL_ORDER not in parents.columns:
        return rows
    return with_columns(
        rows,
        **{ARRIVAL_ORDER: f"concat({ARRIVAL_ORDER}, array(bigint({ident(index)})))"},
    )


def custom_properties(bag: Json, standard_keys: Iterable[str]) -> str:
    """The members of a property bag other than the standard ones, as a map of text."""
    return bag.map_members(
        lambda member: member.text,
        keep_key=lambda key: f"NOT {is_in(key, standard_keys)}",
    )


def json_text(expression: str) -> str:
    """A struct, array or map as JSON, with its null fields spelled out. Null stays null."""
    return f"to_json({expression}, map('ignoreNullFields', 'false', 'timeZone', 'UTC'))"


def snake_case_columns(rows: DataFrame) -> DataFrame:
    """Rename columns and struct fields to snake case at every depth. Map keys are data and stay."""
    renamed = [
        F.expr(ident(field.name))
        .cast(_snake_case_type(field.dataType))
        .alias(snake_case(field.name))
        for field in rows.schema
    ]
    return rows.select(*renamed)


def _snake_case_type(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(snake_case(f.name), _snake_case_type(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_snake_case_type(data_type.elementType))
        case MapType():
            return MapType(data_type.keyType, _snake_case_type(data_type.valueType))
    return data_type


def get_max_nesting_depth(rows: DataFrame, json_column: str) -> int:
    """How deep the most deeply nested JSON text in a column goes. This runs a job."""
    return rows.selectExpr(
        f"coalesce(max({nesting_depth(ident(json_column))}), 0)"
    ).first()[0]


def explode_leaves(records: DataFrame, depth: int, record: Json = RECORD) -> DataFrame:
    """One row per scalar, null, empty list and empty object inside records nested up to ``depth`` levels.

    The leaf takes the place of the record. ``path`` leads to it, as steps with either a ``key`` or an
    ``index``. Each level is one generator in the same stage, so rows stream through without a shuffle.
    """
    kept = [ident(name) for name in records.columns if name != record.root]

    def step(key: str, index: str, node: str) -> str:
        return f"struct(concat(path, array(struct({key} AS key, {index} AS index))) AS path, {node} AS node)"

    member = step("member.key", "int(NULL)", "member.value")
    entry = step("string(NULL)", "at", "entry")
    children = case_when(
        {
            record.has_members: f"transform(map_entries({record.members}), member -> {member})",
            f"{record.entry_count} > 0": f"transform({record.entries}, (entry, at) -> {entry})",
        },
        otherwise=f"array(struct(path, {record.root} AS node))",
    )
    nodes = with_columns(
        records, path="CAST(array() AS ARRAY<STRUCT<key: STRING, index: INT>>)"
    )
    for level in range(depth):
        if level and level % _LEVELS_PER_STAGE == 0:
            nodes = materialize(nodes)
        nodes = nodes.selectExpr(*kept, f"inline({children}) AS (_path, _node)")
        nodes = nodes.withColumnsRenamed({"_path": "path", "_node": record.root})
    return nodes


def count_facets(
    rows: DataFrame, facets: Mapping[str, str], count: str = "record_count"
) -> DataFrame:
    """Per ``facet`` and non-empty ``value``, the rows that hold it. Facets are text array expressions."""
    pairs = ", ".join(
        f"transform(array_distinct(coalesce({values}, array())), v -> struct({literal(name)} AS facet, v AS value))"
        for name, values in facets.items()
    )
    values = rows.selectExpr(f"inline(concat({pairs}))").filter("value != ''")
    return aggregate(values, ["facet", "value"], **{count: "count(*)"})
