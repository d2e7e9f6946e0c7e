"""Expressions that cast loosely typed JSON to a declared schema."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from headrace.functions import scalars, times
from headrace.functions.names import deduplicate_names
from headrace.functions.sql import ident, let, struct_of
from headrace.functions.variant import Json

Schema = StructType | str


@dataclass(frozen=True)
class Dialect:
    """Describes how a source encodes its values. The defaults suit APIs that send ISO timestamps."""

    instant: Callable[[Json], str] = lambda value: times.iso_instant(value.text)
    day: Callable[[Json], str] = lambda value: times.parse_formatted_date(value.text)
    key: Callable[[str], str] = str
    """Maps a field name to its JSON key, at every nesting level."""
    empty_text_is_null: bool = False
    absent_list_is_empty: bool = False
    is_placeholder: Callable[[Json], str] | None = None
    """Detects placeholder objects for missing values, which become null in string and struct fields."""
    tidy_json: Callable[[str], str] | None = None
    """Rewrites the serialised JSON when an object or array is cast to a string."""


def _parse_timestamp_or_epoch(value: Json) -> str:
    return f"IF({value.is_text}, {times.parse_formatted_timestamp(value.text)}, {times.parse_epoch_seconds(value.text)})"


ISO = Dialect()
LENIENT = Dialect(instant=_parse_timestamp_or_epoch)
"""Like ``ISO``, but also accepts ``yyyy/MM/dd HH:mm:ss`` timestamps and JSON numbers as epoch seconds."""


def as_struct(schema: Schema) -> StructType:
    return as_type(schema) if isinstance(schema, str) else schema


@cache
def as_type(ddl: str) -> DataType:
    return DataType.fromDDL(ddl)


def typed_fields(
    record: Json,
    schema: Schema,
    dialect: Dialect = ISO,
    paths: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Return one cast expression per schema field. JSON keys that are not in the schema are dropped.

    ``paths`` gives the dotted source path of fields that are extracted from nested objects or renamed.
    """
    paths = paths or {}
    fields = as_struct(schema)
    values = (
        record.at(paths[name]) if name in paths else record[dialect.key(name)]
        for name in fields.names
    )
    return {
        column: cast_json(value, field.dataType, dialect)
        for column, value, field in zip(
            deduplicate_names(fields.names), values, fields, strict=True
        )
    }


def cast_json(value: Json, data_type: DataType, dialect: Dialect = ISO) -> str:
    """Cast a JSON value to a Spark type. Missing, null and unconvertible values become null.

    Numeric strings are accepted, and integral types truncate toward zero. A single value is wrapped in a
    one-element array if an array is expected. An empty object casts to a null struct or an empty map.
    """
    expression = _cast_json(value, data_type, dialect)
    if dialect.is_placeholder and isinstance(data_type, StringType | StructType):
        return f"IF({dialect.is_placeholder(value)}, NULL, {expression})"
    return expression


def _cast_json(value: Json, data_type: DataType, dialect: Dialect) -> str:
    text = value.text
    match data_type:
        case StringType():
            if dialect.tidy_json:
                text = f"IF({value.is_text}, {text}, {dialect.tidy_json(text)})"
            return f"nullif({text}, '')" if dialect.empty_text_is_null else text
        case BooleanType():
            boolean_expr = scalars.to_lenient_boolean(value)
            return (
                f"IF({text} != '', {boolean_expr}, NULL)"
                if dialect.empty_text_is_null
                else boolean_expr
            )
        case IntegralType():
            return scalars.to_truncated(text, data_type.simpleString())
        case DecimalType():
            return scalars.to_decimal(text, data_type.precision, data_type.scale)
        case DoubleType():
            return scalars.to_double(text)
        case FloatType():
            return f"float({scalars.to_double(text)})"
        case DateType():
            return dialect.day(value)
        case TimestampType():
            return dialect.instant(value)
        case BinaryType():
            return scalars.to_bytes(value)
        case VariantType():
            variant_expr = f"parse_json({value.json})" if value.spelled else value.value
            return f"IF(is_variant_null({value.value}), NULL, {variant_expr})"
        case StructType():
            return f"IF({value.has_members}, {struct_of(typed_fields(value, data_type, dialect))}, NULL)"
        case ArrayType(elementType=element_type):
            array_expr = value.map_entries(
                lambda entry: cast_json(entry, element_type, dialect), wrap_single=True
            )
            return (
                f"coalesce({array_expr}, array())"
                if dialect.absent_list_is_empty
                else array_expr
            )
        case MapType(keyType=key_type, valueType=value_type):
            map_expr = value.map_members(
                lambda member: cast_json(member, value_type, dialect)
            )
            return (
                map_expr
                if key_type == StringType()
                else _cast_map_keys(map_expr, key_type, dialect)
            )
    raise TypeError(f"JSON cannot be read as {data_type.simpleString()}")


def _cast_map_keys(map_expr: str, key_type: DataType, dialect: Dialect) -> str:
    key = cast_json(Json("CAST(_member.key AS VARIANT)"), key_type, dialect)
    pair = struct_of({"key": key, "value": "_member.value"})
    return map_of(f"transform(map_entries({map_expr}), _member -> {pair})")


def map_of(pairs: str) -> str:
    """Build a map from an array of ``(key, value)`` structs, skipping null keys and keeping the last value per key."""
    sorted_keys = (
        "array_sort(transform(_pairs, (_pair, _at) -> (_pair.key AS key, _at AS at)))"
    )
    is_last = (
        "_one.key IS NOT NULL AND _one.key IS DISTINCT FROM get(_sorted, _at + 1).key"
    )
    deduplicated_pairs = (
        f"transform(filter(_sorted, (_one, _at) -> {is_last}), _one -> _pairs[_one.at])"
    )
    return let(
        "_pairs",
        pairs,
        let("_sorted", sorted_keys, f"map_from_entries({deduplicated_pairs})"),
    )


def to_comparable(expression: str, data_type: DataType, depth: int = 0) -> str:
    """Convert an expression to a form that supports equality, since Spark cannot compare maps or variants."""
    item = f"_item{depth}"
    match data_type:
        case VariantType():
            return f"to_json({expression})"
        case MapType(valueType=value_type):
            value = to_comparable(item, value_type, depth + 1)
            return f"array_sort(map_entries(transform_values({expression}, ({item}_key, {item}) -> {value})))"
        case ArrayType(elementType=element_type):
            element = to_comparable(item, element_type, depth + 1)
            return (
                expression
                if element == item
                else f"transform({expression}, {item} -> {element})"
            )
        case StructType():
            field_refs = {
                field.name: f"{expression}.{ident(field.name)}" for field in data_type
            }
            fields = {
                field.name: to_comparable(field_refs[field.name], field.dataType, depth)
                for field in data_type
            }
            return (
                expression
                if fields == field_refs
                else f"IF({expression} IS NULL, NULL, {struct_of(fields)})"
            )
    return expression
