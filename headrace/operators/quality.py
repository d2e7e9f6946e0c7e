"""Schema validation and drift detection for raw records."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
)

from headrace.functions.casts import LENIENT, Dialect, Schema, as_struct, cast_json
from headrace.functions.scalars import DECIMAL_PATTERN
from headrace.functions.sql import (
    aggregate,
    case_when,
    with_columns,
    ident,
    literal,
    matches,
    project,
)
from headrace.functions.variant import RECORD, Json, mask_scalars
from headrace.operators.joins import flag_matches
from headrace.operators.reshape import get_max_nesting_depth, explode_leaves
from headrace.storage.scratch import materialize


def validate(
    df: DataFrame,
    schema: Schema,
    dialect: Dialect = LENIENT,
    *,
    record: Json = RECORD,
    strict: bool = False,
) -> DataFrame:
    """Add ``problems``, an array of each record's validation errors that is empty for valid records.

    A null record gets only ``malformed``. Other records get ``missing_<field>`` for NOT NULL fields that
    are absent or null, then ``bad_<field>`` for values that do not match their type, then ``all_null``
    if no key has a value. With ``strict``, the first invalid record fails the job instead.
    """
    fields = [(field, record[dialect.key(field.name)]) for field in as_struct(schema)]
    checks = {
        f"missing_{field.name}": f"NOT {value.is_set}"
        for field, value in fields
        if not field.nullable
    }
    checks |= {
        f"bad_{field.name}": f"{value.is_set} AND NOT {_is_castable(value, field.dataType, dialect)}"
        for field, value in fields
    }
    checks["all_null"] = (
        f"array_max(map_values({record.cast('map<string,string>')})) IS NULL"
    )
    error_exprs = ", ".join(
        f"IF({condition}, {literal(name)}, NULL)" for name, condition in checks.items()
    )
    validated_df = with_columns(
        df,
        problems=f"IF({record.value} IS NULL, array('malformed'), array_compact(array({error_exprs})))",
    )
    if strict:
        raise_expr = (
            "raise_error(concat('Invalid record: ', array_join(problems, ', ')))"
        )
        return validated_df.filter(f"IF(array_size(problems) = 0, TRUE, {raise_expr})")
    return validated_df


def _is_castable(value: Json, data_type: DataType, dialect: Dialect) -> str:
    match data_type:
        case StringType() | ArrayType():
            return "TRUE"
        case IntegralType() | DoubleType() | FloatType():
            return matches(value.text, DECIMAL_PATTERN)
        case StructType() | MapType():
            return value.is_object
        case TimestampType():
            return f"({value.is_number} OR {cast_json(value, data_type, dialect)} IS NOT NULL)"
    return f"({cast_json(value, data_type, dialect)} IS NOT NULL)"


def detect_schema_drift(
    df: DataFrame, json_column: str, declared_df: DataFrame
) -> DataFrame:
    """Compare the dotted paths in all JSON objects with ``declared_df`` (``field_path``, ``declared_type``).

    Paths omit array indices. ``record_count`` is the number of records containing the path.
    ``status`` is ``matching``, ``never_seen``, ``covered`` (a key of a declared ``map``) or ``undeclared``.
    """
    map_fields_df = project(
        declared_df.filter("declared_type = 'map'"), _parent="field_path"
    )
    paths_df = flag_matches(
        _extract_paths_by_shape(df, json_column), map_fields_df, ["_parent"], "_covered"
    )
    deduped_df = aggregate(
        paths_df, ["_shape_id", "_records", "field_path"], _covered="any(_covered)"
    )
    observed_df = aggregate(
        deduped_df,
        ["field_path"],
        record_count="sum(_records)",
        _covered="any(_covered)",
    )
    status = case_when(
        {
            "record_count IS NULL": "'never_seen'",
            "_declared": "'matching'",
            "_covered": "'covered'",
        },
        "'undeclared'",
    )
    return project(
        observed_df.join(
            with_columns(declared_df, _declared="TRUE"), "field_path", "full_outer"
        ),
        "field_path",
        status=status,
        declared_type="declared_type",
        record_count="coalesce(record_count, 0)",
    )


def _extract_paths_by_shape(df: DataFrame, json_column: str) -> DataFrame:
    """Return every ``field_path`` and its parent for each distinct JSON shape, with that shape's record count.

    Scalars are masked and the resulting shapes counted before the shuffle, so each shape is flattened only once.
    """
    json_expr = ident(json_column)
    shape_expr = RECORD.parse(
        json_expr,
        lambda document: f"IF({document.is_object}, {mask_scalars(document.json)}, NULL)",
    )
    shapes_df = materialize(
        aggregate(project(df, _shape=shape_expr), ["_shape"], _records="count(*)")
    )
    hashed_df = with_columns(
        shapes_df.filter("_shape IS NOT NULL"), _shape_id="unhex(sha2(_shape, 256))"
    )
    repartitioned_df = hashed_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, "_shape_id"
    )
    parsed_df = project(
        repartitioned_df, "_shape_id", "_records", record="parse_json(_shape)"
    )
    leaves_df = explode_leaves(parsed_df, get_max_nesting_depth(shapes_df, "_shape"))
    path_prefixes = """inline(transform(_keys, (key, at) -> struct(
        array_join(slice(_keys, 1, at + 1), '.') AS field_path,
        IF(at > 0, array_join(slice(_keys, 1, at), '.'), NULL) AS _parent)))"""
    return with_columns(leaves_df, _keys="array_compact(path.key)").selectExpr(
        "_shape_id", "_records", path_prefixes
    )
