"""Canonical JSON serialization, and validation for the subset of JSON Schema used in tool definitions."""

import json
import operator
import re
from collections.abc import Iterator, Mapping
from typing import Any

Schema = Mapping[str, Any] | bool

_TYPES = {
    "null": (type(None),),
    "boolean": (bool,),
    "integer": (int,),
    "number": (int, float),
    "string": (str,),
    "array": (list,),
    "object": (dict,),
}
# Maps each keyword to the JSON type it applies to and a predicate that checks a value against the constraint.
_LIMITS = {
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, limit: len(value) >= limit),
    "maxLength": ("string", lambda value, limit: len(value) <= limit),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, limit: len(value) >= limit),
    "maxItems": ("array", lambda value, limit: len(value) <= limit),
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "const",
    "anyOf",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def to_canonical_json(value: Any) -> str:
    """Serialize a value to canonical JSON: sorted keys, no extra whitespace and no unnecessary escapes."""
    return json.dumps(
        value,
        sort_keys=True,
        separators=(",", ":"),
        ensure_ascii=False,
        allow_nan=False,
    )


def parse(text: str | None) -> Any:
    """Parse JSON, reading whole numbers as integers. Raises ``ValueError`` unless it has exactly one canonical form."""
    try:
        value = json.loads(
            text or "", parse_float=_parse_number, object_pairs_hook=_parse_object
        )
        to_canonical_json(value).encode()
    except RecursionError as error:
        raise ValueError("Nested too deeply") from error
    return value


def check_supported(schema: Schema) -> None:
    """Raise ``ValueError`` if the schema uses a keyword that ``find_violations`` does not support."""
    if isinstance(schema, bool):
        return
    if (
        unsupported := schema.keys()
        - _LIMITS.keys()
        - _STRUCTURAL_KEYWORDS
        - _ANNOTATION_KEYWORDS
    ):
        raise ValueError(f"Unsupported schema keywords: {sorted(unsupported)}")
    direct_subschemas = (
        schema.get(keyword, True) for keyword in ("items", "additionalProperties")
    )
    for subschema in (
        *direct_subschemas,
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
    ):
        check_supported(subschema)


def find_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Validate a parsed value against ``schema``, yielding the path and keyword of each violation."""
    if isinstance(schema, bool):
        if not schema:
            yield f"{path} unexpected"
        return
    allowed_types = schema.get("type", _TYPES)
    if not any(
        type(value) in _TYPES[type_name]
        for type_name in (
            [allowed_types] if isinstance(allowed_types, str) else allowed_types
        )
    ):
        yield f"{path} type"
    if "enum" in schema and not any(
        _json_equals(value, choice) for choice in schema["enum"]
    ):
        yield f"{path} enum"
    if "const" in schema and not _json_equals(value, schema["const"]):
        yield f"{path} const"
    if "anyOf" in schema and all(
        any(find_violations(value, option)) for option in schema["anyOf"]
    ):
        yield f"{path} anyOf"
    for keyword, (type_name, predicate) in _LIMITS.items():
        if (
            keyword in schema
            and type(value) in _TYPES[type_name]
            and not predicate(value, schema[keyword])
        ):
            yield f"{path} {keyword}"
    if isinstance(value, list):
        for index, item in enumerate(value):
            yield from find_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
    elif isinstance(value, dict):
        yield from (
            f"{path}.{key} required"
            for key in schema.get("required", ())
            if key not in value
        )
        for key, member in value.items():
            subschema = schema.get("properties", {}).get(
                key, schema.get("additionalProperties", True)
            )
            yield from find_violations(member, subschema, f"{path}.{key}")


def _json_equals(value: Any, expected: Any) -> bool:
    return to_canonical_json(value) == to_canonical_json(
        parse(to_canonical_json(expected))
    )


def _parse_number(text: str) -> int | float:
    number = float(text)
    return int(number) if number.is_integer() and abs(number) <= 2**53 else number


def _parse_object(members: list[tuple[str, Any]]) -> dict[str, Any]:
    if len(obj := dict(members)) < len(members):
        raise ValueError("A key is given twice")
    return obj
