"""Flattened views of FHIR resources for analytics. Each view extracts only the JSON paths it references."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from headrace.connectors.clinical.bundles import last_updated, resources
from headrace.functions import scalars
from headrace.functions.names import camel_case
from headrace.functions.sql import literal, project
from headrace.functions.times import iso_instant
from headrace.functions.variant import RECORD, Json
from headrace.operators.changes import get_latest_records

RESOURCE = RECORD
ENTRY = Json("_entry")
"""The current row's array element in an exploded view."""


def text(element: Json) -> str:
    return element.text


def code(concept: Json) -> str:
    return concept["coding"][0]["code"].text


def reference(element: Json) -> str:
    return element["reference"].text


def instant(element: Json) -> str:
    """Parse an element as a timestamp. Full dates become midnight UTC; partial dates become null."""
    return iso_instant(element.text)


def number(element: Json) -> str:
    return scalars.to_double(element.text)


def integer(element: Json) -> str:
    return scalars.to_truncated(element.text, "INT")


def long(element: Json) -> str:
    return scalars.to_truncated(element.text)


def flag(element: Json) -> str:
    return scalars.to_lenient_boolean(element)


def count(elements: Json) -> str:
    return f"coalesce({elements.entry_count}, 0)"


def join_elements(elements: Json, separator: str) -> str:
    return f"array_join({elements.map_entries(text, wrap_single=True)}, {literal(separator)})"


def period(prefix: str, element: Json) -> dict[str, str]:
    return {f"{prefix}_{bound}": instant(element[bound]) for bound in ("start", "end")}


ColumnSpec = str | Callable[[Json], str]
"""A SQL expression, or a function that builds one from the element matching the camelCase column name."""


def build_resource_view(
    bundles_df: DataFrame, resource_type: str, /, **columns: ColumnSpec
) -> DataFrame:
    """Return the latest version for each resource ID. Columns are projected first to reduce shuffle size."""
    versions_df = project(
        resources(bundles_df.filter(f"resource_type = {literal(resource_type)}")),
        id=RESOURCE["id"].text,
        **_read(RESOURCE, columns),
        _version=f"struct({last_updated(RESOURCE)}, bundle_no, position)",
    )
    return get_latest_records(
        versions_df.filter("id IS NOT NULL"), ["id"], ["_version"]
    ).drop("_version")


def explode_entries(
    view_df: DataFrame, index_column: str, /, **columns: ColumnSpec
) -> DataFrame:
    """Explode the view's ``entries`` array into one row per element, replacing it with the given columns.

    ``index_column`` holds the zero-based position. A resource with no entries yields one row with index -1.
    """
    exploded_df = view_df.selectExpr(
        "*", f"posexplode_outer(entries) AS (_index, {ENTRY.root})"
    )
    projection = {"id": "id", index_column: "coalesce(_index, -1)"}
    for name in view_df.columns:
        projection |= _read(ENTRY, columns) if name == "entries" else {name: name}
    return project(exploded_df, **projection)


def _read(parent: Json, columns: dict[str, ColumnSpec]) -> dict[str, str]:
    return {
        name: spec if isinstance(spec, str) else spec(parent[camel_case(name)])
        for name, spec in columns.items()
    }
