"""Open-data catalog connector for versioned datasets (packages) with nested files, publisher, groups and tags."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER
from headrace.connectors.decoders import build_payload_decoder
from headrace.functions.grid import Grid
from headrace.functions.sql import all_of, contains_text, with_columns, literal, project
from headrace.operators.changes import get_earliest_records, get_latest_records
from headrace.operators.reshape import explode_children, shape
from headrace.plans.spec import Mode, SourceTable
from headrace.sources.landing import CATALOG_PACKAGES
from headrace.sources.reader import Options, Reader, parse_comma_list, iso_time

ORGANIZATION = "id string, name string, title string, description string, state string, num_followers bigint"

FACETS = {
    "organization": "array(organization.name)",
    "tags": "tags.name",
    "groups": "package_groups.name",
    "res_format": "resources.format",
}
FILTER_OPTIONS = {**dict.fromkeys((*FACETS, "name", "q")), "include_deleted": "false"}
MIN_SLICE_DURATION = timedelta(seconds=60)

# Maps each dimension embedded in a package to the array expression containing its records.
EMBEDDED_DIMENSIONS = {
    "organizations": "array(organization)",
    "groups": "package_groups",
    "tags": "tags",
}

_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)


def build_package_filter(table_options: Options) -> str:
    """Build a SQL predicate that filters packages according to the table options.

    A package must match every comma-separated value given for a facet. ``name`` supports ``*`` wildcards, and
    ``q`` is a substring search on the title or notes, ignoring ASCII case. Deleted packages are excluded unless
    ``include_deleted`` is true.
    """
    conditions = [
        f"array_contains({array_expr}, {literal(value)})"
        for facet, array_expr in FACETS.items()
        for value in parse_comma_list(table_options.get(facet))
    ]
    if pattern := table_options.get("name"):
        like_pattern = (
            pattern.replace("\\", "\\\\")
            .replace("%", "\\%")
            .replace("_", "\\_")
            .replace("*", "%")
        )
        conditions.append(f"name LIKE {literal(like_pattern)}")
    if search_text := table_options.get("q"):
        conditions.append(
            f"{contains_text('title', search_text)} OR {contains_text('notes', search_text)}"
        )
    if str(table_options.get("include_deleted")).lower() != "true":
        conditions.append("state IS DISTINCT FROM 'deleted'")
    return all_of(conditions)


def get_latest_packages(
    versions_df: DataFrame, /, *columns: str, **expressions: str
) -> DataFrame:
    """Return the selected columns from the latest version of each package, including deleted packages."""
    valid_df = versions_df.filter(
        "package_id IS NOT NULL AND metadata_modified IS NOT NULL"
    )
    projected_df = project(
        valid_df, "package_id", "metadata_modified", "fetch_no", *columns, **expressions
    )
    return get_latest_records(
        projected_df, ["package_id"], ["metadata_modified", "fetch_no"]
    )


def extract_embedded_entities(versions_df: DataFrame, dimension: str) -> DataFrame:
    """Return the first occurrence of each organization, group or tag, with its fetch number as ``first_fetch_no``."""
    exploded_df = versions_df.selectExpr(
        "fetch_no",
        f"posexplode({EMBEDDED_DIMENSIONS[dimension]}) AS (position, entity)",
    )
    valid_df = exploded_df.selectExpr(
        "entity.*", "fetch_no AS first_fetch_no", "position"
    ).filter("id != ''")
    return get_earliest_records(valid_df, ["id"], ["first_fetch_no", "position"]).drop(
        "position"
    )


def packages(reader: Reader) -> DataFrame:
    """Read the package versions modified within the run's time slices and add the slice bounds.

    All slices are read in one parallel file scan, with the time range predicate pushed down to Parquet.
    """
    slice_duration = max(
        timedelta(seconds=int(reader.options["window_seconds"])), MIN_SLICE_DURATION
    )
    slices = Grid(
        reader.time("start_timestamp"),
        reader.time("end_timestamp") or _MAX_TIMESTAMP,
        slice_duration,
    )
    is_pending = reader.is_new(CATALOG_PACKAGES)
    if previous_end := iso_time(reader.previous_options.get("end_timestamp")):
        is_pending = f"{is_pending} OR metadata_modified >= {literal(previous_end)}"
    in_range = f"metadata_modified IS NULL OR {slices.covers('metadata_modified')}"
    versions_df = reader.whole(CATALOG_PACKAGES).filter(
        all_of([is_pending, in_range, build_package_filter(reader.options)])
    )
    slice_index = slices.cell_of("unix_micros(metadata_modified)")
    return with_columns(
        versions_df,
        slice_start=f"timestamp_micros({slices.cell_start(slice_index)})",
        slice_end=f"timestamp_micros({slices.cell_end(slice_index)})",
        **{ARRIVAL_ORDER: "array(fetch_no)"},
    )


def resources(reader: Reader) -> DataFrame:
    """Return one row per file in each package version. Files have no modification time, so they use the package's."""
    versions_df = reader.new(CATALOG_PACKAGES).filter(
        build_package_filter(reader.options)
    )
    files_df = explode_children(
        with_columns(versions_df, **{ARRIVAL_ORDER: "array(fetch_no)"}),
        "resources",
        "file",
        "position",
    )
    return shape(
        files_df,
        resource_id="file.id",
        package_id="coalesce(nullif(file.package_id, ''), package_id)",
        package_metadata_modified="metadata_modified",
        position="position",
        **{name: f"file.{name}" for name in ("name", "format", "url", "size")},
    )


def _build_dimension_table(dimension: str) -> SourceTable:
    def decode(reader: Reader) -> DataFrame:
        entities_df = extract_embedded_entities(reader.new(CATALOG_PACKAGES), dimension)
        return with_columns(entities_df, **{ARRIVAL_ORDER: "array(first_fetch_no)"})

    return SourceTable(decode, keys=("id",), mode=Mode.SNAPSHOT, streams=False)


TABLES = {
    "packages": SourceTable(
        packages,
        keys=("package_id",),
        cursor="metadata_modified",
        options={
            **FILTER_OPTIONS,
            "start_timestamp": "1970-01-01",
            "end_timestamp": None,
            "window_seconds": "86400",
        },
        advancing_options=("end_timestamp",),
        streams=False,
    ),
    "resources": SourceTable(
        resources, ("resource_id",), "package_metadata_modified", options=FILTER_OPTIONS
    ),
    "organizations": SourceTable(
        build_payload_decoder("catalog_organizations", ORGANIZATION),
        ("id",),
        mode=Mode.SNAPSHOT,
    ),
    **{
        f"embedded_{dimension}": _build_dimension_table(dimension)
        for dimension in EMBEDDED_DIMENSIONS
    },
}
