"""Clinical table definitions: resources stored as raw JSON or parsed into typed, nested columns using a profile.

Servers may omit ``meta.lastUpdated``. Such resources are still loaded, but rank below timestamped
versions and do not advance the cursor.
"""

from functools import partial

from pyspark.sql import DataFrame

from headrace.connectors.clinical.bundles import last_updated, resources
from headrace.connectors.clinical.profiles import UK_CORE_PROFILE, Profile
from headrace.functions.sql import coalesce, is_in, literal
from headrace.functions.variant import RECORD, VERBATIM_RECORD, Json
from headrace.operators.reshape import shape
from headrace.plans.spec import SourceTable
from headrace.sources.landing import CLINICAL_BUNDLES
from headrace.sources.reader import Reader


def _read_raw_resources(reader: Reader) -> DataFrame:
    bundles_df = reader.new(CLINICAL_BUNDLES)
    if resource_types := reader.values("resource_types"):
        bundles_df = bundles_df.filter(is_in("resource_type", resource_types))
    # Preserve the original number formatting, since trailing zeros indicate measurement precision.
    resource = VERBATIM_RECORD
    return shape(
        resources(bundles_df, resource),
        table_name="resource_type",
        id=resource["id"].text,
        resource_type=coalesce(resource["resourceType"].text, "resource_type"),
        last_updated=last_updated(resource),
        bundle_no="bundle_no",
        extension_count=coalesce(resource["extension"].entry_count, "0"),
        extension_json=_extension_json(resource),
        raw_json=resource.json,
    )


def _read_nested_resources(
    reader: Reader, resource_type: str, profile: Profile
) -> DataFrame:
    return shape(
        resources(
            reader.new(CLINICAL_BUNDLES).filter(
                f"resource_type = {literal(resource_type)}"
            )
        ),
        id=RECORD["id"].text,
        last_updated=last_updated(RECORD),
        extension_json=_extension_json(RECORD),
        **profile.columns(resource_type, RECORD),
    )


def _extension_json(resource: Json) -> str:
    extensions = resource["extension"]
    return f"IF({extensions.is_list}, {extensions.json}, NULL)"


def build_nested_tables(profile: Profile) -> dict[str, SourceTable]:
    """Build one typed table for each resource type in the profile, keyed by type name."""
    return {
        resource_type: SourceTable(
            partial(
                _read_nested_resources, resource_type=resource_type, profile=profile
            ),
            keys=("id",),
            cursor="last_updated",
            required=("id",),
        )
        for resource_type in profile.resource_types()
    }


TABLES = {
    "resources": SourceTable(
        _read_raw_resources,
        keys=("id",),
        cursor="last_updated",
        required=("id",),
        untracked=("bundle_no",),
        cursor_scope=("table_name",),
        split_by="table_name",
        options={"resource_types": None},
        scope_options=("resource_types",),
    ),
    **build_nested_tables(UK_CORE_PROFILE),
}
