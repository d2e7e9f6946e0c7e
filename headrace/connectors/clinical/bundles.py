"""Extract resources from FHIR search bundles."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from headrace.functions.sql import with_columns, evaluate_once, project
from headrace.functions.times import iso_instant
from headrace.functions.variant import RECORD, Json
from headrace.operators.incremental import audit_cursors
from headrace.sources.records import NO_RECORD, with_tracking_columns


def last_updated(resource: Json) -> str:
    return iso_instant(resource.at("meta.lastUpdated").text)


def resources(bundles_df: DataFrame, record: Json = RECORD) -> DataFrame:
    """Return one row per non-empty resource object. A non-bundle body yields one row with a rejection reason."""
    resources_expr = _map_bundle_resources(record, lambda resource: resource.value)
    df = bundles_df.selectExpr(
        "* EXCEPT (body)",
        f"posexplode(coalesce({resources_expr}, {NO_RECORD})) AS (position, record)",
    )
    return with_tracking_columns(df, ["bundle_no", "position"], "'not_a_bundle'")


def audit_bundle_cursors(bundles_df: DataFrame) -> DataFrame:
    """Check whether the server respected each bundle's request cursor, and compute the next cursor."""
    # Wrap timestamps in a struct so that resources with a null timestamp are still counted.
    timestamps_expr = _map_bundle_resources(
        RECORD, lambda resource: f"struct({last_updated(resource)} AS time)"
    )
    valid_df = with_columns(
        bundles_df, _times=evaluate_once(f"{timestamps_expr}.time")
    ).filter("_times IS NOT NULL")
    counts_df = project(
        valid_df,
        "bundle_no",
        "resource_type",
        "since",
        "_times",
        resource_count="array_size(_times)",
    )
    return audit_cursors(counts_df, "since", "_times").drop("_times")


def _map_bundle_resources(record: Json, transform: Callable[[Json], str]) -> str:
    """Build an array expression applying ``transform`` to each resource; null if the body is not a bundle."""

    def parse_bundle(bundle: Json) -> str:
        resources_expr = bundle["entry"].map_entries(
            lambda entry: f"IF({entry['resource'].has_members}, {transform(entry['resource'])}, NULL)"
        )
        return f"IF({bundle['resourceType'].text} = 'Bundle', array_compact(coalesce({resources_expr}, array())), NULL)"

    return record.parse("body", parse_bundle)
