"""Jobs for the open-data catalog."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import catalog
from headrace.functions.sql import (
    with_columns,
    array_length,
    literal,
    project,
    union_by_name,
)
from headrace.jobs.common import load
from headrace.operators.joins import enrich
from headrace.operators.reshape import count_facets
from headrace.plans.ingest import ingest
from headrace.plans.spec import TableConfig
from headrace.sinks.warehouse import Warehouse
from headrace.sources.landing import CATALOG_PACKAGES
from headrace.sources.reader import Options

logger = logging.getLogger(__name__)

ENRICHED_ORGANIZATIONS_VIEW = "organizations_enriched"

SAVED_FILTERS = {
    "publisher": {"organization": "central-office"},
    "publisher_with_deleted": {
        "organization": "central-office",
        "include_deleted": "true",
    },
    "both_tags": {"tags": "water,energy"},
    "group_and_format": {"groups": "environment", "res_format": "CSV"},
    "name_pattern": {"name": "set-*7"},
    "free_text": {"q": "census"},
}


def catalog_packages_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: datetime,
    run_start: datetime,
) -> DataFrame:
    """Backfill the catalog in daily slices up to ``run_start``, keeping the latest version of each package."""
    config = TableConfig(
        "packages", options={"start_timestamp": start, "end_timestamp": run_start}
    )
    [packages] = load(spark, landing_dir, warehouse_dir, catalog.TABLES, config)
    passthrough_cols = (
        "package_id",
        "fetch_no",
        "metadata_modified",
        "slice_start",
        "slice_end",
        "name",
        "title",
        "state",
    )
    return project(
        packages,
        *passthrough_cols,
        organization_name="organization.name",
        resource_count=array_length("resources"),
        tag_count=array_length("tags"),
        group_count=array_length("package_groups"),
    )


def catalog_resources_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert package resources. The source emits no deletes, so resources missing from later versions are retained."""
    [resources] = load(spark, landing_dir, warehouse_dir, catalog.TABLES, "resources")
    return resources


def catalog_dimensions_extract(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the organization, group and tag dimensions with each entity's first occurrence in any package."""
    warehouse = Warehouse(spark, warehouse_dir)
    tables = {
        f"embedded_{dimension}": dimension for dimension in catalog.EMBEDDED_DIMENSIONS
    }
    for name, progress in ingest(
        catalog.TABLES, tables, landing_dir, warehouse
    ).items():
        logger.info("Wrote %d rows to %s", progress.accepted, name)
    entities = union_by_name(
        with_columns(warehouse.read(name), dimension=literal(dimension))
        for name, dimension in tables.items()
    )
    return entities.select(
        "dimension", "id", "name", "title", "description", "state", "first_fetch_no"
    )


def catalog_organizations_enrich(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Enrich sparse organization records with the details embedded in packages and register a temp view."""
    tables = ("organizations", "embedded_organizations")
    organizations, embedded = load(
        spark, landing_dir, warehouse_dir, catalog.TABLES, *tables
    )
    enriched = enrich(
        organizations,
        embedded,
        ["id"],
        "matched",
        extra_wins=("title", "description", "state"),
    )
    view = enriched.select(
        "id", "matched", "name", "title", "description", "state", "num_followers"
    )
    view.createOrReplaceTempView(ENRICHED_ORGANIZATIONS_VIEW)
    return view


def catalog_package_extras(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode the free-form metadata of the current packages into key-value rows."""
    packages = catalog.get_latest_packages(
        CATALOG_PACKAGES.read(spark, landing_dir), "state", "extras"
    )
    extras = packages.filter(catalog.build_package_filter({})).selectExpr(
        "package_id", "posexplode(extras)"
    )
    return project(
        extras, "package_id", position="pos", key="col.key", value="col.value"
    ).filter("key IS NOT NULL")


def catalog_facet_counts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count the current packages per organization, tag, group and file format."""
    packages = catalog.get_latest_packages(
        CATALOG_PACKAGES.read(spark, landing_dir), "state", **catalog.FACETS
    )
    facets = {name: name for name in catalog.FACETS}
    return count_facets(
        packages.filter(catalog.build_package_filter({})), facets, count="package_count"
    )


def catalog_filter_packages(
    spark: SparkSession,
    landing_dir: str,
    *,
    filters: Mapping[str, Options] = SAVED_FILTERS,
) -> DataFrame:
    """Return the current packages that match each named filter (a set of table options) in a single pass."""
    match_exprs = (
        f"IF({catalog.build_package_filter(options)}, {literal(name)}, NULL)"
        for name, options in filters.items()
    )
    output_cols = ("name", "title", "state")
    versions = CATALOG_PACKAGES.read(spark, landing_dir)
    packages = catalog.get_latest_packages(
        versions, *output_cols, passed=f"array_compact(array({', '.join(match_exprs)}))"
    )
    return packages.selectExpr(
        "explode(passed) AS filter_name", "package_id", *output_cols
    )
