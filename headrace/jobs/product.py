"""Jobs for mobile attribution and product analytics."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import attribution, product
from headrace.functions.sql import project
from headrace.jobs.common import load

_CUSTOM_PROPERTIES = """coalesce(array_join(transform(
    array_sort(map_entries(custom_properties)), pair -> pair.key || '=' || coalesce(pair.value, '')), ';'), '')"""


def attribution_reports_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert overlapping CSV reports into one table per report, keeping the last delivered row for each key."""
    [reports] = load(spark, landing_dir, warehouse_dir, attribution.TABLES, "reports")
    event_cols = ("event_name", "event_revenue", "event_value")
    attribution_cols = ("media_source", "campaign", "country_code")
    return reports.select(
        *attribution.TABLES["reports"].keys,
        *event_cols,
        *attribution_cols,
        "is_retargeting"
    )


def product_events_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load JSON Lines event exports, one row per event, formatting custom properties as ``key=value``."""
    [events] = load(spark, landing_dir, warehouse_dir, product.TABLES, "events")
    standard_cols = (
        "distinct_id",
        "browser",
        "browser_version",
        "city",
        "os",
        "screen_width",
    )
    return project(
        events,
        "insert_id",
        "event",
        "event_time",
        *standard_cols,
        custom_properties=_CUSTOM_PROPERTIES
    )


def product_profiles_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each user's latest profile by ``last_seen``, including users for whom it is null."""
    [profiles] = load(spark, landing_dir, warehouse_dir, product.TABLES, "profiles")
    standard_cols = ("last_seen", "name", "email", "city", "os")
    return project(
        profiles, "distinct_id", *standard_cols, custom_properties=_CUSTOM_PROPERTIES
    )


def product_cohort_members_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the cohort and cohort membership tables, and return the memberships."""
    members, _ = load(
        spark, landing_dir, warehouse_dir, product.TABLES, "cohort_members", "cohorts"
    )
    return members
