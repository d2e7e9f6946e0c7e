"""Web analytics jobs. :mod:`headrace.reports.web` defines sessions, dimensions and metrics."""

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import web
from headrace.functions.sql import project
from headrace.jobs.common import MICRO_BATCHES, load
from headrace.reports.web import (
    Report,
    estimate_active_users,
    run_preset_report,
    run_report,
    run_combined_presets,
)
from headrace.sources.landing import WEB_EVENTS

_REPORT_KEY = ("report", "property_id", "report_date")


def web_report_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the report pages of all sites into one daily table. Restated days overwrite earlier metrics."""
    [daily_report] = load(spark, landing_dir, warehouse_dir, web.TABLES, "daily_report")
    return project(
        daily_report,
        "property_id",
        "report_date",
        "country",
        active_users="metrics['activeUsers'].whole",
        load_time="metrics['loadTime'].whole",
        engagement_rate="metrics['engagementRate'].number",
        total_revenue="metrics['totalRevenue'].number",
    )


def web_events_summary_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain exact daily event and user counts per event name. Late-arriving events count toward their event date."""
    [summary] = load(
        spark,
        landing_dir,
        warehouse_dir,
        web.TABLES,
        "daily_events",
        micro_batches=MICRO_BATCHES,
    )
    return summary


def web_custom_report(
    spark: SparkSession, landing_dir: str, *, report: Report
) -> DataFrame:
    """Run a report defined by dimensions, metrics, a date range, and pre- and post-aggregation filters."""
    return run_report(WEB_EVENTS.read(spark, landing_dir), report)


def web_geography_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily traffic by country, and users by language and country."""
    reports = run_combined_presets(
        WEB_EVENTS.read(spark, landing_dir), "traffic_by_country", "demographic_details"
    )
    metrics = (
        "sessions",
        "active_users",
        "new_users",
        "engaged_sessions",
        "page_views",
    )
    return reports.select(*_REPORT_KEY, "country", "user_language", *metrics)


def web_user_acquisition(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily sessions and new users by traffic source and medium."""
    return run_preset_report(WEB_EVENTS.read(spark, landing_dir), "user_acquisition")


def web_technology_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily sessions by browser and ``platform`` (device category or OS, depending on the report)."""
    reports = run_combined_presets(
        WEB_EVENTS.read(spark, landing_dir), "device_breakdown", "tech_details"
    )
    platform = (
        "IF(report = 'device_breakdown', device_category, operating_system) AS platform"
    )
    return reports.selectExpr(
        *_REPORT_KEY, "browser", platform, "sessions", "active_users", "engagement_rate"
    )


def web_landing_pages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Attribute daily sessions, key events and revenue to the first page viewed in each session."""
    return run_preset_report(
        WEB_EVENTS.read(spark, landing_dir), "landing_page_performance"
    )


def web_page_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily views per page, with the average duration and bounce rate of the sessions that viewed it."""
    return run_preset_report(WEB_EVENTS.read(spark, landing_dir), "page_performance")


def web_user_retention(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compare daily new users (first seen that day) with returning users."""
    return run_preset_report(WEB_EVENTS.read(spark, landing_dir), "user_retention")


def web_audience_performance(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily users, sessions and key events per audience. Audiences overlap, so metrics are not additive."""
    return run_preset_report(
        WEB_EVENTS.read(spark, landing_dir), "audience_performance"
    )


def web_item_reports(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily units viewed, added to cart, promoted and purchased. ``label`` is the item or promotion name."""
    reports = run_combined_presets(
        WEB_EVENTS.read(spark, landing_dir),
        "ecommerce_purchases",
        "promotions_performance",
    )
    return reports.selectExpr(
        *_REPORT_KEY,
        "item_id",
        "IF(report = 'ecommerce_purchases', item_name, promotion_name) AS label",
        "items_viewed",
        "items_added_to_cart",
        "items_purchased",
        "items_viewed_in_promotion",
        "items_clicked_in_promotion",
        "item_revenue",
    )


def web_advertising_channels(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Report daily key events, advertising cost and revenue per channel group."""
    return run_preset_report(
        WEB_EVENTS.read(spark, landing_dir), "advertising_channels"
    )


def web_active_users_estimate(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Estimate distinct users per site and country, by day and overall, from mergeable sketches."""
    return estimate_active_users(WEB_EVENTS.read(spark, landing_dir))
