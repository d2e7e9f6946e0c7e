"""Date-parameterized jobs configured for the March 2025 landing zone. They also serve as usage examples."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from headrace.jobs import catalog, collaboration, crm, incremental, plant, reading, web
from headrace.reports.web import Report

START, MIDDLE, END = (datetime(2025, 3, day, tzinfo=UTC) for day in (1, 16, 31))
LAST_TWO_DAYS = {"start": END - timedelta(days=2), "end": END}

SHOPPING_BY_DEVICE = Report(
    dimensions=("report_date", "country", "device_category"),
    metrics=("event_count", "page_views", "active_users", "total_revenue"),
    start_date=date(2025, 3, 1),
    end_date=date(2025, 3, 30),
    dimension_filter="event_name IN ('page_view', 'view_item', 'purchase') AND page_path NOT ILIKE '/help%'",
    metric_filter="event_count >= 2",
)

MAIL_SEARCHES = {
    "inbox": {"label_ids": "INBOX"},
    "recent_unread": {"q": "is:unread newer_than:7d"},
    "sender": {"q": "from:mir"},
    "subject_anywhere": {"q": "subject:el", "include_spam_trash": "true"},
}


def source_stream_read(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream the landed records in weekly windows starting on 1 March."""
    return reading.source_stream_read(spark, landing_dir, warehouse_dir, origin=START)


def catalog_packages_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill the catalog from 1 March, in a run that starts at 06:00 on 31 March."""
    run_start = END + timedelta(hours=6)
    return catalog.catalog_packages_ingest(
        spark, landing_dir, warehouse_dir, start=START, run_start=run_start
    )


def incremental_slice(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read the month's CRM changes, with the contacts and deals cursors starting on 10 March."""
    cursors = dict.fromkeys(("contacts", "deals"), START.replace(day=10))
    return incremental.incremental_slice(
        spark,
        landing_dir,
        warehouse_dir,
        start=START,
        run_start=END,
        starting_cursors=cursors,
    )


def bounded_batch(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each tag's next batch of readings after 06:00 on 29 March."""
    return incremental.bounded_batch(
        spark, landing_dir, cursor=START.replace(day=29, hour=6)
    )


def lookback_refresh(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh the CRM objects after an initial load on 16 March."""
    return incremental.lookback_refresh(
        spark, landing_dir, warehouse_dir, first_run=MIDDLE
    )


def windowed_catch_up(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Split the CRM backlog before 31 March into hourly backfill windows."""
    return incremental.windowed_catch_up(spark, landing_dir, run_start=END)


def scoped_cursors(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Advance each chat channel's cursor from an initial run on 16 March."""
    return incremental.scoped_cursors(
        spark, landing_dir, warehouse_dir, first_run=MIDDLE
    )


def crm_objects_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return a snapshot of the CRM objects that existed at the start of 16 March."""
    return crm.crm_objects_as_of(spark, landing_dir, moment=MIDDLE)


def crm_deal_stages_as_of(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return end-of-day deal totals per stage from 1 to 30 March."""
    return crm.crm_deal_stages_as_of(spark, landing_dir, start=START, end=END)


def mail_search_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Run ``MAIL_SEARCHES`` against each mailbox's initial load, with a run time of 9 March."""
    return collaboration.mail_search_messages(
        spark, landing_dir, searches=MAIL_SEARCHES, run_time=START.replace(day=9)
    )


def sensor_interpolated(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Interpolate each tag's value at one-minute intervals for 29 and 30 March."""
    return plant.sensor_interpolated(spark, landing_dir, **LAST_TWO_DAYS)


def sensor_plot_points(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return each tag's plot points for 29 and 30 March."""
    return plant.sensor_plot_points(spark, landing_dir, **LAST_TWO_DAYS)


def sensor_hourly_time_weighted(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Compute each tag's hourly time-weighted aggregates for 29 and 30 March."""
    return plant.sensor_hourly_time_weighted(spark, landing_dir, **LAST_TWO_DAYS)


def event_frames_in_ranges(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Return the event frames for each hour of 29 and 30 March."""
    return plant.event_frames_in_ranges(spark, landing_dir, **LAST_TWO_DAYS)


def web_custom_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Aggregate the month's shopping events by day, country and device category."""
    return web.web_custom_report(spark, landing_dir, report=SHOPPING_BY_DEVICE)
