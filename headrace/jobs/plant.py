"""Jobs for the plant historian.

A sample is the last delivered reading for a tag and timestamp, provided it is numeric and of good quality.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import historian
from headrace.connectors.historian import assets
from headrace.connectors.historian.series import SERIES, samples
from headrace.functions.grid import Grid
from headrace.functions.sql import aggregate, with_columns, literal, project
from headrace.jobs.common import MICRO_BATCHES, load
from headrace.operators import intervals, timeseries
from headrace.operators.intervals import SearchMode
from headrace.operators.joins import lookup_join
from headrace.operators.ranking import add_global_row_number
from headrace.plans.spec import TableConfig
from headrace.sources.landing import PLANT_OBJECTS, SENSOR_READINGS
from headrace.storage.scratch import materialize


def sensor_readings_ingest(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    tags: Sequence[str] = (),
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Append the stream of raw readings to a typed table, optionally filtered by tag and time range."""
    config = TableConfig(
        "timeseries",
        options={"tag_webids": ",".join(tags), "start_time": start, "end_time": end},
    )
    [readings] = load(
        spark,
        landing_dir,
        warehouse_dir,
        historian.TABLES,
        config,
        micro_batches=MICRO_BATCHES,
    )
    return readings.drop("ingested_at")


def sensor_latest_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the latest reading for each tag from the stream, regardless of quality."""
    [latest] = load(
        spark,
        landing_dir,
        warehouse_dir,
        historian.TABLES,
        "current_values",
        micro_batches=MICRO_BATCHES,
    )
    return latest.select(
        "tag_webid",
        "sample_time",
        "reading_no",
        "value",
        "good",
        "questionable",
        "units",
    )


def sensor_minute_averages_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update each tag's per-minute averages as samples and corrections stream in."""
    [table] = load(
        spark,
        landing_dir,
        warehouse_dir,
        historian.TABLES,
        "minute_averages",
        micro_batches=MICRO_BATCHES,
    )
    return table


def sensor_interpolated(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(minutes=1),
) -> DataFrame:
    """Resample each tag's irregular time series onto a regular grid."""
    return timeseries.interpolate(
        _read_samples(spark, landing_dir), SERIES, Grid(start, end, step)
    )


def sensor_plot_points(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime,
    end: datetime,
    buckets: int = 300,
) -> DataFrame:
    """Downsample each tag's series for plotting, preserving peaks and troughs."""
    points = timeseries.plot_points(
        _read_samples(spark, landing_dir),
        SERIES,
        Grid(start, end, (end - start) / buckets),
    )
    return points.select(*SERIES, "sample_time", "bucket", "value")


def sensor_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarise every tag's whole series, weighted by event and by time."""
    return timeseries.summarize(_read_samples(spark, landing_dir), SERIES)


def sensor_interval_statistics(
    spark: SparkSession,
    landing_dir: str,
    *,
    interval: timedelta = timedelta(minutes=15),
) -> DataFrame:
    """Compute the count, total, average, minimum and maximum per tag for each non-empty tumbling window."""
    columns = {name.lower(): name for name in timeseries.EVENT_SUMMARIES}
    return timeseries.summarize_intervals(
        _read_samples(spark, landing_dir), SERIES, interval, **columns
    )


def sensor_hourly_time_weighted(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Compute time-weighted totals and averages per tag and period, forward-filling across period boundaries."""
    return timeseries.time_weighted(
        _read_samples(spark, landing_dir), SERIES, Grid(start, end, step)
    )


def sensor_value_at_time(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Look up each sensor's value as of the start of each event frame on its asset."""
    frame_points = assets.frame_points(PLANT_OBJECTS.read(spark, landing_dir))
    query_times = project(frame_points, *SERIES, query_time="start_time").distinct()
    return timeseries.values_at(_read_samples(spark, landing_dir), query_times, SERIES)


def event_frames_ingest(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append event frames and their element references, and return the references."""
    references, _ = load(
        spark,
        landing_dir,
        warehouse_dir,
        historian.TABLES,
        "event_frame_elements",
        "event_frames",
    )
    return references


def event_frames_in_ranges(
    spark: SparkSession,
    landing_dir: str,
    *,
    start: datetime,
    end: datetime,
    step: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Find the event frames that overlap, start in or end in each time range of a regular grid."""
    frame_cols = ("template_name", "start_time", "end_time")
    frames = assets.standing_objects(
        PLANT_OBJECTS.read(spark, landing_dir), "event_frame", *frame_cols
    )
    matches = intervals.intervals_in_ranges(frames, Grid(start, end, step))
    return matches.selectExpr(
        "webid AS frame_webid",
        "range_start",
        "overlapped",
        "starts_inside",
        "ends_inside",
        *frame_cols,
    )


def event_frames_during_downtimes(
    spark: SparkSession,
    landing_dir: str,
    *,
    template: str = "Downtime",
    modes: Sequence[str] = tuple(SearchMode),
) -> DataFrame:
    """Find the event frames that overlap, start in or end in each downtime of the same asset."""
    frame_cols = ("template_name", "start_time", "end_time")
    objects = PLANT_OBJECTS.read(spark, landing_dir)
    frames = materialize(
        assets.standing_objects(
            objects, "event_frame", "parent_webid", "referenced_webids", *frame_cols
        )
    )
    ranges = project(
        frames.filter(f"template_name = {literal(template)} AND parent_webid != ''"),
        range_webid="webid",
        element_webid="parent_webid",
        range_start="start_time",
        range_end="end_time",
    )
    matches = intervals.search_intervals(
        assets.frames_by_element(frames, *frame_cols), ranges, ["element_webid"], modes
    )
    key_cols = ("range_webid", "frame_webid", "search_mode")
    return matches.select(
        *key_cols, "element_webid", "range_start", "range_end", *frame_cols
    )


def event_frame_sensor_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Summarise each sensor's samples during each event frame (batch, downtime, etc.) on its asset."""
    frame_points = assets.frame_points(PLANT_OBJECTS.read(spark, landing_dir))
    return intervals.summarize_during(
        frame_points, _read_samples(spark, landing_dir), SERIES
    ).drop("start_time", "end_time")


def asset_hierarchy(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flatten the asset hierarchy into a table with each element's parent, root, depth and path."""
    [elements] = load(
        spark, landing_dir, warehouse_dir, historian.TABLES, "asset_hierarchy"
    )
    return elements


def asset_subtree_summary(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Roll up sample statistics by engineering unit to each line, area and site in the asset hierarchy.

    Samples are pre-aggregated per tag and then per element; only those aggregates are propagated to ancestors.
    """
    objects = PLANT_OBJECTS.read(spark, landing_dir)
    per_tag = aggregate(
        _read_samples(spark, landing_dir),
        SERIES,
        sample_count="count(*)",
        minimum="min(value)",
        maximum="max(value)",
        total="sum(value)",
    )
    points = project(
        assets.standing_objects(objects, "point", "parent_webid", "units"),
        tag_webid="webid",
        webid="parent_webid",
        units="coalesce(trim(units), '')",
        point_count="1",
    )
    agg_exprs = {
        "point_count": "sum(point_count)",
        "sample_count": "coalesce(sum(sample_count), 0)",
        "minimum": "min(minimum)",
        "maximum": "max(maximum)",
        "total": "sum(total)",
    }
    per_element = aggregate(
        points.join(per_tag, list(SERIES), "left"), ["webid", "units"], **agg_exprs
    )
    with_lineage = lookup_join(
        per_element,
        assets.element_lineage(objects).select("webid", "lineage"),
        ["webid"],
        "inner",
    )
    subtrees = aggregate(
        with_columns(with_lineage, element_webid="explode(lineage)"),
        ["element_webid", "units"],
        **agg_exprs,
    )
    return with_columns(subtrees, average="try_divide(total, sample_count)").drop(
        "total"
    )


def point_type_catalog(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Count measurement points by unit and by the first word of their description, ranked by descending count."""
    counts = assets.point_types(PLANT_OBJECTS.read(spark, landing_dir))
    return with_columns(
        add_global_row_number(
            counts, "count_points DESC, point_type, engineering_units"
        ),
        place="int(place)",
    )


def plant_attribute_rows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Explode the attribute maps and link lists of all plant objects into name-value rows."""
    return assets.attribute_rows(PLANT_OBJECTS.read(spark, landing_dir))


def _read_samples(spark: SparkSession, landing_dir: str) -> DataFrame:
    return samples(SENSOR_READINGS.read(spark, landing_dir))
