"""Web reports: metrics grouped by dimensions, computed from raw site events.

A report is computed at the first of four grains that supports all its dimensions and metrics: event, event
item, session, or page within a session. A session is one visitor's events on one property with no
inactivity gap over 30 minutes; its date and dimensions come from its first event. Dates are UTC.
"""

import re
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    aggregate,
    all_of,
    with_columns,
    literal,
    project,
    struct_of,
)
from headrace.functions.times import utc_date
from headrace.operators.joins import lookup_join
from headrace.operators.sessions import sessionize, time_bucket

MAX_DIMENSIONS = 9
MAX_METRICS = 10
SESSION_GAP = timedelta(minutes=30)
NOT_SET = "'(not set)'"
ALL = "'(all)'"


def _labels(*columns: str, prefix: str = "") -> dict[str, str]:
    return {column: f"coalesce({prefix}{column}, {NOT_SET})" for column in columns}


_VISIT_DIMENSIONS = {
    "report_date": utc_date("event_time"),
    **_labels(
        "traffic_source", "traffic_medium", "channel_group", "country", "user_language"
    ),
    **_labels("device_category", "browser", "operating_system"),
}
_PAGE_DIMENSIONS = _labels("page_path", "page_title")
_ITEM_DIMENSIONS = _labels("item_id", "item_name", "promotion_name", prefix="item.")
_SESSION_DIMENSIONS = (
    *_VISIT_DIMENSIONS,
    "landing_page",
    "new_vs_returning",
    "audience_name",
)
EVENT_DIMENSIONS = {**_VISIT_DIMENSIONS, **_PAGE_DIMENSIONS, **_labels("event_name")}

# Measures are additive per-row values at a given grain. The sum of each is also exposed as a metric.
_IS_PAGE_VIEW = "event_name <=> 'page_view'"
_EVENT_MEASURES = {
    "event_count": "1",
    "page_views": f"int({_IS_PAGE_VIEW})",
    "key_events": "int(is_key_event IS TRUE)",
    "ad_cost": "coalesce(ad_cost, 0)",
    "total_revenue": "coalesce(revenue, 0)",
}
_ITEM_MEASURES = {
    **{
        measure: f"IF(event_name = '{event}', coalesce(item.quantity, 1), 0)"
        for measure, event in (
            ("items_viewed", "view_item"),
            ("items_added_to_cart", "add_to_cart"),
            ("items_purchased", "purchase"),
            ("items_viewed_in_promotion", "view_promotion"),
            ("items_clicked_in_promotion", "select_promotion"),
        )
    },
    "item_revenue": "IF(event_name = 'purchase', coalesce(item.price, 0) * coalesce(item.quantity, 1), 0)",
}
_DURATION = "(unix_micros(ended_at) - unix_micros(started_at)) / 1e6"
_IS_NEW = f"{utc_date('started_at')} = {utc_date('first_seen_at')}"
_SESSION_MEASURES = {
    "sessions": "1",
    "engaged_sessions": f"int({_DURATION} >= 10 OR page_views >= 2 OR key_events > 0)",
    "new_user_sessions": f"int({_IS_NEW})",
    "session_seconds": _DURATION,
}

# Non-additive metrics. User counts are computed over one row per group and visitor.
_RATIOS = {
    "engagement_rate": "sum(engaged_sessions) / sum(sessions)",
    "bounce_rate": "(sum(sessions) - sum(engaged_sessions)) / sum(sessions)",
    "average_session_duration": "sum(session_seconds) / sum(sessions)",
}
_USER_COUNTS = {
    "active_users": "count(visitor_id)",
    "new_users": "count_if(new_user_sessions > 0)",
}

_MEASURES = (*_EVENT_MEASURES, *_ITEM_MEASURES, *_SESSION_MEASURES)
METRICS = {**{name: f"sum({name})" for name in _MEASURES}, **_RATIOS, **_USER_COUNTS}
DIMENSIONS = tuple(
    dict.fromkeys((*EVENT_DIMENSIONS, *_ITEM_DIMENSIONS, *_SESSION_DIMENSIONS))
)


@dataclass(frozen=True)
class Report:
    """A report request. Every report is also grouped by ``property_id``.

    Both dates are inclusive. ``dimension_filter`` is a SQL predicate on any dimensions, applied before
    aggregation; ``metric_filter`` is a SQL predicate on the report's metrics, applied after aggregation.
    """

    dimensions: Sequence[str]
    metrics: Sequence[str]
    start_date: date | None = None
    end_date: date | None = None
    dimension_filter: str = "TRUE"
    metric_filter: str = "TRUE"

    def __post_init__(self) -> None:
        if unknown := sorted({*self.dimensions} - {*DIMENSIONS}) + sorted(
            {*self.metrics} - {*METRICS}
        ):
            raise ValueError(f"Unknown dimensions or metrics: {', '.join(unknown)}")
        if len(self.dimensions) > MAX_DIMENSIONS:
            raise ValueError(f"A report takes at most {MAX_DIMENSIONS} dimensions")
        if not 1 <= len(self.metrics) <= MAX_METRICS:
            raise ValueError(f"A report takes 1 to {MAX_METRICS} metrics")


def _build_daily_report(dimensions: str, metrics: str) -> Report:
    return Report(("report_date", *dimensions.split()), tuple(metrics.split()))


# Standard daily reports, defined by their dimensions and metrics.
PRESETS = {
    "traffic_by_country": _build_daily_report(
        "country", "sessions active_users page_views"
    ),
    "user_acquisition": _build_daily_report(
        "traffic_source traffic_medium",
        "sessions active_users new_users engagement_rate",
    ),
    "events_summary": _build_daily_report("event_name", "event_count active_users"),
    "page_performance": _build_daily_report(
        "page_path page_title", "page_views average_session_duration bounce_rate"
    ),
    "device_breakdown": _build_daily_report(
        "device_category browser", "sessions active_users engagement_rate"
    ),
    "landing_page_performance": _build_daily_report(
        "landing_page", "sessions active_users new_users key_events total_revenue"
    ),
    "ecommerce_purchases": _build_daily_report(
        "item_name item_id",
        "items_viewed items_added_to_cart items_purchased item_revenue",
    ),
    "purchase_journey": _build_daily_report("event_name", "active_users event_count"),
    "checkout_journey": _build_daily_report("event_name", "active_users event_count"),
    "promotions_performance": _build_daily_report(
        "promotion_name",
        "items_viewed_in_promotion items_clicked_in_promotion item_revenue",
    ),
    "user_retention": _build_daily_report(
        "new_vs_returning", "sessions active_users engagement_rate"
    ),
    "demographic_details": _build_daily_report(
        "user_language country", "active_users new_users engaged_sessions"
    ),
    "audience_performance": _build_daily_report(
        "audience_name", "sessions active_users key_events"
    ),
    "tech_details": _build_daily_report(
        "browser operating_system", "sessions active_users engagement_rate"
    ),
    "advertising_channels": _build_daily_report(
        "channel_group", "key_events ad_cost total_revenue"
    ),
}


def run_report(events: DataFrame, report: Report) -> DataFrame:
    facts_df = _build_facts(events, report, report.dimensions, report.metrics)
    return _aggregate_metrics(facts_df, report.dimensions, report.metrics).filter(
        report.metric_filter
    )


def run_preset_report(events: DataFrame, name: str, **overrides: object) -> DataFrame:
    """Run a report from ``PRESETS``; keyword arguments override its fields."""
    return run_report(events, replace(PRESETS[name], **overrides))


def run_combined_presets(events: DataFrame, *preset_names: str) -> DataFrame:
    """Run several presets of the same grain in a single pass, labelled by a ``report`` column.

    Each report includes the metrics of all the presets, with '(all)' for dimensions it does not group by.
    """
    reports = {name: PRESETS[name] for name in preset_names}
    dimensions = list(
        dict.fromkeys(name for report in reports.values() for name in report.dimensions)
    )
    metrics = list(
        dict.fromkeys(name for report in reports.values() for name in report.metrics)
    )
    grouping_structs = ", ".join(
        struct_of(
            {
                "report": literal(label),
                **{
                    name: name if name in report.dimensions else ALL
                    for name in dimensions
                },
            }
        )
        for label, report in reports.items()
    )
    facts_df = _build_facts(events, reports[preset_names[0]], dimensions, metrics)
    labelled_df = facts_df.selectExpr(
        f"* EXCEPT ({', '.join(dimensions)})", f"inline(array({grouping_structs}))"
    )
    return _aggregate_metrics(labelled_df, ["report", *dimensions], metrics)


def estimate_active_users(events: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count events and estimate distinct visitors per property, ``period`` and country.

    Period and country also get '(all)' rollups. Theta sketches are built once per day and country, then merged.
    Counts are exact up to ``2 ** log2_entries`` visitors; beyond that the default has a standard error of 0.8%.
    """
    facts_df = _build_event_facts(
        events.filter("visitor_id IS NOT NULL"), {"report_date", "country"}
    )
    daily_df = aggregate(
        facts_df,
        ["property_id", "report_date", "country"],
        events="count(*)",
        visitors=f"theta_sketch_agg(visitor_id, {log2_entries})",
    )
    rollup_df = with_columns(
        daily_df, period=f"explode(array(string(report_date), {ALL}))"
    )
    return aggregate(
        with_columns(
            rollup_df, country=f"explode(array_distinct(array(country, {ALL})))"
        ),
        ["property_id", "period", "country"],
        event_count="sum(events)",
        active_users=f"theta_sketch_estimate(theta_union_agg(visitors, {log2_entries}))",
    )


def _build_facts(
    events: DataFrame, report: Report, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Build filtered fact rows at the first compatible grain, with only the required dimensions and measures."""
    required_fields = {
        "report_date",
        *dimensions,
        *_get_required_measures(metrics),
        *_find_referenced_names(report.dimension_filter, DIMENSIONS),
    }
    builder = next(
        (
            builder
            for builder, supported_fields in _GRAINS.items()
            if required_fields <= supported_fields
        ),
        None,
    )
    if builder is None:
        raise ValueError(
            f"These cannot be combined in one report: {', '.join(sorted(required_fields))}"
        )
    if builder in (_build_event_facts, _build_item_facts):
        # Push the date filter down only for these grains: sessions and first visits depend on earlier events.
        events = events.filter(
            _date_range_condition(
                "event_time", report, lambda day: datetime.combine(day, time())
            )
        )
    return (
        builder(events, required_fields)
        .filter(_date_range_condition("report_date", report, lambda day: day))
        .filter(report.dimension_filter)
    )


def _date_range_condition(
    column: str, report: Report, start_of_day: Callable[[date], date]
) -> str:
    conditions = []
    if report.start_date:
        conditions.append(f"{column} >= {literal(start_of_day(report.start_date))}")
    if report.end_date:
        conditions.append(
            f"{column} < {literal(start_of_day(report.end_date + timedelta(days=1)))}"
        )
    return all_of(conditions)


def _aggregate_metrics(
    facts_df: DataFrame, dimensions: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Aggregate metrics by property and dimensions, counting distinct visitors in two stages to avoid skew."""
    group_keys = ["property_id", *dimensions]
    if any(metric in _USER_COUNTS for metric in metrics):
        subtotals = {
            measure: f"sum({measure})" for measure in _get_required_measures(metrics)
        }
        facts_df = aggregate(
            facts_df, [*group_keys, "visitor_id"], _rows="count(*)", **subtotals
        )
    return aggregate(
        facts_df, group_keys, **{metric: METRICS[metric] for metric in metrics}
    )


def _get_required_measures(metrics: Sequence[str]) -> list[str]:
    return _find_referenced_names(
        " ".join(METRICS[metric] for metric in metrics), _MEASURES
    )


def _find_referenced_names(expression: str, names: Sequence[str]) -> list[str]:
    tokens = set(re.findall(r"\w+", re.sub(r"'[^']*'", "", expression)))
    return [name for name in names if name in tokens]


def _select_definitions(
    wanted: Collection[str], *definitions: Mapping[str, str]
) -> dict[str, str]:
    return {
        name: expr
        for mapping in definitions
        for name, expr in mapping.items()
        if name in wanted
    }


def _build_event_facts(
    events: DataFrame, wanted: Collection[str], **extra: str
) -> DataFrame:
    """Build deduplicated event facts. Replays are exact duplicates, so only the required columns need shuffling."""
    columns = _select_definitions(wanted, EVENT_DIMENSIONS, _EVENT_MEASURES) | extra
    timestamped_df = events.filter("event_time IS NOT NULL")
    return project(
        timestamped_df, "event_no", "property_id", "visitor_id", **columns
    ).distinct()


def _build_item_facts(events: DataFrame, wanted: Collection[str]) -> DataFrame:
    item_events_df = _build_event_facts(
        events.filter("array_size(item_list) > 0"),
        {*wanted, "event_name"},
        items="item_list",
    )
    items_df = with_columns(item_events_df, item="explode(array_compact(items))")
    return with_columns(
        items_df, **_select_definitions(wanted, _ITEM_DIMENSIONS, _ITEM_MEASURES)
    )


def _build_session_facts(events: DataFrame, wanted: Collection[str]) -> DataFrame:
    first_event_fields = {
        name: name
        for name in _select_definitions(wanted, _VISIT_DIMENSIONS)
        if name != "report_date"
    }
    sum_exprs = {
        name: name
        for name in _select_definitions(
            {*wanted, "page_views", "key_events"}, _EVENT_MEASURES
        )
    }
    extra_columns = {"event_time": "event_time"}
    min_exprs = {}
    if "audience_name" in wanted:
        extra_columns["audiences"] = first_event_fields["audiences"] = "audiences"
    if "landing_page" in wanted:
        extra_columns["viewed_path"] = f"IF({_IS_PAGE_VIEW}, page_path, NULL)"
        min_exprs["landing"] = (
            "IF(page_views = 1, (event_time, event_no, viewed_path), NULL)"
        )
    if first_event_fields:
        min_exprs["opening"] = struct_of(
            {"event_time": "event_time", "event_no": "event_no", **first_event_fields}
        )

    visitor_events_df = _build_event_facts(
        events.filter("visitor_id IS NOT NULL"),
        {*first_event_fields, *sum_exprs},
        **extra_columns,
    )
    sessions_df = sessionize(
        visitor_events_df,
        ["property_id", "visitor_id"],
        "event_time",
        SESSION_GAP,
        min_exprs,
        sum_exprs,
    )
    derived_columns = {
        **{name: f"opening.{name}" for name in first_event_fields},
        "report_date": utc_date("started_at"),
        "landing_page": f"coalesce(landing.viewed_path, {NOT_SET})",
        "new_vs_returning": f"IF({_IS_NEW}, 'new', 'returning')",
    }
    sessions_df = with_columns(
        sessions_df, **_select_definitions(wanted, derived_columns, _SESSION_MEASURES)
    )
    if "audience_name" in wanted:
        sessions_df = with_columns(
            sessions_df,
            audience_name="explode_outer(array_distinct(array_compact(opening.audiences)))",
        )
        sessions_df = with_columns(sessions_df, **_labels("audience_name"))
    return sessions_df


def _build_page_facts(events: DataFrame, wanted: Collection[str]) -> DataFrame:
    """Build one fact row per session and viewed page."""
    visitor_keys = ["property_id", "visitor_id"]
    page_columns = list(_select_definitions(wanted, _PAGE_DIMENSIONS))
    session_columns = sorted({*wanted} - {*page_columns, "page_views"})
    session_buckets_df = project(
        _build_session_facts(events, session_columns),
        *visitor_keys,
        "started_at",
        *session_columns,
        slot="explode(slots)",
    )
    page_views_df = _build_event_facts(
        events.filter(_IS_PAGE_VIEW),
        page_columns,
        slot=time_bucket("event_time", SESSION_GAP),
    )
    session_views_df = lookup_join(
        page_views_df, session_buckets_df, [*visitor_keys, "slot"], "inner"
    )
    return aggregate(
        session_views_df,
        [*visitor_keys, "started_at", *session_columns, *page_columns],
        page_views="count(*)",
    )


_GRAINS = {
    _build_event_facts: {*EVENT_DIMENSIONS, *_EVENT_MEASURES},
    _build_item_facts: {*EVENT_DIMENSIONS, *_ITEM_DIMENSIONS, *_ITEM_MEASURES},
    _build_session_facts: {*_SESSION_DIMENSIONS, *_EVENT_MEASURES, *_SESSION_MEASURES},
    _build_page_facts: {
        *_SESSION_DIMENSIONS,
        *_PAGE_DIMENSIONS,
        "page_views",
        *_SESSION_MEASURES,
    },
}
