"""Web analytics connector: raw site events, and report pages whose row values match their headers by position."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER
from headrace.functions.casts import map_of
from headrace.functions.names import camel_case
from headrace.functions.scalars import to_double, to_integer
from headrace.functions.sql import (
    aggregate,
    with_columns,
    is_in,
    literal,
    project,
    struct_of,
)
from headrace.functions.times import parse_compact_date
from headrace.functions.variant import RECORD
from headrace.operators.reshape import shape
from headrace.plans.restating import restating
from headrace.plans.spec import Mode, SourceTable
from headrace.reports.web import EVENT_DIMENSIONS, PRESETS
from headrace.sources.landing import API_PAGES, WEB_EVENTS
from headrace.sources.reader import Reader
from headrace.sources.records import explode_child_records, parse_page_bodies

# Metric header types whose values are integers.
INTEGER_METRIC_TYPES = ("TYPE_INTEGER", "TYPE_MILLISECONDS")

# Header name overrides for dimensions whose header is not the camelCase column name.
_HEADERS = {
    "report_date": "date",
    "traffic_source": "sessionSource",
    "traffic_medium": "sessionMedium",
    "channel_group": "defaultChannelGroup",
    "user_language": "language",
    "promotion_name": "itemPromotionName",
}


def decode_report_pages(pages: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Explode report pages into rows, matching each row's values to the headers of its own page.

    Each requested dimension becomes a column. ``metrics`` maps every metric on the page to a struct of its value as
    an integer (``whole``) and as a double (``number``). Both are null if an integer metric has a non-integer value.
    """
    bodies_df = shape(
        parse_page_bodies(pages),
        "record",
        property_id="scope_id",
        _dimensions=RECORD["dimensionHeaders"].texts_of("name"),
        _metrics=RECORD["metricHeaders"].texts_of("name"),
        _types=RECORD["metricHeaders"].texts_of("type"),
    )
    rows_df = with_columns(
        explode_child_records(bodies_df, RECORD["rows"], "position"),
        _labels=RECORD["dimensionValues"].texts_of("value"),
        _figures=RECORD["metricValues"].texts_of("value"),
    )
    columns = {name: _extract_dimension(name) for name in dimensions}
    raw_value = "get(_figures, at)"
    number = f"IF({is_in('get(_types, at)', INTEGER_METRIC_TYPES)}, {to_integer(raw_value)}, {to_double(raw_value)})"
    metric = struct_of(
        {
            "key": "name",
            "value": struct_of({"whole": to_integer(raw_value), "number": number}),
        }
    )
    return shape(
        rows_df,
        "property_id",
        **columns,
        metrics=map_of(f"transform(_metrics, (name, at) -> {metric})"),
    )


def _extract_dimension(name: str) -> str:
    header = literal(_HEADERS.get(name, camel_case(name)))
    raw_value = f"get(_labels, int(array_position(_dimensions, {header})) - 1)"
    return parse_compact_date(raw_value) if name == "report_date" else raw_value


def build_report_table(feed: str, dimensions: Sequence[str]) -> SourceTable:
    """Build a report table covering all properties.

    Reports with a date dimension are upserted as days are restated; the others are overwritten as snapshots.
    """
    is_daily = "report_date" in dimensions
    return SourceTable(
        lambda reader: decode_report_pages(reader.new(API_PAGES, feed), dimensions),
        keys=("property_id", *dimensions),
        cursor="report_date" if is_daily else None,
        mode=Mode.CDC if is_daily else Mode.SNAPSHOT,
        cursor_scope=("property_id",),
    )


_EVENT_ARRIVAL_ORDER = {ARRIVAL_ORDER: "array(event_no)"}
_SUMMARY_KEYS = ("property_id", "report_date", "event_name")


def _read_dated_events(reader: Reader) -> DataFrame:
    dimensions = {
        name: EVENT_DIMENSIONS[name] for name in ("report_date", "event_name")
    }
    return project(
        reader.new(WEB_EVENTS),
        "event_no",
        "property_id",
        "visitor_id",
        **dimensions,
        **_EVENT_ARRIVAL_ORDER,
    )


def _summarise_events(events: DataFrame) -> DataFrame:
    per_visitor_df = aggregate(
        events.distinct(), [*_SUMMARY_KEYS, "visitor_id"], _events="count(*)"
    )
    return aggregate(
        per_visitor_df,
        _SUMMARY_KEYS,
        event_count="sum(_events)",
        active_users="count(visitor_id)",
    )


TABLES = {
    "events": SourceTable(
        lambda reader: with_columns(reader.new(WEB_EVENTS), **_EVENT_ARRIVAL_ORDER),
        mode=Mode.APPEND,
    ),
    "daily_events": SourceTable(
        _read_dated_events,
        keys=_SUMMARY_KEYS,
        cursor="report_date",
        tie_break=(),
        prepare=restating(_SUMMARY_KEYS, "report_date", _summarise_events),
    ),
    "daily_report": build_report_table("web_report", ("report_date", "country")),
    **{
        name: build_report_table(f"web_report_{name}", report.dimensions)
        for name, report in PRESETS.items()
    },
}
