"""Mobile attribution connector for overlapping CSV reports of installs, in-app events and uninstalls."""

from pyspark.sql import DataFrame

from headrace.connectors.decoders import build_listing_table
from headrace.functions.scalars import piece, to_double, text_to_boolean
from headrace.functions.sql import with_columns, if_matches, is_in
from headrace.functions.times import iso_instant
from headrace.operators.reshape import shape
from headrace.plans.spec import SourceTable
from headrace.sources.files import parse_csv_files
from headrace.sources.landing import EXPORT_FILES
from headrace.sources.reader import Reader
from headrace.sources.records import envelope
from headrace.sources.walks import offset_pagination

PAGED = offset_pagination(envelope("data", ""))
APP = "id string, attributes struct<name: string, platform: string, currency: string, time_zone: string>"

# Maps normalized CSV headers to parsing expressions. Unlisted columns are collected in a map column.
COLUMNS = {
    "tracker_id": "tracker_id",
    **{
        name: iso_instant(if_matches(name, r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"))
        for name in ("event_time", "install_time", "attributed_touch_time")
    },
    "event_name": "event_name",
    "event_revenue": to_double("event_revenue"),
    "event_value": "event_value",
    "media_source": "media_source",
    "campaign": "campaign",
    "country_code": "country_code",
    "is_retargeting": text_to_boolean("is_retargeting"),
}


def report_rows(reader: Reader) -> DataFrame:
    """Parse new CSV reports. In-app event keys include the event name, as a device can send several per second."""
    files_df = reader.new(EXPORT_FILES, "attribution_reports")
    files_df = with_columns(
        files_df, app_id=piece("scope_id", 0), report=piece("scope_id", 1)
    )
    for column, option in (("app_id", "app_ids"), ("report", "reports")):
        if allowed_values := reader.values(option):
            files_df = files_df.filter(is_in(column, allowed_values))
    event_key = "IF(endswith(report, 'in_app_events'), event_name, '')"
    parsed_df = parse_csv_files(files_df, COLUMNS, others="other_columns")
    return shape(
        parsed_df,
        "app_id",
        "report",
        event_key=event_key,
        **COLUMNS,
        other_columns="other_columns",
    )


TABLES = {
    "apps": build_listing_table("attribution_apps", PAGED, APP),
    "reports": SourceTable(
        report_rows,
        keys=("app_id", "report", "tracker_id", "event_time", "event_key"),
        cursor="event_time",
        cursor_scope=("app_id", "report"),
        split_by="report",
        options={"app_ids": None, "reports": None},
        scope_options=("app_ids", "reports"),
    ),
}
