"""A product analytics service: JSON-lines event exports, user profiles and cohorts.

Events and profiles have a bag of properties. The standard ones become typed columns; the rest go to a map.
"""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, REJECTION_REASON
from headrace.functions.casts import Dialect, as_struct, typed_fields
from headrace.functions.scalars import to_integer
from headrace.functions.sql import project
from headrace.functions.times import parse_epoch_seconds
from headrace.functions.variant import RECORD, VERBATIM_RECORD, Json
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import lookup_join
from headrace.operators.reshape import custom_properties, shape
from headrace.plans.spec import Mode, SourceTable
from headrace.sources.files import parse_json_lines
from headrace.sources.landing import API_RECORDS, EXPORT_FILES
from headrace.sources.reader import Reader
from headrace.sources.records import parse_payloads, reject_unless

# The standard properties. Their keys have a leading '$', except those in _UNPREFIXED.
EVENT_PROPERTIES = """
    time bigint, distinct_id string, browser string, browser_version bigint, city string, current_url string,
    device_id string, initial_referrer string, initial_referring_domain string, lib_version string,
    mp_api_endpoint string, mp_api_timestamp_ms bigint, os string, region string, screen_height bigint,
    screen_width bigint, mp_country_code string, mp_lib string, mp_processing_time_ms bigint,
    mp_sent_by_lib_version string"""
PROFILE_PROPERTIES = """
    last_seen timestamp, name string, first_name string, last_name string, email string, phone string,
    created timestamp, city string, region string, country_code string, timezone string, os string,
    browser string"""

_UNPREFIXED = (
    "time",
    "distinct_id",
    "mp_country_code",
    "mp_lib",
    "mp_processing_time_ms",
    "mp_sent_by_lib_version",
)
_DIALECT = Dialect(key=lambda name: name if name in _UNPREFIXED else f"${name}")


def _split_properties(bag: Json, standard: str) -> dict[str, str]:
    keys = [_DIALECT.key(name) for name in as_struct(standard).names]
    return {
        **typed_fields(bag, standard, _DIALECT),
        "custom_properties": custom_properties(bag, keys),
    }


def events(reader: Reader) -> DataFrame:
    bag = VERBATIM_RECORD["properties"]
    return shape(
        parse_json_lines(reader.new(EXPORT_FILES, "product_events"), VERBATIM_RECORD),
        insert_id=bag["$insert_id"].text,
        event=VERBATIM_RECORD["event"].text,
        event_time=parse_epoch_seconds(bag["time"].text),
        **_split_properties(bag, EVENT_PROPERTIES),
    ).drop("time")


def profiles(reader: Reader) -> DataFrame:
    return shape(
        parse_payloads(reader.new(API_RECORDS, "product_profiles"), VERBATIM_RECORD),
        distinct_id=VERBATIM_RECORD["$distinct_id"].text,
        **_split_properties(VERBATIM_RECORD["$properties"], PROFILE_PROPERTIES),
    )


def cohorts(reader: Reader) -> DataFrame:
    return shape(
        parse_payloads(reader.new(API_RECORDS, "product_cohorts")),
        id=f"nullif({to_integer(RECORD['id'].text)}, 0)",
        **typed_fields(
            RECORD, "name string, description string, count bigint, created timestamp"
        ),
    )


def cohort_members(reader: Reader) -> DataFrame:
    listed = get_latest_records(
        cohorts(reader).filter(f"{REJECTION_REASON} IS NULL"), ["id"], [ARRIVAL_ORDER]
    )
    members = shape(
        parse_payloads(reader.new(API_RECORDS, "product_cohort_members")),
        "scope_id",
        distinct_id=f"nullif({RECORD['$distinct_id'].text}, '')",
    )
    named = lookup_join(
        members,
        project(listed, scope_id="string(id)", cohort_id="id", cohort_name="name"),
        ["scope_id"],
    )
    checked = reject_unless(named, "cohort_id IS NOT NULL", "unlisted_parent")
    return shape(checked, "cohort_id", "distinct_id", "cohort_name")


TABLES = {
    "events": SourceTable(events, keys=("insert_id",), cursor="event_time"),
    # Profiles that were never seen have no cursor value. They load all the same, ranking below dated ones.
    "profiles": SourceTable(
        profiles, keys=("distinct_id",), cursor="last_seen", required=("distinct_id",)
    ),
    "cohorts": SourceTable(cohorts, keys=("id",), mode=Mode.SNAPSHOT),
    "cohort_members": SourceTable(
        cohort_members, ("cohort_id", "distinct_id"), mode=Mode.SNAPSHOT, streams=False
    ),
}
