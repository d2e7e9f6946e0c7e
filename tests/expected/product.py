import csv
import io

from tests.expected.values import (
    at,
    read_page_bodies,
    to_date,
    parse_integer,
    double,
    entries,
    exact_number,
    flag,
    parse_datetime,
    instant,
    long,
    members,
    parse,
    read_payloads,
    split_scope,
    from_epoch,
    latest_by_key,
    text,
    nulls_first,
)

_EVENT_KEYS = """
    distinct_id $browser $browser_version $city $os $screen_width time $current_url $device_id $initial_referrer
    $initial_referring_domain $lib_version $mp_api_endpoint $mp_api_timestamp_ms $region $screen_height
    mp_country_code mp_lib mp_processing_time_ms mp_sent_by_lib_version""".split()
_PROFILE_KEYS = """
    $name $email $city $os $last_seen $first_name $last_name $created $phone $region $country_code $timezone
    $browser""".split()


def attribution_rows(landing):
    rows = []
    for file in landing.rows("export_files", "attribution_reports"):
        app, report = split_scope(file["scope_id"], 2)
        for csv_row in csv.DictReader(
            io.StringIO((file["content"] or b"").decode("utf-8-sig"), newline="")
        ):
            get_field = {
                name.lower().replace(" ", "_"): value or None
                for name, value in csv_row.items()
                if name
            }.get
            event_key = (
                get_field("event_name")
                if (report or "").endswith("in_app_events")
                else ""
            )
            key = (
                app,
                report,
                get_field("tracker_id"),
                parse_datetime(get_field("event_time"), "%Y-%m-%d %H:%M:%S"),
                event_key,
            )
            text_fields = map(
                get_field, ("event_value", "media_source", "campaign", "country_code")
            )
            rows.append(
                (
                    *key,
                    get_field("event_name"),
                    double(get_field("event_revenue")),
                    *text_fields,
                    flag(get_field("is_retargeting")),
                )
            )
    return latest_by_key(rows, lambda row: row[:5]).values()


def _custom_properties(properties, standard_keys):
    return ";".join(
        f"{key}={text(properties[key]) or ''}"
        for key in sorted(properties)
        if key not in standard_keys
    )


def events(landing):
    rows = []
    for file in landing.rows("export_files", "product_events"):
        for r in map(parse, (file["content"] or b"").decode().split("\n")):
            properties = members(r, "properties")
            event_fields = (
                text(properties, "$insert_id"),
                text(r, "event"),
                from_epoch(exact_number(properties, "time"), 10**6),
            )
            browser = text(properties, "$browser"), long(properties, "$browser_version")
            device = (
                text(properties, "$city"),
                text(properties, "$os"),
                long(properties, "$screen_width"),
            )
            rows.append(
                (
                    *event_fields,
                    text(properties, "distinct_id"),
                    *browser,
                    *device,
                    _custom_properties(properties, _EVENT_KEYS),
                )
            )
    return latest_by_key(rows, lambda row: row[0], lambda row: row[2]).values()


def profiles(landing):
    rows = []
    for _, r in read_payloads(landing, "product_profiles"):
        properties = members(r, "$properties")
        text_fields = (
            text(properties, key) for key in ("$name", "$email", "$city", "$os")
        )
        rows.append(
            (
                text(r, "$distinct_id"),
                instant(properties, "$last_seen"),
                *text_fields,
                _custom_properties(properties, _PROFILE_KEYS),
            )
        )
    return latest_by_key(
        rows, lambda row: row[0], lambda row: nulls_first(row[1])
    ).values()


def cohort_members(landing):
    names = {
        str(parse_integer(r, "id")): text(r, "name")
        for _, r in read_payloads(landing, "product_cohorts")
        if parse_integer(r, "id")
    }
    return {
        (int(row["scope_id"]), text(r, "$distinct_id"), names[row["scope_id"]])
        for row, r in read_payloads(landing, "product_cohort_members")
        if row["scope_id"] in names and text(r, "$distinct_id")
    }


def web_report_days(landing):
    rows = []
    for page, body in read_page_bodies(landing, "web_report"):
        for r in entries(body, "rows"):
            dimensions, metrics = (
                {
                    at(header, "name"): text(value, "value")
                    for header, value in zip(
                        entries(body, f"{kind}Headers"), entries(r, f"{kind}Values")
                    )
                }
                for kind in ("dimension", "metric")
            )
            key = (
                page["scope_id"],
                to_date(parse_datetime(dimensions.get("date"), "%Y%m%d")),
                dimensions.get("country"),
            )
            integer_metrics = parse_integer(metrics, "activeUsers"), parse_integer(
                metrics, "loadTime"
            )
            rows.append(
                (
                    *key,
                    *integer_metrics,
                    double(metrics, "engagementRate"),
                    double(metrics, "totalRevenue"),
                )
            )
    return latest_by_key(rows, lambda row: row[:3]).values()
