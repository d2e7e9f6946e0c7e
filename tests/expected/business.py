from tests.expected.values import (
    at,
    round_to_cents,
    to_date,
    double,
    entries,
    flag,
    instant,
    join_values,
    read_page_records,
    long,
    latest_by_key,
    text,
    parse_wrapped_millis,
)


def _records(landing, feed, *path):
    return [record for _, _, record in read_page_records(landing, feed, *path)]


def leads(landing):
    deletions = latest_by_key(
        _records(landing, "sales_deleted_leads", "data"),
        lambda r: text(r, "id"),
        lambda r: instant(r, "deleted_time"),
    )
    versions = _records(landing, "sales_leads", "data")
    for key, r in latest_by_key(
        versions, lambda r: text(r, "id"), lambda r: instant(r, "Modified_Time")
    ).items():
        if key not in deletions or instant(deletions[key], "deleted_time") < instant(
            r, "Modified_Time"
        ):
            yield (
                *(
                    key,
                    instant(r, "Modified_Time"),
                    text(r, "Last_Name"),
                    text(r, "Email"),
                    text(r, "Lead_Status"),
                ),
                *(
                    double(r, "Annual_Revenue"),
                    long(r, "No_of_Employees"),
                    flag(r, "Converted"),
                ),
                *(
                    text(r, "Owner", "id"),
                    text(r, "Owner", "name"),
                    join_values(at(r, "Interests")),
                    text(r, "Grade"),
                ),
            )


def campaign_leads(landing):
    campaign_ids = {
        text(record, "id") for record in _records(landing, "sales_campaigns", "data")
    }
    memberships = [
        (page["scope_id"], r)
        for page, _, r in read_page_records(landing, "sales_campaign_leads", "data")
    ]
    for (campaign_id, lead_id), (_, r) in latest_by_key(
        memberships, lambda pair: (pair[0], text(pair[1], "id"))
    ).items():
        if campaign_id in campaign_ids:
            yield campaign_id, lead_id, f"{campaign_id}_{lead_id}", "Campaigns", text(
                r, "Email"
            ), text(r, "Lead_Status")


def pay(landing):
    def get_key(r):
        return (
            text(r, "userId"),
            text(r, "payComponent"),
            to_date(parse_wrapped_millis(r, "startDate")),
            long(r, "seqNumber"),
        )

    def get_modified_at(r):
        return parse_wrapped_millis(r, "lastModifiedDateTime")

    for key, r in latest_by_key(
        _records(landing, "hr_pay", "d"), get_key, get_modified_at
    ).items():
        yield (
            *(
                *key,
                get_modified_at(r),
                to_date(parse_wrapped_millis(r, "endDate")),
                round_to_cents(at(r, "payValue"), 18),
            ),
            *(
                text(r, "currencyCode"),
                flag(r, "isTarget"),
                text(r, "employmentNav", "department"),
            ),
            to_date(parse_wrapped_millis(r, "employmentNav", "hireDate")),
        )


def ratings(landing):
    return {
        (
            *(
                long(r, "feedbackId"),
                text(r, "employeeId"),
                double(r, "rating"),
                text(r, "ratingLabel"),
            ),
            to_date(parse_wrapped_millis(r, "validFrom")),
        )
        for r in _records(landing, "hr_ratings", "d")
    }


def tickets(landing):
    versions = _records(landing, "helpdesk_tickets", "tickets")
    for key, r in latest_by_key(
        versions, lambda r: long(r, "id"), lambda r: instant(r, "updated_at")
    ).items():
        yield (
            *(
                key,
                instant(r, "updated_at"),
                instant(r, "created_at"),
                text(r, "subject"),
                text(r, "status"),
            ),
            *(
                text(r, "priority"),
                long(r, "requester_id"),
                text(r, "via", "channel"),
                join_values(at(r, "tags")),
            ),
        )


def ticket_comments(landing):
    rows = []
    for event in _records(landing, "helpdesk_events", "ticket_events"):
        for child in entries(event, "child_events"):
            if at(child, "event_type") == "Comment":
                merged = event | child
                comment_fields = (
                    long(child, "author_id"),
                    flag(child, "public"),
                    text(child, "body"),
                )
                rows.append(
                    (
                        long(merged, "id"),
                        long(event, "id"),
                        long(merged, "ticket_id"),
                        instant(merged, "created_at"),
                        *comment_fields,
                    )
                )
    return latest_by_key(rows, lambda row: row[0]).values()
