import re
from collections import defaultdict

from tests.expected.values import (
    at,
    double,
    entries,
    flag,
    instant,
    long,
    parse,
    split_scope,
    latest_by_key,
    text,
)

_LIST_EXTRACTORS = {
    "code": lambda body, name: body,
    "plant": lambda body, name: at(body, "Items"),
    "helpdesk": at,
    "sales": lambda body, name: at(body, "users" if name == "users" else "data"),
    "survey": lambda body, name: at(body, "data"),
    "experience": lambda body, name: at(body, "result", "elements"),
}


def _pages(landing, *feeds):
    """Yield each successful API exchange that contains a record list, adding its records and next-page request."""
    for exchange in landing.rows("api_exchanges", *feeds):
        source, name = exchange["feed"].split("_", 1)
        body = parse(exchange["body"])
        if exchange["http_status"] == 200 and isinstance(
            records := _LIST_EXTRACTORS[source](body, name), list
        ):
            yield {
                **exchange,
                "entries": records,
                "next": _next_request(exchange, source, body, records),
            }


def _next_request(exchange, source, body, records):
    if source == "code":
        links = [
            text(header, "value") or ""
            for header in entries(exchange, "headers")
            if header["name"].lower() == "link"
        ]
        return next(iter(re.findall('<([^>]*)>; rel="next"', ",".join(links))), None)
    if source == "plant":
        page_size = exchange["page_size"]
        return (
            str(int(exchange["request"] or 0) + page_size)
            if len(records) >= page_size
            else None
        )
    if source == "helpdesk":
        return None if flag(body, "end_of_stream") else text(body, "end_time")
    if source == "experience":
        return text(body, "result", "nextPage") or None
    has_more = flag(body, "info", "more_records") or flag(body, "links", "next")
    return str(int(exchange["request"] or 1) + 1) if has_more else None


def _page_chains(landing, *feeds):
    """Yield each sync's key, its pagination chain and whether the chain is complete, ordered by key."""
    syncs = defaultdict(dict)
    for page in _pages(landing, *feeds):
        syncs[page["feed"], page["scope_id"], page["sync_no"]][page["request"]] = page
    for sync_key, responses in sorted(syncs.items()):
        chain, request = {}, None
        while request in responses and request not in chain:
            chain[request] = responses[request]
            request = responses[request]["next"]
        yield sync_key, list(chain.values()), request in chain


def chained_pages(landing):
    for sync_key, chain, is_complete in _page_chains(landing):
        for index, page in enumerate(chain):
            yield *sync_key, index, page["exchange_no"], page["request"], page[
                "next"
            ], len(page["entries"]), is_complete


def listed_keys(landing):
    key_fields = {
        "code_repositories": "id",
        "code_branches": "name",
        "plant_analyses": "WebId",
    }
    rows = defaultdict(dict)
    for (feed, scope, sync_no), chain, is_complete in _page_chains(
        landing, *key_fields
    ):
        if not is_complete:
            continue
        for row in rows[feed, scope].values():
            row[2] = row[2] or sync_no
        apply_case = str.title if feed == "plant_analyses" else str
        for page in chain:
            for r in filter(lambda r: text(r, key_fields[feed]), page["entries"]):
                values = (
                    text(r, apply_case("name")),
                    text(r, apply_case("description")),
                    text(r, "commit", "sha"),
                )
                rows[feed, scope][text(r, key_fields[feed])] = [
                    sync_no,
                    page["exchange_no"],
                    None,
                    *values,
                ]
    return [
        (*scope, key, *row)
        for scope, rows_by_key in rows.items()
        for key, row in rows_by_key.items()
    ]


def _latest_records(landing, feed, read_id, cursor_field) -> dict:
    """Return the latest record for each ID, with its page's scope and its sort key."""
    records = [
        (
            r,
            page["scope_id"],
            instant(r, cursor_field)
            and (instant(r, cursor_field), page["exchange_no"], position),
        )
        for page in _pages(landing, feed)
        for position, r in enumerate(page["entries"])
    ]
    return latest_by_key(
        records, lambda version: read_id(version[0], "id"), lambda version: version[2]
    )


def pull_requests(landing):
    records = [
        (r, page["scope_id"])
        for page in _pages(landing, "code_pulls")
        for r in page["entries"]
    ]
    for state_filter in ("all", "closed"):
        filtered = [
            pair for pair in records if state_filter in ("all", text(pair[0], "state"))
        ]
        latest = latest_by_key(
            filtered,
            lambda pair: long(pair[0], "id"),
            lambda pair: instant(pair[0], "updated_at"),
        )
        for key, (r, scope) in latest.items():
            yield (
                *(
                    state_filter,
                    key,
                    *split_scope(scope, 2),
                    long(r, "number"),
                    text(r, "state"),
                    text(r, "title"),
                ),
                *(
                    flag(r, "draft"),
                    text(r, "user", "login"),
                    text(r, "base", "ref"),
                    text(r, "head", "ref"),
                ),
                *(text(r, "head", "sha"), text(r, "merge_commit_sha")),
                *(
                    instant(r, f"{event}_at")
                    for event in ("created", "updated", "closed", "merged")
                ),
                "|".join(sorted(r)),
            )


def named_tickets(landing):
    tickets, users, organizations = (
        _latest_records(landing, f"helpdesk_{name}", long, "updated_at")
        for name in ("tickets", "users", "organizations")
    )

    def get_id_and_name(r, key, table):
        return long(r, key), (
            text(table[long(r, key)][0], "name") if long(r, key) in table else None
        )

    for key, (r, _, _) in tickets.items():
        yield (
            *(
                key,
                instant(r, "updated_at"),
                text(r, "type"),
                text(r, "status"),
                text(r, "subject"),
            ),
            *(
                instant(r, "due_at"),
                *get_id_and_name(r, "requester_id", users),
                long(r, "submitter_id"),
            ),
            *(
                *get_id_and_name(r, "assignee_id", users),
                *get_id_and_name(r, "organization_id", organizations),
            ),
            *(long(r, "brand_id"), "|".join(sorted(r))),
        )


def line_items(landing):
    rows = []
    for feed, module, subform in (
        ("quotes", "Quotes", "Quoted_Items"),
        ("orders", "Sales_Orders", "Ordered_Items"),
    ):
        parents = _latest_records(
            landing, f"sales_{feed}", text, "Modified_Time"
        ).values()
        for parent, _, _ in sorted(parents, key=lambda version: version[2]):
            for item in entries(parent, subform):
                identifiers = (
                    module,
                    text(item, "id"),
                    text(parent, "id"),
                    long(item, "Sequence_Number"),
                )
                product = text(item, "Product_Name", "id"), text(
                    item, "Product_Name", "name"
                )
                amounts = (
                    double(item, key)
                    for key in (
                        "Quantity",
                        "List_Price",
                        "Discount",
                        "Tax",
                        "Net_Total",
                    )
                )
                rows.append(
                    (*identifiers, *product, *amounts, text(item, "Description"))
                )
    return latest_by_key(rows, lambda row: row[:2]).values()


def sales_users(landing):
    for key, (r, _, sort_key) in _latest_records(
        landing, "sales_users", text, "Modified_Time"
    ).items():
        fields = (
            text(r, "name"),
            text(r, "email"),
            text(r, "status"),
            flag(r, "confirm"),
        )
        yield key, *fields, text(r, "role", "id"), text(r, "role", "name"), sort_key[0]


def outreach(landing):
    for key, (r, survey_id, sort_key) in _latest_records(
        landing, "survey_collectors", text, "date_modified"
    ).items():
        fields = (
            text(r, "type"),
            text(r, "name"),
            text(r, "status"),
            long(r, "response_count"),
        )
        yield "survey_collectors", key, survey_id, sort_key[0], *fields, *[None] * 5
    for key, (r, survey_id, sort_key) in _latest_records(
        landing, "experience_distributions", text, "modifiedDate"
    ).items():
        fields = (
            text(r, "requestType"),
            text(r, "headers", "subject"),
            text(r, "requestStatus"),
            None,
        )
        mailing_fields = [text(r, "recipients", "mailingListId")]
        mailing_fields += [
            long(r, "stats", metric)
            for metric in ("sent", "bounced", "opened", "finished")
        ]
        yield "experience_distributions", key, survey_id, sort_key[
            0
        ], *fields, *mailing_fields
