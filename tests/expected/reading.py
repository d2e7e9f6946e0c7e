from tests.expected.values import compact, instant, read_page_records, text

_LIST_PATHS = {
    "code_": (),
    "hr_": ("d",),
    "sales_": ("data",),
    "helpdesk_tickets": ("tickets",),
    "helpdesk_events": ("ticket_events",),
    "survey_contacts": ("result", "elements"),
    "web_report": ("rows",),
}


def page_records(landing):
    for feed in {page["feed"] for page in landing.rows("api_pages")}:
        path = _LIST_PATHS.get(feed, _LIST_PATHS.get(feed.split("_")[0] + "_"))
        for page, position, r in (
            () if path is None else read_page_records(landing, feed, *path)
        ):
            yield page["page_no"], position, feed, page["scope_id"], text(r, "id"), len(
                r
            ), compact(r)


def tombstones(landing):
    deletions = {
        (
            f"crm_{row['object_type']}",
            row["record_id"],
            row["archived_at"] or row["updated_at"],
        )
        for row in landing.rows("crm_changes")
        if row["archived"]
    }
    deletions |= {
        ("chat_messages", r["message_id"], r["fetched_at"])
        for r in landing.rows("chat_messages")
        if r["removed"]
    }
    for _, _, r in read_page_records(landing, "sales_deleted_leads", "data"):
        deletions.add(("sales_leads", text(r, "id"), instant(r, "deleted_time")))
    return [tombstone for tombstone in deletions if None not in tombstone]
