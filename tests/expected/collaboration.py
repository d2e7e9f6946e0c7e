import re
from collections import defaultdict

from tests.expected.values import (
    at,
    read_page_bodies,
    parse_integer,
    entries,
    instant,
    join_values,
    length,
    read_page_records,
    long,
    read_payloads,
    split_scope,
    from_epoch,
    latest_by_key,
    text,
)


def issues(landing):
    rows = []
    for feed in ("code_issues", "code_pulls", "code_comments"):
        for page, _, r in read_page_records(landing, feed):
            labels = (
                None
                if at(r, "labels") is None
                else join_values([at(label, "name") for label in r["labels"]])
            )
            fields = (
                long(r, "number"),
                text(r, "title"),
                text(r, "state"),
                text(r, "user", "login"),
                labels,
            )
            timestamps = instant(r, "created_at"), instant(r, "updated_at")
            rows.append(
                (
                    feed,
                    long(r, "id"),
                    *split_scope(page["scope_id"], 2),
                    *fields,
                    text(r, "body"),
                    *timestamps,
                )
            )
    return latest_by_key(rows, lambda row: row[:2], lambda row: row[-1]).values()


def commits(landing):
    for page, position, r in read_page_records(landing, "code_commits"):
        row = [
            page["page_no"],
            position,
            *split_scope(page["scope_id"], 2),
            text(r, "sha"),
            text(r, "commit", "message"),
        ]
        for person in (at(r, "commit", "author"), at(r, "commit", "committer")):
            row += text(person, "name"), text(person, "email"), instant(person, "date")
        yield *row, text(r, "author", "login")


def reviews(landing):
    pull_keys = {
        f"{page['scope_id']}/{long(r, 'number')}"
        for page, _, r in read_page_records(landing, "code_pulls")
    }
    for page, position, r in read_page_records(landing, "code_reviews"):
        if page["scope_id"] in pull_keys:
            owner, repo, pull_number = split_scope(page["scope_id"], 3)
            fields = (
                text(r, "user", "login"),
                text(r, "state"),
                text(r, "body"),
                instant(r, "submitted_at"),
            )
            yield page["page_no"], position, owner, repo, int(pull_number), long(
                r, "id"
            ), *fields


def _active_messages(landing) -> dict:
    added_keys, deletions = set(), defaultdict(list)
    for row, entry in read_payloads(landing, "mail_history"):
        added_keys |= {
            (row["scope_id"], text(change, "message", "id"))
            for change in entries(entry, "messagesAdded")
        }
        for change in (
            entries(entry, "messagesDeleted")
            if parse_integer(entry, "id") is not None
            else ()
        ):
            deletions[row["scope_id"], text(change, "message", "id")].append(
                parse_integer(entry, "id")
            )
    versions = []
    for row, r in read_payloads(landing, "mail_first_load", "mail_messages"):
        key = row["scope_id"], text(r, "id")
        if (
            key in added_keys
            if row["feed"] == "mail_messages"
            else not {"SPAM", "TRASH"} & {*entries(r, "labelIds")}
        ):
            versions.append((key, r))
    latest = latest_by_key(
        versions, lambda pair: pair[0], lambda pair: parse_integer(pair[1], "historyId")
    ).values()
    return {
        key: r
        for key, r in latest
        if min(deletions[key], default=-1) < parse_integer(r, "historyId")
    }


def mail_messages(landing):
    for key, r in _active_messages(landing).items():
        yield (
            *(
                *key,
                text(r, "threadId"),
                parse_integer(r, "historyId"),
                from_epoch(parse_integer(r, "internalDate"), 1000),
            ),
            *(
                join_values(at(r, "labelIds")),
                text(r, "snippet"),
                long(r, "sizeEstimate"),
                length(r, "payload", "headers"),
            ),
        )


def searched_mail(landing):
    versions = [
        ((row["scope_id"], text(r, "id")), r)
        for row, r in read_payloads(landing, "mail_first_load")
    ]
    for key, r in latest_by_key(
        versions, lambda pair: pair[0], lambda pair: parse_integer(pair[1], "historyId")
    ).values():
        headers = {
            (text(h, "name") or "").lower(): text(h, "value")
            for h in entries(r, "payload", "headers")[::-1]
        }
        labels, sent_at = (join_values(at(r, "labelIds")) or "").split("|"), from_epoch(
            parse_integer(r, "internalDate"), 1000
        )
        sender, subject, not_spam_or_trash = (
            headers.get("from"),
            headers.get("subject"),
            not {"SPAM", "TRASH"} & {*labels},
        )
        matches = {
            "inbox": not_spam_or_trash and "INBOX" in labels,
            "recent_unread": not_spam_or_trash
            and "UNREAD" in labels
            and sent_at
            and sent_at > instant("2025-03-02"),
            "sender": not_spam_or_trash
            and re.search("mir", sender or "", re.ASCII | re.IGNORECASE),
            "subject_anywhere": re.search(
                "el", subject or "", re.ASCII | re.IGNORECASE
            ),
        }
        yield from (
            (name, *key, text(r, "threadId"), sent_at, sender, subject)
            for name in matches
            if matches[name]
        )


def mail_threads(landing):
    threads = defaultdict(list)
    for (mailbox, key), r in _active_messages(landing).items():
        threads[mailbox, text(r, "threadId")].append(
            (parse_integer(r, "historyId"), key, text(r, "snippet"))
        )
    return [
        (*thread, len(messages), *max(messages))
        for thread, messages in threads.items()
        if None not in thread
    ]


def mail_labels(landing):
    labels, details = (
        latest_by_key(
            read_payloads(landing, feed),
            lambda pair: (pair[0]["scope_id"], text(pair[1], "id")),
        )
        for feed in ("mail_labels", "mail_label_details")
    )
    for key in labels:
        _, r = details.get(key, labels[key])
        yield *key, key in details, text(r, "name"), text(r, "type"), long(
            r, "messagesTotal"
        ), long(r, "messagesUnread")


def sheet_cells(landing):
    for sheet, (_, body) in latest_by_key(
        read_page_bodies(landing, "sheet_values"), lambda pair: pair[0]["scope_id"]
    ).items():
        for row_index, row in enumerate(entries(body, "values")[1:], start=2):
            for column_index, header in enumerate(entries(body, "values", 0)):
                name = (
                    "_".join(re.findall("[A-Za-z0-9]+", text(header) or ""))
                    or f"_col{column_index}"
                )
                yield sheet, row_index, column_index, name, text(
                    row, column_index
                ) or ""


def documents(landing):
    exports = latest_by_key(
        landing.rows("export_files", "document_texts"), lambda file: file["scope_id"]
    )
    for key, (_, r) in latest_by_key(
        read_payloads(landing, "drive_files"), lambda pair: text(pair[1], "id")
    ).items():
        if (text(r, "mimeType") or "").endswith(".document") and at(
            r, "trashed"
        ) is not True:
            content = at(exports, key, "content")
            yield key, text(r, "name"), instant(r, "modifiedTime"), (
                content.decode() if content else None
            )
