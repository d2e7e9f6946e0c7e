"""Translate mail search options into a SQL predicate on the typed messages of a mailbox's initial load."""

import re
from datetime import UTC, datetime, timedelta

from headrace.functions.sql import all_of, contains_text, literal
from headrace.sources.reader import Options, parse_comma_list, iso_time

SEARCH_OPTIONS = {
    "label_ids": None,
    "q": None,
    "include_spam_trash": "false",
    "run_time": None,
}

_TERM_PATTERN = re.compile(r'(-?)(?:(\w+):)?(?:"([^"]*)"|(\S+))')
_HEADER_OPERATORS = ("from", "to", "cc", "bcc", "subject")
_DAYS_PER_UNIT = {"h": 1 / 24, "d": 1, "m": 30, "y": 365}


def build_message_filter(options: Options) -> str:
    """Build a SQL predicate for messages that have all ``label_ids`` and match every term in ``q``.

    Spam and trash are excluded unless ``include_spam_trash`` is true.

    Supported terms are ``is:``, ``in:`` and ``label:``; ``from:``, ``to:``, ``cc:``, ``bcc:`` and ``subject:``;
    ``after:`` and ``before:`` with a date; and ``newer_than:`` and ``older_than:`` with an age such as ``7d``,
    relative to ``run_time``. Plain text matches the subject, sender or snippet. Quotes delimit a phrase, and a
    leading minus negates a term.
    """
    run_time = iso_time(options.get("run_time")) or datetime.now(UTC)
    conditions = [
        _has_label(label) for label in parse_comma_list(options.get("label_ids"))
    ]
    for negation, operator, quoted, unquoted in _TERM_PATTERN.findall(
        options.get("q") or ""
    ):
        conditions.append(
            f"({_build_term_condition(operator.lower(), quoted or unquoted, run_time)}) IS {'NOT ' if negation else ''}TRUE"
        )
    if str(options.get("include_spam_trash")).lower() != "true":
        conditions += [f"NOT {_has_label(label)}" for label in ("SPAM", "TRASH")]
    return all_of(conditions)


def get_header(name: str) -> str:
    """Return a SQL expression for the value of the first header matching ``name``, ignoring case."""
    return f"get(filter(payload.headers, header -> lower(header.name) = {literal(name.lower())}), 0).value"


def _has_label(label: str) -> str:
    return f"(array_contains(label_ids, {literal(label)}) IS TRUE)"


def _build_term_condition(operator: str, value: str, run_time: datetime) -> str:
    comparison_op = ">" if operator in ("after", "newer_than") else "<"
    match operator:
        case "":
            return " OR ".join(
                contains_text(text, value)
                for text in (get_header("subject"), get_header("from"), "snippet")
            )
        case "is" if value.lower() == "read":
            return f"NOT {_has_label('UNREAD')}"
        case "is" | "in":
            return _has_label(value.upper())
        case "label":
            return _has_label(value)
        case "after" | "before":
            return f"internal_date {comparison_op} {literal(iso_time(value.replace('/', '-')))}"
        case "newer_than" | "older_than" if (
            value[:-1].isdigit() and value[-1] in _DAYS_PER_UNIT
        ):
            age = timedelta(days=int(value[:-1]) * _DAYS_PER_UNIT[value[-1]])
            return f"internal_date {comparison_op} {literal(run_time - age)}"
        case _ if operator in _HEADER_OPERATORS:
            return contains_text(get_header(operator), value)
    raise ValueError(f"Unknown search term: {operator}:{value}")
