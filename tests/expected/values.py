"""Pure-Python helpers for parsing, extracting and casting JSON values."""

import json
import math
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

INVALID_JSON = object()
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
FALSE_WORDS = ("false", "f", "no", "n", "0")


class JsonNumber(str):
    """A JSON number stored as its original source text."""


def parse(source):
    try:
        return json.loads(
            source, parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=int
        )
    except (TypeError, ValueError):
        return INVALID_JSON


def compact(value) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(value[key])}" for key in sorted(value))
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, JsonNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def at(value, *steps):
    for step in steps:
        if isinstance(step, int):
            value = (
                value[step] if isinstance(value, list) and step < len(value) else None
            )
        else:
            value = value.get(step) if isinstance(value, dict) else None
    return value


def entries(value, *steps) -> list:
    value = at(value, *steps)
    return value if isinstance(value, list) else []


def members(value, *steps) -> dict:
    value = at(value, *steps)
    return value if isinstance(value, dict) else {}


def length(value, *steps):
    value = at(value, *steps)
    return len(value) if isinstance(value, list) else None


def text(value, *steps):
    value = at(value, *steps)
    if value is None:
        return None
    return str(value) if isinstance(value, str) else compact(value)


def exact_number(value, *steps):
    value = at(value, *steps)
    if isinstance(value, str) and re.fullmatch(
        r" *[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)? *", value, re.ASCII
    ):
        return Decimal(value)
    return None


def double(value, *steps):
    number = exact_number(value, *steps)
    return float(number) if number is not None and math.isfinite(number) else None


def long(value, *steps):
    number = exact_number(value, *steps)
    return int(number) if number is not None and number.copy_abs() < 2**63 else None


def parse_integer(value, *steps):
    return (
        long(value, *steps)
        if re.fullmatch(r" *[-+]?\d+ *", text(value, *steps) or "")
        else None
    )


def round_to_cents(value, precision: int):
    number = exact_number(value)
    if number is None or number.adjusted() > precision:
        return None
    number = number.quantize(Decimal("0.01"), ROUND_HALF_UP, Context(prec=60))
    return number if abs(number) < 10 ** (precision - 2) else None


def flag(value, *steps):
    value = at(value, *steps)
    if isinstance(value, JsonNumber):
        return float(value) != 0
    if isinstance(value, str):
        return value.lower() not in ("", *FALSE_WORDS)
    return value if isinstance(value, bool) else None


def instant(value, *steps):
    raw = text(value, *steps) or ""
    try:
        timestamp = (
            datetime.fromisoformat(raw)
            if re.match(r"\d{4}-\d\d-\d\d($|[T ]\d\d:)", raw)
            else None
        )
    except ValueError:
        return None
    return timestamp and (
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def parse_datetime(raw, *formats):
    for fmt in formats:
        try:
            return datetime.strptime(raw or "", fmt).replace(tzinfo=UTC)
        except ValueError:
            continue
    return None


def from_epoch(number, unit_micros: int):
    try:
        return (
            None
            if number is None
            else EPOCH + timedelta(microseconds=int(number * unit_micros))
        )
    except OverflowError:
        return None


def parse_wrapped_millis(value, *steps):
    match = re.fullmatch(r"/Date\(([-+]?\d+)([-+]\d+)?\)/", text(value, *steps) or "")
    return match and from_epoch(int(match[1]), 1000)


def to_date(timestamp):
    return timestamp and timestamp.date()


def join_values(value, separator="|"):
    if value is None:
        return None
    return separator.join(
        text(entry)
        for entry in (value if isinstance(value, list) else [value])
        if entry is not None
    )


def split_scope(scope, num_parts: int) -> list:
    return ((scope.split("/") if scope is not None else []) + [None] * num_parts)[
        :num_parts
    ]


def read_payloads(landing, *feeds):
    """Return ``(row, parsed payload)`` pairs for landing rows whose payload is a JSON object."""
    parsed = (
        (row, parse(row["payload"])) for row in landing.rows("api_records", *feeds)
    )
    return [(row, record) for row, record in parsed if isinstance(record, dict)]


def read_page_bodies(landing, *feeds):
    parsed = (
        (page, parse(page["body"]))
        for page in landing.rows("api_pages", *feeds)
        if page["http_status"] == 200
    )
    return [(page, body) for page, body in parsed if body is not INVALID_JSON]


def read_page_records(landing, feed, *steps):
    """Yield ``(page, position, record)`` for each object in the array at the given path of each page body."""
    for page, body in read_page_bodies(landing, feed):
        records = entries(body, *steps) or (
            entries(body, "d", "results") if steps == ("d",) else []
        )
        yield from (
            (page, position, record)
            for position, record in enumerate(records)
            if isinstance(record, dict)
        )


def latest_by_key(items, key_fn, order_by=lambda item: 0) -> dict:
    """Return the item with the highest ``order_by`` value for each key, keeping the last one on ties.

    Items with a null key component or a null ``order_by`` value are skipped.
    """
    latest = {}
    for item in items:
        key = key_fn(item)
        if (
            None in (key if isinstance(key, tuple) else (key,))
            or order_by(item) is None
        ):
            continue
        if key not in latest or order_by(item) >= order_by(latest[key]):
            latest[key] = item
    return latest


def nulls_first(timestamp):
    return timestamp or datetime.min.replace(tzinfo=UTC)
