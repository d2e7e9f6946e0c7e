import base64
import re
from collections import Counter

from tests.expected.values import (
    FALSE_WORDS,
    JsonNumber,
    at,
    round_to_cents,
    to_date,
    double,
    exact_number,
    flag,
    parse_datetime,
    instant,
    join_values,
    long,
    parse,
    read_payloads,
    from_epoch,
    latest_by_key,
    text,
    parse_wrapped_millis,
)

_DATE_LAYOUTS = ("%Y-%m-%d", "%m/%d/%Y", "%d-%m-%Y", "%Y/%m/%d")


def _updated_at(value):
    if isinstance(value, JsonNumber):
        return from_epoch(exact_number(value), 10**6)
    return instant(value) or parse_datetime(text(value), "%Y/%m/%d %H:%M:%S")


def orders(landing):
    for row, r in read_payloads(landing, "shop_orders"):
        order_date = to_date(
            parse_datetime(text(r, "order_date"), *_DATE_LAYOUTS)
            or instant(r, "order_date")
        )
        yield (
            *(
                row["record_no"],
                text(r, "order_id"),
                text(r, "user_id"),
                long(r, "quantity"),
            ),
            *(
                round_to_cents(at(r, "amount"), 12),
                double(r, "weight"),
                flag(r, "paid"),
                order_date,
            ),
            *(
                _updated_at(at(r, "updated_at")),
                join_values(at(r, "tags")),
                text(r, "shipping", "city"),
            ),
            *(long(r, "shipping", "floor"), double(r, "fees", "handling")),
        )


def active_orders(landing):
    deletes = [r for _, r in read_payloads(landing, "shop_order_deletes")]
    latest_deletes = latest_by_key(
        deletes,
        lambda r: text(r, "order_id"),
        lambda r: _updated_at(at(r, "updated_at")),
    )
    for key, row in latest_by_key(
        orders(landing), lambda row: row[1], lambda row: row[8]
    ).items():
        if (
            key not in latest_deletes
            or _updated_at(latest_deletes[key]["updated_at"]) < row[8]
        ):
            yield row[1:]


def _find_problems(record):
    if not isinstance(record, dict):
        return ["malformed"]
    validators = {
        "updated_at": lambda value: isinstance(value, JsonNumber)
        or _updated_at(value) is not None,
        "quantity": lambda value: exact_number(value) is not None,
        "amount": lambda value: round_to_cents(value, 12) is not None,
        "weight": lambda value: exact_number(value) is not None,
        "shipping": lambda value: isinstance(value, dict),
    }
    errors = [
        f"missing_{key}"
        for key in ("order_id", "updated_at")
        if record.get(key) is None
    ]
    errors += [
        f"bad_{key}"
        for key, is_valid in validators.items()
        if record.get(key) is not None and not is_valid(record[key])
    ]
    return errors + ["all_null"] * all(value is None for value in record.values())


def validation_results(landing):
    for row in landing.rows("api_records", "shop_orders", "shop_order_deletes"):
        errors = _find_problems(parse(row["payload"]))
        yield row["record_no"], row["feed"], not errors, ",".join(errors)


def seen_times(landing):
    for row, r in read_payloads(landing, "shop_orders"):
        raw = text(r, "seen_at")
        if re.fullmatch(r"\d{8}", raw or ""):
            timestamp = parse_datetime(f"{raw[:4]}-{raw[4:6]}-{raw[6:]}", "%Y-%m-%d")
        elif re.fullmatch(r"[-+]?\d+", raw or ""):
            timestamp = from_epoch(int(raw), 10**6 if abs(int(raw)) < 10**11 else 1000)
        else:
            timestamp = (
                instant(raw)
                or parse_datetime(raw, "%Y/%m/%d %H:%M:%S", *_DATE_LAYOUTS)
                or parse_wrapped_millis(raw)
            )
        yield row["record_no"], raw, timestamp


def _decode_receipt(value):
    if isinstance(value, list) and all(
        isinstance(entry, JsonNumber) and exact_number(entry) in range(256)
        for entry in value
    ):
        return "list", bytes(map(long, value)).hex()
    if type(value) is not str:
        return None, None
    if len(value) % 4 == 0 and re.fullmatch("[A-Za-z0-9+/]*={0,2}", value):
        return "base64", base64.b64decode(value).hex()
    if re.fullmatch("([0-9a-fA-F]{2})*", value):
        return "hex", value.lower()
    return "utf8", value.encode().hex()


def receipts_and_flags(landing):
    bool_lookup = dict.fromkeys(("true", "t", "yes", "y", "1"), True) | dict.fromkeys(
        FALSE_WORDS, False
    )
    for row, r in read_payloads(landing, "shop_orders"):
        paid = (
            bool_lookup.get(r["paid"].strip(" ").lower())
            if type(r.get("paid")) is str
            else flag(r, "paid")
        )
        yield row["record_no"], *_decode_receipt(r.get("receipt")), bool(
            paid
        ), paid is None


def _field_paths(value, parent=None):
    if isinstance(value, list):
        for entry in value:
            yield from _field_paths(entry, parent)
    elif isinstance(value, dict):
        for key, member in value.items():
            path = key if parent is None else f"{parent}.{key}"
            yield path, parent
            yield from _field_paths(member, path)


def schema_drift(landing):
    declared_types = {
        row["field_name"]: row["field_type"]
        for row in landing.rows("field_descriptors")
        if (row["source_name"], row["table_name"]) == ("shop", "shop_orders")
    }
    path_counts, map_key_paths = Counter(), set()
    for _, r in read_payloads(landing, "shop_orders"):
        path_counts.update({path for path, _ in _field_paths(r)})
        map_key_paths |= {
            path
            for path, parent in _field_paths(r)
            if declared_types.get(parent) == "map"
        }
    for path in {*path_counts, *declared_types}:
        if path in declared_types:
            status = "matching" if path in path_counts else "never_seen"
        else:
            status = "covered" if path in map_key_paths else "undeclared"
        yield path, status, declared_types.get(path), path_counts[path]
