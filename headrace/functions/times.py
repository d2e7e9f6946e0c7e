"""Parsers for source date and time formats. Timestamps are UTC instants, independent of the session time zone.

Strings without a time zone are treated as UTC. Invalid dates and times become null instead of rolling over.
"""

from datetime import UTC, datetime, timedelta

from headrace.functions.scalars import to_decimal, to_integer
from headrace.functions.sql import (
    as_utc,
    case_when,
    coalesce,
    if_matches,
    literal,
    matches,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_DATE = r"\d{4}-\d\d-\d\d"
_ZONE = r"Z|[-+]\d\d(?::?\d\d)?"
_ZONED_TIME = rf"{_DATE}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:{_ZONE})"
_ANY_ISO_TIME = rf"\A({_DATE}(?:\z|[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?))({_ZONE})?\z"
_WRAPPED_MILLIS = r"\A/Date\(([-+]?\d+)(?:[-+]\d+)?\)/\z"

# Patterns for non-ISO date formats (MM/dd/yyyy, dd-MM-yyyy, yyyy/MM/dd), mapped to their ISO regex replacements.
_DATE_FORMATS = {
    r"(\d\d?)/(\d\d?)/(\d{4})": "$3-$1-$2",
    r"(\d\d?)-(\d\d?)-(\d{4})": "$3-$2-$1",
    r"(\d{4})/(\d\d?)/(\d\d?)": "$1-$2-$3",
}

# Epoch values of at least this magnitude are treated as milliseconds; as seconds they would be after the year 5000.
_EPOCH_MILLIS_THRESHOLD = 10**11


def to_micros(value: datetime | timedelta) -> int:
    """Convert a timedelta to microseconds, or a datetime to microseconds since the epoch."""
    if isinstance(value, datetime):
        value = as_utc(value) - datetime(1970, 1, 1, tzinfo=UTC)
    return value // timedelta(microseconds=1)


def floor_div(number: str, divisor: int) -> str:
    """Perform exact integer division, rounding negative results down rather than toward zero."""
    return f"((({number}) - pmod({number}, {divisor}L)) DIV {divisor}L)"


def utc_date(timestamp: str) -> str:
    return f"date_from_unix_date(int({floor_div(f'unix_micros({timestamp})', MICROS_PER_DAY)}))"


def utc_midnight(date: str) -> str:
    return f"timestamp_seconds(unix_date({date}) * 86400L)"


def iso_instant(text: str) -> str:
    """Parse an ISO timestamp ('T' or space separator, optional fraction and offset), or a full ISO date as midnight."""
    local_time, zone = (_extract_group(text, _ANY_ISO_TIME, index) for index in (1, 2))
    normalised = f"concat(string(try_cast({local_time} AS TIMESTAMP_NTZ)), coalesce({zone}, 'Z'))"
    return (
        f"try_cast(IF({matches(text, _ZONED_TIME)}, {text}, {normalised}) AS TIMESTAMP)"
    )


def parse_formatted_timestamp(text: str) -> str:
    """Parse a timestamp in ISO or ``yyyy/MM/dd HH:mm:ss`` format."""
    slash_format_match = if_matches(text, r"\d{4}/\d\d/\d\d \d\d:\d\d:\d\d")
    return coalesce(
        iso_instant(text),
        f"try_cast(concat(replace({slash_format_match}, '/', '-'), 'Z') AS TIMESTAMP)",
    )


def parse_formatted_date(text: str) -> str:
    """Parse a date in a supported format, or the date part of an ISO timestamp without time zone conversion."""
    iso_conversions = {
        matches(
            text, pattern
        ): f"regexp_replace({text}, {literal(pattern)}, '{replacement}')"
        for pattern, replacement in _DATE_FORMATS.items()
    }
    iso_conversions[f"{iso_instant(text)} IS NOT NULL"] = f"left({text}, 10)"
    return f"try_cast({case_when({matches(text, _DATE): text, **iso_conversions})} AS DATE)"


def parse_compact_date(text: str) -> str:
    """Parse a date in ``yyyyMMdd`` format."""
    digits = if_matches(text, "[0-9]{8}")
    return f"try_cast(regexp_replace({digits}, '(....)(..)(..)', '$1-$2-$3') AS DATE)"


def epoch_to_timestamp(number: str, unit_micros: str | int) -> str:
    """Convert an epoch value in the given unit to a timestamp. Return null outside the years 1 to 9999."""
    epoch_micros = f"try_multiply({number}, {unit_micros})"
    in_range = f"{epoch_micros} BETWEEN {to_micros(datetime.min)} AND {to_micros(datetime.max)}"
    return f"IF({in_range}, timestamp_micros(try_cast({epoch_micros} AS BIGINT)), NULL)"


def parse_epoch_seconds(text: str) -> str:
    return epoch_to_timestamp(to_decimal(text, 20, 6), MICROS_PER_SECOND)


def parse_epoch_millis(text: str) -> str:
    return epoch_to_timestamp(to_integer(text), 1000)


def parse_wrapped_millis(text: str) -> str:
    """Parse ``/Date(n)/``, where ``n`` is signed epoch milliseconds. Any offset suffix is ignored."""
    return epoch_to_timestamp(
        f"try_cast({_extract_group(text, _WRAPPED_MILLIS, 1)} AS BIGINT)", 1000
    )


def parse_any_timestamp(text: str) -> str:
    """Parse a timestamp using the first matching format.

    Eight digits are parsed as ``yyyyMMdd``; other integers as epoch seconds or, if large, epoch milliseconds.
    """
    number = f"try_cast({text} AS BIGINT)"
    unit_micros = f"IF({number} > -{_EPOCH_MILLIS_THRESHOLD} AND {number} < {_EPOCH_MILLIS_THRESHOLD}, {MICROS_PER_SECOND}, 1000)"
    return case_when(
        {
            matches(text, r"\d{8}"): utc_midnight(parse_compact_date(text)),
            matches(text, r"[-+]?\d+"): epoch_to_timestamp(number, unit_micros),
            f"startswith({text}, '/')": parse_wrapped_millis(text),
            f"length({text}) <= 10": utc_midnight(parse_formatted_date(text)),
        },
        otherwise=parse_formatted_timestamp(text),
    )


def _extract_group(text: str, pattern: str, index: int) -> str:
    return f"nullif(regexp_extract({text}, {literal(pattern)}, {index}), '')"
