"""Lenient parsers for numbers, booleans and binary data. Invalid input yields null instead of raising.

Strings are validated against a regex before casting. Spark's own casts accept non-decimal forms
(``NaN``, ``1d``), and a failing ``try_cast`` incurs the cost of an exception per value.
"""

from headrace.functions.sql import case_when, if_matches, is_in, literal, matches
from headrace.functions.variant import Json

# Strings that sources use to represent true and false.
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

INTEGER_PATTERN = r" *[-+]?\d+ *"
DECIMAL_PATTERN = r" *[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?0*\d{1,4})? *"

_BASE64 = r"[A-Za-z0-9+/]*+={0,2}"
_HEX = r"(?:[0-9A-Fa-f]{2})*+"


def to_double(text: str) -> str:
    """Parse a finite double. Surrounding spaces and scientific notation are allowed."""
    number = f"try_cast({text} AS DOUBLE)"
    return f"IF({matches(text, DECIMAL_PATTERN)} AND abs({number}) < double('inf'), {number}, NULL)"


def to_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a decimal, rounding half away from zero. Return null on overflow."""
    return f"try_cast({if_matches(text, DECIMAL_PATTERN)} AS DECIMAL({precision}, {scale}))"


def to_integer(text: str, ddl: str = "BIGINT") -> str:
    """Parse an integer. Return null if the string has a fractional part or an exponent."""
    return f"try_cast({if_matches(text, INTEGER_PATTERN)} AS {ddl})"


def to_truncated(text: str, ddl: str = "BIGINT") -> str:
    """Parse a decimal and truncate it toward zero, without converting to floating point."""
    return case_when(
        {
            matches(
                text, r" *[-+]?\d+(?:\.\d*)? *"
            ): f"try_cast(substring_index({text}, '.', 1) AS {ddl})",
            matches(
                text, DECIMAL_PATTERN
            ): f"try_cast(try_cast({text} AS DECIMAL(38, 19)) AS {ddl})",
        }
    )


def text_to_boolean(text: str) -> str:
    """Return false for the empty string and ``FALSE_WORDS`` (case-insensitive), and true for any other string."""
    return f"(NOT {is_in(f'lower({text})', ('', *FALSE_WORDS))})"


def to_lenient_boolean(value: Json) -> str:
    """Cast any scalar to a boolean. Strings use :func:`text_to_boolean`; numbers are true unless zero."""
    return f"IF({value.is_text}, {text_to_boolean(value.text)}, {_boolean_or_nonzero(value)})"


def to_strict_boolean(value: Json) -> str:
    """Like :func:`to_lenient_boolean`, but a trimmed string must be in ``TRUE_WORDS`` or ``FALSE_WORDS``."""
    normalised = f"lower(trim({value.text}))"
    parsed_text = case_when(
        {is_in(normalised, TRUE_WORDS): "TRUE", is_in(normalised, FALSE_WORDS): "FALSE"}
    )
    return f"IF({value.is_text}, {parsed_text}, {_boolean_or_nonzero(value)})"


def _boolean_or_nonzero(value: Json) -> str:
    if value.spelled:
        return f"coalesce({value.cast('boolean')}, {to_double(value.text)} != 0)"
    return value.cast("boolean")


def detect_byte_encoding(value: Json) -> str:
    """Detect a value's binary encoding: the first match among ``list``, ``base64``, ``hex`` and ``utf8``."""
    text = value.text
    text_encoding = case_when(
        {
            f"length({text}) % 4 = 0 AND {matches(text, _BASE64)}": "'base64'",
            matches(text, _HEX): "'hex'",
        },
        otherwise="'utf8'",
    )
    byte_checks = value.map_entries(_is_byte)
    return case_when(
        {
            value.is_text: text_encoding,
            f"NOT array_contains({byte_checks}, FALSE)": "'list'",
        }
    )


def to_bytes(value: Json, encoding: str | None = None) -> str:
    """Decode a value to binary. Pass ``encoding`` to reuse a column computed by :func:`detect_byte_encoding`."""
    text = value.text
    hex_pairs = value.map_entries(
        lambda entry: f"lpad(hex({to_truncated(entry.text)}), 2, '0')"
    )
    decoders = {
        "list": f"unhex(array_join({hex_pairs}, ''))",
        "base64": f"unbase64({text})",
        "hex": f"unhex({text})",
        "utf8": f"CAST({text} AS BINARY)",
    }
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {decoded}" for name, decoded in decoders.items()
    )
    return f"CASE {encoding or detect_byte_encoding(value)} {when_clauses} END"


def _is_byte(entry: Json) -> str:
    number = to_double(entry.text)
    return f"coalesce(NOT {entry.is_text} AND {number} BETWEEN 0 AND 255 AND {number} % 1 = 0, FALSE)"


def decode_utf8(content: str) -> str:
    """Decode bytes as UTF-8. Invalid sequences become the Unicode replacement character."""
    return f"make_valid_utf8(CAST({content} AS STRING))"


def piece(text: str, index: int, separator: str = "/") -> str:
    """Split a string on ``separator`` and return the part at the zero-based ``index``, or null if out of range."""
    pattern = literal(rf"\Q{separator}\E")
    return f"get(split({text}, {pattern}), {index})"
