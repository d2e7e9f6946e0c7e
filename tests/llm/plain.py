"""Simple, unoptimized text helpers for the operators' brute-force reference implementations."""

import re
from string import ascii_lowercase, ascii_uppercase


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
