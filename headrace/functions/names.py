"""Column naming helpers: Python functions for schemas, and SQL expressions for names stored in the data."""

import re
from collections.abc import Iterable

from headrace.functions.sql import literal

# A word starts at an uppercase letter that precedes a lowercase letter, or follows a lowercase letter or digit.
_WORD_START = r"(?<=.)(?=[A-Z][a-z])|(?<=[a-z0-9])(?=[A-Z])"


def snake_case(name: str) -> str:
    """Convert to snake_case, keeping acronyms intact: ``SurveyID`` to ``survey_id``, ``SMTPCode`` to ``smtp_code``."""
    return re.sub(_WORD_START, "_", name).lower()


def snake_case_sql(text: str) -> str:
    """Return the SQL expression equivalent of :func:`snake_case`."""
    return f"lower(regexp_replace({text}, {literal(_WORD_START)}, '_'))"


def pascal_case(name: str) -> str:
    return "".join(word.capitalize() for word in name.split("_"))


def camel_case(name: str) -> str:
    first, _, rest = name.partition("_")
    return first + pascal_case(rest)


def deduplicate_names(names: Iterable[str]) -> list[str]:
    """Add a numeric suffix to duplicate names, ignoring case because Spark column names are case-insensitive."""
    seen: dict[str, str] = {}
    for name in names:
        candidate, suffix = name, 1
        while candidate.lower() in seen:
            suffix += 1
            candidate = f"{name}_{suffix}"
        seen[candidate.lower()] = candidate
    return list(seen.values())


def header_name_sql(cell: str, index: str) -> str:
    """Sanitise a header cell into a column name.

    Runs of non-alphanumeric characters become '_', and a blank name falls back to ``_col<index>``.
    """
    sanitised = f"trim(BOTH '_' FROM regexp_replace({cell}, '[^A-Za-z0-9]+', '_'))"
    return f"coalesce(nullif({sanitised}, ''), concat('_col', {index}))"
