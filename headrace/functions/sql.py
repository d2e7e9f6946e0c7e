"""Helpers for composing Spark SQL expressions as strings and applying them to DataFrames.

Casting one nested record takes thousands of expression nodes. With ``Column`` objects each node needs
several JVM calls; with a SQL string the whole column needs one, and Catalyst sees the same tree.
Wrap any of these expressions in ``pyspark.sql.functions.expr`` to get a ``Column``.
"""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

Scalar = str | bool | int | datetime | date | None


def ident(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> str:
    return ", ".join(map(ident, names))


def as_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as system local time."""
    return (
        timestamp.replace(tzinfo=UTC)
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC)
    )


def literal(value: Scalar) -> str:
    """Render a Python value as a SQL literal."""
    match value:
        case None:
            return "NULL"
        case bool() | int():
            return str(value).upper()
        case datetime():
            return f"TIMESTAMP '{as_utc(value).isoformat()}'"
        case date():
            return f"DATE '{value.isoformat()}'"
        case str():
            # The last replacement stops Spark from substituting ${variables} inside the string.
            return (
                "'"
                + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
                + "'"
            )
    raise TypeError(f"No SQL constant for {value!r}")


def is_in(expression: str, values: Iterable[Scalar]) -> str:
    literals = ", ".join(map(literal, values))
    return f"({expression} IN ({literals}))" if literals else "FALSE"


def coalesce(*expressions: str) -> str:
    """Return the first non-null expression."""
    return (
        expressions[0]
        if len(expressions) == 1
        else f"coalesce({', '.join(expressions)})"
    )


def all_of(conditions: Iterable[str]) -> str:
    return " AND ".join(f"({condition})" for condition in conditions) or "TRUE"


def case_when(branches: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the result of the first true condition."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {result}" for condition, result in branches.items()
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def struct_of(fields: Mapping[str, str]) -> str:
    return (
        "named_struct("
        + ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
        + ")"
    )


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Wrap an expensive expression in a generator so that it is evaluated only once.

    Spark inlines a regular column's expression into every filter on that column, but does not inline a generator.
    """
    return f"explode(array({expression}))"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire string matches a Java regular expression."""
    return f"regexp_like({text}, {_anchor_pattern(pattern)})"


def if_matches(text: str, pattern: str) -> str:
    """Return the string if it fully matches the pattern, otherwise null."""
    return f"regexp_substr({text}, {_anchor_pattern(pattern)})"


def _anchor_pattern(pattern: str) -> str:
    return literal(rf"\A(?:{pattern})\z")


def contains_text(text: str, substring: str) -> str:
    """Check whether an expression contains a literal substring, ignoring case for ASCII letters only."""
    lowered = (
        f"translate({arg}, '{ascii_uppercase}', '{ascii_lowercase}')"
        for arg in (text, literal(substring))
    )
    return f"contains({', '.join(lowered)})"


def array_length(array_expr: str) -> str:
    """Return the number of elements in an array, or 0 if the array is null."""
    return f"coalesce(array_size({array_expr}), 0)"


def over(keys: Iterable[str], order: str = "", frame: str = "") -> str:
    """Build a window clause partitioned by the key columns."""
    partition = idents(keys)
    clauses = (
        partition and f"PARTITION BY {partition}",
        order and f"ORDER BY {order}",
        frame,
    )
    return f"OVER ({' '.join(filter(None, clauses))})"


def project(df: DataFrame, /, *columns: str, **computed: str) -> DataFrame:
    """Select the named columns, followed by the computed ones."""
    return df.selectExpr(*map(ident, columns), *_alias_expressions(computed))


def with_columns(df: DataFrame, /, **computed: str) -> DataFrame:
    """Add or replace columns."""
    return df.withColumns(
        {name: F.expr(expression) for name, expression in computed.items()}
    )


def aggregate(df: DataFrame, keys: Iterable[str], /, **aggregates: str) -> DataFrame:
    """Group by the key columns and compute the named aggregates."""
    return df.groupBy(*map(ident, keys)).agg(
        *map(F.expr, _alias_expressions(aggregates))
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union_df, *remaining_dfs = dfs
    for df in remaining_dfs:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def _alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    return [
        f"{expression} AS {ident(name)}" for name, expression in expressions.items()
    ]
