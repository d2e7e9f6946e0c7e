"""Incremental read strategies based on a cursor column that increases as rows change.

A cursor table has the scope columns (such as table name, channel or survey) and a column named ``cursor``.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from headrace.functions.sql import (
    PRECEDING_FRAME,
    aggregate,
    with_columns,
    ident,
    literal,
    over,
    project,
    union_by_name,
)
from headrace.functions.times import to_micros
from headrace.operators.joins import lookup_join
from headrace.operators.ranking import top_k


def advance_cursors(
    cursors_df: DataFrame | None,
    df: DataFrame,
    scope: Sequence[str],
    cursor_column: str,
    cap: datetime | None = None,
) -> DataFrame:
    """Advance each scope's cursor to its latest row, up to ``cap``. Cursors never move backward.

    A scope with no rows, or only null cursor values, keeps its saved cursor.
    """
    cursor_expr = (
        ident(cursor_column) if cap is None else cap_cursor(ident(cursor_column), cap)
    )
    candidates_df = project(df, *scope, cursor=cursor_expr)
    return aggregate(
        (
            candidates_df
            if cursors_df is None
            else union_by_name([candidates_df, cursors_df])
        ),
        scope,
        cursor="max(cursor)",
    )


def cap_cursor(cursor_expr: str, cap: datetime) -> str:
    """Cap the cursor so that a future-dated row does not make the next read skip everything before it."""
    return f"IF({cursor_expr} > {literal(cap)}, {literal(cap)}, {cursor_expr})"


def filter_incremental(
    df: DataFrame,
    cursors_df: DataFrame,
    scope: Sequence[str],
    cursor_column: str,
    start: datetime,
    until: datetime,
) -> DataFrame:
    """Return rows after their scope's cursor (or ``start`` if it has none), up to and including ``until``."""
    cursor_expr = ident(cursor_column)
    # Prefilter on the minimum bound across scopes: unlike a bound from a join, it can be pushed down to the scan.
    min_bound = cursors_df.selectExpr(f"least(min(cursor), {literal(start)})").scalar()
    candidates_df = df.filter(F.expr(cursor_expr) > min_bound).filter(
        f"{cursor_expr} <= {literal(until)}"
    )
    joined_df = with_saved_cursor(candidates_df, cursors_df, scope)
    return joined_df.filter(f"{cursor_expr} > coalesce(_saved, {literal(start)})").drop(
        "_saved"
    )


def filter_with_lookback(
    df: DataFrame,
    cursors_df: DataFrame,
    scope: Sequence[str],
    cursor_column: str,
    lookback: timedelta,
) -> DataFrame:
    """Drop rows more than ``lookback`` behind their scope's cursor. Rows with a null cursor value are kept.

    A bound from a join cannot be pushed down to the scan, so a first pass reads only the scope columns to find the
    minimum bound across scopes, which lets the scan skip older rows. A scope without a cursor is unbounded.
    """
    cursor_expr = ident(cursor_column)
    bound_expr = f"timestamp_micros(unix_micros(_saved) - {to_micros(lookback)})"
    scopes_df = with_saved_cursor(project(df, *scope).distinct(), cursors_df, scope)
    min_bound = scopes_df.selectExpr(
        f"IF(count(_saved) = count(*), unix_micros(min({bound_expr})), NULL)"
    ).first()[0]
    if min_bound is not None:
        df = df.filter(
            f"{cursor_expr} IS NULL OR {cursor_expr} >= timestamp_micros({min_bound})"
        )
    return (
        with_saved_cursor(df, cursors_df, scope)
        .filter(f"({cursor_expr} < {bound_expr}) IS NOT TRUE")
        .drop("_saved")
    )


def with_saved_cursor(
    df: DataFrame, cursors_df: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Add the saved cursor for each row's scope as ``_saved``."""
    if not scope:
        return df.withColumn("_saved", cursors_df.selectExpr("max(cursor)").scalar())
    return lookup_join(df, project(cursors_df, *scope, _saved="cursor"), scope)


def limit_batch(
    pending_df: DataFrame, scope: Sequence[str], cursor_column: str, max_records: int
) -> DataFrame:
    """Return the oldest ``max_records`` rows per scope, including any ties with the last row.

    Adds ``next_cursor`` and ``batch_size``. Ties stay in one batch, so all remaining rows are strictly after
    ``next_cursor``. The cutoff is computed from counts per cursor value to avoid sorting large groups of ties.
    """
    cursor_expr = ident(cursor_column)
    counts_df = aggregate(
        pending_df.filter(f"{cursor_expr} IS NOT NULL"),
        [*scope, cursor_column],
        _rows="count(*)",
    )
    oldest_df = top_k(counts_df, scope, cursor_expr, max_records)
    cumulative_df = with_columns(
        oldest_df,
        _before=f"coalesce(sum(_rows) {over(scope, cursor_expr, PRECEDING_FRAME)}, 0)",
    )
    bounds_df = aggregate(
        cumulative_df.filter(f"_before < {max_records}"),
        scope,
        next_cursor=f"max({cursor_expr})",
        batch_size="sum(_rows)",
    )
    return lookup_join(pending_df, bounds_df, scope, "inner").filter(
        f"{cursor_expr} <= next_cursor"
    )


def assign_backfill_windows(
    df: DataFrame,
    scope: Sequence[str],
    cursor_column: str,
    window_size: timedelta,
    until: datetime,
) -> DataFrame:
    """Assign a ``window_start`` and ``window_end`` to each row before ``until``.

    A scope's first window starts exactly at its minimum cursor value, and the last is clipped to ``until``.
    Windows are derived from the rows, so empty windows are never generated.
    """
    backlog_df = df.filter(f"{ident(cursor_column)} < {literal(until)}")
    cursor_micros = f"unix_micros({ident(cursor_column)})"
    start_micros = (
        f"{cursor_micros} - pmod({cursor_micros} - _oldest, {to_micros(window_size)})"
    )
    return project(
        lookup_join(
            backlog_df,
            aggregate(backlog_df, scope, _oldest=f"min({cursor_micros})"),
            scope,
            "inner",
        ),
        *df.columns,
        window_start=f"timestamp_micros({start_micros})",
        window_end=f"least(timestamp_micros({start_micros} + {to_micros(window_size)}), {literal(until)})",
    )


def audit_cursors(
    responses_df: DataFrame, sent_column: str, returned_column: str
) -> DataFrame:
    """Flag responses where the source ignored the request cursor in ``sent_column``.

    ``returned_column`` is an array of each record's cursor value, or null where it has none. The cursor counts
    as ignored if there are non-null values but none is newer, in which case it does not advance.
    """
    sent_cursor = ident(sent_column)
    returned_cursors = ident(returned_column)
    counts_df = with_columns(
        responses_df,
        dated_count=f"array_size(array_compact({returned_cursors}))",
        newer_count=f"array_size(filter(array_compact({returned_cursors}), at -> {sent_cursor} IS NULL OR at > {sent_cursor}))",
    )
    return with_columns(
        counts_df,
        cursor_ignored="dated_count > 0 AND newer_count = 0",
        next_cursor=f"IF(newer_count > 0, array_max({returned_cursors}), {sent_cursor})",
    )
