"""Group events into sessions separated by an inactivity gap."""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    CUMULATIVE_FRAME,
    aggregate,
    with_columns,
    ident,
    over,
)
from headrace.functions.times import floor_div, to_micros


def time_bucket(time_column: str, gap: timedelta) -> str:
    """Bucket timestamps into intervals of length ``gap``, so that a key's events in one bucket share a session."""
    return floor_div(f"unix_micros({ident(time_column)})", to_micros(gap))


def sessionize(
    events_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    min_exprs: Mapping[str, str] | None = None,
    sum_exprs: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one row per key and session, starting a new session after inactivity longer than ``gap``.

    Outputs ``started_at``, ``ended_at``, the key's ``first_seen_at``, the session's time buckets as ``slots`` (see
    :func:`time_bucket`), the minimum of each of ``min_exprs`` and the sum of each of ``sum_exprs``.

    Events are pre-aggregated per bucket before sorting, so a key's window partition holds only a few dozen
    rows per day, even for a hot key such as a crawler that produces a third of all events.
    """
    event_time = ident(time_column)
    aggregations = {"started_at": ("min", event_time), "ended_at": ("max", event_time)}
    aggregations |= {name: ("min", expr) for name, expr in (min_exprs or {}).items()}
    aggregations |= {name: ("sum", expr) for name, expr in (sum_exprs or {}).items()}
    buckets_df = aggregate(
        with_columns(events_df, _slot=time_bucket(time_column, gap)),
        [*keys, "_slot"],
        **{
            name: f"{agg_func}({expr})"
            for name, (agg_func, expr) in aggregations.items()
        },
    )

    cumulative_window = over(keys, "_slot", CUMULATIVE_FRAME)
    idle_micros = (
        f"unix_micros(started_at) - unix_micros(lag(ended_at) {over(keys, '_slot')})"
    )
    buckets_df = with_columns(
        buckets_df,
        _cut=f"{idle_micros} > {to_micros(gap)}",
        first_seen_at=f"min(started_at) {cumulative_window}",
    )
    buckets_df = with_columns(
        buckets_df, _session=f"count_if(_cut) {cumulative_window}"
    )
    return aggregate(
        buckets_df,
        [*keys, "first_seen_at", "_session"],
        slots="collect_list(_slot)",
        **{
            name: f"{agg_func}({ident(name)})"
            for name, (agg_func, _) in aggregations.items()
        },
    ).drop("_session")
