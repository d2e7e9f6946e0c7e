"""Load a source that delivers a series of numbered full snapshots.

Each run starts from the earliest snapshot that has received rows since the previous run. This is usually a new
snapshot, but may be one that had only partially landed when it was first applied.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from headrace.columns import HIDDEN
from headrace.functions.sql import (
    aggregate,
    all_of,
    with_columns,
    ident,
    idents,
    literal,
    project,
    union_by_name,
)
from headrace.operators.snapshots import (
    compute_snapshot_changes,
    build_snapshot_history,
)
from headrace.sinks.tables import Table, select_visible
from headrace.sinks.warehouse import Warehouse
from headrace.storage.scratch import cached

logger = logging.getLogger(__name__)

# Sentinel snapshot and arrival number used before any data has landed, so that empty tables are still written.
_NO_SNAPSHOT = -(2**31)


@dataclass(frozen=True)
class SnapshotSeries:
    """Snapshots identified by the ``number`` column. For duplicate keys in a snapshot, the highest ``arrival`` wins."""

    rows: DataFrame
    number: str
    arrival: str
    keys: Sequence[str]
    compared: Sequence[str]


def load_current(
    series: SnapshotSeries, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Overwrite a table with the latest snapshot.

    Returns the load's change log, which records the snapshot number and ``change_type`` for each snapshot and key.
    """
    change_log = warehouse.load_table(table_name, "changes")
    number_column = ident(series.number)

    def apply_snapshots(snapshots_df: DataFrame, numbers: Sequence[int]) -> None:
        comparison_df = snapshots_df
        comparison_numbers = numbers
        if (logged_df := change_log.stored()) is not None:
            # A snapshot missing from the log had no keys, so the last logged snapshot yields the same state.
            previous_number = (
                logged_df.filter(f"{number_column} < {numbers[0]}")
                .selectExpr(f"max({number_column})")
                .first()[0]
            )
            if previous_number is not None:
                baseline_df = logged_df.filter(
                    f"{number_column} = {previous_number} AND change_type != 'deleted'"
                ).drop("change_type")
                comparison_df = union_by_name([snapshots_df, baseline_df])
                comparison_numbers = [previous_number, *numbers]
        changes_df = compute_snapshot_changes(
            comparison_df,
            series.keys,
            series.number,
            comparison_numbers,
            series.compared,
        )
        _replace_groups(
            change_log,
            changes_df.filter(f"{number_column} >= {numbers[0]}"),
            series.number,
            numbers,
        )
        warehouse.table(table_name).replace(
            snapshots_df.filter(f"{number_column} = {numbers[-1]}").drop(series.number)
        )

    _apply_pending_snapshots(series, warehouse.rejects(table_name), apply_snapshots)
    return change_log.read()


def load_history(
    series: SnapshotSeries, warehouse: Warehouse, table_name: str
) -> DataFrame:
    """Apply all pending snapshots to a history table in one pass and return its contents."""
    table = warehouse.table(table_name)
    apply_snapshots = partial(
        extend_history, table, series.keys, series.number, series.compared
    )
    _apply_pending_snapshots(series, warehouse.rejects(table_name), apply_snapshots)
    return table.read()


def extend_history(
    table: Table,
    keys: Sequence[str],
    number_column: str,
    compared: Sequence[str],
    snapshots: DataFrame,
    numbers: Sequence[int],
    batch: int | None = None,
) -> None:
    """Write the versions that the given snapshots close or leave open. Previously closed versions are not rewritten."""
    stored_df = table.stored(before=batch)
    versions_df = build_snapshot_history(
        snapshots,
        keys,
        number_column,
        numbers,
        compared,
        stored_df and select_visible(stored_df),
    )
    _replace_groups(table, versions_df, "valid_to", [*numbers, None], batch)


def _replace_groups(
    table: Table,
    df: DataFrame,
    column: str,
    values: Sequence[int | None],
    batch: int | None = None,
) -> None:
    """Overwrite rows whose ``column`` is in ``values``. Hidden placeholder rows clear groups that have no new rows."""
    values_expr = (
        f"explode(array({', '.join(map(literal, values))})) AS {ident(column)}"
    )
    placeholders_df = df.sparkSession.sql(f"SELECT {values_expr}, TRUE AS {HIDDEN}")
    table.patch(
        union_by_name([with_columns(df, **{HIDDEN: "FALSE"}), placeholders_df]),
        [column],
        batch,
    )


def _apply_pending_snapshots(
    series: SnapshotSeries,
    rejects_table: Table,
    apply_snapshots: Callable[[DataFrame, Sequence[int]], None],
) -> None:
    """Call ``apply_snapshots`` with one row per pending snapshot and key, then record null and duplicate keys.

    Only the pending snapshot numbers are collected to the driver. The rejects table is written last, with the highest
    arrival as its batch number, so it also serves as the read checkpoint.
    """
    number_column = ident(series.number)
    arrival_column = ident(series.arrival)
    pending_df, retained_rejects = series.rows, []
    if (last_arrival := rejects_table.last_batch()) is not None:
        start_number = (
            series.rows.filter(f"{arrival_column} > {last_arrival}")
            .selectExpr(f"min({number_column})")
            .first()[0]
        )
        if start_number is None:
            return
        pending_df, retained_rejects = pending_df.filter(
            f"{number_column} >= {start_number}"
        ), [rejects_table.read().filter(f"{number_column} < {start_number}")]

    group_columns = [series.number, *series.keys]
    value_columns = idents(
        column for column in pending_df.columns if column not in group_columns
    )
    has_key = all_of(f"{ident(key)} IS NOT NULL" for key in series.keys)
    has_invalid_key = f"copies > 1 OR NOT ({has_key})"
    with cached(
        aggregate(
            pending_df,
            group_columns,
            _row=f"max_by(struct({value_columns}), {arrival_column})",
            copies="count(*)",
        )
    ) as deduplicated_df:
        numbers, max_arrival, invalid_key_count = deduplicated_df.selectExpr(
            f"array_sort(collect_set({number_column}))",
            f"nvl(max(_row.{arrival_column}), {_NO_SNAPSHOT})",
            f"count_if({has_invalid_key})",
        ).first()
        apply_snapshots(
            deduplicated_df.filter(has_key).selectExpr(
                *map(ident, group_columns), "_row.*"
            ),
            numbers or [_NO_SNAPSHOT],
        )
        invalid_keys_df = project(
            deduplicated_df.filter(has_invalid_key),
            *group_columns,
            "copies",
            problem=f"IF({has_key}, 'repeated_key', 'null_key')",
        )
        rejects_table.replace(
            union_by_name([invalid_keys_df, *retained_rejects]), max_arrival
        )
        logger.info(
            "Applied %d snapshots with %d null or repeated keys",
            len(numbers),
            invalid_key_count,
        )
