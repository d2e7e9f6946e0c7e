"""Change detection and history for sources that only provide full snapshots. Keys are unique within a snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from headrace.functions.sql import (
    case_when,
    with_columns,
    ident,
    idents,
    over,
    project,
    union_by_name,
)
from headrace.operators.changes import build_comparison_struct, get_value_columns
from headrace.operators.joins import lookup_join


def compare_snapshots(
    previous_df: DataFrame | None,
    current_df: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str] | None = None,
    change_type_column: str = "change_type",
) -> DataFrame:
    """Return one row per key in either snapshot, labelled ``inserted``, ``updated``, ``deleted`` or ``unchanged``.

    Values come from the current snapshot, or from the previous one for deleted keys.
    """
    if previous_df is None:
        return with_columns(current_df, **{change_type_column: "'inserted'"})
    value_columns = [name for name in current_df.columns if name not in keys]
    tracked = get_value_columns(current_df, keys) if tracked is None else tracked
    old_df = project(previous_df, *keys, _old=f"struct({idents(value_columns)})")
    new_df = project(current_df, *keys, _new=f"struct({idents(value_columns)})")
    is_unchanged = " <=> ".join(
        build_comparison_struct(current_df, tracked, qualifier)
        for qualifier in ("_old.", "_new.")
    )
    change_type = case_when(
        {
            "_old IS NULL": "'inserted'",
            "_new IS NULL": "'deleted'",
            is_unchanged: "'unchanged'",
        },
        "'updated'",
    )
    value_exprs = {
        name: f"IF(_new IS NULL, _old.{ident(name)}, _new.{ident(name)})"
        for name in value_columns
    }
    return project(
        new_df.join(old_df, list(keys), "full_outer"),
        *keys,
        **value_exprs,
        **{change_type_column: change_type},
    )


def compute_snapshot_changes(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    snapshot_column: str,
    snapshot_ids: Sequence[int],
    tracked: Sequence[str],
) -> DataFrame:
    """Apply :func:`compare_snapshots` to each of the ascending ``snapshot_ids`` and its predecessor in one join."""
    with_next_df = _with_next_snapshot(
        snapshots_df, snapshot_column, snapshot_ids
    ).filter("_until IS NOT NULL")
    previous_df = with_columns(with_next_df, **{snapshot_column: "_until"}).drop(
        "_until"
    )
    return compare_snapshots(
        previous_df, snapshots_df, [snapshot_column, *keys], tracked
    )


def build_snapshot_history(
    snapshots_df: DataFrame,
    keys: Sequence[str],
    snapshot_column: str,
    snapshot_ids: Sequence[int],
    tracked: Sequence[str] | None = None,
    history_df: DataFrame | None = None,
) -> DataFrame:
    """Build SCD type 2 history, with one row per run of consecutive snapshots in which a key is present and unchanged.

    ``snapshot_ids`` lists the snapshots in ascending order, including empty ones. ``history_df`` is a previous result
    to extend: its versions that closed before the first snapshot remain valid, and the result replaces the rest.
    Each version takes the values of its first row and is valid over the snapshots ``[valid_from, valid_to)``.
    A key's window partition holds at most one row per snapshot.
    """
    columns = [name for name in snapshots_df.columns if name != snapshot_column]
    tracked = (
        get_value_columns(snapshots_df, [*keys, snapshot_column])
        if tracked is None
        else tracked
    )
    with_next_df = _with_next_snapshot(snapshots_df, snapshot_column, snapshot_ids)
    intervals_df = project(
        with_next_df, *columns, "_until", valid_from=ident(snapshot_column)
    )
    if history_df is not None:
        open_versions_df = history_df.filter(
            f"valid_from < {snapshot_ids[0]} AND (is_current OR valid_to >= {snapshot_ids[0]})"
        )
        intervals_df = union_by_name(
            [
                intervals_df,
                with_columns(
                    open_versions_df.drop("valid_to", "is_current"),
                    _until=str(snapshot_ids[0]),
                ),
            ]
        )

    key_window = over(keys, "valid_from")
    values = build_comparison_struct(intervals_df, tracked)
    intervals_df = with_columns(
        intervals_df,
        _continues=f"lag(_until) {key_window} <=> valid_from AND lag({values}) {key_window} <=> {values}",
    )
    intervals_df = with_columns(
        intervals_df, _end=f"IF(lead(_continues) {key_window}, NULL, struct(_until))"
    )
    intervals_df = with_columns(
        intervals_df,
        valid_to=f"coalesce(_end, lead(_end) IGNORE NULLS {key_window})._until",
    )
    return project(
        intervals_df.filter("NOT _continues"),
        *columns,
        "valid_from",
        "valid_to",
        is_current="valid_to IS NULL",
    )


def _with_next_snapshot(
    snapshots_df: DataFrame, snapshot_column: str, snapshot_ids: Sequence[int]
) -> DataFrame:
    """Add ``_until``, the id of the next snapshot, or null for the last one."""
    pairs = ", ".join(
        f"({current_id}, {next_id})"
        for current_id, next_id in zip(snapshot_ids, [*snapshot_ids[1:], "int(NULL)"])
    )
    next_ids_df = snapshots_df.sparkSession.sql(f"VALUES {pairs}").toDF(
        snapshot_column, "_until"
    )
    return lookup_join(snapshots_df, next_ids_df, [snapshot_column])
