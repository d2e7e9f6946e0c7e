"""Change handling for child tables, where re-ingesting a parent replaces all of its children."""

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED, SEQUENCE
from headrace.functions.sql import with_columns, project, union_by_name
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import semi_join
from headrace.plans.spec import BatchContext


def resolve_child_changes(
    children_df: DataFrame,
    parents_df: DataFrame | None,
    batch: BatchContext,
    parent_key: str,
    child_key: str,
) -> DataFrame:
    """Return the effective changes for every current or former child of ``parents_df`` (None means all parents).

    ``children_df`` holds all changes those parents currently list. A child key may appear under several parents, so
    each parent's entries are kept in the ``claims`` state as fallbacks in case one is removed. A removed entry is
    returned as a tombstone with a null sequence, which applies only if its key has no other changes. Append loads
    have no sequence column and remove nothing.
    """
    if SEQUENCE not in children_df.columns:
        return children_df
    state = batch.state("claims")
    state_keys = [parent_key, child_key, SEQUENCE]
    updates_df = children_df
    if (previous_df := state.stored(before=batch.number)) is not None:
        superseded_df = (
            previous_df
            if parents_df is None
            else semi_join(previous_df, parents_df, [parent_key])
        )
        updates_df = union_by_name(
            [
                children_df,
                project(
                    superseded_df.filter(f"NOT {DELETED}"),
                    *state_keys,
                    **{DELETED: "TRUE"},
                ),
            ]
        )
    state.patch(
        get_latest_records(updates_df, state_keys, [f"NOT {DELETED}", ARRIVAL_ORDER]),
        state_keys,
        batch.number,
    )
    affected_df = (
        state.stored()
        if previous_df is None
        else semi_join(state.stored(), updates_df, [child_key])
    )
    return with_columns(affected_df, **{SEQUENCE: f"IF({DELETED}, NULL, {SEQUENCE})"})
