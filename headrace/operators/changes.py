"""Turn a change data capture (CDC) feed into current state (SCD type 1) or full history (SCD type 2).

Changes to a key are ordered by sequence, then by operation (deletes after upserts), then by tie-breaker.
An upsert replaces the whole row, nulls included. Out-of-order and duplicate changes do not affect
the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from headrace.columns import METADATA_COLUMNS, DELETED, HIDDEN, SEQUENCE
from headrace.functions.casts import to_comparable
from headrace.functions.sql import (
    UNBOUNDED_FRAME,
    aggregate,
    all_of,
    with_columns,
    ident,
    idents,
    over,
    project,
    union_by_name,
)
from headrace.functions.times import MICROS_PER_HOUR
from headrace.operators.joins import lookup_join

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by the ``order_by`` expressions, with nulls sorted first.

    Uses an aggregation, so each task reduces its rows before the shuffle and hot keys do not cause skew.
    """
    return _deduplicate_by_key(df, keys, order_by, "max_by")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by the ``order_by`` expressions."""
    return _deduplicate_by_key(df, keys, order_by, "min_by")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    # Aggregating whole rows is sort-based, and is about 20% faster if the sort prefix distinguishes the keys.
    hashed_df = with_columns(df, _hash=f"hash({idents(keys)})")
    deduped_df = aggregate(
        hashed_df,
        ["_hash", *keys],
        _row=f"{agg_func}(struct({idents(value_columns)}), struct({', '.join(order_by)}))",
    )
    return deduped_df.selectExpr(
        *(ident(name) if name in keys else f"_row.{ident(name)}" for name in df.columns)
    )


def build_change_feed(
    upserts: DataFrame, deletes: DataFrame | None, sequence_by: str
) -> DataFrame:
    """Union upserts and deletes, adding a delete flag and a sequence. Tombstones need only the keys and sequence."""
    change_dfs = [
        (
            upserts
            if DELETED in upserts.columns
            else with_columns(upserts, **{DELETED: "FALSE"})
        )
    ]
    if deletes is not None:
        change_dfs.append(with_columns(deletes, **{DELETED: "TRUE"}))
    return with_columns(union_by_name(change_dfs), **{SEQUENCE: sequence_by})


def get_current_state(
    upserts: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    *,
    deletes: DataFrame | None = None,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """Return the latest row per key, excluding deleted keys. Changes with a null key or sequence are ignored."""
    feed_df = _filter_valid_changes(
        build_change_feed(upserts, deletes, sequence_by), keys
    )
    latest_df = get_latest_records(
        feed_df,
        keys,
        [SEQUENCE, DELETED, *(tie_break or _content_tie_breakers(upserts))],
    )
    return project(latest_df.filter(f"NOT {DELETED}"), *upserts.columns)


def build_scd2_history(
    upserts: DataFrame,
    keys: Sequence[str],
    sequence_by: str,
    *,
    deletes: DataFrame | None = None,
    tie_break: Sequence[str] = (),
    tracked: Sequence[str] | None = None,
) -> DataFrame:
    """Return every version of each key, valid over ``[valid_from, valid_to)``.

    An upsert creates a version only if it changes a ``tracked`` column (by default, all value columns except the
    sequence and tie-breakers). A delete closes the current version and leaves a gap until the key is reinserted.
    """
    check_validity_column_conflicts(upserts)
    if tracked is None:
        tracked = get_value_columns(upserts, [*keys, sequence_by, *tie_break])
    feed_df = _filter_valid_changes(
        build_change_feed(upserts, deletes, sequence_by), keys
    )
    versions_df = mark_versions(
        feed_df,
        keys,
        [DELETED, *(tie_break or _content_tie_breakers(upserts))],
        tracked,
    )
    return project(
        versions_df.filter(f"NOT {HIDDEN}"), *upserts.columns, *VALIDITY_COLUMNS
    )


def mark_versions(
    feed_df: DataFrame,
    keys: Sequence[str],
    tie_break: Sequence[str],
    tracked: Sequence[str],
) -> DataFrame:
    """Deduplicate by key and sequence, add validity columns, and flag deletes and no-op upserts as hidden.

    Hidden rows are retained because a late-arriving change can turn a no-op upsert into the start of a version.
    Changes with a null sequence sort first.

    To limit skew, no window partition holds all changes for a key. Full rows are sorted only within sequence
    buckets, and the window across a key's buckets sees one narrow row per bucket.
    """
    changes_df = get_latest_records(
        feed_df.drop(*VALIDITY_COLUMNS, HIDDEN), [*keys, SEQUENCE], tie_break
    )
    bucket_key = f"struct({idents(keys)}, {_sequence_bucket(changes_df.schema[SEQUENCE].dataType)})"
    state_hash = f"IF({DELETED}, NULL, {_hash_struct(build_comparison_struct(changes_df, tracked))})"
    # Lead with a hash: Spark takes its sort prefix from the first column, and structs have no prefix.
    bucketed_df = project(
        changes_df,
        *changes_df.columns,
        _hash=f"hash({bucket_key})",
        _slice=bucket_key,
        _state=state_hash,
    )
    bucket_window = over(["_hash", "_slice"], SEQUENCE)
    key_window = over(keys, SEQUENCE)
    windowed_df = bucketed_df.selectExpr(
        "*",
        f"row_number() {bucket_window} = 1 AS _first",
        f"NOT (_state <=> lag(_state) {bucket_window}) AS _alters",
    ).selectExpr(
        "*",
        f"lead(IF(_alters, {SEQUENCE}, NULL)) IGNORE NULLS {bucket_window} AS _next",
        f"last(_state) {over(['_hash', '_slice'], SEQUENCE, UNBOUNDED_FRAME)} AS _last_state",
    )
    buckets_df = with_columns(
        windowed_df.filter("_first"),
        _opens=f"NOT (_state <=> lag(_last_state) {key_window})",
    )
    next_version_start = (
        f"lead(IF(_opens, {SEQUENCE}, _next)) IGNORE NULLS {key_window}"
    )
    return project(
        windowed_df.join(
            project(buckets_df, "_hash", "_slice", "_opens", _later=next_version_start),
            ["_hash", "_slice"],
        ),
        *changes_df.columns,
        valid_from=SEQUENCE,
        valid_to="coalesce(_next, _later)",
        is_current="coalesce(_next, _later) IS NULL",
        **{HIDDEN: f"{DELETED} OR NOT IF(_first, _opens, _alters)"},
    )


def get_affected_history(
    versions_df: DataFrame, changes_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows from :func:`mark_versions` that must be recomputed along with new changes.

    For each changed key, this is the version valid at its earliest new change and all subsequent rows, so only
    the recent part of a long history is reprocessed.
    """
    earliest_change = f"IF(count({SEQUENCE}) = count(*), min({SEQUENCE}), NULL)"
    affected_df = lookup_join(
        versions_df,
        aggregate(changes_df, keys, _earliest=earliest_change),
        keys,
        "inner",
    )
    return affected_df.filter(
        f"(IF({HIDDEN}, {SEQUENCE}, valid_to) < _earliest) IS NOT TRUE"
    ).drop("_earliest")


def check_validity_column_conflicts(df: DataFrame) -> None:
    if conflicts := [name for name in df.columns if name.lower() in VALIDITY_COLUMNS]:
        raise ValueError(
            f"A history needs these column names for itself; rename them first: {', '.join(conflicts)}"
        )


def get_value_columns(df: DataFrame, exclude: Sequence[str]) -> list[str]:
    """Return all column names except metadata columns and those in ``exclude``."""
    return [name for name in df.columns if name not in (*exclude, *METADATA_COLUMNS)]


def build_comparison_struct(
    df: DataFrame, columns: Sequence[str], qualifier: str = ""
) -> str:
    """Build a struct expression for null-safe equality comparison of the given columns."""
    values = (
        to_comparable(qualifier + ident(name), df.schema[name].dataType)
        for name in columns
    )
    return f"struct({', '.join(values)})"


def deduplicate_records(df: DataFrame) -> DataFrame:
    """Drop duplicate rows like ``DataFrame.distinct``, with support for map and variant columns."""
    if all(to_comparable("cell", field.dataType) == "cell" for field in df.schema):
        return df.distinct()
    keyed_df = with_columns(df, _content=build_comparison_struct(df, df.columns))
    return get_latest_records(keyed_df, ["_content"], ["0"]).drop("_content")


def _filter_valid_changes(feed_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return feed_df.filter(
        all_of(f"{ident(name)} IS NOT NULL" for name in (*keys, SEQUENCE))
    )


def _content_tie_breakers(df: DataFrame) -> list[str]:
    """Return a row hash expression that breaks ties in an arbitrary but deterministic order."""
    return [f"xxhash64({build_comparison_struct(df, df.columns)})"]


def _hash_struct(struct_expr: str) -> str:
    """Build a 128-bit hash of a struct that distinguishes nulls and preserves microsecond precision."""
    ts_format = "yyyy-MM-dd HH:mm:ss.SSSSSS"
    options = f"map('timeZone', 'UTC', 'timestampFormat', '{ts_format}', 'timestampNTZFormat', '{ts_format}')"
    return f"md5(to_json({struct_expr}, {options}))"


def _sequence_bucket(data_type: DataType) -> str:
    """Build an expression that buckets the sequence column into contiguous ranges."""
    match data_type:
        case TimestampType():
            return f"unix_micros({SEQUENCE}) DIV {MICROS_PER_HOUR}"
        case NumericType():
            return f"floor({SEQUENCE} / 1048576)"
        case StringType() | TimestampNTZType():
            return f"left(string({SEQUENCE}), {len('yyyy-MM-dd HH')})"
        case DateType():
            return SEQUENCE
    raise TypeError(f"A history cannot be sequenced by {data_type.simpleString()}")
