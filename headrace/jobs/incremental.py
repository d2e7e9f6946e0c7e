"""Cursor-based incremental load jobs over the landing tables."""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from headrace.connectors import chat, crm
from headrace.functions.sql import (
    aggregate,
    case_when,
    literal,
    over,
    project,
    union_by_name,
)
from headrace.operators import incremental
from headrace.operators.joins import flag_matches, lookup_join
from headrace.sinks.warehouse import Warehouse
from headrace.sources.landing import (
    CHAT_MESSAGES,
    CRM_CHANGES,
    DIRECTORY_SNAPSHOTS,
    SENSOR_READINGS,
)
from headrace.storage.scratch import materialize

_TABLE_KEY = ("object_type",)
_CHANNEL_KEY = ("team_id", "channel_id")


def incremental_slice(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    start: datetime,
    run_start: datetime,
    starting_cursors: Mapping[str, datetime] | None = None,
) -> DataFrame:
    """Read each CRM table's changes between its cursor and ``run_start``, then advance the cursor.

    ``starting_cursors`` are used until the warehouse has stored cursors. A table without a cursor begins at
    ``start``. Rows are written before the cursors advance, so a failure between the two writes loses no data.
    """
    name = "crm_slice"
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(name)
    cursor_table = warehouse.cursors(name)
    cursors = cursor_table.stored()
    if cursors is None:
        map_entries = ", ".join(
            f"{literal(object_type)}, {literal(cursor)}"
            for object_type, cursor in (starting_cursors or {}).items()
        )
        cursors = spark.sql(
            f"SELECT explode(CAST(map({map_entries}) AS MAP<STRING, TIMESTAMP>)) AS (object_type, cursor)"
        )
    changes = _read_upserts(spark, landing_dir).select(
        "change_no", *crm.KEYS, "updated_at", "properties"
    )
    table.replace(
        incremental.filter_incremental(
            changes, cursors, _TABLE_KEY, "updated_at", start, run_start
        ).distinct()
    )
    cursor_table.replace(
        incremental.advance_cursors(cursors, table.read(), _TABLE_KEY, "updated_at")
    )
    return lookup_join(
        table.read(),
        project(cursor_table.read(), *_TABLE_KEY, next_cursor="cursor"),
        _TABLE_KEY,
    )


def bounded_batch(
    spark: SparkSession, landing_dir: str, *, cursor: datetime, max_records: int = 200
) -> DataFrame:
    """Return each tag's oldest ``max_records`` readings after ``cursor``, plus any ties on ``sample_time``."""
    readings = SENSOR_READINGS.read(spark, landing_dir).select(
        "reading_no", "tag_webid", "sample_time", "raw_value"
    )
    pending_readings = readings.filter(
        f"tag_webid IS NOT NULL AND sample_time > {literal(cursor)}"
    ).distinct()
    return incremental.limit_batch(
        pending_readings, ["tag_webid"], "sample_time", max_records
    )


def lookback_refresh(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_run: datetime,
    lookback: timedelta = timedelta(hours=6),
) -> DataFrame:
    """Upsert CRM objects starting ``lookback`` before each table's cursor, and report the ``action`` per object.

    An empty warehouse gets an initial load of the rows fetched up to ``first_run``. Late-arriving rows older than
    the lookback window are missed, which is the trade-off for avoiding a full reload.
    """
    name = "crm_refreshed"
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(name)
    cursor_table = warehouse.cursors(name)
    changes = _read_upserts(spark, landing_dir).filter(
        "record_id IS NOT NULL AND updated_at IS NOT NULL"
    )
    columns = (*crm.KEYS, "change_no", "updated_at", "properties")

    def commit_batch(rows: DataFrame, run_time: datetime, batch_id: int) -> None:
        table.upsert(
            rows.select(*columns), crm.KEYS, ("updated_at", "change_no"), batch_id
        )
        cursor_table.replace(
            incremental.advance_cursors(
                cursor_table.stored(), rows, _TABLE_KEY, "updated_at", run_time
            ),
            batch_id,
        )

    if cursor_table.last_batch() is None:
        commit_batch(
            changes.filter(f"fetched_at <= {literal(first_run)}"), first_run, batch_id=0
        )
    refresh_batch_id = cursor_table.last_batch() + 1
    recent_changes = incremental.filter_with_lookback(
        changes, cursor_table.read(), _TABLE_KEY, "updated_at", lookback
    )
    commit_batch(recent_changes, datetime.now(UTC), refresh_batch_id)

    previous_state = project(
        table.stored(before=refresh_batch_id), *crm.KEYS, _before="change_no"
    )
    action = case_when(
        {"_before IS NULL": "'inserted'", "_before != change_no": "'updated'"},
        otherwise="'kept'",
    )
    return project(
        lookup_join(table.read(), previous_state, crm.KEYS), *columns, action=action
    )


def windowed_catch_up(
    spark: SparkSession,
    landing_dir: str,
    *,
    run_start: datetime,
    width: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Split each CRM table's backlog into numbered, fixed-duration backfill windows, skipping empty ones."""
    changes = _read_upserts(spark, landing_dir).select(
        "change_no", *crm.KEYS, "updated_at"
    )
    rows = incremental.assign_backfill_windows(
        changes, _TABLE_KEY, "updated_at", width, run_start
    ).distinct()
    group_keys = (*_TABLE_KEY, "window_start", "window_end")
    agg_exprs = {
        "row_count": "count(*)",
        "record_count": "count(DISTINCT record_id)",
        "max_cursor": "max(updated_at)",
    }
    batch_no = f"bigint(row_number() {over(_TABLE_KEY, 'window_start')}) AS batch_no"
    return aggregate(rows, group_keys, **agg_exprs).selectExpr(
        *group_keys, batch_no, *agg_exprs
    )


def scoped_cursors(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    first_run: datetime,
) -> DataFrame:
    """Advance each chat channel's cursor, initializing the cursors as of ``first_run`` if none are stored.

    A channel missing from the latest directory snapshot is marked as failed: it reads no rows and its cursor is
    unchanged. Other channels are unaffected.
    """
    cursor_table = Warehouse(spark, warehouse_dir).cursors("chat_channels")
    deliveries = CHAT_MESSAGES.read(spark, landing_dir).select(
        "delivery_no", "fetched_at", *_CHANNEL_KEY, "modified_at"
    )
    saved_cursors = cursor_table.stored()
    first_run_sql = literal(first_run)
    if saved_cursors is None:
        initial_rows = deliveries.filter(f"fetched_at <= {first_run_sql}")
        saved_cursors = materialize(
            aggregate(
                initial_rows,
                _CHANNEL_KEY,
                new_cursor="max(modified_at)",
                fetched_through=first_run_sql,
            )
        )
    # Only read rows fetched after the earliest high-water mark across all channels.
    start = _collect_timestamp_literal(
        saved_cursors, "min(fetched_through)", first_run_sql
    )
    recent_rows = deliveries.filter(f"fetched_at > {start}")
    cursors = _get_channel_cursors(recent_rows, saved_cursors, start)
    end = _collect_timestamp_literal(recent_rows, "max(fetched_at)", start)
    is_pending = "fetched_at > fetched_through AND (modified_at < cursor) IS NOT TRUE"
    pending_rows = (
        lookup_join(recent_rows, cursors, _CHANNEL_KEY).filter(is_pending).distinct()
    )
    channel_stats = aggregate(
        pending_rows, _CHANNEL_KEY, _rows="count(*)", _modified="max(modified_at)"
    )
    snapshot = chat.get_latest_snapshot(DIRECTORY_SNAPSHOTS.read(spark, landing_dir))
    listed_channels = project(
        snapshot.filter("entity = 'channels'"), channel_id="entity_id"
    )
    new_cursor = "IF(_listed, greatest(cursor, _modified), cursor)"
    cursor_table.replace(
        project(
            flag_matches(
                lookup_join(cursors, channel_stats, _CHANNEL_KEY),
                listed_channels,
                ["channel_id"],
                "_listed",
            ),
            *_CHANNEL_KEY,
            old_cursor="cursor",
            new_cursor=new_cursor,
            row_count="IF(_listed, coalesce(_rows, 0), 0)",
            status=case_when(
                {"NOT _listed": "'failed'", f"{new_cursor} <=> cursor": "'idle'"},
                otherwise="'advanced'",
            ),
            fetched_through=f"IF(_listed, greatest(fetched_through, {end}), fetched_through)",
        )
    )
    return cursor_table.read().drop("fetched_through")


def _get_channel_cursors(
    recent_rows: DataFrame, saved_cursors: DataFrame, start: str
) -> DataFrame:
    """Return each channel's ``cursor`` and fetch-time high-water mark. A new channel begins at ``start``."""
    existing_cursors = project(
        saved_cursors, *_CHANNEL_KEY, "fetched_through", cursor="new_cursor"
    )
    all_cursors = union_by_name(
        [existing_cursors, project(recent_rows, *_CHANNEL_KEY, fetched_through=start)]
    )
    return materialize(
        aggregate(
            all_cursors,
            _CHANNEL_KEY,
            cursor="max(cursor)",
            fetched_through="max(fetched_through)",
        )
    )


def _collect_timestamp_literal(rows: DataFrame, agg_expr: str, otherwise: str) -> str:
    """Collect a timestamp aggregate as a SQL literal to allow predicate pushdown."""
    return f"timestamp_micros({rows.selectExpr(f'unix_micros(nvl({agg_expr}, {otherwise}))').first()[0]})"


def _read_upserts(spark: SparkSession, landing_dir: str) -> DataFrame:
    return CRM_CHANGES.read(spark, landing_dir).filter("archived IS NOT TRUE")
