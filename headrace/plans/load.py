"""Sync a destination with its source table, with exactly-once semantics across restarts."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import TimestampType

from headrace.columns import (
    ARRIVAL_ORDER,
    METADATA_COLUMNS,
    DAY,
    DELETED,
    HIDDEN,
    REJECTION_REASON,
    SEQUENCE,
)
from headrace.functions.sql import (
    aggregate,
    all_of,
    case_when,
    with_columns,
    coalesce,
    ident,
    idents,
    literal,
    project,
    union_by_name,
)
from headrace.operators.changes import (
    VALIDITY_COLUMNS,
    get_affected_history,
    build_change_feed,
    check_validity_column_conflicts,
    deduplicate_records,
    get_latest_records,
    mark_versions,
    get_value_columns,
)
from headrace.operators.incremental import cap_cursor
from headrace.operators.joins import lookup_join
from headrace.operators.reshape import json_text
from headrace.plans.progress import LoadCheckpoint
from headrace.plans.snapshots import extend_history
from headrace.plans.spec import BatchContext, Mode, TablePlan
from headrace.session import run_concurrently
from headrace.sinks.split import Member, SplitTable
from headrace.sinks.tables import Table, select_visible
from headrace.sinks.warehouse import Warehouse
from headrace.sources.landing import LandedTable
from headrace.sources.reader import Positions, Reader
from headrace.storage.scratch import observe_metrics, staged
from headrace.streaming.landed import (
    LandedStreams,
    StreamReader,
    process_available_batches,
)

logger = logging.getLogger(__name__)

MAX_SPLIT_TABLES = 500


@dataclass(frozen=True)
class IngestContext:
    """Settings and state shared by all loads in a single ``ingest`` call."""

    landing_dir: str
    warehouse: Warehouse
    streams: LandedStreams | None
    max_batch_bytes: int
    load_count: int
    scans: dict[LandedTable, DataFrame] = field(default_factory=dict)


class _LoadStats(NamedTuple):
    accepted: int
    rejected: int = 0


class TableLoader:
    """Decodes new input, quarantines invalid rows, and writes valid rows according to the plan.

    Every write is tagged with the batch number, so an interrupted batch is safe to retry: the retry builds on
    the preceding batches and supersedes any partial output from the failed attempt.
    """

    def __init__(self, plan: TablePlan, run: IngestContext):
        self._plan = plan
        self._table = plan.table
        self._name = plan.destination
        self._run = run
        self._warehouse = run.warehouse
        self._spark = run.warehouse.spark
        self._is_snapshot = (
            plan.table.mode == Mode.SNAPSHOT and not plan.table.restated_by
        )
        self._is_stream = (
            bool(run.streams) and plan.table.streams and not self._is_snapshot
        )
        self._folder = run.warehouse.load_folder(self._name)
        self._progress = LoadCheckpoint.restore(
            self._folder / "progress", self._layout()
        )

    def run(self) -> LoadCheckpoint:
        """Load all available input. Nothing is written if there is no new input."""
        if self._is_stream:
            self._run_as_stream()
        else:
            while self._take_next_batch():
                logger.info(
                    "%s has more backlog after %s", self._name, self._progress.positions
                )
        return self._progress

    def _layout(self) -> str:
        table = self._table
        read_mode = f"stream {dict(table.options)}" if self._is_stream else "batch"
        history_mode = "history" if self._plan.keeps_history else "current"
        return f"{read_mode} {table.mode} {history_mode} keys={','.join(table.keys)} sequence={table.cursor}"

    def _run_as_stream(self) -> None:
        reader = self._reader(StreamReader, streams=self._run.streams)
        stream_df = self._decode(reader)
        process_available_batches(
            stream_df, self._folder / "checkpoint", partial(self._store_batch, reader)
        )
        if self._progress.batch is None:
            # Nothing has landed yet, so write an empty table to give readers the correct schema.
            self._store_batch(
                reader, self._spark.createDataFrame([], stream_df.schema), -1
            )

    def _take_next_batch(self) -> bool:
        """Load the next batch after the checkpointed position and return whether any backlog remains."""
        checkpoint = self._progress
        table = self._table
        max_bytes = self._run.max_batch_bytes
        batch_id = 0 if checkpoint.batch is None else checkpoint.batch + 1
        reader = self._reader(
            Reader,
            positions=checkpoint.positions,
            previous_options=checkpoint.options,
            max_bytes=max_bytes,
            earlier_inventory=lambda landed_table: self._inventory(landed_table).stored(
                before=batch_id
            ),
        )
        if checkpoint.options == table.options and not reader.has_new_rows():
            return False
        # Changed options can select previously skipped rows. A merge handles this with a full reload. That would
        # duplicate rows in append mode, so an append can only add scopes, each resuming from its own position.
        changed_options = {
            name
            for name, value in table.options.items()
            if batch_id and checkpoint.options.get(name) != value
        }
        reconfigured = bool(changed_options - set(table.advancing_options))
        resume_per_scope = reconfigured and table.mode == Mode.APPEND
        if resume_per_scope and not changed_options <= set(table.scope_options):
            raise ValueError(
                f"{self._name} was appended to with other {sorted(changed_options)}; use a new destination"
            )
        if self._is_snapshot or reconfigured:
            reader = self._reader(
                Reader,
                max_bytes=None if self._is_snapshot or resume_per_scope else max_bytes,
            )
        decoded_df = self._decode(reader)
        is_full_reload = self._is_snapshot or reconfigured and not resume_per_scope
        self._store_batch(
            reader,
            self._unread_in_scope(decoded_df) if resume_per_scope else decoded_df,
            batch_id,
            is_full_reload,
        )
        return reader.leaves_backlog

    def _inventory(self, landed_table: LandedTable) -> Table:
        return self._warehouse.load_table(self._name, f"seen_{landed_table.name}")

    def _reader(self, reader_cls: type[Reader], **kwargs: object) -> Reader:
        context = self._run
        common_kwargs = {
            "destination": self._warehouse.table(self._name),
            "scans": context.scans,
            "sharers": context.load_count,
        }
        return reader_cls(
            self._spark,
            context.landing_dir,
            self._table.options,
            **common_kwargs,
            **kwargs,
        )

    def _decode(self, reader: Reader) -> DataFrame:
        df = self._table.decode(reader)
        if self._plan.merges:
            deletes_df = (
                self._table.deletes(reader)
                if self._table.mode == Mode.CDC_WITH_DELETES
                else None
            )
            df = build_change_feed(df, deletes_df, ident(self._table.cursor))
        elif self._plan.only_copies and REJECTION_REASON not in df.columns:
            return df
        null_checks = {
            f"{ident(name)} IS NULL": literal(f"missing_{name}")
            for name in self._plan.required
        }
        existing_reason = [REJECTION_REASON] if REJECTION_REASON in df.columns else []
        return with_columns(
            df,
            **{
                REJECTION_REASON: coalesce(
                    *existing_reason, case_when(null_checks, "string(NULL)")
                )
            },
        )

    def _unread_in_scope(self, df: DataFrame) -> DataFrame:
        scope_columns = self._table.cursor_scope
        positions_df = project(
            self._warehouse.cursors(self._name).read(),
            *scope_columns,
            _read="landed_through",
        )
        return (
            lookup_join(df, positions_df, scope_columns)
            .filter(f"_read IS NULL OR {ARRIVAL_ORDER}[0] > _read")
            .drop("_read")
        )

    def _store_batch(
        self,
        reader: Reader,
        decoded_df: DataFrame,
        batch_id: int,
        is_full_reload: bool = False,
    ) -> None:
        """Write and checkpoint a batch. ``is_full_reload`` means input is read from the start, so rejects and counts reset."""
        checkpoint = self._progress
        if checkpoint.batch is not None and batch_id <= checkpoint.batch:
            return
        if REJECTION_REASON in decoded_df.columns:
            stats, positions = self._check_and_store(
                reader, decoded_df, batch_id, is_full_reload
            )
        else:
            stats, positions = self._copy(reader, decoded_df, batch_id)
        logger.info(
            "%s batch %d: %d rows accepted, %d rejected",
            self._name,
            batch_id,
            stats.accepted,
            stats.rejected,
        )
        if is_full_reload:
            checkpoint = LoadCheckpoint(checkpoint.layout)
        totals = {
            "accepted": checkpoint.accepted + stats.accepted,
            "rejected": checkpoint.rejected + stats.rejected,
        }
        self._progress = replace(
            checkpoint,
            batch=batch_id,
            positions=positions,
            options=self._table.options,
            **totals,
        )
        self._progress.save(self._folder / "progress")

    def _copy(
        self, reader: Reader, decoded_df: DataFrame, batch_id: int
    ) -> tuple[_LoadStats, Positions]:
        """Write a batch that needs no validation or tracking in a single pass, without staging."""
        observed_df, observation = observe_metrics(decoded_df, accepted="count(*)")
        positions = self._finish(
            reader,
            [partial(self._write, self._warehouse.table(self._name), observed_df)],
            batch_id,
        )
        return _LoadStats(**observation.get), positions

    def _check_and_store(
        self, reader: Reader, decoded_df: DataFrame, batch_id: int, is_full_reload: bool
    ) -> tuple[_LoadStats, Positions]:
        """Stage a batch so it is decoded only once, then write its accepted rows, rejects and cursors."""
        count_exprs = {
            "accepted": f"count_if({REJECTION_REASON} IS NULL)",
            "rejected": f"count({REJECTION_REASON})",
        }
        observed_df, observation = observe_metrics(
            decoded_df, **count_exprs, **self._cursor_totals(decoded_df)
        )
        with staged(observed_df) as staged_df:
            metrics = observation.get
            accepted_df = staged_df.filter(f"{REJECTION_REASON} IS NULL").drop(
                REJECTION_REASON
            )
            writes = [
                partial(self._write, *part)
                for part in self._parts(self._prepare(accepted_df, reader, batch_id))
            ]
            writes.append(partial(self._set_aside_rejects, staged_df, is_full_reload))
            if self._table.cursor:
                writes.append(partial(self._advance_cursors, staged_df, metrics))
            return _LoadStats(metrics["accepted"], metrics["rejected"]), self._finish(
                reader, writes, batch_id
            )

    def _finish(
        self, reader: Reader, writes: list[Callable[[int], None]], batch_id: int
    ) -> Positions:
        """Run a batch's writes concurrently and return the reader's end positions, computed in parallel."""
        if self._table.mode == Mode.APPEND:
            writes += [
                partial(self._inventory(landed_table).replace, inventory_df)
                for landed_table, inventory_df in reader.inventories().items()
            ]
        return run_concurrently(
            self._spark,
            [reader.reached, *(partial(write, batch_id) for write in writes)],
        )[0]

    def _set_aside_rejects(
        self, df: DataFrame, is_full_reload: bool, batch_id: int
    ) -> None:
        rejected_df = project(
            df.filter(f"{REJECTION_REASON} IS NOT NULL"),
            problem=REJECTION_REASON,
            landing_no=f"{ARRIVAL_ORDER}[0]",
            place=f"slice({ARRIVAL_ORDER}, 2, array_size({ARRIVAL_ORDER}))",
            decoded=json_text(f"struct({idents(get_value_columns(df, []))})"),
        )
        rejects_table = self._warehouse.rejects(self._name)
        (rejects_table.replace if is_full_reload else rejects_table.append)(
            rejected_df, batch_id
        )

    def _prepare(
        self, accepted_df: DataFrame, reader: Reader, batch_id: int
    ) -> DataFrame:
        table, warehouse = self._table, self._warehouse
        if table.prepare:
            batch = BatchContext(
                batch_id,
                reader,
                partial(warehouse.load_table, self._name),
                warehouse.files(self._name),
            )
            return table.prepare(accepted_df, batch)
        if self._is_snapshot:
            return (
                get_latest_records(accepted_df, table.keys, [ARRIVAL_ORDER])
                if table.keys
                else deduplicate_records(select_visible(accepted_df))
            )
        return accepted_df

    def _parts(self, df: DataFrame) -> list[tuple[Table, DataFrame]]:
        get_table = partial(self._warehouse.table, self._name)
        split_column = self._table.split_by
        counts = (
            aggregate(df, [split_column], _count="count(*)").take(MAX_SPLIT_TABLES + 1)
            if split_column
            else []
        )
        if len(counts) > MAX_SPLIT_TABLES:
            raise ValueError(
                f"{self._name} would be split into over {MAX_SPLIT_TABLES} tables by {split_column}"
            )
        members = [
            Member(value, get_table(value), count)
            for value, count in counts
            if value is not None
        ]
        if len(members) > 1 and self._plan.only_upserts:
            return [(SplitTable(self._folder, split_column, members), df)]
        parts = [
            (
                member.table,
                df.filter(f"{ident(split_column)} = {literal(member.value)}"),
            )
            for member in members
        ]
        return parts or [(get_table(), df)]

    def _write(self, destination: Table, df: DataFrame, batch_id: int) -> None:
        if self._plan.keeps_history:
            check_validity_column_conflicts(df)
        if self._table.restated_by:
            destination.patch(self._combined(df), self._table.restated_by, batch_id)
        elif self._plan.merges:
            self._merge(destination, df, batch_id)
        else:
            live_df = df.filter(f"NOT {DELETED}") if DELETED in df.columns else df
            if self._plan.keeps_history:
                snapshot_df = with_columns(
                    select_visible(live_df), _snapshot=str(batch_id)
                )
                tracked_columns = self._tracked(live_df)
                extend_history(
                    destination,
                    self._table.keys,
                    "_snapshot",
                    tracked_columns,
                    snapshot_df,
                    [batch_id],
                    batch_id,
                )
            elif self._is_snapshot:
                destination.replace(select_visible(live_df), batch_id)
            else:
                destination.append(
                    live_df.drop(*set(METADATA_COLUMNS) - {DAY}), batch_id
                )

    def _merge(self, destination: Table, df: DataFrame, batch_id: int) -> None:
        """Merge changes, retaining hidden tombstones so a late-arriving older upsert cannot restore a deleted key."""
        keys = self._table.keys
        has_sequence = SEQUENCE in df.columns
        changes_df = df if has_sequence else build_change_feed(df, None, f"{batch_id}L")
        if self._plan.keeps_history:
            stored_df = destination.stored(before=batch_id)
            feed_df = (
                changes_df
                if stored_df is None
                else union_by_name(
                    [changes_df, get_affected_history(stored_df, changes_df, keys)]
                )
            )
            destination.patch(self._combined(feed_df), [*keys, SEQUENCE], batch_id)
        elif has_sequence:
            destination.upsert(
                with_columns(changes_df, **{HIDDEN: DELETED}),
                keys,
                [SEQUENCE, *self._table.tie_break],
                batch_id,
            )
        else:
            destination.patch(self._combined(changes_df), keys, batch_id)

    def _combined(self, feed_df: DataFrame) -> DataFrame:
        """Convert a change feed to SCD Type 2 versions if history is kept, otherwise to the latest record per key."""
        table = self._table
        keys = list(dict.fromkeys([*table.restated_by, *table.keys]))
        if self._plan.keeps_history:
            return mark_versions(
                feed_df,
                keys,
                table.tie_break,
                self._tracked(feed_df.drop(*VALIDITY_COLUMNS)),
            )
        return with_columns(
            get_latest_records(feed_df, keys, [SEQUENCE, *table.tie_break]),
            **{HIDDEN: DELETED},
        )

    def _tracked(self, df: DataFrame) -> list[str]:
        return get_value_columns(
            df, [*self._table.keys, self._table.cursor, *self._table.untracked]
        )

    def _cursor(self, df: DataFrame) -> str:
        cursor_expr = (
            f"IF({REJECTION_REASON} IS NULL, {ident(self._table.cursor)}, NULL)"
        )
        return (
            cap_cursor(cursor_expr, datetime.now(UTC))
            if self._has_time_cursor(df)
            else cursor_expr
        )

    def _has_time_cursor(self, df: DataFrame) -> bool:
        return (
            bool(self._table.cursor)
            and df.schema[self._table.cursor].dataType == TimestampType()
        )

    def _cursor_totals(self, df: DataFrame) -> dict[str, str]:
        """Return aggregates for an unscoped timestamp cursor, to be observed during staging to avoid another scan."""
        if self._table.cursor_scope or not self._has_time_cursor(df):
            return {}
        return {
            "cursor": f"max(unix_micros({self._cursor(df)}))",
            "landed_through": f"max({ARRIVAL_ORDER}[0])",
        }

    def _advance_cursors(
        self, df: DataFrame, metrics: Mapping[str, int | None], batch_id: int
    ) -> None:
        """Save each scope's high-water marks: the last landing number read and the source cursor for the next extraction."""
        scope_columns = self._table.cursor_scope
        cursors_table = self._warehouse.cursors(self._name)
        if "cursor" in metrics:
            cursor_expr, landed_through_expr = (
                f"bigint({literal(metrics[name])})"
                for name in ("cursor", "landed_through")
            )
            batch_cursors_df = self._spark.sql(
                f"SELECT timestamp_micros({cursor_expr}) AS cursor, {landed_through_expr} AS landed_through"
            )
        else:
            scoped_df = df.filter(
                all_of(f"{ident(column)} IS NOT NULL" for column in scope_columns)
            )
            batch_cursors_df = project(
                scoped_df,
                *scope_columns,
                cursor=self._cursor(df),
                landed_through=f"{ARRIVAL_ORDER}[0]",
            )
        cursor_dfs = [batch_cursors_df, cursors_table.stored(before=batch_id)]
        max_exprs = {"cursor": "max(cursor)", "landed_through": "max(landed_through)"}
        cursors_table.replace(
            aggregate(
                union_by_name(filter(None, cursor_dfs)), scope_columns, **max_exprs
            ),
            batch_id,
        )
