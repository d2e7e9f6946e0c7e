"""Source table definitions, user load configuration, and the plans resolved from them."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from enum import StrEnum

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED
from headrace.sinks.tables import Table
from headrace.sources.reader import Options, Reader
from headrace.storage.folders import Location


class _CaseInsensitiveEnum(StrEnum):
    @classmethod
    def _missing_(cls, value: object) -> _CaseInsensitiveEnum:
        for member in cls:
            if member == str(value).lower():
                return member
        raise ValueError(f"{value!r} is not one of {', '.join(cls)}")


class Mode(_CaseInsensitiveEnum):
    """The ingestion mode of a source table."""

    SNAPSHOT = "snapshot"
    CDC = "cdc"
    CDC_WITH_DELETES = "cdc_with_deletes"
    APPEND = "append"


class ScdType(_CaseInsensitiveEnum):
    """How the destination stores changes: current state, full history, or append-only."""

    CURRENT = "scd_type_1"
    HISTORY = "scd_type_2"
    APPEND_ONLY = "append_only"


@dataclass(frozen=True)
class BatchContext:
    """Context passed to a ``prepare`` step along with the batch's rows."""

    number: int
    reader: Reader
    state: Callable[[str], Table]
    """Opens a state table that persists across batches."""
    files: Location
    """The folder for files associated with the destination's rows."""


Decode = Callable[[Reader], DataFrame]
Prepare = Callable[[DataFrame, BatchContext], DataFrame]


@dataclass(frozen=True)
class SourceTable:
    """The definition of a table exposed by a source.

    Attributes:
        decode: Returns typed rows, each with its arrival order and, if invalid, a rejection reason.
        keys: Primary key columns. A snapshot without keys is deduplicated on the whole row.
        cursor: The column that orders changes for each key.
        deletes: Returns tombstones: the key columns, with the deletion time in the cursor column.
        required: Columns that must be non-null, or the row is rejected. Defaults to the keys and cursor the mode needs.
        tie_break: Orders changes with equal cursor values.
        untracked: Columns, in addition to the cursor, whose changes alone do not create a new history version.
        cursor_scope: The source keeps one cursor per value of these columns.
        split_by: Rows are routed to one destination table per value of this column.
        prepare: Transforms a batch's accepted rows before they are written. If it drops the sequence column,
            later batches take precedence. For a snapshot it must return one row per key.
        restated_by: Columns that define groups to overwrite. ``prepare`` returns all changes, old and new, for
            every group in its output, and these replace the destination's rows for that group.
        options: Supported options and their defaults.
        scope_options: Options that only filter on the values of ``cursor_scope``.
        advancing_options: Options that may change between runs, because ``decode`` handles the catch-up itself.
        streams: False if decoding needs rows from earlier runs, which a stream cannot read.
    """

    decode: Decode
    keys: Sequence[str] = ()
    cursor: str | None = None
    mode: Mode = Mode.CDC
    deletes: Decode | None = None
    required: Sequence[str] | None = None
    tie_break: Sequence[str] = (DELETED, ARRIVAL_ORDER)
    untracked: Sequence[str] = ()
    cursor_scope: Sequence[str] = ()
    split_by: str | None = None
    prepare: Prepare | None = None
    restated_by: Sequence[str] = ()
    options: Options = field(default_factory=dict)
    scope_options: Sequence[str] = ()
    advancing_options: Sequence[str] = ()
    streams: bool = True


Source = Mapping[str, SourceTable]


@dataclass(frozen=True)
class TableConfig:
    """Load configuration for one table. Unset fields fall back to the source's defaults; the SCD type defaults to 1."""

    source_table: str
    destination_table: str | None = None
    destination_catalog: str | None = None
    destination_schema: str | None = None
    mode: str | None = None
    scd_type: str | None = None
    primary_keys: str | Sequence[str] | None = None
    sequence_by: str | None = None
    options: Mapping[str, object] = field(default_factory=dict)

    @classmethod
    def of(cls, entry: TableConfig | Mapping[str, object] | str) -> TableConfig:
        """Build a config from a table name or a mapping, such as an entry in a JSON configuration file."""
        if isinstance(entry, Mapping):
            _validate_names(
                "settings", entry, [setting.name for setting in fields(cls)]
            )
            return cls(**entry)
        return cls(entry) if isinstance(entry, str) else entry

    @property
    def destination(self) -> str:
        """The destination's name, qualified only if both catalog and schema are set."""
        return ".".join(self._name_parts)

    @property
    def view_name(self) -> tuple[str, ...]:
        """The destination's catalog identifier parts, with the table name sanitized to letters, digits and '_'."""
        *qualifiers, name = self._name_parts
        return (*qualifiers, re.sub("[^A-Za-z0-9]", "_", name))

    @property
    def _name_parts(self) -> tuple[str, ...]:
        name = self.destination_table or self.source_table
        qualifiers = (self.destination_catalog, self.destination_schema)
        return (*qualifiers, name) if all(qualifiers) else (name,)


@dataclass(frozen=True)
class TablePlan:
    """A source table with the user's overrides applied."""

    destination: str
    table: SourceTable
    keeps_history: bool

    @classmethod
    def resolve(cls, source: Source, config: TableConfig) -> TablePlan:
        _validate_names("tables", [config.source_table], source)
        source_table = source[config.source_table]
        _validate_names(
            f"options of {config.source_table}", config.options, source_table.options
        )
        scd_type = ScdType(config.scd_type or ScdType.CURRENT)
        mode = Mode(config.mode or source_table.mode)
        keys = (
            [config.primary_keys]
            if isinstance(config.primary_keys, str)
            else config.primary_keys
        )
        option_overrides = {
            name: str(value)
            for name, value in config.options.items()
            if value is not None
        }
        table = replace(
            source_table,
            mode=Mode.APPEND if scd_type == ScdType.APPEND_ONLY else mode,
            keys=tuple(keys or source_table.keys),
            cursor=config.sequence_by or source_table.cursor,
            options={**source_table.options, **option_overrides},
        )
        if table.restated_by and table.mode != source_table.mode:
            if table.mode != Mode.APPEND:
                raise ValueError(
                    f"The mode of {config.source_table} must be {source_table.mode} or {Mode.APPEND}"
                )
            table = replace(
                table,
                restated_by=(),
                prepare=None if source_table.mode == Mode.SNAPSHOT else table.prepare,
            )
        plan = cls(config.destination, table, keeps_history=scd_type == ScdType.HISTORY)
        plan._check()
        return plan

    @property
    def merges(self) -> bool:
        return self.table.mode in (Mode.CDC, Mode.CDC_WITH_DELETES)

    @property
    def only_copies(self) -> bool:
        table = self.table
        return table.mode == Mode.APPEND and not (
            table.required or table.cursor or table.prepare or table.split_by
        )

    @property
    def only_upserts(self) -> bool:
        return self.merges and not (
            self.keeps_history or self.table.prepare or self.table.restated_by
        )

    @property
    def required(self) -> Sequence[str]:
        """The columns that must be non-null for a decoded row to be accepted."""
        table = self.table
        keys = () if table.mode == Mode.APPEND else table.keys
        if table.required is None:
            return (*keys, table.cursor) if self.merges else keys
        return table.required if table.prepare else (*table.required, *keys)

    def _check(self) -> None:
        if self.keeps_history and self.table.mode == Mode.APPEND:
            raise ValueError(
                f"{self.destination} is appended to; set mode to cdc for a history"
            )
        if (self.merges or self.keeps_history) and not self.table.keys:
            raise ValueError(f"{self.destination} needs primary_keys")
        if self.merges and not self.table.cursor:
            raise ValueError(f"{self.destination} needs sequence_by")
        if self.table.mode == Mode.CDC_WITH_DELETES and not self.table.deletes:
            raise ValueError(f"The source of {self.destination} has no delete feed")


def _validate_names(
    label: str, names: Sequence[str] | Mapping, valid_names: Sequence[str] | Mapping
) -> None:
    if unknown_names := sorted(set(names) - set(valid_names)):
        raise ValueError(
            f"Unknown {label}: {', '.join(unknown_names)}. Known: {', '.join(valid_names) or 'none'}"
        )
