"""Destination tables stored as one Parquet folder per write, so that batches can be retried safely.

A folder name encodes the batch, attempt and write kind, as in ``batch_7_try_1_full``. A write is committed
once its folder contains ``_SUCCESS``. A later attempt at a batch supersedes the earlier one. Existing
folders are never modified, so readers never see a partial write. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.columns import METADATA_COLUMNS, HIDDEN
from headrace.functions.sql import all_of, with_columns, ident, idents, project
from headrace.operators.changes import get_latest_records
from headrace.operators.joins import semi_join
from headrace.storage.folders import Location

_PATCHES_BEFORE_COMPACTION = 8
_PATCH = "_patch"
_FOLDER = re.compile(r"batch_(-?\d+)_try_(\d+)_(full|added|patch)")


class WriteKind(StrEnum):
    FULL = "full"
    """A full snapshot of the table."""
    ADDED = "added"
    """Rows appended to the existing data."""
    PATCH = "patch"
    """All rows for a set of keys, replacing the existing rows for those keys."""


class TableWrite(NamedTuple):
    batch: int
    attempt: int
    holds: WriteKind

    @property
    def folder(self) -> str:
        return f"batch_{self.batch}_try_{self.attempt}_{self.holds}"


class StagedWrite(NamedTuple):
    """Rows written to a staging folder with their patch number, ready to be committed to a table."""

    folder: Location
    schema: StructType


class Table:
    """A stored table. Writes apply in batch number order; omit ``batch`` to write the next batch."""

    def __init__(self, location: Location):
        self.location = location
        self._schemas: dict[TableWrite, StructType] = {}

    def last_batch(self) -> int | None:
        return next((write.batch for write in self._newest_first()), None)

    def read(self) -> DataFrame:
        """Read the table, excluding hidden rows and metadata columns."""
        stored_df = self.stored()
        if stored_df is None:
            raise FileNotFoundError(
                f"No table has been written at {self.location.path}"
            )
        return select_visible(stored_df)

    def stored(self, before: int | None = None) -> DataFrame | None:
        """Return all stored rows, optionally as they were before a given batch, or None if nothing was written."""
        writes = self._in_effect(before)
        scans = {
            layer: self._scan(layer_writes, writes[0])
            for layer, layer_writes in _group_writes_by_layer(writes).items()
        }
        if "patches" in scans:
            return self.location.spark.sql(self._query(writes), **scans)
        return scans["base"].drop(_PATCH) if scans else None

    def as_sql(self) -> str:
        """Return a SQL query equivalent to ``read`` over the current folders, for use as a catalog view."""
        if self._columns((writes := self._in_effect())[0]) != self._columns(writes[-1]):
            # Compact to a single schema, because SQL cannot select columns that are missing from a folder.
            self.compact()
            writes = self._in_effect()
        scans = {
            layer: "parquet."
            + ident(
                f"{self.location.qualified()}/{{{','.join(write.folder for write in layer_writes)}}}"
            )
            for layer, layer_writes in _group_writes_by_layer(writes).items()
        }
        columns = self._columns(writes[0])
        select_list = idents(name for name in columns if name not in METADATA_COLUMNS)
        condition = f"NOT {HIDDEN}" if HIDDEN in columns else "TRUE"
        return f"SELECT {select_list} FROM ({self._query(writes).format(**scans)}) WHERE {condition}"

    def append(self, rows: DataFrame, batch: int | None = None) -> None:
        self._write(rows, self._numbered(batch), WriteKind.ADDED)

    def replace(self, rows: DataFrame | StagedWrite, batch: int | None = None) -> None:
        """Overwrite the table's data and schema."""
        self._write(rows, self._numbered(batch), WriteKind.FULL)

    def patch(
        self,
        rows: DataFrame | StagedWrite,
        keys: Sequence[str],
        batch: int | None = None,
    ) -> None:
        """Replace all stored rows whose key appears in ``rows``, using null-safe key equality.

        Only ``rows`` is written, regardless of table size. The table is compacted once several patches have
        accumulated and reached half the size of the base data.
        """
        batch = self._numbered(batch)
        key_file = self.location / "keys.json"
        if not (prior_writes := self._in_effect(batch)):
            return self.replace(rows, batch)
        if not key_file.exists():
            key_file.create_text(json.dumps(list(keys)))
        elif self._keys() != list(keys):
            raise ValueError(
                f"The table at {self.location.path} is keyed by {self._keys()}, not {keys}"
            )
        self._write(
            rows if isinstance(rows, StagedWrite) else with_patch_number(rows, batch),
            batch,
            WriteKind.PATCH,
        )
        if len(prior_writes) % _PATCHES_BEFORE_COMPACTION == 0:
            *patch_sizes, base_size = [
                (self.location / write.folder).size() for write in self._in_effect()
            ]
            if 2 * sum(patch_sizes) >= base_size:
                self.compact()

    def upsert(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        batch: int | None = None,
    ) -> None:
        """Keep the latest row per key according to ``order_by``. Reads only the table's key and ordering columns."""
        self.patch(self._winners(changes_df, keys, order_by, batch), keys, batch)

    def compact(self) -> None:
        """Rewrite the table as a single snapshot to make reads cheaper, without changing its rows."""
        self.replace(self.stored(), self.last_batch())

    def superseded_folders(self) -> list[str]:
        """List the folders a retention job can delete: those not needed by readers or by a retry of the last batch."""
        last_batch = self.last_batch()
        if last_batch is None:
            return []
        retained_writes = {*self._in_effect(), *self._in_effect(before=last_batch)}
        return [
            self._path(write)
            for write in self._begun()
            if write.batch < last_batch and write not in retained_writes
        ]

    def _winners(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        batch: int | None,
    ) -> DataFrame:
        """Return the latest change per key, excluding changes older than a stored row with the same key."""
        version_expr = f"struct({idents(order_by)})"
        latest_df = get_latest_records(changes_df, keys, [version_expr])
        if prior_writes := self._in_effect(batch):
            key_expr = f"struct({idents(keys)})"
            existing_df = project(
                semi_join(self._scan(prior_writes, prior_writes[0]), changes_df, keys),
                _key=key_expr,
                _rank=version_expr,
            )
            latest_df = latest_df.join(
                existing_df,
                F.expr(f"_key = {key_expr} AND _rank > {version_expr}"),
                "left_anti",
            )
        return latest_df

    def _query(self, writes: Sequence[TableWrite]) -> str:
        """Build a SQL template for the stored rows, with ``{base}`` and ``{patches}`` as scan placeholders."""
        select_list = _escape_braces(idents(self._columns(writes[0])))
        if "patches" not in _group_writes_by_layer(writes):
            return f"SELECT {select_list} FROM {{base}}"
        keys_by_alias = {
            f"_key_{index}": _escape_braces(ident(key))
            for index, key in enumerate(self._keys())
        }
        latest_patch_sql = f"(SELECT {', '.join(keys_by_alias.values())}, max({_PATCH}) FROM {{patches}} GROUP BY ALL)"
        join_clause = f"{latest_patch_sql} AS t({', '.join(keys_by_alias)}, _newest) ON {all_of(map(' <=> '.join, keys_by_alias.items()))}"
        union_sql = f"SELECT {select_list}, {_PATCH} FROM {{patches}} UNION ALL SELECT {select_list}, NULL FROM {{base}}"
        return f"SELECT {select_list} FROM ({union_sql}) ANTI JOIN {join_clause} AND NOT ({_PATCH} <=> _newest)"

    def _keys(self) -> list[str]:
        return json.loads((self.location / "keys.json").read_text())

    def _numbered(self, batch: int | None) -> int:
        if batch is not None:
            return batch
        last_batch = self.last_batch()
        return 0 if last_batch is None else last_batch + 1

    def _begun(self) -> list[TableWrite]:
        matches = filter(None, map(_FOLDER.fullmatch, self.location.names()))
        return sorted(
            TableWrite(int(match[1]), int(match[2]), WriteKind(match[3]))
            for match in matches
        )

    def _newest_first(self, before: int | None = None) -> Iterator[TableWrite]:
        """Yield the latest committed attempt of each batch, newest batch first."""
        for write in reversed(self._begun()):
            if (before is None or write.batch < before) and self._is_complete(write):
                before = write.batch
                yield write

    def _is_complete(self, write: TableWrite) -> bool:
        return (
            write in self._schemas
            or (self.location / write.folder / "_SUCCESS").exists()
        )

    def _in_effect(self, before: int | None = None) -> list[TableWrite]:
        """Return the active writes that make up the table, newest first."""
        writes = []
        for write in self._newest_first(before):
            writes.append(write)
            if write.holds == WriteKind.FULL:
                break
        return writes

    def _path(self, write: TableWrite) -> str:
        return (self.location / write.folder).path

    def _schema(self, write: TableWrite) -> StructType:
        if write not in self._schemas:
            self._schemas[write] = self.location.spark.read.parquet(
                self._path(write)
            ).schema
        return self._schemas[write]

    def _columns(self, write: TableWrite) -> list[str]:
        return [name for name in self._schema(write).names if name != _PATCH]

    def _scan(
        self, writes: Sequence[TableWrite], latest_write: TableWrite
    ) -> DataFrame:
        """Read folders with the latest write's schema, so that columns added later are null in older writes."""
        return self.location.spark.read.schema(self._schema(latest_write)).parquet(
            *map(self._path, writes)
        )

    def _write(
        self, rows: DataFrame | StagedWrite, batch: int, kind: WriteKind
    ) -> None:
        attempts = [write.attempt for write in self._begun() if write.batch == batch]
        write = TableWrite(batch, max(attempts, default=0) + 1, kind)
        if isinstance(rows, StagedWrite):
            # Write the _SUCCESS marker last, because folder moves are not atomic on object stores.
            (self.location / write.folder).publish(rows.folder)
            (self.location / write.folder / "_SUCCESS").create_text("")
        else:
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(self._path(write))
        self._schemas[write] = rows.schema


def select_visible(rows: DataFrame) -> DataFrame:
    """Drop hidden rows and metadata columns."""
    if HIDDEN in rows.columns:
        rows = rows.filter(f"NOT {HIDDEN}")
    return rows.drop(*(name for name in rows.columns if name in METADATA_COLUMNS))


def with_patch_number(rows: DataFrame, batch: int) -> DataFrame:
    """Add the patch number column, which lets later patches supersede earlier ones."""
    return with_columns(rows, **{_PATCH: f"{batch}L"})


def _group_writes_by_layer(writes: Sequence[TableWrite]) -> dict[str, list[TableWrite]]:
    layers: dict[str, list[TableWrite]] = {}
    for write in writes:
        layers.setdefault(
            "patches" if write.holds == WriteKind.PATCH else "base", []
        ).append(write)
    return layers


def _escape_braces(text: str) -> str:
    return text.replace("{", "{{").replace("}", "}}")
