"""Destinations split into one member table per column value, upserted and read without a query plan per member."""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from headrace.functions.sql import (
    Scalar,
    case_when,
    with_columns,
    ident,
    idents,
    literal,
    project,
)
from headrace.sinks.tables import (
    StagedWrite,
    WriteKind,
    Table,
    TableWrite,
    with_patch_number,
)
from headrace.storage.folders import Location
from headrace.storage.scratch import estimate_input_bytes

_MEMBER = "_member"
# Records take several times their on-disk size during a sort.
_SMALL_TASK_BYTES = 1 << 20
_FULL_TASK_BYTES = 8 << 20


class Member(NamedTuple):
    """The table for one value of the split column, and the batch's row count for that value."""

    value: Scalar
    table: Table
    row_count: int


class _MemberWrite(NamedTuple):
    table: Table
    write: TableWrite

    @property
    def holds(self) -> WriteKind:
        return self.write.holds


class TableGroup(Table):
    """Reads several member tables as one. The keys stored at the group's location include the split column."""

    def __init__(self, location: Location, tables: Sequence[Table]):
        super().__init__(location)
        self._tables = tables

    def _in_effect(self, before: int | None = None) -> list[_MemberWrite]:
        """Return the members' active writes, patches first, since the first write's schema is used to read them all."""
        writes = [
            _MemberWrite(table, write)
            for table in self._tables
            for write in table._in_effect(before)
        ]
        return sorted(
            writes, key=lambda w: (w.holds == WriteKind.PATCH, w.write), reverse=True
        )

    def _path(self, member_write: _MemberWrite) -> str:
        return member_write.table._path(member_write.write)

    def _schema(self, member_write: _MemberWrite) -> StructType:
        return member_write.table._schema(member_write.write)


class SplitTable(TableGroup):
    """Upserts a batch into all member tables with one query plan and one write. Other write modes are unsupported."""

    def __init__(
        self, location: Location, split_column: str, members: Sequence[Member]
    ):
        super().__init__(location, [member.table for member in members])
        self._column = split_column
        self._members = members

    def patch(self, rows: DataFrame, keys: Sequence[str], batch: int) -> None:
        """Stage rows partitioned by member index, then commit each partition to its member table."""
        staging_folder = self.location / f"draft-{uuid.uuid4().hex}"
        patch_df = with_patch_number(rows, batch)
        schema = patch_df.drop(_MEMBER).schema
        empty_df = rows.drop(_MEMBER).limit(0)
        try:
            patch_df.write.partitionBy(_MEMBER).parquet(staging_folder.path)
            for index, table in enumerate(self._tables):
                folder = staging_folder / f"{_MEMBER}={index}"
                table.patch(
                    StagedWrite(folder, schema) if folder.exists() else empty_df,
                    keys,
                    batch,
                )
        finally:
            staging_folder.remove()
        if not (key_file := self.location / "keys.json").exists():
            key_file.create_text(json.dumps(self._with_column(keys)))

    def _winners(
        self,
        changes_df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        batch: int | None,
    ) -> DataFrame:
        """Return the rows to upsert with their member index, selected using only the key and ordering columns.

        Full rows are shuffled once, which spreads out skewed keys; the sort-merge join leaves them sorted for the write.
        """
        version_columns = self._with_column([*keys, *order_by])
        latest_df = super()._winners(
            project(changes_df, *version_columns),
            self._with_column(keys),
            order_by,
            batch,
        )
        num_partitions, partition_expr = self._tasks(
            estimate_input_bytes(changes_df), version_columns
        )
        member_index_expr = self._by_member(map(str, range(len(self._members))))
        join_keys = {
            _MEMBER: member_index_expr,
            "_task": partition_expr,
            "_version": f"struct({idents(version_columns)})",
        }
        full_rows_df = with_columns(changes_df, **join_keys).repartitionById(
            num_partitions, "_task"
        )
        latest_keys_df = (
            project(latest_df, **join_keys)
            .repartitionById(num_partitions, "_task")
            .hint("merge")
        )
        return (
            full_rows_df.join(latest_keys_df, list(join_keys))
            .dropDuplicates(list(join_keys))
            .drop("_task", "_version")
        )

    def _tasks(self, input_bytes: int, hash_columns: Sequence[str]) -> tuple[int, str]:
        """Return the partition count and partition ID expression. Members never share a partition, to limit file count."""
        parallelism = self.location.spark.sparkContext.defaultParallelism
        bytes_per_row = input_bytes / sum(member.row_count for member in self._members)
        member_sizes = (member.row_count * bytes_per_row for member in self._members)
        partition_counts = (
            math.ceil(
                max(size / _FULL_TASK_BYTES, min(size / _SMALL_TASK_BYTES, parallelism))
            )
            for size in member_sizes
        )
        offsets = [0, *accumulate(partition_counts)]
        partition_exprs = (
            f"{start} + pmod(hash({idents(hash_columns)}), {end - start})"
            for start, end in pairwise(offsets)
        )
        return offsets[-1], self._by_member(partition_exprs)

    def _by_member(self, member_exprs: Iterable[str]) -> str:
        conditions = (
            f"{ident(self._column)} = {literal(member.value)}"
            for member in self._members
        )
        return case_when(dict(zip(conditions, member_exprs)))

    def _with_column(self, columns: Sequence[str]) -> list[str]:
        return list(dict.fromkeys([self._column, *columns]))


def group_small_tables(location: Location, tables: Sequence[Table]) -> Sequence[Table]:
    """Group small member tables with matching schemas to share the scans and the join that resolve their patches.

    No group exceeds the size of the largest member, so no join is larger than the one that member already requires.
    """
    if len(tables) == 1 or not (location / "keys.json").exists():
        return tables
    writes = {table: table._in_effect() for table in tables}
    if not all(writes.values()):
        return tables
    sizes = {
        table: sum((table.location / write.folder).size() for write in writes[table])
        for table in tables
    }

    def get_schema_signature(table: Table) -> list[str]:
        latest_write = writes[table][0]
        return [
            table._schema(latest_write)[name].simpleString()
            for name in table._columns(latest_write)
        ]

    largest, *remaining = sorted(tables, key=sizes.get, reverse=True)
    groups = [[largest]]
    for table in remaining:
        if sum(map(sizes.get, [*groups[-1], table])) <= sizes[
            largest
        ] and get_schema_signature(table) == get_schema_signature(groups[-1][0]):
            groups[-1].append(table)
        else:
            groups.append([table])
    return [
        TableGroup(location, group) if len(group) > 1 else group[0] for group in groups
    ]
