"""A folder of destination tables and the state needed to resume their loads."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.sql import ident, union_by_name
from headrace.sinks.split import group_small_tables
from headrace.sinks.tables import Table
from headrace.storage.folders import Location
from headrace.storage.scratch import new_scratch_folder


class Warehouse:
    """Stores each destination in ``tables/<name>``, and its cursors, rejected records and state in ``loads/<name>``.

    If no path is given, a new folder in the session's scratch space is used, so loads start with no prior state.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.root = (
            Location(spark, path) if path else new_scratch_folder(spark, "warehouse")
        )
        self._tables: dict[str, Table] = {}

    def table(self, name: str, member: str | None = None) -> Table:
        """Return a destination table, or one member table of a destination that is split by column value."""
        folder = (
            _folder_name(name)
            if member is None
            else f"{_folder_name(name)}~{_folder_name(member)}"
        )
        return self._table_at(self.root / "tables" / folder)

    def read(self, name: str) -> DataFrame:
        """Read a destination, returning the union of its member tables if it is split."""
        return union_by_name(
            table.read()
            for table in group_small_tables(self.load_folder(name), self._members(name))
        )

    def publish(self, name: str, view_name: Sequence[str]) -> None:
        """Register a destination's current rows as a Spark catalog view. The view name may be qualified."""
        *schema_parts, _ = quoted_parts = [ident(part) for part in view_name]
        if schema_parts:
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(schema_parts)}")
        query = " UNION ALL ".join(table.as_sql() for table in self._members(name))
        self.spark.sql(f"CREATE OR REPLACE VIEW {'.'.join(quoted_parts)} AS {query}")

    def files(self, name: str) -> Location:
        """Return the folder for files associated with a destination's rows."""
        return self.root / "files" / _folder_name(name)

    def load_folder(self, name: str) -> Location:
        return self.root / "loads" / _folder_name(name)

    def load_table(self, name: str, purpose: str) -> Table:
        """Return an internal table used by a destination's load."""
        return self._table_at(self.load_folder(name) / purpose)

    def rejects(self, name: str) -> Table:
        """Return the table of a destination's rejected input and the rejection reasons."""
        return self.load_table(name, "rejects")

    def cursors(self, name: str) -> Table:
        """Return the table that tracks the read position for each scope of a destination's source."""
        return self.load_table(name, "cursors")

    def _members(self, name: str) -> list[Table]:
        tables_root = self.root / "tables"
        member_folders = [
            folder
            for folder in tables_root.names()
            if folder.startswith(f"{_folder_name(name)}~")
        ]
        return [self._table_at(tables_root / folder) for folder in member_folders] or [
            self.table(name)
        ]

    def _table_at(self, location: Location) -> Table:
        return self._tables.setdefault(location.path, Table(location))


def _folder_name(name: str) -> str:
    """Escape a table name, which may come from data, into a single non-hidden path segment."""
    return re.sub(r"^[_.]|[^A-Za-z0-9_.]", lambda match: f"-{ord(match[0]):x}-", name)
