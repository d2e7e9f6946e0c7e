"""Build landing zones for tests, and read them without Spark."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from headrace.functions.casts import as_struct
from headrace.sources.landing import LANDED_TABLES


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class Landing:
    """A landing zone with one Parquet file per table or, with ``as_folders``, a directory with one file per batch."""

    def __init__(self, folder: Path, as_folders: bool = False):
        self.folder = folder
        self.path = str(folder)
        self._as_folders = as_folders

    def table(self, name: str) -> pa.Table:
        schema = to_arrow_schema(as_struct(LANDED_TABLES[name].schema))
        file = self.folder / f"{name}.parquet"
        return (
            pq.read_table(file).cast(schema) if file.exists() else schema.empty_table()
        )

    def rows(self, name: str, *feeds: str) -> list[dict]:
        """Return the table's rows ordered by sequence number, optionally filtered to ``feeds``."""
        table = self.table(name)
        if feeds:
            table = table.filter(pc.field("feed").isin(feeds))
        return table.sort_by(LANDED_TABLES[name].number).to_pylist()

    def add(self, name: str, rows: list[dict]) -> None:
        """Append rows with the next sequence numbers. Omitted columns without a default are null."""
        existing = self.table(name)
        sequence_col = LANDED_TABLES[name].number
        next_sequence = (pc.max(existing[sequence_col]).as_py() or 0) + 1
        defaults = {"fetched_at": utc("2025-03-30 12:00"), "http_status": 200}
        new_rows = [
            {sequence_col: next_sequence + index, **defaults, **row}
            for index, row in enumerate(rows)
        ]
        self.add_table(name, pa.Table.from_pylist(new_rows, existing.schema))

    def add_table(self, name: str, rows: pa.Table) -> None:
        target = self.folder / f"{name}.parquet"
        if self._as_folders:
            target.mkdir(parents=True, exist_ok=True)
            pq.write_table(rows, target / f"part-{len(list(target.iterdir()))}.parquet")
        else:
            self.folder.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.concat_tables([self.table(name), rows]), target)

    def add_all(self, source: "Landing", start: float = 0, end: float = 1) -> None:
        """Append a slice of each table in ``source``.

        ``start`` and ``end`` are fractions of the table's sorted, distinct sequence numbers.
        """
        for name, spec in LANDED_TABLES.items():
            table = source.table(name)
            sequence_numbers = pc.unique(table[spec.number]).sort()
            selected = sequence_numbers[
                int(len(sequence_numbers) * start) : int(len(sequence_numbers) * end)
            ]
            self.add_table(name, table.filter(pc.field(spec.number).isin(selected)))

    def sql(self, query: str) -> list[dict]:
        with duckdb.connect() as connection:
            for name in LANDED_TABLES:
                connection.read_parquet(
                    str(self.folder / f"{name}.parquet")
                ).create_view(name)
            return pa.table(connection.sql(query)).to_pylist()
