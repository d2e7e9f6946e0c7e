"""Incremental reads of the landing zone for a single batch."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from headrace.functions.sql import all_of, as_utc, is_in, union_by_name
from headrace.sinks.tables import Table
from headrace.sources.copies import build_inventory, find_late_arrivals
from headrace.sources.landing import (
    API_EXCHANGES,
    API_PAGES,
    LANDED_TABLES,
    LandedTable,
    repartition_for_parsing,
)
from headrace.storage.scratch import estimate_input_bytes

Options = Mapping[str, str | None]
Positions = dict[str, int | None]
"""The high-water mark (highest sequence number read) for each landed ``table`` or ``table/feed``."""


@dataclass
class Reader:
    """Provides a table's decoder with the table's options and the landed rows that earlier runs have not read.

    The read position tracks the sequence number rather than a record's modification time: records can arrive
    days late, and a cursor on modification time would skip them.
    """

    spark: SparkSession
    landing_dir: str
    options: Options = field(default_factory=dict)
    positions: Positions = field(default_factory=dict)
    previous_options: Options = field(default_factory=dict)
    destination: Table | None = None
    scans: dict[LandedTable, DataFrame] = field(default_factory=dict)
    """Memoized scans. Each table's files are listed once, so readers that share this dict see the same files."""
    max_bytes: int | None = None
    """Approximate limit on the bytes read from each table's backlog. The rest is deferred to the next batch."""
    sharers: int = 1
    """The number of loads that split the landed rows and the available cores."""
    earlier_inventory: Callable[[LandedTable], DataFrame | None] = lambda table: None
    """Looks up the previous batch's ``inventories`` entry, so that late-arriving duplicates are treated as new."""
    _opened: set[str] = field(default_factory=set, init=False)
    _ceilings: dict[LandedTable, int | None] = field(default_factory=dict, init=False)

    @property
    def is_first_run(self) -> bool:
        return not self.positions

    @property
    def leaves_backlog(self) -> bool:
        return any(upper_bound is not None for upper_bound in self._ceilings.values())

    def new(self, table: LandedTable, *feeds: str, where: str = "TRUE") -> DataFrame:
        """Return the rows landed since the last run that match ``where``, optionally limited to ``feeds``."""
        df = union_by_name(
            [self._scan(table).filter(self.is_new(table)), *self._late_copies(table)]
        )
        return self._open(table, feeds, df).filter(where)

    def new_pages(self, *feeds: str) -> DataFrame:
        """Return new responses, numbered by ``page_no``, from ``api_pages`` or the ``landed_in`` option's table."""
        table = LANDED_TABLES.get(self.options.get("landed_in") or API_PAGES.name)
        if table not in (API_PAGES, API_EXCHANGES):
            raise ValueError(
                f"landed_in must be {API_PAGES.name} or {API_EXCHANGES.name}"
            )
        return self.new(table, *feeds).withColumnRenamed(table.number, API_PAGES.number)

    def whole(self, table: LandedTable, *feeds: str) -> DataFrame:
        """Return all rows, including those already read and those deferred to a later batch."""
        return self._open(table, feeds, self._scan(table))

    def is_new(self, table: LandedTable, sequence_expr: str | None = None) -> str:
        """Build a SQL predicate for whether a sequence number (by default the row's own) is in this batch's range."""
        bounds = {">": self._position(table), "<=": self._ceiling(table)}
        return all_of(
            f"{sequence_expr or table.number} {op} {bound}"
            for op, bound in bounds.items()
            if bound is not None
        )

    def takes_all(self, table: LandedTable) -> bool:
        return self._position(table) is None and self._ceiling(table) is None

    def has_new_rows(self) -> bool:
        """Return whether any previously read feed has new rows. Always true on the first run."""
        unread_dfs = (
            df.filter(_position_feed_condition(table, position_keys))
            for table, position_keys in _group_by_table(self.positions).items()
            for df in (self._backlog(table), *self._late_copies(table))
        )
        return self.is_first_run or not all(df.isEmpty() for df in unread_dfs)

    def reached(self) -> Positions:
        """Return the read positions to commit once all rows returned by this reader have been written."""
        positions = {}
        for table, position_keys in _group_by_table(
            {*self.positions, *self._opened}
        ).items():
            high_water_mark = self._ceiling(table)
            if high_water_mark is None:
                unread_df = self._backlog(table).filter(
                    _position_feed_condition(table, position_keys)
                )
                high_water_mark = unread_df.selectExpr(f"max({table.number})").first()[
                    0
                ]
            positions |= dict.fromkeys(
                position_keys,
                self._position(table) if high_water_mark is None else high_water_mark,
            )
        return positions

    def inventories(self) -> dict[LandedTable, DataFrame]:
        """Build the inventory to save for each table that was read and whose rows may be redelivered."""
        return {
            table: build_inventory(
                self._scan(table),
                table.number,
                table.location(self.spark, self.landing_dir).is_file(),
            )
            for table in _group_by_table(self._opened)
            if table.may_repeat
        }

    def flag(self, option: str) -> bool:
        return (self.options.get(option) or "").lower() == "true"

    def values(self, option: str) -> list[str]:
        return parse_comma_list(self.options.get(option))

    def time(self, option: str) -> datetime | None:
        return iso_time(self.options.get(option))

    def _open(
        self, table: LandedTable, feeds: Sequence[str], df: DataFrame
    ) -> DataFrame:
        self._opened.update([f"{table.name}/{feed}" for feed in feeds] or [table.name])
        df = df.filter(feed_condition(feeds))
        return (
            repartition_for_parsing(
                df, table.number, stored_bytes=estimate_input_bytes(df) // self.sharers
            )
            if table.is_unparsed
            else df
        )

    def _late_copies(self, table: LandedTable) -> list[DataFrame]:
        position = self._position(table)
        previous_inventory_df = (
            self.earlier_inventory(table)
            if table.may_repeat and position is not None
            else None
        )
        return (
            []
            if previous_inventory_df is None
            else [
                find_late_arrivals(
                    self._scan(table), table.number, position, previous_inventory_df
                )
            ]
        )

    def _backlog(self, table: LandedTable) -> DataFrame:
        position = self._position(table)
        return self._scan(table).filter(
            "TRUE" if position is None else f"{table.number} > {position}"
        )

    def _scan(self, table: LandedTable) -> DataFrame:
        if table not in self.scans:
            self.scans.setdefault(table, table.scan(self.spark, self.landing_dir))
        return self.scans[table]

    def _position(self, table: LandedTable) -> int | None:
        """Return the table's read position. Its feeds share one because they are read from the same file listing."""
        return next(
            (
                self.positions[key]
                for key in _group_by_table(self.positions).get(table, ())
            ),
            None,
        )

    def _ceiling(self, table: LandedTable) -> int | None:
        """Return the highest sequence number to read in this batch, or None if the entire backlog fits."""
        if table not in self._ceilings:
            self._ceilings[table] = self._find_ceiling(table)
        return self._ceilings[table]

    def _find_ceiling(self, table: LandedTable) -> int | None:
        df = self._scan(table)
        if (
            not self.max_bytes
            or (input_bytes := estimate_input_bytes(df)) <= self.max_bytes
        ):
            return None
        backlog_df = self._backlog(table)
        num_batches = math.ceil(
            input_bytes / self.max_bytes * backlog_df.count() / max(df.count(), 1)
        )
        if num_batches <= 1:
            return None
        return backlog_df.selectExpr(
            f"percentile_approx({table.number}, 1 / {num_batches})"
        ).first()[0]


def _position_feed_condition(table: LandedTable, position_keys: Sequence[str]) -> str:
    return feed_condition(
        ()
        if table.name in position_keys
        else [key.partition("/")[2] for key in position_keys]
    )


def _group_by_table(position_keys: Iterable[str]) -> dict[LandedTable, list[str]]:
    keys_by_table: dict[LandedTable, list[str]] = {}
    for key in sorted(position_keys):
        keys_by_table.setdefault(LANDED_TABLES[key.partition("/")[0]], []).append(key)
    return keys_by_table


def feed_condition(feeds: Sequence[str]) -> str:
    return is_in("feed", feeds) if feeds else "TRUE"


def parse_comma_list(text: str | None) -> list[str]:
    return [value.strip() for value in (text or "").split(",") if value.strip()]


def iso_time(text: str | None) -> datetime | None:
    return as_utc(datetime.fromisoformat(text)) if text else None
