"""Stream a landed table in micro-batches that cover fixed fetch-time ranges.

The stream contains only offsets, one small file per batch; Spark's Parquet reader loads each batch's rows.
Each offset pins both the landing sequence numbers and the time range. Replays are therefore deterministic even after
more data has landed, and late-arriving rows for an already processed range form an additional batch for that range.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise

from pyspark.sql import DataFrame

from headrace.functions.sql import aggregate, with_columns, union_by_name
from headrace.functions.times import to_micros
from headrace.sources.landing import LANDED_TABLES
from headrace.storage.folders import Location
from headrace.streaming.landed import process_available_batches

_OFFSET = "range_end bigint, first_no bigint, last_no bigint"


@dataclass(frozen=True)
class RangeStream:
    """Streams a landed ``table`` in ``(batch_start, batch_end]`` ranges of length ``width``, aligned to ``origin``."""

    landing_dir: str
    table: str
    state: Location
    """Directory for the stream's offsets and checkpoint."""
    origin: datetime
    width: timedelta
    min_parts: int = 4
    """Number of scans per range. Spark partitions each scan further by file."""

    def __post_init__(self) -> None:
        if (
            self.table not in LANDED_TABLES
            or "fetched_at" not in LANDED_TABLES[self.table].schema
        ):
            raise ValueError(f"{self.table} is not a landed table with fetch times")

    def deliver(self, process_batch: Callable[[DataFrame, int], None]) -> None:
        """Call ``process_batch`` with each unprocessed, non-empty range and its batch ID, then stop."""
        df = LANDED_TABLES[self.table].scan(self.state.spark, self.landing_dir)
        if not self._plan_offsets(df):
            return process_batch(self._read_range(df, 0, 0, 0).limit(0), -1)
        reader = self.state.spark.readStream.schema(_OFFSET).option(
            "maxFilesPerTrigger", 1
        )
        process_available_batches(
            reader.json((self.state / "offsets" / "*").path),
            self.state / "checkpoint",
            lambda offset_df, batch_id: process_batch(
                self._read_range(df, *offset_df.first()), batch_id
            ),
        )

    def _plan_offsets(self, df: DataFrame) -> bool:
        """Atomically publish an offset for each range with new rows. Return whether any offsets exist, old or new."""
        sequence_col = LANDED_TABLES[self.table].number
        offsets_dir = self.state / "offsets"
        if watermarks := [int(name) for name in offsets_dir.names()]:
            df = df.filter(f"{sequence_col} > {max(watermarks)}")
        fetched_micros = "unix_micros(fetched_at)"
        ranged_df = with_columns(
            df,
            range_end=f"{fetched_micros} + pmod({to_micros(self.origin)} - {fetched_micros}, {to_micros(self.width)})",
        )
        offsets = aggregate(
            ranged_df,
            ["range_end"],
            first_no=f"min({sequence_col})",
            last_no=f"max({sequence_col})",
        ).collect()
        if offsets:
            temp_dir = self.state / f"draft-{uuid.uuid4().hex}"
            for index, offset in enumerate(sorted(offsets)):
                (temp_dir / f"{index:09}.json").create_text(json.dumps(offset.asDict()))
            (offsets_dir / str(max(offset.last_no for offset in offsets))).publish(
                temp_dir
            )
        return bool(watermarks or offsets)

    def _read_range(
        self, df: DataFrame, range_end: int, first_no: int, last_no: int
    ) -> DataFrame:
        sequence_col = LANDED_TABLES[self.table].number
        start = f"timestamp_micros({range_end - to_micros(self.width)})"
        end = f"timestamp_micros({range_end})"
        range_df = df.filter(f"fetched_at > {start} AND fetched_at <= {end}")
        boundaries = {
            first_no + (last_no + 1 - first_no) * index // self.min_parts
            for index in range(self.min_parts + 1)
        }
        scans = (
            range_df.filter(f"{sequence_col} BETWEEN {low} AND {high - 1}")
            for low, high in pairwise(sorted(boundaries))
        )
        return with_columns(union_by_name(scans), batch_start=start, batch_end=end)
