"""Read landed tables as Structured Streaming file sources."""

import hashlib
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame

from headrace.functions.sql import all_of, union_by_name
from headrace.session import configure_session
from headrace.sources.copies import find_late_arrivals
from headrace.sources.landing import LandedTable, repartition_for_parsing
from headrace.sources.reader import Positions, Reader, feed_condition
from headrace.storage.folders import Location

_MIN_CHUNK_ROWS = 10_000


class _FileSource(NamedTuple):
    path: str
    size: int
    batch_limit: dict[str, int]


class LandedStreams:
    """Opens streams that read landed rows in approximately ``num_batches`` micro-batches of bounded size.

    Directories are streamed in place. For single-file tables, the matching rows are first split into chunk files
    in ``inbox``, because a file source cannot split a file across batches or detect rows appended to it.
    """

    def __init__(
        self, landing_dir: str, inbox: Location, num_batches: int, max_batch_bytes: int
    ):
        if num_batches < 1:
            raise ValueError("A stream needs at least one batch")
        self._spark = configure_session(inbox.spark)
        self._cores = inbox.spark.sparkContext.defaultParallelism
        self._landing_dir = landing_dir
        self._inbox = inbox
        self._batches = num_batches
        self._max_batch_bytes = max_batch_bytes
        self._located: dict[tuple[LandedTable, str], _FileSource] = {}
        self._lock = Lock()

    def open(self, table: LandedTable, condition: str) -> DataFrame:
        """Return a new stream whose offsets are tracked independently in the consuming query's checkpoint."""
        with self._lock:
            if (table, condition) not in self._located:
                self._located[table, condition] = self._locate(table, condition)
        path, size, batch_limit = self._located[table, condition]
        stream = (
            self._spark.readStream.schema(table.schema)
            .options(**batch_limit)
            .parquet(path)
            .filter(condition)
        )
        return (
            repartition_for_parsing(
                stream, table.number, stored_bytes=size // self._batches
            )
            if table.is_unparsed
            else stream
        )

    def _locate(self, table: LandedTable, condition: str) -> _FileSource:
        source = table.location(self._spark, self._landing_dir)
        size = source.size()
        if not source.is_file():
            batch_bytes = min(size // self._batches + 1, self._max_batch_bytes)
            return _FileSource(source.path, size, {"maxBytesPerTrigger": batch_bytes})
        chunks_dir = (
            self._inbox
            / f"{table.name}-{hashlib.sha256(condition.encode()).hexdigest()[:16]}"
        )
        num_new_files = self._cut(
            table.scan(self._spark, self._landing_dir).filter(condition),
            table.number,
            chunks_dir,
        )
        files_per_batch = math.ceil(num_new_files / self._batches) or self._cores
        return _FileSource(
            (chunks_dir / "*").path, size, {"maxFilesPerTrigger": files_per_batch}
        )

    def _cut(self, df: DataFrame, sequence_col: str, chunks_dir: Location) -> int:
        """Write rows that have not been staged yet, including late-arriving duplicates, to a new subdirectory.

        Returns the number of files written. Large batches get one file per core.
        """
        if num_staged_dirs := len(chunks_dir.names()):
            staged_df = (
                self._spark.read.schema(df.schema)
                .parquet((chunks_dir / "*").path)
                .select(sequence_col)
            )
            watermark = staged_df.selectExpr(f"max({sequence_col})").first()[0]
            df = union_by_name(
                [
                    df.filter(f"{sequence_col} > {watermark}"),
                    find_late_arrivals(df, sequence_col, watermark, staged_df),
                ]
            )
        row_count = df.count()
        if not row_count:
            return 0
        num_files = self._batches * min(
            self._cores, math.ceil(row_count / self._batches / _MIN_CHUNK_ROWS)
        )
        temp_dir = self._inbox / f"draft-{uuid.uuid4().hex}"
        output_dir = chunks_dir / str(num_staged_dirs)
        df.write.option("maxRecordsPerFile", math.ceil(row_count / num_files)).parquet(
            temp_dir.path
        )
        output_dir.publish(temp_dir)
        return sum(name.endswith(".parquet") for name in output_dir.names())


@dataclass(kw_only=True)
class StreamReader(Reader):
    """A reader that returns new rows as streaming DataFrames. Offsets are stored in the streaming checkpoint."""

    streams: LandedStreams

    def new(self, table: LandedTable, *feeds: str, where: str = "TRUE") -> DataFrame:
        return self.streams.open(table, all_of([feed_condition(feeds), where]))

    def reached(self) -> Positions:
        return {}


def process_available_batches(
    stream: DataFrame,
    checkpoint: Location,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Resume from the checkpoint, call ``process_batch`` on each available micro-batch, then stop."""
    writer = stream.writeStream.option(
        "checkpointLocation", checkpoint.path
    ).foreachBatch(process_batch)
    writer.trigger(availableNow=True).start().awaitTermination()
