"""A Spark data source for paginated APIs, for ``spark.read`` and ``spark.readStream``. This module runs in workers.

Options:
    feed: The API feed to read.
    start, end: ISO timestamps. If end is omitted, a batch read stops at the current time and a stream keeps polling.
    slice_seconds: Length of the time slices that are fetched in parallel. Defaults to one day.
    scope_ids: Comma-separated parent IDs, each fetched separately.

Each request's ``work`` contains the ``feed``, a ``scope_id``, and the slice ``[slice_start, slice_end)``. For parent
IDs that come from a table, use :func:`headrace.sources.extract.fetch_pages`.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from headrace.session import register_pickle_by_value_once
from headrace.sources.paging import (
    PAGE_SCHEMA,
    Fetch,
    Paginator,
    RetryPolicy,
    fetch_page_batches,
)

register_pickle_by_value_once(__name__)


def create_api_source(
    name: str,
    fetch: Fetch,
    paginators: Mapping[str, Paginator],
    retry_policy: RetryPolicy = RetryPolicy(),
) -> type[DataSource]:
    """Create a data source class for ``spark.dataSource.register``. It reads pages that ``land_pages`` can store."""

    class ApiSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> StructType:
            if self.options.get("feed") not in paginators:
                raise ValueError(
                    f"The option feed must be one of: {', '.join(paginators)}"
                )
            return from_arrow_schema(PAGE_SCHEMA)

        def reader(self, schema: StructType) -> DataSourceReader:
            return _BatchReader(dict(self.options), fetch, paginators, retry_policy)

        def streamReader(self, schema: StructType) -> DataSourceStreamReader:
            return _StreamReader(dict(self.options), fetch, paginators, retry_policy)

    return ApiSource


@dataclass
class _SlicedReader:
    options: Mapping[str, str]
    fetch: Fetch
    paging: Mapping[str, Paginator]
    retries: RetryPolicy

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        return fetch_page_batches(
            self.fetch,
            self.paging,
            self.retries,
            [partition.value] if partition else [],
        )

    def end_time(self) -> str:
        return self.options.get("end") or datetime.now(UTC).isoformat()

    def slices(self, start: str, end: str) -> list[InputPartition]:
        step = timedelta(seconds=float(self.options.get("slice_seconds", 86_400)))
        start_ts = _parse_timestamp(start)
        end_ts = _parse_timestamp(end)
        slice_starts = [
            start_ts + step * index for index in range(-((start_ts - end_ts) // step))
        ]
        scope_ids = [
            scope_id.strip() or None
            for scope_id in self.options.get("scope_ids", "").split(",")
        ]
        feed = self.options["feed"]
        return [
            InputPartition(
                {
                    "feed": feed,
                    "scope_id": scope_id,
                    "slice_start": slice_start,
                    "slice_end": min(slice_start + step, end_ts),
                }
            )
            for slice_start in slice_starts
            for scope_id in scope_ids
        ]


class _BatchReader(_SlicedReader, DataSourceReader):
    def partitions(self) -> list[InputPartition]:
        return self.slices(self.options["start"], self.end_time())


class _StreamReader(_SlicedReader, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {"time": self.options["start"]}

    def latestOffset(self) -> dict:
        return {"time": self.end_time()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return self.slices(start["time"], end["time"])


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
