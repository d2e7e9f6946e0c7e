"""Read raw, untyped source records as a batch, a stream or a stream of deletes."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession

from headrace.connectors import paged_feeds, tombstones
from headrace.jobs.common import MICRO_BATCHES, load
from headrace.sinks.warehouse import Warehouse
from headrace.sources.landing import API_EXCHANGES
from headrace.sources.pages import ENVELOPES, read_records
from headrace.streaming.ranges import RangeStream


def source_batch_read(
    spark: SparkSession, landing_dir: str, counts: Observation | str = "pages"
) -> DataFrame:
    """Return one row per record from the API pages of all known tables, regardless of response envelope."""
    return read_records(spark, landing_dir, *ENVELOPES, counts=counts)


def paged_api_extract(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Reconstruct each recorded API pagination chain and return its pages, flagging whether the chain is complete.

    Follows page numbers, offsets, tokens, next links and time cursors for all parents and time slices at once.
    """
    pages = paged_feeds.get_traversed_pages(
        API_EXCHANGES.read(spark, landing_dir)
    ).withColumnRenamed("page_no", "exchange_no")
    output_cols = (
        "place",
        "exchange_no",
        "request",
        "next_request",
        "entry_count",
        "is_complete",
    )
    return pages.select(*paged_feeds.PAGINATION_KEYS, *output_cols)


def source_stream_read(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str | None = None,
    *,
    origin: datetime,
    width: timedelta = timedelta(days=7),
) -> DataFrame:
    """Stream landed records exactly once, batched by fetch time range, until the offset stops advancing."""
    table_name = "delivered_records"
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(table_name)
    RangeStream(
        landing_dir, "api_records", warehouse.load_folder(table_name), origin, width
    ).deliver(table.append)
    return table.read().select(
        "record_no", "batch_start", "batch_end", "feed", "scope_id", "payload"
    )


def source_delete_stream(
    spark: SparkSession, landing_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream delete markers from the CRM, chat service and sales suite into a deduplicated tombstone table."""
    [table] = load(
        spark,
        landing_dir,
        warehouse_dir,
        tombstones.TABLES,
        "tombstones",
        micro_batches=MICRO_BATCHES,
    )
    return table
