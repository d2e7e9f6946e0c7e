"""Fetch a paginated API on the executors and write the responses to the landing zone.

Work items are passed as a DataFrame with one row per independent pagination sequence: a ``feed``, an optional
parent ID in ``scope_id``, and any other columns the ``fetch`` function needs.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from headrace.functions.grid import Grid
from headrace.functions.sql import with_columns, ident, project
from headrace.functions.times import to_micros
from headrace.operators.incremental import with_saved_cursor
from headrace.operators.ranking import add_global_row_number
from headrace.sources.landing import API_PAGES
from headrace.sources.paging import (
    PAGE_SCHEMA,
    Fetch,
    Paginator,
    RetryPolicy,
    fetch_batches,
)


def explode_time_slices(work_df: DataFrame, slices: Grid) -> DataFrame:
    """Explode each work item into one row per time slice, covering [``slice_start``, ``slice_end``)."""
    slice_indices = (
        f"sequence(0, {slices.cell_count - 1})"
        if slices.cell_count
        else "array_repeat(0, 0)"
    )
    return project(
        with_columns(work_df, _slice=f"explode({slice_indices})"),
        *work_df.columns,
        slice_start=f"timestamp_micros({slices.cell_start('_slice')})",
        slice_end=f"timestamp_micros({slices.cell_end('_slice')})",
    )


def with_since_cursor(
    work_df: DataFrame,
    cursors_df: DataFrame,
    scope_keys: Sequence[str],
    lookback: timedelta,
) -> DataFrame:
    """Add ``since``, the incremental start time: the saved cursor minus ``lookback``, or null without a cursor.

    The lookback window captures late-arriving data, and the downstream merge deduplicates the overlap.
    """
    since = f"timestamp_micros(unix_micros(_saved) - {to_micros(lookback)})"
    return project(
        with_saved_cursor(work_df, cursors_df, scope_keys),
        *work_df.columns,
        since=since,
    )


def fetch_pages(
    work_df: DataFrame,
    fetch: Fetch,
    paginators: Mapping[str, Paginator],
    *,
    tasks: int | None = None,
    weight: str | None = None,
    retries: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Fetch all pages for every work item. ``paginators`` maps each feed to its paginator.

    ``tasks`` sets the number of parallel fetchers, so use it to stay within a rate limit. ``weight`` optionally
    names a column with each item's expected volume, which is used to balance large items across tasks.
    """
    tasks = tasks or work_df.sparkSession.sparkContext.defaultParallelism
    if weight is None:
        partitioned_df = work_df.repartition(tasks)
    else:
        cycle_position = f"int((_place - 1) % {2 * tasks})"
        partition_id = F.expr(
            f"least({cycle_position}, {2 * tasks - 1} - {cycle_position})"
        )
        partitioned_df = add_global_row_number(
            work_df, f"{ident(weight)} DESC", "_place"
        ).repartitionById(tasks, partition_id)
    fetcher = partial(fetch_batches, fetch, paginators, retries)
    return partitioned_df.drop("_place").mapInArrow(
        fetcher, from_arrow_schema(PAGE_SCHEMA)
    )


def land_pages(pages_df: DataFrame, landing_dir: str) -> None:
    """Append fetched pages to ``api_pages`` with sequence numbers above the current maximum.

    Run only one extraction at a time per landing zone, and start loads after it has finished.
    """
    spark = pages_df.sparkSession
    location = API_PAGES.location(spark, landing_dir)
    max_page_no = (
        API_PAGES.scan(spark, landing_dir).selectExpr("max(page_no)").first()[0]
        if location.exists()
        else 0
    )
    numbered_df = pages_df.selectExpr(
        f"{max_page_no or 0} + 1 + monotonically_increasing_id() AS page_no", "*"
    )
    numbered_df.write.mode("append").parquet(location.path)
