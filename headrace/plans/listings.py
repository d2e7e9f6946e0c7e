"""Tables whose source returns a full, paginated listing of each scope in numbered extractions.

Only complete listings (no missing pages) are applied. A key that is absent from its scope's next complete listing is
deleted as of that extraction; incomplete listings never cause deletes. Each page is parsed once, in the batch it arrives in.
"""

import logging

from pyspark.sql import DataFrame

from headrace.columns import ARRIVAL_ORDER, DELETED, REJECTION_REASON, SEQUENCE
from headrace.functions.sql import (
    aggregate,
    with_columns,
    evaluate_once,
    over,
    project,
    union_by_name,
)
from headrace.functions.variant import VERBATIM_RECORD
from headrace.operators.joins import lookup_join, semi_join
from headrace.plans.spec import BatchContext
from headrace.sources.records import NO_RECORD, PAGE_PROBLEM, with_tracking_columns
from headrace.sources.walks import PagedList, resolve_page_chains
from headrace.storage.scratch import materialize, observe_metrics

logger = logging.getLogger(__name__)

SCOPE = ("scope_id",)
PAGE_CHAIN_KEYS = (*SCOPE, "sync_no")
PAGE_COLUMNS = (*PAGE_CHAIN_KEYS, "page_no", "is_page", "request", "next_request")
TIE_BREAK = (f"NOT {DELETED}", ARRIVAL_ORDER)
"""Every entry gets a tombstone at the next listing. If that listing also contains the key, the live row wins the tie."""

REPORT = "listings"
"""Name of the state table that records an ``is_complete`` flag for each scope and extraction."""


def extract_listing_records(
    exchanges_df: DataFrame, paged_list: PagedList
) -> DataFrame:
    """Return one row per object in each page, plus one marker row per HTTP exchange, flagged as deleted."""
    pages_df = with_columns(
        exchanges_df,
        _page=evaluate_once(
            f"IF(http_status = 200, {VERBATIM_RECORD.parse('body', paged_list.read)}, NULL)"
        ),
    )
    pages_df = with_columns(
        pages_df, is_page="_page.entries IS NOT NULL", next_request="_page.next_request"
    )
    entries_expr = f"concat({NO_RECORD}, coalesce(_page.entries, {NO_RECORD}))"
    records_df = pages_df.selectExpr(
        *PAGE_COLUMNS, "http_status", f"posexplode({entries_expr}) AS (_index, record)"
    )
    records_df = with_tracking_columns(
        records_df.filter(f"record IS NULL OR {VERBATIM_RECORD.is_object}"),
        ["page_no", "_index - 1"],
        PAGE_PROBLEM,
    )
    return with_columns(
        records_df,
        **{
            DELETED: "_index = 0",
            REJECTION_REASON: f"IF(_index = 0, NULL, {REJECTION_REASON})",
        },
    ).drop("_index")


def listing_changes(rows: DataFrame, batch: BatchContext) -> DataFrame:
    """Return the full change feed, sequenced by extraction, for every scope with an exchange in this batch."""
    page_log = batch.state("pages")
    page_log.append(rows, batch.number)
    logged_df = semi_join(page_log.stored(), rows, SCOPE)
    exchanges_df = project(logged_df.filter(DELETED), *PAGE_COLUMNS)
    page_chains_df = resolve_page_chains(
        exchanges_df.filter("is_page"), PAGE_CHAIN_KEYS
    )
    complete_pages_df = materialize(
        page_chains_df.filter("is_complete").select(*PAGE_CHAIN_KEYS, "page_no")
    )

    listings_df = lookup_join(
        exchanges_df.select(*PAGE_CHAIN_KEYS).distinct(),
        aggregate(complete_pages_df, PAGE_CHAIN_KEYS, pages="count(*)"),
        PAGE_CHAIN_KEYS,
    )
    report_df, observation = observe_metrics(
        with_columns(listings_df, is_complete="pages IS NOT NULL"),
        broken="count_if(pages IS NULL)",
    )
    batch.state(REPORT).patch(report_df, SCOPE, batch.number)
    logger.info(
        "%d listings of the scopes in batch %d are incomplete",
        observation.get["broken"],
        batch.number,
    )

    complete_listings_df = with_columns(
        complete_pages_df.select(*PAGE_CHAIN_KEYS).distinct(),
        _following=f"lead(sync_no) {over(SCOPE, 'sync_no')}",
    )
    entries_df = lookup_join(
        semi_join(logged_df.filter(f"NOT {DELETED}"), complete_pages_df, ["page_no"]),
        complete_listings_df,
        PAGE_CHAIN_KEYS,
    )
    changes_df = with_columns(
        entries_df,
        **{
            DELETED: "explode(IF(_following IS NULL, array(FALSE), array(FALSE, TRUE)))"
        },
    )
    changes_df = with_columns(
        changes_df, **{SEQUENCE: f"IF({DELETED}, _following, sync_no)"}
    )
    # Add a keyless tombstone per scope so that the scope is overwritten even if it has no remaining rows.
    scope_tombstones_df = project(rows, *SCOPE, **{DELETED: "TRUE"}).distinct()
    return union_by_name(
        [
            changes_df.drop("_following", "is_page", "request", "next_request"),
            scope_tombstones_df,
        ]
    )
