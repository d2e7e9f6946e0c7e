"""Reconstruct pagination chains from landed pages.

A pagination run consists of the exchanges for one feed and scope in one extraction (``sync_no``). Besides the chain
from first request to last, it may contain failed attempts, duplicate responses and abandoned branches, or have gaps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from headrace.functions.scalars import to_integer, to_lenient_boolean
from headrace.functions.sql import aggregate, with_columns, literal, project, struct_of
from headrace.functions.variant import Json
from headrace.operators.changes import get_latest_records
from headrace.operators.hierarchy import compute_distance_from_start
from headrace.operators.joins import lookup_join
from headrace.sources.records import Envelope
from headrace.storage.scratch import materialize

_NEXT_LINK = literal(r'<([^>]*)>\s*;\s*rel="next"')


@dataclass(frozen=True)
class PagedList:
    """Defines how to extract the records and the next request from a feed's pages."""

    records_in: Envelope
    next_request: Callable[[Json], str]

    def read(self, body: Json) -> str:
        """Build a struct of the page's ``entries`` (null if it has no record array) and its ``next_request``."""
        return struct_of(
            {"entries": self.records_in(body), "next_request": self.next_request(body)}
        )


def link_pagination(get_records: Envelope) -> PagedList:
    """Paginate by the first ``rel="next"`` URL in a ``Link`` header."""
    links = (
        "array_join(filter(headers, header -> lower(header.name) = 'link').value, ',')"
    )
    return PagedList(
        get_records, lambda _: f"get(regexp_extract_all({links}, {_NEXT_LINK}), 0)"
    )


def offset_pagination(get_records: Envelope) -> PagedList:
    """Paginate by offset, starting at 0 and advancing by the page size until a page is not full."""
    next_offset = f"string(try_add({_request_as_number(0)}, page_size))"
    return PagedList(
        get_records,
        lambda body: f"IF(array_size({get_records(body)}) >= page_size, {next_offset}, NULL)",
    )


def page_number_pagination(get_records: Envelope, has_more_path: str) -> PagedList:
    """Paginate by page number, starting at 1, while the value at ``has_more_path`` is true or a URL."""
    next_page = f"string(try_add({_request_as_number(1)}, 1))"
    return PagedList(
        get_records,
        lambda body: f"IF({to_lenient_boolean(body.at(has_more_path))}, {next_page}, NULL)",
    )


def token_pagination(get_records: Envelope, token_path: str) -> PagedList:
    return PagedList(
        get_records, lambda body: f"nullif({body.at(token_path).text}, '')"
    )


def time_cursor_pagination(
    get_records: Envelope, cursor_path: str, done_path: str
) -> PagedList:
    """Paginate by the time cursor at ``cursor_path`` until the value at ``done_path`` is true."""
    return PagedList(
        get_records,
        lambda body: f"IF({to_lenient_boolean(body.at(done_path))}, NULL, {body.at(cursor_path).text})",
    )


def resolve_page_chains(pages_df: DataFrame, chain_keys: Sequence[str]) -> DataFrame:
    """Return the pages in each chain, with their zero-based position (``place``) and the chain's ``is_complete`` flag.

    ``pages_df`` has the ``chain_keys`` columns, a unique ``page_no``, ``request`` (null for the first page) and
    ``next_request`` (null for the last). Responses are deduplicated by request, keeping the latest. A chain ends at
    the last page or at a cycle, and is incomplete if it reaches a request with no response.
    """
    latest_df = materialize(
        get_latest_records(pages_df, [*chain_keys, "request"], ["page_no"])
    )
    next_pages_df = project(
        latest_df, *chain_keys, next_request="request", _next="page_no"
    )
    linked_df = with_columns(
        lookup_join(latest_df, next_pages_df, [*chain_keys, "next_request"]),
        _is_start="request IS NULL",
    )
    reachable_df = linked_df.join(
        compute_distance_from_start(linked_df, "page_no", "_next", "_is_start"),
        "page_no",
    )
    completeness_df = aggregate(
        reachable_df,
        chain_keys,
        is_complete="every(next_request IS NULL OR _next IS NOT NULL)",
    )
    return project(
        lookup_join(reachable_df, completeness_df, chain_keys),
        *pages_df.columns,
        "is_complete",
        place="steps",
    )


def _request_as_number(default: int) -> str:
    return f"IF(request IS NULL, {default}, {to_integer('request')})"
