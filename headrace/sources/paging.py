"""API pagination strategies and the fetch loop that drives them. This module runs on the executors.

The caller handles transport and authentication by passing a ``fetch`` function that maps a request to a response.
"""

import json
import re
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import islice
from typing import Any, Protocol

import pyarrow as pa

from headrace.session import register_pickle_by_value_once

register_pickle_by_value_once(__name__)

Params = Mapping[str, Any]


@dataclass(frozen=True)
class Request:
    work: Mapping[str, Any]
    """The work item being fetched: ``feed``, ``scope_id`` and any other columns, such as a time slice."""
    params: Params
    """The pagination parameters of the requested page."""


@dataclass(frozen=True)
class Response:
    status: int
    body: str | None
    headers: Mapping[str, str] = field(default_factory=dict)

    def at(self, path: str) -> Any:
        """Return the value at a dotted path in the JSON body, or None. An empty path selects the whole body."""
        value = json.loads(self.body or "")
        for key in filter(None, path.split(".")):
            value = value.get(key) if isinstance(value, dict) else None
        return value


Fetch = Callable[[Request], Response]


class Paginator(Protocol):
    def first(self) -> Params: ...

    def following(self, params: Params, response: Response) -> Params | None:
        """Return the parameters for the next page, or None after the last page."""


@dataclass(frozen=True)
class PageNumberPaginator:
    """Increments ``page`` until a page is empty. A short page may not be the last, since servers cap page sizes."""

    records: str
    first_page: int = 1

    def first(self) -> Params:
        return {"page": self.first_page}

    def following(self, params: Params, response: Response) -> Params | None:
        return {"page": params["page"] + 1} if response.at(self.records) else None


@dataclass(frozen=True)
class OffsetPaginator:
    """Advances ``offset`` by the number of records received until a page is empty."""

    records: str

    def first(self) -> Params:
        return {"offset": 0}

    def following(self, params: Params, response: Response) -> Params | None:
        record_count = len(response.at(self.records) or ())
        return {"offset": params["offset"] + record_count} if record_count else None


@dataclass(frozen=True)
class TokenPaginator:
    """Passes each page's continuation ``token`` to the next request until none is returned."""

    token: str

    def first(self) -> Params:
        return {}

    def following(self, params: Params, response: Response) -> Params | None:
        token = response.at(self.token)
        return {"token": token} if token else None


@dataclass(frozen=True)
class NextLinkPaginator:
    """Follows the next-page ``url`` from a path in the body, or from the Link header if no path is set."""

    link: str | None = None

    def first(self) -> Params:
        return {}

    def following(self, params: Params, response: Response) -> Params | None:
        if self.link is not None:
            url = response.at(self.link)
        else:
            header = next(
                (
                    value
                    for name, value in response.headers.items()
                    if name.lower() == "link"
                ),
                "",
            )
            url = next(iter(re.findall(r'<([^>]*)>[^<]*\brel="?next\b', header)), None)
        return {"url": url} if url else None


@dataclass(frozen=True)
class TimeCursorPaginator:
    """Requests changes ``since`` the previous page's end time until the source reports completion."""

    end_time: str
    done: str

    def first(self) -> Params:
        return {}

    def following(self, params: Params, response: Response) -> Params | None:
        cursor = response.at(self.end_time)
        return None if response.at(self.done) or cursor is None else {"since": cursor}


@dataclass(frozen=True)
class RetryPolicy:
    attempts: int = 5
    first_pause_seconds: float = 1.0
    absent_statuses: tuple[int, ...] = (204, 403, 404, 410)
    """Statuses meaning a parent resource has no data. They end its pagination without failing other work items."""


PAGE_SCHEMA = pa.schema(
    [
        ("fetched_at", pa.timestamp("us", "UTC")),
        ("feed", pa.string()),
        ("scope_id", pa.string()),
        ("http_status", pa.int32()),
        ("body", pa.string()),
    ]
)
_PAGES_PER_BATCH = 32


def fetch_batches(
    fetch: Fetch,
    paging: Mapping[str, Paginator],
    retries: RetryPolicy,
    work: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run :func:`fetch_page_batches` on work items supplied as Arrow batches."""
    return fetch_page_batches(
        fetch, paging, retries, (row for batch in work for row in batch.to_pylist())
    )


def fetch_page_batches(
    fetch: Fetch,
    paging: Mapping[str, Paginator],
    retries: RetryPolicy,
    work: Iterable[Mapping[str, Any]],
) -> Iterator[pa.RecordBatch]:
    """Yield all responses for each work item, including failed attempts, in small batches to limit memory use."""
    pages = (
        dict(
            zip(
                PAGE_SCHEMA.names,
                (
                    datetime.now(UTC),
                    row["feed"],
                    row.get("scope_id"),
                    page.status,
                    page.body,
                ),
            )
        )
        for row in work
        for page in paginate(fetch, paging[row["feed"]], retries, row)
    )
    while batch := list(islice(pages, _PAGES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch, PAGE_SCHEMA)


def paginate(
    fetch: Fetch, paging: Paginator, retries: RetryPolicy, work: Mapping[str, Any]
) -> Iterator[Response]:
    """Fetch all pages of a work item. Raise when retries are exhausted, as skipping a page would silently lose data."""
    params, failures = paging.first(), 0
    while params is not None:
        response = fetch(Request(work, params))
        yield response
        if response.status in retries.absent_statuses:
            return
        next_params = _following(paging, params, response)
        if next_params != params:
            params, failures = next_params, 0
            continue
        failures += 1
        if failures >= retries.attempts:
            raise OSError(
                f"No way past page {params} of {work['feed']}: status {response.status}"
            )
        time.sleep(retries.first_pause_seconds * 2 ** (failures - 1))


def _following(paging: Paginator, params: Params, response: Response) -> Params | None:
    """Return the next page's parameters, or the current ones to retry after a failed request or truncated body."""
    if response.status != 200:
        return params
    try:
        response.at("")
    except json.JSONDecodeError:
        return params
    return paging.following(params, response)
