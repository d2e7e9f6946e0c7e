"""Tests for paginated API extraction, using plain functions as fake APIs."""

import json
from datetime import timedelta

import pytest
from pyspark import TaskContext

from headrace import ingest
from headrace.connectors import helpdesk
from headrace.sources.api import create_api_source
from headrace.sources.extract import fetch_pages, land_pages, with_since_cursor
from headrace.sources.paging import (
    TimeCursorPaginator,
    NextLinkPaginator,
    OffsetPaginator,
    PageNumberPaginator,
    Response,
    RetryPolicy,
    TokenPaginator,
    paginate,
)
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.landing import utc

NO_BACKOFF_RETRIES = RetryPolicy(attempts=3, first_pause_seconds=0)


def _make_ok_response(body, **headers):
    return Response(200, json.dumps(body), headers)


def _capture_requests(paginator, *responses):
    request_params = []
    response_iter = iter(responses)

    def fetch(request):
        request_params.append(request.params)
        return next(response_iter)

    assert (
        tuple(paginate(fetch, paginator, NO_BACKOFF_RETRIES, {"feed": "f"}))
        == responses
    )
    return request_params


@pytest.mark.parametrize(
    ("paging", "responses", "requests"),
    [
        (
            PageNumberPaginator(""),
            [_make_ok_response([1, 2]), _make_ok_response([3]), _make_ok_response([])],
            [{"page": 1}, {"page": 2}, {"page": 3}],
        ),
        (
            OffsetPaginator("a.b"),
            [_make_ok_response({"a": {"b": [1, 2]}}), _make_ok_response({"a": None})],
            [{"offset": 0}, {"offset": 2}],
        ),
        (
            TokenPaginator("next"),
            [_make_ok_response({"next": "t"}), _make_ok_response({"next": ""})],
            [{}, {"token": "t"}],
        ),
        (
            NextLinkPaginator("d.__next"),
            [_make_ok_response({"d": {"__next": "/2"}}), _make_ok_response({"d": []})],
            [{}, {"url": "/2"}],
        ),
        (
            NextLinkPaginator(),
            [
                _make_ok_response([], LINK='</0>; rel="prev", </2>; rel="next"'),
                _make_ok_response([]),
            ],
            [{}, {"url": "/2"}],
        ),
        (
            TimeCursorPaginator("end", "done"),
            [
                _make_ok_response({"end": 5}),
                _make_ok_response({"end": 9, "done": True}),
            ],
            [{}, {"since": 5}],
        ),
    ],
)
def test_paginate_fetches_all_pages(paging, responses, requests):
    assert _capture_requests(paging, *responses) == requests


def test_failed_and_truncated_pages_are_retried():
    responses = (
        Response(429, None),
        Response(200, '{"next":'),
        _make_ok_response({"next": "t"}),
        Response(503, ""),
        _make_ok_response({}),
    )
    assert _capture_requests(TokenPaginator("next"), *responses) == [
        {},
        {},
        {},
        {"token": "t"},
        {"token": "t"},
    ]


def test_paginate_stops_without_error_on_404():
    assert _capture_requests(PageNumberPaginator(""), Response(404, "")) == [
        {"page": 1}
    ]


@pytest.mark.parametrize(
    "response", [Response(500, ""), _make_ok_response({"next": "always the same"})]
)
def test_paginate_raises_on_persistent_error_or_repeated_token(response):
    with pytest.raises(OSError, match="No way past"):
        list(
            paginate(
                lambda request: response,
                TokenPaginator("next"),
                NO_BACKOFF_RETRIES,
                {"feed": "f"},
            )
        )


def test_weighted_work_items_are_balanced_across_tasks(spark):
    def fetch(request):
        return Response(
            200,
            json.dumps(
                {"task": TaskContext.get().partitionId(), "size": request.work["size"]}
            ),
        )

    work_df = spark.range(1, 13).selectExpr(
        "'f' AS feed", "string(id) AS scope_id", "id AS size"
    )
    pages_df = fetch_pages(
        work_df, fetch, {"f": TokenPaginator("next")}, tasks=3, weight="size"
    )
    task_loads_df = (
        pages_df.selectExpr("inline(array(from_json(body, 'task int, size int')))")
        .groupBy("task")
        .sum("size")
    )
    assert_same_rows(task_loads_df, [(0, 26), (1, 26), (2, 26)])


def test_extract_and_load_resume_from_saved_cursor(spark, landing, warehouse):
    def run_pipeline(work_df, tickets):
        def fetch(request):
            since = request.work.get("since")
            updated_tickets = [
                {"id": key, "updated_at": ts.isoformat()}
                for key, ts in tickets.items()
                if not since or ts > since
            ]
            return Response(
                200,
                json.dumps(
                    {"tickets": updated_tickets[request.params["offset"] :][:2]}
                ),
            )

        land_pages(
            fetch_pages(
                work_df,
                fetch,
                {"helpdesk_tickets": OffsetPaginator("tickets")},
                tasks=1,
            ),
            landing.path,
        )
        return ingest(helpdesk.TABLES, ["tickets"], landing.path, warehouse)["tickets"]

    work_df = spark.sql("SELECT 'helpdesk_tickets' AS feed")
    tickets = {1: utc("2025-03-01"), 2: utc("2025-03-02"), 3: utc("2025-03-03")}
    assert run_pipeline(work_df, tickets).accepted == 3

    tickets |= {1: utc("2025-03-04"), 4: utc("2025-03-02 23:59")}
    resumed_df = with_since_cursor(
        work_df, warehouse.cursors("tickets").read(), [], lookback=timedelta(minutes=5)
    )
    assert run_pipeline(resumed_df, tickets).accepted == 3 + 3
    assert collect_sorted_rows(
        warehouse.read("tickets").select("id", "updated_at")
    ) == sorted(tickets.items())


def test_api_source_supports_batch_and_streaming_reads(spark, tmp_path):
    def fetch(request):
        time_range = "{slice_start:%d %H}-{slice_end:%d %H}".format(**request.work)
        return Response(200, json.dumps({"covered": time_range}))

    def collect_time_ranges(pages_df):
        return collect_sorted_rows(
            pages_df.selectExpr("scope_id || ' ' || get_json_object(body, '$.covered')")
        )

    spark.dataSource.register(
        create_api_source("made_up_api", fetch, {"f": TokenPaginator("next")})
    )
    options = {"format": "made_up_api", "feed": "f", "start": "2025-03-01"}
    batch_df = spark.read.load(**options, end="2025-03-02 06:00", scope_ids="a, b")
    assert collect_time_ranges(batch_df) == [
        ("a 01 00-02 00",),
        ("a 02 00-02 06",),
        ("b 01 00-02 00",),
        ("b 02 00-02 06",),
    ]

    for end in ("2025-03-01 10:00", "2025-03-01 12:00"):
        writer = spark.readStream.load(**options, end=end, scope_ids="a").writeStream
        query = writer.start(
            str(tmp_path / "pages"), checkpointLocation=str(tmp_path / "checkpoint")
        )
        query.processAllAvailable()
        query.stop()
    assert collect_time_ranges(spark.read.parquet(str(tmp_path / "pages"))) == [
        ("a 01 00-01 10",),
        ("a 01 10-01 12",),
    ]

    with pytest.raises(Exception, match="must be one of"):
        spark.read.load(format="made_up_api", feed="other")
