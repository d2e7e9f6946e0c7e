"""Tests for web report requests beyond the default presets."""

from datetime import date

import pytest

from headrace.jobs import web, web_sql
from headrace.reports.web import (
    DIMENSIONS,
    METRICS,
    PRESETS,
    Report,
    estimate_active_users,
    run_preset_report,
    run_report,
)
from headrace.sources.landing import WEB_EVENTS
from tests.compare import assert_same_rows, collect_sorted_rows


@pytest.fixture
def events(spark, landed):
    return WEB_EVENTS.read(spark, landed.path)


@pytest.mark.parametrize(
    ("dimensions", "metrics", "message"),
    [
        (["planet"], ["sessions"], "Unknown"),
        (["country"], ["country"], "Unknown"),
        (DIMENSIONS[:10], ["sessions"], "at most 9"),
        (["country"], [], "1 to 10"),
        (["country"], list(METRICS)[:11], "1 to 10"),
    ],
)
def test_invalid_requests_are_rejected(dimensions, metrics, message):
    with pytest.raises(ValueError, match=message):
        Report(dimensions, metrics)


def test_item_dimensions_cannot_be_combined_with_session_metrics(events):
    with pytest.raises(ValueError, match="cannot be combined"):
        run_report(events, Report(["item_id"], ["bounce_rate"]))


def test_preset_columns_match_dimensions_and_metrics(events):
    for name, report in PRESETS.items():
        assert run_preset_report(events, name).columns == [
            "property_id",
            *report.dimensions,
            *report.metrics,
        ]


def test_date_range_and_filter_do_not_affect_new_user_classification(events, landed):
    report_date = date(2025, 3, 20)
    overrides = {
        "start_date": report_date,
        "end_date": report_date,
        "dimension_filter": "new_vs_returning = 'returning'",
    }
    unfiltered_rows = landed.sql(web_sql.USER_RETENTION)
    expected_rows = [
        row
        for row in unfiltered_rows
        if (row["report_date"], row["new_vs_returning"]) == (report_date, "returning")
    ]
    assert_same_rows(
        run_preset_report(events, "user_retention", **overrides), expected_rows
    )


def test_filter_can_reference_unselected_dimension(events):
    report = Report(
        [], ["sessions", "event_count"], dimension_filter="landing_page = '/HELP/me'"
    )
    assert_same_rows(run_report(events, report), [("odd", 1, 1)])


def test_active_user_estimate_is_exact_at_low_cardinality(spark, landed):
    assert_same_rows(
        web.web_active_users_estimate(spark, landed.path),
        landed.sql(web_sql.EXACT_ACTIVE_USERS),
    )


def test_active_user_estimate_is_accurate_and_deterministic_at_high_cardinality(spark):
    def collect_estimates(num_partitions):
        events_df = spark.range(0, 600_000, 1, num_partitions).selectExpr(
            "id AS event_no",
            "'p' AS property_id",
            "id DIV 3 AS visitor_id",
            "timestamp_seconds(id % 3 * 86400) AS event_time",
            "'c' AS country",
        )
        return collect_sorted_rows(estimate_active_users(events_df))

    baseline_estimates = collect_estimates(2)
    assert baseline_estimates == collect_estimates(7)
    assert all(
        user_count == pytest.approx(200_000, rel=0.03)
        for *_, user_count in baseline_estimates
    )
