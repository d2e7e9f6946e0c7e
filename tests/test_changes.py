"""Tests for current state, SCD2 history and snapshot comparison, using a sequential CDC replay as the reference."""

import random
from itertools import groupby

import pytest

from headrace.operators.changes import (
    get_current_state,
    deduplicate_records,
    build_scd2_history,
)
from headrace.operators.snapshots import compare_snapshots, build_snapshot_history
from tests.compare import assert_same_rows, collect_sorted_rows

# Each expression maps a small integer to a sequence value of another type, spread across several slices.
SEQUENCE_EXPRESSIONS = {
    "number": "tick * 300000L",
    "time": "timestamp_seconds(tick * 1000L)",
    "text": "string(to_timestamp_ntz('2025-01-01') + make_dt_interval(0, 0, tick * 17))",
    "date": "date_from_unix_date(tick)",
}


@pytest.fixture(scope="module")
def feed():
    """Generate ``(key, tick, is_delete, change_no, value)`` changes with many ties, duplicates and no-ops."""
    rng = random.Random(7)
    changes = [
        (
            int(rng.paretovariate(0.4)),
            rng.randrange(-20, 20),
            rng.random() < 0.15,
            change_no,
            rng.choice("aaab_"),
        )
        for change_no in range(3000)
    ]
    return [
        (*change[:4], None if change[4] == "_" else change[4])
        for change in changes + changes[::10]
    ]


def _make_upserts_and_deletes(spark, feed, sequence):
    df = spark.createDataFrame(
        [(str(key), *rest) for key, *rest in feed],
        "key string, tick int, d boolean, n int, v string",
    )
    df = df.selectExpr("*", f"{sequence} AS seq")
    return df.filter("NOT d").drop("d"), df.filter("d").select("key", "seq")


def _build_expected_history(feed):
    versions = []
    for key, changes in groupby(
        sorted(feed, key=lambda change: change[:4]), key=lambda change: change[0]
    ):
        open_version = None
        for tick, (_, _, is_delete, change_no, value) in {
            change[1]: change for change in changes
        }.items():
            if open_version and (is_delete or value != open_version["v"]):
                open_version["until"], open_version = tick, None
            if not open_version and not is_delete:
                open_version = {
                    "key": str(key),
                    "tick": tick,
                    "n": change_no,
                    "v": value,
                    "until": None,
                }
                versions.append(open_version)
    return versions


@pytest.mark.parametrize(
    "sequence", SEQUENCE_EXPRESSIONS.values(), ids=SEQUENCE_EXPRESSIONS
)
def test_scd2_history_matches_sequential_replay(spark, feed, sequence):
    upserts, deletes = _make_upserts_and_deletes(spark, feed, sequence)
    history_df = build_scd2_history(
        upserts, ["key"], "seq", deletes=deletes, tie_break=["n"], tracked=["v"]
    )
    ticks_df = (
        spark.range(-20, 20)
        .selectExpr("int(id) AS tick")
        .selectExpr("tick AS until", f"{sequence} AS valid_to")
    )
    actual_df = history_df.join(ticks_df, "valid_to", "left").select(
        "key", "tick", "n", "v", "until"
    )
    assert_same_rows(actual_df, _build_expected_history(feed))


def test_current_state_matches_open_versions(spark, feed):
    upserts, deletes = _make_upserts_and_deletes(
        spark, feed, SEQUENCE_EXPRESSIONS["time"]
    )
    state_df = get_current_state(
        upserts, ["key"], "seq", deletes=deletes, tie_break=["n"]
    )
    open_versions = [
        (version["key"], version["v"])
        for version in _build_expected_history(feed)
        if version["until"] is None
    ]
    assert_same_rows(state_df.select("key", "v"), open_versions)


def test_ties_without_tie_break_are_independent_of_input_order(spark, feed):
    forward_df, reversed_df = (
        _make_upserts_and_deletes(spark, changes, "tick")[0]
        for changes in (feed, feed[::-1])
    )
    assert collect_sorted_rows(
        get_current_state(forward_df, ["key"], "seq")
    ) == collect_sorted_rows(get_current_state(reversed_df, ["key"], "seq"))


def test_maps_and_variants_compare_by_content(spark):
    df = spark.sql(
        """SELECT 'k' AS key, seq, array(struct(m)) AS nested, parse_json(j) AS v FROM VALUES
        (1, map('a', 1, 'b', 2), '{"x":1,"y":2}'), (2, map('b', 2, 'a', 1), '{"y":2, "x":1}'), (3, map('a', 1), '1')
        AS t(seq, m, j)"""
    )
    assert_same_rows(
        build_scd2_history(df, ["key"], "seq").select("valid_from", "valid_to"),
        [(1, 3), (3, None)],
    )
    assert deduplicate_records(df.drop("seq")).count() == 2


def test_scd2_history_rejects_conflicting_source_column(spark):
    with pytest.raises(ValueError, match="valid_from"):
        build_scd2_history(
            spark.sql("SELECT 1 AS key, 1 AS seq, 1 AS valid_from"), ["key"], "seq"
        )


def test_snapshot_comparison_is_null_safe(spark):
    previous_df = spark.createDataFrame(
        [(1, None), (2, None), (3, "gone")], "key int, v string"
    )
    current_df = spark.createDataFrame(
        [(1, None), (2, "set"), (4, None)], "key int, v string"
    )
    assert_same_rows(
        compare_snapshots(previous_df, current_df, ["key"]),
        [
            (1, None, "unchanged"),
            (2, "set", "updated"),
            (3, "gone", "deleted"),
            (4, None, "inserted"),
        ],
    )


def test_empty_snapshot_closes_all_versions(spark):
    snapshots_df = spark.createDataFrame(
        [("k", "v", 1), ("k", "v", 2), ("k", "v", 9)],
        "key string, v string, number int",
    )
    assert_same_rows(
        build_snapshot_history(snapshots_df, ["key"], "number", [1, 2, 5, 9]),
        [
            ("k", "v", 1, 5, False),
            ("k", "v", 9, None, True),
        ],
    )
