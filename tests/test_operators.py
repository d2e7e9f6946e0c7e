"""Tests for ranking, time series and hierarchy operators with arguments that the jobs do not exercise."""

import random
import statistics
from collections import defaultdict
from datetime import timedelta

import pytest
from headrace.operators.hierarchy import add_lineage
from headrace.operators.incremental import limit_batch
from headrace.operators.ranking import (
    compute_summary_stats,
    add_global_row_number,
    top_k,
)
from tests.compare import assert_same_rows
from tests.landing import utc

START = utc("1969-12-01")
SAMPLE_SCHEMA = "tag string, sample_time timestamp, value double"


def _at(minutes):
    return START + timedelta(minutes=minutes)


@pytest.mark.parametrize("k", [3, 1500])
def test_top_k_below_and_above_planner_threshold(spark, k):
    df = spark.range(6000).selectExpr("id % 2 AS parity", "id")
    expected_rows = [
        (row_id % 2, row_id, (5999 - row_id) // 2 + 1)
        for row_id in range(6000 - 2 * k, 6000)
    ]
    assert_same_rows(top_k(df, ["parity"], "id DESC", k), expected_rows)


def test_rows_are_numbered_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    assert_same_rows(
        add_global_row_number(spark.range(5000), "id DESC"),
        [(row_id, 5000 - row_id) for row_id in range(5000)],
    )


def test_median_is_exact_when_quantile_sketch_is_approximate(spark):
    df = spark.range(400_001).selectExpr(
        "int(log2(id + 1)) AS key", "double(pmod(hash(id), 1000003)) AS v"
    )
    groups = defaultdict(list)
    for key, value in zip(*df.toArrow().to_pydict().values()):
        groups[key].append(value)
    expected_rows = [
        (key, len(v), min(v), max(v), statistics.fmean(v), statistics.median(v))
        for key, v in groups.items()
    ]
    assert_same_rows(compute_summary_stats(df, ["key"], "v"), expected_rows)


def test_limit_batch_keeps_cursor_ties_together(spark):
    df = spark.createDataFrame(
        [("a", cursor) for cursor in (1, 2, 2, 2, 3, None)] + [("b", 9)],
        "scope string, at int",
    )
    assert_same_rows(
        limit_batch(df, ["scope"], "at", 2),
        [("a", 1, 2, 4), *[("a", 2, 2, 4)] * 3, ("b", 9, 9, 1)],
    )


def test_lineage_handles_deep_hierarchy_and_excludes_cycles(spark):
    chain_df = spark.range(300).selectExpr("id", "nullif(id - 1, -1) AS parent")
    cycle_df = spark.range(1000, 1007).selectExpr("id", "1000 + (id + 2) % 7 AS parent")
    lineage_df = add_lineage(chain_df.union(cycle_df), "id", "parent")
    assert_same_rows(
        lineage_df.drop("parent"),
        [(node, list(range(node + 1))) for node in range(300)],
    )
