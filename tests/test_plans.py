"""Tests for the physical plan properties that let jobs scale to large and skewed data."""

import re

import pytest
from headrace.jobs import clinical, march_2025, plant
from headrace.operators.changes import build_scd2_history
from headrace.operators.joins import lookup_join, skew_join
from headrace.operators.ranking import top_k
from headrace.sinks.tables import Table


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, landed, plan_of):
    assert "EqualTo(resource_type,Goal)" in plan_of(
        clinical.clinical_goals(spark, landed.path)
    )
    assert "GreaterThan(sample_time," in plan_of(
        march_2025.bounded_batch(spark, landed.path)
    )
    report_plan = plan_of(march_2025.web_custom_report(spark, landed.path))
    assert "GreaterThanOrEqual(event_time," in report_plan
    assert "item_list" not in report_plan


def test_samples_are_deduplicated_without_sorting(spark, landed, plan_of):
    assert "SortAggregate" not in plan_of(
        march_2025.sensor_interpolated(spark, landed.path)
    )


def test_top_k_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(100).selectExpr("id % 2 AS key", "hash(id) AS score")
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(top_k(df, ["key"], "score", 3))
    )
    assert "TakeOrderedAndProject" in plan_of(top_k(df, [], "score", 3))


def test_lookup_join_splits_skewed_partition_even_against_aggregate(
    spark, plan_of, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    setting("spark.sql.shuffle.partitions", "40")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k")
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    assert joined_df.toArrow().num_rows == 90_000
    assert "skew=true" in plan_of(joined_df, "simple")


def test_scd2_history_shuffles_payload_twice(spark, plan_of):
    changes_df = spark.range(0, 99, 1, 3).selectExpr(
        "id % 7 AS key", "id % 50 AS at", "md5(string(id)) AS payload"
    )
    history_df = build_scd2_history(changes_df, ["key"], "at")
    history_df.collect()
    plan = plan_of(history_df)
    exchange_ids = re.findall(r" Exchange \((\d+)\)", plan.split("Initial Plan")[0])
    exchange_inputs = [
        re.search(rf"\({exchange_id}\) Exchange\nInput.*", plan)[0]
        for exchange_id in exchange_ids
    ]
    assert (
        sum(
            bool(re.search("payload|valueWithExtremumOrdering", columns))
            for columns in exchange_inputs
        )
        == 2
    )
    assert "ReusedExchange" in plan


def test_event_frame_summary_joins_points_once_and_scans_samples_once(
    spark, landed, plan_of
):
    plan = plan_of(plant.event_frame_sensor_summary(spark, landed.path))
    assert (
        len(re.findall(r"Left keys.*_left_block", plan))
        == len(re.findall("ReadSchema.*raw_value", plan))
        == 1
    )


def test_block_join_and_aggregation_share_one_shuffle(spark, landed, plan_of):
    plan = plan_of(plant.event_frame_sensor_summary(spark, landed.path))
    assert len(re.findall(r"\) Exchange\nInput.*_block_start", plan)) == 1


def test_skew_join_distributes_hot_key_across_tasks(spark, setting):
    setting("spark.sql.shuffle.partitions", "16")
    left, right = (
        spark.range(300).selectExpr("IF(id < 200, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    pairs = (
        skew_join(left, right, ["key"], block_rows=20)
        .selectExpr("a", "b", "spark_partition_id() AS task")
        .toPandas()
    )
    assert len(pairs) == len(pairs.drop_duplicates(["a", "b"])) == 200 * 200 + 100
    assert pairs.task.value_counts().max() < len(pairs) / 5
