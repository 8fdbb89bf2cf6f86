"""Tests for data skew handling: hot keys must not change results or overload a single task."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from caselake.operators import lookup, ordered
from caselake.operators.cases import status_transitions
from caselake.operators.ordered import OrderedGroups
from caselake.sources.commits import repartition_for_write
from tests.builders import physical_plan, record, make_trusted_df, values
from tests.task_metrics import measured

NUM_ROWS = 3000


@pytest.fixture
def skewed(spark):
    """Return skewed rows: a third have a null key, a third share a hot key, and the rest are uniform."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 1, -1).when(row_id % 3 == 2, row_id % 400)
    return spark.range(NUM_ROWS, numPartitions=5).select(
        key.alias("key"),
        F.when(row_id % 11 != 0, (row_id % 7).cast("string")).alias("major"),
        (row_id * 7919 % NUM_ROWS).alias("minor"),
        F.when(row_id % 5 != 0, row_id).alias("value"),
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("max_cuts", [ordered.MAX_CUTS, 40])
def test_sliced_windows_match_native_windows(skewed, monkeypatch, max_cuts):
    monkeypatch.setattr(ordered, "MAX_CUTS", max_cuts)
    groups = OrderedGroups.of(
        skewed.union(skewed), ["key"], ["major", "minor"], distinct=True
    )
    increase_flag = F.coalesce(
        (F.col("value") > F.col("previous")).cast("int"), F.lit(0)
    )
    actual = groups.with_previous("previous", F.col("value")).with_running_total(
        "rises", increase_flag
    )

    window = Window.partitionBy("key").orderBy("major", "minor")
    expected_df = skewed.withColumn("previous", F.lag("value").over(window))
    expected_df = expected_df.withColumn("rises", F.sum(increase_flag).over(window))
    assert groups.sliced
    assert values(actual.result()) == values(expected_df)


@pytest.mark.usefixtures("tiny_slices")
def test_hot_keys_are_split_into_small_slices(skewed):
    sliced_df = OrderedGroups.of(skewed, ["key"], ["major", "minor"]).rows
    slice_sizes = values(sliced_df.groupBy("key", "_slice").count(), "count")
    assert sum(slice_sizes) == NUM_ROWS
    assert max(slice_sizes) < NUM_ROWS / 15


def test_unsliced_groups_require_one_shuffle(skewed):
    groups = OrderedGroups.of(skewed, ["key"], ["major", "minor"], distinct=True)
    numbered_groups = groups.with_previous("previous", F.col("value")).with_position(
        "position"
    )
    assert physical_plan(numbered_groups.result()).count("Exchange") == 1


def test_skewed_partition_is_written_by_multiple_tasks(skewed, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2000"})
    rows = (
        repartition_for_write(skewed, ["key"])
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len({row.task for row in rows if row.key == -1}) > 2


def test_lookup_is_broadcast_only_within_size_limit(skewed, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts_df = skewed.groupBy("key").count()
    assert "BroadcastHashJoin" in physical_plan(
        skewed.join(lookup.materialize_lookup(counts_df), "key")
    )
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 1000)
    assert "Broadcast" not in physical_plan(
        skewed.join(lookup.materialize_lookup(counts_df), "key")
    )


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    skewed, configure, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1000",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1000",
        }
    )
    joined_df = lookup.join_null_safe(
        skewed, lookup.materialize_lookup(skewed.groupBy("key").count()), ["key"]
    )
    assert (
        sum(row["count"] == NUM_ROWS / 3 for row in joined_df.collect())
        == NUM_ROWS * 2 / 3
    )
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("rows_per_key", [2, 2000])
def test_rows_per_task_stay_bounded_for_large_input(spark, monkeypatch, rows_per_key):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 500)
    num_rows = 2000 * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows).withColumn("key", F.floor(F.col("id") / rows_per_key))
    numbered_groups = OrderedGroups.of(
        df, ["key"], ["id"], distinct=True
    ).with_position("position")
    rows = numbered_groups.result().withColumn("task", F.spark_partition_id()).collect()
    assert {row.id: row.position for row in rows} == {
        n: n % rows_per_key + 1 for n in range(num_rows)
    }
    assert max(Counter(row.task for row in rows).values()) < 1250


@pytest.mark.usefixtures("tiny_slices")
def test_status_transitions_scales_partition_count_with_input(spark, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 75)
    cores = spark.sparkContext.defaultParallelism
    transitions_df = status_transitions(
        make_trusted_df(spark, [record(n // 3) for n in range(300 * cores)])
    )
    partition_counts = re.findall(
        r"\(case_id#\w+, (\d+)\), REPARTITION_BY_NUM", physical_plan(transitions_df)
    )
    assert int(partition_counts[0]) > 2 * cores
    assert values(transitions_df) == [
        ("LEVE", "LEVE", 200 * cores, 100 * cores, 1.0, 0.0)
    ]


@pytest.mark.usefixtures("tiny_slices")
def test_deduplication_bounds_rows_per_task_with_hot_key(spark, configure, monkeypatch):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", 150)
    configure({"spark.sql.shuffle.partitions": "2"})
    num_rows = 600 * spark.sparkContext.defaultParallelism
    reports_df = make_trusted_df(
        spark, [record(n // 2) for n in range(num_rows)] + [record(-1)] * 301
    )
    with measured(spark) as metrics:
        transitions = values(status_transitions(reports_df.union(reports_df)))
    assert transitions == [
        ("LEVE", "LEVE", num_rows // 2 + 300, num_rows // 2 + 1, 1.0, 0.0)
    ]
    assert metrics.most_rows_to_a_task < num_rows / 3
