"""Tests for shared scratch storage and recovery from interrupted table writes."""

from itertools import chain, repeat
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from caselake.operators.cases import status_history
from caselake.operators.sampling import stratified_cases
from caselake.plans.tables import load_trusted
from caselake.sources import commits
from caselake.storage import Location, materialize, create_scratch_folder, scratch_scope
from tests.builders import SimulatedCrash, data_files, stop, values


def numbers(spark, start, end):
    partition_col = (F.col("id") % 3).cast("int")
    return spark.range(start, end, numPartitions=2).withColumn("part", partition_col)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    conf = {"spark.checkpoint.dir": str(tmp_path)}
    monkeypatch.setattr(spark.conf, "get", conf.get)
    materialized_df = materialize(spark.range(5))
    assert all(
        Path(urlparse(uri).path).is_relative_to(tmp_path)
        for uri in materialized_df.inputFiles()
    )
    assert values(materialized_df) == [0, 1, 2, 3, 4]


def test_scratch_scope_removes_only_its_own_temporary_folders(spark):
    existing_dir = create_scratch_folder(spark)
    with scratch_scope():
        scoped_dir = create_scratch_folder(spark)
        persistent_dir = create_scratch_folder(spark, lasting=True)
    exists = [
        Location(spark, path).exists()
        for path in (existing_dir, scoped_dir, persistent_dir)
    ]
    assert exists == [True, False, True]


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(spark)


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("operator", [status_history, stratified_cases])
def test_recomputation_is_deterministic_after_shuffle_output_loss(
    spark, awkward_tables, operator
):
    result_df = operator(load_trusted(spark, awkward_tables))
    expected = values(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert values(result_df) == expected


@pytest.mark.parametrize("moves_before_stop", [0, 1, 4])
def test_append_is_idempotent_when_retried_after_crash(
    spark, tmp_path, monkeypatch, moves_before_stop
):
    path = str(tmp_path)
    move_fns = chain([Location.move_to] * moves_before_stop, repeat(stop))
    commits.append_once(numbers(spark, 0, 6), path, "stream/0", ["part"])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            Location, "move_to", lambda source, target: next(move_fns)(source, target)
        )
        commits.append_once(numbers(spark, 6, 12), path, "stream/1", ["part"])
    for _ in range(2):
        commits.append_once(numbers(spark, 6, 12), path, "stream/1", ["part"])
    assert values(spark.read.parquet(path), "id") == list(range(12))
    assert len(data_files(tmp_path / "_appends/stream")) == 1


def test_rewrite_replaces_only_affected_partitions_and_cleans_up_staging(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    numbers(spark, 0, 6).write.partitionBy("part").parquet(path)
    unaffected_files = data_files(f"{path}/part=0")
    negated_df = (
        spark.read.parquet(path).filter("part = 1").withColumn("id", -F.col("id"))
    )
    commits.replace_partitions(negated_df, path, ["part"])
    assert values(spark.read.parquet(path), "id") == [-4, -1, 0, 2, 3, 5]
    assert data_files(f"{path}/part=0") == unaffected_files
    assert not list(Path(path, "_rewrites").iterdir())


def test_interrupted_rewrite_is_recovered_once_before_next_append(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path / "table")
    numbers(spark, 0, 6).write.partitionBy("part").parquet(path)

    def truncate_partition_and_crash(*_):
        spark.range(0).write.parquet(f"{path}/part=1", "overwrite")
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(commits, "_apply", truncate_partition_and_crash)
        commits.replace_partitions(spark.read.parquet(path), path, ["part"])
    commits.append_once(numbers(spark, 6, 9), path, "stream/0", ["part"])
    commits.recover_pending_rewrites(spark, path)
    assert values(spark.read.parquet(path), "id") == list(range(9))
