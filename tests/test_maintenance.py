"""Tests for backfill and compaction of the trusted table."""

import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from caselake.functions.parsing import DAY_FIRST_FORMATS
from caselake.jobs.backfill import run_backfill
from caselake.jobs.compact import run_compaction
from caselake.operators import lookup
from caselake.records import MONTH_PARTITION
from caselake.session import session_settings
from caselake.sources import commits
from caselake.sources.lake import read_trusted
from tests.builders import (
    PROCESSED_TS,
    SimulatedCrash,
    data_files,
    make_raw_df,
    record,
    stop,
    make_trusted_df,
    values,
)
from tests.task_metrics import measured

RECORDS = [
    record(1),
    record(2, fecha_muerte="9/7/2020"),
    *[record(None, fecha_reporte_web="3/9/2020 0:00:00", record_no=2)] * 2,
    record(4, fecha_reporte_web="2020-08-01", fecha_muerte="31/2/2020"),
    record(5, fecha_reporte_web="1/8/2020", edad="200"),
]
EXPECTED_CHANGES = [
    (None, "added"),
    (None, "added"),
    (1, "same"),
    (2, "repaired"),
    (4, "same"),
]


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "trusted")


def append(df, path):
    df.coalesce(1).write.parquet(path, "append", list(MONTH_PARTITION))


def test_backfill_rewrites_only_changed_partitions_and_is_idempotent(spark, path):
    append(make_trusted_df(spark, RECORDS), path)
    august_files = data_files(f"{path}/año=2020/mes=8")
    without_first_snapshot_df = make_raw_df(spark, RECORDS).filter("record_no > 0")

    report = run_backfill(without_first_snapshot_df, path)
    assert report.rewritten_months == [(2020, 7), (2020, 9)]
    assert values(report.table, "case_id", "change") == EXPECTED_CHANGES
    assert values(report.table.filter("case_id = 2"), F.day("fecha_muerte")) == [9]
    assert values(report.table.filter("case_id = 1"), "proceso_etl_timestamp") == [
        PROCESSED_TS
    ]
    assert data_files(f"{path}/año=2020/mes=8") == august_files

    files_before_rerun = data_files(path)
    rerun_report = run_backfill(without_first_snapshot_df, path)
    assert (rerun_report.rewritten_months, data_files(path)) == ([], files_before_rerun)
    assert values(rerun_report.table, "case_id", "change") == EXPECTED_CHANGES


def test_backfill_can_be_rerun_after_crash(spark, path, monkeypatch):
    append(make_trusted_df(spark, RECORDS), path)
    unprocessed_record = record(9, fecha_muerte="9/7/2020")
    raw_df = make_raw_df(spark, [*RECORDS, unprocessed_record])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(commits, "_apply", stop)
        run_backfill(raw_df, path)
    assert (
        values(run_backfill(raw_df, path).table, "case_id", "change")
        == EXPECTED_CHANGES
    )


def test_compaction_preserves_data_and_skips_compacted_partitions(
    spark, path, monkeypatch
):
    append(
        make_trusted_df(spark, [record(1), record(2, fecha_reporte_web="2020-08-01")]),
        path,
    )
    append(make_trusted_df(spark, [record(1)]), path)
    append(make_trusted_df(spark, [record(None)]).withColumn("dosis", F.lit(2)), path)
    august_files = data_files(f"{path}/año=2020/mes=8")

    report_df = run_compaction(spark, path)
    assert values(report_df) == [(2020, 7, 3, 1, 102, 3, 1), (2020, 8, 1, 1, 34, 1, 1)]
    july_df = spark.read.parquet(f"{path}/año=2020/mes=7")
    assert values(july_df, "case_id", "dosis") == [(None, 2), (1, None), (1, None)]
    assert data_files(f"{path}/año=2020/mes=8") == august_files

    monkeypatch.setattr(commits, "_apply", stop)
    assert values(run_compaction(spark, path), "files_before") == [1, 1]


def test_compaction_can_be_rerun_after_crash(spark, path, monkeypatch):
    for _ in range(3):
        append(make_trusted_df(spark, [record(1)]), path)
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(commits, "_apply", stop)
        run_compaction(spark, path)
    with pytest.raises(OSError, match="incomplete"):
        read_trusted(spark, path)
    assert values(run_compaction(spark, path), "row_count", "files_after") == [(3, 1)]


def test_compaction_writes_multiple_files_when_partition_exceeds_target_size(
    spark, path
):
    rng = random.Random(1)
    records = [record(n, observaciones=rng.randbytes(1000).hex()) for n in range(300)]
    trusted_df = make_trusted_df(spark, records)
    trusted_df.repartition(30).write.parquet(path, partitionBy=list(MONTH_PARTITION))
    partition_stats = run_compaction(spark, path, target_bytes=100_000).first()
    assert (partition_stats.files_before, partition_stats.files_after) == (30, 7)
    assert values(read_trusted(spark, path)) == values(trusted_df)


def test_backfill_too_large_to_broadcast_does_not_shuffle_unchanged_rows(
    spark, path, monkeypatch
):
    monkeypatch.setattr(lookup, "BROADCAST_LIMIT_BYTES", 0)
    unchanged_ids = range(10, 1010)
    records = [*RECORDS, *map(record, unchanged_ids)]
    append(make_trusted_df(spark, records), path)
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with session_settings(spark, no_broadcast_conf), measured(spark) as metrics:
        changes = values(
            run_backfill(make_raw_df(spark, records), path).table, "case_id", "change"
        )
    assert changes == EXPECTED_CHANGES + [(n, "same") for n in unchanged_ids]
    assert 0 < metrics.shuffled_rows < 100


def test_compaction_balances_skewed_files_without_shuffling_their_data(spark, path):
    rng = random.Random(1)
    records = [record(observaciones=rng.randbytes(500).hex()) for _ in range(1000)]
    for start, end in pairwise([0, 1, 2, 3, 4, 5, 1000]):
        append(make_trusted_df(spark, records[start:end]), path)
    with measured(spark) as metrics:
        report_df = run_compaction(spark, path, target_bytes=300_000)
    assert values(report_df, "row_count", "files_before", "files_after") == [
        (1000, 6, 4)
    ]
    rows_per_file = values(
        spark.read.parquet(path).groupBy("_metadata.file_name").count(), "count"
    )
    assert 200 < rows_per_file[0] <= rows_per_file[-1] < 300
    assert metrics.shuffled_bytes < metrics.written_bytes / 100
