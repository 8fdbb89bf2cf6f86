"""Streaming tests. Replay tests deliver two snapshots out of order and crash during the second."""

from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType
from caselake.ml.scorecard import STANDARD_SCORECARD
from caselake.operators.prediction_files import prediction_rows
from caselake.sources import commits
from caselake.sources.exports import read_exports
from caselake.sources.lake import read_trusted
from caselake.streaming import cases, records, trusted
from caselake.streaming.runner import StreamSettings
from tests.builders import (
    SimulatedCrash,
    data_files,
    record,
    values,
    write_snapshot,
)
from tests.task_metrics import measured

NEWER_RECORDS = [
    record(1, estado="Grave", edad="80"),
    record(2, recuperado="Recuperado"),
    record(edad=""),
]
OLDER_RECORDS = [
    record(1),
    record(1, estado=" leve"),
    record(3, sexo=None),
    record(None),
]


class Lake:
    def __init__(self, spark, folder, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.raw = str(folder / "raw")
        self.output = str(folder / "output")
        self.settings = StreamSettings(str(folder / "checkpoint"), state_partitions=2)

    def run(self, stream, *stream_args, **options):
        return stream(
            self.spark, self.raw, self.output, *stream_args, self.settings, **options
        )

    def run_and_crash_after(self, module, function_name, stream, *stream_args):
        original_fn = getattr(module, function_name)

        def call_then_crash(*args, **kwargs):
            original_fn(*args, **kwargs)
            raise SimulatedCrash

        with self.monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.setattr(module, function_name, call_then_crash)
            self.run(stream, *stream_args)

    def replay(self, module, function_name, stream, *stream_args):
        write_snapshot(self.raw, "20200901_000000", NEWER_RECORDS)
        self.run(stream, *stream_args)
        write_snapshot(self.raw, "20200702_000000", OLDER_RECORDS)
        self.run_and_crash_after(module, function_name, stream, *stream_args)
        self.run(stream, *stream_args)

    def result(self):
        return self.spark.read.parquet(self.output)


@pytest.fixture
def lake(spark, tmp_path, monkeypatch):
    return Lake(spark, tmp_path, monkeypatch)


def test_stream_with_trigger_interval_keeps_running_and_restores_session_conf(
    spark, lake
):
    lake.settings = replace(
        lake.settings, interval="100 milliseconds", max_batch_bytes=1
    )
    write_snapshot(lake.raw, "20200901_000000", NEWER_RECORDS)
    query = lake.run(trusted.refresh_trusted)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        staged_snapshot = write_snapshot(lake.folder, "20200702_000000", OLDER_RECORDS)
        staged_snapshot.rename(f"{lake.raw}/{staged_snapshot.name}")
        query.processAllAvailable()
    finally:
        query.stop()
    assert read_trusted(spark, lake.output).count() == 6


def test_case_table_keeps_latest_record_and_first_run_timestamp(spark, lake):
    lake.replay(commits, "_apply", cases.maintain_case_table)
    july = datetime(2020, 7, 2)
    september = datetime(2020, 9, 1)
    cases_df = cases.read_case_table(spark, lake.output)
    assert values(cases_df, "case_id", "estado", "run_ts", "first_run_ts") == [
        (1, "GRAVE", september, july),
        (2, "LEVE", september, september),
        (3, "LEVE", july, july),
    ]


def test_status_summary_counts_updated_case_under_new_status(lake):
    lake.replay(cases, "replace_table", cases.maintain_status_summary)
    assert values(lake.result()) == [("GRAVE", 1, 80.0), ("LEVE", 2, 34.0)]
    write_snapshot(lake.raw, "20201001_000000", [record(1, edad="37")])
    lake.run(cases.maintain_status_summary)
    assert values(lake.result()) == [("LEVE", 3, 35.0)]


def test_overdue_list_removes_updated_cases_and_adds_newly_overdue_cases(lake):
    lake.replay(cases, "replace_table", cases.maintain_overdue_list)
    assert values(lake.result(), "case_id", "silent_days") == [(3, 61)]
    write_snapshot(lake.raw, "20201002_000000", [record(3)])
    lake.run(cases.maintain_overdue_list)
    assert values(lake.result(), "case_id", "silent_days") == [(1, 31)]


@pytest.mark.parametrize(
    "stream",
    [
        cases.maintain_case_table,
        cases.maintain_status_summary,
        cases.maintain_overdue_list,
    ],
)
def test_single_case_batch_rewrites_only_its_state_partition(spark, lake, stream):
    def list_parquet_files():
        return {name for name in data_files(lake.folder) if name.endswith(".parquet")}

    write_snapshot(lake.raw, "20200702_000000", [record(n) for n in range(2000)])
    lake.run(stream, ids_per_range=100)
    existing_files = list_parquet_files()
    write_snapshot(lake.raw, "20200703_000000", [record(1234, estado="Grave")])
    lake.run(stream, ids_per_range=100)
    new_files = [
        str(lake.folder / name) for name in list_parquet_files() - existing_files
    ]
    assert 100 <= spark.read.parquet(*new_files).count() <= 200
    with pytest.raises(ValueError, match="100 ids per range"):
        lake.run(stream)


def test_schema_evolution_adds_new_columns_and_rejects_type_changes(spark, lake):
    write_snapshot(lake.raw, "20200702_000000", [record(1)])
    lake.run(trusted.refresh_trusted)
    write_snapshot(
        lake.raw, "20200902_000000", [record(2, fecha_reporte_web="2020-9-1", dosis=2)]
    )
    lake.run(trusted.refresh_trusted)
    assert values(read_trusted(spark, lake.output), "case_id", "dosis") == [
        (1, None),
        (2, 2),
    ]

    write_snapshot(lake.raw, "20200903_000000", [record(3, dosis="dos")])
    with pytest.raises(StreamingQueryException, match="has dosis:bigint"):
        lake.run(
            trusted.refresh_trusted, extra_fields=StructType.fromDDL("dosis string")
        )


def test_daily_counts_use_event_date_for_late_rows_and_rewrite_only_affected_months(
    spark, lake
):
    lake.replay(commits, "_apply", records.maintain_daily_counts)
    july_files = data_files(lake.output)
    write_snapshot(
        lake.raw, "20201002_000000", [record(fecha_reporte_web="2020-10-01")]
    )
    lake.run(records.maintain_daily_counts)
    assert set(july_files) < set(data_files(lake.output))
    assert values(records.read_daily_counts(spark, lake.output)) == [
        ("NORTE", date(2020, 7, 1), 6, 1, 2, datetime(2020, 9, 1)),
        ("NORTE", date(2020, 10, 1), 1, 0, 0, datetime(2020, 10, 2)),
    ]


def test_deduplicates_records_across_restarts(lake):
    write_snapshot(lake.raw, "20200702_000000", OLDER_RECORDS)
    lake.run(records.pass_distinct_records)
    later_records = [record(1), record(3, sexo=""), record(1, sexo="f")]
    write_snapshot(lake.raw, "20220101_000000", later_records)
    lake.run(records.pass_distinct_records)
    assert values(lake.result(), "case_id", "sexo") == [
        (1, "F"),
        (1, "f"),
        (3, None),
        (3, ""),
    ]


def test_each_record_is_scored_and_counted_exactly_once(spark, lake):
    counts_path = str(lake.folder / "tallies")
    lake.replay(
        records, "append_once", records.score_arrivals, counts_path, STANDARD_SCORECARD
    )
    predictions_df = prediction_rows(read_exports(spark, lake.output))
    assert values(predictions_df, "edad", "prediction") == [(34.0, 1.0)] * 4 + [
        (80.0, 0.0)
    ]
    assert values(records.daily_accuracy(spark.read.parquet(counts_path))) == [
        (date(2020, 7, 2), 3, 1, 3, 0.0),
        (date(2020, 9, 1), 2, 0, 1, 1.0),
    ]


def test_distinct_records_are_shuffled_and_stored_in_state_once(spark, lake):
    write_snapshot(
        lake.raw, "20200702_000000", [record(n) for n in range(100)] + [record()] * 900
    )
    with measured(spark) as metrics:
        query = records.pass_distinct_records(
            spark, lake.raw, lake.output, lake.settings
        )
    assert values(lake.result(), "case_id") == list(range(100))
    assert metrics.shuffled_rows == 100
    assert sum(state.numRowsTotal for state in query.lastProgress.stateOperators) == 100


def test_upsert_shuffles_existing_cases_once(spark, lake):
    write_snapshot(lake.raw, "20200702_000000", [record(n) for n in range(1000)])
    lake.run(cases.maintain_case_table)
    write_snapshot(lake.raw, "20200703_000000", [record(7, estado="Grave")] * 500)
    with measured(spark) as metrics:
        lake.run(cases.maintain_case_table)
    assert 1000 <= metrics.shuffled_rows < 1010
    assert (
        values(cases.read_case_table(spark, lake.output), "estado")
        == ["GRAVE"] + ["LEVE"] * 999
    )


def test_large_batch_merge_parallelism_exceeds_state_partitions(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    for timestamp, status in (
        ("20200702_000000", "Leve"),
        ("20200703_000000", "Grave"),
    ):
        write_snapshot(
            lake.raw, timestamp, [record(n, estado=status) for n in range(2400)]
        )
        with measured(spark) as metrics:
            lake.run(cases.maintain_status_summary, ids_per_range=100)
        assert values(lake.result()) == [(status.upper(), 2400, 34.0)]
        assert metrics.most_rows_to_a_task <= 800


def test_overdue_list_parallelism_exceeds_state_partitions(spark, lake, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_snapshot(lake.raw, "20200702_000000", [record(n) for n in range(2400)])
    write_snapshot(lake.raw, "20200901_000000", [record(0)])
    with measured(spark) as metrics:
        lake.run(cases.maintain_overdue_list, ids_per_range=100)
    assert values(lake.result(), "case_id", "silent_days") == [
        (n, 61) for n in range(1, 2400)
    ]
    assert metrics.most_rows_to_a_task <= 400
