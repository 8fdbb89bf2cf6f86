"""Tests for the physical plan properties that determine how queries scale."""

import re

import pytest

from caselake.operators import timelines
from caselake.plans import audit, cases, combined, features, population
from caselake.plans.tables import load_trusted
from caselake.records import MONTH_PARTITION
from caselake.sources.lake import read_trusted, read_trusted_months, replace_table
from tests.builders import physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "5000"})


@pytest.fixture(scope="module")
def trusted_path(spark, small_tables, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("lake") / "trusted")
    replace_table(load_trusted(spark, small_tables), path, MONTH_PARTITION)
    return path


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_status_counts_scan_only_status_and_validation_columns(spark, small_tables):
    counts_df = combined.cases_by_state(spark, small_tables)
    assert get_scanned_columns(counts_df) == [
        {"fecha_reporte_web", "edad", "estado"},
        {"estado"},
    ]
    assert "Python" not in physical_plan(counts_df)


def test_current_case_reports_prune_unused_columns(spark, trusted_path):
    curve_df = timelines.daily_curve(read_trusted(spark, trusted_path))
    report_columns = {"departamento_nom", "fecha_de_notificaci_n", "fecha_muerte"}
    assert get_scanned_columns(curve_df) == [
        {"case_id", "run_ts", "record_no", *report_columns}
    ]


def test_read_trusted_months_lists_only_requested_partitions(spark, trusted_path):
    files = read_trusted_months(
        spark, trusted_path, [(2020, 7), (1999, 1)]
    ).inputFiles()
    assert files
    assert all("=2020/mes=7/" in name for name in files)
    assert read_trusted_months(spark, trusted_path, [(1999, 1)]).isEmpty()


def test_case_changes_use_partial_aggregation_before_single_shuffle(
    spark, small_tables
):
    plan = physical_plan(cases.case_changes_since(spark, small_tables))
    _, before_shuffle = plan.split("Exchange")
    assert "partial_max_by" in before_shuffle


def test_stratified_sample_applies_group_limit_before_shuffle(spark, small_tables):
    plan = physical_plan(population.stratified_case_sample(spark, small_tables))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


@pytest.mark.parametrize(
    "query",
    [
        population.age_standardized_fatality,
        population.stratified_case_sample,
        features.feature_drift_by_month,
        audit.simulated_vs_reported,
    ],
)
def test_joining_counts_with_totals_does_not_rescan_raw_records(
    spark, small_tables, query
):
    result_df = query(spark, small_tables)
    result_df.collect()
    final_plan, _ = physical_plan(result_df).split("== Initial Plan ==")
    scans = re.findall(r"FileScan .*InMemoryFileIndex\(1 paths\)\[(.*?)\]", final_plan)
    # Either the raw records are scanned once, or all scans read one materialized counts table.
    assert len(set(scans)) == 1
    assert len(scans) == 1 or "raw_cases" not in scans[0]
