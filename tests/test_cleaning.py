from datetime import date, datetime

import pytest

from caselake.operators import cleaning
from caselake.operators.combining import combine_sources, union_by_name
from caselake.plans.cleaning import processing_timestamps
from caselake.records import PROCESSED_AT, TRUSTED_SCHEMA
from caselake.session import create_local_df
from tests.builders import (
    PROCESSED_TS,
    SIMULATED_SCHEMA,
    make_raw_df,
    record,
    make_trusted_df,
    values,
)

EDGE_CASES = [
    record(1, edad=" 34 ", estado=" leve "),
    record(2, edad="0", fecha_reporte_web="2020-08-02T00:00:00.000"),
    record(3, edad="120", estado=None, fecha_reporte_web="2020-8-3 0:00:00"),
    record(4, edad="120.9", estado="  ", fecha_de_notificaci_n="pendiente"),
    record(5, edad="121"),
    record(6, edad="-" + "9" * 30),
    record(7, edad="n/a"),
    record(8, edad=" ", fecha_reporte_web=None),
    record(9, fecha_reporte_web="1/7/2020 0:00:00"),
    record(10, fecha_reporte_web="2020-02-30"),
]


def test_valid_records_are_cast_and_normalized(spark):
    trusted_df = make_trusted_df(spark, EDGE_CASES)
    assert trusted_df.schema.simpleString() == TRUSTED_SCHEMA.simpleString()
    assert values(trusted_df, "case_id", "edad", "estado", "año", "mes", "dia") == [
        (1, 34, "LEVE", 2020, 7, 1),
        (2, 0, "LEVE", 2020, 8, 2),
        (3, 120, "SIN INFORMACIÓN", 2020, 8, 3),
        (4, 120, "", 2020, 7, 1),
    ]
    common_values = values(
        trusted_df, "ciudad_municipio_nom", "recuperado", "proceso_etl_timestamp"
    )
    assert set(common_values) == {("VILLA AÑIL", "Activo", PROCESSED_TS)}


def test_rejected_records_keep_raw_values_and_include_rejection_reasons(spark):
    rejected_df = cleaning.get_rejected_records(make_raw_df(spark, EDGE_CASES))
    assert values(rejected_df, "case_id", "edad", "date_fault", "age_fault") == [
        (5, "121", None, "out_of_range"),
        (6, "-" + "9" * 30, None, "out_of_range"),
        (7, "n/a", None, "unreadable"),
        (8, " ", "missing", "missing"),
        (9, "34", "unreadable", None),
        (10, "34", "unreadable", None),
    ]


@pytest.mark.parametrize(
    ("records", "counts"), [(EDGE_CASES, (10, 4, 6)), ([], (0, 0, 0))]
)
def test_quality_counts(spark, records, counts):
    assert values(cleaning.quality_counts(make_raw_df(spark, records))) == [counts]


def test_processing_timestamp_is_constant_across_rows_and_actions(
    spark, awkward_tables
):
    timestamps_df = processing_timestamps(spark, awkward_tables)
    assert (
        len(
            {*values(timestamps_df, PROCESSED_AT), *values(timestamps_df, PROCESSED_AT)}
        )
        == 1
    )


def test_combine_sources_keeps_duplicates_and_does_not_clean_simulated_rows(spark):
    simulated_fields = {
        "ciudad_municipio_nom": " cali",
        "edad": 300,
        "fecha_de_notificaci_n": date(2020, 5, 1),
    }
    simulated_df = create_local_df(
        spark, [{"sim_id": 9, **simulated_fields}] * 2, SIMULATED_SCHEMA
    )
    combined_df = combine_sources(make_trusted_df(spark, [record()]), simulated_df)
    assert values(combined_df, "sim_id", *simulated_fields, "año") == [
        (None, "101", 34, datetime(2020, 6, 28), 2020),
        *[(9, " cali", 300, datetime(2020, 5, 1), None)] * 2,
    ]


def test_combine_sources_rejects_duplicate_column_names(spark):
    id_only_df = create_local_df(spark, [], "sim_id bigint")
    with pytest.raises(ValueError, match="ciudad_municipio_nom"):
        combine_sources(make_trusted_df(spark, [record()]), id_only_df)


def test_union_widens_types_without_data_loss(spark):
    left_df = create_local_df(spark, [{"code": 5, "n": 1}], "code int, n int")
    right_df = create_local_df(
        spark, [{"CODE": "cali", "n": 2**40}], "CODE string, n bigint"
    )
    assert values(union_by_name(left_df, right_df)) == [("5", 1), ("cali", 2**40)]
