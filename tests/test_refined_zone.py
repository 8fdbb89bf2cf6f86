"""Tests for combining, analysing, publishing and serving refined-zone data."""

import os
from datetime import date, datetime

import pytest
from caselake.jobs.publish import run_publish
from caselake.jobs.serve import build_manifest, discover_manifest, run_serve
from caselake.operators.prediction_files import confusion_by_folder, prediction_rows
from caselake.plans.tables import load_combined
from caselake.session import create_local_df
from caselake.sources.catalog import FileTable, describe_columns
from caselake.sources.exports import read_exports
from caselake.storage import Location, materialize
from tests.builders import (
    SIMULATED_SCHEMA,
    read_json_lines,
    record,
    make_trusted_df,
    values,
)
from tests.task_metrics import measured


@pytest.fixture
def simulated(spark):
    rows = [
        {
            "sim_id": 1,
            "estado": "leve",
            "edad": 50,
            "fecha_reporte_web": datetime(2020, 5, 2),
        },
        {"sim_id": 70, "fecha_de_notificaci_n": date(2020, 5, 1)},
        {"sim_id": 2**40, "estado": "leve", "edad": 200},
    ]
    return create_local_df(spark, rows, SIMULATED_SCHEMA)


def test_publish_round_trips_and_overwrites_all_formats(
    spark, awkward_tables, tmp_path
):
    combined_df = materialize(
        load_combined(spark, awkward_tables).where("nvl(mes, 7) IN (7, 8)")
    )
    for df in (combined_df, combined_df.where("mes = 8")):
        for file_format in run_publish(
            df, str(tmp_path), "published", cluster_by=["edad"]
        ):
            assert values(
                spark.table(f"published_{file_format}"), *df.columns
            ) == values(df)


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_rows_round_trip_with_inferred_schema(
    spark, awkward_tables, tmp_path, file_format
):
    df = materialize(load_combined(spark, awkward_tables))
    file_table = FileTable(str(tmp_path / "files"), file_format)
    file_table.write(df)
    table_df = file_table.register(spark, "detected")
    assert values(table_df, *df.columns) == values(df)
    value_counts = values(describe_columns(table_df), "column_name", "value_count")
    assert dict(value_counts) == df.toPandas().count().to_dict()


def test_registers_headerless_csv_from_relative_path(spark, tmp_path):
    (tmp_path / "part.csv").write_text("1;2020-07-01;it's\n")
    file_table = FileTable(
        os.path.relpath(tmp_path), "csv", options={"header": "false", "sep": ";"}
    )
    assert values(file_table.register(spark, "headless")) == [
        (1, date(2020, 7, 1), "it's")
    ]


def test_serve_preserves_manifest_order_and_isolates_failures_by_folder(
    spark, tmp_path
):
    # The second file is deliberately not UTF-8; the third is outside the served root.
    contents = {
        "root/a/z.csv": "ñ\r\n".encode(),
        "root/b/bad.csv": b"\xff",
        "private.csv": b"x",
    }
    for name, content in contents.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    manifest_paths = ["a/z.csv", "b/bad.csv", "a/gone.csv", "a/z.csv", "../private.csv"]
    run_serve(
        build_manifest(spark, manifest_paths),
        str(tmp_path / "root"),
        str(tmp_path / "out"),
    )

    assert read_json_lines(tmp_path / "out/entries") == [
        {
            "folder": "..",
            "list_pos": 0,
            "file": "private.csv",
            "error": "File not found",
        },
        {"folder": "a", "list_pos": 0, "file": "z.csv", "content": "ñ\r\n"},
        {"folder": "a", "list_pos": 1, "file": "gone.csv", "error": "File not found"},
        {"folder": "a", "list_pos": 2, "file": "z.csv", "content": "ñ\r\n"},
    ]
    summaries = {
        line["folder"]: line["success"]
        for line in read_json_lines(tmp_path / "out/summaries")
    }
    assert summaries == {"..": True, "a": True, "b": False}


def test_serve_reports_non_canonical_or_invalid_paths_as_not_found(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a/z.csv").write_text("text")
    paths = [
        ("a", "z.csv"),
        ("a", "./z.csv"),
        ("a/", "z.csv"),
        ("a", "n" * 300),
        ("", "a/z.csv"),
    ]
    rows = [
        {"folder": folder, "list_pos": n, "file_name": name}
        for n, (folder, name) in enumerate(paths)
    ]
    manifest_df = create_local_df(
        spark, rows, "folder string, list_pos bigint, file_name string"
    )
    entries_df = run_serve(manifest_df, str(tmp_path), str(tmp_path / "out"))
    assert values(entries_df, "list_pos", "content", "error", "success") == [
        (0, "text", None, True),
        *((n, None, "File not found", True) for n in range(1, 5)),
    ]


def test_read_exports_includes_hidden_and_empty_files_but_skips_uncommitted(
    spark, tmp_path
):
    line = '"[34.0,0.0,1.0]",1,1.0'
    files = {"a/_q.csv": line, ".b/.r.csv": line, "c/empty.csv": "", "d/_SUCCESS": ""}
    for name, content in {**files, "a/_temporary/0/part.csv": line}.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    confusion_df = confusion_by_folder(read_exports(spark, str(tmp_path)))
    assert dict(values(confusion_df, "folder", "true_positives")) == {
        ".b": 1,
        "a": 1,
        "c": 0,
        "d": 0,
    }


def test_discover_manifest_lists_csv_files_sorted_by_name(spark, tmp_path):
    for name in ("b.csv", "a.csv", "notes.txt"):
        (tmp_path / name).write_text("text")
    assert values(discover_manifest(spark, str(tmp_path))) == [
        ("", 0, "a.csv"),
        ("", 1, "b.csv"),
    ]


def test_exports_are_parsed_per_line_and_preserve_special_characters_in_paths(
    spark, tmp_path
):
    folder = tmp_path / "año 1" / "runs" / "a+b"
    folder.mkdir(parents=True)
    # The first data line is deliberately truncated inside a quoted field.
    lines = ["features_json,recuperado_bin,prediction", '"[3', '"[34.0,0.0,1.0]",1,0.0']
    (folder / "100% ñ.csv").write_text("\r\n".join(lines), encoding="utf-8")
    assert values(prediction_rows(read_exports(spark, str(tmp_path / "año 1")))) == [
        ("runs/a+b", "100% ñ.csv", None, None, None, None, None, True),
        ("runs/a+b", "100% ñ.csv", 34.0, 0.0, 1.0, 1, 0.0, False),
    ]


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_are_compressed_by_default(spark, tmp_path, file_format):
    df = make_trusted_df(spark, [record(n) for n in range(2000)]).coalesce(1)
    compressed = FileTable(str(tmp_path / "packed"), file_format)
    uncompressed = FileTable(
        str(tmp_path / "plain"), file_format, options={"compression": "none"}
    )
    for file_table in (compressed, uncompressed):
        file_table.write(df)
        assert values(file_table.register(spark, "sized", df.schema)) == values(df)
    assert (
        Location(spark, compressed.path).size()
        < Location(spark, uncompressed.path).size() / 5
    )


def test_publish_shuffles_once_and_preserves_clustering_in_all_formats(spark, tmp_path):
    df = make_trusted_df(
        spark, [record(n, edad=str(n * 37 % 100)) for n in range(200)]
    ).coalesce(1)
    with measured(spark) as metrics:
        tables = run_publish(df, str(tmp_path), "shared", cluster_by=["edad"])
    assert metrics.shuffled_rows == 200
    for table_df in tables.values():
        assert [row.edad for row in table_df.collect()] == values(df, "edad")
