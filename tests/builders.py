"""Test data builders and helpers. All people, places and addresses are fictional."""

import json
from datetime import datetime
from pathlib import Path

from caselake.operators.cleaning import trusted_rows
from caselake.records import CONTENT_FIELDS
from caselake.session import create_local_df

RAW_SCHEMA = ", ".join(
    [
        "case_id bigint",
        *(f"{name} string" for name in CONTENT_FIELDS),
        "run_ts timestamp_ntz",
        "record_no bigint",
    ]
)
SIMULATED_SCHEMA = (
    "sim_id bigint, fecha_reporte_web timestamp_ntz, fecha_de_notificaci_n date, edad int, "
    "departamento_nom string, ciudad_municipio_nom string, estado string, sexo string, "
    "recuperado string, origen string"
)
RUN_TS = datetime(2020, 7, 2, 6, 30)
PROCESSED_TS = datetime(2022, 3, 1, 12, 0, 0, 123456)


class SimulatedCrash(Exception):
    """Raised to simulate a crash at a specific point."""


def stop(*_, **__):
    raise SimulatedCrash


def record(case_id=1, **fields):
    """Build a valid feed record with optional field overrides."""
    return {
        "case_id": case_id,
        "fecha_reporte_web": "2020-07-01 00:00:00",
        "fecha_de_notificaci_n": "2020-06-28 00:00:00",
        "edad": "34",
        "departamento_nom": "Norte",
        "ciudad_municipio": "101",
        "ciudad_municipio_nom": "Villa Añil",
        "estado": "Leve",
        "sexo": "F",
        "fuente_tipo_contagio": "Comunitaria",
        "recuperado": "Activo",
        **fields,
    }


def make_raw_df(spark, records):
    rows = [
        {"run_ts": RUN_TS, "record_no": record_no, **row}
        for record_no, row in enumerate(records)
    ]
    return create_local_df(spark, rows, RAW_SCHEMA)


def make_trusted_df(spark, records, processed_at=PROCESSED_TS):
    return trusted_rows(make_raw_df(spark, records), processed_at)


def write_snapshot(folder, run_stamp, records):
    Path(folder).mkdir(parents=True, exist_ok=True)
    path = Path(folder) / f"cases_{run_stamp}.json"
    path.write_text(json.dumps(records, ensure_ascii=False, indent=1), encoding="utf-8")
    return path


def values(df, *columns):
    """Collect rows as a sorted list of tuples, or of scalars if there is only one column."""
    selected_df = df.select(*columns) if columns else df
    rows = sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(selected_df.columns) == 1 else rows


def data_files(folder):
    """List relative data file paths, skipping files and folders prefixed with `.` or `_`."""
    paths = (
        path.relative_to(folder) for path in Path(folder).rglob("*") if path.is_file()
    )
    return sorted(str(p) for p in paths if not any(part[0] in "._" for part in p.parts))


def read_json_lines(folder):
    texts = (
        Path(folder, name).read_text(encoding="utf-8") for name in data_files(folder)
    )
    return [json.loads(line) for text in texts for line in text.split("\n") if line]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
