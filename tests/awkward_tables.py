"""Small synthetic tables covering nulls, ties, duplicates, hot keys and malformed text."""

import json
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from caselake.records import CONTENT_FIELDS, DATE_FIELDS

START = datetime(2020, 6, 20)
DEPARTMENTS = ["Norte", " norte ", "Súr", "Súr", "", None]
# The last two values sort differently by code point than by UTF-16 code unit.
STATUSES = [
    "Leve",
    " leve",
    "Grave",
    "Fallecido",
    "Leve\xa0",
    "  ",
    None,
    "Ａ",
    "\U0001f600",
]
AGES = [
    "120.9",
    "121",
    "-0.5",
    "-1",
    " +7 ",
    ".5",
    "8.",
    ".",
    "1e1",
    "",
    "  ",
    None,
    "9" * 40,
]
BAD_DATES = [
    "1/7/2020 0:00:00",
    "31/2/2020",
    " 5/10/2020 ",
    "2020-02-30",
    "0000-01-01",
    "",
    None,
]
NOTES = ['a "b", \\', "one\r\ntwo\nthree\r", " padded ", "", "\\N", "ñ😀" * 900, "null"]
PLACES = [
    ("101", "VILLA AÑIL", "NORTE", 1200),
    ("102", "VILLA AÑIL", "SÚR", None),
    ("103", "VILLA ABRIL", "NORTE", 0),
    ("20", "SAN TOR", "NORTE", 40),
    ("3", "ÍO", "NORTE", 7),
]


def write_edge_case_tables(folder):
    rng = random.Random(7)
    raw_rows = _raw_cases(rng)
    files = _prediction_files()
    tables = {
        "raw_cases": raw_rows,
        "control_log": _control_log(rng, raw_rows),
        "api_pages": _api_pages(rng),
        "db_cases": _db_cases(rng, raw_rows),
        "db_simulated": _db_simulated(rng),
        "prediction_files": files,
        "file_manifest": _file_manifest(),
        "municipalities": _municipalities(),
    }
    int32_cols = {"edad", "anio", "mes", "dia", "page_no", "http_status"}
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rows)
        fields = [
            (
                f.with_type(pa.int32())
                if f.name in int32_cols and f.type == pa.int64()
                else f
            )
            for f in table.schema
        ]
        pq.write_table(table.cast(pa.schema(fields)), folder / f"{name}.parquet")


def _random_record(rng, case_id):
    published_at = START + timedelta(
        days=rng.choice([rng.randrange(70), rng.randrange(420)])
    )

    def format_noisy_date(timestamp):
        if rng.random() < 0.07:
            return rng.choice(BAD_DATES)
        formats = [
            "%Y-%m-%d %H:%M:%S",
            "%Y-%m-%dT%H:%M:%S.250",
            " %Y-%m-%d ",
            "%Y-%-m-%-d 0:00:00",
        ]
        return timestamp.strftime(rng.choice(formats))

    def random_offset_date(min_days, max_days):
        return format_noisy_date(
            published_at + timedelta(hours=rng.randrange(24 * min_days, 24 * max_days))
        )

    return {
        "case_id": case_id,
        "fecha_reporte_web": format_noisy_date(published_at),
        "fecha_de_notificaci_n": random_offset_date(-32, 2),
        "fecha_diagnostico": random_offset_date(-5, 2),
        "fecha_recuperado": random_offset_date(-20, 30) if rng.random() < 0.6 else None,
        "fecha_muerte": random_offset_date(-20, 30) if rng.random() < 0.2 else None,
        "edad": rng.choice(AGES) if rng.random() < 0.15 else str(rng.randrange(100)),
        "departamento_nom": rng.choice(DEPARTMENTS),
        "ciudad_municipio": rng.choice(
            ["101", "101", "102", "103", "20", "3", "999", None]
        ),
        "ciudad_municipio_nom": rng.choice(["Villa Añil ", None]),
        "estado": rng.choice(STATUSES),
        "sexo": rng.choice(["F", "F", "M", "M", " m", "", None]),
        "fuente_tipo_contagio": rng.choice(
            ["Comunitaria", "Importado", "IMPORTADO", None]
        ),
        "recuperado": rng.choice(
            ["Recuperado", "recuperado ", "Fallecido", "Activo", None]
        ),
        "observaciones": rng.choice(NOTES) if rng.random() < 0.1 else None,
    }


def _raw_cases(rng):
    # The first run falls in an hour that daylight saving skips in North America.
    runs = [datetime(2021, 3, 14, 2, 30, 0, 500)]
    runs += [START + timedelta(hours=rng.randrange(11_000)) for _ in range(40)]
    rows = []
    for record_no in range(1500):
        case_id = rng.choices([7, None, rng.randrange(-5, 500)], [30, 3, 67])[0]
        row = _random_record(rng, case_id)
        if rows and rng.random() < 0.3:
            row = {**rows[-1], "case_id": rng.choice([case_id, rows[-1]["case_id"]])}
        run_ts = runs[0] if rng.random() < 0.3 else rng.choice(runs)
        rows.append({**row, "run_ts": run_ts, "record_no": record_no})
    hot_key_row = rows[0] | {
        "case_id": 8,
        "edad": "50",
        "fecha_reporte_web": "2020-07-04",
    }
    rows += rng.sample(rows, 100) + [hot_key_row | {"record_no": 2**40}] * 400
    rng.shuffle(rows)
    return rows


def _control_log(rng, raw_rows):
    record_nos_by_run = {datetime(2020, 1, 1): set(), datetime(2020, 1, 2): {0}}
    for row in raw_rows:
        record_nos_by_run.setdefault(row["run_ts"], set()).add(row["record_no"])
    return [
        {
            "run_stamp": f"{run_ts:%Y%m%d_%H%M%S}",
            "records_count": len(record_nos)
            + (rng.choice([0, 0, 1, -1]) if record_nos else 0),
            "source": "https://feed.example",
            "status": "success",
            "filename": "snapshot",
        }
        for run_ts, record_nos in list(record_nos_by_run.items())[:-3]
    ]


def _api_pages(rng):
    malformed_bodies = [
        None,
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[[]]",
        '[{"a": 1}',
        "[{}] x",
        "[{}][{}]",
    ]
    malformed_bodies += ["[{'a': 1}]", "<html>"]
    extras = [
        {},
        {"dosis": 2},
        {"dosis": "2"},
        {"Edad": None},
        {"a.b": [1]},
        {"m": {"x": True}},
    ]

    def make_record():
        case_id = rng.choice([rng.randrange(50), "17", 1.5, 2**70, None])
        fields = _random_record(rng, case_id) | rng.choice(
            [*extras, {"edad": 34}, {"sexo": False}]
        )
        return {name: value for name, value in fields.items() if rng.random() < 0.95}

    runs = [START + timedelta(minutes=rng.randrange(200_000)) for _ in range(12)]
    runs += [run_ts + timedelta(seconds=50) for run_ts in runs[:4]]
    rows = []
    for fetch_id in range(160):
        records = [
            make_record() if rng.random() < 0.97 else {}
            for _ in range(rng.randrange(5))
        ]
        body = json.dumps(
            records, indent=rng.choice([None, 1]), ensure_ascii=fetch_id < 80
        )
        status = rng.choices([200, 304, 400, 503, None], [20, 1, 1, 1, 1])[0]
        run_ts = runs[0] if rng.random() < 0.5 else rng.choice(runs)
        rows.append(
            {
                "fetch_id": fetch_id - 3,
                "run_ts": run_ts + timedelta(microseconds=rng.choice([0, 999_999])),
                "source": rng.choice(["https://a.example", "https://b.example"]),
                "page_no": rng.randrange(4),
                "http_status": status,
                "body": rng.choice(malformed_bodies) if rng.random() < 0.25 else body,
                "fetch_error": (
                    rng.choice(["timed out", None]) if status is None else None
                ),
            }
        )
    return rows


def _db_cases(rng, raw_rows):
    rows = []
    for index, raw_row in enumerate(rng.sample(raw_rows, 300)):
        row = {"case_id": rng.choice([raw_row["case_id"]] * 3 + [1000 + index, None])}
        row |= {name: raw_row[name] for name in CONTENT_FIELDS}
        row |= dict.fromkeys(DATE_FIELDS, START) | {"edad": 40, "estado": "LEVE"}
        is_same_record = row["case_id"] == raw_row["case_id"] and rng.random() < 0.5
        offset = (
            timedelta(0)
            if is_same_record
            else timedelta(rng.choice([-400, 400]), index)
        )
        row |= {"run_ts": raw_row["run_ts"] + offset, "record_no": raw_row["record_no"]}
        for load_no in range(rng.randint(1, 2)):
            loaded_at = START + timedelta(days=load_no, microseconds=index)
            rows.append(
                row
                | {
                    "proceso_etl_timestamp": loaded_at,
                    "anio": 2020,
                    "mes": 6,
                    "dia": 20,
                }
            )
    return rows + rows[:10]


def _db_simulated(rng):
    names = [
        "villa anil",
        "Vila Añl",
        "VILLA ABIL",
        "santor",
        "sntr",
        "i",
        "xy",
        "123",
        "z" * 300,
    ]
    return [
        {
            "sim_id": sim_id**3,
            "fecha_reporte_web": rng.choice([START, None]),
            "fecha_de_notificaci_n": rng.choice(
                [date(2020, 7, 31), date(2020, 8, 1), None]
            ),
            "edad": rng.choice([0, 55, 120, 121, -4, None]) if sim_id else None,
            "departamento_nom": rng.choice(DEPARTMENTS),
            "ciudad_municipio_nom": rng.choice([*names, "", None]),
            "estado": rng.choice([*STATUSES, ""]) if sim_id else "without ages",
            "sexo": rng.choice(["F", " f", None]),
            "recuperado": rng.choice(["Activo", None]),
            "origen": rng.choice(["manual", None]),
        }
        for sim_id in range(200)
    ]


def _prediction_files():
    header = "features_json,recuperado_bin,prediction"
    line = '"[34.0,0.0,1.0]",1,1.0'
    edge_case_lines = [
        '"[1,-2.5e1,0]",0,1.0',
        '"[01,2,3]",0,0.0',
        '"[1,2]",1,0.0',
        f" {line}",
        '"[3',
    ]
    contents = {
        ("runs/a", "part-0.csv"): f"{header}\n{line}\n{line}\n\n{header}\n{line}",
        ("runs/a", "part 1+é%41.csv"): f"{header}\r\n{line}\r\n{line}\r",
        ("runs/a", "_hidden.csv"): "\n".join(
            [*edge_case_lines, '"[9.0,1.0,0.0]",1,0.0']
        ),
        ("runs/a", "empty.csv"): "",
        ("runs/a", "upper.CSV"): line,
        ("runs/a", "_SUCCESS"): "",
        ("runs/b", "part-0.csv"): None,
        ("runs/b", "part-1.csv"): '"[9.0,1.0,0.0]",0,0.0',
        ("runs/c", "new.csv"): None,
        ("runs/d", "_SUCCESS"): "",
    }
    return [
        {"folder": folder, "file_name": name, "content": content}
        for (folder, name), content in contents.items()
    ]


def _file_manifest():
    files_by_folder = {
        "runs/a": ["part 1+é%41.csv", "gone.csv", "empty.csv", "_SUCCESS", "empty.csv"],
        "runs/b": ["part-1.csv", "part-0.csv", "gone.csv"],
        "runs/c": ["old.csv", "../a/part-0.csv"],
        "runs/gone": ["part-0.csv"],
    }
    return [
        {"folder": folder, "list_pos": position, "file_name": name}
        for folder, names in files_by_folder.items()
        for position, name in enumerate(names)
    ]


def _municipalities():
    columns = (
        "ciudad_municipio",
        "ciudad_municipio_nom",
        "departamento_nom",
        "population",
    )
    return [dict(zip(columns, place, strict=True)) for place in PLACES]
