"""Data quality and reconciliation queries for the lake."""

from pyspark.sql import DataFrame, SparkSession

from caselake.operators import audit
from caselake.plans.tables import CURRENT_CTE, TRUSTED_CTE, load, load_trusted
from caselake.records import CONTENT_FIELDS, STATE_FIELDS


def reconcile_control_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, truncated, duplicated and unlogged snapshots."""
    raw = load(spark, data_dir, "raw_cases")
    control_log = load(spark, data_dir, "control_log")
    return audit.reconcile_control_log(raw, control_log)


RECONCILE_CONTROL_LOG_SQL = """WITH runs AS (
  SELECT run_stamp, any_value(records_count) AS logged_records, count(record_no) AS stored_rows,
    count(DISTINCT record_no) AS stored_records
  FROM (SELECT strftime(run_ts, '%Y%m%d_%H%M%S') AS run_stamp, record_no FROM raw_cases)
  FULL JOIN control_log USING (run_stamp) GROUP BY run_stamp
)
SELECT *, CASE WHEN logged_records IS NULL THEN 'unlogged'
  WHEN stored_rows = 0 AND logged_records > 0 THEN 'lost'
  WHEN stored_records < logged_records THEN 'short'
  WHEN stored_records > logged_records THEN 'excess'
  WHEN stored_rows > stored_records THEN 'doubled' ELSE 'ok' END AS verdict
FROM runs"""


def reconcile_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the database copy with the trusted rows by case ID."""
    db_cases = load(spark, data_dir, "db_cases")
    return audit.reconcile_database(load_trusted(spark, data_dir), db_cases)


_STATE_SQL = f"json_array({', '.join(STATE_FIELDS)})::VARCHAR"

RECONCILE_DATABASE_SQL = f"""WITH {TRUSTED_CTE}, lake AS (
  SELECT case_id, count(*) AS n, last({_STATE_SQL} ORDER BY run_ts, record_no) AS state
  FROM trusted WHERE case_id IS NOT NULL GROUP BY case_id
), relational AS (
  SELECT case_id, count(*) AS n,
    last({_STATE_SQL} ORDER BY run_ts, record_no, proceso_etl_timestamp) AS state
  FROM db_cases WHERE case_id IS NOT NULL GROUP BY case_id
)
SELECT case_id, coalesce(lake.n, 0) AS lake_rows, coalesce(relational.n, 0) AS database_rows,
  CASE WHEN relational.n IS NULL THEN 'lake_only' WHEN lake.n IS NULL THEN 'database_only'
       WHEN lake.state = relational.state THEN 'equal' ELSE 'differs' END AS verdict
FROM lake FULL JOIN relational USING (case_id)"""


def snapshot_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, revised, unchanged and duplicate records in each snapshot."""
    return audit.snapshot_redundancy(load(spark, data_dir, "raw_cases"))


SNAPSHOT_REDUNDANCY_SQL = f"""WITH records AS (
  SELECT case_id, run_ts, record_no, json_array({", ".join(CONTENT_FIELDS)})::VARCHAR AS content,
    count(*) AS deliveries
  FROM raw_cases GROUP BY ALL
), compared AS (
  SELECT *, CASE WHEN case_id IS NOT NULL
    THEN lag(content) OVER (PARTITION BY case_id ORDER BY run_ts, record_no) END AS previous
  FROM records
)
SELECT run_ts, count(case_id) FILTER (previous IS NULL) AS new_cases,
  count(*) FILTER (previous <> content) AS revised,
  count(*) FILTER (previous = content) AS unchanged,
  count(*) FILTER (case_id IS NULL) AS without_id, sum(deliveries - 1)::BIGINT AS copies
FROM compared GROUP BY run_ts"""


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw text column: null, blank and distinct counts, maximum length and mode."""
    return audit.profile_text_columns(load(spark, data_dir, "raw_cases"))


RAW_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
  count(*) FILTER (trim(v, ' ') = '') AS blank_count, count(DISTINCT v) AS distinct_count,
  max(length(v))::INT AS max_length, first(v ORDER BY times DESC, v) AS top_value,
  coalesce(max(times), 0) AS top_count
FROM (SELECT {name} AS v, count({name}) OVER (PARTITION BY {name}) AS times FROM raw_cases)"""
    for name in CONTENT_FIELDS
)


def case_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that pass validation but have inconsistent dates or status."""
    return audit.find_inconsistent_cases(load_trusted(spark, data_dir))


CASE_CONSISTENCY_CHECKS_SQL = f"WITH {CURRENT_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT case_id, '{rule}' AS rule, departamento_nom FROM current_cases WHERE {violation_predicate}"
    for rule, violation_predicate in {
        "notified_after_published": "fecha_de_notificaci_n::DATE > fecha_reporte_web::DATE",
        "diagnosed_after_published": "fecha_diagnostico::DATE > fecha_reporte_web::DATE",
        "recovered_before_notified": "fecha_recuperado::DATE < fecha_de_notificaci_n::DATE",
        "died_before_notified": "fecha_muerte::DATE < fecha_de_notificaci_n::DATE",
        "recovered_and_died": "fecha_recuperado IS NOT NULL AND fecha_muerte IS NOT NULL",
        "death_without_date": "estado = 'FALLECIDO' AND fecha_muerte IS NULL",
    }.items()
)


def simulated_vs_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the status, sex and age distributions of simulated and reported rows."""
    simulated = load(spark, data_dir, "db_simulated")
    return audit.compare_with_simulated(load_trusted(spark, data_dir), simulated)


SIMULATED_VS_REPORTED_SQL = f"""WITH {TRUSTED_CTE}, sides AS (
  SELECT true AS is_reported, estado, sexo, edad FROM trusted
  UNION ALL SELECT false, estado, sexo, edad FROM db_simulated
), traits AS (
  SELECT is_reported, unnest(['estado', 'sexo', 'edad']) AS attribute,
    unnest([upper(trim(estado, ' ')), upper(trim(sexo, ' ')),
            CASE WHEN edad BETWEEN 0 AND 120 THEN (edad // 10 * 10)::VARCHAR END]) AS trait
  FROM sides
)
SELECT attribute, coalesce(trait, 'SIN INFORMACIÓN') AS value,
  count(*) FILTER (is_reported) AS reported, count(*) FILTER (NOT is_reported) AS simulated,
  reported / nullif((SELECT count(*) FROM trusted), 0) AS reported_share,
  simulated / nullif((SELECT count(*) FROM db_simulated), 0) AS simulated_share
FROM traits GROUP BY 1, 2"""


def probable_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cases that are likely the same person registered under multiple IDs."""
    return audit.find_probable_duplicates(load_trusted(spark, data_dir))


PROBABLE_DUPLICATE_CASES_SQL = f"""WITH {CURRENT_CTE}
SELECT case_id, first(case_id) OVER (person ORDER BY fecha_reporte_web, case_id) AS first_case_id,
  count(*) OVER person AS group_size
FROM current_cases
WHERE ciudad_municipio IS NOT NULL AND fecha_de_notificaci_n IS NOT NULL
  AND fecha_diagnostico IS NOT NULL AND sexo IS NOT NULL AND fuente_tipo_contagio IS NOT NULL
WINDOW person AS (PARTITION BY ciudad_municipio, edad, fecha_de_notificaci_n, fecha_diagnostico,
  upper(trim(sexo, ' ')), upper(trim(fuente_tipo_contagio, ' ')))
QUALIFY group_size > 1"""
