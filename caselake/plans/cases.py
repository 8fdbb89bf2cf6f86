"""Queries for the latest state and change history of each case."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from caselake.operators import cases
from caselake.plans.tables import CURRENT_CTE, TRUSTED_CTE, load_trusted
from caselake.records import STATE_FIELDS
from caselake.sources.lake import overwrite_table
from caselake.storage import create_scratch_folder

REPORTS_CTE = f"""{TRUSTED_CTE}, reports AS (
  SELECT DISTINCT case_id, run_ts, record_no, estado, upper(trim(recuperado, ' ')) AS outcome
  FROM trusted WHERE case_id IS NOT NULL
)"""


def current_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each case, with its report count."""
    return cases.current_cases_with_counts(load_trusted(spark, data_dir))


CURRENT_CASES_SQL = f"""WITH {CURRENT_CTE}
SELECT * EXCLUDE (anio, mes, dia) FROM current_cases JOIN (
  SELECT case_id, count(DISTINCT (run_ts, record_no)) AS reports, min(run_ts) AS first_run_ts
  FROM trusted GROUP BY case_id
) USING (case_id)"""


def case_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each case's status and outcome history as an SCD Type 2 table and return it."""
    history = cases.status_history(load_trusted(spark, data_dir))
    return overwrite_table(history, f"{create_scratch_folder(spark)}/status_history")


CASE_STATUS_HISTORY_SQL = f"""WITH {REPORTS_CTE}, numbered AS (
  SELECT *, row_number() OVER (PARTITION BY case_id ORDER BY run_ts, record_no) AS in_case,
    row_number() OVER (PARTITION BY case_id, estado, outcome ORDER BY run_ts, record_no) AS in_state
  FROM reports
), stretches AS (
  SELECT case_id, estado, outcome, min(in_case) AS opened, min(run_ts) AS valid_from,
    count(*) AS reports
  FROM numbered GROUP BY case_id, estado, outcome, in_case - in_state
)
SELECT case_id, (row_number() OVER versions)::INT AS version, estado, outcome, valid_from,
  lead(valid_from) OVER versions AS valid_to, reports
FROM stretches WINDOW versions AS (PARTITION BY case_id ORDER BY opened)"""


def case_changes_since(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2021, 6, 1)
) -> DataFrame:
    """Return the cases added or revised since `cutoff`, with their changed columns."""
    return cases.changes_since(load_trusted(spark, data_dir), cutoff)


_DIFFERING_SQL = ", ".join(
    f"CASE WHEN o.case_id IS NOT NULL AND o.{name} IS DISTINCT FROM n.{name} THEN '{name}' END"
    for name in STATE_FIELDS
)

CASE_CHANGES_SINCE_SQL = f"""WITH {CURRENT_CTE}, earlier AS (
  SELECT * FROM trusted WHERE run_ts < TIMESTAMP '2021-06-01'
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run_ts DESC, record_no DESC) = 1
)
SELECT n.case_id, CASE WHEN o.case_id IS NULL THEN 'new' ELSE 'revised' END AS change,
  list_sort(list_distinct([{_DIFFERING_SQL}])) AS changed_columns,
  o.estado AS old_estado, n.estado AS new_estado
FROM current_cases n LEFT JOIN earlier o ON n.case_id = o.case_id
WHERE change = 'new' OR len(changed_columns) > 0"""


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize status transitions between consecutive reports of each case."""
    return cases.status_transitions(load_trusted(spark, data_dir))


STATUS_TRANSITIONS_SQL = f"""WITH {REPORTS_CTE}, steps AS (
  SELECT case_id, estado AS from_estado, lead(estado) OVER in_order AS to_estado,
    date_diff('microsecond', run_ts, lead(run_ts) OVER in_order) / 3.6e9 AS hours
  FROM reports WINDOW in_order AS (PARTITION BY case_id ORDER BY run_ts, record_no)
)
SELECT from_estado, to_estado, count(*) AS transitions, count(DISTINCT case_id) AS cases,
  count(*) / sum(count(*)) OVER (PARTITION BY from_estado) AS share, avg(hours) AS mean_hours
FROM steps WHERE to_estado IS NOT NULL GROUP BY from_estado, to_estado"""
