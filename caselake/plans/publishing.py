"""Queries that publish the combined dataset as files and read it through catalog tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from caselake.jobs.publish import compute_control_totals, run_publish
from caselake.plans.tables import COMBINED_CTE, load_combined
from caselake.records import DEPARTMENT, PROCESSED_AT, with_ascii_year
from caselake.sources.lake import overwrite_table
from caselake.storage import create_scratch_folder


def job_publish_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish combined data as CSV, JSON and Parquet; return control totals by format and month."""
    combined = load_combined(spark, data_dir)
    tables = run_publish(
        combined,
        create_scratch_folder(spark),
        unique_table_name(),
        cluster_by=[DEPARTMENT],
    )
    return with_ascii_year(compute_control_totals(tables))


JOB_PUBLISH_TABLE_SQL = f"""WITH {COMBINED_CTE}
SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM (
  SELECT anio, mes, count(*) AS row_count, count(*) - count(estado) AS null_status,
    count(*) FILTER (estado = '') AS empty_status, coalesce(sum(edad), 0)::BIGINT AS age_sum,
    coalesce(sum(length(ciudad_municipio_nom)), 0)::BIGINT AS place_chars,
    coalesce(sum(length(observaciones)), 0)::BIGINT AS note_chars,
    max(fecha_de_notificaci_n) AS last_notified
  FROM combined GROUP BY anio, mes
)"""


def catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the combined dataset as partitioned Parquet and read it through a catalog table."""
    combined = load_combined(spark, data_dir).drop(PROCESSED_AT)
    tables = run_publish(
        combined, create_scratch_folder(spark), unique_table_name(), ["parquet"]
    )
    return with_ascii_year(tables["parquet"].select(*combined.columns))


CATALOG_TABLE_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"


def refined_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the combined dataset to an unpartitioned Parquet table and read it back."""
    combined = load_combined(spark, data_dir).drop(PROCESSED_AT)
    return with_ascii_year(
        overwrite_table(combined, f"{create_scratch_folder(spark)}/combined")
    )


REFINED_TABLE_SQL = CATALOG_TABLE_SQL


def unique_table_name() -> str:
    """Generate a random table name to avoid overwriting an existing table in the session."""
    return f"refined_{uuid.uuid4().hex[:12]}"
