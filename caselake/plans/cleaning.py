"""Queries that show the effect of each cleaning and validation rule on the raw records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.functions.dates import truncate_to_day, now
from caselake.functions.parsing import parse_timestamp, parse_whole_number
from caselake.functions.text import normalize, normalize_or_default
from caselake.operators import cleaning
from caselake.plans.tables import (
    AGE_SQL,
    TRUSTED_CTE,
    VALID_SQL,
    load,
    load_trusted,
    timestamp_sql,
)
from caselake.records import (
    ARRIVAL_ORDER,
    DATE_FIELDS,
    DEPARTMENT,
    MONTH_PARTITION,
    NOTIFICATION_DATE,
    MUNICIPALITY_NAME,
    PROCESSED_AT,
    PUBLICATION_DATE,
    UNKNOWN_STATUS,
    with_ascii_year,
)
from caselake.sources.lake import overwrite_table
from caselake.storage import create_scratch_folder


def quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total, valid and rejected raw records."""
    return cleaning.quality_counts(load(spark, data_dir, "raw_cases"))


QUALITY_COUNTS_SQL = f"""WITH {TRUSTED_CTE}
SELECT count(*) AS total_records, count(*) FILTER ({VALID_SQL}) AS valid_records,
  total_records - valid_records AS filtered_records
FROM cleaned"""


def quarantine_rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the quarantine table with the rejected records and their rejection reasons."""
    rejected = cleaning.get_rejected_records(load(spark, data_dir, "raw_cases"))
    return overwrite_table(rejected, f"{create_scratch_folder(spark)}/quarantine")


QUARANTINE_REJECTED_ROWS_SQL = f"""SELECT *,
  CASE WHEN coalesce(trim(fecha_reporte_web, ' '), '') = '' THEN 'missing'
       WHEN {timestamp_sql(PUBLICATION_DATE)} IS NULL THEN 'unreadable' END AS date_fault,
  CASE WHEN coalesce(trim(edad, ' '), '') = '' THEN 'missing'
       WHEN {AGE_SQL} IS NULL THEN 'unreadable'
       WHEN {AGE_SQL} NOT BETWEEN 0 AND 120 THEN 'out_of_range' END AS age_fault
FROM raw_cases WHERE date_fault IS NOT NULL OR age_fault IS NOT NULL"""


def rejections_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rejection rate of each run, with a count per rejection reason."""
    return cleaning.count_rejections_by_run(load(spark, data_dir, "raw_cases"))


REJECTIONS_BY_RUN_SQL = f"""WITH {TRUSTED_CTE}, all_rows AS (
  SELECT run_ts FROM trusted UNION ALL BY NAME ({QUARANTINE_REJECTED_ROWS_SQL})
)
SELECT run_ts, count(*) AS records, count(record_no) AS rejected,
  rejected / records AS rejected_share,
  count(*) FILTER (date_fault = 'missing') AS date_missing,
  count(*) FILTER (date_fault = 'unreadable') AS date_unreadable,
  count(*) FILTER (age_fault = 'missing') AS age_missing,
  count(*) FILTER (age_fault = 'unreadable') AS age_unreadable,
  count(*) FILTER (age_fault = 'out_of_range') AS age_out_of_range
FROM all_rows GROUP BY run_ts"""


def cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all cleaned records before validation, without the processing timestamp."""
    cleaned = cleaning.clean_records(load(spark, data_dir, "raw_cases"))
    return with_ascii_year(cleaned.drop(PROCESSED_AT))


CLEANED_RECORDS_SQL = f"WITH {TRUSTED_CTE} SELECT * FROM cleaned"


def complete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a parseable publication date and age, even if the age is out of range."""
    required = [PUBLICATION_DATE, "edad"]
    return (
        cleaned_records(spark, data_dir)
        .dropna(subset=required)
        .select(*ARRIVAL_ORDER, *required)
    )


COMPLETE_RECORDS_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, fecha_reporte_web, edad FROM cleaned
WHERE fecha_reporte_web IS NOT NULL AND edad IS NOT NULL"""


def valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned records that pass validation, without the processing timestamp."""
    return with_ascii_year(load_trusted(spark, data_dir).drop(PROCESSED_AT))


VALID_RECORDS_SQL = f"WITH {TRUSTED_CTE} SELECT * FROM trusted"


def records_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows ingested per run. Like the load job, this fails if the raw zone is empty."""
    raw = cleaning.require_non_empty(load(spark, data_dir, "raw_cases"), "raw_cases")
    return raw.groupBy("run_ts").agg(F.count("*").alias("records"))


RECORDS_PER_RUN_SQL = (
    "SELECT run_ts, count(*) AS records FROM raw_cases GROUP BY run_ts"
)


def parsed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five date columns of each raw record as timestamps."""
    date_columns = (parse_timestamp(name).alias(name) for name in DATE_FIELDS)
    return _select_per_record(spark, data_dir, *date_columns)


PARSED_DATES_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, {", ".join(DATE_FIELDS)} FROM cleaned"""


def parsed_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the original and parsed age of each raw record."""
    return _select_per_record(
        spark, data_dir, F.col("edad"), parse_whole_number("edad").alias("years")
    )


PARSED_AGES_SQL = f"""SELECT run_ts, record_no, edad, try_cast({AGE_SQL} AS INT) AS years
FROM raw_cases"""


def normalized_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and uppercase the department and municipality names of each raw record."""
    name_columns = (
        normalize(name).alias(name) for name in (DEPARTMENT, MUNICIPALITY_NAME)
    )
    return _select_per_record(spark, data_dir, *name_columns)


NORMALIZED_PLACES_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, departamento_nom, ciudad_municipio_nom FROM cleaned"""


def normalized_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the status of each raw record, filling missing values with the default."""
    return _select_per_record(
        spark, data_dir, normalize_or_default("estado", UNKNOWN_STATUS).alias("estado")
    )


NORMALIZED_STATUSES_SQL = (
    f"WITH {TRUSTED_CTE} SELECT run_ts, record_no, estado FROM cleaned"
)


def publication_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's publication year and month (the trusted partition keys) and day."""
    cleaned = cleaning.clean_records(load(spark, data_dir, "raw_cases"))
    return with_ascii_year(cleaned.select(*ARRIVAL_ORDER, *MONTH_PARTITION, "dia"))


PUBLICATION_PARTS_SQL = (
    f"WITH {TRUSTED_CTE} SELECT run_ts, record_no, anio, mes, dia FROM cleaned"
)


def notification_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notification date of each raw record, truncated to the day."""
    return _select_per_record(
        spark,
        data_dir,
        truncate_to_day(parse_timestamp(NOTIFICATION_DATE)).alias("day"),
    )


NOTIFICATION_DAYS_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, fecha_de_notificaci_n::DATE AS day FROM cleaned"""


def processing_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all raw records a single processing timestamp that is stable across Spark actions."""
    cleaned = cleaning.clean_records(load(spark, data_dir, "raw_cases"), now(spark))
    return cleaned.select(*ARRIVAL_ORDER, PROCESSED_AT)


def _select_per_record(
    spark: SparkSession, data_dir: str, *columns: Column
) -> DataFrame:
    return load(spark, data_dir, "raw_cases").select(*ARRIVAL_ORDER, *columns)
