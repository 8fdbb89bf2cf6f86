"""Queries on case demographics, geography and outcomes."""

from pyspark.sql import DataFrame, SparkSession

from caselake.operators import outcomes, sketches, summaries
from caselake.operators.sampling import stratified_cases
from caselake.plans.tables import CURRENT_CTE, load, load_trusted
from caselake.records import with_ascii_year
from caselake.sources.lake import overwrite_table
from caselake.storage import create_scratch_folder


def fatality_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cases, recoveries, deaths and the fatality rate by age band and sex."""
    return outcomes.fatality_by_age_sex(load_trusted(spark, data_dir))


FATALITY_BY_AGE_SEX_SQL = f"""WITH {CURRENT_CTE}
SELECT edad // 10 * 10 AS age_band, upper(trim(sexo, ' ')) AS sexo, count(*) AS cases,
  count(*) FILTER (upper(trim(recuperado, ' ')) = 'RECUPERADO') AS recovered,
  count(*) FILTER (upper(trim(recuperado, ' ')) = 'FALLECIDO') AS died,
  died / nullif(recovered + died, 0) AS fatality,
  cases / (SELECT count(*) FROM current_cases) AS case_share
FROM current_cases GROUP BY 1, 2"""


def age_standardized_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed and expected deaths per department, standardized by age and sex."""
    return outcomes.standardized_fatality(load_trusted(spark, data_dir))


AGE_STANDARDIZED_FATALITY_SQL = f"""WITH {CURRENT_CTE}, rated AS (
  SELECT departamento_nom, (estado = 'FALLECIDO')::INT AS death,
    avg(death) OVER (PARTITION BY edad // 10, upper(trim(sexo, ' '))) AS rate
  FROM current_cases
)
SELECT departamento_nom, count(*) AS cases, sum(death)::BIGINT AS deaths,
  sum(rate) AS expected_deaths, deaths / nullif(expected_deaths, 0) AS ratio
FROM rated GROUP BY departamento_nom"""


def time_to_outcome_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate cumulative recovery and death incidence by age band and days since notification."""
    return outcomes.time_to_outcome(load_trusted(spark, data_dir))


TIME_TO_OUTCOME_CURVE_SQL = f"""WITH {CURRENT_CTE}, counts AS (
  SELECT edad // 20 * 20 AS age_band,
    (coalesce(fecha_muerte, fecha_recuperado, run_ts)::DATE - fecha_de_notificaci_n::DATE)::INT
      AS days,
    count(*) AS leaving, count(fecha_recuperado) FILTER (fecha_muerte IS NULL) AS recovered,
    count(fecha_muerte) AS died
  FROM current_cases WHERE days >= 0 GROUP BY 1, 2
), risks AS (
  SELECT age_band, days,
    (sum(leaving) OVER (PARTITION BY age_band ORDER BY days DESC))::BIGINT AS at_risk,
    recovered, died, leaving - recovered - died AS censored
  FROM counts
), curve AS (
  SELECT *, product(1 - (recovered + died) / at_risk) OVER so_far AS still_open,
    coalesce(product(1 - (recovered + died) / at_risk)
      OVER (so_far ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS open_before
  FROM risks WINDOW so_far AS (PARTITION BY age_band ORDER BY days)
)
SELECT * EXCLUDE (open_before),
  sum(open_before * recovered / at_risk) OVER so_far AS recovered_share,
  sum(open_before * died / at_risk) OVER so_far AS died_share
FROM curve WINDOW so_far AS (PARTITION BY age_band ORDER BY days)"""


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cases, deaths and mean age at the municipality, department and country levels."""
    return summaries.geography_rollup(load_trusted(spark, data_dir))


GEOGRAPHY_ROLLUP_SQL = f"""WITH {CURRENT_CTE}
SELECT CASE grouping(departamento_nom, ciudad_municipio)
    WHEN 0 THEN 'municipality' WHEN 1 THEN 'department' ELSE 'country' END AS level,
  departamento_nom, ciudad_municipio, count(*) AS cases,
  count(*) FILTER (estado = 'FALLECIDO') AS deaths, avg(edad) AS avg_age
FROM current_cases GROUP BY ROLLUP (departamento_nom, ciudad_municipio) HAVING cases > 0"""


def monthly_status_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dashboard table of case counts by department, month and status."""
    status_counts = summaries.monthly_status_table(load_trusted(spark, data_dir))
    return with_ascii_year(
        overwrite_table(status_counts, f"{create_scratch_folder(spark)}/monthly_status")
    )


_STATUS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (estado = '{status}') AS {name}"
    for name, status in summaries.STATUS_COLUMNS.items()
)

MONTHLY_STATUS_TABLE_SQL = f"""WITH {CURRENT_CTE}
SELECT departamento_nom, anio, mes, {_STATUS_COUNTS_SQL},
  count(*) - {" - ".join(summaries.STATUS_COLUMNS)} AS other, count(*) AS total_cases
FROM current_cases GROUP BY 1, 2, 3"""


def top_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three municipalities by new cases for each department and month."""
    municipalities = load(spark, data_dir, "municipalities")
    return summaries.top_municipalities(load_trusted(spark, data_dir), municipalities)


TOP_MUNICIPALITIES_SQL = f"""WITH {CURRENT_CTE}, counts AS (
  SELECT m.departamento_nom, date_trunc('month', fecha_reporte_web)::DATE AS month,
    ciudad_municipio, m.ciudad_municipio_nom, count(*) AS cases
  FROM current_cases JOIN municipalities m USING (ciudad_municipio) GROUP BY ALL
)
SELECT departamento_nom, month,
  (row_number() OVER (peers ORDER BY cases DESC, ciudad_municipio))::INT AS rank,
  ciudad_municipio, ciudad_municipio_nom, cases, cases / sum(cases) OVER peers AS department_share
FROM counts WINDOW peers AS (PARTITION BY departamento_nom, month) QUALIFY rank <= 3"""


def approx_distinct_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per department and ingestion month, and estimate distinct cases from them."""
    monthly_sketches = sketches.case_sketches(load_trusted(spark, data_dir))
    return sketches.distinct_cases(
        overwrite_table(
            monthly_sketches, f"{create_scratch_folder(spark)}/case_sketches"
        )
    )


def approx_recovery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of days to recovery per department and age band."""
    return sketches.recovery_quantiles(load_trusted(spark, data_dir))


def stratified_case_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible, weighted stratified sample of 20 cases per department and status."""
    return stratified_cases(load_trusted(spark, data_dir))
