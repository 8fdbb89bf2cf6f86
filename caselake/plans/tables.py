"""Input table loaders and base CTEs shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from caselake.operators.cleaning import trusted_rows
from caselake.operators.combining import combine_sources
from caselake.records import DATE_FIELDS


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_trusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return trusted_rows(load(spark, data_dir, "raw_cases"))


def load_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    return combine_sources(
        load_trusted(spark, data_dir), load(spark, data_dir, "db_simulated")
    )


def timestamp_sql(column: str) -> str:
    pattern = r"\s*\d{4}-\d\d?-\d\d?([ T]([01]?\d|2[0-3]):\d\d?(:\d\d?(\.\d*)?)?)?\s*"
    is_parseable = (
        f"regexp_full_match({column}, '{pattern}') AND NOT contains({column}, '0000-')"
    )
    return f"CASE WHEN {is_parseable} THEN try_cast(trim({column}, ' ' || chr(9)) AS TIMESTAMP) END"


AGE_SQL = r"""CASE WHEN regexp_full_match(edad, '\s*[+-]?(\d+\.?\d*|\.\d+)\s*')
    THEN trunc(try_cast(regexp_replace(edad, '\.\d*', '.0') AS DOUBLE)) END"""

NAMES_SQL = """upper(trim(departamento_nom, ' ')) AS departamento_nom,
    upper(trim(ciudad_municipio_nom, ' ')) AS ciudad_municipio_nom,
    coalesce(upper(trim(estado, ' ')), 'SIN INFORMACIÓN') AS estado"""

VALID_SQL = "fecha_reporte_web IS NOT NULL AND edad BETWEEN 0 AND 120"


def trusted_cte(source: str) -> str:
    """Build the `cleaned` and `trusted` CTEs over a relation of raw records."""
    date_exprs = ", ".join(f"{timestamp_sql(name)} AS {name}" for name in DATE_FIELDS)
    return f"""cleaned AS (
  SELECT *, year(fecha_reporte_web)::INT AS anio, month(fecha_reporte_web)::INT AS mes,
    day(fecha_reporte_web)::INT AS dia
  FROM (SELECT * REPLACE ({date_exprs}, try_cast({AGE_SQL} AS INT) AS edad, {NAMES_SQL})
        FROM {source})
), trusted AS (SELECT * FROM cleaned WHERE {VALID_SQL})"""


TRUSTED_CTE = trusted_cte("raw_cases")

CURRENT_CTE = f"""{TRUSTED_CTE}, current_cases AS (
  SELECT * FROM trusted WHERE case_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY run_ts DESC, record_no DESC) = 1
)"""

UNION_CTE = """combined AS (
  SELECT * EXCLUDE (ciudad_municipio) REPLACE (ciudad_municipio AS ciudad_municipio_nom)
  FROM trusted
  UNION ALL BY NAME
  SELECT * REPLACE (fecha_de_notificaci_n::TIMESTAMP AS fecha_de_notificaci_n) FROM db_simulated
)"""

COMBINED_CTE = f"{TRUSTED_CTE}, {UNION_CTE}"
