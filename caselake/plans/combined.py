"""Queries that combine the trusted and simulated cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselake.jobs.combine import run_harmonize
from caselake.jobs.publish import PREVIEW_ROWS
from caselake.operators import combining, summaries
from caselake.operators.places import match_municipalities, with_official_places
from caselake.plans.tables import (
    COMBINED_CTE,
    NAMES_SQL,
    TRUSTED_CTE,
    VALID_SQL,
    load,
    load_combined,
    load_trusted,
)
from caselake.records import (
    ARRIVAL_ORDER,
    DEPARTMENT,
    MUNICIPALITY_CODE,
    MUNICIPALITY_NAME,
    PROCESSED_AT,
    with_ascii_year,
)
from caselake.storage import create_scratch_folder


def cases_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the combined rows per status, in descending order."""
    summary = summaries.status_summary(load_combined(spark, data_dir))
    return summaries.statuses_by(summary, "total_cases")


CASES_BY_STATE_SQL = f"""WITH {COMBINED_CTE}
SELECT estado, count(*) AS total_cases FROM combined GROUP BY ALL ORDER BY 2 DESC, 1 NULLS FIRST"""


def avg_age_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean age per status of the combined rows, in descending order."""
    summary = summaries.status_summary(load_combined(spark, data_dir))
    return summaries.statuses_by(summary, "avg_age")


AVG_AGE_BY_STATE_SQL = f"""WITH {COMBINED_CTE}
SELECT estado, avg(edad) AS avg_age FROM combined GROUP BY ALL HAVING count(edad) > 0"""


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first `PREVIEW_ROWS` rows of `cases_by_state`."""
    return cases_by_state(spark, data_dir).limit(PREVIEW_ROWS)


COMMONEST_STATUSES_SQL = f"{CASES_BY_STATE_SQL} LIMIT {PREVIEW_ROWS}"


def reported_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean age per status for trusted rows only, by descending count."""
    summary = summaries.status_summary(load_trusted(spark, data_dir))
    return summaries.largest_first(summary, "total_cases")


REPORTED_STATUSES_SQL = f"""WITH {TRUSTED_CTE}
SELECT estado, count(*) AS total_cases, avg(edad) AS avg_age FROM trusted GROUP BY ALL"""


def statuses_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the `combined_cases` temp view and count its rows by origin and status."""
    load_combined(spark, data_dir).createOrReplaceTempView("combined_cases")
    return spark.sql(
        "SELECT origen, estado, count(*) AS cases FROM combined_cases GROUP BY ALL"
    )


STATUSES_BY_ORIGIN_SQL = f"""WITH {COMBINED_CTE}
SELECT origen, estado, count(*) AS cases FROM combined GROUP BY ALL"""


def cases_notified_between(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2020, 7, 1),
    last_day: date = date(2020, 7, 31),
) -> DataFrame:
    """Return the combined rows notified between `first_day` and `last_day`, inclusive."""
    return summaries.notified_between(
        load_combined(spark, data_dir), first_day, last_day
    )


CASES_NOTIFIED_BETWEEN_SQL = f"""WITH {COMBINED_CTE}
SELECT ciudad_municipio_nom, departamento_nom, edad, estado, fecha_de_notificaci_n FROM combined
WHERE strftime(fecha_de_notificaci_n, '%Y-%m') = '2020-07'"""


def simulated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the simulated cases unchanged from their Parquet extract."""
    return load(spark, data_dir, "db_simulated")


SIMULATED_ROWS_SQL = "SELECT * FROM db_simulated"


def combined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of trusted and simulated rows, without the processing timestamp."""
    return with_ascii_year(load_combined(spark, data_dir).drop(PROCESSED_AT))


COMBINED_ROWS_SQL = f"WITH {COMBINED_CTE} SELECT * FROM combined"


def combined_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the combined table, per source and in total."""
    return load_combined(spark, data_dir).agg(
        F.count("run_ts").alias("trusted_rows"),
        F.count("sim_id").alias("simulated_rows"),
        F.count("*").alias("combined_rows"),
    )


COMBINED_COUNTS_SQL = f"""WITH {TRUSTED_CTE}
SELECT (SELECT count(*) FROM trusted) AS trusted_rows,
  (SELECT count(*) FROM db_simulated) AS simulated_rows,
  (SELECT count(*) FROM trusted) + (SELECT count(*) FROM db_simulated) AS combined_rows"""


def places_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the shared municipality name column from the trusted rows (schema alignment step 1)."""
    places = load_trusted(spark, data_dir).select(
        *ARRIVAL_ORDER, MUNICIPALITY_CODE, MUNICIPALITY_NAME
    )
    simulated = load(spark, data_dir, "db_simulated")
    return combining.drop_shared_columns(places, simulated, [MUNICIPALITY_NAME])


PLACES_WITHOUT_NAMES_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, ciudad_municipio FROM trusted"""


def codes_as_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the municipality code column to the name column (schema alignment step 2)."""
    return combining.rename_columns(
        places_without_names(spark, data_dir), {MUNICIPALITY_CODE: MUNICIPALITY_NAME}
    )


CODES_AS_NAMES_SQL = f"""WITH {TRUSTED_CTE}
SELECT run_ts, record_no, ciudad_municipio AS ciudad_municipio_nom FROM trusted"""


def combine_harmonized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the same cleaning rules to both sources, then write and return the combined table."""
    path = f"{create_scratch_folder(spark)}/harmonized"
    run_harmonize(
        load(spark, data_dir, "raw_cases"), load(spark, data_dir, "db_simulated"), path
    )
    return spark.read.parquet(path)


COMBINE_HARMONIZED_SQL = f"""WITH {TRUSTED_CTE}
SELECT {", ".join(combining.HARMONIZED_COLUMNS)} FROM (
  SELECT 'feed' AS side, case_id AS source_id, * FROM trusted
  UNION ALL BY NAME
  SELECT 'database' AS side, sim_id AS source_id,
    * REPLACE ({NAMES_SQL}, fecha_de_notificaci_n::TIMESTAMP AS fecha_de_notificaci_n)
  FROM db_simulated WHERE {VALID_SQL}
)"""


def match_municipality_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each simulated row's manually entered name to an official municipality."""
    matched = match_municipalities(
        load(spark, data_dir, "db_simulated"), load(spark, data_dir, "municipalities")
    )
    return matched.select("sim_id", MUNICIPALITY_CODE, "edits", "ambiguous")


def official_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each trusted row's official place names by code, falling back to a name match."""
    municipalities = load(spark, data_dir, "municipalities")
    standardized = with_official_places(load_trusted(spark, data_dir), municipalities)
    return standardized.select(
        "case_id",
        *ARRIVAL_ORDER,
        DEPARTMENT,
        MUNICIPALITY_CODE,
        MUNICIPALITY_NAME,
        "placed_by",
    )


_FOLDED_SQL = ", ".join(
    f"regexp_replace(translate(upper({column}), 'ÁÉÍÓÚÜÑ', 'AEIOUUN'), '[^A-Z]', '', 'g') AS {name}"
    for column, name in (
        ("ciudad_municipio_nom", "name"),
        ("departamento_nom", "department"),
    )
)


def _best_match_sql(source: str, key: str) -> str:
    """Build SQL that finds the closest official name by brute-force edit distance comparison."""
    return f"""WITH typed AS (SELECT {key}, {_FOLDED_SQL} FROM {source}),
official AS (SELECT ciudad_municipio, {_FOLDED_SQL} FROM municipalities),
near AS (
  SELECT t.name, o.department, ciudad_municipio, levenshtein(t.name, o.name)::INT AS edits
  FROM (SELECT DISTINCT name FROM typed WHERE name <> '') t
  JOIN official o ON levenshtein(t.name, o.name) <= 2
), best AS (
  SELECT {key}, ciudad_municipio, edits FROM typed LEFT JOIN near USING (name)
  QUALIFY rank() OVER (
    PARTITION BY {key} ORDER BY edits, (typed.department = near.department) IS NOT TRUE) = 1
)
SELECT {key}, min(ciudad_municipio) AS ciudad_municipio, min(edits) AS edits,
  nullif(count(DISTINCT ciudad_municipio), 0) > 1 AS ambiguous
FROM best GROUP BY {key}"""


MATCH_MUNICIPALITY_NAMES_SQL = _best_match_sql("db_simulated", "sim_id")

OFFICIAL_PLACES_SQL = f"""WITH {TRUSTED_CTE}
SELECT case_id, run_ts, record_no,
  coalesce(c.departamento_nom, n.departamento_nom, t.departamento_nom) AS departamento_nom,
  coalesce(c.ciudad_municipio, n.ciudad_municipio, t.ciudad_municipio) AS ciudad_municipio,
  coalesce(c.ciudad_municipio_nom, n.ciudad_municipio_nom, t.ciudad_municipio_nom)
    AS ciudad_municipio_nom,
  CASE WHEN c.ciudad_municipio IS NOT NULL THEN 'code'
       WHEN n.ciudad_municipio IS NOT NULL THEN 'name' END AS placed_by
FROM trusted t JOIN ({_best_match_sql("trusted", "run_ts, record_no")}) m USING (run_ts, record_no)
LEFT JOIN municipalities c ON c.ciudad_municipio = t.ciudad_municipio
LEFT JOIN municipalities n ON n.ciudad_municipio = if(m.ambiguous, NULL, m.ciudad_municipio)"""
