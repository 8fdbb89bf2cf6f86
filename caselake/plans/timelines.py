"""Epidemic time series queries."""

from pyspark.sql import DataFrame, SparkSession

from caselake.operators import timelines
from caselake.plans.tables import CURRENT_CTE, load, load_trusted

WEEKS_CTE = f"""{CURRENT_CTE}, weeks AS (
  SELECT ciudad_municipio, date_trunc('week', fecha_de_notificaci_n)::DATE AS week,
    count(*) AS cases
  FROM current_cases WHERE fecha_de_notificaci_n IS NOT NULL GROUP BY ALL
)"""

DELAYS_CTE = f"""{CURRENT_CTE}, delays AS (
  SELECT departamento_nom, fecha_de_notificaci_n::DATE AS notified,
    fecha_reporte_web::DATE AS published, (published - notified)::INT AS delay
  FROM current_cases WHERE delay >= 0
)"""


def daily_epidemic_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily cases and deaths by department, with running total and 7-day moving average."""
    return timelines.daily_curve(load_trusted(spark, data_dir))


DAILY_EPIDEMIC_CURVE_SQL = f"""WITH {CURRENT_CTE}, days AS (
  SELECT departamento_nom, day, sum(1 - death)::BIGINT AS cases, sum(death)::BIGINT AS deaths
  FROM (SELECT departamento_nom, fecha_de_notificaci_n::DATE AS day, 0 AS death FROM current_cases
        UNION ALL SELECT departamento_nom, fecha_muerte::DATE, 1 FROM current_cases)
  WHERE day IS NOT NULL GROUP BY ALL
)
SELECT *, (sum(cases) OVER by_day)::BIGINT AS cumulative_cases,
  sum(cases) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING) / 7 AS mean_7d
FROM days WINDOW by_day AS (PARTITION BY departamento_nom ORDER BY day)"""


def weekly_reproduction_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weekly effective reproduction number for each department."""
    return timelines.estimate_reproduction_number(load_trusted(spark, data_dir))


_SERIAL_INTERVAL_DAYS = len(timelines.SERIAL_INTERVAL)

WEEKLY_REPRODUCTION_NUMBER_SQL = f"""WITH {CURRENT_CTE}, notified AS (
  SELECT departamento_nom AS place, fecha_de_notificaci_n::DATE AS onset, count(*) AS n
  FROM current_cases WHERE onset IS NOT NULL GROUP BY ALL
), unexplained AS (
  SELECT * FROM notified a WHERE NOT EXISTS (SELECT 1 FROM notified b
    WHERE a.place IS NOT DISTINCT FROM b.place AND a.onset - b.onset BETWEEN 1 AND {_SERIAL_INTERVAL_DAYS})
), weeks AS (
  SELECT place AS departamento_nom, date_trunc('week', onset)::DATE AS week, sum(n)::BIGINT AS cases
  FROM notified GROUP BY ALL
), days AS (
  SELECT *, week + unnest(range(7))::INT AS day, NOT EXISTS (SELECT 1 FROM unexplained
    WHERE place IS NOT DISTINCT FROM departamento_nom AND week - onset BETWEEN -6 AND {_SERIAL_INTERVAL_DAYS - 1}
  ) AS has_history FROM weeks
)
SELECT departamento_nom, week, cases,
  coalesce(sum(n * {list(timelines.SERIAL_INTERVAL)}[day - onset]), 0)::DOUBLE AS exposure,
  CASE WHEN cases >= 12 AND has_history THEN cases / nullif(exposure, 0) END AS reproduction
FROM days LEFT JOIN notified ON place IS NOT DISTINCT FROM departamento_nom
  AND onset BETWEEN day - {_SERIAL_INTERVAL_DAYS} AND day - 1
WHERE day <= (SELECT max(onset) FROM notified)
GROUP BY 1, 2, 3, has_history"""


def active_cases_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active cases over time for each department and flag the peak day."""
    return timelines.active_cases(load_trusted(spark, data_dir))


ACTIVE_CASES_TIMELINE_SQL = f"""WITH {CURRENT_CTE}, spans AS (
  SELECT departamento_nom, fecha_de_notificaci_n::DATE AS opens,
    least(fecha_recuperado, fecha_muerte)::DATE AS closes
  FROM current_cases WHERE opens IS NOT NULL AND (closes IS NULL OR closes >= opens)
), days AS (
  SELECT departamento_nom, day, count(*) FILTER (step = 1) AS started,
    count(*) FILTER (step = -1) AS ended,
    (sum(sum(step)) OVER (PARTITION BY departamento_nom ORDER BY day))::BIGINT AS active
  FROM (SELECT departamento_nom, unnest([opens, closes]) AS day, unnest([1, -1]) AS step FROM spans)
  WHERE day IS NOT NULL GROUP BY departamento_nom, day
)
SELECT *, day = first(day) OVER (PARTITION BY departamento_nom ORDER BY active DESC, day) AS is_peak
FROM days"""


def weekly_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly notified cases per 100,000 inhabitants for each municipality."""
    municipalities = load(spark, data_dir, "municipalities")
    return timelines.weekly_incidence(load_trusted(spark, data_dir), municipalities)


WEEKLY_INCIDENCE_SQL = f"""WITH {WEEKS_CTE}
SELECT w.ciudad_municipio, w.week, m.ciudad_municipio_nom AS official_name, w.cases,
  CASE WHEN population > 0 THEN 100000 * w.cases / population END AS per_100k,
  w.cases / earlier.cases AS growth
FROM weeks w LEFT JOIN municipalities m ON w.ciudad_municipio = m.ciudad_municipio
LEFT JOIN weeks earlier ON earlier.week = w.week - 7
  AND earlier.ciudad_municipio IS NOT DISTINCT FROM w.ciudad_municipio"""


def outbreak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consecutive weeks in which a municipality's cases far exceed its recent baseline."""
    return timelines.detect_outbreak_episodes(load_trusted(spark, data_dir))


OUTBREAK_EPISODES_SQL = f"""WITH {WEEKS_CTE}, high AS (
  SELECT * FROM weeks w
  WHERE ciudad_municipio IS NOT NULL AND cases >= 5 AND cases > 2 * (
    SELECT coalesce(sum(b.cases), 0) / 8 FROM weeks b
    WHERE b.ciudad_municipio = w.ciudad_municipio AND b.week BETWEEN w.week - 56 AND w.week - 7)
), episodes AS (
  SELECT *, week - 7 * (rank() OVER (PARTITION BY ciudad_municipio ORDER BY week))::INT AS anchor
  FROM high
)
SELECT ciudad_municipio, min(week) AS first_week, max(week) AS last_week,
  first(week ORDER BY cases DESC, week) AS peak_week, sum(cases)::BIGINT AS cases,
  max(cases) AS peak_cases
FROM episodes GROUP BY ciudad_municipio, anchor"""


def reporting_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of the delay in days from notification to publication."""
    return timelines.delay_percentiles(load_trusted(spark, data_dir))


REPORTING_DELAY_PERCENTILES_SQL = f"""WITH {DELAYS_CTE}
SELECT departamento_nom, month, cases, mean_days, sorted[(cases * 50 + 99) // 100] AS p50_days,
  sorted[(cases * 90 + 99) // 100] AS p90_days, sorted[(cases * 99 + 99) // 100] AS p99_days,
  sorted[-1] AS max_days
FROM (SELECT departamento_nom, date_trunc('month', published)::DATE AS month, count(*) AS cases,
        avg(delay) AS mean_days, list(delay ORDER BY delay) AS sorted
      FROM delays GROUP BY 1, 2)"""


def nowcast_recent_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recent daily case counts, adjusted for reporting delay."""
    return timelines.nowcast(load_trusted(spark, data_dir))


NOWCAST_RECENT_CASES_SQL = f"""WITH {DELAYS_CTE}, timely AS (
  SELECT *, max(published) OVER () - notified AS age FROM delays WHERE delay <= 28
), recent AS (
  SELECT departamento_nom, notified AS day, age, count(*) AS reported
  FROM timely WHERE age < 28 GROUP BY ALL
), shares AS (
  SELECT departamento_nom, day, reported, (
    SELECT avg((m.delay <= r.age)::INT) FROM timely m
    WHERE m.age >= 28 AND m.departamento_nom IS NOT DISTINCT FROM r.departamento_nom
  ) AS completeness
  FROM recent r
)
SELECT *, reported / nullif(completeness, 0) AS expected_cases FROM shares"""
