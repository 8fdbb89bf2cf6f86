"""Recovery and fatality metrics for current cases.

Window functions run over counts aggregated by age band and day, never over individual cases.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselake.functions.dates import days_between
from caselake.functions.numbers import band
from caselake.functions.text import normalize
from caselake.operators.cases import current_cases
from caselake.operators.lookup import with_group_totals
from caselake.records import (
    RECOVERED_STATUS,
    DECEASED_STATUS,
    DEPARTMENT,
    DEATH_DATE,
    NOTIFICATION_DATE,
    RECOVERY_DATE,
)
from caselake.storage import materialize


def fatality_by_age_sex(trusted: DataFrame) -> DataFrame:
    """Compute cases, recoveries, deaths and closed-case fatality rate by 10-year age band and sex."""
    outcome = F.col("outcome")
    strata = materialize(
        current_cases(
            trusted, *_age_sex_keys(), normalize("recuperado").alias("outcome")
        )
        .groupBy("age_band", "sexo")
        .agg(
            F.count("*").alias("cases"),
            F.count_if(outcome == RECOVERED_STATUS).alias("recovered"),
            F.count_if(outcome == DECEASED_STATUS).alias("died"),
        )
    )
    return strata.withColumns(
        {
            "fatality": F.try_divide("died", F.col("recovered") + F.col("died")),
            "case_share": F.col("cases") / strata.agg(F.sum("cases")).scalar(),
        }
    )


def standardized_fatality(trusted: DataFrame) -> DataFrame:
    """Compare each department's deaths with those expected from national rates by age and sex."""
    died = (F.col("estado") == DECEASED_STATUS).alias("died")
    strata = (
        current_cases(trusted, DEPARTMENT, *_age_sex_keys(), died)
        .groupBy(DEPARTMENT, "age_band", "sexo")
        .agg(F.count("*").alias("cases"), F.count_if("died").alias("deaths"))
    )
    return (
        with_group_totals(
            strata,
            ["age_band", "sexo"],
            national_cases="cases",
            national_deaths="deaths",
        )
        .withColumn("rate", F.col("national_deaths") / F.col("national_cases"))
        .groupBy(DEPARTMENT)
        .agg(
            F.sum("cases").alias("cases"),
            F.sum("deaths").alias("deaths"),
            F.sum(F.col("cases") * F.col("rate")).alias("expected_deaths"),
        )
        .withColumn("ratio", F.try_divide("deaths", "expected_deaths"))
    )


def time_to_outcome(trusted: DataFrame, band_width: int = 20) -> DataFrame:
    """Estimate the open, recovered and deceased shares by age band and days since notification.

    Uses the Aalen-Johansen estimator with recovery and death as competing risks. Cases with
    neither event are right-censored at their last report.
    """
    event_type = (
        F.when(F.col(DEATH_DATE).isNotNull(), "died")
        .when(F.col(RECOVERY_DATE).isNotNull(), "recovered")
        .otherwise("censored")
    )
    event_types = ("recovered", "died", "censored")
    event_counts = (
        current_cases(
            trusted, "edad", NOTIFICATION_DATE, RECOVERY_DATE, DEATH_DATE, "run_ts"
        )
        .withColumn(
            "days",
            days_between(
                NOTIFICATION_DATE, F.coalesce(DEATH_DATE, RECOVERY_DATE, "run_ts")
            ),
        )
        .filter(F.col("days") >= 0)
        .groupBy(band("edad", band_width).alias("age_band"), "days")
        .agg(*(F.count_if(event_type == name).alias(name) for name in event_types))
    )
    running_window = Window.partitionBy("age_band").orderBy("days")
    reverse_window = Window.partitionBy("age_band").orderBy(F.desc("days"))
    at_risk = F.sum(sum(map(F.col, event_types))).over(reverse_window)
    event_free_probability = 1 - (F.col("recovered") + F.col("died")) / F.col("at_risk")

    def cumulative_incidence(outcome: str) -> Column:
        return F.sum(F.col(outcome) / F.col("at_risk") * F.col("open_before")).over(
            running_window
        )

    return (
        event_counts.select("age_band", "days", at_risk.alias("at_risk"), *event_types)
        .withColumn(
            "still_open", F.product(event_free_probability).over(running_window)
        )
        .withColumn("open_before", F.lag("still_open", 1, 1.0).over(running_window))
        .withColumns(
            {
                "recovered_share": cumulative_incidence("recovered"),
                "died_share": cumulative_incidence("died"),
            }
        )
        .drop("open_before")
    )


def _age_sex_keys() -> list[Column]:
    return [band("edad", 10).alias("age_band"), normalize("sexo").alias("sexo")]
