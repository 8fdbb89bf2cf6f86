"""Approximate distinct counts and quantiles using bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselake.functions.dates import truncate_to_month, seconds_between
from caselake.functions.numbers import band
from caselake.operators.cases import current_cases, filter_with_case_id
from caselake.records import DEPARTMENT, NOTIFICATION_DATE, RECOVERY_DATE

# A sketch keeps 2^13 hashes (64 KB): exact below that many cases, about 1.1% standard error above.
SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
_SECONDS_PER_DAY = 86_400


def case_sketches(trusted: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of case IDs per department and ingestion month.

    A theta sketch depends only on the set of IDs, so duplicate deliveries and row order do not
    affect the estimate, as they can with HyperLogLog's running estimator.
    """
    return (
        filter_with_case_id(trusted)
        .groupBy(DEPARTMENT, truncate_to_month("run_ts").alias("month"))
        .agg(
            F.count("*").alias("records"),
            F.theta_sketch_agg("case_id", SKETCH_BITS).alias("sketch"),
        )
    )


def distinct_cases(sketches: DataFrame) -> DataFrame:
    """Merge `case_sketches` to estimate distinct cases by department, month, both and overall."""
    levels = F.array(*map(F.lit, ("department_month", "department", "month", "all")))
    return (
        sketches.cube(DEPARTMENT, "month")
        .agg(
            F.get(levels, F.grouping_id().cast("int")).alias("level"),
            F.sum("records").alias("records"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", SKETCH_BITS)).alias(
                "cases"
            ),
        )
        .select("level", DEPARTMENT, "month", "records", "cases")
    )


def recovery_quantiles(trusted: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of days to recovery per department and age band."""
    recovery_days = (
        seconds_between(NOTIFICATION_DATE, RECOVERY_DATE).cast("double")
        / _SECONDS_PER_DAY
    )
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "days", [p / 100 for p in percents], QUANTILE_ACCURACY
    )
    return (
        current_cases(
            trusted,
            DEPARTMENT,
            band("edad", 20).alias("age_band"),
            recovery_days.alias("days"),
        )
        .filter(F.col("days") >= 0)
        .groupBy(DEPARTMENT, "age_band")
        .agg(
            F.count("*").alias("cases"),
            *(
                quantiles[i].alias(f"p{percent}_days")
                for i, percent in enumerate(percents)
            ),
        )
    )
