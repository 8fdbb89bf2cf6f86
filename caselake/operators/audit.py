"""Data quality checks and reconciliation of the lake against its control log and database copy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.dates import truncate_to_day, run_stamp, truncate_to_second
from caselake.functions.numbers import band, sum_if, sum_or_zero
from caselake.functions.text import normalize, normalize_or_default
from caselake.operators.cases import (
    current_cases,
    join_with_database,
    order_reports_by_case,
)
from caselake.operators.cleaning import has_valid_age
from caselake.operators.lookup import materialize_lookup, with_group_totals
from caselake.records import (
    INFECTION_SOURCE,
    CONTENT_FIELDS,
    DATE_FIELDS,
    DECEASED_STATUS,
    DEPARTMENT,
    DIAGNOSIS_DATE,
    DEATH_DATE,
    NOTIFICATION_DATE,
    MUNICIPALITY_CODE,
    PUBLICATION_DATE,
    RECOVERY_DATE,
    STATE_FIELDS,
    UNKNOWN_STATUS,
)
from caselake.session import create_local_df
from caselake.storage import materialize


def reconcile_control_log(raw_df: DataFrame, control_log_df: DataFrame) -> DataFrame:
    """Reconcile each run's stored record count against the count in the control log."""
    stored_counts_df = (
        raw_df.groupBy(truncate_to_second("run_ts").alias("run"))
        .agg(
            run_stamp(F.min("run_ts")).alias("run_stamp"),
            F.count("*").alias("stored_rows"),
            F.count_distinct("record_no").alias("stored_records"),
        )
        .drop("run")
    )
    logged_counts_df = control_log_df.groupBy("run_stamp").agg(
        F.sum("records_count").alias("logged_records")
    )
    logged_count = F.col("logged_records")
    row_count = F.col("stored_rows")
    distinct_count = F.col("stored_records")
    status = (
        F.when(logged_count.isNull(), "unlogged")
        .when((row_count == 0) & (logged_count > 0), "lost")
        .when(distinct_count < logged_count, "short")
        .when(distinct_count > logged_count, "excess")
        .when(row_count > distinct_count, "doubled")
        .otherwise("ok")
    )
    return (
        logged_counts_df.join(stored_counts_df, "run_stamp", "full")
        .fillna(0, ["stored_rows", "stored_records"])
        .withColumn("verdict", status)
    )


def reconcile_database(trusted_df: DataFrame, database_df: DataFrame) -> DataFrame:
    """Reconcile the latest state of each case between the lake and the database."""
    status = (
        F.when(F.col("database_rows") == 0, "lake_only")
        .when(F.col("lake_rows") == 0, "database_only")
        .when(F.col("lake").eqNullSafe(F.col("database")), "equal")
        .otherwise("differs")
    )
    return join_with_database(trusted_df, database_df, STATE_FIELDS).select(
        "case_id", "lake_rows", "database_rows", status.alias("verdict")
    )


def snapshot_redundancy(raw_df: DataFrame) -> DataFrame:
    """Count the rows in each run that are new, revised, unchanged, missing a case ID or duplicates."""
    content = F.struct(*CONTENT_FIELDS)
    previous = F.col("previous")
    change_counts_df = (
        order_reports_by_case(raw_df, *CONTENT_FIELDS)
        .with_previous("previous", content)
        .result()
        .groupBy("run_ts")
        .agg(
            F.count_if(previous.isNull()).alias("new_cases"),
            F.count_if(previous != content).alias("revised"),
            F.count_if(previous == content).alias("unchanged"),
        )
    )
    record_without_id = F.when(F.col("case_id").isNull(), F.col("record_no"))
    run_counts_df = raw_df.groupBy("run_ts").agg(
        F.count("*").alias("rows"),
        F.count_distinct(record_without_id).alias("without_id"),
    )
    count_cols = ["new_cases", "revised", "unchanged", "without_id"]
    return (
        run_counts_df.join(change_counts_df, "run_ts", "left")
        .fillna(0, count_cols)
        .select(
            "run_ts",
            *count_cols,
            (F.col("rows") - sum(map(F.col, count_cols))).alias("copies"),
        )
    )


def profile_text_columns(
    df: DataFrame, columns: Sequence[str] = CONTENT_FIELDS
) -> DataFrame:
    """Compute exact null, blank and distinct counts, maximum length and mode for each column."""
    value_counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("times"))
    )
    # Zero-count placeholders keep every column in the profile even if the input is empty.
    placeholder_rows = [{"column_name": name, "times": 0} for name in columns]
    placeholder_df = create_local_df(
        df.sparkSession, placeholder_rows, value_counts_df.schema.toNullable()
    )
    value, frequency = F.col("value"), F.col("times")
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-frequency).alias("rarity"), value))
    )
    return (
        value_counts_df.unionByName(placeholder_df)
        .groupBy("column_name")
        .agg(
            sum_or_zero(frequency).alias("row_count"),
            sum_if(value.isNull(), frequency).alias("null_count"),
            sum_if(F.trim(value) == "", frequency).alias("blank_count"),
            F.count(value).alias("distinct_count"),
            F.max(F.length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            F.coalesce(-most_frequent["rarity"], F.lit(0)).alias("top_count"),
        )
    )


def find_inconsistent_cases(trusted_df: DataFrame) -> DataFrame:
    """Validate the dates and status of current cases, returning one row per rule violation."""

    def is_after(left_col: str, right_col: str) -> Column:
        return truncate_to_day(left_col) > truncate_to_day(right_col)

    rules = {
        "notified_after_published": is_after(NOTIFICATION_DATE, PUBLICATION_DATE),
        "diagnosed_after_published": is_after(DIAGNOSIS_DATE, PUBLICATION_DATE),
        "recovered_before_notified": is_after(NOTIFICATION_DATE, RECOVERY_DATE),
        "died_before_notified": is_after(NOTIFICATION_DATE, DEATH_DATE),
        "recovered_and_died": F.col(RECOVERY_DATE).isNotNull()
        & F.col(DEATH_DATE).isNotNull(),
        "death_without_date": (F.col("estado") == DECEASED_STATUS)
        & F.col(DEATH_DATE).isNull(),
    }
    violations = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in rules.items()))
    )
    cases_df = current_cases(trusted_df, *DATE_FIELDS, "estado", DEPARTMENT)
    return cases_df.select("case_id", F.explode(violations).alias("rule"), DEPARTMENT)


def find_probable_duplicates(trusted_df: DataFrame) -> DataFrame:
    """Find current cases that are likely duplicates of each other.

    Cases match on municipality, age, sex, infection source and exact notification and diagnosis
    timestamps. Each references the earliest published case in its group, so the output has one
    row per case rather than one per pair.
    """
    exact_cols = [MUNICIPALITY_CODE, "edad", NOTIFICATION_DATE, DIAGNOSIS_DATE]
    text_cols = ["sexo", INFECTION_SOURCE]
    match_keys = exact_cols + text_cols
    normalized_cols = [normalize(name).alias(name) for name in text_cols]
    cases_df = materialize(
        current_cases(
            trusted_df, PUBLICATION_DATE, *exact_cols, *normalized_cols
        ).dropna(subset=match_keys)
    )
    duplicate_groups_df = (
        cases_df.groupBy(*match_keys)
        .agg(
            F.min_by("case_id", F.struct(PUBLICATION_DATE, "case_id")).alias(
                "first_case_id"
            ),
            F.count("*").alias("group_size"),
        )
        .filter(F.col("group_size") > 1)
    )
    return cases_df.join(materialize_lookup(duplicate_groups_df), match_keys).select(
        "case_id", "first_case_id", "group_size"
    )


def compare_with_simulated(trusted_df: DataFrame, simulated_df: DataFrame) -> DataFrame:
    """Compare the distributions of status, sex and age between reported and simulated rows."""
    age_band = F.when(has_valid_age(), band("edad", 10).cast("string")).otherwise(
        UNKNOWN_STATUS
    )
    attributes = [
        normalize_or_default("estado", UNKNOWN_STATUS).alias("estado"),
        normalize_or_default("sexo", UNKNOWN_STATUS).alias("sexo"),
        age_band.alias("edad"),
    ]
    combined_df = trusted_df.select(
        F.lit(True).alias("is_reported"), *attributes
    ).unionByName(simulated_df.select(F.lit(False).alias("is_reported"), *attributes))
    counts_df = materialize(
        combined_df.unpivot("is_reported", None, "attribute", "value")
        .groupBy("attribute", "value")
        .agg(
            F.count_if("is_reported").alias("reported"),
            F.count_if(~F.col("is_reported")).alias("simulated"),
        )
    )
    with_totals_df = with_group_totals(
        counts_df, ["attribute"], all_reported="reported", all_simulated="simulated"
    )
    return with_totals_df.select(
        *counts_df.columns,
        F.try_divide("reported", "all_reported").alias("reported_share"),
        F.try_divide("simulated", "all_simulated").alias("simulated_share"),
    )
