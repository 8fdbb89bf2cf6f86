"""Cleaning and validation rules that turn raw case records into trusted records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.dates import timestamp_ntz_literal
from caselake.functions.parsing import (
    is_decimal_number,
    parse_timestamp,
    parse_whole_number,
)
from caselake.functions.text import is_missing, normalize, normalize_or_default
from caselake.records import (
    DATE_FIELDS,
    DEPARTMENT,
    MAX_AGE,
    MIN_AGE,
    MUNICIPALITY_NAME,
    PROCESSED_AT,
    PUBLICATION_DATE,
    UNKNOWN_STATUS,
    YEAR,
)


class EmptyInputError(ValueError):
    """Raised when the input has no records. No output is written."""


def require_non_empty(df: DataFrame, description: str) -> DataFrame:
    """Return `df` unchanged, or raise `EmptyInputError` if it is empty."""
    # `take` starts with one partition and stops at the first row; `isEmpty` opens every partition.
    if not df.select().take(1):
        raise EmptyInputError(f"{description} holds no records")
    return df


def clean_records(
    raw: DataFrame,
    processed_at: datetime | None = None,
    extra_date_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse dates and age, normalize names, and add the processing time and publication date parts.

    No rows are dropped and other columns pass through. Pass `processed_at` when the result is
    written more than once; otherwise each action generates a different timestamp.
    """
    parsed = raw.withColumns(
        {
            **{name: parse_timestamp(name, extra_date_formats) for name in DATE_FIELDS},
            "edad": parse_whole_number("edad"),
        }
    )
    return normalize_names(parsed).withColumns(
        {
            PROCESSED_AT: (
                timestamp_ntz_literal(processed_at)
                if processed_at
                else F.localtimestamp()
            ),
            YEAR: F.year(PUBLICATION_DATE),
            "mes": F.month(PUBLICATION_DATE),
            "dia": F.dayofmonth(PUBLICATION_DATE),
        }
    )


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and uppercase place names and status, defaulting a missing status to `UNKNOWN_STATUS`."""
    return df.withColumns(
        {
            DEPARTMENT: normalize(DEPARTMENT),
            MUNICIPALITY_NAME: normalize(MUNICIPALITY_NAME),
            "estado": normalize_or_default("estado", UNKNOWN_STATUS),
        }
    )


def has_valid_age() -> Column:
    return F.col("edad").between(MIN_AGE, MAX_AGE)


def is_valid() -> Column:
    """Check that a cleaned record has a publication date and an age in the valid range."""
    return F.col(PUBLICATION_DATE).isNotNull() & has_valid_age()


def trusted_rows(raw: DataFrame, processed_at: datetime | None = None) -> DataFrame:
    """Clean the raw records and return the valid ones, without deduplicating."""
    return clean_records(raw, processed_at).filter(is_valid())


def quality_metrics(is_record: Column | None = None) -> list[Column]:
    """Build aggregates for the total, valid and filtered counts of cleaned records."""
    total_count = F.count(F.lit(1)) if is_record is None else F.count_if(is_record)
    valid_count = F.count_if(is_valid())
    return [
        total_count.alias("total_records"),
        valid_count.alias("valid_records"),
        (total_count - valid_count).alias("filtered_records"),
    ]


def quality_counts(raw: DataFrame) -> DataFrame:
    """Clean the raw records and return their `quality_metrics` as a single row."""
    return clean_records(raw).agg(*quality_metrics())


def get_rejected_records(raw: DataFrame) -> DataFrame:
    """Return invalid records in their raw form, with reasons in `date_fault` and `age_fault`."""
    reasons = _rejection_reasons()
    return raw.withColumns(reasons).filter(F.coalesce(*reasons).isNotNull())


def count_rejections_by_run(raw: DataFrame) -> DataFrame:
    """Count each run's rejected records by reason, to help detect a broken feed."""
    reasons = _rejection_reasons()
    reason_codes = {
        "date": ("missing", "unreadable"),
        "age": ("missing", "unreadable", "out_of_range"),
    }
    rejected_count = F.count(F.coalesce(*reasons))
    return (
        raw.withColumns(reasons)
        .groupBy("run_ts")
        .agg(
            F.count("*").alias("records"),
            rejected_count.alias("rejected"),
            (rejected_count / F.count("*")).alias("rejected_share"),
            *(
                F.count_if(F.col(f"{field}_fault") == code).alias(f"{field}_{code}")
                for field in reason_codes
                for code in reason_codes[field]
            ),
        )
    )


def _rejection_reasons() -> dict[str, Column]:
    # Treat integer overflow as out of range too.
    age = F.coalesce(parse_whole_number("edad"), F.lit(MAX_AGE + 1))
    return {
        "date_fault": F.when(is_missing(PUBLICATION_DATE), "missing").when(
            parse_timestamp(PUBLICATION_DATE).isNull(), "unreadable"
        ),
        "age_fault": F.when(is_missing("edad"), "missing")
        .when(~is_decimal_number("edad"), "unreadable")
        .when(~age.between(MIN_AGE, MAX_AGE), "out_of_range"),
    }
