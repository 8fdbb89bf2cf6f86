"""Backfill the trusted table after adding support for more date formats."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselake.functions.dates import now
from caselake.functions.parsing import DAY_FIRST_FORMATS, parse_timestamp
from caselake.operators.cleaning import clean_records, is_valid
from caselake.operators.lookup import SparseLookup, join_null_safe
from caselake.records import (
    ARRIVAL_ORDER,
    DATE_FIELDS,
    MONTH_PARTITION,
    PUBLICATION_DATE,
)
from caselake.sources.commits import (
    recover_pending_rewrites,
    repartition_for_write,
    replace_partitions,
)
from caselake.sources.lake import evolve_schema, read_trusted, read_trusted_months
from caselake.storage import materialize

log = logging.getLogger(__name__)

_RECORD_KEY = ["case_id", *ARRIVAL_ORDER]


@dataclass(frozen=True)
class BackfillReport:
    """Backfill result. `table` has all rows, with `change` set to 'added', 'repaired' or 'same'."""

    table: DataFrame
    rewritten_months: list[tuple[int, int]]


def run_backfill(
    raw_df: DataFrame,
    trusted_path: str,
    extra_date_formats: Sequence[str] = DAY_FIRST_FORMATS,
) -> BackfillReport:
    """Use the extra date formats to insert newly valid records and fill in unparsed dates.

    Only month partitions with pending changes are rewritten, so the job is idempotent and can
    resume after an interruption. All other rows are preserved, even if their source snapshots
    are no longer in the raw zone.
    """
    spark = raw_df.sparkSession
    recover_pending_rewrites(spark, trusted_path)
    recoverable_df = materialize(_find_recoverable_records(raw_df, extra_date_formats))
    expected_df = recoverable_df.select(
        *_RECORD_KEY, "change", _count_non_null_dates().alias("dates_wanted")
    ).distinct()
    changes = SparseLookup.of(expected_df, _RECORD_KEY)
    pending = SparseLookup.of(
        _find_pending_changes(changes, read_trusted(spark, trusted_path)), _RECORD_KEY
    )
    upserts_df = join_null_safe(
        recoverable_df, pending.table, _RECORD_KEY, "left_semi"
    ).drop("change")

    months = sorted(
        map(tuple, upserts_df.select(*MONTH_PARTITION).distinct().collect())
    )
    if months:
        existing_df = read_trusted_months(spark, trusted_path, months)
        repartitioned_df = repartition_for_write(upserts_df, MONTH_PARTITION)
        merged_df = pending.join(existing_df, "left_anti").unionByName(
            repartitioned_df, allowMissingColumns=True
        )
        evolve_schema(merged_df, trusted_path)
        replace_partitions(merged_df, trusted_path, MONTH_PARTITION, regroup=False)
    log.info("rewrote %d months of %s", len(months), trusted_path)

    result_df = changes.join(read_trusted(spark, trusted_path)).drop("dates_wanted")
    return BackfillReport(result_df.fillna("same", ["change"]), months)


def _find_recoverable_records(
    raw_df: DataFrame, extra_date_formats: Sequence[str]
) -> DataFrame:
    """Return valid records with at least one date that only the extra formats can parse."""
    unparsed_flags = {
        name: F.col(name).isNotNull() & parse_timestamp(name).isNull()
        for name in DATE_FIELDS
    }
    candidates_df = raw_df.filter(F.greatest(*unparsed_flags.values())).withColumn(
        "unread", F.struct(*(flag.alias(name) for name, flag in unparsed_flags.items()))
    )
    newly_parsed_flags = [
        F.col("unread")[name] & F.col(name).isNotNull() for name in DATE_FIELDS
    ]
    return (
        clean_records(candidates_df, now(raw_df.sparkSession), extra_date_formats)
        .filter(is_valid() & F.greatest(*newly_parsed_flags))
        .withColumn(
            "change",
            F.when(F.col("unread")[PUBLICATION_DATE], "added").otherwise("repaired"),
        )
        .drop("unread")
    )


def _find_pending_changes(changes: SparseLookup, trusted_df: DataFrame) -> DataFrame:
    """Return the keys of records whose changes have not yet been applied to the trusted table.

    Records marked 'repaired' but missing from the table are skipped; a later refresh loads them.
    """
    existing_df = (
        changes.join(trusted_df, "left_semi")
        .groupBy(*_RECORD_KEY)
        .agg(F.min(_count_non_null_dates()).alias("dates_stored"))
    )
    is_pending = F.coalesce(
        F.col("dates_stored") < F.col("dates_wanted"), F.col("change") == "added"
    )
    return (
        join_null_safe(changes.table, existing_df, _RECORD_KEY)
        .filter(is_pending)
        .select(*_RECORD_KEY)
    )


def _count_non_null_dates() -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in DATE_FIELDS)
